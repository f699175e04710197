"""Test rig constants: channel names, specimen pairings and sensor conventions."""

from typing import NamedTuple

RUN_COL = "series_id"
INDEX_COL = "index_sample"
SAMPLE_KEY = (RUN_COL, INDEX_COL)
FILE_KEY = (RUN_COL, "file_name")

# Sentinel value that a logger records for a disconnected thermocouple.
FAULT_VALUE = -190.504

# Maps each master channel to the header prefix of the redundant probes averaged into it.
PROBE_GROUPS = {
    "aa03_temp": "AA03",
    "uncoated_temp": "UN-1",
    "uncoated_2_temp": "UN-2",
    "se02_temp": "SE02",
}
CHANNELS = tuple(PROBE_GROUPS)


class Coating(NamedTuple):
    """A coated specimen, its uncoated control and their shared conductor type."""

    coated: str
    control: str
    conductor: str
    reports_cooling: bool


COATINGS = {
    "SE02": Coating("se02_temp", "uncoated_temp", "ACSR Drake", reports_cooling=True),
    "AA03": Coating(
        "aa03_temp", "uncoated_2_temp", "TS Killdeer", reports_cooling=False
    ),
}
COATED_CHANNELS = {name: coating.coated for name, coating in COATINGS.items()}

# Live chart labels for a plateau's first and last sample.
START_MARKER = "Stable Start"
END_MARKER = "Stable End"


def get_chart_title(coating: str) -> str:
    """Return the title of a coating's live chart."""
    return f"{coating} Performance"


# The first logger's probes: column prefix per master channel, then the columns in wiring order.
COMPILED_GROUPS = {
    "aa03_temp": "aa03",
    "uncoated_temp": "un_1",
    "uncoated_2_temp": "un_2",
    "se02_temp": "se02",
}
PROBES = (
    "aa03_1_1_flex",
    "aa03_1_2_flex",
    "un_1_1_flex",
    "un_1_2_flex",
    "un_2_1_flex",
    "un_2_2_flex",
    "se02_1_1_flex",
    "se02_1_2_flex",
)
SECOND_LOGGER_CHANNELS = tuple(
    f"channel_{number}" for number in range(1, len(PROBES) + 1)
)

# Indoor and outdoor studies: three treatments against one control, measured mid-conductor.
STUDY_CONTROL = "uncoated_middle"
TREATMENTS = {
    "21.174": "coated_21_174_middle",
    "21.175": "coated_21_175_middle",
    "23.10": "coated_23_10_middle",
}
SPECIMENS = ("coated_21_175", "coated_21_174", "coated_23_10", "uncoated")
MIDDLE_READINGS = tuple(f"{specimen}_middle" for specimen in SPECIMENS)
OUTDOOR_READINGS = (
    *(
        f"{specimen}_{position}"
        for specimen in SPECIMENS
        for position in ("right", "middle", "left")
    ),
    "ambient",
)

# Headers of the indoor study sheets. The stray dot, typo and double space match the source files.
INDOOR_SHEET_HEADERS = {
    "coated_21_175_middle": "Coated 21.175 middle Ave. (C)",
    "coated_21_174_middle": "Coated 21.174.middle Ave. (C)",
    "coated_23_10_middle": "Coted 23.10 middle Ave. (C)",
    "uncoated_middle": "Uncoated middle  Ave. (C)",
}

# Headers of the outdoor study sheets. The source files capitalise "middle" inconsistently.
OUTDOOR_SHEET_HEADERS = {
    "coated_21_175_right": "AA03 (21.175) ConnectorR Ave. (C)",
    "coated_21_175_middle": "AA03 (21.175) Middle Ave. (C)",
    "coated_21_175_left": "AA03 (21.175) ConnectorL Ave. (C)",
    "coated_21_174_right": "AA03 (21.174) ConnectorR Ave. (C)",
    "coated_21_174_middle": "AA03 (21.174) Middle Ave. (C)",
    "coated_21_174_left": "AA03 (21.174) ConnectorL Ave. (C)",
    "coated_23_10_right": "AA03 (23.10) ConnectorR Ave. (C)",
    "coated_23_10_middle": "AA03 (23.10) middle Ave. (C)",
    "coated_23_10_left": "AA03 (23.10) ConnectorL Ave. (C)",
    "uncoated_right": "Uncoated ConnectorR Ave. (C)",
    "uncoated_middle": "Uncoated middle Ave. (C)",
    "uncoated_left": "Uncoated ConnectorL Ave. (C)",
    "ambient": "Ambient Ave. (C)",
}
