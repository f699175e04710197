"""Steady-state report: how much cooler each coating runs once its temperature has stabilized."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.readings import cooling_percent, round_half_even
from heatrun.functions.sql import text
from heatrun.operators.channels import nullify_non_finite
from heatrun.operators.ordered import OrderedTable
from heatrun.operators.plateaus import REPORT_DETECTOR, PlateauDetector, find_plateaus
from heatrun.operators.rolling import rolling_mean, trailing
from heatrun.operators.stretches import highest, last, mean
from heatrun.operators.timeline import Timeline
from heatrun.rig import CHANNELS, COATINGS, RUN_COL, SAMPLE_KEY, Coating
from heatrun.sources.master import MasterStore

log = logging.getLogger(__name__)

# Reports and charts show two-minute rolling means.
REPORT_SMOOTHING = trailing(120)
REPORT_SCHEMA = (
    "series_id bigint, coating string, segment_no bigint, first_index bigint, last_index bigint, "
    "control_mean double, coated_mean double, cooling_pct double, avg_gap double, max_gap double"
)


def report_steady_state(spark: SparkSession, master_location: str) -> DataFrame:
    """Build the report for a stored master table. If it is missing or empty, log a warning and return no rows."""
    master_df = MasterStore(spark, master_location).read()
    if master_df.isEmpty():
        log.warning(
            "The master at %s is missing or empty, so there is nothing to report yet",
            master_location,
        )
    return build_plateau_report(nullify_non_finite(master_df))


def build_plateau_report(
    master_df: DataFrame,
    coatings: Mapping[str, Coating] = COATINGS,
    as_arrays: bool = False,
) -> DataFrame:
    """Return one row per plateau and coating: mean temperatures, cooling percentage and difference from the control.

    ``as_arrays`` produces the same rows faster, but requires Python workers; see :class:`Timeline`.
    """
    channels = [
        name
        for name in CHANNELS
        if any(
            name in (coating.coated, coating.control) for coating in coatings.values()
        )
    ]
    timeline = smoothed(master_df, channels, as_arrays)
    return format_plateau_report(
        measure_plateaus(timeline, coatings).numbered("segment_no").frame
    )


def smoothed(
    master_df: DataFrame, channels: Sequence[str] = CHANNELS, as_arrays: bool = False
) -> Timeline:
    """Smooth the master's channels for reporting. ``as_arrays`` keeps only those channels and the sample key."""
    samples_df = master_df.select(*SAMPLE_KEY, *channels) if as_arrays else master_df
    return rolling_mean(
        Timeline(samples_df, as_arrays=as_arrays), channels, REPORT_SMOOTHING
    )


def measure_plateaus(
    timeline: Timeline,
    coatings: Mapping[str, Coating] = COATINGS,
    at_end: Sequence[str] = (),
    detector: PlateauDetector = REPORT_DETECTOR,
) -> OrderedTable:
    """Find each coating's plateaus on a smoothed timeline and compare them with its control.

    The columns in ``at_end`` are included with their values from each plateau's last row.
    """
    return find_plateaus(
        timeline,
        {name: coating.coated for name, coating in coatings.items()},
        detector,
        values={
            name: {"control": coating.control, **{c: c for c in at_end}}
            for name, coating in coatings.items()
        },
        measures={
            "control_mean": mean("control"),
            "coated_mean": mean("reading"),
            "cooling_pct": mean(cooling_percent("control", "reading")),
            "avg_gap": mean("abs(control - reading)"),
            "max_gap": highest("abs(control - reading)"),
            **{column: last(column) for column in at_end},
        },
    )


def format_plateau_report(
    plateaus_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the report columns and ``extra_columns`` from measured and numbered plateaus."""
    coatings_without_cooling = ", ".join(
        text(name) for name, coating in COATINGS.items() if not coating.reports_cooling
    )
    return plateaus_df.selectExpr(
        RUN_COL,
        "coating",
        "segment_no",
        "first_index",
        "last_index",
        "control_mean",
        "coated_mean",
        f"if(coating IN ({coatings_without_cooling}), NULL, cooling_pct) AS cooling_pct",
        f"{round_half_even('avg_gap', 2)} AS avg_gap",
        f"{round_half_even('max_gap', 2)} AS max_gap",
        *extra_columns,
    )
