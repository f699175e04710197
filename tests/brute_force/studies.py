"""Brute-force reference implementations of workbook parsing and per-phase statistics."""

import html
import io
import math
import re
import statistics
import zipfile

import numpy as np
import pytest

from tests.brute_force import basics, signals
from tests.brute_force.basics import (
    FAULT_VALUE,
    clock_seconds,
    format_clock,
    group_rows,
    mean,
    minus,
    present,
    read_runs,
    table,
)

TREATMENTS = {
    "21.174": "coated_21_174_middle",
    "21.175": "coated_21_175_middle",
    "23.10": "coated_23_10_middle",
}
INDOOR_HEADERS = {
    "Coated 21.175 middle Ave. (C)": "coated_21_175_middle",
    "Coated 21.174.middle Ave. (C)": "coated_21_174_middle",
    "Coted 23.10 middle Ave. (C)": "coated_23_10_middle",
    "Uncoated middle  Ave. (C)": "uncoated_middle",
}
OUTDOOR_HEADERS = {
    f"{label} {position} Ave. (C)": f"{specimen}_{suffix}"
    for label, middle, specimen in (
        ("AA03 (21.175)", "Middle", "coated_21_175"),
        ("AA03 (21.174)", "Middle", "coated_21_174"),
        ("AA03 (23.10)", "middle", "coated_23_10"),
        ("Uncoated", "middle", "uncoated"),
    )
    for position, suffix in (
        ("ConnectorR", "right"),
        (middle, "middle"),
        ("ConnectorL", "left"),
    )
} | {"Ambient Ave. (C)": "ambient"}


def p_value(t, dof):
    """Return the two-sided Student's t p-value. Substituting t = sqrt(dof) / tan(angle) makes the density a power of sine."""
    nodes, weights = np.polynomial.legendre.leggauss(64)
    max_angle = math.atan2(math.sqrt(dof), abs(t))
    integral = 0.0
    bounds = max_angle * (1 - np.append(0.5 ** np.arange(30), 0))
    for low, high in zip(bounds, bounds[1:]):
        angles = low + (high - low) * (nodes + 1) / 2
        integral += (
            (high - low)
            / 2
            * weights
            @ (np.sin(angles) / math.sin(max_angle)) ** (dof - 1)
        )
    log_scale = (
        math.lgamma((dof + 1) / 2)
        - math.lgamma(dof / 2)
        + (dof - 1) * math.log(math.sin(max_angle))
    )
    p = math.exp(log_scale + math.log(2 * integral / math.sqrt(math.pi)))
    return p if p >= 1e-300 else 0.0


def filter_to_interval(rows, interval):
    clocks = {row["index_sample"]: clock_seconds(row["clock"]) for row in rows}
    first = clocks.get(interval["first_row"])
    last = clocks.get(interval["last_row"])
    time_range = range(0) if first is None or last is None else range(first, last + 1)
    return [
        row
        for row in rows
        if (clock := clocks[row["index_sample"]]) is not None and clock in time_range
    ]


def compute_phase_gaps(data_dir, rows_by_run, row_filter=lambda phase, row: True):
    for phase in table(data_dir, "test_phases"):
        if rows := [
            row
            for row in filter_to_interval(
                rows_by_run.get(phase["series_id"], []), phase
            )
            if row_filter(phase, row)
        ]:
            for treatment, name in TREATMENTS.items():
                yield phase, treatment, [
                    minus(row["uncoated_middle"], row[name]) for row in rows
                ]


def comparison(*args):
    for phase, treatment, gaps in compute_phase_gaps(*args):
        values = present(gaps)
        std = statistics.stdev(values) if len(values) > 1 else None
        quantiles = (
            np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()
            if values
            else [None] * 5
        )
        t = (
            mean(values) / (std / math.sqrt(len(values)))
            if std and None not in gaps
            else None
        )
        t_test = (t, None if t is None else p_value(t, len(values) - 1))
        key = (phase["series_id"], phase["phase_no"], treatment)
        yield *key, phase["amps"], len(values), mean(values), std, *quantiles, *t_test


def parse_first_sheet(body):
    """Parse the first worksheet into ``{(row, column): value}`` using regexes rather than an XML parser."""

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<t(?: [^>]*)?>([^<]*)</t>", xml)))

    with zipfile.ZipFile(io.BytesIO(body)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    target = re.search(
        rf'Id="{rel_id}"[^>]*Target="(?:/xl/)?([^"]+)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    strings = [
        extract_text(item)
        for item in re.findall(
            "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
        )
    ]
    cells = {}
    cell_pattern = r'<c r="([A-Z])(\d+)"(?: t="(\w+)")?>(.*?)</c>'
    for letter, row, cell_type, inner_xml in re.findall(
        cell_pattern, parts[f"xl/{target}"], re.DOTALL
    ):
        raw_value = re.sub("<[^>]*>", "", inner_xml)
        parsers = {
            "": float,
            "s": lambda index: strings[int(index)],
            "inlineStr": html.unescape,
        }
        cells[int(row), ord(letter) - ord("A") + 1] = parsers.get(cell_type, str)(
            raw_value
        )
    return cells


def sheets(data_dir):
    """Yield ``(series_id, {column: header}, rows)`` per readable workbook; each row is ``(index, clock, {column: reading})``."""
    for workbook in table(data_dir, "workbooks"):
        try:
            cells = parse_first_sheet(workbook["body"])
        except (zipfile.BadZipFile, KeyError):
            continue
        headers = {
            col: value for (row, col), value in sorted(cells.items()) if row == 1
        }
        time_col = next(
            (col for col, header in headers.items() if header == "time"), None
        )
        rows = []
        for row in range(2, max((row for row, _ in cells), default=0) + 1):
            time = cells.get((row, time_col))
            clock = format_clock(
                round(time * 86400) if isinstance(time, float) else clock_seconds(time)
            )
            values = {col: cells.get((row, col)) for col in headers if col != time_col}
            rows.append(
                (
                    row - 2,
                    clock,
                    {
                        col: v if isinstance(v, float) else None
                        for col, v in values.items()
                    },
                )
            )
        yield workbook["series_id"], headers, rows


def scan_workbooks(data_dir):
    return [
        (run, index, col, headers[col], clock, reading)
        for run, headers, rows in sheets(data_dir)
        for index, clock, readings in rows
        for col, reading in readings.items()
    ]


def read_valid_sheets(data_dir, required_headers):
    valid_sheets = {}
    for run, headers, rows in sheets(data_dir):
        col_by_header = {header: col for col, header in reversed(headers.items())}
        if {"time", *required_headers} <= set(col_by_header):
            valid_sheets[run] = [
                {
                    "index_sample": index,
                    "clock": clock,
                    **{
                        name: cells[col_by_header[h]]
                        for h, name in required_headers.items()
                    },
                }
                for index, clock, cells in rows
            ]
    return valid_sheets


def compute_cleaned_comparison(data_dir, rows_by_run, fault_table="fault_intervals"):
    intervals = [
        interval
        for interval in table(data_dir, fault_table)
        if interval["handling"] == "drop"
    ]
    dropped_ids = {
        id(row)
        for interval in intervals
        for row in filter_to_interval(
            rows_by_run.get(interval["series_id"], []), interval
        )
    }

    def should_keep(phase, row):
        return phase["phase_no"] == 1 or not (
            id(row) in dropped_ids or row["coated_23_10_middle"] == FAULT_VALUE
        )

    return comparison(data_dir, rows_by_run, should_keep)


def workbook_phase_comparison(data_dir):
    return comparison(data_dir, read_valid_sheets(data_dir, INDOOR_HEADERS))


def outdoor_workbook_comparison(data_dir):
    return compute_cleaned_comparison(
        data_dir, read_valid_sheets(data_dir, OUTDOOR_HEADERS), "workbook_faults"
    )


def workbook_signal_review(data_dir):
    for run, rows in read_valid_sheets(
        data_dir, {"Coated 21.174.middle Ave. (C)": "reading"}
    ).items():
        values = [row["reading"] for row in rows]
        flagged_values = zip(values, basics.flag_near_median(values))
        statuses = [
            "missing" if value is None else "kept" if is_inlier else "outlier"
            for value, is_inlier in flagged_values
        ]
        medians = basics.rolling(basics.median, values, 10, 9)
        means = basics.rolling(mean, values, 19)
        for row, *metrics in zip(
            rows, medians, statuses, means, signals.compute_ema(values)
        ):
            yield run, *row.values(), *metrics


def indoor_phase_comparison(data_dir):
    return comparison(data_dir, read_runs(data_dir, "indoor_samples"))


def outdoor_phase_comparison(data_dir):
    return compute_cleaned_comparison(data_dir, read_runs(data_dir, "outdoor_samples"))


def check_bootstrap_gap_interval(result, data_dir):
    rows_by_key = {row[:3]: row[3:] for row in result}
    rng = np.random.default_rng(0)
    in_tolerance = []
    for phase, treatment, gaps in compute_phase_gaps(
        data_dir, read_runs(data_dir, "indoor_samples")
    ):
        blocks = group_rows(
            enumerate(present(gaps)), lambda pair: pair[0] // 30
        ).values()
        if len(blocks) >= 5:
            n_blocks, gap_mean, low, high = rows_by_key[
                phase["series_id"], phase["phase_no"], treatment
            ]
            assert (n_blocks, gap_mean) == (
                len(blocks),
                pytest.approx(mean(gaps), abs=1e-9),
            )
            totals, sizes = np.array(
                [(sum(gap for _, gap in block), len(block)) for block in blocks]
            ).T
            resamples = rng.integers(len(blocks), size=(20_000, len(blocks)))
            limits = np.quantile(
                totals[resamples].sum(axis=1) / sizes[resamples].sum(axis=1),
                [0.01, 0.05, 0.95, 0.99],
            )
            in_tolerance.append(
                limits[0] - 1e-9 <= low <= limits[1] + 1e-9
                and limits[2] - 1e-9 <= high <= limits[3] + 1e-9
            )
    assert len(in_tolerance) == len(result) and sum(in_tolerance) >= 0.95 * len(
        in_tolerance
    )
