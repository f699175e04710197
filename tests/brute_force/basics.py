"""Shared reference helpers that represent tables as lists of dicts and window frames as list slices."""

import math
import re
import statistics
from collections import defaultdict
from itertools import groupby

import pyarrow.parquet as pq

FAULT_VALUE = -190.504
CHANNELS = ("aa03_temp", "uncoated_temp", "uncoated_2_temp", "se02_temp")


def table(data_dir, name):
    """Read a Parquet table as a list of dicts, replacing NaN and infinite values with None."""
    return [
        {
            column: (
                None if isinstance(value, float) and not math.isfinite(value) else value
            )
            for column, value in row.items()
        }
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def read_runs(data_dir, name):
    """Read a table as ``{series_id: rows}``, with each run's rows sorted by ``index_sample``."""
    return group_rows(
        sorted(table(data_dir, name), key=lambda row: row["index_sample"]),
        lambda row: row["series_id"],
    )


def column(rows, name):
    return [row[name] for row in rows]


def present(values):
    return [value for value in values if value is not None]


def mean(values):
    values = present(values)
    return math.fsum(values) / len(values) if values else None


def median(values):
    values = present(values)
    return statistics.median(values) if values else None


def minus(a, b):
    return None if a is None or b is None else a - b


def rolling(agg_func, values, before, after=0):
    return [
        agg_func(values[max(0, i - before) : i + after + 1]) for i in range(len(values))
    ]


def gradient(values):
    return [
        minus(value, previous) or 0.0
        for previous, value in zip([None, *values], values)
    ]


def flag_near_median(values, before=10, after=9, threshold=5):
    medians = rolling(median, values, before, after)
    return [
        value is not None and abs(value - window_median) < threshold
        for value, window_median in zip(values, medians)
    ]


def stretches(flags):
    """Yield the inclusive ``(first, last)`` indexes of each maximal sequence of consecutive true flags."""
    for flag, indexes in groupby(range(len(flags)), lambda i: flags[i]):
        if flag:
            indexes = list(indexes)
            yield indexes[0], indexes[-1]


def plateaus(
    values,
    smoothing_rows=90,
    slope_frame=(60, 59),
    stable_slope=0.02,
    min_rows=300,
    rise_slope=0.15,
    lookback=600,
    max_drift=1.8,
):
    slopes = rolling(
        mean, gradient(rolling(mean, values, smoothing_rows - 1)), *slope_frame
    )
    return [
        (first, last)
        for first, last in stretches([abs(slope) < stable_slope for slope in slopes])
        if last - first + 1 >= min_rows
        and any(
            slope > rise_slope for slope in slopes[max(0, first - lookback) : first]
        )
        and abs(minus(values[last], values[first]) or 0) <= max_drift
    ]


def heat_ups(data_dir, skip_missing=False):
    """Yield ``(series_id, first_index, readings)`` for each heat-up."""
    for run, rows in read_runs(data_dir, "master_logs").items():
        rows = [row for row in rows if not skip_missing or row["aa03_temp"] is not None]
        values = column(rows, "aa03_temp")
        is_rising = [
            i >= 90 and (minus(value, values[i - 90]) or 0) > 5
            for i, value in enumerate(values)
        ]
        for first, last in stretches(is_rising):
            if last - first + 1 >= 60:
                yield run, rows[first]["index_sample"], values[first : last + 1]


def clock_seconds(clock):
    match = re.fullmatch(r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", clock or "")
    hours, minutes, seconds = map(int, match.groups()) if match else (99, 0, 0)
    return (
        hours * 3600 + minutes * 60 + seconds
        if hours < 24 and minutes < 60 and seconds < 60
        else None
    )


def format_clock(seconds):
    return (
        None
        if seconds is None
        else f"{seconds // 3600 % 24:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"
    )
