"""Brute-force reference implementations of the recursive and iterative signal queries."""

import math
from fractions import Fraction
from itertools import accumulate, groupby

import numpy as np

from tests.brute_force.basics import (
    CHANNELS,
    FAULT_VALUE,
    column,
    gradient,
    group_rows,
    mean,
    flag_near_median,
    rolling,
    read_runs,
)


def compute_ema(values, alpha=0.3):
    ema, last_index = None, None
    for index, value in enumerate(values):
        if value is not None:
            decay = 0 if ema is None else (1 - alpha) ** (index - last_index)
            ema = (decay * (ema or 0) + alpha * value) / (decay + alpha)
            last_index = index
        yield ema


def compute_adjusted_ema(values):
    readings = np.array(values, dtype=float)
    valid_indexes = np.flatnonzero(~np.isnan(readings))
    powers = 0.7 ** np.arange(len(values))
    for n_seen in np.cumsum(~np.isnan(readings)):
        # Truncate the window: older readings have weights below 1e-60.
        window = valid_indexes[max(0, n_seen - 400) : n_seen]
        weights = powers[window[-1:] - window]
        yield float(readings[window] @ weights / weights.sum()) if n_seen else None


def peaks(heights, min_height, distance, min_prominence):
    """Yield ``(position, prominence)`` for each peak."""
    plateaus = [
        list(group) for _, group in groupby(range(len(heights)), lambda i: heights[i])
    ]
    candidates = [
        (plateau[0] + plateau[-1]) // 2
        for plateau in plateaus[1:-1]
        if heights[plateau[0] - 1] < heights[plateau[0]] > heights[plateau[-1] + 1]
        and heights[plateau[0]] >= min_height
    ]
    selected = []
    for peak in sorted(candidates, key=lambda i: (-heights[i], i)):
        if all(abs(peak - other) >= distance for other in selected):
            selected.append(peak)
    for peak in selected:
        bases = []
        for side in (heights[peak::-1], heights[peak:]):
            first_higher = next(
                (i for i, height in enumerate(side) if height > heights[peak]),
                len(side),
            )
            bases.append(min(side[:first_higher]))
        if heights[peak] - max(bases) >= min_prominence:
            yield peak, heights[peak] - max(bases)


def find_outlier_iterations(values, **rule):
    """Return the iteration in which each value is removed as an outlier, or None if it is retained."""
    removed_in, remaining, iteration = [None] * len(values), list(range(len(values))), 0
    while not all(
        inlier_mask := flag_near_median([values[i] for i in remaining], **rule)
    ):
        iteration += 1
        for i, is_inlier in zip(remaining, inlier_mask):
            removed_in[i] = None if is_inlier else iteration
        remaining = [i for i in remaining if removed_in[i] is None]
    return removed_in


def warped_cost(a, b, band):
    previous = {-1: 0.0}
    for i in range(len(a)):
        current = {}
        for j in range(max(0, i - band), min(len(b), i + band + 1)):
            path_costs = (
                previous.get(j - 1, math.inf),
                previous.get(j, math.inf),
                current.get(j - 1, math.inf),
            )
            current[j] = abs(a[i] - b[j]) + min(path_costs)
        previous = current
    return previous[len(b) - 1]


def count_douglas_peucker_points(x, y, tolerance):
    """Count the points retained by Douglas-Peucker simplification using vertical error."""
    n_points = min(len(x), 2)
    stack = [(0, len(x) - 1)]
    while stack:
        start, end = stack.pop()
        errors = np.abs(
            y[start : end + 1]
            - np.interp(x[start : end + 1], x[[start, end]], y[[start, end]])
        )
        if errors.max() > tolerance:
            n_points += 1
            stack += [(start, start + errors.argmax()), (start + errors.argmax(), end)]
    return n_points


def compare_smoothers(data_dir):
    for run, rows in read_runs(data_dir, "indoor_samples").items():
        values = column(rows, "coated_21_174_middle")
        for row, *metrics in zip(
            rows, values, rolling(mean, values, 19), compute_ema(values)
        ):
            yield run, row["index_sample"], row["clock"], *metrics


def stream_smoothers(data_dir):
    for run, rows in read_runs(data_dir, "master_logs").items():
        values = column(rows, "aa03_temp")
        for row, *metrics in zip(
            rows, values, rolling(mean, values, 119), compute_ema(values)
        ):
            yield run, row["index_sample"], *metrics


def adjusted_exponential_average(data_dir):
    for run, rows in read_runs(data_dir, "master_logs").items():
        for row, *averages in zip(
            rows, *(compute_adjusted_ema(column(rows, name)) for name in CHANNELS)
        ):
            yield run, row["index_sample"], *averages


def gradient_peaks(data_dir):
    for run, rows in read_runs(data_dir, "master_logs").items():
        values, indexes = column(rows, "aa03_temp"), column(rows, "index_sample")
        for _ in range(2):
            values = rolling(
                mean,
                [
                    v if is_inlier else None
                    for v, is_inlier in zip(values, flag_near_median(values, 15, 14, 1))
                ],
                29,
            )
        heights = [round(rate, 9) for rate in rolling(mean, gradient(values), 29)]
        for peak, prominence in peaks(heights, 0.08, 300, 0.05):
            yield run, indexes[peak], indexes[max(0, peak - 50)], heights[
                peak
            ], prominence


def outliers_until_stable(data_dir):
    for run, rows in read_runs(data_dir, "indoor_samples").items():
        rows = [row for row in rows if row["coated_21_174_middle"] is not None]
        values = column(rows, "coated_21_174_middle")
        yield from (
            (run, *row)
            for row in zip(
                column(rows, "index_sample"), values, find_outlier_iterations(values)
            )
        )


def detect_phase_changes(data_dir):
    for run, rows in read_runs(data_dir, "indoor_samples").items():
        rows = [row for row in rows if row["uncoated_middle"] is not None]
        prefix_sums = [0, *accumulate(map(Fraction, column(rows, "uncoated_middle")))]
        bounds = sorted({0, len(rows)})
        for _ in range(3):
            gains = {
                split: (prefix_sums[split] - prefix_sums[start]) ** 2 / (split - start)
                + (prefix_sums[end] - prefix_sums[split]) ** 2 / (end - split)
                - (prefix_sums[end] - prefix_sums[start]) ** 2 / (end - start)
                for start, end in zip(bounds, bounds[1:])
                for split in range(start + 30, end - 29)
            }
            gain_threshold = max(gains.values(), default=0) * Fraction(1 - 1e-9)
            bounds = sorted(
                bounds
                + [split for split, gain in gains.items() if gain >= gain_threshold][:1]
            )
        for segment_no, (start, end) in enumerate(zip(bounds, bounds[1:]), 1):
            segment_mean = float(prefix_sums[end] - prefix_sums[start]) / (end - start)
            yield run, segment_no, rows[start]["index_sample"], rows[end - 1][
                "index_sample"
            ], end - start, segment_mean


def logger_time_warp(data_dir):
    second_logs = read_runs(data_dir, "second_logs")
    for run, rows in read_runs(data_dir, "compiled_logs").items():
        second_readings = {
            row["index_sample"]: row["channel_1"] for row in second_logs[run]
        }
        pairs = [
            (row["aa03_1_1_flex"], second_readings.get(row["index_sample"]))
            for row in rows
        ]
        if pairs := [
            pair for pair in pairs if None not in pair and FAULT_VALUE not in pair
        ]:
            yield run, len(pairs), warped_cost(*zip(*pairs), band=30), sum(
                abs(a - b) for a, b in pairs
            )


def check_compress_series(result, data_dir):
    compressed = group_rows(sorted(result), lambda row: row[0])
    max_points = 0
    for run, rows in read_runs(data_dir, "master_logs").items():
        points = [
            (run, row["index_sample"], row["aa03_temp"])
            for row in rows
            if row["aa03_temp"] is not None
        ]
        assert set(compressed[run]) <= set(points) and len(set(compressed[run])) == len(
            compressed[run]
        )
        if points:
            assert (compressed[run][0], compressed[run][-1]) == (points[0], points[-1])
            (_, x, y), (_, compressed_x, compressed_y) = (
                np.array(points).T,
                np.array(compressed[run]).T,
            )
            assert (
                np.abs(np.interp(x, compressed_x, compressed_y) - y).max() <= 0.5 + 1e-9
            )
            max_points += 2 * count_douglas_peucker_points(x, y, 0.5)
    assert len(result) <= max_points
