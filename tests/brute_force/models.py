"""Invariant checks for the model fitting and estimation queries."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.brute_force.basics import (
    FAULT_VALUE,
    group_rows,
    heat_ups,
    minus,
    present,
    read_runs,
    table,
)
from tests.brute_force.studies import filter_to_interval

PROBES = [
    f"{group}_{number}_flex"
    for group in ("aa03_1", "un_1", "un_2", "se02_1")
    for number in (1, 2)
]


def huber_loss(x, y, gain, intercept):
    abs_error = np.abs(y - (gain * x + intercept))
    return np.where(
        abs_error <= 0.5, abs_error * abs_error / 2, 0.5 * (abs_error - 0.25)
    ).mean()


def minimise_huber_loss(x, y):
    """Fit a line by iteratively reweighted least squares and return its Huber loss."""
    weights = np.ones_like(x)
    for _ in range(300):
        mean_x = weights @ x / weights.sum()
        mean_y = weights @ y / weights.sum()
        gain = (
            (weights * (x - mean_x))
            @ (y - mean_y)
            / ((weights * (x - mean_x)) @ (x - mean_x))
        )
        weights = 0.5 / np.maximum(np.abs(y - mean_y - gain * (x - mean_x)), 0.5)
    return huber_loss(x, y, gain, mean_y - gain * mean_x)


def check_robust_logger_calibration(result, data_dir):
    fits = {row[:2]: row[2:] for row in result}
    second_logger_runs = read_runs(data_dir, "second_logs")
    n_expected = 0
    for run, rows in read_runs(data_dir, "compiled_logs").items():
        second_rows_by_index = {
            row["index_sample"]: row for row in second_logger_runs[run]
        }
        for pair_no, probe in enumerate(PROBES, 1):
            pairs = [
                (
                    row[probe],
                    second_rows_by_index.get(row["index_sample"], {}).get(
                        f"channel_{pair_no}"
                    ),
                )
                for row in rows
            ]
            x, y = (
                np.array([pair for pair in pairs if None not in pair]).reshape(-1, 2).T
            )
            if len(x) >= 30 and x.min() < x.max():
                n_expected += 1
                n, gain, intercept, loss = fits[run, pair_no]
                assert (n, loss) == (
                    len(x),
                    pytest.approx(huber_loss(x, y, gain, intercept), rel=1e-9),
                )
                assert loss <= minimise_huber_loss(x, y) * 1.00001 + 1e-9
    assert len(result) == n_expected


def check_heating_curve_fit(result, data_dir):
    fits = {row[:2]: row[2:] for row in result}
    expected = list(heat_ups(data_dir))
    assert len(result) == len(expected)
    for run, first_index, readings in expected:
        n_rows, start_temp, final_temp, tau, rmse = fits[run, first_index]
        t = np.arange(len(readings))
        y = np.array(readings)
        assert n_rows == len(y) and 5 <= tau <= 2000
        assert rmse == pytest.approx(
            np.sqrt(
                np.mean(
                    (final_temp - (final_temp - start_temp) * np.exp(-t / tau) - y) ** 2
                )
            ),
            abs=1e-9,
            rel=1e-9,
        )
        for candidate_tau in np.geomspace(5, 2000, 200):
            basis = np.column_stack([np.ones(len(t)), np.exp(-t / candidate_tau)])
            assert (
                rmse
                <= np.sqrt(np.mean((basis @ np.linalg.lstsq(basis, y)[0] - y) ** 2))
                * 1.0001
                + 1e-7
            )


def check_heat_up_clusters(result, data_dir):
    features = {
        (run, index): np.array(values[9:60:10]) - values[0]
        for run, index, values in heat_ups(data_dir)
    }
    assert sorted(row[:3] for row in result) == sorted(
        (*key, vector[-1]) for key, vector in features.items()
    )
    clusters = group_rows(result, lambda row: row[3])
    assert sorted(clusters) == list(
        range(1, min(4, len({tuple(vector) for vector in features.values()})) + 1)
    )
    centroids = [
        np.mean([features[row[:2]] for row in clusters[cluster_id]], axis=0)
        for cluster_id in sorted(clusters)
    ]
    assert [centroid[-1] for centroid in centroids] == sorted(
        centroid[-1] for centroid in centroids
    )
    for row in result:
        assert row[4] == pytest.approx(
            np.linalg.norm(features[row[:2]] - centroids[row[3] - 1]),
            rel=1e-9,
            abs=1e-9,
        )
    sorted_by_rise = np.array(
        [
            features[key]
            for key in sorted(features, key=lambda key: (features[key][-1], key))
        ]
    )
    baseline_inertia = sum(
        ((group - group.mean(axis=0)) ** 2).sum()
        for group in np.array_split(sorted_by_rise, 4)
        if len(group)
    )
    assert sum(row[4] ** 2 for row in result) <= baseline_inertia * (1 + 1e-12) + 1e-9


def check_settled_temperature_forecast(result, data_dir):
    expected = [
        (run, index, values[59], values[-1])
        for run, index, values in heat_ups(data_dir, skip_missing=True)
    ]
    assert sorted(row[:4] for row in result) == sorted(expected)
    assert all(math.isfinite(row[4]) for row in result)
    if len({row[0] for row in result}) >= 10:
        assert (
            sum(abs(row[4] - row[3]) for row in result)
            / sum(abs(row[2] - row[3]) for row in result)
            <= 0.5
        )


def check_abnormal_cycle_scores(result, data_dir):
    assert sorted((row[0], row[2]) for row in result) == sorted(
        heat_up[:2] for heat_up in heat_ups(data_dir)
    )
    ranked = sorted(result, key=lambda row: row[-1])
    assert [row[-1] for row in ranked] == list(range(1, len(result) + 1))
    scores = [row[-3] for row in ranked]
    assert scores == sorted(scores, reverse=True) and all(
        0 <= score < math.inf for score in scores
    )


def check_approx_gap_quantiles(result, data_dir):
    units = {row["series_id"]: row["temp_unit"] for row in table(data_dir, "test_runs")}
    estimates = {row[:3]: row[3:] for row in result}
    n_expected = 0
    for unit, rows in group_rows(
        table(data_dir, "master_logs"),
        lambda row: units.get(row["series_id"]) or "unknown",
    ).items():
        for coating, coated_col, control_col in (
            ("SE02", "se02_temp", "uncoated_temp"),
            ("AA03", "aa03_temp", "uncoated_2_temp"),
        ):
            gaps = np.array(
                present(minus(row[control_col], row[coated_col]) for row in rows)
            )
            for percentile in (1, 5, 25, 50, 75, 95, 99) if len(gaps) else ():
                n_expected += 1
                n, gap = estimates[coating, unit, percentile]
                assert n == len(gaps)
                assert (gaps < gap).sum() <= (percentile / 100 + 0.001) * n + 1
                assert (gaps <= gap).sum() >= (percentile / 100 - 0.001) * n - 1
    assert len(result) == n_expected


def check_impute_missing_channel(result, data_dir):
    estimates = {row[:2]: row[2:] for row in result}
    errors = []
    n_expected = 0
    for row in table(data_dir, "master_logs"):
        channels = ("uncoated_temp", "uncoated_2_temp", "se02_temp", "aa03_temp")
        actual, *predictors = (
            None if row[channel] == FAULT_VALUE else row[channel]
            for channel in channels
        )
        if predictors := present(predictors):
            n_expected += 1
            held_out, reported_actual, predicted = estimates[
                row["series_id"], row["index_sample"]
            ]
            assert (held_out, reported_actual) == (
                row["index_sample"] % 600 >= 540,
                actual,
            ) and math.isfinite(predicted)
            if held_out and actual is not None:
                errors.append((abs(predicted - actual), abs(predictors[0] - actual)))
    assert len(result) == n_expected
    if len(errors) >= 1000:
        model_error, baseline_error = np.median(errors, axis=0)
        assert model_error <= baseline_error / 2


def check_fault_classifier(result, data_dir):
    outdoor_runs = read_runs(data_dir, "outdoor_samples")
    fault_keys = {
        (interval["series_id"], row["index_sample"], interval["channel"])
        for interval in table(data_dir, "fault_intervals")
        if interval["handling"] == "mask"
        for row in filter_to_interval(outdoor_runs[interval["series_id"]], interval)
    }
    reading_keys = [
        (run, row["index_sample"], name)
        for run, rows in outdoor_runs.items()
        for row in rows
        for name in row
        if name.endswith("_middle") and row[name] is not None
    ]
    assert sorted(row[:4] for row in result) == sorted(
        (*key, key in fault_keys) for key in reading_keys
    )
    assert all(0 <= row[4] <= 1 for row in result)
    if len({row[0] for row in result if row[3]}) >= 5:
        ranks = pd.Series([row[4] for row in result]).rank()
        is_faulty = np.array([row[3] for row in result])
        assert (ranks[is_faulty].mean() - (is_faulty.sum() + 1) / 2) / (
            ~is_faulty
        ).sum() >= 0.85
