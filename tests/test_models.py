"""Test that models recover known parameters from synthetic data and are free of data leakage."""

import math
import random

import pytest

from heatrun.models.anomalies import rank_anomalies
from heatrun.models.calibration import fit_calibrations
from heatrun.models.clusters import cluster_points
from heatrun.models.forecast import forecast_settled_temperatures
from heatrun.models.heating_curves import fit_heating_curves
from heatrun.models.imputation import estimate_channel
from heatrun.models.loose_probes import score_loose_probes
from heatrun.operators.timeline import Timeline
from heatrun.settings import TASK_ROWS_KEY
from heatrun.sources.tables import SCHEMAS
from tests.support import assert_same_rows, collect_rows, session_settings


def heat_up(final_temp, tau=60, n_rows=400):
    return [20.0] * 100 + [
        final_temp - (final_temp - 30) * math.exp(-t / tau) for t in range(n_rows)
    ]


def make_timeline(spark, runs):
    rows = [
        (run, index, value)
        for run, values in runs.items()
        for index, value in enumerate(values)
    ]
    return Timeline(spark.createDataFrame(rows, ["series_id", "index_sample", "x"]))


def test_heating_curve_fit_recovers_known_parameters(spark):
    fit = fit_heating_curves(
        make_timeline(spark, {1: heat_up(150, tau=73.5)}), "x"
    ).first()
    assert (fit.first_index, fit.start_temp, fit.final_temp, fit.tau) == pytest.approx(
        (100, 30, 150, 73.5)
    )
    assert fit.rmse < 1e-7


def test_long_heating_curve_fit_uses_all_rows(spark):
    ramp_df = spark.range(100_090).selectExpr(
        "1L AS series_id", "id AS index_sample", "id / 10 AS x"
    )
    fit = fit_heating_curves(Timeline(ramp_df), "x").first()
    residuals = (
        fit.final_temp
        - (fit.final_temp - fit.start_temp) * math.exp(-t / fit.tau)
        - 9
        - t / 10
        for t in range(10**5)
    )
    assert (fit.n_rows, fit.rmse) == pytest.approx(
        (10**5, math.sqrt(sum(residual**2 for residual in residuals) / 10**5))
    )


@pytest.mark.parametrize("task_rows", [100, 10_000])
def test_calibration_ignores_spikes(spark, task_rows):
    matched_df = spark.range(1000).selectExpr(
        "1L AS series_id",
        "id AS index_sample",
        "double(20 + id div 100 * 9) AS first_1",
        "first_1 * 1.02 - 0.4 + if(id % 50 = 0, 60, 0) AS second_1",
    )
    with session_settings(spark, {TASK_ROWS_KEY: task_rows}):
        fit = fit_calibrations(matched_df, n_pairs=1).first()
    assert (fit.n, fit.gain, fit.intercept) == pytest.approx(
        (1000, 1.02, -0.4 + 0.5 * 20 / 980), abs=1e-4
    )


def test_forecast_ignores_target_run_readings_after_first_minute(spark):
    runs = {run: heat_up(90 + 7 * run) for run in range(12)}
    modified_runs = {
        **runs,
        0: runs[0][:160] + [value + 30 for value in runs[0][160:]] + heat_up(300),
    }
    before, after = (
        forecast_settled_temperatures(make_timeline(spark, dataset), "x")
        .orderBy("series_id", "first_index")
        .first()
        for dataset in (runs, modified_runs)
    )
    assert after.settled_temp != before.settled_temp
    assert (
        after.predicted == before.predicted == pytest.approx(before.settled_temp, abs=1)
    )


def test_held_out_readings_do_not_leak_into_imputation(spark):
    def get_predictions(held_out_value):
        samples_df = spark.range(400).selectExpr(
            "id div 200 AS series_id",
            "id AS index_sample",
            "if(id % 7 = 0, NULL, double(id)) AS a",
            "id * 3D AS b",
            f"CASE WHEN id % 10 = 0 THEN {held_out_value} WHEN id < 200 THEN 2D * id + 5 END AS y",
        )
        return sorted(
            collect_rows(
                estimate_channel(
                    samples_df, "y", ["a", "b"], "index_sample % 10 > 0"
                ).select("index_sample", "predicted")
            )
        )

    assert get_predictions("0D") == get_predictions("1e6D")
    assert [value for _, value in get_predictions("0D")] == pytest.approx(
        [2 * n + 5 for n in range(400)], abs=1e-2
    )


def test_loose_probe_scoring_excludes_labels_from_scored_run(spark):
    rows = [
        (
            run,
            n,
            f"0:0:{n}",
            *[40.0, 50.0, 40.0] * 3,
            40.0,
            50.0 - 12 * (10 <= n <= 15),
            40.0,
            20.0,
        )
        for run in range(6)
        for n in range(60)
    ]
    fault_intervals = [(run, "mask", "uncoated_middle", 10, 15) for run in range(6)]

    def get_scores(intervals):
        input_dfs = (
            spark.createDataFrame(*table)
            for table in (
                (rows, SCHEMAS["outdoor_samples"]),
                (intervals, SCHEMAS["fault_intervals"]),
            )
        )
        scores_df = score_loose_probes(*input_dfs).where(
            "series_id = 0 AND channel = 'uncoated_middle'"
        )
        return sorted(collect_rows(scores_df.select("index_sample", "score")))

    scores_without_labels = get_scores(fault_intervals[1:])
    assert scores_without_labels == get_scores(fault_intervals)
    assert [n for n, score in scores_without_labels if score > 0.5] == list(
        range(10, 16)
    )


@pytest.mark.parametrize(
    ("values", "numbers"),
    [
        ([5, 5, 5, 1, 1], [2, 2, 2, 1, 1]),
        ([0] * 12 + [10, 20, 30, 30.5], [1] * 12 + [2, 3, 4, 4]),
    ],
)
def test_clusters_are_non_empty_and_numbered_in_order(spark, values, numbers):
    points_df = spark.createDataFrame(
        [(n, float(value)) for n, value in enumerate(values)], ["id", "x"]
    )
    clustered_df = cluster_points(points_df, ["x"], ["x", "id"], k=4)
    assert_same_rows(
        collect_rows(clustered_df.select("id", "cluster_no")), enumerate(numbers)
    )


def test_outlier_ranks_first_with_main_reason(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.gauss(10, 1), rng.choice([None, rng.gauss(500, 50)])) for n in range(50)
    ] + [(50, 10.0, 2000.0)]
    cycles_df = spark.createDataFrame(rows, "id int, a double, b double")
    top_anomaly = (
        rank_anomalies(
            cycles_df, {"swing": "a", "length": "b"}, ["id"], least_spread=0.1
        )
        .where("rank_no = 1")
        .first()
    )
    assert (top_anomaly.id, top_anomaly.main_reason) == (50, "length")
