"""Tests for the sequence operators using hand-computed values and random runs split into small blocks."""

import random
import statistics
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from heatrun.operators import thinning
from heatrun.operators.alignment import warping_costs
from heatrun.operators.bootstrap import bootstrap_mean
from heatrun.operators.exponential import Decay, exponential_average
from heatrun.operators.ordered import OrderedTable, earlier, scan_following, scan_group
from heatrun.operators.outliers import (
    SPIKE_RULE,
    OutlierRule,
    array_inlier_flags_expr,
    nullify_outliers,
    drop_outliers,
    remove_outliers_iteratively,
)
from heatrun.operators.peaks import PeakRule, find_peaks
from heatrun.operators.plateaus import PlateauDetector, annotate_plateaus, find_plateaus
from heatrun.operators.rates import rate_profile
from heatrun.operators.rolling import (
    WindowFrame,
    centered,
    gradient,
    rolling_mean,
    rolling_median,
    trailing,
)
from heatrun.operators.spikes import ClimbRule, flag_climbs
from heatrun.operators.thinning import simplify_curve
from heatrun.operators.timeline import POSITION, Timeline
from heatrun.settings import BLOCK_ROWS_KEY, FAN_IN_KEY, TASK_ROWS_KEY
from tests.brute_force import basics, signals
from tests.support import assert_same_rows, collect_rows, session_settings


def samples(spark, runs):
    """Build a DataFrame from ``{series_id: values}`` with zero-based sample indexes."""
    rows = [
        (series_id, index, None if value is None else float(value))
        for series_id, values in runs.items()
        for index, value in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, "series_id bigint, index_sample bigint, x double"
    )


def make_single_run_timeline(spark, *values):
    return Timeline(samples(spark, {1: values}))


def in_order(frame, column="x"):
    return [
        value for _, value in sorted(collect_rows(frame.select("index_sample", column)))
    ]


@pytest.fixture
def tiny_blocks(spark):
    with session_settings(spark, {BLOCK_ROWS_KEY: 8, FAN_IN_KEY: 3}):
        yield


def test_window_frames_truncate_at_boundaries_and_skip_nulls(spark):
    means = rolling_mean(
        make_single_run_timeline(spark, 1, 2, None, 4, 10), ["x"], trailing(3)
    )
    assert in_order(means.to_frame()) == [1, 1.5, 1.5, 3, 7]
    medians = rolling_median(
        make_single_run_timeline(spark, 1, 2, 3, 100, 5), ["x"], centered(4)
    )
    assert in_order(medians.to_frame()) == [1.5, 2, 2.5, 4, 5]
    assert in_order(
        gradient(make_single_run_timeline(spark, 1, 3, None, 7, 8), ["x"]).to_frame()
    ) == [0, 2, 0, 0, 1]
    with pytest.raises(ValueError, match="at least one row"):
        trailing(0)


def test_overload_reading_does_not_corrupt_later_means(spark):
    means = rolling_mean(
        make_single_run_timeline(spark, 1.1, 9.9e37, 1.2, 1.3, 1.4), ["x"], trailing(2)
    )
    assert in_order(means.to_frame()) == pytest.approx(
        [1.1, 4.95e37, 4.95e37, 1.25, 1.35], rel=1e-12
    )


@pytest.mark.parametrize(
    "frame", [trailing(120), centered(20), centered(120), WindowFrame(37, 4)]
)
def test_rolling_mean_depends_only_on_window_frame_not_block_size(spark, frame):
    values = [70 + n / 7 for n in range(900)]
    values[5], values[206], values[400], values[401], values[650:790] = (
        9.9e37,
        99999.0,
        1.7e308,
        1.7e308,
        [None] * 140,
    )
    results = []
    for block_rows in (100, 16_384):
        with session_settings(spark, {BLOCK_ROWS_KEY: block_rows}):
            results.append(
                in_order(
                    rolling_mean(
                        make_single_run_timeline(spark, *values), ["x"], frame
                    ).to_frame()
                )
            )
    expected = basics.rolling(
        lambda xs: statistics.mean(basics.present(xs)) if any(xs) else None,
        values,
        *frame,
    )
    assert (
        results[0]
        == results[1]
        == [mean and pytest.approx(mean, rel=1e-14) for mean in expected]
    )


@pytest.mark.parametrize("smoothing", [trailing(5), centered(4)])
def test_vectorised_cleaning_matches_window_functions_exactly(
    spark, tiny_blocks, smoothing
):
    rng = random.Random(3)
    rule = OutlierRule(centered(6), 1.0)
    values = [
        rng.choice([None, 9.9e37, *(70 + n / 9 + rng.random() for _ in range(12))])
        for n in range(200)
    ]
    values[90:120] = [None] * 30
    raw_timeline = timeline = Timeline(
        samples(spark, {1: values, 2: [70], 3: [None, None], 4: [1.7e308] * 9})
    )
    profile = collect_rows(
        rate_profile(raw_timeline, ["x"], "x", rule, smoothing, n_passes=2)
    )
    for pass_no in (1, 2):
        timeline = rolling_mean(
            nullify_outliers(timeline, ["x"], rule), ["x"], smoothing
        )
        expected_df = rolling_mean(
            gradient(timeline, {"rate": "x"}), {"smooth": "rate"}, smoothing
        ).to_frame()
        assert sorted(
            row[:2] + row[3:] for row in profile if row[2] == pass_no
        ) == sorted(collect_rows(expected_df))


def test_reading_exactly_at_threshold_is_an_outlier(spark):
    timeline = make_single_run_timeline(spark, 10, 10, 15, 10, 10, None)
    rule = OutlierRule(centered(3), 5)
    assert in_order(drop_outliers(timeline, "x", rule)) == [10, 10, 10, 10]
    assert in_order(nullify_outliers(timeline, ["x"], rule).to_frame()) == [
        10,
        10,
        None,
        10,
        10,
        None,
    ]


def test_array_inlier_flags_use_ten_preceding_and_nine_following_readings(spark):
    rng = random.Random(0)
    files = [
        [rng.choice([None, rng.uniform(0, 20), rng.uniform(0, 20)]) for _ in range(n)]
        for n in (0, 1, 11, 300)
    ]
    df = spark.createDataFrame(list(enumerate(files)), "id int, readings array<double>")
    expected = [
        [
            None if x is None else is_inlier
            for x, is_inlier in zip(file, basics.flag_near_median(file))
        ]
        for file in files
    ]
    assert sorted(
        collect_rows(
            df.selectExpr("id", array_inlier_flags_expr("readings", SPIKE_RULE))
        )
    ) == list(enumerate(expected))


def test_onset_flags_first_event_of_each_climb(spark):
    flagged_df = flag_climbs(
        make_single_run_timeline(spark, 0, 0, 6, 7, 7, 7, 12, 13),
        ["x"],
        ClimbRule(2, 5),
    ).to_frame()
    assert np.flatnonzero(in_order(flagged_df, "x_event")).tolist() == [2, 3, 7]
    assert np.flatnonzero(in_order(flagged_df, "x_onset")).tolist() == [2, 7]


def test_plateau_requires_preceding_rise_and_bounded_drift(spark):
    limits = {"stable_slope": 0.5, "min_rows": 3, "rise_slope": 2, "lookback_rows": 2}
    strict, lenient = (
        PlateauDetector(trailing(1), trailing(1), **limits, max_drift=drift)
        for drift in (1.8, None)
    )
    annotated_df = annotate_plateaus(
        make_single_run_timeline(spark, 0, 0, 0, 5, 10, 10, 10, 10, 4, 4, 4, 4),
        {"a": "x"},
        strict,
    )
    assert_same_rows(
        collect_rows(
            annotated_df.where("in_segment").select(
                "index_sample", "segment_no", "start_marker", "end_marker"
            )
        ),
        [(5, 1, 10.0, None), (6, 1, None, None), (7, 1, None, 10.0)],
    )
    drifting = make_single_run_timeline(spark, 0, 5, 5.4, 5.8, 6.2, 6.6, 7, 7.4)
    assert find_plateaus(drifting, {"a": "x"}, strict).frame.count() == 0
    assert collect_rows(
        find_plateaus(drifting, {"a": "x"}, lenient).frame.select(
            "first_index", "last_index"
        )
    ) == [(2, 7)]


def test_key_order_and_channel_column_names_allow_special_characters(
    spark, tiny_blocks
):
    df = spark.createDataFrame(
        [("a", n, float(n % 5)) for n in range(30)], ["rig id", "row.no", "21.174 (C)"]
    )
    timeline = Timeline(df, keys=["rig id"], order="row.no")
    smoothed = rolling_mean(
        rolling_median(timeline, ["21.174 (C)"], centered(3)),
        ["21.174 (C)"],
        trailing(4),
    )
    expected = basics.rolling(
        basics.mean, basics.rolling(basics.median, [n % 5 for n in range(30)], 1, 1), 3
    )
    assert_same_rows(
        collect_rows(smoothed.to_frame()),
        [("a", n, value) for n, value in enumerate(expected)],
    )


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    st.integers(),
    st.integers(2, 20),
    st.builds(WindowFrame, st.integers(0, 25), st.integers(0, 25)),
)
def test_chained_windows_match_reference_for_any_block_size(
    spark, seed, block_rows, frame
):
    rng, rows, expected = random.Random(seed), [], []
    for series_id in range(40):
        strides = rng.choice([[1], [1, 1, 1, 2], [1, 3, 50], [10**12]])
        indexes = list(
            accumulate(
                rng.choices(strides, k=rng.randrange(70)),
                initial=rng.randrange(-40, 40),
            )
        )
        values = [
            rng.choice([None, rng.uniform(-5, 5), rng.uniform(0, 200)]) for _ in indexes
        ]
        rows += [(series_id, *sample) for sample in zip(indexes, values)]
        smoothed = basics.rolling(
            basics.mean, basics.rolling(basics.median, values, *frame), *frame
        )
        expected += [
            (series_id, *sample)
            for sample in zip(indexes, smoothed, range(len(indexes)))
        ]
    timeline = Timeline(
        spark.createDataFrame(rows, "series_id bigint, index_sample bigint, x double")
    )
    with session_settings(spark, {BLOCK_ROWS_KEY: block_rows}):
        timeline = rolling_mean(
            rolling_median(timeline, ["x"], frame), ["x"], frame
        ).step({"position": POSITION})
        assert_same_rows(collect_rows(timeline.to_frame()), expected)


def test_plateaus_are_merged_across_multiple_blocks(spark, tiny_blocks):
    rng = random.Random(1)
    runs = {
        series_id: list(
            accumulate(rng.choices([0, 0.11, 4, -3], [30, 20, 2, 1], k=200))
        )
        for series_id in range(30)
    }
    detector = PlateauDetector(
        trailing(2),
        centered(3),
        stable_slope=0.2,
        min_rows=6,
        rise_slope=1.0,
        lookback_rows=9,
    )
    plateaus_df = (
        find_plateaus(Timeline(samples(spark, runs)), {"a": "x"}, detector)
        .numbered("n")
        .frame
    )
    expected = [
        (series_id, n, *bounds)
        for series_id, values in runs.items()
        for n, bounds in enumerate(
            basics.plateaus(values, 2, (1, 1), 0.2, 6, 1.0, 9), 1
        )
    ]
    assert len(expected) > 50
    assert_same_rows(
        collect_rows(plateaus_df.select("series_id", "n", "first_index", "last_index")),
        expected,
    )


@pytest.mark.parametrize(
    "decay", [Decay(0.3), Decay(0.01), Decay(0.01, adjust=True), Decay(1.0)]
)
def test_exponential_average_matches_pandas_across_blocks_and_null_gaps(
    spark, tiny_blocks, decay
):
    rng = random.Random(2)
    runs = {
        series_id: [
            rng.choice([None, rng.uniform(0, 99)])
            for _ in range(series_id * 8 + series_id % 2)
        ]
        for series_id in range(1, 9)
    }
    runs[9] = [None] * 20 + [10] + [None] * 40 + [20, 30]
    averages_df = exponential_average(Timeline(samples(spark, runs)), ["x"], decay)
    expected = [
        (series_id, index, None if np.isnan(value) else value)
        for series_id, values in runs.items()
        for index, value in enumerate(
            pd.Series(values, dtype=float).ewm(**decay._asdict()).mean()
        )
    ]
    assert_same_rows(collect_rows(averages_df), expected)


def test_find_peaks_handles_flat_peaks_ties_and_long_suppression_chains(spark):
    rng = random.Random(3)
    runs = {
        series_id: [
            h for _ in range(60) for h in [rng.randrange(9)] * rng.choice([1, 1, 2, 20])
        ]
        for series_id in range(20)
    }
    runs[20] = [height for step in range(40) for height in (0, 3 + step)] + [0]
    with session_settings(spark, {BLOCK_ROWS_KEY: 16, FAN_IN_KEY: 9}):
        actual = collect_rows(
            find_peaks(
                Timeline(samples(spark, runs)),
                "x",
                PeakRule(height=2, distance=4, prominence=2),
            )
        )
    expected = [
        (series_id, peak_index, heights[peak_index], prominence)
        for series_id, heights in runs.items()
        for peak_index, prominence in signals.peaks(heights, 2, 4, 2)
    ]
    assert_same_rows(actual, expected)


def test_iterative_outlier_removal_converges_over_multiple_passes(spark, tiny_blocks):
    rng = random.Random(4)
    runs = {
        series_id: [rng.gauss(0, 4) + n * (series_id % 3) for n in range(series_id * 9)]
        for series_id in range(1, 12)
    }
    result_df = remove_outliers_iteratively(
        samples(spark, runs), "x", OutlierRule(centered(6), 4), sweeps_per_pass=2
    )
    expected = [
        (series_id, index, value, iteration)
        for series_id, values in runs.items()
        for index, (value, iteration) in enumerate(
            zip(
                values,
                signals.find_outlier_iterations(values, before=3, after=2, threshold=4),
            )
        )
    ]
    assert max(iteration or 0 for *_, iteration in expected) > 3
    assert_same_rows(collect_rows(result_df), expected)


@pytest.mark.parametrize("band", [3, 10])
def test_warping_costs_match_reference_across_blocks(spark, tiny_blocks, band):
    rng = random.Random(5)
    runs = {
        n: [(rng.random(), rng.random()) for _ in range(n)]
        for n in (1, 2, 8, 9, 16, 70)
    }
    rows = [
        (series_id, index, *pair)
        for series_id, pairs in runs.items()
        for index, pair in enumerate(pairs)
    ]
    costs_df = warping_costs(
        spark.createDataFrame(rows, ["series_id", "index_sample", "first", "second"]),
        band,
    )
    expected = [
        (series_id, signals.warped_cost(*zip(*pairs), band))
        for series_id, pairs in runs.items()
    ]
    assert_same_rows(
        collect_rows(costs_df.select("series_id", "warped_cost")), expected
    )


def test_simplify_curve_keeps_no_extra_points_at_block_boundaries(spark, tiny_blocks):
    runs = {1: np.full(201, 70.0), 2: np.linspace(0, 3, 300) ** 2}
    points_by_run = basics.group_rows(
        sorted(collect_rows(simplify_curve(samples(spark, runs), "x", 0.5))),
        lambda row: row[0],
    )
    for series_id, values in runs.items():
        _, x, y = np.array(points_by_run[series_id]).T
        assert (x[0], x[-1]) == (0, len(values) - 1)
        assert np.abs(np.interp(np.arange(len(values)), x, y) - values).max() <= 0.5
        assert len(x) == signals.count_douglas_peucker_points(
            np.arange(len(values)), values, 0.5
        )


def test_simplify_curve_is_independent_of_partitioning(spark):
    rng = np.random.default_rng(1)
    runs = {
        1: [100, *(100 + rng.uniform(-0.4, 0.4, 39_998)), 100],
        2: rng.normal(0, 0.2, 3000).cumsum(),
    }
    df = samples(spark, runs)
    baseline = sorted(collect_rows(simplify_curve(df, "x", 0.5)))
    with session_settings(spark, {BLOCK_ROWS_KEY: 1000, TASK_ROWS_KEY: 1000}):
        assert sorted(collect_rows(simplify_curve(df, "x", 0.5))) == baseline
    assert baseline[:2] == [(1, 0, 100), (1, 39_999, 100)]
    assert len(baseline) == 2 + signals.count_douglas_peucker_points(
        np.arange(3000), runs[2], 0.5
    )


def test_simplify_curve_handles_many_cycles_in_at_most_three_passes(spark, monkeypatch):
    damped_wave = np.concatenate(
        [np.repeat([n / 10, 100 - n / 10], 100) for n in range(100)]
    )
    runs = {
        1: damped_wave + np.random.default_rng(2).normal(0, 0.3, len(damped_wave)),
        2: np.linspace(0, 9, 12_000) ** 2,
    }
    df = samples(spark, runs)
    calls = []
    original_as_table = thinning.as_table
    baseline = sorted(collect_rows(simplify_curve(df, "x", 0.5)))

    def as_table_spy(points):
        calls.append(points)
        assert len(calls) <= 3
        return original_as_table(points)

    monkeypatch.setattr(thinning, "as_table", as_table_spy)
    with session_settings(spark, {BLOCK_ROWS_KEY: 8000, TASK_ROWS_KEY: 8000}):
        assert sorted(collect_rows(simplify_curve(df, "x", 0.5))) == baseline


def test_bootstrap_mean_is_independent_of_block_size(spark):
    df = samples(spark, {1: [n * n % 17 for n in range(3000)]})
    intervals = []
    for block_rows in (200, 16_384):
        with session_settings(spark, {BLOCK_ROWS_KEY: block_rows}):
            intervals.append(
                collect_rows(
                    bootstrap_mean(df, ["series_id"], "x", batch_rows=2, min_batches=5)
                )
            )
    assert intervals[0] == intervals[1]
    _, n_batches, mean, low, high = intervals[0][0]
    assert n_batches == 1500 and mean - 0.5 < low < mean < high < mean + 0.5


@pytest.mark.parametrize("task_rows", [10, 1000])
def test_scans_match_reference_for_split_and_unsplit_groups(spark, task_rows):
    rng = random.Random(6)
    runs = {
        series_id: [rng.choice([None, rng.randrange(100)]) for _ in range(series_id**3)]
        for series_id in range(1, 7)
    }
    scans = {
        "a": earlier("sum", "x"),
        "b": scan_following("min", "x"),
        "c": scan_group("max", "x"),
    }
    with session_settings(spark, {TASK_ROWS_KEY: task_rows}):
        scanned_df = (
            OrderedTable(samples(spark, runs), ["series_id"], ["index_sample"])
            .scan(**scans)
            .frame
        )
    expected = [
        (
            series_id,
            n,
            sum(basics.present(values[:n])),
            min(basics.present(values[n + 1 :]), default=None),
            group_max,
        )
        for series_id, values in runs.items()
        for n, group_max in enumerate(
            [max(basics.present(values), default=None)] * len(values)
        )
    ]
    assert_same_rows(collect_rows(scanned_df.drop("x")), expected)
