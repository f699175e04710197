"""Compare array-based Timeline operations with their Spark window equivalents, using synthetic readings."""

import random

import pytest

from heatrun.operators.plateaus import PlateauDetector
from heatrun.operators.rolling import centered, rolling_mean, rolling_median, trailing
from heatrun.operators.stretches import mark_stretches
from heatrun.operators.timeline import Timeline
from heatrun.settings import BLOCK_ROWS_KEY
from heatrun.streaming.report import _add_resume_points
from tests.support import collect_rows, session_settings

SCHEMA = "series_id bigint, index_sample bigint, x double"
DETECTOR = PlateauDetector(
    trailing(5), centered(40), stable_slope=0.1, rise_slope=0.5, lookback_rows=30
)


@pytest.mark.parametrize("block_rows", [64, 10**6])
def test_array_results_exactly_match_window_results(spark, capsys, block_rows):
    rng, rows = random.Random(5), []
    for run, length in enumerate([1, 2, 39, 64, 65, 900]):
        for position, index in enumerate(
            sorted(rng.sample(range(-50, 2 * length), length))
        ):
            reading = (
                None
                if 300 < position < 360 or rng.random() < 0.1
                else min(position % 200, 60) + rng.random()
            )
            rows.append(
                (
                    2**60 + run,
                    index,
                    {500: float("inf"), 700: 1.7e308, 701: 1.7e308}.get(
                        position, reading
                    ),
                )
            )
    samples_df = spark.createDataFrame(rows, SCHEMA)

    def mark_plateaus(as_arrays):
        timeline = rolling_mean(
            Timeline(samples_df, as_arrays=as_arrays), ["x"], trailing(37)
        )
        timeline = DETECTOR.prepare(
            _add_resume_points(timeline, DETECTOR.prepare(timeline, [])), ["x"]
        )
        return mark_stretches(timeline, {"x": DETECTOR.track("x")}).blocks.rows

    with session_settings(
        spark,
        {
            BLOCK_ROWS_KEY: block_rows,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
        },
    ):
        array_df = mark_plateaus(True)
        window_df = mark_plateaus(False).select(*array_df.columns)
        assert sorted(map(repr, collect_rows(array_df))) == sorted(
            map(repr, collect_rows(window_df))
        )
    array_df.explain()
    assert not any(
        "Window " in line and "_block#" in line
        for line in capsys.readouterr().out.splitlines()
    )


def test_operation_without_array_implementation_raises(spark):
    with pytest.raises(ValueError, match="no array form"):
        rolling_median(
            Timeline(spark.createDataFrame([], SCHEMA), as_arrays=True),
            ["x"],
            trailing(3),
        )
