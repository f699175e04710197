"""Tests for stored live chart curves and the columns read when counting markers."""

import numpy as np

from heatrun.jobs.report import smoothed
from heatrun.rig import CHANNELS, SAMPLE_KEY
from heatrun.settings import BLOCK_ROWS_KEY
from heatrun.sources.tables import MASTER_SCHEMA
from heatrun.streaming.charts import count_markers, update_curves
from tests.builders import master_rows
from tests.support import collect_rows, session_settings


def test_curves_exactly_match_report_and_count_markers_avoids_sort(
    spark, tmp_path, capsys
):
    readings = np.random.default_rng(4).normal(100, 30, 900).tolist()
    readings[300:450], readings[600] = [None] * 150, 1e300
    master_df = spark.createDataFrame(master_rows(1, readings), MASTER_SCHEMA)
    changes_df = spark.createDataFrame(
        [(1, 0, 899)], ["series_id", "changed_from", "changed_to"]
    )
    with session_settings(spark, {BLOCK_ROWS_KEY: 200}):
        update_curves(master_df, changes_df, str(tmp_path), 0)
    columns = [*SAMPLE_KEY, "clock", *CHANNELS]
    stored_df = spark.read.parquet(f"{tmp_path}/curves")
    expected_df = smoothed(master_df).to_frame()
    assert sorted(collect_rows(stored_df.select(columns))) == sorted(
        collect_rows(expected_df.select(columns))
    )

    counts_df = count_markers(spark, str(tmp_path))
    counts_df.explain("formatted")
    assert "index_sample" not in capsys.readouterr().out
    assert sorted(collect_rows(counts_df)) == [
        (1, "AA03 Performance", 0, 0),
        (1, "SE02 Performance", 0, 0),
    ]
