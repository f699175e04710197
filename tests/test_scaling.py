"""Tests for query plan properties that affect scalability."""

from types import SimpleNamespace

import pytest

from heatrun.operators.ordered import OrderedTable, scan_following
from heatrun.operators.rolling import rolling_mean, trailing
from heatrun.operators.sizing import skew_safe_join
from heatrun.operators.timeline import Timeline
from heatrun.plans.charts import series_preview
from heatrun.plans.signals import gradient_profile
from heatrun.plans.steady_state import (
    annotate_stable_segments,
    stable_segments_trailing,
    steady_state_report,
)
from heatrun.settings import BLOCK_ROWS_KEY, BROADCAST_ROWS_KEY
from heatrun.sources.folders import RunFolders
from heatrun.sources.shared import get_shared_dir
from tests.builders import write_run_file
from tests.support import collect_rows, session_settings


def get_explain_output(frame, capsys):
    frame.explain()
    return capsys.readouterr().out


def test_report_shuffles_and_sorts_samples_once_without_python_udfs(
    spark, data_root, capsys
):
    plan = get_explain_output(steady_state_report(spark, f"{data_root}/sf0.01"), capsys)
    block_lines = [line for line in plan.splitlines() if "_block#" in line]
    assert (
        sum("Exchange" in line for line in block_lines)
        == sum("Sort " in line for line in block_lines)
        == 1
    )
    assert sum("Window " in line for line in block_lines) == 8
    assert not any(
        keyword in plan
        for keyword in (
            "Python",
            "Arrow",
            "Pandas",
            "SinglePartition",
            "NestedLoop",
            "Cartesian",
        )
    )


def test_segment_annotation_reuses_plateau_detection_shuffle(spark, data_root, capsys):
    annotated_df = annotate_stable_segments(spark, f"{data_root}/sf0.01")
    annotated_df.toArrow()
    assert any(
        "ReusedExchange" in line and "_edge" in line
        for line in get_explain_output(annotated_df, capsys).splitlines()
    )


def test_cleaning_kernel_reuses_block_partitioning(spark, data_root, capsys):
    plan = get_explain_output(gradient_profile(spark, f"{data_root}/sf0.01"), capsys)
    assert (
        sum("Exchange" in line and "_block#" in line for line in plan.splitlines()) == 1
    )


def test_file_listing_does_not_embed_paths_in_plan(spark, tmp_path, capsys):
    write_run_file(tmp_path, 1, "a.csv", "1")
    listing_df = (
        RunFolders(spark, str(tmp_path)).listing().select("series_id", "file_name")
    )
    assert "LocalTableScan" not in get_explain_output(listing_df, capsys)
    assert collect_rows(listing_df) == [(1, "a.csv")]


def test_query_prunes_unused_channel_columns(spark, data_root, capsys):
    plan = get_explain_output(
        stable_segments_trailing(spark, f"{data_root}/sf0.01"), capsys
    )
    assert (
        "ReadSchema: struct<series_id:bigint,index_sample:bigint,aa03_temp:double>"
        in plan
    )


def test_preview_limit_is_applied_before_shuffle(spark, data_root, capsys):
    assert (
        get_explain_output(series_preview(spark, f"{data_root}/sf0.001"), capsys).count(
            "row_number(), 20, Partial"
        )
        == 2
    )


@pytest.mark.parametrize("stride", [1, 3, 10**9])
def test_large_run_is_distributed_across_partitions(spark, stride):
    run_df = spark.range(50_000).selectExpr(
        "1L AS series_id", f"id * {stride} AS index_sample", "1D AS x"
    )
    with session_settings(spark, {BLOCK_ROWS_KEY: 500}):
        blocks_df = rolling_mean(Timeline(run_df), ["x"], trailing(20)).blocks().rows
    partition_sizes = [
        n
        for _, n in collect_rows(
            blocks_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert sum(partition_sizes) < 1.5 * 50_000


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_skew_safe_join_broadcasts_only_within_row_limit(
    spark, capsys, limit, is_broadcast
):
    skewed_df = spark.range(100).selectExpr("id", "least(id, 3) AS key")
    lookup_df = spark.range(1, 4).selectExpr("id AS key", "id * 10 AS detail")
    with session_settings(
        spark, {BROADCAST_ROWS_KEY: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = skew_safe_join(
            skewed_df, lookup_df, ["key"], salt="id div 10", how="left"
        ).select("id", "detail")
        assert ("Broadcast" in get_explain_output(joined_df, capsys)) == is_broadcast
        assert sorted(collect_rows(joined_df)) == [
            (n, min(n, 3) * 10 or None) for n in range(100)
        ]


def test_scan_following_avoids_unbounded_following_window(spark, capsys):
    scanned_df = (
        OrderedTable(spark.range(200_000), [], ["id"])
        .scan(n_later=scan_following("sum", "1L"))
        .frame
    )
    assert "unboundedfollowing" not in get_explain_output(scanned_df, capsys)
    assert scanned_df.where("id + n_later != 199999").isEmpty()


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
