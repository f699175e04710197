"""Tests for merging into a warehouse partitioned by run bucket: partition rewrites and interrupted merges."""

import uuid
from pathlib import Path

import pytest

from heatrun.cli import main
from heatrun.jobs.warehouse import (
    append_rows,
    create_warehouse,
    get_latest_samples,
    load_master,
    merge_master,
)
from heatrun.plans.warehouse import warehouse_append
from heatrun.settings import RUN_BUCKETS_KEY
from heatrun.sources import bucketed
from heatrun.sources.tables import MASTER_SCHEMA
from tests.builders import master_rows, write_tables
from tests.support import collect_rows, session_settings, snapshot_mtimes

EXISTING_READINGS = {1: 70.0, 2: 71.0, 3: 72.0}
INCOMING_READINGS = {2: 71.0, 3: 80.0, -4: 81.0}
MERGED_READINGS = sorted({**EXISTING_READINGS, **INCOMING_READINGS}.items())


def make_master_df(spark, readings):
    rows = [
        row
        for series_id, reading in readings.items()
        for row in master_rows(series_id, [reading])
    ]
    return spark.createDataFrame(rows, MASTER_SCHEMA)


def collect_readings(df):
    return sorted(collect_rows(df.select("series_id", "aa03_temp")))


def stop(*arguments):
    raise InterruptedError


@pytest.fixture
def table(spark, tmp_path):
    table_name = f"temperatures_{uuid.uuid4().hex}"
    with session_settings(spark, {RUN_BUCKETS_KEY: 1000}):
        create_warehouse(spark, table_name, str(tmp_path / "loads é"))
    # Simulate clock skew by giving the first load a far-future timestamp.
    append_rows(
        make_master_df(spark, EXISTING_READINGS).selectExpr(
            "*", "1L AS load_id", "TIMESTAMP_NTZ '2999-01-01' loaded_at"
        ),
        table_name,
    )
    return table_name


def test_merge_rewrites_only_changed_partitions(spark, table, tmp_path):
    versions_path = str(tmp_path / "all versions")
    load_mtimes = snapshot_mtimes(tmp_path / "loads é")
    outcomes_df = merge_master(
        make_master_df(spark, INCOMING_READINGS), table, versions_path
    ).select("series_id", "outcome")
    assert sorted(collect_rows(outcomes_df)) == [
        (-4, "inserted"),
        (2, "unchanged"),
        (3, "updated"),
    ]
    version_mtimes = snapshot_mtimes(versions_path)
    merge_master(make_master_df(spark, INCOMING_READINGS), table, versions_path)
    assert (snapshot_mtimes(versions_path), snapshot_mtimes(tmp_path / "loads é")) == (
        version_mtimes,
        load_mtimes,
    )
    assert collect_readings(spark.table(table)) == MERGED_READINGS
    (version_dir,) = Path(versions_path).iterdir()
    assert collect_readings(spark.read.parquet(str(version_dir))) == [(-4, 81), (3, 80)]

    assert load_master(make_master_df(spark, {1: 90.0, 3: 91.0}), table) == (3, 2)
    assert collect_readings(spark.table(table)) == sorted(
        [*MERGED_READINGS, (1, 90), (3, 91)]
    )


def test_interrupted_merge_is_atomic_and_completes_on_retry(
    spark, table, tmp_path, monkeypatch
):
    master_df = make_master_df(spark, INCOMING_READINGS)
    versions_path = str(tmp_path / "versions")
    before_adding = (bucketed, "_partition")
    before_dropping = (bucketed.BucketedTable, "drop_before")
    for failure_point, expected in (
        (before_adding, sorted(EXISTING_READINGS.items())),
        (before_dropping, MERGED_READINGS),
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(*failure_point, stop)
            merge_master(master_df, table, versions_path)
        assert collect_readings(get_latest_samples(spark, table)) == expected
    merge_master(master_df, table, versions_path)
    assert collect_readings(spark.table(table)) == MERGED_READINGS


def test_differently_partitioned_table_allows_load_but_rejects_merge(spark, tmp_path):
    master_df = make_master_df(spark, EXISTING_READINGS)
    empty_df = master_df.limit(0).selectExpr(
        "*", "0L AS load_id", "localtimestamp() AS loaded_at"
    )
    empty_df.write.partitionBy("series_id").option(
        "path", str(tmp_path / "table")
    ).saveAsTable("by_run")
    assert load_master(master_df, "by_run") == (1, 3)
    with pytest.raises(ValueError, match="create_warehouse"):
        merge_master(master_df, "by_run", str(tmp_path / "versions"))


def test_cli_merges_into_new_warehouse(spark, tmp_path, capsys):
    make_master_df(spark, EXISTING_READINGS).write.parquet(str(tmp_path / "master"))
    main(
        [
            "merge",
            str(tmp_path / "master"),
            "merged_temperatures",
            str(tmp_path / "warehouse"),
        ]
    )
    assert capsys.readouterr().out.count("inserted") == 3
    assert collect_readings(spark.table("merged_temperatures")) == sorted(
        EXISTING_READINGS.items()
    )


def test_warehouse_append_counts_rows_without_grouping_by_sample(
    spark, tmp_path, capsys
):
    incoming_rows = master_rows(1, [70.0] * 200, start=-70) + master_rows(
        1, [70.0], start=2**60
    )
    existing_rows = [
        (1, *row, None)
        for row in incoming_rows[:10] * 2 + master_rows(2, [70.0], start=63)
    ]
    counts_df = warehouse_append(
        spark,
        write_tables(
            tmp_path, master_logs=incoming_rows, warehouse_temps=existing_rows
        ),
    )
    counts_df.explain()
    grouping_keys = [
        line.partition("keys=[")[2].partition("]")[0]
        for line in capsys.readouterr().out.splitlines()
    ]
    assert any(grouping_keys) and not any(
        "index_sample" in keys for keys in grouping_keys
    )
    assert sorted(collect_rows(counts_df)) == [(1, 20, 201, 221, 201), (2, 1, 0, 1, 1)]
