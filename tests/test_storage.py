"""Tests for run folders and stored tables: reads, writes and recovery after an interruption."""

import os

import pytest
from heatrun.settings import BROADCAST_ROWS_KEY
from heatrun.sources.folders import RunFolders, read_files
from heatrun.sources.partitions import RevisionTable
from tests.builders import master_rows, write_run_file
from tests.support import collect_rows, session_settings


def backdate_file(path):
    os.utime(path, (1e9, 1e9))
    return path


def corrupt_files(paths):
    """Overwrite Parquet files with invalid bytes so that any job that opens them fails."""
    paths = list(paths)
    assert paths
    for path in paths:
        path.write_bytes(b"junk")


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_lists_and_reads_empty_hidden_and_special_character_files(
    spark, tmp_path, broadcast_rows
):
    root = tmp_path / "logs [é] {1,2} + 100%"
    bodies = {
        "a.csv": b"1",
        "empty": b"",
        "_b.csv": b"2",
        ".c": b"3",
        "_d=1": b"4",
        "10:30 %41+.gz": b"5",
        ".e": b"",
    }
    for name, body in bodies.items():
        write_run_file(root, -7, name, body)
    write_run_file(root, -7, "archive/a.csv", "in a subfolder")
    write_run_file(root, "x", "a.csv", "in no run")
    with session_settings(spark, {BROADCAST_ROWS_KEY: broadcast_rows}):
        assert sorted(collect_rows(read_files(spark, str(root)))) == sorted(
            (-7, *file) for file in bodies.items()
        )
        folders = RunFolders(spark, str(root), "*.{csv,gz}")
        filtered_df = folders.read(
            folders.listing().where("file_name != 'a.csv'")
        ).select("body")
        assert sorted(collect_rows(filtered_df)) == [(b"2",), (b"5",)]


def test_revision_table_handles_upserts_deletes_and_batch_replay(spark, tmp_path):
    table = RevisionTable(
        spark, str(tmp_path / "table"), "series_id bigint, batch int", ["series_id"]
    )
    for batch_id in (0, 1, 2, 3, 3):
        batch_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id AS series_id", f"{batch_id} AS batch"
        )
        table.append(batch_id, batch_df, superseded=spark.range(1, 3).toDF("series_id"))
    assert sorted(collect_rows(table.current(before=2))) == [(0, 0), (1, 1), (2, 1)]
    assert sorted(collect_rows(table.current())) == [(0, 0), (3, 3), (4, 3)]
    assert table.history().count() == 5 * 4
