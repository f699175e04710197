"""Tests for incremental loads when most master rows are missing from the warehouse."""

import pytest

from heatrun.jobs import warehouse
from heatrun.settings import BROADCAST_ROWS_KEY
from heatrun.sources.tables import MASTER_COLUMNS, MASTER_SCHEMA
from tests.builders import master_rows
from tests.support import assert_same_rows, collect_rows, session_settings


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_loads_all_missing_rows_and_shuffles_only_without_broadcast(
    spark, tmp_path, monkeypatch, capsys, broadcast_rows
):
    rows = [
        row for run in range(3) for row in master_rows(run, [70.0] * 1000, start=-100)
    ]
    rows[5], rows[6] = ((*row[:6], None, row[7]) for row in rows[5:7])
    existing_rows = [
        *rows[:6],
        *rows[20:40],
        *rows[30:40],
        (*rows[50][:6], "other.csv", rows[50][7]),
    ]
    table = f"backlog_{broadcast_rows}"
    load_master = warehouse.load_master
    load_master(
        spark.createDataFrame(existing_rows, MASTER_SCHEMA),
        table,
        str(tmp_path / "table"),
    )
    monkeypatch.setattr(
        warehouse,
        "load_master",
        lambda df, *args: df.explain() or load_master(df, *args),
    )

    master_df = spark.createDataFrame(rows, MASTER_SCHEMA)
    with session_settings(spark, {BROADCAST_ROWS_KEY: broadcast_rows}):
        assert [warehouse.load_missing(master_df, table) for _ in range(2)] == [
            (2, len(rows) - 26),
            (3, 0),
        ]
    loaded_df = spark.table(table).where("load_id = 2").select(*MASTER_COLUMNS)
    assert_same_rows(
        collect_rows(loaded_df), [row for row in rows if row not in existing_rows]
    )
    assert ("hashpartitioning" in capsys.readouterr().out) == (broadcast_rows == 0)
    spark.sql(f"DROP TABLE {table}")
