"""Tests for batch job outputs, reports, idempotency and failure recovery."""

import csv
import logging
from datetime import datetime
from pathlib import Path

import pytest

from heatrun.cli import main
from heatrun.jobs.backfill import RepairableMaster, parse_readable_versions
from heatrun.jobs.compile import compile_folders
from heatrun.jobs.loggers import compare_logger_files
from heatrun.jobs.report import report_steady_state
from heatrun.jobs.studies import compare_phases, load_sheets
from heatrun.jobs.warehouse import get_latest_samples, load_master, merge_master
from heatrun.rig import INDOOR_SHEET_HEADERS
from heatrun.settings import BLOCK_ROWS_KEY
from heatrun.sources.outputs import get_latest_version_path, publish
from heatrun.sources.tables import MASTER_SCHEMA, SCHEMAS
from tests.builders import (
    LOG_HEADER,
    make_log_body,
    make_log_name,
    master_rows,
    write_run_file,
    make_workbook,
)
from tests.support import collect_rows, session_settings, snapshot_mtimes


def get_published_path(spark, location):
    return Path(get_latest_version_path(spark, str(location)).removeprefix("file:"))


def read_published_rows(spark, location, *columns):
    return read_stored_rows(spark, get_published_path(spark, location), *columns)


def read_stored_rows(spark, location, *columns):
    return sorted(collect_rows(spark.read.parquet(str(location)).select(*columns)))


def read_csv_rows(folder):
    return [
        row
        for path in sorted(folder.glob("part-*"))
        for row in csv.reader(path.read_text().splitlines())
    ]


def test_missing_or_empty_master_logs_warning_and_returns_no_rows(
    spark, tmp_path, caplog
):
    (tmp_path / "empty.parquet").touch()
    for name in ("absent", "empty.parquet"):
        with caplog.at_level(logging.WARNING):
            assert report_steady_state(spark, str(tmp_path / name)).count() == 0
        assert f"{name} is missing or empty" in caplog.text


def test_backfill_rewrites_only_changed_runs_and_is_idempotent(spark, tmp_path):
    def make_versions(first_log_body):
        files = [
            (1, make_log_name(1), first_log_body),
            (1, make_log_name(2), make_log_body([80])),
            (2, make_log_name(1), make_log_body([90])),
        ]
        rows = [
            (n, run, name, datetime(2025, 1, 1), body)
            for n, (run, name, body) in enumerate(files)
        ]
        return parse_readable_versions(
            spark.createDataFrame(rows, SCHEMAS["log_files"])
        )

    master = RepairableMaster(spark, str(tmp_path))
    assert master.take_in(make_versions(make_log_body([70, 71, 72]))) == 3
    assert master.take_in(make_versions(make_log_body([70]))) == 1
    columns = ("series_id", "index_sample", "aa03_temp", "clock")
    expected = [(1, 0, 70, "00:00:00"), (1, 1, 80, "00:00:01"), (2, 0, 90, "00:00:00")]
    assert sorted(collect_rows(master.samples.current().select(*columns))) == expected
    rewritten_df = master.samples.history().where("revision > 0")
    assert set(collect_rows(rewritten_df.select("series_id"))) == {(1,)}
    mtimes_before = snapshot_mtimes(tmp_path)
    assert master.take_in(make_versions(make_log_body([70]))) == 0
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_failed_publish_is_not_visible_to_readers(spark, tmp_path):
    publish(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        publish(
            spark.range(5).selectExpr("if(id < 4, id, raise_error('lost')) AS id"),
            str(tmp_path),
        )
    assert read_published_rows(spark, tmp_path, "id") == [(0,), (1,)]
    publish(spark.range(1), str(tmp_path))
    assert read_published_rows(spark, tmp_path, "id") == [(0,)]


def test_review_jobs_write_side_outputs_to_given_paths(spark, tmp_path):
    readings = [70.0] * 95 + [99.0, None, 70.0]
    spark.createDataFrame(master_rows(1, readings), MASTER_SCHEMA).write.parquet(
        samples_path := str(tmp_path / "samples")
    )
    main(["outliers", samples_path, "aa03_temp", str(tmp_path / "outliers")])
    assert (
        read_published_rows(spark, tmp_path / "outliers/kept", "aa03_temp")
        == [(70,)] * 96
    )
    assert read_published_rows(spark, tmp_path / "outliers/counts", "*") == [
        (1, 98, 96, 1, 1)
    ]

    main(["spikes", samples_path, "aa03_temp", str(tmp_path / "spikes")])
    flagged_rows = read_published_rows(
        spark,
        tmp_path / "spikes",
        "index_sample",
        "reading",
        "reading_change",
        "reading_onset",
    )
    assert len(flagged_rows) == 98 and flagged_rows[94:96] == [
        (94, 70, 0, False),
        (95, 99, 29, True),
    ]

    write_run_file(
        tmp_path / "logs",
        1,
        "a.csv.csv",
        "Time,21.174-1,Uncoated -2\n,1,70\n,1,99\n,1,70\n,1,\n",
    )
    main(["legacy", str(tmp_path / "logs"), str(tmp_path / "legacy")])
    assert read_published_rows(spark, tmp_path / "legacy", "*") == [
        (1, "a.csv.csv", 2, 1, 1)
    ]

    sheet = [
        ["time", INDOOR_SHEET_HEADERS["coated_21_174_middle"]],
        *([0, reading] for reading in readings),
    ]
    write_run_file(tmp_path / "sheets", 1, "a.xlsx", make_workbook(sheet))
    main(["workbooks", str(tmp_path / "sheets"), str(tmp_path / "review")])
    assert (
        read_published_rows(spark, tmp_path / "review/kept", "reading") == [(70,)] * 96
    )
    assert read_published_rows(spark, tmp_path / "review/removed", "status") == [
        ("missing",),
        ("outlier",),
    ]
    assert read_published_rows(spark, tmp_path / "review/counts", "*") == [
        (1, "a.xlsx", 98, 96, 2)
    ]


def test_compiles_logs_to_wide_csv_and_compares_with_second_logger(spark, tmp_path):
    write_run_file(tmp_path / "in", 1, "b.csv.csv", 'B,Time,C"\n20,00:01.0,5\n')
    write_run_file(tmp_path / "in", 1, "a.csv.csv", "Time,A,B\n00:00.0,1,10\n")
    for _ in range(2):
        compile_folders(spark, str(tmp_path / "in"), str(tmp_path / "compiled"))
    compiled_path = get_published_path(spark, tmp_path / "compiled")
    assert read_csv_rows(compiled_path / "series_id=1") == [
        ["Time_flex", "A_flex", "B_flex", 'C"_flex'],
        ["00:00.0", "1", "10", ""],
        ["00:01.0", "", "20", "5"],
    ]

    write_run_file(
        tmp_path / "second", 1, "export.csv", "t,x,y\n0,1.25,11\n1,9,23\n2,9,9\n"
    )
    write_run_file(tmp_path / "second", 1, "aborted", "")
    write_run_file(tmp_path / "second", 2, "export.csv", "t,x\n")
    compare_logger_files(
        spark,
        str(compiled_path),
        str(tmp_path / "second"),
        str(tmp_path / "comparison"),
    )
    assert read_csv_rows(get_published_path(spark, tmp_path / "comparison")) == [
        ["series_id", "file_name", "pair_no", "comparison", "n", "avg_abs_difference"],
        ["1", "export.csv", "1", "A_flex vs x", "1", "0.25"],
        ["1", "export.csv", "2", "B_flex vs y", "2", "2.0"],
    ]
    problems = read_published_rows(
        spark, tmp_path / "comparison/_problems", "series_id", "problem"
    )
    assert problems == [(1, "empty"), (2, "no_compiled_table")]


def test_large_compiled_table_is_split_into_ordered_part_files(spark, tmp_path):
    write_run_file(
        tmp_path / "in", 1, "a.csv.csv", "n\n" + "".join(f"{n}\n" for n in range(24))
    )
    write_run_file(tmp_path / "in", 2, "a.csv.csv", "only,a header\n")
    with session_settings(spark, {BLOCK_ROWS_KEY: 2}):
        compile_folders(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    expected_parts = [[["n_flex"], [str(n)], [str(n + 1)]] for n in range(0, 24, 2)]
    assert read_csv_rows(
        get_published_path(spark, tmp_path / "out") / "series_id=1"
    ) == [row for part in expected_parts for row in part]
    assert read_csv_rows(
        get_published_path(spark, tmp_path / "out") / "series_id=2"
    ) == [["only_flex", "a header_flex"]]


def test_load_sheets_reports_invalid_workbooks(spark, tmp_path):
    valid_workbook = make_workbook([["time", *INDOOR_SHEET_HEADERS.values()]])
    # Synthetic invalid workbooks: empty, truncated and missing the time column.
    for run, body in enumerate(
        [
            valid_workbook,
            b"",
            valid_workbook[:200],
            make_workbook([list(INDOOR_SHEET_HEADERS.values())]),
        ]
    ):
        write_run_file(tmp_path / "in", run, "sheet.xlsx", body)
    sheets_df = load_sheets(
        spark, str(tmp_path / "in"), str(tmp_path / "problems"), INDOOR_SHEET_HEADERS
    )
    assert collect_rows(sheets_df.select("series_id")) == [(0,)]
    problems = read_published_rows(spark, tmp_path / "problems", "series_id", "problem")
    assert problems == [
        (1, "empty"),
        (2, "broken: File is not a zip file"),
        (3, "lacks time"),
    ]


@pytest.mark.parametrize("omit_missing", [False, True])
def test_compare_phases_writes_one_line_per_paired_t_test(
    spark, tmp_path, omit_missing
):
    samples_df = spark.range(1, 6).selectExpr(
        "1L AS series_id",
        "1 AS phase_no",
        "300 AS amps",
        "id AS index_sample",
        "double(id) AS uncoated_middle",
        "0D AS coated_21_174_middle",
        "id - 1D AS coated_21_175_middle",
        "if(id < 3, 0D, NULL) AS coated_23_10_middle",
    )
    compare_phases(samples_df, str(tmp_path), omit_missing)
    assert [
        line
        for (line,) in sorted(
            collect_rows(spark.read.text(str(get_published_path(spark, tmp_path))))
        )
    ] == [
        "run 1, phase 1 at 300 A, 21.174: t = 4.2426, p = 1.3236e-02",
        "run 1, phase 1 at 300 A, 21.175: no test possible",
        "run 1, phase 1 at 300 A, 23.10: "
        + ("t = 3.0000, p = 2.0483e-01" if omit_missing else "no test possible"),
    ]


def test_warehouse_loads_by_column_name_and_merge_is_atomic_and_idempotent(
    spark, tmp_path
):
    initial_df = spark.createDataFrame(master_rows(1, [70.0, 71.0]), MASTER_SCHEMA)
    assert load_master(initial_df, "rig_temperatures", str(tmp_path / "table")) == (
        1,
        2,
    )
    assert load_master(
        initial_df.select(*initial_df.columns[::-1]), "rig_temperatures"
    ) == (2, 2)
    latest_df = get_latest_samples(spark, "rig_temperatures").select(
        "aa03_temp", "load_id", "n_loads"
    )
    assert sorted(collect_rows(latest_df)) == [(70, 2, 2), (71, 2, 2)]

    updates_df = spark.createDataFrame(
        master_rows(1, [75.0, 76.0], start=1), MASTER_SCHEMA
    )
    failing_df = updates_df.drop("clock").selectExpr(
        "*", "string(raise_error('lost')) AS clock"
    )
    with pytest.raises(Exception, match="lost"):
        merge_master(failing_df, "rig_temperatures", str(tmp_path / "versions"))
    assert spark.table("rig_temperatures").count() == 4

    merge_master(updates_df, "rig_temperatures", str(tmp_path / "versions"))
    merged_rows = sorted(collect_rows(spark.table("rig_temperatures")))
    assert [row[2] for row in merged_rows] == [70, 75, 76]
    merge_master(updates_df, "rig_temperatures", str(tmp_path / "versions"))
    assert sorted(collect_rows(spark.table("rig_temperatures"))) == merged_rows
    load_master(initial_df, "rig_temperatures")
    assert spark.table("rig_temperatures").count() == 5


def test_cli_ingests_logs_and_writes_report(spark, tmp_path, capsys):
    write_run_file(
        tmp_path / "logs",
        1,
        make_log_name(1),
        make_log_body([min(70 + n, 170) for n in range(900)]),
    )
    write_run_file(tmp_path / "logs", 1, make_log_name(2), LOG_HEADER)
    main(["ingest", str(tmp_path / "logs"), str(tmp_path / "master")])
    main(["report", str(tmp_path / "master"), "--output", str(tmp_path / "report")])
    main(["list"])
    stdout = capsys.readouterr().out
    assert (
        make_log_name(2) in stdout and "steady_state_report: On each plateau" in stdout
    )
    report_df = spark.read.parquet(str(tmp_path / "report")).select(
        "coating", "last_index", "avg_gap"
    )
    assert sorted(collect_rows(report_df)) == [("AA03", 899, 17.0), ("SE02", 899, 33.0)]
