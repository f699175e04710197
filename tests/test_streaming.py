"""Tests for streaming jobs with late data, restarts and batch replay after a crash."""

import logging
import os
import time
from datetime import datetime

import pytest
from heatrun.jobs.report import build_plateau_report
from heatrun.operators.timeline import Timeline
from heatrun.settings import BLOCK_ROWS_KEY
from heatrun.sources.tables import MASTER_SCHEMA
from heatrun.streaming.live import follow_samples, follow_tests
from heatrun.streaming.loggers import compare_live_loggers, read_comparison
from heatrun.streaming.report import read_report
from heatrun.streaming.runner import read_stream
from heatrun.streaming.signals import (
    alert_on_spikes,
    read_alerts,
    read_smoothed,
    smooth_samples,
)
from heatrun.streaming.wall_clock import (
    read_sessions,
    read_windows,
    summarise_windows,
    track_sessions,
)
from tests.brute_force import basics, signals
from tests.builders import (
    make_log_body,
    make_log_name,
    master_rows,
    write_run_file,
    write_rows,
)
from tests.support import assert_same_rows, collect_rows, session_settings


class MicroBatchFeeder:
    """Feed rows to a streaming job one micro-batch at a time, stopping the job after each batch."""

    def __init__(self, spark, folder, job, *tables, **options):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.tables = tables
        self.options = options
        self.output = str(folder / "output")
        self.batches, self.earlier_files = 0, set()

    def send(self, *rows_per_table):
        for table, rows in zip(self.tables, rows_per_table, strict=True):
            write_rows(self.folder / table / f"{self.batches}.parquet", table, rows)
        self.batches, self.earlier_files = self.batches + 1, set(
            self.folder.rglob("*.parquet")
        )
        self.run()

    def crash_and_resume(self, lose=None):
        """Delete each query's last checkpoint commit and the last write to table ``lose``, if given, then restart."""
        last_batch_id = self.batches - 1
        output_dir = self.folder / "output"
        commit_files = [
            *output_dir.glob(f"**/_checkpoint/*/commits/{last_batch_id}"),
            *output_dir.glob(f"**/commits/.{last_batch_id}.crc"),
        ]
        data_files = (
            set((output_dir / lose).rglob("*.parquet")) - self.earlier_files
            if lose
            else set()
        )
        assert commit_files and bool(data_files) == bool(lose)
        for path in (*commit_files, *data_files):
            path.unlink()
        self.run()

    def run(self):
        streams = (
            read_stream(self.spark, str(self.folder / table), table)
            for table in self.tables
        )
        self.job(*streams, self.output, every=None, **self.options).awaitTermination()


def make_delivery(file_id, file_name, body):
    return file_id, 1, file_name, datetime(2025, 4, 1, 0, file_id), body


def test_new_log_file_updates_live_report(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("logs", "master", "report")]
    for file_index, temperatures in enumerate(
        [[min(70 + n, 170) for n in range(900)], [170] * 100]
    ):
        write_run_file(
            tmp_path / "logs", 1, make_log_name(file_index), make_log_body(temperatures)
        )
        follow_tests(spark, *paths, every=None).awaitTermination()
        assert (
            collect_rows(read_report(spark, paths[2]).select("last_index"))
            == [(899 + 100 * file_index,)] * 2
        )


def test_plateau_is_removed_from_report_when_it_drifts(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, follow_samples, "master_logs")
    feeder.send(master_rows(1, [min(70.0 + n, 170.0) for n in range(900)]))
    assert read_report(spark, feeder.output).count() == 2
    feeder.send(master_rows(1, [170 + n / 100 for n in range(400)], start=900))
    feeder.crash_and_resume(lose="report")
    assert read_report(spark, feeder.output).count() == 0


def test_report_job_runs_without_adaptive_execution(spark, tmp_path):
    conf_overrides = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.ansi.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    feeder = MicroBatchFeeder(spark, tmp_path, follow_samples, "master_logs")
    with session_settings(spark, conf_overrides):
        feeder.send(master_rows(1, [min(70.0 + n, 170.0) for n in range(900)]))
    assert read_report(spark, feeder.output).count() == 2


def test_streaming_report_matches_batch_report_with_new_and_late_samples(
    spark, tmp_path
):
    cycle = [min(70.0 + n, 170.0) for n in range(800)] + [
        max(170.0 - n, 70.0) for n in range(400)
    ]
    rows = master_rows(1, cycle * 4)
    feeder = MicroBatchFeeder(spark, tmp_path, follow_samples, "master_logs")
    sent_rows = []
    for batch in (rows[:1500] + rows[1800:3000], rows[3000:], rows[1500:1800]):
        feeder.send(batch)
        sent_rows += batch
        expected = collect_rows(
            build_plateau_report(spark.createDataFrame(sent_rows, MASTER_SCHEMA))
        )
        assert_same_rows(collect_rows(read_report(spark, feeder.output)), expected)
    assert len(expected) == 8


def test_running_pipeline_reads_master_table_created_after_startup(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    paths = [str(tmp_path / name) for name in ("logs", "master", "report")]
    pipeline = follow_tests(spark, *paths, every="1 second")
    deadline = time.monotonic() + 300
    try:
        body = make_log_body([min(70 + n, 170) for n in range(900)])
        write_run_file(tmp_path, 1, make_log_name(0), body).parent.rename(
            tmp_path / "logs" / "series_id=1"
        )
        while not any(
            "addBatch" in progress.durationMs
            for progress in pipeline.queries[-1].recentProgress
        ):
            assert time.monotonic() < deadline and not any(
                query.awaitTermination(1) for query in pipeline.queries
            )
    finally:
        pipeline.stop()
    assert read_report(spark, paths[2]).count() == 2


def test_averages_resume_after_null_gap_longer_than_state_buffer(spark, tmp_path):
    values = [10.0, 20.0] + [None] * 300 + [90.0, None, 40.0]
    rows = master_rows(1, values)
    feeder = MicroBatchFeeder(
        spark, tmp_path, smooth_samples, "master_logs", alpha=0.01
    )
    feeder.send(rows[:150])
    feeder.send(rows[150:290])
    feeder.crash_and_resume(lose="state")
    feeder.send(rows[290:] + master_rows(1, [5.0], start=-1))
    expected_columns = (
        values,
        basics.rolling(basics.mean, values, 119),
        signals.compute_ema(values, alpha=0.01),
    )
    assert_same_rows(
        collect_rows(read_smoothed(spark, feeder.output)),
        [(1, n, *row) for n, row in enumerate(zip(*expected_columns))],
    )
    assert collect_rows(
        spark.read.parquet(f"{feeder.output}/late/*").select("index_sample", "reading")
    ) == [(-1, 5.0)]


def test_smoothing_does_not_rescan_state_files(spark, tmp_path, monkeypatch):
    rows = master_rows(1, [10.0, 20.0])
    feeder = MicroBatchFeeder(spark, tmp_path, smooth_samples, "master_logs")
    input_files, original_blocks = [], Timeline.blocks
    feeder.send(rows[:1])
    monkeypatch.setattr(
        Timeline,
        "blocks",
        lambda self: input_files.append(self.samples.inputFiles())
        or original_blocks(self),
    )
    feeder.send(rows[1:])
    assert input_files == [[]]
    assert_same_rows(
        collect_rows(read_smoothed(spark, feeder.output)),
        [(1, 0, 10.0, 10.0, 10.0), (1, 1, 20.0, 15.0, 13.0)],
    )


def test_spike_spanning_batches_raises_one_alert(spark, tmp_path):
    rows = [(1, n, None, 20.0 + 10 * (n >= 100), *[20.0] * 8) for n in range(150)]
    feeder = MicroBatchFeeder(spark, tmp_path, alert_on_spikes, "compiled_logs")
    feeder.send(rows[:100])
    feeder.send(rows[100:101])
    feeder.crash_and_resume()
    feeder.send(rows[101:])
    assert collect_rows(read_alerts(spark, feeder.output)) == [
        (1, "aa03_1_1_flex", 100, 30.0, 10.0)
    ]


def test_logger_comparison_joins_samples_in_either_arrival_order(spark, tmp_path):
    first_logger_rows = [(1, n, None, 10.0, *[None] * 8) for n in range(3)]
    second_logger_rows = [(1, n, None, 11.0 + n, *[1.0] * 7) for n in range(4)]
    feeder = MicroBatchFeeder(
        spark, tmp_path, compare_live_loggers, "compiled_logs", "second_logs"
    )
    feeder.send(first_logger_rows[:2], second_logger_rows[1:])
    assert collect_rows(read_comparison(spark, feeder.output)) == [
        (1, 0, 1, 1, 2.0, 2.0)
    ]
    feeder.send(first_logger_rows[2:], second_logger_rows[:1])
    feeder.crash_and_resume()
    feeder.send([(1, 3, None, 10.0, *[None] * 8)], [])
    assert collect_rows(read_comparison(spark, feeder.output)) == [
        (1, 0, 1, 4, 2.5, 4.0)
    ]


def test_late_file_merges_two_sessions(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, track_sessions, "log_files")
    one_minute_log = make_log_body([70] * 60)
    feeder.send(
        [
            make_delivery(1, make_log_name(0), one_minute_log),
            make_delivery(2, make_log_name(4), one_minute_log),
        ]
    )
    assert read_sessions(spark, feeder.output).count() == 2
    feeder.send(
        [
            make_delivery(3, make_log_name(2), one_minute_log),
            make_delivery(4, make_log_name(0), one_minute_log),
        ]
    )
    feeder.crash_and_resume()
    expected = (1, datetime(2025, 3, 30, 1, 0), datetime(2025, 3, 30, 1, 5), 3, 180)
    assert collect_rows(read_sessions(spark, feeder.output)) == [expected]


def test_late_file_updates_its_window(spark, tmp_path):
    feeder = MicroBatchFeeder(spark, tmp_path, summarise_windows, "log_files")
    feeder.send([make_delivery(1, make_log_name(9, 59), make_log_body([70, 71]))])
    feeder.send(
        [
            make_delivery(2, make_log_name(3), make_log_body([80, 90])),
            make_delivery(3, make_log_name(3), make_log_body([1])),
        ]
    )
    feeder.crash_and_resume()
    windows_df = (
        read_windows(spark, feeder.output)
        .where("probe_group = 'AA03'")
        .drop("series_id", "probe_group")
    )
    expected = [
        (datetime(2025, 3, 30, 1, 0), 3, 80, 90),
        (datetime(2025, 3, 30, 1, 10), 1, 71, 71),
    ]
    assert sorted(collect_rows(windows_df)) == expected
