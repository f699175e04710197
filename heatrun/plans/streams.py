"""Queries that replay stored tables through the streaming jobs in micro-batches and return the final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from heatrun.rig import INDEX_COL, RUN_COL
from heatrun.sources.master import MasterStore
from heatrun.sources.outputs import publish
from heatrun.sources.shared import create_workspace
from heatrun.streaming.charts import count_markers, read_charts
from heatrun.streaming.ingest import ingest_deliveries
from heatrun.streaming.live import follow_samples, follow_tests
from heatrun.streaming.loggers import compare_live_loggers, read_comparison
from heatrun.streaming.report import read_report
from heatrun.streaming.runner import ARRIVAL_MICROS_EXPR, replay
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

# Replay orderings: by arrival time, with some late rows, or with each run shifted earlier or later.
_DELIVERIES = {"log_files": ARRIVAL_MICROS_EXPR}
_SOME_LATE = f"double({INDEX_COL}) + if(pmod(xxhash64({RUN_COL}, {INDEX_COL}), 1000) = 0, 600, 0)"
_EARLY_OR_LATE = f"double({INDEX_COL}) + pmod(xxhash64({RUN_COL}), 601) - 300"


def stream_ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log files in arrival order and return the resulting master table."""
    return MasterStore(
        spark, replay(spark, data_dir, _DELIVERIES, ingest_deliveries)
    ).read()


def stream_logs_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log files through ingestion and live reporting, and return the final steady-state report."""
    report_location = create_workspace(spark, "live-report")
    replay(
        spark,
        data_dir,
        _DELIVERIES,
        partial(follow_tests, spark, report_location=report_location),
    )
    return read_report(spark, report_location)


def stream_window_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures from the streamed logs into ten-minute wall-clock windows, including late data."""
    return read_windows(spark, replay(spark, data_dir, _DELIVERIES, summarise_windows))


def stream_logging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the streamed logs into uninterrupted logging sessions."""
    return read_sessions(spark, replay(spark, data_dir, _DELIVERIES, track_sessions))


def stream_steady_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the steady-state report incrementally from streamed master rows and return the final result."""
    return read_report(
        spark, replay(spark, data_dir, {"master_logs": _SOME_LATE}, follow_samples)
    )


def stream_live_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series and plateau markers of both live charts after streaming all master rows."""
    location = replay(
        spark,
        data_dir,
        {"master_logs": _SOME_LATE},
        partial(follow_samples, charts=True),
    )
    publish(count_markers(spark, location), f"{location}/marker_counts")
    return read_charts(spark, location)


def stream_smoothers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AA03's moving average and exponential moving average over the sample stream."""
    return read_smoothed(
        spark, replay(spark, data_dir, {"master_logs": INDEX_COL}, smooth_samples)
    )


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each temperature spike on any probe in the sample stream."""
    return read_alerts(
        spark, replay(spark, data_dir, {"compiled_logs": INDEX_COL}, alert_on_spikes)
    )


def stream_logger_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two loggers' streams minute by minute."""
    order_by_table = {"compiled_logs": INDEX_COL, "second_logs": _EARLY_OR_LATE}
    return read_comparison(
        spark, replay(spark, data_dir, order_by_table, compare_live_loggers)
    )
