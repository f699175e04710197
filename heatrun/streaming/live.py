"""End-to-end streaming pipeline for a live test: ingest incoming logs and refresh the plateau report and charts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatrun.functions.sql import aggregate, floor_div, with_columns
from heatrun.operators.sizing import checkpoint_with_metrics
from heatrun.rig import INDEX_COL, RUN_COL, SAMPLE_KEY
from heatrun.settings import task_rows
from heatrun.sources.master import DAY, MasterStore, day_of
from heatrun.sources.partitions import BUCKET_COL, add_run_bucket
from heatrun.sources.shared import exists, is_non_empty_file, escape_glob
from heatrun.sources.tables import MASTER_COLUMNS, MASTER_SCHEMA
from heatrun.streaming.charts import update_curves
from heatrun.streaming.ingest import ingest_deliveries, watch_folders
from heatrun.streaming.report import ReportRefresh
from heatrun.streaming.runner import (
    POLL_INTERVAL,
    StreamingQueryChain,
    start_file_sink,
    start_foreach_batch,
)

log = logging.getLogger(__name__)

REFRESH_INTERVAL = "5 seconds"


def start_live_report(
    spark: SparkSession,
    master_location: str,
    location: str,
    every: str | None = REFRESH_INTERVAL,
    charts: bool = True,
) -> StreamingQuery:
    """Incrementally refresh the report and charts at ``location`` as any job appends to the master.

    Spark's file source detects new samples, and each affected run is recomputed from the latest point those samples
    cannot have changed. If the master is missing or empty, the query logs a warning and waits for samples.
    """
    master = MasterStore(spark, master_location)
    if master.read().isEmpty():
        log.warning(
            "The master at %s is missing or empty, so there is nothing to show yet",
            master_location,
        )

    def refresh_report(batch_df: DataFrame, batch_id: int) -> None:
        range_exprs = {
            "changed_from": f"min({INDEX_COL})",
            "changed_to": f"max({INDEX_COL})",
        }
        changes_df, metrics = checkpoint_with_metrics(
            aggregate(batch_df if batch_id else master.read(), [RUN_COL], range_exprs)
        )
        if metrics["n"]:
            plan = ReportRefresh.of(master, changes_df, location, batch_id)
            if charts:
                update_curves(plan.tails, changes_df, location, batch_id)
            plan.write_report()

    return start_foreach_batch(
        _read_master_stream(master).select(*SAMPLE_KEY),
        refresh_report,
        location,
        "report",
        every,
    )


def start_master_sink(
    samples: DataFrame, master_location: str, every: str | None = POLL_INTERVAL
) -> StreamingQuery:
    """Write a stream of samples to a master table through Spark's exactly-once file sink."""
    partitioned_df = add_run_bucket(
        with_columns(samples.select(*MASTER_COLUMNS), {DAY: day_of(INDEX_COL)})
    )
    partitioned_df = partitioned_df.repartition(
        BUCKET_COL, F.expr(floor_div(INDEX_COL, task_rows(samples.sparkSession)))
    )
    return start_file_sink(
        partitioned_df, master_location, "samples", every, [BUCKET_COL, DAY]
    )


def follow_samples(
    samples: DataFrame,
    location: str,
    every: str | None = REFRESH_INTERVAL,
    charts: bool = False,
) -> StreamingQueryChain:
    """Write a stream of master rows to ``<location>/master`` and maintain its report under ``location``."""
    master_location = f"{location}/master"
    chain = StreamingQueryChain(every).then(
        lambda: start_master_sink(samples, master_location, every)
    )
    return chain.then(
        lambda: start_live_report(
            samples.sparkSession, master_location, location, every, charts
        )
    )


def follow_tests(
    spark: SparkSession,
    logs: str | DataFrame,
    master_location: str,
    report_location: str,
    every: str | None = POLL_INTERVAL,
    charts: bool = False,
) -> StreamingQueryChain:
    """Continuously update a master and its report from run folders or a stream of deliveries.

    The report catches up from the master, so the job can safely stop between the two stages.
    """
    if isinstance(logs, DataFrame) and logs.isStreaming:
        chain = ingest_deliveries(logs, master_location, every)
    else:
        chain = StreamingQueryChain(every).then(
            lambda: watch_folders(spark, logs, master_location, every)
        )
    return chain.then(
        lambda: start_live_report(
            spark, master_location, report_location, every, charts
        )
    )


def _read_master_stream(master: MasterStore) -> DataFrame:
    spark = master.spark
    samples_path = master.table("samples")
    if exists(spark, samples_path):
        return spark.readStream.schema(
            f"{MASTER_SCHEMA}, {BUCKET_COL} int, {DAY} int"
        ).parquet(escape_glob(samples_path))
    reader = spark.readStream.schema(MASTER_SCHEMA)
    is_single_file = is_non_empty_file(spark, master.location)
    if master.initial_paths() and not is_single_file:
        return reader.parquet(escape_glob(master.location))
    # The file source needs a glob pattern to read a single file or a directory that does not exist yet.
    parent, _, name = (master.location if is_single_file else samples_path).rpartition(
        "/"
    )
    return reader.parquet(
        f"{escape_glob(parent or '.')}/{{{escape_glob(name)}}}",
        recursiveFileLookup=True,
    )
