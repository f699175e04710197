"""Continuous ingestion of incoming logs into the master table."""

import json
import logging
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from heatrun.functions.file_names import IS_INGEST_CANDIDATE, IS_LOG
from heatrun.functions.sql import aggregate, with_columns
from heatrun.jobs.ingest import IngestResult, ingest_folders
from heatrun.operators.logs import ledger_entries, numbered_lines, with_kept_lines
from heatrun.operators.sizing import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
)
from heatrun.rig import FILE_KEY, RUN_COL
from heatrun.sources.folders import FILE_VERSION_COLUMNS, RunFolders
from heatrun.sources.log_text import IS_READABLE
from heatrun.sources.master import MasterStore
from heatrun.sources.shared import (
    STREAM_CHECKPOINT_DIR,
    exists,
    escape_glob,
    glob_paths,
    create_workspace,
)
from heatrun.streaming.arrivals import stream_first_readable_logs
from heatrun.streaming.runner import (
    POLL_INTERVAL,
    StreamingQueryChain,
    group_by_state_shard,
    start_file_sink,
    start_foreach_batch,
)

log = logging.getLogger(__name__)

FULL_SCAN_EVERY_N_POLLS = 20

# Allows for storage clock lag and files that appear after their modification time. Longer delays need a full scan.
_CLOCK_SKEW_TOLERANCE = timedelta(minutes=1)
_FILE_OFFSETS_SCHEMA = f"{RUN_COL} string, file_name string, pass_id bigint, n_kept bigint, first_index bigint"


class FolderWatcher:
    """Ingest run folders incrementally, with a full scan on the first poll and every ``full_scan_every`` polls.

    An incremental poll reads files modified since the previous poll and rejected files that have changed. If there are
    none, it reads neither files nor the ledger. A file that lands with an old timestamp waits for the next full scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: str | DataFrame,
        master: str,
        full_scan_every: int = FULL_SCAN_EVERY_N_POLLS,
    ):
        self._ingest = partial(ingest_folders, spark, folders, master)
        self._sweep_every = full_scan_every
        self._n_polls = 0
        self._bound = None
        self._retries = None

    def poll(self) -> IngestResult:
        """Run the next ingestion pass."""
        started_at = datetime.now(UTC)
        is_full_scan = self._n_polls % self._sweep_every == 0
        list_changed_files = partial(
            RunFolders.changed_since, bound=self._bound, retries=self._retries
        )
        result = self._ingest(
            choose=RunFolders.listing if is_full_scan else list_changed_files
        )
        retries_df = result.files.where(f"{IS_LOG} AND NOT {IS_READABLE}").select(
            *FILE_VERSION_COLUMNS
        )
        if not is_full_scan:
            retries_df = retries_df.union(
                self._retries.join(result.files.select("path"), "path", "left_anti")
            )
        self._n_polls, self._bound, self._retries = (
            self._n_polls + 1,
            started_at - _CLOCK_SKEW_TOLERANCE,
            checkpoint(retries_df),
        )
        return result


def watch_folders(
    spark: SparkSession,
    folders: str | DataFrame,
    master_location: str,
    every: str | None = POLL_INTERVAL,
    full_scan_every: int = FULL_SCAN_EVERY_N_POLLS,
) -> StreamingQuery:
    """Poll the run folders with a :class:`FolderWatcher`.

    Spark's file source reads each path only once, so it would lose a log that is empty when first seen. All progress is
    stored in the master and its ledger, so the job can continue from batch ingestion or a migration, and is restartable.
    """
    watcher = FolderWatcher(spark, folders, master_location, full_scan_every)
    trigger_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start_foreach_batch(
        trigger_stream,
        lambda batch_df, batch_id: watcher.poll(),
        create_workspace(spark, "polls"),
        "polls",
        every,
    )


def ingest_deliveries(
    deliveries: DataFrame, master_location: str, every: str | None = POLL_INTERVAL
) -> StreamingQueryChain:
    """Ingest the first readable delivery of each log exactly once, with an index that continues across batches.

    The first query tracks file names in its state and writes cleaned logs to the master's ``logs`` table through
    Spark's exactly-once file sink. Misnamed and unreadable deliveries are recorded there with their ``problem``. The
    second query tracks each run's next index in its state, using one row count per file, and appends the indexed lines.
    Files are indexed in arrival order, so a late file is appended at the end instead of being dropped.
    """
    spark = deliveries.sparkSession
    store = MasterStore(spark, master_location)
    if glob_paths(spark, master_location, "*") and not exists(
        spark, f"{master_location}/{STREAM_CHECKPOINT_DIR}"
    ):
        raise ValueError(
            f"{master_location} holds data but no stream checkpoint; give the job a location of its own"
        )
    cleaned_df = with_kept_lines(
        stream_first_readable_logs(deliveries.where(IS_INGEST_CANDIDATE)),
        keep=["arrival"],
    )
    cleaned_df = with_columns(
        cleaned_df, {"pass_id": "unix_micros(current_timestamp())"}
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        offsets_df, metrics = checkpoint_with_metrics(batch_df, oldest="min(pass_id)")
        log.info("Batch %d has %d new logs", batch_id, metrics["n"])
        if metrics["n"]:
            logs_df = spark.read.schema(cleaned_df.schema).parquet(
                escape_glob(store.table("logs"))
            )
            logs_df = logs_df.where(f"pass_id >= {metrics['oldest']} AND {IS_READABLE}")
            samples_df = numbered_lines(
                logs_df,
                broadcast_if_small(
                    offsets_df.select(*FILE_KEY, "first_index"), metrics["n"]
                ),
            )
            start_indexes_df = aggregate(
                offsets_df, [RUN_COL], {"from_index": "min(first_index)"}
            )
            store.append(store.missing(samples_df, start_indexes_df), metrics["oldest"])
            entries_df = ledger_entries(
                with_columns(offsets_df, {"pass_id": f"{metrics['oldest']}L"})
            )
            store.add_entries(
                entries_df.join(
                    store.ledger(runs=offsets_df), list(FILE_KEY), "left_anti"
                )
            )

    def start_cleaning_query() -> StreamingQuery:
        return start_file_sink(cleaned_df, master_location, "logs", every, ["pass_id"])

    def start_indexing_query() -> StreamingQuery:
        logs_df = (
            spark.readStream.schema(cleaned_df.schema)
            .parquet(escape_glob(store.table("logs")))
            .where(IS_READABLE)
        )
        # Pass run IDs as strings, since pandas converts integer columns that contain nulls to floats.
        logs_df = with_columns(logs_df, {RUN_COL: f"coalesce(string({RUN_COL}), '')"})
        grouped_counts = group_by_state_shard(
            logs_df.select(*FILE_KEY, "pass_id", "n_kept", "arrival"), [RUN_COL]
        )
        offsets_df = grouped_counts.applyInPandasWithState(
            _assign_file_offsets,
            _FILE_OFFSETS_SCHEMA,
            "next_indexes string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        offsets_df = with_columns(
            offsets_df, {RUN_COL: f"try_cast({RUN_COL} AS bigint)"}
        )
        return start_foreach_batch(
            offsets_df, append_batch, master_location, "samples", every
        )

    return (
        StreamingQueryChain(every).then(start_cleaning_query).then(start_indexing_query)
    )


def _assign_file_offsets(
    shard: tuple, counts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    files_pdf = pd.concat(counts).sort_values(["arrival", "file_name"])
    next_indexes = json.loads(state.get[0]) if state.exists else {}
    first_indexes = []
    for run_id, n_kept in zip(
        files_pdf[RUN_COL].tolist(), files_pdf["n_kept"].tolist()
    ):
        first_indexes.append(next_indexes.get(run_id, 0))
        next_indexes[run_id] = first_indexes[-1] + n_kept
    state.update((json.dumps(next_indexes),))
    yield files_pdf.drop(columns=["arrival", "shard"]).assign(first_index=first_indexes)
