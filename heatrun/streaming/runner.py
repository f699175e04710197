"""Helpers for starting streaming jobs and replaying stored tables through them."""

from collections.abc import Callable, Mapping, Sequence
from typing import Self

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from heatrun.functions.sql import with_columns
from heatrun.settings import overridden
from heatrun.sources.shared import (
    STREAM_CHECKPOINT_DIR,
    exists,
    create_workspace,
    get_shared_dir,
)
from heatrun.sources.tables import SCHEMAS, read_raw

POLL_INTERVAL = "30 seconds"
# A delivery's arrival time in epoch microseconds, used as a sort key.
ARRIVAL_MICROS_EXPR = "bigint(cast(arrived_at - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(24, 6)) * 1000000)"

# State is keyed by shard, so this value must not change for an existing checkpoint.
_NUM_STATE_SHARDS = 1024
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingQueryChain:
    """A sequence of streaming queries, each reading the previous one's output, that are awaited and stopped together."""

    def __init__(self, every: str | None):
        self._runs_once, self.queries = every is None, []

    def then(self, start_query: Callable[[], StreamingQuery]) -> Self:
        """Start the next query. Queries with an ``availableNow`` trigger run sequentially."""
        try:
            self.queries.append(start_query())
            if self._runs_once:
                self.queries[-1].awaitTermination()
        except BaseException:
            self.stop()
            raise
        return self

    def awaitTermination(self) -> None:
        """Wait until any query terminates, stop the others, and raise its error if it failed."""
        try:
            while not any(query.awaitTermination(1) for query in self.queries):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop every query."""
        for query in self.queries:
            query.stop()


def group_by_state_shard(stream: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group a stream into shards by a hash of ``keys``. Intended for keys with only a few bytes of state each.

    Spark adds milliseconds of overhead for every group passed to a stateful function, regardless of its size.
    """
    shard_expr = f"pmod(xxhash64({', '.join(f'string({key})' for key in keys)}), {_NUM_STATE_SHARDS})"
    return with_columns(stream, {"shard": shard_expr}).groupBy("shard")


def start_file_sink(
    stream: DataFrame,
    location: str,
    table: str,
    every: str | None,
    partition_cols: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet ``table`` under ``location``. Spark's file sink skips replayed batches."""
    writer = stream.writeStream.format("parquet").option("path", f"{location}/{table}")
    return _start(
        stream.sparkSession, writer.partitionBy(*partition_cols), location, table, every
    )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    location: str,
    table: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch and its ID. It maintains ``table`` under ``location`` and must be idempotent."""
    return _start(
        stream.sparkSession,
        stream.writeStream.foreachBatch(process_batch),
        location,
        table,
        every,
    )


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    location: str,
    table: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or ``availableNow`` if ``None``. State never expires, so it uses RocksDB."""
    checkpoint_location = f"{location}/{STREAM_CHECKPOINT_DIR}/{table}"
    if exists(spark, f"{location}/{table}") and not exists(spark, checkpoint_location):
        raise ValueError(
            f"{location} holds data but no stream checkpoint; give the job a location of its own"
        )
    get_shared_dir(spark)
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    with overridden(spark, _ROCKSDB_STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint_location)
            .trigger(**trigger)
            .start()
        )


def read_stream(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of the input ``table``."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(input_dir)


def replay(
    spark: SparkSession,
    data_dir: str,
    order_exprs: Mapping[str, str],
    job: Callable,
    n_batches: int = 3,
) -> str:
    """Replay whole tables through a streaming job in batches and return the job's output location.

    ``order_exprs`` maps each table to the numeric expression used to split it. The job stops after each batch and
    resumes from its checkpoint for the next. Rows with the same ordering value arrive in the same batch.
    """
    workspace = create_workspace(spark, "replay")
    sources = {table: read_raw(spark, data_dir, table) for table in order_exprs}
    percentiles = ", ".join(
        f"{batch_no / n_batches}D" for batch_no in range(1, n_batches + 1)
    )
    first_table = next(iter(order_exprs))
    upper_bounds = (
        sources[first_table]
        .selectExpr(
            f"percentile_approx({order_exprs[first_table]}, array({percentiles}), 100)"
        )
        .first()[0]
    )
    split_points = sorted(set(upper_bounds or ()))[:-1]
    for lower_bound, upper_bound in zip([None, *split_points], [*split_points, None]):
        for table, source_df in sources.items():
            lower_filter = (
                "true"
                if lower_bound is None
                else f"{order_exprs[table]} > {lower_bound}"
            )
            upper_filter = (
                "true"
                if upper_bound is None
                else f"{order_exprs[table]} <= {upper_bound}"
            )
            source_df.where(f"{lower_filter} AND {upper_filter}").write.mode(
                "append"
            ).parquet(f"{workspace}/{table}")
        streams = (
            read_stream(spark, f"{workspace}/{table}", table) for table in order_exprs
        )
        job(*streams, f"{workspace}/output", every=None).awaitTermination()
    return f"{workspace}/output"
