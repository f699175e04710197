"""Split rows into contiguous shards of nearly equal size, using a global prefix sum of row sizes in bytes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatrun.functions.sql import (
    aggregate,
    over,
    quote_identifier,
    rows_between,
    with_columns,
)
from heatrun.llm.columns import pack_original_row, unpack_original_row
from heatrun.llm.staging import materialize

_PRECEDING_ROWS = rows_between(None, -1)


def assign_shards(
    docs: DataFrame, n_shards: int, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of ``text`` plus 1), ``shard`` and ``slot``, the zero-based position within the shard.

    Rows are sorted by ``order_by``, with shard boundaries at cumulative sizes that are multiples of ``total / n_shards``.
    A row is assigned by its midpoint, so a shard deviates from the target size by less than the largest row, and may be
    empty next to a row larger than the target. The texts are shuffled once, into sorted range partitions; only the
    per-partition totals are gathered in a single task.

    A null text has size 1. Null keys sort first, and a hash of the text breaks ties. Duplicate texts and rows each get
    a slot. Other columns are preserved unless their names collide with a result column. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    df = pack_original_row(
        docs, {"size": "coalesce(octet_length(text), 0) + 1L", "tie": "xxhash64(text)"}
    )
    sort_keys = [*(f"original.{quote_identifier(name)}" for name in order_by), "tie"]
    sorted_df = (
        df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys).drop("tie")
    )
    # Range partition bounds are sampled, so materialize to keep them stable across readers and retries.
    sorted_df = materialize(
        with_columns(
            sorted_df,
            {"part": "spark_partition_id()", "row": "monotonically_increasing_id()"},
        )
    )

    # Both broadcasts are bounded by configuration: one row per partition, and one row per partition or shard.
    shard_ranges = F.broadcast(
        _pieces(sorted_df.select("part", "row", "size"), n_shards)
    )
    sharded_df = sorted_df.join(shard_ranges, "part").where(
        "row BETWEEN first_row AND last_row"
    )
    return unpack_original_row(
        with_columns(sharded_df, {"slot": "first_slot + row - first_row"}),
        ["size", "shard", "slot"],
    )


def write_shards(
    docs: DataFrame, location: str, n_shards: int, order_by: Sequence[str] = ("doc_id",)
) -> None:
    """Write a new Parquet table partitioned by shard. Multiple tasks write each shard; ``slot`` gives the row order."""
    assign_shards(docs, n_shards, order_by).write.partitionBy("shard").parquet(location)


def _pieces(sizes_df: DataFrame, n_shards: int) -> DataFrame:
    """Return the row range and first slot for each (partition, shard) pair."""
    partition_totals = aggregate(sizes_df, ["part"], {"bytes": "sum(size)"}).selectExpr(
        "part",
        f"coalesce(sum(bytes) {over([], ['part'], _PRECEDING_ROWS)}, 0) AS earlier",
        "sum(bytes) OVER () AS total",
    )
    start_offset = (
        f"earlier + coalesce(sum(size) {over(['part'], ['row'], _PRECEDING_ROWS)}, 0)"
    )
    shard_expr = f"cast(cast(2 * ({start_offset}) + size AS decimal(20, 0)) * {n_shards} div (2 * total) AS int)"
    sharded_df = with_columns(
        sizes_df.join(F.broadcast(partition_totals), "part"), {"shard": shard_expr}
    )
    shard_ranges = aggregate(
        sharded_df, ["part", "shard"], {"first_row": "min(row)", "last_row": "max(row)"}
    )
    first_slot = f"coalesce(sum(last_row - first_row + 1) {over(['shard'], ['part'], _PRECEDING_ROWS)}, 0)"
    return materialize(with_columns(shard_ranges, {"first_slot": first_slot}))
