"""Checkpointing with observed metrics, and join strategy selection based on row counts."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from heatrun.functions.sql import quote_identifiers, with_columns
from heatrun.settings import broadcast_rows, get_task_count
from heatrun.sources.shared import create_workspace, get_shared_dir

_MIN_ROWS_PER_TASK = 4_000
_MAX_ROWS_PER_TASK = 10_000_000
_N_SALT_VALUES = 4096


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    # Assign new attribute IDs so that the result can be joined back to its source without ambiguity.
    return frame.checkpoint().toDF(*frame.columns)


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame, computing its row count ``n`` and the given aggregate metrics in the same pass."""
    observed_df, observation = _observe_metrics(frame, metrics)
    return checkpoint(observed_df), observation.get


def materialize_with_metrics(
    frame: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`checkpoint_with_metrics`, but backed by Parquet, for the state of iterative jobs with joins.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. Their digit count would grow
    exponentially with each iteration until query planning stalls; a Parquet table reports its actual size.
    """
    observed_df, observation = _observe_metrics(frame, metrics)
    return as_table(observed_df), observation.get


def as_table(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet on shared storage so that each reader scans only the data it needs."""
    path = f"{create_workspace(frame.sparkSession, 'table')}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def spread(frame: DataFrame, n_rows: int, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys`` for compute-intensive work, deriving the partition count from ``n_rows``.

    By default, Spark would size the partitions by bytes and leave most cores idle on narrow rows.
    """
    n_partitions = max(
        min(get_task_count(frame.sparkSession), n_rows // _MIN_ROWS_PER_TASK),
        n_rows // _MAX_ROWS_PER_TASK + 1,
    )
    return frame.repartition(n_partitions, *quote_identifiers(keys))


def broadcast_if_small(frame: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow table if its row bound ``n_rows`` is within the threshold, else hint a sort-merge join."""
    return (
        F.broadcast(frame)
        if n_rows <= broadcast_rows(frame.sparkSession)
        else frame.hint("merge")
    )


def prepare_lookup_table(frame: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and broadcast it if its row count is within the threshold."""
    frame, metrics = checkpoint_with_metrics(frame)
    return broadcast_if_small(frame, metrics["n"])


def hash_salt(value_expr: str) -> str:
    """Build a salt for :func:`skew_safe_join` by hashing an expression that varies within a join key."""
    return f"pmod(xxhash64({value_expr}), {_N_SALT_VALUES})"


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt: str,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow lookup table with few rows per key onto ``df``, whose join keys may be heavily skewed.

    Uses a broadcast join if ``lookup_df`` is small enough, and :func:`salted_join` otherwise.
    """
    lookup_df, metrics = checkpoint_with_metrics(lookup_df)
    if metrics["n"] <= broadcast_rows(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, salt, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt: str,
    how: str = "inner",
) -> DataFrame:
    """Join on the keys and ``salt``, replicating lookup rows per salt value to spread hot keys across tasks."""
    salted_df = with_columns(df, {"_salt": salt})
    replicated_df = (
        salted_df.select(*quote_identifiers(keys), "_salt")
        .distinct()
        .join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _observe_metrics(
    frame: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_cols = (
        F.expr(f"{expr} AS {name}")
        for name, expr in {"n": "count(1)", **metrics}.items()
    )
    return frame.observe(observation, *metric_cols), observation
