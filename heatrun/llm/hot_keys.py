"""Salted joins for skewed data, where a few hot keys (such as a large duplicate group) may hold most of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatrun.functions.sql import aggregate, with_columns
from heatrun.llm.staging import materialize_with_metrics
from heatrun.settings import task_rows

# Caps the broadcast size. Any key outside the top 10,000 accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    salt: str,
    at_most: int,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df`` (one row per key), salting hot keys to split them into task-sized partitions.

    ``salt`` must vary within a key, and ``at_most`` is an upper bound on the rows per key. If that many rows fit in one
    task, this is a plain join. Otherwise rows are counted per key first, unless ``counts`` provides those counts in
    column ``n``. Only the lookup rows of hot keys are replicated. Null keys never match.
    """
    rows_per_task = task_rows(df.sparkSession)
    if at_most <= rows_per_task:
        return df.join(lookup_df, key, "left")
    counts = aggregate(df, [key], {"n": "count(1)"}) if counts is None else counts
    top_counts = (
        counts.where(f"n > {rows_per_task}")
        .orderBy(F.desc("n"), key)
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys, metrics = materialize_with_metrics(
        top_counts.selectExpr(key, f"ceil(n / {rows_per_task}) AS _n_parts")
    )
    if not metrics["n"]:
        return df.join(lookup_df, key, "left")

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        return with_columns(
            side.join(F.broadcast(hot_keys), key, "left"), {"_part": salt_expr}
        ).drop("_n_parts")

    n_parts = "coalesce(_n_parts, 1)"
    replicated_df = add_salt(lookup_df, f"explode(sequence(0L, {n_parts} - 1))")
    return (
        add_salt(df, f"pmod(xxhash64({salt}), {n_parts})")
        .join(replicated_df, [key, "_part"], "left")
        .drop("_part")
    )
