"""Append-only Parquet tables, hash-partitioned by run so that reads of a few runs can prune partitions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.sql import over, with_columns
from heatrun.rig import RUN_COL
from heatrun.settings import overridden, get_run_bucket_count
from heatrun.sources.outputs import no_rows, read_if_exists
from heatrun.sources.shared import escape_glob, glob_paths

BUCKET_COL = "run_bucket"


def hash_bucket(n_buckets: int | str) -> str:
    """Return a SQL expression for a run's 0-based hash bucket out of ``n_buckets``."""
    return f"pmod(xxhash64(bigint({RUN_COL})), {n_buckets})"


# With n buckets, IDs start at n. A run thus has one known bucket for each n, and the setting can change at any time.
_BUCKET_COUNTS = tuple(2**exponent for exponent in range(13))
CANDIDATE_BUCKETS_EXPR = (
    f"explode(transform(array{_BUCKET_COUNTS}, n -> int(n + {hash_bucket('n')})))"
)


def add_run_bucket(df: DataFrame) -> DataFrame:
    """Add the ``run_bucket`` partition column for new rows."""
    configured_count = get_run_bucket_count(df.sparkSession)
    n_buckets = max(n for n in _BUCKET_COUNTS if n <= configured_count)
    return with_columns(
        df, {BUCKET_COL: f"int({n_buckets} + {hash_bucket(n_buckets)})"}
    )


def append_by_run(df: DataFrame, location: str, *extra_partition_cols: str) -> None:
    """Append rows by run bucket, rebalancing to avoid small files. AQE splits skewed buckets across tasks."""
    partition_cols = [BUCKET_COL, *extra_partition_cols]
    # Stateful streaming disables AQE. Without it the hint is ignored and every task writes a file to every bucket.
    with overridden(df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
        add_run_bucket(df).hint("rebalance", *partition_cols).write.mode(
            "append"
        ).partitionBy(partition_cols).parquet(location)


def read_by_run(
    spark: SparkSession, location: str, schema: str, runs: DataFrame | None = None
) -> DataFrame:
    """Read the whole table, or only the rows of ``runs``, in which case only their buckets are listed."""
    if runs is None or not (folders := glob_paths(spark, location, f"{BUCKET_COL}=*")):
        return read_if_exists(spark, location, schema)
    runs = runs.select(RUN_COL).distinct()
    candidate_buckets = set(
        runs.selectExpr(f"{CANDIDATE_BUCKETS_EXPR} AS n")
        .selectExpr("collect_set(n)")
        .first()[0]
    )
    folders = [
        escape_glob(folder)
        for folder in folders
        if int(folder.rpartition("=")[2]) in candidate_buckets
    ]
    if not folders:
        return no_rows(spark, schema)
    return spark.read.schema(schema).parquet(*folders).join(runs, RUN_COL, "left_semi")


@dataclass(frozen=True)
class RevisionTable:
    """A merge-on-read table. Each batch appends its changed rows, and reads return the latest revision of each key.

    A replayed batch reads only the revisions before its own, so it appends the same rows as the first attempt.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: Sequence[str]

    def append(
        self, revision: int, df: DataFrame, superseded: DataFrame | None = None
    ) -> None:
        """Upsert the rows of ``df`` and soft-delete the keys of ``superseded`` that are not in ``df``."""
        df = with_columns(df, {"withdrawn": "false"})
        if superseded is not None:
            df = df.unionByName(
                superseded.selectExpr(*self.keys, "true AS withdrawn"),
                allowMissingColumns=True,
            )
        append_by_run(with_columns(df, {"revision": f"{revision}L"}), self.location)

    def history(self, runs: DataFrame | None = None) -> DataFrame:
        """Return every stored row with its ``revision`` and ``withdrawn`` tombstone flag."""
        return read_by_run(
            self.spark,
            self.location,
            f"{self.schema}, revision bigint, withdrawn boolean",
            runs,
        )

    def current(
        self, runs: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the one preceding revision ``before``, optionally filtered to ``runs``."""
        history_df = self.history(runs).where(
            "true" if before is None else f"revision < {before}"
        )
        return get_latest_revisions(history_df, self.keys)


def get_latest_revisions(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key from :meth:`RevisionTable.history`, omitting keys whose latest row is a tombstone."""
    rank_expr = f"row_number() {over(keys, ['age', 'withdrawn'])}"
    ranked_df = with_columns(
        with_columns(history_df, {"age": "-revision"}), {"place": rank_expr}
    )
    return ranked_df.where("place = 1 AND NOT withdrawn").drop(
        "revision", "withdrawn", "age", "place"
    )
