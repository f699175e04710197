"""A catalog table partitioned by run bucket, so that each bucket can be rewritten independently."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.sql import text, with_columns
from heatrun.settings import get_run_bucket_count
from heatrun.sources.outputs import write_version
from heatrun.sources.partitions import BUCKET_COL, hash_bucket
from heatrun.sources.shared import qualify_path

GENERATION = "generation"

_BUCKET_COUNT = "heatrun.runBuckets"


def quote_identifier(table: str) -> str:
    """Wrap a table name in an ``IDENTIFIER`` clause for use in a SQL statement."""
    return f"IDENTIFIER({text(table)})"


@dataclass(frozen=True)
class BucketedTable:
    """An external Parquet table partitioned by ``run_bucket`` and ``generation``, which increments on each rewrite."""

    spark: SparkSession
    name: str
    n_buckets: int

    @classmethod
    def create(cls, spark: SparkSession, name: str, schema: str, location: str) -> Self:
        """Create an empty table. Its bucket count is permanently set to the session's current value."""
        table = cls(spark, name, get_run_bucket_count(spark))
        spark.sql(
            f"CREATE TABLE {quote_identifier(name)} ({schema}, {BUCKET_COL} int, {GENERATION} int) USING parquet "
            f"PARTITIONED BY ({BUCKET_COL}, {GENERATION}) LOCATION {text(qualify_path(spark, location))} "
            f"TBLPROPERTIES ('{_BUCKET_COUNT}' = '{table.n_buckets}')"
        )
        return table

    @classmethod
    def find(cls, spark: SparkSession, name: str) -> Self | None:
        """Return the named table, or None if it does not exist or was not created by :meth:`create`."""
        if not spark.catalog.tableExists(name):
            return None
        properties = dict(
            spark.sql(f"SHOW TBLPROPERTIES {quote_identifier(name)}").collect()
        )
        return (
            cls(spark, name, int(properties[_BUCKET_COUNT]))
            if _BUCKET_COUNT in properties
            else None
        )

    @property
    def bucket(self) -> str:
        """SQL expression for a row's run bucket."""
        return f"int({hash_bucket(self.n_buckets)})"

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct buckets of the rows; at most ``n_buckets``, regardless of the number of runs."""
        return rows.selectExpr(f"collect_set({self.bucket})").first()[0]

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add partition columns for an append to the latest generation, whose partitions have never been dropped."""
        latest_generation = max(
            (generation for _, generation in self._partitions()), default=0
        )
        return with_columns(
            rows, {BUCKET_COL: self.bucket, GENERATION: str(latest_generation)}
        ).hint("rebalance", BUCKET_COL)

    def add_generation(
        self, rows: DataFrame, buckets: Collection[int], versions_dir: str
    ) -> int:
        """Write the given buckets under ``versions_dir`` as a new generation and return its number.

        The data is saved in a single write, and all partitions are registered in a single statement.
        """
        generation = 1 + max(
            (generation for _, generation in self._partitions()), default=0
        )
        rows = with_columns(rows, {BUCKET_COL: self.bucket})
        writer = (
            rows.where(rows[BUCKET_COL].isin(list(buckets)))
            .hint("rebalance", BUCKET_COL)
            .write.partitionBy(BUCKET_COL)
        )
        version_path = write_version(
            self.spark, writer.format("parquet"), qualify_path(self.spark, versions_dir)
        )
        partition_specs = (
            f"{_partition(n, generation)} LOCATION {text(f'{version_path}/{BUCKET_COL}={n}')}"
            for n in buckets
        )
        self.spark.sql(
            f"ALTER TABLE {quote_identifier(self.name)} ADD {' '.join(partition_specs)}"
        )
        return generation

    def drop_before(self, generation: int, buckets: Collection[int]) -> None:
        """Drop the given buckets' partitions older than ``generation`` from the catalog. Data files are not deleted."""
        buckets = set(buckets)
        if stale_specs := [
            _partition(n, gen)
            for n, gen in self._partitions()
            if n in buckets and gen < generation
        ]:
            self.spark.sql(
                f"ALTER TABLE {quote_identifier(self.name)} DROP {', '.join(stale_specs)}"
            )

    def _partitions(self) -> list[tuple[int, ...]]:
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {quote_identifier(self.name)}"
        ).collect()
        return [
            tuple(int(segment.partition("=")[2]) for segment in path.split("/"))
            for (path,) in partition_rows
        ]


def _partition(bucket: int, generation: int) -> str:
    return f"PARTITION ({BUCKET_COL} = {bucket}, {GENERATION} = {generation})"
