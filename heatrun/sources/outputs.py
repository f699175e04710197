"""Read and write job outputs. All writes use Spark's writers and never overwrite or delete existing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from heatrun.sources.shared import exists, escape_glob, glob_paths

_MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .selectExpr(f"inline(cast(array() AS array<struct<{schema}>>))")
        .limit(0)
    )


def read_if_exists(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns of a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, location):
        return no_rows(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(escape_glob(location))
        .select(*StructType.fromDDL(schema).names)
    )


def append_new_rows(
    df: DataFrame, location: str, keys: Sequence[str] | None = None
) -> None:
    """Idempotently append the rows missing from a Parquet table, matching on ``keys`` or on all columns."""
    if exists(df.sparkSession, location):
        existing_df = df.sparkSession.read.schema(df.schema).parquet(
            escape_glob(location)
        )
        df = (
            df.join(existing_df, list(keys), "left_anti")
            if keys
            else df.subtract(existing_df)
        )
        if df.isEmpty():
            return
    df.write.mode("append").parquet(location)


def write_version(spark: SparkSession, writer: DataFrameWriter, location: str) -> str:
    """Write a new version of an output, such as an export, to the next numbered folder and return its path."""
    versions = glob_paths(spark, location, "version-*")
    version_path = f"{location}/version-{int(max(versions).rpartition('-')[2]) + 1 if versions else 1:08d}"
    writer.option(_MARK_SUCCESS_KEY, True).save(version_path)
    return version_path


def get_latest_version_path(spark: SparkSession, location: str) -> str:
    """Return the latest folder written by :func:`write_version` that has a ``_SUCCESS`` marker."""
    success_markers = glob_paths(spark, location, "version-*/_SUCCESS")
    if not success_markers:
        raise FileNotFoundError(f"Nothing has been published at {location}")
    return max(success_markers).rpartition("/")[0]


def publish(df: DataFrame, location: str) -> DataFrame:
    """Write a DataFrame as a new Parquet version and read it back."""
    spark = df.sparkSession
    version_path = write_version(spark, df.write.format("parquet"), location)
    return spark.read.schema(df.schema).parquet(escape_glob(version_path))
