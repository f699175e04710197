"""Size thresholds, read from the Spark session config so they can be tuned per cluster.

They only affect how work is partitioned, never which rows a result contains.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BLOCK_ROWS_KEY = "spark.heatrun.blockRows"
TASK_ROWS_KEY = "spark.heatrun.taskRows"
BROADCAST_ROWS_KEY = "spark.heatrun.broadcastRows"
FAN_IN_KEY = "spark.heatrun.fanIn"
RUN_BUCKETS_KEY = "spark.heatrun.runBuckets"


def block_rows(spark: SparkSession) -> int:
    """Return the number of rows per block when a long run is split for window functions."""
    return _get_int_setting(spark, BLOCK_ROWS_KEY, default=16_384, least=2)


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group in a single task; larger groups are split."""
    return _get_int_setting(spark, TASK_ROWS_KEY, default=200_000, least=1)


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow lookup table."""
    return _get_int_setting(spark, BROADCAST_ROWS_KEY, default=200_000, least=0)


def get_fan_in(spark: SparkSession) -> int:
    """Return the number of block summaries combined by each node of a merge tree."""
    return _get_int_setting(spark, FAN_IN_KEY, default=512, least=2)


def get_run_bucket_count(spark: SparkSession) -> int:
    """Return the number of run hash buckets for new rows; partitioned writes round it down to a power of two."""
    return _get_int_setting(
        spark,
        RUN_BUCKETS_KEY,
        default=8 if is_local(spark) else get_task_count(spark),
        least=1,
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the parallelism for work that cannot be sized from shuffle statistics, such as opening listed files."""
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A cluster may still add executors. In local mode, more than a few tasks per core only add overhead.
    return max(
        cores,
        min(shuffle_partitions, 4 * cores) if is_local(spark) else shuffle_partitions,
    )


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that Spark's file readers assign to one task."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(setting)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark config values, restoring the originals on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_int_setting(spark: SparkSession, key: str, default: int, least: int) -> int:
    value = int(spark.conf.get(key, str(default)))
    if value < least:
        raise ValueError(f"{key} must be at least {least}, not {value}")
    return value
