"""Warehouse jobs, run against a temporary catalog table seeded with the previous loads."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.file_names import IS_INGEST_CANDIDATE
from heatrun.jobs.warehouse import (
    VALUES,
    append_rows,
    count_load_rows,
    create_warehouse,
    get_latest_samples,
    ingest_and_load,
    load_master,
    merge_master,
)
from heatrun.rig import SAMPLE_KEY
from heatrun.sources.deliveries import restore_log_folders
from heatrun.sources.master import restore_master
from heatrun.sources.shared import create_workspace
from heatrun.sources.tables import MASTER_COLUMNS, read_raw


def warehouse_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the master table as a new load, then count each run's rows in the warehouse."""
    with _temporary_warehouse_copy(spark, data_dir) as table:
        load = load_master(read_raw(spark, data_dir, "master_logs"), table)
        return count_load_rows(spark, table, load.load_id)


def warehouse_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse, deduplicated to the latest row per sample."""
    with _temporary_warehouse_copy(spark, data_dir) as table:
        return get_latest_samples(spark, table)


def warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the master table into the warehouse and return the merged table with each sample's merge outcome."""
    master_df = read_raw(spark, data_dir, "master_logs")
    with _temporary_warehouse_copy(spark, data_dir, bucketed=True) as table:
        merged_df = merge_master(
            master_df, table, create_workspace(spark, "warehouse-versions"), whole=True
        )
    return merged_df.select(*SAMPLE_KEY, *VALUES, "outcome")


def ingest_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending logs, load the samples not yet in the warehouse, and return that load's rows."""
    store = restore_master(spark, data_dir)
    folders = restore_log_folders(spark, data_dir, IS_INGEST_CANDIDATE)
    with _temporary_warehouse_copy(spark, data_dir) as table:
        load = ingest_and_load(spark, folders, store.location, table)
        return (
            spark.table(table)
            .where(f"load_id = {load.load_id}")
            .select(*MASTER_COLUMNS)
        )


@contextmanager
def _temporary_warehouse_copy(
    spark: SparkSession, data_dir: str, bucketed: bool = False
) -> Iterator[str]:
    """Yield the name of a temporary table seeded with the previous loads; the input table is never modified.

    The table is dropped from the catalog on exit. Its data files are kept, so results can still be read.
    """
    table = f"temperatures_{uuid.uuid4().hex}"
    location = create_workspace(spark, "warehouse")
    if bucketed:
        create_warehouse(spark, table, location)
    append_rows(read_raw(spark, data_dir, "warehouse_temps"), table, location)
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE {table}")
