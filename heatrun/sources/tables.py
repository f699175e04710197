"""Schemas and readers for the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from heatrun.operators.channels import nullify_non_finite
from heatrun.rig import (
    CHANNELS,
    MIDDLE_READINGS,
    OUTDOOR_READINGS,
    PROBES,
    SECOND_LOGGER_CHANNELS,
)


def _build_readings_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} double" for name in columns)


_SAMPLE_KEY_SCHEMA = "series_id bigint, index_sample bigint"
MASTER_SCHEMA = f"{_SAMPLE_KEY_SCHEMA}, {_build_readings_schema(CHANNELS)}, source_file string, clock string"
MASTER_COLUMNS = ("series_id", "index_sample", *CHANNELS, "source_file", "clock")

SCHEMAS = {
    "test_runs": "series_id bigint, folder string, temp_unit string, started_at timestamp_ntz",
    "log_files": "file_id bigint, series_id bigint, file_name string, arrived_at timestamp_ntz, body string",
    "processed_logs": "series_id bigint, ledger_line string",
    "master_logs": MASTER_SCHEMA,
    "warehouse_temps": f"load_id bigint, {MASTER_SCHEMA}, loaded_at timestamp_ntz",
    "compiled_logs": f"{_SAMPLE_KEY_SCHEMA}, time_flex string, {_build_readings_schema(PROBES)}, ambient_flex double",
    "second_logs": f"{_SAMPLE_KEY_SCHEMA}, clock string, {_build_readings_schema(SECOND_LOGGER_CHANNELS)}",
    "indoor_samples": f"{_SAMPLE_KEY_SCHEMA}, clock string, {_build_readings_schema(MIDDLE_READINGS)}",
    "outdoor_samples": f"{_SAMPLE_KEY_SCHEMA}, clock string, {_build_readings_schema(OUTDOOR_READINGS)}",
    "test_phases": "series_id bigint, phase_no int, amps int, first_row bigint, last_row bigint",
    "fault_intervals": "series_id bigint, handling string, channel string, first_row bigint, last_row bigint",
    "workbooks": "series_id bigint, file_name string, body binary",
    "workbook_faults": "series_id bigint, handling string, channel string, first_row bigint, last_row bigint",
    "second_exports": "series_id bigint, file_name string, body string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table exactly as stored."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with NaN and infinite readings replaced by null, as the operators expect."""
    return nullify_non_finite(read_raw(spark, data_dir, name))
