"""Deduplicate archived file deliveries and restore run folders from the archive."""

import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.file_names import parse_log_start_time
from heatrun.functions.sql import with_columns
from heatrun.rig import FILE_KEY, RUN_COL
from heatrun.settings import get_task_count
from heatrun.sources.log_text import IS_READABLE, parse_bodies
from heatrun.sources.shared import create_workspace, qualify_path
from heatrun.sources.tables import read_raw


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each file, which is the version currently in its run folder."""
    return _deduplicate_by_file(deliveries, "arrived_at DESC, file_id DESC")


def get_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the earliest delivery of each file in the input."""
    return _deduplicate_by_file(deliveries, "arrived_at, file_id")


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse each delivery's body, repartitioning first to balance the work regardless of the archive's layout."""
    return parse_bodies(
        deliveries.repartition(get_task_count(deliveries.sparkSession), "file_id")
    )


def parse_timestamped_logs(deliveries: DataFrame) -> DataFrame:
    """Parse the logs whose file name contains a valid ``started_at`` and return the first readable delivery of each."""
    timestamped_df = with_columns(
        deliveries, {"started_at": parse_log_start_time()}
    ).where("started_at IS NOT NULL")
    return get_first_deliveries(parse_deliveries(timestamped_df).where(IS_READABLE))


def restore_folders(files: DataFrame) -> str:
    """Write archived ``(series_id, file_name, body)`` rows to new run folders on shared storage and return their root.

    Spark's writers generate their own file names, but a restored file must keep its original name. A large file may
    span several rows, which must be consecutive within one partition.
    """
    root = qualify_path(
        files.sparkSession, create_workspace(files.sparkSession, "run-folders")
    )
    # PyArrow uses the s3 scheme for Hadoop's s3a and s3n.
    uri = quote(re.sub(r"\As3[an]:", "s3:", root), safe="/:@")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        temp_path = f"{base_path}/_unpacking-{uuid.uuid4().hex}"
        for (run_id, name), chunks in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(*FILE_KEY),
        ):
            if "/" in name or name in ("", ".", ".."):
                raise ValueError(f"{name!r} is not a base name")
            filesystem.create_dir(folder := f"{base_path}/{RUN_COL}={run_id}")
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.writelines(chunk["body"] for chunk in chunks)
            filesystem.move(temp_path, f"{folder}/{name}")
        yield from ()

    restore_df = files.selectExpr(*FILE_KEY, "binary(body) AS body").mapInArrow(
        write_files, f"{RUN_COL} bigint"
    )
    restore_df.write.format("noop").mode("append").save()
    return root


def restore_log_folders(spark: SparkSession, data_dir: str, name_filter: str) -> str:
    """Restore the latest delivery of each archived file matching the SQL ``name_filter`` and return the root folder."""
    return restore_folders(
        get_latest_deliveries(read_raw(spark, data_dir, "log_files").where(name_filter))
    )


def _deduplicate_by_file(deliveries: DataFrame, order_by: str) -> DataFrame:
    # Spark also applies this rank limit before the shuffle, so a frequently redelivered file does not cause skew.
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(FILE_KEY)} ORDER BY {order_by})"
    )
    return (
        with_columns(deliveries, {"_rank": rank_expr}).where("_rank = 1").drop("_rank")
    )
