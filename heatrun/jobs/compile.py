"""Compile a run's legacy log files into one wide table."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatrun.functions.file_names import LEGACY_LOG_SUFFIX
from heatrun.functions.sql import (
    aggregate,
    with_columns_evaluated_once,
    text,
    with_columns,
)
from heatrun.operators.logs import line_offsets
from heatrun.operators.sizing import (
    skew_safe_join,
    checkpoint,
    hash_salt,
    checkpoint_with_metrics,
)
from heatrun.rig import FILE_KEY, INDEX_COL, RUN_COL
from heatrun.settings import block_rows, get_task_count
from heatrun.sources.folders import read_files
from heatrun.sources.log_text import IS_READABLE, explode_data_lines, parse_bodies
from heatrun.sources.outputs import write_version

log = logging.getLogger(__name__)

# Appended to the first logger's column names to distinguish them from the second logger's.
COLUMN_SUFFIX = "_flex"
# Matches a compiled table's files: part files from Spark's text writer, or externally produced CSV.
COMPILED_FILE_GLOB = "{part-*.txt,*.csv}"

# Spark numbers its part files with five digits.
_MAX_PART_FILES = 49_000
_NEEDS_QUOTES_PATTERN = text(r'[",\r\n]')
# A row with a single empty cell must not be written as a blank line, which readers skip.
_EMPTY_CELL = text('""')


def compile_folders(
    spark: SparkSession, folders: str | DataFrame, output_path: str
) -> DataFrame:
    """Compile each run's readable legacy logs and publish them as wide CSV, replacing any previous output.

    Files are concatenated in name order, and columns are unioned by header name. Schemas differ between runs, so
    the result has one row per line with the arrays ``columns`` and ``cells``. Nothing is published
    unless the compiled line count matches that of the source files.
    """
    parsed_df = parse_bodies(read_files(spark, folders, f"*{LEGACY_LOG_SUFFIX}")).where(
        IS_READABLE
    )
    files_df, input_metrics = checkpoint_with_metrics(
        parsed_df, lines="coalesce(sum(n_rows), 0)"
    )
    layouts_df = checkpoint(_build_run_layouts(files_df))
    compiled_df, output_metrics = checkpoint_with_metrics(
        _align_to_layouts(files_df, layouts_df, input_metrics["n"]),
        longest=f"coalesce(max({INDEX_COL}), 0) + 1",
    )
    if output_metrics["n"] != input_metrics["lines"]:
        raise RuntimeError(
            f"Compiled {output_metrics['n']} lines, but the files hold {input_metrics['lines']}"
        )
    writer = (
        _build_csv_lines(compiled_df, layouts_df, output_metrics["longest"])
        .write.format("text")
        .partitionBy(RUN_COL)
    )
    log.info(
        "Compiled %d lines from %d files into %s",
        output_metrics["n"],
        input_metrics["n"],
        write_version(spark, writer, output_path),
    )
    return compiled_df


def _build_run_layouts(files_df: DataFrame) -> DataFrame:
    """Return each run's header ``names`` in order of first appearance, and the suffixed names as ``columns``."""
    names_df = files_df.selectExpr(*FILE_KEY, "posexplode(header) AS (_column, name)")
    first_seen_df = aggregate(
        names_df, [RUN_COL, "name"], {"place": "min(struct(file_name, _column))"}
    )
    layouts_df = aggregate(
        first_seen_df,
        [RUN_COL],
        {"names": "sort_array(collect_list(struct(place, name))).name"},
    )
    return with_columns(
        layouts_df,
        {"columns": f"transform(names, name -> concat(name, {text(COLUMN_SUFFIX)}))"},
    )


def _align_to_layouts(
    files_df: DataFrame, layouts_df: DataFrame, n_files: int
) -> DataFrame:
    """Index each run's lines and align their cells with the run's columns."""
    file_layouts_df = skew_safe_join(
        line_offsets(files_df, n_files),
        layouts_df,
        [RUN_COL],
        salt=hash_salt("file_name"),
    )

    mapped_df = with_columns_evaluated_once(
        files_df.join(file_layouts_df, list(FILE_KEY)),
        {"_sources": "transform(names, name -> int(array_position(header, name) - 1))"},
    )
    return explode_data_lines(
        mapped_df, [*FILE_KEY, "lines_before", "columns", "_sources"]
    ).selectExpr(
        RUN_COL,
        f"lines_before + line_no - 1 AS {INDEX_COL}",
        "file_name AS source_file",
        "columns",
        "transform(_sources, source -> nullif(get(cells, source), '')) AS cells",
    )


def _build_csv_lines(
    compiled_df: DataFrame, layouts_df: DataFrame, max_run_rows: int
) -> DataFrame:
    """Build each run's CSV lines, partitioned into part files of bounded size that each start with the header.

    A run's parts get increasing partition ids. Spark names files by partition id, so they sort in line order.
    """
    spark = compiled_df.sparkSession
    rows_per_part = max(block_rows(spark), math.ceil(max_run_rows / _MAX_PART_FILES))
    n_start_ids = min(get_task_count(spark), _MAX_PART_FILES)
    line_expr = f"coalesce(nullif({_format_csv_line('cells')}, ''), {_EMPTY_CELL})"
    part_boundaries_df = compiled_df.where(
        f"{INDEX_COL} > 0 AND {INDEX_COL} % {rows_per_part} = 0"
    ).select(RUN_COL, INDEX_COL, "columns")
    headers_df = part_boundaries_df.union(
        layouts_df.selectExpr(RUN_COL, "0L", "columns")
    )
    lines_df = compiled_df.selectExpr(
        RUN_COL, INDEX_COL, "true AS is_data", f"{line_expr} AS line"
    )
    lines_df = lines_df.union(
        headers_df.selectExpr(RUN_COL, INDEX_COL, "false", _format_csv_line("columns"))
    )
    partition_id = F.expr(
        f"int(pmod(xxhash64({RUN_COL}), {n_start_ids}) + {INDEX_COL} div {rows_per_part})"
    )
    lines_df = lines_df.repartitionById(
        n_start_ids + max_run_rows // rows_per_part, partition_id
    )
    return lines_df.sortWithinPartitions(RUN_COL, INDEX_COL, "is_data").select(
        RUN_COL, "line"
    )


def _format_csv_line(cells: str) -> str:
    quoted = """concat('"', replace(cell, '"', '""'), '"')"""
    return f"array_join(transform({cells}, cell -> if(cell RLIKE {_NEEDS_QUOTES_PATTERN}, {quoted}, cell)), ',', '')"
