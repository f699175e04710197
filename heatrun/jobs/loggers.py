"""Compare the readings of two loggers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.sql import aggregate, text
from heatrun.jobs.compile import COMPILED_FILE_GLOB
from heatrun.operators.alignment import mean_absolute_differences, pair_by_position
from heatrun.operators.logs import line_offsets
from heatrun.operators.sizing import checkpoint, checkpoint_with_metrics
from heatrun.rig import FILE_KEY, RUN_COL
from heatrun.sources.folders import read_files
from heatrun.sources.log_text import (
    IS_READABLE,
    explode_data_lines,
    parse_finite_number,
    parse_bodies,
)
from heatrun.sources.outputs import publish, write_version

log = logging.getLogger(__name__)

_QUOTED_PATTERN = text(r'(?s)\A".*"\z')


def compare_loggers(
    first_df: DataFrame, second_df: DataFrame, output_path: str
) -> DataFrame:
    """Return the mean absolute difference per run and channel pair, and publish it as CSV, replacing prior output."""
    return _publish_comparison(
        mean_absolute_differences(
            first_df, second_df, pair_by_position(first_df, second_df)
        ),
        [RUN_COL],
        output_path,
    )


def compare_logger_files(
    spark: SparkSession,
    compiled_folders: str | DataFrame,
    export_folders: str | DataFrame,
    output_path: str,
) -> DataFrame:
    """Compare each run's compiled CSV with each of the second logger's exports, and publish the result as CSV.

    Lines, and the columns after the clock, are matched by position. The result has one row per export and column pair,
    labelled with both headers. Unreadable files and exports without a compiled table are listed in ``_problems`` under
    ``output_path``. One unreadable part file invalidates its compiled table, because it would shift every later line.
    """
    parts_df, metrics = checkpoint_with_metrics(
        parse_bodies(read_files(spark, compiled_folders, COMPILED_FILE_GLOB))
    )
    unquote_lambda = f"""name -> if(name RLIKE {_QUOTED_PATTERN}, replace(substr(name, 2, length(name) - 2), '""', '"'), name)"""
    table_aggs = {
        "names": f"transform(min_by(header, file_name), {unquote_lambda})",
        "whole": f"bool_and({IS_READABLE})",
    }
    valid_tables_df = aggregate(parts_df, [RUN_COL], table_aggs).where("whole")
    exports_df = checkpoint(parse_bodies(read_files(spark, export_folders)))
    headers_df = exports_df.drop("lines").join(valid_tables_df, RUN_COL, "left")

    problems_df = parts_df.selectExpr("'compiled' AS side", *FILE_KEY, "problem").union(
        headers_df.selectExpr(
            "'export'",
            *FILE_KEY,
            "coalesce(problem, if(whole, NULL, 'no_compiled_table'))",
        )
    )
    if n_problems := publish(
        problems_df.where(f"NOT {IS_READABLE}"), f"{output_path}/_problems"
    ).count():
        log.warning(
            "%d files could not be compared; see %s/_problems", n_problems, output_path
        )

    compiled_df = explode_data_lines(
        parts_df.join(line_offsets(parts_df, metrics["n"]), list(FILE_KEY)),
        [RUN_COL, "lines_before"],
    )
    compiled_df = compiled_df.selectExpr(
        RUN_COL, "lines_before + line_no AS line_no", "cells AS ours"
    )
    abs_diffs = f"posexplode(zip_with(ours, cells, (a, b) -> abs({parse_finite_number('b')} - {parse_finite_number('a')}))) AS (pair_no, gap)"
    abs_diffs = (
        explode_data_lines(exports_df.where(IS_READABLE))
        .join(compiled_df, [RUN_COL, "line_no"])
        .selectExpr(*FILE_KEY, abs_diffs)
    )
    stats_df = aggregate(
        abs_diffs,
        [*FILE_KEY, "pair_no"],
        {"n": "count(gap)", "avg_abs_difference": "avg(gap)"},
    )

    labels_expr = "posexplode(zip_with(names, header, (a, b) -> concat(a, ' vs ', b))) AS (pair_no, comparison)"
    pairs_df = (
        headers_df.where(IS_READABLE)
        .selectExpr(*FILE_KEY, labels_expr)
        .where("pair_no > 0 AND comparison IS NOT NULL")
    )
    return _publish_comparison(
        pairs_df.join(stats_df, [*FILE_KEY, "pair_no"], "left").fillna({"n": 0}),
        list(FILE_KEY),
        output_path,
    )


def _publish_comparison(
    comparison_df: DataFrame, sort_keys: list[str], output_path: str
) -> DataFrame:
    comparison_df = checkpoint(comparison_df)
    writer = comparison_df.orderBy(*sort_keys, "pair_no").write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    log.info(
        "The comparison is in %s",
        write_version(comparison_df.sparkSession, writer.format("csv"), output_path),
    )
    return comparison_df
