"""Queries that compare two loggers recording the same probes."""

from pyspark.sql import DataFrame, SparkSession

from heatrun.functions.sql import aggregate, with_columns
from heatrun.jobs.loggers import compare_loggers
from heatrun.models.calibration import fit_calibrations
from heatrun.operators.alignment import (
    comparison_label,
    errors_by_shift,
    pair_by_position,
    paired_readings,
    join_loggers,
    warping_costs,
)
from heatrun.operators.channels import blank_faults
from heatrun.rig import INDEX_COL, RUN_COL
from heatrun.sources.shared import create_workspace
from heatrun.sources.tables import read_table

# Last sample index (inclusive) of a run's head slice.
_HEAD_END = 1676
# Maximum start or clock offset between the loggers, in samples, and minimum paired readings to evaluate a shift.
_MAX_OFFSET = 30
_MIN_CELLS = 240


def logger_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute difference between the loggers per run and channel pair."""
    return compare_loggers(
        *_read_logger_tables(spark, data_dir),
        create_workspace(spark, "logger-comparison"),
    )


def logger_agreement_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute difference per channel pair, separately for each run's head and tail slices."""
    first_df, second_df = _read_logger_tables(spark, data_dir)
    pairs = pair_by_position(first_df, second_df)
    readings_df = paired_readings(first_df, second_df, pairs)
    return aggregate(
        with_columns(
            readings_df,
            {"slice_name": f"if({INDEX_COL} <= {_HEAD_END}, 'head', 'tail')"},
        ),
        [RUN_COL, "pair_no", "slice_name"],
        {
            "comparison": comparison_label(pairs),
            "n": "count(1)",
            "avg_abs_difference": "avg(abs(`second` - `first`))",
        },
    )


def logger_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation and the mean and stddev of second minus first, per run and channel pair."""
    first_df, second_df = _read_logger_tables(spark, data_dir)
    has_variance_expr = "min(`first`) < max(`first`) AND min(`second`) < max(`second`)"
    pearson_expr = "try_divide(covar_pop(`first`, `second`), stddev_pop(`first`) * stddev_pop(`second`))"
    return aggregate(
        paired_readings(first_df, second_df, pair_by_position(first_df, second_df)),
        [RUN_COL, "pair_no"],
        {
            "n": "count(1)",
            "correlation": f"if({has_variance_expr}, least(1D, greatest(-1D, {pearson_expr})), NULL)",
            "bias": "avg(`second` - `first`)",
            "spread": "stddev_samp(`second` - `first`)",
        },
    )


def logger_lag_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the second logger's lead or lag in samples, and report the error with and without that shift."""
    first_df, second_df = map(blank_faults, _read_logger_tables(spark, data_dir))
    shift_errors_df = errors_by_shift(
        first_df, second_df, pair_by_position(first_df, second_df), _MAX_OFFSET
    )
    argmin_expr = "min(struct(round(error, 9), abs(shift), shift, n_cells, error))"
    return aggregate(
        shift_errors_df.where(f"n_cells >= {_MIN_CELLS}"),
        [RUN_COL],
        {
            "best_shift": f"{argmin_expr}.shift",
            "n_cells": f"{argmin_expr}.n_cells",
            "best_error": f"{argmin_expr}.error",
            "unshifted_error": "max(if(shift = 0, error, NULL))",
        },
    )


def logger_time_warp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first channel pair's total error with and without dynamic time warping for clock drift."""
    first_df, second_df = map(blank_faults, _read_logger_tables(spark, data_dir))
    return warping_costs(
        paired_readings(first_df, second_df, pair_by_position(first_df, second_df)[:1]),
        _MAX_OFFSET,
    )


def robust_logger_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust gain and offset that map the first logger's readings to the second's."""
    first_df, second_df = _read_logger_tables(spark, data_dir)
    pairs = pair_by_position(first_df, second_df)
    return fit_calibrations(join_loggers(first_df, second_df, pairs), len(pairs))


def _read_logger_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "compiled_logs"), read_table(
        spark, data_dir, "second_logs"
    )
