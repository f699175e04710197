"""Impute dropouts in one channel by regressing it on the other channels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from heatrun.functions.readings import finite_or_null
from heatrun.functions.sql import (
    aggregate,
    double,
    floor_div,
    quote_identifier,
    quote_identifiers,
    with_columns,
)
from heatrun.operators.sizing import skew_safe_join
from heatrun.rig import INDEX_COL, RUN_COL
from heatrun.settings import block_rows

_MIN_TRAINING_ROWS = 30


def estimate_channel(
    samples: DataFrame, target: str, predictors: Sequence[str], training_condition: str
) -> DataFrame:
    """Return the rows with at least one non-null predictor, adding ``predicted``, a finite estimate of ``target``.

    A least-squares line is fitted per run and predictor on the training rows. Each row uses the best-fitting
    line whose predictor is non-null. Runs without enough training rows fall back to lines pooled across all runs.
    """
    label_expr = f"if({training_condition}, {quote_identifier(target)}, NULL)"
    predictors = quote_identifiers(predictors)
    regression_aggs = {}
    for i, x in enumerate(predictors):
        has_enough_rows = f"regr_count({label_expr}, {x}) >= {_MIN_TRAINING_ROWS}"
        # Round to six decimals to mask floating-point differences caused by summation order.
        regression_aggs[f"_slope_{i}"] = (
            f"if({has_enough_rows}, round({finite_or_null(f'regr_slope({label_expr}, {x})')}, 6), NULL)"
        )
        regression_aggs[f"_intercept_{i}"] = (
            f"round({finite_or_null(f'regr_intercept({label_expr}, {x})')}, 6)"
        )
        explained_ss = f"regr_slope({label_expr}, {x}) * regr_sxy({label_expr}, {x})"
        regression_aggs[f"_fit_{i}"] = (
            f"round(try_divide({explained_ss}, regr_syy({label_expr}, {x})), 6)"
        )
    pooled_fit = aggregate(samples, [], regression_aggs).first()

    per_run_estimates, pooled_estimates = [], []
    for i, x in enumerate(predictors):
        estimate = f"_intercept_{i} + _slope_{i} * {x}"
        per_run_estimates.append(
            f"if({estimate} IS NULL, NULL, struct(_fit_{i} AS fit, {estimate} AS y))"
        )
        slope = pooled_fit[f"_slope_{i}"]
        intercept = pooled_fit[f"_intercept_{i}"]
        if slope is not None and intercept is not None:
            pooled_estimates.append(
                finite_or_null(f"({double(intercept)} + {double(slope)} * {x})")
            )

    rows = samples.where(f"coalesce({', '.join(predictors)}) IS NOT NULL")
    rows = skew_safe_join(
        rows,
        aggregate(samples, [RUN_COL], regression_aggs),
        [RUN_COL],
        floor_div(INDEX_COL, block_rows(samples.sparkSession)),
    )
    rows = with_columns(
        rows, {"predicted": f"array_max(array({', '.join(per_run_estimates)})).y"}
    )
    estimates = [finite_or_null("predicted"), *pooled_estimates, *predictors]
    return with_columns(rows, {"predicted": f"coalesce({', '.join(estimates)})"}).drop(
        *regression_aggs
    )
