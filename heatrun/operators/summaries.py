"""Summary statistics with exact quantiles, and paired t-tests."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from heatrun.functions.sql import (
    aggregate,
    double,
    quote_identifier,
    quote_identifiers,
    with_columns,
)
from heatrun.functions.statistics import (
    flush_tiny_p_value,
    t_statistic,
    two_sided_p_value,
)
from heatrun.operators.ordered import OrderedTable, earlier, scan_group
from heatrun.operators.timeline import Timeline

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def count_values(
    df: DataFrame, keys: Sequence[str], column: str, **extra_aggs: str
) -> DataFrame:
    """Return the count (``copies``) and any extra aggregates per group and distinct ``value``, including null."""
    return aggregate(
        with_columns(df, {"value": quote_identifier(column)}),
        [*keys, "value"],
        {"copies": "count(1)", **extra_aggs},
    )


def describe_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    **extra_aggs: str,
) -> DataFrame:
    """Compute summary statistics per group from the output of :func:`count_values`.

    Returns ``n``, ``n_missing``, ``mean``, sample ``std``, ``min``, ``max`` and the requested quantiles.
    Quantiles are exact and linearly interpolated. Spark's ``percentile`` would hold a group's
    values in one buffer; ranking the value counts scales to groups of any size.
    """
    ranked = (
        OrderedTable(counts_df, keys, ["value"])
        .with_columns(_weight="if(value IS NULL, 0, copies)")
        .scan(
            _below=earlier("sum", "_weight"),
            _n=scan_group("sum", "_weight"),
            _sum=scan_group("sum", "_weight * value"),
        )
        .with_columns(_mean="try_divide(_sum, _n)")
    )

    def quantile_expr(probability: float) -> str:
        lower, upper = (
            f"max(if(_below <= {round_func}((_n - 1) * {double(probability)}), value, NULL))"
            for round_func in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * pmod((max(_n) - 1) * {double(probability)}, 1D)"

    stat_exprs = {
        "n": "max(_n)",
        "n_missing": "sum(copies - _weight)",
        "mean": "max(_mean)",
        "std": "if(max(_n) > 1, sqrt(try_divide(sum(_weight * pow(value - _mean, 2)), max(_n) - 1)), NULL)",
        "min": "min(value)",
        "max": "max(value)",
    }
    return aggregate(
        ranked.frame,
        keys,
        {
            **stat_exprs,
            **{name: quantile_expr(q) for name, q in quantiles.items()},
            **extra_aggs,
        },
    )


def describe(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the :func:`describe_counts` statistics for a column, including its quartiles."""
    return describe_counts(count_values(df, keys, column), keys, QUARTILES)


def with_paired_t_test(stats_df: DataFrame, omit_missing: bool = False) -> DataFrame:
    """Add ``t_stat`` and the two-sided ``p_value`` to the summary statistics of paired differences.

    Both are null if the differences are constant or, unless ``omit_missing`` is set, if any is missing.
    Consecutive one-second samples are strongly autocorrelated, so this test overstates significance;
    :func:`serial_t_test` corrects for that.
    """
    is_testable = "n >= 2 AND `min` < `max`" + (
        "" if omit_missing else " AND n_missing = 0"
    )
    result_df = with_columns(
        stats_df,
        {"t_stat": f"if({is_testable}, {t_statistic('mean', 'std', 'n')}, NULL)"},
    )
    result_df = with_columns(
        result_df, {"p_value": two_sided_p_value("t_stat", "n - 1")}
    )
    return with_columns(result_df, {"p_value": flush_tiny_p_value("p_value")})


def serial_t_test(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Run a t-test on each group's non-null values, adjusting the sample size for lag-1 autocorrelation ``rho``.

    Groups with fewer than three values, or with constant values, are dropped.
    """
    value_col = quote_identifier(column)
    timeline = Timeline(df.where(f"{value_col} IS NOT NULL"), keys)
    lagged_df = timeline.step(
        {"previous": f"lag({value_col}) {timeline.in_order}"}, before=1
    ).to_frame()
    moments_df = aggregate(
        lagged_df,
        keys,
        {
            "n": "count(1)",
            "mean": f"avg({value_col})",
            "variance": f"var_samp({value_col})",
            "varies": f"min({value_col}) < max({value_col})",
            "covariance": f"covar_pop({value_col}, previous)",
            "mean_of_later": f"regr_avgy({value_col}, previous)",
            "mean_of_earlier": "avg(previous)",
        },
    ).where("n >= 3 AND varies")
    # The covariance is centred on the lagged pairs' own means; the second term re-centres it on the overall mean.
    rho_expr = "try_divide(covariance + (mean_of_later - mean) * (mean_of_earlier - mean), variance)"
    result_df = with_columns(moments_df, {"rho": rho_expr})
    result_df = with_columns(
        result_df,
        {"n_effective": "n * (1 - greatest(rho, 0)) / (1 + greatest(rho, 0))"},
    )
    return result_df.selectExpr(
        *quote_identifiers(keys),
        "n",
        "mean",
        "rho",
        "n_effective",
        f"{t_statistic('mean', 'sqrt(variance)', 'n')} AS t_plain",
        f"{t_statistic('mean', 'sqrt(variance)', 'n_effective')} AS t_adjusted",
    )
