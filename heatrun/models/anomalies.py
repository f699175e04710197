"""Rank rows by an anomaly score based on robust z-scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from heatrun.functions.readings import finite_or_null, row_mean
from heatrun.functions.sql import (
    aggregate,
    double,
    quote_identifiers,
    text,
    with_columns,
)
from heatrun.operators.ordered import OrderedTable
from heatrun.operators.sizing import checkpoint_with_metrics

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def rank_anomalies(
    df: DataFrame,
    features: Mapping[str, str],
    key_cols: Sequence[str],
    least_spread: float,
) -> DataFrame:
    """Add an anomaly ``score``, its top contributing feature (``main_reason``) and ``rank_no`` (1 is most anomalous).

    The score is the root mean square of the features' robust z-scores. These use the median and
    interquartile range, so outliers do not shift the baseline. Each feature's scale is floored
    at ``least_spread``, and missing features are skipped.
    """
    feature_exprs = {
        f"_{name}": finite_or_null(f"({expr})") for name, expr in features.items()
    }
    features_df, metrics = checkpoint_with_metrics(with_columns(df, feature_exprs))
    quartile_aggs = {
        name: f"percentile_approx({name}, array(0.25, 0.5, 0.75))"
        for name in feature_exprs
    }
    quartiles = aggregate(features_df, [], quartile_aggs).first()

    z_scores = {}
    for name in feature_exprs:
        q1, median, q3 = quartiles[name] or (0.0, 0.0, 0.0)
        z_scores[name] = (
            f"abs({name} - {double(median)}) / {double(max((q3 - q1) / _NORMAL_IQR, least_spread))}"
        )
    reason_structs = ", ".join(
        f"struct(_{name} AS z, {text(name)} AS name)" for name in features
    )
    ranked = (
        OrderedTable(
            with_columns(features_df, z_scores), [], ["_order", *key_cols], metrics["n"]
        )
        .with_columns(
            score=f"coalesce(sqrt({row_mean(f'{name} * {name}' for name in feature_exprs)}), 0D)",
            main_reason=f"array_max(array({reason_structs})).name",
        )
        .with_columns(_order="-score")
        .numbered("rank_no")
    )
    return ranked.frame.select(
        *quote_identifiers(df.columns), "score", "main_reason", "rank_no"
    )
