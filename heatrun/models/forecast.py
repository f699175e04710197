"""Forecast the final temperature of a heat-up from its first minute of readings."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from heatrun.functions.readings import finite_or_null
from heatrun.functions.sql import (
    aggregate,
    double,
    quote_identifier,
    quote_identifiers,
    with_columns,
)
from heatrun.models.folds import FOLD_EXPR, N_FOLDS, to_sql_array
from heatrun.operators.sizing import checkpoint
from heatrun.operators.spikes import MIN_HEAT_UP_ROWS, find_heat_ups, nth_reading
from heatrun.operators.stretches import last
from heatrun.operators.timeline import Timeline

# The temperature at the end of each third of the minute is the median of this many readings, to be robust to spikes.
_LEVEL_WINDOW_ROWS = 3
_N_FEATURES = 3
_RIDGE_PENALTY = 1e-3
# Iteratively reweighted least squares minimizes absolute error for residuals above the threshold (in degrees).
_N_FIT_ITERATIONS = 4
_SMALL_RESIDUAL_THRESHOLD = 0.5


def forecast_settled_temperatures(timeline: Timeline, channel: str) -> DataFrame:
    """Return each heat-up's ``early_temp`` after one minute, its final ``settled_temp``, and the ``predicted`` value.

    The remaining rise is regressed on the temperature increase in the second and last thirds of the
    minute, which together capture the load and the time constant. Rows with a null reading are
    ignored, so a dropout neither ends nor splits a heat-up.
    """
    timeline = replace(
        timeline,
        samples=timeline.samples.where(f"{quote_identifier(channel)} IS NOT NULL"),
    )
    heat_ups = checkpoint(_build_heat_up_features(timeline, channel))
    coefficients = None
    for _ in range(_N_FIT_ITERATIONS):
        coefficients = _cross_fit(heat_ups, coefficients)
    prediction_expr = f"early_temp + {_predicted_rise_expr([f'{to_sql_array(column)}[fold]' for column in coefficients.T])}"
    forecasts = with_columns(heat_ups, {"predicted": prediction_expr})
    return with_columns(
        forecasts, {"predicted": f"coalesce({finite_or_null('predicted')}, early_temp)"}
    ).drop("x", "fold")


def _build_heat_up_features(timeline: Timeline, channel: str) -> DataFrame:
    """Return the heat-ups with their ``fold`` and feature vector ``x``, which uses only the first minute of readings."""
    windows = [
        [third * MIN_HEAT_UP_ROWS // 3 - offset for offset in range(_LEVEL_WINDOW_ROWS)]
        for third in (1, 2, 3)
    ]
    measures = {
        **{f"reading_{n}": nth_reading(n) for window in windows for n in window},
        "settled_temp": last("reading"),
    }
    heat_ups = find_heat_ups(timeline, channel, measures)

    early_median, middle_median, late_median = (
        f"sort_array(array({', '.join(f'reading_{n}' for n in window)}))[{_LEVEL_WINDOW_ROWS // 2}]"
        for window in windows
    )
    return heat_ups.frame.selectExpr(
        *quote_identifiers(timeline.keys),
        "first_index",
        f"reading_{MIN_HEAT_UP_ROWS} AS early_temp",
        "settled_temp",
        f"array(1D, {middle_median} - {early_median}, {late_median} - {middle_median}) AS x",
        f"{FOLD_EXPR} AS fold",
    )


def _predicted_rise_expr(coefficients: list[str]) -> str:
    return (
        "("
        + " + ".join(
            f"x[{i}] * {coefficient}" for i, coefficient in enumerate(coefficients)
        )
        + ")"
    )


def _cross_fit(
    heat_ups: DataFrame, previous_coefficients: np.ndarray | None
) -> np.ndarray:
    """Solve for each fold's ridge coefficients, using normal equations aggregated in Spark over the other folds."""
    training_df = heat_ups.selectExpr(
        "x",
        "settled_temp - early_temp AS y",
        f"explode(array_remove(sequence(0, {N_FOLDS - 1}), fold)) AS model",
    )
    weight_expr = "1D"
    if previous_coefficients is not None:
        abs_error_expr = f"abs(y - {_predicted_rise_expr([f'{to_sql_array(column)}[model]' for column in previous_coefficients.T])})"
        weight_expr = (
            f"1 / greatest({abs_error_expr}, {double(_SMALL_RESIDUAL_THRESHOLD)})"
        )
    terms = [*(f"x[{i}]" for i in range(_N_FEATURES)), "y"]
    cross_products = ", ".join(
        f"sum(weight * {row} * {column})" for row in terms[:-1] for column in terms
    )
    sums_df = aggregate(
        with_columns(training_df, {"weight": weight_expr}),
        ["model"],
        {"sums": f"array({cross_products})"},
    )

    normal_equations = np.zeros((N_FOLDS, _N_FEATURES, _N_FEATURES + 1))
    for fold, values in sums_df.collect():
        normal_equations[fold].flat = np.nan_to_num(values, posinf=0.0, neginf=0.0)
    coefficients = (
        np.linalg.pinv(
            normal_equations[:, :, :-1] + _RIDGE_PENALTY * np.eye(_N_FEATURES)
        )
        @ normal_equations[:, :, -1:]
    )
    return coefficients[:, :, 0].round(6)
