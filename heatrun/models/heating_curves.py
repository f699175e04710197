"""Fit the curve ``final - (final - start) * exp(-t / tau)`` to each heat-up."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame

from heatrun.functions.sql import aggregate, quote_identifier, quote_identifiers
from heatrun.operators.kernels import Arrays, apply_per_group, repartition_across_cores
from heatrun.operators.spikes import MIN_HEAT_UP_ROWS, flag_climbs, heat_up_track
from heatrun.operators.stretches import mark_stretches
from heatrun.operators.timeline import POSITION, Timeline

# Plausible range for a conductor's time constant, in rows.
TAU_RANGE = (5.0, 2000.0)

# After this many rows, exp(-t / tau) is below double precision for every allowed tau.
_SATURATION_ROWS = int(40 * TAU_RANGE[1])
_GRID_POINTS = 33
_GRID_REFINEMENTS = 8


def fit_heating_curves(timeline: Timeline, channel: str) -> DataFrame:
    """Return ``first_index``, ``n_rows``, ``start_temp``, ``final_temp``, ``tau`` and ``rmse`` for each heat-up.

    Every candidate curve is flat after ``_SATURATION_ROWS`` rows, so Spark aggregates all later readings into
    one weighted point with their mean and variance. This bounds the input size of each fit without changing it.
    """
    stretches = mark_stretches(
        flag_climbs(timeline, [channel]), {channel: heat_up_track(channel)}
    )
    readings_agg = f"collect_list(struct({POSITION} AS at, {quote_identifier(timeline.order)} AS index, reading))"
    fragments = stretches.fragments({"readings": readings_agg}, MIN_HEAT_UP_ROWS).frame
    heat_up_keys = [*timeline.keys, "first_position"]
    readings = fragments.selectExpr(
        *quote_identifiers(heat_up_keys), "inline(readings)"
    )
    points = aggregate(
        readings.selectExpr(
            "*", f"least(at - first_position, {_SATURATION_ROWS}) AS t"
        ),
        [*heat_up_keys, "t"],
        {
            "index": "min(index)",
            "weight": "count(1)",
            "reading": "avg(reading)",
            "scatter": "var_pop(reading)",
        },
    )
    output_schema = "first_index bigint, n_rows bigint, start_temp double, final_temp double, tau double, rmse double"
    fits = apply_per_group(
        repartition_across_cores(points, heat_up_keys),
        heat_up_keys,
        "t",
        _fit_curve,
        output_schema,
    )
    return fits.where(f"n_rows >= {MIN_HEAT_UP_ROWS}").drop("first_position")


def _fit_curve(points: Arrays) -> Mapping:
    """Fit one curve by coarse-to-fine grid search over tau. For a fixed tau, the remaining fit is linear."""
    weights = points["weight"] / points["weight"].sum()
    mean_reading = weights @ points["reading"]
    deviations = points["reading"] - mean_reading
    taus = np.geomspace(*TAU_RANGE, 2 * _GRID_POINTS)
    for _ in range(_GRID_REFINEMENTS):
        decays = np.exp(-points["t"] / taus[:, None])
        mean_decays = decays @ weights
        decays -= mean_decays[:, None]
        amplitudes = (
            decays
            @ (weights * deviations)
            / np.maximum(decays**2 @ weights, np.finfo(float).tiny)
        )
        mse = (deviations - amplitudes[:, None] * decays) ** 2 @ weights
        best_idx = int(mse.argmin())
        tau = taus[best_idx]
        taus = np.linspace(
            taus[max(best_idx - 1, 0)],
            taus[min(best_idx + 1, len(taus) - 1)],
            _GRID_POINTS,
        )
    final_temp = mean_reading - amplitudes[best_idx] * mean_decays[best_idx]
    return {
        "first_index": points["index"][:1],
        "n_rows": [points["weight"].sum()],
        "start_temp": [final_temp + amplitudes[best_idx]],
        "final_temp": [final_temp],
        "tau": [tau],
        "rmse": [np.sqrt(mse[best_idx] + weights @ points["scatter"])],
    }
