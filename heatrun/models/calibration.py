"""Huber regression of one logger's readings on another's (Huber, 1964).

Each iteration needs only a few sums over the rows. It evaluates several candidate lines at once, ranging from
a reweighted least-squares step, which never increases the loss, to a Newton step, which converges quickly.
Runs that fit in one task are solved within that task. Longer runs use the same steps, with Spark aggregating the sums.
"""

from collections.abc import Iterator, Mapping
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame

from heatrun.functions.sql import aggregate, floor_div, with_columns
from heatrun.operators.kernels import Arrays, apply_per_cogroup, apply_per_group
from heatrun.operators.sizing import (
    checkpoint,
    prepare_lookup_table,
    checkpoint_with_metrics,
    materialize_with_metrics,
)
from heatrun.operators.timeline import BLOCK
from heatrun.rig import INDEX_COL, RUN_COL
from heatrun.settings import task_rows

# Residuals larger than this many degrees are penalized linearly instead of quadratically.
HUBER_DELTA = 0.5
MIN_ROWS = 30

_OUTLIER_HESSIAN_WEIGHTS = np.array([1, 0.3, 0.1, 0.03, 0.01, 1e-3, 1e-4, 1e-6])
_CONVERGENCE_TOLERANCE = 1e-8
_COEFFICIENT_COLUMNS = ("gain", "intercept")
_LOSS_STAT_COLUMNS = (
    "loss",
    "pull",
    "pull_x",
    "near",
    "near_x",
    "near_xx",
    "far",
    "far_x",
    "far_xx",
)
_PAIR_KEY = [RUN_COL, "pair_no"]
_FIT_SCHEMA = "n bigint, center double, gain double, intercept double, loss double"


def fit_calibrations(matched: DataFrame, n_pairs: int) -> DataFrame:
    """Fit a line to the matched rows of each run and pair, returning ``n``, ``gain``, ``intercept`` and ``mean_loss``.

    Pairs with fewer than ``MIN_ROWS`` rows, or whose first reading is constant, are excluded.
    """
    rows = with_columns(
        matched, {BLOCK: floor_div(INDEX_COL, task_rows(matched.sparkSession))}
    )
    output_schema = f"pair_no int, low double, high double, {_FIT_SCHEMA}"
    block_fits = checkpoint(
        apply_per_group(
            rows,
            [RUN_COL, BLOCK],
            INDEX_COL,
            partial(_fit_block, n_pairs),
            output_schema,
        )
    )
    fits = aggregate(
        block_fits,
        _PAIR_KEY,
        {
            "n": "sum(n)",
            **{
                name: f"max_by({name}, struct(n, {BLOCK}))"
                for name in ("center", *_COEFFICIENT_COLUMNS)
            },
            "loss": "if(count(1) = 1, max(loss), double('Infinity'))",
            "done": "count(1) = 1",
            "varies": "min(low) < max(high)",
        },
    )
    fits, metrics = checkpoint_with_metrics(
        fits.where(f"varies AND n >= {MIN_ROWS}"), open="count_if(NOT done)"
    )
    iterations = [
        fits,
        *(_refine_fits(fits, rows, block_fits) if metrics["open"] else ()),
    ]
    converged_fits = (
        df.where("done").selectExpr(
            *_PAIR_KEY, "n", *_COEFFICIENT_COLUMNS, "loss / n AS mean_loss"
        )
        for df in iterations
    )
    return reduce(DataFrame.unionByName, converged_fits)


def _refine_fits(
    fits: DataFrame, rows: DataFrame, block_fits: DataFrame
) -> Iterator[DataFrame]:
    """Yield each iteration of the multi-block fits until all converge, starting from each pair's largest block's fit."""
    fits = with_columns(
        fits.where("NOT done"), {"lines": "array(array(gain, intercept))"}
    )
    pair_blocks = block_fits.select(*_PAIR_KEY, BLOCK)
    rows = checkpoint(
        rows.join(
            prepare_lookup_table(pair_blocks.join(fits, _PAIR_KEY, "left_semi")),
            [RUN_COL, BLOCK],
            "left_semi",
        )
    )
    output_schema = "pair_no int, candidate int, " + ", ".join(
        f"{name} double" for name in _LOSS_STAT_COLUMNS
    )
    while True:
        block_stats = apply_per_cogroup(
            rows,
            pair_blocks.join(fits, _PAIR_KEY),
            [RUN_COL, BLOCK],
            INDEX_COL,
            _evaluate_block_candidates,
            output_schema,
        )
        loss_stats = aggregate(
            block_stats,
            [*_PAIR_KEY, "candidate"],
            {f"sum_{name}": f"sum({name})" for name in _LOSS_STAT_COLUMNS},
        )
        updated_fits = apply_per_group(
            loss_stats.join(fits, _PAIR_KEY),
            _PAIR_KEY,
            "candidate",
            _select_best_candidate,
            f"{_FIT_SCHEMA}, done boolean, lines array<array<double>>",
        )
        updated_fits, metrics = materialize_with_metrics(
            updated_fits, open="count_if(NOT done)"
        )
        yield updated_fits
        if not metrics["open"]:
            return
        fits = updated_fits.where("NOT done")


def _fit_block(n_pairs: int, rows: Arrays) -> Mapping:
    fits = []
    for pair_no in range(1, n_pairs + 1):
        x, y = _get_paired_readings(rows, pair_no)
        if len(x):
            center = np.median(x)
            lines = np.array([[1.0, np.median(y - x)]])
            loss = np.inf
            converged = False
            while not converged:
                best_line, loss, converged, lines = _take_newton_step(
                    lines, _compute_loss_stats(x, y, center, lines), center, loss
                )
            fits.append((pair_no, x.min(), x.max(), len(x), center, *best_line, loss))
    column_names = (
        "pair_no",
        "low",
        "high",
        "n",
        "center",
        *_COEFFICIENT_COLUMNS,
        "loss",
    )
    return {name: [fit[i] for fit in fits] for i, name in enumerate(column_names)}


def _evaluate_block_candidates(rows: Arrays, fits: Arrays) -> Mapping:
    results = [
        (pair_no, candidate, *loss_stats)
        for pair_no, center, lines in zip(
            fits["pair_no"], fits["center"], fits["lines"]
        )
        for candidate, loss_stats in enumerate(
            _compute_loss_stats(
                *_get_paired_readings(rows, pair_no), center, np.stack(lines)
            )
        )
    ]
    return {
        name: [row[i] for row in results]
        for i, name in enumerate(("pair_no", "candidate", *_LOSS_STAT_COLUMNS))
    }


def _select_best_candidate(tried: Arrays) -> Mapping:
    loss_stats = np.column_stack([tried[f"sum_{name}"] for name in _LOSS_STAT_COLUMNS])
    (gain, intercept), loss, converged, lines = _take_newton_step(
        np.stack(tried["lines"][0]), loss_stats, tried["center"][0], tried["loss"][0]
    )
    fit = {
        "gain": [gain],
        "intercept": [intercept],
        "loss": [loss],
        "done": [converged],
        "lines": [lines.tolist()],
    }
    return {"n": tried["n"][:1], "center": tried["center"][:1], **fit}


def _get_paired_readings(rows: Arrays, pair_no: int) -> tuple[np.ndarray, np.ndarray]:
    x = rows[f"first_{pair_no}"]
    y = rows[f"second_{pair_no}"]
    valid_mask = ~(np.isnan(x) | np.isnan(y))
    return x[valid_mask], y[valid_mask]


def _compute_loss_stats(
    x: np.ndarray, y: np.ndarray, center: float, lines: np.ndarray
) -> np.ndarray:
    """Compute ``_LOSS_STAT_COLUMNS`` per line: the loss, its negative gradient, and inlier and outlier Hessian terms."""
    residuals = y - (lines[:, :1] * x + lines[:, 1:])
    clipped_residuals = np.clip(residuals, -HUBER_DELTA, HUBER_DELTA)
    is_inlier = clipped_residuals == residuals
    outlier_weights = np.divide(
        clipped_residuals,
        residuals,
        out=np.zeros_like(clipped_residuals),
        where=~is_inlier,
    )
    powers = np.vander(x - center, 3, increasing=True)
    return np.column_stack(
        [
            (clipped_residuals * (residuals - clipped_residuals / 2)).sum(axis=1),
            clipped_residuals @ powers[:, :2],
            is_inlier @ powers,
            outlier_weights @ powers,
        ]
    )


def _take_newton_step(
    lines: np.ndarray, loss_stats: np.ndarray, center: float, previous_loss: float
):
    """Return the best line, its loss, whether the fit has converged, and the next candidate lines."""
    best_idx = int(np.argmin(np.nan_to_num(loss_stats[:, 0], nan=np.inf)))
    loss, neg_grad, neg_grad_x = loss_stats[best_idx, :3]
    weight, weight_x, weight_xx = (
        loss_stats[best_idx, 3:6]
        + _OUTLIER_HESSIAN_WEIGHTS[:, None] * loss_stats[best_idx, 6:]
    ).T
    weighted_sxx = weight_xx - weight_x**2 / weight
    gain_step = np.divide(
        neg_grad_x - neg_grad * weight_x / weight,
        weighted_sxx,
        out=np.zeros_like(weighted_sxx),
        where=weighted_sxx > 0,
    )
    offset_step = (neg_grad - gain_step * weight_x) / weight
    converged = not loss < previous_loss * (1 - _CONVERGENCE_TOLERANCE)
    return (
        lines[best_idx],
        loss,
        converged,
        lines[best_idx]
        + np.column_stack([gain_step, offset_step - gain_step * center]),
    )
