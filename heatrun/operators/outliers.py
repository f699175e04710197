"""Outlier detection and removal based on deviation from a rolling median."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from heatrun.functions.readings import median_of_sorted
from heatrun.functions.sql import aggregate, double, quote_identifier, quote_identifiers
from heatrun.operators.kernels import Arrays, apply_per_group
from heatrun.operators.rolling import WindowFrame, centered, rolling_median
from heatrun.operators.rolling_arrays import medians
from heatrun.operators.sizing import skew_safe_join, materialize_with_metrics
from heatrun.operators.timeline import BLOCK, IS_OWNED, POSITION, Timeline
from heatrun.rig import INDEX_COL, RUN_COL


class OutlierRule(NamedTuple):
    """A reading is an inlier if it differs from the rolling median over ``frame`` by less than ``threshold``."""

    frame: WindowFrame
    threshold: float


# Ingestion and the studies drop large spikes; the heating-rate analysis masks much smaller ones.
SPIKE_RULE = OutlierRule(centered(20), threshold=5.0)
FINE_RULE = OutlierRule(centered(30), threshold=1.0)

_UNLIMITED = 2**31 - 1


def flag_outliers(
    timeline: Timeline, channels: Sequence[str], rule: OutlierRule
) -> Timeline:
    """Add ``<channel>_median`` and ``<channel>_kept``, which is false for outliers and null readings."""
    flag_exprs = {
        f"{name}_kept": f"coalesce({_is_inlier_expr(name, name + '_median', rule)}, false)"
        for name in channels
    }
    return rolling_median(
        timeline, {f"{name}_median": name for name in channels}, rule.frame
    ).step(flag_exprs)


def nullify_outliers(
    timeline: Timeline, channels: Sequence[str], rule: OutlierRule
) -> Timeline:
    """Replace each channel's outliers with null without dropping any rows."""
    masked_exprs = {
        name: f"if({_is_inlier_expr(name, f'_{name}_median', rule)}, {quote_identifier(name)}, NULL)"
        for name in channels
    }
    return rolling_median(
        timeline, {f"_{name}_median": name for name in channels}, rule.frame
    ).step(masked_exprs)


def drop_outliers(timeline: Timeline, channel: str, rule: OutlierRule) -> DataFrame:
    """Drop rows where ``channel`` is null or an outlier."""
    flagged_df = flag_outliers(timeline, [channel], rule).to_frame()
    return flagged_df.where(quote_identifier(f"{channel}_kept")).drop(
        f"{channel}_median", f"{channel}_kept"
    )


def outlier_count_exprs(channel: str) -> dict[str, str]:
    """Build the ``n_kept``, ``n_outliers`` and ``n_missing`` aggregates over flagged rows; they sum to the row count."""
    reading_col = quote_identifier(channel)
    kept_col = quote_identifier(f"{channel}_kept")
    return {
        "n_kept": f"count_if({kept_col})",
        "n_outliers": f"count_if({reading_col} IS NOT NULL AND NOT {kept_col})",
        "n_missing": f"count_if({reading_col} IS NULL)",
    }


def array_inlier_flags_expr(readings: str, rule: OutlierRule) -> str:
    """Flag each element of an array column (e.g. one file's readings): true if inlier, false if outlier, else null."""
    before, after = rule.frame
    window_expr = f"slice({readings}, greatest(i - {before}, 0) + 1, least(i, {before}) + {after + 1})"
    is_inlier = f"abs(x - {median_of_sorted('sorted')}) < {double(rule.threshold)}"
    flag_expr = f"transform(array(sort_array(array_compact({window_expr}))), sorted -> {is_inlier})[0]"
    return f"transform({readings}, (x, i) -> {flag_expr})"


def array_outlier_count_exprs(inlier_flags: str) -> dict[str, str]:
    """Build ``n_rows`` and the :func:`outlier_count_exprs` counts from an :func:`array_inlier_flags_expr` column."""
    predicates = {
        "n_rows": "true",
        "n_kept": "kept",
        "n_outliers": "NOT kept",
        "n_missing": "kept IS NULL",
    }
    return {
        name: f"bigint(size(filter({inlier_flags}, kept -> {predicate})))"
        for name, predicate in predicates.items()
    }


def remove_outliers_iteratively(
    samples: DataFrame,
    channel: str,
    rule: OutlierRule,
    keys: Sequence[str] = (RUN_COL,),
    sweeps_per_pass: int = 128,
) -> DataFrame:
    """Remove outliers repeatedly until an iteration (a sweep) removes none.

    Returns each non-null ``reading`` with ``sweep``, the number of the sweep that removed it, or null.
    Each sweep propagates block boundary effects one window frame further, so a block with wide margins
    can run many sweeps locally and track how many of them are exact. A run that has not converged
    within those sweeps keeps the exact results and enters another pass; the number of passes is unbounded.
    """
    remaining_df = samples.selectExpr(
        *quote_identifiers(keys),
        INDEX_COL,
        f"{quote_identifier(channel)} AS reading",
        "0 AS _swept",
    )
    remaining_df = remaining_df.where("reading IS NOT NULL")
    margins = WindowFrame(
        rule.frame.before * sweeps_per_pass, rule.frame.after * sweeps_per_pass
    )
    output_schema = (
        f"{INDEX_COL} bigint, reading double, _swept int, _sweep int, _certain int"
    )
    sample_cols = [*quote_identifiers(keys), INDEX_COL, "reading"]
    result_dfs = []
    while True:
        blocks = Timeline(remaining_df, keys).widened(*margins).blocks()
        pass_df, metrics = materialize_with_metrics(
            apply_per_group(
                blocks.rows,
                blocks.block_key,
                POSITION,
                partial(_remove_block_outliers, rule, margins),
                output_schema,
            ),
            at_rest=f"coalesce(max(_sweep), 0) < coalesce(min(_certain), {_UNLIMITED})",
        )
        if metrics["at_rest"]:
            result_dfs.append(
                pass_df.selectExpr(*sample_cols, "_swept + _sweep AS sweep")
            )
            return reduce(DataFrame.unionByName, result_dfs)
        convergence_df = aggregate(
            pass_df,
            keys,
            {
                "_sure": "min(_certain)",
                "_at_rest": "coalesce(max(_sweep), 0) < min(_certain)",
            },
        )
        pass_df = skew_safe_join(pass_df, convergence_df, keys, salt=BLOCK)
        is_final = "_at_rest OR coalesce(_sweep <= _sure, false)"
        result_dfs.append(
            pass_df.where(is_final).selectExpr(*sample_cols, "_swept + _sweep AS sweep")
        )
        remaining_df = pass_df.where(f"NOT ({is_final})").selectExpr(
            *sample_cols, "_swept + _sure AS _swept"
        )


def _is_inlier_expr(reading_col: str, median_col: str, rule: OutlierRule) -> str:
    return f"abs({quote_identifier(reading_col)} - {quote_identifier(median_col)}) < {double(rule.threshold)}"


def _remove_block_outliers(
    rule: OutlierRule, margins: WindowFrame, rows: Arrays
) -> Mapping:
    """Run sweeps on one block while the results for its owned rows are independent of rows beyond its margins."""
    readings = rows["reading"]
    owned_idx = np.flatnonzero(rows[IS_OWNED])
    # Rows whose window frame crosses a truncated edge cannot be classified reliably, so they leave the valid range.
    trim_before = rule.frame.before if rows[POSITION][0] > 0 else 0
    trim_after = (
        rule.frame.after if len(readings) - 1 - owned_idx[-1] >= margins.after else 0
    )
    valid_idx = np.arange(len(readings))
    removal_sweep = np.full(len(readings), np.nan)
    n_exact_sweeps = 0
    while True:
        margin_budgets = (
            (np.sum(valid_idx < owned_idx[0]), trim_before),
            (np.sum(valid_idx > owned_idx[-1]), trim_after),
        )
        sweeps_left = min(
            (int(n_rows) // trim for n_rows, trim in margin_budgets if trim),
            default=_UNLIMITED,
        )
        interior = slice(trim_before, len(valid_idx) - trim_after)
        valid_idx, outlier_mask = (
            valid_idx[interior],
            _is_outlier(readings[valid_idx], rule)[interior],
        )
        if sweeps_left == 0 or not outlier_mask.any():
            break
        n_exact_sweeps += 1
        removal_sweep[valid_idx[outlier_mask]] = n_exact_sweeps
        valid_idx = valid_idx[~outlier_mask]
    passthrough_cols = {
        name: rows[name][owned_idx] for name in (INDEX_COL, "reading", "_swept")
    }
    return {
        **passthrough_cols,
        "_sweep": removal_sweep[owned_idx],
        "_certain": np.full(
            len(owned_idx), min(n_exact_sweeps + sweeps_left, _UNLIMITED)
        ),
    }


def _is_outlier(readings: np.ndarray, rule: OutlierRule) -> np.ndarray:
    return np.abs(readings - medians(readings, rule.frame)) >= rule.threshold
