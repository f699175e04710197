"""Peak detection with height, distance and prominence filters.

Each of the three can depend on arbitrarily distant rows, so none can be computed within a fixed block margin.
"""

import math
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from heatrun.functions.sql import (
    aggregate,
    with_columns_evaluated_once,
    double,
    quote_identifier,
    quote_identifiers,
    with_columns,
)
from heatrun.operators.kernels import Arrays, apply_per_group
from heatrun.operators.ordered import OrderedTable, earlier
from heatrun.operators.sizing import as_table, checkpoint_with_metrics
from heatrun.operators.timeline import BLOCK, IS_OWNED, POSITION, Blocks, Timeline
from heatrun.settings import get_fan_in


class PeakRule(NamedTuple):
    """Minimum height, distance in rows to any higher peak, and prominence of a peak."""

    height: float
    distance: int
    prominence: float


def find_peaks(
    timeline: Timeline, column: str, rule: PeakRule, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return one row per peak with its keys, order column, ``keep`` columns, ``height`` and ``prominence``.

    A peak is a row, or the midpoint of a flat top, with lower values on both sides. In descending order of
    height, each retained peak suppresses the others within the minimum distance. Prominence is the height above
    the higher of the left and right bases, each the minimum before a higher value or the run boundary.
    """
    value_col = quote_identifier(column)
    neighbour_exprs = {
        "_left": f"lag({value_col}) {timeline.in_order}",
        "_right": f"lead({value_col}) {timeline.in_order}",
    }
    blocks = timeline.step(neighbour_exprs, before=1, after=1).blocks()
    passthrough_cols = quote_identifiers([*blocks.keys, timeline.order, *keep])
    signal_df = as_table(
        blocks.owned().selectExpr(
            *passthrough_cols, POSITION, f"{value_col} AS height", *neighbour_exprs
        )
    )

    peaks_df = _filter_by_distance(
        _find_local_maxima(signal_df, blocks, rule.height), blocks, rule.distance
    )
    prominent_df = _compute_prominences(peaks_df, signal_df, blocks).where(
        f"prominence >= {double(rule.prominence)}"
    )
    return signal_df.join(prominent_df, [*blocks.keys, POSITION]).selectExpr(
        *passthrough_cols, "height", "prominence"
    )


def _find_local_maxima(
    signal_df: DataFrame, blocks: Blocks, min_height: float
) -> DataFrame:
    """Find local maxima. A flat top is detected at its last row, which looks up its start position."""
    is_flat_start = "NOT (_left <=> height) AND _right = height"
    is_peak_end = "_left <= height AND _right < height"
    edges_df = signal_df.where(
        f"height >= {double(min_height)} AND (({is_flat_start}) OR ({is_peak_end}))"
    )
    current_row = f"struct({POSITION} AS at, _left < height AS rose)"
    maxima = (
        OrderedTable(edges_df, blocks.keys, [POSITION], blocks.longest)
        .scan(flat=earlier("max", f"if({is_flat_start}, {current_row}, NULL)"))
        .with_columns(top=f"if(_left = height, flat, {current_row})")
        .where(f"{is_peak_end} AND top.rose")
    )
    return maxima.frame.selectExpr(
        *quote_identifiers(blocks.keys),
        f"(top.at + {POSITION}) div 2 AS {POSITION}",
        "height",
    )


def _filter_by_distance(tops: DataFrame, blocks: Blocks, distance: int) -> DataFrame:
    """Apply non-maximum suppression per block, repeating while a result depends on a chain of peaks beyond the margin."""
    margin = max(distance, blocks.size // 4)
    first_block, last_block = (
        f"greatest(0, {POSITION} + {shift}) div {blocks.size}"
        for shift in (-margin, margin)
    )
    overlapping_blocks = f"explode(sequence({first_block}, {last_block}))"
    distance_to_block = f"greatest({BLOCK} * {blocks.size} - {POSITION}, {POSITION} + 1 - ({BLOCK} + 1) * {blocks.size})"
    flag_exprs = {
        IS_OWNED: f"{distance_to_block} <= 0",
        "exposed": f"{distance_to_block} + {distance} - 1 > {margin}",
    }
    peaks_df = with_columns(tops, {"certain": "false"})
    while True:
        replicated_df = with_columns(
            with_columns(peaks_df, {BLOCK: overlapping_blocks}), flag_exprs
        )
        output_schema = f"{POSITION} bigint, height double, certain boolean"
        filtered_df = apply_per_group(
            replicated_df,
            blocks.block_key,
            POSITION,
            partial(_filter_block_by_distance, distance),
            output_schema,
        )
        peaks_df, metrics = checkpoint_with_metrics(
            filtered_df.drop(BLOCK), undecided="count_if(NOT certain)"
        )
        if metrics["undecided"] == 0:
            return peaks_df.drop("certain")


def _filter_block_by_distance(distance: int, tops: Arrays) -> Mapping:
    positions = tops[POSITION]
    starts = np.searchsorted(positions, positions - distance, "right")
    stops = np.searchsorted(positions, positions + distance, "left")
    suppressed = np.zeros(len(positions), bool)
    uncertain = tops["exposed"].copy()
    retained_idx, certain_flags = [], []
    for idx in np.argsort(-tops["height"], kind="stable"):
        if not suppressed[idx]:
            is_certain = tops["certain"][idx] or not uncertain[idx]
            (suppressed if is_certain else uncertain)[starts[idx] : stops[idx]] = True
            if tops[IS_OWNED][idx]:
                retained_idx.append(idx)
                certain_flags.append(bool(is_certain))
    return {
        POSITION: positions[retained_idx],
        "height": tops["height"][retained_idx],
        "certain": certain_flags,
    }


def _compute_prominences(
    peaks_df: DataFrame, signal_df: DataFrame, blocks: Blocks
) -> DataFrame:
    """Compute prominences by searching a min/max segment tree for the nearest higher value on each side of a peak.

    A search ascends while its node has no higher value in the search direction, then descends into the nearest
    child that has one. Each step is one join with a level's nodes, which list a bounded number of children.
    """
    keys = list(blocks.keys)
    fan_in = get_fan_in(signal_df.sparkSession)
    levels, n_nodes = [], blocks.longest
    children_df = signal_df.selectExpr(
        *quote_identifiers(keys),
        f"{POSITION} AS node",
        "height AS high",
        "height AS low",
    )
    while not levels or n_nodes > 1:
        with_parent_df = with_columns(
            children_df, {"slot": "node", "node": f"node div {fan_in}"}
        )
        agg_exprs = {
            "children": "collect_list(struct(slot, high, low))",
            "high": "max(high)",
            "low": "min(low)",
        }
        children_df = as_table(aggregate(with_parent_df, [*keys, "node"], agg_exprs))
        levels.append(
            children_df.selectExpr(
                *quote_identifiers(keys), f"{len(levels)} AS level", "node", "children"
            )
        )
        n_nodes = math.ceil(n_nodes / fan_in)

    searches_df = peaks_df.selectExpr(
        "*",
        "explode(array(-1, 1)) AS side",
        "0 AS level",
        f"{POSITION} div {fan_in} AS node",
        f"{POSITION} AS origin",
        "height AS base",
    )
    for nodes_df in [*levels, *reversed(levels[:-1])]:
        searches_df = _advance_search_one_level(
            searches_df.join(nodes_df, [*keys, "level", "node"], "left"), fan_in
        )
    return aggregate(
        searches_df, [*keys, POSITION], {"prominence": "min(height - base)"}
    )


def _advance_search_one_level(searches_df: DataFrame, fan_in: int) -> DataFrame:
    """Advance the searches that matched a node. Multiplying a slot by ``side`` orders both directions ascending."""
    is_ahead = "(origin IS NULL OR side * c.slot > side * origin)"
    nearest_higher_slot = f"array_min(transform(children, c -> if({is_ahead} AND c.high > height, side * c.slot, NULL)))"
    traversed_min = f"array_min(transform(children, c -> if({is_ahead} AND (wall IS NULL OR side * c.slot < wall), c.low, NULL)))"

    def transition_expr(
        if_unmatched: str, if_ascending: str, if_descending: str
    ) -> str:
        return f"CASE WHEN children IS NULL THEN {if_unmatched} WHEN wall IS NULL THEN {if_ascending} ELSE {if_descending} END"

    return with_columns(
        with_columns_evaluated_once(searches_df, {"wall": nearest_higher_slot}),
        {
            "base": f"least(base, {traversed_min})",
            "level": transition_expr("level", "level + 1", "level - 1"),
            "node": transition_expr("node", f"node div {fan_in}", "side * wall"),
            "origin": transition_expr("origin", "node", "NULL"),
        },
    ).drop("children", "wall")
