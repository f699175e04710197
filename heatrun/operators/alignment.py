"""Align and compare two loggers that record the same probes."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame

from heatrun.functions.sql import (
    aggregate,
    floor_div,
    quote_identifier,
    inline_rows,
    text,
    with_columns,
)
from heatrun.operators.channels import reading_columns
from heatrun.operators.kernels import (
    Arrays,
    apply_per_cogroup,
    apply_per_group,
    tree_reduce_blocks,
)
from heatrun.operators.timeline import BLOCK, IS_OWNED, POSITION, Timeline
from heatrun.rig import INDEX_COL, RUN_COL, SAMPLE_KEY
from heatrun.settings import block_rows

ChannelPairs = Sequence[tuple[str, str]]

_PATH_COSTS_SCHEMA = "n bigint, plain_cost double, costs array<double>"


def pair_by_position(first: DataFrame, second: DataFrame) -> ChannelPairs:
    """Pair the two tables' reading columns by position, ignoring any extra columns in the wider table."""
    return list(zip(reading_columns(first), reading_columns(second)))


def join_loggers(
    first: DataFrame, second: DataFrame, pairs: ChannelPairs, how: str = "inner"
) -> DataFrame:
    """Join on run and sample index, ignoring clock times. Pair ``k`` becomes ``first_k`` and ``second_k``."""
    return _select_pair_columns(first, pairs, "first").join(
        _select_pair_columns(second, pairs, "second"), list(SAMPLE_KEY), how
    )


def unpivot_pairs(joined_df: DataFrame, pairs: ChannelPairs) -> DataFrame:
    """Unpivot the output of :func:`join_loggers` into ``pair_no`` and the readings ``first`` and ``second``."""
    pair_numbers = range(1, len(pairs) + 1)
    unpivot_expr = inline_rows(
        {"pair_no": k, "first": f"first_{k}", "second": f"second_{k}"}
        for k in pair_numbers
    )
    return joined_df.selectExpr(*SAMPLE_KEY, "in_first", "in_second", unpivot_expr)


def paired_readings(
    first: DataFrame, second: DataFrame, pairs: ChannelPairs
) -> DataFrame:
    """Return one row per sample and channel pair where both loggers have a non-null reading."""
    readings_df = unpivot_pairs(join_loggers(first, second, pairs), pairs)
    return readings_df.where("`first` IS NOT NULL AND `second` IS NOT NULL")


def comparison_label(pairs: ChannelPairs) -> str:
    """Return a SQL expression that maps ``pair_no`` to the label ``<first column> vs <second column>``."""
    return f"elt(pair_no, {', '.join(text(f'{a} vs {b}') for a, b in pairs)})"


def mean_absolute_differences(
    first: DataFrame, second: DataFrame, pairs: ChannelPairs
) -> DataFrame:
    """Return the compared row count and mean absolute difference per pair, for runs present in both loggers."""
    differences_df = aggregate(
        unpivot_pairs(join_loggers(first, second, pairs, "full"), pairs),
        [RUN_COL, "pair_no"],
        {
            "in_both": "any(in_first) AND any(in_second)",
            "comparison": comparison_label(pairs),
            "n": "count(`second` - `first`)",
            "avg_abs_difference": "avg(abs(`second` - `first`))",
        },
    )
    return differences_df.where("in_both").drop("in_both")


def errors_by_shift(
    first: DataFrame, second: DataFrame, pairs: ChannelPairs, max_shift: int
) -> DataFrame:
    """Return ``n_cells`` compared and their mean absolute ``error`` per run and ``shift`` of the second logger's index.

    To avoid replicating every row per shift, each index block receives an overlapping range of the
    second logger's rows and evaluates all shifts locally.
    """
    block_size = block_rows(first.sparkSession)
    first_block, last_block = (
        floor_div(f"{INDEX_COL} + {shift}", block_size)
        for shift in (-max_shift, max_shift)
    )
    overlapping_blocks_expr = f"explode(sequence({first_block}, {last_block}))"
    partial_sums_df = apply_per_cogroup(
        with_columns(
            _select_pair_columns(first, pairs, "first"),
            {BLOCK: floor_div(INDEX_COL, block_size)},
        ),
        with_columns(
            _select_pair_columns(second, pairs, "second"),
            {BLOCK: overlapping_blocks_expr},
        ),
        [RUN_COL, BLOCK],
        INDEX_COL,
        partial(_sum_shift_errors, len(pairs), max_shift),
        "shift int, n_cells bigint, total double",
    )
    return aggregate(
        partial_sums_df,
        [RUN_COL, "shift"],
        {"n_cells": "sum(n_cells)", "error": "try_divide(sum(total), sum(n_cells))"},
    )


def warping_costs(readings_df: DataFrame, band: int) -> DataFrame:
    """Return each run's dynamic time warping (DTW) cost and unwarped cost for non-null ``first`` and ``second``.

    The path must stay within ``band`` rows of the diagonal (Sakoe and Chiba, 1978). Each block computes the
    minimum cost from every entry to every exit of the band, and a tree reduction combines these matrices.
    """
    blocks = (
        Timeline(readings_df.select(*SAMPLE_KEY, "first", "second"))
        .widened(band, band)
        .blocks()
    )
    block_costs_df = apply_per_group(
        blocks.rows,
        blocks.block_key,
        POSITION,
        partial(_compute_block_path_costs, band),
        _PATH_COSTS_SCHEMA,
    )
    run_costs_df = tree_reduce_blocks(
        block_costs_df,
        blocks.keys,
        blocks.most_blocks,
        partial(_merge_path_costs, band),
        _PATH_COSTS_SCHEMA,
    )
    return run_costs_df.selectExpr(
        RUN_COL, "n", f"least(costs[{band}], plain_cost) AS warped_cost", "plain_cost"
    )


def _select_pair_columns(
    logger_df: DataFrame, pairs: ChannelPairs, side: str
) -> DataFrame:
    columns = (pair[side == "second"] for pair in pairs)
    reading_exprs = (
        f"{quote_identifier(name)} AS {side}_{k}"
        for k, name in enumerate(columns, start=1)
    )
    return logger_df.selectExpr(*SAMPLE_KEY, f"true AS in_{side}", *reading_exprs)


def _sum_shift_errors(
    n_pairs: int, max_shift: int, first: Arrays, second: Arrays
) -> Mapping:
    def stack_readings(rows: Arrays, side: str) -> np.ndarray:
        return np.column_stack([rows[f"{side}_{k}"] for k in range(1, n_pairs + 1)])

    origin = first[INDEX_COL][0] - max_shift
    first_values = stack_readings(first, "first")
    first_offsets = first[INDEX_COL] - origin
    second_offsets = second[INDEX_COL] - origin
    second_values = np.full((first_offsets[-1] + max_shift + 1, n_pairs), np.nan)
    in_bounds = (second_offsets >= 0) & (second_offsets < len(second_values))
    second_values[second_offsets[in_bounds]] = stack_readings(second, "second")[
        in_bounds
    ]

    sums = {"shift": range(-max_shift, max_shift + 1), "n_cells": [], "total": []}
    for shift in sums["shift"]:
        errors = np.abs(second_values[first_offsets + shift] - first_values)
        errors = errors[~np.isnan(errors)]
        sums["n_cells"].append(errors.size)
        sums["total"].append(errors.sum())
    return sums


def _compute_block_path_costs(band: int, rows: Arrays) -> Mapping:
    """Sweep the block's anti-diagonals, tracking the minimum cumulative cost for each offset ``j - i`` in the band."""
    owned_indices = np.flatnonzero(rows[IS_OWNED])
    first, second = (
        np.pad(rows[side], band, constant_values=np.nan) for side in ("first", "second")
    )
    offsets = np.arange(-band, band + 1)
    i = owned_indices[:, None] + band + (offsets % 2 - offsets) // 2
    cell_costs = np.nan_to_num(
        np.abs(first[i] - second[i + offsets]), nan=np.inf, posinf=np.inf
    )[:, :, None]

    # One column per entry offset. A run's first block can only be entered on the main diagonal.
    min_costs = np.where(np.eye(len(offsets), dtype=bool), 0.0, np.inf)
    min_costs = (
        min_costs[:, [band]] if rows[POSITION][owned_indices[0]] == 0 else min_costs
    )
    # Anti-diagonals alternate between the offsets that include both band edges and the offsets in between.
    outer = min_costs[::2].copy()
    inner = np.pad(min_costs[1::2], ((1, 1), (0, 0)), constant_values=np.inf)
    updates = [
        (outer, inner[:-1], inner[1:], cell_costs[:, ::2].copy()),
        (inner[1:-1], outer[:-1], outer[1:], cell_costs[:, 1::2].copy()),
    ]
    even_offsets_first = updates[::-1] if band % 2 else updates
    for row in range(len(owned_indices)):
        for current, below, above, costs in even_offsets_first:
            np.minimum(current, below, out=current)
            np.minimum(current, above, out=current)
            current += costs[row]
    min_costs[::2], min_costs[1::2] = outer, inner[1:-1]
    return {
        "n": [len(owned_indices)],
        "plain_cost": [cell_costs[:, band].sum()],
        "costs": [min_costs.T.ravel()],
    }


def _merge_path_costs(band: int, crossings: Arrays) -> Mapping:
    matrices = (costs.reshape(-1, 2 * band + 1) for costs in crossings["costs"])
    min_plus_product = reduce(
        lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), matrices
    )
    return {
        "n": [crossings["n"].sum()],
        "plain_cost": [crossings["plain_cost"].sum()],
        "costs": [min_plus_product.ravel()],
    }
