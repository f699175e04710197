"""Curve simplification within a vertical tolerance (Douglas and Peucker, 1973)."""

from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heatrun.functions.sql import aggregate, double, quote_identifier, with_columns
from heatrun.operators.kernels import Arrays, apply_per_group, repartition_across_cores
from heatrun.operators.ordered import OrderedTable, earlier
from heatrun.operators.sizing import (
    as_table,
    broadcast_if_small,
    materialize_with_metrics,
)
from heatrun.rig import INDEX_COL, RUN_COL
from heatrun.settings import block_rows, task_rows

# A stretch is the curve segment spanned by one chord. Adjacent stretches both contain their shared endpoint.
_STRETCH = [RUN_COL, "stretch"]
_CHORD = {
    "n": "count(1)",
    "a": f"struct(min({INDEX_COL}) AS x, min_by(reading, {INDEX_COL}) AS y)",
    "b": f"struct(max({INDEX_COL}) AS x, max_by(reading, {INDEX_COL}) AS y)",
    "height": "max(reading) - min(reading)",
}
# A chord is wide if it spans at least this fraction of its stretch. Each cell (x-axis bin) is under half that width.
_WIDE = 1 / 4
_CELLS = 9
# Tolerance as a fraction of the stretch's height, well above any floating-point error in a deviation.
_ROUNDING = 1e-12


def simplify_curve(samples: DataFrame, channel: str, tolerance: float) -> DataFrame:
    """Downsample each run to a polyline that keeps the endpoints and stays within ``tolerance`` of every reading.

    Starting with the whole run, each stretch is split at its maximum deviation from its chord. A stretch too large for
    one task is reduced to its outline (the candidate split points for wide chords), and all those splits are applied in
    one pass. If the outline is also too large, the stretch is split once using Spark aggregates. Short stretches are
    split in NumPy. All three code paths use the same arithmetic and therefore give the same result.
    """
    max_task_rows = max(
        task_rows(samples.sparkSession), block_rows(samples.sparkSession)
    )
    points = samples.selectExpr(
        RUN_COL, "0L AS stretch", INDEX_COL, f"{quote_identifier(channel)} AS reading"
    )
    points = points.where("reading IS NOT NULL")
    short_stretch_dfs = []
    while True:
        chords_df, metrics = materialize_with_metrics(
            aggregate(points, _STRETCH, _CHORD).where(f"n > {max_task_rows}"),
            points="sum(n)",
        )
        if metrics["n"] == 0:
            break
        chords_df = broadcast_if_small(chords_df, metrics["n"])
        short_stretch_dfs.append(points.join(chords_df, _STRETCH, "left_anti"))
        points = points.join(chords_df, _STRETCH)
        outlines_df = _compute_outlines(
            points, metrics["points"], metrics["n"], max_task_rows
        )
        points = as_table(
            _split_long_stretches(points, outlines_df, metrics["n"], tolerance)
        )

    points = repartition_across_cores(
        reduce(lambda acc, df: acc.unionByName(df), short_stretch_dfs, points), _STRETCH
    )
    simplified_df = apply_per_group(
        points,
        _STRETCH,
        INDEX_COL,
        partial(_simplify_stretch, tolerance),
        f"{INDEX_COL} bigint, reading double",
    )
    return (
        simplified_df.drop("stretch").distinct()
        if short_stretch_dfs
        else simplified_df.drop("stretch")
    )


def _compute_outlines(
    points: DataFrame, n_points: int, n_stretches: int, max_task_rows: int
) -> DataFrame:
    """Return the outlines that fit in one task.

    Points are filtered within sorted range partitions, repeating until they fit or a pass fails to halve them.
    """
    normalized_x_expr = f"({INDEX_COL} - a.x) / (b.x - a.x) AS share"
    normalized_y_expr = "coalesce(try_divide(reading - a.y, height), 0D) AS level"
    points = points.where("height < double('Infinity')").selectExpr(
        *_STRETCH, INDEX_COL, "reading", normalized_x_expr, normalized_y_expr
    )
    while True:
        partitioned_df = points.repartitionByRange(
            n_points // max_task_rows + 1, *_STRETCH, INDEX_COL
        )
        points, metrics = materialize_with_metrics(
            partitioned_df.sortWithinPartitions(*_STRETCH, INDEX_COL).mapInArrow(
                _filter_outline_candidates, points.schema
            )
        )
        if metrics["n"] <= max_task_rows or 2 * metrics["n"] > n_points:
            break
        n_points = metrics["n"]
    small_outlines_df = aggregate(points, _STRETCH, {"n": "count(1)"}).where(
        f"n <= {max_task_rows}"
    )
    return points.join(
        broadcast_if_small(small_outlines_df, n_stretches), _STRETCH, "left_semi"
    )


def _filter_outline_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        points = pa.Table.from_batches(batches)
        run, stretch, share, level = (
            points[name].to_numpy() for name in (*_STRETCH, "share", "level")
        )
        is_cell_boundary = (
            (np.diff(run) != 0)
            | (np.diff(stretch) != 0)
            | (np.diff(np.floor(share * _CELLS)) != 0)
        )
        cell_bounds = pairwise(
            [0, *(np.flatnonzero(is_cell_boundary) + 1), len(points)]
        )
        mask = np.concatenate(
            [
                _is_on_outline(share[start:end], level[start:end])
                for start, end in cell_bounds
            ]
        )
        yield from points.filter(mask).to_batches()


def _is_on_outline(share: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Return a mask of the points in one cell that could have the maximum deviation from a wide chord.

    ``share`` and ``level`` are the x and y coordinates, with the stretch normalized to a unit square. A wide chord
    covers the rest of the cell on one side of the point, and its slope is at most ``1 / _WIDE``. On that side, no other
    point can therefore lie beyond the line with that slope through the point. Of consecutive equal readings, only the
    first and last are kept.
    """
    mask = np.zeros(len(level), bool)
    max_rise = share / _WIDE
    for signed_level in (level, -level):
        for direction, sheared_level in (
            (1, signed_level + max_rise),
            (-1, signed_level - max_rise),
        ):
            mask |= (
                sheared_level + _ROUNDING
                >= np.maximum.accumulate(sheared_level[::direction])[::direction]
            )
    mask[1:-1] &= (level[1:-1] != level[:-2]) | (level[1:-1] != level[2:])
    return mask


def _split_long_stretches(
    points: DataFrame, outlines_df: DataFrame, n_stretches: int, tolerance: float
) -> DataFrame:
    """Apply the splits found in the outlines, falling back to :func:`_split_once` for stretches with none."""
    splits_df = apply_per_group(
        outlines_df,
        _STRETCH,
        INDEX_COL,
        partial(_find_wide_splits, tolerance),
        f"{INDEX_COL} bigint, nth int",
    )
    splits_df, metrics = materialize_with_metrics(
        splits_df, stretches="count_if(nth = 0)"
    )
    if not metrics["n"]:
        return _split_once(points, n_stretches, tolerance)
    split_keys_df = broadcast_if_small(
        splits_df.where("nth = 0").select(*_STRETCH), n_stretches
    )
    marked_df = points.join(split_keys_df, _STRETCH, "left_semi").select(
        *_STRETCH, INDEX_COL, "reading"
    )
    marked_df = marked_df.join(
        broadcast_if_small(splits_df, metrics["n"]), [*_STRETCH, INDEX_COL], "left"
    )
    marked_df = with_columns(
        marked_df, {"split": f"if(nth IS NULL, NULL, {INDEX_COL})"}
    ).drop("nth")
    scanned = OrderedTable(marked_df, _STRETCH, [INDEX_COL]).scan(
        last_split=earlier("max", "split"), start=earlier("min", INDEX_COL)
    )
    stretch_ids_expr = f"array(coalesce(last_split, start, {INDEX_COL}), split)"
    split_df = scanned.frame.selectExpr(
        RUN_COL, f"explode({stretch_ids_expr}) AS stretch", INDEX_COL, "reading"
    ).where("stretch IS NOT NULL")
    if metrics["stretches"] == n_stretches:
        return split_df
    return split_df.unionByName(
        _split_once(
            points.join(split_keys_df, _STRETCH, "left_anti"), n_stretches, tolerance
        )
    )


def _split_once(points: DataFrame, n_stretches: int, tolerance: float) -> DataFrame:
    """Split each stretch at its first point of maximum deviation, or keep only its endpoints if within tolerance."""
    is_interior = f"{INDEX_COL} > a.x AND {INDEX_COL} < b.x"
    deviation_expr = (
        f"abs(reading - a.y - ({INDEX_COL} - a.x) / (b.x - a.x) * (b.y - a.y))"
    )
    max_deviation_df = aggregate(
        points.where(is_interior),
        _STRETCH,
        {"worst": f"min(struct(-{deviation_expr} AS lack, {INDEX_COL} AS x))"},
    )
    splits_df = max_deviation_df.selectExpr(
        *_STRETCH, f"if(-worst.lack > {double(tolerance)}, worst.x, NULL) AS split"
    )
    stretch_ids_expr = f"CASE WHEN {INDEX_COL} = split THEN array(a.x, split) ELSE array(if({INDEX_COL} > split, split, a.x)) END"
    return (
        points.join(broadcast_if_small(splits_df, n_stretches), _STRETCH)
        .where(f"split IS NOT NULL OR NOT ({is_interior})")
        .selectExpr(
            RUN_COL, f"explode({stretch_ids_expr}) AS stretch", INDEX_COL, "reading"
        )
    )


def _find_wide_splits(tolerance: float, outline: Arrays) -> Mapping:
    x = outline[INDEX_COL]
    splits = x[
        _douglas_peucker_mask(
            x, outline["reading"], tolerance, narrowest=(x[-1] - x[0]) * _WIDE
        )
    ][1:-1]
    return {INDEX_COL: splits, "nth": np.arange(len(splits))}


def _simplify_stretch(tolerance: float, rows: Arrays) -> Mapping:
    x, y = rows[INDEX_COL], rows["reading"]
    mask = _douglas_peucker_mask(x, y, tolerance)
    return {INDEX_COL: x[mask], "reading": y[mask]}


def _douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, tolerance: float, narrowest: float = 0
) -> np.ndarray:
    """Return a mask of the endpoints and split points. Chords spanning less than ``narrowest`` are not split."""
    mask = np.zeros(len(x), bool)
    mask[[0, -1]] = True
    stack = [(0, len(x) - 1)]
    while stack:
        start, end = stack.pop()
        interior = slice(start + 1, end)
        if end - start > 1 and x[end] - x[start] >= narrowest:
            deviations = np.abs(
                y[interior]
                - y[start]
                - (x[interior] - x[start]) / (x[end] - x[start]) * (y[end] - y[start])
            )
            if deviations.max() > tolerance:
                split_index = start + 1 + int(deviations.argmax())
                mask[split_index] = True
                stack += [(start, split_index), (split_index, end)]
    return mask
