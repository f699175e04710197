"""Rolling means, medians and differences.

Window frames are row-based, are truncated at run boundaries and ignore nulls. Each function takes its
columns either as a list of names to overwrite or as an ``{output: input}`` mapping.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from heatrun.functions.readings import median_of_sorted
from heatrun.functions.sql import aggregate, double, quote_identifier, with_columns
from heatrun.operators.block_arrays import BlockArrays
from heatrun.operators.ordered import OrderedTable, earlier
from heatrun.operators.timeline import BLOCK, IS_OWNED, POSITION, Timeline

ColumnSpec = Mapping[str, str] | Sequence[str]

# Frames up to this width are summed directly instead of being split into subframes.
_NARROW_FRAME_ROWS = 32


class WindowFrame(NamedTuple):
    """The number of rows preceding and following the current row in a window frame."""

    before: int
    after: int


def trailing(rows: int) -> WindowFrame:
    """Return a frame of ``rows`` rows ending at the current row."""
    _require_positive(rows)
    return WindowFrame(rows - 1, 0)


def centered(rows: int) -> WindowFrame:
    """Return a frame centered on the current row; an even-sized frame has one extra preceding row."""
    _require_positive(rows)
    return WindowFrame(rows // 2, (rows - 1) // 2)


def to_column_mapping(columns: ColumnSpec) -> Mapping[str, str]:
    """Normalise a column list or mapping to ``{output: input}``."""
    return columns if isinstance(columns, Mapping) else {name: name for name in columns}


def overflow_safe_scale(frame: WindowFrame) -> int:
    """Return a power-of-two divisor that keeps a frame's sum of finite readings finite without losing precision."""
    return 1 << sum(frame).bit_length()


def rolling_mean(
    timeline: Timeline, columns: ColumnSpec, frame: WindowFrame
) -> Timeline:
    """Compute the rolling mean. Readings outside the frame never enter the sum, so even extreme ones cannot affect it.

    Spark recomputes a sliding frame's sum for every row. Wide frames are therefore assembled from partial sums
    over short subframes, fetched from neighbouring rows with ``lag`` and ``lead``.
    """
    if timeline.as_arrays:
        inputs, window = to_column_mapping(columns), timeline.over_rows(
            -frame.before, frame.after
        )
        mean_exprs = {
            output: f"avg(double({quote_identifier(name)})) {window}"
            for output, name in inputs.items()
        }
        return timeline.step(
            mean_exprs,
            *frame,
            on_arrays=partial(_array_means, inputs=inputs, frame=frame),
        )
    scale = double(overflow_safe_scale(frame))
    inverse_scale = double(1 / overflow_safe_scale(frame))
    partial_sum_exprs, mean_exprs = {}, {}
    for output, name in to_column_mapping(columns).items():
        sum_expr = f"sum({quote_identifier(name)} * {inverse_scale})"
        count_expr = f"count({quote_identifier(name)})"
        if sum(frame) < _NARROW_FRAME_ROWS:
            window = timeline.over_rows(-frame.before, frame.after)
            mean_exprs[output] = (
                f"try_divide({sum_expr} {window}, {count_expr} {window}) * {scale}"
            )
            continue
        terms = []
        for offset, subframe in _pieces(frame):
            temp_col = f"_{output}_sum_{subframe.before}_{subframe.after}"
            partial_sum_exprs[temp_col] = (
                f"{sum_expr} {timeline.over_rows(-subframe.before, subframe.after)}"
            )
            shifted_sum = f"{'lag' if offset < 0 else 'lead'}({quote_identifier(temp_col)}, {abs(offset)}) {timeline.in_order}"
            terms.append(
                f"coalesce({shifted_sum if offset else quote_identifier(temp_col)}, 0D)"
            )
        through_end, before_start = (
            timeline.over_rows(None, end) for end in (frame.after, -frame.before - 1)
        )
        mean_exprs[output] = (
            f"try_divide({' + '.join(terms)}, {count_expr} {through_end} - {count_expr} {before_start}) * {scale}"
        )
    return timeline.step(partial_sum_exprs).step(mean_exprs, *frame)


def rolling_median(
    timeline: Timeline, columns: ColumnSpec, frame: WindowFrame
) -> Timeline:
    """Compute the exact rolling median, averaging the middle two values when the count is even."""
    columns = to_column_mapping(columns)
    window = timeline.over_rows(-frame.before, frame.after)
    sorted_frame_exprs = {
        f"_{output}_frame": f"sort_array(collect_list({quote_identifier(name)}) {window})"
        for output, name in columns.items()
    }
    return timeline.step(sorted_frame_exprs, *frame).step(
        {
            output: median_of_sorted(quote_identifier(f"_{output}_frame"))
            for output in columns
        }
    )


def lagged_change(timeline: Timeline, columns: ColumnSpec, rows: int) -> Timeline:
    """Compute each reading minus the one ``rows`` rows earlier, or null if either is missing."""
    _require_positive(rows)
    inputs = to_column_mapping(columns)
    diff_exprs = {
        output: f"{quote_identifier(name)} - lag({quote_identifier(name)}, {rows}) {timeline.in_order}"
        for output, name in inputs.items()
    }
    return timeline.step(
        diff_exprs,
        before=rows,
        on_arrays=partial(_array_changes, inputs=inputs, lag=rows),
    )


def gradient(timeline: Timeline, columns: ColumnSpec) -> Timeline:
    """Compute the first difference, using 0 on a run's first row and where either reading is null."""
    return lagged_change(timeline, columns, 1).step(
        {output: f"coalesce({quote_identifier(output)}, 0D)" for output in columns},
        on_arrays=lambda rows: {
            output: pa.array(rows.numbers(output).astype(float)) for output in columns
        },
    )


def smoothed_gradient(
    timeline: Timeline, columns: ColumnSpec, frame: WindowFrame
) -> Timeline:
    """Compute the rolling mean of :func:`gradient`."""
    return rolling_mean(gradient(timeline, columns), list(columns), frame)


def running_total(timeline: Timeline, output_col: str, value_expr: str) -> DataFrame:
    """Return every row with its block columns and the cumulative sum of ``value_expr`` within its run."""
    block_cumsum = f"coalesce(sum(if({IS_OWNED}, {value_expr}, NULL)) {timeline.over_rows(None, 0)}, 0)"
    blocks = timeline.step({output_col: block_cumsum}).blocks()
    df = blocks.owned()
    if blocks.most_blocks == 1:
        return df
    subtotals_df = aggregate(
        df,
        blocks.block_key,
        {"_subtotal": f"max_by({quote_identifier(output_col)}, {POSITION})"},
    )
    prefix_sums = OrderedTable(
        subtotals_df, blocks.keys, [BLOCK], blocks.most_blocks
    ).scan(_carried=earlier("sum", "_subtotal"))
    df = df.join(prefix_sums.frame.hint("shuffle_hash"), blocks.block_key)
    return with_columns(
        df, {output_col: f"_carried + {quote_identifier(output_col)}"}
    ).drop("_subtotal", "_carried")


def _pieces(frame: WindowFrame) -> Iterator[tuple[int, WindowFrame]]:
    """Split a frame into ``(offset, subframe)`` pairs.

    Each subframe extends away from the current row, so that it is truncated correctly at run boundaries.
    """
    sides = (
        [(-1, 1, frame.before), (1, 0, frame.after + 1)]
        if frame.after
        else [(-1, 0, frame.before + 1)]
    )
    for direction, first_offset, n_rows in sides:
        # Fetching a partial sum costs about as much as adding two readings; a shorter final subframe costs extra.
        subframe_size = min(
            range(1, n_rows + 2),
            key=lambda n: n + 2 * (n_rows // n) + (n if n_rows % n else 0),
        )
        for start in range(0, n_rows, subframe_size):
            extent = min(subframe_size, n_rows - start) - 1
            yield direction * (first_offset + start), (
                WindowFrame(extent, 0) if direction < 0 else WindowFrame(0, extent)
            )


def _array_means(
    rows: BlockArrays, inputs: Mapping[str, str], frame: WindowFrame
) -> dict[str, pa.Array]:
    """Compute rolling means on arrays, using the same subframes and summation order as SQL so results match exactly."""
    subframes = (
        [(0, frame)] if sum(frame) < _NARROW_FRAME_ROWS else list(_pieces(frame))
    )
    scale = overflow_safe_scale(frame)
    means = {}
    offsets = {
        subframe: range(-subframe.before, subframe.after + 1)
        for _, subframe in subframes
    }
    for output, name in inputs.items():
        scaled_values, counts = rows.numbers(name) / scale, rows.counted(name, *frame)
        partial_sums = {
            subframe: rows.added(
                [(offset, scaled_values) for offset in offsets[subframe]]
            )
            for subframe in offsets
        }
        total = rows.added(
            [(offset, partial_sums[subframe]) for offset, subframe in subframes]
        )
        means[output] = pa.array(total / counts * scale, mask=counts == 0)
    return means


def _array_changes(
    rows: BlockArrays, inputs: Mapping[str, str], lag: int
) -> dict[str, pa.Array]:
    return {
        output: pc.subtract(rows.columns[name], rows.shifted(name, -lag))
        for output, name in inputs.items()
    }


def _require_positive(rows: int) -> None:
    if rows < 1:
        raise ValueError(f"A frame or lag needs at least one row, not {rows}")
