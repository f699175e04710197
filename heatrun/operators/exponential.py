"""Exponentially weighted moving averages (EWMA) over runs of any length.

Each reading applies an affine map to the state (weighted sum, weight). These maps compose, which allows a
parallel prefix scan: summarise the blocks, derive each block's initial state from a tree over the summaries,
then compute the blocks' averages in parallel (Blelloch, "Prefix Sums and Their Applications", 1990).
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from heatrun.functions.sql import quote_identifier, quote_identifiers
from heatrun.operators.kernels import (
    CHILD_BLOCK,
    Arrays,
    apply_per_cogroup,
    apply_per_group,
    assign_parent_blocks,
)
from heatrun.operators.rolling import ColumnSpec, to_column_mapping
from heatrun.operators.sizing import checkpoint
from heatrun.operators.timeline import BLOCK, CONTINUES, POSITION, Timeline
from heatrun.settings import get_fan_in

# A segment summarises consecutive readings in six numbers: the position and value of the first, the
# position of the last, and the affine map (scale, sum offset, weight offset) of all but the first.
# The first reading is stored separately because its map depends on the gap to the previous segment.
_FIRST_AT, _FIRST_VALUE, _LAST_AT, _SCALE = range(4)
_OFFSET_SLICE = slice(4, 6)
# A state holds the position of the latest reading, the weighted sum and the weight.
_EMPTY_STATE = np.array([-np.inf, 0.0, 0.0])
_SEGMENTS_SCHEMA = "pieces array<array<double>>"
_STATES_SCHEMA = f"{CHILD_BLOCK} bigint, states array<array<double>>"


class Decay(NamedTuple):
    """EWMA parameters. The weight of past readings decays by a factor of ``1 - alpha`` per row.

    With ``adjust``, the result is the weighted mean of all readings so far. Without it, each reading
    is combined recursively with the previous result. Rows with a null reading also decay the weights.
    """

    alpha: float = 0.3
    adjust: bool = False


def exponential_average(
    timeline: Timeline,
    columns: ColumnSpec,
    decay: Decay,
    keep: Sequence[str] = (),
    age: str = "0",
) -> DataFrame:
    """Return the key, order and ``keep`` columns with the EWMA of each channel.

    Averages are null before a channel's first reading and forward-filled through dropouts. ``age`` backdates
    a run's first reading by that many rows, which lets a stream resume from a stored average.
    """
    if not 0 < decay.alpha <= 1:
        raise ValueError(f"alpha must be above 0 and at most 1, not {decay.alpha}")
    columns = to_column_mapping(columns)
    blocks = timeline.blocks()
    passthrough_cols = {
        f"_passed_{i}": name for i, name in enumerate([timeline.order, *keep])
    }
    input_cols = {f"_input_{i}": name for i, name in enumerate(columns.values())}
    input_df = blocks.owned().selectExpr(
        *quote_identifiers(blocks.block_key),
        POSITION,
        CONTINUES,
        f"double({POSITION} - ({age})) AS _at",
        *(
            f"{quote_identifier(name)} AS {alias}"
            for alias, name in passthrough_cols.items()
        ),
        *(
            f"double({quote_identifier(name)}) AS {alias}"
            for alias, name in input_cols.items()
        ),
    )
    result_ddl = ", ".join(
        f"{name} {dtype}"
        for name, dtype in input_df.dtypes
        if name in passthrough_cols or name in input_cols
    )
    average_kernel = partial(
        _compute_block_averages, decay, list(input_cols), list(passthrough_cols)
    )

    if blocks.most_blocks == 1:
        result_df = apply_per_group(
            input_df, blocks.block_key, POSITION, average_kernel, result_ddl
        )
    else:
        readings_df = input_df.where(CONTINUES).drop(*passthrough_cols)
        summary_kernel = partial(_summarise_block, decay, list(input_cols))
        summaries_df = apply_per_group(
            readings_df, blocks.block_key, POSITION, summary_kernel, _SEGMENTS_SCHEMA
        )
        initial_states_df = _compute_initial_states(
            summaries_df, blocks.keys, blocks.most_blocks, decay
        )
        result_df = apply_per_cogroup(
            input_df,
            initial_states_df,
            blocks.block_key,
            POSITION,
            average_kernel,
            result_ddl,
        )
    return result_df.drop(BLOCK).toDF(
        *blocks.keys, *passthrough_cols.values(), *columns
    )


def _compute_initial_states(
    summaries_df: DataFrame, keys: Sequence[str], max_blocks: int, decay: Decay
) -> DataFrame:
    """Return the initial states of the block that follows each summarised block."""
    block_key = [*keys, BLOCK]
    propagate_kernel = partial(_propagate_states, decay)
    max_parents = math.ceil(max_blocks / get_fan_in(summaries_df.sparkSession))
    if max_parents == 1:
        states_df = apply_per_group(
            assign_parent_blocks(summaries_df),
            block_key,
            CHILD_BLOCK,
            propagate_kernel,
            _STATES_SCHEMA,
        )
    else:
        children_df = checkpoint(assign_parent_blocks(summaries_df))
        parents_df = apply_per_group(
            children_df,
            block_key,
            CHILD_BLOCK,
            partial(_summarise_children, decay),
            _SEGMENTS_SCHEMA,
        )
        parent_states_df = _compute_initial_states(parents_df, keys, max_parents, decay)
        states_df = apply_per_cogroup(
            children_df,
            parent_states_df,
            block_key,
            CHILD_BLOCK,
            propagate_kernel,
            _STATES_SCHEMA,
        )
    return states_df.selectExpr(
        *quote_identifiers(keys), f"{CHILD_BLOCK} + 1 AS {BLOCK}", "states"
    )


def _summarise_block(decay: Decay, channels: Sequence[str], rows: Arrays) -> Mapping:
    return {
        "pieces": [
            [
                _merge_segments(decay, _readings_to_segments(rows["_at"], rows[name]))
                for name in channels
            ]
        ]
    }


def _summarise_children(decay: Decay, children: Arrays) -> Mapping:
    return {
        "pieces": [
            [
                _merge_segments(decay, segments)
                for segments in _stack_segments_by_channel(children)
            ]
        ]
    }


def _propagate_states(
    decay: Decay, children: Arrays, entry: Arrays | None = None
) -> Mapping:
    states = [
        _scan_states(decay, segments, _get_initial_state(entry, channel))
        for channel, segments in enumerate(_stack_segments_by_channel(children))
    ]
    return {
        CHILD_BLOCK: children[CHILD_BLOCK],
        "states": np.stack(states, axis=1).tolist(),
    }


def _compute_block_averages(
    decay: Decay,
    channels: Sequence[str],
    passed: Sequence[str],
    rows: Arrays,
    entry: Arrays | None = None,
) -> Mapping:
    result = {name: rows[name] for name in passed}
    for channel, name in enumerate(channels):
        states = _scan_states(
            decay,
            _readings_to_segments(rows["_at"], rows[name]),
            _get_initial_state(entry, channel),
        )
        _, weighted_sum, weight = states.T
        result[name] = np.divide(
            weighted_sum,
            weight,
            out=np.full(len(weighted_sum), np.nan),
            where=weight > 0,
        )
    return result


def _get_initial_state(entry: Arrays | None, channel: int) -> np.ndarray:
    return (
        entry["states"][0][channel] if entry and len(entry["states"]) else _EMPTY_STATE
    )


def _stack_segments_by_channel(children: Arrays) -> np.ndarray:
    return np.stack([np.stack(segments) for segments in children["pieces"]], axis=1)


def _readings_to_segments(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Build one segment per row. Rows without a reading have NaN as their first value."""
    return np.column_stack(
        [
            positions,
            values,
            positions,
            np.ones_like(positions),
            np.zeros_like(positions),
            np.zeros_like(positions),
        ]
    )


def _merge_segments(decay: Decay, segments: np.ndarray) -> list[float]:
    """Merge consecutive segments into a single equivalent segment."""
    segments = segments[~np.isnan(segments[:, _FIRST_VALUE])]
    if len(segments) == 0:
        return [np.nan] * 6
    scale, offset = _build_affine_maps(decay, segments, -np.inf)
    scale[0], offset[0] = segments[0, _SCALE], segments[0, _OFFSET_SLICE]
    scale, offset = _compose_prefixes(scale, offset)
    return [
        segments[0, _FIRST_AT],
        segments[0, _FIRST_VALUE],
        segments[-1, _LAST_AT],
        scale[-1],
        *offset[-1],
    ]


def _scan_states(decay: Decay, segments: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Return the state after each segment, starting from ``entry``. Empty segments repeat the previous state."""
    has_reading = ~np.isnan(segments[:, _FIRST_VALUE])
    scale, offset = _compose_prefixes(
        *_build_affine_maps(decay, segments[has_reading], entry[0])
    )
    states = np.column_stack(
        [segments[has_reading, _LAST_AT], scale[:, None] * entry[1:] + offset]
    )
    return np.vstack([entry, states])[np.cumsum(has_reading)]


def _build_affine_maps(
    decay: Decay, segments: np.ndarray, previous_position: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's full affine map, given the position of the preceding reading."""
    gaps = (
        segments[:, _FIRST_AT]
        - np.append(previous_position, segments[:, _LAST_AT])[:-1]
    )
    old_weight = (1.0 - decay.alpha) ** gaps
    new_weight = np.ones_like(gaps)
    if not decay.adjust:
        old_weight, new_weight = old_weight / (
            old_weight + decay.alpha
        ), decay.alpha / (old_weight + decay.alpha)
    first_offset = np.column_stack([new_weight * segments[:, _FIRST_VALUE], new_weight])
    return (
        segments[:, _SCALE] * old_weight,
        segments[:, [_SCALE]] * first_offset + segments[:, _OFFSET_SLICE],
    )


def _compose_prefixes(
    scale: np.ndarray, offset: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each affine map with all preceding maps in place, doubling the stride at every step."""
    stride = 1
    while stride < len(scale):
        offset[stride:] += scale[stride:, None] * offset[:-stride]
        scale[stride:] = scale[stride:] * scale[:-stride]
        stride *= 2
    return scale, offset
