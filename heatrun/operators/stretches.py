"""Gaps-and-islands detection: find stretches, the maximal sequences of consecutive rows in the same state.

A stretch can be longer than any block overlap. Each block therefore pre-aggregates its own rows into
fragments without an extra shuffle, and only those few fragments are merged across block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from heatrun.functions.sql import (
    aggregate,
    quote_identifier,
    quote_identifiers,
    inline_rows,
    text,
)
from heatrun.operators.block_arrays import BlockArrays
from heatrun.operators.ordered import OrderedTable, earlier
from heatrun.operators.timeline import BLOCK, POSITION, Blocks, Timeline

# Minimum stretch length in rows, either for all states or per state.
MinRows = int | Mapping[str, int]


@dataclass(frozen=True)
class StretchSpec:
    """Rules for segmenting a run into stretches. Multiple specs (tracks) share one pass over the samples.

    ``states`` maps each state name to its condition. Conditions must be mutually exclusive, and a row that
    matches none belongs to no stretch. A stretch starts where the state changes or, if ``opens`` is given,
    where that condition is true. ``values`` names the expressions available to measures. ``holds`` is the
    vectorized implementation of the condition, for a spec with a single state and no ``opens``.
    """

    states: Mapping[str, str]
    values: Mapping[str, str] = field(default_factory=dict)
    opens: str | None = None
    holds: Callable[[BlockArrays], np.ndarray] | None = None

    @property
    def state(self) -> str:
        """The SQL expression for a row's state."""
        return (
            "CASE "
            + " ".join(
                f"WHEN {condition} THEN {text(name)}"
                for name, condition in self.states.items()
            )
            + " END"
        )

    def start(self, timeline: Timeline) -> str:
        """Return SQL for the start position of a row's stretch, valid if it lies within the row's block."""
        running_window = timeline.over_rows(None, 0)
        if self.opens:
            return f"max(if({self.opens}, {POSITION}, NULL)) {running_window}"
        cases = (
            f"WHEN {condition} THEN max(if({condition}, 0, {POSITION} + 1)) {running_window}"
            for condition in self.states.values()
        )
        return f"CASE {' '.join(cases)} END"

    def start_in(self, arrays: BlockArrays) -> pa.Array:
        """Compute :meth:`start` with vectorized array operations."""
        in_state = self.holds(arrays)
        length = arrays.rows_since(~in_state)
        return pa.array(
            np.where(
                length <= arrays.n_before, arrays.numbers(POSITION) - length + 1, 0
            ),
            mask=~in_state,
        )


class Measure(NamedTuple):
    """A per-stretch metric: partial aggregates for each fragment and a SQL template that merges them."""

    partials: Sequence[str]
    merge: str


def first(value: str) -> Measure:
    """Return a measure for the value in a stretch's first row, even if it is null."""
    return Measure([f"min_by({value}, {POSITION})"], "min_by({}, _from)")


def last(value: str) -> Measure:
    """Return a measure for the value in a stretch's last row, even if it is null."""
    return Measure([f"max_by({value}, {POSITION})"], "max_by({}, _from)")


def lowest(value: str) -> Measure:
    """Return a measure for the minimum non-null value."""
    return Measure([f"min({value})"], "min({})")


def highest(value: str) -> Measure:
    """Return a measure for the maximum non-null value."""
    return Measure([f"max({value})"], "max({})")


def count_where(condition: str) -> Measure:
    """Return a measure that counts the rows matching a condition."""
    return Measure([f"count_if({condition})"], "sum({})")


def mean(value: str) -> Measure:
    """Return a measure for the mean of the non-null values."""
    return Measure([f"sum({value})", f"count({value})"], "try_divide(sum({}), sum({}))")


@dataclass(frozen=True)
class MarkedStretches:
    """Timeline blocks annotated with each track's stretch start positions; see :func:`mark_stretches`."""

    blocks: Blocks
    order: str
    tracks: Mapping[str, StretchSpec]
    label: str

    def fragments(
        self, aggregates: Mapping[str, str], min_rows: MinRows = 1
    ) -> OrderedTable:
        """Return one row per stretch and block, with positions ``_from`` to ``_to`` and the stretch's ``first_position``.

        Fragments that lie entirely inside a block and are shorter than ``min_rows`` are dropped.
        """
        blocks = self.blocks
        group_keys = [*self.blocks.keys, self.label]
        track_rows_expr = inline_rows(
            {
                self.label: text(name),
                "state": track.state,
                "_start": f"if(_start_{i} >= {BLOCK} * {blocks.size}, _start_{i}, NULL)",
                **track.values,
            }
            for i, (name, track) in enumerate(self.tracks.items())
        )
        exploded_df = blocks.owned().selectExpr(
            *quote_identifiers([*blocks.block_key, self.order]),
            POSITION,
            track_rows_expr,
        )
        fragments_df = aggregate(
            exploded_df.where("state IS NOT NULL"),
            [*group_keys, BLOCK, "state", "_start"],
            {"_from": f"min({POSITION})", "_to": f"max({POSITION})", **aggregates},
        )
        at_block_boundary = f"_start IS NULL OR (_to + 1) % {blocks.size} = 0"
        min_length = min_rows if isinstance(min_rows, int) else min(min_rows.values())
        max_fragments = blocks.longest // min_length + 2 * blocks.most_blocks
        return (
            OrderedTable(fragments_df, group_keys, ["_from"], at_most=max_fragments)
            .where(
                f"{at_block_boundary} OR _to - _from + 1 >= {_min_rows_expr(min_rows)}"
            )
            .scan(_carried=earlier("max", "_start"))
            .with_columns(first_position="coalesce(_start, _carried)")
            .where("first_position IS NOT NULL")
        )

    def summarise(
        self, measures: Mapping[str, Measure] | None = None, min_rows: MinRows = 1
    ) -> OrderedTable:
        """Return one row per stretch of at least ``min_rows`` rows, ordered within each run and track.

        The result contains the measures, ``state``, ``n_rows``, and the first and last index and position.
        """
        index_col = quote_identifier(self.order)
        measures = {
            "first_index": lowest(index_col),
            "last_index": highest(index_col),
            **(measures or {}),
        }
        partial_aggs = {}
        final_aggs = {"last_position": "max(_to)", "n_rows": "sum(_to - _from + 1)"}
        for name, measure in measures.items():
            measure_aggs = {
                f"_{name}_{i}": expr for i, expr in enumerate(measure.partials)
            }
            partial_aggs.update(measure_aggs)
            final_aggs[name] = measure.merge.format(*quote_identifiers(measure_aggs))
        fragments = self.fragments(partial_aggs, min_rows)
        stretches_df = aggregate(
            fragments.frame, [*fragments.keys, "state", "first_position"], final_aggs
        )
        return replace(fragments, frame=stretches_df, order=["first_position"]).where(
            f"n_rows >= {_min_rows_expr(min_rows)}"
        )


def mark_stretches(
    timeline: Timeline, tracks: Mapping[str, StretchSpec], label_col: str = "track"
) -> MarkedStretches:
    """Compute the stretch start positions for each track. Track names are output in the ``label_col`` column."""
    tracks_by_start_col = {
        f"_start_{i}": track for i, track in enumerate(tracks.values())
    }

    def compute_starts(arrays: BlockArrays) -> dict[str, pa.Array]:
        return {
            name: track.start_in(arrays) for name, track in tracks_by_start_col.items()
        }

    start_exprs = {
        name: track.start(timeline) for name, track in tracks_by_start_col.items()
    }
    array_step = (
        compute_starts if all(track.holds for track in tracks.values()) else None
    )
    return MarkedStretches(
        timeline.step(start_exprs, before=1, on_arrays=array_step).blocks(),
        timeline.order,
        tracks,
        label_col,
    )


def _min_rows_expr(min_rows: MinRows) -> str:
    if isinstance(min_rows, int):
        return str(min_rows)
    return (
        "CASE state "
        + " ".join(
            f"WHEN {text(state)} THEN {n_rows}" for state, n_rows in min_rows.items()
        )
        + " END"
    )
