"""Row-based window functions over runs of any length.

``PARTITION BY run`` would send an entire long soak test to one task. A :class:`Timeline` instead
splits each run into blocks of consecutive rows and replicates a margin of overlapping rows into each.
Every step declares its lookback and lookahead, so the margins are exactly as wide as the chained steps
need, and all steps share one shuffle and one sort. The replicated rows are dropped at the end.

The sample index may have gaps, so a row's position in its run can differ from its index. Positions are
derived from a small table of row counts per index bucket, which avoids an extra sort of the samples.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from heatrun.functions.sql import (
    aggregate,
    floor_div,
    over,
    quote_identifier,
    quote_identifiers,
    rows_between,
    with_columns,
)
from heatrun.operators.block_arrays import ArrayStep, BlockArrays
from heatrun.operators.ordered import OrderedTable, earlier, scan_group
from heatrun.operators.sizing import (
    broadcast_if_small,
    prepare_lookup_table,
    checkpoint_with_metrics,
    spread,
)
from heatrun.rig import INDEX_COL, RUN_COL
from heatrun.settings import block_rows, broadcast_rows

BLOCK = "_block"
POSITION = "_position"
IS_OWNED = "_owned"
CONTINUES = "_continues"


@dataclass(frozen=True)
class Blocks:
    """A timeline's rows partitioned into blocks, including the overlapping margins.

    ``POSITION`` is the zero-based row number within a run. Block ``b`` owns positions from ``b * size`` up to
    the start of the next block. ``IS_OWNED`` is false for replicated margin rows, and ``CONTINUES`` indicates
    whether the run extends past the block. ``longest`` is an upper bound on the number of rows per run.
    """

    rows: DataFrame
    keys: Sequence[str]
    size: int
    longest: int

    @property
    def block_key(self) -> list[str]:
        """The columns that identify a block."""
        return [*self.keys, BLOCK]

    @property
    def most_blocks(self) -> int:
        """An upper bound on the number of blocks per run."""
        return max(1, math.ceil(self.longest / self.size))

    def owned(self) -> DataFrame:
        """Return each input row exactly once, excluding replicated margin rows."""
        return self.rows.where(IS_OWNED)

    def with_margins(self, before: int, after: int) -> DataFrame:
        """Trim each block to the given margins; ``rows`` can contain extra rows where the index has gaps."""
        return self.rows.where(
            f"{POSITION} - {BLOCK} * {self.size} BETWEEN {-before} AND {self.size - 1 + after}"
        )


@dataclass(frozen=True)
class Timeline:
    """Samples ordered by an integer that is unique within each run, and the window steps to apply to them.

    ``keys`` and ``order`` must not be null, and missing readings must be null rather than NaN.
    Set ``whole`` if each run already fits in one task, such as the lines of a single file.
    Columns added by steps are treated as temporary and not returned if their name starts with an underscore.

    With ``as_arrays``, tasks compute the same values with vectorized array operations instead of Spark window
    functions. This is faster for long chains of wide window frames, but every step needs an array implementation,
    and Spark cannot prune unused columns.
    """

    samples: DataFrame
    keys: Sequence[str] = (RUN_COL,)
    order: str = INDEX_COL
    whole: bool = False
    steps: tuple[Mapping[str, str], ...] = ()
    before: int = 0
    after: int = 0
    as_arrays: bool = False
    array_steps: tuple[ArrayStep, ...] = ()

    @property
    def in_order(self) -> str:
        """The ``OVER`` clause for ``lag`` and ``lead``."""
        return over([*self.keys, BLOCK], [self.order])

    def over_rows(self, start: int | None, end: int | None) -> str:
        """Return the ``OVER`` clause for a frame of row offsets; ``None`` is unbounded within the block and its margins."""
        return over([*self.keys, BLOCK], [self.order], rows_between(start, end))

    def step(
        self,
        columns: Mapping[str, str],
        before: int = 0,
        after: int = 0,
        on_arrays: ArrayStep | None = None,
    ) -> Self:
        """Add or replace columns using expressions that read at most ``before`` preceding and ``after`` following rows."""
        timeline = replace(self.widened(before, after), steps=(*self.steps, columns))
        if not self.as_arrays:
            return timeline
        if on_arrays is None:
            raise ValueError(f"The step for {', '.join(columns)} has no array form")
        return replace(timeline, array_steps=(*self.array_steps, on_arrays))

    def widened(self, before: int = 0, after: int = 0) -> Self:
        """Return a copy with wider margins, for callers that process :meth:`blocks` directly."""
        return replace(self, before=self.before + before, after=self.after + after)

    def blocks(self) -> Blocks:
        """Split the runs into blocks and apply the steps. This triggers a small Spark job to count the rows."""
        blocks = self._cut()
        block_window = self.over_rows(None, None)
        first_position_expr = f"coalesce(max(_edge) {block_window}, {BLOCK} * {blocks.size}) - count(_edge) {block_window}"
        position_expr = f"(row_number() {self.in_order} - 1 + {first_position_expr if blocks.most_blocks > 1 else '0L'})"
        df = blocks.rows
        for columns in _fuse_steps(
            [
                {
                    POSITION: position_expr,
                    IS_OWNED: f"{position_expr} div {blocks.size} = {BLOCK}",
                },
                *self.steps,
            ]
        ):
            df = with_columns(df, columns)
        df = df.drop("_edge")
        return replace(
            blocks,
            rows=self._run_on_arrays(blocks, df.schema) if self.as_arrays else df,
        )

    def to_frame(self) -> DataFrame:
        """Return one row per sample, including the columns added by the steps."""
        df = self.blocks().owned()
        input_columns = set(self.samples.columns)
        return df.selectExpr(
            *quote_identifiers(
                name
                for name in df.columns
                if name in input_columns or not name.startswith("_")
            )
        )

    def _run_on_arrays(self, blocks: Blocks, schema: StructType) -> DataFrame:
        block_key = blocks.block_key
        steps = (partial(_compute_positions, size=blocks.size), *self.array_steps)

        def apply_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for arrays in BlockArrays.gathered(batches, block_key):
                with np.errstate(over="ignore", invalid="ignore"):
                    for step in steps:
                        arrays.columns.update(step(arrays))
                yield pa.RecordBatch.from_pydict(
                    {name: arrays.columns[name] for name in schema.names}
                )

        sorted_df = blocks.rows.sortWithinPartitions(
            *quote_identifiers([*block_key, self.order])
        )
        return sorted_df.mapInArrow(apply_steps, schema.toNullable())

    def _cut(self) -> Blocks:
        single_block_df = self.samples.selectExpr(
            "*", f"0L AS {BLOCK}", f"false AS {CONTINUES}"
        )
        if self.whole:
            return Blocks(single_block_df, self.keys, size=2**31, longest=2**31)
        spark = self.samples.sparkSession
        index_col = quote_identifier(self.order)
        size = block_rows(spark)
        bucketed_df = with_columns(
            self.samples, {"_bucket": floor_div(index_col, size)}
        )
        bucket_aggs = {
            "_count": "count(1)",
            "_lowest": f"min({index_col})",
            "_highest": f"max({index_col})",
        }
        bucket_stats_df, metrics = checkpoint_with_metrics(
            aggregate(bucketed_df, [*self.keys, "_bucket"], bucket_aggs),
            rows="coalesce(sum(_count), 0)",
            lowest="coalesce(min(_lowest), 0)",
            highest="coalesce(max(_highest), 0)",
        )
        max_run_rows = min(metrics["rows"], metrics["highest"] - metrics["lowest"] + 1)
        df = (
            single_block_df
            if max_run_rows <= size
            else self._copy_into_blocks(
                bucketed_df, self._placed(bucket_stats_df, metrics["n"]), size
            )
        )
        return Blocks(
            spread(df, metrics["rows"], [*self.keys, BLOCK]),
            self.keys,
            size,
            max_run_rows,
        )

    def _placed(self, bucket_stats_df: DataFrame, n_buckets: int) -> DataFrame:
        """Return the buckets of multi-bucket runs, each with the ``_offset`` of its first row within the run."""
        # Catalyst would infer this null filter for only some consumers of the blocks, which would prevent shuffle reuse.
        bucket_stats_df = bucket_stats_df.where(
            " AND ".join(
                f"{name} IS NOT NULL"
                for name in quote_identifiers([*self.keys, "_bucket"])
            )
        )
        offsets_df = (
            OrderedTable(bucket_stats_df, self.keys, ["_bucket"], at_most=n_buckets)
            .scan(_offset=earlier("sum", "_count"), _total=scan_group("sum", "_count"))
            .frame.where("_count < _total")
        )
        if n_buckets <= broadcast_rows(bucket_stats_df.sparkSession):
            return broadcast_if_small(offsets_df, n_buckets)
        return prepare_lookup_table(offsets_df)

    def _copy_into_blocks(
        self, bucketed_df: DataFrame, offsets_df: DataFrame, size: int
    ) -> DataFrame:
        """Replicate each row to every block that may need it.

        A bucket's row count and min/max index give lower and upper bounds on each row's position (exact if
        the bucket has no gaps), so each block receives consecutive rows. Rows from buckets that start before
        the block have ``_edge`` set to their bucket's end position; counting back from it gives every position.
        """
        index_col = quote_identifier(self.order)
        min_position = f"_offset + greatest(0, _count - 1 - (_highest - {index_col}))"
        max_position = f"_offset + least(_count - 1, {index_col} - _lowest)"
        first_block = f"greatest(0, {min_position} - {self.after}) div {size}"
        last_block = (
            f"coalesce(least({max_position} + {self.before}, _total - 1), 0) div {size}"
        )
        return (
            bucketed_df.join(offsets_df, [*self.keys, "_bucket"], "left")
            .selectExpr(
                "*", f"explode(sequence({first_block}, {last_block})) AS {BLOCK}"
            )
            .selectExpr(
                *quote_identifiers(self.samples.columns),
                BLOCK,
                f"coalesce(_total, 0) > ({BLOCK} + 1) * {size} AS {CONTINUES}",
                f"if(_offset < {BLOCK} * {size}, _offset + _count, NULL) AS _edge",
            )
        )


def _compute_positions(rows: BlockArrays, size: int) -> dict[str, pa.Array]:
    block = rows.numbers(BLOCK)
    position = rows.n_before
    if "_edge" in rows.columns:
        # Rows with a non-null _edge sort first in their block, and the last of them has the maximum value.
        n_edge_rows = rows.counted("_edge", len(block), len(block))
        max_edge = rows.numbers("_edge")[rows.row - rows.n_before + n_edge_rows - 1]
        position = position + np.where(
            n_edge_rows, max_edge - n_edge_rows, block * size
        )
    return {POSITION: pa.array(position), IS_OWNED: pa.array(position // size == block)}


def _fuse_steps(steps: Sequence[Mapping[str, str]]) -> list[dict[str, str]]:
    """Merge adjacent independent steps into one projection, so that they run in a single pass over the rows."""
    fused = [dict(steps[0])]
    for columns in steps[1:]:
        step_sql = " ".join([*quote_identifiers(columns), *columns.values()]).lower()
        if any(
            re.search(
                rf"(?<!\w){re.escape(quote_identifier(name)[1:-1].lower())}(?!\w)",
                step_sql,
            )
            for name in fused[-1]
        ):
            fused.append({})
        fused[-1].update(columns)
    return fused
