"""Running totals, forward and backward fills, and row numbering over ordered groups of any size.

A plain window processes each group in a single task, so it is only used when the groups are known
to be small. Otherwise the table is range-partitioned, each partition is scanned independently, and a
second window over the per-partition aggregates supplies the contribution of the other partitions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from heatrun.functions.sql import (
    aggregate,
    over,
    quote_identifiers,
    rows_between,
    with_columns,
)
from heatrun.operators.sizing import checkpoint, checkpoint_with_metrics
from heatrun.settings import task_rows

_COMBINE_TEMPLATES = {
    "sum": "({} + {})",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}
_UNBOUNDED_FRAME = rows_between(None, None)


class Scan(NamedTuple):
    """The ``sum``, ``min`` or ``max`` of an expression over a window frame. The sum of an empty frame is 0."""

    function: str
    value: str
    frame: str
    backwards: bool = False

    def window(self, expr: str, keys: Sequence[str], order_by: Sequence[str]) -> str:
        """Return the SQL window expression that applies this scan's function and frame to ``expr``."""
        window_expr = f"{self.function}({expr}) {over(keys, order_by, self.frame, self.backwards)}"
        return f"coalesce({window_expr}, 0)" if self.function == "sum" else window_expr


def earlier(function: str, expr: str) -> Scan:
    """Aggregate all rows of the group that precede the current row."""
    return Scan(function, expr, rows_between(None, -1))


def scan_following(function: str, expr: str) -> Scan:
    """Aggregate all rows of the group that follow the current row."""
    # Reverse the sort order, because Spark recomputes a frame that ends at UNBOUNDED FOLLOWING for every row.
    return Scan(function, expr, rows_between(None, -1), backwards=True)


def scan_group(function: str, expr: str) -> Scan:
    """Aggregate the whole group."""
    return Scan(function, expr, _UNBOUNDED_FRAME)


@dataclass(frozen=True)
class OrderedTable:
    """A table grouped by non-null ``keys``, in which ``order`` is unique within each group.

    ``at_most`` is a guaranteed upper bound on the rows per group. If omitted, the largest group is measured.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    at_most: float = math.inf

    def where(self, condition: str) -> Self:
        """Filter rows by a SQL condition."""
        return replace(self, frame=self.frame.where(condition))

    def with_columns(self, **columns: str) -> Self:
        """Add or replace columns using row-wise SQL expressions."""
        return replace(self, frame=with_columns(self.frame, columns))

    def interleaved(self, key: str, cardinality: int) -> Self:
        """Merge groups that differ only in ``key``, which has ``cardinality`` values and becomes the tiebreaker."""
        keys = [name for name in self.keys if name != key]
        return replace(
            self,
            keys=keys,
            order=[*self.order, key],
            at_most=self.at_most * cardinality,
        )

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number within each group."""
        return self.scan(**{name: earlier("sum", "1L")}).with_columns(
            **{name: f"{name} + 1"}
        )

    def scan(self, **scans: Scan) -> Self:
        """Add one column per scan."""
        frame, max_group_rows = self.frame, self.at_most
        max_task_rows = task_rows(frame.sparkSession)
        if max_group_rows > max_task_rows:
            frame, metrics = checkpoint_with_metrics(frame)
            max_group_rows = metrics["n"]
            if max_group_rows > max_task_rows and self.keys:
                max_group_rows = (
                    aggregate(frame, self.keys, {"_n": "count(1)"})
                    .selectExpr("max(_n)")
                    .first()[0]
                )
            if max_group_rows > max_task_rows:
                scanned_df = self._scan_in_ranges(
                    frame, math.ceil(metrics["n"] / max_task_rows), scans
                )
                return replace(self, frame=scanned_df, at_most=max_group_rows)
        columns = {
            name: scan.window(scan.value, self.keys, self.order)
            for name, scan in scans.items()
        }
        return replace(self, frame=with_columns(frame, columns), at_most=max_group_rows)

    def _scan_in_ranges(
        self, frame: DataFrame, n_partitions: int, scans: Mapping[str, Scan]
    ) -> DataFrame:
        # Range boundaries are sampled, so checkpoint to keep them stable across both reads and task retries.
        partitioned_df = frame.repartitionByRange(
            n_partitions, *quote_identifiers([*self.keys, *self.order])
        )
        partitioned_df = checkpoint(
            with_columns(partitioned_df, {"_range": "spark_partition_id()"})
        )
        range_key = [*self.keys, "_range"]

        totals_df = aggregate(
            partitioned_df,
            range_key,
            {f"_{name}": f"{s.function}({s.value})" for name, s in scans.items()},
        )
        cross_partition_df = with_columns(
            totals_df,
            {
                f"_{name}": s.window(f"_{name}", self.keys, ["_range"])
                for name, s in scans.items()
            },
        )
        columns = {}
        for name, scan in scans.items():
            local_expr = scan.window(scan.value, range_key, self.order)
            combined_expr = _COMBINE_TEMPLATES[scan.function].format(
                f"_{name}", local_expr
            )
            columns[name] = (
                f"_{name}" if scan.frame == _UNBOUNDED_FRAME else combined_expr
            )
        return with_columns(
            partitioned_df.join(cross_partition_df, range_key), columns
        ).drop("_range", *(f"_{name}" for name in scans))
