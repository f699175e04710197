"""Small helpers for composing Spark SQL expressions.

The library builds expressions as SQL strings. A wide expression then reaches the JVM in one call,
whereas a ``Column`` tree takes one call per node, and Catalyst sees the same plan either way.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks, since sheet headers contain dots, brackets and spaces."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name with backticks."""
    return [quote_identifier(name) for name in names]


def text(value: str) -> str:
    """Build an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Build a SQL double literal; a bare ``0.02`` would be parsed as a decimal."""
    return f"({float(value)!r}D)"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from named expressions."""
    return (
        "named_struct("
        + ", ".join(f"{text(name)}, {expr}" for name, expr in fields.items())
        + ")"
    )


def inline_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that expands each input row into ``rows``. Unlike ``unpivot``, it preserves partitioning."""
    return "inline(array(" + ", ".join(struct(row) for row in rows) + "))"


def over(
    partition_by: Sequence[str],
    order_by: Sequence[str],
    frame: str = "",
    descending: bool = False,
) -> str:
    """Build the ``OVER`` clause of a window function."""
    partition_clause = (
        f"PARTITION BY {', '.join(quote_identifiers(partition_by))} "
        if partition_by
        else ""
    )
    ordering = ", ".join(
        f"{name} DESC" if descending else name for name in quote_identifiers(order_by)
    )
    return f"OVER ({partition_clause}ORDER BY {ordering} {frame})"


def rows_between(start: int | None, end: int | None) -> str:
    """Build a window frame from offsets relative to the current row; ``None`` leaves that side unbounded."""

    def format_bound(offset: int | None, direction: str) -> str:
        if offset is None:
            return f"UNBOUNDED {direction}"
        if offset == 0:
            return "CURRENT ROW"
        return f"{-offset} PRECEDING" if offset < 0 else f"{offset} FOLLOWING"

    return f"ROWS BETWEEN {format_bound(start, 'PRECEDING')} AND {format_bound(end, 'FOLLOWING')}"


def floor_div(value: str, divisor: int) -> str:
    """Build an integer division that rounds down, including for negative values."""
    return f"((({value}) - pmod({value}, {divisor})) div {divisor})"


def with_columns(frame: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns."""
    return frame.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def aggregate(
    frame: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return frame.groupBy(*quote_identifiers(keys)).agg(
        *(
            F.expr(f"{expr} AS {quote_identifier(name)}")
            for name, expr in columns.items()
        )
    )


def with_columns_evaluated_once(
    frame: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Add expensive columns through a generator, so Catalyst cannot inline them into later filters or lambdas."""
    return frame.selectExpr("*", inline_rows([columns]))
