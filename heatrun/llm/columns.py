"""Helpers for transforming a caller's DataFrame without column name collisions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from heatrun.functions.sql import quote_identifier


def pack_original_row(frame: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pack the input row into an ``original`` struct and select it alongside the given working columns."""
    return frame.selectExpr(
        "struct(*) AS original",
        *(f"{expr} AS {name}" for name, expr in columns.items()),
    )


def unpack_original_row(
    frame: DataFrame, result_columns: Iterable[str] = ()
) -> DataFrame:
    """Restore the original columns and append ``result_columns``, which replace columns of the same name."""
    result_columns = list(result_columns)
    names = [
        name
        for name in frame.schema["original"].dataType.names
        if name.lower() not in result_columns
    ]
    return frame.selectExpr(
        *(f"original.{quote_identifier(name)}" for name in names), *result_columns
    )


def row_hash(docs: DataFrame) -> str:
    """Return SQL that hashes ``text`` and, if present, ``doc_id``, which spreads duplicate texts across tasks."""
    return (
        "xxhash64(doc_id, text)"
        if "doc_id" in map(str.lower, docs.columns)
        else "xxhash64(text)"
    )


def let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``value`` to ``name`` in ``body``, evaluating it once however often lambdas use it."""
    return f"transform(array({value}), {name} -> {body})[0]"
