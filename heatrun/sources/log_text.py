"""Parse logger CSV text with built-in Spark functions.

Spark's CSV reader provides no line numbers and maps all files to one header by position, which
silently swaps probes when headers differ. Each body is therefore parsed here against its own header.
Loggers do not quote values, so every comma is a delimiter.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from heatrun.functions.readings import finite_or_null, is_finite, parse_decimal
from heatrun.functions.sql import (
    with_columns_evaluated_once,
    double,
    quote_identifier,
    quote_identifiers,
    text,
)
from heatrun.rig import FAULT_VALUE, FILE_KEY

IS_READABLE = "(problem IS NULL)"

_BOM_PATTERN = text(r"\A\x{FEFF}")
_CRLF, _LF = text("\r\n"), text("\n")
_WHITESPACE_CHARS = text(" \t")


def split_non_blank_lines(body: str) -> str:
    """Return a SQL expression for a body's non-blank lines, without line endings or a leading byte-order mark."""
    without_bom = f"regexp_replace(string({body}), {_BOM_PATTERN}, '')"
    # Splitting on a single literal character avoids regex matching.
    lines = f"split(replace({without_bom}, {_CRLF}, {_LF}), {_LF})"
    return f"filter({lines}, line -> trim(LEADING {_WHITESPACE_CHARS} FROM line) != '')"


def parse_bodies(files: DataFrame, keep_body: bool = False) -> DataFrame:
    """Parse ``body`` into ``header``, ``lines``, ``n_rows``, ``problem`` and ``bad_line_no``.

    Blank lines are skipped. ``problem`` is ``empty`` if there is no header, ``too_many_cells`` if a data line has
    more cells than the header (``bad_line_no`` is the first such line), and null for a readable file.
    """
    passthrough_cols = quote_identifiers(
        name for name in files.columns if keep_body or name != "body"
    )
    split_df = with_columns_evaluated_once(
        files, {"_lines": split_non_blank_lines("body")}
    )
    split_df = with_columns_evaluated_once(
        split_df,
        {
            "header": "split(get(_lines, 0), ',')",
            "lines": "slice(_lines, 2, size(_lines))",
        },
    )
    has_extra_cells = "line -> octet_length(line) - octet_length(replace(line, ',', '')) >= size(header)"
    validated_df = with_columns_evaluated_once(
        split_df,
        {"_too_wide": f"array_position(transform(lines, {has_extra_cells}), true)"},
    )
    return validated_df.selectExpr(
        *passthrough_cols,
        "header",
        "lines",
        "bigint(size(lines)) AS n_rows",
        "CASE WHEN header IS NULL THEN 'empty' WHEN _too_wide > 0 THEN 'too_many_cells' END AS problem",
        "nullif(_too_wide, 0) AS bad_line_no",
    )


def explode_data_lines(
    parsed_df: DataFrame, keep: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Return one row per data line with the ``keep`` columns, a 1-based ``line_no`` and ``cells``."""
    explode_expr = (
        "posexplode(transform(lines, line -> split(line, ','))) AS (_offset, cells)"
    )
    return parsed_df.selectExpr(*quote_identifiers(keep), explode_expr).selectExpr(
        *quote_identifiers(keep), "_offset + 1L AS line_no", "cells"
    )


def find_header_index(name: str, header: str = "header") -> str:
    """Return a SQL expression for the 0-based index of the first header cell equal to ``name``, or null if absent."""
    return f"int(nullif(array_position({header}, {text(name)}), 0) - 1)"


def select_cells_by_header(
    parsed_df: DataFrame,
    columns: Mapping[str, str],
    keep: Sequence[str] = FILE_KEY,
    header: str = "header",
) -> DataFrame:
    """Return one row per data line with the cell text for each ``{output column: header name}``, or null if absent."""
    offsets = {
        f"_offset_{i}": find_header_index(name, header)
        for i, name in enumerate(columns.values())
    }
    lines_df = explode_data_lines(
        with_columns_evaluated_once(parsed_df, offsets), [*keep, *offsets]
    )
    cell_exprs = (
        f"get(cells, {offset}) AS {quote_identifier(output_col)}"
        for output_col, offset in zip(columns, offsets)
    )
    return lines_df.selectExpr(*quote_identifiers(keep), "line_no", *cell_exprs)


def parse_finite_number(cell: str) -> str:
    """Return a SQL expression that parses a cell as a finite number, or null if it is invalid."""
    return finite_or_null(parse_decimal(cell))


def add_probe_means(
    parsed_df: DataFrame, groups: Mapping[str, str], skip_faults: bool = False
) -> DataFrame:
    """For each ``{output column: header prefix}``, add an array of per-line means over the matching numeric cells."""
    is_valid = is_finite("x") + (
        f" AND x != {double(FAULT_VALUE)}" if skip_faults else ""
    )
    merge_lambda = (
        f"(s, x) -> if({is_valid}, struct(s.total + x AS total, s.n + 1 AS n), s)"
    )
    offsets, means = {}, {}
    for output_col, prefix in groups.items():
        offsets_col = f"_offsets_{len(offsets)}"
        offsets[offsets_col] = (
            f"array_compact(transform(header, (name, i) -> if(startswith(name, {text(prefix)}), i, NULL)))"
        )
        values_expr = f"transform({offsets_col}, i -> {parse_decimal('get(cells, i)')})"
        mean_expr = f"aggregate({values_expr}, struct(0D AS total, 0 AS n), {merge_lambda}, s -> try_divide(s.total, s.n))"
        means[output_col] = f"transform(_cells, cells -> {mean_expr})"
    split_df = with_columns_evaluated_once(
        parsed_df, {"_cells": "transform(lines, line -> split(line, ','))", **offsets}
    )
    return with_columns_evaluated_once(split_df, means).drop("_cells", *offsets)
