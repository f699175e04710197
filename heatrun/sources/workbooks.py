"""Read study workbooks (.xlsx). Spark has no xlsx reader, so tasks decode the first sheet and the rest runs in SQL."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatrun.functions.clocks import clock_seconds, day_fraction_seconds, format_clock
from heatrun.functions.readings import finite_or_null
from heatrun.functions.sql import (
    with_columns_evaluated_once,
    quote_identifier,
    text,
    with_columns,
)
from heatrun.rig import FILE_KEY, INDEX_COL, RUN_COL

TIME_HEADER = "time"

_SHEET_SCHEMA = (
    f"{RUN_COL} bigint, file_name string, problem string, headers array<string>, "
    "rows array<struct<time_text: string, numbers: array<double>>>"
)
_DECODE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    EOFError,
    RuntimeError,
)
_ESCAPED_CHAR_PATTERN = re.compile(r"_x([0-9A-CEFa-cef][0-9A-Fa-f]{3})_")

Cell = float | str


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Return one row per workbook with the first sheet's ``headers`` and ``rows``, or a ``problem`` if it is unreadable."""
    schema = StructType.fromDDL(_SHEET_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [{**file, **_decode_workbook(file["body"])}], arrow_schema
                )

    return files.select(*FILE_KEY, "body").mapInArrow(decode_batches, schema)


def explode_sheet_readings(sheets: DataFrame) -> DataFrame:
    """Unpivot to one row per sheet row and named column, excluding the time. Non-numeric cells give null readings."""
    cells_df = _explode_sheet_rows(sheets).selectExpr(
        "*", "posexplode(headers) AS (_column, header)"
    )
    return cells_df.where("header IS NOT NULL AND _column != _time_column").selectExpr(
        RUN_COL,
        INDEX_COL,
        "_column + 1 AS column_no",
        "header",
        "clock",
        f"{finite_or_null('get(numbers, _column)')} AS reading",
    )


def validate_headers(sheets: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Set ``problem`` on sheets that are missing the time header or any header in ``{output column: header}``."""
    missing_headers = f"array_except(array({', '.join(map(text, [TIME_HEADER, *headers.values()]))}), headers)"
    error_message = f"if(size({missing_headers}) > 0, concat('lacks ', array_join({missing_headers}, '; ')), NULL)"
    return with_columns(sheets, {"problem": f"coalesce(problem, {error_message})"})


def extract_sheet_samples(sheets: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Return one wide row per sheet row with its ``clock`` and a reading for each ``{output column: header}``."""
    reading_exprs = (
        f"{finite_or_null(f'get(numbers, {_header_index_expr(header)})')} AS {quote_identifier(output_col)}"
        for output_col, header in headers.items()
    )
    return _explode_sheet_rows(sheets).selectExpr(
        RUN_COL, INDEX_COL, "clock", *reading_exprs
    )


def _header_index_expr(header: str) -> str:
    return f"int(array_position(headers, {text(header)}) - 1)"


def _explode_sheet_rows(sheets: DataFrame) -> DataFrame:
    valid_df = with_columns_evaluated_once(
        sheets.where("problem IS NULL"),
        {"_time_column": _header_index_expr(TIME_HEADER)},
    )
    exploded_df = valid_df.selectExpr(
        RUN_COL, "headers", "_time_column", "posexplode(rows) AS (_offset, _row)"
    )
    numeric_seconds = day_fraction_seconds(
        finite_or_null("get(_row.numbers, _time_column)")
    )
    with_seconds_df = with_columns_evaluated_once(
        exploded_df,
        {"_seconds": f"coalesce({clock_seconds('_row.time_text')}, {numeric_seconds})"},
    )
    return with_seconds_df.selectExpr(
        RUN_COL,
        f"bigint(_offset) AS {INDEX_COL}",
        f"{format_clock('_seconds')} AS clock",
        "headers",
        "_time_column",
        "_row.numbers AS numbers",
    )


def _decode_workbook(body: bytes) -> dict:
    if not body:
        return {"problem": "empty"}
    try:
        with zipfile.ZipFile(io.BytesIO(body)) as archive:
            grid = _read_first_sheet(archive)
    except _DECODE_ERRORS as error:
        return {"problem": f"broken: {error}"}
    header_row = grid.get(1, {})
    headers = [
        _cell_to_text(header_row.get(column))
        for column in range(max(header_row, default=-1) + 1)
    ]
    time_column = headers.index(TIME_HEADER) if TIME_HEADER in headers else None
    rows = [
        {
            "time_text": _only(str, cells.get(time_column)),
            "numbers": [
                _only(float, cells.get(column)) for column in range(len(headers))
            ],
        }
        for cells in (grid.get(row, {}) for row in range(2, max(grid, default=1) + 1))
    ]
    return {"headers": headers, "rows": rows}


def _read_first_sheet(archive: zipfile.ZipFile) -> dict[int, dict[int, Cell]]:
    """Return the first sheet's non-empty cells, keyed by 1-based row and 0-based column."""
    relationships = {
        rel.get("Id"): rel.attrib
        for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    }

    def read_part(rel: Mapping[str, str]) -> ElementTree.Element:
        return ElementTree.fromstring(
            archive.read(posixpath.normpath(posixpath.join("/xl", rel["Target"]))[1:])
        )

    shared_strings = [
        _extract_text(item)
        for rel in relationships.values()
        if rel["Type"].endswith("/sharedStrings")
        for item in read_part(rel)
    ]
    first_sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    rel_ids = [
        value for name, value in first_sheet.attrib.items() if name.endswith("}id")
    ]

    grid, row_no = {}, 0
    for row in read_part(relationships[rel_ids[0]]).iterfind("{*}sheetData/{*}row"):
        row_no, column = int(row.get("r", row_no + 1)), -1
        for cell in row.iterfind("{*}c"):
            column = _parse_column_index(cell.get("r")) if cell.get("r") else column + 1
            if (value := _parse_cell_value(cell, shared_strings)) != "":
                grid.setdefault(row_no, {})[column] = value
    return grid


def _parse_cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> Cell:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.iterfind("{*}is")))
    raw_value = cell.findtext(cell.tag[:-1] + "v", "")
    if raw_value and cell_type == "s":
        return shared_strings[int(raw_value)]
    return float(raw_value) if raw_value and cell_type == "n" else raw_value


def _extract_text(item: ElementTree.Element) -> str:
    escaped_text = "".join(
        node.text or ""
        for node in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )
    return _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), escaped_text)


def _parse_column_index(cell_ref: str) -> int:
    column_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no - 1


def _only(expected_type: type, value: Cell | None) -> Cell | None:
    return value if isinstance(value, expected_type) else None


def _cell_to_text(value: Cell | None) -> str | None:
    return repr(value).removesuffix(".0") if isinstance(value, float) else value
