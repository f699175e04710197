"""Builders for test input. All readings, names and file contents are synthetic."""

import io
import zipfile
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from heatrun.sources.tables import SCHEMAS

LOG_HEADER = "Time,AA03-1-1,AA03-1-2,UN-1-1,UN-2-1,SE02-1-1"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def write_rows(path, table, rows):
    """Write tuples as a Parquet file with the schema of an input table."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(", "))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def write_run_file(root, run, name, body):
    """Write a file to a run's partition directory and return its path."""
    path = root / f"series_id={run}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(body.encode() if isinstance(body, str) else body)
    return path


def make_log_name(minute, second=0):
    return f"LogFile_2025-03-30-{1 + minute // 60:02}-{minute % 60:02}-{second:02}.csv"


def make_log_body(temperatures):
    """Build a well-formed CSV log whose AA03 channels average to the given temperatures."""
    lines = (
        f"00:{n % 60:02}.0,{t - 0.25},{t + 0.25},{t * 1.2},{t * 1.1},{t + 1}"
        for n, t in enumerate(temperatures)
    )
    return "\n".join([LOG_HEADER, *lines]) + "\n"


def master_rows(run, temperatures, start=0):
    """Build master log rows with all four channels derived from one temperature series."""
    return [
        (
            run,
            index,
            *((None,) * 4 if t is None else (t, t * 1.2, t * 1.1, t + 1.0)),
            make_log_name(0),
            "00:00:00",
        )
        for index, t in enumerate(temperatures, start)
    ]


def make_workbook(rows, shared_strings=False):
    """Build an .xlsx file with ``rows`` in its first sheet, stored after a notes sheet in the archive. None omits a cell."""
    strings = []

    def render_cell(address, value):
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{value:d}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if value.startswith("#"):
            return f'<c r="{address}" t="e"><v>{value}</v></c>'
        rich_text = "".join(
            f'<r><t xml:space="preserve">{escape(part)}</t></r>'
            for part in (value[:2], value[2:])
        )
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{rich_text}</is></c>'
        strings.append(f"<si>{rich_text}</si>")
        return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'

    def render_sheet(sheet_rows):
        body = "".join(
            f'<row r="{n}">{"".join(render_cell(f"{chr(65 + i)}{n}", v) for i, v in enumerate(row) if v is not None)}</row>'
            for n, row in enumerate(sheet_rows, 1)
        )
        return f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>{body}</sheetData></worksheet>'

    relationships = (
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    )
    parts = {
        "xl/worksheets/sheet1.xml": render_sheet([["notes"]]),
        "xl/worksheets/sheet2.xml": render_sheet(rows),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SHEET_NAMESPACE}">{"".join(strings)}</sst>',
        "xl/workbook.xml": f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
        '<sheets><sheet name="Data" r:id="rId1"/><sheet name="Notes" r:id="rId0"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        + "".join(
            f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(relationships)
        )
        + "</Relationships>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
