"""Spreadsheet (``.xlsx``) exports as a Spark table.

Spark has no workbook source, so files are read as binary rows (the
``binaryFile`` source, or any table with ``path`` and ``content`` columns)
and each file's first sheet is decoded inside a ``mapInPandas`` task. Files
are independent, so a folder of exports is read in parallel, one file per
task at most; a single file is never split.

An ``.xlsx`` file is a zip archive of XML parts. The reader follows the
workbook's sheet list to the first sheet (or a named one), resolves shared
strings and inline strings, and streams the sheet's rows. Cells the writer
left out are NULL.

Sales sheets are typed by column name: ``InvoiceNo`` and ``StockCode`` stay
text (a numeric cell becomes its integer digits), ``InvoiceDate`` is a
serial day number from 1899-12-30 (rounded to the second) or
``MM/dd/yyyy HH:mm`` text, ``Quantity`` and ``CustomerID`` are integers and
``UnitPrice`` is a double. Sheets with other headers keep all their columns as
text, with day numbers in date columns written out, unless the caller gives a schema.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.functions.columns import DATE_NAMES, PRICE_NAMES, QUANTITY_NAMES, first_named

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

SALES_SHEET_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.TimestampNTZType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
    ]
)

ROW_ORIGIN = [T.StructField("path", T.StringType()), T.StructField("sheet_row", T.IntegerType())]

EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_TEXT_DATE = re.compile(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$")
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem: ET.Element) -> str:
    """Text of a string element and its runs, without phonetic hints."""
    parts = [elem, *elem.findall(f"{_MAIN}r")]
    return "".join(t.text or "" for part in parts for t in part.findall(f"{_MAIN}t"))


def _sheet_part(archive: zipfile.ZipFile, sheet_name: str | None) -> str:
    workbook = ET.fromstring(archive.read("xl/workbook.xml"))
    sheets = workbook.find(f"{_MAIN}sheets")
    chosen = None
    for sheet in sheets if sheets is not None else []:
        if sheet_name is None or sheet.get("name") == sheet_name:
            chosen = sheet
            break
    if chosen is None:
        raise ValueError(f"sheet {sheet_name!r} not found")
    rel_id = chosen.get(f"{_REL}id")
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError(f"sheet {sheet_name!r} has no part")


def sheet_cells(content: bytes, sheet_name: str | None = None) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
    """Rows of a sheet as ``(row_number, {column_index: (kind, value)})``.

    ``kind`` is ``'text'`` (shared, inline or formula strings), ``'number'``
    or ``'bool'``; error cells and empty cells are left out.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        names = set(archive.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            sst = ET.fromstring(archive.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.iter(f"{_MAIN}si")]
        part = _sheet_part(archive, sheet_name)
        with archive.open(part) as stream:
            next_row = 1
            for _, elem in ET.iterparse(stream, events=("end",)):
                if elem.tag != f"{_MAIN}row":
                    continue
                number = int(elem.get("r") or next_row)
                next_row = number + 1
                cells: dict[int, tuple[str, str]] = {}
                position = 0
                for c in elem.iter(f"{_MAIN}c"):
                    ref = c.get("r")
                    m = _CELL_REF.match(ref) if ref else None
                    col = _column_index(m.group(1)) if m else position
                    position = col + 1
                    kind = c.get("t", "n")
                    v = c.find(f"{_MAIN}v")
                    if kind == "inlineStr":
                        is_elem = c.find(f"{_MAIN}is")
                        if is_elem is not None:
                            cells[col] = ("text", _text_of(is_elem))
                    elif v is None or v.text is None:
                        continue
                    elif kind == "s":
                        cells[col] = ("text", shared[int(v.text)])
                    elif kind in ("str", "inlineStr"):
                        cells[col] = ("text", v.text)
                    elif kind == "b":
                        cells[col] = ("bool", v.text)
                    elif kind == "e":
                        continue
                    else:
                        cells[col] = ("number", v.text)
                yield number, cells
                elem.clear()


def _as_code(cell):
    if cell is None:
        return None
    kind, value = cell
    if kind == "number":
        x = float(value)
        return str(int(x)) if math.isfinite(x) and x == int(x) else value
    return value


def _as_text(cell):
    return None if cell is None else cell[1]


def _as_float(cell):
    if cell is None:
        return None
    try:
        return float(cell[1].strip())
    except ValueError:
        return None


def _as_int(cell):
    x = _as_float(cell)
    if x is None or not math.isfinite(x):
        return None
    return int(x)


def _as_time(cell):
    if cell is None:
        return None
    kind, value = cell
    if kind == "number":
        seconds = math.floor(float(value) * 86400 + 0.5)
        return EXCEL_EPOCH + dt.timedelta(seconds=seconds)
    if _TEXT_DATE.match(value):
        try:
            return dt.datetime.strptime(value, "%m/%d/%Y %H:%M")
        except ValueError:
            return None
    return None


def _as_date_text(cell):
    """A day number as ``yyyy-MM-dd HH:mm:ss``; text stays as it is."""
    if cell is None or cell[0] != "number":
        return _as_text(cell)
    return _as_time(cell).isoformat(sep=" ")


_CONVERTERS = {
    "InvoiceNo": _as_code,
    "StockCode": _as_code,
    "Description": _as_text,
    "Quantity": _as_int,
    "InvoiceDate": _as_time,
    "UnitPrice": _as_float,
    "CustomerID": _as_int,
    "Country": _as_text,
}

_TYPE_CONVERTERS = {
    T.StringType: _as_code,
    T.LongType: _as_int,
    T.DoubleType: _as_float,
    T.TimestampNTZType: _as_time,
}


def _converter(field: T.StructField):
    if field in SALES_SHEET_SCHEMA.fields:
        return _CONVERTERS[field.name]
    if isinstance(field.dataType, T.StringType) and field.name.lower() in DATE_NAMES:
        return _as_date_text
    if type(field.dataType) not in _TYPE_CONVERTERS:
        raise ValueError(f"column {field.name!r}: workbook cells are read as string, bigint, double or timestamp_ntz")
    return _TYPE_CONVERTERS[type(field.dataType)]


def sales_sheet_rows(
    path: str, content: bytes, sheet_name: str | None = None, schema: T.StructType = SALES_SHEET_SCHEMA
) -> list[tuple]:
    """Typed data rows of a workbook's sheet, with path and sheet row."""
    converters = [(field.name, _converter(field)) for field in schema.fields]
    rows = sheet_cells(content, sheet_name)
    header_cells = None
    out = []
    for number, cells in rows:
        if header_cells is None:
            header_cells = {col: _as_text(cell) for col, cell in cells.items()}
            by_name = {name: col for col, name in header_cells.items() if name is not None}
            continue
        values = []
        for name, convert in converters:
            col = by_name.get(name)
            values.append(convert(cells.get(col)) if col is not None else None)
        out.append((path, number, *values))
    return out


def _decode_files(batches: Iterator[pd.DataFrame], sheet_name: str | None, schema: T.StructType) -> Iterator[pd.DataFrame]:
    columns = [*(f.name for f in ROW_ORIGIN), *schema.names]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = sales_sheet_rows(path, bytes(content), sheet_name, schema)
            frame = pd.DataFrame(rows, columns=columns)
            frame["sheet_row"] = frame["sheet_row"].astype("Int64")
            for field in schema.fields:
                if isinstance(field.dataType, T.LongType):
                    frame[field.name] = frame[field.name].astype("Int64")
                elif isinstance(field.dataType, T.TimestampNTZType):
                    frame[field.name] = pd.to_datetime(frame[field.name])
            yield frame


def decode_workbooks(files: DataFrame, sheet_name: str | None = None, schema: T.StructType = SALES_SHEET_SCHEMA) -> DataFrame:
    """Sheet rows of every workbook in a table of ``path``/``content`` rows.

    Files are spread over tasks first, so each task decodes few files.
    """
    spread = files.select("path", "content").repartition("path")
    return spread.mapInPandas(lambda it: _decode_files(it, sheet_name, schema), T.StructType(ROW_ORIGIN + schema.fields))


BOUND_LINES_SCHEMA = T.StructType(
    [*ROW_ORIGIN, *(T.StructField(name, T.StringType()) for name in ("InvoiceNo", "InvoiceDate", "Quantity", "UnitPrice")), T.StructField("cells", T.MapType(T.StringType(), T.StringType()))]
)


def bound_rows(path: str, content: bytes, sheet_name: str | None = None) -> Iterator[tuple]:
    """Data rows of one workbook, its sales columns found by its own header names.

    Each role is the leftmost column with an accepted name, in any case. A workbook that
    lacks the date, quantity or price column is a ``ValueError``.
    """
    rows = sheet_cells(content, sheet_name)
    header = {}
    for _, cells in rows:
        header = {col: cell[1] for col, cell in sorted(cells.items())}
        break
    place = {name: col for col, name in reversed(header.items())}
    roles = {"date": DATE_NAMES, "quantity": QUANTITY_NAMES, "price": PRICE_NAMES, "invoice": ("invoiceno",)}
    bound = {role: place.get(first_named(list(header.values()), names)) for role, names in roles.items()}
    for role in ("date", "quantity", "price"):
        if bound[role] is None:
            raise ValueError(f"workbook {path!r} has no {role} column; expected one named {', '.join(roles[role])} (case-insensitive)")
    for number, cells in rows:
        kept = {name: _as_code(cells.get(col)) for name, col in place.items()}
        date = cells.get(bound["date"])
        try:
            sold_at = _as_date_text(date)
        except (OverflowError, ValueError):
            sold_at = None
        yield path, number, _as_code(cells.get(bound["invoice"])) or None, sold_at, _as_text(cells.get(bound["quantity"])), _as_text(cells.get(bound["price"])), kept


def decode_bound_workbooks(files: DataFrame, sheet_name: str | None = None) -> DataFrame:
    """Sales lines of workbooks that each name and order their columns in their own way.

    The invoice, date, quantity and price of every row come as text under the names that
    cleaning knows; ``cells`` keeps all columns of the row under their own header names.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield pd.DataFrame(bound_rows(path, bytes(content), sheet_name), columns=BOUND_LINES_SCHEMA.names)

    return files.select("path", "content").repartition("path").mapInPandas(decode, BOUND_LINES_SCHEMA)


def header_schema(files: DataFrame, sheet_name: str | None = None) -> T.StructType:
    """The columns that the header rows of all workbooks name, in sheet order.

    Sheets with only sales-sheet columns have that schema. Other columns are text.
    Only the distinct column names reach the driver.
    """

    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                _, cells = next(sheet_cells(bytes(content), sheet_name), (0, {}))
                yield pd.DataFrame([(col, cell[1]) for col, cell in cells.items()], columns=["place", "name"])

    named = files.select("content").mapInPandas(headers, "place int, name string").where("trim(name) != ''")
    names = [row["name"] for row in named.groupBy("name").agg(F.min("place").alias("place")).orderBy("place", "name").collect()]
    known = {field.name: field for field in SALES_SHEET_SCHEMA.fields}
    if set(names) <= set(known):
        return SALES_SHEET_SCHEMA
    return T.StructType([known.get(name, T.StructField(name, T.StringType())) for name in names])


# Both suffixes; what isn't a zip archive of XML parts raises an error when decoded.
WORKBOOK_FILES = "*.[xX][lL][sS]{,[xX]}"


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Workbook files under ``path`` (a file or folder) as binary rows."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", WORKBOOK_FILES)
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "modificationTime", "length", "content")
    )


def scan_workbooks(
    spark: SparkSession, path: str, sheet_name: str | None = None, schema: T.StructType | str | None = None
) -> DataFrame:
    """First-sheet rows of every workbook file under ``path``.

    Without a schema the header rows name the columns, see ``header_schema``.
    """
    files = read_workbook_files(spark, path)
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    return decode_workbooks(files, sheet_name, schema or header_schema(files, sheet_name))


def workbook_data(rows: DataFrame) -> DataFrame:
    """The sheet's own columns, without file path or row number."""
    return rows.select(*[F.col(f.name) for f in SALES_SHEET_SCHEMA.fields])
