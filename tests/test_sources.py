"""Scans, sinks, workbooks and the daily-table store, with files written to
fresh folders."""

from __future__ import annotations

import datetime as dt
import glob
import io
import os
import zipfile

import pytest

from pyspark.sql import functions as F

from salescast.operators.daily import daily_features, daily_totals
from salescast.operators.clean import clean_sales
from salescast.plans import upsert, workbooks
from salescast.sources import files
from salescast.sources.workbooks import SALES_SHEET_SCHEMA, bound_rows, decode_bound_workbooks, decode_workbooks, sales_sheet_rows, scan_workbooks
from tests.oracle import assert_rows_match
from tests.test_cleaning import RAW, RAW_SCHEMA

# Made-up lines whose text needs quoting in CSV.
AWKWARD = [
    ("1", 'quote " and, comma', " padded ", dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
    ("2", "line\nbreak", "", dt.datetime(2024, 1, 2, 10, 0, 0)),
    ("3", "naïve café — ünïcode", None, None),
    ("4", "double  space nbsp", "x", dt.datetime(2024, 1, 3, 0, 0, 0, 1)),
]
AWKWARD_SCHEMA = "id string, text string, other string, ts timestamp_ntz"


def test_csv_round_trip_keeps_values(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, AWKWARD_SCHEMA)
    target = os.path.join(scratch_dir, "lines.CSV")
    files.write_csv(df.repartition(2), target)
    back = files.scan_csv(spark, target, df.schema)
    assert_rows_match(back.collect(), df.collect())


def test_sink_csv_writes_one_ordered_file(spark, scratch_dir):
    table = daily_features(daily_totals(clean_sales(spark.createDataFrame(RAW, RAW_SCHEMA))))
    target = os.path.join(scratch_dir, "daily_sales")
    spark.range(3).write.csv(target)
    files.sink_csv(table.orderBy(F.col("date").desc()).repartition(3), target)
    parts = glob.glob(os.path.join(target, "part-*"))
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0].startswith("date,daily_revenue")
    dates = [line.split(",")[0] for line in lines[1:]]
    assert dates == sorted(dates) and dates[0] == "2024-01-01" and len(dates) == 10


def test_publish_replaces_only_written_dates(spark, scratch_dir):
    target = os.path.join(scratch_dir, "published")
    def day(d):
        return dt.date(2024, 1, d)

    first = spark.createDataFrame([(1, day(1)), (2, day(2))], "v int, sale_date date")
    files.publish_partitioned(first, target, "sale_date")
    second = spark.createDataFrame([(20, day(2)), (30, day(3))], "v int, sale_date date")
    files.publish_partitioned(second, target, "sale_date")
    back = sorted(tuple(r) for r in spark.read.schema("v int, sale_date date").parquet(target).collect())
    assert back == [(1, day(1)), (20, day(2)), (30, day(3))]


def test_series_metadata_round_trip(spark, scratch_dir):
    bounds = spark.createDataFrame([(dt.date(2024, 1, 1), dt.date(2024, 1, 10))], "min_date date, max_date date")
    target = os.path.join(scratch_dir, "metadata.json")
    files.write_series_metadata(bounds, target)
    files.write_series_metadata(bounds, target)
    assert tuple(files.read_series_metadata(spark, target).first()) == ("2024-01-01", "2024-01-10")
    assert tuple(files.metadata_bounds(files.read_series_metadata(spark, target)).first()) == tuple(bounds.first())


def test_source_format_by_suffix():
    assert files.source_format("/x/book.XLSX") == "workbook"
    assert files.source_format("/x/old.xls") == "workbook"
    assert files.source_format("/x/lines.Csv") == "csv"
    assert files.source_format("/x/lines.parquet") == "parquet"
    assert files.source_format("/x/lines_dir/") == "parquet"


def _xlsx(rows_xml: str, shared: list[str]) -> bytes:
    """A minimal made-up workbook: a 'Sales' sheet, then a 'Notes' sheet."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    pkg = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
    wtype = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {ns} {rel_ns}><sheets><sheet name="Sales" sheetId="1" r:id="rId7"/>'
            f'<sheet name="Notes" sheetId="2" r:id="rId8"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships {pkg}><Relationship Id="rId8" Type="{wtype}" Target="worksheets/notes.xml"/>'
            f'<Relationship Id="rId7" Type="{wtype}" Target="worksheets/sales.xml"/></Relationships>',
        )
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        z.writestr("xl/worksheets/sales.xml", f"<worksheet {ns}><sheetData>{rows_xml}</sheetData></worksheet>")
        z.writestr(
            "xl/worksheets/notes.xml",
            f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>ignored</t></is></c></row>'
            "</sheetData></worksheet>",
        )
    return buf.getvalue()


HEADER = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]


def _header_row() -> str:
    cells = "".join(f'<c r="{chr(65 + i)}1" t="s"><v>{i}</v></c>' for i in range(len(HEADER)))
    return f'<row r="1">{cells}</row>'


def test_workbook_cells(spark):
    shared = HEADER + ["85123A", "WHITE &amp; RED"]
    rows = (
        _header_row()
        + '<row r="2"><c r="A2"><v>536365</v></c><c r="B2" t="s"><v>8</v></c><c r="C2" t="s"><v>9</v></c>'
        '<c r="D2"><v>6</v></c><c r="E2" s="1"><v>44953.45694444</v></c><c r="F2"><v>2.55</v></c>'
        '<c r="G2"><v>17850</v></c><c r="H2" t="inlineStr"><is><t>United Kingdom</t></is></c></row>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t>C536379</t></is></c><c r="B4"><v>22633</v></c>'
        '<c r="D4"><v>-1</v></c><c r="E4" t="inlineStr"><is><t>12/01/2010 09:41</t></is></c>'
        '<c r="F4"><v>27.5</v></c></row>'
    )
    content = _xlsx(rows, shared)
    got = sales_sheet_rows("a.xlsx", content)
    assert got[0] == (
        "a.xlsx", 2, "536365", "85123A", "WHITE & RED", 6, dt.datetime(2023, 1, 27, 10, 58), 2.55, 17850, "United Kingdom",
    )
    assert got[1] == ("a.xlsx", 4, "C536379", "22633", None, -1, dt.datetime(2010, 12, 1, 9, 41), 27.5, None, None)


def test_workbooks_in_parallel(spark, scratch_dir):
    shared = HEADER + ["X1"]
    books = []
    for i in range(3):
        rows = _header_row() + "".join(
            f'<row r="{r}"><c r="A{r}"><v>{i * 100 + r}</v></c><c r="B{r}" t="s"><v>8</v></c>'
            f'<c r="D{r}"><v>{r}</v></c><c r="E{r}" t="inlineStr"><is><t>not a time</t></is></c></row>'
            for r in range(2, 2 + i + 1)
        )
        path = os.path.join(scratch_dir, f"book{i}.xlsx")
        with open(path, "wb") as fh:
            fh.write(_xlsx(rows, shared))
        books.append(path)
    table = scan_workbooks(spark, scratch_dir)
    assert table.count() == 1 + 2 + 3
    assert [f.name for f in table.schema.fields][2:] == [f.name for f in SALES_SHEET_SCHEMA.fields]
    assert table.filter(F.col("InvoiceDate").isNotNull()).count() == 0
    assert files.scan_auto(spark, books[2]).count() == 3


def test_decode_workbook_rows_from_table(spark):
    content = _xlsx(_header_row() + '<row r="2"><c r="A2"><v>1</v></c></row>', HEADER)
    df = spark.createDataFrame([("p.xlsx", bytearray(content))], "path string, content binary")
    assert decode_workbooks(df).first()["InvoiceNo"] == "1"


def test_daily_store_upsert_is_idempotent(spark, scratch_dir):
    raw = spark.createDataFrame(RAW, RAW_SCHEMA).withColumn(
        "source_file", F.concat(F.lit("f"), F.col("InvoiceDate").substr(9, 2))
    )
    early = raw.filter(F.col("InvoiceDate") < "2024-01-05")
    late = raw.filter(~(F.col("InvoiceDate") < "2024-01-05") | F.col("InvoiceDate").isNull())
    store = os.path.join(scratch_dir, "store")
    upsert.create_daily_store(spark, store, early)
    upsert.merge_into_daily_store(spark, store, late)
    once = sorted(tuple(r) for r in upsert.read_daily_store(spark, store).collect())
    upsert.merge_into_daily_store(spark, store, late)
    twice = sorted(tuple(r) for r in upsert.read_daily_store(spark, store).collect())
    direct = sorted(tuple(r) for r in daily_features(daily_totals(clean_sales(raw))).collect())
    assert once == twice == direct


def test_compaction_keeps_totals_and_batches(spark, scratch_dir, monkeypatch):
    raw = spark.createDataFrame(RAW, RAW_SCHEMA)
    store, rows = os.path.join(scratch_dir, "store"), lambda: sorted(map(tuple, upsert.stored_days(spark, store).collect()))
    batches = {"even": raw.where("crc32(InvoiceDate) % 2 = 0"), "odd": raw.where("crc32(InvoiceDate) % 2 = 1"), "again": raw}
    merge = lambda name: upsert.merge_into_daily_store(spark, store, batches[name], name)
    merge("even")
    merge("odd")
    before = rows()
    assert [r[:4] for r in before] == sorted(map(tuple, daily_totals(clean_sales(raw)).collect()))

    with monkeypatch.context() as stopped:
        stopped.setattr(upsert, "compactions_path", lambda _: "nowhere://")
        with pytest.raises(Exception):
            upsert.compact_partials(spark, store)
    assert rows() == before
    for _ in range(2):
        upsert.compact_partials(spark, store)
        assert rows() == before
        assert len(upsert.read_partials(spark, store).inputFiles()) == 1
        merge("even")
        assert rows() == before
    merge("again")
    doubled = rows()
    assert [(r[0], r[2], r[3]) for r in doubled] == [(r[0], 2 * r[2], r[3]) for r in before]
    assert [r[4] for r in doubled] == [r[4] + 1 for r in before]
    upsert.compact_partials(spark, store)
    assert rows() == doubled


def test_every_source_format_gives_the_same_daily_table(spark, scratch_dir):
    lines = spark.createDataFrame(RAW, RAW_SCHEMA)
    files.write_csv(lines, os.path.join(scratch_dir, "sales.csv"))
    lines.write.parquet(os.path.join(scratch_dir, "sales.parquet"))
    lines.write.parquet(os.path.join(scratch_dir, "sales_dir"))
    want = sorted(tuple(r) for r in daily_features(daily_totals(clean_sales(lines))).collect())
    for name in ("sales.csv", "sales.parquet", "sales_dir"):
        loaded = files.scan_auto(spark, os.path.join(scratch_dir, name))
        got = sorted(tuple(r) for r in daily_features(daily_totals(clean_sales(loaded))).collect())
        assert got == want, name


def test_named_sheet_can_be_read():
    from salescast.sources.workbooks import sheet_cells

    content = _xlsx(_header_row(), HEADER)
    notes = list(sheet_cells(content, "Notes"))
    assert notes == [(1, {0: ("text", "ignored")})]
    first = list(sheet_cells(content))
    assert first[0][1][0] == ("text", "InvoiceNo")
    with pytest.raises(ValueError):
        list(sheet_cells(content, "Missing"))


def test_workbook_with_other_headers_equals_its_parquet_copy(spark, scratch_dir):
    names = ["Receipt", "OrderDate", "Qty", "Price", "Note"]
    lines = [("7", "45292.5", 2, 1.5), ("8", "2024-01-03 10:00:00", -1, 0.25), ("8", "no time", 4, 9.0)]

    def text(cell, value):
        return f'<c r="{cell}" t="inlineStr"><is><t>{value}</t></is></c>'

    sheet = '<row r="1">' + "".join(text(f"{chr(65 + i)}1", name) for i, name in enumerate(names)) + "</row>"
    for r, (receipt, when, quantity, price) in enumerate(lines, 2):
        date = f'<c r="B{r}"><v>{when}</v></c>' if r == 2 else text(f"B{r}", when)
        numbers = f'<c r="C{r}"><v>{quantity}</v></c><c r="D{r}"><v>{price}</v></c>'
        sheet += f'<row r="{r}"><c r="A{r}"><v>{receipt}</v></c>{date}{numbers}{text(f"E{r}", "kept")}</row>'
    book = os.path.join(scratch_dir, "orders.xls")
    with open(book, "wb") as fh:
        fh.write(_xlsx(sheet, []))
    loaded = files.scan_auto(spark, book)
    assert loaded.columns == names and {r["Note"] for r in loaded.collect()} == {"kept"}

    copy = os.path.join(scratch_dir, "orders.parquet")
    typed = [(receipt, "2024-01-01 12:00:00" if i == 0 else when, quantity, price) for i, (receipt, when, quantity, price) in enumerate(lines)]
    spark.createDataFrame(typed, "Receipt string, OrderDate string, Qty long, Price double").write.parquet(copy)
    daily = [
        sorted(tuple(r) for r in daily_features(daily_totals(clean_sales(files.scan_auto(spark, path)), invoice="Receipt")).collect())
        for path in (book, copy)
    ]
    assert daily[0] == daily[1] and len(daily[0]) == 3

    chosen = files.scan_auto(spark, book, "Price double, Qty bigint")
    assert sorted(tuple(r) for r in chosen.collect()) == [(0.25, -1), (1.5, 2), (9.0, 4)]


def test_workbook_exports_hold_every_sheet_row(spark, small_dir):
    want = workbooks.scan_workbooks(spark, small_dir).drop("path", "sheet_row").collect()
    assert want
    assert_rows_match(workbooks.workbooks_to_parquet(spark, small_dir).collect(), want)
    assert_rows_match(workbooks.workbooks_to_csv(spark, small_dir).collect(), want)


def _sheet(rows):
    """A workbook whose rows hold text and numbers, made up for the test."""
    cell = lambda v: "<c/>" if v is None else f"<c><v>{v}</v></c>" if isinstance(v, (int, float)) else f'<c t="inlineStr"><is><t>{v}</t></is></c>'
    return _xlsx("".join(f"<row>{''.join(map(cell, row))}</row>" for row in rows), [])


def test_partner_workbooks_bind_columns_by_their_own_headers(spark):
    books = [
        [["QTY", "InvoiceNo", "orderdate", "Note", "Price"], [2, 17, 45000.5, "x", 1.5], [" 3 ", "17", "03/15/2023 09:30", None, "2"], [1, 5, "tbc", "", 9]],
        [["UnitPrice", "DATE", "Quantity", "invoiceno", "Date"], [4, 45001, -1, None, 45009.25], ["n/a", 45001, 5, 18, None], [1, 45001, 0, 19, None]],
    ]
    files = spark.createDataFrame([(f"{i}.xlsx", bytearray(_sheet(rows))) for i, rows in enumerate(books)], "path string, content binary")
    lines = decode_bound_workbooks(files)
    assert {frozenset(r.cells) for r in lines.collect()} == {frozenset(rows[0]) for rows in books}
    got = [tuple(r) for r in daily_totals(clean_sales(lines)).orderBy("date").collect()]
    assert got == [(dt.date(2023, 3, 15), 9.0, 5, 1), (dt.date(2023, 3, 16), -4.0, 4, 2)]


def test_partner_workbook_without_a_date_column_fails():
    with pytest.raises(ValueError, match="no date column"):
        list(bound_rows("a.xlsx", _sheet([["Qty", "Price", "When"], [1, 2, 3]])))


def test_csv_files_hold_a_bounded_number_of_rows(spark, scratch_dir):
    """A file is read by one task, so large tables go to many files."""
    target = os.path.join(scratch_dir, "bounded.csv")
    files.write_csv(spark.range(0, 1000, 1, 1), target, file_rows=300)
    back = files.scan_csv(spark, target, "id long")
    sizes = back.groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in sizes) == [100, 300, 300, 300]
    assert sorted(r.id for r in back.collect()) == list(range(1000))
