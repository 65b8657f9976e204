"""Cleaning, parsing, coercion and column resolution on hand-built lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescast.functions import parsing
from salescast.functions.columns import resolve_date_column, resolve_measure_columns
from salescast.functions.parsing import parse_sale_time, price_value, quantity_value
from salescast.operators.clean import clean_sales, clean_summary, duplicate_lines, quarantine_lines
from salescast.operators.membership import likely_members

# Made-up sales lines covering each cleaning rule.
RAW = [
    ("A1", "01/01/2024 09:00:00", "2", "10.00"),
    ("A1", "01/01/2024 09:00", "1", "5.50"),
    ("A2", "2024-01-01 23:59:59", "3", "1.50"),
    (None, "2024-01-02T08:00:00", "4", "10.00"),
    (None, "2024-01-02 09:00:00", "1", "5.00"),
    ("C1", "2024-01-04 10:00:00", "-1", "10.00"),
    ("A3", "2024-01-05 10:00:00", "2.7", "6.00"),
    ("A4", "2024-01-05 11:00:00", "5", None),
    ("A5", "2024-01-06 10:00:00", "0", "9.00"),
    ("A6", "2024-01-06 10:00:00", "abc", "9.00"),
    ("A7", "2024-01-06 10:00:00", "1", "-9.00"),
    ("A8", "not a date", "1", "9.00"),
    ("A9", None, "1", "9.00"),
    ("B0", "2024-01-09", "1", "9.00"),
    ("B1", "2024-01-07 10:00:00", "3", "7.00"),
    ("B2", "2024-01-08 10:00:00", "7", "3.00"),
    ("B3", "2024-01-10 10:00:00", "6", "10.00"),
]
RAW_SCHEMA = "InvoiceNo string, InvoiceDate string, Quantity string, UnitPrice string"


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(RAW, RAW_SCHEMA)


def test_clean_keeps_expected_lines(raw):
    rows = {(r["InvoiceNo"], r["InvoiceDate"]): r for r in clean_sales(raw).collect()}
    totals = {k: r["TotalPrice"] for k, r in rows.items()}
    assert totals == {
        ("A1", "01/01/2024 09:00:00"): 20.0,
        ("A1", "01/01/2024 09:00"): 5.5,
        ("A2", "2024-01-01 23:59:59"): 4.5,
        (None, "2024-01-02T08:00:00"): 40.0,
        (None, "2024-01-02 09:00:00"): 5.0,
        ("C1", "2024-01-04 10:00:00"): -10.0,
        ("A3", "2024-01-05 10:00:00"): 12.0,
        ("A4", "2024-01-05 11:00:00"): 0.0,
        ("B1", "2024-01-07 10:00:00"): 21.0,
        ("B2", "2024-01-08 10:00:00"): 21.0,
        ("B3", "2024-01-10 10:00:00"): 60.0,
    }
    assert rows[("A3", "2024-01-05 10:00:00")]["Quantity"] == 2
    assert rows[("A2", "2024-01-01 23:59:59")]["InvoiceDateParsed"] == dt.datetime(2024, 1, 1, 23, 59, 59)


def test_clean_schema_replaces_measures_in_place(raw):
    schema = clean_sales(raw).schema
    assert [f.name for f in schema.fields] == [
        "InvoiceNo", "InvoiceDate", "Quantity", "UnitPrice", "InvoiceDateParsed", "TotalPrice",
    ]
    assert isinstance(schema["Quantity"].dataType, T.LongType)
    assert isinstance(schema["UnitPrice"].dataType, T.DoubleType)
    assert isinstance(schema["InvoiceDateParsed"].dataType, T.TimestampNTZType)


def test_quarantine_and_clean_partition_the_input(raw):
    reasons = {r["InvoiceNo"]: r["reason"] for r in quarantine_lines(raw).collect()}
    assert reasons == {
        "A5": "zero_quantity",
        "A6": "zero_quantity",
        "A7": "negative_price",
        "A8": "bad_date",
        "A9": "bad_date",
        "B0": "bad_date",
    }
    kept = clean_sales(raw).count()
    assert kept + len(reasons) == raw.count()


def test_summary_counts(raw, spark):
    doubled = raw.unionByName(raw.limit(3))
    row = clean_summary(doubled).first().asDict()
    assert row["input_rows"] == 20
    assert row["input_rows"] == (
        row["bad_date_rows"] + row["zero_quantity_rows"] + row["negative_price_rows"] + row["kept_rows"]
    )
    assert row["repeated_rows"] == 3
    assert row["null_invoice_rows"] == 2
    assert row["zero_price_rows"] == 1


def test_summary_tells_null_columns_apart(spark):
    df = spark.createDataFrame(
        [(None, "x", "2024-01-01 10:00:00", "1", "1"), ("x", None, "2024-01-01 10:00:00", "1", "1")],
        "a string, b string, InvoiceDate string, Quantity string, UnitPrice string",
    ).withColumn("InvoiceNo", F.lit("I"))
    assert clean_summary(df).first()["repeated_rows"] == 0


def test_duplicates_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "x"), ("b", None)], "k string, v string")
    assert sorted(tuple(r) for r in duplicate_lines(df).collect()) == [("a", None, 2)]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12/01/2023 08:26:00", dt.datetime(2023, 12, 1, 8, 26)),
        ("12/01/2023 08:26", dt.datetime(2023, 12, 1, 8, 26)),
        ("2023-12-01 08:26:05", dt.datetime(2023, 12, 1, 8, 26, 5)),
        ("2023-12-01T08:26:05", dt.datetime(2023, 12, 1, 8, 26, 5)),
        ("05/11/2023 10:00", dt.datetime(2023, 5, 11, 10, 0)),
        ("13/01/2023 10:00", None),
        ("12/1/2023 8:26", None),
        ("2023-12-01", None),
        ("2023-12-01 08:26:05.5", None),
        ("02/30/2024 10:00", None),
        ("00/00/0000 00:00", None),
        ("01/01/2024 24:00", None),
        ("01/01/2024 10:00:60", None),
        (" 01/01/2024 10:00", None),
        ("#VALUE!", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_sale_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_sale_time("s")).first()[0] == expected


def test_measure_coercion(spark):
    quantities = [("2", 2), (" 12 ", 12), ("2.7", 2), ("-2.7", -2), ("abc", 0), ("", 0), (None, 0), ("NaN", 0)]
    df = spark.createDataFrame([(q,) for q, _ in quantities], "q string")
    assert [r[0] for r in df.select(quantity_value("q")).collect()] == [e for _, e in quantities]
    prices = [("1.95", 1.95), (" 2.5 ", 2.5), ("1,95", 0.0), ("NaN", 0.0), ("n/a", 0.0), ("-", 0.0), (None, 0.0), ("-3", -3.0)]
    df = spark.createDataFrame([(p,) for p, _ in prices], "p string")
    assert [r[0] for r in df.select(price_value("p")).collect()] == [e for _, e in prices]


def test_column_resolution(spark):
    def roles(ddl):
        schema = spark.createDataFrame([], ddl).schema
        return resolve_date_column(schema), *resolve_measure_columns(schema)

    assert roles("ORDERDATE string, qty int, Price double") == ("ORDERDATE", "qty", "Price")
    assert roles("Date string, InvoiceDate string, Units long, Amount double") == ("Date", "Units", "Amount")
    assert roles("TransactionDate string, a int, b double") == ("TransactionDate", "a", "b")
    for ddl in ("Date string, cost double, Qty int", "Date string, Qty int, note string"):
        with pytest.raises(ValueError):
            roles(ddl)
    with pytest.raises(ValueError, match="invoicedate"):
        roles("shipped string, Qty int, Price double")


def test_typed_dates_are_used_as_stored(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 10, 0, 0, 500000), 2, 1.5)], "OrderDate timestamp_ntz, Qty int, Price double"
    )
    row = clean_sales(df).first()
    assert row["InvoiceDateParsed"] == dt.datetime(2024, 1, 1, 10, 0, 0, 500000)
    assert row["Quantity"] == 2 and row["TotalPrice"] == 3.0


def test_number_text_takes_only_finite_decimal_text(spark):
    texts = [" 12 ", "2.5", "-3", "1e2", "12d", "3f", "Infinity", "-inf", "NaN", "1,5", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = rows.select("i", parsing.quantity_value("t").alias("q"), parsing.price_value("t").alias("p")).orderBy("i").collect()
    assert [r["q"] for r in got] == [12, 2, -3, 100] + [0] * 8
    assert [r["p"] for r in got] == [12.0, 2.5, -3.0, 100.0] + [0.0] * 8


def test_sale_time_rejects_a_trailing_line_break(spark):
    rows = spark.createDataFrame([("2024-01-05 10:00:00\n",), ("2024-01-05 10:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(parsing.parse_sale_time("t")).collect()] == [True, False]


def test_large_prices_count_and_larger_ones_fail(spark):
    value = parsing.money(F.sum(parsing.line_value("q", "p")))
    rows = spark.createDataFrame([(2, 2e14), (1, 0.5)], "q bigint, p double")
    assert rows.agg(value).first()[0] == 4e14 + 0.5
    with pytest.raises(Exception, match="too large"):
        spark.createDataFrame([(1, 1e30)], "q bigint, p double").agg(value).collect()


def test_duplicate_lines_shuffle_only_likely_copies(spark):
    """Rows that occur once are left out before whole rows are shuffled."""
    df = spark.range(2000).selectExpr("cast(id % 1990 as string) as a", "if(id % 2 = 0, null, id % 1990) as b")
    hashes = df.groupBy("a", "b").count().where("count > 1").select(F.xxhash64("a", "b"))
    assert hashes.count() == 10
    assert 20 <= likely_members(df, F.xxhash64("a", "b"), hashes).count() < 40
    assert sorted((int(r.a), r.copies) for r in duplicate_lines(df).collect()) == [(i, 2) for i in range(10)]
