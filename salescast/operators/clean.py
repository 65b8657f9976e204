"""Cleaning of raw sales lines.

Cleaning binds the date, quantity and price roles by name, parses the sale
time, coerces the measures and keeps lines with a sale time, a non-zero
quantity and a non-negative price. Returns (negative quantities), zero prices
and repeated lines stay. Every step is a projection, a filter or a one-row
generator, so cleaning fuses into the scan's whole-stage code and never
shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.columns import SalesRoles, resolve_roles
from salescast.functions.parsing import (
    SALE_TIME_FORMATS,
    price_value,
    quantity_value,
    sale_time,
)
from salescast.operators.membership import likely_members

# Reasons a raw line is dropped, in the order they are tested.
BAD_DATE = "bad_date"
ZERO_QUANTITY = "zero_quantity"
NEGATIVE_PRICE = "negative_price"

_TS = "__sale_ts"
_QTY = "__qty"
_PRICE = "__price"


def _with_coerced(df: DataFrame, roles: SalesRoles, formats: Sequence[str], measures_first: bool = False) -> DataFrame:
    """Adds the coerced sale time, quantity and price as scratch columns.

    The sale time comes out of a one-element ``explode``. A filter on a
    generator's output stays above the generator, so the parse runs once per
    row; computed in a plain projection, the optimizer would push a later
    ``IS NOT NULL`` filter below it and evaluate the parse twice. With
    ``measures_first`` the cheap quantity and price tests run before the
    parse, which then only sees lines that can still be kept.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    measured = df.withColumns(
        {
            _QTY: quantity_value(F.col(roles.quantity), types[roles.quantity]),
            _PRICE: price_value(F.col(roles.price), types[roles.price]),
        }
    )
    if measures_first:
        measured = measured.filter((F.col(_QTY) != 0) & (F.col(_PRICE) >= 0))
    ts = sale_time(F.col(roles.date), types[roles.date], formats)
    return measured.select("*", F.explode(F.array(ts)).alias(_TS))


def drop_reason(ts: Column, quantity: Column, price: Column) -> Column:
    """First reason a coerced line fails cleaning, or NULL when it is kept."""
    return (
        F.when(ts.isNull(), F.lit(BAD_DATE))
        .when(quantity == 0, F.lit(ZERO_QUANTITY))
        .when(price < 0, F.lit(NEGATIVE_PRICE))
    )


def clean_sales(
    df: DataFrame,
    roles: SalesRoles | None = None,
    formats: Sequence[str] = SALE_TIME_FORMATS,
) -> DataFrame:
    """Typed, dated and priced sales lines.

    Adds ``InvoiceDateParsed`` (wall-clock ``timestamp_ntz``), writes the
    coerced ``Quantity`` (bigint) and ``UnitPrice`` (double) over same-named
    columns or appends them, and adds the unrounded ``TotalPrice``. Other
    columns pass through unchanged.
    """
    roles = roles or resolve_roles(df.schema)
    kept = _with_coerced(df, roles, formats, measures_first=True).filter(F.col(_TS).isNotNull())
    return kept.withColumns(
        {
            "InvoiceDateParsed": F.col(_TS),
            "Quantity": F.col(_QTY),
            "UnitPrice": F.col(_PRICE),
            "TotalPrice": F.col(_QTY) * F.col(_PRICE),
        }
    ).drop(_TS, _QTY, _PRICE)


def quarantine_lines(
    df: DataFrame,
    roles: SalesRoles | None = None,
    formats: Sequence[str] = SALE_TIME_FORMATS,
) -> DataFrame:
    """The raw lines cleaning drops, unchanged, with the first failing reason.

    Together with ``clean_sales`` this partitions the input exactly.
    """
    roles = roles or resolve_roles(df.schema)
    coerced = _with_coerced(df, roles, formats)
    reason = drop_reason(F.col(_TS), F.col(_QTY), F.col(_PRICE))
    return (
        coerced.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .drop(_TS, _QTY, _PRICE)
    )


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes of whole rows, NULL-aware.

    Equal rows (NULLs equal) get equal fingerprints; a bit mask of NULL
    columns keeps ``(NULL, 'x')`` apart from ``('x', NULL)``. At 128 bits a
    collision among 10^12 rows has probability below 10^-14, so distinct-row
    counting can shuffle 16 bytes per row instead of the row itself.
    """
    mask = F.lit(0).cast("bigint")
    for i, c in enumerate(columns):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
    cols = [F.col(c) for c in columns]
    return [
        F.xxhash64(mask, *cols).alias("__fp1"),
        F.xxhash64(F.lit("fingerprint-2"), *reversed(cols), mask).alias("__fp2"),
    ]


def clean_summary(
    df: DataFrame,
    roles: SalesRoles | None = None,
    formats: Sequence[str] = SALE_TIME_FORMATS,
    invoice: str = "InvoiceNo",
) -> DataFrame:
    """One-row validation report of what cleaning keeps and drops.

    Equal rows share their reason and flags, so rows are first collapsed by a
    NULL-aware fingerprint (partial aggregation folds repeats map-side); the
    report then sums the per-fingerprint counts and reads the number of
    repeats as rows minus distinct fingerprints.
    """
    roles = roles or resolve_roles(df.schema)
    columns = df.columns
    coerced = _with_coerced(df, roles, formats)
    reason = drop_reason(F.col(_TS), F.col(_QTY), F.col(_PRICE))
    per_row = coerced.select(
        *row_fingerprint(columns),
        reason.alias("reason"),
        (reason.isNull() & F.col(invoice).isNull()).alias("null_invoice"),
        (reason.isNull() & (F.col(_PRICE) == 0)).alias("zero_price"),
    )
    distinct_rows = per_row.groupBy("__fp1", "__fp2").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("reason").alias("reason"),
        F.first("null_invoice").alias("null_invoice"),
        F.first("zero_price").alias("zero_price"),
    )

    def rows_where(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    return distinct_rows.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("input_rows"),
        rows_where(F.col("reason") == BAD_DATE).alias("bad_date_rows"),
        rows_where(F.col("reason") == ZERO_QUANTITY).alias("zero_quantity_rows"),
        rows_where(F.col("reason") == NEGATIVE_PRICE).alias("negative_price_rows"),
        rows_where(F.col("reason").isNull()).alias("kept_rows"),
        rows_where(F.col("null_invoice")).alias("null_invoice_rows"),
        rows_where(F.col("zero_price")).alias("zero_price_rows"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def duplicate_lines(df: DataFrame) -> DataFrame:
    """Rows delivered more than once, with the number of copies.

    Hashes of the rows are counted first, so that only rows whose hash occurs again,
    and a few others, are shuffled whole. These are grouped on all columns with NULLs
    equal; partial aggregation folds copies within each input partition.
    """
    row_hash = F.xxhash64(*(F.col(f"`{c}`") for c in df.columns))
    repeated = df.select(row_hash.alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return (
        likely_members(df, row_hash, repeated.select("hash"))
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def standard_lines(
    df: DataFrame,
    source: str,
    invoice: str,
    stock_code: str,
    store_id: str | None = None,
    roles: SalesRoles | None = None,
    formats: Sequence[str] = SALE_TIME_FORMATS,
) -> DataFrame:
    """Clean any sales source into the unified line schema.

    Text times are parsed; typed times are used as stored. The invoice id is
    cast to text, so a numeric receipt id becomes its decimal digits.
    """
    roles = roles or resolve_roles(df.schema)
    kept = _with_coerced(df, roles, formats, measures_first=True).filter(F.col(_TS).isNotNull())
    return kept.select(
        F.lit(source).alias("source"),
        F.col(invoice).cast("string").alias("invoice"),
        F.col(stock_code).cast("string").alias("stock_code"),
        (F.col(store_id) if store_id else F.lit(None)).cast("bigint").alias("store_id"),
        F.col(_TS).alias("ts"),
        F.col(_QTY).alias("quantity"),
        F.col(_PRICE).alias("unit_price"),
        (F.col(_QTY) * F.col(_PRICE)).alias("total_price"),
    )


def unified_lines(invoice_lines: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Invoice feed and till receipts cleaned by the same rules into one table."""
    feed = standard_lines(invoice_lines, "invoice_lines", "InvoiceNo", "StockCode")
    tills = standard_lines(store_orders, "store_orders", "ReceiptId", "Sku", store_id="StoreId")
    return feed.unionByName(tills)
