"""Binding of sales-source columns to the roles the job needs.

Sources name their columns differently (``InvoiceDate`` or ``OrderDate``,
``Quantity`` or ``Qty``). A role is bound to the first column, in table
order, whose lower-cased name is one of the role's accepted names. This is a
schema-only step: it reads ``df.schema`` and never touches the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import types as T

# Accepted column names per role, compared after lower-casing.
DATE_NAMES: tuple[str, ...] = ("invoicedate", "orderdate", "date", "transactiondate")
QUANTITY_NAMES: tuple[str, ...] = ("quantity", "qty", "units")
PRICE_NAMES: tuple[str, ...] = ("unitprice", "price", "amount")

# Types that count as numeric for the positional fallback.
NUMERIC_TYPES = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


@dataclass(frozen=True)
class SalesRoles:
    """Column names bound to the date, quantity and price roles."""

    date: str
    quantity: str
    price: str


def first_named(columns: Sequence[str], names: Sequence[str]) -> str | None:
    """The first column whose lower-cased name is one of ``names``, if any."""
    wanted = {n.lower() for n in names}
    return next((name for name in columns if name.lower() in wanted), None)


def resolve_date_column(schema: T.StructType, names: Sequence[str] = DATE_NAMES) -> str:
    """Name of the date column, or ``ValueError`` naming the accepted names."""
    found = first_named(schema.names, names)
    if found is None:
        raise ValueError(
            "no date column found; expected a column named one of "
            + ", ".join(names)
            + " (case-insensitive)"
        )
    return found


def resolve_measure_columns(
    schema: T.StructType,
    quantity_names: Sequence[str] = QUANTITY_NAMES,
    price_names: Sequence[str] = PRICE_NAMES,
) -> tuple[str, str]:
    """Names of the quantity and price columns.

    A role without a named column takes a numeric column by position: the
    first for quantity, the second for price. Fewer than two numeric columns
    in that case, or both roles on one column, is a ``ValueError``.
    """
    quantity = first_named(schema.names, quantity_names)
    price = first_named(schema.names, price_names)
    if quantity is None or price is None:
        numeric = [f.name for f in schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
        if len(numeric) < 2:
            raise ValueError(
                "could not find quantity and price columns; expected names like "
                "Quantity and UnitPrice, or at least two numeric columns"
            )
        quantity = quantity or numeric[0]
        price = price or numeric[1]
    if quantity == price:
        raise ValueError(f"quantity and price both resolve to column {quantity!r}")
    return quantity, price


def resolve_roles(schema: T.StructType) -> SalesRoles:
    """Bind all three roles of a sales source."""
    date = resolve_date_column(schema)
    quantity, price = resolve_measure_columns(schema)
    return SalesRoles(date=date, quantity=quantity, price=price)
