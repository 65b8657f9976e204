"""Column expressions and schema helpers shared by the operators."""

from salescast.functions.columns import (
    DATE_NAMES,
    PRICE_NAMES,
    QUANTITY_NAMES,
    SalesRoles,
    resolve_date_column,
    resolve_measure_columns,
    resolve_roles,
)
from salescast.functions.parsing import (
    SALE_TIME_FORMATS,
    growth_probability_text,
    iso_weekday,
    line_value,
    money,
    parse_sale_time,
    price_value,
    quantity_value,
    sale_time,
)

__all__ = [
    "DATE_NAMES",
    "PRICE_NAMES",
    "QUANTITY_NAMES",
    "SALE_TIME_FORMATS",
    "SalesRoles",
    "growth_probability_text",
    "iso_weekday",
    "line_value",
    "money",
    "parse_sale_time",
    "price_value",
    "quantity_value",
    "resolve_date_column",
    "resolve_measure_columns",
    "resolve_roles",
    "sale_time",
]
