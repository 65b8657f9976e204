"""Column expressions that read raw sales text into typed values.

Everything here is a plain ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never raises on bad input,
whatever the session's ANSI setting.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sale-time formats tried in this order; the first that matches the whole
# text wins (Spark datetime pattern letters).
SALE_TIME_FORMATS: tuple[str, ...] = (
    "MM/dd/yyyy HH:mm:ss",
    "MM/dd/yyyy HH:mm",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
)

# Pattern letters understood by ``parse_sale_time``: the regex of each
# fixed-width field, its width, and the ``make_timestamp_ntz`` argument it feeds.
_FIELDS = {
    "yyyy": (r"\d{4}", 4, "year"),
    "MM": (r"\d{2}", 2, "month"),
    "dd": (r"\d{2}", 2, "day"),
    "HH": (r"(?:[01]\d|2[0-3])", 2, "hour"),
    "mm": (r"[0-5]\d", 2, "minute"),
    "ss": (r"[0-5]\d", 2, "second"),
}
_TOKEN = re.compile(r"yyyy|MM|dd|HH|mm|ss|'[^']*'|.", re.S)


def _format_layout(fmt: str) -> tuple[str, dict[str, tuple[int, int]]]:
    """Translate a fixed-width datetime pattern into an anchored regex and the
    1-based position and width of each timestamp part.

    Only two-digit fields and four-digit years are supported, which is what
    the accepted sale-time formats use; every field therefore sits at a fixed
    offset, and a matching text can be cut with ``substring``.
    """
    parts: list[str] = []
    fields: dict[str, tuple[int, int]] = {}
    offset = 1
    for tok in _TOKEN.findall(fmt):
        if tok in _FIELDS:
            rx, width, name = _FIELDS[tok]
            parts.append(rx)
            fields[name] = (offset, width)
            offset += width
        elif tok.startswith("'") and tok.endswith("'") and len(tok) >= 2:
            parts.append(re.escape(tok[1:-1]))
            offset += len(tok) - 2
        elif tok.isalpha():
            raise ValueError(f"unsupported pattern letter {tok!r} in {fmt!r}")
        else:
            parts.append(re.escape(tok))
            offset += len(tok)
    for needed in ("year", "month", "day"):
        if needed not in fields:
            raise ValueError(f"format {fmt!r} lacks a {needed} field")
    return "^" + "".join(parts) + r"\z", fields


def _parse_one(text: Column, fmt: str) -> Column:
    regex, fields = _format_layout(fmt)

    def part(name: str) -> Column:
        if name not in fields:
            return F.lit(0)
        pos, width = fields[name]
        return F.substring(text, pos, width).cast("int")

    ts = F.try_make_timestamp_ntz(
        part("year"),
        part("month"),
        part("day"),
        part("hour"),
        part("minute"),
        part("second").cast("decimal(8,6)"),
    )
    return F.when(text.rlike(regex), ts)


def parse_sale_time(col: Column | str, formats: Sequence[str] = SALE_TIME_FORMATS) -> Column:
    """Wall-clock ``timestamp_ntz`` of the first format matching the whole text.

    The text is not trimmed. Unpadded fields, date-only text, fractional
    seconds, impossible dates and junk give NULL. Day-first text whose day is
    12 or less reads month-first, as any month-first pattern would.
    """
    text = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[_parse_one(text, f) for f in formats])


def sale_time(col: Column | str, data_type: T.DataType, formats: Sequence[str] = SALE_TIME_FORMATS) -> Column:
    """Sale time of a date-role column of any type.

    Typed timestamps and dates are used as stored (no text round trip, so
    fractions survive); any other type is read as text with ``formats``.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, T.TimestampNTZType):
        return c
    if isinstance(data_type, T.TimestampType):
        return c.cast("timestamp_ntz")
    if isinstance(data_type, T.DateType):
        return c.cast("timestamp_ntz")
    return parse_sale_time(c.cast("string"), formats)


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def number_text(text: Column) -> Column:
    """A finite number from trimmed decimal or exponent text, else NULL.

    The cast alone would also take Java's type suffixes (``12d``, ``3f``) and
    names of infinity.
    """
    text = F.trim(text)
    return F.when(~text.rlike(r"[^0-9.eE+\-]"), text.try_cast("double"))


def quantity_value(col: Column | str, data_type: T.DataType = T.StringType()) -> Column:
    """Quantity as ``bigint``: text is trimmed, read as a number and truncated
    toward zero; NULL, empty, NaN or unreadable values give 0."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, _INTEGRAL):
        number = c.cast("bigint")
    elif isinstance(data_type, _FRACTIONAL):
        number = c.cast("double").try_cast("bigint")
    else:
        number = number_text(c.cast("string")).try_cast("bigint")
    return F.coalesce(number, F.lit(0).cast("bigint"))


def price_value(col: Column | str, data_type: T.DataType = T.StringType()) -> Column:
    """Unit price as ``double``: text is trimmed and read as a number; NULL,
    NaN, infinite, empty or unreadable values (comma decimals included) give 0."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, (*_INTEGRAL, *_FRACTIONAL)):
        number = c.cast("double")
    else:
        number = number_text(c.cast("string"))
    finite = F.abs(number) < float("inf")
    return F.coalesce(F.when(finite & ~F.isnan(number), number), F.lit(0.0))


# Money is summed exactly: unit prices are taken to 4 decimals and line values
# accumulate as decimals, so a total never depends on partitioning or order.
PRICE_DECIMAL = "decimal(28,4)"


def line_value(quantity: Column | str, price: Column | str) -> Column:
    """Exact value of a line, ``quantity * price`` with the price at 4 places.

    A price of 1e24 or more is an error: leaving it out would make totals wrong.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    exact = p.try_cast(PRICE_DECIMAL)
    too_large = F.raise_error(F.lit("a unit price is too large to sum exactly"))
    return q.cast("decimal(20,0)") * F.when(exact.isNull() & p.isNotNull(), too_large).otherwise(exact)


def money(total: Column) -> Column:
    """Round an exact decimal total half-up to cents and return a double."""
    return F.round(total, 2).cast("double")


def iso_weekday(date: Column | str) -> Column:
    """Day of the week, Monday 1 to Sunday 7."""
    d = F.col(date) if isinstance(date, str) else date
    return (F.weekday(d) + 1).cast("int")


def growth_probability_text(col: Column | str) -> Column:
    """Probability of class 1 from its text form.

    Text holding both ``[`` and ``,`` gives its last comma-separated element
    after ``[`` and ``]`` are stripped from both ends; other text is read as a
    number as a whole. Anything unreadable gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    listed = c.contains("[") & c.contains(",")
    last = F.element_at(F.split(F.btrim(c, F.lit("[]")), ",", -1), -1)
    picked = F.when(listed, last).otherwise(c)
    return number_text(picked)
