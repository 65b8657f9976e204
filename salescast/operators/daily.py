"""Daily series: totals, bounds, date spines, gap filling and features.

Every operator takes optional ``keys`` (for example a shop, a country or a
brand) so that one call builds one independent series per key. With
``keys=()`` there is a single global series.

Scale notes. The large input is the line table; it is reduced once, by the
daily aggregation, to one row per key and day. Everything after that (spines,
gap filling, windows) works on day rows, whose number grows with the calendar
and the number of keys, never with the number of lines. Windows partition by
the keys, so many series spread over the cluster; a single global series is
one ordered partition of a few thousand rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.parsing import iso_weekday, line_value, money

LAGS: tuple[int, ...] = (1, 2, 3, 7)
ROLLING: tuple[int, ...] = (3, 7)

DAILY_MEASURES = ("daily_revenue", "daily_quantity", "num_transactions")
FEATURE_COLUMNS = (
    "date",
    "daily_revenue",
    "daily_quantity",
    "num_transactions",
    "day_index",
    "month",
    "day_of_week",
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_7",
    "rolling_avg_3",
    "rolling_avg_7",
)


def distinct_with_null(col: Column) -> Column:
    """Exact count of distinct values where all NULLs together count as one."""
    return (F.count_distinct(col) + F.coalesce(F.max(col.isNull().cast("int")), F.lit(0))).cast("bigint")


def daily_totals(
    lines: DataFrame,
    keys: Sequence[str] = (),
    ts: str = "InvoiceDateParsed",
    quantity: str = "Quantity",
    price: str = "UnitPrice",
    invoice: str = "InvoiceNo",
) -> DataFrame:
    """Revenue, signed units and distinct invoices per key and calendar day.

    Revenue sums exact decimal line values and rounds half-up to cents, so it
    does not depend on partitioning. The distinct count is planned by Spark
    as a two-level aggregation whose first shuffle is keyed by (day, invoice),
    which spreads a busy day over many tasks.
    """
    inv = F.col(invoice).cast("string")
    return (
        lines.select(
            *keys,
            F.to_date(F.col(ts)).alias("date"),
            F.col(quantity).alias("__q"),
            line_value(quantity, price).alias("__v"),
            inv.alias("__inv"),
        )
        .groupBy(*keys, "date")
        .agg(
            money(F.sum("__v")).alias("daily_revenue"),
            F.sum("__q").cast("bigint").alias("daily_quantity"),
            distinct_with_null(F.col("__inv")).alias("num_transactions"),
        )
    )


def series_window(keys: Sequence[str] = ()) -> Window:
    """Rows of one series in date order."""
    return Window.partitionBy(*keys).orderBy("date")


def series_bounds(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """First and last day of each series; no rows for an empty input."""
    return daily.groupBy(*keys).agg(F.min("date").alias("min_date"), F.max("date").alias("max_date")).filter(
        F.col("min_date").isNotNull()
    )


def date_spine(bounds: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every day from ``min_date`` to ``max_date`` of each series, both included."""
    return bounds.select(*keys, F.explode(F.sequence("min_date", "max_date")).alias("date"))


def future_spine(bounds: DataFrame, horizon: int = 30, keys: Sequence[str] = ()) -> DataFrame:
    """The ``horizon`` days after each series ends."""
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon}")
    return bounds.select(
        *keys,
        F.explode(F.sequence(F.date_add("max_date", 1), F.date_add("max_date", horizon))).alias("date"),
    )


def _with_following_gap(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each day row followed by the empty days up to its series' next day.

    Every row emits ``__day`` for its own date and for each day before the
    next row's date (the last row emits only itself). The spine therefore
    comes from the day rows alone: no bounds aggregate, no second pass over
    the lines that produced them, and no join.
    """
    with_next = daily.withColumn("__next", F.lead("date").over(series_window(keys)))
    last = F.coalesce(F.date_sub("__next", 1), F.col("date"))
    return with_next.select("*", F.explode(F.sequence(F.col("date"), last)).alias("__day")).drop("__next")


def gap_fill(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Daily totals on every spine day, with zeros on days without sales.

    Built from the day rows in one window pass (see ``_with_following_gap``),
    which keeps NULL keys as a series of their own.
    """
    spread = _with_following_gap(daily.select(*keys, "date", *DAILY_MEASURES), keys)
    own = F.col("__day") == F.col("date")
    return spread.select(
        *keys,
        F.col("__day").alias("date"),
        F.when(own, F.col("daily_revenue")).otherwise(F.lit(0.0)).alias("daily_revenue"),
        F.when(own, F.col("daily_quantity")).otherwise(F.lit(0)).cast("bigint").alias("daily_quantity"),
        F.when(own, F.col("num_transactions")).otherwise(F.lit(0)).cast("bigint").alias("num_transactions"),
    )


def missing_days(daily: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Spine days without any sale, with their weekday."""
    spread = _with_following_gap(daily.select(*keys, "date"), keys)
    return spread.filter(F.col("__day") != F.col("date")).select(
        *keys, F.col("__day").alias("date"), iso_weekday("__day").alias("day_of_week")
    )


def add_features(
    filled: DataFrame,
    keys: Sequence[str] = (),
    lags: Sequence[int] = LAGS,
    rolling: Sequence[int] = ROLLING,
    include_current: bool = True,
) -> DataFrame:
    """Calendar, lag and rolling-mean features of a gap-free series.

    ``day_index`` counts days from the series' first day, ``month`` is 1-12
    and ``day_of_week`` runs Monday 1 to Sunday 7. ``lag_k`` is the revenue
    k rows (days) back, 0 when there is none. ``rolling_avg_n`` averages the
    current day and the n-1 before it; with ``include_current=False`` it
    averages the n days before, 0 on the first day, so no feature contains
    the day's own revenue. Early rows average the days that exist.

    All expressions share one partitioning and ordering, so Spark evaluates
    them in a single window pass.
    """
    w = series_window(keys)
    first_day = F.min("date").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cols: dict[str, Column] = {
        "day_index": F.datediff("date", first_day).cast("double"),
        "month": F.month("date").cast("int"),
        "day_of_week": iso_weekday("date"),
    }
    for k in lags:
        cols[f"lag_{k}"] = F.lag("daily_revenue", k, 0.0).over(w)
    for n in rolling:
        frame = w.rowsBetween(-(n - 1), 0) if include_current else w.rowsBetween(-n, -1)
        cols[f"rolling_avg_{n}"] = F.coalesce(F.avg("daily_revenue").over(frame), F.lit(0.0))
    return filled.withColumns(cols)


def daily_features(
    daily: DataFrame,
    keys: Sequence[str] = (),
    include_current: bool = True,
) -> DataFrame:
    """Gap-filled daily totals with all features, in the published column order."""
    featured = add_features(gap_fill(daily, keys), keys, include_current=include_current)
    return featured.select(*keys, *FEATURE_COLUMNS)


def growth_label(features: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Adds ``prev_revenue`` (0.0 on the first day) and ``growth``.

    ``growth`` is 1.0 when revenue is strictly above the previous day's and
    0.0 otherwise; ties and the first day give 0.0.
    """
    w = series_window(keys)
    prev = F.lag("daily_revenue", 1).over(w)
    return features.withColumns(
        {
            "prev_revenue": F.coalesce(prev, F.lit(0.0)),
            "growth": F.when(F.col("daily_revenue") > prev, F.lit(1.0)).otherwise(F.lit(0.0)),
        }
    )


def train_size(n: Column, share_tenths: int = 8) -> Column:
    """floor(share * n) for a share given in tenths, in exact integer arithmetic."""
    return F.floor(n * F.lit(share_tenths) / F.lit(10)).cast("int")


def time_split(
    features: DataFrame,
    keys: Sequence[str] = (),
    share_tenths: int = 8,
) -> DataFrame:
    """Numbers days by date and marks the first floor(0.8 n) as training.

    Adds ``row_number``, ``n_days`` and ``split`` ('train' or 'test'). A
    single global series with no training day fails when evaluated; keyed
    series without training days simply have none.
    """
    w = series_window(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    rn = F.row_number().over(w)
    out = features.withColumns({"row_number": rn, "n_days": n.cast("bigint")})
    size = train_size(F.col("n_days"), share_tenths)
    split = F.when(F.col("row_number") <= size, F.lit("train")).otherwise(F.lit("test"))
    if not keys:
        split = F.when(size < 1, F.raise_error(F.lit("time split has no training day: the series needs at least 2 days"))).otherwise(split)
    return out.withColumn("split", split)


def future_features(bounds: DataFrame, horizon: int = 30, keys: Sequence[str] = ()) -> DataFrame:
    """Feature rows of the forecast days with zero history.

    ``day_index`` continues the training count from ``min_date``; history
    features are all 0.0, as the batch job sets them.
    """
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, got {horizon}")
    spine = bounds.select(
        *keys,
        "min_date",
        F.explode(F.sequence(F.date_add("max_date", 1), F.date_add("max_date", horizon))).alias("date"),
    )
    zero = F.lit(0.0)
    return spine.select(
        *keys,
        "date",
        F.datediff("date", "min_date").cast("double").alias("day_index"),
        F.month("date").cast("int").alias("month"),
        iso_weekday("date").alias("day_of_week"),
        zero.alias("prev_revenue"),
        zero.alias("lag_1"),
        zero.alias("lag_2"),
        zero.alias("lag_3"),
        zero.alias("lag_7"),
        zero.alias("rolling_avg_3"),
        zero.alias("rolling_avg_7"),
    )
