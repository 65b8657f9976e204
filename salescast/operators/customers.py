"""What customers return, buy together and come back for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.parsing import line_value, money


def product_code(code: Column | str) -> Column:
    """Stock code without surrounding white space, in upper case."""
    return F.upper(F.btrim(F.col(code) if isinstance(code, str) else code, F.lit(" \t\n\x0b\f\r ")))


def match_returns(clean: DataFrame) -> DataFrame:
    """Every returned line with the latest earlier sale of the same product to its customer.

    Of several sales at that time the smallest invoice number is taken. Returns without a
    customer or an earlier sale keep NULLs. Lines are first reduced to one row per
    customer, product and minute of trading, and a single ordered pass over these carries
    the last sale forward. So the pass is bounded by the calendar, however many lines a
    customer has, and no return is compared with more than one sale.
    """
    lines = clean.select("InvoiceNo", "CustomerID", product_code("StockCode").alias("stock_code"), F.col("InvoiceDateParsed").alias("returned_at"), F.col("Quantity").alias("quantity"))
    key = ["CustomerID", "stock_code", "returned_at"]
    sold = F.col("quantity") > 0
    times = lines.where("CustomerID is not null").groupBy(*key).agg(
        F.max(sold).alias("sold"), F.max(~sold).alias("returned"), F.min(F.when(sold, F.col("InvoiceNo"))).alias("invoice")
    )
    earlier = Window.partitionBy("CustomerID", "stock_code").orderBy("returned_at").rowsBetween(Window.unboundedPreceding, -1)
    sale = F.last(F.when(F.col("sold"), F.struct("invoice", F.col("returned_at").alias("at"))), ignorenulls=True).over(earlier)
    matched = times.withColumn("sale", sale).where("returned and sale is not null").select(*key, "sale")
    return lines.where("quantity < 0").join(matched, key, "left").select(
        "InvoiceNo", "CustomerID", "stock_code", "returned_at", "quantity", F.col("sale.invoice").alias("sale_invoice"), F.col("sale.at").alias("sold_at")
    )


def basket_codes(clean: DataFrame) -> DataFrame:
    """The distinct products ``(basket, code)`` sold on each invoice."""
    sold = clean.where("Quantity > 0 and InvoiceNo is not null")
    return sold.select(F.col("InvoiceNo").alias("basket"), product_code("StockCode").alias("code")).distinct()


def basket_pairs(codes: DataFrame, percent: int = 1) -> DataFrame:
    """Pairs of products in at least ``percent`` of all baskets, with support, confidence and lift.

    A frequent pair has two frequent products, so others are dropped before pairing. With
    ``m`` products in a mean basket at most ``100 * m / percent`` are frequent, which bounds
    a basket's pairs whatever its size. ``codes`` is read three times, so it should be a
    written table.
    """
    total = codes.select(F.count_distinct("basket").alias("total"))
    single = codes.groupBy("code").agg(F.count("*").alias("held"))
    frequent = single.join(F.broadcast(total)).where(f"100 * held >= {percent} * total")
    baskets = codes.join(frequent.select("code"), "code", "left_semi").groupBy("basket").agg(F.sort_array(F.collect_list("code")).alias("held"))
    first = baskets.select("held", F.posexplode("held").alias("place", "code_a"))
    pairs = first.select("code_a", F.explode(F.expr("slice(held, place + 2, size(held))")).alias("code_b"))
    pairs = pairs.groupBy("code_a", "code_b").agg(F.count("*").alias("baskets"))
    side = lambda name: frequent.select(F.col("code").alias(f"code_{name}"), F.col("held").alias(f"n_{name}"), *([F.col("total")] if name == "a" else []))
    rows = pairs.join(side("a"), "code_a").join(side("b"), "code_b").where(f"100 * baskets >= {percent} * total")
    return rows.select(
        "code_a",
        "code_b",
        "baskets",
        (F.col("baskets") / F.col("total")).alias("support"),
        (F.col("baskets") / F.col("n_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("n_b")).alias("confidence_ba"),
        (F.col("baskets").cast("double") * F.col("total") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who buy in later months, and their revenue.

    Lines are reduced to one row per customer and month before anything is ordered.
    """
    bought = clean.where("Quantity > 0 and CustomerID is not null")
    month = F.trunc("InvoiceDateParsed", "month")
    months = bought.groupBy("CustomerID", month.alias("month")).agg(F.sum(line_value("Quantity", "UnitPrice")).alias("value"))
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("CustomerID")))
    number = (12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")).cast("int")
    rows = months.groupBy("cohort", number.alias("month_number")).agg(F.count("*").alias("customers"), money(F.sum("value")).alias("revenue"))
    size = F.max(F.when(F.col("month_number") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    rows = rows.withColumn("cohort_size", size)
    return rows.select("cohort", "month_number", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")
