"""Jobs over customers and baskets of the invoice feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import customers as ops
from salescast.plans.common import clean_lines, materialize


def match_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every returned line with the sale that it goes back to."""
    return ops.match_returns(clean_lines(spark, tables_dir))


def basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products found in at least 1% of baskets."""
    return ops.basket_pairs(materialize(ops.basket_codes(clean_lines(spark, tables_dir))))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat purchases of each first-purchase month's customers."""
    return ops.cohort_retention(clean_lines(spark, tables_dir))
