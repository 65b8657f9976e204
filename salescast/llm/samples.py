"""Held-out splits, bounded training samples and rows picked by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.operators.membership import likely_members

BROADCAST_KEYS = 1_000_000


def picked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is in ``keys``, by all columns of ``keys``, without shuffling any.

    Keys are counted first. Up to ``BROADCAST_KEYS`` are sent to the rows. Of more keys,
    bits of their hashes are sent, which let a few other rows through too.
    """
    keys = keys.distinct().checkpoint()
    if keys.count() <= BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), keys.columns, "left_semi")
    return likely_members(rows, F.xxhash64(*keys.columns), keys.select(F.xxhash64(*keys.columns)))


def remainder(key: Column, parts: int) -> Column:
    """``crc32`` of the key's text modulo ``parts``; NULL keys count as empty text."""
    return (F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts).cast("int")


def bounded_sample(rows: DataFrame, group: str, bound: int) -> DataFrame:
    """At most about ``bound`` rows of each value of column ``group``.

    Rows are chosen by a hash of their ``key`` column, so the sample is the
    same on every run and does not depend on partitioning. A group with fewer
    rows is kept whole.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(group).count().collect()}
    spread = F.pmod(F.xxhash64(F.col("key").cast("string"), F.lit(7)), F.lit(1 << 30))
    keep = F.lit(False)
    for value, size in sizes.items():
        keep = keep | ((F.col(group) == F.lit(value)) & (spread < int((1 << 30) * min(1.0, bound / size))))
    return rows.where(keep)
