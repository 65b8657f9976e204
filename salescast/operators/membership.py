"""A filter for rows whose key is in a large set, without shuffling the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that key hashes fall on: 16 MB are sent to the rows at most, however many keys there are.
BITS = 1 << 27


def likely_members(rows: DataFrame, key: Column, hashes: DataFrame) -> DataFrame:
    """The ``rows`` whose hash ``key`` is in the one column of ``hashes``, and a few others.

    About one in ``BITS / number of hashes`` of the other rows gets through, so callers
    must tell them apart. No row that belongs is lost.
    """
    places = hashes.toDF("hash").select(F.pmod("hash", F.lit(BITS)).alias("place"))
    places = places.select(F.expr("bitmap_bucket_number(place)").alias("member_bucket"), F.expr("bitmap_bit_position(place)").alias("bit"))
    bits = places.repartition("member_bucket").groupBy("member_bucket").agg(F.expr("bitmap_construct_agg(bit)").alias("member_bits"))
    placed = rows.withColumn("member_place", F.pmod(key, F.lit(BITS)))
    met = placed.join(F.broadcast(bits), F.expr("bitmap_bucket_number(member_place) = member_bucket"))
    byte = "cast(conv(hex(substring(member_bits, cast(bitmap_bit_position(member_place) div 8 as int) + 1, 1)), 16, 10) as int)"
    return met.where(f"getbit({byte}, cast(bitmap_bit_position(member_place) % 8 as int)) = 1").select(*(F.col(f"`{c}`") for c in rows.columns))
