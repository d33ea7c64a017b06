"""Whether a value occurs in another table, for rules that check rows against a reference set.

A Bloom filter of fixed size tells most rows apart without a shuffle; only rows that pass it
are joined to the reference set, so verdicts are exact however full the filter is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.workspace import settle

# Bits of the filter, which is broadcast: 32 MB, whatever the size of the reference set.
FILTER_BITS = 2**28


def _place(value: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(bits)) + 1


def _bloom_filter(values: DataFrame, bits: int) -> DataFrame:
    """(chunk, bits) with a bit for the hash of each value; 4 KB a chunk."""
    place = _place(F.col("_value"), bits)
    places = values.select(F.bitmap_bucket_number(place).alias("_chunk"), F.bitmap_bit_position(place).alias("_bit")).distinct()
    # Dealt by chunk before they are built, so that no task sends parts of all chunks.
    return places.repartition("_chunk").groupBy("_chunk").agg(F.bitmap_construct_agg("_bit").alias("_bits"))


def with_known(df: DataFrame, field: str, reference: DataFrame, column: str, name: str, bits: int = FILTER_BITS) -> DataFrame:
    """``df`` plus ``name``: whether the value of ``field`` occurs in ``column`` of ``reference``.

    False for a NULL. ``df`` is read twice: rows outside the filter, then those to be joined."""
    values = reference.select(F.col(column).cast(df.schema[field].dataType).alias("_value")).filter("_value IS NOT NULL")
    # Written out: Spark can then split the join below where one value is very common in ``df``.
    values = settle(values.distinct())
    place = _place(F.col(field), bits)
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    maybe = F.col(field).isNotNull() & F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    tested = df.withColumn("_chunk", F.bitmap_bucket_number(place)).join(F.broadcast(_bloom_filter(values, bits)), "_chunk", "left")
    tested = tested.select(*df.columns, maybe.alias("_maybe"))
    found = tested.filter("_maybe").join(values, F.col(field) == F.col("_value"), "left")
    return tested.filter("NOT _maybe").select(*df.columns, F.lit(False).alias(name)).unionByName(
        found.select(*df.columns, F.col("_value").isNotNull().alias(name))
    )
