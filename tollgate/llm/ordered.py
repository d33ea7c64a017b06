"""Total order without a single-task sort: rows are dealt into key ranges of
about equal size, and each row can see its neighbours across range borders.

Split points come from a sample of keys, chosen by a hash, whose size depends
on the number of ranges alone. They only balance the ranges; no result depends on them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.common import hash_share, shuffle_partitions

#: Sampled keys per range: enough for ranges within about a third of the mean size.
KEYS_PER_RANGE = 32


def split_points(df: DataFrame, key: Column, ranges: int) -> list[str]:
    """At most ``ranges - 1`` increasing text keys that cut ``df`` into ranges of similar size."""
    chosen = hash_share(df.count(), KEYS_PER_RANGE * ranges, F.col("k"), F.monotonically_increasing_id())
    sample = sorted(r["k"] for r in df.select(key.alias("k")).filter(chosen).collect())
    cuts = {sample[len(sample) * i // ranges] for i in range(1, ranges)} if sample else set()
    return sorted(cuts)


def with_range(df: DataFrame, key: Column, splits: list[str], name: str) -> DataFrame:
    """``df`` with the number of its key range: how many split points are at or below ``key``.

    Looks first among every n-th split point, then among the n after it."""
    if not splits:
        return df.withColumn(name, F.lit(0))
    step = math.isqrt(len(splits)) or 1
    coarse, every = F.lit(splits[::step]), F.lit(splits)
    df = df.withColumn(name, F.size(F.filter(coarse, lambda s: s <= key)))
    fine = F.slice(every, (F.col(name) - 1) * step + 1, F.lit(step))
    inner = (F.col(name) - 1) * step + F.size(F.filter(fine, lambda s: s <= key))
    return df.withColumn(name, F.when(F.col(name) > 0, inner).otherwise(0))


def with_neighbours(
    df: DataFrame,
    key: Column,
    tie: Column,
    following: dict[str, Column],
    preceding: dict[str, Column] | None = None,
    wrap: bool = False,
) -> DataFrame:
    """Each row with values of the next row (``following``) and the one before
    (``preceding``) in the order of ``key`` (text), then ``tie`` (long).

    Rows are sorted within ranges of key and tie, so rows with one key can span ranges. The first and last row of each range are
    also sent to the range beside it, so borders don't show. At the ends the
    values are null, or with ``wrap`` the next row after the last is the first.
    """
    preceding = preceding or {}
    spark = df.sparkSession
    # The tie as 16 hex digits that sort like the number, after a sign that sorts before all others.
    digits = F.lpad(F.hex(tie.bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    df = df.withColumn("_key", F.concat(key, F.lit("\0"), digits))
    splits = split_points(df, F.col("_key"), 2 * shuffle_partitions(spark))
    df = with_range(df, F.col("_key"), splits, "_range")
    # At most one row per range, whatever the input's size.
    edges = sorted(
        tuple(r) for r in df.groupBy("_range").agg(F.min("_key"), F.max("_key")).collect()
    )
    inner = df.withColumn("_side", F.lit(0))
    parts = [inner]
    heads = {edges[i][1]: edges[i - 1][0] for i in range(0 if wrap else 1, len(edges))}
    tails = {edges[i - 1][2]: edges[i][0] for i in range(1, len(edges))} if preceding else {}
    for side, moved in ((1, heads), (-1, tails)):
        if moved:
            targets = F.create_map(*[F.lit(x) for pair in moved.items() for x in pair])
            parts.append(
                df.filter(F.col("_key").isin(list(moved)))
                .withColumn("_range", F.element_at(targets, F.col("_key")))
                .withColumn("_side", F.lit(side))
            )
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    # One range per task; Spark would otherwise hash several into some tasks and none into others.
    rows = rows.repartitionById(len(splits) + 1, "_range")
    order = Window.partitionBy("_range").orderBy("_side", "_key")
    near = {name: F.lead(value).over(order) for name, value in following.items()}
    near |= {name: F.lag(value).over(order) for name, value in preceding.items()}
    return rows.withColumns(near).filter(F.col("_side") == 0).drop("_key", "_range", "_side")
