"""Keyed current-state and history tables built from deliveries.

Both merges are idempotent and order-independent: merging a batch twice, or
batches in any order, gives the same table. They are aggregations, not
per-key sorts, so a hot key is pre-aggregated on the map side instead of
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_latest(current: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``current``: per key, keep the row greatest by
    ``order`` (compared left to right, NULLs lowest). A newer delivery
    replaces the stored row; an older or repeated one changes nothing."""
    rows = batch if current is None else current.unionByName(batch)
    rest = [c for c in rows.columns if c not in keys and c not in order]
    best = F.max(F.struct(*order, *rest))
    return rows.groupBy(*keys).agg(best.alias("_row")).select(*keys, "_row.*")


def merge_history(
    current: DataFrame | None, batch: DataFrame, keys: Sequence[str], version: str, valid_from: str
) -> DataFrame:
    """Add ``batch`` deliveries to a version history.

    One version per (key, ``version``) -- reloading the same delivery adds
    nothing -- valid from ``valid_from``. Versions of a key are ordered by
    ``valid_from`` then ``version``; ``valid_to`` is the next version's
    start and only the last version is current.

    A key delivered in very many files would put its whole history into one
    window task, so each key's versions are split into calendar-day buckets:
    the next version inside a bucket comes from a window over that bucket,
    and the last version of a bucket takes the next start among the first
    and last versions of each bucket of the key -- at most two rows per key
    and day, whatever the number of deliveries.
    """
    cols = [*keys, version, valid_from]
    rows = batch.select(*cols)
    if current is not None:
        rows = current.select(*cols).unionByName(rows)
    order = [F.col(valid_from), F.col(version)]
    in_day = Window.partitionBy(*keys, "_day").orderBy(*order)
    versions = (
        rows.groupBy(*keys, version)
        .agg(F.min(valid_from).alias(valid_from))
        .withColumn("_day", F.to_date(valid_from))
        .withColumn("_next", F.lead(valid_from).over(in_day))
        .withColumn("_first", F.row_number().over(in_day) == 1)
    )
    inner = versions.filter(F.col("_next").isNotNull()).select(*cols, F.col("_next").alias("valid_to"))
    edges = versions.filter(F.col("_first") | F.col("_next").isNull())
    across = Window.partitionBy(*keys).orderBy(*order)
    last = (
        edges.withColumn("valid_to", F.lead(valid_from).over(across))
        .filter(F.col("_next").isNull())
        .select(*cols, "valid_to")
    )
    return inner.unionByName(last).withColumn("is_current", F.col("valid_to").isNull())
