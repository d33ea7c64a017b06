"""Facts about a row that depend on other rows, for rules that look beyond one row.

Groups are counted first, and only a row per repeated value or per group is joined
back, so no row waits for the others of its group. Rows are wide and most values
occur once, so only rows whose value may be repeated are moved between tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.operators.known import with_known


def with_unique(df: DataFrame, field: str, within: Sequence[str], name: str) -> DataFrame:
    """``df`` plus ``name``: whether no other row with the same ``within`` has the same
    value of ``field``. A NULL value counts as unique, as does one with a NULL in ``within``."""
    keys = [*within, field]
    filled = F.forall(F.array(*[F.col(k).isNotNull() for k in keys]), lambda known: known)
    keyed = df.withColumn("_key", F.when(filled, F.struct(*keys)))
    repeated = df.filter(filled).groupBy(*keys).agg(F.count("*").alias("_n")).filter("_n > 1").select(F.struct(*keys).alias("_key"))
    found = with_known(keyed, "_key", repeated, "_key", "_repeated")
    return found.select(*df.columns, (~F.col("_repeated")).alias(name))


def with_declared_size(df: DataFrame, group: str, declared: DataFrame, size: str, name: str) -> DataFrame:
    """``df`` plus ``name``: whether its ``group`` has as many rows as ``declared`` (``group``, ``size``) says.

    One equal size is enough where a group is declared more than once; the
    verdict is NULL where no size is declared. Verdicts, one per group, are broadcast."""
    counts = df.groupBy(group).agg(F.count("*").alias("_n"))
    known = declared.filter(F.col(size).isNotNull()).join(counts, group)
    verdicts = known.groupBy(group).agg(F.bool_or(F.col(size) == F.col("_n")).alias(name))
    return df.join(F.broadcast(verdicts), group, "left").select(*df.columns, name)
