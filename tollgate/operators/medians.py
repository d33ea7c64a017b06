"""Exact medians of large groups, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranks around the middle, as shares of a group, that are looked at value by value.
AROUND = (0.499, 0.501)
#: A sketch's ranks are off by one part in so many at most, far less than ``AROUND`` leaves.
ACCURACY = 10_000


def exact_medians(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """(*by*, ``name``): the median of ``value`` in each group, the mean of the middle two if their number is even.

    A sketch per group finds a narrow range around the median. Values below it are
    only counted, and those inside are counted by value before they are put in order.
    The ranges, one row per group, are broadcast, so rows stay where they are.
    Neither ``by`` nor ``value`` may be NULL."""
    found = df.groupBy(*by).agg(
        F.percentile_approx(value, list(AROUND), ACCURACY).alias("_range"), F.count("*").alias("_all")
    )
    inside = F.when(F.col(value) >= F.col("_range")[0], F.col(value)).alias("_value")
    counted = (
        df.join(F.broadcast(found), list(by)).filter(F.col(value) <= F.col("_range")[1])
        .groupBy(*by, "_all", inside).agg(F.count("*").alias("_n"))
    )
    upto = F.sum("_n").over(Window.partitionBy(*by).orderBy(F.asc_nulls_first("_value")))
    lower, upper = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = [F.min(F.when(F.col("_upto") >= rank, F.col("_value"))) for rank in (lower, upper)]
    return counted.withColumn("_upto", upto).groupBy(*by).agg(((middle[0] + middle[1]) / 2).alias(name))
