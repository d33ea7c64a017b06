"""Approximate statistics with bounded memory per group: distinct counts
(HyperLogLog++), quantiles (Greenwald-Khanna) and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.clock import RunClock
from tollgate.plans.common import AS_OF_CLOCK, policy_records
from tollgate.plans.policies import accepted_records
from tollgate.plans.reports import manifest_dates

# HyperLogLog sketch size: 2^14 buckets, about 0.8% relative standard error.
SKETCH_LG_K = 14
# Quantile sketch accuracy: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_policies_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct policy numbers per business date.

    Records are first folded into one HyperLogLog sketch per landed file, so
    the join with the manifest is file-to-file and moves sketches (a few KB
    each) instead of every record; the sketches of a date are then merged.
    """
    per_file = policy_records(spark, tables_dir).groupBy("source_file").agg(
        F.hll_sketch_agg(F.concat(F.lit("v"), "policy_number"), SKETCH_LG_K).alias("sketch")
    )
    return (
        per_file.join(manifest_dates(spark, tables_dir), "source_file", "left")
        .groupBy("batch_date")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("batch_date", F.hll_sketch_estimate("sketch").alias("distinct_policies"))
    )


def approx_price_quantiles_by_coverage(
    spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK
) -> DataFrame:
    """Median, 90th and 99th percentile premium per coverage type of accepted
    records, NaN premiums left out."""
    price = F.when(~F.isnan("price"), F.col("price"))
    q = F.percentile_approx(price, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        accepted_records(spark, tables_dir, clock)
        .groupBy("coverage_type")
        .agg(F.count(price).alias("rows"), q.alias("q"))
        .select("coverage_type", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float, support: float | None = None) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of its non-NULL rows.

    A frequent-items pass (bounded to about ``1 / support`` candidates,
    with no false negatives above ``support``) proposes candidates; one more
    pass counts each candidate exactly, folding all other values into one
    group. Neither pass shuffles per value, so a hot value costs nothing
    extra and no grouping of the whole column is needed; the final window
    runs over at most ``1 / support + 1`` rows.
    """
    support = support or min_share / 2
    values = df.select(column).filter(F.col(column).isNotNull())
    candidates = [c for c in values.freqItems([column], support).first()[0] if c is not None]
    # Every non-candidate value is folded into one NULL group, so the tally
    # shuffles at most (candidates + 1) rows per task and yields the total too.
    kept = F.col(column).isin(candidates) if candidates else F.lit(False)
    tally = values.groupBy(F.when(kept, F.col(column)).alias(column)).agg(
        F.count(F.lit(1)).alias("approx_rows")
    )
    total = F.sum("approx_rows").over(Window.partitionBy())
    return (
        tally.withColumn("approx_share", F.col("approx_rows") / total)
        .filter(F.col(column).isNotNull() & (F.col("approx_share") >= min_share))
        .select(column, "approx_rows", "approx_share")
    )


def approx_heavy_policy_numbers(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Policy numbers carrying at least 1% of all records, such as fleets."""
    return heavy_hitters(policy_records(spark, tables_dir), "policy_number", min_share)
