"""Policy state built from accepted deliveries: the current version of each
policy-vehicle key, its full history, and fleet summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.clock import RunClock
from tollgate.operators.validate import ACCEPTED_COLUMN
from tollgate.operators.versions import merge_history, merge_latest
from tollgate.plans.common import AS_OF_CLOCK, routed_records
from tollgate.sinks.keyed import merge_into
from tollgate.workspace import job_folder

POLICY_KEY = ["policy_number", "plate_number"]
# Newest delivery first: landing time, then file path, then the policy terms.
DELIVERY_ORDER = [
    "file_modified_at", "source_file", "policy_start_date", "policy_end_date",
    "price", "coverage_type", "variant",
]


def accepted_records(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    return routed_records(spark, tables_dir, clock).filter(F.col(ACCEPTED_COLUMN))


def policy_latest_version(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Merge the accepted records into the stored table of current policies, one
    row per key; a repeated or older delivery changes nothing. Returns the table."""
    batch = accepted_records(spark, tables_dir, clock).select(*POLICY_KEY, *DELIVERY_ORDER)
    table = job_folder(spark, "policy_latest_version", tables_dir)
    return merge_into(table, batch, POLICY_KEY, lambda stored, new: merge_latest(stored, new, POLICY_KEY, DELIVERY_ORDER))


def policy_history_versions(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Add the accepted records to the stored history: one version per delivering
    file of each policy-vehicle key. A newer delivery closes the version before
    it. Returns the table."""
    batch = accepted_records(spark, tables_dir, clock).select(
        *POLICY_KEY, "source_file", F.col("file_modified_at").alias("valid_from")
    )
    table = job_folder(spark, "policy_history_versions", tables_dir)
    return merge_into(
        table, batch, POLICY_KEY, lambda stored, new: merge_history(stored, new, POLICY_KEY, "source_file", "valid_from")
    )


def fleet_policy_summary(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Policy numbers covering at least two vehicles among accepted records.

    Aggregated in two levels: first per (policy, plate), then per policy. A
    fleet number holding a large share of all rows is spread over its
    vehicles in the first level and arrives at the second as one row per
    vehicle, and no row-expanding distinct-count plan is needed.
    """
    per_vehicle = (
        accepted_records(spark, tables_dir, clock)
        .groupBy("policy_number", "plate_number")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("price").alias("premium"),
            F.min("policy_start_date").alias("first_start"),
        )
    )
    return (
        per_vehicle.groupBy("policy_number")
        .agg(
            F.count("plate_number").alias("vehicles"),
            F.sum("rows").cast("long").alias("accepted_rows"),
            F.sum("premium").alias("premium_total"),
            F.min("first_start").alias("first_start"),
        )
        .filter(F.col("vehicles") >= 2)
    )
