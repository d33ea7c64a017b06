"""The insured portfolio, from the accepted policies of all intake channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.clock import RunClock
from tollgate.functions.numbers import text_to_number
from tollgate.operators.validate import ACCEPTED_COLUMN
from tollgate.operators.versions import merge_latest
from tollgate.plans.common import (
    AS_OF_CLOCK, BROKER_CSV, POLICY_FIELDS, POLICY_STREAM, broker_drops, routed, validator_for,
)
from tollgate.plans.policies import DELIVERY_ORDER, POLICY_KEY, accepted_records
from tollgate.sinks.writers import write
from tollgate.sources.tables import load_table
from tollgate.streaming.messages import event_time, with_policy
from tollgate.workspace import job_folder

CHANNELS = ("broker", "file", "message")


def _typed(field: T.StructField, have: T.DataType) -> Column:
    """A policy field in the type of the landed records; text that is not such a number is NULL."""
    value = F.col(field.name)
    if field.dataType == have:
        return value
    number = text_to_number(value)
    if isinstance(field.dataType, T.IntegralType):
        number = F.when(number % 1 == 0, number)
    return number.try_cast(field.dataType).alias(field.name)


def unified_policy_load(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """One table of the accepted policies from files, broker CSV and messages.

    One row per distinct policy record, with the channels that delivered it and
    the number of deliveries. Each run replaces the table."""
    files = accepted_records(spark, tables_dir, clock)
    brokers = routed(broker_drops(spark, tables_dir), validator_for(spark, tables_dir, BROKER_CSV, clock))
    sent = with_policy(load_table(spark, tables_dir, "policy_messages"))
    sent = routed(sent, validator_for(spark, tables_dir, POLICY_STREAM, clock))
    fields = [files.schema[c] for c in POLICY_FIELDS]

    def channel(df: DataFrame, name: str) -> DataFrame:
        typed = [_typed(f, df.schema[f.name].dataType) for f in fields]
        return df.filter(F.col(ACCEPTED_COLUMN)).select(*typed, F.lit(name).alias("channel"))

    every = channel(files, "file").unionByName(channel(brokers, "broker")).unionByName(channel(sent, "message"))
    # Flags per channel, unlike a collected set, are combined before the shuffle.
    seen = [F.when(F.max(F.col("channel") == c), F.lit(c)) for c in CHANNELS]
    unified = every.groupBy(*POLICY_FIELDS).agg(
        F.array_compact(F.array(*seen)).alias("channels"), F.count(F.lit(1)).alias("deliveries")
    )
    path = f"{job_folder(spark, 'unified_policy_load', tables_dir)}/policies"
    write(unified, path, "PARQUET")
    return spark.read.parquet(path)


def portfolio_in_force_by_month(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Policies in force at the start of each month, and their annual premium, per coverage type.

    The latest delivery of each policy and vehicle counts. Policies are first
    summed by the months in which they begin and end to count, so only those
    sums, not the policies, are repeated for every month between."""
    accepted = accepted_records(spark, tables_dir, clock).select(*POLICY_KEY, *DELIVERY_ORDER)
    start, end = event_time("policy_start_date"), event_time("policy_end_date")

    def month_from(t: Column) -> Column:
        """The first month that begins at or after ``t``."""
        month = F.trunc(t.cast("date"), "month")
        return F.when(month.cast("timestamp_ntz") == t, month).otherwise(F.add_months(month, 1))

    spans = (
        merge_latest(None, accepted, POLICY_KEY, DELIVERY_ORDER)
        .select("coverage_type", "price", month_from(start).alias("first"), month_from(end).alias("after"))
        .filter("first < after")
        .groupBy("coverage_type", "first", "after")
        .agg(F.count(F.lit(1)).alias("policies"), F.sum("price").alias("premium"))
    )
    months = F.explode(F.sequence("first", F.add_months("after", -1), F.expr("INTERVAL 1 MONTH")))
    return (
        spans.select(months.alias("month_start"), "coverage_type", "policies", "premium")
        .groupBy("month_start", "coverage_type")
        .agg(F.sum("policies").alias("policies"), F.sum("premium").alias("annual_premium"))
    )


def _seconds(t: Column) -> Column:
    """Seconds of a zone-less time since 1970."""
    return F.unix_date(t.cast("date")).cast("long") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def double_insured_vehicles(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Vehicles insured under two or more policy numbers at the same time.

    Covers are swept in time order per plate. The sweep sees one row per plate
    and instant, however many records begin or end then, so the time span and
    not the number of records bounds it."""
    plate, policy = "plate_number", "policy_number"
    periods = (
        accepted_records(spark, tables_dir, clock)
        .select(plate, policy, event_time("policy_start_date").alias("start"), event_time("policy_end_date").alias("end"))
        .groupBy(plate, policy, "start").agg(F.max("end").alias("end"))
    )
    # What a policy's earlier periods cover already is cut off, so each policy counts once at any instant.
    earlier = Window.partitionBy(plate, policy).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = periods.select(plate, policy, F.greatest("start", F.max("end").over(earlier)).alias("start"), "end")
    edge = [F.struct(F.col(c).alias("at"), F.lit(step).alias("step")) for c, step in (("start", 1), ("end", -1))]
    edges = covered.filter("start < end").select(plate, policy, F.inline(F.array(*edge)))

    in_time = Window.partitionBy(plate).orderBy("at")
    until_next = _seconds(F.lead("at").over(in_time)) - _seconds(F.col("at"))
    sweep = (
        edges.groupBy(plate, "at").agg(F.sum("step").alias("change"))
        .withColumn("doubled", F.when(F.sum("change").over(in_time) >= 2, until_next).otherwise(0))
        .withColumn("reached", F.sum("doubled").over(in_time))
        .withColumn("before", F.col("reached") - F.col("doubled"))
    )
    # A policy's share of the doubly insured time: what has passed at its ends less what had at its starts.
    shares = edges.join(sweep, [plate, "at"]).groupBy(plate, policy).agg(
        F.sum(-F.col("step") * F.col("before")).alias("share"),
        F.min(F.when(F.col("doubled") > 0, F.col("at"))).alias("first_overlap"),
        F.max("reached").alias("reached"),
    )
    return (
        shares.groupBy(plate)
        .agg(
            F.count_if(F.col("share") > 0).alias("policies"),
            F.min("first_overlap").alias("first_overlap"),
            F.max("reached").alias("overlap_seconds"),
        )
        .filter("overlap_seconds > 0")
    )
