"""Audit stamps: derived fields from the run clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tollgate.functions.clock import RunClock
from tollgate.operators.fields import add_fields as add_field_columns
from tollgate.plans.common import AS_OF_CLOCK, broker_drops, policy_records

# Zone the broker-facing stamps are shown in.
BROKER_ZONE = "Europe/Belgrade"


def add_fields(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Stamp records with the ingestion time and date; a field named like an
    existing column (here ``remarks``) replaces it in place."""
    fields = [
        {"name": "ingestion_dt", "function": "current_timestamp"},
        {"name": "ingestion_date", "function": "current_date"},
        {"name": "remarks", "function": "current_date"},
    ]
    return add_field_columns(policy_records(spark, tables_dir), fields, clock)


def field_current_timestamp(
    spark: SparkSession, tables_dir: str, instant: dt.datetime = dt.datetime(2025, 6, 30, 10, 0, 0), zone: str = BROKER_ZONE
) -> DataFrame:
    """Ingestion time of a run at ``instant`` (UTC), shown in ``zone``."""
    clock = RunClock.at_instant(instant, zone)
    df = broker_drops(spark, tables_dir).select("policy_number", "source_file")
    return add_field_columns(df, [("ingestion_dt", "current_timestamp")], clock)


def field_current_date(
    spark: SparkSession, tables_dir: str, instant: dt.datetime = dt.datetime(2025, 6, 30, 23, 30, 0), zone: str = BROKER_ZONE
) -> DataFrame:
    """Ingestion date of a run at ``instant`` (UTC), as the calendar date in ``zone``."""
    clock = RunClock.at_instant(instant, zone)
    df = broker_drops(spark, tables_dir).select("policy_number", "source_file")
    return add_field_columns(df, [("ingestion_date", "current_date")], clock)
