"""Reloading chosen business dates into stored accepted and discard outputs.

Each load has folders of its own, and a ledger row, written last, says which
dates it replaces. Readers take every date from the newest load that replaced
it, in both outputs at once, also where the reload left a date without rows. A
load that stops half-way changes nothing, and no stored file is touched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.clock import RunClock
from tollgate.operators.validate import ACCEPTED_COLUMN, ERROR_COLUMN, Validator
from tollgate.plans.common import (
    AS_OF_CLOCK, IDENTITY_ONLY, INGESTION_COLUMN, POLICY_INTAKE, output_schema, policy_records, validator_for,
    with_schema_of,
)
from tollgate.sources.readers import read_parquet_or_empty
from tollgate.sources.tables import load_table
from tollgate.workspace import job_folder

DATE = "batch_date"
BACKFILL_CLOCK = RunClock.at_wall_time("2025-07-01 12:00:00")
BACKFILL_DATES = (dt.date(2025, 1, 1), dt.date(2025, 6, 30))

_LEDGER = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("load", T.StringType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
    ]
)


def _ledger(spark: SparkSession, path: str) -> list:
    """All loads from the last full one on, newest first."""
    loads = read_parquet_or_empty(spark, f"{path}/loads", _LEDGER)
    full = loads.filter("first_date IS NULL").agg(F.max("number")).first()[0]
    return loads.filter(F.col("number") >= (full or 0)).orderBy(F.desc("number")).collect()


def load_dates(
    records: DataFrame, manifest: DataFrame, validator: Validator, clock: RunClock, path: str,
    dates: tuple[dt.date, dt.date] | None = None,
) -> None:
    """Validate ``records`` and store them at ``path`` in place of what it holds for
    ``dates`` (first and last, both included), or of everything."""
    spark = records.sparkSession
    by_file = manifest.groupBy("source_file").agg(F.min(DATE).alias(DATE))
    if dates:
        dated = records.join(by_file.filter(F.col(DATE).between(*dates)), "source_file")
    else:
        dated = records.join(by_file, "source_file", "left")
    accepted, rejected = validator.split(dated)
    newest = _ledger(spark, path)
    number = newest[0]["number"] + 1 if newest else 1
    load = f"v{number}-{uuid.uuid4().hex[:8]}"
    accepted.withColumn(INGESTION_COLUMN, clock.timestamp_text()).write.parquet(f"{path}/accepted/load={load}")
    rejected.write.parquet(f"{path}/discard/load={load}")
    row = (number, load, *(dates or (None, None)))
    spark.createDataFrame([row], _LEDGER).coalesce(1).write.mode("append").parquet(f"{path}/loads")


def read_loads(spark: SparkSession, path: str, record_schema: T.StructType) -> DataFrame:
    """Both outputs at ``path`` as one table, each date as its newest load left it."""

    def replaced(load) -> Column:
        return F.lit(True) if load["first_date"] is None else F.col(DATE).between(load["first_date"], load["last_date"])

    loads = _ledger(spark, path)
    newest = F.coalesce(*[F.when(replaced(x), F.lit(x["load"])) for x in loads], F.lit(None).cast("string"))
    stored = T.StructType([*record_schema.fields, T.StructField(DATE, T.DateType())])
    full = output_schema(stored, accepted=True, errors=True, stamp=True)

    def output(name: str, accepted: bool) -> DataFrame:
        schema = output_schema(stored, accepted=False, errors=not accepted, stamp=accepted).add("load", "string")
        kept = read_parquet_or_empty(spark, f"{path}/{name}", schema).filter(F.col("load") == newest)
        return with_schema_of(kept.withColumn(ACCEPTED_COLUMN, F.lit(accepted)), full)

    return output("accepted", True).unionByName(output("discard", False))


def backfill_business_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records loaded under the identity checks, then the first half of 2025
    again under the full check list. Returns both outputs as stored after that."""
    records, manifest = policy_records(spark, tables_dir), load_table(spark, tables_dir, "landing_files")
    path = job_folder(spark, "backfill_business_dates", tables_dir)
    first = validator_for(spark, tables_dir, IDENTITY_ONLY, AS_OF_CLOCK)
    load_dates(records, manifest, first, AS_OF_CLOCK, path)
    second = validator_for(spark, tables_dir, POLICY_INTAKE, BACKFILL_CLOCK)
    load_dates(records, manifest, second, BACKFILL_CLOCK, path, BACKFILL_DATES)
    return read_loads(spark, path, records.schema).select(
        DATE, "source_file", "policy_number", "plate_number", ACCEPTED_COLUMN, ERROR_COLUMN, INGESTION_COLUMN
    )
