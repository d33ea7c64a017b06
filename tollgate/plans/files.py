"""Landed-file housekeeping: repeated lines, the landing manifest, late
files and incremental per-file loading."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.clock import RunClock
from tollgate.operators.validate import ACCEPTED_COLUMN, ERROR_COLUMN
from tollgate.plans.common import (
    AS_OF_CLOCK,
    INGESTION_COLUMN,
    POLICY_INTAKE,
    POLICY_RECORD_COLUMNS,
    broker_drops,
    policy_records,
    routed,
    specs,
    validator_for,
)
from tollgate.plans.dataflow import Dataflow
from tollgate.plans.ingestion import ingestion_spec
from tollgate.sources.tables import declared_checks
from tollgate.sources.tables import load_table
from tollgate.workspace import job_folder


def duplicate_groups(df: DataFrame, columns: list[str]) -> DataFrame:
    """Groups of rows equal in all ``columns`` (NULL equals NULL, NaN equals
    NaN) with their sizes. Partial aggregation collapses a hot group to one
    row per task before the shuffle."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy lines delivered more than once, with their number of copies."""
    # Only rows whose hash repeats are compared in full; the rest, nearly all, move 8 bytes each.
    rows = policy_records(spark, tables_dir).select(*POLICY_RECORD_COLUMNS)
    rows = rows.withColumn("_hash", F.xxhash64(*POLICY_RECORD_COLUMNS))
    repeated = rows.groupBy("_hash").agg(F.count("*").alias("n")).filter("n > 1").select("_hash")
    groups = duplicate_groups(rows.join(repeated, "_hash", "left_semi"), POLICY_RECORD_COLUMNS)
    return groups.filter(F.col("copies") >= 2).select(
        "source_file", "policy_number", "plate_number", "policy_start_date", "copies"
    )


def deduplicated_ingestion(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Ingestion of distinct records: exact repeats collapse before the checks
    run, then distinct accepted and rejected rows are written. The distinct
    set feeds the declared ingestion dataflow, which runs the checks once
    for both outputs."""
    distinct = policy_records(spark, tables_dir).select(*POLICY_RECORD_COLUMNS).distinct()
    checks = declared_checks(specs(spark, tables_dir), POLICY_INTAKE)
    out = job_folder(spark, "deduplicated_ingestion", tables_dir)
    spec = ingestion_spec(POLICY_INTAKE, {"name": "policy_inputs"}, checks,
                          f"{out}/accepted", f"{out}/discard", "PARQUET")
    spec["sources"] = []
    Dataflow(spark, spec, clock, inputs={"policy_inputs": distinct}).run()
    return (
        spark.read.parquet(f"{out}/accepted").drop(INGESTION_COLUMN).withColumn(ACCEPTED_COLUMN, F.lit(True))
        .unionByName(spark.read.parquet(f"{out}/discard").drop(ERROR_COLUMN).withColumn(ACCEPTED_COLUMN, F.lit(False)))
    )


def manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the landing manifest with the records that arrived: record
    tables are counted per file first, so the join is file-to-file."""
    actual = (
        policy_records(spark, tables_dir).select("source_file")
        .unionByName(broker_drops(spark, tables_dir).select("source_file"))
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("actual_records"))
    )
    # A path announced more than once counts once, by its first announcement.
    manifest = (
        load_table(spark, tables_dir, "landing_files")
        .groupBy("source_file")
        .agg(F.min(F.struct("file_id", "file_format", "declared_records")).alias("m"))
        .select("source_file", "m.file_format", "m.declared_records", F.lit(True).alias("_announced"))
    )
    joined = manifest.join(actual, "source_file", "full_outer").withColumn(
        "actual_records", F.coalesce("actual_records", F.lit(0)).cast("long")
    )
    status = (
        F.when(F.col("_announced").isNull(), "unannounced")
        .when(F.col("actual_records") == 0, "missing")
        .when(F.col("declared_records").isNull(), "undeclared")
        .when(F.col("declared_records") == F.col("actual_records"), "match")
        .otherwise("mismatch")
    )
    return joined.select("source_file", "file_format", "declared_records", "actual_records", status.alias("status"))


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed on a later calendar day than their business date."""
    files = load_table(spark, tables_dir, "landing_files")
    days = F.datediff(F.to_date("landed_at"), F.col("batch_date"))
    return files.filter(days >= 1).select(
        "file_id", "source_file", "batch_date", "landed_at", days.cast("int").alias("days_late")
    )


# -- incremental per-file loading ---------------------------------------------

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("ok_rows", T.LongType()),
        T.StructField("ko_rows", T.LongType()),
        T.StructField("load_id", T.StringType()),
    ]
)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc).lower():
            return spark.createDataFrame([], schema)
        raise


def _wall_time(t: dt.datetime):
    """A zone-less timestamp literal: landing times are wall times, so the
    window must not move with the session time zone."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def landed_between(spark: SparkSession, tables_dir: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """(source_file, batch_date) of the JSON files that landed in (``start``, ``end``]."""
    return (
        load_table(spark, tables_dir, "landing_files")
        .filter(
            (F.upper("file_format") == "JSON")
            & (F.col("landed_at") > _wall_time(start))
            & (F.col("landed_at") <= _wall_time(end))
        )
        .groupBy("source_file").agg(F.min("batch_date").alias("batch_date"))
    )


def load_new_files(
    spark: SparkSession,
    tables_dir: str,
    target: str,
    window_start: dt.datetime,
    window_end: dt.datetime,
    clock: RunClock = AS_OF_CLOCK,
) -> DataFrame:
    """Load JSON files that landed in (``window_start``, ``window_end``] and are
    not yet in the load ledger under ``target``.

    Rows of one load go to ``target``/accepted and ``target``/discard under a
    fresh ``load_id`` partition; the ledger row of each file is appended only
    after both writes committed. Readers see only loads recorded in the
    ledger, so a load that died half-way is invisible and its files are
    simply loaded again on the next run -- nothing is lost or doubled. An
    announced file without records is not recorded, so records that arrive
    later are still read. Returns the ledger.
    """
    ledger_path = f"{target}/ledger"
    ledger = _read_or_empty(spark, ledger_path, LEDGER_SCHEMA)
    files = (
        landed_between(spark, tables_dir, window_start, window_end)
        .join(ledger.select("source_file"), "source_file", "left_anti")
    )
    load_id = uuid.uuid4().hex
    records = policy_records(spark, tables_dir).join(files.select("source_file"), "source_file", "left_semi")
    v = validator_for(spark, tables_dir, POLICY_INTAKE, clock)
    tagged = routed(records, v).withColumn("load_id", F.lit(load_id))
    ok = tagged.filter(F.col(ACCEPTED_COLUMN)).drop(ACCEPTED_COLUMN, ERROR_COLUMN).withColumn(
        INGESTION_COLUMN, clock.timestamp_text()
    )
    ko = tagged.filter(~F.col(ACCEPTED_COLUMN)).drop(ACCEPTED_COLUMN)
    ok.write.mode("append").partitionBy("load_id").parquet(f"{target}/accepted")
    ko.write.mode("append").partitionBy("load_id").parquet(f"{target}/discard")
    per_file = tagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col(ACCEPTED_COLUMN)).alias("ok_rows"),
        F.count_if(~F.col(ACCEPTED_COLUMN)).alias("ko_rows"),
    )
    entries = files.join(per_file, "source_file").select(
        "source_file", "batch_date", "rows_read", "ok_rows", "ko_rows", F.lit(load_id).alias("load_id")
    )
    entries.write.mode("append").parquet(ledger_path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def committed_outputs(spark: SparkSession, target: str, which: str) -> DataFrame:
    """Rows of ``which`` ("accepted" or "discard") from committed loads only."""
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{target}/ledger").select("load_id").distinct()
    return spark.read.parquet(f"{target}/{which}").join(ledger, "load_id", "left_semi")


def incremental_file_ingestion(
    spark: SparkSession,
    tables_dir: str,
    window_start: dt.datetime = dt.datetime(2025, 1, 1),
    window_end: dt.datetime = dt.datetime(2026, 1, 1),
    clock: RunClock = AS_OF_CLOCK,
) -> DataFrame:
    """Load the window's files that earlier runs have not loaded. Returns one row
    per file of the window with its counts, 0 for files without records."""
    target = job_folder(spark, "incremental_file_ingestion", tables_dir)
    ledger = load_new_files(spark, tables_dir, target, window_start, window_end, clock)
    files = landed_between(spark, tables_dir, window_start, window_end)
    return files.join(ledger.drop("batch_date"), "source_file", "left").select(
        "source_file", "batch_date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_read", "ok_rows", "ko_rows")],
    )
