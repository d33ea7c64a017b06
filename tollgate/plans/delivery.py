"""Delivering validated rows: each sink format, save mode, multiple paths,
writer options, single-file output and files of a target size, each written and read back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.clock import RunClock
from tollgate.operators.validate import ERROR_COLUMN
from tollgate.plans.common import (
    AS_OF_CLOCK,
    BROKER_CSV,
    INGESTION_COLUMN,
    POLICY_INTAKE,
    broker_drops,
    output_schema,
    policy_records,
    validator_for,
)
from tollgate.sinks.writers import write
from tollgate.sources.readers import read_source
from tollgate.sources.tables import table_path
from tollgate.workspace import job_folder

_READ_BACK_JSON = {"columnNameOfCorruptRecord": "_tollgate_unparsed_line"}


def split_records(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK):
    """(accepted records stamped with the ingestion time, rejected records with
    their error map) of the policy-intake checks."""
    df = policy_records(spark, tables_dir)
    ok, ko = validator_for(spark, tables_dir, POLICY_INTAKE, clock).split(df)
    return ok.withColumn(INGESTION_COLUMN, clock.timestamp_text()), ko


def split_drops(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK):
    df = broker_drops(spark, tables_dir)
    ok, ko = validator_for(spark, tables_dir, BROKER_CSV, clock).split(df)
    return ok.withColumn(INGESTION_COLUMN, clock.timestamp_text()), ko


def write_json_rejects(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Rejected records as JSON Lines (NULL fields left out, the error map as
    an object), read back with the declared schema."""
    _, ko = split_records(spark, tables_dir, clock)
    path = f"{job_folder(spark, 'write_json_rejects', tables_dir)}/discard"
    write(ko, path, "JSON")
    return read_source(spark, path, "JSON", _READ_BACK_JSON, ko.schema)


def write_csv_rejects(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Rejected broker rows as CSV with a header; the error map travels as
    JSON text."""
    _, ko = split_drops(spark, tables_dir, clock)
    path = f"{job_folder(spark, 'write_csv_rejects', tables_dir)}/discard"
    write(ko, path, "CSV")
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in ko.schema.fields])
    return read_source(spark, path, "CSV", {"multiLine": "true"}, text)


def write_parquet_accepted(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Accepted records with their stamp as Parquet, read back."""
    ok, _ = split_records(spark, tables_dir, clock)
    path = f"{job_folder(spark, 'write_parquet_accepted', tables_dir)}/accepted"
    write(ok, path, "PARQUET")
    return read_source(spark, path, "PARQUET")


def write_delta_accepted(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Accepted records as a Delta table by path. Without the Delta connector
    this raises before any file is written; it never falls back to Parquet."""
    ok, _ = split_records(spark, tables_dir, clock)
    path = f"{job_folder(spark, 'write_delta_accepted', tables_dir)}/accepted"
    write(ok, path, "DELTA")
    return read_source(spark, path, "DELTA")


def write_save_modes(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Save modes over one folder: overwrite, overwrite, append, ignore and
    error-if-exists (which must fail and leave the folder as it was)."""
    ok, ko = split_records(spark, tables_dir, clock)
    schema = output_schema(policy_records(spark, tables_dir).schema, accepted=False, errors=False, stamp=True)
    rejected = ko.drop(ERROR_COLUMN).withColumn(INGESTION_COLUMN, F.lit(None).cast("string"))
    path = f"{job_folder(spark, 'write_save_modes', tables_dir)}/out"
    write(rejected, path, "PARQUET", "Overwrite")
    write(ok, path, "PARQUET", "OVERWRITE")
    write(ok, path, "PARQUET", "append")
    write(rejected, path, "PARQUET", "Ignore")
    try:
        write(rejected, path, "PARQUET", "ErrorIfExists")
    except AnalysisException as exc:
        if "PATH_ALREADY_EXISTS" not in str(exc):
            raise
    else:
        raise RuntimeError("error-if-exists wrote over an existing folder")
    return read_source(spark, path, "PARQUET", schema=schema)


def write_multi_path(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """One dataset to two folders, each a full copy; the upstream plan runs
    once per folder. Overwriting a folder the job reads from is refused."""
    ok, _ = split_drops(spark, tables_dir, clock)
    out = job_folder(spark, "write_multi_path", tables_dir)
    paths = [f"{out}/copy1", f"{out}/copy2"]
    write(ok, paths, "PARQUET", protected=[table_path(tables_dir, "policy_csv_drops")])
    return read_source(spark, paths[0], "PARQUET").withColumn("copy_no", F.lit(1)).unionByName(
        read_source(spark, paths[1], "PARQUET").withColumn("copy_no", F.lit(2))
    )


def write_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writer options passed through: gzip JSON Lines and '|'-separated CSV."""
    df = broker_drops(spark, tables_dir)
    out = job_folder(spark, "write_options", tables_dir)
    write(df, f"{out}/json", "JSON", options={"compression": "gzip"})
    write(df, f"{out}/csv", "CSV", options={"sep": "|", "header": True})
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in df.schema.fields])
    js = read_source(spark, f"{out}/json", "JSON", schema=df.schema).withColumn("fmt", F.lit("json"))
    cs = read_source(spark, f"{out}/csv", "CSV", {"sep": "|", "multiLine": "true"}, text).withColumn("fmt", F.lit("csv"))
    return js.unionByName(cs)


def write_single_file(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Rejected records as exactly one JSON Lines file; the checks still run
    in parallel, only the final write is one task."""
    _, ko = split_records(spark, tables_dir, clock)
    path = f"{job_folder(spark, 'write_single_file', tables_dir)}/discard"
    write(ko, path, "JSON", single_file=True)
    return read_source(spark, path, "JSON", _READ_BACK_JSON, ko.schema)


def write_sized_files(
    spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK, file_bytes: int = 2**27
) -> DataFrame:
    """Rejected records as JSON Lines files of about ``file_bytes`` each, so that readers find
    neither thousands of tiny files nor one huge one, however many rows were rejected."""
    _, ko = split_records(spark, tables_dir, clock)
    path = f"{job_folder(spark, 'write_sized_files', tables_dir)}/discard"
    write(ko, path, "JSON", file_bytes=file_bytes)
    return read_source(spark, path, "JSON", _READ_BACK_JSON, ko.schema)
