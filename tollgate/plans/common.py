"""Shared pieces of the policy jobs: table names, schemas, the as-of clock and
the validated record sets every report starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.clock import RunClock
from tollgate.functions.rules import RuleRegistry
from tollgate.operators.validate import ACCEPTED_COLUMN, ERROR_COLUMN, ERROR_MAP_TYPE, CheckList, Validator
from tollgate.sources.tables import check_list, declared_check_rows, load_table

# Declared dataflows of the motor-policy intake.
POLICY_INTAKE = "policy-intake"
BROKER_CSV = "broker-csv-ingestion"
POLICY_STREAM = "policy-stream"
IDENTITY_ONLY = "identity-only"

# Reports and the scheduled job are pinned to one as-of time so that reruns
# give identical results; the year feeds validYear.
AS_OF = "2025-06-30 12:00:00"
AS_OF_CLOCK = RunClock.at_wall_time(AS_OF)

INGESTION_COLUMN = "ingestion_dt"

# Columns of a landed policy record, as read from the JSON Lines files.
POLICY_RECORD_COLUMNS = [
    "policy_number", "plate_number", "driver_age", "vehicle_make", "vehicle_year", "price",
    "coverage_type", "variant", "deductible", "policy_start_date", "policy_end_date",
    "remarks", "_corrupt_record", "source_file", "file_modified_at",
]
POLICY_FIELDS = POLICY_RECORD_COLUMNS[:11]


def specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "check_specs")


def validator_with_rows(
    spark: SparkSession, tables_dir: str, dataflow: str, clock: RunClock = AS_OF_CLOCK
) -> tuple[Validator, list[tuple[int, str, str]]]:
    """The validator of a declared dataflow and its (seq, field, rule) rows,
    from one read of the check-list table."""
    rows = declared_check_rows(specs(spark, tables_dir), dataflow)
    return Validator(CheckList([(f, r) for _, f, r in rows]), clock.year), rows


def validator_for(
    spark: SparkSession,
    tables_dir: str,
    dataflow: str,
    clock: RunClock = AS_OF_CLOCK,
    unknown: str = "pass",
    registry: RuleRegistry | None = None,
) -> Validator:
    checks: CheckList = check_list(specs(spark, tables_dir), dataflow, registry)
    return Validator(checks, clock.year, unknown=unknown)


def routed(df: DataFrame, validator: Validator) -> DataFrame:
    """``df`` plus ``accepted`` and the error map (NULL when accepted)."""
    return validator.route(df, ACCEPTED_COLUMN)


def policy_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "policy_records")


def broker_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "policy_csv_drops")


def routed_records(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Landed policy records routed by the policy-intake checks."""
    return routed(policy_records(spark, tables_dir), validator_for(spark, tables_dir, POLICY_INTAKE, clock))


def with_schema_of(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df``, adding missing ones as NULLs."""
    have = set(df.columns)
    return df.select(
        *[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def output_schema(input_schema: T.StructType, *, accepted: bool, errors: bool, stamp: bool) -> T.StructType:
    fields = list(input_schema.fields)
    if accepted:
        fields.append(T.StructField(ACCEPTED_COLUMN, T.BooleanType()))
    if errors:
        fields.append(T.StructField(ERROR_COLUMN, ERROR_MAP_TYPE))
    if stamp:
        fields.append(T.StructField(INGESTION_COLUMN, T.StringType()))
    return T.StructType(fields)
