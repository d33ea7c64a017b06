"""Validation jobs: annotate, keep accepted or rejected rows, count per step,
strict mode, user rules and the empty check list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.clock import RunClock
from tollgate.functions.rules import RuleRegistry, default_registry
from tollgate.operators.validate import ACCEPTED_COLUMN, ERROR_COLUMN, CheckList, Validator
from tollgate.plans.common import (
    AS_OF_CLOCK,
    BROKER_CSV,
    POLICY_FIELDS,
    POLICY_INTAKE,
    broker_drops,
    policy_records,
    validator_for,
)

# A 12-digit policy number, ASCII digits only.
POLICY_NUMBER_PATTERN = r"^[0-9]{12}\z"


def validate_errors(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Every record's policy fields with the map of all its failed checks."""
    df = policy_records(spark, tables_dir)
    v = validator_for(spark, tables_dir, POLICY_INTAKE, clock)
    return v.annotate(df).select(*POLICY_FIELDS, ERROR_COLUMN)


def validate_ok(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Records failing no check, unchanged."""
    df = policy_records(spark, tables_dir)
    return validator_for(spark, tables_dir, POLICY_INTAKE, clock).split(df)[0]


def validate_ko(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Records failing at least one check, with the map of every failure."""
    df = policy_records(spark, tables_dir)
    return validator_for(spark, tables_dir, POLICY_INTAKE, clock).split(df)[1]


def validate_no_rules(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Validation with an empty check list: every row is accepted; the rejected
    set is empty and still carries a typed error column."""
    df = broker_drops(spark, tables_dir)
    v = Validator(CheckList([]), clock.year)
    return v.route(df, ACCEPTED_COLUMN)


def policy_number_rule(name: str, ctx) -> object:
    """User rule: exactly 12 ASCII digits."""
    return F.col(name).rlike(POLICY_NUMBER_PATTERN)


def registry_with_policy_number() -> RuleRegistry:
    return default_registry().with_rule("validPolicyNumber", policy_number_rule)


def validate_custom_rule(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """A user rule added by name next to the built-ins, profiled per distinct
    policy number. The checks run on the distinct values, after map-side
    pre-aggregation, not on every row."""
    checks = CheckList([("policy_number", "notNull"), ("policy_number", "validPolicyNumber")],
                       registry_with_policy_number())
    v = Validator(checks, clock.year)
    counts = policy_records(spark, tables_dir).groupBy("policy_number").agg(F.count(F.lit(1)).alias("n_rows"))
    return v.annotate(counts)


def validation_counts(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Total, accepted and rejected rows of the JSON and CSV validation steps."""
    parts = []
    for dataflow, df in ((POLICY_INTAKE, policy_records(spark, tables_dir)),
                         (BROKER_CSV, broker_drops(spark, tables_dir))):
        v = validator_for(spark, tables_dir, dataflow, clock)
        parts.append(v.counts(df).select(F.lit(dataflow).alias("dataflow"), "total_rows", "ok_rows", "ko_rows"))
    return parts[0].unionByName(parts[1])


def strict_unknown_validation(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Broker validation where an undecidable verdict fails like a false one."""
    df = broker_drops(spark, tables_dir)
    v = validator_for(spark, tables_dir, BROKER_CSV, clock, unknown="fail")
    return v.route(df, ACCEPTED_COLUMN).select("policy_number", "source_file", ACCEPTED_COLUMN, ERROR_COLUMN)
