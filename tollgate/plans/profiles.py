"""Rule profiles: each distinct value of a column, its row count and the
rule's verdict on it.

Rows are first reduced to distinct values with map-side partial
aggregation (a hot value costs one row per task, not one row per record),
and the rule is then evaluated once per distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.clock import RunClock
from tollgate.functions.rules import RuleContext, default_registry
from tollgate.plans.common import AS_OF_CLOCK, broker_drops, policy_records


def rule_profile(
    df: DataFrame, columns: list[str], rule: str, run_year: int, end_field: str | None = None
) -> DataFrame:
    """``columns``, ``n_rows`` and ``verdict`` of ``rule`` on ``columns[0]``
    (``end_field`` names the second column for pair rules)."""
    counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows"))
    ctx = RuleContext(counts.schema, run_year, end_field or "policy_end_date")
    verdict = default_registry().verdict(rule, columns[0], ctx)
    return counts.select(*columns, "n_rows", verdict.alias("verdict"))


def _records(spark, tables_dir, column, rule, clock):
    return rule_profile(policy_records(spark, tables_dir).select(column), [column], rule, clock.year)


def _drops(spark, tables_dir, column, rule, clock):
    return rule_profile(broker_drops(spark, tables_dir).select(column), [column], rule, clock.year)


def rule_not_null(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """notNull on policy numbers."""
    return _records(spark, tables_dir, "policy_number", "notNull", clock)


def rule_not_empty(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """notEmpty on vehicle makes."""
    return _records(spark, tables_dir, "vehicle_make", "notEmpty", clock)


def rule_positive(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """positive on driver ages delivered as text."""
    return _drops(spark, tables_dir, "driver_age", "positive", clock)


def rule_min_age(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """minAge18 on driver ages delivered as text."""
    return _drops(spark, tables_dir, "driver_age", "minAge18", clock)


def rule_max_age(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """maxAge100 on typed driver ages."""
    return _records(spark, tables_dir, "driver_age", "maxAge100", clock)


def rule_valid_plate(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """validPlate on plate numbers."""
    return _records(spark, tables_dir, "plate_number", "validPlate", clock)


def rule_valid_year(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """validYear on model years delivered as text."""
    return _drops(spark, tables_dir, "vehicle_year", "validYear", clock)


def rule_valid_price(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """validPrice on premiums delivered as text."""
    return _drops(spark, tables_dir, "price", "validPrice", clock)


def rule_valid_coverage(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """validCoverage on coverage types."""
    return _records(spark, tables_dir, "coverage_type", "validCoverage", clock)


def rule_valid_variant(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """validVariant on product variants."""
    return _records(spark, tables_dir, "variant", "validVariant", clock)


def rule_valid_deductible(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """validDeductible on deductibles delivered as text."""
    return _drops(spark, tables_dir, "deductible", "validDeductible", clock)


def rule_valid_make(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """validMake on vehicle makes."""
    return _records(spark, tables_dir, "vehicle_make", "validMake", clock)


def rule_valid_date_format(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """validDateFormat on policy start dates."""
    return _records(spark, tables_dir, "policy_start_date", "validDateFormat", clock)


def rule_start_before_end(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """startBeforeEnd on (start, end) pairs."""
    cols = ["policy_start_date", "policy_end_date"]
    return rule_profile(policy_records(spark, tables_dir).select(*cols), cols, "startBeforeEnd", clock.year)
