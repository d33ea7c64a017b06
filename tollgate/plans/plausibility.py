"""Doubtful deliveries: rules across rows, periods of defects, implausible premiums,
and the repair of rejected rows that are only misspelt."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.functions.clock import RunClock
from tollgate.functions.repair import nearest_valid, standard_date_time, tidy_plate
from tollgate.functions.rules import COVERAGE_TYPES, VARIANTS, default_registry
from tollgate.operators.across import with_declared_size, with_unique
from tollgate.operators.known import with_known
from tollgate.operators.medians import exact_medians
from tollgate.operators.periods import steady_periods
from tollgate.operators.validate import ACCEPTED_COLUMN, ERROR_COLUMN, CheckList, Validator
from tollgate.plans.common import (
    AS_OF_CLOCK, BROKER_CSV, INGESTION_COLUMN, POLICY_INTAKE, broker_drops, policy_records, specs, validator_for,
)
from tollgate.plans.ingestion import run_ingestion, store_both, table_source
from tollgate.plans.policies import accepted_records
from tollgate.sinks.writers import write
from tollgate.sources.readers import read_source
from tollgate.sources.tables import declared_checks, load_table
from tollgate.workspace import job_folder, settle

UNIQUE, COMPLETE, KNOWN = "_unique_in_file", "_complete_file", "_known_policy"


def cross_row_validation(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """The daily checks plus two that look beyond a row: a vehicle may stand in a file
    once (``uniqueInFile``), and a file must have as many lines as its sender declared (``completeFile``).

    Accepted and rejected rows are written in one pass; returns every row's verdict."""
    registry = default_registry().with_rule("uniqueInFile", lambda _: F.col(UNIQUE)).with_rule("completeFile", lambda _: F.col(COMPLETE))
    checks = declared_checks(specs(spark, tables_dir), POLICY_INTAKE)
    checks += [("plate_number", "uniqueInFile"), ("source_file", "completeFile")]
    files = load_table(spark, tables_dir, "landing_files")
    records = with_declared_size(policy_records(spark, tables_dir), "source_file", files, "declared_records", COMPLETE)
    records = with_unique(records, "plate_number", ["source_file"], UNIQUE)
    rows = Validator(CheckList(checks, registry), clock.year).route(records).drop(UNIQUE, COMPLETE)
    columns = ["source_file", "policy_number", "plate_number", ACCEPTED_COLUMN, ERROR_COLUMN]
    return store_both(rows, job_folder(spark, "cross_row_validation", tables_dir), columns)


def known_policy_validation(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """The checks of the broker drops plus one against another table: a policy number that a
    landed policy file already holds fails ``notDelivered``, so that no policy enters by both ways.

    Accepted and rejected rows are written in one pass; returns every row's verdict. A missing
    policy number fails the rule as well."""
    registry = default_registry().with_rule("notDelivered", lambda _: ~F.col(KNOWN))
    checks = [*declared_checks(specs(spark, tables_dir), BROKER_CSV), ("policy_number", "notDelivered")]
    drops = with_known(broker_drops(spark, tables_dir), "policy_number", policy_records(spark, tables_dir), "policy_number", KNOWN)
    rows = Validator(CheckList(checks, registry), clock.year).route(drops).drop(KNOWN)
    columns = ["source_file", "broker_code", "policy_number", "plate_number", ACCEPTED_COLUMN, ERROR_COLUMN]
    return store_both(rows, job_folder(spark, "known_policy_validation", tables_dir), columns)


def broker_defect_periods(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Periods of steady failure rate per broker and check, so that the day shows on which
    a broker's deliveries began or ceased to fail.

    Rows are counted per file before they get their dates; a series has one entry per date, whatever the volume."""
    drops = broker_drops(spark, tables_dir)
    v = validator_for(spark, tables_dir, BROKER_CSV, clock)
    names = [f"f{i}" for i in range(len(v.checks))]
    fails = [F.count_if(~ok).alias(n) for n, (_, ok) in zip(names, v.passes(drops), strict=True)]
    per_file = drops.groupBy("broker_code", "source_file").agg(F.count("*").alias("rows"), *fails)
    dates = load_table(spark, tables_dir, "landing_files").groupBy("source_file").agg(F.min("batch_date").alias("date"))
    daily = per_file.join(dates, "source_file").groupBy("broker_code", "date").agg(*[F.sum(c).alias(c) for c in ("rows", *names)])
    series = [F.struct(F.lit(c.key).alias("check_key"), F.col(n).alias("failures")) for c, n in zip(v.checks, names, strict=True)]
    daily = daily.select("broker_code", "date", "rows", F.inline(F.array(*series)))

    def periods(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date")
        rows, failures, date = days["rows"].tolist(), days["failures"].tolist(), days["date"].tolist()
        found = [
            (days["broker_code"].iloc[0], days["check_key"].iloc[0], date[a], date[b], sum(rows[a : b + 1]), sum(failures[a : b + 1]))
            for a, b in steady_periods(rows, failures)
        ]
        return pd.DataFrame(found, columns=["broker_code", "check_key", "from_date", "to_date", "rows", "failures"])

    schema = "broker_code string, check_key string, from_date date, to_date date, rows long, failures long"
    return daily.groupBy("broker_code", "check_key").applyInPandas(periods, schema)


def premium_outliers(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK, far: float = 5.0) -> DataFrame:
    """Accepted rows whose premium is implausible among policies of the same coverage and variant:
    more than ``far`` median deviations from their median, on a logarithmic scale.

    Accepted rows have few coverages and variants, so medians are broadcast to the rows."""
    peers = ["coverage_type", "variant"]
    rows = accepted_records(spark, tables_dir, clock).filter(~F.isnan("price"))
    rows = settle(rows.select("source_file", "policy_number", "plate_number", *peers, "price").withColumn("_x", F.ln("price")))
    off = rows.join(F.broadcast(exact_medians(rows, peers, "_x", "_m")), peers).withColumn("_off", F.abs(F.col("_x") - F.col("_m")))
    off = off.join(F.broadcast(exact_medians(off, peers, "_off", "_s")), peers).filter(F.col("_off") > far * F.col("_s"))
    return off.select(
        "source_file", "policy_number", "plate_number", *peers, "price", F.exp("_m").alias("typical_price"),
        F.when(F.col("_s") > 0, (F.col("_x") - F.col("_m")) / F.col("_s")).alias("deviation"),
    )


REPAIRS = {
    "plate_number": tidy_plate,
    "coverage_type": lambda c: nearest_valid(c, COVERAGE_TYPES),
    "variant": lambda c: nearest_valid(c, VARIANTS),
    "policy_start_date": standard_date_time,
    "policy_end_date": standard_date_time,
}


def repair_rejected_policies(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Correct the spelling and format of fields that failed a check, then check the rejected rows again.

    Released rows join the accepted output, stamped; the discard output keeps the rest. A run starts
    by replacing both with those of the daily job, so each row is released once. Returns all rejected rows."""
    source, out = table_source(tables_dir, "policy_records"), job_folder(spark, "repair_rejected_policies", tables_dir)
    columns = policy_records(spark, tables_dir).columns
    run = run_ingestion(spark, source, declared_checks(specs(spark, tables_dir), POLICY_INTAKE), out, clock)
    rejected = read_source(spark, run.discard_path, run.fmt)

    def failed(field: str):
        return F.exists(F.map_keys(ERROR_COLUMN), lambda k: k.startswith(f"{field}."))

    repaired = rejected.withColumns({f: F.when(failed(f), fix(F.col(f))).otherwise(F.col(f)) for f, fix in REPAIRS.items()})
    checked = settle(validator_for(spark, tables_dir, POLICY_INTAKE, clock).route(repaired.select(*columns), "released"))
    released = checked.filter("released").select(*columns, clock.timestamp_text().alias(INGESTION_COLUMN))
    write(released, run.accepted_path, run.fmt, "append")
    write(checked.filter("NOT released").drop("released"), run.discard_path, run.fmt)
    return checked.select("source_file", "policy_number", *REPAIRS, "released", ERROR_COLUMN)
