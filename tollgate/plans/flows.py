"""Running declared dataflows from the check-list table: one by name, all in
order, two-stage validation, re-validation of quarantined rows, and the
audit of the declarations themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.functions.clock import RunClock
from tollgate.functions.rules import BUILTIN_RULES
from tollgate.operators.validate import ACCEPTED_COLUMN, ERROR_COLUMN, ERROR_MAP_TYPE
from tollgate.plans.common import (
    AS_OF_CLOCK,
    BROKER_CSV,
    IDENTITY_ONLY,
    INGESTION_COLUMN,
    POLICY_INTAKE,
    POLICY_STREAM,
    policy_records,
    specs,
    validator_for,
)
from tollgate.plans.dataflow import run_dataflows
from tollgate.plans.ingestion import ingestion_spec, read_back, run_ingestion, table_source
from tollgate.sinks.writers import write
from tollgate.sources.messages import parse_messages
from tollgate.sources.readers import read_source
from tollgate.sources.tables import as_validations, declared_checks, load_table
from tollgate.workspace import job_folder

# Which table feeds each declared dataflow; others read the landed records.
DATAFLOW_TABLES = {BROKER_CSV: "policy_csv_drops", POLICY_STREAM: "policy_messages"}


def run_dataflow_by_name(
    spark: SparkSession, tables_dir: str, name: str = IDENTITY_ONLY, clock: RunClock = AS_OF_CLOCK
) -> DataFrame:
    """Run the one dataflow called ``name`` over the landed records; a name
    with no declared checks fails before anything is written."""
    checks = declared_checks(specs(spark, tables_dir), name)
    source = table_source(tables_dir, "policy_records")
    schema = spark.read.parquet(source["path"]).schema
    run = run_ingestion(spark, source, checks, job_folder(spark, f"dataflow-{name}", tables_dir), clock, name=name)
    return read_back(spark, run, schema).select("policy_number", "plate_number", ACCEPTED_COLUMN, ERROR_COLUMN)


def declared_dataflows(spark: SparkSession, tables_dir: str) -> list[str]:
    """Dataflow names in declaration order (by their first spec row)."""
    rows = specs(spark, tables_dir).groupBy("dataflow").agg(F.min("spec_id").alias("first")).collect()
    return [r["dataflow"] for r in sorted(rows, key=lambda r: r["first"])]


def run_all_dataflows(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Run every declared dataflow in order; the first failure stops the rest.
    One row per dataflow with its status and accepted/rejected counts."""
    spec_table = specs(spark, tables_dir)
    out = job_folder(spark, "run_all_dataflows", tables_dir)
    flows, inputs = [], {}
    for name in declared_dataflows(spark, tables_dir):
        table = DATAFLOW_TABLES.get(name, "policy_records")
        source = table_source(tables_dir, table)
        if name == POLICY_STREAM:
            inputs[name] = {"policy_inputs": parse_messages(load_table(spark, tables_dir, table))}
            source = None
        checks = declared_checks(spec_table, name)
        spec = ingestion_spec(name, source or {"name": "policy_inputs"}, checks,
                              f"{out}/{name}/accepted", f"{out}/{name}/discard", "PARQUET")
        if source is None:
            spec["sources"] = []
        flows.append(spec)
    outcomes = run_dataflows(spark, flows, clock, inputs=inputs)
    rows = []
    for o in outcomes:
        counts = o.result.counts.get("validation") if o.result else None
        rows.append((o.name, o.status, counts.ok_rows if counts else None, counts.ko_rows if counts else None))
    schema = "dataflow string, status string, ok_rows bigint, ko_rows bigint"
    return spark.createDataFrame(rows, schema)


def check_spec_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared checks naming an unknown rule, or repeating an earlier check of
    the same dataflow."""
    s = specs(spark, tables_dir)
    earlier = Window.partitionBy("dataflow", "field", "rule").orderBy("seq", "spec_id")
    problem = (
        F.when(~F.col("rule").isin(*BUILTIN_RULES), F.lit("unknown_rule"))
        .when(F.row_number().over(earlier) > 1, F.lit("duplicate_check"))
    )
    return (
        s.select("dataflow", "seq", "field", "rule", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def staged_policy_validation(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Identity checks first; the full check list only on rows that passed
    them. Stage-1 rejects, stage-2 rejects and accepted rows are written to
    separate outputs in one declared dataflow."""
    spec_table = specs(spark, tables_dir)
    source = table_source(tables_dir, "policy_records")
    out = job_folder(spark, "staged_policy_validation", tables_dir)
    flow = {
        "name": "staged-policy-validation",
        "sources": [source],
        "transformations": [
            {"name": "identity", "type": "validate_fields",
             "params": {"input": "policy_inputs",
                        "validations": as_validations(declared_checks(spec_table, IDENTITY_ONLY))}},
            {"name": "full", "type": "validate_fields",
             "params": {"input": "identity_ok",
                        "validations": as_validations(declared_checks(spec_table, POLICY_INTAKE))}},
        ],
        "sinks": [
            {"input": "identity_ko", "name": "stage1-discard", "paths": [f"{out}/discard_stage1"], "format": "PARQUET"},
            {"input": "full_ko", "name": "stage2-discard", "paths": [f"{out}/discard_stage2"], "format": "PARQUET"},
            {"input": "full_ok", "name": "accepted", "paths": [f"{out}/accepted"], "format": "PARQUET"},
        ],
    }
    outcome = run_dataflows(spark, [flow], clock)[0]
    if outcome.error is not None:
        raise outcome.error
    cols = ["policy_number", "plate_number", "source_file"]

    def part(path: str, stage) -> DataFrame:
        df = spark.read.parquet(path)
        errors = F.col(ERROR_COLUMN) if ERROR_COLUMN in df.columns else F.lit(None).cast(ERROR_MAP_TYPE)
        return df.select(*cols, F.lit(stage).cast("int").alias("failed_stage"), errors.alias(ERROR_COLUMN))

    return (
        part(f"{out}/discard_stage1", 1)
        .unionByName(part(f"{out}/discard_stage2", 2))
        .unionByName(part(f"{out}/accepted", None))
    )


def reprocess_quarantine(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """Re-validate the quarantined (rejected) rows under the identity-only
    check list: released rows are appended to the accepted output, and the
    discard output is replaced by the rows still rejected.

    The re-validated set is checkpointed to the shared checkpoint folder
    first, which cuts its lineage from the discard folder it is about to
    replace. A run starts by replacing both outputs with those of the daily
    job, so one that follows a stop at any point releases each row once.
    """
    spec_table = specs(spark, tables_dir)
    source = table_source(tables_dir, "policy_records")
    schema = spark.read.parquet(source["path"]).schema
    out = job_folder(spark, "reprocess_quarantine", tables_dir)
    run = run_ingestion(spark, source, declared_checks(spec_table, POLICY_INTAKE), out, clock)
    quarantine = read_source(spark, run.discard_path, run.fmt).withColumnRenamed(ERROR_COLUMN, "old_errors")
    v = validator_for(spark, tables_dir, IDENTITY_ONLY, clock)
    rechecked = v.route(quarantine, ACCEPTED_COLUMN).withColumnRenamed(ERROR_COLUMN, "new_errors").checkpoint()
    released = rechecked.filter(F.col(ACCEPTED_COLUMN)).select(
        *schema.names, clock.timestamp_text().alias(INGESTION_COLUMN)
    )
    still = rechecked.filter(~F.col(ACCEPTED_COLUMN)).select(
        *schema.names, F.col("new_errors").alias(ERROR_COLUMN)
    )
    write(released, run.accepted_path, "PARQUET", "append")
    write(still, run.discard_path, "PARQUET", "overwrite")
    return rechecked.select(
        "policy_number", "plate_number", "source_file",
        F.col(ACCEPTED_COLUMN).alias("released"), "old_errors", "new_errors",
    )
