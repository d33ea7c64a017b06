"""The ingestion jobs: validate landed policy records or broker CSV drops,
write accepted rows stamped with the ingestion time and rejected rows with
every reason, and report the counts.

Each job is a declared dataflow (see :mod:`tollgate.plans.dataflow`): one
narrow stage -- scan, checks, write -- that serves both outputs, with no shuffle.
Outputs are replaced on every run, each only when its successor is complete, so
a rerun after a stopped or failed run gives exactly the output of one clean run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.functions.clock import RunClock
from tollgate.operators.validate import ACCEPTED_COLUMN, ERROR_COLUMN, CheckList, Validator
from tollgate.plans.common import (
    AS_OF_CLOCK,
    BROKER_CSV,
    INGESTION_COLUMN,
    POLICY_INTAKE,
    output_schema,
    routed_records,
    specs,
    with_schema_of,
)
from tollgate.plans.dataflow import Dataflow, DataflowResult
from tollgate.sinks.releases import read_release, release
from tollgate.sinks.writers import SinkSpec, write, write_split
from tollgate.sources.readers import read_csv_by_header, read_source
from tollgate.sources.tables import as_validations, declared_checks, table_path
from tollgate.workspace import job_folder

# The JSON reader's corrupt-record column is renamed on read-back, so a
# ``_corrupt_record`` field written by the job reads back as ordinary data.
_READ_BACK_JSON = {"columnNameOfCorruptRecord": "_tollgate_unparsed_line"}


STOPPED = "The first attempt stops here"


@dataclass
class IngestionRun:
    accepted_path: str
    discard_path: str
    fmt: str
    result: DataflowResult

    @property
    def ok_rows(self) -> int:
        return self.result.counts["validation"].ok_rows

    @property
    def ko_rows(self) -> int:
        return self.result.counts["validation"].ko_rows


def ingestion_spec(
    name: str,
    source: dict,
    checks: list[tuple[str, str]],
    accepted_path: str,
    discard_path: str,
    fmt: str = "JSON",
    stamp_rejected: bool = False,
    sinks: tuple[str, ...] = ("accepted", "discard"),
) -> dict:
    """The dataflow of one ingestion job, as a declaration.

    ``stamp_rejected`` adds a derived-field step on the rejected set so both
    outputs carry the same ingestion stamp. ``sinks`` limits which outputs
    are written (in that order).
    """
    stamp = [{"name": INGESTION_COLUMN, "function": "current_timestamp"}]
    steps = [
        {"name": "validation", "type": "validate_fields",
         "params": {"input": source["name"], "validations": as_validations(checks)}},
        {"name": "stamped_ok", "type": "add_fields",
         "params": {"input": "validation_ok", "addFields": stamp}},
    ]
    discard_input = "validation_ko"
    if stamp_rejected:
        steps.append({"name": "stamped_ko", "type": "add_fields",
                      "params": {"input": "validation_ko", "addFields": stamp}})
        discard_input = "stamped_ko"
    all_sinks = {
        "accepted": {"input": "stamped_ok", "name": "accepted", "paths": [accepted_path],
                     "format": fmt, "saveMode": "OVERWRITE"},
        "discard": {"input": discard_input, "name": "discard", "paths": [discard_path],
                    "format": fmt, "saveMode": "OVERWRITE"},
    }
    return {"name": name, "sources": [source], "transformations": steps,
            "sinks": [all_sinks[s] for s in sinks]}


def run_ingestion(
    spark: SparkSession,
    source: dict,
    checks: list[tuple[str, str]],
    out_dir: str,
    clock: RunClock = AS_OF_CLOCK,
    fmt: str = "PARQUET",
    name: str = POLICY_INTAKE,
    stamp_rejected: bool = False,
    sinks: tuple[str, ...] = ("accepted", "discard"),
) -> IngestionRun:
    """Run one ingestion into ``out_dir``/accepted and ``out_dir``/discard."""
    accepted, discard = f"{out_dir}/accepted", f"{out_dir}/discard"
    spec = ingestion_spec(name, source, checks, accepted, discard, fmt, stamp_rejected, sinks)
    result = Dataflow(spark, spec, clock).run()
    return IngestionRun(accepted, discard, fmt, result)


def read_back(
    spark: SparkSession, run: IngestionRun, input_schema: T.StructType, stamp_rejected: bool = False
) -> DataFrame:
    """Both outputs of a run as one table: the input columns, ``accepted``,
    the error map (NULL on accepted rows) and the stamp (NULL on rejected rows
    unless they were stamped)."""
    ok_schema = output_schema(input_schema, accepted=False, errors=False, stamp=True)
    ko_schema = output_schema(input_schema, accepted=False, errors=True, stamp=stamp_rejected)
    opts = _READ_BACK_JSON if run.fmt == "JSON" else {}
    ok = read_source(spark, run.accepted_path, run.fmt, opts, ok_schema)
    ko = read_source(spark, run.discard_path, run.fmt, opts, ko_schema)
    full = output_schema(input_schema, accepted=True, errors=True, stamp=True)
    return with_schema_of(ok.withColumn(ACCEPTED_COLUMN, F.lit(True)), full).unionByName(
        with_schema_of(ko.withColumn(ACCEPTED_COLUMN, F.lit(False)), full)
    )


def table_source(tables_dir: str, table: str, name: str = "policy_inputs") -> dict:
    return {"name": name, "path": table_path(tables_dir, table), "format": "PARQUET"}


def _ingest_table(
    spark: SparkSession, tables_dir: str, table: str, dataflow: str, job: str,
    clock: RunClock, stamp_rejected: bool = False,
) -> tuple[IngestionRun, T.StructType]:
    checks = declared_checks(specs(spark, tables_dir), dataflow)
    source = table_source(tables_dir, table)
    schema = spark.read.parquet(source["path"]).schema
    # JSON Lines, as the records came: both outputs are then written in one pass over the input.
    run = run_ingestion(spark, source, checks, job_folder(spark, job, tables_dir), clock, "JSON",
                        name=dataflow, stamp_rejected=stamp_rejected)
    return run, schema


def motor_policy_ingestion(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """The daily policy job over the landed records: 25 declared checks,
    accepted rows stamped, rejected rows with every reason. Returns both
    written outputs as one table."""
    run, schema = _ingest_table(spark, tables_dir, "policy_records", POLICY_INTAKE, "motor_policy_ingestion", clock)
    return read_back(spark, run, schema)


def broker_csv_ingestion(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """The same validation over broker CSV drops, whose fields are all text;
    numbers are read from the text by the rules themselves."""
    run, schema = _ingest_table(spark, tables_dir, "policy_csv_drops", BROKER_CSV, "broker_csv_ingestion", clock)
    return read_back(spark, run, schema)


def store_both(rows: DataFrame, out: str, columns: list[str]) -> DataFrame:
    """Write accepted and rejected ``rows`` to their outputs in one pass; returns ``columns`` of both as stored."""
    sinks = {side: SinkSpec.of(f"{out}/{name}") for side, name in ((True, "accepted"), (False, "discard"))}
    write_split(rows, ACCEPTED_COLUMN, sinks)
    schema = rows.drop(ACCEPTED_COLUMN).schema
    stored = [
        read_source(rows.sparkSession, sink.paths[0], "JSON", {"columnNameOfCorruptRecord": "_unparsed"}, schema)
        .withColumn(ACCEPTED_COLUMN, F.lit(side)).select(*columns) for side, sink in sinks.items()
    ]
    return stored[0].unionByName(stored[1])


def load_broker_files(
    spark: SparkSession, folder: str, columns: list[str], checks: CheckList, out_dir: str,
    options: dict | None = None, clock: RunClock = AS_OF_CLOCK,
) -> DataFrame:
    """Broker CSV files whose headers spell and order ``columns`` differently, validated
    and written to ``out_dir``/accepted and ``out_dir``/discard as JSON Lines, in one pass
    over the files. Returns both as one table."""
    rows = Validator(checks, clock.year).route(read_csv_by_header(spark, folder, columns, options))
    return store_both(rows, out_dir, [*columns, ACCEPTED_COLUMN, ERROR_COLUMN])


def rejected_rows_stamped(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """The daily job with an extra derived-field step on the rejected rows, so
    they carry the same ingestion stamp as the accepted ones."""
    run, schema = _ingest_table(
        spark, tables_dir, "policy_records", POLICY_INTAKE, "rejected_rows_stamped", clock, stamp_rejected=True
    )
    both = read_back(spark, run, schema, stamp_rejected=True)
    return both.filter(~F.col(ACCEPTED_COLUMN)).drop(ACCEPTED_COLUMN).select(
        *schema.names, ERROR_COLUMN, INGESTION_COLUMN
    )


def daily_full_reload(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """The scheduled full reload, retried after an attempt that broke off.

    The first attempt writes its accepted output and stops in the middle of the
    discard output, as a run does whose machine goes away. The retry re-reads
    every landed record and replaces both outputs, so the result equals one
    clean run.
    """
    checks = declared_checks(specs(spark, tables_dir), POLICY_INTAKE)
    source = table_source(tables_dir, "policy_records")
    records = spark.read.parquet(source["path"])
    out = job_folder(spark, "daily_full_reload", tables_dir)
    run_ingestion(spark, source, checks, out, clock, sinks=("accepted",))
    rejected = Validator(CheckList(checks), clock.year).split(records)[1]
    stop = F.when(F.col("source_file").isNotNull(), F.raise_error(F.lit(STOPPED)).cast("string"))
    try:
        write(rejected.withColumn("source_file", stop), f"{out}/discard", "PARQUET")
    except PySparkException as exc:
        if STOPPED not in str(exc):
            raise
    run = run_ingestion(spark, source, checks, out, clock)
    return read_back(spark, run, records.schema)


def policy_release(spark: SparkSession, tables_dir: str, clock: RunClock = AS_OF_CLOCK) -> DataFrame:
    """All landed policy records with their verdict, as one table that each run replaces at once.

    Accepted and rejected rows change together: a report that reads both during a
    reload never counts a row twice or not at all. Accepted rows carry the ingestion time."""
    stamp = F.when(F.col(ACCEPTED_COLUMN), clock.timestamp_text())
    path = job_folder(spark, "policy_release", tables_dir)
    release(routed_records(spark, tables_dir, clock).withColumn(INGESTION_COLUMN, stamp), path, [ACCEPTED_COLUMN])
    return read_release(spark, path)
