"""Jobs that run again: what they replace, continue and keep (all rows made up for the test)."""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tollgate import CheckList, Validator
from tollgate.plans import estimates, files, policies
from tollgate.sinks import write
from tollgate.sources.messages import parse_json_column
from tollgate.streaming import messages as M

T = dt.datetime


def test_failed_overwrite_keeps_the_old_output(spark, scratch):
    path = f"{scratch}/out"
    write(spark.range(3), path, "PARQUET")
    bad = spark.range(5).withColumn("id", F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.col("id")))
    with pytest.raises(PySparkException):
        write(bad, path, "PARQUET")
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == [0, 1, 2]
    write(spark.range(7, 9), path, "PARQUET")
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == [7, 8]


def message(number: int, submitted: str) -> str:
    return json.dumps({"policy_number": str(number), "plate_number": "AB-123", "submitted_at": submitted})


@pytest.fixture()
def log(spark, scratch):
    """A message log that grows by one file per call, and its check list."""
    specs = [(1, "policy-stream", "policy_number", "notNull", 1), (2, "policy-stream", "driver_age", "notNull", 2)]
    spark.createDataFrame(specs, "spec_id long, dataflow string, field string, rule string, seq int") \
        .write.parquet(f"{scratch}/check_specs.parquet")

    def add(*rows):
        full = [(offset, 0, key, value, T(2024, 1, 1, 9, 0, offset)) for offset, key, value in rows]
        spark.createDataFrame(full, M.MESSAGE_SCHEMA).coalesce(1).write.mode("append") \
            .parquet(f"{scratch}/policy_messages.parquet")

    return scratch, add


def test_stream_jobs_go_on_where_they_stopped(spark, log):
    tables, add = log
    add((0, "a", message(1, "2024-01-01 08:00:00")), (1, "b", "broken"))
    assert M.policy_stream_ingestion(spark, tables).count() == 2
    assert M.stream_dead_letter(spark, tables).count() == 2
    assert M.stream_dedup_submissions(spark, tables).count() == 2
    assert M.stream_rejection_reasons(spark, tables).count() == 4
    add((2, "a", message(1, "2024-01-01 08:00:00")), (3, "c", message(2, "2024-01-02 08:00:00")))
    assert sorted(r["msg_offset"] for r in M.policy_stream_ingestion(spark, tables).collect()) == [0, 1, 2, 3]
    assert sorted(r["msg_offset"] for r in M.stream_dead_letter(spark, tables).collect()) == [0, 1, 2, 3]
    first = {r["msg_offset"]: r["copies"] for r in M.stream_dedup_submissions(spark, tables).collect()}
    assert first == {0: 2, 1: 1, 3: 1}
    failures = {(r["event_day"], r["check_key"]): r["failures"] for r in M.stream_rejection_reasons(spark, tables).collect()}
    assert failures == {
        (None, "policy_number.notNull"): 1, (None, "driver_age.notNull"): 1,
        (dt.date(2024, 1, 1), "policy_number.notNull"): 0, (dt.date(2024, 1, 1), "driver_age.notNull"): 2,
        (dt.date(2024, 1, 2), "policy_number.notNull"): 0, (dt.date(2024, 1, 2), "driver_age.notNull"): 1,
    }


@pytest.mark.parametrize("text, whole", [
    ('{"policy_number":"1"} junk', False), ('\n{"policy_number":"1"}', True), ('{"policy_number":"1"},{"a":2}', False),
    ('{"policy_number":"1"}] {"b":2}', False), ('{"policy_number":"1"}} {"b":2}', False), ("null", False), (" ", False),
])
def test_only_one_whole_object_is_well_formed(spark, text, whole):
    row = spark.range(1).select(parse_json_column(F.lit(text)).alias("p")).select("p.*").first()
    assert (row["policy_number"], row["_corrupt_record"]) == (("1", None) if whole else (None, text))


def test_values_of_another_json_type_are_null(spark):
    text = '{"policy_number":12,"plate_number":{"a":1},"driver_age":"40","price":"NaN","deductible":100,"vehicle_year":null}'
    row = spark.range(1).select(parse_json_column(F.lit(text)).alias("p")).select("p.*").first()
    assert {k for k, v in row.asDict().items() if v is not None} == {"deductible"} and row["deductible"] == 100


RECORD = ("1", "AB-123", 30, "Make", 2020, 100.0, "MTPL", "Basic", 100, "2024-01-01 00:00:00", "2025-01-01 00:00:00", None, None)
RECORDS = (
    "policy_number string, plate_number string, driver_age long, vehicle_make string, vehicle_year long, price double, "
    "coverage_type string, variant string, deductible long, policy_start_date string, policy_end_date string, "
    "remarks string, _corrupt_record string, source_file string, file_modified_at timestamp_ntz"
)


@pytest.fixture()
def landing(spark, scratch):
    """Record files and their manifest, extended by each call."""
    specs = [(1, "policy-intake", "policy_number", "notNull", 1)]
    spark.createDataFrame(specs, "spec_id long, dataflow string, field string, rule string, seq int") \
        .write.parquet(f"{scratch}/check_specs.parquet")

    def add(file, landed, *changes, announced=1):
        rows = []
        for change in changes:
            row = dict(zip([c.split()[0] for c in RECORDS.split(", ")], RECORD, strict=False)) | change
            rows.append((*row.values(), file, landed))
        spark.createDataFrame(rows, RECORDS).write.mode("append").parquet(f"{scratch}/policy_records.parquet")
        manifest = [(i, file, "JSON", landed.date(), landed, len(rows)) for i in range(announced)]
        spark.createDataFrame(manifest, "file_id long, source_file string, file_format string, batch_date date, "
                              "landed_at timestamp_ntz, declared_records long") \
            .write.mode("append").parquet(f"{scratch}/landing_files.parquet")

    return scratch, add


def test_policy_tables_take_a_second_delivery(spark, landing):
    tables, add = landing
    add("f1", T(2025, 1, 2), {"price": 100.0}, {"policy_number": "2"})
    assert policies.policy_latest_version(spark, tables).count() == 2
    assert policies.policy_history_versions(spark, tables).filter("is_current").count() == 2
    add("f2", T(2025, 1, 3), {"price": 200.0})
    for _ in range(2):  # the second time, nothing is new
        latest = {r["policy_number"]: r["price"] for r in policies.policy_latest_version(spark, tables).collect()}
        assert latest == {"1": 200.0, "2": 100.0}
        history = {(r["policy_number"], r["source_file"], r["is_current"])
                   for r in policies.policy_history_versions(spark, tables).collect()}
        assert history == {("1", "f1", False), ("1", "f2", True), ("2", "f1", True)}


def test_records_that_arrive_after_their_announcement_are_loaded(spark, landing):
    tables, add = landing
    add("f1", T(2025, 1, 2), {}, {"policy_number": None})
    add("late", T(2025, 1, 3))

    def counts():
        return {r["source_file"]: (r["rows_read"], r["ok_rows"]) for r in files.incremental_file_ingestion(spark, tables).collect()}

    assert counts() == {"f1": (2, 1), "late": (0, 0)}
    add("late", T(2025, 1, 3), {})
    assert counts() == {"f1": (2, 1), "late": (1, 1)}


def test_reports_on_odd_groups(spark, landing):
    tables, add = landing
    nan = float("nan")
    add("f1", T(2025, 1, 2), {"policy_number": ""}, {"price": nan, "coverage_type": "Casco"}, {"price": -0.0}, {"price": 0.0},
        announced=2)
    add("f2", T(2025, 1, 3), {}, {})
    spark.createDataFrame([], "policy_number string, source_file string").write.parquet(f"{tables}/policy_csv_drops.parquet")
    quantiles = {r["coverage_type"]: (r["rows"], r["p50"]) for r in estimates.approx_price_quantiles_by_coverage(spark, tables).collect()}
    assert quantiles["Casco"] == (0, None) and quantiles["MTPL"][0] == 5
    days = {r["batch_date"].day: r["distinct_policies"] for r in estimates.approx_distinct_policies_by_day(spark, tables).collect()}
    assert days == {2: 2, 3: 1}
    assert sorted(r["source_file"] for r in files.manifest_reconciliation(spark, tables).collect()) == ["f1", "f2"]
    assert [(r["source_file"], r["copies"]) for r in files.duplicate_line_report(spark, tables).collect()
            if r["source_file"] == "f2"] == [("f2", 2)]


def test_checked_columns_match_in_any_case(spark):
    v = Validator(CheckList([("Policy_Number", "notNull")]), 2025)
    assert v.counts(spark.createDataFrame([("1",), (None,)], "policy_number string")).first()["ko_rows"] == 1
