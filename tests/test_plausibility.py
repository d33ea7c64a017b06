"""Rules across rows, periods of defects, medians and repairs against plain Python versions."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from tollgate.functions.repair import nearest_valid, standard_date_time, tidy_plate
from tollgate.functions.rules import COVERAGE_TYPES, VARIANTS
from tollgate.operators.across import with_declared_size, with_unique
from tollgate.operators.known import with_known
from tollgate.operators.medians import exact_medians
from tollgate.operators.periods import steady_periods
from tollgate.plans import ingestion, plausibility
from tollgate.plans.common import BROKER_CSV, broker_drops, policy_records, validator_for


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_cross_row_checks(spark, data_root, which):
    tables = str(data_root / which)
    daily = ingestion.motor_policy_ingestion(spark, tables).collect()
    lines = Counter(r["source_file"] for r in daily)
    plates = Counter((r["source_file"], r["plate_number"]) for r in daily)
    declared = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/landing_files.parquet").collect():
        declared[r["source_file"]] |= {r["declared_records"]} - {None}
    want = []
    for r in daily:
        errors = dict(r["validation_errors"] or {})
        if r["plate_number"] is None or plates[r["source_file"], r["plate_number"]] > 1:
            errors["plate_number.uniqueInFile"] = "Field 'plate_number' failed rule 'uniqueInFile'"
        if declared[r["source_file"]] and lines[r["source_file"]] not in declared[r["source_file"]]:
            errors["source_file.completeFile"] = "Field 'source_file' failed rule 'completeFile'"
        want.append((r["source_file"], r["policy_number"], r["plate_number"], not errors, errors and sorted(errors.items()) or None))
    found = [(*r[:4], r[4] and sorted(r[4].items())) for r in plausibility.cross_row_validation(spark, tables).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert any(w[4] and w[4][0][0] == "plate_number.uniqueInFile" for w in want)


def test_a_value_that_fills_half_a_table(spark):
    rows = spark.range(2000).select(F.lit("f").alias("file"), F.when(F.col("id") % 2 == 0, F.lit("hot")).when(F.col("id") > 1990, None).otherwise(F.col("id").cast("string")).alias("v"))
    found = with_unique(rows, "v", ["file"], "once").groupBy("once").count().collect()
    assert {r["once"]: r["count"] for r in found} == {True: 1000, False: 1000}
    sizes = spark.createDataFrame([("f", 3), ("f", 2000), ("g", 1), (None, 5)], "file string, n long")
    assert with_declared_size(rows, "file", sizes, "n", "whole").filter("whole").count() == 2000
    assert with_declared_size(rows, "file", sizes.filter("n IS NULL"), "n", "whole").filter("whole IS NULL").count() == 2000


def test_rows_stay_in_their_tasks(spark):
    """However large the tables are, only small facts and rows that may hold a repeated value are moved."""
    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    rows = spark.range(2000).select((F.col("id") % 3).alias("file"), (F.col("id") % 1990).cast("double").alias("v"))
    sizes = spark.createDataFrame([(1, 667)], "file long, n long")
    assert "strategy=broadcast" in plan(with_declared_size(rows, "file", sizes, "n", "whole"))
    assert "strategy=broadcast" in plan(exact_medians(rows, ["file"], "v", "m"))
    assert plan(with_unique(rows, "v", ["file"], "once")).startswith("Union")


def periods_by_definition(rows, failures):
    n, k = sum(rows), sum(failures)
    off = [(abs(sum(failures[:i]) * n - k * sum(rows[:i])), -i) for i in range(1, len(rows))]
    if not off or max(off)[0] <= 1.36 * math.sqrt(n * k * (n - k)):
        return [len(rows)]
    cut = -max(off)[1]
    return periods_by_definition(rows[:cut], failures[:cut]) + periods_by_definition(rows[cut:], failures[cut:])


def test_periods_find_planted_changes_and_leave_steady_series_whole():
    r = random.Random(2)
    rates = [0.02] * 60 + [0.4] * 30 + [0.02] * 50
    rows = [r.randint(5, 80) for _ in rates]
    failures = [sum(r.random() < p for _ in range(n)) for n, p in zip(rows, rates)]
    found = steady_periods(rows, failures)
    assert [b - a + 1 for a, b in found] == periods_by_definition(rows, failures)
    assert any(abs(a - 60) <= 1 for a, _ in found) and any(abs(a - 90) <= 1 for a, _ in found)
    assert steady_periods([10] * 50, [1] * 50) == steady_periods([10] * 50, [0] * 50) == [(0, 49)]
    assert steady_periods([], []) == [] and steady_periods([4], [2]) == [(0, 0)]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_broker_periods(spark, data_root, which):
    tables = str(data_root / which)
    drops = broker_drops(spark, tables)
    dates = {}
    for r in spark.read.parquet(f"{tables}/landing_files.parquet").collect():
        dates[r["source_file"]] = min(dates.get(r["source_file"], dt.date.max), r["batch_date"])
    v = validator_for(spark, tables, BROKER_CSV)
    rows, failures = Counter(), Counter()
    for r in drops.select("broker_code", "source_file", v.failed_keys(drops).alias("keys")).collect():
        if r["source_file"] in dates:
            rows[r["broker_code"], dates[r["source_file"]]] += 1
            failures.update((r["broker_code"], dates[r["source_file"]], k) for k in r["keys"])
    want = []
    for broker in {b for b, _ in rows}:
        days = sorted(d for b, d in rows if b == broker)
        for check in v.checks:
            n, k, at = [rows[broker, d] for d in days], [failures[broker, d, check.key] for d in days], 0
            for size in periods_by_definition(n, k):
                end = at + size
                want.append((broker, check.key, days[at], days[end - 1], sum(n[at:end]), sum(k[at:end])))
                at = end
    assert sorted(map(tuple, plausibility.broker_defect_periods(spark, tables).collect())) == sorted(want)


def test_medians(spark):
    r = random.Random(3)
    values = {"odd": [r.random() for _ in range(4001)], "even": [r.gauss(0, 1) for _ in range(3000)], "ties": [1.0] * 50 + [2.0] * 50, "one": [7.0], "two": [1.0, 2.0]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    assert {r["k"]: r["m"] for r in exact_medians(df, ["k"], "v", "m").collect()} == {k: pytest.approx(median(v), abs=0) for k, v in values.items()}
    assert exact_medians(df.limit(0), ["k"], "v", "m").count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_nearest(value, valid):
    if value is None:
        return None
    found = sorted((edits(re.sub("[A-Z]", lambda m: m[0].lower(), value), v.lower()), v) for v in valid)
    return found[0][1] if found[0][0] <= 2 and found[0][0] < found[1][0] else value


def test_nearest_valid_value(spark):
    r = random.Random(4)
    words = [None, "", "casco", " MTPL ", "mtpl", "Limited  casco", "Cäsco", "Basic", "premum", "MP", "CASC"]
    words += ["".join(r.choices("abcsiomptlBCPM ", k=r.randint(1, 8))) for _ in range(300)]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    for valid in (COVERAGE_TYPES, VARIANTS, ("ab", "bb")):
        assert [x[0] for x in df.select(nearest_valid(F.col("w"), valid)).collect()] == [plain_nearest(w, valid) for w in words]


@pytest.mark.parametrize("text, want", [
    ("2024-2-9", "2024-02-09 00:00:00"), ("9/2/2024 07:08:09", "2024-02-09 07:08:09"), ("2024-02-09T07:08:09.000", "2024-02-09 07:08:09"),
    ("30/02/2024", None), ("2024-01-01 24:00:00", None), ("24-01-01", None), ("2024-01-01 7:00:00", None), (" 2024-01-01", None), ("2024-01-01\n", None),
    ("open-ended", None), ("", None), (None, None), ("29/02/2023", None), ("2024-02-29 23:59:59", "2024-02-29 23:59:59"),
])
def test_dates_in_other_forms(spark, text, want):
    row = spark.createDataFrame([(text,)], "t string").select(standard_date_time(F.col("t")), tidy_plate(F.lit("  äb-123 \t"))).first()
    assert tuple(row) == (want or text, "äB-123 \t")


def test_repair_releases_rows_once_and_changes_failed_fields_only(spark, odd):
    daily = ingestion.motor_policy_ingestion(spark, odd).filter("NOT accepted")
    for _ in range(2):
        found = plausibility.repair_rejected_policies(spark, odd).cache()
        assert found.count() == daily.count() and found.filter("released").count() > 10
    assert found.filter("released != (validation_errors IS NULL)").count() == 0
    fields = {"coverage_type": COVERAGE_TYPES, "variant": VARIANTS}
    want = Counter(
        tuple(plain_nearest(r[f], v) if any(k.startswith(f"{f}.") for k in r["validation_errors"]) else r[f] for f, v in fields.items()) for r in daily.collect()
    )
    assert Counter(tuple(r[f] for f in fields) for r in found.collect()) == want


@pytest.mark.parametrize("bits", [2**28, 2**15, 8])  # the smallest filter lets nearly all rows pass
def test_known_values_are_exact(spark, bits):
    random.seed(5)
    listed = [random.choice([None, "", "é", *map(str, range(400))]) for _ in range(300)]  # made-up values
    rows = [(i, random.choice([None, "", "é", "7", *map(str, range(800))]), "x") for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, v string, w string")
    got = with_known(df, "v", spark.createDataFrame([(v,) for v in listed], "v string"), "v", "known", bits).collect()
    assert sorted((r["id"], r["known"]) for r in got) == [(i, v is not None and v in listed) for i, v, _ in rows]


def test_known_values_of_another_type_and_an_empty_set(spark):
    df = spark.range(4).withColumn("v", F.col("id").cast("int"))
    known = with_known(df, "v", spark.range(2, 9), "id", "known").filter("known").collect()
    assert sorted(r["id"] for r in known) == [2, 3]
    assert with_known(df, "v", spark.range(0), "id", "known").filter("NOT known").count() == 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_policies_delivered_by_file_are_rejected(spark, data_root, folder):
    tables = str(data_root / folder)
    delivered = {r[0] for r in policy_records(spark, tables).select("policy_number").collect()} - {None}
    declared = Counter()
    for r in validator_for(spark, tables, BROKER_CSV).route(broker_drops(spark, tables)).collect():
        errors = set(r["validation_errors"] or ())
        if r["policy_number"] is None or r["policy_number"] in delivered:
            errors.add("policy_number.notDelivered")
        declared[r["source_file"], r["broker_code"], r["policy_number"], r["plate_number"], not errors, frozenset(errors)] += 1
    found = Counter((*r[:5], frozenset(r["validation_errors"] or ())) for r in plausibility.known_policy_validation(spark, tables).collect())
    assert found == declared
    assert any("policy_number.notDelivered" in k[5] for k in found)
