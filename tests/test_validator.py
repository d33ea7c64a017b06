"""Validation: annotate, route, split and count on rows built here."""

import pytest
from pyspark.sql import functions as F

from tollgate import CheckList, Validator
from tollgate.functions.rules import default_registry

SCHEMA = "policy_number string, driver_age bigint, plate_number string"
# made-up policy rows
ROWS = [
    ("100000000001", 30, "AB-123"),   # valid
    ("", 30, "AB-123"),               # empty policy number
    ("100000000002", None, "ab-123"),  # null age, lowercase plate
    ("100000000001", 30, "AB-123"),   # repeat of the first row
    (None, None, None),               # everything missing
]
CHECKS = [
    ("policy_number", "notNull"), ("policy_number", "notEmpty"),
    ("driver_age", "notNull"), ("driver_age", "positive"), ("driver_age", "minAge18"),
    ("plate_number", "validPlate"),
]


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def validator(checks=CHECKS, **kw):
    return Validator(CheckList(checks), 2025, **kw)


def test_split_partitions_input(df):
    ok, ko = validator().split(df)
    assert ok.columns == df.columns
    assert ko.columns == df.columns + ["validation_errors"]
    assert sorted(map(tuple, ok.collect())) == [("100000000001", 30, "AB-123")] * 2
    assert ko.count() == 3
    both = ok.unionByName(ko.drop("validation_errors"))
    assert sorted(map(str, both.collect())) == sorted(map(str, df.collect()))


def test_error_map_entries(df):
    ko = validator().split(df)[1]
    maps = {r["policy_number"]: r["validation_errors"] for r in ko.collect()}
    assert maps[""] == {"policy_number.notEmpty": "Field 'policy_number' failed rule 'notEmpty'"}
    assert set(maps["100000000002"]) == {
        "driver_age.notNull", "driver_age.positive", "driver_age.minAge18", "plate_number.validPlate"}
    assert len(maps[None]) == 6
    assert all(len(m) > 0 for m in maps.values())


def test_annotate_keeps_every_row(df):
    out = validator().annotate(df)
    assert out.count() == df.count()
    empty = out.filter(F.size("validation_errors") == 0).count()
    assert empty == 2


def test_route_and_counts_agree(df):
    v = validator()
    routed = v.route(df)
    assert routed.filter("accepted").filter(F.col("validation_errors").isNotNull()).count() == 0
    assert routed.filter("not accepted").filter(F.col("validation_errors").isNull()).count() == 0
    c = v.counts(df).first()
    assert (c["total_rows"], c["ok_rows"], c["ko_rows"]) == (5, 2, 3)


def test_no_rules_accepts_everything(df):
    v = validator(checks=[])
    ok, ko = v.split(df)
    assert ok.count() == 5 and ko.count() == 0
    assert dict(ko.dtypes)["validation_errors"] == "map<string,string>"


def test_unknown_rule_fails_at_construction():
    with pytest.raises(ValueError, match="validVin"):
        CheckList([("plate_number", "validVin")])


def test_repeated_check_counts_once(df):
    v = validator(checks=[("plate_number", "validPlate"), ("plate_number", "validPlate")])
    assert len(v.checks) == 1
    assert v.split(df)[1].count() == 2


def test_unknown_verdict_passes_unless_strict(spark):
    # made-up values: a start date that cannot be parsed
    df = spark.createDataFrame([("15/03/1999 00:00:00", "2000-01-01 00:00:00")],
                               "policy_start_date string, policy_end_date string")
    checks = [("policy_start_date", "startBeforeEnd")]
    assert validator(checks).split(df)[0].count() == 1
    ko = validator(checks, unknown="fail").split(df)[1]
    assert ko.first()["validation_errors"] == {
        "policy_start_date.startBeforeEnd": "Field 'policy_start_date' failed rule 'startBeforeEnd'"}


def test_custom_rule(spark):
    reg = default_registry().with_rule("validPolicyNumber", lambda f: F.col(f).rlike(r"^[0-9]{12}\z"))
    df = spark.createDataFrame([("100000000001",), (" 100000000001",), (None,)], "policy_number string")
    v = Validator(CheckList([("policy_number", "validPolicyNumber")], reg), 2025)
    ok, ko = v.split(df)
    assert [r[0] for r in ok.collect()] == ["100000000001"]
    assert ko.count() == 2
    with pytest.raises(ValueError):
        CheckList([("policy_number", "validPolicyNumber")])


def test_revalidation_replaces_errors(df):
    first = validator().split(df)[1]
    second_ok, second_ko = validator(checks=[("plate_number", "validPlate")]).split(first)
    assert "validation_errors" not in second_ok.columns
    maps = [r["validation_errors"] for r in second_ko.collect()]
    assert all(set(m) == {"plate_number.validPlate"} for m in maps)


def test_missing_checked_column(df):
    with pytest.raises(ValueError, match="vehicle_year"):
        validator(checks=[("vehicle_year", "notNull")]).split(df)


def test_failure_masks_match_error_maps(df):
    v = validator()
    masks = v.failure_masks(df)
    rows = df.select(masks[0].alias("m"), v.error_map(df).alias("e")).collect()
    keys = [c.key for c in v.checks]
    for r in rows:
        assert {keys[i] for i in range(len(keys)) if r["m"] >> i & 1} == set(r["e"])


def test_result_independent_of_partitioning(df):
    v = validator()
    a = sorted(map(str, v.route(df).collect()))
    b = sorted(map(str, v.route(df.repartition(3)).collect()))
    assert a == b


def test_validation_plan_has_no_shuffle_and_no_python(df, capsys):
    ok, ko = validator().split(df)
    for part in (ok, ko):
        part.explain()
        plan = capsys.readouterr().out
        assert "Exchange" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ok_filter_reaches_parquet_scan(spark, scratch):
    path = f"{scratch}/in"
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(path)
    ok, _ = validator().split(spark.read.parquet(path))
    plan = ok._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(policy_number)" in plan
