"""Boundary cases of every built-in rule, on rows built here, with ANSI mode
on and off."""

import math

import pytest
from pyspark.sql import types as T

from tollgate.functions.rules import RuleContext, default_registry

RUN_YEAR = 2025

# (rule, column type, value, expected verdict); None = unknown. Values are made up.
CASES = [
    ("notNull", "string", "", True),
    ("notNull", "string", None, False),
    ("notNull", "string", "   ", True),
    ("notEmpty", "string", "a", True),
    ("notEmpty", "string", "\t", True),
    ("notEmpty", "string", "", False),
    ("notEmpty", "string", "   ", False),
    ("notEmpty", "string", None, False),
    ("notEmpty", "bigint", 0, True),
    ("positive", "double", 0.01, True),
    ("positive", "double", math.nan, True),
    ("positive", "bigint", 0, False),
    ("positive", "bigint", -1, False),
    ("positive", "bigint", None, False),
    ("positive", "string", "0.5", True),
    ("positive", "string", "abc", None),
    ("positive", "string", "", None),
    ("positive", "string", "1,250", None),
    ("positive", "string", "-3", False),
    ("positive", "string", "NaN", True),
    ("positive", "string", "Infinity", None),
    ("positive", "string", "45\n", None),
    ("minAge18", "bigint", 18, True),
    ("minAge18", "bigint", 17, False),
    ("minAge18", "double", 17.9, False),
    ("minAge18", "string", " 45", True),
    ("minAge18", "string", "18.0", True),
    ("minAge18", "string", "17.9", False),
    ("minAge18", "string", "n/a", None),
    ("maxAge100", "bigint", 100, True),
    ("maxAge100", "bigint", -1, True),
    ("maxAge100", "bigint", 101, False),
    ("maxAge100", "double", math.nan, False),
    ("maxAge100", "string", "100.9", False),
    ("validPlate", "string", "AB-123", True),
    ("validPlate", "string", "ABC-123", True),
    ("validPlate", "string", "AB-123\n", True),
    ("validPlate", "string", "AB-123\r", False),
    ("validPlate", "string", "AB-123\n\n", False),
    ("validPlate", "string", "A-123", False),
    ("validPlate", "string", "ABCD-123", False),
    ("validPlate", "string", "ab-123", False),
    ("validPlate", "string", "AB-1234", False),
    ("validPlate", "string", " AB-123", False),
    ("validPlate", "string", "ŽN-775", False),
    ("validPlate", "string", "", False),
    ("validYear", "bigint", 1886, True),
    ("validYear", "bigint", RUN_YEAR, True),
    ("validYear", "bigint", 1885, False),
    ("validYear", "bigint", RUN_YEAR + 1, False),
    ("validYear", "string", "2019.0", True),
    ("validYear", "string", "20190", False),
    ("validYear", "string", "NaN", False),
    ("validYear", "string", "n/a", None),
    ("validPrice", "double", 1.0, True),
    ("validPrice", "double", 2_000_000.0, True),
    ("validPrice", "double", 0.99, False),
    ("validPrice", "string", "2500000.00", True),
    ("validPrice", "string", "EUR 412.50", None),
    ("validPrice", "string", "0.00", False),
    ("validCoverage", "string", "MTPL", True),
    ("validCoverage", "string", "Limited Casco", True),
    ("validCoverage", "string", "Casco", True),
    ("validCoverage", "string", "casco", False),
    ("validCoverage", "string", "MTPL ", False),
    ("validCoverage", "string", "Limited  Casco", False),
    ("validVariant", "string", "Premium", True),
    ("validVariant", "string", "basic", False),
    ("validVariant", "string", "Deluxe", False),
    ("validVariant", "string", None, False),
    ("validDeductible", "bigint", 200, True),
    ("validDeductible", "bigint", 250, False),
    ("validDeductible", "double", 200.0, True),
    ("validDeductible", "string", "200.0", True),
    ("validDeductible", "string", " 500", True),
    ("validDeductible", "string", "1e2", True),
    ("validDeductible", "string", "abc", False),
    ("validDeductible", "string", "", False),
    ("validDeductible", "string", None, False),
    ("validMake", "string", "North-Star Cars", True),
    ("validMake", "string", "-", True),
    ("validMake", "string", "Aldervane ", True),
    ("validMake", "string", "\t", True),
    ("validMake", "string", "Make 9", False),
    ("validMake", "string", "Škoda", False),
    ("validMake", "string", "   ", False),
    ("validMake", "string", "A/B", False),
    ("validDateFormat", "string", "2024-02-29 23:59:59", True),
    ("validDateFormat", "string", "2023-02-29 00:00:00", False),
    ("validDateFormat", "string", "1999-02-30 00:00:00", False),
    ("validDateFormat", "string", "2024-01-01 24:00:00", False),
    ("validDateFormat", "string", "2024-01-05", False),
    ("validDateFormat", "string", "2024-1-05 00:00:00", False),
    ("validDateFormat", "string", "2024-01-05T00:00:00", False),
    ("validDateFormat", "string", "2024-01-05 00:00:00.000", False),
    ("validDateFormat", "string", "05/01/2024 00:00:00", False),
    ("validDateFormat", "string", "2024-01-05 00:00:00\n", False),
    ("validDateFormat", "string", "", False),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rule_boundaries(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        reg = default_registry()
        for type_name in ("string", "bigint", "double"):
            cases = [c for c in CASES if c[1] == type_name]
            schema = T.StructType([T.StructField("v", T._parse_datatype_string(type_name)),
                                   T.StructField("i", T.IntegerType())])
            df = spark.createDataFrame([(c[2], i) for i, c in enumerate(cases)], schema)
            ctx = RuleContext(df.schema, RUN_YEAR)
            cols = [reg.verdict(c[0], "v", ctx).alias(f"r{i}") for i, c in enumerate(cases)]
            rows = {r["i"]: r for r in df.select("i", *cols).collect()}
            for i, (rule, _, value, expected) in enumerate(cases):
                got = rows[i][f"r{i}"]
                assert got == expected, f"{rule}({value!r}) = {got}, expected {expected}"
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


PAIRS = [
    ("2024-01-01 00:00:00", "2024-01-01 00:00:01", True),
    ("2024-01-01 00:00:00", "2024-01-01 00:00:00", False),
    ("2024-01-02 00:00:00", "2024-01-01 00:00:00", False),
    ("2024-01-01 00:00:00", None, False),
    (None, "2024-01-01 00:00:00", False),
    ("15/03/1999 00:00:00", "2024-01-01 00:00:00", None),
    ("2024-01-01 00:00:00", "open-ended", None),
    ("2024-03-31 02:30:00", "2024-03-31 02:45:00", True),
]


def test_start_before_end(spark):
    df = spark.createDataFrame([(s, e, i) for i, (s, e, _) in enumerate(PAIRS)],
                               "policy_start_date string, policy_end_date string, i int")
    ctx = RuleContext(df.schema, RUN_YEAR)
    v = default_registry().verdict("startBeforeEnd", "policy_start_date", ctx)
    got = {r["i"]: r["v"] for r in df.select("i", v.alias("v")).collect()}
    assert [got[i] for i in range(len(PAIRS))] == [p[2] for p in PAIRS]


def test_start_before_end_other_end_column(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00", "2024-02-01 00:00:00")], "a string, b string")
    ctx = RuleContext(df.schema, RUN_YEAR, end_field="b")
    assert df.select(default_registry().verdict("startBeforeEnd", "a", ctx)).first()[0] is True


def test_unknown_rule_name(spark):
    df = spark.createDataFrame([("x",)], "v string")
    with pytest.raises(ValueError, match="validprice"):
        default_registry().verdict("validprice", "v", RuleContext(df.schema, RUN_YEAR))


def test_date_rules_ignore_session_zone_gaps(spark):
    # 02:30 on 31 March 2024 does not exist in Central European summer-time change
    df = spark.createDataFrame([("2024-03-31 02:30:00", "2024-03-31 02:45:00")],
                               "policy_start_date string, policy_end_date string")
    reg = default_registry()
    spark.conf.set("spark.sql.session.timeZone", "Europe/Belgrade")
    try:
        ctx = RuleContext(df.schema, RUN_YEAR)
        row = df.select(reg.verdict("validDateFormat", "policy_start_date", ctx).alias("a"),
                        reg.verdict("startBeforeEnd", "policy_start_date", ctx).alias("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["a"] is True and row["b"] is True
