"""Generated values checked against a plain-Python statement of the rules."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from tollgate.functions.rules import RuleContext, default_registry

NUMBER = re.compile(r" *([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *")


def number(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    return float(text.strip(" "))


def gt(x, bound):
    return x > bound or math.isnan(x)


def ge(x, bound):
    return x >= bound or math.isnan(x)


def le(x, bound):
    return x <= bound and not math.isnan(x)


def expected(rule, text):
    if text is None:
        return False
    n = number(text)
    if rule == "positive":
        return None if n is None else gt(n, 0)
    if rule == "minAge18":
        return None if n is None else ge(n, 18)
    if rule == "maxAge100":
        return None if n is None else le(n, 100)
    if rule == "validYear":
        return None if n is None else ge(n, 1886) and le(n, 2025)
    if rule == "validPrice":
        return None if n is None else ge(n, 1.0)
    if rule == "validDeductible":
        return n is not None and n in (100.0, 200.0, 500.0)
    if rule == "notEmpty":
        return text.strip(" ") != ""
    if rule == "validPlate":
        return re.fullmatch(r"[A-Z]{2,3}-[0-9]{3}\n?", text) is not None
    if rule == "validMake":
        return text.strip(" ") != "" and re.fullmatch(r"[A-Za-z \t\n\x0b\f\r-]+", text) is not None
    if rule == "validDateFormat":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
            return False
        # Python has no year 0; it is a leap year in the proleptic calendar, like 2000.
        probe = "2000" + text[4:] if text.startswith("0000") else text
        try:
            dt.datetime.strptime(probe, "%Y-%m-%d %H:%M:%S")
            return True
        except ValueError:
            return False
    raise AssertionError(rule)


RULES = ["positive", "minAge18", "maxAge100", "validYear", "validPrice", "validDeductible",
         "notEmpty", "validPlate", "validMake", "validDateFormat"]

numberish = st.one_of(
    st.floats(allow_nan=True, allow_infinity=False).map(repr),
    st.integers(-1000, 3000).map(str),
    st.sampled_from(["NaN", "nan", "Infinity", " 45", "45 ", "\t45", "45\n", "1e2", "1,250", "EUR 4", "", " ", ".5",
                     "5.", "+18", "-0", "2019.0", "n/a", "200.00", "１８"]),
)
texty = st.one_of(
    st.text(alphabet="AZaz09-  \t\nŽ/.:", max_size=12),
    st.sampled_from(["AB-123", "AB-123\n", "ABC-123", "ab-123", "Škoda", "North-Star", "2024-02-29 23:59:59",
                     "2023-02-29 00:00:00", "2024-13-01 00:00:00", "2024-01-01 24:00:00", "0000-01-01 00:00:00", "0000-02-29 00:00:00",
                     "0000-02-30 00:00:00"]),
)
values = st.lists(st.one_of(numberish, texty, st.none()), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values)
def test_rules_match_python_statement(spark, texts):
    df = spark.createDataFrame([(t, i) for i, t in enumerate(texts)],
                               T.StructType([T.StructField("v", T.StringType()), T.StructField("i", T.IntegerType())]))
    ctx = RuleContext(df.schema, 2025)
    reg = default_registry()
    rows = df.select("i", *[reg.verdict(r, "v", ctx).alias(r) for r in RULES]).collect()
    for row in rows:
        text = texts[row["i"]]
        for r in RULES:
            assert row[r] == expected(r, text), (r, text, row[r])
