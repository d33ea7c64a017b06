"""Row-level verdicts of the ingestion jobs against the DuckDB statement of the
checks, and the message parser against Python's JSON reader."""

import json
import math
from collections import Counter

import duckdb
import pytest

from tollgate.plans import duckdb_sql as S
from tollgate.plans import ingestion
from tollgate.streaming import messages


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def _duck_rows(tables, table, flagged, columns):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables}/{table}.parquet')")
    flags = ", ".join(f"f{i}" for i in range(1, len(S.INTAKE_CHECKS) + 1))
    rows = con.execute(f"SELECT {', '.join(columns)}, {flags} FROM {flagged}").fetchall()
    keys = [f"{c}.{r}" for c, r in S.INTAKE_CHECKS]
    out = Counter()
    for r in rows:
        failed = frozenset(k for k, f in zip(keys, r[len(columns):]) if f)
        out[(*map(_norm, r[:len(columns)]), failed)] += 1
    return out


def _spark_rows(df, columns):
    out = Counter()
    for r in df.collect():
        failed = frozenset(r["validation_errors"] or {})
        assert r["accepted"] == (not failed)
        out[(*(_norm(r[c]) for c in columns), failed)] += 1
    return out


def test_policy_records_row_verdicts(spark, tables):
    cols = ["policy_number", "plate_number", "driver_age", "vehicle_make", "vehicle_year", "price",
            "coverage_type", "variant", "deductible", "policy_start_date", "policy_end_date", "source_file"]
    got = _spark_rows(ingestion.motor_policy_ingestion(spark, tables), cols)
    assert got == _duck_rows(tables, "policy_records", S.RECORDS_FLAGGED, cols)


def test_broker_drops_row_verdicts(spark, tables):
    cols = ["policy_number", "plate_number", "driver_age", "vehicle_make", "vehicle_year", "price",
            "coverage_type", "variant", "deductible", "policy_start_date", "policy_end_date", "broker_code",
            "source_file"]
    got = _spark_rows(ingestion.broker_csv_ingestion(spark, tables), cols)
    assert got == _duck_rows(tables, "policy_csv_drops", S.DROPS_FLAGGED, cols)


TEXT = {"policy_number", "plate_number", "vehicle_make", "coverage_type", "variant",
        "policy_start_date", "policy_end_date", "submitted_at"}
WHOLE = {"driver_age", "vehicle_year", "deductible"}


def _python_parse(value):
    try:
        obj = json.loads(value)
    except (TypeError, ValueError):
        obj = None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in TEXT:
        out[f] = obj.get(f) if isinstance(obj.get(f), str) else None
    for f in WHOLE:
        v = obj.get(f)
        out[f] = v if isinstance(v, int) and not isinstance(v, bool) else None
    v = obj.get("price")
    out["price"] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    return out


def test_message_parsing_matches_python(spark, tables):
    log = spark.read.parquet(f"{tables}/policy_messages.parquet")
    raw = {r["msg_offset"]: r["msg_value"] for r in log.collect()}
    parsed = messages.parse_policy_messages(spark, tables).collect()
    assert len(parsed) == len(raw)
    for r in parsed:
        want = _python_parse(raw[r["msg_offset"]])
        if want is None:
            assert r["_corrupt_record"] == raw[r["msg_offset"]]
            assert all(r[f] is None for f in TEXT | WHOLE | {"price"})
        else:
            assert r["_corrupt_record"] is None
            for f, v in want.items():
                assert _norm(r[f]) == _norm(v), (f, raw[r["msg_offset"]])
