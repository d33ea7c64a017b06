"""Portfolio table, reloaded dates, payload drift and CSV files with differing headers (all rows made up for the test)."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tollgate import CheckList, RunClock, Validator
from tollgate.plans import backfill, ingestion, portfolio
from tollgate.plans.common import POLICY_FIELDS
from tollgate.sources.messages import schema_drift
from tollgate.sources.readers import read_csv_by_header
from tollgate.streaming import messages

DAY = dt.date


def test_unified_table_holds_every_accepted_row(spark, odd):
    unified = portfolio.unified_policy_load(spark, odd)
    jobs = {
        "file": ingestion.motor_policy_ingestion(spark, odd),
        "broker": ingestion.broker_csv_ingestion(spark, odd),
        "message": messages.policy_stream_ingestion(spark, odd),
    }

    def number(text, kind):
        try:
            value = float(text.strip(" ")) if isinstance(text, str) else text
        except ValueError:
            return None
        return value if kind is float or value is None or value % 1 == 0 else None

    want, channels = Counter(), {}
    for name, job in jobs.items():
        for row in job.filter("accepted").select(*POLICY_FIELDS).collect():
            values = row.asDict()
            for c, kind in {"driver_age": int, "vehicle_year": int, "deductible": int, "price": float}.items():
                values[c] = number(values[c], kind)
            key = repr([float(v) if isinstance(v, int) else v for v in values.values()])
            want[key] += 1
            channels.setdefault(key, set()).add(name)
    rows = unified.collect()
    keys = [repr([float(v) if isinstance(v, int) else v for v in r[:11]]) for r in rows]
    assert dict(zip(keys, (r["deliveries"] for r in rows), strict=True)) == dict(want)
    assert [r["channels"] for r in rows] == [sorted(channels[k]) for k in keys]
    assert len(set(keys)) == len(keys)


def test_reload_replaces_only_its_dates(spark, scratch):
    records = spark.createDataFrame(
        [("a", "f1"), (None, "f1"), ("b", "f2"), ("b", "f2"), ("c", "f3"), ("d", "unlisted"), ("e", None)],
        "policy_number string, source_file string",
    )
    days = [("f1", DAY(2024, 1, 1)), ("f2", DAY(2024, 1, 2)), ("f2", DAY(2024, 2, 1)), ("f3", DAY(2024, 1, 3))]
    manifest = spark.createDataFrame(days, "source_file string, batch_date date")

    def load(rule, time, dates=None):
        validator = Validator(CheckList([("policy_number", rule)]), 2025)
        backfill.load_dates(records, manifest, validator, RunClock.at_wall_time(time), scratch, dates)
        rows = backfill.read_loads(spark, scratch, records.schema).collect()
        return Counter((r["policy_number"], r["batch_date"], r["accepted"], r["ingestion_dt"]) for r in rows)

    one, two = "2025-01-01 00:00:00", "2025-01-02 00:00:00"
    first = load("notNull", one)
    assert first == Counter({
        ("a", DAY(2024, 1, 1), True, one): 1, (None, DAY(2024, 1, 1), False, None): 1, ("b", DAY(2024, 1, 2), True, one): 2,
        ("c", DAY(2024, 1, 3), True, one): 1, ("d", None, True, one): 1, ("e", None, True, one): 1,
    })
    # No policy number is a plate, so the reloaded dates keep no accepted rows.
    second = load("validPlate", two, (DAY(2024, 1, 2), DAY(2024, 1, 3)))
    assert second == Counter({
        ("a", DAY(2024, 1, 1), True, one): 1, (None, DAY(2024, 1, 1), False, None): 1, ("b", DAY(2024, 1, 2), False, None): 2,
        ("c", DAY(2024, 1, 3), False, None): 1, ("d", None, True, one): 1, ("e", None, True, one): 1,
    })
    assert load("validPlate", two, (DAY(2024, 1, 2), DAY(2024, 1, 3))) == second
    assert load("notNull", one) == first


def test_schema_drift(spark):
    texts = ['{"policy_number":"1","price":2,"x":[1],"driver_age":"40"}', '{"policy_number":null,"x":{"y":1},"price":1.5}',
             '{"policy_number":true}', "{}", "broken", "[]", None]
    log = spark.createDataFrame([(t, dt.datetime(2024, 1, i + 1)) for i, t in enumerate(texts)], "v string, at timestamp_ntz")
    rows = {(r[0], r[1]): (r[2], r[3].day, r[4].day, r[5]) for r in schema_drift(log, "v", "at").collect()}
    assert rows[("policy_number", "string")] == (1, 1, 1, None)
    assert rows[("policy_number", "null")] == (1, 2, 2, None)
    assert rows[("policy_number", "boolean")] == (1, 3, 3, "wrong_type")
    assert rows[("policy_number", "missing")] == (1, 4, 4, None)
    assert rows[("price", "number")] == (2, 1, 2, None)
    assert rows[("driver_age", "string")] == (1, 1, 1, "wrong_type")
    assert rows[("x", "array")] == (1, 1, 1, "unknown_field")
    assert rows[("x", "object")] == (1, 2, 2, "unknown_field")
    assert rows[("submitted_at", "missing")] == (4, 1, 4, None)


def test_schema_drift_counts_every_message(spark, odd):
    parsed = messages.parse_policy_messages(spark, odd).join(spark.read.parquet(f"{odd}/policy_messages.parquet"), "msg_offset")
    whole = 0
    for row in spark.read.parquet(f"{odd}/policy_messages.parquet").select("msg_value").collect():
        try:
            whole += isinstance(json.loads(row[0] or ""), dict)
        except ValueError:
            pass
    totals = Counter()
    for r in messages.payload_schema_drift(spark, odd).collect():
        totals[r["field"]] += r["messages"]
    assert parsed.count() >= whole > 0
    assert {totals[f] for f in [*POLICY_FIELDS, "submitted_at"]} == {whole}


def test_csv_files_are_read_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "1.csv").write_text("id,Name\n1,x\n2,\n")
    (tmp_path / "2.csv").write_text('NAME,ID\n"y,\nz",3\n')
    options = {"multiLine": "true", "quote": '"', "escape": '"'}
    rows = read_csv_by_header(spark, str(tmp_path), ["id", "name"], options)
    assert rows.columns == ["id", "name"]
    assert sorted(map(tuple, rows.collect())) == [("1", "x"), ("2", None), ("3", "y,\nz")]
    # Headers go to the rows, not rows to headers: a large file would otherwise wait for one task.
    assert "strategy=broadcast" in rows._jdf.queryExecution().optimizedPlan().toString()
    (tmp_path / "3.csv").write_text("id,other\n4,v\n")
    with pytest.raises(PySparkException, match="No header with the expected columns"):
        read_csv_by_header(spark, str(tmp_path), ["id", "name"], options).collect()
