"""Stream jobs over the message log against batch computations of the same
results."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tollgate.plans import common
from tollgate.sources.messages import parse_json_column
from tollgate.streaming import messages as M


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def log(spark, tables):
    return spark.read.parquet(f"{tables}/policy_messages.parquet")


def _parse_ts(text):
    try:
        if text is None or len(text) != 19:
            return None
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _submitted(value):
    try:
        obj = json.loads(value)
    except (TypeError, ValueError):
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("submitted_at"), str):
        return None
    return _parse_ts(obj["submitted_at"])


def test_late_arrivals(spark, tables, log):
    want = {}
    for r in log.collect():
        sub = _submitted(r["msg_value"])
        if sub is not None and (r["msg_ts"] - sub).total_seconds() > 3600:
            want[r["msg_offset"]] = int((r["msg_ts"] - sub).total_seconds() // 1)
    got = {r["msg_offset"]: r["lag_seconds"] for r in M.stream_late_arrivals(spark, tables).collect()}
    assert got == want


def test_dedup_keeps_first_delivery(spark, tables, log):
    groups = {}
    for r in log.collect():
        k = (r["msg_key"], r["msg_value"])
        first, n = groups.get(k, (None, 0))
        if first is None or r["msg_offset"] < first["msg_offset"]:
            first = r
        groups[k] = (first, n + 1)
    want = {(f["msg_offset"], f["msg_ts"], n) for f, n in groups.values()}
    got = {(r["msg_offset"], r["msg_ts"], r["copies"]) for r in M.stream_dedup_submissions(spark, tables).collect()}
    assert got == want


def test_stream_ingestion_equals_batch_validation(spark, tables, log):
    v = common.validator_for(spark, tables, common.POLICY_STREAM)
    batch = v.route(M.with_policy(log), "accepted").select("msg_offset", "accepted", "validation_errors")
    want = {r["msg_offset"]: (r["accepted"], r["validation_errors"]) for r in batch.collect()}
    got = {r["msg_offset"]: (r["accepted"], r["validation_errors"]) for r in
           M.policy_stream_ingestion(spark, tables).collect()}
    assert got == want


def test_dead_letter_keys_in_check_order(spark, tables, log):
    dead = M.stream_dead_letter(spark, tables).collect()
    order = [c.key for c in common.validator_for(spark, tables, common.POLICY_STREAM).checks]
    assert dead and all(r["error_keys"] == sorted(r["error_keys"], key=order.index) for r in dead)
    ingest = M.policy_stream_ingestion(spark, tables).filter("not accepted").collect()
    assert {r["msg_offset"]: set(r["validation_errors"]) for r in ingest} == {
        r["msg_offset"]: set(r["error_keys"]) for r in dead}


def test_hourly_counts(spark, tables, log):
    routed = M.policy_stream_ingestion(spark, tables).collect()
    subs = {r["msg_offset"]: _parse_ts(r["submitted_at"]) for r in routed}
    want = Counter()
    for r in routed:
        t = subs[r["msg_offset"]]
        if t is not None:
            h = t.replace(minute=0, second=0)
            want[(h, "all")] += 1
            want[(h, "ok" if r["accepted"] else "ko")] += 1
    got = M.stream_hourly_intake_counts(spark, tables).collect()
    assert sum(r["messages"] for r in got) == sum(v for (h, k), v in want.items() if k == "all")
    for r in got:
        h = r["window_start"]
        assert (r["messages"], r["ok_messages"], r["ko_messages"]) == (
            want[(h, "all")], want[(h, "ok")], want[(h, "ko")])


def test_restart_adds_nothing(spark, tables, scratch):
    stream = M.log_stream(spark, tables).select("msg_offset")
    for _ in range(2):
        M._run_to_files(stream, f"{scratch}/out", f"{scratch}/ckpt")
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert len(rows) == len({r[0] for r in rows}) == spark.read.parquet(f"{tables}/policy_messages.parquet").count()


def test_parse_keeps_malformed_visible(spark):
    # made-up payloads: well formed, wrong type, extra key, escapes, truncated, not objects
    values = [
        '{"policy_number":"1","driver_age":45,"price":1.5,"submitted_at":"2024-01-01 00:00:00"}',
        '{"policy_number":"2","driver_age":"45"}',
        '{"policy_number":"\\u017dYG","channel":"web"}',
        '{"policy_number":"3","driver_age":4',
        "", "null", "[]", "text",
    ]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(parse_json_column(F.col("v")).alias("p")).select("p.*").collect()
    assert rows[0]["driver_age"] == 45 and rows[0]["_corrupt_record"] is None
    assert rows[1]["driver_age"] is None and rows[1]["policy_number"] == "2" and rows[1]["_corrupt_record"] is None
    assert rows[2]["policy_number"] == "ŽYG" and rows[2]["_corrupt_record"] is None
    for r, v in zip(rows[3:], values[3:]):
        assert r["_corrupt_record"] == v
        assert all(r[c] is None for c in r.asDict() if c != "_corrupt_record")


def test_stream_jobs_with_no_rejected_or_late_messages(spark, scratch):
    # made-up log: two valid submissions, delivered on time
    value = json.dumps({"policy_number": "100000000001", "plate_number": "AB-123", "driver_age": 30,
                        "vehicle_make": "Aldervane", "vehicle_year": 2018, "price": 500.0,
                        "coverage_type": "MTPL", "variant": "Basic", "deductible": 200,
                        "policy_start_date": "2024-01-01 00:00:00", "policy_end_date": "2025-01-01 00:00:00",
                        "submitted_at": "2024-01-01 08:00:00"})
    rows = [(0, 0, "100000000001", value, dt.datetime(2024, 1, 1, 8, 0, 5)),
            (1, 1, "100000000002", value.replace("100000000001", "100000000002"), dt.datetime(2024, 1, 1, 8, 1))]
    tables = f"{scratch}/tables"
    spark.createDataFrame(rows, M.MESSAGE_SCHEMA).write.parquet(f"{tables}/policy_messages.parquet")
    specs = [(i + 1, "policy-stream", f, r, i + 1) for i, (f, r) in enumerate(
        [("policy_number", "notNull"), ("plate_number", "validPlate"), ("driver_age", "minAge18")])]
    spark.createDataFrame(specs, "spec_id long, dataflow string, field string, rule string, seq int") \
        .write.parquet(f"{tables}/check_specs.parquet")
    out = M.policy_stream_ingestion(spark, tables).collect()
    assert sorted(r["msg_offset"] for r in out) == [0, 1] and all(r["accepted"] for r in out)
    assert M.stream_late_arrivals(spark, tables).count() == 0
    assert M.stream_dead_letter(spark, tables).count() == 0
    assert {r["copies"] for r in M.stream_dedup_submissions(spark, tables).collect()} == {1}
    assert M.stream_hourly_intake_counts(spark, tables).collect()[0]["ok_messages"] == 2
