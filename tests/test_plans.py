"""Jobs checked against brute-force versions computed here in Python, on the
regular tables and on the odd copy."""

import math
import re
from collections import Counter, defaultdict

import pytest
from test_rule_properties import RULES, expected

from tollgate.errors import ConfigError
from tollgate.plans import common, estimates, files, flows, ingestion, policies, validation


def _key(row):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else
                 (tuple(sorted(x.items())) if isinstance(x, dict) else x) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def routed_rows(spark, tables):
    return common.routed_records(spark, tables).collect()


def test_ingestion_outputs_equal_routed_input(spark, tables, routed_rows):
    out = ingestion.motor_policy_ingestion(spark, tables).collect()
    assert Counter(_key(r) for r in out) == Counter(
        _key((*r, "2025-06-30 12:00:00" if r["accepted"] else None)) for r in routed_rows)
    assert all((r["ingestion_dt"] is None) == (not r["accepted"]) for r in out)
    assert all(r["accepted"] or len(r["validation_errors"]) > 0 for r in out)


def test_daily_reload_equals_one_run(spark, tables, routed_rows):
    out = ingestion.daily_full_reload(spark, tables).collect()
    assert Counter(_key(r) for r in out) == Counter(
        _key((*r, "2025-06-30 12:00:00" if r["accepted"] else None)) for r in routed_rows)


def test_latest_version_brute_force(spark, tables, routed_rows):
    best = {}
    order = policies.DELIVERY_ORDER

    def rank(r):
        return tuple((0, None) if r[c] is None else (1, r[c]) for c in order)

    for r in routed_rows:
        if not r["accepted"]:
            continue
        k = (r["policy_number"], r["plate_number"])
        if k not in best or rank(r) > rank(best[k]):
            best[k] = r
    got = {(r["policy_number"], r["plate_number"]): r for r in policies.policy_latest_version(spark, tables).collect()}
    assert set(got) == set(best)
    for k, r in best.items():
        assert _key([got[k][c] for c in order]) == _key([r[c] for c in order])


def test_history_brute_force(spark, tables, routed_rows):
    versions = defaultdict(dict)
    for r in routed_rows:
        if r["accepted"]:
            versions[(r["policy_number"], r["plate_number"])][r["source_file"]] = r["file_modified_at"]
    want = set()
    for k, vs in versions.items():
        ordered = sorted(vs.items(), key=lambda x: (x[1], x[0]))
        for i, (f, t) in enumerate(ordered):
            nxt = ordered[i + 1][1] if i + 1 < len(ordered) else None
            want.add((*k, f, t, nxt, nxt is None))
    got = {tuple(r) for r in policies.policy_history_versions(spark, tables).collect()}
    assert got == want


def test_approximate_statistics_within_bounds(spark, tables, routed_rows):
    exact = defaultdict(set)
    dates = {r["source_file"]: r["batch_date"] for r in
             spark.read.parquet(f"{tables}/landing_files.parquet").collect()}
    records = spark.read.parquet(f"{tables}/policy_records.parquet").select("source_file", "policy_number").collect()
    for r in records:
        bucket = exact[dates.get(r["source_file"])]
        if r["policy_number"] is not None:
            bucket.add(r["policy_number"])
    got = {r["batch_date"]: r["distinct_policies"] for r in estimates.approx_distinct_policies_by_day(spark, tables).collect()}
    assert set(got) == set(exact)
    for d, s in exact.items():
        assert abs(got[d] - len(s)) <= 0.05 * len(s)

    prices = defaultdict(list)
    for r in routed_rows:
        if r["accepted"] and not math.isnan(r["price"]):
            prices[r["coverage_type"]].append(r["price"])
    for r in estimates.approx_price_quantiles_by_coverage(spark, tables).collect():
        values = sorted(prices[r["coverage_type"]])
        assert r["rows"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * len(values)

    counts = Counter(r["policy_number"] for r in records if r["policy_number"] is not None)
    n = sum(counts.values())
    heavy = {r["policy_number"]: r for r in estimates.approx_heavy_policy_numbers(spark, tables).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(heavy)
    for k, r in heavy.items():
        assert counts[k] >= 0.009 * n
        assert abs(r["approx_rows"] - counts[k]) <= 0.001 * n


def test_incremental_load_skips_loaded_files(spark, tables, routed_rows, scratch):
    import datetime as dt
    start, end = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)
    target = f"{scratch}/inc"
    first = files.load_new_files(spark, tables, target, start, end).collect()
    second = files.load_new_files(spark, tables, target, start, end).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    manifest = spark.read.parquet(f"{tables}/landing_files.parquet").collect()
    window = {m["source_file"] for m in manifest
              if m["file_format"].upper() == "JSON" and start < m["landed_at"] <= end}
    per_file = Counter(r["source_file"] for r in routed_rows if r["source_file"] in window)
    assert {r["source_file"] for r in first} == set(per_file)
    ok_file = Counter(r["source_file"] for r in routed_rows if r["source_file"] in window and r["accepted"])
    for r in first:
        assert r["rows_read"] == per_file[r["source_file"]]
        assert r["ok_rows"] == ok_file[r["source_file"]]
    accepted = files.committed_outputs(spark, target, "accepted").count()
    assert accepted == sum(ok_file.values())


def test_custom_rule_brute_force(spark, tables):
    rows = spark.read.parquet(f"{tables}/policy_records.parquet").select("policy_number").collect()
    counts = Counter(r[0] for r in rows)
    got = {r["policy_number"]: r for r in validation.validate_custom_rule(spark, tables).collect()}
    assert set(got) == set(counts)
    for v, n in counts.items():
        assert got[v]["n_rows"] == n
        want = set()
        if v is None:
            want = {"policy_number.notNull", "policy_number.validPolicyNumber"}
        elif not (len(v) == 12 and v.isascii() and v.isdigit()):
            want = {"policy_number.validPolicyNumber"}
        assert set(got[v]["validation_errors"]) == want


def test_strict_mode_rejects_what_cannot_be_decided(spark, tables):
    lenient = common.validator_for(spark, tables, common.BROKER_CSV)
    numeric = [c for c in lenient.checks if c.rule in RULES]
    want, undecided = Counter(), 0
    for r in lenient.route(common.broker_drops(spark, tables)).collect():
        unknown = {c.key for c in numeric if expected(c.rule, r[c.field]) is None}
        if not all(expected("validDateFormat", r[c]) for c in ("policy_start_date", "policy_end_date")):
            unknown.add("policy_start_date.startBeforeEnd")
        undecided += len(unknown)
        want[r["policy_number"], r["source_file"], errors_of(r) | unknown] += 1
    strict = validation.strict_unknown_validation(spark, tables).collect()
    assert Counter((r["policy_number"], r["source_file"], errors_of(r)) for r in strict) == want
    assert undecided and all(r["accepted"] == (not errors_of(r)) for r in strict)


def test_validation_outputs_match_the_routed_rows(spark, tables, routed_rows):
    def key(r):
        return (r["policy_number"], r["plate_number"], r["vehicle_make"])

    errors = Counter((key(r), frozenset(r["validation_errors"] or {})) for r in routed_rows)
    every = validation.validate_errors(spark, tables).collect()
    assert Counter((key(r), frozenset(r["validation_errors"] or {})) for r in every) == errors
    rejected = Counter({k: n for k, n in errors.items() if k[1]})
    assert Counter((key(r), frozenset(r["validation_errors"])) for r in validation.validate_ko(spark, tables).collect()) == rejected
    stamped = ingestion.rejected_rows_stamped(spark, tables).collect()
    assert Counter((key(r), frozenset(r["validation_errors"])) for r in stamped) == rejected
    assert {r["ingestion_dt"] for r in stamped} == {common.AS_OF}
    unchecked = validation.validate_no_rules(spark, tables).collect()
    assert len(unchecked) == common.broker_drops(spark, tables).count()
    assert all(r["accepted"] and not r["validation_errors"] for r in unchecked)


def test_all_dataflows_stop_at_first_failure(spark, tables):
    out = {r["dataflow"]: r for r in flows.run_all_dataflows(spark, tables).collect()}
    assert out["draft-rules"]["status"] == "failed" and out["draft-rules"]["ok_rows"] is None
    assert out["policy-intake"]["status"] == "succeeded"
    n = spark.read.parquet(f"{tables}/policy_records.parquet").count()
    assert out["policy-intake"]["ok_rows"] + out["policy-intake"]["ko_rows"] == n


def test_unknown_dataflow_name(spark, tables):
    with pytest.raises(ConfigError):
        flows.run_dataflow_by_name(spark, tables, "no-such-flow")


def identity_errors(r):
    """The failed checks of the identity check list, restated."""
    policy, plate = r["policy_number"], r["plate_number"]
    failed = {
        "policy_number.notNull": policy is None,
        "policy_number.notEmpty": policy is None or not policy.strip(" "),
        "plate_number.validPlate": plate is None or not re.fullmatch(r"[A-Z]{2,3}-[0-9]{3}\n?", plate),
    }
    return frozenset(check for check, fails in failed.items() if fails)


def errors_of(r, column="validation_errors"):
    return frozenset(r[column] or ())


def test_dataflow_by_name(spark, tables, routed_rows):
    want = Counter((r["policy_number"], r["plate_number"], not identity_errors(r), identity_errors(r)) for r in routed_rows)
    assert Counter((*r[:3], errors_of(r)) for r in flows.run_dataflow_by_name(spark, tables).collect()) == want


def test_staged_validation(spark, tables, routed_rows):
    want = Counter()
    for r in routed_rows:
        first, second = identity_errors(r), errors_of(r)
        want[r["policy_number"], r["plate_number"], r["source_file"], 1 if first else 2 if second else None, first or second] += 1
    assert Counter((*r[:4], errors_of(r)) for r in flows.staged_policy_validation(spark, tables).collect()) == want


def test_reprocess_quarantine(spark, tables, routed_rows):
    want = Counter(
        (r["policy_number"], r["plate_number"], r["source_file"], not identity_errors(r), errors_of(r), identity_errors(r))
        for r in routed_rows if not r["accepted"]
    )
    out = flows.reprocess_quarantine(spark, tables).collect()
    assert Counter((*r[:4], errors_of(r, "old_errors"), errors_of(r, "new_errors")) for r in out) == want


def test_incremental_window_ignores_session_zone(spark, tables, scratch):
    import datetime as dt
    start, end = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)
    utc = {r["source_file"] for r in files.load_new_files(spark, tables, f"{scratch}/utc", start, end).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = {r["source_file"] for r in files.load_new_files(spark, tables, f"{scratch}/ny", start, end).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
