"""Linked policies, documents and places within groups (small rows are made up for the test)."""

import random
from collections import defaultdict


from tollgate.operators.linked import components
from tollgate.plans import holdings, policies


def test_components(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, 40), (40, 50), (60, 60), (45, 50)] + [(100, i) for i in range(101, 140)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(31)} | {i: 40 for i in (40, 45, 50)} | {i: 100 for i in range(100, 140)}


def test_places_in_a_group_that_spans_tasks(spark):
    ids = list(range(3000))
    random.Random(1).shuffle(ids)
    rows = spark.createDataFrame([("hot" if i % 10 else f"g{i % 70}", f"{i:05}") for i in ids], "g string, v string")
    found = holdings.numbered(rows, "g", "v", "place").collect()
    want = defaultdict(list)
    for r in sorted(found, key=lambda r: r["v"]):
        want[r["g"]].append(r["place"])
    assert len(found) == 3000 and all(places == list(range(1, len(places) + 1)) for places in want.values())


def test_documents_hold_every_current_policy_once(spark, odd, monkeypatch):
    monkeypatch.setattr(holdings, "PAGE", 7)
    latest = defaultdict(list)
    fields = ["plate_number", "coverage_type", "variant", "price", "policy_start_date", "policy_end_date"]
    for r in policies.policy_latest_version(spark, odd).collect():
        latest[r["policy_number"]].append(tuple(r[f] for f in fields))
    for _ in range(2):
        found = sorted(holdings.policy_documents(spark, odd).collect(), key=lambda r: (r["policy_number"], r["page"]))
    pages = defaultdict(list)
    for r in found:
        assert r["page"] == len(pages[r["policy_number"]]) + 1 and r["vehicle_count"] == len(latest[r["policy_number"]])
        pages[r["policy_number"]].append([tuple(v) for v in r["vehicles"]])
    assert all(len(p) == 7 for ps in pages.values() for p in ps[:-1]) and any(len(ps) > 1 for ps in pages.values())
    assert {k: repr([v for p in ps for v in p]) for k, ps in pages.items()} == {k: repr(sorted(v)) for k, v in latest.items()}


def test_more_policies_are_linked_by_more_tasks(spark, sf001, monkeypatch):
    found = sorted(holdings.linked_policy_groups(spark, sf001).collect())
    tasks = []
    monkeypatch.setattr(holdings, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(holdings, "components", lambda links, *by: tasks.append(links.rdd.getNumPartitions()) or components(links, *by))
    assert sorted(holdings.linked_policy_groups(spark, sf001).collect()) == found
    assert tasks[0] > 8
