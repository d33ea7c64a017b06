"""Schemas of growing JSON folders equal those that Spark infers from all files."""

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tollgate import RunClock
from tollgate.plans.dataflow import Dataflow
from tollgate.sources.growing import grown_schema, read_growing_json

# Made-up deliveries: types that widen or clash, fields that are null or empty at first, broken lines.
DELIVERIES = [
    ['{"id": 1, "price": null, "tags": [], "car": {"make": "A", "year": null}}', '{"id": 2, "note": ""}'],
    ['{"id": 3, "price": 4, "tags": ["x"], "car": {"make": "B", "year": 2001}}'],
    ['{"id": 4, "price": 4.5, "car": {"make": 7, "doors": [1, 2.5]}}', '{"id": 5, "extra": null}'],
    ["not json", '{"id": 12345678901234567890, "note": true}'],
    ['{"id": "text", "tags": [{"a": 1}], "car": "none"}'],
]


def _land(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_each_delivery_gives_the_schema_of_all_files(spark, scratch):
    folder, store = f"{scratch}/in", f"{scratch}/store"
    for i, lines in enumerate(DELIVERIES):
        _land(folder, f"part {i}.json", lines)
        assert grown_schema(spark, folder, store) == spark.read.json(folder).schema
    want = spark.read.json(folder)
    assert sorted(map(str, read_growing_json(spark, folder, store).collect())) == sorted(map(str, want.collect()))


def test_only_new_and_changed_files_are_read(spark, scratch):
    folder, store = f"{scratch}/in", f"{scratch}/store"
    _land(folder, "a.json", ['{"x": 1}'])
    grown_schema(spark, folder, store)
    assert grown_schema(spark, folder, store).simpleString() == "struct<x:bigint>"
    assert spark.read.text(f"{store}/examples").count() == 1
    _land(folder, "b.json", ['{"y": 1}'])
    _land(folder, "a.json", ['{"x": 1.25}'])
    assert grown_schema(spark, folder, store).simpleString() == "struct<x:double,y:bigint>"
    assert spark.read.parquet(f"{store}/files").count() == 3


def test_dataflow_source_keeps_its_schema(spark, scratch):
    folder, store = f"{scratch}/in", f"{scratch}/store"
    spec = {"name": "growing", "sources": [{"name": "rows", "path": folder, "schemaStore": store}],
            "sinks": [{"input": "rows", "paths": [f"{scratch}/out"]}]}
    for i, line in enumerate(['{"x": 1}', '{"x": "b", "y": 2}']):
        _land(folder, f"{i}.json", [line])
        Dataflow(spark, spec, RunClock.now(spark)).run()
    assert {tuple(r) for r in spark.read.json(f"{scratch}/out").select("x", "y").collect()} == {("1", None), ("b", 2)}
    with pytest.raises(ValueError, match="schemaStore"):
        Dataflow(spark, {**spec, "sources": [{**spec["sources"][0], "format": "CSV"}]}, RunClock.now(spark))


values = st.recursive(
    st.none() | st.booleans() | st.integers(-(2**70), 2**70) | st.just(0.25) | st.sampled_from(["", "a"]),
    lambda inner: st.lists(inner, max_size=2) | st.dictionaries(st.sampled_from("pq"), inner, min_size=1, max_size=2),
    max_leaves=4,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.dictionaries(st.sampled_from("abc"), values, min_size=1), min_size=2, max_size=3))
def test_any_records_merge_as_spark_merges_them(spark, records):
    import json
    import tempfile

    scratch = tempfile.mkdtemp(prefix="tollgate-test-")
    for i, record in enumerate(records):
        _land(f"{scratch}/in", f"{i}.json", [json.dumps(record)])
        found = grown_schema(spark, f"{scratch}/in", f"{scratch}/store")
    assert found == spark.read.json(f"{scratch}/in").schema
