"""Declared dataflows: checks before any write, runs, chaining and counts."""

import glob
import json
import os

import pytest

from tollgate import RunClock
from tollgate.errors import ConfigError
from tollgate.plans.dataflow import Dataflow, run_dataflows

CLOCK = RunClock.at_wall_time("2025-06-30 12:00:00")


@pytest.fixture()
def landed(scratch):
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    # made-up policy lines, one of them malformed
    lines = [
        {"policy_number": "100000000001", "plate_number": "AB-123", "driver_age": 30},
        {"policy_number": "", "plate_number": "AB-123", "driver_age": 30},
        {"policy_number": "100000000002", "plate_number": "ab-123", "driver_age": 17},
    ]
    with open(f"{folder}/part1.jsonl", "w") as fh:
        fh.write("\n".join(json.dumps(x) for x in lines) + "\n{broken\n")
    return folder


def spec(landed, out, **over):
    base = {
        "name": "motor",
        "sources": [{"name": "inputs", "path": landed, "format": "json"}],
        "transformations": [
            {"name": "validation", "type": "validate_fields", "params": {"input": "inputs", "validations": [
                {"field": "policy_number", "validations": ["notNull", "notEmpty"]},
                {"field": "plate_number", "validations": ["validPlate"]},
                {"field": "driver_age", "validations": ["minAge18"]}]}},
            {"name": "stamped", "type": "add_fields", "params": {"input": "validation_ok", "addFields": [
                {"name": "ingestion_dt", "function": "current_timestamp"}]}},
        ],
        "sinks": [
            {"input": "stamped", "name": "ok", "paths": [f"{out}/ok"], "format": "JSON", "saveMode": "OVERWRITE"},
            {"input": "validation_ko", "name": "ko", "paths": [f"{out}/ko"], "format": "PARQUET"},
        ],
    }
    base.update(over)
    return base


def test_run_writes_and_counts(spark, landed, scratch):
    result = Dataflow(spark, spec(landed, scratch), CLOCK).run()
    assert (result.counts["validation"].ok_rows, result.counts["validation"].ko_rows) == (1, 3)
    ok = spark.read.json(f"{scratch}/ok").collect()
    assert len(ok) == 1 and ok[0]["ingestion_dt"] == "2025-06-30 12:00:00"
    ko = spark.read.parquet(f"{scratch}/ko")
    assert "ingestion_dt" not in ko.columns and ko.count() == 3


def test_two_json_outputs_are_written_in_one_pass(spark, landed, scratch, monkeypatch):
    from tollgate.plans import dataflow

    passes = []
    monkeypatch.setattr(dataflow, "write_sink", lambda *a: passes.append(a))
    s = spec(landed, scratch)
    s["sinks"][1]["format"] = "JSON"
    for _ in range(2):  # the second run replaces both outputs
        result = Dataflow(spark, s, CLOCK).run()
        assert (result.counts["validation"].ok_rows, result.counts["validation"].ko_rows) == (1, 3)
        ok, ko = (spark.read.json(f"{scratch}/{side}") for side in ("ok", "ko"))
        assert sorted(ok.columns) == ["driver_age", "ingestion_dt", "plate_number", "policy_number"]
        assert ok.count() == 1 and ko.count() == 3 and "ingestion_dt" not in ko.columns
    assert not passes and sorted(os.listdir(scratch)) == ["ko", "landing", "ok"]
    s["transformations"][0]["params"]["validations"] = [{"field": "driver_age", "validations": []}]
    Dataflow(spark, s, CLOCK).run()
    assert spark.read.json(f"{scratch}/ok").count() == 4 and not spark.read.text(f"{scratch}/ko").count()


def test_counts_without_sinks(spark, landed, scratch):
    result = Dataflow(spark, spec(landed, scratch, sinks=[]), CLOCK).run()
    assert (result.counts["validation"].ok_rows, result.counts["validation"].ko_rows) == (1, 3)


@pytest.mark.parametrize("change", [
    {"transformations": [{"name": "v", "type": "validate_fields", "params": {"input": "inputs", "validations": [
        {"field": "price", "validations": ["validprice"]}]}}], "sinks": []},
    {"transformations": [{"name": "v", "type": "filter_rows", "params": {"input": "inputs"}}], "sinks": []},
    {"transformations": [{"name": "s", "type": "add_fields", "params": {"input": "inputs", "addFields": [
        {"name": "x", "function": "now"}]}}], "sinks": []},
    {"sinks": [{"input": "missing", "name": "x", "paths": ["/nowhere"]}]},
    {"sinks": [{"input": "inputs", "name": "x", "paths": ["/nowhere"], "saveMode": "upsert"}]},
    {"sources": [{"name": "inputs", "path": "/x", "format": "XML"}]},
    {"sources": [{"path": "/x"}]},
])
def test_bad_declarations_fail_before_any_write(spark, landed, scratch, change):
    with pytest.raises(ConfigError):
        Dataflow(spark, spec(landed, scratch, **change), CLOCK)
    assert not glob.glob(f"{scratch}/ok*") and not glob.glob(f"{scratch}/ko*")


def test_overwriting_own_source_is_refused(spark, landed, scratch):
    bad = spec(landed, scratch, sinks=[{"input": "validation_ko", "name": "x", "paths": [landed]}])
    with pytest.raises(ConfigError):
        Dataflow(spark, bad, CLOCK)


def test_staged_chain_and_ko_enrichment(spark, landed, scratch):
    s = spec(landed, scratch, sinks=[])
    s["transformations"] += [
        {"name": "second", "type": "validate_fields", "params": {"input": "validation_ko", "validations": [
            {"field": "plate_number", "validations": ["validPlate"]}]}},
        {"name": "ko_stamped", "type": "add_fields", "params": {"input": "second_ko", "addFields": [
            {"name": "ingestion_dt", "function": "current_timestamp"}]}},
    ]
    data = Dataflow(spark, s, CLOCK).run().datasets
    rows = data["ko_stamped"].collect()
    assert len(rows) == 2
    assert all(set(r["validation_errors"]) == {"plate_number.validPlate"} for r in rows)
    assert "validation_errors" not in data["second_ok"].columns


def test_run_dataflows_stops_at_first_failure(spark, landed, scratch):
    good = spec(landed, f"{scratch}/a", name="a")
    bad = spec(landed, f"{scratch}/b", name="b", transformations=[
        {"name": "v", "type": "validate_fields", "params": {"input": "inputs", "validations": [
            {"field": "price", "validations": ["validVin"]}]}}])
    later = spec(landed, f"{scratch}/c", name="c")
    out = run_dataflows(spark, [good, bad, later], CLOCK)
    assert [o.status for o in out] == ["succeeded", "failed", "skipped"]
    assert not os.path.exists(f"{scratch}/c")
    only = run_dataflows(spark, [good, bad, later], CLOCK, name="c")
    assert [o.name for o in only] == ["c"]
    with pytest.raises(ConfigError):
        run_dataflows(spark, [good], CLOCK, name="zzz")


def test_command_line_runs_a_config(spark, landed, scratch, capsys):
    from tollgate.__main__ import main

    config = f"{scratch}/pipeline.json"
    with open(config, "w") as fh:
        json.dump({"dataflows": [spec(landed, f"{scratch}/out1", name="one"),
                                 spec(landed, f"{scratch}/out2", name="two")]}, fh)
    assert main(["--config", config, "--dataflow", "two"], spark) == 0
    out = capsys.readouterr().out
    assert "two: succeeded (validation: 1 accepted, 3 rejected)" in out
    assert not os.path.exists(f"{scratch}/out1") and os.path.exists(f"{scratch}/out2/ok")
    assert main(["--config", config, "--dataflow", "three"], spark) == 1


def test_null_required_key_counts_as_missing(spark, landed, scratch):
    with pytest.raises(ConfigError, match="name"):
        Dataflow(spark, spec(landed, scratch, sources=[{"name": None, "path": landed}]), CLOCK)


def test_formats_and_modes_are_case_insensitive(spark, landed, scratch):
    s = spec(landed, scratch)
    s["sinks"][0].update(format="json", saveMode="overwrite")
    s["sinks"][1].update(format="Parquet", saveMode="ErrorIfExists")
    Dataflow(spark, s, CLOCK).run()
    assert os.path.isdir(f"{scratch}/ok") and os.path.isdir(f"{scratch}/ko")


def test_empty_declaration_runs_nothing(spark):
    assert run_dataflows(spark, [], CLOCK) == []
    flow = Dataflow(spark, {"name": "empty"}, CLOCK)
    assert flow.run().datasets == {}


def test_explicit_source_schema_skips_inference(spark, landed, scratch):
    s = spec(landed, scratch, sinks=[])
    s["sources"][0]["schema"] = "policy_number string, plate_number string, driver_age bigint"
    result = Dataflow(spark, s, CLOCK).run()
    assert result.datasets["inputs"].columns == ["policy_number", "plate_number", "driver_age"]
    assert (result.counts["validation"].ok_rows, result.counts["validation"].ko_rows) == (1, 3)


def test_strict_step_and_user_field_function(spark, scratch):
    from pyspark.sql import functions as F
    # made-up rows: one start date that cannot be read
    folder = f"{scratch}/dates"
    os.makedirs(folder)
    with open(f"{folder}/a.jsonl", "w") as fh:
        fh.write(json.dumps({"policy_start_date": "15/03/1999 00:00:00", "policy_end_date": "2000-01-01 00:00:00"}) + "\n")
    steps = [{"name": "v", "type": "validate_fields",
              "params": {"input": "in", "unknown": "fail",
                         "validations": [{"field": "policy_start_date", "validations": ["startBeforeEnd"]}]}},
             {"name": "tagged", "type": "add_fields",
              "params": {"input": "v_ko", "addFields": [{"name": "source_system", "function": "intake_system"}]}}]
    s = {"name": "strict", "sources": [{"name": "in", "path": folder}], "transformations": steps}
    flow = Dataflow(spark, s, CLOCK, field_functions={"intake_system": lambda clock: F.lit("broker-portal")})
    result = flow.run()
    assert (result.counts["v"].ok_rows, result.counts["v"].ko_rows) == (0, 1)
    assert result.datasets["tagged"].first()["source_system"] == "broker-portal"
    with pytest.raises(ConfigError):
        Dataflow(spark, s, CLOCK)
