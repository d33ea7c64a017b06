"""Each delivery job's read-back equals what was written."""

import json
import math
from collections import Counter

import pytest

from tollgate.plans import delivery


def _key(row):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else
                 (tuple(sorted(x.items())) if isinstance(x, dict) else x) for x in row)


def _bag(rows):
    return Counter(_key(r) for r in rows)


def _blank_to_null(rows):
    return [tuple(None if v == "" else v for v in r) for r in rows]


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "odd")


def test_json_rejects_round_trip(spark, tables):
    _, ko = delivery.split_records(spark, tables)
    assert _bag(delivery.write_json_rejects(spark, tables).collect()) == _bag(ko.collect())


def test_parquet_accepted_round_trip(spark, tables):
    ok, _ = delivery.split_records(spark, tables)
    assert _bag(delivery.write_parquet_accepted(spark, tables).collect()) == _bag(ok.collect())


def test_single_file_round_trip(spark, tables):
    _, ko = delivery.split_records(spark, tables)
    out = delivery.write_single_file(spark, tables)
    assert _bag(out.collect()) == _bag(ko.collect())
    assert len({f for f in out.inputFiles()}) == 1


def test_sized_files_round_trip(spark, sf001):
    _, ko = delivery.split_records(spark, sf001)
    out = delivery.write_sized_files(spark, sf001, file_bytes=200_000)
    assert _bag(out.collect()) == _bag(ko.collect())
    sizes = [r[0] for r in out.select("_metadata.file_path", "_metadata.file_size").distinct().select("file_size").collect()]
    assert len(sizes) > 3 and all(160_000 <= s <= 240_000 for s in sizes), sizes


def test_csv_rejects_carry_errors_as_json(spark, tables):
    _, ko = delivery.split_drops(spark, tables)
    want = Counter()
    for r in ko.collect():
        d = r.asDict()
        errors = d.pop("validation_errors")
        want[(*_blank_to_null([tuple(d.values())])[0], tuple(sorted(errors.items())))] += 1
    got = Counter()
    for r in delivery.write_csv_rejects(spark, tables).collect():
        d = r.asDict()
        errors = json.loads(d.pop("validation_errors"))
        got[(*tuple(d.values()), tuple(sorted(errors.items())))] += 1
    assert got == want


def test_multi_path_copies(spark, tables):
    ok, _ = delivery.split_drops(spark, tables)
    out = delivery.write_multi_path(spark, tables).collect()
    for copy in (1, 2):
        rows = [tuple(v for k, v in r.asDict().items() if k != "copy_no") for r in out if r["copy_no"] == copy]
        assert _bag(rows) == _bag(ok.collect())


def test_options_round_trip(spark, tables):
    src = spark.read.parquet(f"{tables}/policy_csv_drops.parquet").collect()
    out = delivery.write_options(spark, tables).collect()
    js = [tuple(v for k, v in r.asDict().items() if k != "fmt") for r in out if r["fmt"] == "json"]
    cs = [tuple(v for k, v in r.asDict().items() if k != "fmt") for r in out if r["fmt"] == "csv"]
    assert _bag(js) == _bag(src)
    assert _bag(cs) == _bag(_blank_to_null(src))


def test_save_modes_leave_accepted_twice(spark, tables):
    ok, _ = delivery.split_records(spark, tables)
    want = _bag(ok.collect())
    got = _bag(delivery.write_save_modes(spark, tables).collect())
    assert got == Counter({k: 2 * n for k, n in want.items()})


def test_gzip_files(spark, tables):
    out = delivery.write_options(spark, tables)
    files = [f for f in out.inputFiles() if "/json/" in f]
    assert files and all(f.endswith(".gz") for f in files)
