"""Sources and sinks: round trips, save modes, options, several paths."""

import glob
import gzip
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.errors import ConfigError
from tollgate.sinks import SinkSpec, joined, write
from tollgate.sources import read_source

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("errors", T.MapType(T.StringType(), T.StringType())),
])
# made-up rows: commas, quotes, line feeds, leading spaces, NaN, nulls
ROWS = [
    (1, "plain", 1.5, {"a.notNull": "Field 'a' failed rule 'notNull'"}),
    (2, 'has "quotes", commas', math.nan, None),
    (3, "line\nfeed", None, {}),
    (4, "  leading and trailing  ", 2.0, {"b.x": "y", "c.z": "w"}),
    (5, None, 3.0, None),
]


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _same(a, b):
    def norm(r):
        return tuple("nan" if isinstance(x, float) and math.isnan(x) else (sorted(x.items()) if isinstance(x, dict) else x)
                     for x in r)
    return sorted(map(norm, a), key=str) == sorted(map(norm, b), key=str)


def test_json_round_trip(spark, df, scratch):
    write(df, f"{scratch}/j", "json")
    back = read_source(spark, f"{scratch}/j", "JSON", schema=SCHEMA)
    assert _same(back.collect(), df.collect())


def test_parquet_round_trip(spark, df, scratch):
    write(df, f"{scratch}/p", "PARQUET")
    assert _same(read_source(spark, f"{scratch}/p", "PARQUET").collect(), df.collect())


def test_csv_carries_map_as_json(spark, df, scratch):
    write(df, f"{scratch}/c", "CSV")
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in SCHEMA.fields])
    back = read_source(spark, f"{scratch}/c", "CSV", {"multiLine": "true"}, text).collect()
    by_id = {r["id"]: r for r in back}
    assert by_id["4"]["errors"] in ('{"b.x":"y","c.z":"w"}', '{"c.z":"w","b.x":"y"}')
    assert by_id["2"]["text"] == 'has "quotes", commas'
    assert by_id["3"]["text"] == "line\nfeed"
    assert by_id["4"]["text"] == "  leading and trailing  "


def test_save_modes(spark, df, scratch):
    path = f"{scratch}/m"
    write(df, path, "PARQUET", "Overwrite")
    write(df, path, "PARQUET", "APPEND")
    write(df, path, "PARQUET", "ignore")
    assert spark.read.parquet(path).count() == 10
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        write(df, path, "PARQUET", "errorifexists")
    assert spark.read.parquet(path).count() == 10
    with pytest.raises(ConfigError):
        write(df, path, "PARQUET", "merge")


def test_several_paths_and_string_path(spark, df, scratch):
    write(df, [f"{scratch}/a", f"{scratch}/b"], "PARQUET")
    assert spark.read.parquet(f"{scratch}/a").count() == spark.read.parquet(f"{scratch}/b").count() == 5
    spec = SinkSpec.of(f"{scratch}/one", "JSON")
    assert spec.paths == (f"{scratch}/one",)


def test_overwrite_of_source_refused(scratch):
    with pytest.raises(ConfigError):
        SinkSpec.of([f"{scratch}/in/sub"], "JSON", "overwrite", protected=[f"{scratch}/in"])
    SinkSpec.of([f"{scratch}/in/sub"], "JSON", "append", protected=[f"{scratch}/in"])


def test_a_single_file_is_put_together_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(joined, "SLICE", 1000)
    rows = spark.range(0, 3000, 1, 7).select("id", F.repeat(F.lit("\u00e9"), (F.col("id") % 40).cast("int")).alias("text"))
    tasks = []
    monkeypatch.setattr(joined, "_slices", lambda *a, make=joined._slices: tasks.append(make(*a)) or tasks[-1])
    for _ in range(2):
        write(rows, f"{scratch}/one", "JSON", single_file=True)
        assert len(glob.glob(f"{scratch}/one/[!_]*")) == 1 and not glob.glob(f"{scratch}/one/_joined*")
        assert sorted(spark.read.json(f"{scratch}/one").select("id", "text").collect()) == sorted(rows.collect())
    assert all(t.rdd.getNumPartitions() > 50 for t in tasks) and len(tasks) == 2


def test_single_file_and_options(spark, df, scratch):
    write(df.repartition(4), f"{scratch}/s", "JSON", single_file=True, options={"compression": "gzip"})
    parts = glob.glob(f"{scratch}/s/part-*")
    assert len(parts) == 1 and parts[0].endswith(".gz")
    with gzip.open(parts[0], "rt") as fh:
        assert len([line for line in fh if line.strip()]) == 5
    write(df.drop("errors"), f"{scratch}/pipe", "CSV", options={"sep": "|"})
    first = sorted(glob.glob(f"{scratch}/pipe/part-*.csv"))[0]
    with open(first) as fh:
        assert fh.readline().strip() == "id|text|price"


def test_delta_without_connector_fails_clearly(spark, df, scratch):
    with pytest.raises(ConfigError, match="DELTA"):
        write(df, f"{scratch}/d", "DELTA")
    assert not os.path.exists(f"{scratch}/d") or not glob.glob(f"{scratch}/d/part-*")
    with pytest.raises(ConfigError, match="DELTA"):
        read_source(spark, f"{scratch}/d", "DELTA")


def test_unsupported_format():
    with pytest.raises(ConfigError):
        SinkSpec.of(["/x"], "XML")


def test_json_source_infers_and_keeps_corrupt_lines(spark, scratch):
    os.makedirs(f"{scratch}/landed")
    with open(f"{scratch}/landed/a.jsonl", "w") as fh:
        fh.write('{"policy_number": "1", "driver_age": 30}\n{"policy_number": "2"}\n{broken\n')
    with open(f"{scratch}/landed/b.jsonl", "w") as fh:
        fh.write('{"policy_number": "3", "driver_age": "n/a"}\n')
    df = read_source(spark, f"{scratch}/landed")
    assert df.columns == ["_corrupt_record", "driver_age", "policy_number"]
    assert df.count() == 4
    rows = df.collect()
    assert sum(r["_corrupt_record"] is not None for r in rows) == 1


@pytest.mark.parametrize("fmt", ["JSON", "CSV"])
def test_files_of_a_target_size(spark, scratch, fmt):
    # Made-up remarks: a few are a hundred times as long, and all of these stand in one part of the input.
    rows = spark.range(40_000, numPartitions=7).selectExpr(
        "id", "repeat('é', IF(id > 39000, 2000, 20)) AS remarks", "map('k', id) AS errors")
    write(rows, f"{scratch}/sized", fmt, file_bytes=500_000)
    sizes = [os.path.getsize(p) for p in glob.glob(f"{scratch}/sized/part-*")]
    assert len(sizes) > 8 and all(400_000 <= s <= 600_000 for s in sizes), sizes
    assert read_source(spark, f"{scratch}/sized", fmt).count() == 40_000


def test_file_size_of_empty_and_refused_outputs(spark, scratch):
    write(spark.range(0), f"{scratch}/none", "JSON", file_bytes=1000)
    assert read_source(spark, f"{scratch}/none", "JSON", schema="id long").count() == 0
    for bad in ({"fmt": "PARQUET", "file_bytes": 1000}, {"file_bytes": 0}, {"file_bytes": 9, "single_file": True}):
        with pytest.raises(ConfigError, match="file size"):
            SinkSpec.of("x", **bad)
