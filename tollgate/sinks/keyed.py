"""Tables that grow by merging batches, while readers keep the last complete state.

Rows lie in slices by a hash of their key. A merge reads only the slices in which its
batch has keys, and writes only those that it changes, to a folder of its own. A row in
the ``commits`` table, written last, puts them in the place of the earlier slices, so a
stopped merge changes nothing that readers see.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.sources.readers import read_parquet_or_empty
from tollgate.workspace import settle

_SLICE = "slice"
_COMMITS = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("slice_count", T.IntegerType()),
        T.StructField("slices", T.ArrayType(T.IntegerType())),
    ]
)

# Merges new rows into stored ones (None before the first merge).
Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


@dataclass(frozen=True)
class _State:
    """Where the current slices are: at most ``slice_count`` folders."""

    version: int = 0
    slice_count: int = 0
    folders: dict[int, str] = field(default_factory=dict)


def _state(spark: SparkSession, path: str) -> _State:
    commits = read_parquet_or_empty(spark, f"{path}/commits", _COMMITS)
    newest = commits.select("version", "folder", "slice_count", F.explode("slices").alias(_SLICE)).groupBy(_SLICE).agg(
        F.max(F.struct("version", "folder", "slice_count")).alias("c")
    ).select(_SLICE, "c.*").collect()
    if not newest:
        return _State()
    return _State(max(r["version"] for r in newest), newest[0]["slice_count"], {r[_SLICE]: r["folder"] for r in newest})


def _read(spark: SparkSession, path: str, state: _State, slices: Iterable[int]) -> DataFrame | None:
    paths = [f"{path}/{state.folders[s]}/{_SLICE}={s}" for s in sorted(slices) if s in state.folders]
    return spark.read.parquet(*paths) if paths else None


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` after its last complete merge, or None before the first."""
    state = _state(spark, path)
    return _read(spark, path, state, state.folders)


def _slices(rows: DataFrame, of: Column) -> list[int]:
    return [r[0] for r in rows.select(of).distinct().collect()]


def merge_into(path: str, batch: DataFrame, keys: Sequence[str], merge: Merge) -> DataFrame:
    """Merge ``batch`` into the table at ``path``; returns the table as stored.

    ``merge`` must treat each key by itself, and merging rows that are already stored
    must change nothing. The first merge makes as many slices as the session has shuffle
    partitions; later merges keep that number. One merge at a time may run. An empty
    batch leaves the table as it is."""
    spark = batch.sparkSession
    state = _state(spark, path)
    count = state.slice_count or int(spark.conf.get("spark.sql.shuffle.partitions"))
    of_key = F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")
    rows = merge(None, batch)
    if state.folders:
        new = settle(rows)
        stored = _read(spark, path, state, _slices(new, of_key))
        changed = _slices(new.subtract(stored) if stored else new, of_key)
        if not changed:
            return _read(spark, path, state, state.folders)
        rows = merge(_read(spark, path, state, changed), new.filter(of_key.isin(changed)))
    folder = f"v{state.version + 1}-{uuid.uuid4().hex[:8]}"
    # Rebalancing gives a slice few files, and splits a slice too large for one task.
    rows.withColumn(_SLICE, of_key).hint("rebalance", _SLICE).write.partitionBy(_SLICE).parquet(f"{path}/{folder}")
    slices = _slices(read_parquet_or_empty(spark, f"{path}/{folder}", T.StructType().add(_SLICE, T.IntegerType())), F.col(_SLICE))
    if not slices:  # an empty first batch
        return rows
    commit = [(state.version + 1, folder, count, slices)]
    spark.createDataFrame(commit, _COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")
    return read_keyed(spark, path)
