"""JSON folders that keep growing: the schema of all files, inferred from the new ones alone.

Spark infers a JSON schema by reading every file. Here each run reads only files that no
run before it has seen, and keeps what it learnt as one small example record. Inferring
over the examples then merges their types just as Spark would merge those of the files.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tollgate.errors import ConfigError
from tollgate.sources.readers import read_parquet_or_empty, read_source

_SEEN = T.StructType().add("path", T.StringType()).add("modificationTime", T.TimestampType()).add("length", T.LongType())
_VALUES = {T.LongType: 1, T.DoubleType: 0.5, T.StringType: "a", T.BooleanType: True}


def _example(kind: T.DataType, filled: T.DataType | None):
    """A value from which Spark infers ``kind``. ``filled`` is the same type without its
    fields that are always null: these stay null, so that other files decide their types."""
    if isinstance(kind, T.StructType):
        known = {f.name: f.dataType for f in filled.fields} if filled else {}
        return {f.name: _example(f.dataType, known.get(f.name)) for f in kind.fields}
    if isinstance(kind, T.ArrayType):
        return [_example(kind.elementType, filled.elementType if filled else None)]
    if filled is None:
        return None
    if isinstance(kind, T.DecimalType) and kind.scale == 0:  # whole numbers beyond 64 bits
        return 10 ** (kind.precision - 1)
    if type(kind) not in _VALUES:
        raise ConfigError(f"Can't keep the inferred type {kind.simpleString()}; declare a schema instead")
    return _VALUES[type(kind)]


def grown_schema(spark: SparkSession, path: str, store: str, options: Mapping[str, object] | None = None) -> T.StructType:
    """The schema that Spark would infer from all JSON files in ``path``, reading only new or changed ones.

    The folder ``store`` keeps the files seen and what they taught. A run that stops midway
    leaves files unseen, and the next one reads them again. Types of files since removed
    or rewritten stay in the schema. A field that holds nothing but ``{}`` in a run's new
    files is not remembered from them, as Spark itself leaves it out."""
    options = dict(options or {})
    lookup = {k: v for k, v in options.items() if k in ("recursiveFileLookup", "pathGlobFilter")}
    files = spark.read.format("binaryFile").options(**lookup).load(path).select(*_SEEN.names)
    new = files.join(read_parquet_or_empty(spark, f"{store}/files", _SEEN), _SEEN.names, "left_anti").collect()
    if new:
        paths = [f["path"] for f in new]
        every = read_source(spark, paths, "JSON", options).schema
        filled = read_source(spark, paths, "JSON", {**options, "dropFieldIfAllNull": True}).schema
        example = json.dumps(_example(every, filled))
        spark.createDataFrame([(example,)], "value string").coalesce(1).write.mode("append").text(f"{store}/examples")
        spark.createDataFrame(new, _SEEN).coalesce(1).write.mode("append").parquet(f"{store}/files")
    return spark.read.json(f"{store}/examples").schema


def read_growing_json(
    spark: SparkSession, path: str, store: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """All JSON files in ``path`` as one table with their :func:`grown_schema`."""
    return read_source(spark, path, "JSON", options, grown_schema(spark, path, store, options))
