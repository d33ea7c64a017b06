"""Tables that are replaced as a whole: readers see the new release or the one before it, never parts of both.

Each release is a Parquet folder of its own. A row in the ``releases`` table, written
last, makes it the current one, so no file moves and a run that fails changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.errors import ConfigError
from tollgate.sources.readers import read_parquet_or_empty

_RELEASES = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("columns", T.StringType()),  # the schema as JSON: folder names don't tell the types of their values
        T.StructField("released_at", T.TimestampType()),
    ]
)


def releases(spark: SparkSession, path: str) -> DataFrame:
    """(number, folder, columns, released_at) of every release of the table at ``path``.

    Releases stay readable until someone removes their folders; nothing but the
    newest one is needed by readers that start now."""
    return read_parquet_or_empty(spark, f"{path}/releases", _RELEASES)


def _find(spark: SparkSession, path: str, number: int | None = None) -> Row | None:
    """The entry of the release, by default the newest. Of two that were
    made at once and share a number, all readers take the same."""
    wanted = releases(spark, path).filter(F.lit(True) if number is None else F.col("number") == number)
    return wanted.agg(F.max(F.struct("number", "folder", "columns")).alias("r")).first()["r"]


def release(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``rows`` as the next release of the table at ``path``; returns its number.

    ``rows`` may come from an earlier release of the same table. Outputs that must
    change together, such as accepted and rejected rows, belong into one release,
    parted by a column: they take one pass to write, and readers of one skip the other."""
    spark = rows.sparkSession
    last = _find(spark, path)
    number = last["number"] + 1 if last else 1
    folder = f"r{number}-{uuid.uuid4().hex[:8]}"
    rows.write.partitionBy(*partition_by).parquet(f"{path}/{folder}")
    entry = (number, folder, rows.schema.json(), datetime.now(UTC))
    spark.createDataFrame([entry], _RELEASES).coalesce(1).write.mode("append").parquet(f"{path}/releases")
    return number


def read_release(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """The newest release of the table at ``path``, or the one with this ``number``."""
    found = _find(spark, path, number)
    if found is None:
        raise ConfigError(f"No release{'' if number is None else f' {number}'} in '{path}'")
    return spark.read.schema(T.StructType.fromJson(json.loads(found["columns"]))).parquet(f"{path}/{found['folder']}")
