"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.transform(F.array(value), body).getItem(0)


def row_key() -> list[Column]:
    """Two hashes, ``key_1`` and ``key_2``, that stand for a row's doc_id and text:
    128 bits to join on where ids may repeat or be missing."""
    return [F.xxhash64("doc_id", "text").alias("key_1"), F.xxhash64(F.lit(1), "doc_id", "text").alias("key_2")]


KEY = ["key_1", "key_2"]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def hash_share(rows: int, wanted: int, *by: Column) -> Column:
    """Whether a row is one of about ``wanted`` out of ``rows``: those with small hashes of ``by``.

    Each task decides for its own rows, so what reaches the driver doesn't grow with the number of tasks."""
    return F.pmod(F.xxhash64(*by), F.lit(2**32)) < int(2**32 * min(1.0, wanted / max(1, rows)))


#: Called once in a task; gives the function that counts the tokens of texts, none in null ones.
Counting = Callable[[], Callable[[list[str | None]], list[int]]]

#: Characters of text that Python works on at a time, so that its memory doesn't depend on a batch's size.
CHARS = 2**20


def in_parts(texts: list[str], chars: int = CHARS) -> Iterator[list[str]]:
    """``texts`` in order, in lists of up to ``chars`` characters and one more text."""
    before = [0, *accumulate(map(len, texts))]
    begin = 0
    for i in range(1, len(texts) + 1):
        if i == len(texts) or before[i] // chars != before[begin] // chars:
            yield texts[begin:i]
            begin = i


def computed(
    df: DataFrame, keep: list[str], new: str, compute: Callable[[], Callable[[pa.RecordBatch], list]]
) -> DataFrame:
    """Columns ``keep`` of ``df`` unchanged, then the columns ``new`` (a DDL list)
    that Python computes batch by batch.

    ``compute`` is called once per task and returns the function that turns a
    batch into one sequence of values per new column."""
    added = StructType.fromDDL(new)
    types = [to_arrow_type(f.dataType) for f in added]
    names = [*keep, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values_of = compute()
        for batch in batches:
            values = [pa.array(v, t) for v, t in zip(values_of(batch), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *values], names)

    return df.mapInArrow(run, StructType([df.schema[c] for c in keep] + added.fields))
