"""Benchmark decontamination: a prefix-filtered join of shingle sets, then exact checks.

A benchmark item is cut into windows of ``WINDOW`` words. A document can hold a
window only if it holds all of the window's shingles, so one of them is enough
to look for: the rarest in the benchmark. Documents emit only places whose
shingle may be such a one (a bitmap of fixed size tells), with the words around
it. The join's matches are kept if the window fits between the document's ends
at that offset and all of its words agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import KEY, computed, row_key
from tollgate.workspace import settle

WINDOW = 10
SHINGLE = 5
#: Bits of the map of sought shingles, 2 MB in each task whatever the benchmark's size.
FILTER_BITS = 2**24
#: A-Z to lower case; every other ASCII character that is no digit or letter separates words.
WORD_BYTES = bytes(
    b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)
)
FACTORS = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % 2**64 for i in range(SHINGLE)], dtype=np.uint64)

PLACES = "array<struct<size:int,shingle:bigint,at:int,first:int,around:string>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def _shingles(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    one = np.fromiter(map(crc32, words), np.uint64, len(words))
    n = max(0, len(words) - size + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed += one[i : i + n] * FACTORS[i]
    mixed ^= mixed >> np.uint64(29)
    return mixed * np.uint64(0xBF58476D1CE4E5B9)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every item, once for each of its shingles."""
    for batch in batches:
        rows = []
        for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            words = words_of(text)
            for start in range(max(1, len(words) - WINDOW + 1) if words else 0):
                window = words[start : start + WINDOW]
                size = min(SHINGLE, len(window))
                for offset, h in enumerate(_shingles(window, size).view(np.int64)):
                    rows.append((item, b" ".join(window).decode(), len(window), size, int(h), offset))
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        types = [batch.schema.field("item_id").type, pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            ["item_id", "window", "n_window", "size", "shingle", "offset"],
        )


def sought_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, window, n_window, size, shingle, offset): each window of the
    benchmark with its rarest shingle. Items without words have none."""
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    rows = benchmark.select("item_id", "text").mapInArrow(
        _windows, f"item_id {id_type}, window string, n_window int, size int, shingle long, offset int"
    )
    counts = rows.groupBy("size", "shingle").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct("n", "shingle", "offset"))
    return (
        rows.join(counts, ["size", "shingle"])
        .groupBy("item_id", "window", "n_window", "size")
        .agg(rarest.alias("r"))
        .select("item_id", "window", "n_window", "size", "r.shingle", "r.offset")
    )


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text), what it shares with ``benchmark`` (item_id, text).

    Columns: doc_id, key_1, key_2, n_words, n_hit (words inside any occurrence of a
    window), n_items (items with an occurring window), items_sha256 (of their
    ids, sorted as text and joined by commas), contaminated. An item shorter than
    a window is one window; null and empty texts have no words. Repeated items
    count once; an item without an id marks words but is not counted."""
    each = ["size", "shingle", "offset", "window", "n_window"]
    windows = sought_windows(benchmark).groupBy(*each).agg(F.collect_set("item_id").alias("items"))
    windows = settle(windows.withColumn("sought", F.monotonically_increasing_id()))
    # Places in the bitmap, so at most FILTER_BITS numbers reach the driver, by size of shingle.
    bit = F.pmod("shingle", F.lit(FILTER_BITS)).cast("int")
    maps: dict[int, np.ndarray] = {}
    for size, at in windows.select("size", bit.alias("bit")).distinct().toPandas().itertuples(index=False):
        maps.setdefault(size, np.zeros(FILTER_BITS // 8, np.uint8))[at >> 3] |= 1 << (at & 7)
    shared = docs.sparkSession.sparkContext.broadcast(maps)

    def places(words: list[bytes]) -> list[dict]:
        found = []
        for size, bits in shared.value.items():
            if len(words) < size:
                continue
            hashes = _shingles(words, size).view(np.int64)
            low = hashes & (FILTER_BITS - 1)
            for at in np.flatnonzero(bits[low >> 3] >> (low & 7).astype(np.uint8) & 1).tolist():
                first = max(0, at - WINDOW + size)
                around = b" ".join(words[first : at + WINDOW]).decode()
                found.append({"size": size, "shingle": int(hashes[at]), "at": at, "first": first, "around": around})
        return found

    def scan(batch: pa.RecordBatch) -> list:
        texts = [words_of(t.as_py()) for t in batch["text"]]
        return [list(map(len, texts)), list(map(places, texts))]

    read = computed(docs.select("doc_id", "text", *row_key()), ["doc_id", *KEY], f"n_words long, places {PLACES}", lambda: scan)
    read = settle(read.withColumn("row", F.monotonically_increasing_id()))
    begin = F.col("at") - F.col("offset")
    inside = F.slice(F.split("around", " "), begin - F.col("first") + 1, F.col("n_window"))
    # Bounds first: a window that would start before the text or end after it can't be there.
    hits = (
        read.filter(F.size("places") > 0)
        .select("row", "n_words", F.inline("places"))
        .join(windows.drop("items"), ["size", "shingle"])
        .filter((begin >= 0) & (begin + F.col("n_window") <= F.col("n_words")))
        .filter(F.array_join(inside, " ") == F.col("window"))
        .groupBy("row")
        .agg(
            F.collect_set("sought").alias("found"),
            F.collect_set(F.struct(begin.alias("begin"), F.col("n_window").alias("n"))).alias("spans"),
        )
    )
    # A window that many items share is one row in the search; its items follow once per document.
    items = (
        hits.select("row", F.explode("found").alias("sought"))
        .join(windows.select("sought", "items"), "sought")
        .groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    )
    hits = hits.join(items, "row")
    hit_words = F.flatten(F.transform("spans", lambda s: F.sequence(s["begin"], s["begin"] + s["n"] - 1)))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    n_hit = F.coalesce(F.size(F.array_distinct(hit_words)), F.lit(0)).cast("long")
    hits = hits.select("row", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("ids"))
    return read.drop("places").join(hits, "row", "left").select(
        "doc_id",
        *KEY,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("ids", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a window of ``benchmark``."""
    leaks = contamination(docs, benchmark).filter("contaminated").select(*KEY).distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("row"), *row_key())
    return keyed.join(leaks, KEY, "left_anti").select("row.*")
