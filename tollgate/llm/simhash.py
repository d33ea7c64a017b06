"""SimHash near-duplicates by meeting in the middle.

Two fingerprints within ``RADIUS`` bits of each other lead to a common value if
each may change one bit and the bits of one block are ignored: of up to three
differing bits, one lies in some block and the two sides change one each of the
rest. So every distinct fingerprint emits, for each of ``BLOCKS`` blocks, its
value without the block and all variants with one bit changed. Fingerprints
that share a value are compared in full.

What shares a value is sorted, not collected: a task sees one value's
fingerprints at a time and passes on only as many links as hold them together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tollgate.llm.common import KEY, computed, row_key, shuffle_partitions
from tollgate.operators.linked import components
from tollgate.workspace import settle

RADIUS = 3
BLOCKS = 3
SEED = 42


def simhash(text: str, words: int) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles.

    A-Z are lower-cased; words lie between ASCII white space. A text with fewer
    words than a shingle has one shingle, a text without words gives 0."""
    found = text.encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) > words else [b" ".join(found)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_in = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_simhash(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, key_1, key_2, bits) of each row; ``bits`` is the fingerprint as a signed long."""

    def marks(batch: pa.RecordBatch) -> list:
        bits = np.array([simhash(t.as_py() or "", words) for t in batch["text"]], dtype=np.uint64)
        return [bits.view(np.int64)]

    return computed(docs.select("doc_id", "text", *row_key()), ["doc_id", *KEY], "bits long", lambda: marks)


def _masks() -> np.ndarray:
    """For each block: which bits stay, then the one-bit changes among them."""
    out = []
    for b in range(BLOCKS):
        block = range(64 * b // BLOCKS, 64 * (b + 1) // BLOCKS)
        kept = ~np.uint64(sum(1 << i for i in block))
        out.append((kept, np.array([0] + [1 << i for i in range(64) if i not in block], dtype=np.uint64)))
    return out


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    masks = _masks()
    for batch in batches:
        bits = batch["bits"].to_numpy(zero_copy_only=False).view(np.uint64)
        for kept, changes in masks:
            values = ((bits & kept)[:, None] ^ changes).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(values.view(np.int64)), pa.array(np.repeat(bits, len(changes)).view(np.int64))],
                ["value", "bits"],
            )


def _spanning(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all of ``bits`` which steps of at most RADIUS connect."""
    left, right, todo = [], [], np.unique(bits)
    while len(todo):
        reached, todo = [todo[0]], todo[1:]
        while reached and len(todo):
            at = reached.pop()
            near = np.bitwise_count(todo ^ at) <= RADIUS
            found = todo[near]
            left.append(np.full(len(found), at))
            right.append(found)
            reached.extend(found)
            todo = todo[~near]
    empty = [np.empty(0, np.uint64)]
    return np.concatenate(left or empty), np.concatenate(right or empty)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each value, from rows sorted by value."""

    def of(value: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        start = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
        size = np.diff(np.r_[start, len(value)])
        two = start[size == 2]
        two = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= RADIUS]
        more = [_spanning(bits[s : s + n]) for s, n in zip(start[size > 2], size[size > 2], strict=True)]
        a = np.concatenate([bits[two], *(m[0] for m in more)])
        b = np.concatenate([bits[two + 1], *(m[1] for m in more)])
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    held: list[tuple[np.ndarray, np.ndarray]] = []  # the value that the last batch ended with
    for batch in batches:
        if not len(batch):
            continue
        value = batch["value"].to_numpy(zero_copy_only=False)
        bits = batch["bits"].to_numpy(zero_copy_only=False).view(np.uint64)
        held.append((value, bits))
        if value[-1] == held[0][0][-1] and len(held) > 1:
            continue
        value, bits = (np.concatenate(x) for x in zip(*held, strict=True))
        last = np.searchsorted(value, value[-1])
        if last:
            yield of(value[:last], bits[:last])
        held = [(value[last:], bits[last:])]
    if held:
        yield of(*(np.concatenate(x) for x in zip(*held, strict=True)))


def near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, key_1, key_2, bits, group, component_id) for every row of ``docs`` (doc_id, text).

    Rows link if their fingerprints differ in at most ``RADIUS`` bits. ``group``
    is the smallest fingerprint that links lead to and ``component_id`` the
    smallest doc_id, the row's own included (null if none of them has one). Null
    texts count as empty, and texts without words link like any others. Exact
    copies share a fingerprint and enter the search once."""
    marked = settle(with_simhash(docs, words))
    distinct = settle(marked.groupBy("bits").agg(F.min("doc_id").alias("least_id")))
    parts = 2 * shuffle_partitions(docs.sparkSession)
    variants = distinct.select("bits").repartition(parts).mapInArrow(_variants, "value long, bits long")
    sorted_values = variants.repartition(parts, "value").sortWithinPartitions("value")
    linked = components(sorted_values.mapInArrow(_links, "a long, b long"), "a", "b")
    linked = linked.select(F.col("node").alias("bits"), F.col("root").alias("group"))
    ids = linked.join(distinct, "bits").groupBy("group").agg(F.min("least_id").alias("group_id"))
    # Written out, so that Spark can split the join with all rows where many share a fingerprint.
    groups = settle(distinct.join(linked.join(ids, "group"), "bits", "left").select(
        "bits", F.coalesce("group", "bits").alias("group"), F.coalesce("group_id", "least_id").alias("component_id")
    ))
    return marked.join(groups, "bits").select("doc_id", *KEY, "bits", "group", "component_id")


def keep_one_of_each(docs: DataFrame, words: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest
    doc_id, of several such rows any one. Rows without an id stay only where no row of the group has one."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *KEY)).alias("first")
    kept = near_duplicates(docs, words).groupBy("group").agg(first).select(*[f"first.{k}" for k in KEY])
    keyed = docs.select(F.struct(*docs.columns).alias("row"), *row_key()).join(kept, KEY)
    # Rows that repeat each other have the same key, and lie together after the join.
    alone = F.row_number().over(Window.partitionBy(*KEY).orderBy(*KEY))
    return keyed.withColumn("nth", alone).filter("nth = 1").select("row.*")


def fingerprint_text(bits: str = "bits") -> Column:
    """A fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))
