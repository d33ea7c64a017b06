"""Near-duplicate vectors by lattice hashing.

Each table projects a vector to ``BLOCKS`` times eight random directions and
takes the nearest point of the E8 lattice in every block; together these points
are the vector's cell. A vector also looks into neighbouring cells: for one block
at a time, the lattice points that come next nearest. Vectors that meet in a cell
are compared by cosine.

Equal vectors count as one from the start. What meets in a cell, or belongs to
one group in the end, is compared in blocks of bounded size, so a large group of
near copies is spread over many tasks. Cells yield only as many links as hold
their vectors together; how many links each vector has is counted within the
groups, where both ends of every link are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import computed, shuffle_partitions
from tollgate.operators.linked import components
from tollgate.workspace import settle

COSINE = 0.95
#: With these, 99.6% of the pairs at a cosine of exactly 0.95 meet, and practically all from 0.96 on.
TABLES = 8
NEIGHBOURS = 4
SCALE = 0.8
#: Lattice blocks per cell. Another one makes chance meetings about a thousand times
#: rarer, which pays from some hundred million vectors on; it needs about three times the tables.
BLOCKS = 2
#: Vectors in a block of comparisons; a task holds two blocks at a time.
TOGETHER = 2048


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8: two places of +-1, or all places +-1/2 with an even number of minus signs."""
    whole = [np.eye(8)[i] * s + np.eye(8)[j] * t for i, j in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    half = [np.array(v) for v in product((0.5, -0.5), repeat=8) if sum(x < 0 for x in v) % 2 == 0]
    return np.array(whole + half)


def _even(y: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates and an even sum."""
    near = np.rint(y)
    off = y - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off).argmax(axis=1)[odd]
    near[odd, worst] += np.where(off[odd, worst] < 0, -1, 1)
    return near


def nearest_points(y: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row of ``y``."""
    a, b = _even(y), _even(y - 0.5) + 0.5
    return np.where((((y - a) ** 2).sum(axis=1) <= ((y - b) ** 2).sum(axis=1))[:, None], a, b)


@lru_cache(maxsize=8)
def _directions(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Random projections of vectors of ``size`` numbers, and factors that turn lattice points into one number."""
    random = np.random.default_rng(size)
    factors = random.integers(1, 2**62, (TABLES, BLOCKS, 8), dtype=np.int64) | 1
    return random.normal(size=(TABLES, BLOCKS, size, 8)) * SCALE, factors


def cells(unit: np.ndarray) -> np.ndarray:
    """The cells of each row of ``unit`` (vectors of length 1): per table its own and the neighbouring ones."""
    directions, factors = _directions(unit.shape[1])
    steps = _shortest()
    out = []
    for table in range(TABLES):
        own, moves = np.full(len(unit), table, np.int64), []
        for block in range(BLOCKS):
            y = unit @ directions[table, block]
            point = nearest_points(y)
            own += (2 * point).astype(np.int64) @ factors[table, block]
            nearest = np.argpartition((point - y) @ steps.T, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
            moves.append(((2 * steps).astype(np.int64) @ factors[table, block])[nearest])
        out += [own[:, None], *(own[:, None] + m for m in moves)]
    return np.concatenate(out, axis=1)


def _units(vectors: pa.Array) -> np.ndarray:
    """Vectors of one size, in double precision and divided by their length."""
    x = np.asarray(vectors.flatten()).astype(np.float64).reshape(len(vectors), -1)
    x /= np.abs(x).max(axis=1, keepdims=True)  # else squares of extreme numbers leave the range
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _distinct(rows: DataFrame) -> DataFrame:
    """(node, key_1, key_2, vector, least_id, copies): one row for all equal vectors."""
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable &= F.exists("vector", lambda x: x != 0)
    equal = rows.filter(usable).groupBy("key_1", "key_2").agg(
        F.any_value("vector").alias("vector"), F.min("vec_id").alias("least_id"), F.count("*").alias("copies")
    )
    return settle(equal.withColumn("node", F.monotonically_increasing_id()))


def _meetings(distinct: DataFrame) -> DataFrame:
    """(group, node, vector, copies, members) of the vectors in each cell where several meet; of cells with the same vectors, one."""

    def places(batch: pa.RecordBatch) -> list:
        size = np.asarray(batch["vector"].value_lengths())
        found = np.empty(len(batch), dtype=object)
        for n in np.unique(size):
            at = np.flatnonzero(size == n)
            found[at] = list(cells(_units(batch["vector"].take(pa.array(at)))))
        return [list(found)]

    placed = computed(distinct.select("node", "vector"), ["node"], "cells array<long>", lambda: places)
    placed = settle(placed).select("node", F.explode("cells").alias("cell"))
    shared = placed.groupBy("cell").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("who")).filter("members > 1")
    shared = shared.groupBy("members", "who").agg(F.min("cell").alias("cell")).drop("who")
    met = placed.join(shared, "cell").withColumnRenamed("cell", "group")
    return met.join(distinct.select("node", "vector", "copies"), "node")


def _compared(rows: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """What ``compare`` gives for every two blocks of each group in ``rows`` (group, members, node, vector, copies).

    A group is dealt into blocks of about ``TOGETHER`` vectors, and each block goes
    wherever it meets another or, alone, itself. ``compare`` gets the nodes, copies and unit vectors of
    the rows there, and which of them are in the first block (all if there is one)."""
    blocks = F.ceil(F.col("members") / TOGETHER)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), blocks))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    rows = rows.select(
        "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "vector"
    )
    keys = ["group", "low", "high"]

    def both(found: pa.Table) -> pa.Table:
        column = {c: found[c].to_numpy() for c in ("node", "copies", "block", "low")}
        vectors = found["vector"].combine_chunks()
        return compare(column["node"], column["copies"], _units(vectors), column["block"] == column["low"])

    return rows.repartition(2 * shuffle_partitions(rows.sparkSession), *keys).groupBy(*keys).applyInArrow(both, schema)


def _spanning(least: float) -> Callable:
    """Links that join all vectors which steps of a cosine of ``least`` connect."""

    def compare(node: np.ndarray, copies: np.ndarray, unit: np.ndarray, first: np.ndarray) -> pa.Table:
        left, right, todo = [], [], np.arange(len(node))
        while len(todo):
            reached, todo = [todo[0]], todo[1:]
            while reached and len(todo):
                at = reached.pop()
                near = unit[todo] @ unit[at] >= least
                left += [node[at]] * int(near.sum())
                right += node[todo[near]].tolist()
                reached.extend(todo[near])
                todo = todo[~near]
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    return compare


def _counting(least: float) -> Callable:
    """How many vectors, copies and itself included, each one links with among those it meets here for the first time."""

    def compare(node: np.ndarray, copies: np.ndarray, unit: np.ndarray, first: np.ndarray) -> pa.Table:
        if first.all():
            n = (unit @ unit.T >= least) @ copies
        else:
            linked = unit[first] @ unit[~first].T >= least
            n = np.empty(len(node), np.int64)
            n[first], n[~first] = linked @ copies[~first], copies[first] @ linked
        return pa.table({"node": node, "n": n.astype(np.int64)})

    return compare


def near_duplicate_vectors(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding).

    Rows link at a cosine of ``least`` or more, in double precision. ``n_links`` counts the other
    rows that a row links with, ``component_id`` is the smallest vec_id that links lead to, its own included, and
    ``kept`` tells whether that is the row itself. Vectors that are null, empty, zero or hold
    null or non-finite numbers link with nothing, nor do vectors of different sizes with each other.
    Rows with equal vectors link even if they share a vec_id."""
    rows = vectors.select("vec_id", F.col("embedding").alias("vector"))
    rows = rows.withColumns({"key_1": F.xxhash64("vector"), "key_2": F.xxhash64(F.lit(1), "vector")})
    distinct = _distinct(rows)
    links = _compared(_meetings(distinct), _spanning(least), "a long, b long")
    groups = settle(components(links, "a", "b").select("node", F.col("root").alias("group")))
    members = groups.join(distinct, "node")
    whole = members.groupBy("group").agg(F.count("*").alias("members"), F.min("least_id").alias("component_id"))
    met = members.join(whole, "group").select("group", "members", "node", "vector", "copies")
    counts = _compared(met, _counting(least), "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
    found = distinct.join(groups.join(whole, "group"), "node", "left").join(counts, "node", "left").select(
        "key_1", "key_2", (F.coalesce("n", "copies") - 1).alias("n_links"), F.coalesce("component_id", "least_id").alias("component_id")
    )
    joined = rows.drop("vector").join(found, ["key_1", "key_2"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
