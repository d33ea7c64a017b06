"""Connected components of a link table, as alternating star joins.

Links are rewired towards the smallest node in reach, first from each node's
larger neighbours, then from its smaller ones, until nothing changes. Every
round is written to the shared checkpoint folder; no links reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.workspace import settle


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node with a link: ``root`` is the smallest node that links lead to.

    Nodes are of any ordered type. Repeated links, either direction and links
    of a node to itself are allowed; a node with only such a link is left out."""
    links = settle(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).filter("node != root").distinct()
    )
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("m")).withColumn("m", F.least("m", "node"))
        large = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("m").alias("root"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("root").alias("m"))
        small = large.join(least, "node").filter("root != m").select(F.col("root").alias("node"), F.col("m").alias("root"))
        links = settle(small.unionByName(least.withColumnRenamed("m", "root")).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("root").alias("node"), "root").distinct()
    return links.unionByName(roots)
