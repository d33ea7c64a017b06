"""URL filters: allow and block rules on hosts and path prefixes, joined by a sorted sweep.

A host with its labels reversed (``www.example.com`` -> ``com.example.www.``)
starts with the reversed host of every rule that covers it, so a rule covers
one interval of the sorted addresses. Addresses and rules are dealt into key
ranges, a rule to each range that its interval touches. In each range one pass
over the sorted rows keeps the rules whose intervals are open on a stack.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import shuffle_partitions
from tollgate.llm.ordered import split_points, with_range

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_ALL = "\U0010ffff"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``, both empty if it is null or has no ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _reversed(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterator[pd.DataFrame], default: str) -> Iterator[pd.DataFrame]:
    """Judge the addresses of one sorted range. Each entry of ``open_rules`` is a
    reversed host with its rules by path, inside the entry before it."""
    open_rules: list[tuple[str, dict[str, tuple[str, str]]]] = []
    for batch in batches:
        rows, rules, verdicts = [], [], []
        columns = (batch[c] for c in ("sort_key", "is_url", "path", "rule", "verdict"))
        for i, (key, is_url, path, rule, verdict) in enumerate(zip(*columns, strict=True)):
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if not is_url:
                if not open_rules or open_rules[-1][0] != key:
                    open_rules.append((key, {}))
                # Of two rules for the same host and path, the one that blocks counts.
                if open_rules[-1][1].get(path, ("", "allow"))[1] == "allow":
                    open_rules[-1][1][path] = (rule, verdict)
                continue
            best = None
            for _, by_path in open_rules:
                for size in {len(p) for p in by_path}:
                    found = by_path.get(path[:size])
                    if found and len(path) >= size and (best is None or len(found[0]) >= len(best[0])):
                        best = found
            rows.append(i)
            rules.append(best[0] if best else None)
            verdicts.append(best[1] if best else default)
        if rows:
            out = batch.iloc[rows][["id", "url", "host", "path"]]
            yield out.assign(rule=rules, verdict=verdicts)


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """Every row of ``pages`` with host, path, the ``rule`` that decides it and its ``verdict``.

    ``rules`` has host, path (starting with ``/``) and verdict (``allow`` or
    ``block``). A rule fits its host and all subdomains where the address's path
    starts with the rule's; the longest rule (host and path together) decides,
    and ``default`` where none fits. Null addresses have an empty host and path
    and fit no rule. Repeated rows are each judged; other columns are left out.
    """
    host, path = host_and_path(F.col(url_column))
    urls = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"), path.alias("path")
    ).withColumn("sort_key", _reversed(F.col("host")))
    # Within a host, addresses are dealt by path and row, so a large host or a repeated address spans ranges.
    place = F.concat("sort_key", F.col("path"), F.lit(" "), F.hex(F.xxhash64("id")))
    splits = split_points(urls, place, 2 * shuffle_partitions(pages.sparkSession))
    urls = with_range(urls, place, splits, "range").withColumns({
        "is_url": F.lit(True), "rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")
    })
    spread = rules.filter("host != '' AND path IS NOT NULL AND verdict IS NOT NULL").select(
        F.lit(None).cast(urls.schema["id"].dataType).alias("id"),
        F.lit(None).cast("string").alias("url"),
        "host", "path", _reversed(F.col("host")).alias("sort_key"),
        F.lit(False).alias("is_url"), F.concat("host", "path").alias("rule"), "verdict",
    )
    spread = with_range(spread, F.col("sort_key"), splits, "first")
    spread = with_range(spread, F.concat("sort_key", F.lit(AFTER_ALL)), splits, "last")
    spread = spread.withColumn("range", F.explode(F.sequence("first", "last"))).drop("first", "last")
    rows = urls.unionByName(spread).repartitionById(len(splits) + 1, F.col("range").cast("int"))
    id_type = urls.schema["id"].dataType.simpleString()
    judged = rows.sortWithinPartitions("sort_key", "is_url").mapInPandas(
        lambda batches: _sweep(batches, default),
        f"id {id_type}, url string, host string, path string, rule string, verdict string",
    )
    return judged.withColumnRenamed("id", id_column).withColumnRenamed("url", url_column)
