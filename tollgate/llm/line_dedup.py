"""Line dedup by distinct-site spread: lines that many sites share are boilerplate.

Each line is known by a 128-bit hash. One HyperLogLog sketch of sites per line
hash merges by aggregation, so a line's spread costs a few bytes per task
however often it occurs. Only lines whose estimate is too close to the
threshold to call are counted exactly. Boilerplate stays at its first place in
the corpus and goes everywhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.workspace import settle


#: Sketches have 2^LOG_SIZE registers: a standard error of 1.6%.
LOG_SIZE = 12
#: Estimates this near the threshold, as a share of it, are checked: over three standard errors.
MARGIN = 0.05
#: A line without a gap is one word if it is shorter than this; longer ones are sentences
#: of scripts that don't part words, or addresses.
LONG_WORD = 20
#: Single words coincide by chance more often, so they need this many times as many sites.
WORD_SITES = 4


def _lines(docs: DataFrame, site: str, sites: int) -> DataFrame:
    """One row per line that isn't blank: its document, place, site and hash, and
    how many sites (``needed``) make it boilerplate."""
    key = [F.col("doc_id"), F.xxhash64("text").alias("text_hash"), F.coalesce(site, F.lit("")).alias("site")]
    lines = docs.select(*key, F.posexplode(F.split("text", "\n")).alias("at", "line"))
    one_word = (F.char_length("line") < LONG_WORD) & ~F.col("line").rlike(r"(?U)\S\s+\S")
    return lines.filter(F.col("line").rlike(r"(?U)\S")).select(
        "doc_id", "text_hash", "at", F.concat(F.lit("s"), "site").alias("site"),
        F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"),
        F.when(one_word, WORD_SITES * sites).otherwise(sites).alias("needed"),
    )


def widespread_lines(lines: DataFrame, sites: int | Column) -> DataFrame:
    """(h1, h2, first) of the lines found on at least ``sites`` distinct sites, a
    number or a column with the same number wherever a line occurs; ``first`` is
    the smallest (doc_id, text_hash, at) that has the line."""
    spread = lines.groupBy("h1", "h2").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_SIZE))).alias("estimate"),
        F.min(F.struct("doc_id", "text_hash", "at")).alias("first"),
        F.count("*").alias("n"),
        F.max(F.lit(sites)).alias("least"),
    )
    least = F.col("least")
    margin = F.greatest(F.lit(1.0), MARGIN * least)
    # Written out: these few lines are joined with all lines, and Spark can split such a join where one line is very common.
    spread = settle(spread.filter((F.col("n") >= least) & (F.col("estimate") >= least - margin)))
    near = spread.filter(F.col("estimate") <= least + margin)
    exact = (
        lines.join(near.select("h1", "h2"), ["h1", "h2"], "left_semi")
        .groupBy("h1", "h2", "site").agg(F.lit(1).alias("one"))
        .groupBy("h1", "h2").agg(F.count("*").alias("exact"))
    )
    sure = spread.filter(F.col("estimate") > least + margin).select("h1", "h2", "first")
    counted = near.join(exact, ["h1", "h2"]).filter(F.col("exact") >= least)
    return sure.unionByName(counted.select("h1", "h2", "first"))


def drop_shared_lines(docs: DataFrame, site: str = "source", sites: int = 5) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, plus ``n_lines_cut``.

    A line is boilerplate if at least ``sites`` distinct values of column
    ``site`` have it. Lines of a single word need ``WORD_SITES`` times as many.
    Blank lines stay. The first place of a line (smallest doc_id) keeps it, as do
    exact repeats of that row. All rows stay, with an empty text if every line
    went; null texts stay null. Rows without a site count as one site. Other
    columns are untouched.
    """
    lines = _lines(docs, site, sites)
    wide = settle(widespread_lines(lines, F.col("needed")))
    cut = (
        lines.join(wide, ["h1", "h2"])
        .filter(~F.struct("doc_id", "text_hash", "at").eqNullSafe(F.col("first")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("at").alias("cut"))
    )
    cut = cut.select(F.col("doc_id").alias("_cut_id"), F.col("text_hash").alias("_cut_hash"), F.col("cut").alias("_cut_at"))
    same = docs["doc_id"].eqNullSafe(F.col("_cut_id")) & (F.xxhash64(docs["text"]) == F.col("_cut_hash"))
    at = F.col("_cut_at")
    left = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda _, i: ~F.array_contains(at, i)), "\n")
    text = F.when(at.isNull(), docs["text"]).otherwise(left).alias("text")
    return docs.join(cut, same, "left").select(
        *[text if c == "text" else docs[c] for c in docs.columns if c != "n_lines_cut"],
        F.coalesce(F.size(at), F.lit(0)).alias("n_lines_cut"),
    )
