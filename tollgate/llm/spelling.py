"""Spelling variants: words that differ in one letter, found by a dictionary of trie-node pairs.

Every prefix of a word is a node of the forward trie, every suffix one of the
reversed trie; a node's number is a 64-bit hash of its text. A word with one
letter left out is a pair of such nodes, and so is a word cut in two. Words
that share a pair across a letter left out in both differ by a replacement; a
word cut in two matches a longer one across the letter it lacks.

A pair and the letter between its nodes make up one word, so a pair holds no
more words than the alphabet has letters, however large the vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.workspace import settle


#: A-Z, a-z and U+00C0 to U+00FF, in UTF-8.
LETTERS = re.compile(rb"(?:[A-Za-z]|\xC3[\x80-\xBF])+")
#: Distinct words that a task counts before it passes the counts on.
HELD = 200_000
SHORTEST = 7
LEAST = 2
#: A form occurs at least this many times as often as its variant.
OFTENER = 10


def _thinned(run: bytes, start: int, every: int) -> str:
    """``run``, or without one letter if its checksum, going on from ``start``, is a multiple of ``every``."""
    h = crc32(run, start)
    word = run.decode()
    if h % every:
        return word
    at = h % len(word)
    return word[:at] + word[at + 1 :]


def word_counts(docs: DataFrame, every: int | None = None, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """(word, n) of the runs of letters in ``docs`` (doc_id, text), A-Z in lower case, that have
    ``shortest`` letters and occur ``least`` times.

    With ``every``, one letter goes from about one in so many (document, run) pairs, chosen by a checksum:
    misspellings whose right forms are known. Null texts have no words; a null doc_id counts as an empty one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            kept = {w: n for w, n in held.items() if len(w) >= shortest}
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                runs = Counter(r for r in LETTERS.findall((text or "").encode().lower()) if len(r) >= shortest)
                start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for run, n in runs.items():
                    held[_thinned(run, start, every) if every else run.decode()] += n
                if len(held) > HELD:
                    yield counted()
        yield counted()

    found = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best_n, best) of each of ``words`` (word, n; distinct) that has near words: how many
    differ from it by one inserted, deleted or replaced letter, and the one that occurs
    most often, of several the first in code-point order."""
    size, at = F.char_length("word"), F.col("at")

    def node(text):
        return F.xxhash64(text)

    before = F.substring("word", F.lit(1), at)
    # In a run of equal letters only the first may be the one too many, so that each pair is found once.
    first = (at == 0) | (F.substring("word", at, F.lit(1)) != F.substring("word", at + 1, F.lit(1)))
    left_out = words.withColumn("at", F.explode(F.sequence(F.lit(0), size - 1))).select(
        node(before).alias("prefix"), node(F.substring("word", at + 2, size)).alias("suffix"),
        "word", "n", first.alias("longer"), F.lit(False).alias("shorter"),
    )
    cut = words.withColumn("at", F.explode(F.sequence(F.lit(0), size))).select(
        node(before).alias("prefix"), node(F.substring("word", at + 1, size)).alias("suffix"),
        "word", "n", F.lit(False).alias("longer"), F.lit(True).alias("shorter"),
    )
    # Negative counts, so that the smallest entry is the most frequent word, then the first one.
    entry = F.struct((-F.col("n")).alias("n"), "word", "longer", "shorter")
    pairs = left_out.unionByName(cut).groupBy("prefix", "suffix").agg(F.sort_array(F.collect_list(entry)).alias("all"))
    pairs = pairs.filter(F.size("all") > 1)

    def others(x):
        """Entries near ``x``: one is cut and the other has a letter too many, or both lack the letter between."""
        def near(y):
            return F.when(x["shorter"], y["longer"]).when(y["shorter"], x["longer"]).otherwise(x["word"] != y["word"])

        return F.filter("all", near)

    found = pairs.select(F.explode(F.transform("all", lambda x: F.struct(x["word"].alias("word"), others(x).alias("near"))))).select("col.*")
    found = found.filter(F.size("near") > 0).select("word", F.size("near").alias("k"), F.col("near")[0].alias("first"))
    best = F.min(F.struct("first.n", "first.word"))
    return found.groupBy("word").agg(F.sum("k").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("best_n"), F.col("best.word").alias("best")
    )


def with_roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of ``forms`` (word, form) lead in the end.

    Each step doubles the distance. A form is ten times as frequent as its variant, so there are few steps."""
    roots = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = settle(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = joined.select("word", "root")
        if not joined.filter("moved").limit(1).count():
            return roots


def spelling_variants(docs: DataFrame, every: int | None = None, oftener: int = OFTENER) -> DataFrame:
    """word, form, root, n, n_near and form_n of the words of ``docs`` (doc_id, text) as ``word_counts`` gives them.

    ``form`` is the word's most frequent near word if it occurs ``oftener`` times as often, ``root`` where forms lead in the end
    (the word itself if it has none). Words without near words have ``n_near`` 0; an empty table has no words."""
    words = settle(word_counts(docs, every))
    near = near_words(words)
    is_form = F.col("best_n") >= oftener * F.col("n")
    found = settle(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n"),
    ))
    roots = with_roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
