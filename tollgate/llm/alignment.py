"""Alignment of two tokenizers' tokens over the same texts.

Each document is encoded by a byte-level BPE vocabulary (A) and by a piece
vocabulary (B), and every token gets the byte range that it covers. Two tokens
overlap where one of them covers the other's start, so an as-of merge in each
direction finds all overlaps; where both have a token starting, a group begins.
The documents of a batch lie one after the other on one line of positions, which
keeps their tokens apart in the merge.

How common an id pair is decides which links a document's tokens make by habit.
Pair counts come from the whole corpus. The pairs that make up most links, of
which there can only be ``COMMON``, are broadcast; the others are joined.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import computed, in_parts
from tollgate.workspace import settle

#: How byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text that are aligned at a time; each takes some hundred bytes meanwhile.
CHARS = 2**18
#: At most so many pairs are broadcast: each has at least this part of all (document, pair) rows.
COMMON = 2**16
#: An id pair is one number: A's id times this, plus B's id.
SHIFT = 2**32

LINKS = "codes array<long>, times array<int>"


class Aligner:
    """Encodes texts both ways and aligns the tokens.

    ``ranks`` is the content of a rank file (a base64 token and its id per line),
    ``model`` that of a sentencepiece model."""

    def __init__(self, ranks: bytes, model: bytes):
        by_token = {base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines()) if t}
        self.a = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=by_token, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        a_bytes = [b""] * (max(by_token.values()) + 1)
        for token, i in by_token.items():
            a_bytes[i] = token
        byte = re.compile(r"<0x([0-9A-F]{2})>")
        b_bytes = [bytes.fromhex(m[1]) if (m := byte.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.token_bytes = a_bytes, b_bytes
        self.sizes = tuple(np.fromiter(map(len, x), np.int64, len(x)) for x in self.token_bytes)
        # Ids as text behind each separator that can come before them.
        ids = range(max(len(a_bytes), len(b_bytes)))
        self.written = np.array([f"{sign}{i}" for sign in ";,|" for i in ids], dtype=object).reshape(3, -1)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of a space and each text, both ways; none where a side's bytes aren't those of the text."""
        a = [self.a.encode_ordinary(" " + t) for t in texts]
        b = self.b.encode(texts, num_threads=1)  # the model puts the space before the text
        for i, text in enumerate(texts):
            raw = b" " + text.encode()
            if not text or any(b"".join(map(x.__getitem__, y[i])) != raw for x, y in zip(self.token_bytes, (a, b))):
                a[i], b[i] = [], []
        return a, b

    def align(self, texts: list[str]) -> list[tuple]:
        """(n_a, n_b, n_groups, n_links, hash of the groups, codes, times) of each text."""
        tokens = self.encode(texts)
        n = [np.fromiter(map(len, x), np.int64, len(x)) for x in tokens]
        first = [np.r_[0, np.cumsum(x)] for x in n]
        ids = [np.fromiter((i for x in side for i in x), np.int64, f[-1]) for side, f in zip(tokens, first)]
        start = [np.cumsum(size[i]) - size[i] for size, i in zip(self.sizes, ids)]
        a, b = (pd.DataFrame({"start": s, name: np.arange(len(s)), f"{name}_start": s}) for s, name in zip(start, "ab"))
        over_a = pd.merge_asof(a[["start", "a"]], b, on="start")  # the token of B that covers each start in A
        over_b = pd.merge_asof(b[["start", "b"]], a, on="start")
        both_a = (over_a["start"] == over_a["b_start"]).to_numpy()
        both_b = (over_b["start"] == over_b["a_start"]).to_numpy()
        # Tokens that start together find each other in both directions and count once.
        at_a = np.r_[over_a["a"].to_numpy(), over_b["a"].to_numpy()[~both_b]]
        at_b = np.r_[over_a["b"].to_numpy(), over_b["b"].to_numpy()[~both_b]]
        doc = np.repeat(np.arange(len(texts)), n[0])[at_a]
        code = ids[0][at_a] * SHIFT + ids[1][at_b]
        order = np.lexsort((code, doc))
        doc, code = doc[order], code[order]
        new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (code[1:] != code[:-1])][: len(doc)])
        times = np.diff(np.r_[new, len(doc)])
        cut = np.searchsorted(doc[new], np.arange(len(texts) + 1))
        codes = code[new]
        n_links = np.bincount(doc, minlength=len(texts))
        hashes, n_groups = self._groups(ids, first, both_a, both_b)
        return [
            (int(n[0][i]), int(n[1][i]), int(n_groups[i]), int(n_links[i]), hashes[i],
             codes[cut[i] : cut[i + 1]], times[cut[i] : cut[i + 1]].astype(np.int32))
            for i in range(len(texts))
        ]

    def _groups(self, ids: list, first: list, new_a: np.ndarray, new_b: np.ndarray) -> tuple[list[str], np.ndarray]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``, and their number; an empty hash for none."""
        group_a, group_b = np.cumsum(new_a), np.cumsum(new_b)
        starts_a, starts_b = np.flatnonzero(new_a), np.flatnonzero(new_b)
        # A token of A comes after the B tokens of earlier groups, one of B after the A tokens of its own, too.
        place_a = np.arange(len(new_a)) + starts_b[group_a - 1]
        place_b = np.arange(len(new_b)) + np.r_[starts_a, len(new_a)][group_b]
        out = np.empty(len(new_a) + len(new_b), dtype=object)
        out[place_a] = self.written[np.where(new_a, 0, 1), ids[0]]
        out[place_b] = self.written[np.where(new_b, 2, 1), ids[1]]
        ends = first[0] + first[1]
        hashes = [sha256("".join(out[s:e])[1:].encode()).hexdigest() if e > s else "" for s, e in zip(ends[:-1], ends[1:])]
        total = np.r_[0, group_a][first[0]]
        return hashes, np.diff(total)


@lru_cache(maxsize=2)
def _aligner(ranks: bytes, model: bytes) -> Aligner:
    return Aligner(ranks, model)


def token_links(docs: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with its numbers of tokens, groups and links, the groups'
    hash, and its linked id pairs: ``codes`` and how many ``times`` each is linked."""
    with open(rank_file, "rb") as ranks, open(model_file, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((ranks.read(), model.read()))

    def aligned():
        aligner = _aligner(*files.value)

        def align(batch: pa.RecordBatch) -> list:
            texts = [t or "" for t in batch["text"].to_pylist()]
            found = [x for part in in_parts(texts, CHARS) for x in aligner.align(part)]
            return list(zip(*found, strict=True)) or [[]] * 7

        return align

    new = f"n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, {LINKS}"
    return computed(docs.select("doc_id", "text"), ["doc_id"], new, aligned)


def pair_counts(links: DataFrame) -> DataFrame:
    """(code, n, best): in how many rows of ``links`` each id pair is linked, and whether
    no other pair with the same id of A is linked in more."""
    counts = links.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("n"))
    counts = settle(counts.withColumn("a", F.shiftright("code", 32)))
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("code", "n", (F.col("n") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of every row of ``docs``.

    ``n_best`` counts the links whose id pair is linked in more documents than any other
    pair with the same id of A, ties included; ``count_sum`` adds up those numbers of
    documents over all links. Special tokens' strings are plain text. Texts that are null or
    empty, or that one of the vocabularies can't give back byte by byte (such as those with
    the character that stands for a space), have no tokens, zeros and an empty hash.
    Repeated rows count as documents of their own."""
    links = settle(token_links(docs, rank_file, model_file).withColumn("row", F.monotonically_increasing_id()))
    counts = settle(pair_counts(links))
    rows = counts.agg(F.sum("n")).first()[0] or 0
    # Numbers of rows add up to ``rows``, so no more than COMMON pairs can have this share of them.
    is_common = F.col("n") >= max(1.0, rows / COMMON)
    common, rare = F.broadcast(counts.filter(is_common)), counts.filter(~is_common)
    pairs = links.select("row", F.explode(F.arrays_zip("codes", "times")).alias("p")).select("row", "p.codes", "p.times")
    pairs = pairs.withColumnRenamed("codes", "code")
    known = pairs.join(common, "code").unionByName(pairs.join(common, "code", "left_anti").join(rare, "code").select(
        "code", "row", "times", "n", "best"
    ))
    sums = known.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    )
    zero = F.lit(0).cast("long")
    return links.drop("codes", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )
