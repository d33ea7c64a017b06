"""Toxicity scores by gradient-boosted trees over dense features, with isotonic calibration.

The features are densities: words of an insult lexicon, how many of them stand
near a word for "you", capitals, exclamation marks and obfuscated words. To a
short list of common English insults, fitting adds words and word beginnings that mark toxic
texts in the labelled rows, so other languages are covered where labels are.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nsmallest
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import computed
from tollgate.llm.features import held_out, labelled_sample
from tollgate.workspace import settle

#: Labelled rows that the model is fitted on, at most.
SAMPLE_ROWS = 12_000
#: A learnt term is in this share of toxic texts at least, and so many times as frequent there as elsewhere.
LEAST_SHARE, LEAST_RATIO = 0.01, 12.0
#: Texts with so many smallest word hashes in common are near copies; unrelated ones share a few at most.
KIND_WORDS = 8
STEM = 5
NEAR = 5

INSULTS = frozenset(
    "bastard bitch clown coward creep disgusting dumb dumbass filth freak garbage idiot idiots imbecile jerk "
    "loser losers moron morons pathetic pig scum shithead stupid trash ugly vermin worthless".split()
)
YOU = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted vosotros".split())
WORD = re.compile(r"[^\W_]+")
#: Letters with digits or signs between them, as in "id1ot" or "st*pid".
OBFUSCATED = re.compile(r"[^\W\d_][0-9@$*!]+[^\W\d_]")


def features(text: str | None, learnt: frozenset[str]) -> list[float]:
    """The dense features of one text; all finite, also for empty texts."""
    text = text or ""
    words = WORD.findall(text.lower())
    found = [i for i, w in enumerate(words) if w in INSULTS or w in learnt]
    stems = sum(w[:STEM] + "*" in learnt for w in words)
    you = [i for i, w in enumerate(words) if w in YOU] if found else []
    near = sum(bisect_left(you, i - NEAR) < bisect_right(you, i + NEAR) for i in found)
    n, chars = len(words) + 10.0, len(text) + 50.0
    upper = sum(map(str.isupper, text)) if not text.islower() else 0
    return [
        len(found) / n,
        float(len({words[i] for i in found})),
        float(sum(words[i] in INSULTS for i in found)),
        stems / n,
        float(stems),
        near / n,
        upper / chars,
        text.count("!") / chars,
        len(OBFUSCATED.findall(text)) / n,
        np.log(n),
    ]


@dataclass
class BoostedTrees:
    """Trees of ``DEPTH`` levels on binned features; a level tests one feature, the same for all its nodes."""

    edges: list[np.ndarray]
    trees: list[tuple[list[tuple[int, int]], np.ndarray]]
    DEPTH = 3

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray, rounds: int = 60, rate: float = 0.2) -> BoostedTrees:
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, 64))[:-1]) for c in x.T]
        model = BoostedTrees(edges, [])
        bins, margin = model.binned(x), np.zeros(len(y))
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-margin))
            gradient, weight = y - p, p * (1 - p)
            leaf, tests = np.zeros(len(y), int), []
            for _ in range(BoostedTrees.DEPTH):
                best = (-np.inf, 0, 0)
                for f, own in enumerate(edges):
                    shape = (leaf.max() + 1, len(own) + 1)
                    cell = leaf * shape[1] + bins[:, f]
                    g, h = (np.bincount(cell, v, shape[0] * shape[1]).reshape(shape).cumsum(axis=1) for v in (gradient, weight))
                    gain = (g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1)).sum(axis=0)[:-1]
                    if len(gain) and gain.max() > best[0]:
                        best = (gain.max(), f, int(gain.argmax()))
                tests.append(best[1:])
                leaf = leaf * 2 + (bins[:, best[1]] > best[2])
            size = 2**BoostedTrees.DEPTH
            values = rate * np.bincount(leaf, gradient, size) / (np.bincount(leaf, weight, size) + 1)
            model.trees.append((tests, values))
            margin += values[leaf]
        return model

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, x.T, strict=True)])

    def margin(self, x: np.ndarray) -> np.ndarray:
        bins, out = self.binned(x), np.zeros(len(x))
        for tests, values in self.trees:
            leaf = np.zeros(len(x), int)
            for f, cut in tests:
                leaf = leaf * 2 + (bins[:, f] > cut)
            out += values[leaf]
        return out


def isotonic(margin: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Increasing probabilities at increasing margins: neighbours out of order are
    pooled, and each pool gives the points where it begins and ends."""
    pools: list[tuple[float, float, float, float]] = []  # mean label, rows, first and last margin
    steps, at = np.unique(margin, return_inverse=True)
    rows = np.bincount(at)
    for m, label, n in zip(steps, np.bincount(at, y) / rows, rows, strict=True):
        pools.append((label, n, m, m))
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            n = a[1] + b[1]
            pools.append(((a[0] * a[1] + b[0] * b[1]) / n, n, a[2], b[3]))
    return np.array([m for p in pools for m in p[2:]]), np.repeat([p[0] for p in pools], 2)


@dataclass
class ToxicityModel:
    learnt: frozenset[str]
    trees: BoostedTrees
    steps: tuple[np.ndarray, np.ndarray]

    def score(self, texts: pd.Series) -> np.ndarray:
        x = np.array([features(t, self.learnt) for t in texts])
        return np.interp(self.trees.margin(x), *self.steps)


def learnt_terms(sample: DataFrame) -> frozenset[str]:
    """Words, and word beginnings with a ``*``, that mark toxic texts of ``sample`` (text, label)."""

    def terms(batch: pa.RecordBatch) -> list:
        words = [set(WORD.findall((t or "").lower())) for t in batch["text"].to_pylist()]
        stems = [{w[:STEM] + "*" for w in own if len(w) > STEM} for own in words]
        # Near copies mostly have the same words of smallest hash; one of them speaks for all.
        kinds = [nsmallest(KIND_WORDS, (crc32(w.encode()) for w in own)) for own in words]
        return [kinds, [list(w | s) for w, s in zip(words, stems, strict=True)]]

    texts = computed(sample.select("label", "text"), ["label"], "kind array<long>, terms array<string>", lambda: terms)
    texts = settle(texts.dropDuplicates(["label", "kind"]))
    terms_of = texts.select("label", F.explode("terms").alias("term"))
    sizes = dict(texts.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counted = terms_of.groupBy("term").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
    ratio = (F.col("t") / (toxic + 1)) / ((F.col("c") + 0.5) / (clean + 1))
    chosen = counted.filter((F.col("t") >= max(3, LEAST_SHARE * toxic)) & (ratio >= LEAST_RATIO))
    # At most (words of a text) / LEAST_SHARE terms can be so frequent.
    return frozenset(r["term"] for r in chosen.select("term").collect())


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """The model from at most ``rows`` rows of ``labels`` (doc_id, toxic 0 or 1).

    A quarter of the sample is kept from the trees and calibrates their scores."""
    sample = settle(labelled_sample(docs, labels, "toxic", rows))
    learnt = learnt_terms(sample)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "label": batch["label"], "x": [features(t, learnt) for t in batch["text"]]
            })

    rows = sample.withColumn("doc_id", F.col("doc_id").cast("string"))
    found = rows.mapInPandas(read, "doc_id string, label int, x array<double>").toPandas().sort_values("doc_id")
    x = np.array(found["x"].tolist()).reshape(len(found), len(features("", learnt)))
    y = found["label"].to_numpy(float)
    if not len(y):
        x, y = np.zeros((1, x.shape[1])), np.zeros(1)
    apart = np.arange(len(y)) % 4 == 3 if len(y) > 3 else np.ones(len(y), bool)
    trees = BoostedTrees.fit(x[~apart] if len(y) > 3 else x, y[~apart] if len(y) > 3 else y)
    return ToxicityModel(learnt, trees, isotonic(trees.margin(x[apart]), y[apart]))


def toxicity_scores(docs: DataFrame, labels: DataFrame, parts: int = 3, part: int = 1, flag: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``, fitted without the held-out part's labels.

    ``predicted`` is 1 from a score of ``flag`` on. Only ``text`` is looked at;
    null counts as empty."""
    model = fit_toxicity(docs, labels.filter(~held_out(parts, part)))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts)) if len(texts) else pd.Series(dtype=float)

    scored = docs.select("doc_id", held_out(parts, part).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= flag).cast("int"))
