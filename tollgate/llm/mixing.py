"""Mixing documents to target weights of domains they belong to in part.

A softmax classifier, fitted on a table of labelled texts, gives each document a
probability for every domain. Each document then gets a rate, the number of
times to use it, so that the expected tokens of every domain match its target:
least squares over nonnegative rates, by projected gradient steps.

A step needs one number per domain from the whole corpus. A document's rate
follows from its own probabilities and the steps so far, so no rates are stored
or sent while fitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import Counting, computed, hash_share
from tollgate.llm.features import softmax
from tollgate.workspace import settle

#: Labelled rows that the classifier is fitted on, at most.
SAMPLE_ROWS = 10_000
STEPS = 60
MEMBER = ["doc_id", "source", "text_hash"]
#: Largest difference from a target, as a share of all tokens, at which fitting ends.
CLOSE = 1e-4


def profile(text: str | None) -> np.ndarray:
    """Square roots of the shares of each byte value: tells languages and kinds of text apart."""
    counts = np.bincount(np.frombuffer((text or "").encode(), np.uint8), minlength=256)
    return np.sqrt(counts / max(1, counts.sum()))


@dataclass(frozen=True)
class DomainClassifier:
    domains: list[str]
    weights: np.ndarray

    @staticmethod
    def fit(x: np.ndarray, labels: list[str], steps: int = 300, penalty: float = 1e-4) -> DomainClassifier:
        domains = sorted(set(labels))
        y = np.eye(len(domains))[[domains.index(label) for label in labels]]
        x = np.c_[x, np.ones(len(x))]
        w = np.zeros((x.shape[1], len(domains)))
        ahead, t = w, 1.0
        for _ in range(steps):  # accelerated gradient; rows have a squared length of 2 at most
            new = ahead - (x.T @ (softmax(x @ ahead) - y) / len(x) + penalty * ahead)
            t, last = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
            ahead, w = new + (last - 1) / t * (new - w), new
        return DomainClassifier(domains, w)

    def probabilities(self, texts: Iterator[str | None]) -> np.ndarray:
        x = np.array([profile(t) for t in texts]).reshape(-1, 256)
        return softmax(np.c_[x, np.ones(len(x))] @ self.weights)


def fit_domains(labelled: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DomainClassifier:
    """A classifier from at most ``rows`` rows of ``labelled`` (doc_id, text and the
    column ``label``), chosen by a hash of doc_id."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": [profile(t) for t in batch["text"]]})

    found = labelled.filter(F.col(label).isNotNull())
    n = found.count()
    if not n:  # nothing to learn from: one domain without a name
        return DomainClassifier([""], np.zeros((257, 1)))
    # A few less than ``rows``, so that chance doesn't lead beyond it.
    wanted = rows if n <= rows else rows - 4 * int(rows**0.5)
    chosen = found.filter(hash_share(n, wanted, F.col("doc_id"))).select(F.col(label).cast("string").alias("label"), "text")
    sample = chosen.mapInPandas(read, "label string, x array<double>").limit(rows).toPandas()
    return DomainClassifier.fit(np.array(sample["x"].tolist()), sample["label"].tolist())


def _rates(p: np.ndarray, steps: np.ndarray) -> np.ndarray:
    rates = np.ones(len(p))
    for step in steps:
        rates = np.maximum(0.0, rates - p @ step)
    return rates


def word_counting():
    """Counts words between white space as tokens."""
    return lambda texts: [len((t or "").encode().split()) for t in texts]


def _copies(text_hash: Column) -> Column:
    draw = F.pmod(F.xxhash64("doc_id", text_hash), F.lit(2**32)) / 2.0**32
    return F.floor(F.col("rate") + draw).cast("int").alias("copies")


def _members(docs: DataFrame, model: DomainClassifier, counting: Counting) -> DataFrame:
    """(doc_id, source, text_hash, n_tokens, p) of every row, written once for all steps."""

    def reading():
        count = counting()

        def read(batch: pa.RecordBatch) -> list:
            texts = batch["text"].to_pylist()
            return [count(texts), list(model.probabilities(texts))]

        return read

    rows = docs.select("doc_id", F.col("source").cast("string"), "text", F.xxhash64("text").alias("text_hash"))
    return settle(computed(rows, MEMBER, "n_tokens long, p array<double>", reading))


def _fit_steps(members: DataFrame, model: DomainClassifier, targets: dict[str, float]) -> np.ndarray:
    """The steps that lead from rates of 1 to those that meet ``targets``."""
    k = len(model.domains)

    def totals(steps: np.ndarray) -> np.ndarray:
        """Expected tokens of each domain at the rates after ``steps``."""

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(k)
            for batch in batches:
                p = np.array(batch["p"].tolist()).reshape(-1, k)
                total += (_rates(p, steps) * batch["n_tokens"].to_numpy()) @ p
            yield pd.DataFrame({"domain": range(k), "tokens": total})

        sums = members.select("n_tokens", "p").mapInPandas(add, "domain int, tokens double")
        found = dict(sums.groupBy("domain").agg(F.sum("tokens")).collect())
        return np.array([found.get(i, 0.0) for i in range(k)])

    steps = np.zeros((0, k))
    at = mass = totals(steps)
    weights = np.array([max(0.0, targets.get(d, 0.0)) for d in model.domains]) * (mass > 0)
    wanted = mass.sum() * weights / (weights.sum() or 1.0)
    for _ in range(STEPS if weights.any() else 0):
        if np.abs(at - wanted).max() <= CLOSE * max(1.0, mass.sum()):
            break
        # Scaled by each domain's tokens, the problem's curvature is at most 1, and so is the step.
        steps = np.vstack([steps, (at - wanted) / np.maximum(mass, 1e-9)])
        at = totals(steps)
    return steps


def mix_to_targets(
    docs: DataFrame, model: DomainClassifier, targets: dict[str, float], counting: Counting = word_counting
) -> DataFrame:
    """(doc_id, source, n_tokens, domain, probabilities, rate, copies) for every row of ``docs``.

    ``targets`` gives domains their weights in the mix, in any unit; a domain
    that it leaves out gets 0. The corpus keeps its number of tokens, which
    ``counting`` counts: words, or those of a tokenizer (``token_counts.token_counting``).
    ``copies`` is the rate rounded up or down at random, by a hash of the row, so
    that it is right on average. A target for a domain that no document belongs
    to can't be met; the others then keep their weights, and if none is left all
    rates stay 1. Null texts count as
    empty, have no tokens and keep a rate like others of their probabilities."""
    members = _members(docs, model, counting)
    steps = _fit_steps(members, model, targets)

    def rate(batch: pa.RecordBatch) -> list:
        p = np.array(batch["p"].to_pylist()).reshape(-1, len(model.domains))
        return [_rates(p, steps), [model.domains[i] for i in p.argmax(axis=1)]]

    rated = computed(members, [*MEMBER, "n_tokens", "p"], "rate double, domain string", lambda: rate)
    return rated.select(
        "doc_id", "source", "n_tokens", "domain", F.col("p").alias("probabilities"), "rate",
        _copies(F.col("text_hash")),
    )


def with_mixing_rates(
    docs: DataFrame, model: DomainClassifier, targets: dict[str, float], counting: Counting = word_counting
) -> DataFrame:
    """All rows and columns of ``docs``, then n_tokens, domain, probabilities, rate and
    copies as ``mix_to_targets`` gives them; they replace columns of these names.

    Texts are read and classified again at the end, so they are neither stored with
    the probabilities nor joined to them."""
    steps = _fit_steps(_members(docs, model, counting), model, targets)
    new = "n_tokens long, domain string, probabilities array<double>, rate double"
    kept = [c for c in docs.columns if c not in ("n_tokens", "domain", "probabilities", "rate", "copies")]

    def rating():
        count = counting()

        def rate(batch: pa.RecordBatch) -> list:
            texts = batch["text"].to_pylist()
            p = model.probabilities(texts)
            return [count(texts), [model.domains[i] for i in p.argmax(axis=1)], list(p), _rates(p, steps)]

        return rate

    return computed(docs.select(kept), kept, new, rating).select("*", _copies(F.xxhash64("text")))
