"""Quality scores by regularised quadratic discriminant analysis.

A text becomes a short row of statistics: rates of symbols, capitals and
punctuation, repetition, word lengths and so on, transformed to be roughly
normal. Each class has a mean and a covariance, shrunk towards a common
diagonal. The score compares the two Mahalanobis distances; the Cholesky factors
that give them are computed once and sent to the tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.features import held_out, labelled_sample

#: Labelled rows that the model is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Every rate starts from this many words or characters of ordinary text, so that short texts look ordinary.
PRIOR_WORDS, PRIOR_CHARS = 12.0, 60.0
SHRINK = 0.1

LETTER = re.compile(r"[^\W\d_]+")
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
STOPS = b".,;:?'\"()-"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = b"abcdefghijklmnopqrstuvwxyz"
DIGITS = b"0123456789"


def _share(data: bytes, of: bytes, usual: float) -> float:
    found = len(data) - len(data.translate(None, of))
    return (found + usual * PRIOR_CHARS) / (len(data) + PRIOR_CHARS)


def statistics(text: str | None) -> list[float]:
    """The features of one text; all finite, also for empty texts."""
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    total = n + PRIOR_WORDS
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    distinct = len(set(words))
    chars = sum(map(len, words))
    lines = data.count(b"\n") + 1
    return [
        np.log(_share(data, SYMBOLS, 0.001)),
        np.log(_share(data, b"!", 0.001)),
        np.log(_share(data, b"|", 0.001)),
        np.log(_share(data, UPPER, 0.03)),
        np.log(_share(data, DIGITS, 0.002)),
        np.log(_share(data, STOPS, 0.03)),
        np.sqrt(_share(data, LOWER, 0.75)),
        np.log((repeats + 0.01 * PRIOR_WORDS) / total),
        # Distinct words grow slower than the text, so they are held against the usual growth.
        np.log((distinct + PRIOR_WORDS) / total**0.9),
        np.log((chars + 5.5 * PRIOR_WORDS) / total),
        np.log(total / (lines + 1.0)),
    ]


@dataclass(frozen=True)
class Discriminant:
    """Two normal classes: means, inverse Cholesky factors and log densities' constants."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray
    #: Whether there were labelled rows of both classes to tell apart.
    informed: bool

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray) -> Discriminant:
        pooled = np.diag(x.var(axis=0) + 1e-6) if len(x) else np.eye(len(statistics("")))
        means, factors, constants = [], [], []
        for label in (0, 1):
            own = x[y == label]
            mean = own.mean(axis=0) if len(own) else x.mean(axis=0) if len(x) else np.zeros(len(pooled))
            # The fewer rows, the nearer to the common diagonal.
            weight = SHRINK + (1 - SHRINK) * len(pooled) / (len(pooled) + len(own))
            spread = np.cov(own.T, bias=True) if len(own) > 1 else 0 * pooled
            lower = np.linalg.cholesky((1 - weight) * spread + weight * pooled)
            prior = np.log((len(own) + 1) / (len(x) + 2))
            means.append(mean)
            factors.append(np.linalg.inv(lower))
            constants.append(prior - np.log(np.diag(lower)).sum())
        return Discriminant(np.array(means), np.array(factors), np.array(constants), len(set(y)) == 2)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [
            c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
            for m, f, c in zip(self.means, self.factors, self.constants, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Discriminant:
    """The model from at most ``rows`` rows of ``labels`` (doc_id, quality 0 or 1)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "x": [statistics(t) for t in batch["text"]]})

    sample = labelled_sample(docs, labels, "quality", rows)
    found = sample.mapInPandas(read, "label int, x array<double>").toPandas()
    x = np.array(found["x"].tolist()).reshape(-1, len(statistics("")))
    return Discriminant.fit(x, found["label"].to_numpy())


def quality_score(model: Discriminant, text: str = "text") -> Column:
    """Score of a text, 0 to 1, higher is better. Null counts as empty, and an
    empty text scores like what is usual for texts, not as an error."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts]))) if len(texts) else pd.Series(dtype=float)

    return score(text)


def quality_scores(
    docs: DataFrame, labels: DataFrame, keep: float = 0.7, parts: int = 4, part: int = 2
) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``, fitted without the held-out part's labels.

    ``predicted`` is 1 from a score of ``keep`` on. Only ``text`` is looked at."""
    model = fit_quality(docs, labels.filter(~held_out(parts, part)))
    scored = docs.select("doc_id", held_out(parts, part).alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= keep).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, keep: float = 0.7) -> DataFrame:
    """``docs`` without the rows that score below ``keep``.

    All rows stay if ``labels`` doesn't mark both good and bad documents, since
    there is then nothing to judge by. Null texts count as empty."""
    model = fit_quality(docs, labels)
    return docs.filter(quality_score(model) >= keep) if model.informed else docs
