"""Toxicity scores from confirmed toxic examples and unlabelled text.

Nobody marks clean text, so the classifier learns from toxic examples (P)
and a sample of unlabelled text (U) that holds a known share ``prior`` of
toxic documents.  The risk of calling clean text toxic is then that of U
less the toxic share of it, which P estimates.  That difference can't be
negative for the truth; where a model drives it below zero it is fitting the
sample, and the step goes the other way (non-negative risk).

A document's features are its distinct words and their beginnings.  Of these
the model keeps the ones that P has more often than U beyond what chance
gives among that many features.  Training is a few seconds of numpy on a
bounded sample; scoring runs over all documents in Spark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most toxic and unlabelled documents that training reads.
POSITIVES = 3000
UNLABELLED = 6000
#: Lengths of the word beginnings that count as features.
BEGINNINGS = (4, 5, 6)
#: Words that a task remembers before it starts anew.
MEMORY = 500_000

STEPS = 400
RATE = 0.1
DECAY = 1e-4

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words (runs of letters) of a whole text."""
    return set(_WORD.findall(text.lower())) if text else set()


def features_of(word: str) -> list[int]:
    """Hashes of a word and of its beginnings."""
    parts = [word + " "] + [word[:n] for n in BEGINNINGS if len(word) > n]
    return [xxhash.xxh3_64_intdigest(p) - 2**63 for p in parts]


@dataclass
class ToxicityModel:
    """Weights of features, by their hash, and the score of a text that has none of them."""

    weights: dict[int, float] = field(default_factory=dict)
    bias: float = -8.0
    known: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def score(self, text: str | None) -> float:
        """Between 0 and 1; higher is likelier toxic."""
        found: set[int] = set()
        for word in words_of(text):
            hits = self.known.get(word)
            if hits is None:
                if len(self.known) >= MEMORY:
                    self.known.clear()
                hits = self.known[word] = tuple(f for f in features_of(word) if f in self.weights)
            if hits:
                found.update(hits)
        margin = self.bias + sum(self.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _telling(positive: np.ndarray, unlabelled: np.ndarray, n_positive: int, n_unlabelled: int, prior: float) -> np.ndarray:
    """Features that P holds more often than chance explains and that mostly stand in toxic text.

    If a feature were as common in both samples, the chance that P has at
    least its share of the occurrences is below exp(-n * divergence)
    (Chernoff's bound); it must be below one in all features.
    """
    names, at = np.unique(np.concatenate([positive, unlabelled]), return_inverse=True)
    a = np.bincount(at[: len(positive)], minlength=len(names))
    n = np.bincount(at, minlength=len(names))
    share, fair = a / n, n_positive / (n_positive + n_unlabelled)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(share > 0, share * np.log(share / fair), 0) + np.where(share < 1, (1 - share) * np.log((1 - share) / (1 - fair)), 0)
    toxic, everywhere = prior * a / n_positive, (n - a) / n_unlabelled
    return names[(share > fair) & (n * gain > np.log(len(names)) + 1) & (2 * toxic >= everywhere)]


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicityModel:
    """Fit a linear model by non-negative positive-unlabelled learning.

    Each document is the array of its distinct feature hashes.  Without
    examples in either list, every text scores near 0.
    """
    if not positive or not unlabelled:
        return ToxicityModel()
    names = _telling(np.concatenate(positive), np.concatenate(unlabelled), len(positive), len(unlabelled), prior)

    def matrix(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
        features = np.concatenate(documents)
        at = np.minimum(np.searchsorted(names, features), max(len(names) - 1, 0))
        real = names[at] == features if len(names) else np.zeros(len(features), bool)
        return owner[real], at[real]

    sides = [(matrix(d), len(d)) for d in (positive, unlabelled)]
    weights, bias = np.zeros(len(names)), 0.0
    first, second = np.zeros(len(names) + 1), np.zeros(len(names) + 1)
    for step in range(1, STEPS + 1):
        chance = []
        for (owner, at), size in sides:
            margin = bias + np.bincount(owner, weights[at], minlength=size)
            chance.append((1 / (1 + np.exp(-np.clip(margin, -30, 30))), margin))
        (p, p_margin), (u, u_margin) = chance
        # Logistic loss of calling a document clean is log(1 + exp(margin)).
        clean_risk = np.logaddexp(0, u_margin).mean() - prior * np.logaddexp(0, p_margin).mean()
        on_p, on_u = -prior * p / len(p), u / len(u)
        if clean_risk < 0:
            on_p, on_u = -on_p, -on_u
        else:
            on_p = on_p - prior * (1 - p) / len(p)
        slope = np.zeros(len(names) + 1)
        for ((owner, at), _), g in zip(sides, (on_p, on_u)):
            slope[:-1] += np.bincount(at, g[owner], minlength=len(names))
            slope[-1] += g.sum()
        slope[:-1] += DECAY * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        move = RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(dict(zip(names.tolist(), weights.tolist())), float(bias))


def _sample(ids: DataFrame, size: int) -> DataFrame:
    """At most ``size`` distinct ids, the same ones every time."""
    return ids.where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def fit(documents: DataFrame, labels: DataFrame, prior: float | None = None) -> ToxicityModel:
    """Train on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Toxic examples are the labelled 1s, and the unlabelled text is any of
    ``documents``; at most ``POSITIVES`` and ``UNLABELLED`` of them are read.
    ``prior`` is the toxic share of all documents, by default that of the
    labels.  Null ids, labels and texts teach nothing.  Of rows that share an
    id, the first text in order is read.
    """
    if prior is None:
        prior = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = _sample(labels.where("toxic = 1").select("doc_id"), POSITIVES).withColumn("toxic", F.lit(True))
    other = _sample(documents.select("doc_id"), UNLABELLED).withColumn("toxic", F.lit(False))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({f for w in words_of(t.as_py()) for f in features_of(w)}) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int64()))], names=["toxic", "features"])

    # The sample is bounded, so it can go to every task.
    chosen = documents.select("doc_id", "text").join(F.broadcast(toxic.unionByName(other)), "doc_id")
    chosen = chosen.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).orderBy("doc_id", "toxic")
    rows = chosen.select("toxic", "text").mapInArrow(scan, "toxic boolean, features array<long>").toArrow()
    flags = rows.column("toxic").to_pylist()
    features = [f.values.to_numpy() for f in rows.column("features")]
    return train([f for f, t in zip(features, flags) if t], [f for f, t in zip(features, flags) if not t], prior)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5) to every row of ``documents``.

    Needs a ``text`` column; the others pass through, but columns named
    ``score`` or ``predicted`` are replaced.  Null and empty texts have no
    features and get the score of a text without any.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ToxicityModel(*shared.value)
        for texts in batches:
            yield pd.Series([own.score(t) for t in texts], dtype="float64")

    scored = documents.withColumn("score", scores("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
