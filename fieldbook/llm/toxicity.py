"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Only toxic examples are trusted. Everything else is unlabelled: mostly clean, but
with a known share (the class prior) of toxic documents. The classifier minimises
the non-negative positive-unlabelled risk, which subtracts the toxic part from the
loss on unlabelled text and never lets the remainder fall below zero.

A document is a bag of words and word beginnings (so inflected forms share
evidence). Evidence is added up over the whole text and divided by the square root
of its length, which leaves the sign of the score independent of the length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from typing import Iterator, NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W\d_]+")
PREFIX_LENGTHS = (4, 5, 6, 7)


@dataclass(frozen=True)
class ToxicityModel:
    """Linear evidence per feature, per word of length and per document."""

    weights: dict[int, float]
    per_word: float
    bias: float


def word_features(word: str) -> set[int]:
    """The word itself and its beginnings, each as a 32-bit number."""
    parts = {word[:n] + "*" for n in PREFIX_LENGTHS if len(word) >= n}
    return {crc32(part.encode("utf-8", "surrogatepass")) for part in parts | {word}}


def count_features(text: str | None) -> tuple[int, list[int], list[int]]:
    """Number of words, the features of the words, and how often each occurs."""
    words = Counter(WORDS.findall((text or "").lower()))
    found: Counter = Counter()
    for word, times in words.items():
        for feature in word_features(word):
            found[feature] += times
    return sum(words.values()), list(found), list(found.values())


def _about(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``frame``, chosen by a hash of ``key``; all if there are fewer."""
    share = min(1.0, rows / max(1, frame.count()))
    return frame.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < share * 1e6)


class Counted(NamedTuple):
    """A document's number of words, and its features with their counts."""

    words: int
    features: np.ndarray
    counts: np.ndarray


def _counted(table: pa.Table) -> list[Counted]:
    rows = []
    for batch in table.to_batches():
        columns = [batch.column(name) for name in ("features", "counts")]
        for i, words in enumerate(batch.column("words").to_pylist()):
            rows.append(Counted(words, *(c[i].values.to_numpy() for c in columns)))
    return rows


def _matrix(rows: list[Counted], columns: np.ndarray) -> np.ndarray:
    """Scaled counts of the selected features, then the length and a constant."""
    out = np.zeros((len(rows), len(columns) + 2), np.float32)
    for i, row in enumerate(rows):
        size = math.sqrt(row.words + 1)
        features = row.features
        if len(features) and len(columns):
            at = np.minimum(np.searchsorted(columns, features), len(columns) - 1)
            hit = columns[at] == features
            out[i, at[hit]] = row.counts[hit] / size
        out[i, -2:] = row.words / size / 10, 1 / size
    return out


def _select(toxic: list[Counted], other: list[Counted], features: int) -> np.ndarray:
    """The features whose share among toxic documents exceeds that elsewhere most clearly."""
    counts = []
    for rows in (toxic, other):
        ids, n = np.unique(
            np.concatenate([r.features for r in rows] or [np.empty(0, np.int64)]),
            return_counts=True,
        )
        counts.append((ids, n))
    (ids, n), (other_ids, m) = counts
    in_other = np.zeros(len(ids))
    if len(other_ids) and len(ids):
        at = np.minimum(np.searchsorted(other_ids, ids), len(other_ids) - 1)
        in_other = np.where(other_ids[at] == ids, m[at], 0)
    p, q = n / max(1, len(toxic)), in_other / max(1, len(other))
    strength = (p - q) / np.sqrt((n + in_other + 1) / (len(toxic) + len(other)))
    best = np.argsort(-strength, kind="stable")[:features]
    return np.sort(ids[best[(strength[best] > 0) & (n[best] > 1)]])


def fit_matrix(
    toxic: np.ndarray, other: np.ndarray, prior: float, steps: int = 200, decay: float = 1e-5
) -> np.ndarray:
    """Weights that minimise the non-negative positive-unlabelled risk (logistic loss)."""
    w = np.zeros(toxic.shape[1], np.float32)
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        as_toxic = 1 / (1 + np.exp(-np.clip(toxic @ w, -30, 30)))
        as_other = 1 / (1 + np.exp(-np.clip(other @ w, -30, 30)))
        taken_for_toxic = toxic.T @ (as_toxic - 1) * (prior / len(toxic))
        clean_risk = -np.log1p(-as_other + 1e-7).mean() + prior * np.log1p(-as_toxic + 1e-7).mean()
        clean = other.T @ as_other / len(other) - toxic.T @ as_toxic * (prior / len(toxic))
        gradient = taken_for_toxic + (clean if clean_risk >= 0 else 0)
        gradient = gradient + decay * w
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        rate = 0.3 * (1 - step / (steps + 1))
        w = w - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return w


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_toxic: int = 3000,
    max_unlabelled: int = 4000,
    features: int = 1500,
    prior: float | None = None,
) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``docs`` (doc_id, text).

    The sample is bounded: about ``max_toxic`` documents labelled toxic and about
    ``max_unlabelled`` documents of any kind, chosen by a hash of their id. ``prior``
    is the share of toxic documents; by default the share among the labelled ones.
    Without toxic examples the model scores every text just below one half.
    """
    texts = docs.select("doc_id", "text")
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    toxic_ids = _about(known.where("toxic = 1").select("doc_id").distinct(), "doc_id", max_toxic)
    features_of = F.udf(count_features, "struct<words:int,features:array<long>,counts:array<int>>", useArrow=True)
    counted = lambda frame: _counted(frame.select(features_of("text").alias("f")).select("f.*").toArrow())
    # about max_toxic ids at any size of the corpus, so the texts need not be shuffled
    toxic = counted(texts.join(F.broadcast(toxic_ids), "doc_id", "left_semi"))
    other = counted(_about(texts, "doc_id", max_unlabelled))
    if not toxic or not other:
        return ToxicityModel({}, 0.0, -0.1)
    columns = _select(toxic, other, features)
    w = fit_matrix(_matrix(toxic, columns), _matrix(other, columns), min(prior, 0.9)).astype(float)
    return ToxicityModel(dict(zip(columns.tolist(), w[:-2].tolist())), w[-2] / 10, w[-1])


class _Evidence(dict):
    """Evidence of each word, worked out when it is first seen."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        weights = self.model.weights
        value = sum(weights.get(f, 0.0) for f in word_features(word)) + self.model.per_word
        if len(self) < 100_000:
            self[word] = value
        return value


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score of a whole text from 0 to 1; one half or more means toxic.

    A null, empty or wordless text gets the score of a document without evidence.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        evidence = _Evidence(model)
        for batch in batches:
            scores = []
            for value in batch:
                words = WORDS.findall((value.as_py() or "").lower())
                total = sum(map(evidence.__getitem__, words)) + model.bias
                total = max(-30.0, min(30.0, total / math.sqrt(len(words) + 1)))
                scores.append(1 / (1 + math.exp(-total)))
            yield pa.array(scores, pa.float64())

    return score(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and predicted (1 from a score of one half on) for every row of ``docs``."""
    scored = docs.select("doc_id", toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score below one half, with all their columns."""
    return docs.where(toxicity("text", model) < 0.5)
