"""Language of every word, and of the whole text, by a linear-chain conditional random field.

Each word speaks for languages through its beginning and end, its letter n-grams and
itself (the lexicon); learned transitions say how likely the language changes from
one word to the next. Forward-backward gives every word's language probabilities in
context, so text that switches languages is labelled word by word.

Training documents carry one language each. To learn transitions, runs of words from
documents of different languages are spliced into switching sequences.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word's letters with their marks. In scripts without spaces a word may be a whole
# text, so longer runs are read as several words.
WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]{0,39}\p{M}*+")
BUCKETS = 1 << 16
STEPS = 64
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages
    transitions: np.ndarray  # languages x languages, from row to column


def word_features(word: str) -> list[int]:
    """Numbers of the word's features: itself, affixes of up to three letters, letter pairs and triples."""
    raw = f"^{word}$"
    parts = {raw, *(raw[:n] for n in (2, 3, 4)), *(raw[-n:] for n in (2, 3, 4))}
    parts.update(raw[i : i + n] for n in (2, 3) for i in range(1, len(raw) - n))
    return [crc32(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in parts]


def marginals(emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray):
    """Forward-backward over sequences at once.

    ``emissions`` is sequences x steps x languages; a sequence ends after its length.
    Returns each step's language probabilities (zero past the end) and the expected
    number of transitions between languages.
    """
    count, steps, size = emissions.shape
    factor = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    inside = np.arange(steps) < lengths[:, None]
    forward, backward = np.empty_like(factor), np.ones_like(factor)
    forward[:, 0] = factor[:, 0] / factor[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        step = forward[:, t - 1] @ move * factor[:, t]
        forward[:, t] = step / step.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        step = (backward[:, t + 1] * factor[:, t + 1]) @ move.T
        step /= step.sum(axis=1, keepdims=True)
        backward[:, t] = np.where(inside[:, t + 1, None], step, 1.0)
    both = forward * backward
    both *= inside[:, :, None] / both.sum(axis=2, keepdims=True)
    pair_left = (forward[:, :-1] * inside[:, 1:, None]).reshape(-1, size)
    pair_right = (backward * factor)[:, 1:].reshape(-1, size)
    scale = np.einsum("ni,ij,nj->n", pair_left, move, pair_right, optimize=True)
    pairs = move * (pair_left.T @ (pair_right / np.maximum(scale, 1e-30)[:, None]))
    return both, pairs


def _sequences(texts: list[tuple[int, list[str]]], rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Words and languages of training sequences: whole runs of one document, and spliced ones."""
    words: list[str] = []
    labels: list[int] = []
    for language, found in texts:
        for start in range(0, len(found) - STEPS + 1, STEPS):
            words += found[start : start + STEPS]
            labels += [language] * STEPS
    long = [t for t in texts if len(t[1]) >= STEPS]
    for _ in range(len(words) // STEPS // 3 if long else 0):
        length = 0
        while length < STEPS:
            language, found = long[rng.integers(len(long))]
            run = min(STEPS - length, int(rng.integers(4, 33)))
            start = int(rng.integers(len(found) - run + 1))
            words += found[start : start + run]
            labels += [language] * run
            length += run
    return words, np.array(labels, np.int64).reshape(-1, STEPS)


def fit(texts: list[tuple[str, str]], rounds: int = 40, seed: int = 0) -> LanguageModel:
    """Learn from (language, text) pairs by maximum likelihood, with adaptive gradient steps."""
    languages = sorted({language for language, _ in texts})
    size = max(1, len(languages))
    found = [(languages.index(language), WORDS.findall(text.lower())) for language, text in texts]
    short = [w for w in found if 0 < len(w[1]) < STEPS]
    for language in range(size):  # short texts of a language are read one after the other
        joined = [w for i, ws in short if i == language for w in ws]
        if joined:
            found.append((language, (joined * (STEPS // len(joined) + 1))))
    words, labels = _sequences(found, np.random.default_rng(seed))
    weights, transitions = np.zeros((BUCKETS, size)), np.zeros((size, size))
    if not words:
        return LanguageModel(languages, weights, transitions)
    vocabulary, ids = np.unique(np.array(words, object), return_inverse=True)
    ids = ids.reshape(-1, STEPS)
    features = [word_features(w) for w in vocabulary]
    starts = np.cumsum([0] + [len(f) for f in features[:-1]])
    flat, of_word = np.concatenate(features), np.repeat(np.arange(len(features)), [len(f) for f in features])
    lengths = np.full(len(ids), STEPS)
    true = np.eye(size)[labels]
    true_pairs = np.zeros((size, size))
    np.add.at(true_pairs, (labels[:, :-1].ravel(), labels[:, 1:].ravel()), 1)
    squares, pair_squares = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(rounds):
        emissions = np.add.reduceat(weights[flat], starts, axis=0)
        both, pairs = marginals(emissions[ids], lengths, transitions)
        wrong = (true - both).reshape(-1, size)
        by_word = np.stack([np.bincount(ids.ravel(), wrong[:, k], len(vocabulary)) for k in range(size)], axis=1)
        step = np.stack([np.bincount(flat, by_word[of_word, k], BUCKETS) for k in range(size)], axis=1)
        step = step / len(ids) - 1e-5 * weights
        squares += step**2
        weights += 0.2 * step / np.sqrt(squares)
        pair_step = (true_pairs - pairs) / len(ids)
        pair_squares += pair_step**2
        transitions += 0.2 * pair_step / np.sqrt(pair_squares)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def train(docs: DataFrame, *, max_docs: int = 200, max_chars: int = 20_000) -> LanguageModel:
    """Learn from about ``max_docs`` rows of ``docs`` (doc_id, text, lang) per language, chosen by doc_id's hash.

    Texts over ``max_chars`` are left out of the training sample, which bounds it.
    """
    usable = docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & (F.length("text") <= max_chars) & F.col("text").rlike(r"\p{L}")
    )
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().toLocalIterator()}
    share = F.lit(0.0)
    for language, rows in sizes.items():
        share = F.when(F.col("lang") == language, F.lit(max_docs / rows)).otherwise(share)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1e6
    rows = usable.where(drawn).select("lang", "text").toArrow()
    return fit(sorted(zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist())))


class WordLabeller:
    """Labels texts with a model, remembering the evidence of words it has met."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.reset()

    def reset(self) -> None:
        self.known: dict[str, int] = {}
        self.evidence = np.zeros((1024, len(self.model.languages)), np.float32)

    def _ids(self, words: list[str]) -> np.ndarray:
        new = list(set(words).difference(self.known))
        if new:
            first = len(self.known)
            features = [word_features(w) for w in new]
            starts = np.cumsum([0] + [len(f) for f in features[:-1]])
            rows = np.add.reduceat(self.model.weights[np.concatenate(features)], starts, axis=0)
            while first + len(new) > len(self.evidence):
                self.evidence = np.concatenate([self.evidence, np.zeros_like(self.evidence)])
            self.evidence[first : first + len(new)] = rows
            self.known.update(zip(new, range(first, first + len(new))))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def label(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Language probabilities (words x languages) of every word of every text."""
        rows = [-(-len(words) // STEPS) for words in texts]
        ids = np.zeros((sum(rows), STEPS), np.int64)
        lengths = np.full(len(ids), STEPS)
        all_ids = self._ids([w for words in texts for w in words])
        at = word = 0
        for words, n in zip(texts, rows):
            if n:
                ids[at : at + n].ravel()[: len(words)] = all_ids[word : word + len(words)]
                lengths[at + n - 1] = len(words) - STEPS * (n - 1)
            at, word = at + n, word + len(words)
        if not len(ids):
            return [np.zeros((0, len(self.model.languages)))] * len(texts)
        both, _ = marginals(self.evidence[ids], lengths, self.model.transitions.astype(np.float32))
        ends = np.cumsum(rows)
        return [
            both[end - n : end].reshape(-1, both.shape[2])[: len(words)] for words, n, end in zip(texts, rows, ends)
        ]


def language(text: Column | str, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score``: the language most of the words have, and its share.

    A null text and one without letters are ``und`` with score 0, as is every text
    if the model has learned no language.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labeller = WordLabeller(model)
        for batch in batches:
            names: list[str] = []
            scores: list[float] = []
            waiting: list[list[str]] = []

            def settle() -> None:
                for shares in labeller.label(waiting) if model.languages else [np.zeros((0, 0))] * len(waiting):
                    mean = shares.mean(axis=0) if len(shares) else np.zeros(0)
                    names.append(model.languages[int(mean.argmax())] if len(mean) else UNDETERMINED)
                    scores.append(min(1.0, float(mean.max())) if len(mean) else 0.0)
                waiting.clear()
                if len(labeller.known) > 400_000:
                    labeller.reset()

            size = 0
            for value in batch:
                waiting.append(WORDS.findall((value.as_py() or "").lower()))
                size += len(waiting[-1])
                if size > 100_000:
                    settle()
                    size = 0
            settle()
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text)
