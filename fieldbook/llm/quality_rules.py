"""Quality rules: fixed limits on text statistics, then an isolation forest for odd combinations.

A forest of random splits isolates unusual documents after few splits. How unusual is
too unusual is calibrated on labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.session import fresh_folder

SYMBOLS = b"#*$%&|<>"
# White space, and the bytes of a code point after its first.
NOT_COUNTED = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))
REPEAT_WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of five words that the text has twice or more."""
    count = len(words) - REPEAT_WINDOW + 1
    if count < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(count, np.uint64)
    for i in range(REPEAT_WINDOW):
        runs = (runs ^ codes[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(31)
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    covered[twice] += 1
    covered[twice + REPEAT_WINDOW] -= 1
    return int((np.cumsum(covered)[:-1] > 0).sum())


def text_statistics(text: bytes | None) -> tuple[int, int, int, int, int]:
    """The numbers named in ``STATISTICS`` for a UTF-8 text."""
    text = text or b""
    words = text.split()
    characters = len(text.translate(None, NOT_COUNTED))
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), characters, symbols, len(lines) - len(set(lines)), repeated_words(words)


def rule_statistics(text: Column | str) -> Column:
    """Struct of the five statistics of a text; all zero for a null text.

    Words are parted by ASCII white space. ``word_chars`` counts code points,
    ``n_dup_lines`` lines with a word that equal an earlier line.
    """

    @F.arrow_udf("struct<" + ",".join(f"{name}:long" for name in STATISTICS) + ">")
    def compute(texts: pa.Array) -> pa.Array:
        rows = [text_statistics(t.as_py()) for t in texts.cast(pa.large_binary())]
        columns = list(zip(*rows)) or [()] * len(STATISTICS)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(STATISTICS))

    return compute(text)


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays: feature (-1 at a leaf), split value, left and right child, path length at a leaf."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    expected: float

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Score from 0 to 1 per row; higher is more unusual."""
        total = np.zeros(len(rows))
        for feature, value, left, right, depth in self.trees:
            node = np.zeros(len(rows), np.int64)
            while (inner := np.flatnonzero(feature[node] >= 0)).size:
                at = node[inner]
                node[inner] = np.where(rows[inner, feature[at]] < value[at], left[at], right[at])
            total += depth[node]
        return 2.0 ** (-total / max(1, len(self.trees)) / self.expected)


def _mean_path(n: int) -> float:
    """Average path length of an unsuccessful search in a binary tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow_forest(rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 0) -> IsolationForest:
    """Random trees, each over ``sample`` of the rows."""
    rng = np.random.default_rng(seed)
    grown = []
    for _ in range(trees if len(rows) else 0):
        chosen = rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)]
        limit = int(np.ceil(np.log2(max(2, len(chosen)))))
        nodes: list[list[float]] = [[-1, 0, 0, 0, 0]]
        open_nodes = [(0, chosen, 0)]
        while open_nodes:
            at, part, depth = open_nodes.pop()
            low, high = part.min(axis=0), part.max(axis=0)
            varied = np.flatnonzero(high > low)
            if depth >= limit or not len(varied):
                nodes[at][4] = depth + _mean_path(len(part))
                continue
            feature = int(rng.choice(varied))
            value = rng.uniform(low[feature], high[feature])
            below = part[:, feature] < value
            if not below.any():  # the draw hit the lowest value itself
                value, below = high[feature], part[:, feature] < high[feature]
            nodes[at][:4] = feature, value, len(nodes), len(nodes) + 1
            open_nodes += [(len(nodes), part[below], depth + 1), (len(nodes) + 1, part[~below], depth + 1)]
            nodes += [[-1, 0, 0, 0, 0], [-1, 0, 0, 0, 0]]
        table = np.array(nodes)
        grown.append((table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4]))
    return IsolationForest(grown, max(1e-9, _mean_path(min(sample, max(2, len(rows))))))


FOREST_STATISTICS = ("n_words", "word_chars", "n_symbols")


def _rates(words: np.ndarray, characters: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Mean word length and share of symbols. Repetition is left to the fixed limits, which know it better."""
    return np.stack([characters / np.maximum(words, 1), symbols / np.maximum(characters, 1)], axis=1)


def anomaly(forest: IsolationForest) -> Column:
    """The forest's score of a row that has the ``FOREST_STATISTICS``."""

    @F.arrow_udf("double")
    def score(words: pa.Array, characters: pa.Array, symbols: pa.Array) -> pa.Array:
        return pa.array(forest.anomaly(_rates(*(c.to_numpy() for c in (words, characters, symbols)))))

    return score(*FOREST_STATISTICS)


def calibrate(scored: DataFrame, bins: int = 1000) -> float:
    """The limit on ``anomaly`` that misjudges fewest labelled rows (``anomaly``, ``quality`` 0 or 1).

    All labelled rows count, in ``bins`` equal steps. Without labels nothing is too
    unusual. Of equally good limits the highest is taken, which keeps most documents.
    """
    step = F.floor(F.col("anomaly") * bins).cast("int").alias("step")
    counts = scored.where("quality is not null").groupBy(step).agg(
        F.sum(F.col("quality")).alias("good"), F.count("*").alias("n")
    )
    good, bad = np.zeros(bins + 2), np.zeros(bins + 2)
    for row in counts.toLocalIterator():
        good[row["step"]], bad[row["step"]] = row["good"], row["n"] - row["good"]
    wrong = good[::-1].cumsum()[::-1] + np.append(0, bad.cumsum()[:-1])  # dropped good, kept bad
    return float(len(wrong) - 1 - int(wrong[::-1].argmin())) / bins


def judge_documents(docs: DataFrame, labels: DataFrame, *, max_sample: int = 20_000) -> DataFrame:
    """doc_id, the five statistics, base_failed, anomaly and kept for every row of ``docs``.

    A document fails the base rules if it has under ten words or more than a fifth of
    its words lie in repeated runs. The others are kept unless their anomaly passes
    the limit calibrated on ``labels`` (doc_id, quality). The forest grows on about
    ``max_sample`` documents that pass the base rules, chosen by their id's hash.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "rule-statistics")
    docs.select("doc_id", rule_statistics("text").alias("s")).select("doc_id", "s.*").write.parquet(folder)
    schema = "doc_id long, " + ", ".join(f"{name} long" for name in STATISTICS)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    known = spark.read.schema(schema).parquet(folder).withColumn("base_failed", failed)
    passed = known.where(~F.col("base_failed"))
    share = min(1.0, max_sample / max(1, passed.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1e6
    sample = passed.where(drawn).select(*FOREST_STATISTICS).orderBy(*FOREST_STATISTICS).toArrow()
    forest = grow_forest(_rates(*(column.to_numpy() for column in sample.columns)))
    scored = known.withColumn("anomaly", anomaly(forest))
    limit = calibrate(scored.where(~F.col("base_failed")).join(labels.select("doc_id", "quality"), "doc_id"))
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < limit))
