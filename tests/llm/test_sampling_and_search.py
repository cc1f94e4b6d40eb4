"""Importance resampling, its radix sort and hard-negative mining against brute force, on rows made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldbook.llm import hard_negatives, importance, radix_sort


def test_radix_sort_places_rows_like_a_comparison_sort(spark, workdir, monkeypatch):
    monkeypatch.setattr(radix_sort, "BLOCK_BITS", 6)  # many blocks, also on few rows
    rng = random.Random(1)
    rows = [(rng.choice([-(2**63), -5, 0, 7, 2**40]), rng.randrange(-(2**62), 2**62), i) for i in range(700)]
    rows += [(3, 3, 1000 + i) for i in range(350)]  # a third of the rows share their key
    spark.createDataFrame(rows, "a long, b long, at long").repartition(5).write.parquet(f"{workdir}/rows")
    stored = spark.read.parquet(f"{workdir}/rows")
    got = sorted(radix_sort.with_places(stored, ["a", "b"]).collect(), key=lambda r: r.place)
    assert [r.place for r in got] == list(range(len(rows)))
    assert [(r.a, r.b) for r in got] == sorted((a, b) for a, b, _ in rows)
    assert {r["at"] for r in got} == {at for *_, at in rows}
    assert radix_sort.with_places(stored.where("a = 12"), ["a", "b"]).count() == 0
    assert sorted(r.place for r in radix_sort.with_places(stored.where("a = 3"), ["a", "b"]).collect()) == list(range(350))


def brute_resample(docs, target, percent, min_words, longest, buckets, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    ours = Counter(b for _, text in docs for b in features(text)[1])
    theirs = Counter(b for text in target for b in features(text)[1])
    s, t = sum(ours.values()), sum(theirs.values())
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * (s + buckets) / ((ours[b] + 1) * (t + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        size, found = features(text)
        weight = sum(gain[b] for b in found) // max(1, len(found))
        h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, size, len(found), weight, score))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], 2**63 if r[0] is None else r[0]))
    drawn = able[: len(able) * percent // 100]
    return Counter(
        [(r[0], *r[2:], i + 1) for i, r in enumerate(drawn)]
        + [(r[0], *r[2:], None) for r in able[len(drawn) :] + [r for r in rows if r[1] < min_words]]
    )


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_brute_force(spark, longest):
    rng = random.Random(5)
    words = ["Alpha", "beta", "ÉTÉ", "漢字", "x9", "Gamma,delta", "--", "omega"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(30))) for _ in range(150)]
    docs = [*enumerate(texts), (900, None), (901, ""), (None, "beta " * 30), (902, "beta " * 70_000), (3, texts[3])]
    target = ["alpha alpha beta", "été x9", None, ""]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumns({n: F.lit(1) for n in ("rank", "n_words", "w")})
    options = {"percent": 40, "min_words": 8, "longest": longest, "buckets": 50, "seed": 9}
    got = importance.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), **options)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == brute_resample(docs, target, *options.values())


def test_resampling_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    assert importance.resample(docs.limit(0), docs).count() == 0
    assert [r.n_features for r in importance.resample(docs, docs.limit(0)).orderBy("doc_id").collect()] == [3, 0]


def brute_negatives(rows, anchors, positives, negatives):
    vectors = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    found = []
    for a in anchors:
        label, v = vectors[a]
        scored = sorted(
            (-sum(x * y for x, y in zip(v, other)), i, other_label)
            for i, (other_label, other) in vectors.items()
            if i != a and len(other) == len(v)
        )
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            fit = [x for x in scored if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s]
            found += [(a, p, n + 1, i, -s, -score) for n, (score, i, _) in enumerate(fit[:negatives])]
    return Counter(found)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 200)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 15)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 6))
    rows = [(i, [float(x) for x in centres[i % 4] + rng.normal(size=6) / 2], int(rng.integers(3))) for i in range(900)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(450)]  # a third of the rows share one vector
    rows += [(2000, [0.0] * 6, 1), (2001, [1.0, -1.0], 0), (2002, [1.0, -0.5], 0), (2003, [0.9, -0.9], 2)]
    odd = [(3000, None, 1), (3001, rows[0][1], None), (None, rows[0][1], 1), (3002, [float("nan")] * 6, 1)]
    odd += [(3003, [float("inf")] * 6, 1), (3004, [None] * 6, 1), (3005, [], 1), (3006, [1e30] * 6, 1), rows[5]]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    frame = frame.withColumns({name: F.lit(1) for name in ("score", "block", "part", "vector")})
    wanted = [*range(0, 900, 20), 1000, 1001, 2000, 2001]
    anchors = frame.where(F.col("vec_id").isin(*wanted, 3000, 3002, 3005))
    got = hard_negatives.mine_hard_negatives(frame, anchors, positives=3, negatives=4)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert Counter(map(tuple, got.collect())) == brute_negatives(rows, wanted, 3, 4)
    assert hard_negatives.mine_hard_negatives(frame.limit(0), anchors).count() == 0


def test_threshold_search_stops_early():
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(5000, 3)) * 100).astype(np.int64)
    block = hard_negatives.SortedBlock(vectors)
    read = []

    class Counting(np.ndarray):
        def __getitem__(self, at):
            read.append(np.size(at) if isinstance(at, np.ndarray) else 0)
            return np.asarray(super().__getitem__(at))

    block.vectors = block.vectors.view(Counting)
    (rows, scores), = block.search(np.array([50, -80, 10]), np.ones(5000, bool), [(-(2**63), 2**63)], 5)
    assert sorted(scores)[-5:] == sorted(vectors @ [50, -80, 10])[-5:]
    assert sum(read) < 2500
