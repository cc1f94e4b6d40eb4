"""Repeated passages and suffix order against brute force, on texts made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldbook.llm import repeats, suffix_order


def brute_remove(texts: list[str | None], span: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + span] for d in data for i in range(len(d) - span + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - span + 1):
            if seen[d[i : i + span]] > 1:
                gone[i : i + span] = True
        edges = np.flatnonzero(np.diff(gone, prepend=False))
        runs = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
        out.append((runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def some_texts(rng: random.Random) -> list[str | None]:
    words = ["ab", "Čaj", "漢字", "x", "lorem", "ipsum", "dolor", "12"]
    passages = [" ".join(rng.choice(words) for _ in range(rng.randint(10, 60))) for _ in range(12)]
    texts: list[str | None] = [None, "", "short", "=" * 700, "=" * 50, "abc" * 90, "abcabc" * 20, "漢" * 100]
    for _ in range(120):
        parts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 25))) for _ in range(3)]
        text = rng.choice(passages).join(parts)
        texts.append(text[rng.randrange(20) :])
    texts += [texts[20]] * 60 + [texts[21] + "!", "?" + texts[21]]
    return texts


@pytest.mark.parametrize("span, crowd, chunk", [(64, 4096, 1 << 20), (64, 3, 500), (17, 4096, 900)])
def test_repeats_match_brute_force(spark, monkeypatch, span, crowd, chunk):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    texts = some_texts(random.Random(span + crowd))
    docs = [*enumerate(texts), (None, texts[30]), (3, texts[3]), (9, "another text of the same id")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumns({n: F.lit(1) for n in ("doc", "start", "found")})
    got = repeats.remove_repeats(frame, span)
    assert got.columns == ["doc_id", "removed", "kept"]
    found = Counter((r.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in got.collect())
    wanted = brute_remove([text for _, text in docs], span)
    assert found == Counter((doc_id, tuple(runs), kept) for (doc_id, _), (runs, kept) in zip(docs, wanted))


def test_repeats_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    assert [tuple(r) for r in repeats.remove_repeats(docs).collect()] == [(1, [], b"text")]


def test_dictionary_and_parse_combine_into_corpus_order():
    rng = random.Random(8)
    phrase = bytes(rng.randrange(97, 101) for _ in range(300))
    pieces = [phrase[rng.randrange(100) : rng.randrange(150, 300)] for _ in range(40)] + [b"a" * 200, b"", b"zz"]
    joined = b"".join(pieces)
    ends = np.repeat(np.cumsum([len(p) for p in pieces]), [len(p) for p in pieces])
    order, _ = suffix_order.corpus_order(pieces, np.arange(len(joined)))
    suffixes = [joined[i : ends[i]] for i in order]
    assert suffixes == sorted(suffixes)


def test_a_large_batch_is_put_in_order_block_by_block(monkeypatch):
    sizes = []

    def noted(pieces, copies, span):
        sizes.append(sum(map(len, pieces)))
        return suffix_order.repeated_starts(pieces, copies, span)

    monkeypatch.setattr(repeats, "repeated_starts", noted)
    monkeypatch.setattr(repeats, "BLOCK", 4_000)
    # made-up pieces: of the three in each group, the first two start alike
    pieces = [f"{group:05d}-{'shared text' if n < 2 else 'other words'}-{n}".encode() for group in range(500) for n in range(3)]
    count = len(pieces)
    columns = [np.arange(count) // 3, np.arange(count), np.zeros(count, np.int32), np.ones(count, np.int32)]
    batch = pa.record_batch([*map(pa.array, columns), pa.array(pieces)], ["middle", "doc", "start", "copies", "piece"])
    found = pa.Table.from_batches(repeats._compare(16)([batch]))
    assert found.column("doc").to_pylist() == [n for n in range(count) if n % 3 < 2]
    assert len(sizes) > 5 and max(sizes) <= 8_000
