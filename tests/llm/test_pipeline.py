"""The corpus pipeline stage by stage, on small tables made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

RNG = random.Random(41)
VOCABULARY = ["".join(RNG.choices("abcdefghij", k=RNG.randint(3, 7))) for _ in range(500)]
SLURS = ["zzgrak", "zzmolt", "zzvurn"]  # made-up words that mark toxic texts
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, template int, at int, n int, print int"


def prose(words: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=words))


NOTICE = prose(12)
PASSAGE = prose(30)
COPIED = f"{prose(40)}\n{prose(40)}"
TEXTS = {
    **{i: prose(60) for i in range(150)},
    **{i: f"{prose(50)}\n{NOTICE}" for i in range(200, 215)},
    **{i: COPIED for i in range(300, 320)},
    **{i: " ".join(RNG.choices(VOCABULARY + SLURS * 60, k=60)) for i in range(400, 460)},
    500: f"{prose(20)} {PASSAGE} {prose(20)}",
    600: None,
    601: "",
    602: " \n\t\n ",
    603: prose(30_000),
    None: prose(45),
}
REPEATED = 7


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", None if i == 3 else "web", len(t or ""), 1, 1, 1, 1, 1) for i, t in TEXTS.items()]
    rows.append(next(r for r in rows if r[0] == REPEATED))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    # every other document is labelled, so that the share of toxic ones is that of all documents
    labels = [(i, int(400 <= i < 460)) for i in TEXTS if i is not None and i % 2 == 0 and i < 600]
    spark.createDataFrame([*labels, (600, None)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("a", PASSAGE), ("b", None), (None, "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def through(spark, tables: str, name: str) -> Counter:
    """How often each (doc_id, text) leaves the stage when it is given all documents."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
    if name != "mixing":
        assert out.columns == docs.columns
    return Counter((r.doc_id, r.text) for r in out.collect())


def everything(without=()) -> Counter:
    kept = Counter((i, t) for i, t in TEXTS.items() if i not in without)
    kept[REPEATED, TEXTS[REPEATED]] += 1
    return kept


def test_toxic_documents_go(spark, tables):
    assert through(spark, tables, "toxicity") == everything(without=range(400, 460))


def test_recurring_notice_goes_and_length_follows(spark, tables):
    want = Counter({(i, t.split("\n")[0] if i and 200 <= i < 215 else t): n for (i, t), n in everything().items()})
    assert through(spark, tables, "line dedup") == want
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    cleaned = corpus_pipeline.remove_boilerplate(spark, docs, tables).where("text is not null")
    assert cleaned.where("n_chars <> length(text)").isEmpty()


def test_one_of_each_group_stays(spark, tables):
    # texts without words are alike, and the first of them stays
    assert through(spark, tables, "near-duplicates") == everything(without=[*range(301, 320), 601, 602])


def test_documents_with_benchmark_passages_go(spark, tables):
    assert through(spark, tables, "decontamination") == everything(without=[500])


def test_mixture_holds_given_documents_only(spark, tables):
    assert set(through(spark, tables, "mixing")) <= set(everything())


def test_all_stages_in_turn(spark, tables):
    kept = {r.doc_id: r.text for r in corpus_pipeline.run(spark, tables).collect()}
    assert not kept.keys() & {*range(301, 320), *range(400, 460), 500}
    assert len(kept.keys() & set(range(150))) >= 100
    assert not any(NOTICE in (text or "") for text in kept.values())


def test_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
