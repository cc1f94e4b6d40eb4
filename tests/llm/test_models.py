"""Learned corpus operators on held-out rows made up for these tests, and chat repair against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from fieldbook.llm import chat, kneser_ney, language_id, toxicity

RNG = random.Random(17)
SYLLABLES = {"aa": ["ka", "lo", "mi", "tek"], "bb": ["schu", "berg", "ung", "fro"], "cc": ["ção", "nhe", "ria", "dos"]}


def words(language: str, count: int) -> list[str]:
    return ["".join(RNG.choice(SYLLABLES[language]) for _ in range(RNG.randint(1, 3))) for _ in range(count)]


def test_language_of_unseen_and_of_switching_text(spark):
    train = [(i, " ".join(words(lang, 90)), lang) for i, lang in enumerate(sorted(SYLLABLES) * 20)]
    docs = spark.createDataFrame([*train, (900, None, "aa"), (901, "12", "bb"), (902, "kalo", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs)
    assert model.languages == ["aa", "bb", "cc"]
    tests = [(i, " ".join(words(lang, 30)), lang) for i, lang in enumerate(sorted(SYLLABLES) * 5)]
    tests += [(100, None, "und"), (101, "", "und"), (102, "12 %", "und"), (103, "½ ² ①", "und")]
    # a clause without spaces is read to its end
    tests += [(104, "".join(words("aa", 12) + words("cc", 80)), "cc")]
    frame = spark.createDataFrame(tests, "doc_id long, text string, lang string")
    rows = frame.select("lang", language_id.language("text", model).alias("p")).collect()
    assert all(r.p.lang == r.lang and 0 <= r.p.score <= 1 for r in rows)
    mixed = [words("aa", 15), words("cc", 15), words("bb", 15)]
    shares = language_id.WordLabeller(model).label([sum(mixed, [])])[0]
    assert (shares.argmax(axis=1) == np.repeat([0, 2, 1], 15)).mean() > 0.9


def test_words_keep_their_marks_and_all_their_letters():
    assert language_id.WORDS.findall("हिन्दी में ² x9y") == ["हिन्दी", "में", "x", "y"]
    long = "漢字かな" * 50
    assert "".join(language_id.WORDS.findall(long)) == long


def test_forward_backward_matches_all_paths():
    rng = np.random.default_rng(2)
    emissions, moves = rng.normal(size=(1, 5, 3)), rng.normal(size=(3, 3))
    got, pairs = language_id.marginals(emissions, np.array([4]), moves)
    want, want_pairs, total = np.zeros((5, 3)), np.zeros((3, 3)), 0.0
    for path in product(range(3), repeat=4):
        weight = math.exp(sum(emissions[0, t, s] for t, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        total += weight
        for t, s in enumerate(path):
            want[t, s] += weight
        for a, b in zip(path, path[1:]):
            want_pairs[a, b] += weight
    assert np.allclose(got[0], want / total) and np.allclose(pairs, want_pairs / total)


def test_toxicity_learns_from_positives_and_unlabelled_text(spark):
    insult = ["zorgfool", "blatscum", "zorgfoolish"]  # made-up insults
    rows = []
    for i in range(600):
        text = words("aa", 60)
        if toxic := i % 8 == 0:
            text[RNG.randrange(60)] = text[RNG.randrange(60)] = RNG.choice(insult)
        rows.append((i, " ".join(text), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = frame.where("doc_id < 400 and doc_id % 3 < 2").select("doc_id", "toxic")
    model = toxicity.train(frame.where("doc_id < 400").drop("toxic"), labels)
    scored = {r.doc_id: r for r in toxicity.score_documents(frame, model).collect()}
    held_out = [r for r in rows if r[0] >= 400]
    assert sum(scored[i].predicted == toxic for i, _, toxic in held_out) >= 0.95 * len(held_out)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "1 %")], "doc_id long, text string")
    assert all(0 <= r.score < 0.5 for r in toxicity.score_documents(odd, model).collect())
    assert toxicity.drop_toxic(odd, model).count() == 3


def test_toxicity_without_examples_rejects_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_documents(docs, model).first().predicted == 0


def test_run_probabilities_sum_to_one_after_every_context(spark):
    texts = ["abcab", "abd", "bca", "ab", ""]
    tables, weights = kneser_ney.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    known = [{r[0]: r[1] for r in t.collect()} for t in tables]
    backing = [{r[0]: r[1] for r in w.collect()} for w in weights]

    def p(run: int, size: int) -> float:
        if not size:
            return 1 / (1 << 16)
        if run in known[size - 1]:
            return known[size - 1][run]
        return backing[size - 1].get(run >> 16, 1.0) * p(run & ((1 << 16 * (size - 1)) - 1), size - 1)

    seen = [ord(c) for c in "abcd"]
    for context in {run >> 16 for run in known[3]} | {ord("z")}:
        unseen = ((1 << 16) - len(seen)) * p(context << 16 | 9, 4)
        assert sum(p(context << 16 | unit, 4) for unit in seen) + unseen == pytest.approx(1, abs=1e-9)
    counted = {r.run: r.n for r in kneser_ney.count_runs(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    want = Counter()
    for text in texts:
        padded = "\x02" * 3 + text
        want.update(sum(ord(c) << 16 * (3 - k) for k, c in enumerate(padded[i : i + 4])) for i in range(len(text)))
    assert counted == want


def test_junk_has_high_perplexity(spark):
    good = [(i, " ".join(words("aa", 80)), "en") for i in range(400)]
    junk = [(1000 + i, "".join(RNG.choice("qwx#%!789") for _ in range(300)), "en") for i in range(10)]
    docs = spark.createDataFrame([*good, *junk, (2000, None, None), (2001, "", "en")], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in kneser_ney.grade_documents(docs, docs.where("doc_id < 300")).collect()}
    assert len(rows) == docs.count()
    assert sum(rows[i].kept for i in range(400)) >= 360
    assert not any(rows[i].kept for i in range(1000, 1010)) and not rows[2000].kept and not rows[2001].kept


def brute_repair_cost(roles: list[str | None]) -> float:
    """Least cost over all new roles for the turns, each merged or not."""
    best = math.inf
    for targets in product((1, 2, 3), repeat=len(roles)):
        for merged in product((False, True), repeat=len(roles)):
            cost, state = 0.0, chat.START
            for role, target, merge in zip(roles, targets, merged):
                given = chat.ROLES.get(role)
                cost += 0 if target == given else chat.GUESS if given is None else chat.RELABEL
                if merge:
                    cost += chat.MERGE if target == state else math.inf
                elif target == chat.SYSTEM and state != chat.START:
                    cost = math.inf
                elif target not in chat.NEXT[state]:
                    cost += chat.INSERT
                state = target
            best = min(best, cost + chat.closing_cost(state))
    return best


def test_chat_repair_is_cheapest_and_parts_agree(spark, monkeypatch):
    cases = [[RNG.choice(["system", "user", "assistant", None]) for _ in range(n)] for n in (1, 2, 3, 4, 5) for _ in range(5)]
    turns = [(c, t, role, f"t{t}") for c, roles in enumerate(cases) for t, role in enumerate(roles)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    whole = {r.conv_id: r for r in chat.format_conversations(frame).collect()}
    for c, roles in enumerate(cases):
        assert whole[c].cost == brute_repair_cost(roles)
        order = [line[2:-2] for line in whole[c].text.split("\n") if line.startswith("<|") and line != "<|end|>"]
        order = order[1:] if order[0] == "system" else order
        assert order == ["user", "assistant"] * (len(order) // 2) and order
        assert all(f"t{t}" in whole[c].text for t in range(len(roles)))
    monkeypatch.setattr(chat, "PART_TURNS", 2)
    parts: dict[int, str] = {}
    for r in chat.format_conversations(frame).orderBy("conv_id", "part").collect():
        parts[r.conv_id] = parts.get(r.conv_id, "") + r.text
        assert r.cost == whole[r.conv_id].cost
    assert parts.keys() == whole.keys() and all(p.endswith("<|end|>\n") for p in parts.values())


def test_odd_conversations(spark):
    rows = [(1, None, None, None), (1, 0, "USER ", "hi"), (1, 0, "USER ", "hi"), (None, 3, "robot", "beep"), (2, 0, "assistant", None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got: dict[int | None, str] = {}
    for r in chat.format_conversations(frame).orderBy("conv_id", "part").collect():
        got[r.conv_id] = got.get(r.conv_id, "") + r.text
    assert got[1] == "<|user|>\nhi<|end|>\n<|assistant|>\n<|end|>\n"
    assert len(got) == 3 and "beep" in got[None]
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_turns_without_number_or_conversation_all_count_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_TURNS", 10)
    # made-up turns: equal answers without a number, and equal ones that lost their conversation
    rows = [(1, 0, "user", "well?"), *[(1, None, "assistant", "yes")] * 95, *[(None, 1, "user", "hello")] * 64]
    rows += [(c, t, "user", f"{c}.{t}") for c in range(2, 40) for t in range(3)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    numbered: dict[int | None, list[int]] = {}
    for r in chat.number_turns(frame).collect():
        numbered.setdefault(r.conv_id, []).append(r["at"])
    assert {c: sorted(at) for c, at in numbered.items()} == {1: [*range(96)], None: [*range(64)]} | {c: [0, 1, 2] for c in range(2, 40)}
    got = chat.format_conversations(frame).collect()
    assert sum(r.text.count("yes") for r in got) == 95 and sum(r.text.count("hello") for r in got) == 64
    assert max(r.text.count("yes") + r.text.count("hello") for r in got) == 10
    assert sorted(r.part for r in got if r.conv_id == 1) == [*range(10)]
