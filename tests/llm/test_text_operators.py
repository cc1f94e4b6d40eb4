"""Corpus operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fieldbook.llm import decontamination, html_text, line_templates, mixing, quality_rules, simhash

DOCS = "doc_id long, text string, lang string, source string"
RNG = random.Random(7)
VOCABULARY = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 7))) for _ in range(400)]


def prose(words: int, rng: random.Random = RNG) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(words))


ODD = [None, "", "   \n\t ", "one", "Žluťoučký kůň 漢字 ﷺ", "x" * 50_000, "a b " * 3_000, "1 2 3\n1 2 3\n\n1 2 3"]


def odd_docs(spark):
    """Odd texts, one row twice, a row without an id, and columns named like those that operators use inside."""
    rows = [(i, text, None if i % 2 else "en", "s") for i, text in enumerate(ODD)]
    frame = spark.createDataFrame([*rows, rows[3], (None, "no id here", "en", None)], DOCS)
    return frame.withColumns({name: F.lit(1) for name in ("print", "score", "n", "at", "template", "component_id", "copies")})


def brute_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = list(ODD[:6])
    for _ in range(25):
        words = prose(300, rng).split()
        for copy in range(rng.randint(1, 5)):
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(300)] = rng.choice(VOCABULARY).upper()
            texts.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = [brute_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert [got[i].print % 2**64 for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) < len(group)


def test_bit_planes_find_every_close_pair():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**64, 300, dtype=np.uint64)
    for i in range(1, 300, 3):
        for bit in rng.choice(64, i % 7, replace=False):
            prints[i] = (prints[i - 1] if bit % 64 == bit and not i % 2 else prints[i]) ^ np.uint64(1 << int(bit))
    for radius in (0, 3, 5):
        got = {(q, int(j)) for q, near in simhash.close_pairs(prints, radius) for j in near}
        values = [int(p) for p in prints]
        want = {(a, b) for a, b in combinations(range(300), 2) if (values[a] ^ values[b]).bit_count() <= radius}
        assert got == want


def test_crowded_groups_are_cut_into_tiles_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    values = [(1 << i) | (1 << 40) for i in range(30)]  # all within two bits of each other
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "print long"), 3)
    roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert set(roots) == set(values) and set(roots.values()) == {min(values)}


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    text = prose(200)
    docs = spark.createDataFrame([(1, text), (2, text), (3, prose(200)), (None, text)], "doc_id long, text string")
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [1, 3]


def brute_overlap(text: str | None, items: list[tuple[int, str | None]]) -> tuple[int, int, list[str]]:
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = cut(text), set(), set()
    for item, item_text in items:
        other = cut(item_text)
        size = min(10, len(other))
        windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_benchmark_overlap_matches_brute_force(spark):
    rng = random.Random(5)
    items = [(i, prose(rng.choice([10, 11, 25, 40]), rng)) for i in range(30)]
    items += [(30, "short ITEM"), (31, "seven words are in this short item"), (32, None), (33, "..."), (34, items[0][1])]
    items += [(0, prose(25, rng)), (31, "another text of the same item")]
    texts = list(ODD)
    for i in range(60):
        words = prose(rng.randint(5, 120), rng).split()
        taken = rng.choice(items)[1] or "short item"
        part = taken.split()[: rng.choice([9, 10, 11, 99])] if i % 2 else []
        texts.append("; ".join(words[:20] + part + words[20:]).upper())
    texts.append("a short item and seven words are in this short item")
    rows = [*enumerate(texts), *[(None, t) for t in texts[-6:]], (3, texts[-1]), (3, texts[-2]), (3, texts[-2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({n: F.lit(1) for n in ("doc", "item", "print")})
    benchmark = spark.createDataFrame([*items, (None, texts[-1])], "item_id long, text string")
    found = decontamination.find_contamination(docs, benchmark).collect()
    got = Counter((r.doc_id, r.n_words, r.n_hit, *r["items"]) for r in found)
    wanted = [(i, *brute_overlap(t, items)) for i, t in rows]
    assert got == Counter((i, n, hit, *names) for i, n, hit, names in wanted)
    assert sum(hit > 0 for _, _, hit, _ in wanted) >= 10
    kept = Counter(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect())
    assert kept == Counter(i for i, _, hit, _ in wanted if not hit)


def test_recurring_lines_go_and_copies_stay(spark):
    rng = random.Random(11)
    long_line = prose(20, rng)
    notice = lambda i: f"{long_line} {prose(4, random.Random(i))}"  # the last run of fields varies
    texts = [
        "\n".join([f"Page {i} of 90", prose(30, rng), notice(i), prose(30, rng), prose(30, rng)]) for i in range(12)
    ]
    copy = prose(40, rng) + "\n" + prose(40, rng)
    rows = [*enumerate(texts), *((100 + i, copy) for i in range(15)), (200, prose(9, rng)), (201, None), (202, "")]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        assert got[i] == "\n".join([lines[1], lines[3], lines[4]])
    assert all(got[i] == text for i, text in rows if i >= 100)


def test_boilerplate_goes_from_short_texts_and_from_copies(spark):
    rng = random.Random(17)
    notice = prose(40, rng)
    short = [f"{prose(rng.randint(3, 20), rng)}\n{notice}" for _ in range(20)]
    copied = [prose(60, rng) for _ in range(3)]
    changed = []
    for _ in range(60):  # copies of one text, each with another word replaced
        words = [line.split() for line in copied]
        words[rng.randrange(3)][rng.randrange(60)] = rng.choice(VOCABULARY).upper()
        changed.append("\n".join(map(" ".join, words)))
    rows = list(enumerate(short + [f"{text}\n{notice}" for text in changed]))
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(20)] == [text.split("\n")[0] for text in short]
    assert [got[20 + i] for i in range(60)] == changed


def test_varying_words_of_short_lines_are_fields(spark):
    rng = random.Random(23)
    names = ["".join(rng.choices("ABCDEFGH", k=5)) for _ in range(60)]
    # made-up bylines and notices
    byline = lambda: f"Posted by {rng.choice(names)} {rng.choice(names)} in {rng.choice(names[:5])}"
    texts = [f"{byline()}\n{prose(30, rng)}\nWrite to {names[i]} for more about this\n{prose(25, rng)}" for i in range(40)]
    # sentences that only begin alike are no template
    alike = [f"It was {prose(6, rng)}\n{prose(20, rng)}" for _ in range(30)]
    rows = list(enumerate(texts + alike))
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(40)] == ["\n".join(text.split("\n")[1::2]) for text in texts]
    assert [got[40 + i] for i in range(30)] == alike


def test_notice_counts_however_many_copies_of_one_text_hold_it(spark):
    rng = random.Random(29)
    notice = prose(15, rng)
    single = [f"{prose(40, rng)}\n{notice}" for _ in range(12)]
    lines = [prose(rng.randint(5, 50), rng) for _ in range(8)]
    copies = []
    for i in range(600):  # every third copy has two words changed, some have two lines merged
        own = [line.split() for line in lines]
        for _ in range(2 * (i % 3 == 0)):
            line = rng.choice(own)
            line[rng.randrange(len(line))] = rng.choice(VOCABULARY)
        copies.append("\n".join(map(" ".join, own)).replace("\n", " " if i % 7 == 0 else "\n", 1))
    rows = list(enumerate(single + [f"{text}\n{notice}" for text in copies]))
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(12)] == [text.split("\n")[0] for text in single]
    assert [got[12 + i] for i in range(600)] == copies


def brute_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen: dict[tuple, list[int]] = {}
    for i, run in enumerate(runs):
        seen.setdefault(run, []).append(i)
    repeated = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_rule_statistics_match_brute_force(spark):
    rng = random.Random(13)
    texts = list(ODD)
    for i in range(40):
        words = [rng.choice("ab é # <b> word".split()) for _ in range(rng.randint(1, 60))]
        texts.append("".join(w + rng.choice([" ", "  ", "\n", " ", "\t"]) for w in words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r.s) for r in docs.select("doc_id", quality_rules.rule_statistics("text").alias("s")).collect()}
    assert got == {i: brute_statistics(t) for i, t in enumerate(texts)}


def test_forest_sets_odd_documents_apart(spark):
    rows = [(i, prose(60), 1) for i in range(150)] + [(200 + i, "#$% |" * 60 + prose(40), 0) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judged = quality_rules.judge_documents(docs.drop("quality"), docs.select("doc_id", "quality")).collect()
    assert sum(r.kept for r in judged if r.doc_id < 150) >= 145
    assert not any(r.kept for r in judged if r.doc_id >= 200)


# A made-up site: a menu that names itself, a repeated strap line that does not, and one article per page.
PAGE = """<html><head><title>t</title></head><body><ul class="menu"><li>Home</li></ul>
<div><p>The paper you can trust &amp; read</p></div><script>var a = "<p>no</p>";</script>
<section><h1>{0}</h1><p>Body <b>of</b>&nbsp;page\n {0}<br>on two lines<p>{1}</section>
<form><p>Write to us</p></form></body></html>"""


def test_site_templates_leave_the_article(spark):
    rows = [(i, f"http://a.example/{i}", PAGE.format(f"number {i}", prose(12))) for i in range(12)]
    rows += [(50, None, None), (51, "http://b.example", ""), (52, "x", "<p>alone < here"), (53, "http://a.example/z", "<")]
    got = {r.page_id: r for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, _, html in rows[:12]:
        last = re.search(r"lines<p>(.*)</section>", html)[1]
        assert got[i].text == f"number {i}\n\nBody of page number {i} on two lines\n\n{last}"
        assert got[i].n_chars == len(got[i].text)
    assert [got[i].text for i in (50, 51, 52)] == ["", "", "alone < here"]


def test_texts_repeated_in_different_articles_are_template(spark):
    page = "<article><h1>{}</h1><p>{}</p><div>Get our weekly letter</div></article>"
    rows = [(i, f"http://a.example/{i}", page.format(f"title {i}", f"text {i}")) for i in range(10)]
    rows += [(100 + i, "http://b.example/", page.format("one title", f"text {i}")) for i in range(10)]  # changed copies
    got = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"title {i}\n\ntext {i}" for i in range(10))
    assert all(got[100 + i] == f"one title\n\ntext {i}\n\nGet our weekly letter" for i in range(10))


def test_wrappers_and_partly_telling_names_do_not_hide_the_article():
    article = '<article><h2 class="search-history">Searches</h2><p class="share-price">12</p></article>'
    texts = lambda html: [block[2] for block in html_text.page_blocks(html)]
    for wrapper in ("<form>{}</form>", '<div class="content-sidebar-wrap">{}</div>', "<main>{}</main>"):
        assert texts(wrapper.format(article)) == ["Searches", "12"]
    for beside in ("<aside>{}</aside>", '<div id="comments">{}</div>', '<div class="comment-list">{}</div>'):
        assert texts(beside.format(article)) == []
    assert texts('<article>a<p class="notice">b</p><form>c</form></article>') == ["a"]


@pytest.mark.parametrize("broken", ['<a href="x>', "<a <!  ", "<a '\" ", "<div>", "<p>a<li>"])
def test_broken_markup_takes_time_in_proportion(broken):
    def seconds(times: int) -> float:
        start = time.process_time()
        html_text.page_blocks(broken * times + "<p>end")
        return time.process_time() - start

    assert seconds(8_000) < 10 * seconds(2_000) + 0.5


def test_raking_meets_every_target(spark):
    rows = [(s, l, t, 10 + 7 * i) for i, (s, l, t) in enumerate((s, l, t) for s in "abc" for l in "xy" for t in "pq")]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, tokens long")
    goals = {"source": {"a": 5.0, "b": 3.0, "c": 2.0}, "lang": {"x": 1.0, "y": 1.0}, "topic": {"p": 7.0, "q": 3.0, "r": 9.0}}
    targets = {d: spark.createDataFrame(list(g.items()), f"{d} string, weight double") for d, g in goals.items()}
    fitted = mixing.rake(cells, targets).collect()
    total = sum(r.tokens for r in fitted)
    for dimension, goal in goals.items():
        present = {v: w for v, w in goal.items() if any(r[dimension] == v for r in fitted)}
        for value, weight in present.items():
            share = sum(r.fitted for r in fitted if r[dimension] == value) / total
            assert share == pytest.approx(weight / sum(present.values()), rel=2e-3)


def test_targets_that_cannot_be_met_are_reported(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("b", "y", 10)], "source string, lang string, tokens long")
    goals = {"source": [("a", 9.0), ("b", 1.0)], "lang": [("x", 1.0), ("y", 9.0)]}
    targets = {d: spark.createDataFrame(goal, f"{d} string, weight double") for d, goal in goals.items()}
    with pytest.warns(UserWarning, match="still off"):
        mixing.rake(cells, targets, rounds=2)


def test_mixture_moves_languages_towards_their_targets(spark):
    rows = [(i, prose(50), "en" if i % 10 else "fr", f"s{i % 3}") for i in range(3000)]
    even = spark.createDataFrame([("en", 1.0), ("fr", 1.0)], "lang string, weight double")
    mixed = mixing.mix_documents(spark.createDataFrame(rows, DOCS), {"lang": even})
    tokens = {r.lang: r.n for r in mixed.groupBy("lang").agg(F.sum("copies").alias("n")).collect()}
    assert tokens["fr"] / sum(tokens.values()) == pytest.approx(0.5, abs=0.04)


def test_odd_rows_pass_through_every_operator(spark):
    docs = odd_docs(spark)
    bench = spark.createDataFrame([(1, "no id here"), (None, "one")], "item_id long, text string")
    size = docs.count()
    assert simhash.near_duplicate_groups(docs).count() == size
    assert decontamination.find_contamination(docs, bench).count() == size
    cleaned = line_templates.drop_recurring_lines(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == size
    assert mixing.mix_documents(docs).count() > 0
    labels = spark.createDataFrame([(3, 1), (4, None)], "doc_id long, quality int")
    assert quality_rules.judge_documents(docs, labels).count() == size


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    bench = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert simhash.drop_near_duplicates(none).count() == 0
    assert decontamination.drop_contaminated(none, bench).count() == 0
    assert line_templates.drop_recurring_lines(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert html_text.extract_main_text(pages).count() == 0
    assert quality_rules.judge_documents(none, none.selectExpr("doc_id", "1 as quality")).count() == 0
