"""Operators against brute-force versions on small made-up rows with ties and nulls."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldbook.operators import (
    count_distinct_values,
    dense_rank_top,
    rank_top_rows,
    rename_positional,
    union_all,
    with_next,
    with_previous,
)


def _rank_brute(rows, k):
    out = []
    for g, v, i in rows:
        same = [r for r in rows if r[0] == g]
        if v is None:
            rank = 1 + sum(1 for r in same if r[1] is not None)
        else:
            rank = 1 + sum(1 for r in same if r[1] is not None and r[1] > v)
        if rank <= k:
            out.append((g, v, i, rank))
    return sorted(out, key=repr)


def _dense_brute(rows, k):
    values = sorted({v for _, v, _ in rows if v is not None}, reverse=True)
    out = []
    for g, v, i in rows:
        rank = len(values) + 1 if v is None else values.index(v) + 1
        if rank <= k:
            out.append((g, v, i, rank))
    return sorted(out, key=repr)


def _random_rows(seed):
    rnd = random.Random(seed)
    groups = ["a", "b", None]
    return [
        (rnd.choice(groups), rnd.choice([None, 0, 1, 1, 2, 3, 5, 5, 8]), i)
        for i in range(60)
    ]


def test_rank_top_rows_matches_brute_force(spark):
    for seed in range(3):
        rows = _random_rows(seed)
        df = spark.createDataFrame(rows, "g string, v int, i int")
        for k in (1, 3, 10):
            got = sorted(map(tuple, rank_top_rows(df, "v", k, within=["g"]).collect()), key=repr)
            want = _rank_brute(rows, k)
            assert got == want


def test_dense_rank_top_global_matches_brute_force(spark):
    for seed in range(3):
        rows = _random_rows(seed)
        df = spark.createDataFrame(rows, "g string, v int, i int")
        for k in (1, 3, 8):
            got = sorted(map(tuple, dense_rank_top(df, "v", k).collect()), key=repr)
            assert got == _dense_brute(rows, k)


def test_dense_rank_top_null_joins_when_few_values(spark):
    df = spark.createDataFrame([("x", 5), ("y", None), ("z", 5)], "s string, v long")
    got = sorted(map(tuple, dense_rank_top(df, "v", 3).collect()), key=repr)
    assert got == sorted([("x", 5, 1), ("z", 5, 1), ("y", None, 2)], key=repr)


def test_dense_rank_top_within_groups(spark):
    df = spark.createDataFrame(
        [("a", "d1", 5), ("a", "d2", 5), ("a", "d3", 4), ("a", "d4", 1), ("a", "d5", 0), (None, "d6", 2)],
        "s string, d string, v long",
    )
    got = sorted(map(tuple, dense_rank_top(df, "v", 3, within=["s"]).collect()), key=repr)
    assert got == sorted(
        [("a", "d1", 5, 1), ("a", "d2", 5, 1), ("a", "d3", 4, 2), ("a", "d4", 1, 3), (None, "d6", 2, 1)],
        key=repr,
    )


def test_count_distinct_values_counts_null(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "c string")
    assert count_distinct_values(df, "c", "n").first().n == 3


def test_neighbours_follow_code_point_order_nulls_first(spark):
    df = spark.createDataFrame(
        [("s", "M", 1), ("s", "F", 2), ("s", None, 3), ("s", "f", 4), ("s", "T", 5)],
        "state string, gender string, v int",
    )
    prev = {r.gender: r.p for r in with_previous(df, ["state"], "gender", "v", "p").collect()}
    nxt = {r.gender: r.n for r in with_next(df, ["state"], "gender", "v", "n").collect()}
    assert prev == {None: None, "F": 3, "M": 2, "T": 1, "f": 5}
    assert nxt == {None: 2, "F": 1, "M": 5, "T": 4, "f": None}


def test_rename_positional(spark):
    df = spark.createDataFrame([(1, 2, 3)], "_c0 int, _c1 int, _c2 int")
    assert rename_positional(df, ["a", "b"]).columns == ["a", "b", "_c2"]
    assert rename_positional(df, ["a", "b", "c", "d"]).columns == ["a", "b", "c"]


def test_union_all_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,)], "x int")
    assert union_all([a, a, a]).count() == 3


def test_pivot_discovered_equals_conditional_sums(spark):
    from pyspark.sql import functions as F

    from fieldbook.operators import conditional_sums, pivot_discovered

    df = spark.createDataFrame(
        [("s", "d1", "A", 1.0), ("s", "d1", "A", 2.0), ("s", "d1", "B", 5.0), ("t", "d2", "B", None)],
        "k string, d string, c string, v double",
    )
    found = pivot_discovered(df, ["k", "d"], "c", F.sum("v"))
    listed = pivot_discovered(df, ["k", "d"], "c", F.sum("v"), values=["A", "B"])
    wide = conditional_sums(df, ["k", "d"], "c", "v", {"A": "A", "B": "B"})
    want = sorted(map(tuple, wide.collect()), key=repr)
    assert sorted(map(tuple, found.collect()), key=repr) == want
    assert sorted(map(tuple, listed.collect()), key=repr) == want


GROUPED_ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-3, 6))),
    min_size=1,
    max_size=30,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(GROUPED_ROWS, st.integers(1, 5))
def test_top_k_operators_on_generated_rows(spark, pairs, k):
    rows = [(g, v, i) for i, (g, v) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "g string, v int, i int")
    got_rank = sorted(map(tuple, rank_top_rows(df, "v", k, within=["g"]).collect()), key=repr)
    assert got_rank == _rank_brute(rows, k)
    got_dense = sorted(map(tuple, dense_rank_top(df, "v", k).collect()), key=repr)
    assert got_dense == _dense_brute(rows, k)
