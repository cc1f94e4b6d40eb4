"""Top-k with ties, built so that no group's rows meet in one task.

Two rankings are offered, both descending with nulls last:

* :func:`rank_top_rows` — rank with gaps over raw rows (rank = 1 + number of rows
  with a larger value). It ranks a per-group histogram of values rather than the
  rows, so a group holding a third of the table costs no more than a small one.
* :func:`dense_rank_top` — dense rank (1 + number of distinct larger values),
  meant for aggregated rows such as one row per state or district.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_match(pairs):
    return functools.reduce(
        operator.and_, [F.col(a).eqNullSafe(F.col(b)) for a, b in pairs]
    )


def rank_top_rows(
    df: DataFrame,
    by: str,
    k: int,
    within: Sequence[str] = (),
    rank_name: str = "rank",
) -> DataFrame:
    """All rows whose rank by ``by`` (descending, gaps after ties) is at most ``k``.

    Rank is computed per group of ``within`` (null is a group) on the histogram
    ``(group, value) -> rows``: a running sum of the counts of larger values.
    The histogram is a partial+final aggregate, so the shuffle carries one row per
    distinct value per map task, not the rows themselves. The rows are then kept
    by a broadcast of the at most ``k`` ranked values per group, so they are cut where
    they are scanned; ``within`` should name groups as few as states or regions. Ties are all kept, so a
    group may give more than ``k`` rows, and repeated rows each appear.
    """
    within = list(within)
    histogram = df.groupBy(*within, by).agg(F.count(F.lit(1)).alias("_rows"))
    larger = (
        Window.partitionBy(*within)
        .orderBy(F.col(by).desc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    keys = [*within, by]
    aliases = {c: f"_top_key_{i}" for i, c in enumerate(keys)}
    ranked = histogram.select(
        *[F.col(c).alias(aliases[c]) for c in keys],
        (F.coalesce(F.sum("_rows").over(larger), F.lit(0)) + 1)
        .cast("int")
        .alias(rank_name),
    ).where(F.col(rank_name) <= k)
    joined = df.join(F.broadcast(ranked), _null_safe_match([(c, aliases[c]) for c in keys]), "inner")
    return joined.select(*df.columns, rank_name)


def dense_rank_top(
    df: DataFrame,
    by: str,
    k: int,
    within: Sequence[str] = (),
    rank_name: str = "rank",
) -> DataFrame:
    """Rows whose dense rank by ``by`` (descending, nulls last) is at most ``k``.

    Without ``within`` the ranking is global: the ``k`` largest distinct values are
    found with a distributed top-k (``orderBy().limit(k)``), numbered, and joined
    back through a broadcast of those at most ``k`` rows. A null value ranks one
    past the number of distinct non-null values, so it joins only when fewer than
    ``k`` such values exist. With ``within`` the rank restarts per group; the
    window's filter becomes a ``WindowGroupLimit`` that trims each group before
    the shuffle. Ties are all kept.
    """
    if within:
        w = Window.partitionBy(*within).orderBy(F.col(by).desc_nulls_last())
        return df.withColumn(rank_name, F.dense_rank().over(w)).where(
            F.col(rank_name) <= k
        )
    key = "_top_value"
    order = F.col(key).desc_nulls_last()
    top = (
        df.select(F.col(by).alias(key))
        .distinct()
        .orderBy(order)
        .limit(k)
        .withColumn(rank_name, F.row_number().over(Window.orderBy(order)))
    )
    joined = df.join(F.broadcast(top), F.col(by).eqNullSafe(F.col(key)), "inner")
    return joined.select(*df.columns, rank_name)
