"""Unions, pivots and positional renames."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stacks same-shaped frames by position, keeping duplicates."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_all needs at least one DataFrame")
    return functools.reduce(DataFrame.union, frames)


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Gives column i the i-th name, whatever the current names are.

    Surplus names are ignored and surplus columns keep their names.
    """
    current = df.columns
    renamed = list(names[: len(current)]) + current[len(names) :]
    return df.toDF(*renamed)


def conditional_sums(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    value: Column | str,
    categories: Mapping[str, str],
    finish: Callable[[str, Column], Column] | None = None,
) -> DataFrame:
    """Long to wide with known categories: one ``sum(value if category == c)`` per column.

    ``categories`` maps each category value to its output column. One hash aggregate
    does the whole reshape, with a single shuffle after map-side partial sums; a
    ``pivot`` would first run a job to discover the categories. ``finish(column, sum)``
    may post-process each sum.
    """
    v = F.col(value) if isinstance(value, str) else value
    aggs = []
    for code, column in categories.items():
        total = F.sum(F.when(F.col(category) == F.lit(code), v))
        aggs.append((finish(column, total) if finish else total).alias(column))
    return df.groupBy(*keys).agg(*aggs)


def pivot_discovered(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    aggregate: Column,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Generic pivot whose categories may be found in the data.

    Passing ``values`` skips the discovery job; without them Spark first collects
    the distinct categories, which must be few.
    """
    grouped = df.groupBy(*keys)
    if values is None:
        return grouped.pivot(category).agg(aggregate)
    return grouped.pivot(category, list(values)).agg(aggregate)
