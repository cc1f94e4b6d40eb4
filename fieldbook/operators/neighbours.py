"""Compare each row with its neighbour inside a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _window(within: Sequence[str], order: str):
    # Ascending with nulls first, which is Spark's default order for a window.
    return Window.partitionBy(*within).orderBy(F.col(order).asc_nulls_first())


def with_previous(
    df: DataFrame, within: Sequence[str], order: str, value: str, name: str
) -> DataFrame:
    """Adds ``name``: ``value`` of the row just before this one in ``order``, or null.

    Meant for aggregated rows, where a group holds few rows.
    """
    return df.withColumn(name, F.lag(value, 1).over(_window(within, order)))


def with_next(
    df: DataFrame, within: Sequence[str], order: str, value: str, name: str
) -> DataFrame:
    """Adds ``name``: ``value`` of the row just after this one in ``order``, or null."""
    return df.withColumn(name, F.lead(value, 1).over(_window(within, order)))
