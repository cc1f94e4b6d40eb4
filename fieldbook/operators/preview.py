"""Stable previews: sort first, then take the first rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows ascending by ``order``, nulls first.

    Spark plans ``orderBy().limit()`` as a per-partition top-n followed by a merge of
    at most n rows per partition, so nothing close to the whole table is moved.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
