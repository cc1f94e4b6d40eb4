"""Exact distinct counts in which null is a value of its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_distinct_values(df: DataFrame, columns: Sequence[str] | str, name: str) -> DataFrame:
    """One row: the number of distinct value combinations of ``columns``.

    Unlike ``count(DISTINCT c)``, a null counts as one more value. ``distinct`` runs
    as a partial then final hash aggregate, so only distinct keys cross the shuffle.
    """
    cols = [columns] if isinstance(columns, str) else list(columns)
    return df.select(*cols).distinct().agg(F.count(F.lit(1)).alias(name))
