"""Reusable DataFrame operators: distinct counts, tie-aware top-k, neighbours, reshaping."""

from fieldbook.operators.distinct import count_distinct_values
from fieldbook.operators.neighbours import with_next, with_previous
from fieldbook.operators.preview import first_rows
from fieldbook.operators.reshape import (
    conditional_sums,
    pivot_discovered,
    rename_positional,
    union_all,
)
from fieldbook.operators.topk import dense_rank_top, rank_top_rows

__all__ = [
    "conditional_sums",
    "count_distinct_values",
    "dense_rank_top",
    "first_rows",
    "pivot_discovered",
    "rank_top_rows",
    "rename_positional",
    "union_all",
    "with_next",
    "with_previous",
]
