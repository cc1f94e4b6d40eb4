"""Parsing of compact ``yyyyMMdd`` day strings without Python code per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly eight ASCII digits; \z so that a trailing line break does not match.
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"


def _column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_compact_date(col: Column | str, strict: bool = False) -> Column:
    """The ``yyyyMMdd`` text as a date.

    Text must be exactly eight digits forming a real calendar day; nothing is
    trimmed. Lenient mode gives null for anything else; strict mode fails the
    query on the first null or invalid text instead.

    The eight digits are rewritten as ``yyyy-MM-dd`` and read by Spark's
    format-free date parser, which checks the calendar like the pattern-based
    parser but costs about a third as much; the text is parsed once per row.
    """
    text = _column(col)
    iso = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    parsed = F.when(text.rlike(COMPACT_DATE_PATTERN), F.try_to_date(iso))
    if not strict:
        return parsed
    message = F.concat(
        F.lit("invalid yyyyMMdd date: "), F.coalesce(text, F.lit("NULL"))
    )
    return F.coalesce(parsed, F.raise_error(message))


def is_compact_date(col: Column | str) -> Column:
    """True when the text is a valid ``yyyyMMdd`` day, false otherwise (never null)."""
    return F.coalesce(parse_compact_date(col).isNotNull(), F.lit(False))


def parse_iso_date(col: Column | str) -> Column:
    """The ``yyyy-MM-dd`` text as a date; null for anything else, nothing is trimmed."""
    text = _column(col)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text))
