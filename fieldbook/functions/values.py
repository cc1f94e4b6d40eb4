"""Lenient readers of numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign and fraction, white space around it allowed.
DECIMAL_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\z"

# A whole number with an optional minus sign and nothing else.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"


def _column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decimal_value(col: Column | str) -> Column:
    """The text read as a double when it is a plain decimal number, else null.

    Spark's own string-to-double cast also takes ``NaN``, ``Infinity`` and Java
    suffixes such as ``1d``; junk of that kind must count as missing, so the text
    is matched first and only the matched number is cast. Text that is exactly how a
    whole number is written, as most readings are, needs no matching.
    """
    text = _column(col)
    whole = text.try_cast("bigint")
    number = F.regexp_extract(text, DECIMAL_PATTERN, 1)
    return F.coalesce(
        F.when(whole.cast("string") == text, whole.cast("double")),
        F.nullif(number, F.lit("")).try_cast("double"),
    )


def whole_number_int(col: Column | str) -> Column:
    """The text as a 32-bit int when it is ``-?[0-9]+`` within range, else null."""
    c = _column(col)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("int"))


def is_whole_number_or_null(col: Column | str) -> Column:
    """True for null and for text that :func:`whole_number_int` accepts."""
    c = _column(col)
    return c.isNull() | whole_number_int(c).isNotNull()
