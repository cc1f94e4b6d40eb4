"""Column expressions built only from Spark's native functions."""

from fieldbook.functions.dates import parse_compact_date
from fieldbook.functions.values import decimal_value, whole_number_int

__all__ = ["decimal_value", "parse_compact_date", "whole_number_int"]
