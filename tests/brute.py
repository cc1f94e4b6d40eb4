"""Plain-Python restatements of the line rules, used to check the Spark parsers."""

from __future__ import annotations

import csv
import datetime
import re

ENROLMENT_INTS = (9, 10, 11)
WHOLE = re.compile(r"-?[0-9]+")
EIGHT_DIGITS = re.compile(r"[0-9]{8}")


def _int_or_none(text: str):
    if text == "":
        return None
    if not WHOLE.fullmatch(text):
        raise ValueError(text)
    value = int(text)
    if not -(2**31) <= value < 2**31:
        raise ValueError(text)
    return value


def enrolment_fields(line: str):
    """The 14 typed fields of a well-formed enrolment line, or None if malformed."""
    fields = next(csv.reader([line]))
    if len(fields) != 14:
        return None
    try:
        ints = {i: _int_or_none(fields[i]) for i in ENROLMENT_INTS}
    except ValueError:
        return None
    return tuple(ints[i] if i in ints else (f if f != "" else None) for i, f in enumerate(fields))


def is_real_day(text: str) -> bool:
    if not EIGHT_DIGITS.fullmatch(text or ""):
        return False
    try:
        datetime.datetime.strptime(text, "%Y%m%d")
    except ValueError:
        return False
    return True


def observation_reason(line: str):
    fields = line.split(",")
    if len(fields) != 8:
        return "field_count"
    if not is_real_day(fields[1]):
        return "bad_date"
    return None
