"""Validation of delivered text lines: typed rows for good lines, reasons for the rest.

The parsers work on any DataFrame with a text column ``line`` (plus whatever
identifies the line, such as ``line_id``, ``file_name`` and ``line_no``). They are
plain projections, so they stream as well as they batch and never shuffle.

Each line is split or CSV-parsed exactly once. A filter on fields of a parsed
struct would be pushed below the projection that parses it, and the optimizer
would then repeat the parse for every field the filter reads. So the parsed
value is wrapped in a one-element array, checked with a lambda, and exploded:
a line that fails the check yields no row, and there is no filter to push.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.functions.dates import is_compact_date
from fieldbook.functions.values import WHOLE_NUMBER_PATTERN, decimal_value
from fieldbook.schemas import ENROLMENT_SCHEMA, OBSERVATION_COLUMNS

FIELD_COUNT = "field_count"
BAD_DATE = "bad_date"
BAD_VALUE = "bad_value"
EMPTY = "empty"

QUARANTINE_COLUMNS = ("line_id", "file_name", "line_no", "line")


def _non_empty(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line") != "")


def _when_valid(parsed: Column, reason: Callable[[Column], Column]) -> Column:
    """``parsed`` once, as an array holding it when ``reason`` is null, else empty."""
    return F.filter(F.array(parsed), lambda value: reason(value).isNull())


def _reasons(parsed: Column, reason: Callable[[Column], Column]) -> Column:
    """An array holding the rejection reason of ``parsed``, or empty when it is valid."""
    return F.filter(F.transform(F.array(parsed), reason), lambda r: r.isNotNull())


def _present(columns: Sequence[str], lines: DataFrame) -> list[str]:
    return [c for c in columns if c in lines.columns]


# --- daily reading lines: 8 fields, no quoting -------------------------------------


def _observation_fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def observation_fields_reason(fields: Column) -> Column:
    """Why split reading fields are rejected: ``field_count``, ``bad_date``, or null.

    A valid line splits at every comma into exactly 8 fields and its second field
    is an eight-digit ``yyyyMMdd`` day that exists.
    """
    return F.when(F.size(fields) != 8, F.lit(FIELD_COUNT)).when(
        ~is_compact_date(F.get(fields, 1)), F.lit(BAD_DATE)
    )


def parse_observation_lines(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Valid reading lines as raw rows: ``keep`` columns, then the 8 text fields.

    Empty lines are skipped. An empty field becomes null; other text stays as it
    is, without trimming or case change. Lines with the same text each give a row.
    """
    valid = _when_valid(_observation_fields(F.col("line")), observation_fields_reason)
    fields = F.col("_fields")
    return (
        _non_empty(lines)
        .select(*keep, F.explode(valid).alias("_fields"))
        .select(
            *keep,
            *[
                F.nullif(F.get(fields, i), F.lit("")).alias(name)
                for i, name in enumerate(OBSERVATION_COLUMNS)
            ],
        )
    )


def quarantine_observation_lines(
    lines: DataFrame, keep: Sequence[str] = QUARANTINE_COLUMNS
) -> DataFrame:
    """Non-empty reading lines that fail validation, unchanged, with their reason."""
    reasons = _reasons(_observation_fields(F.col("line")), observation_fields_reason)
    return _non_empty(lines).select(*_present(keep, lines), F.explode(reasons).alias("reason"))


def classify_observation_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every reading line once: ``keep`` columns, ``reason``, ``line``, then the 8 text fields.

    A valid line has its fields and neither reason nor text; a rejected one its reason
    and text and no fields. Empty lines have the reason ``empty``. Storing this result
    takes one pass over the lines where separate results for both kinds take two.
    """
    split = lines.select(*keep, "line", _observation_fields(F.col("line")).alias("_fields"))
    reason = F.when(F.col("line") == "", F.lit(EMPTY)).otherwise(
        observation_fields_reason(F.col("_fields"))
    )
    valid = F.col("reason").isNull()
    return split.select(*keep, "line", "_fields", reason.alias("reason")).select(
        *keep,
        "reason",
        F.when(~valid, F.col("line")).alias("line"),
        *[
            F.when(valid, F.nullif(F.get("_fields", i), F.lit(""))).alias(name)
            for i, name in enumerate(OBSERVATION_COLUMNS)
        ],
    )


# --- fixed-schema comma-separated lines, double quotes around commas -------------

_CORRUPT = "_malformed_text"
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _text_record(line: Column, schema: T.StructType) -> Column:
    """The line split by Spark's CSV parser into one text field per schema column.

    The parser removes the quotes around a field that holds commas and marks a
    line with another field count in the corrupt-record field.
    """
    ddl = ", ".join(f"`{f.name}` string" for f in schema.fields) + f", `{_CORRUPT}` string"
    return F.from_csv(
        line, ddl, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "nullValue": ""}
    )


def _typed(text: Column, data_type: T.DataType) -> Column:
    """The field's text as ``data_type``, or null when it is not a value of that type.

    Whole numbers must be ``-?[0-9]+`` within the type's range, decimals plain
    decimal numbers, dates ``yyyy-MM-dd``; anything else goes through ``try_cast``.
    """
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, _INTEGRAL):
        return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return decimal_value(text).cast(data_type)
    if isinstance(data_type, T.DateType):
        return F.try_to_date(text, "yyyy-MM-dd")
    return text.try_cast(data_type)


def _record_reason(schema: T.StructType) -> Callable[[Column], Column]:
    """``field_count`` or ``bad_value`` for a parsed record, or null if well formed."""

    def reason(record: Column) -> Column:
        typed = [f for f in schema.fields if not isinstance(f.dataType, T.StringType)]
        fits = F.lit(True)
        for f in typed:
            fits = fits & (record[f.name].isNull() | _typed(record[f.name], f.dataType).isNotNull())
        return F.when(record[_CORRUPT].isNotNull(), F.lit(FIELD_COUNT)).when(
            ~fits, F.lit(BAD_VALUE)
        )

    return reason


def parse_delimited_lines(
    lines: DataFrame, schema: T.StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Well-formed lines read with a fixed schema (``keep`` columns, then the fields).

    A line is well formed when it has exactly one field per schema column (commas
    inside a double-quoted field do not split it) and every non-empty field is a
    value of its column's type. Empty fields become null; text is kept verbatim.
    Malformed lines are dropped whatever is selected or counted afterwards,
    unlike the CSV reader's ``DROPMALFORMED`` mode, whose result depends on the
    columns it is asked for.
    """
    valid = _when_valid(_text_record(F.col("line"), schema), _record_reason(schema))
    record = F.col("_record")
    values = [_typed(record[f.name], f.dataType).alias(f.name) for f in schema.fields]
    return (
        _non_empty(lines)
        .select(*keep, F.explode(valid).alias("_record"))
        .select(*keep, *values)
    )


def quarantine_delimited_lines(
    lines: DataFrame, schema: T.StructType, keep: Sequence[str] = QUARANTINE_COLUMNS
) -> DataFrame:
    """Non-empty lines that :func:`parse_delimited_lines` drops, unchanged, with the reason."""
    reasons = _reasons(_text_record(F.col("line"), schema), _record_reason(schema))
    return _non_empty(lines).select(*_present(keep, lines), F.explode(reasons).alias("reason"))


# --- enrolment lines: the 14 enrolment fields ---------------------------------------


def parse_enrolment_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Well-formed enrolment lines as typed rows (``keep`` columns, then the 14 fields).

    Well formed: exactly 14 fields, and age, cards generated and rejections each
    empty or a whole number (optional minus) within 32-bit range. So a header line,
    a 13- or 15-field line or text like ``x``, ``1.5``, ``NA`` or ``99999999999``
    in those fields drops the line.
    """
    return parse_delimited_lines(lines, ENROLMENT_SCHEMA, keep)


def quarantine_enrolment_lines(
    lines: DataFrame, keep: Sequence[str] = QUARANTINE_COLUMNS
) -> DataFrame:
    """Non-empty enrolment lines the fixed-schema read drops, unchanged, with the reason."""
    return quarantine_delimited_lines(lines, ENROLMENT_SCHEMA, keep)
