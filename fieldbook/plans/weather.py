"""Weather curation: daily station readings in long form to one typed row per day.

Every plan here reads the raw readings (eight text columns) and is a pure
``DataFrame -> DataFrame`` function. The design points:

* One scan. The nine element codes are filtered in a single pass (the filter is
  pushed into the Parquet scan) instead of nine scans and a union.
* One shuffle. The wide row is built with nine conditional sums in one hash
  aggregate keyed by station and day text, so map-side partial sums shrink the
  data before the exchange; ``pivot`` would add a discovery job and a second
  shuffle. A station holding a tenth of all readings spreads over its days.
* Values are read leniently: a decimal number with white space around it, other
  text and null count as missing (a sum of none is null).
* Dates are parsed after aggregation, once per station-day, and only for the nine
  codes, so readings of other elements can never fail the job. The strict check
  raises when the date is computed; a plan that never reads the date (a bare
  row count) does not evaluate it.
* Sums are divided, narrowed to 32-bit float and rounded half up to two places,
  matching a stored ``float`` column read back as a rounded double.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.dates import parse_compact_date
from fieldbook.functions.values import decimal_value
from fieldbook.operators.preview import first_rows
from fieldbook.operators.reshape import conditional_sums
from fieldbook.schemas import (
    ELEMENT_CODES,
    ELEMENTS,
    ELEMENTS_BY_CODE,
    EXPORT_MEASURES,
    OBSERVATION_COLUMNS,
)

STATION = "station_identifier"
DATE = "observation_date"
TYPE = "observation_type"
VALUE = "observation_value"


def _scaled(total: Column, divisor: int) -> Column:
    """Sum divided by the element's divisor, as a 32-bit float."""
    return (total / F.lit(divisor)).cast("float")


def _rounded(total: Column, divisor: int) -> Column:
    """Scaled float widened back to double and rounded half up to 2 places.

    For whole totals below a million, as most are, the quotient is that number already:
    it has one decimal place, and the float is less than half a hundredth away from it.
    """
    plain = (F.rint(total) == total) & (F.abs(total) < 1_000_000)
    return F.when(plain, total / F.lit(divisor)).otherwise(
        F.round(_scaled(total, divisor).cast("double"), 2)
    )


def element_day_totals(observations: DataFrame, code: str) -> DataFrame:
    """Per station and day text, the scaled sum of one element's readings.

    Rows whose code equals ``code`` exactly are kept (case and white space
    matter); every repeated or flagged reading adds to the sum. Columns:
    ``station_identifier``, ``observation_date`` (text, unchecked),
    ``weather_category`` (the element's label) and ``calculation_result`` (float,
    null when no value of the day is a number).
    """
    element = ELEMENTS_BY_CODE[code]
    return (
        observations.where(F.col(TYPE) == F.lit(code))
        .groupBy(STATION, DATE)
        .agg(_scaled(F.sum(decimal_value(VALUE)), element.divisor).alias("calculation_result"))
        .select(
            STATION,
            DATE,
            F.lit(element.label).alias("weather_category"),
            "calculation_result",
        )
    )


def _by_code(mapping: dict[str, Column]) -> Column:
    code = F.col(TYPE)
    expr = None
    for key, value in mapping.items():
        expr = F.when(code == key, value) if expr is None else expr.when(code == key, value)
    return expr


def daily_element_totals(observations: DataFrame) -> DataFrame:
    """All nine element totals stacked: one row per station, day text and code present.

    Equal to the nine :func:`element_day_totals` unioned, computed in one scan and
    one aggregate keyed by station, day and code.
    """
    sums = (
        observations.where(F.col(TYPE).isin(*ELEMENT_CODES))
        .groupBy(STATION, DATE, TYPE)
        .agg(F.sum(decimal_value(VALUE)).alias("_sum"))
    )
    label = _by_code({e.code: F.lit(e.label) for e in ELEMENTS})
    divisor = _by_code({e.code: F.lit(e.divisor) for e in ELEMENTS})
    return sums.select(
        STATION,
        DATE,
        label.alias("weather_category"),
        (F.col("_sum") / divisor).cast("float").alias("calculation_result"),
    )


def day_sums(observations: DataFrame) -> DataFrame:
    """Per station and day text with a reading of the nine codes, each code's raw sum.

    The single aggregate behind the wide plans; the sums are unscaled doubles,
    null where the code is absent or none of its values is a number.
    """
    known = observations.where(F.col(TYPE).isin(*ELEMENT_CODES)).select(
        STATION, DATE, TYPE, decimal_value(VALUE).alias("_value")
    )
    return conditional_sums(
        known, [STATION, DATE], TYPE, "_value", {e.code: e.label for e in ELEMENTS}
    )


def measures_from_sums(sums: DataFrame, fill: float | None = None) -> list[Column]:
    """The nine rounded measures from :func:`day_sums` columns, optionally zero-filled."""
    out = []
    for e in ELEMENTS:
        measure = _rounded(F.col(e.label), e.divisor)
        if fill is not None:
            measure = F.coalesce(measure, F.lit(float(fill)))
        out.append(measure.alias(e.label))
    return out


def pivot_measures(observations: DataFrame) -> DataFrame:
    """One row per station and day text, nine rounded measures, null where absent."""
    sums = day_sums(observations)
    return sums.select(STATION, DATE, *measures_from_sums(sums))


def curate_sums(sums: DataFrame, strict_dates: bool = True, fill: float = 0.0) -> DataFrame:
    """Curated rows from :func:`day_sums`: real date, measures rounded and zero-filled."""
    day = parse_compact_date(DATE, strict=strict_dates)
    if strict_dates:
        # The filter keeps every row. Naming a sum holds it above the aggregate, so an
        # invalid day fails a count too, while days of other codes are never parsed.
        sums = sums.where(day.isNotNull() | (F.col(ELEMENTS[0].label) >= 0))
    return sums.select(STATION, day.alias(DATE), *measures_from_sums(sums, fill=fill))


def curate(observations: DataFrame, strict_dates: bool = True, fill: float = 0.0) -> DataFrame:
    """The curated table: one row per station and day with any of the nine codes.

    ``observation_date`` becomes a date; with ``strict_dates`` a day text that is not
    eight digits forming a real date fails the query (otherwise the date is null).
    Absent or all-junk measures become ``fill`` (0.0), so a missing reading looks
    like a zero, as in the stored table.
    """
    return curate_sums(day_sums(observations), strict_dates=strict_dates, fill=fill)


def export_rows(curated: DataFrame) -> DataFrame:
    """What the curation job writes: no minimum temperature, date renamed, date order.

    The global sort range-partitions by date, so written part files follow one
    another in date order. Station is a second sort key only so that the range
    partitioner can split one heavy day over several tasks.
    """
    return curated.orderBy(F.col(DATE).asc_nulls_first(), F.col(STATION).asc_nulls_first()).select(
        STATION, F.col(DATE).alias("observation_date_format"), *EXPORT_MEASURES
    )


def raw_row_count(observations: DataFrame) -> DataFrame:
    """One row: the number of raw rows, repeated and malformed ones included."""
    return observations.agg(F.count(F.lit(1)).alias("row_count"))


def curated_row_count(observations: DataFrame) -> DataFrame:
    """One row: distinct station and day-text pairs having any of the nine codes.

    Values do not matter, so a day whose values are all junk still counts.
    """
    return (
        observations.where(F.col(TYPE).isin(*ELEMENT_CODES))
        .select(STATION, DATE)
        .distinct()
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def raw_sample(observations: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` raw rows sorted by all eight columns (code points, nulls first)."""
    return first_rows(observations.select(*OBSERVATION_COLUMNS), OBSERVATION_COLUMNS, n)


def curated_sample(curated: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` curated rows by date, then station."""
    return first_rows(curated, [DATE, STATION], n)


def with_parsed_dates(observations: DataFrame, strict: bool = False) -> DataFrame:
    """Every raw row plus ``observation_date_format``, the day text as a date.

    Lenient by default: text that is not exactly eight digits forming a real day
    (null, empty, seven digits, dashes, letters, 30 February, month 13) gives null;
    nothing is trimmed. ``strict`` fails the job on the first such text, also where the
    dates are never read, as in a count. Native expressions only, so the step stays
    inside whole-stage code generation.
    """
    if strict:
        observations = observations.where(parse_compact_date(DATE, strict=True).isNotNull())
    return observations.select(
        *OBSERVATION_COLUMNS,
        parse_compact_date(DATE, strict=strict).alias("observation_date_format"),
    )


def monthly_station_totals(observations: DataFrame) -> DataFrame:
    """Per station, month and element: the month's total and how many days reported it.

    ``month`` is the ``yyyy-MM`` of the day text (null when the text is not a valid
    day), ``monthly_total`` the sum of the scaled daily totals and ``monthly_mean`` their
    mean over the days with a number, both rounded half up to 2 places (null when no day
    had one), ``days_reported`` the days with a numeric total, ``days_with_readings`` the
    days with any reading of the element.

    Days and months are summed with all elements side by side and only the months are
    stacked, so that a task keeps one entry per station-day, not one per element of it.
    """
    known = observations.where(F.col(TYPE).isin(*ELEMENT_CODES)).withColumn("_value", decimal_value(VALUE))
    bits = {e.code: F.lit(1 << i) for i, e in enumerate(ELEMENTS)}
    days = known.groupBy(STATION, DATE).agg(
        F.bit_or(_by_code(bits)).alias("_present"), *[_sum_of(e.code).alias(e.label) for e in ELEMENTS]
    )
    month = F.date_format(parse_compact_date(DATE), "yyyy-MM").alias("month")
    scaled = [_scaled(F.col(e.label), e.divisor).cast("double").alias(e.label) for e in ELEMENTS]
    months = days.select(STATION, month, "_present", *scaled).groupBy(STATION, "month").agg(
        *[F.sum(e.label).alias(e.label) for e in ELEMENTS],
        *[F.count(e.label).alias(f"_reported_{e.label}") for e in ELEMENTS],
        *[F.count_if(F.col("_present").bitwiseAND(bits[e.code]) != 0).alias(f"_read_{e.label}") for e in ELEMENTS],
    )
    figures = [
        F.struct(
            F.lit(e.label).alias("weather_category"),
            F.round(e.label, 2).alias("monthly_total"),
            F.round(F.try_divide(e.label, f"_reported_{e.label}"), 2).alias("monthly_mean"),
            F.col(f"_reported_{e.label}").alias("days_reported"),
            F.col(f"_read_{e.label}").alias("days_with_readings"),
        )
        for e in ELEMENTS
    ]
    return months.select(STATION, "month", F.inline(F.array(*figures))).where(F.col("days_with_readings") > 0)


def yearly_station_coverage(observations: DataFrame) -> DataFrame:
    """Per station, year and element: how many days reported a number and how many had readings.

    Built on the daily element totals: ``year`` is the ``yyyy`` of the day text
    (null when the text is not a valid day), ``days_reported`` counts days whose
    total is a number, ``days_with_readings`` days with any reading of the element.
    It tells which stations can feed yearly summaries.
    """
    daily = daily_element_totals(observations).withColumn(
        "year", F.year(parse_compact_date(DATE))
    )
    return daily.groupBy(STATION, "year", "weather_category").agg(
        F.count("calculation_result").alias("days_reported"),
        F.count(F.lit(1)).alias("days_with_readings"),
    )


def curated_changes(observations: DataFrame, delivered: DataFrame) -> DataFrame:
    """The curated rows that ``delivered`` readings add to or alter in the curated table.

    ``change`` is ``insert`` for a station-day the observations do not have and
    ``update`` where any measure differs; upserting the rows into the curated table of
    the observations gives the table of both. The two inputs are summed side by side
    in one aggregate, so there is no join. A null or invalid day among the observations
    of the nine codes fails the query, as it fails the curation.
    """
    columns = [STATION, DATE, TYPE, VALUE]
    both = (
        observations.select(*columns, F.lit(False).alias("_new"))
        .unionByName(delivered.select(*columns, F.lit(True).alias("_new")))
        .where(F.col(TYPE).isin(*ELEMENT_CODES))
        .withColumn("_value", decimal_value(VALUE))
    )
    sums = both.groupBy(STATION, DATE).agg(
        F.count_if("_new").alias("_delivered"),
        F.count_if(~F.col("_new")).alias("_stored"),
        *[_sum_of(e.code).alias(e.label) for e in ELEMENTS],
        *[_sum_of(e.code, ~F.col("_new")).alias(f"_old_{e.label}") for e in ELEMENTS],
    )
    day = parse_compact_date(DATE, strict=True)
    # One condition for both, so that days without a delivery are checked as well.
    touched = sums.where(F.when(day.isNotNull(), F.col("_delivered") > 0))
    measures = [
        F.coalesce(_rounded(F.col(prefix + e.label), e.divisor), F.lit(0.0)).alias(prefix + e.label)
        for prefix in ("", "_old_")
        for e in ELEMENTS
    ]
    change = F.when(F.col("_stored") == 0, "insert").otherwise("update")
    rows = touched.select(STATION, day.alias(DATE), change.alias("change"), *measures)
    differs = [F.col(e.label) != F.col(f"_old_{e.label}") for e in ELEMENTS]
    kept = rows.where((F.col("change") == "insert") | functools.reduce(operator.or_, differs))
    return kept.select(STATION, DATE, "change", *[e.label for e in ELEMENTS])


def _sum_of(code: str, condition: Column | None = None) -> Column:
    matches = F.col(TYPE) == code
    return F.sum(F.when(matches if condition is None else matches & condition, F.col("_value")))
