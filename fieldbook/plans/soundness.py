"""Check stored temperature and precipitation readings, and pass only sound ones on.

A reading is first judged by itself. Temperatures are then judged against the others of
their station around the same day. For that they are folded to the lowest and highest
value per station and day, which settles nearly all; a value that lies between those of
a neighbouring day, but far from both, is compared with that day's readings one by one.
Readings of other elements are never shuffled.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.dates import parse_compact_date
from fieldbook.functions.values import decimal_value
from fieldbook.plans.weather import DATE, STATION, TYPE, VALUE
from fieldbook.plans.weather_jobs import write_raw_readings
from fieldbook.schemas import OBSERVATION_COLUMNS
from fieldbook.session import fresh_folder

# Lowest and highest sound value of each checked element, in tenths of its unit.
BOUNDS = {"TMAX": (-900, 600), "TMIN": (-900, 600), "PRCP": (0, 20_000)}
TEMPERATURES = ("TMAX", "TMIN")
LARGEST_JUMP = 250


def _outside(code: str) -> Column:
    low, high = BOUNDS[code]
    return (F.col(TYPE) == code) & ((F.col("_value") < low) | (F.col("_value") > high))


def _named(rows: DataFrame) -> DataFrame:
    """``rows`` of checked elements, one for each check that they fail."""
    known = F.col("_value").isNotNull() & F.col("_day").isNotNull()
    outside = functools.reduce(operator.or_, [_outside(code) for code in BOUNDS])
    checks = {
        "value": F.col("_value").isNull(),
        "date": F.col("_day").isNull(),
        "bounds": known & outside,
        "order": F.col("_order"),
        "jump": F.col("_jump"),
    }
    failed = F.array_compact(F.array(*[F.when(check, F.lit(name)) for name, check in checks.items()]))
    return rows.select(*OBSERVATION_COLUMNS, F.explode(failed).alias("failed_check"))


def _days(temperatures: DataFrame) -> DataFrame:
    """Per station and day, the extremes of each element there and on the days next to it."""
    extremes = [
        fold(F.when(F.col(TYPE) == code, F.col("_value"))).alias(f"{name}_{code}")
        for code in TEMPERATURES
        for name, fold in (("low", F.min), ("high", F.max))
    ]
    known = temperatures.where("_value IS NOT NULL AND _day IS NOT NULL")
    days = known.groupBy(F.col(STATION).alias("_station"), F.col("_day").alias("_on")).agg(*extremes)
    in_order = Window.partitionBy("_station").orderBy("_on")
    here = [f"{name}_{code}" for code in TEMPERATURES for name in ("low", "high")]

    def beside(step: int) -> Column:
        near = F.datediff("_on", F.lag("_on", step).over(in_order)) == step
        return F.when(near, F.lag(F.struct(*here), step).over(in_order))

    return days.select("*", beside(1).alias("_before"), beside(-1).alias("_after"))


def _compared(temperatures: DataFrame) -> DataFrame:
    """``temperatures`` with ``_order`` and ``_jump``, and ``_between`` where a jump is not settled yet."""
    value, is_high = F.col("_value"), F.col(TYPE) == "TMAX"

    def of_code(day: str, name: str) -> Column:
        return F.when(is_high, F.col(day)[f"{name}_TMAX"]).otherwise(F.col(day)[f"{name}_TMIN"])

    def far(day: str) -> Column:
        # null, hence not far, where the day has no reading
        return (F.abs(value - of_code(day, "low")) > LARGEST_JUMP) & (F.abs(value - of_code(day, "high")) > LARGEST_JUMP)

    def between(day: str) -> Column:
        return (value > of_code(day, "low")) & (value < of_code(day, "high"))

    # without a value or day of its own, a row is null in all comparisons and fails none
    order = F.when(is_high, value < F.col("low_TMIN")).otherwise(value > F.col("high_TMAX"))
    jump = F.coalesce(far("_before") & far("_after"), F.lit(False))
    same_day = F.col(STATION).eqNullSafe(F.col("_station")) & (F.col("_day") == F.col("_on"))
    return temperatures.join(_days(temperatures), same_day, "left").select(
        *OBSERVATION_COLUMNS,
        "_value",
        "_day",
        F.coalesce(order, F.lit(False)).alias("_order"),
        jump.alias("_jump"),
        (jump & (between("_before") | between("_after"))).alias("_between"),
    )


def _settled(stored: DataFrame) -> DataFrame:
    """``stored`` temperatures with the jumps between a neighbouring day's extremes settled."""
    open_rows = stored.where("_between")
    if open_rows.isEmpty():
        return stored
    asked = open_rows.select(
        F.col(STATION).alias("_station"), F.col(TYPE).alias("_code"), F.col("_day").alias("_on"), F.col("_value").alias("_asked")
    ).distinct()
    beside = asked.select("*", F.explode(F.array(F.date_sub("_on", 1), F.date_add("_on", 1))).alias("_beside"))
    near = (
        F.col("_station").eqNullSafe(F.col(STATION))
        & (F.col("_code") == F.col(TYPE))
        & (F.col("_beside") == F.col("_day"))
        & (F.abs(F.col("_asked") - F.col("_value")) <= LARGEST_JUMP)
    )
    readings = stored.select(STATION, TYPE, "_day", "_value")
    sound = beside.join(readings, near, "left_semi").select("_station", "_code", "_on", "_asked").distinct()
    same = (
        F.col(STATION).eqNullSafe(F.col("_station"))
        & (F.col(TYPE) == F.col("_code"))
        & (F.col("_day") == F.col("_on"))
        & (F.col("_value") == F.col("_asked"))
    )
    settled = open_rows.join(sound, same, "left").withColumn("_jump", F.col("_on").isNull())
    return stored.where("NOT _between").unionByName(settled.select(*stored.columns))


def _stored(rows: DataFrame, label: str) -> DataFrame:
    folder = fresh_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def run_quality_job(observations: DataFrame, sound_folder: str) -> DataFrame:
    """Writes the rows without a failure to ``sound_folder`` and returns the others, one row per failed check.

    ``value``: not a decimal number. ``date``: not a real day. ``bounds``: outside the
    element's :data:`BOUNDS`. ``order``: a minimum above all maximums of its day, or a
    maximum below all minimums. ``jump``: over ``LARGEST_JUMP`` away from every reading of
    the day before and of the day after. Rows of other elements fail none.

    The folder holds text like the raw table's, so that the raw table can be declared over
    it and curated. ``observations`` is left as it is.
    """
    value, day = decimal_value(VALUE), parse_compact_date(DATE)
    is_temperature = F.coalesce(F.col(TYPE).isin(*TEMPERATURES), F.lit(False))
    read = observations.where(is_temperature).select(*OBSERVATION_COLUMNS, value.alias("_value"), day.alias("_day"))
    compared = _settled(_stored(_compared(_stored(read, "temperatures")), "compared-temperatures"))
    fails = F.col("_value").isNull() | F.col("_day").isNull() | F.col("_order") | F.col("_jump")
    for code in TEMPERATURES:
        fails = fails | _outside(code)

    # all other rows are judged by themselves, where they stand
    low, high = BOUNDS["PRCP"]
    is_rain = F.coalesce(F.col(TYPE) == "PRCP", F.lit(False))
    sound_rain = F.coalesce(value.between(low, high) & day.isNotNull(), F.lit(False))
    sound = observations.where(~is_temperature & (~is_rain | sound_rain)).select(*OBSERVATION_COLUMNS)
    write_raw_readings(sound.unionByName(compared.where(~fails).select(*OBSERVATION_COLUMNS)), sound_folder)
    rain = observations.where(is_rain & ~sound_rain).select(
        *OBSERVATION_COLUMNS,
        value.alias("_value"),
        day.alias("_day"),
        F.lit(False).alias("_order"),
        F.lit(False).alias("_jump"),
    )
    return _named(rain).unionByName(_named(compared.where(fails)))
