"""Daily station temperatures: gapless series, usual ranges and shifts of a station's level.

All plans start from one total per station and day, in tenths of a degree, so that no
later group holds more than the days of one station, or the stations of one day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.plans.climate import station_days
from fieldbook.plans.weather import STATION

MEASURES = ("max_temperature", "min_temperature")
SHARES = (10, 50, 90)
DAYS_AROUND = 7
LEAST_PART = 10


def filled_days(readings: DataFrame) -> DataFrame:
    """One row per station and calendar day from its first to its last day with a temperature.

    A day without a reading gets the value on the straight line between the nearest
    earlier and later ones, marked as estimated. Before a station's first reading of an
    element and after its last one, value and mark are null.
    """
    days = station_days(readings).where(F.coalesce(*MEASURES).isNotNull())
    in_order = Window.partitionBy(STATION).orderBy("day")
    so_far, from_next = in_order.rowsBetween(Window.unboundedPreceding, 0), in_order.rowsBetween(1, Window.unboundedFollowing)
    known = []
    for m in MEASURES:
        point = F.when(F.col(m).isNotNull(), F.struct("day", (F.col(m) / 10).alias("value")))
        known += [F.last(point, True).over(so_far).alias(f"_{m}"), F.first(point, True).over(from_next).alias(f"_next_{m}")]
    until = F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.col("day")).alias("_until")
    # the neighbours are found before the gap after each day is filled, so no window holds filled days
    gaps = days.select(STATION, "day", until, *known)
    filled = gaps.select("*", F.explode(F.sequence("day", "_until")).alias("observation_date"))
    return filled.select(STATION, "observation_date", *[c for m in MEASURES for c in _on_line(m)])


def _on_line(measure: str) -> tuple[Column, Column]:
    """Value and mark of ``measure`` on a day, from the last point up to it and the next one."""
    last, following, day = F.col(f"_{measure}"), F.col(f"_next_{measure}"), F.col("observation_date")
    share = F.datediff(day, last["day"]) / F.datediff(following["day"], last["day"])
    between = last["value"] + (following["value"] - last["value"]) * share
    measured = last["day"] == day
    value = F.when(measured, last["value"]).otherwise(between)
    mark = F.when(value.isNotNull(), ~measured)
    return value.alias(measure), mark.alias(measure.replace("temperature", "estimated"))


def usual_range(readings: DataFrame) -> DataFrame:
    """Per station and day of the year, percentiles of the temperatures around that day in all years.

    A day's total counts for its own date and for the ``DAYS_AROUND`` dates on either
    side. A percentile is the smallest total that has the given share at or below it. A
    group holds the days around one calendar month, at most 45 a year, so that a day is
    shuffled once or twice and not once for every date it counts for.
    """
    days = station_days(readings).where(F.col(STATION).isNotNull() & F.coalesce(*MEASURES).isNotNull())
    first, last = F.date_sub("day", DAYS_AROUND), F.date_add("day", DAYS_AROUND)
    # the dates around a day lie in one month or in two neighbouring ones
    whole = F.struct(F.month(first).alias("month"), F.day(first).alias("low"), F.day(last).alias("high"))
    end = F.struct(F.month(first).alias("month"), F.day(first).alias("low"), F.day(F.last_day(first)).alias("high"))
    start = F.struct(F.month(last).alias("month"), F.lit(1).alias("low"), F.day(last).alias("high"))
    parts = F.when(F.month(first) == F.month(last), F.array(whole)).otherwise(F.array(end, start))
    near = days.select(STATION, *MEASURES, F.explode(parts).alias("part")).select(STATION, *MEASURES, "part.*")
    months = near.groupBy(STATION, "month").agg(F.collect_list(F.struct("low", "high", *MEASURES)).alias("totals"))

    def around(day: Column) -> Column:
        met = F.filter("totals", lambda t: day.between(t["low"], t["high"]))
        sorted_totals = [F.array_sort(F.array_compact(met[m])).alias(m) for m in MEASURES]
        return F.struct(day.alias("day"), F.size(met).alias("met"), *sorted_totals)

    dates = months.select(STATION, "month", F.explode(F.transform(F.sequence(F.lit(1), F.lit(31)), around)).alias("date"))
    groups = dates.select(STATION, "month", "date.*").where("met > 0")
    figures = [
        (F.get(m, F.expr(f"(size({m}) * {share} + 99) div 100 - 1").cast("int")) / 10).alias(f"{m[:3]}_p{share}")
        for m in MEASURES
        for share in SHARES
    ]
    return groups.select(STATION, "month", "day", *figures)


def level_shifts(readings: DataFrame) -> DataFrame:
    """Per station, the day from which its maximum temperatures differ most from before.

    A station is compared with the median of all stations on the same day, so weather
    does not count, only the station's own level. Its days are cut in two where the
    parts' means explain most of the variance (``score``, from 0 to the number of days);
    each part has at least ``LEAST_PART`` days. Stations with fewer days, or that never
    differ from their mean, have no row.
    """
    totals = station_days(readings).select(STATION, "day", F.col(MEASURES[0]).alias("total")).dropna()
    medians = totals.groupBy("day").agg(F.median("total").alias("median"))
    differences = totals.join(medians, "day").select(STATION, "day", (F.col("total") - F.col("median")).alias("x"))
    station = Window.partitionBy(STATION)
    before = station.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    running = differences.select(
        STATION, "day",
        F.count("x").over(before).alias("a"), F.sum("x").over(before).alias("sum_before"),
        F.count("x").over(station).alias("n"), F.sum("x").over(station).alias("sum"),
        F.var_pop("x").over(station).alias("variance"),
        (F.min("x").over(station) != F.max("x").over(station)).alias("varies"),
    ).where(f"varies AND a >= {LEAST_PART} AND n - a >= {LEAST_PART}")
    means = running.selectExpr(
        STATION, "day", "a", "n - a AS b", "variance", "sum / n AS mean",
        "sum_before / a AS mean_before", "(sum - sum_before) / (n - a) AS mean_after",
    )
    score = F.expr("(a * pow(mean_before - mean, 2) + b * pow(mean_after - mean, 2)) / variance")
    best = F.max_by(F.struct("day", "score", "mean_before", "mean_after"), F.struct("score", -F.unix_date("day")))
    cut = means.withColumn("score", score).groupBy(STATION).agg(best.alias("cut"))
    return cut.selectExpr(
        STATION, "cut.day AS shift_date", "cut.score", "cut.mean_before / 10 AS mean_before", "cut.mean_after / 10 AS mean_after"
    )
