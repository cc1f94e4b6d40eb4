"""How many different values were met in any span of time, from a small mergeable table.

A value counts once in a span, on its first day there: the day whose previous
appearance lies before the span. So it is enough to store, per group, day and previous
day, how many values appeared. Any span's distinct count is then a sum, and exact.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def appearances(rows: DataFrame, group: str, value: str, day: str) -> DataFrame:
    """``group``, ``day``, ``previous`` (day or null) and ``n``: how many values came back after that gap.

    Rows without a day are left out; a null value counts as one value and a null group
    as a group.
    """
    seen = rows.where(F.col(day).isNotNull()).select(group, value, F.col(day).alias("day")).distinct()
    previous = F.lag("day").over(Window.partitionBy(group, value).orderBy("day")).alias("previous")
    return seen.select(group, "day", previous).groupBy(group, "day", "previous").agg(F.count("*").alias("n"))


def distinct_between(found: DataFrame, group: str, first: datetime.date, last: datetime.date) -> DataFrame:
    """Per group, the distinct values from day ``first`` to day ``last``; groups without any have no row."""
    new = F.col("day").between(first, last) & F.coalesce(F.col("previous") < first, F.lit(True))
    return found.where(new).groupBy(group).agg(F.sum("n").alias("n"))


def monthly_reach(found: DataFrame, group: str, name: str) -> DataFrame:
    """Per group and month with a row: distinct values of the month, of twelve months up to it, and so far.

    A value that comes back within a span adds nothing to it. For spans of twelve months
    it counts from the month in which its previous appearance has left the span, until
    its own has.
    """
    month = F.trunc("day", "month")
    came, gone = F.trunc("previous", "month"), F.add_months(month, 12)
    by_month = found.select(group, month.alias("month"), came.alias("before"), gone.alias("gone"), "n")
    from_month = F.greatest(F.col("month"), F.add_months(F.coalesce("before", F.add_months("month", -12)), 12))
    none = F.lit(0)
    new_in_month = F.coalesce(F.col("before") < F.col("month"), F.lit(True))
    first_ever = F.when(F.col("before").isNull(), F.col("n")).otherwise(none)
    own = by_month.select(group, "month", F.when(new_in_month, F.col("n")).otherwise(none).alias("in_month"), none.alias("in_year"), first_ever.alias("ever"), F.lit(True).alias("own"))
    changed = by_month.where(new_in_month)
    entering = changed.select(group, from_month.alias("month"), none.alias("in_month"), F.col("n").alias("in_year"), none.alias("ever"), F.lit(False).alias("own"))
    leaving = changed.select(group, F.col("gone").alias("month"), none.alias("in_month"), (-F.col("n")).alias("in_year"), none.alias("ever"), F.lit(False).alias("own"))
    months = own.unionAll(entering).unionAll(leaving).groupBy(group, "month").agg(
        *[F.sum(c).alias(c) for c in ("in_month", "in_year", "ever")], F.bool_or("own").alias("own")
    )
    so_far = Window.partitionBy(group).orderBy("month")
    return months.select(
        group, "month", F.col("in_month").alias(f"{name}_month"), F.sum("in_year").over(so_far).alias(f"{name}_year"),
        F.sum("ever").over(so_far).alias(f"{name}_so_far"), "own",
    ).where("own").drop("own")
