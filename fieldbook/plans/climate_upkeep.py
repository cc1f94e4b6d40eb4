"""Monthly climate kept current: each delivery replaces only the figures it touches.

The store holds, by calendar month, the daily totals that every delivery adds, and every
figure ever published with the delivery it came from. A new figure takes the place of
an older one by its higher delivery number, so nothing stored is changed, and a run
that fails half way leaves the summary as it was. Files are listed last.

* ``days``: station, day and the totals a delivery adds to that day.
* ``summary``: station, month and figures as of a delivery.
* ``files``: the files of each finished delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.plans.climate import CLIMATE_ELEMENTS, figures_by_month, station_days
from fieldbook.plans.weather import STATION
from fieldbook.sources.lines import parse_observation_lines

SEASON = "calendar_month"
TOTALS = list(CLIMATE_ELEMENTS.values())
FIGURES = [
    "mean_max_temperature",
    "mean_min_temperature",
    "total_precipitation",
    "usual_max_temperature",
    "usual_min_temperature",
]

_DAYS = f"{STATION} string, day date, " + ", ".join(f"{t} double" for t in TOTALS) + f", delivery int, {SEASON} int"
_SUMMARY = f"{STATION} string, month date, " + ", ".join(f"{f} double" for f in FIGURES) + f", delivery int, {SEASON} int"
_FILES = "file_name string, delivery int"


def _write(rows: DataFrame, day: str, folder: str) -> None:
    # an unfinished delivery is not listed, so its number and folder are used again
    laid_out = rows.withColumn(SEASON, F.month(day)).hint("rebalance", SEASON)
    laid_out.write.mode("overwrite").partitionBy(SEASON).parquet(folder)


def _finished(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    """The rows of ``name`` that finished deliveries have written."""
    deliveries = spark.read.schema(_FILES).parquet(f"{store}/files").select("delivery").distinct()
    return spark.read.schema(schema).parquet(f"{store}/{name}").join(F.broadcast(deliveries), "delivery", "left_semi")


def start_summary(observations: DataFrame, store: str) -> None:
    """Begins a summary in the new folder ``store`` from the stored readings."""
    spark = observations.sparkSession
    _write(station_days(observations), "day", f"{store}/days/delivery=0")
    days = spark.read.schema(_DAYS).parquet(f"{store}/days")
    _write(figures_by_month(days), "month", f"{store}/summary/delivery=0")
    spark.createDataFrame([(None, 0)], _FILES).write.parquet(f"{store}/files")


def current_summary(spark: SparkSession, store: str, seasons: list[int] | None = None) -> DataFrame:
    """The climate summary as it now stands: of each station and month, the latest figures.

    With ``seasons``, only the folders of those calendar months are read.
    """
    figures = _finished(spark, store, "summary", _SUMMARY)
    if seasons is not None:
        figures = figures.where(F.col(SEASON).isin(seasons))
    latest = figures.groupBy(STATION, "month").agg(F.max_by(F.struct(*FIGURES), "delivery").alias("_latest"))
    return latest.select(STATION, "month", "_latest.*")


def update_summary(lines: DataFrame, store: str) -> DataFrame:
    """Takes delivered files in and returns the station-months to republish, with new and previous figures.

    ``lines`` has ``file_name`` and ``line``. A file whose name is known is not counted
    again. A station's usual figures span all years, so a delivered value touches every
    year of its station and calendar month; other rows of the summary stay as they are.
    """
    spark = lines.sparkSession
    files = spark.read.schema(_FILES).parquet(f"{store}/files")
    new = lines.join(files.select("file_name"), "file_name", "left_anti")
    delivery = files.agg(F.max("delivery")).first()[0] + 1
    _write(station_days(parse_observation_lines(new, keep=())), "day", f"{store}/days/delivery={delivery}")

    stored = spark.read.schema(_DAYS).parquet(f"{store}/days")
    added = stored.where(F.col("delivery") == delivery)
    touched = added.select(F.col(STATION).alias("_station"), F.col(SEASON).alias("_season")).distinct()
    seasons = [row[0] for row in touched.select("_season").distinct().collect()]  # at most twelve
    earlier = _finished(spark, store, "days", _DAYS).select(*added.columns)
    days = earlier.where(F.col("delivery") < delivery).unionByName(added).where(F.col(SEASON).isin(seasons))
    same = F.col(STATION).eqNullSafe(F.col("_station")) & (F.col(SEASON) == F.col("_season"))
    totals = days.join(touched, same, "left_semi").groupBy(STATION, "day").agg(*[F.sum(t).alias(t) for t in TOTALS])
    _write(figures_by_month(totals), "month", f"{store}/summary/delivery={delivery}")

    before = current_summary(spark, store, seasons)
    previous = before.select(
        F.col(STATION).alias("_station"), F.col("month").alias("_month"), *[F.col(f).alias(f"previous_{f}") for f in FIGURES]
    )
    figures = spark.read.schema(_SUMMARY).parquet(f"{store}/summary").where(F.col("delivery") == delivery)
    match = F.col(STATION).eqNullSafe(F.col("_station")) & (F.col("month") == F.col("_month"))
    changes = figures.join(previous, match, "left").select(STATION, "month", *FIGURES, *[f"previous_{f}" for f in FIGURES])
    changes.write.mode("overwrite").parquet(f"{store}/republish/delivery={delivery}")
    listed = new.select("file_name", F.lit(delivery).alias("delivery")).distinct()
    listed.write.mode("append").parquet(f"{store}/files")
    return spark.read.schema(changes.schema).parquet(f"{store}/republish/delivery={delivery}")
