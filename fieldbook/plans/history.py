"""The curated table with its history: what it held after any delivery.

Every delivery adds to the sums behind the station-days it has readings for. The store
keeps these additions, one row per station-day and delivery, and the files taken in.
The state after a delivery is the running total up to it, so nothing stored is ever
changed, and any earlier state can be read again:

* ``changes``: per station-day, what a delivery added to each element's sum and count.
* ``files``: the delivered files, their delivery number and a digest of their lines.

The raw readings are delivery 0, and each delivered file is a delivery of its own.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions.dates import parse_compact_date
from fieldbook.functions.values import decimal_value
from fieldbook.plans.weather import DATE, STATION, TYPE, VALUE, measures_from_sums
from fieldbook.schemas import ELEMENT_CODES, ELEMENTS, MEASURES
from fieldbook.sources.lines import parse_observation_lines

_COUNTS = [f"_n_{m}" for m in MEASURES]
_AMOUNTS = ["_readings", *MEASURES, *_COUNTS]
_CHANGES = (
    f"{STATION} string, {DATE} date, file_name string, _readings bigint, "
    + ", ".join(f"{m} double" for m in MEASURES)
    + ", "
    + ", ".join(f"{c} bigint" for c in _COUNTS)
    + ", delivery bigint"
)
_FILES = "file_name string, digest string, delivery bigint"


def _added(readings: DataFrame, *keep: str) -> DataFrame:
    """Per station, day (and ``keep``), what the readings of the nine codes add up to."""
    known = readings.where(F.col(TYPE).isin(*ELEMENT_CODES)).withColumn("_value", decimal_value(VALUE))
    of_code = {e.label: F.when(F.col(TYPE) == e.code, F.col("_value")) for e in ELEMENTS}
    sums = known.groupBy(STATION, DATE, *keep).agg(
        F.count("*").alias("_readings"),
        *[F.coalesce(F.sum(value), F.lit(0.0)).alias(label) for label, value in of_code.items()],
        *[F.count(value).alias(f"_n_{label}") for label, value in of_code.items()],
    )
    return sums.withColumn(DATE, parse_compact_date(DATE, strict=True))


def start_history(observations: DataFrame, store: str) -> None:
    """Begins a history in the new folder ``store`` with the raw readings as delivery 0.

    A reading of the nine codes without a real day fails the job.
    """
    spark = observations.sparkSession
    first = _added(observations).withColumns({"file_name": F.lit(None).cast("string"), "delivery": F.lit(0)})
    _append(first, _CHANGES, f"{store}/changes/step=0")
    spark.createDataFrame([(None, None, 0)], _FILES).write.parquet(f"{store}/files/step=0")


def _append(rows: DataFrame, schema: str, folder: str) -> None:
    columns = [part.split() for part in schema.split(", ")]
    # an interrupted run leaves its folder unlisted, and the next one writes it again
    rows.select(*[F.col(name).cast(kind) for name, kind in columns]).write.mode("overwrite").parquet(folder)


def _stored(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """All files, and the changes of the steps that were finished."""
    files = spark.read.schema(f"{_FILES}, step int").parquet(f"{store}/files")
    changes = spark.read.schema(f"{_CHANGES}, step int").parquet(f"{store}/changes")
    return files, changes.join(files.select("step").distinct(), "step", "left_semi")


def add_deliveries(lines: DataFrame, store: str) -> None:
    """Adds delivered files to the history, one delivery per file in order of its smallest ``line_id``.

    Invalid lines are skipped. A file delivered again with the same lines, in any order,
    is not taken in. If its lines have changed, its earlier readings end with the new
    delivery.
    """
    spark = lines.sparkSession
    files, changes = _stored(spark, store)
    last = files.agg(F.max("delivery"), F.max("step")).first()
    line_sum = F.sum(F.xxhash64("line").cast("decimal(38,0)")).cast("string")
    arrived = lines.groupBy("file_name").agg(
        F.concat_ws(":", F.count("*"), line_sum).alias("digest"), F.min("line_id").alias("_first")
    )
    latest = files.where("file_name IS NOT NULL").groupBy("file_name").agg(F.max_by("digest", "delivery").alias("_known"))
    new = arrived.join(latest, "file_name", "left").where(~F.col("digest").eqNullSafe(F.col("_known")))
    # one row per file, not per line, is numbered here
    numbered = new.withColumn("delivery", F.row_number().over(Window.orderBy("_first", "file_name")) + last[0])
    step = last[1] + 1
    _append(numbered, _FILES, f"{store}/pending-{step}")
    numbered = spark.read.schema(_FILES).parquet(f"{store}/pending-{step}")

    # the number is joined to the sums, which are far fewer than the lines
    added = _added(parse_observation_lines(lines, keep=("file_name",)), "file_name")
    amounts = [F.sum(a).alias(a) for a in _AMOUNTS]
    before = changes.groupBy("file_name", STATION, DATE).agg(*amounts).where(F.col("_readings") != 0)
    taken_back = before.select("file_name", STATION, DATE, *[(-F.col(a)).alias(a) for a in _AMOUNTS])
    both = added.unionByName(taken_back).groupBy("file_name", STATION, DATE).agg(*amounts)
    _append(both.join(numbered.select("file_name", "delivery"), "file_name"), _CHANGES, f"{store}/changes/step={step}")
    _append(numbered, _FILES, f"{store}/files/step={step}")


def curated_history(spark: SparkSession, store: str) -> DataFrame:
    """Every version of every curated row, with the deliveries during which it held.

    ``from_delivery`` and ``to_delivery`` are inclusive; the current version has no
    ``to_delivery``. A delivery that leaves all measures as they were starts no version.
    """
    _, changes = _stored(spark, store)
    in_order = Window.partitionBy(STATION, DATE).orderBy("delivery")
    # each delivery is one file and has one row for a station-day, so there is nothing to group
    totals = changes.select(STATION, DATE, "delivery", *[F.sum(a).over(in_order).alias(a) for a in _AMOUNTS])
    known = totals.withColumns({m: F.when(F.col(n) > 0, F.col(m)) for m, n in zip(MEASURES, _COUNTS)})
    exists = (F.col("_readings") > 0).alias("_exists")
    states = known.select(STATION, DATE, "delivery", exists, *measures_from_sums(known, fill=0.0))
    compared = ["_exists", *MEASURES]
    changed = functools.reduce(operator.or_, [~F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in compared])
    versions = states.withColumn("_changed", changed).where("_changed")
    until = F.lead("delivery").over(in_order) - 1
    return (
        versions.withColumn("to_delivery", until)
        .where("_exists")
        .select(STATION, DATE, F.col("delivery").alias("from_delivery"), "to_delivery", *MEASURES)
    )


def as_known_on(history: DataFrame, delivery: int) -> DataFrame:
    """The curated table as it stood after ``delivery``."""
    holds = (F.col("from_delivery") <= delivery) & (F.coalesce("to_delivery", F.lit(delivery)) >= delivery)
    return history.where(holds).select(STATION, DATE, *MEASURES)
