"""Streaming alerts: delivered readings that break their station's record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldbook.functions.dates import parse_compact_date
from fieldbook.functions.values import decimal_value
from fieldbook.plans.weather import DATE, STATION, TYPE, VALUE
from fieldbook.sources.lines import parse_observation_lines
from fieldbook.streaming import LINES_DDL

# Elements that have a record, and the side on which a reading breaks it.
HIGHEST = ("TMAX", "PRCP")
LOWEST = ("TMIN",)

ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField(STATION, T.StringType()),
        T.StructField(DATE, T.DateType()),
        T.StructField(TYPE, T.StringType()),
        T.StructField("reading", T.DoubleType()),
        T.StructField("previous_record", T.DoubleType()),
    ]
)


def station_records(observations: DataFrame) -> DataFrame:
    """Per station and element, its record: highest TMAX and PRCP, lowest TMIN value."""
    value = decimal_value(VALUE)
    record = F.when(F.col(TYPE).isin(*LOWEST), F.min("_value")).otherwise(F.max("_value"))
    return (
        observations.where(F.col(TYPE).isin(*HIGHEST, *LOWEST))
        .select(STATION, TYPE, value.alias("_value"))
        .groupBy(STATION, TYPE)
        .agg(record.alias("record"))
        .where(F.col("record").isNotNull())
    )


def record_alerts(lines: DataFrame, records: DataFrame) -> DataFrame:
    """One row per valid line whose value passes the record; equalling it is no alert.

    Works on a stream of lines as on a table. Reading and record are given in the
    element's unit (a tenth of the stored numbers).
    """
    readings = (
        parse_observation_lines(lines)
        .where(F.col(TYPE).isin(*HIGHEST, *LOWEST))
        .withColumn("_value", decimal_value(VALUE))
    )
    breaks = F.when(F.col(TYPE).isin(*LOWEST), F.col("_value") < F.col("record")).otherwise(
        F.col("_value") > F.col("record")
    )
    # a broadcast would bring all records to the driver again for every batch of a stream
    return (
        readings.join(records.hint("shuffle_hash"), [STATION, TYPE])
        .where(breaks)
        .select(
            "line_id",
            STATION,
            parse_compact_date(DATE).alias(DATE),
            TYPE,
            (F.col("_value") / 10).alias("reading"),
            (F.col("record") / 10).alias("previous_record"),
        )
    )


def start_record_alerts(
    spark: SparkSession,
    landing: str,
    records_folder: str,
    alerts_folder: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the alerts on reading-line files landing in ``landing``.

    ``records_folder`` holds :func:`station_records` as Parquet, so that every batch
    compares with the same records and none computes them again. The file sink's log
    and the checkpoint make each alert appear exactly once across restarts.
    """
    reader = spark.readStream.schema(LINES_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    alerts = record_alerts(reader.parquet(landing), spark.read.parquet(records_folder))
    writer = (
        alerts.writeStream.format("parquet")
        .option("path", alerts_folder)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, alerts_folder: str) -> DataFrame:
    """The alerts given so far."""
    return spark.read.schema(ALERTS_SCHEMA).parquet(alerts_folder)
