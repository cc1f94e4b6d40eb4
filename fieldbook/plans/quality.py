"""Data-quality reports over the same tables: what to resend, what repeats, what to fix.

They read the raw tables only and aggregate before anything else, so each is one
scan and one or two small shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.schemas import ELEMENT_CODES
from fieldbook.sources.lines import quarantine_observation_lines


def rejected_line_counts(lines: DataFrame) -> DataFrame:
    """Per delivered file and reason, how many reading lines were set aside.

    The list a data team sends back to the supplier when asking for a resend.
    """
    return (
        quarantine_observation_lines(lines, keep=("file_name",))
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def repeated_readings(observations: DataFrame) -> DataFrame:
    """Station, day and element (of the nine curated codes) with more than one reading.

    The curation adds repeats up, so these are the days whose totals rest on
    repeated or duplicated deliveries.
    """
    return (
        observations.where(F.col("observation_type").isin(*ELEMENT_CODES))
        .groupBy("station_identifier", "observation_date", "observation_type")
        .agg(F.count(F.lit(1)).alias("reading_count"))
        .where(F.col("reading_count") > 1)
    )


def name_variants(df: DataFrame, column: str) -> DataFrame:
    """Spellings of ``column`` that collide once case and surrounding spaces are ignored.

    Columns: ``name_key`` (lower case, spaces trimmed), the spelling as ``column``,
    and ``row_count``. Only keys with two or more spellings are listed; nulls are
    not names. The window runs over one row per spelling, never over raw rows.
    """
    spellings = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.lower(F.trim(F.col(column))).alias("name_key"), F.col(column))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    per_key = Window.partitionBy("name_key")
    return (
        spellings.withColumn("_spellings", F.count(F.lit(1)).over(per_key))
        .where(F.col("_spellings") > 1)
        .drop("_spellings")
    )
