"""Readers of the Parquet tables kept in one folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OBSERVATIONS = "observations"
OBSERVATION_LINES = "observation_lines"
ENROLMENTS = "enrolments"
ENROLMENT_LINES = "enrolment_lines"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily readings: eight text columns, one reading per row, unchecked."""
    return read_table(spark, tables_dir, OBSERVATIONS)


def observation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered reading lines: ``line_id``, ``file_name``, ``line_no`` and the ``line`` text."""
    return read_table(spark, tables_dir, OBSERVATION_LINES)


def enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed enrolment report rows (see :data:`fieldbook.schemas.ENROLMENT_SCHEMA`)."""
    return read_table(spark, tables_dir, ENROLMENTS)


def enrolment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered enrolment lines: ``line_id``, ``file_name``, ``line_no`` and the ``line`` text."""
    return read_table(spark, tables_dir, ENROLMENT_LINES)
