"""Cleaning of names: every spelling variant takes the most common spelling.

Two spellings are variants of each other when they differ only in spaces at both
ends and in the case of the letters A to Z.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.operators.reshape import union_all

ENROLMENT_NAMES = ("state", "register", "gender")

REPLACEMENTS_SCHEMA = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("spelling", T.StringType()),
        T.StructField("replacement", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def variant_key(name: Column) -> Column:
    """What all variants of a name have in common."""
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)


def spelling_replacements(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each spelling that has a more common variant, its replacement and its rows.

    Among equally common variants the first in code-point order is kept. Rows are
    counted per spelling before variants are compared.
    """
    return union_all(_replacements_of(df, column) for column in columns)


def _replacements_of(df: DataFrame, column: str) -> DataFrame:
    spellings = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("spelling"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    variants = Window.partitionBy(variant_key(F.col("spelling")))
    best_first = variants.orderBy(F.col("row_count").desc(), "spelling")
    return spellings.select(
        F.lit(column).alias("field"),
        "spelling",
        F.first("spelling").over(best_first).alias("replacement"),
        "row_count",
    ).where(F.col("spelling") != F.col("replacement"))


def replace_spellings(df: DataFrame, replacements: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with the listed spellings of ``columns`` replaced; other values and nulls stay.

    ``replacements`` is best read from a stored table: its size is then known when the
    joins are planned, so a short list is broadcast and a long one is not.
    """
    result = df
    for column in columns:
        spelling, replacement = f"_spelling_{column}", f"_replacement_{column}"
        listed = replacements.where(F.col("field") == column).select(
            F.col("spelling").alias(spelling), F.col("replacement").alias(replacement)
        )
        result = (
            result.join(listed, F.col(column) == F.col(spelling), "left")
            .withColumn(column, F.coalesce(replacement, column))
            .drop(spelling, replacement)
        )
    return result.select(*df.columns)


def run_conform_job(
    spark: SparkSession, df: DataFrame, folder: str, columns: Sequence[str] = ENROLMENT_NAMES
) -> DataFrame:
    """Writes the cleaned rows to ``folder/rows`` and returns them; the source stays as it is.

    ``folder/replacements`` lists each replaced spelling with its replacement and the
    number of rows that held it. Running the job on its own result changes nothing.
    """
    spelling_replacements(df, columns).write.mode("overwrite").parquet(f"{folder}/replacements")
    replacements = spark.read.schema(REPLACEMENTS_SCHEMA).parquet(f"{folder}/replacements")
    replace_spellings(df, replacements, columns).write.mode("overwrite").parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")
