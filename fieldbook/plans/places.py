"""Match misspelt place names to the names they stand for."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.session import fresh_folder

PLACE = ["level", "state", "district"]


def _names(enrolments: DataFrame) -> DataFrame:
    """Every name with its level, its parents and the number of its rows."""
    levels = ["state", "district", "sub_district"]
    counts = enrolments.groupBy(*levels).agg(F.count("*").alias("n"))
    found = None
    for at, level in enumerate(levels):
        parents = [F.col(c) if i < at else F.lit(None).cast("string") for i, c in enumerate(levels[:2])]
        names = counts.where(F.col(level).isNotNull()).select(
            F.lit(at + 1).alias("level"), parents[0].alias("state"), parents[1].alias("district"), F.col(level).alias("name"), "n"
        )
        found = names if found is None else found.unionAll(names)
    return found.groupBy(*PLACE, "name").agg(F.sum("n").alias("row_count"))


def _without_one(text: str) -> Column:
    """The text, and the text without each of its characters."""
    size = F.length(text)
    cut = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    return F.array_distinct(F.concat(F.array(text), F.when(size > 0, cut).otherwise(F.array().cast("array<string>"))))


def _same_place(left: str, right: str) -> Column:
    return F.expr(" AND ".join(f"{left}.{c} <=> {right}.{c}" for c in PLACE))


def place_matches(enrolments: DataFrame, more_rows: int = 10) -> DataFrame:
    """Each misspelt state, district and sub-district with its rows and correct name.

    A name is misspelt if another of the same level and parents is on ``more_rows`` times
    as many rows and at most one character away, apart from case and outer spaces. Two
    such names share a text that is left when one character at most is taken from each,
    so names are joined on those texts and only then compared. A correct name that is
    itself misspelt leads on to the next; each step needs ``more_rows`` times the rows,
    so there are few.
    """
    spark = enrolments.sparkSession
    plain = F.translate(F.trim("name"), ascii_uppercase, ascii_lowercase)
    names = _names(enrolments).withColumn("plain", plain)
    keyed = names.select("*", F.explode(_without_one("plain")).alias("rest"))
    keyed = keyed.withColumn("key", F.xxhash64(*PLACE, "rest"))
    near = keyed.alias("a").join(keyed.alias("b"), "key").where(
        _same_place("a", "b")
        & F.expr(f"a.name != b.name AND b.row_count >= {more_rows} * a.row_count AND levenshtein(a.plain, b.plain) <= 1")
    )
    best = F.min(F.struct((-F.col("b.row_count")).alias("rows"), F.col("b.name").alias("name")))
    matches = near.groupBy(*[F.col(f"a.{c}") for c in [*PLACE, "name", "row_count"]]).agg(best["name"].alias("correct_name"))
    folder = fresh_folder(spark, "place-matches")
    matches.write.parquet(folder)
    matches = spark.read.schema(matches.schema).parquet(folder)

    most = names.agg(F.max("row_count")).first()[0] or 0
    found = matches
    while most >= more_rows**2:  # the longest chain has one name per power of ``more_rows``
        most //= more_rows
        onward = _same_place("m", "next") & F.expr("m.correct_name = next.name")
        found = found.alias("m").join(matches.alias("next"), onward, "left").select(
            *[F.col(f"m.{c}") for c in [*PLACE, "name", "row_count"]],
            F.coalesce("next.correct_name", "m.correct_name").alias("correct_name"),
        )
    return found
