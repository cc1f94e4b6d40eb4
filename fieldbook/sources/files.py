"""Delimited text files: readers (gzipped or not) and writers of headerless CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldbook.operators.reshape import rename_positional
from fieldbook.schemas import ENROLMENT_SCHEMA
from fieldbook.sources.lines import parse_delimited_lines

PathLike = str | Sequence[str]


def _paths(paths: PathLike) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_lines(spark: SparkSession, paths: PathLike, numbered: bool = False) -> DataFrame:
    """Every line of every file under ``paths`` (folders are searched recursively).

    Gzipped files are decompressed by the reader; each gzip file is one task, so
    parallelism comes from many files. Columns: ``file_name`` (the base name),
    ``file_path`` (unique even when two folders hold files of the same name) and
    ``line``. ``numbered`` adds the 1-based ``line_no``. A large file is read in splits by
    several tasks; the lines of each split are numbered by themselves, after the lines
    that the file's earlier splits hold, so no task needs a whole file. This reads the
    files twice, once to count.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    name = F.col("_metadata.file_name").alias("file_name")
    path = F.col("_metadata.file_path").alias("file_path")
    if not numbered:
        return reader.text(_paths(paths)).select(name, path, F.col("value").alias("line"))
    split = F.col("_metadata.file_block_start").alias("_split")
    counts = reader.text(_paths(paths)).select(path.alias("_path"), split).groupBy("_path", "_split").count()
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_path", "_split", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    # rows of one split stay in the order of the file, and so do their increasing ids
    lines = reader.text(_paths(paths)).select(name, path, split, F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"))
    within = F.row_number().over(Window.partitionBy("file_path", "_split").orderBy("_at"))
    placed = lines.withColumn("_within", within).join(
        before.withColumnRenamed("_path", "file_path"), ["file_path", "_split"]
    )
    return placed.select("file_name", "file_path", (F.col("_before") + F.col("_within")).alias("line_no"), "line")


def stream_lines(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The lines of text files, gzipped or not, as the files land anywhere below ``folder``.

    Columns ``file_name`` and ``line``, as :func:`read_lines` gives for a table.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def read_csv_inferred(
    spark: SparkSession,
    paths: PathLike,
    names: Sequence[str],
    sampling_ratio: float = 1.0,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Headerless comma-separated files with column types inferred by the reader.

    Columns are then named by position (surplus names ignored). Inference costs an
    extra pass over the sampled share of the data and a single bad value turns a
    numeric column into text, so fixed-schema reads are preferred in production.
    ``mode`` is the CSV reader's: ``PERMISSIVE`` keeps every line, while
    ``DROPMALFORMED`` drops lines that do not fit the inferred types, but which
    lines it drops can depend on the columns later selected;
    :func:`read_delimited_files` drops the same lines for every projection.
    """
    df = (
        spark.read.option("recursiveFileLookup", "true")
        .option("samplingRatio", sampling_ratio)
        .option("mode", mode)
        .csv(_paths(paths), header=False, inferSchema=True, sep=",")
    )
    return rename_positional(df, names)


def read_delimited_files(spark: SparkSession, paths: PathLike, schema: T.StructType) -> DataFrame:
    """Headerless comma-separated files read with a fixed schema, malformed lines dropped.

    Lines are read as text and parsed with :func:`parse_delimited_lines`, so the
    same lines survive whichever columns are selected or counted afterwards.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(_paths(paths))
    return parse_delimited_lines(lines.withColumnRenamed("value", "line"), schema)


def read_enrolment_files(spark: SparkSession, paths: PathLike) -> DataFrame:
    """Enrolment files read with the fixed 14-column schema, malformed lines dropped."""
    return read_delimited_files(spark, paths, ENROLMENT_SCHEMA)


def read_csv(spark: SparkSession, paths: PathLike, schema: T.StructType | str) -> DataFrame:
    """Headerless comma-separated files with a fixed schema."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").csv(
        _paths(paths), header=False, sep=","
    )


def csv_text_writer(df: DataFrame):
    """A DataFrameWriter that replaces its target and writes text exactly as it is."""
    # Spark's CSV writer trims white space around values by default; text such as
    # 'Bihar ' or 'PRCP ' must be written as it is.
    return (
        df.write.mode("overwrite")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def write_csv_parts(df: DataFrame, folder: str) -> None:
    """Replaces ``folder`` with headerless CSV, one part file per partition, text verbatim."""
    csv_text_writer(df).csv(folder, header=False, sep=",")


def write_single_csv(df: DataFrame, folder: str) -> None:
    """Replaces ``folder`` with exactly one headerless CSV part file.

    Meant for small results (a report), since one task writes every row.
    ``repartition(1)`` keeps the work before it parallel, unlike ``coalesce(1)``.
    """
    csv_text_writer(df.repartition(1)).csv(folder, header=False, sep=",")
