"""The corpus pipeline: five stages from raw documents to a training mixture.

Each stage takes (spark, docs, tables_dir) and returns the documents it lets through,
which are written as Parquet and read again for the next stage. Rows without text, with
a null in any other column or without a doc_id are documents like any other, and columns
that a stage does not know pass through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldbook.llm import decontamination, line_templates, mixing, simhash, toxicity
from fieldbook.session import fresh_folder
from fieldbook.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled toxic ones rejects.

    Texts without words stay, repeated rows get one verdict, and without any toxic label all stay.
    """
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, tables_dir, "labels")))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents; no document is dropped.

    Copies of a document count once, and null, empty and blank texts stay as they are.
    """
    cleaned = line_templates.drop_recurring_lines(docs)
    return _with_length(cleaned)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id.

    Texts without words are copies of each other. Rows that repeat a doc_id stay or go together.
    """
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages; benchmark rows without words match nothing."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that small sources, languages and topics get a larger share.

    A null source or language is a value of its own. ``copies`` says how often to use a document.
    """
    return mixing.mix_documents(docs)


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date, where there is such a column."""
    if "n_chars" not in docs.columns:
        return docs
    length = "cast(length(text) as bigint)"
    return docs.selectExpr(*(f"{length} as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_boilerplate),
    ("near-duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send the documents of ``tables_dir`` through all stages; returns what the last one lets through."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
