"""Ready-made corpus reports over a folder of Parquet tables, each as a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm import (
    chat,
    decontamination,
    hard_negatives,
    html_text,
    importance,
    kneser_ney,
    language_id,
    line_templates,
    mixing,
    quality_rules,
    repeats,
    simhash,
    toxicity,
)
from fieldbook.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good, and the verdict."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1")
    return kneser_ney.grade_documents(read_table(spark, tables_dir, "documents"), trusted)


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, tables_dir, "documents"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one fold of four is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language("text", model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; one fold of five is held out of training."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    model = toxicity.train(docs.where(~held_out), labels.where(~held_out))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def balanced_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents sampled so that small sources, languages and topics get a larger share."""
    return mixing.mix_documents(read_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document are benchmark passages, and of which items."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.find_contamination(docs, benchmark)
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", digits, "component_id")


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered as training text."""
    return chat.format_conversations(read_table(spark, tables_dir, "conversations"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return quality_rules.judge_documents(docs, labels)


def hard_negative_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector is relabelled first, as deliberate label noise."""
    vectors = read_table(spark, tables_dir, "embeddings")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(vectors.withColumn("label", noisy), vectors.where("vec_id % 100 = 0"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the tenth that is drawn by it."""
    docs, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return importance.resample(docs, benchmark)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document also stands elsewhere in the corpus, and a digest of the rest."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["stop"] - run["start"])
    return found.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
