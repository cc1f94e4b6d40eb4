"""Drop lines that follow a template recurring across documents.

Lines are sorted into a tree of fixed depth: by their number of words, then by their
leading words. The words at every later place of a leaf are counted over all documents:
one that nearly all lines of the leaf share belongs to its template, and the other
places are variable fields ("Posted by <*> <*> in <*>"). Besides, every line is a
template of its own in which only words that hold a digit are fields, so that a notice
is also found in a leaf that it shares with other lines.

A template is boilerplate if ``min_docs`` documents follow it that have text of their
own beside it. Copies of a document have none, as their other lines recur too, so a
text is not boilerplate because it was copied, in whole or with changes.

Only DataFrame functions are used. Lines are taken apart once and stored with their
keys; what is shuffled after that are 64-bit numbers, until the positions of the lines
to drop are joined to the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.session import fresh_folder

FIELD = "<*>"
LEADING = 2
CONSTANT_SHARE = 0.75
EDGE = 8
OWN_SHARE = 0.2


def _words(line: Column) -> Column:
    """The words of a line; those with a digit are variable fields."""
    masked = F.regexp_replace(line, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", FIELD)
    return F.array_remove(F.split(F.when(line.rlike("[0-9]"), masked).otherwise(line), r"\s+"), "")


def line_keys(docs: DataFrame) -> DataFrame:
    """One row per line with a word: its document, place ``at``, number of words ``n`` and keys.

    ``whole`` stands for the line itself, ``leaf`` for its leaf of the tree, ``head`` and
    ``tail`` for its first and last words. A copied line keeps one of these two when a
    word in it is changed, and when it is split or merged with the next.
    """
    # what is selected beside posexplode is evaluated for every line, so it comes first
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    lines = hashed.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    words, n = F.col("words"), F.col("n")
    edge = F.greatest(F.lit(1), F.least(F.lit(EDGE), F.floor(n / 2))).cast("int")
    return (
        lines.withColumn("words", _words(F.col("line")))
        .withColumn("n", F.size("words"))
        .where("n > 0")
        .select(
            "doc_id",
            "text_hash",
            "at",
            "line",
            "n",
            F.xxhash64(F.lit("whole"), words).alias("whole"),
            F.xxhash64(F.lit("leaf"), n, F.slice(words, 1, LEADING)).alias("leaf"),
            F.xxhash64(F.lit("head"), F.slice(words, 1, edge)).alias("head"),
            F.xxhash64(F.lit("tail"), F.slice(words, -edge, edge)).alias("tail"),
        )
    )


def mark_recurring(lines: DataFrame, recurring: DataFrame) -> DataFrame:
    """``lines`` with ``whole`` and ``leaf`` null where they do not recur, and ``own``.

    A line is its document's own if neither its first nor its last words recur. Lines
    of recurring leaves get ``tokens``, a number for each word at its place.
    """
    for name in ("whole", "leaf", "head", "tail"):
        keys = recurring.select(F.col("key").alias(f"{name}_key"))
        lines = lines.join(keys, lines[name] == keys[f"{name}_key"], "left")
    tokens = F.transform(_words(F.col("line")), lambda word, at: F.xxhash64(at, word))
    return lines.select(
        "doc_id",
        "text_hash",
        "at",
        "n",
        "head",
        F.col("whole_key").alias("whole"),
        F.col("leaf_key").alias("leaf"),
        (F.col("head_key").isNull() & F.col("tail_key").isNull()).alias("own"),
        F.when(F.col("leaf_key").isNotNull(), tokens).alias("tokens"),
    )


def leaf_templates(marked: DataFrame) -> DataFrame:
    """leaf and ``constants``, the tokens that ``CONSTANT_SHARE`` of its lines have in common.

    Only leaves whose constants go beyond the leading words and make up half of the
    line have a template; in the others unrelated sentences begin alike.
    """
    leaves = marked.where("leaf is not null")
    sizes = leaves.groupBy("leaf").agg(F.count("*").alias("lines"), F.first("n").alias("n"))
    counts = leaves.select("leaf", F.explode("tokens").alias("token")).groupBy("leaf", "token").agg(F.count("*").alias("times"))
    common = counts.join(sizes, "leaf").where(F.col("times") >= CONSTANT_SHARE * F.col("lines"))
    templates = common.groupBy("leaf").agg(F.collect_set("token").alias("constants"), F.first("n").alias("n"))
    return templates.where((F.size("constants") > LEADING) & (2 * F.size("constants") >= F.col("n"))).drop("n")


def followed_templates(marked: DataFrame) -> DataFrame:
    """A row for each line and each recurring template that it follows."""
    templates = leaf_templates(marked)
    line = ["doc_id", "text_hash", "at", "n", "own"]
    alike = F.size(F.array_intersect("tokens", "constants")) >= CONSTANT_SHARE * F.size("constants")
    general = marked.join(templates, "leaf").where(alike).select(*line, F.col("leaf").alias("template"))
    return marked.where("whole is not null").select(*line, F.col("whole").alias("template")).unionByName(general)


def boilerplate_templates(marked: DataFrame, followed: DataFrame, min_docs: int) -> DataFrame:
    """The templates that ``min_docs`` documents with text of their own follow.

    The template's lines aside, ``OWN_SHARE`` of a document's words must be in lines of
    its own. Documents that share such a line count as one.
    """
    own_words = F.sum(F.when(F.col("own"), F.col("n")).otherwise(0))
    documents = marked.groupBy("doc_id", "text_hash").agg(
        F.sum("n").alias("words"), own_words.alias("own_words"), F.min(F.when(F.col("own"), F.col("head"))).alias("mark")
    )
    uses = followed.groupBy("template", "doc_id", "text_hash").agg(F.sum("n").alias("used"), own_words.alias("own_used"))
    documents = documents.where("own_words > 0").withColumnsRenamed({"doc_id": "of_id", "text_hash": "of_hash"})
    same = uses["doc_id"].eqNullSafe(documents["of_id"]) & (uses["text_hash"] == documents["of_hash"])
    own = F.col("own_words") - F.col("own_used")
    # sorted on both sides at every size: the list of documents grows with the corpus
    speaking = uses.join(documents.hint("merge"), same).where((own > 0) & (own >= OWN_SHARE * (F.col("words") - F.col("used"))))
    return (
        speaking.select("template", "mark").distinct().groupBy("template").count().where(F.col("count") >= min_docs).select("template")
    )


def drop_recurring_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``docs`` with the lines of recurring templates removed from ``text``; no row is dropped.

    Boilerplate goes from every document, however much of it that is. Copies of a whole
    document keep their own lines and are for the removal of near-duplicates to judge.
    Null and empty texts and blank lines stay as they are, and other columns pass through.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, label: str) -> DataFrame:
        frame.write.parquet(folder := fresh_folder(spark, label))
        return spark.read.schema(frame.schema).parquet(folder)

    lines = stored(line_keys(docs), "line-keys")
    keys = lines.select(F.explode(F.array("whole", "leaf", "head", "tail")).alias("key"))
    recurring = stored(keys.groupBy("key").count().where(F.col("count") >= min_docs).select("key"), "recurring-keys")
    marked = stored(mark_recurring(lines, recurring), "marked-lines")
    followed = stored(followed_templates(marked), "followed-templates")
    boilerplate = boilerplate_templates(marked, followed, min_docs)
    dropped = followed.join(boilerplate, "template").groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("dropped_lines"))
    found = stored(dropped.withColumnRenamed("doc_id", "line_doc_id"), "boilerplate-lines")

    text, gone = docs["text"], found["dropped_lines"]

    def without_dropped(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")

    # a one-element array binds the lines to a name, so that the text is split once
    shorter = F.transform(F.array(F.split(text, "\n")), without_dropped)[0]
    cleaned = F.when(gone.isNotNull(), shorter).otherwise(text)
    same = docs["doc_id"].eqNullSafe(found["line_doc_id"]) & (F.xxhash64(text) == found["text_hash"])
    # sorted on both sides at every size: the list of documents with such lines grows with the corpus
    return docs.join(found.hint("merge"), same, "left").select(*(cleaned.alias(c) if c == "text" else docs[c] for c in docs.columns))
