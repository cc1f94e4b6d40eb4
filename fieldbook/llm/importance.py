"""Draw the documents that most resemble a target text, by importance resampling.

Runs of words are hashed into a fixed number of buckets. A bucket's gain is the log
of how much likelier it is in the target than in the documents, and a document's
weight is the mean gain of its runs, looked up in an array. Gumbel noise derived from
the document's id turns the highest weights into a random draw without replacement
that comes out the same every time. A radix sort ranks all candidates.
"""

from __future__ import annotations

from typing import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.decontamination import text_words
from fieldbook.llm.radix_sort import with_places
from fieldbook.session import fresh_folder

PART = 1 << 16


def _buckets(words: list[bytes], longest: int, buckets: int) -> Iterator[np.ndarray]:
    """Bucket numbers of all runs of 1 to ``longest`` words, a bounded number at a time."""
    for size in range(1, longest + 1):
        for start in range(0, len(words) - size + 1, PART):
            part = words[start : start + PART + size - 1]
            runs = part if size == 1 else map(b" ".join, zip(*(part[i:] for i in range(size))))
            yield np.fromiter(map(crc32, runs), np.int64) % buckets


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many runs of words of all ``texts`` (column text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                for found in _buckets(text_words(text.as_py()), longest, buckets):
                    counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    per_task = texts.select("text").mapInArrow(count, "bucket long, n long")
    total = per_task.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[total.column("bucket").to_numpy()] = total.column("n").to_numpy()
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's log likelihood ratio in thousandths, rounded down; one is added to every count."""
    size = len(documents)
    ours = (documents + 1.0) * (target.sum() + size)
    return np.floor(1000 * np.log((target + 1.0) * (documents.sum() + size) / ours)).astype(np.int64)


def weigh(text: Column | str, gains: np.ndarray, longest: int = 1) -> Column:
    """Struct of n_words, n_features and weight (mean gain, rounded down; 0 without words) of a text."""

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def compute(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), 3), np.int64)
        for row, text in zip(rows, texts.cast(pa.large_binary())):
            words = text_words(text.as_py())
            count = total = 0
            for found in _buckets(words, longest, len(gains)):
                count, total = count + len(found), total + int(gains[found].sum())
            row[:] = len(words), count, total // max(count, 1)
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], ["n_words", "n_features", "weight"])

    return compute(text)


def gumbel_noise(doc_id: Column | str, seed: int) -> Column:
    """Noise in thousandths from the first 32 bits of SHA-256 of ``<seed>:<doc_id>``."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_features, weight, score and rank.

    ``rank`` counts from 1 over the drawn documents, which are ``percent`` percent of
    those with ``min_words`` words or more: the highest scores, ties to the smaller
    doc_id. Documents that are not drawn have no rank. ``target`` has a column text;
    if it is empty, every bucket counts as equally likely there. Null and wordless
    texts have no features and weight 0. A document without an id comes after those
    with one on a tie. Repeated rows are drawn each for itself.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    weighed = docs.select("doc_id", weigh("text", gains, longest).alias("w")).select("doc_id", "w.*")
    folder = fresh_folder(spark, "importance-scores")
    weighed.withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed)).write.parquet(folder)
    columns = ["doc_id", "n_features", "weight", "score"]
    scored = spark.read.schema("doc_id long, n_words long, n_features long, weight long, score long").parquet(folder)
    eligible = scored.where(F.col("n_words") >= min_words).select(
        *columns, (-F.col("score")).alias("falling"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("tie")
    )
    drawn = eligible.count() * percent // 100
    place = with_places(eligible, ["falling", "tie"]).select(
        *columns, F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank")
    )
    short = scored.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    return place.unionAll(short)
