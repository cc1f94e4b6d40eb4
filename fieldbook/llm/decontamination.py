"""Find benchmark passages inside documents by winnowed fingerprints.

Both sides are cut into hashes of ``GRAM`` consecutive words. Of every run of
``WINDOW - GRAM + 1`` neighbouring hashes the smallest is kept, so two texts that
share ``WINDOW`` words share a kept hash. Documents and benchmark items meet in a
join on those fingerprints; each meeting is then extended to whole windows of
words, compared word for word.

A fixed-size bitmap of the benchmark's hashes lets a document drop, before the
join, fingerprints that no item has. It only saves work: a full bitmap lets
everything through and the join still decides.
"""

from __future__ import annotations

from typing import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.session import fresh_folder

WINDOW = 10
GRAM = 5
BITMAP_BITS = 1 << 22
SPAN = 1 << 16

# Word characters are 0-9, a-z after lower-casing A-Z, and everything beyond ASCII.
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def text_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TO_WORDS).split()


def gram_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, as unsigned 64-bit numbers."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ codes[i : len(codes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def winnow(hashes: np.ndarray, run: int) -> np.ndarray:
    """The smallest hash of every ``run`` neighbouring hashes, each once."""
    if len(hashes) < run:
        return np.empty(0, np.uint64)
    low = hashes[: len(hashes) - run + 1]
    for i in range(1, run):
        low = np.minimum(low, hashes[i : len(hashes) - run + 1 + i])
    return np.unique(low)


def item_fingerprints(words: list[bytes]) -> np.ndarray:
    """Fingerprints of an item; an item shorter than a window has one, of all its words."""
    if len(words) < WINDOW:
        return gram_hashes(words, len(words)) if words else np.empty(0, np.uint64)
    return winnow(gram_hashes(words, GRAM), WINDOW - GRAM + 1)


def _document_fingerprints(words: list[bytes], short: list[int], bitmap: np.ndarray) -> np.ndarray:
    found = []
    for start in range(0, max(1, len(words)), SPAN):
        part = words[start : start + SPAN + WINDOW - 1]
        hashes = [winnow(gram_hashes(part, GRAM), WINDOW - GRAM + 1), *(gram_hashes(part, n) for n in short)]
        for h in hashes:
            cell = h & np.uint64(BITMAP_BITS - 1)
            found.append(h[(bitmap[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1])
    return np.unique(np.concatenate(found)).view(np.int64)


def _windows(words: list[bytes]) -> list[bytes]:
    size = min(WINDOW, len(words))
    return [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] if size else []


def hit_words(words: list[bytes], items: list[tuple[str, list[bytes]]]) -> tuple[int, list[str]]:
    """How many of a document's words lie in an occurrence of an item's window, and whose windows occur.

    ``items`` holds items' ids and words; an id may have several texts.
    """
    owners: dict[bytes, list[str]] = {}
    sizes = set()
    for item, item_words in items:
        if item_words:
            sizes.add(min(WINDOW, len(item_words)))
        for window in set(_windows(item_words)):
            owners.setdefault(window, []).append(item)
    hit, found = np.zeros(len(words) + 1, np.int64), set()
    for size in sizes:
        for i in range(len(words) - size + 1):
            names = owners.get(b" ".join(words[i : i + size]))
            if names:
                found.update(names)
                hit[i] += 1
                hit[i + size] -= 1
    return int((np.cumsum(hit)[:-1] > 0).sum()), sorted(found)


def _row_key(docs: DataFrame) -> Column:
    """A number for a row's id and text, which rows share only if both are equal."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_hit, n_items, items.

    ``benchmark`` has item_id and text. ``n_hit`` counts the document's words inside
    any occurrence of ten consecutive words of an item, or of a whole item that has
    fewer; ``items`` lists those items' ids as sorted text. Null and wordless texts
    on either side match nothing. Items without an id are ignored; of an item_id that
    stands on several rows, every text is looked for. Rows without a doc_id, and rows
    that repeat one, are each judged by their own text.
    """
    return _find(docs, benchmark).drop("doc")


def _find(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of :func:`find_contamination`, each with its row key ``doc``."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", _row_key(docs).alias("doc"))
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"), "text")

    @F.udf("struct<size:int,prints:array<long>>", useArrow=True)
    def item_prints(text):
        words = text_words((text or "").encode("utf-8", "replace"))
        return min(len(words), WINDOW), item_fingerprints(words).view(np.int64).tolist()

    folder = fresh_folder(spark, "benchmark-fingerprints")
    printed = items.select("item", item_prints("text").alias("p"))
    printed.select("item", "p.size", F.explode("p.prints").alias("print")).write.parquet(folder)
    item_table = spark.read.schema("item string, size int, print long").parquet(folder)
    short = sorted(r[0] for r in item_table.where(F.col("size") < WINDOW).select("size").distinct().collect())
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    cells = item_table.select(F.col("print").bitwiseAND(F.lit(BITMAP_BITS - 1)).cast("int").alias("cell")).distinct()
    for row in cells.toLocalIterator():
        bitmap[row[0] >> 3] |= 1 << (row[0] & 7)
    shared = spark.sparkContext.broadcast(bitmap)

    @F.arrow_udf("struct<n_words:long,prints:array<long>>")
    def doc_prints(texts: pa.Array) -> pa.Array:
        sizes, prints = [], []
        for text in texts.cast(pa.large_binary()):
            words = text_words(text.as_py())
            sizes.append(len(words))
            prints.append(_document_fingerprints(words, short, shared.value))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(prints, pa.list_(pa.int64()))], ["n_words", "prints"]
        )

    met_folder = fresh_folder(spark, "benchmark-meetings")
    met = (
        docs.select("doc", doc_prints("text").alias("p"))
        .select("doc", F.explode("p.prints").alias("print"))
        .join(item_table.select("item", "print"), "print")
        .select("doc", "item")
        .distinct()
    )
    named = items.withColumnRenamed("text", "item_text")
    met.join(named, "item").groupBy("doc").agg(
        F.collect_set(F.struct("item", "item_text")).alias("candidates")
    ).write.parquet(met_folder)
    candidates = spark.read.schema(
        "doc long, candidates array<struct<item:string,item_text:string>>"
    ).parquet(met_folder)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = batch.column("text").cast(pa.large_binary())
            for text, candidates in zip(texts, batch.column("candidates")):
                words = text_words(text.as_py())
                pairs = [(c["item"], text_words((c["item_text"] or "").encode())) for c in candidates.as_py() or []]
                rows.append((len(words), *(hit_words(words, pairs) if pairs else (0, []))))
            sizes, hits, found = zip(*rows) if rows else ((), (), ())
            columns = [
                batch.column("doc"),
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(hits, pa.int64()),
                pa.array(map(len, found), pa.int64()),
                pa.array(found, pa.list_(pa.string())),
            ]
            yield pa.record_batch(columns, ["doc", "doc_id", "n_words", "n_hit", "n_items", "items"])

    with_candidates = docs.join(candidates, "doc", "left")
    return with_candidates.mapInArrow(
        extend, "doc long, doc_id long, n_words long, n_hit long, n_items long, items array<string>"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no window of words with any benchmark item.

    Every row is judged by its own text, also where a doc_id is null or repeated.
    """
    found = _find(docs, benchmark).where("n_hit > 0").select(F.col("doc").alias("hit_doc"))
    return docs.join(found, _row_key(docs) == F.col("hit_doc"), "left_anti")
