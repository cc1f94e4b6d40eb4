"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane.

Two fingerprints within ``radius`` bits agree on at least two of ``radius + 2``
groups of bits, so only fingerprints that share such a pair of groups are compared.
The comparison keeps the fingerprints of a block as 64 vertical bit planes: one
logical operation advances the distance counters of 64 fingerprints at once, and a
query is abandoned as soon as every fingerprint of the block has left the radius.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fieldbook.llm.components import connected_components
from fieldbook.session import fresh_folder

BITS = 64
TILE = 1024
HASH = partial(xxh64_intdigest, seed=42)
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def text_fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of the word shingles of a UTF-8 text, as an unsigned 64-bit number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return HASH(b" ".join(words))
    ones, total = np.zeros(BITS, np.int64), len(words) - shingle + 1
    for start in range(0, total, 65_536):
        part = words[start : start + 65_536 + shingle - 1]
        runs = map(b" ".join, zip(*(part[i:] for i in range(shingle))))
        hashes = np.fromiter(map(HASH, runs), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a bigint; null and wordless texts give zero."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        values = [text_fingerprint(t.as_py(), shingle) for t in texts.cast(pa.large_binary())]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return compute(text)


def close_pairs(prints: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each position, the later positions whose fingerprint lies within ``radius`` bits."""
    n = len(prints)
    lanes = -(-n // 64)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = np.zeros((BITS, lanes * 8), np.uint8)
    planes[:, : -(-n // 8)] = np.packbits(bits.T, axis=1, bitorder="little")
    planes = planes.view(np.uint64)
    width = max(1, radius.bit_length())
    for first in range(0, n, 128):
        query = np.arange(first, min(n, first + 128))
        later = np.zeros((len(query), lanes * 64), np.uint8)
        for row, q in enumerate(query):
            later[row, q + 1 : n] = 1
        over = ~np.packbits(later, axis=1, bitorder="little").view(np.uint64)
        # counters start so high that they overflow exactly when the radius is passed
        counters = [
            np.full(over.shape, ALL if (2**width - 1 - radius) >> k & 1 else 0, np.uint64) for k in range(width)
        ]
        for bit in range(BITS):
            carry = planes[bit] ^ np.where(bits[query, bit], ALL, np.uint64(0))[:, None]
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over |= carry
            if bit % 8 == 7:
                alive = (over != ALL).any(axis=1)
                if not alive.all():
                    query, over = query[alive], over[alive]
                    counters = [c[alive] for c in counters]
                if not len(query):
                    break
        for row, q in enumerate(query):
            yield int(q), np.flatnonzero(np.unpackbits((~over[row]).view(np.uint8), bitorder="little"))


def _stars(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint that has a neighbour here, with the smallest it is linked to."""
    prints = np.unique(prints)
    label = np.arange(len(prints))
    for at, near in close_pairs(prints, radius):
        met = np.unique(label[np.append(near, at)])
        if len(met) > 1:
            label[np.isin(label, met[1:])] = met[0]
    linked = label != np.arange(len(prints))
    return prints[linked], prints[label[linked]]


def _links_in_groups(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, prints = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(values: np.ndarray) -> pa.RecordBatch:
            a, b = _stars(values.view(np.uint64), radius)
            return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            groups = np.concatenate([groups, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            ends = np.flatnonzero(groups[1:] != groups[:-1]) + 1  # a block holds whole groups
            start = 0
            while len(later := ends[ends >= start + TILE]):
                yield links(prints[start : later[0]])
                start = later[0]
            groups, prints = groups[start:], prints[start:]
        if len(prints):
            yield links(prints)

    return run


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    ``prints`` has one column of distinct bigints. Groups of any size are whole: a
    crowded group is cut into tiles, and every pair of tiles is compared in its own
    block. Instead of all pairs, each block gives one link per fingerprint.
    """
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    groups = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    masks = [int(np.array(x | y, np.uint64).view(np.int64)) for x, y in combinations(groups, 2)]
    value = F.col("print")
    keys = F.array(*[F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    keyed = prints.toDF("print").select(F.explode(keys).alias("key"), "print")
    crowded = keyed.groupBy("key").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE).cast("long")
    tile = F.pmod(F.xxhash64("print", F.lit("tile")), tiles)
    paired = (
        keyed.join(crowded, "key")
        .select("key", "print", tile.alias("tile"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
        .select(F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other")).alias("group"), "print")
    )
    return (
        paired.repartition("group").sortWithinPartitions("group").mapInArrow(_links_in_groups(radius), "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """doc_id, print (bigint fingerprint) and component_id for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``radius`` differing bits, the document's own included. Null and wordless texts
    have fingerprint zero and are linked like any other. Rows with a null doc_id
    keep it and join their group; a group of such rows alone has a null component.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "fingerprints")
    docs.select("doc_id", fingerprint("text", shingle).alias("print")).write.parquet(folder)
    prints = spark.read.schema("doc_id long, print long").parquet(folder)
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(first.select("print"), radius))
    rooted = first.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(lowest, "root").select("print", "component_id")
    return prints.join(groups, "print").select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest doc_id.

    Rows that repeat a doc_id are one document: they stay or go together.
    """
    groups = near_duplicate_groups(docs, shingle, radius)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
