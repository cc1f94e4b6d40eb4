"""Remove passages that also stand anywhere else in a corpus, by suffix order.

To compare the strings of ``span`` bytes that start at every place of every text, equal
strings must meet in one task. Each string therefore belongs to the place in its first
``REACH`` bytes where a rolling hash is smallest, which depends on the string alone.
Neighbouring strings mostly share that place, and such a stretch of starts is one row
with two fingerprints: of the bytes that all its strings hold, and of all its bytes.

Stretches alone with the first fingerprint repeat nothing. Stretches that share both
repeat all their strings. Only where equal middles have different surroundings, at the
edges of a passage, are bytes compared: one copy of each stretch is sent to the task of
its middle, which puts all suffixes into corpus order and compares neighbours.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.llm.suffix_order import repeated_starts, rolling_hashes
from fieldbook.session import fresh_folder

CHUNK = 1 << 20  # bytes parsed at a time
CROWD = 4_096  # most stretches of one middle that a task puts in order
BLOCK = 1 << 20  # bytes put in order at a time; suffix order takes many times their memory

_RNG = np.random.default_rng(11)
_BYTES = _RNG.integers(0, 2**64, 256, np.uint64)
_BASE = 0xA0761D6478BD642F


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)  # modulo 2^64


class Stretches:
    """Cuts texts into stretches of starts whose strings of ``span`` bytes belong together."""

    columns = "doc long, start int, size int, middle long, whole long, copies int"

    def __init__(self, span: int, chunk: int):
        self.span, self.chunk = span, chunk
        self.reach = max(1, min(span - 8, span * 3 // 4))
        room = chunk + span + self.reach + 8
        self.up, self.down = _powers(_BASE, room), _powers(pow(_BASE, -1, 2**64), room)

    def _lowest(self, hashes: np.ndarray) -> np.ndarray:
        """For each place, the place of the smallest hash among the next ``reach``."""
        places = np.arange(len(hashes), dtype=np.uint64)
        low, width = hashes >> np.uint64(24) << np.uint64(24) | places, 1
        while width < self.reach:
            step = min(width, self.reach - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        return (low & np.uint64((1 << 24) - 1)).astype(np.int64)

    def cut(self, data: np.ndarray, begins: np.ndarray, docs: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Rows of ``columns`` for texts joined in ``data``, the n-th from ``begins[n]`` to ``begins[n + 1]``."""
        for first in range(0, len(data), self.chunk):
            part = data[first : first + self.chunk + self.span + self.reach]
            if len(part) < self.span:
                return
            own = np.clip(begins, first, first + self.chunk) - first  # where each text begins in this part
            text = np.repeat(np.arange(len(docs)), np.diff(own))
            fits = np.arange(len(text)) + self.span <= begins[text + 1] - first
            lowest = np.full(len(text), -1)
            found = self._lowest(rolling_hashes(part)[1])[: len(text)]
            lowest[: len(found)] = found
            lowest[~fits] = -1
            starts = np.flatnonzero(np.diff(lowest, prepend=-1, append=-1))
            sizes = np.diff(starts)
            starts = starts[:-1]
            starts, sizes = starts[lowest[starts] >= 0], sizes[lowest[starts] >= 0]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[part] * self.up[: len(part)])])

            def fingerprint(at: np.ndarray, length) -> np.ndarray:
                value = (sums[at + length] - sums[at]) * self.down[at] ^ np.asarray(length, np.uint64)
                value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
                return (value ^ value >> np.uint64(29)).view(np.int64)

            middle = fingerprint(lowest[starts], self.span - self.reach + 1)
            whole = fingerprint(starts, sizes + self.span - 1)
            places = starts + first - begins[text[starts]]
            yield from self._rows(docs, text[starts], places, sizes, middle, whole)

    def _rows(self, docs, text, places, sizes, middle, whole) -> Iterator[list[np.ndarray]]:
        """Stretches that one text holds twice are settled here: joined rows without fingerprints, and one with them."""
        order = np.lexsort((places, whole, middle, text))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(text[order]) != 0) | (np.diff(middle[order]) != 0) | (np.diff(whole[order]) != 0)
        copies = np.diff(np.flatnonzero(np.append(new, True)))
        one = order[new]
        yield [docs[text[one]], places[one], sizes[one], middle[one], whole[one], np.minimum(copies, 2)]
        twice = np.sort(order[np.repeat(copies > 1, copies)])
        if len(twice):
            ends = places[twice] + sizes[twice]
            new = np.append(True, (text[twice][1:] != text[twice][:-1]) | (places[twice][1:] != ends[:-1]))
            last = np.append(np.flatnonzero(new)[1:] - 1, len(twice) - 1)
            lead = twice[new]
            yield [docs[text[lead]], places[lead], ends[last] - places[lead], None, None, np.full(len(lead), 2)]


def _cut_batches(span: int, chunk: int):
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32()]
    names = [c.split()[0] for c in Stretches.columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretches = Stretches(span, chunk)
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary()).fill_null(b"")
            begins = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
            data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
            for rows in stretches.cut(data, begins, batch.column("doc").to_numpy()):
                size = len(rows[0])
                yield pa.record_batch(
                    [pa.nulls(size, t) if r is None else pa.array(r).cast(t) for r, t in zip(rows, types)], names
                )

    return run


def _compare(span: int):
    """Sorts blocks of whole groups of pieces; returns the stretches of starts that stand elsewhere too."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        copies = rows.column("copies").to_numpy()
        flags = repeated_starts(rows.column("piece").to_pylist(), copies, span)
        docs, starts, sizes = [], [], []
        for doc, start, n, flag in zip(*(rows.column(c).to_pylist() for c in ("doc", "start", "copies")), flags):
            if n == 1:  # the others are settled by their fingerprints
                edges = np.flatnonzero(np.diff(flag, prepend=False, append=False))
                starts += (start + edges[::2]).tolist()
                sizes += (edges[1::2] - edges[::2]).tolist()
                docs += [doc] * (len(edges) // 2)
        return pa.record_batch([pa.array(docs, pa.int64()), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32())], ["doc", "start", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            fitting = max(1, batch.num_rows * BLOCK // max(1, batch.nbytes))  # a batch may hold many blocks
            for first in range(0, batch.num_rows, fitting):
                waiting.append(batch.slice(first, fitting))
                if sum(b.nbytes for b in waiting) >= BLOCK:
                    rows = pa.Table.from_batches(waiting)
                    ends = np.flatnonzero(np.diff(rows.column("middle").to_numpy())) + 1
                    if len(ends):  # the last group may go on in the next part
                        yield settle(rows.slice(0, ends[-1]))
                        waiting = rows.slice(ends[-1]).to_batches()
        if waiting:
            yield settle(pa.Table.from_batches(waiting))

    return run


def _repeated_stretches(texts: DataFrame, span: int) -> DataFrame:
    """doc, start and size of the stretches of starts whose ``span`` bytes stand elsewhere too."""
    spark = texts.sparkSession
    folder, shared_folder = fresh_folder(spark, "stretches"), fresh_folder(spark, "shared-stretches")
    texts.select("doc", "text").mapInArrow(_cut_batches(span, CHUNK), Stretches.columns).write.parquet(folder)
    stretches = spark.read.schema(Stretches.columns).parquet(folder)
    middles = (
        stretches.where("middle is not null")
        .groupBy("middle")
        .agg(F.sum("copies").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
        .where("n > 1")
        .select("middle", F.expr("low != high").alias("mixed"))
    )
    stretches.join(middles, "middle").write.parquet(shared_folder)
    shared = spark.read.schema(f"{Stretches.columns}, mixed boolean").parquet(shared_folder)
    mixed = shared.where("mixed")
    kinds = mixed.groupBy("middle", "whole").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("doc", "start", "size")).alias("at")
    )
    copied = mixed.join(kinds.where("copies > 1"), ["middle", "whole"], "left_semi")
    groups = kinds.groupBy("middle").agg(F.count("*").alias("kinds"), F.min("copies").alias("least")).where("least = 1")
    compared = kinds.join(groups, "middle").select("middle", "copies", "kinds", "at.*")
    # the document's id is carried along so that this join and the last one can share a shuffle of the texts
    piece = F.expr(f"substring(cast(text as binary), start + 1, size + {span - 1})").alias("piece")
    pieces = texts.join(compared, "doc").select("middle", "doc", "doc_id", "start", "size", "copies", "kinds", piece)
    few, many = pieces.where(F.col("kinds") <= CROWD), pieces.where(F.col("kinds") > CROWD)
    sorted_pieces = few.repartition("middle").sortWithinPartitions("middle")
    edges = sorted_pieces.mapInArrow(_compare(span), "doc long, start int, size int")
    # in an overfull group every string is counted by its own hash instead, which no single task has to hold
    strings = many.select("*", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("at")).select(
        "doc", F.expr("start + at").alias("start"), F.lit(1).alias("size"), "copies",
        F.xxhash64("middle", F.expr(f"substring(piece, at + 1, {span})")).alias("string"),
    )
    known = strings.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string")
    found = [stretches.where("middle is null"), shared.where("not mixed"), copied, edges, strings.join(known, "string", "left_semi")]
    whole = found[0].select("doc", "start", "size")
    for more in found[1:]:
        whole = whole.unionAll(more.select("doc", "start", "size"))
    return whole


def remove_repeats(docs: DataFrame, span: int = 400) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, removed and kept.

    A byte is removed if it lies in ``span`` bytes that also start at any other place, in
    the same text or another, overlapping or not. ``removed`` lists the removed runs as
    (start, stop) in bytes of the UTF-8 text; ``kept`` holds the other bytes, joined, and
    may begin or end within a character. Null and empty texts keep nothing and lose
    nothing. Rows that repeat an id or a text are texts of their own, so they lose what
    they share. ``span`` is at least 16.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc"))
    stretches = _repeated_stretches(texts, span).groupBy("doc").agg(F.collect_set(F.struct("start", "size")).alias("found"))

    @F.arrow_udf("struct<removed:array<struct<start:int,stop:int>>,kept:binary>")
    def cut_out(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for text, stretches in zip(texts.cast(pa.large_binary()).fill_null(b"").to_pylist(), found):
            removed: list[list[int]] = []
            for start, size in sorted((s["start"], s["size"]) for s in stretches.as_py() or []):
                stop = start + size - 1 + span
                if removed and start <= removed[-1][1]:
                    removed[-1][1] = max(stop, removed[-1][1])
                else:
                    removed.append([start, stop])
            edges = [0, *(e for run in removed for e in run), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append({"removed": [{"start": a, "stop": b} for a, b in removed], "kept": kept})
        kind = pa.struct([("removed", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), ("kept", pa.binary())])
        return pa.array(rows, kind)

    joined = texts.join(stretches, "doc", "left")
    return joined.select("doc_id", cut_out("text", "found").alias("c")).select("doc_id", "c.*")
