"""Mine hard negatives for contrastive training by Fagin's threshold algorithm.

Rows are dealt into blocks of bounded size. In a block every dimension keeps its rows
sorted. An anchor reads these lists side by side, from the top where its own component
is positive and from the bottom where it is negative, and scores every row it meets.
No unseen row can score more than the rows last read would together; once that
threshold falls strictly below the last score wanted, the rest of the block is skipped.
The best of all blocks are then the best of all rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.session import fresh_folder

ROWS = 8_192  # rows in a block
ANCHORS = 32_768  # anchors that meet a block in one task
LARGEST = 1 << 26  # components from here on could overflow a score


class SortedBlock:
    """Vectors (rows x dimensions, whole numbers) with each dimension's rows in descending and ascending order."""

    def __init__(self, vectors: np.ndarray):
        exact = vectors.shape[1] * float(np.abs(vectors).max(initial=0)) ** 2 < 2**53
        self.vectors = vectors.astype(np.float64 if exact else np.int64)
        self.up = np.argsort(self.vectors, axis=0, kind="stable")
        self.down = self.up[::-1]

    def search(self, anchor, allowed, windows, count):
        """The rows of each window (lowest, highest score) among ``allowed`` that can be its ``count`` best.

        Returns a list of (rows, scores), which holds the best ``count`` and all ties of the last one.
        """
        size, v = len(self.vectors), anchor.astype(self.vectors.dtype)
        rising, falling = np.flatnonzero(v >= 0), np.flatnonzero(v < 0)
        seen, scores = np.zeros(size, bool), np.zeros(size, np.int64)
        depth, step = 0, 64
        while depth < size:
            upto = min(size, depth + step)
            met = np.zeros(size, bool)
            met[self.down[depth:upto, rising]] = True
            met[self.up[depth:upto, falling]] = True
            new = np.flatnonzero(met & ~seen & allowed)
            seen |= met
            scores[new] = self.vectors[new] @ v
            depth, step = upto, step * 2
            last = np.concatenate([self.down[depth - 1, rising], self.up[depth - 1, falling]])
            dims = np.concatenate([rising, falling])
            threshold = int((self.vectors[last, dims] * v[dims]).sum())
            rows = np.flatnonzero(seen & allowed)
            found = [rows[(scores[rows] >= low) & (scores[rows] <= high)] for low, high in windows]
            if all(
                threshold < low or (len(f) >= count and threshold < np.partition(scores[f], -count)[-count])
                for f, (low, _) in zip(found, windows)
            ):
                break
        best = []
        for f in found:
            if len(f) > count:
                f = f[scores[f] >= np.partition(scores[f], -count)[-count]]
            best.append((f, scores[f]))
        return best


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _best_of_blocks(anchors: DataFrame, rows: DataFrame, count: int, same_label: bool) -> DataFrame:
    """anchor_id, positive_id, vec_id and score of each block's best rows for every window of every anchor.

    ``anchors`` has vec_id, label, vector and windows (positive_id, low, high).
    """
    blocks = -(-max(1, rows.count()) // ROWS)
    parts = -(-max(1, anchors.count()) // ANCHORS)

    def dealt(frame: DataFrame, name: str, own: int, other: str, others: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias(name)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other)
        return frame.select("*", F.size("vector").alias("dimensions"), mine, every)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if left.num_rows and right.num_rows:
            ids, labels = (right.column(c).to_numpy() for c in ("vec_id", "label"))
            block = SortedBlock(_matrix(right.column("vector")))
            own = zip(*(left.column(c).to_pylist() for c in ("vec_id", "label", "windows")))
            for (anchor_id, label, windows), vector in zip(own, _matrix(left.column("vector"))):
                allowed = (labels == label) & (ids != anchor_id) if same_label else labels != label
                best = block.search(vector, allowed, [(w["low"], w["high"]) for w in windows], count)
                for window, (at, scores) in zip(windows, best):
                    at, scores = (x[np.lexsort((ids[at], -scores))[:count]] for x in (at, scores))
                    same = np.full(len(at), anchor_id), np.full(len(at), window["positive_id"])
                    found.append((*same, ids[at], scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "vec_id", "score"])

    key = ["dimensions", "part", "block"]
    left = dealt(anchors, "part", parts, "block", blocks).groupBy(key)
    right = dealt(rows, "block", blocks, "part", parts).groupBy(key)
    return left.cogroup(right).applyInArrow(search, "anchor_id long, positive_id long, vec_id long, score long")


def _first(found: DataFrame, group: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(group).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    *,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, embedding (numbers) and label; ``anchors`` has the vec_id of
    those to search for. Components are multiplied by ``scale`` and rounded down, and a
    score is an inner product. An anchor's positives are the ``positives`` best other
    rows of its label. For each, the ``negatives`` best rows of other labels are
    returned whose score lies within ``band`` percent of the positive's.

    Equal scores go by the smaller vec_id. Rows without an id, label or vector, with an
    empty vector, or with a component that is null, not finite or at least 2^26 after
    scaling take no part. Vectors of different length are never compared. A repeated
    vec_id counts once, with its smallest label and vector. An anchor without positives,
    or a positive without negatives in its band, has no rows.
    """
    spark = vectors.sparkSession
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    # NaN compares as larger than every number, so the bounds also keep it out
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & sound)
    one = whole.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), scaled.cast("array<int>").alias("vector")).alias("v"))
    folder = fresh_folder(spark, "vectors")
    one.groupBy("vec_id").agg(F.min("v").alias("v")).select("vec_id", "v.*").write.parquet(folder)
    # read apart, as both sides of a cogroup must not share columns
    rows, again = (spark.read.schema("vec_id long, label long, vector array<int>").parquet(folder) for _ in range(2))
    chosen = again.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")

    any_score = F.array(
        F.struct(F.lit(0).cast("long").alias("positive_id"), F.lit(-(2**63)).alias("low"), F.lit(2**63 - 1).alias("high"))
    )
    near = _best_of_blocks(chosen.withColumn("windows", any_score), rows, positives, same_label=True)
    positive_folder = fresh_folder(spark, "positives")
    _first(near, ["anchor_id"], positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    ).write.parquet(positive_folder)
    found = spark.read.schema("anchor_id long, positive_id long, positive_score long").parquet(positive_folder)

    low, high = (F.col("positive_score") * share for share in band)
    window = F.struct("positive_id", F.ceil(low / 100).alias("low"), F.floor(high / 100).alias("high"))
    windows = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    far = _best_of_blocks(chosen.join(windows, "vec_id"), rows, negatives, same_label=False)
    best = _first(far, ["anchor_id", "positive_id"], negatives)
    return best.join(found, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
