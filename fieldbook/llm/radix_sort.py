"""Places of rows in sorted order by a distributed radix sort, least significant digit first.

Rows stand in blocks of bounded size. Each pass sorts every block stably by one digit
of the composite key, counts the digits of each block, and turns the counts into
offsets over all blocks: an offset plus a row's place among its block's equal digits
is the row's new place. No pass compares rows of different blocks, and no block or
group grows with the data, however many rows share a key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.session import fresh_folder

DIGIT_BITS = 11
BLOCK_BITS = 18
SIGN = -(1 << 63)


def counting_sort(digits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stable order of small unsigned digits, and each sorted row's place among its equals."""
    order = np.argsort(digits, kind="stable")
    starts = np.cumsum(np.bincount(digits)) - np.bincount(digits)
    return order, np.arange(len(digits)) - starts[digits[order]]


def _passes(rows: DataFrame, keys: Sequence[str]) -> list[tuple[str, int]]:
    """Key and lowest bit of every digit in which rows differ, the least significant first."""
    limits = rows.agg(*[f(k) for k in keys for f in (F.min, F.max)]).first()
    found = []
    for i, key in reversed(list(enumerate(keys))):
        low, high = limits[2 * i], limits[2 * i + 1]
        differing = 0 if low is None else ((low ^ high) & (2**64 - 1)).bit_length()
        found += [(key, shift) for shift in range(0, differing, DIGIT_BITS)]
    return found


def with_places(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with ``place``: their position, from 0, in ascending order of the bigint columns ``keys``.

    The first key counts most. Keys must not be null. Rows with equal keys take
    successive places in any order. ``rows`` is read several times, so it should be
    a stored table.
    """
    spark = rows.sparkSession
    passes = _passes(rows, keys)
    placed = rows.withColumn("place", F.monotonically_increasing_id())
    if not passes:  # at most one distinct key
        passes = [(keys[-1], 0)]
    for key, shift in passes:
        digit = F.shiftrightunsigned(F.col(key).bitwiseXOR(F.lit(SIGN)), shift).bitwiseAND((1 << DIGIT_BITS) - 1)
        split = placed.withColumns({"digit": digit.cast("int"), "block": F.shiftright("place", BLOCK_BITS)})
        schema = split.withColumn("within", F.lit(0).cast("long")).schema

        def sort_block(block: pa.Table) -> pa.Table:
            block = block.combine_chunks().sort_by("place")
            order, within = counting_sort(block.column("digit").to_numpy())
            return block.take(pa.array(order)).append_column("within", pa.array(within, pa.int64()))

        folder = fresh_folder(spark, "radix-pass")
        split.groupBy("block").applyInArrow(sort_block, schema).write.parquet(folder)
        blocks = spark.read.schema(schema).parquet(folder)
        counts = blocks.groupBy("digit", "block").agg(F.count("*").alias("n"))
        before = Window.rowsBetween(Window.unboundedPreceding, -1)
        digits = counts.groupBy("digit").agg(F.sum("n").alias("n"))  # one row per value of a digit
        lower = F.coalesce(F.sum("n").over(before.orderBy("digit")), F.lit(0)).alias("lower")
        earlier = F.coalesce(F.sum("n").over(before.partitionBy("digit").orderBy("block")), F.lit(0)).alias("earlier")
        offsets = counts.select("digit", "block", earlier).join(digits.select("digit", lower), "digit")
        placed = blocks.join(offsets, ["digit", "block"]).withColumn("place", F.expr("lower + earlier + within"))
        placed = placed.select(*rows.columns, "place")
    return placed
