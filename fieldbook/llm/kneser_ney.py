"""Text quality as perplexity under a character model of trusted text.

The model is an interpolated modified Kneser-Ney model over runs of ``ORDER``
UTF-16 code units, which fit one 64-bit number. Runs are counted over all trusted
texts; joining the counts with those of their contexts gives the discounted
probabilities. The resulting tables are cut into shards of a fixed size, and each
shard is joined to the documents where they lie, so that no text is shuffled.
"""

from __future__ import annotations

from collections import Counter
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.session import fresh_folder

ORDER = 4
START = 2
SLICE = 1 << 20
SHARD_ROWS = 2_000_000


def run_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code of the run that ends at each code unit of each text, and each text's length."""
    units, sizes = [], []
    for text in texts:
        own = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)
        units += [np.full(ORDER - 1, START, np.uint16), own]
        sizes.append(len(own))
    flat = np.concatenate(units).astype(np.uint64) if units else np.empty(0, np.uint64)
    codes = np.zeros(max(0, len(flat) - ORDER + 1), np.uint64)
    for i in range(ORDER):
        codes = codes << np.uint64(16) | flat[i : i + len(codes)]
    own = np.ones(len(codes), bool)
    ends = np.cumsum(np.array(sizes, np.int64) + ORDER - 1)[:-1]
    for i in range(ORDER - 1):  # runs that begin in one text and end in the start marks of the next
        own[ends - i - 1] = False
    return codes[own].view(np.int64), np.array(sizes, np.int64)


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    part: list[str] = []
    size = 0
    for value in texts:
        part.append(value.as_py() or "")
        size += len(part[-1])
        if size >= SLICE:
            yield part
            part, size = [], 0
    yield part


def count_runs(texts: DataFrame) -> DataFrame:
    """run (bigint) and n for the column ``text``, each run once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for part in _slices(batch.column("text")):
                runs, times = np.unique(run_codes(part)[0], return_counts=True)
                found.update(dict(zip(runs.tolist(), times.tolist())))
            yield pa.record_batch([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], ["run", "n"])

    return texts.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more."""
    times = {r["n"]: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    one, two = times.get(1, 0), times.get(2, 0)
    if not one or not two:
        return [0.5, 0.5, 0.5]
    y = one / (one + 2 * two)
    raw = [k - (k + 1) * y * times.get(k + 1, 0) / times[k] if times.get(k) else 0.5 * k for k in (1, 2, 3)]
    return [min(max(d, 0.05), k - 0.05) for k, d in enumerate(raw, 1)]


def fit(texts: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Probabilities (run, p) of orders 1 to ``ORDER`` and weights (context, w) of the lower order.

    A run that a table lacks has the probability of its shorter run times its
    context's weight; a context without a weight has weight one.
    """
    spark = texts.sparkSession

    def stored(frame: DataFrame, label: str, schema: str) -> DataFrame:
        frame.write.parquet(folder := fresh_folder(spark, label))
        return spark.read.schema(schema).parquet(folder)

    counts = [stored(count_runs(texts), "runs", "run long, n long")]
    for size in range(ORDER - 1, 0, -1):  # below the top, how many different units precede a run
        tail = F.col("run").bitwiseAND(F.lit((1 << 16 * size) - 1)).alias("run")
        lower = counts[0].select(tail).groupBy("run").agg(F.count("*").alias("n"))
        counts.insert(0, stored(lower, "runs", "run long, n long"))

    tables: list[DataFrame] = []
    weights: list[DataFrame] = []
    for size, counted in enumerate(counts, 1):
        one, two, more = _discounts(counted)
        off = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        keyed = counted.withColumn("context", F.shiftrightunsigned("run", 16) if size > 1 else F.lit(0).cast("long"))
        contexts = keyed.groupBy("context").agg(F.sum("n").alias("total"), (F.sum(off) / F.sum("n")).alias("w"))
        joined = keyed.join(contexts, "context").withColumn("own", (F.col("n") - off) / F.col("total"))
        if size == 1:
            p = F.col("own") + F.col("w") / float(1 << 16)
        else:
            shorter = tables[-1].select(F.col("run").alias("tail"), F.col("p").alias("shorter_p"))
            joined = joined.join(shorter, F.col("run").bitwiseAND(F.lit((1 << 16 * (size - 1)) - 1)) == F.col("tail"))
            p = F.col("own") + F.col("w") * F.col("shorter_p")
        tables.append(stored(joined.select("run", p.alias("p")), "run-probabilities", "run long, p double"))
        weights.append(stored(contexts.select("context", "w"), "run-contexts", "context long, w double"))
    return tables, weights


def _shards(table: DataFrame) -> list:
    """The table as sorted arrays in broadcast shards of about ``SHARD_ROWS`` rows."""
    key, value = table.columns
    count = -(-table.count() // SHARD_ROWS)
    shards = []
    for i in range(count):
        part = table.where(F.pmod(F.xxhash64(key), F.lit(count)) == i).toArrow()
        keys = part.column(key).to_numpy()
        order = np.argsort(keys)
        values = np.log(part.column(value).to_numpy()[order]).astype(np.float32)
        shards.append(table.sparkSession.sparkContext.broadcast((keys[order], values)))
    return shards


def _look_up(shards: list, keys: np.ndarray) -> np.ndarray:
    """The value of each key, NaN where no shard has it."""
    out = np.full(len(keys), np.nan, np.float32)
    for shard in shards:
        known, values = shard.value
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        hit = known[at] == keys
        out[hit] = values[at[hit]]
    return out


def perplexity(text: Column | str, model: tuple[list[DataFrame], list[DataFrame]]) -> Column:
    """Perplexity per code unit of a whole text; null for a null or empty text."""
    tables, weights = ([_shards(t) for t in part] for part in model)

    def log_p(runs: np.ndarray, size: int = ORDER) -> np.ndarray:
        if not size:
            return np.full(len(runs), -np.log(1 << 16), np.float32)
        found = _look_up(tables[size - 1], runs)
        missing = np.flatnonzero(np.isnan(found))
        if len(missing):
            rest = runs[missing]
            context = (rest.view(np.uint64) >> np.uint64(16)).view(np.int64)
            weight = np.nan_to_num(_look_up(weights[size - 1], context), nan=0.0)
            found[missing] = weight + log_p(rest & np.int64((1 << 16 * (size - 1)) - 1), size - 1)
        return found

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores: list[float | None] = []
        for part in _slices(texts):
            runs, sizes = run_codes(part)
            distinct, where = np.unique(runs, return_inverse=True)
            sums = np.concatenate([[0.0], np.cumsum(log_p(distinct)[where], dtype=np.float64)])
            ends = np.cumsum(sizes)
            for size, total in zip(sizes, sums[ends] - sums[ends - sizes]):
                scores.append(float(np.exp(-total / size)) if size else None)
        return pa.array(scores, pa.float64())

    return score(text)


def grade_documents(docs: DataFrame, trusted: DataFrame, *, quantile: float = 0.99, held_out: int = 10) -> DataFrame:
    """doc_id, lang, perplexity, threshold and kept for every row of ``docs``.

    ``trusted`` lists the doc_ids of trusted texts. One in ``held_out`` of them is not
    learned from; the ``quantile`` of their perplexities is the threshold of their
    language, or of all languages where a language has none. Null languages are one
    language. Documents without text have no perplexity and are not kept; without any
    held-out text there is no threshold and all others are kept.
    """
    spark = docs.sparkSession
    out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(held_out)) == 0
    ids = trusted.select("doc_id").distinct()
    # sorted on both sides at every size: the list of trusted texts grows with the corpus
    model = fit(docs.select("doc_id", "text").join(ids.where(~out).hint("merge"), "doc_id", "left_semi"))
    folder = fresh_folder(spark, "perplexities")
    docs.select("doc_id", "lang", perplexity("text", model).alias("perplexity")).write.parquet(folder)
    graded = spark.read.schema("doc_id long, lang string, perplexity double").parquet(folder)
    calibration = graded.join(ids.where(out), "doc_id", "left_semi").where("perplexity is not null")
    limit = F.percentile_approx("perplexity", quantile, 10_000).alias("threshold")
    overall = calibration.agg(limit).first()[0]
    limits = calibration.groupBy(F.coalesce("lang", F.lit("")).alias("of_lang")).agg(limit)
    judged = graded.join(limits, F.coalesce("lang", F.lit("")) == F.col("of_lang"), "left").drop("of_lang")
    judged = judged.withColumn("threshold", F.coalesce("threshold", F.lit(overall).cast("double")))
    within = F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return judged.withColumn("kept", F.col("perplexity").isNotNull() & within)
