"""Sample documents so that sources, languages and topics reach target shares of the tokens.

Iterative proportional fitting rakes the token weights of the (source, language,
topic) cells until every marginal matches its target. A document is then repeated
or left out at random so that, on average, its cell gets its fitted weight.

Only DataFrame functions are used. Documents are summed to cells first; fitting
works on the cells alone.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fieldbook.session import fresh_folder, shared_root

DIMENSIONS = ("source", "lang", "topic")
MISSING = "(none)"


def text_topic(text: Column | str = "text") -> Column:
    """A coarse topic by form: tabular, listing, note or prose; null texts are notes."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    size = F.length(text)
    share = lambda mark: (size - F.length(F.replace(text, F.lit(mark), F.lit("")))) / size
    return (
        F.when(size < 400, "note").when(share("|") > 0.02, "tabular").when(share("\n") > 0.02, "listing").otherwise("prose")
    )


def token_count(text: Column | str = "text") -> Column:
    """Number of words between white space; zero for null and blank texts."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S++")), F.lit(0))


def tempered_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Targets that lift small values: each value's tokens raised to ``power``."""
    return cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("weight"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 20, tolerance: float = 1e-3) -> DataFrame:
    """``cells`` with ``fitted`` tokens: the same total, with marginals in proportion to ``targets``.

    ``cells`` has a column for each dimension and ``tokens``; a target has a
    dimension and a ``weight``. Values without a target get nothing; targets of
    values without tokens are ignored. Stops when the first dimension, the one
    raked longest ago, is off by no more than ``tolerance``, or after ``rounds``, with a
    warning, as targets that contradict each other are never met.
    """
    shared_root(cells.sparkSession)
    whole = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    fitted = cells.withColumn("fitted", F.col("tokens").cast("double"))
    for dimension, target in targets.items():
        present = target.join(cells.where("tokens > 0"), dimension, "left_semi")
        total = float(present.agg(F.sum("weight")).first()[0] or 1)
        goal = (F.col("weight") / total * whole).alias(f"{dimension}_goal")
        fitted = fitted.join(present.select(dimension, goal), dimension, "left").fillna(0.0, [f"{dimension}_goal"])
    fitted = fitted.checkpoint()
    first = f"{next(iter(targets))}_goal"
    for _ in range(rounds):
        for dimension in targets:
            now = F.sum("fitted").over(Window.partitionBy(dimension))
            step = F.when(now > 0, F.col("fitted") * F.col(f"{dimension}_goal") / now).otherwise(0.0)
            fitted = fitted.withColumn("fitted", step)
        fitted = fitted.checkpoint()
        sums = fitted.where(F.col(first) > 0).groupBy(next(iter(targets)), first).agg(F.sum("fitted").alias("now"))
        off = sums.agg(F.max(F.abs(F.col("now") / F.col(first) - 1))).first()[0]
        if off is None or off <= tolerance:
            break
    else:
        warnings.warn(f"raking stopped after {rounds} rounds with a target still off by {off:.1%}", stacklevel=2)
    return fitted.select(*cells.columns, "fitted")


def mix_documents(
    docs: DataFrame,
    targets: dict[str, DataFrame] | None = None,
    *,
    power: float = 0.7,
    size: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """The sampled rows of ``docs`` with ``copies``, the times each is to be used.

    ``targets`` maps source, lang and topic to a table of that column and its
    ``weight``; a missing one lifts small values by ``power``. ``size`` is the
    expected number of tokens as a multiple of the input's. A document of a cell
    that is to shrink stays with a probability, one of a cell that is to grow is
    used once or more; the draw depends on doc_id and ``seed`` alone. Null source
    and lang are a value of their own, ``(none)``. Documents without words have no
    tokens to weigh and stay once if their cell stays whole or grows.
    """
    spark = docs.sparkSession
    cell = {
        "source": F.coalesce(docs["source"].cast("string"), F.lit(MISSING)),
        "lang": F.coalesce(docs["lang"].cast("string"), F.lit(MISSING)),
        "topic": text_topic(docs["text"]),
    }
    folder = fresh_folder(spark, "mixing-cells")
    docs.select(*(c.alias(name) for name, c in cell.items()), token_count(docs["text"]).alias("n")).groupBy(
        *DIMENSIONS
    ).agg(F.sum("n").alias("tokens")).write.parquet(folder)
    cells = spark.read.schema("source string, lang string, topic string, tokens long").parquet(folder)
    goals = {d: (targets or {}).get(d) or tempered_targets(cells, d, power) for d in DIMENSIONS}
    folder = fresh_folder(spark, "mixing-rates")
    rate = F.when(F.col("tokens") > 0, F.col("fitted") / F.col("tokens")).otherwise(1.0) * size
    rake(cells, goals).select(*(F.col(d).alias(f"cell_{d}") for d in DIMENSIONS), rate.alias("cell_rate")).write.parquet(
        folder
    )
    rates = spark.read.parquet(folder)
    same = [c == rates[f"cell_{name}"] for name, c in cell.items()]
    draw = F.pmod(F.xxhash64(docs["doc_id"], F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    copies = (F.floor("cell_rate") + (draw < F.col("cell_rate") % 1).cast("int")).cast("int")
    columns = [docs[c] for c in docs.columns if c != "copies"]
    return docs.join(rates, same).select(*columns, copies.alias("copies")).where("copies > 0")
