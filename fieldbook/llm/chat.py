"""Repair the order of roles in conversations at least cost, and render them for training.

A legal conversation may open with one system turn; then user and assistant take
turns, ending with the assistant. A turn may be merged into the one before it, given
another role, or preceded by empty turns. Dynamic programming over the automaton of
legal turns finds the cheapest repair.

Long conversations are cut into parts by the position of their turns, so that no
part outgrows a task, whatever numbers the turns have. The cheapest way through a part, from each
state to each other, is a small matrix; chaining the matrices tells every part in
which state it starts and ends, and the parts are then repaired on their own.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from fieldbook.session import fresh_folder

PART_TURNS = 1000
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {state: role for role, state in ROLES.items()}
MERGE, RELABEL, GUESS, INSERT = 1.0, 2.0, 0.5, 3.0
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
NEVER = float("inf")


def _inserted(state: int, target: int) -> list[int] | None:
    """The empty turns that make ``target`` legal after ``state``; None if nothing does."""
    if target in NEXT[state]:
        return []
    if target == SYSTEM:
        return None
    return [ASSISTANT if state == USER else USER]


def _moves(role: str | None) -> list[list[tuple[float, int, str]]]:
    """For each state, the (cost, next state, way) of taking a turn of this role."""
    given = ROLES.get((role or "").strip().lower())
    moves: list[list[tuple[float, int, str]]] = []
    for state in range(4):
        ways = []
        for target in (SYSTEM, USER, ASSISTANT):
            named = 0.0 if target == given else GUESS if given is None else RELABEL
            if target == state:
                ways.append((named + MERGE, target, "merge"))
            empty = _inserted(state, target)
            if empty is not None:
                ways.append((named + INSERT * len(empty), target, "turn"))
        moves.append(ways)
    return moves


MOVES = {role: _moves(role) for role in (*ROLES, None)}


def _moves_of(role: str | None):
    return MOVES.get(role) or MOVES.get((role or "").strip().lower()) or MOVES[None]


def part_costs(roles: list[str | None]) -> list[float]:
    """Least cost from each state (rows) to each state (columns) over these turns, as 16 numbers."""
    rows = []
    for first in range(4):
        cost = [0.0 if state == first else NEVER for state in range(4)]
        for role in roles:
            step = [NEVER] * 4
            for state, ways in enumerate(_moves_of(role)):
                for price, target, _ in ways:
                    step[target] = min(step[target], cost[state] + price)
            cost = step
        rows += cost
    return rows


def closing_cost(state: int) -> float:
    return {ASSISTANT: 0.0, USER: INSERT}.get(state, 2 * INSERT)


def chain_parts(matrices: list[list[float]]) -> list[tuple[int, int]]:
    """The first and last state of every part on the cheapest legal way through all of them."""
    cost, back = [0.0, NEVER, NEVER, NEVER], []
    for matrix in matrices:
        ways = [min((cost[a] + matrix[4 * a + b], a) for a in range(4)) for b in range(4)]
        back.append([a for _, a in ways])
        cost = [c for c, _ in ways]
    state = min(range(4), key=lambda s: (cost[s] + closing_cost(s), s))
    path = []
    for before in reversed(back):
        path.append((before[state], state))
        state = before[state]
    return path[::-1]


def repair(roles: list[str | None], first: int, last: int) -> list[tuple[list[int], int, bool]]:
    """For every turn: the empty turns before it, its role, and whether it joins the turn before it."""
    cost = [0.0 if state == first else NEVER for state in range(4)]
    back = []
    for role in roles:
        step: list[tuple[float, int, str]] = [(NEVER, 0, "turn")] * 4
        for state, ways in enumerate(_moves_of(role)):
            for price, target, way in ways:
                step[target] = min(step[target], (cost[state] + price, state, way))
        back.append(step)
        cost = [c for c, _, _ in step]
    out, state = [], last
    for step in reversed(back):
        _, before, way = step[state]
        out.append(([] if way == "merge" else _inserted(before, state) or [], state, way == "merge"))
        state = before
    return out[::-1]


def render(turns: list[tuple[str | None, str | None]], first: int, last: int, ends: bool) -> tuple[str, int]:
    """The text of one part, and its number of turns after the repair.

    A turn's end mark is written when the next turn begins, so that the texts of
    consecutive parts can be put together as they are.
    """
    pieces, count, opened = [], 0, first != START

    def begin(state: int, text: str) -> None:
        nonlocal count, opened
        pieces.append(("<|end|>\n" if opened else "") + f"<|{NAMES[state]}|>\n{text}")
        count, opened = count + 1, True

    for (_, text), (empty, state, merged) in zip(turns, repair([r for r, _ in turns], first, last)):
        for role in empty:
            begin(role, "")
        if merged:
            pieces.append("\n" + (text or ""))
        else:
            begin(state, text or "")
    if ends:
        for role in {ASSISTANT: [], USER: [ASSISTANT]}.get(last, [USER, ASSISTANT]):
            begin(role, "")
        pieces.append("<|end|>\n")
    return "".join(pieces), count


def _count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``piece``, the partition, and ``at``, the position within the conversation's rows there."""
    piece, seen = TaskContext.get().partitionId(), {}
    for batch in batches:
        if not batch.num_rows:
            continue
        runs = pc.run_end_encode(batch.column("conv_id"))
        ends, ids = runs.run_ends.to_numpy().astype(np.int64), runs.values.to_pylist()
        starts = np.concatenate([[0], ends[:-1]])
        sizes = ends - starts
        starts[0] -= seen.get(ids[0], 0)
        at = np.arange(batch.num_rows) - np.repeat(starts, sizes)
        seen = {ids[-1]: int(at[-1]) + 1}
        pieces = pa.array(np.full(batch.num_rows, piece, np.int32))
        yield pa.record_batch([*batch.columns, pieces, pa.array(at)], [*batch.schema.names, "piece", "at"])


def number_turns(turns: DataFrame) -> DataFrame:
    """conv_id, role, text and ``at``, the position from 0 within the conversation.

    All turns are sorted over all tasks and counted where they lie. A conversation that
    goes on from one partition into the next is counted on from there, which takes one
    row for each partition. No task needs a whole conversation.
    """
    spark = turns.sparkSession
    # a repeat can only be told from another turn by its conversation and number
    unnamed = F.when(F.col("conv_id").isNull() | F.col("turn").isNull(), F.monotonically_increasing_id())
    rows = turns.select("conv_id", "turn", "role", "text", unnamed.alias("row")).distinct()
    start_of_text = F.substring("text", 1, 100)  # bounds are sampled from the keys, so these are kept short
    order = [F.col("conv_id"), F.col("turn").asc_nulls_last(), F.col("role"), start_of_text, F.xxhash64("text"), F.col("row")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text")
    folder = fresh_folder(spark, "numbered-turns")
    schema = StructType([*ordered.schema, StructField("piece", IntegerType()), StructField("at", LongType())])
    ordered.mapInArrow(_count_up, schema).write.parquet(folder)
    counted = spark.read.schema(schema).parquet(folder)

    edges = counted.groupBy("piece").agg(
        F.min(F.struct("conv_id")).alias("first"), F.max(F.struct("conv_id", "at")).alias("last")
    )
    so_far = F.sum(F.col("last.at") + 1).over(Window.partitionBy("last.conv_id").orderBy("piece"))
    edges, in_order = edges.withColumn("so_far", so_far), Window.orderBy("piece")
    goes_on = F.lag("last.conv_id").over(in_order).eqNullSafe(F.col("first.conv_id"))
    before = F.when(goes_on, F.lag("so_far").over(in_order))
    edges = edges.select("piece", F.col("first.conv_id").alias("of_conv"), F.coalesce(before, F.lit(0)).alias("before"))
    offset = F.when(F.col("conv_id").eqNullSafe(F.col("of_conv")), F.col("before")).otherwise(0)
    return counted.join(F.broadcast(edges), "piece").select("conv_id", "role", "text", (F.col("at") + offset).alias("at"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, part, text, n_turns and cost of every conversation of ``turns``.

    ``turns`` has conv_id, turn, role and text. Turns follow their number, then role
    and text (its first 100 characters). Exact repeats of a turn count once if they have
    a conversation and a number; without either, every row is a turn of its own. Turns
    without a number come last, and those without a conversation make up one together.
    Unknown and null roles take whichever role fits; null texts are empty. Nearly
    all conversations have one part, number 0; the text of a longer one is that of
    its parts in order. ``cost`` is that of the whole conversation's repair.
    """
    spark = turns.sparkSession
    folder = fresh_folder(spark, "conversation-parts")
    part = F.floor(F.col("at") / PART_TURNS).cast("long").alias("part")
    number_turns(turns).groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(F.struct("at", "role", "text"))).alias("turns")
    ).write.parquet(folder)
    parts = spark.read.parquet(folder)

    costs = F.udf(lambda roles: part_costs(list(roles)), "array<double>", useArrow=True)

    @F.udf("struct<cost:double,ways:array<struct<first:int,last:int>>>", useArrow=True)
    def chain(matrices):
        matrices = [list(m) for m in matrices]
        ways = chain_parts(matrices)
        total = sum(m[4 * a + b] for m, (a, b) in zip(matrices, ways)) + closing_cost(ways[-1][1])
        return total, ways

    @F.udf("struct<text:string,n_turns:int>", useArrow=True)
    def rendered(turns, first, last, ends):
        return render([(t["role"], t["text"]) for t in turns], first, last, ends)

    measured = parts.select("conv_id", F.struct("part", costs("turns.role").alias("matrix")).alias("p"))
    chained = (
        measured.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("p")).alias("p"))
        .select("conv_id", "p.part", chain("p.matrix").alias("c"))
        .select("conv_id", "c.cost", F.size("part").alias("n"), F.posexplode(F.arrays_zip("part", "c.ways")).alias("at", "w"))
        .select(F.col("conv_id").alias("of_conv"), "cost", "n", "at", F.col("w.part").alias("of_part"), "w.ways.*")
    )
    same = F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("part") == F.col("of_part"))
    return (
        parts.join(chained, same)
        .select("conv_id", F.col("at").alias("part"), rendered("turns", "first", "last", F.col("at") == F.col("n") - 1).alias("r"), "cost")
        .select("conv_id", "part", "r.text", "r.n_turns", "cost")
    )
