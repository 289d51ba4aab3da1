"""Repair of broken conversations: the cheapest edits that give a well-formed exchange.

A well-formed conversation is empty, or has an optional system turn and then
user and assistant turns in alternation. Finding the cheapest edits is a
shortest path over four states, solved from the end. A long conversation is cut
into chunks that are solved side by side: each starts from a guess of the
costs that follow it, and is solved again when the chunk after it turns out to
start with other costs. Costs that differ by a constant lead to the same edits,
so most guesses hold and few passes are needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.session import checkpoint_dir

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
NEXT_TURN = (2, 2, 3, 2)
ROLE_OF_STATE = ("", "", "user", "assistant")
#: What it costs to end in each state.
END = (0, 6, 3, 0)
#: What is likely to follow a chunk when an assistant's turn comes next; otherwise ``END`` is as good a guess.
BEFORE_ASSISTANT = (3, 3, 0, 3)
WHITE_SPACE = " \t\n\x0b\f\r"


def _after_keeping(state: int, initial: str) -> int | None:
    """The state after a turn that keeps its role, or None where that isn't allowed."""
    if initial == "s":
        return 1 if state == 0 else None
    follower = NEXT_TURN[state]
    return follower if ROLE_OF_STATE[follower][0] == initial else None


def _choices(state: int, turn: str, following: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """``(cost, edit, next state)`` for a turn, without insertions. ``turn`` is its role's initial and its fault's, if any."""
    initial, fault = turn[0], turn[1]
    found = [(DELETE + following[state], "D", state)]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        kept = _after_keeping(state, initial)
        if kept is not None:
            found.append((extra + following[kept], "K", kept))
        found.append((extra + REROLE + following[NEXT_TURN[state]], "R", NEXT_TURN[state]))
    return found


@lru_cache(maxsize=100_000)
def costs_before(turn: str, following: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost from each state on, before a turn, given the costs after it."""
    costs = [min(_choices(state, turn, following))[0] for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT_TURN[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(maxsize=100_000)
def cheapest_edits(state: int, turn: str, following: tuple[int, ...]) -> tuple[str, tuple[str, ...], int]:
    """The first of the cheapest edits in ASCII order up to and with a turn, the roles they give, and the next state."""
    edits, roles = "", []
    while True:
        least = costs_before(turn, following)[state]
        options = [(edit, after) for cost, edit, after in _choices(state, turn, following) if cost == least]
        if INSERT + costs_before(turn, following)[NEXT_TURN[state]] == least:
            options.append(("I", NEXT_TURN[state]))
        edit, after = min(options)
        edits, state = edits + edit, after
        roles.append("" if edit == "D" else "system" if after == 1 else ROLE_OF_STATE[after])
        if edit != "I":
            return edits, tuple(roles), state


def _level(costs: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs less the smallest of them, and that one."""
    least = min(costs)
    return tuple(c - least for c in costs), least


def solve(turns: list[str], following: tuple[int, ...]) -> tuple[list[tuple[int, ...]], int]:
    """Levelled costs before every turn and after the last, and what was taken off those before the first."""
    costs, taken = [following], 0
    for turn in reversed(turns):
        levelled, least = _level(costs_before(turn, costs[-1]))
        costs.append(levelled)
        taken += least
    return costs[::-1], taken


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns as chunks: what an Arrow batch holds of one conversation."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        conversation = batch["conv"].dictionary_encode().indices.to_numpy()
        new = np.concatenate([[True], conversation[1:] != conversation[:-1]])
        starts = np.flatnonzero(new)
        bounds = pa.array(np.append(starts, len(batch)).astype(np.int32))
        columns = ["turn", "at", "kind", "copies"]
        yield pa.RecordBatch.from_arrays(
            [
                batch["conv"].take(pa.array(starts)),
                pa.array(number + np.arange(len(starts))),
                *(pa.ListArray.from_arrays(bounds, batch[c]) for c in columns),
            ],
            ["conv", "chunk", *columns],
        )
        number += len(starts)


def _solve_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The costs before each chunk, and the state that each state at its start leads to."""
    for batch in batches:
        before, taken, exits = [], [], []
        for turns, following in zip(batch["turn"].to_pylist(), batch["following"].to_pylist()):
            costs, least = solve(turns, tuple(following))
            states = list(range(4))
            for turn, after in zip(turns, costs[1:]):
                states = [cheapest_edits(state, turn, after)[2] for state in states]
            before.append(costs[0])
            taken.append(least)
            exits.append(states)
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch["conv"], batch["chunk"], batch["following"], pa.array(before, kind), pa.array(taken, pa.int64()), pa.array(exits, kind)],
            ["conv", "chunk", "following", "before", "taken", "exits"],
        )


def _enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state at the start of every chunk; the chunks of a conversation follow each other."""
    conversation, state = None, 0
    for batch in batches:
        entries = []
        for conv, exits in zip(batch["conv"].to_pylist(), batch["exits"].to_pylist()):
            if conv != conversation:
                conversation, state = conv, 0
            entries.append(state)
            state = exits[state]
        yield pa.RecordBatch.from_arrays(
            [batch["conv"], batch["chunk"], batch["following"], pa.array(entries, pa.int32())], ["conv", "chunk", "following", "state"]
        )


def _trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of every chunk, and the turns that they leave or add."""
    left = pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string()), ("at", pa.int64()), ("kind", pa.int64())]))
    for batch in batches:
        audits, repaired = [], []
        columns = ("turn", "at", "kind", "copies", "following", "state", "last")
        for turns, at, kinds, copies, following, state, last in zip(*(batch[c].to_pylist() for c in columns)):
            costs, _ = solve(turns, tuple(following))
            audit, rows = [], []
            for i, turn in enumerate(turns):
                edits, roles, state = cheapest_edits(state, turn, costs[i + 1])
                audit.append(edits + "D" * (copies[i] - 1))
                rows += [
                    {"edit": edit, "role": role, "at": None if edit == "I" else at[i], "kind": None if edit == "I" else kinds[i]}
                    for edit, role in zip(edits, roles) if edit != "D"
                ]
            while last and state in (1, 2):
                state = NEXT_TURN[state]
                audit.append("I")
                rows.append({"edit": "I", "role": ROLE_OF_STATE[state], "at": None, "kind": None})
            audits.append("".join(audit))
            repaired.append(rows)
        yield pa.RecordBatch.from_arrays(
            [batch["conv"], batch["chunk"], pa.array(audits, pa.string()), pa.array(repaired, left)], ["conv", "chunk", "audit", "repaired"]
        )


def _faults(rows: DataFrame) -> DataFrame:
    """Different turns with their number of copies and their first fault: b(lank), d(uplicate), t(runcated) or none."""
    bare = F.rtrim("text", F.lit(WHITE_SPACE))
    state = F.when(bare == "", "b").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    turns = rows.groupBy("conv", "at", initial.alias("initial"), "kind", state.alias("state")).agg(F.count("*").alias("copies"))
    repeated = turns.groupBy("conv", "kind").agg(F.min("at").alias("first"), F.count("*").alias("times")).where("times > 1")
    late = F.coalesce(F.col("at") > F.col("first"), F.lit(False))
    return turns.join(repeated.drop("times"), ["conv", "kind"], "left").select(
        "conv", "at", "kind", "copies", "initial", F.when(late & (F.col("state") != "b"), "d").otherwise(F.col("state")).alias("fault")
    )


def _schema(rows: DataFrame, columns: str) -> T.StructType:
    """The conversation id as ``rows`` have it, and other columns."""
    return T.StructType([rows.schema["conv"], *T.StructType.fromDDL(columns).fields])


def _chunk_costs(chunks: DataFrame) -> DataFrame:
    """``conv, chunk, following, before, taken, exits`` of every chunk, solved again until the costs between chunks agree."""
    in_order = Window.partitionBy("conv").orderBy("chunk")
    costs = "array<int>"
    after = F.lead(F.substring(F.col("turn")[0], 1, 1)).over(in_order)
    guess = F.when(after == "a", F.lit(list(BEFORE_ASSISTANT))).otherwise(F.lit(list(END)))
    todo = chunks.select("conv", "chunk", "turn").select("conv", "chunk", guess.cast(costs).alias("following"))
    schema = _schema(chunks, f"chunk long, following {costs}, before {costs}, taken long, exits {costs}")
    solved = None
    while solved is None or not todo.isEmpty():
        again = chunks.select("conv", "chunk", "turn").join(todo, ["conv", "chunk"]).mapInArrow(_solve_chunks, schema)
        solved = (again if solved is None else solved.join(todo, ["conv", "chunk"], "left_anti").unionByName(again)).checkpoint()
        actual = solved.select("conv", "chunk", F.col("following").alias("guessed"), F.lead("before").over(in_order).alias("following"))
        todo = actual.where("following != guessed").drop("guessed")
    return solved


def repair_conversations(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repaired turns of all conversations, and a report on each.

    Blank turns and repeats of an earlier role and text are deleted; other turns
    are kept, get another role or are deleted, and empty ones are inserted, so that
    an optional system turn is followed by pairs of user and assistant. Keeping
    costs nothing, a new role or an insertion 3, a deletion 4, and leaving a turn
    that doesn't end in ``.``, ``!`` or ``?`` 3 more. Of the cheapest repairs, the one
    whose edits (Delete, Insert, Keep, Rerole) come first in ASCII order is taken.

    The first table has ``id_col, chunk, place, edit, role, text``, in that order
    within a conversation. The second has ``id_col, gaps, blank, duplicate,
    truncated, illegal, cost, audit``: turn numbers left out, turns by their first
    fault, neighbours whose roles can't follow each other, and the edits' initials.

    Turns are ordered by number, missing ones first; those that share a number by
    role initial, then by a hash. A null role or text is empty, and an empty role
    is never kept. Rows without a conversation id are left out. Equality of texts
    is judged by 64-bit hashes.
    """
    checkpoint_dir(conversations.sparkSession)
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("number"), role.alias("role"), text.alias("text"),
        F.coalesce(F.col(turn_col).cast("long"), F.lit(-(2**63))).alias("at"), F.xxhash64(role, text).alias("kind"),
    )
    order = ["conv", "at", "initial", "kind"]
    turns = _faults(rows).repartitionByRange(*order).sortWithinPartitions(*order)
    coded = turns.select("conv", F.concat("initial", "fault").alias("turn"), "at", "kind", "copies")
    schema = "chunk long, turn array<string>, at array<long>, kind array<long>, copies array<long>"
    chunks = coded.mapInArrow(_cut, _schema(coded, schema)).checkpoint()

    solved = _chunk_costs(chunks)
    entered = (
        solved.select("conv", "chunk", "following", "exits").repartition("conv").sortWithinPartitions("conv", "chunk")
        .mapInArrow(_enter, _schema(solved, "chunk long, following array<int>, state int"))
    )
    in_order = Window.partitionBy("conv").orderBy("chunk")
    entered = entered.withColumn("last", F.lead("chunk").over(in_order).isNull())
    edits = "chunk long, audit string, repaired array<struct<edit:string,role:string,at:bigint,kind:bigint>>"
    traced = chunks.join(entered, ["conv", "chunk"]).mapInArrow(_trace, _schema(chunks, edits)).checkpoint()

    texts = rows.select("conv", "at", "kind", F.col("role").alias("own_role"), "text").dropDuplicates(["conv", "at", "kind"])
    left = traced.select("conv", "chunk", F.posexplode("repaired").alias("place", "turn")).select("conv", "chunk", "place", "turn.*")
    repaired = left.join(texts, ["conv", "at", "kind"], "left").select(
        F.col("conv").alias(id_col), "chunk", "place", "edit",
        F.when(F.col("edit") == "K", F.col("own_role")).otherwise(F.col("role")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    return repaired, _report(rows, chunks, solved, traced).withColumnRenamed("conv", id_col)


def _report(rows: DataFrame, chunks: DataFrame, solved: DataFrame, traced: DataFrame) -> DataFrame:
    """Faults, costs and edits of every conversation, put together from its chunks."""
    number = F.col("number")
    gaps = rows.groupBy("conv").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).cast("long").alias("gaps")
    )

    def total(count) -> F.Column:
        counts = F.zip_with("turn", "copies", lambda turn, copies: count(F.substring(turn, 2, 1), copies))
        return F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)

    initials = F.transform("turn", lambda turn: F.substring(turn, 1, 1))
    pairs = F.zip_with(initials, F.slice(initials, F.lit(2), F.size("turn")), lambda a, b: F.concat(a, b))
    legal = ("su", "ua", "au")
    wrong = F.size(F.filter(pairs, lambda pair: pair.isNotNull() & ~pair.isin(*legal)))
    in_order = Window.partitionBy("conv").orderBy("chunk")
    between = F.concat(F.lag("final").over(in_order), F.col("initial"))
    counted = chunks.select(
        "conv", "chunk",
        total(lambda fault, copies: F.when(fault == "b", copies).otherwise(0)).alias("blank"),
        total(lambda fault, copies: F.when(fault == "d", copies).when(fault != "b", copies - 1).otherwise(0)).alias("duplicate"),
        total(lambda fault, copies: F.when(fault == "t", 1).otherwise(0).cast("long")).alias("truncated"),
        total(lambda fault, copies: copies - 1).alias("copies"),
        wrong.alias("wrong"), initials[0].alias("initial"), F.element_at(initials, -1).alias("final"),
    ).withColumn("illegal", F.col("wrong") + F.col("copies") + F.coalesce((~between.isin(*legal)).cast("int"), F.lit(0)))
    first = F.min(F.struct("chunk", F.col("before")[0].alias("cost")))
    in_all = (
        counted.join(solved.select("conv", "chunk", "before", "taken"), ["conv", "chunk"])
        .join(traced.select("conv", "chunk", "audit"), ["conv", "chunk"]).groupBy("conv").agg(
            *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")),
            (F.sum("taken") + first["cost"] + DELETE * F.sum("copies")).alias("cost"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "audit"))), lambda c: c["audit"]), "").alias("audit"),
        )
    )
    return gaps.join(in_all, "conv")
