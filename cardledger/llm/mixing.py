"""Mixing sources to target weights, as a min-cost flow over membership patterns.

Documents are added up by the set of sources they belong to. From each such
pattern, words flow to the quotas of its sources. A pattern can give its words
several times, each repetition at a higher cost, so nothing is repeated while
fresh words remain. The flow says how often each pattern's documents are taken;
the last, partial repetition takes documents in the order of a seeded hash.
Only one row per pattern reaches the driver.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The place of a document in the random order has this many binary digits, found some at a time.
ORDER_BITS, STEP_BITS = 40, 10
WORD = r"[^\x20\x09-\x0D]+"

Pattern = tuple[str | None, ...]


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """``total`` shared by weight, no source above ``most`` times its size; the excess is shared again by weight."""
    targets, open_sources = dict.fromkeys(sizes, 0.0), {s for s in sizes if weights[s] > 0}
    left = total
    while open_sources:
        per_weight = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if per_weight * weights[s] >= most * sizes[s]}
        for s in full or open_sources:
            targets[s] = most * sizes[s] if full else per_weight * weights[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


@dataclass
class _Arc:
    to: object
    room: int
    cost: int
    back: int


def route(capacity: dict[Pattern, int], quota: dict, repeats: int) -> dict[Pattern, int]:
    """Words to take from each pattern: a maximal flow into the quotas at the least cost of repetition."""
    arcs: dict[object, list[_Arc]] = defaultdict(list)

    def connect(a, b, room: int, cost: int) -> None:
        arcs[a].append(_Arc(b, room, cost, len(arcs[b])))
        arcs[b].append(_Arc(a, 0, -cost, len(arcs[a]) - 1))

    for pattern, words in capacity.items():
        for n in range(repeats):
            connect("start", ("pattern", pattern), words, n)
        for source in pattern:
            connect(("pattern", pattern), ("source", source), repeats * words, 0)
    for source, words in quota.items():
        connect(("source", source), "end", round(words), 0)

    while True:
        cost, via, queue, waiting = {"start": 0}, {}, deque(["start"]), {"start"}
        while queue:
            a = queue.popleft()
            waiting.discard(a)
            for i, arc in enumerate(arcs[a]):
                if arc.room and cost[a] + arc.cost < cost.get(arc.to, float("inf")):
                    cost[arc.to], via[arc.to] = cost[a] + arc.cost, (a, i)
                    if arc.to not in waiting:
                        waiting.add(arc.to)
                        queue.append(arc.to)
        if "end" not in via:
            break
        path, b = [], "end"
        while b != "start":
            a, i = via[b]
            path.append(arcs[a][i])
            b = a
        flow = min(arc.room for arc in path)
        for arc in path:
            arc.room -= flow
            arcs[arc.to][arc.back].room += flow
    taken = defaultdict(int)
    for arc in arcs["start"]:
        taken[arc.to[1]] += arcs[arc.to][arc.back].room
    return dict(taken)


def _order(id_col: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit(seed)), 64 - ORDER_BITS)


def _partial_repetition(documents: DataFrame, rest: dict[int, int]) -> dict[int, int]:
    """For each pattern, the place in the random order up to which documents hold about ``rest`` words.

    Works on sums per interval of the order. Each pass splits the interval in
    which the wanted number of words is reached, so no pattern is ever sorted.
    """
    spark = documents.sparkSession
    start = dict.fromkeys(rest, 0)
    for done in range(STEP_BITS, ORDER_BITS + 1, STEP_BITS):
        if not rest:
            break
        shift = ORDER_BITS - done
        wanted = spark.createDataFrame(
            [(p, start[p] >> (shift + STEP_BITS), int(rest[p])) for p in rest], "pattern int, within long, rest long"
        )
        sums = (
            documents.join(F.broadcast(wanted), "pattern")
            .where(F.shiftright("place", shift + STEP_BITS) == F.col("within"))
            .groupBy("pattern", "rest", F.shiftright("place", shift).alias("interval"))
            .agg(F.sum("size").alias("size"))
            .groupBy("pattern", "rest")
            .agg(F.sort_array(F.collect_list(F.struct("interval", "size"))).alias("sums"))
        )
        for row in sums.toLocalIterator():
            before = 0
            for interval, size in row["sums"]:
                start[row.pattern] = interval << shift
                last = not shift and 2 * (row.rest - before) >= size  # the nearer of two ends, when no interval is left to split
                if before + size > row.rest and not last:
                    break
                before += size
                start[row.pattern] = (interval + 1) << shift
            rest[row.pattern] = row.rest - before
    return start


def mix_documents(documents: DataFrame, weights: Callable[[list], list], share: float = 1.5, repeats: int = 2, seed: int = 17,
                  id_col: str = "doc_id", text_col: str = "text", sources_col: str = "sources") -> DataFrame:
    """``documents`` with ``size, source_size, target, repeats``: how often the mix takes each of them.

    ``sources_col`` is an array: a document may belong to several sources.
    ``weights`` maps the list of sources, in code point order with null last, to
    one weight each. The mix holds ``share`` times all words; no source is to
    give more than ``repeats`` times its own words, and what that leaves over
    goes to the others by weight. ``source_size`` and ``target`` are sums over a
    document's sources. Sizes count words as ``word_count`` does; empty and null
    texts have size 0 and are taken as often as the whole repetitions of their
    sources. A document without sources (null or empty array) is never taken.
    The order depends on id and seed only, so reruns agree; rows that repeat an
    id are taken alike. Columns named like the new ones are replaced.
    """
    new = ("size", "source_size", "target", "repeats")
    documents = documents.drop(*(c for c in new if c != sources_col))
    members = F.array_sort(F.array_distinct(F.coalesce(F.col(sources_col), F.array().cast("array<string>"))))
    sized = documents.select(
        members.alias("_mix_members"), word_count(F.col(text_col)).alias("size"), _order(id_col, seed).alias("place")
    ).checkpoint()
    capacity = {tuple(r["_mix_members"]): r["size"] for r in sized.groupBy("_mix_members").agg(F.sum("size").alias("size")).collect()}
    sizes: dict = defaultdict(int)
    for pattern, words in capacity.items():
        for source in pattern:
            sizes[source] += words
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = capped_targets(sizes, dict(zip(ordered, weights(ordered))), share * sum(capacity.values()), repeats)
    taken = route(capacity, targets, repeats)

    numbers = {pattern: i for i, pattern in enumerate(capacity)}
    whole = {p: (taken.get(p, 0) // words if words else 0) for p, words in capacity.items()}
    rest = {numbers[p]: taken.get(p, 0) - whole[p] * words for p, words in capacity.items()}
    plan = [
        (list(p), i, int(whole[p]), int(sum(sizes[s] for s in p)), float(sum(targets[s] for s in p)))
        for p, i in numbers.items()
    ]
    schema = "_mix_members array<string>, pattern int, _mix_whole int, source_size long, target double"
    spark = documents.sparkSession
    # One row per pattern, all of which the driver has just held.
    patterns = F.broadcast(spark.createDataFrame(plan, schema))
    placed = sized.join(patterns.select("_mix_members", "pattern"), "_mix_members").select("pattern", "size", "place")
    start = _partial_repetition(placed, {p: words for p, words in rest.items() if words})
    ends = spark.createDataFrame([(p, start.get(p, 0)) for p in rest], "pattern int, _mix_upto long")
    return (
        documents.withColumn("_mix_members", members)
        .join(F.broadcast(patterns.join(ends, "pattern").drop("pattern")), "_mix_members", "left")
        .withColumn("size", word_count(F.col(text_col)))
        .withColumn("repeats", F.coalesce(F.col("_mix_whole") + (_order(id_col, seed) < F.col("_mix_upto")).cast("int"), F.lit(0)))
        .drop("_mix_members", "_mix_whole", "_mix_upto")
    )
