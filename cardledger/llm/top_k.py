"""Exact top-k search by inner product, with score histograms instead of a global sort.

Vectors are compared as integers. For a block of queries, every candidate is
scored where it lies. Each pass counts scores in a histogram per query, adds
the histograms up over all tasks and narrows the range that holds the k-th
best score, until that score is known exactly. The last pass keeps candidates
at or above it and breaks ties by id. Only histograms and at most k rows per
query and task are shuffled, so equal vectors, however many, cost no more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm.arrays import vectors

QUERY_BLOCK = 1024
BINS = 256
TILE = 2_000_000
SCORE_LIMIT = 2**63 - 1


def finite_vector(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )


def scaled_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id, vector`` with every component as floor(scale * x); rows without a full vector are left out."""
    return rows.where(F.col(id_col).isNotNull() & finite_vector(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )


def integer_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; beyond 64 bits they stay at the limit."""
    width = max(queries.shape[1], candidates.shape[1])
    queries, candidates = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, candidates))
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * max(width, 1)
    if largest < 2**53:
        return (queries @ candidates.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    exact = whole(queries) @ whole(candidates).T
    return np.clip(exact, -SCORE_LIMIT, SCORE_LIMIT).astype(np.int64)


def _tiles(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray):
    """Candidate ids with their scores by query, a bounded number at a time; a query's own row is masked."""
    step = max(1, TILE // max(1, len(ids)))
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            found = part.column(0).to_numpy(zero_copy_only=False)
            yield found, integer_scores(queries, vectors(part.column(1))), ids[:, None] != found[None, :]


def query_blocks(queries: DataFrame, size: int):
    """Blocks of queries in the order of their ids; rows that share an id stand as the smallest vector."""
    single = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    last = None
    while True:
        rest = single if last is None else single.where(F.col("id") > last)
        block = rest.orderBy("id").limit(size).collect()
        if block:
            yield np.array([r.id for r in block]), vectors(pa.array([r.vector for r in block], pa.list_(pa.float64())))
        if len(block) < size:
            return
        last = block[-1].id


def _kth_scores(spark: SparkSession, candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Each query's k-th best score, or the lowest possible if it has fewer candidates."""
    low = np.full(len(ids), -SCORE_LIMIT, dtype=object)
    width = np.full(len(ids), 2 * SCORE_LIMIT + 1, dtype=object)
    wanted = np.full(len(ids), k)

    def extremes(batches):
        best = None
        for _, scores, other in _tiles(batches, ids, queries):
            now = np.where(other, scores, -SCORE_LIMIT).max(1), np.where(other, scores, SCORE_LIMIT).min(1)
            best = now if best is None else (np.maximum(best[0], now[0]), np.minimum(best[1], now[1]))
        if best is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(ids))), *map(pa.array, best)], ["q", "top", "least"])

    for r in candidates.mapInArrow(extremes, "q long, top long, least long").groupBy("q").agg(
        F.max("top").alias("top"), F.min("least").alias("least")
    ).collect():
        low[r.q], width[r.q] = r.least, max(1, r.top - r.least + 1)

    while max(width) > 1:
        step = np.array([max(1, -(-w // BINS)) for w in width], dtype=object)
        start, bin_width, reach = low.astype(np.int64), step.astype(np.int64), width.astype(np.uint64)

        def histogram(batches):
            counts = np.zeros(len(ids) * BINS, np.int64)
            for _, scores, other in _tiles(batches, ids, queries):
                # Both bounds of a range lie within 64 bits, their distance may not: count it without a sign.
                distance = scores.astype(np.uint64) - start.astype(np.uint64)[:, None]
                place = distance // bin_width.astype(np.uint64)[:, None]
                # The last bin can end beyond the range, where scores are counted already.
                inside = other & (scores >= start[:, None]) & (distance < reach[:, None])
                row = np.broadcast_to(np.arange(len(ids))[:, None], place.shape)
                counts += np.bincount(row[inside] * BINS + place[inside].astype(np.int64), minlength=len(counts))
            full = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(full // BINS), pa.array(full % BINS), pa.array(counts[full])], ["q", "bin", "n"]
            )

        above = Window.partitionBy("q").orderBy(F.desc("bin"))
        need = spark.createDataFrame([(int(q), int(n)) for q, n in enumerate(wanted)], "q long, need long")
        total = candidates.mapInArrow(histogram, "q long, bin long, n long").groupBy("q", "bin").agg(F.sum("n").alias("n"))
        found = (
            total.withColumn("seen", F.sum("n").over(above))
            .join(F.broadcast(need), "q")
            .where("seen >= need")
            .groupBy("q")
            .agg(F.max_by(F.struct("bin", (F.col("seen") - F.col("n")).alias("before")), "bin").alias("at"))
            .collect()
        )
        reached = {r.q: r["at"] for r in found}
        for q in range(len(ids)):
            if width[q] <= 1:
                continue
            if q in reached:
                passed = reached[q].bin * step[q]
                low[q] += passed
                wanted[q] -= reached[q].before
                width[q] = min(step[q], width[q] - passed)
            else:
                width[q] = 1
    return low.astype(np.int64)


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k candidates with the highest integer inner product for every query.

    Both inputs hold ``id long, vector array<double>`` of whole numbers (see
    ``scaled_vectors``). Returns ``query_id, rank, id, score``, ranks from 1,
    ties to the smaller id. A query never finds rows with its own id. A shorter
    vector counts as if it ended in zeros; a repeated candidate row is a
    candidate each time; queries that share an id are one query. Empty inputs
    give no rows. Queries go to the tasks in blocks of ``query_block``, so
    memory doesn't depend on their number.
    """
    spark = candidates.sparkSession
    results = []
    for ids, block in query_blocks(queries, query_block):
        least = _kth_scores(spark, candidates, ids, block, k)

        def best(batches, ids=ids, block=block, least=least):
            kept = [np.zeros(0, np.int64)] * 3
            for found, scores, other in _tiles(batches, ids, block):
                q, c = np.nonzero(other & (scores >= least[:, None]))
                q, c, s = (np.concatenate(x) for x in zip(kept, (q, found[c], scores[q, c])))
                order = np.lexsort((c, -s, q))
                q, c, s = q[order], c[order], s[order]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                kept = [x[place < k] for x in (q, c, s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[kept[0]]), pa.array(kept[1]), pa.array(kept[2])], ["query_id", "id", "score"]
            )

        results.append(candidates.mapInArrow(best, "query_id long, id long, score long"))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionAll, results).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
