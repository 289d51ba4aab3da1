"""Approximate nearest neighbours by cosine: binary codes, multi-index hashing and exact reranking.

Vectors become binary codes: the signs of their coordinates after several
rotations, learnt so that the signs lose little. A code is cut into substrings
of eight bits, and each substring has its own table of buckets. Two codes that
differ in at most r of m substrings' bits differ in at most r / m bits of some
substring, so looking up all buckets that close to the query's finds every code
within the radius r. Those are ranked by the cosine of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.arrays import vectors
from cardledger.llm.top_k import finite_vector, query_blocks

#: Vectors that the rotations and the radius are learnt from, about.
SAMPLE = 10_000
#: Rotations, each of which gives one bit per dimension.
ROTATIONS = 4
#: The radius holds this share of the sample's true neighbours.
WITHIN = 0.98
QUERY_BLOCK = 1024
TILE = 1_000_000


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows * rows).sum(1))[:, None]


def learn_rotation(rows: np.ndarray, seed: int, passes: int = 15) -> np.ndarray:
    """An orthogonal matrix after which the rows lie close to their own signs (iterative quantization)."""
    width = rows.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, width)))[0]
    for _ in range(passes):
        turned = rows @ rotation
        left, _, right = np.linalg.svd(rows.T @ np.where(turned >= 0, 1.0, -1.0))
        rotation = left @ right
    return rotation


@dataclass
class BinaryCodes:
    """Rotations that turn vectors of one width into codes, and the radius to search."""

    rotations: np.ndarray  #: width x bits
    radius: int

    @classmethod
    def learn(cls, sample: np.ndarray, k: int) -> BinaryCodes:
        rows = unit(sample)
        codes = cls(np.concatenate([learn_rotation(rows, seed) for seed in range(ROTATIONS)], 1), 0)
        some = rows[:: max(1, len(rows) // 400)]
        likeness = some @ rows.T
        likeness[likeness > 1 - 1e-9] = -2  # the row itself and its copies are found in any case
        nearest = np.argsort(-likeness, axis=1)[:, :k]
        apart = np.bitwise_count(codes.encode(some)[:, None] ^ codes.encode(rows)[nearest]).sum(2)
        codes.radius = int(np.quantile(apart, WITHIN, method="higher"))
        return codes

    def encode(self, rows: np.ndarray) -> np.ndarray:
        """Codes as rows of bytes, each byte one substring."""
        return np.packbits(rows @ self.rotations >= 0, axis=1)


def probed_buckets(codes: np.ndarray, radius: int) -> np.ndarray:
    """For each substring and each of its 256 buckets, the queries that look there."""
    close = radius // codes.shape[1]
    return np.bitwise_count(np.arange(256, dtype=np.uint8)[None, :, None] ^ codes.T[:, None, :]) <= close


def _within_radius(codes: np.ndarray, queries: np.ndarray, buckets: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row and query whose codes differ in at most ``radius`` bits, found through the buckets."""
    found = buckets[0][codes[:, 0]]
    for j in range(1, codes.shape[1]):
        found |= buckets[j][codes[:, j]]
    row, query = np.nonzero(found)
    words = [np.ascontiguousarray(np.pad(c, ((0, 0), (0, -c.shape[1] % 8)))).view(np.uint64) for c in (codes, queries)]
    apart = np.zeros(len(row), np.uint16)
    for w in range(words[0].shape[1]):
        apart += np.bitwise_count(words[0][row, w] ^ words[1][query, w])
    near = apart <= radius
    return row[near], query[near]


def _search(candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, codes: BinaryCodes, radius: int, k: int) -> DataFrame:
    """The best k rows of every task for each query, among those within the radius."""
    queries = unit(np.pad(queries, ((0, 0), (0, codes.rotations.shape[0] - queries.shape[1]))))
    query_codes = codes.encode(queries)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = probed_buckets(query_codes, radius)
        kept = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        step = max(1, TILE // len(ids))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                own = part.column(0).to_numpy(zero_copy_only=False)
                rows = unit(vectors(part.column(1), queries.shape[1]))
                row, query = _within_radius(codes.encode(rows), query_codes, buckets, radius)
                other = own[row] != ids[query]
                row, query = row[other], query[other]
                score = np.concatenate(
                    [(rows[row[i : i + 50_000]] * queries[query[i : i + 50_000]]).sum(1) for i in range(0, len(row), 50_000)]
                    or [np.zeros(0)]
                )
                query, found, score = (np.concatenate(x) for x in zip(kept, (query, own[row], score)))
                order = np.lexsort((found, -score, query))
                query, found, score = query[order], found[order], score[order]
                first = np.arange(len(query)) - np.searchsorted(query, query) < k
                kept = [query[first], found[first], score[first]]
        yield pa.RecordBatch.from_arrays([pa.array(ids[kept[0]]), *map(pa.array, kept[1:])], ["query_id", "id", "score"])

    return candidates.mapInArrow(best, "query_id long, id long, score double")


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of all rows with an id and a finite vector other than zero."""
    vector = F.col(vector_col)
    full = finite_vector(vector) & F.exists(vector, lambda x: x != 0)
    return rows.where(F.col(id_col).isNotNull() & full).select(
        F.col(id_col).cast("long").alias("id"), vector.cast("array<double>").alias("vector")
    )


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 5, query_block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id, rank, id, score``: the k nearest rows found for every query, by cosine.

    Both inputs hold ``id long, vector array<double>`` (see ``usable_vectors``).
    Ties go to the smaller id, and a query never finds rows with its own id. A
    query with fewer than k rows within the radius is searched again among all
    rows. A shorter vector counts as if it ended in zeros; a repeated row is a
    candidate each time; queries that share an id are one query. Empty inputs
    give no rows.
    """
    spark, schema = candidates.sparkSession, "query_id long, rank int, id long, score double"
    size = candidates.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    if not size["n"]:
        return spark.createDataFrame([], schema)
    width = max(size["width"], queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    share = F.pmod(F.xxhash64("id", F.lit(3)), 1_000_000) < int(1_000_000 * min(1, SAMPLE / size["n"]))
    sample = candidates.where(share).select("vector").toArrow().column(0).combine_chunks()
    codes = BinaryCodes.learn(vectors(sample, width) if len(sample) else np.eye(width), k)
    results = []
    for ids, block in query_blocks(queries, query_block):
        found = _search(candidates, ids, block, codes, codes.radius, k).checkpoint()
        enough = {r.query_id for r in found.groupBy("query_id").count().where(F.col("count") >= k).collect()}
        results.append(found.where(F.col("query_id").isin(list(enough))) if len(enough) < len(ids) else found)
        few = np.array([i not in enough for i in ids.tolist()])
        if few.any():
            everywhere = codes.rotations.shape[1]
            results.append(_search(candidates, ids[few], block[few], codes, everywhere, k))
    if not results:
        return spark.createDataFrame([], schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionAll, results).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
