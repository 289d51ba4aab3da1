"""Similarity join of documents by the Jaccard similarity of their word 5-grams, with chosen paths.

Every set picks a few of its own n-grams by a shared hash; sets that are alike
pick alike and meet in the same bucket. A bucket that is too large is split
again by what its sets pick next, in the context of the path so far. Small
buckets are compared by sketches. The whole is repeated with other hashes until
the target recall is reached. Every pair found is checked exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import mix, text_slices, word_hashes, word_shingles
from cardledger.llm.near import exact_classes, linked_groups, minhashes, sketch_columns, sketches

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.995
#: N-grams that a set picks for each path on average.
PICKS = 2.0
#: A bucket with more sets than this is split by the next pick.
LARGE_BUCKET = 2000
SKETCH_BITS = 256


def runs_for(recall: float, threshold: float, picks: float = PICKS, depth: int = 2) -> int:
    """Repetitions after which two sets at the threshold have met with this probability.

    They share ``picks * threshold`` picks on average at each step; the chance to
    share none along ``depth`` steps is that of a branching process to die out.
    """
    lost = 0.0
    for _ in range(depth):
        lost = math.exp(picks * threshold * (lost - 1))
    return math.ceil(math.log(1 - recall) / math.log(lost))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct word 5-grams of every text, hashed."""
    hashes, bounds = word_hashes(texts)
    return [word_shingles(hashes[a:b], WORDS) for a, b in zip(bounds[:-1], bounds[1:])]


def _chosen(tokens: np.ndarray, path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each path, the tokens that a set picks next: the path's number and the longer path."""
    drawn = mix(tokens[None, :] ^ path[:, None])
    share = min(1.0, PICKS / len(tokens))
    at, token = np.nonzero(drawn <= np.uint64(int(share * (2**64 - 2**11))))
    return at, mix(drawn[at, token] + np.uint64(1))


def _paths(runs: int):
    """Per document: key of its word sequence, size, sketch, and its buckets with those they split into."""
    roots = mix(np.arange(1, runs + 1, dtype=np.uint64))

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                hashes, words = word_hashes(texts)
                sets = [word_shingles(hashes[a:b], WORDS) for a, b in zip(words[:-1], words[1:])]
                order = np.arange(len(hashes), dtype=np.uint64) - np.repeat(words[:-1], np.diff(words)).astype(np.uint64)
                placed = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ mix(order + np.uint64(1))))])
                keys = mix(placed[words[1:]] - placed[words[:-1]]).view(np.int64)
                sizes = np.array([len(s) for s in sets])
                bits = sketches(minhashes(np.concatenate(sets), np.r_[0, np.cumsum(sizes)], SKETCH_BITS))
                buckets = []
                for tokens in sets:
                    if not len(tokens):
                        buckets.append([])
                        continue
                    _, first = _chosen(tokens, roots)
                    at, second = _chosen(tokens, first)
                    inner = np.split(second.view(np.int64), np.searchsorted(at, np.arange(1, len(first)))) if len(first) else []
                    buckets.append([{"bucket": b, "inner": i.tolist()} for b, i in zip(first.view(np.int64).tolist(), inner)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(texts)),
                        pa.array(keys),
                        pa.array(sizes.astype(np.int32)),
                        *map(pa.array, bits.T),
                        pa.array(buckets, _BUCKETS),
                    ],
                    ["id", "item", "size", *sketch_columns(SKETCH_BITS), "buckets"],
                )

    return paths


_BUCKETS = pa.list_(pa.struct([("bucket", pa.int64()), ("inner", pa.list_(pa.int64()))]))


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
                      recall: float = RECALL, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """``id, class, links`` for every document.

    ``class`` is the smallest id among the documents that this one is connected
    with, by equal words or by similarities of ``threshold`` or more; ``links``
    counts the other documents with equal words and the other texts that are
    similar to this one. Case and punctuation don't count. A text of fewer than
    five words is one n-gram; texts without words, and null ones, are alone in
    their class. Documents without an id are left out; rows that share an id
    are one document with the words of either.
    """
    documents = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    bits = sketch_columns(SKETCH_BITS)
    schema = ", ".join(["id long, item long, size int", *(f"{c} long" for c in bits)])
    schema += ", buckets array<struct<bucket:long,inner:array<long>>>"
    found = documents.mapInArrow(_paths(runs_for(recall, threshold)), schema).checkpoint()
    # Equal texts meet once: their first document stands for all.
    texts = found.where("size > 0").groupBy("item").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    single = found.join(texts.select("id"), "id").select("item", "size", *bits, F.explode("buckets").alias("b"))
    rows = single.select("b.bucket", "item", "size", *bits, "b.inner")
    large = rows.groupBy("bucket").count().where(F.col("count") > large_bucket).select("bucket").checkpoint()
    if not large.isEmpty():
        split = rows.join(large, "bucket").withColumn("bucket", F.explode("inner"))
        rows = rows.join(large, "bucket", "left_anti").unionByName(split)
    near = linked_groups(rows.drop("inner"), threshold)
    members = near.join(texts, "item").join(documents, "id").dropDuplicates(["item"]).select("grp", "item", "text")
    classes = exact_classes(members, shingle_sets, threshold)
    joined = texts.join(classes, "item", "left").select(
        "item", "id", "copies", F.coalesce("class", "item").alias("class"), F.coalesce("links", F.lit(0)).alias("links")
    ).checkpoint()
    first = joined.groupBy("class").agg(F.min("id").alias("first"))
    named = joined.join(first, "class").select("item", "first", (F.col("links") + F.col("copies") - 1).alias("links"))
    return (
        found.where("size > 0").select("id", "item").join(named, "item").select("id", F.col("first").alias("class"), "links")
        .unionByName(found.where("size = 0").select("id", F.col("id").alias("class"), F.lit(0).cast("long").alias("links")))
        .groupBy("id").agg(F.min("class").alias("class"), F.max("links").alias("links"))
    )
