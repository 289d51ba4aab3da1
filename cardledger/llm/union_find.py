"""Distributed union-find over a table of links.

Each round hangs all neighbours of an item under the smallest of them: first
the larger neighbours, then the smaller ones. This keeps items connected and
ends with every item hanging directly under the smallest one it is connected
to. A round shuffles the links twice and streams through them in sorted order,
so an item with any number of links needs no more memory than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LINKS = "src long, dst long, moved boolean"


def _smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Links sorted by ``src, dst``: src, dst, moved, the smallest dst of the same src, and whether the row is that link."""
    item, least = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        src, dst, moved = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        first = np.r_[src[0] != item, src[1:] != src[:-1]]
        at = np.maximum.accumulate(np.where(first, np.arange(len(src)), -1))
        smallest = np.where(at >= 0, dst[at], least)
        item, least = src[-1], smallest[-1]
        yield src, dst, moved, smallest, first


def _batch(src: np.ndarray, dst: np.ndarray, moved: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst), pa.array(moved)], ["src", "dst", "moved"])


def _hang_larger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for src, dst, _, smallest, _ in _smallest(batches):
        least, larger = np.minimum(src, smallest), dst > src
        yield _batch(dst[larger], least[larger], (least < src)[larger])


def _hang_smaller(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for src, dst, moved, smallest, first in _smallest(batches):
        other = dst != smallest
        yield _batch(
            np.concatenate([src[first], dst[other]]), np.concatenate([smallest[first], smallest[other]]),
            np.concatenate([moved[first], np.ones(int(other.sum()), dtype=bool)]),
        )


def union_find(links: DataFrame) -> DataFrame:
    """``item, root`` for every item in ``links(src long, dst long)``: the smallest item it is connected to.

    Links of an item with itself and repeated links change nothing; no links
    give no rows.
    """
    links = links.where("src <> dst").select("src", "dst", F.lit(False).alias("moved"))
    while True:
        both = links.select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("l"))
        both = both.select("l.src", "l.dst", F.lit(False).alias("moved"))
        larger = both.repartition("src").sortWithinPartitions("src", "dst").mapInArrow(_hang_larger, _LINKS)
        links = larger.repartition("src").sortWithinPartitions("src", "dst").mapInArrow(_hang_smaller, _LINKS).checkpoint()
        if links.where("moved").isEmpty():
            break
    itself = F.struct(F.col("dst").alias("item"), F.col("dst").alias("root"))
    rows = links.select(F.explode(F.array(F.struct(F.col("src").alias("item"), F.col("dst").alias("root")), itself)).alias("r"))
    return rows.select("r.item", "r.root").distinct()
