"""Groups of near copies among sets, from shared buckets to exact Jaccard similarity.

Three steps, none of which lists the pairs of a group:

1. Rows with the same bucket key are compared by small sketches. Pairs that
   may be similar are linked, a few links per row.
2. Linked items form groups by distributed union-find.
3. Each item's text is sent to its group once, and all exact similarities
   within the group are computed there. Groups beyond ``BLOCK`` items are
   spread over tasks as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import mix
from cardledger.llm.union_find import union_find

#: Items compared with each other in one piece of work.
BLOCK = 512
_NONE = np.uint64(2**64 - 1)


def minhashes(hashes: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """One minimum per bin and row by one-permutation hashing; empty bins borrow from the next full one.

    Row i's hashes lie at ``bounds[i]:bounds[i + 1]``. Rows without any hash get
    equal values of no use.
    """
    rows = len(bounds) - 1
    owner = np.repeat(np.arange(rows), np.diff(bounds))
    place = ((hashes >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    least = np.full(rows * bins, _NONE)
    np.minimum.at(least, owner * bins + place.astype(np.int64), mix(hashes))
    least = least.reshape(rows, bins)
    twice = np.concatenate([least, least], 1) != _NONE
    at = np.where(twice, np.arange(2 * bins), 2 * bins)
    following = np.minimum.accumulate(at[:, ::-1], 1)[:, ::-1][:, :bins]
    distance = following - np.arange(bins)
    values = np.take_along_axis(least, following % bins, 1)
    return mix(values + distance.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def sketches(minimums: np.ndarray) -> np.ndarray:
    """One bit of every minimum, 64 to a number: two sets agree in a bit with probability (1 + similarity) / 2."""
    return np.packbits((minimums & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)


def sketch_columns(bits: int) -> list[str]:
    """Names of the columns that hold a sketch."""
    return [f"sketch{i}" for i in range(bits // 64)]


def _maybe_similar(a: np.ndarray, b: np.ndarray, size_a, size_b, threshold: float) -> np.ndarray:
    """Whether sketches and set sizes leave room for the similarity: four standard deviations are allowed for."""
    bits = 64 * a.shape[-1]
    agree = bits - np.bitwise_count(a ^ b).sum(-1, dtype=np.int64)
    smaller, larger = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    margin = 4 * np.sqrt(0.36 / bits + 0.16 / np.clip(smaller, 1, bits))
    return (2 * agree / bits - 1 >= threshold - margin) & (smaller >= threshold * larger)


def _bucket_links(sketch: np.ndarray, size: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
    """Links that join all rows of a bucket that are connected by possible similarity; one per row at most."""
    waiting, queue = np.arange(1, len(size)), [0]
    while queue or len(waiting):
        if not queue:
            queue, waiting = [int(waiting[0])], waiting[1:]
        i = queue.pop()
        near = _maybe_similar(sketch[i], sketch[waiting], size[i], size[waiting], threshold)
        for j in waiting[near].tolist():
            yield i, j
            queue.append(j)
        waiting = waiting[~near]


def linked_groups(rows: DataFrame, threshold: float) -> DataFrame:
    """``item, grp`` for every item that may be similar to another one in some bucket.

    ``rows`` holds ``bucket long, item long, size int`` and the columns of a
    sketch. Repeated rows count once.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            bucket, item, size = (table.column(i).to_numpy() for i in range(3))
            new = np.ones(len(bucket), dtype=bool)
            new[1:] = (bucket[1:] != bucket[:-1]) | (item[1:] != item[:-1])
            bucket, item, size = bucket[new], item[new], size[new]
            sketch = np.stack([table.column(i).to_numpy()[new] for i in range(3, table.num_columns)], 1).view(np.uint64)
            starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            counts = np.diff(np.r_[starts, len(bucket)])
            pairs = starts[counts == 2]
            near = pairs[_maybe_similar(sketch[pairs], sketch[pairs + 1], size[pairs], size[pairs + 1], threshold)]
            a, b = [item[near]], [item[near + 1]]
            for start, n in zip(starts[counts > 2].tolist(), counts[counts > 2].tolist()):
                found = [*_bucket_links(sketch[start : start + n], size[start : start + n], threshold)]
                if found:
                    i, j = np.array(found).T + start
                    a.append(item[i])
                    b.append(item[j])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["src", "dst"])

    links = rows.repartition("bucket").sortWithinPartitions("bucket", "item").mapInArrow(linked, "src long, dst long")
    return union_find(links).withColumnRenamed("root", "grp")


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """A stream sorted by its first column, cut into tables that never part rows with the same value there."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(key, key[-1]))
        if held and held[-1].column(0)[-1].as_py() != key[0]:
            yield pa.Table.from_batches(held)
            held = []
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def similarities(sets: list[np.ndarray]) -> np.ndarray:
    """Exact Jaccard similarity of all pairs of sets; sets hold distinct numbers. Empty sets are like nothing."""
    if len(sets) == 2:
        both = np.sort(np.concatenate(sets))
        common = np.count_nonzero(both[1:] == both[:-1])
        return np.full((2, 2), common / max(len(both) - common, 1))
    size = np.array([len(s) for s in sets], dtype=np.float64)
    owner = np.repeat(np.arange(len(sets)), size.astype(np.int64))
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[value] > 1  # what only one set holds is in no intersection
    _, value = np.unique(value[shared], return_inverse=True)
    owner, common = owner[shared], np.zeros((len(sets), len(sets)))
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    step = max(64, 4_000_000 // max(1, len(sets)))
    for start in range(0, int(value.max(initial=-1)) + 1, step):
        a, b = np.searchsorted(value, [start, start + step])
        holds = np.zeros((len(sets), min(step, int(value[-1]) + 1 - start)), dtype=np.float32)
        holds[owner[a:b], value[a:b] - start] = 1
        common += holds @ holds.T
    return common / np.maximum(size[:, None] + size[None, :] - common, 1)


def exact_classes(members: DataFrame, to_sets: Callable[[pa.Array], list[np.ndarray]], threshold: float,
                  block: int = BLOCK) -> DataFrame:
    """``item, class, links`` for every member: its connected class and the number of other texts similar to it.

    ``members`` holds ``grp long, item long, text string``, each item once.
    ``to_sets`` turns texts into sets of 64-bit numbers. ``class`` is the
    smallest item that is connected to this one by similarities of ``threshold``
    or more.
    """
    counts = members.groupBy("grp").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    cells = (
        members.join(counts, "grp")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.xxhash64("grp", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                (F.col("own") == F.col("other")).alias("within"), "own", "item", "text", "blocks")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            cell, own, items = (table.column(i).to_numpy() for i in (0, 2, 3))
            sets = to_sets(table.column(4).cast(pa.large_string()).combine_chunks())
            within = table.column(1).to_numpy()
            starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]]).tolist()
            roots, links = items.copy(), np.zeros(len(items), np.int64)
            for a, b in zip(starts, [*starts[1:], len(cell)]):
                alike = similarities(sets[a:b]) >= threshold
                np.fill_diagonal(alike, False)
                if not within[a]:
                    alike &= own[a:b, None] != own[None, a:b]
                links[a:b] = alike.sum(1)
                while links[a:b].any():
                    lower = np.where(alike, roots[None, a:b], roots[a:b, None]).min(1)
                    lower = np.minimum(lower, roots[a:b])
                    if (lower == roots[a:b]).all():
                        break
                    roots[a:b] = lower
            made = [pa.array(items), pa.array(roots), pa.array(links), table.column(5).combine_chunks()]
            yield pa.RecordBatch.from_arrays(made, ["item", "root", "links", "blocks"])

    found = (
        cells.repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(compared, "item long, root long, links long, blocks int").checkpoint()
    )
    totals = found.groupBy("item").agg(F.sum("links").alias("links"), F.min("root").alias("root"))
    # A group that was compared in one piece has its classes already.
    across = union_find(found.where("blocks > 1").select(F.col("item").alias("src"), F.col("root").alias("dst")))
    return totals.join(across.withColumnRenamed("root", "class"), "item", "left").select(
        "item", F.coalesce("class", "root").alias("class"), "links"
    )
