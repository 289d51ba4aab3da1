"""Removal of passages that occur earlier in a corpus, found with suffix arrays.

A passage is a run of ``length`` bytes. To bring equal ones together, each is
given an anchor: of all runs of 24 bytes inside it, the one with the smallest
hash. Passages next to each other mostly share an anchor and travel as one
stretch of text; equal passages have equal anchors. Stretches whose anchor
occurs once can hold no repeats. Of the others, equal ones are merged, and
suffix arrays over those that are left put equal passages side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.llm.arrays import mix, text_bytes
from cardledger.llm.suffixes import eight_bytes, same_as_before, suffix_array
from cardledger.session import checkpoint_dir

LENGTH = 100
ANCHOR_BYTES = 24
#: Bytes whose anchors are sought at once; each takes some 80 bytes of memory meanwhile.
SLICE_BYTES = 1_000_000
#: Bytes per suffix array, which takes some 100 bytes of memory for each.
BLOCK_BYTES = 1_000_000
#: An anchor with more different stretches than this has its passages dealt one by one.
LARGE_GROUP = 10_000

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_PLACE = "id long, copy int, at int"


def _anchor_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of the 24 bytes from each place on."""
    total = words[:-16] * _FACTORS[0]
    total += words[8:-8] * _FACTORS[1]
    total += words[16:] * _FACTORS[2]
    return mix(total)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """All passages of the texts, as stretches with one anchor: where the first starts, and how many there are."""
    for batch in batches:
        text, bounds = text_bytes(batch.column(2))
        for begin in range(0, len(text) - length + 1, SLICE_BYTES):
            words = eight_bytes(text[begin : begin + SLICE_BYTES + length - 1])
            if len(words) < length:
                continue
            hashes = _anchor_hashes(words)
            place = np.arange(len(hashes), dtype=np.uint64)
            chosen = _smallest(hashes & ~np.uint64(2**32 - 1) | place, length - ANCHOR_BYTES + 1)[: len(words) - length + 1]
            anchor = (chosen & np.uint64(2**32 - 1)).astype(np.int64)
            starts = np.arange(len(anchor))
            row = np.searchsorted(bounds, starts + begin, "right") - 1
            inside = starts + begin + length <= bounds[row + 1]
            starts, anchor, row = starts[inside], anchor[inside], row[inside]
            if not len(starts):
                continue
            first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            count = np.diff(np.append(first, len(starts)))
            start, anchor, row = starts[first], anchor[first], row[first]
            last = start + count - 1 + length - ANCHOR_BYTES
            content = (anchor - start).astype(np.uint64)
            for offset in range(0, 2 * length, ANCHOR_BYTES):
                content = mix(content * _FACTORS[0] + hashes[np.minimum(start + offset, last)])
            content = content & ~np.uint64(1023) | count.astype(np.uint64)
            key, at = hashes[anchor], (start + begin - bounds[row]).astype(np.int32)
            ids, copies = (batch.column(i).to_numpy()[row] for i in (0, 1))
            # Of equal stretches at hand only the first is compared with others; the rest are known
            # to repeat it and go wherever there is room.
            order = np.lexsort((at, copies, ids, content, key))
            known = np.zeros(len(row), bool)
            known[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (content[order[1:]] == content[order[:-1]])
            key = np.where(known, mix(ids.astype(np.uint64) * _FACTORS[1] + at.astype(np.uint64)), key)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a) for a in (key.view(np.int64), content.view(np.int64), ids, copies, at, known)],
                ["anchor", "content", "id", "copy", "at", "known"],
            )


def _neighbours(rows: DataFrame) -> DataFrame:
    """Rows whose anchor another row has too, and ``again``: whether an earlier one also has the same content."""
    order = Window.partitionBy("anchor").orderBy("content", "id", "copy", "at")
    before, after = F.lag("content").over(order), F.lead("content").over(order)
    return (
        rows.withColumn("before", before).withColumn("after", after)
        .where("known or before is not null or after is not null")
        .withColumn("again", F.col("known") | F.coalesce(F.col("before") == F.col("content"), F.lit(False)))
        .drop("before", "after", "known")
    )


def _cut_out(batches: Iterator[pa.RecordBatch], text_col: str, length: int) -> Iterator[pa.RecordBatch]:
    """The text of every listed stretch."""
    for batch in batches:
        text, bounds = text_bytes(batch[text_col])
        listed = batch["_listed"]
        row = np.repeat(np.arange(len(batch)), np.diff(listed.offsets.to_numpy()))
        fields = listed.flatten()
        at, count = (fields.field(name).to_numpy() for name in ("at", "count"))
        for begin in range(0, len(at), 10_000):
            part = slice(begin, begin + 10_000)
            starts, sizes = bounds[row[part]] + at[part], count[part].astype(np.int64) + length - 1
            ends = np.cumsum(sizes)
            cut = text[np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)]
            offsets = pa.py_buffer(np.append(0, ends).astype(np.int32))
            rows = pa.array(row[part])
            yield pa.RecordBatch.from_arrays(
                [
                    *(fields.field(name).slice(begin, len(sizes)) for name in ("anchor", "large")),
                    batch["_id"].take(rows),
                    batch["_copy"].take(rows),
                    pa.array(at[part]),
                    pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(cut)]),
                ],
                ["anchor", "large", "id", "copy", "at", "stretch"],
            )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor, in blocks of some megabytes that never part an anchor's rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(part.nbytes for part in held) >= BLOCK_BYTES:
            rows = pa.concat_batches(held)
            anchors = rows["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))
            if whole:
                yield rows.slice(0, whole)
            held = [pa.concat_batches([rows.slice(whole)])]
    if held:
        yield pa.concat_batches(held)


def _repeats_in_blocks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of passages that also occur in an earlier stretch of the same block."""
    for rows in _blocks(batches):
        text, bounds = text_bytes(rows["stretch"])
        ids, copies, at = (rows[name].to_numpy() for name in ("id", "copy", "at"))
        order = np.lexsort((copies, ids))
        new = np.concatenate([[False], (ids[order][1:] != ids[order][:-1]) | (copies[order][1:] != copies[order][:-1])])
        document = np.empty(len(rows), np.int64)
        document[order] = np.cumsum(new)

        words = eight_bytes(text)
        owner = np.repeat(np.arange(len(rows)), np.diff(bounds))
        whole = np.arange(len(text)) + length <= bounds[owner + 1]
        ordered = suffix_array(text, words, length)
        ordered = ordered[whole[ordered]]
        groups = np.flatnonzero(~same_as_before(ordered, words, length))
        row = owner[ordered]
        place = (document[row] << 32) + at[row] + ordered - bounds[row]
        earliest = np.minimum.reduceat(place, groups)
        again = np.sort(ordered[place > np.repeat(earliest, np.diff(np.append(groups, len(ordered))))])
        if not len(again):
            continue
        row = owner[again]
        start = np.concatenate([[True], (again[1:] != again[:-1] + 1) | (row[1:] != row[:-1])])
        first, last = again[start], again[np.append(start[1:], True)]
        row = row[start]
        begin = at[row] + first - bounds[row]
        yield pa.RecordBatch.from_arrays(
            [pa.array(a) for a in (ids[row], copies[row], begin.astype(np.int32), (begin + last - first + length).astype(np.int32))],
            ["id", "copy", "start", "end"],
        )


def _single_passages(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every passage of the stretches by itself, known by two hashes of all its bytes."""
    factors = mix(np.arange(1, 2 * length, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        text, bounds = text_bytes(batch["stretch"])
        words = eight_bytes(text)
        owner = np.repeat(np.arange(len(batch)), np.diff(bounds))
        start = np.flatnonzero(np.arange(len(text)) + length <= bounds[owner + 1])
        both = np.zeros((2, len(start)), np.uint64)
        for i, offset in enumerate([*range(0, length - 8, 8), length - 8]):
            both += words[start + offset] * factors[2 * i : 2 * i + 2, None]
        row = owner[start]
        rows = pa.array(row)
        at = batch["at"].to_numpy()[row] + start - bounds[row]
        yield pa.RecordBatch.from_arrays(
            [
                *(pa.array(mix(h).view(np.int64)) for h in both),
                batch["id"].take(rows),
                batch["copy"].take(rows),
                pa.array(at.astype(np.int32)),
            ],
            ["anchor", "content", "id", "copy", "at"],
        )


def _without_spans(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated spans, which may overlap."""
    for batch in batches:
        text, bounds = text_bytes(batch[text_col])
        spans = batch["_spans"]
        starts, ends = (spans.flatten().field(name).to_numpy() for name in ("start", "end"))
        offsets = spans.offsets.to_numpy() - spans.offsets[0].as_py()
        kept, removed, runs = [], np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            whole = text[bounds[row] : bounds[row + 1]]
            if a == b:
                kept.append(whole.tobytes())
                continue
            order = np.argsort(starts[a:b])
            start, reach = starts[a:b][order], np.maximum.accumulate(ends[a:b][order])
            new = np.concatenate([[True], start[1:] > reach[:-1]])
            start, end = start[new], reach[np.append(new[1:], True)]
            removed[row], runs[row] = int((end - start).sum()), len(start)
            kept.append(b"".join(whole[i:j].tobytes() for i, j in zip([0, *end], [*start, len(whole)])))
        columns = [c for c in batch.schema.names if c != "_spans"]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in columns), pa.array(np.diff(bounds)), pa.array(removed), pa.array(runs), pa.array(kept, pa.binary())],
            [*columns, "n_bytes", "n_removed", "n_spans", "kept"],
        )


def _by_document(rows: DataFrame, name: str, *columns: str | Column) -> DataFrame:
    """What is known of each document, as one list."""
    return rows.groupBy(F.col("id").alias("_id"), F.col("copy").alias("_copy")).agg(F.collect_list(F.struct(*columns)).alias(name))


def drop_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           length: int = LENGTH) -> DataFrame:
    """``documents`` with ``n_bytes, n_removed, n_spans, kept``: their texts without what occurs earlier.

    Every byte goes that lies in a run of ``length`` bytes (UTF-8; 40 to 1,000) which also
    starts earlier: in a document with a smaller id, or further up in the same
    one. Runs may overlap, never cross documents, and are judged by the texts as
    they come in. ``kept`` is binary, since a cut can part a letter's bytes;
    ``n_spans`` counts the removed stretches.

    Ids are whole numbers; a missing id comes first. Rows with equal id and text
    count as one document and lose the same bytes; different texts of one id
    follow each other by a hash. Null and empty texts keep zero bytes. Columns
    named like the new ones are replaced.
    """
    if not 40 <= length <= 1000:
        raise ValueError("passages have 40 to 1,000 bytes")
    checkpoint_dir(documents.sparkSession)
    columns = [c for c in documents.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept") or c in (id_col, text_col)]
    keyed = documents.select(
        *columns,
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("_id"),
        F.hash(F.coalesce(F.col(text_col), F.lit(""))).alias("_copy"),
    )
    stretches = f"anchor long, content long, {_PLACE}"
    shared = _neighbours(
        keyed.select("_id", "_copy", text_col).mapInArrow(lambda batches: _stretches(batches, length), stretches + ", known boolean")
    ).checkpoint()
    count = F.col("content").bitwiseAND(1023).cast("int")
    copies = shared.where("again").select("id", "copy", F.col("at").alias("start"), (F.col("at") + count + length - 1).alias("end"))

    different = shared.where(~F.col("again"))
    large = different.groupBy("anchor").count().where(F.col("count") > LARGE_GROUP).select("anchor", F.lit(True).alias("large"))
    wanted = _by_document(
        different.join(large, "anchor", "left"), "_listed", "anchor", "at", count.alias("count"), F.coalesce("large", F.lit(False)).alias("large")
    )
    cut = keyed.join(wanted, ["_id", "_copy"]).mapInArrow(
        lambda batches: _cut_out(batches, text_col, length), f"anchor long, large boolean, {_PLACE}, stretch binary"
    )
    spans = "id long, copy int, start int, end int"
    in_blocks = (
        cut.where("not large").repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(lambda batches: _repeats_in_blocks(batches, length), spans)
    )
    singly = _neighbours(
        cut.where("large").mapInArrow(lambda batches: _single_passages(batches, length), stretches).withColumn("known", F.lit(False))
    ).where("again").select("id", "copy", F.col("at").alias("start"), (F.col("at") + length).alias("end"))
    found = _by_document(copies.unionByName(in_blocks).unionByName(singly), "_spans", "start", "end")

    none = F.array().cast("array<struct<start:int,end:int>>")
    new = T.StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept binary")
    schema = T.StructType([*(documents.schema[c] for c in columns), *new.fields])
    return (
        keyed.join(found, ["_id", "_copy"], "left")
        .select(*columns, F.coalesce("_spans", none).alias("_spans"))
        .mapInArrow(lambda batches: _without_spans(batches, text_col), schema)
    )
