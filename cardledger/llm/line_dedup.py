"""Removal of repeated and nearly repeated lines across a corpus.

Lines are compared trimmed and in lower case. Equal lines share a key. Others
are found by MinHash over runs of seven bytes: signatures are cut into bands,
lines that agree in a band are compared by sketch, and what remains is checked
by exact Jaccard similarity. Of each connected class, the first line stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import mix, text_bytes, text_slices
from cardledger.llm.bitmap import maybe_among
from cardledger.llm.near import exact_classes, linked_groups, minhashes, sketch_columns, sketches
from cardledger.operators.skew import materialize

#: Ten bands of four: at a similarity of 0.8, 99.5% of pairs agree in one or more.
BANDS, BAND_ROWS = 10, 4
SHINGLE_BYTES = 7
SKETCH_BITS = 64
THRESHOLD = 0.8


def byte_shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All runs of seven bytes as numbers, and the bounds of each line's runs; a shorter line is one run."""
    data, bounds = text_bytes(lines)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    two = padded[:-1].astype(np.uint16) | padded[1:].astype(np.uint16) << np.uint16(8)
    four = two[:-2].astype(np.uint32) | two[2:].astype(np.uint32) << np.uint32(16)
    eight = four[:-4].astype(np.uint64) | four[4:].astype(np.uint64) << np.uint64(32)
    lengths = np.diff(bounds)
    runs = np.where(lengths >= SHINGLE_BYTES, lengths - SHINGLE_BYTES + 1, lengths > 0)
    ends = np.cumsum(runs)
    at = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(bounds[:-1] - ends + runs, runs)
    used = np.repeat(np.minimum(lengths, SHINGLE_BYTES), runs).astype(np.uint64)
    mask = (np.uint64(1) << (used * np.uint64(8))) - np.uint64(1)
    return eight[at] & mask, np.concatenate([[0], ends])


def _sets(lines: pa.Array) -> list[np.ndarray]:
    values, bounds = byte_shingles(lines)
    return [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per band for every line: its bucket, the line's key, its length and its sketch."""
    for batch in batches:
        for start, lines in text_slices(batch.column(1)):
            keys = batch.column(0).slice(start, len(lines)).to_numpy()
            _, first = np.unique(keys, return_index=True)
            keys, lines = keys[first], lines.take(pa.array(first))
            values, bounds = byte_shingles(lines)
            signature = minhashes(mix(values), bounds, BANDS * BAND_ROWS)
            bands = np.zeros((len(keys), BANDS), np.uint64)
            for i in range(BAND_ROWS):
                bands = mix(bands + signature[:, i::BAND_ROWS])
            bands += np.arange(BANDS, dtype=np.uint64)
            bits = np.concatenate([signature, mix(signature[:, : SKETCH_BITS - BANDS * BAND_ROWS])], 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(bands.ravel().view(np.int64)),
                    pa.array(np.repeat(keys, BANDS)),
                    pa.array(np.repeat(np.diff(bounds), BANDS).astype(np.int32)),
                    *(pa.array(np.repeat(column, BANDS)) for column in sketches(bits).T),
                ],
                ["bucket", "item", "size", *sketch_columns(SKETCH_BITS)],
            )


def split_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """``id, line_no, class, first``: all lines that occur more than once, exactly or nearly.

    ``first`` is true for the one line of each class that stays: the one with
    the smallest document id, then line number (from 0). Lines without a letter
    or digit are layout and never count as repeated. Null texts have no lines;
    rows that share an id follow each other as if they were one text. Lines
    under seven bytes are only like equal ones.
    """
    normal = F.lower(F.trim("line"))
    lines = (
        documents.select(F.col(id_col).alias("id"), F.posexplode(split_lines(F.col(text_col))).alias("line_no", "line"))
        .where(F.col("line").rlike(r"[\p{L}\p{N}]"))
        .select("id", "line_no", F.xxhash64(normal).alias("item"), normal.alias("text"))
    )
    schema = ", ".join(["bucket long, item long, size int", *(f"{c} long" for c in sketch_columns(SKETCH_BITS))])
    near = linked_groups(lines.select("item", "text").mapInArrow(_band_rows, schema), threshold)
    # Few lines are like others, so most texts needn't be shuffled.
    texts = maybe_among(lines.select("item", "text"), near, "item")
    members = near.join(texts, "item").dropDuplicates(["item"]).select("grp", "item", "text")
    classes = exact_classes(members, _sets, threshold).where("links > 0").select("item", "class")
    placed = materialize(
        lines.select("id", "line_no", "item").join(classes, "item", "left")
        .select("id", "line_no", F.coalesce("class", "item").alias("class")), "placed-lines"
    )
    place = F.struct("id", "line_no")
    repeated = placed.groupBy("class").agg(F.min(place).alias("kept"), F.count("*").alias("times")).where("times > 1")
    return placed.join(repeated, "class").select(
        "id", "line_no", "class", (place == F.col("kept")).alias("first")
    )


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` with each repeated line kept only where it occurs first.

    Documents left without any letter or digit are dropped, unless they had none
    to begin with. All columns stay, whatever their names; repeated rows keep or
    lose the same lines.
    """
    gone = repeated_lines(documents, id_col, text_col, threshold).where(~F.col("first"))
    by_document = gone.groupBy(F.col("id").alias("_dedup_id")).agg(F.collect_set("line_no").alias("_dedup_lines"))
    text = F.col(text_col)
    left = F.array_join(
        F.filter(split_lines(text), lambda line, i: ~F.array_contains("_dedup_lines", i)), "\n"
    )
    joined = documents.join(by_document, F.col(id_col) == F.col("_dedup_id"), "left")
    return (
        joined.withColumn(text_col, F.when(F.col("_dedup_id").isNull(), text).otherwise(left))
        .where(F.col("_dedup_id").isNull() | F.col(text_col).rlike(r"[\p{L}\p{N}]"))
        .drop("_dedup_id", "_dedup_lines")
    )
