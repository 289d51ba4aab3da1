"""SHA-256 digests of files of any size, computed in pieces on the executors.

Spark's reader of binary files holds a whole file in one value, which ends at 2
GB. Its text reader takes a file apart at line feeds and keeps every byte
between them, so a digest can follow the pieces as they pass by. Only compressed
files are read whole, since the text reader would unpack them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.sources.documents import relative_path

PACKED = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"
BOM = b"\xef\xbb\xbf"


class _Digest:
    """The digest of one file; the reader drops a leading byte-order mark, so both cases are followed."""

    def __init__(self, path: str, size: int):
        self.path, self.size, self.seen = path, size, -1
        self.plain, self.marked = hashlib.sha256(), hashlib.sha256(BOM)

    def add(self, line: bytes) -> None:
        for digest in (self.plain, self.marked):
            if self.seen >= 0:
                digest.update(b"\n")
            digest.update(line)
        self.seen += 1 + len(line)

    def result(self) -> tuple[str, str]:
        missing = self.size - max(self.seen, 0)
        digest = self.marked if missing >= len(BOM) else self.plain
        if missing in (1, 1 + len(BOM)):
            digest.update(b"\n")
        return self.path, digest.hexdigest()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        for path, size, line in zip(*(batch[c].to_pylist() for c in ("path", "size", "line"))):
            if current is None or current.path != path:
                if current is not None:
                    done.append(current.result())
                current = _Digest(path, size)
            current.add(line)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["path", "actual"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in current.result()], ["path", "actual"])


def file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``path, actual``: the digest of every file under ``folder``; paths are relative to it.

    Spark's readers pass over empty files, so those have no digest.
    """
    def read(form: str, **options: str) -> DataFrame:
        return spark.read.format(form).options(recursiveFileLookup="true", **options).load(folder)

    def in_pieces(size: str) -> Column:
        return ~F.col("path").rlike(PACKED) & (F.col(size) > len(BOM))  # a mark alone gives the text reader no line

    whole = read("binaryFile").where(~in_pieces("length")).select("path", F.sha2("content", 256).alias("actual"))
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = read("text", lineSep="\n").select(
        path.alias("path"), F.col("_metadata.file_size").alias("size"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("line"),
    )
    digests = (
        lines.where(in_pieces("size")).repartition("path").sortWithinPartitions("path", "block", "place")
        .select("path", "size", "line").mapInArrow(_digests, "path string, actual string")
    )
    return digests.unionByName(whole).select(relative_path(spark, folder), "actual")
