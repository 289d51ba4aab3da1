"""Feeds as they are published: one JSON document per file, read member by member.

A published feed is a single JSON object whose ``data`` holds a set or a
printing's prices under every key. Parsed whole, a large one needs many times
its size in memory. Here each document is unpacked and cut into the members of
``data`` as its bytes go by, so a task holds one member at a time; Spark then
parses the members in parallel.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 20
MEMBERS = "path string, member_no long, member_key string, member string"

_GZIP = b"\x1f\x8b"
#: A whole string, the start of one that goes on in the next piece, or a mark of structure.
_TOKEN = re.compile(rb'"[^"\\]*(?:\\.[^"\\]*)*"|"|[{}\[\],:]', re.DOTALL)


def pieces(content: bytes) -> Iterator[bytes]:
    """The document's bytes, unpacked when it is gzipped; a broken archive raises ``zlib.error``."""
    view = memoryview(content)
    if content[:2] != _GZIP:
        yield from (bytes(view[i : i + PIECE_BYTES]) for i in range(0, len(view), PIECE_BYTES))
        return
    at = 0
    while bytes(view[at : at + 2]) == _GZIP:  # an archive may have several parts
        unpack = zlib.decompressobj(31)
        while not unpack.eof:
            packed = unpack.unconsumed_tail or bytes(view[at : at + PIECE_BYTES])
            if not unpack.unconsumed_tail:
                at += len(packed)
            if not packed:
                raise zlib.error("the archive is cut short")
            yield unpack.decompress(packed, PIECE_BYTES)
        at -= len(unpack.unused_data)


def is_whole(content: bytes) -> bool:
    """Whether the document can be unpacked to its end."""
    try:
        for _ in pieces(content):
            pass
    except zlib.error:
        return False
    return True


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _checked(text: bytes) -> str:
    value = text.decode("utf-8")
    json.loads(value, parse_constant=_no_constant)
    return value


def members(document: Iterable[bytes], section: str = "data") -> Iterator[tuple[str, str]]:
    """Key and JSON text of every member of ``section`` in a JSON object that arrives in pieces.

    Anything that isn't valid JSON raises ``ValueError``. Only the member at hand
    is kept.
    """
    held, at, start = b"", 0, 0  # bytes at hand, where to read on, and where the current value or gap starts
    depth, inside, expect, key = 0, False, "object", ""

    def fail(problem: str):
        raise ValueError(f"not a valid JSON document: {problem}")

    for piece in document:
        held, at, start = held[start:] + piece, at - start, 0
        while match := _TOKEN.search(held, at):
            token, begin, end = match[0], match.start(), match.end()
            if token == b'"':
                at = begin
                break
            at = end
            level = 2 if inside else 1
            if expect == "value":
                # A value ends at the comma or bracket that brings its own level back.
                if token in b"{[" and len(token) == 1:
                    if depth == 1 and key == section and token == b"{" and not held[start:begin].strip():
                        inside, depth, expect, start = True, 2, "first key", end
                        continue
                    depth += 1
                elif token in (b"}", b"]") and depth > level:
                    depth -= 1
                elif token in (b",", b"}") and depth == level:
                    value = _checked(held[start:begin])
                    if inside:
                        yield key, value
                    start, expect = end, "key"
                    if token == b"}":
                        depth, inside, expect = depth - 1, False, "comma" if inside else "end"
                elif token == b"]" and depth == level:
                    fail("a bracket without its partner")
                continue
            if held[start:begin].strip():
                fail(f"unexpected text near {held[start:begin].strip()[:40]!r}")
            start = end
            if expect == "object" and token == b"{":
                depth, expect = 1, "first key"
            elif expect in ("key", "first key") and token[:1] == b'"':
                key, expect = json.loads(token), "colon"
            elif expect == "colon" and token == b":":
                expect = "value"
            elif expect == "comma" and token == b",":
                expect = "key"
            elif expect in ("first key", "comma") and token == b"}":
                depth, expect = depth - 1, "comma" if inside else "end"
                inside = False
            else:
                fail(f"unexpected {token[:40].decode(errors='replace')}")
        else:
            at = len(held)
    if expect != "end" or held[start:].strip():
        fail("it ends too early" if expect != "end" else "text follows its end")


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [name.split()[0] for name in MEMBERS.split(", ")]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            path, content = path.as_py(), content.as_py() or b""
            if not is_whole(content):
                yield pa.RecordBatch.from_pylist([dict.fromkeys(names) | {"path": path}], pa.schema(
                    [("path", pa.string()), ("member_no", pa.int64()), ("member_key", pa.string()), ("member", pa.string())]))
                continue
            rows, size = [], 0
            try:
                for number, (key, member) in enumerate(members(pieces(content))):
                    rows.append((path, number, key, member))
                    size += len(member)
                    if size > PIECE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)
                        rows, size = [], 0
            except ValueError as problem:
                raise ValueError(f"{path}: {problem}") from problem
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)


def document_members(documents: DataFrame) -> DataFrame:
    """``path, member_no, member_key, member``: the members of every document's ``data`` as JSON text.

    ``documents`` has ``path, content``. A broken gzip archive gives one row
    without a member; invalid JSON fails the job and names the document.
    """
    return documents.select("path", "content").repartition("path").mapInArrow(_split, MEMBERS)


def relative_path(spark: SparkSession, folder: str, path: str = "path") -> Column:
    """A file's path as seen from ``folder``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()
    # Spark writes local paths with one slash or three after the scheme.
    return F.substring(F.regexp_replace(path, "^file:///", "file:/"), len(root.rstrip("/")) + 2, 2**31 - 1).alias("path")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All files under ``folder`` as ``path, content``, each path relative to the folder."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(relative_path(spark, folder), "content")
