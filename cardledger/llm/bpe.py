"""Byte-pair encoding and decoding of whole texts, split at forced boundaries.

Merges only ever build tokens of the vocabulary. A pair of neighbouring bytes
that occurs inside no token therefore always has a token boundary between
them. Texts are cut there, wherever the second byte is white space, so that
the cut also agrees with the tokenizer's own division into words. Each
fragment is encoded by itself, once however often it occurs, and the ids are
put together again. A text of any length is a run of short fragments.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardledger.llm.arrays import SLICE_BYTES

WHITE_SPACE = b" \t\n\r\x0b\x0c"
#: Fragments remembered by each task, at most; beyond that it starts afresh.
REMEMBERED = 300_000
#: How byte-level tokenizers divide a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character: itself, or the next free one from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def token_bytes(tokenizer: str) -> list[bytes]:
    """The bytes that each id stands for."""
    spec, byte = json.loads(tokenizer), byte_of_character()
    ids = dict(spec["model"]["vocab"]) | {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    table = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        table[i] = b"".join(bytes([byte[c]]) if c in byte else c.encode() for c in token)
    return table


def forced_pairs(tokens: list[bytes]) -> np.ndarray:
    """For each pair of bytes, whether it occurs inside no token."""
    free = np.ones((256, 256), dtype=bool)
    for token in tokens:
        free[list(token[:-1]), list(token[1:])] = False
    return free


def fragment_pattern(tokens: list[bytes]) -> re.Pattern[bytes]:
    """Matches the fragments of a text: each ends where a forced pair leads into white space."""
    free, white = forced_pairs(tokens), set(WHITE_SPACE)
    while any(not free[b, w] for w in white for b in range(256) if b not in white):
        white = {w for w in white if all(free[b, w] for b in range(256) if b not in white)}
    if not white:
        return re.compile(b"(?s).+")
    some = b"".join(re.escape(bytes([w])) for w in sorted(white))
    return re.compile(b"[" + some + b"]*[^" + some + b"]+|[" + some + b"]+")


def merge_ranks(spec: dict, tokens: list[bytes]) -> dict[bytes, int] | None:
    """Ids as merge ranks, if the file's merges come in the order of their ids."""
    ids, last = spec["model"]["vocab"], -1
    ranks = {tokens[i]: i for i in ids.values() if len(tokens[i]) == 1}
    for merge in spec["model"]["merges"]:
        i = ids["".join(merge.split(" ") if isinstance(merge, str) else merge)]
        if i < last:
            return None
        ranks[tokens[i]] = last = i
    return ranks


class ByteCodec:
    """Encodes texts to packed ids, little-endian, 32 bits each.

    Fragments of Latin letters and ASCII signs, where all versions of Unicode
    agree, are merged by ``tiktoken``, which is several times faster; others,
    and those with special tokens, by ``tokenizers``.
    """

    def __init__(self, tokenizer: str):
        self._library = Tokenizer.from_str(tokenizer)
        self._library.no_truncation()
        self._library.no_padding()
        spec, tokens = json.loads(tokenizer), token_bytes(tokenizer)
        self._fragments = fragment_pattern(tokens).findall
        self._special = [t["content"].encode() for t in spec.get("added_tokens", [])]
        ranks = merge_ranks(spec, tokens)
        self._fast = ranks and tiktoken.Encoding(
            "byte_level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self._known: dict[bytes, bytes] = {}

    def _fragment(self, fragment: bytes) -> bytes:
        text = fragment.decode("utf-8", "replace")
        if self._fast and (text.isascii() or max(text) < "\u0180") and not any(s in fragment for s in self._special):
            ids = self._fast(text)
        else:
            ids = self._library.encode(text, add_special_tokens=False).ids
        packed = array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()
        if len(self._known) >= REMEMBERED:
            self._known.clear()
        if len(fragment) <= 64:
            self._known[fragment] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        known = self._known
        return b"".join([known.get(f) or self._fragment(f) for f in self._fragments(text)])


def decoded(packed: bytes, tokens: list[bytes]) -> str:
    """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
    return b"".join([tokens[i] for i in np.frombuffer(packed, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(tokenizer: str) -> ByteCodec:
    return ByteCodec(tokenizer)


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a byte-level tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pieces(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows, as start and length, of about ``limit`` bytes each: what is held at once doesn't grow with long texts."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right")))
        yield at, end - at
        at = end


def _mapped(rows: DataFrame, source: str, target: str, kind: str, arrow_type: pa.DataType, convert) -> DataFrame:
    """``rows`` with column ``target`` made from ``source`` by ``convert(array) -> list``, batch by batch."""
    kept = [f for f in rows.schema.fields if f.name != target]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, size in pieces(batch.column(len(kept))):
                part = batch.slice(at, size)
                made = pa.array(convert(part.column(len(kept))), arrow_type)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], made], [*(f.name for f in kept), target])

    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept)
    inner = rows.select(*(F.col(f"`{f.name.replace('`', '``')}`") for f in kept), F.col(source).alias("_source"))
    return inner.mapInArrow(mapped, f"{schema}{', ' * bool(kept)}`{target}` {kind}")


def encode_texts(rows: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``rows`` with the token ids of a text column, packed as little-endian 32-bit numbers.

    Every text is encoded whole, as the tokenizer's library encodes it without
    adding special tokens; special tokens written in a text keep their own id.
    Null and empty texts have no ids. Other columns stay as they are; one named
    ``ids_col`` is replaced. Repeated rows stay repeated.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer)

    def convert(texts: pa.Array) -> list[bytes]:
        codec = _codec(shared.value)
        return [codec.encode(t or b"") for t in texts.cast(pa.binary()).to_pylist()]

    return _mapped(rows, text_col, ids_col, "binary", pa.binary(), convert)


def decode_ids(rows: DataFrame, tokenizer: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``rows`` with the text that packed token ids stand for, special tokens included; null ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer)

    def convert(packed: pa.Array) -> list[str]:
        tokens = token_bytes(shared.value)
        return [decoded(p or b"", tokens) for p in packed.to_pylist()]

    return _mapped(rows, ids_col, text_col, "string", pa.string(), convert)
