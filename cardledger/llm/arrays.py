"""Arrow columns as numpy arrays: texts as bytes, words and vectors as numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are turned into numbers this many bytes at a time, which bounds the memory of a task.
SLICE_BYTES = 4_000_000

_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column (nulls as empty) and the n + 1 bounds of its rows."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The column cut into runs of whole rows of about ``limit`` bytes, each with its first row's number."""
    _, bounds = text_bytes(column)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
        yield at, column.slice(at, end - at)
        at = end


def word_hashes(column: pa.Array, letters: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word, and the n + 1 bounds of each row's words.

    ``letters`` hashes only that many first bytes of each word.

    A word is a run of ASCII letters, digits and non-ASCII characters; case doesn't count.
    """
    data, bounds = text_bytes(pc.utf8_lower(pc.fill_null(column, "")))
    inside = _WORD_BYTE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    row_starts = bounds[:-1][bounds[:-1] < len(data)]
    first[row_starts] = inside[row_starts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    at = np.flatnonzero(inside)
    word = np.cumsum(first[at]) - 1
    place = at - starts[word]
    powers = np.cumprod(np.full(int(place.max()) + 1, _BASE, np.uint64))
    values = (data[at].astype(np.uint64) + np.uint64(1)) * powers[place]
    if letters:
        values[place >= letters] = 0
    hashes = np.add.reduceat(values, np.flatnonzero(first[at]))
    return mix(hashes), np.searchsorted(starts, bounds)


def hash_word(word: str) -> int:
    """The hash that ``word_hashes`` gives to one word."""
    hashes, _ = word_hashes(pa.array([word]))
    return int(hashes[0])


def word_shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes, sorted, of all runs of ``size`` words; a shorter text is one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x100000001B3) + hashes[i : i + len(total)]
    return np.unique(mix(total))


def vectors(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Lists of numbers as a matrix; short lists end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    width = max(int(lengths.max(initial=0)), width or 0)
    out = np.zeros((len(column), width))
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(flat) == out.size:
        return flat.reshape(out.shape).astype(np.float64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out
