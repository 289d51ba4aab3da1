"""Suffix arrays of byte texts by two-stage sorting, ordered by a bounded number of bytes."""

from __future__ import annotations

import numpy as np


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """For every place the eight bytes from there on as a number that orders like them; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(7, np.uint8)])
    return np.ndarray((len(text),), ">u8", padded, strides=(1,)).astype(np.uint64)


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later."""
    ends = np.flatnonzero(np.concatenate([text[1:] != text[:-1], [True]]))
    rises = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    return np.repeat(rises, np.diff(ends, prepend=-1))


def _sort_directly(at: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes ``at`` sorted by their first ``depth`` bytes, eight at a time; only ties are looked at again."""
    last = len(words) - 1
    keys = words[at]
    order = np.argsort(keys)
    at, keys = at[order], keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    tied = np.arange(len(at))
    for offset in range(8, depth, 8):
        alone = new & np.append(new[1:], True)
        tied, group = tied[~alone], np.cumsum(new)[~alone]
        if not len(tied):
            break
        keys = np.where(at[tied] + offset > last, 0, words[np.minimum(at[tied] + offset, last)])
        order = np.lexsort((keys, group))
        at[tied] = at[tied][order]
        keys = keys[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])])
    return at


def suffix_array(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """All places of ``text`` in the order of their suffixes, equal in ``depth`` bytes or more counting as ties.

    Only suffixes smaller than their successors are sorted directly. One scan over
    the buckets of first bytes, from the smallest on, induces the others: what
    stands before a suffix takes its place in a later bucket, or further on in the same one.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    direct = _smaller_than_next(text)
    own = _sort_directly(np.flatnonzero(direct), words, depth) if direct.any() else np.zeros(0, np.int64)
    own_bounds = np.searchsorted(text[own], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))
    ordered = []
    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        parts = [wave]
        while len(wave):
            wave = wave[wave > 0] - 1
            wave = wave[(text[wave] == byte) & ~direct[wave]]
            parts.append(wave)
        bucket = np.concatenate([*parts, own[own_bounds[byte] : own_bounds[byte + 1]]])
        induced[byte] = []
        ordered.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        order = np.argsort(text[before], kind="stable")
        before = before[order]
        firsts = np.flatnonzero(np.diff(text[before], prepend=np.uint8(0))) if len(before) else before
        for a, b in zip(firsts, np.append(firsts[1:], len(before))):
            induced[text[before[a]]].append(before[a:b])
    return np.concatenate(ordered)


def same_as_before(places: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Whether each place shares its first ``length`` bytes (8 or more) with the place before it in the list."""
    same = np.zeros(len(places), bool)
    left = np.arange(1, len(places))
    for offset in [*range(0, length - 8, 8), length - 8]:
        left = left[words[places[left] + offset] == words[places[left - 1] + offset]]
    same[left] = True
    return same
