"""Whole Arrow columns of text as NumPy arrays of word hashes.

Splitting and hashing millions of short words one by one would dominate every
job that compares documents, so these helpers work on the bytes of many
documents at once. A group of documents is at most about a megabyte of text (a
longer document is a group of its own), which keeps the arrays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F
SPACES = b" \t\n\v\f\r"


class Group(NamedTuple):
    """Neighbouring rows of a text column: their place in it, bytes and byte offsets."""

    first: int
    rows: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The hashes of all words of a group, and how many words each row has."""

    hashes: np.ndarray
    counts: np.ndarray

    def rows(self) -> np.ndarray:
        """The row each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def bounds(self) -> np.ndarray:
        """Where the words of each row begin and end."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def text_groups(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[Group]:
    """Cut a column (NULL reads as empty) into groups of at most `limit` bytes or one row."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Group(first, last - first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@lru_cache(maxsize=None)
def word_bytes(separators: bytes) -> np.ndarray:
    """For each byte, whether it belongs to a word."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


@lru_cache(maxsize=None)
def byte_codes(fold_case: bool) -> np.ndarray:
    """A random 64-bit code for each byte; with `fold_case`, A-Z share the codes of a-z."""
    codes = np.random.default_rng(20).integers(1, 2**64 - 1, 256, np.uint64)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=8)
def powers(base: int, size: int) -> np.ndarray:
    """base**0 ... base**(size - 1), modulo 2**64."""
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_words(group: Group, separators: bytes = SPACES, fold_case: bool = False) -> Words:
    """Hash every word of a group: the longest runs of bytes that are not separators."""
    data, offsets = group.data, group.offsets
    if len(data) == 0:
        return Words(np.empty(0, np.uint64), np.zeros(group.rows, np.int64))
    inside = word_bytes(separators)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    counts = np.diff(np.searchsorted(begins, offsets))
    codes, hashes = byte_codes(fold_case), np.empty(len(begins), np.uint64)
    first = 0
    while first < len(begins):  # in pieces, so that one huge document needs no huge tables
        start = begins[first]
        last = max(first + 1, int(np.searchsorted(ends, start + GROUP_BYTES, "right")))
        size = int(ends[last - 1] - start)
        room = max(GROUP_BYTES, 1 << (size - 1).bit_length())
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[start : start + size]] * powers(BASE, room)[:size], out=sums[1:])
        b, e = begins[first:last] - start, ends[first:last] - start
        hashes[first:last] = (sums[e] - sums[b]) * powers(pow(BASE, -1, 2**64), room)[b]
        first = last
    return Words(mix(hashes), counts)


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every `width` neighbouring words, built from runs of 1, 2, 4, ... words."""
    if len(words) < width:
        return np.empty(0, np.uint64)
    total, done, run, size = None, 0, words, 1
    while True:
        if width & size:
            n = len(words) - done - size + 1
            part = run[done : done + n] * np.uint64(pow(WORD_BASE, done, 2**64))
            total = part if total is None else total[:n] + part
            done += size
        if done == width:
            return mix(total)
        run = run[:-size] + run[size:] * np.uint64(pow(WORD_BASE, size, 2**64))
        size *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class Runs(NamedTuple):
    """Neighbouring phrases of a row that share an anchor; phrase numbers are places in `phrases`."""

    row: np.ndarray
    start: np.ndarray  # word of the row at which the first phrase begins
    anchor: np.ndarray  # hash of the anchor
    shift: np.ndarray  # words from the first phrase's start to the anchor
    begin: np.ndarray  # number of the first phrase
    size: np.ndarray  # number of phrases
    phrases: np.ndarray  # hashes of all phrases, row by row


def anchored_runs(words: Words, phrase: int, gram: int) -> Runs:
    """Winnow the words: pick in every phrase its least gram, the leftmost of equals.

    Equal phrases pick the same gram at the same place, so whatever two
    documents share over `phrase` words or more is found through its anchors,
    of which there are far fewer than phrases.
    """
    hashes, row, bounds = words.hashes, words.rows(), words.bounds()
    n = len(hashes) - phrase + 1
    if n <= 0:
        none = np.empty(0, np.int64)
        return Runs(none, none, np.empty(0, np.uint64), none, none, none, np.empty(0, np.uint64))
    valid = np.flatnonzero(row[:n] == row[phrase - 1 :])
    grams, mask = rolling(hashes, gram), np.uint64((1 << 28) - 1)
    place = np.arange(len(grams), dtype=np.uint64)
    least = sliding_min((grams & ~mask) | (place & mask), phrase - gram + 1)[valid]
    anchor = valid + ((least - valid.astype(np.uint64)) & mask).astype(np.int64)
    new = np.ones(len(valid), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[valid[1:]] != row[valid[:-1]])
    begin = np.flatnonzero(new)
    first, at = valid[begin], anchor[begin]
    size = np.diff(np.append(begin, len(valid)))
    return Runs(row[first], first - bounds[row[first]], grams[at], at - first, begin, size, rolling(hashes, phrase)[valid])
