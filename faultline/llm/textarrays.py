"""Text columns as flat byte arrays: words, shingles and fingerprints with NumPy.

Tasks receive Arrow batches; these helpers view the UTF-8 bytes of a batch as
one array and work on all of its documents at once, in runs of whole documents
of about ``CHUNK_BYTES``, so temporary arrays stay small whatever the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * CHUNK_BYTES)
            self.up = _powers(size, _BASE)
            self.down = _powers(size, pow(_BASE, -1, 1 << 64))
        return self.up, self.down


_POWERS = _Powers()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base, and of its inverse, for at least ``n`` places."""
    return _POWERS.of(n)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes as one array and each row's offsets in it; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def chunks(data: np.ndarray, offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``size`` bytes: first row, end row, bytes, offsets."""
    row, last = 0, len(offsets) - 1
    while row < last:
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(last, max(end, row + 1))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and the value each byte adds to a word's hash."""

    inside: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, separators: bytes) -> WordRule:
        """Words are runs of all bytes but ``separators``; A-Z counts as a-z."""
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        folded = np.arange(256)
        folded[65:91] += 32
        value = mix((folded.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
        return cls(inside, value)


#: Words end at blanks: space, tab, line feed, vertical tab, form feed, carriage return.
BLANK_WORDS = WordRule.build(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and any non-ASCII character.
PLAIN_WORDS = WordRule.build(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Words:
    """Words of a run of documents: byte range, hash, and each document's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def per_doc(self) -> np.ndarray:
        return np.diff(self.first)


def words(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """Split every document into words; no word spans two documents."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = rule.inside[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < n)]
    both = cuts[inside[cuts] & inside[cuts + 1]]
    begins[both] = True
    ends[both] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    up, down = _POWERS.of(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(rule.value[data] * up[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def shingles(w: Words, size: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's ``size``-word shingles and each document's offsets.

    A document with fewer words, but not none, has one shingle: all its words.
    """
    count = w.per_doc
    made = np.where(count >= size, count - size + 1, (count > 0).astype(count.dtype))
    offsets = np.concatenate([[0], np.cumsum(made)])
    padded = np.concatenate([w.hash, np.zeros(size, np.uint64)])
    total = len(w.hash)
    joined = np.zeros(total, np.uint64)
    for k in range(size):
        joined = (joined + padded[k:k + total]) * np.uint64(0xA0761D6478BD642F + 2 * k)
        joined ^= joined >> np.uint64(29)
    position = np.arange(offsets[-1]) - np.repeat(offsets[:-1], made) + np.repeat(w.first[:-1], made)
    out = joined[position]
    for doc in np.flatnonzero((count > 0) & (count < size)):
        value = np.uint64(count[doc])
        for h in w.hash[w.first[doc]:w.first[doc + 1]]:
            value = mix(np.array([value ^ h]))[0]
        out[offsets[doc]] = value
    return mix(out), offsets


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    out = []
    for _, _, part, cuts in chunks(*utf8(texts)):
        made, at = shingles(words(part, cuts, BLANK_WORDS), size)
        out += [np.unique(made[a:b]) for a, b in zip(at[:-1], at[1:])]
    return out
