"""Vectorised hashing of the words of many texts at once.

Works on the raw UTF-8 bytes of an Arrow text column, so no Python object is
made per word or per text.  Words are maximal runs of bytes that are not
separators; since separators are ASCII, multi-byte characters are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
#: Rows of one chunk fit in this many bits, which sort keys take from a hash.
ROW_BITS = 12
_BASE = 0x9E3779B97F4A7C15 | 1


def byte_classes(separators: bytes) -> np.ndarray:
    """Lookup table that marks the given separator bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(separators)] = True
    return table


WHITE_SPACE = byte_classes(b" \t\n\x0b\f\r")
LINE_FEED = byte_classes(b"\n")


def _letter_values(lower_case: bool) -> np.ndarray:
    """A fixed random 64-bit value per byte; A-Z share those of a-z if asked."""
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
    values = values * np.uint64(2) + np.uint64(1)
    if lower_case:
        values[65:91] = values[97:123]
    return values


_EXACT, _LOWERED = _letter_values(False), _letter_values(True)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd base modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a text column and the offsets of its rows; null rows are empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(bounds: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole rows that hold about ``size`` bytes; a longer row stands alone."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        last = min(last, first + (1 << ROW_BITS) - 1)
        yield first, last
        first = last


def words(
    data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = WHITE_SPACE, lower_case: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word, and each row's range of words.

    ``bounds`` are offsets into ``data``, starting at 0.  Returns
    ``(hashes, starts, ends, word_bounds)`` where row ``i`` owns the words
    ``word_bounds[i]:word_bounds[i + 1]``.
    """
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(bounds), np.int64)
    inside = ~separators[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[0] = edge[n] = True
    edge[bounds] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:n]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:n]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWERED if lower_case else _EXACT)[data] * _powers(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), n)[starts])
    return hashes, starts, ends, np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, word_bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``width`` words, repeats included.

    A row with fewer words, but at least one, has one shingle of them all; a
    row without words has none.  Returns the hashes and the range per row.
    """
    counts = np.diff(word_bounds)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    row = np.repeat(np.arange(len(counts)), sizes)
    at = np.arange(out_bounds[-1]) - out_bounds[row] + word_bounds[row]
    left = word_bounds[row + 1] - at
    out = np.full(len(at), 0x2545F4914F6CDD1D, dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    for k in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + np.where(left > k, padded[at + k], np.uint64(k + 1))
        out ^= out >> np.uint64(32)
    return mix(out), out_bounds


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of each row of a chunk, with the range per row.

    The row number takes the highest bits of one sort key, so the lowest
    ``ROW_BITS`` bits of the 64-bit hashes are given up; 52 bits remain.
    """
    rows, shift = len(bounds) - 1, np.uint64(ROW_BITS)
    row = np.repeat(np.arange(rows, dtype=np.uint64), np.diff(bounds)) << np.uint64(64 - ROW_BITS)
    keys = np.sort(row | (values >> shift))
    keep = np.ones(len(keys), dtype=bool)
    keep[1:] = keys[1:] != keys[:-1]
    keys = keys[keep]
    edges = np.searchsorted(keys, np.arange(rows, dtype=np.uint64) << np.uint64(64 - ROW_BITS))
    return keys << shift, np.append(edges, len(keys)).astype(np.int64)
