"""Whole Arrow text columns as byte arrays: word runs and 64-bit run hashes without Python strings.

Tasks that read millions of words work on the UTF-8 bytes of a batch at once.
A batch is cut into blocks of whole texts, so memory is bounded by the block
size or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

#: White space of ASCII: tab, line feed, vertical tab, form feed, carriage return, space.
ASCII_SPACE = (9, 10, 11, 12, 13, 32)

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)

#: Each byte as it is, but for ASCII capitals, which become small letters.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(*, but: tuple[int, ...] = (), only: tuple[int, ...] | None = None) -> np.ndarray:
    """A table of 256 flags: all bytes except ``but``, or just those in ``only``."""
    table = np.zeros(256, bool) if only is not None else np.ones(256, bool)
    table[list(only if only is not None else but)] = only is not None
    return table


NOT_SPACE = byte_set(but=ASCII_SPACE)


def blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, end row, bytes, offsets); nulls count as empty texts.

    Offsets have one entry more than the block has rows and start at 0.
    """
    parts = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    base = 0
    for part in parts:
        part = part.cast(pa.large_string()).fill_null("")
        n = len(part)
        if n:
            _, ends, data = part.buffers()
            offsets = np.frombuffer(ends, np.int64)[part.offset : part.offset + n + 1]
            raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
            row = 0
            while row < n:
                end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
                yield base + row, base + end, raw[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
                row = end
        base += n


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longest runs of bytes of the set ``inside`` that stay within a text: starts, ends, and runs before each text."""
    flags = np.zeros(len(data) + 1, np.int8)
    flags[:-1] = inside[data]
    change = np.empty(len(flags), bool)
    change[0] = flags[0]
    np.not_equal(flags[1:], flags[:-1], out=change[1:])
    edges = np.flatnonzero(change)
    starts, ends = edges[::2], edges[1::2]
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(flags[cuts] & flags[cuts - 1]).astype(bool)]
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, np.searchsorted(starts, offsets)


def _grow_powers(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, factor in (("_powers", _MULTIPLIER), ("_inverse_powers", pow(_MULTIPLIER, -1, 1 << 64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (one to one)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run; it depends on nothing but those bytes."""
    _grow_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverse_powers[starts] + (ends - starts).astype(np.uint64))


def ngram_hashes(h: np.ndarray, before: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` neighbouring runs of the same text, and how many lie before each text.

    A text with fewer than ``n`` runs has none.
    """
    if n == 1:
        return h, before
    counts = np.maximum(np.diff(before) - (n - 1), 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) + np.repeat(before[:-1] - first[:-1], counts)
    out = h[at]
    for k in range(1, n):
        out = mix(out * np.uint64(_MULTIPLIER) + h[at + k])
    return out, first
