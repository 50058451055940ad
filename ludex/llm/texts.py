"""Whole Arrow batches of texts as byte buffers, with words and fingerprints found by numpy.

A fingerprint of bytes ``b[s:e]`` is ``sum(T[b[i]] * B**(i-s))`` modulo 2**64, bit-mixed.
It comes from one running sum over the buffer, so any number of overlapping spans costs
a few operations each, whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.default_rng(20_240_501)
BYTE_CODES = _RNG.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and its inverse modulo 2**64, for i below ``n`` at least."""
    if len(_powers["up"]) < n:
        size = 1 << (n - 1).bit_length()
        for key, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a fingerprint over all 64."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def running_sums(data: np.ndarray) -> np.ndarray:
    up, _ = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return sums


def span_fingerprints(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the spans, from the ``running_sums`` of their buffer."""
    _, down = powers(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Slice:
    """Some texts of a batch: rows ``first`` to ``last``, their bytes and text offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, limit: int = 500_000) -> Iterator[Slice]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes; null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        lo, hi = offsets[row], offsets[last]
        yield Slice(row, last, data[lo:hi], offsets[row:last + 1] - lo)
        row = last


@dataclass
class Words:
    """White-space separated words: byte spans, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words(part: Slice) -> Words:
    """Words ``[^\\x20\\x09-\\x0D]+`` of every text; no word crosses a text's end."""
    solid = ~SPACE[part.data]
    begins, closes = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    edges = part.offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(solid))]
    begins[edges] = solid[edges]
    closes[edges - 1] = solid[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return Words(starts, ends, np.searchsorted(starts, part.offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of every run of ``size`` neighbouring words, from the words' fingerprints."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, factor = np.zeros(n, np.uint64), 1
    for i in range(size):
        total += hashes[i:i + n] * np.uint64(factor)
        factor = factor * BASE % 2**64
    return mixed(total)
