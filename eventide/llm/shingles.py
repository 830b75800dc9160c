"""Word shingles of whole Arrow batches of texts, as 64-bit hashes.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. All
steps run over the bytes of many texts at once, so cost per text stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK_BYTES = 2 << 20

_random = np.random.default_rng(20_240_501)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.zeros(256, dtype=bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[_GAP] = 0
_PLACE = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(max(n, 1), _STEP, dtype=np.uint64))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (index of first text, bytes, offsets) for runs of whole texts of
    about ``limit`` bytes; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (one more at the end)."""
    low = _LOWER[data]
    gap = _GAP[low]
    head = np.ones(len(low), dtype=bool)
    head[1:] = gap[:-1]
    head[offsets[:-1][offsets[:-1] < len(low)]] = True
    head &= ~gap
    starts = np.flatnonzero(head)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(starts, append=len(low))
    place = np.arange(starts[0], len(low)) - np.repeat(starts, lengths)
    parts = _BYTE[low[starts[0] :]] * _powers(int(lengths.max()))[place]
    return _mixed(np.add.reduceat(parts, starts - starts[0])), np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in text order, repeats included, and where each
    text's shingles begin. A text with fewer words than a shingle has one
    shingle, its whole word sequence; a text without words has none."""
    words, bounds = word_hashes(data, offsets)
    n_words = np.diff(bounds)
    n = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(begins[-1]) + np.repeat(bounds[:-1] - begins[:-1], n)
    end = np.repeat(bounds[1:], n)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    short = bool((n_words < SHINGLE_WORDS).any())
    for j in range(SHINGLE_WORDS):
        part = padded[at + j] * _PLACE[j]
        if short:
            part[at + j >= end] = 0
        total += part
    return _mixed(total), begins


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    ordered = np.sort(hashes)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


class MinHash:
    """``size`` min-wise hash functions over shingle hashes."""

    def __init__(self, size: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.flip = random.integers(0, 2**32, size, dtype=np.uint32)
        self.times = random.integers(0, 2**31, size, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def of_runs(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Signatures, one row for each run of ``hashes``; no run is empty."""
        folded = (hashes >> np.uint64(32)).astype(np.uint32)
        out = np.empty((len(starts), len(self.flip)), dtype=np.uint32)
        for i, (flip, times) in enumerate(zip(self.flip, self.times, strict=True)):
            out[:, i] = np.minimum.reduceat((folded ^ flip) * times, starts)
        return out
