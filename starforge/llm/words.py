"""Words of many texts at once, as numpy arrays over the bytes of an Arrow batch.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return, so a text splits the same way in every operator.  Words
are known by a 64-bit hash of their bytes.  No array is larger than one block of
texts: :func:`text_blocks` cuts a batch where the block size is reached, and only
a single text longer than that makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
UPPER = np.zeros(256, np.uint8)
UPPER[65:91] = 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible mix, so no two values meet)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[np.uint64, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of an odd base modulo 2**64, kept for the next block."""
    if len(_POWERS.get(base, ())) < n:
        out = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.cumprod(out, dtype=np.uint64)
    return _POWERS[base][:n]


def span_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span [start, stop), equal for equal bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=sums[1:])
    return mixed((sums[stop] - sums[start]) * _powers(_INVERSE, len(data) + 1)[start])


@dataclass
class TextBlock:
    """Consecutive texts of a batch: their bytes, and where each text begins and ends."""

    data: np.ndarray
    offsets: np.ndarray  # one more than texts

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def text_of(self, position: np.ndarray) -> np.ndarray:
        """Number of the text that holds each byte position."""
        return np.searchsorted(self.offsets, position, side="right") - 1

    def spans(self, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and stop of the maximal runs of bytes that are no gap and lie in one text."""
        n = len(self.data)
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        full = ~gap
        before = np.concatenate(([False], full[:-1])) if n else full
        start = np.flatnonzero(full & (~before | edge[:-1]))
        after = np.concatenate((full[1:], [False])) if n else full
        stop = np.flatnonzero(full & (~after | edge[1:])) + 1
        return start, stop


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Blocks of at most ``limit`` bytes (or one text) that together hold every text; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
        to = min(to, len(texts))
        yield TextBlock(raw[ends[at]: ends[to]], ends[at: to + 1] - ends[at])
        at = to


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + UPPER[data]


def words(block: TextBlock, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in text order, and the number of the text it stands in."""
    start, stop = block.spans(SPACE[block.data])
    data = lower_ascii(block.data) if lower else block.data
    return span_hashes(data, start, stop), block.text_of(start)
