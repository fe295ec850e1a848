"""Words and word n-grams of Arrow text columns, hashed with numpy.

A text column is handled as one byte buffer: word boundaries, word hashes and n-gram
hashes are each a few array operations over all rows of a block. Separators are ASCII
bytes, so cutting at bytes equals cutting at characters in UTF-8. Nulls and empty texts
have no words. Hashes are 64 bits wide; equal words or n-grams always hash alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20  # text handled at a time; a longer single text is one block
HASH_BYTES = 1 << 20

_BYTES = np.arange(256)
_SPACES = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))

# Which bytes belong to words: all but ASCII white space; or letters, digits and non-ASCII.
SPACED = ~_SPACES
ALPHANUMERIC = (
    ((_BYTES >= ord("0")) & (_BYTES <= ord("9")))
    | _UPPER
    | ((_BYTES >= ord("a")) & (_BYTES <= ord("z")))
    | (_BYTES >= 0x80)
)

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = np.where(_UPPER, _CODES[np.minimum(_BYTES + 32, 255)], _CODES)


class Words(NamedTuple):
    """Words of a block of rows: row ``r`` has the words ``bounds[r]`` to ``bounds[r + 1]``."""

    starts: np.ndarray  # byte offsets into the block
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * _STEP
    values = (values ^ (values >> np.uint64(29))) * _STEP
    return values ^ (values >> np.uint64(32))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks: the first row's index, the bytes, and row offsets into them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Find and hash the words of a block; ``lower`` ignores the case of A-Z."""
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    codes = _LOWER_CODES if lower else _CODES
    return Words(starts, ends, _hash_spans(data, starts, ends, codes), np.searchsorted(starts, offsets))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base & (2**64 - 1), np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_BASE, HASH_BYTES), _powers(pow(_BASE, -1, 2**64), HASH_BYTES)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte span, from differences of one running sum."""
    out = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        origin = starts[k]
        stop = max(int(np.searchsorted(ends, origin + HASH_BYTES, "right")), k + 1)
        size = int(ends[stop - 1] - origin)
        up, down = (_UP, _DOWN) if size <= HASH_BYTES else (_powers(_BASE, size), _DOWN)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[origin : origin + size]] * up[:size], out=sums[1:])
        a, b = starts[k:stop] - origin, ends[k:stop] - origin
        out[k:stop] = (sums[b] - sums[a]) * down[a]
        k = stop
    return mix(out)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` consecutive words from each position on (``n - 1`` fewer than words)."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for k in range(1, n):
        out *= _STEP
        out += hashes[k : k + count]
    return mix(out + np.uint64(n))


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct ``n``-word shingles of one text; a shorter text is one shingle as a whole."""
    return np.unique(ngrams(hashes, min(n, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)


class Lookup:
    """Sorted hashes behind a table of their leading bits, which turns most others away."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.leading = np.zeros(1 << 20, bool)
        self.leading[self.hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known hashes, and their places in the sorted list."""
        at = np.flatnonzero(self.leading[hashes >> np.uint64(44)])
        place = np.searchsorted(self.hashes, hashes[at])
        known = self.hashes[np.minimum(place, len(self.hashes) - 1)] == hashes[at] if len(self.hashes) else np.zeros(0, bool)
        return at[known], place[known]
