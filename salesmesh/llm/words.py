"""Word hashes of whole Arrow text columns, computed without making Python strings.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Hashing works on the UTF-8 bytes: a prefix sum of
``byte code * p**position`` gives every word's polynomial hash as a difference
of two sums, since an odd ``p`` can be inverted modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at once, which bounds the memory of the 64-bit sums.
SEGMENT_BYTES = 1 << 17
#: Text bytes whose words are handed out together (one longer text comes alone).
SLICE_BYTES = 8 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (the splitmix64 finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@cache
def _codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if lower:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


@cache
def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        steps = np.full(count, b, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def _segment_hashes(data: np.ndarray, breaks: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the words of ``data``; a text begins at each of ``breaks``."""
    word = _IS_WORD[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    first[breaks] = word[breaks]
    ends = breaks[breaks > 0] - 1
    last[ends] = word[ends]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last)
    size = 1 << max(len(data) - 1, SEGMENT_BYTES - 1).bit_length()
    power, inverse = powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_codes(lower)[data] * power[: len(data)], out=sums[1:])
    return starts, mix((sums[stops + 1] - sums[starts]) * inverse[starts])


def text_slices(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bounds, hashes)`` for consecutive rows of a text column.

    The words of row ``first + k`` are ``hashes[bounds[k]:bounds[k + 1]]``.
    NULL texts have no words.  ``lower`` folds the letters A-Z.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        upto = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, side="right")) - 1)
        upto = min(upto, len(texts))
        lo, hi = int(at[row]), int(at[upto])
        starts, hashes = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
        pos = lo
        while pos < hi:
            end = min(pos + SEGMENT_BYTES, hi)
            while end < hi and _IS_WORD[data[end]]:  # a word is never cut
                gap = np.flatnonzero(~_IS_WORD[data[end : min(end + 4096, hi)]])
                end = end + int(gap[0]) if len(gap) else min(end + 4096, hi)
            inside = at[np.searchsorted(at, pos) : np.searchsorted(at, end)] - pos
            s, h = _segment_hashes(data[pos:end], inside, lower)
            starts.append(s + pos)
            hashes.append(h)
            pos = end
        bounds = np.searchsorted(np.concatenate(starts), at[row : upto + 1])
        yield row, bounds, np.concatenate(hashes)
        row = upto
