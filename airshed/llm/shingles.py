"""Word shingles of UTF-8 texts as sets of 64-bit hashes, computed with numpy inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from airshed.llm.arrays import GOLDEN, mix

BYTE_CODES = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)
BLOCK = 1 << 21


def _blocks(data: np.ndarray, white: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about ``BLOCK`` bytes that end where no word goes on."""
    low = 0
    while low < len(data):
        high = min(low + BLOCK, len(data))
        if high < len(data):
            ends = offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, high, "right")]
            if len(ends):
                high = int(ends[-1])
            elif len(gaps := np.flatnonzero(white[low:high])) and gaps[-1]:
                high = low + int(gaps[-1])
            else:  # one word fills the block
                rest = np.flatnonzero(white[high:])
                high = min(high + int(rest[0]) if len(rest) else len(data), int(offsets[np.searchsorted(offsets, low, "right")]))
        yield low, high
        low = high


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word with A-Z in lower case, words before each text's end).

    Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
    carriage return.
    """
    white = (data == 32) | ((data >= 9) & (data <= 13))
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, high in _blocks(data, white, offsets):
        part, gap, edge = data[low:high], white[low:high], breaks[low : high + 1]
        inside = ~gap
        first = np.flatnonzero(inside & (np.r_[True, gap[:-1]] | edge[:-1]))
        if not len(first):
            continue
        last = np.flatnonzero(inside & (np.r_[gap[1:], True] | edge[1:]))
        size = last - first + 1
        powers = np.cumprod(np.full(int(size.max()), GOLDEN))
        lower = np.where((part >= 65) & (part <= 90), part + 32, part)[inside]
        at = np.cumsum(size) - size
        place = np.arange(len(lower)) - np.repeat(at, size)
        hashes.append(mix(np.add.reduceat(BYTE_CODES[lower] * powers[place], at) + size.astype(np.uint64)))
        starts.append(first + low)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """Per text its distinct shingles of ``words`` words, sorted; a shorter text is one shingle, one without words none."""
    hashes, bounds = word_hashes(data, offsets)

    def chained(count: int, values: np.ndarray) -> np.ndarray:
        out = np.zeros(max(len(values) - count + 1, 0), np.uint64)
        for k in range(count):
            out = mix(out * GOLDEN + values[k : len(values) - count + 1 + k])
        return out

    every = chained(words, hashes)
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        if high - low >= words:
            yield np.unique(every[low : high - words + 1])
        else:
            yield chained(high - low, hashes[low:high])[:1] if high > low else hashes[:0]
