"""Hashes of the words of many texts at once, with numpy over their UTF-8 bytes.

The texts of an Arrow column lie in one buffer. A word's hash is a polynomial
over a random value per byte, so all words of a slice of texts are hashed by a
few array operations. Slices hold about two megabytes, or one longer text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
SLICE_BYTES = 1 << 21
_ODD = 0x9E3779B97F4A7C15
_STEP = np.uint64(_ODD)
_BACK = np.uint64(pow(_ODD, -1, 1 << 64))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bounds of its texts in the bytes, the bytes) of each slice.

    A null text is an empty one.
    """
    if not len(column):
        return
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


class WordHasher:
    """Hashes words: runs of bytes other than ``breaks``, with A-Z lower-cased."""

    def __init__(self, breaks: bytes = SPACES):
        self.inside = np.ones(256, bool)
        self.inside[list(breaks)] = False
        values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
        self.values = np.where(self.inside, values, np.uint64(0))

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all words, the byte each begins at, and each text's first
        word (with the number of words as a last entry)."""
        global _powers, _inverses
        if len(data) > len(_powers):
            size = max(len(data), SLICE_BYTES)
            _powers = np.multiply.accumulate(np.full(size, _STEP))
            _inverses = np.multiply.accumulate(np.full(size, _BACK))
        inside = self.inside[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = bounds[:-1][bounds[:-1] < len(data)]
        begins[heads] = inside[heads]
        at = np.flatnonzero(begins)
        if not len(at):
            return np.zeros(0, np.uint64), at, np.zeros(len(bounds), np.int64)
        sums = np.add.reduceat(self.values[data] * _powers[: len(data)], at)
        return mix(sums * _inverses[at]), at, np.searchsorted(at, bounds)


def extend(runs: np.ndarray, hashes: np.ndarray, words: int) -> np.ndarray:
    """Hashes of all runs of ``words`` words, from those of one word less; runs
    may reach into the next text."""
    return runs if words == 1 else mix(runs[:-1] * _STEP + hashes[words - 1 :])


def shingles(hashes: np.ndarray, first: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``words`` words, and each text's first run.

    A text with fewer words has one run, of all its words; one without words
    has none.
    """
    counts = np.diff(first)
    end = np.repeat(first[1:], counts)
    at = np.arange(len(hashes))
    whole = (at + words <= end) | (at == np.repeat(first[:-1], counts))
    at, end = at[whole], end[whole]
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    runs = padded[at]
    for step in range(1, words):
        runs = mix(runs * _STEP + np.where(at + step < end, padded[at + step], np.uint64(0)))
    return runs, np.concatenate([[0], np.cumsum(np.where(counts > 0, np.maximum(counts - words + 1, 1), 0))])
