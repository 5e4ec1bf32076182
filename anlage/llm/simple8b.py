"""Simple-8b: several small integers in each 64-bit word.

A word's upper four bits say how many integers share its other 60 bits: 60 of
one bit, down to one of 60 bits. Selector 15 is an escape: its payload is the
place of a larger value in a list of its own. Every ``BLOCK`` integers begin a
new word, and the first word of each block is kept, so all words of all blocks
are coded and decoded together by array operations.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Integers per word by selector; each gets 60 // count bits.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
ESCAPE = 15
_PAD = 60
_U = np.uint64
_LIMITS = np.array([1 << 60 // int(count) for count in COUNTS[1:15]], _U)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, first word of each block, and escaped values, of uint64 ``values``."""
    blocks = -(-len(values) // BLOCK)
    rows = np.zeros((blocks, BLOCK + _PAD), _U)
    flat = np.zeros(blocks * BLOCK, _U)
    flat[: len(values)] = values
    rows[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    cells = np.append(rows.ravel(), np.zeros(_PAD, _U))
    # the selector whose width each integer needs, then the densest one that fits all integers it would hold
    need = (np.searchsorted(_LIMITS, cells, "right") + 1).astype(np.uint8)
    selector, worst, seen = need.clip(14), need.copy(), 1
    for code in range(13, 0, -1):
        for step in range(seen, int(COUNTS[code])):
            np.maximum(worst[:-step], need[step:], out=worst[:-step])
        seen = int(COUNTS[code])
        fits = worst[: len(cells) - _PAD] <= code
        if not fits.any():
            break
        selector[: len(fits)][fits] = code
    # all blocks advance together, a word a step
    ends = np.full(blocks, BLOCK)
    if blocks:
        ends[-1] = len(values) - (blocks - 1) * BLOCK
    active, place = np.arange(blocks), np.zeros(blocks, np.int64)
    starts, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(active):
        here = active * (BLOCK + _PAD) + place
        starts.append(here)
        owners.append(active)
        place = place + COUNTS[selector[here]]
        more = place < ends[active]
        active, place = active[more], place[more]
    start = np.sort(np.concatenate(starts))
    first = np.concatenate([[0], np.cumsum(np.bincount(np.concatenate(owners), minlength=blocks))]).astype(np.int64)
    codes = selector[start]
    words = codes.astype(_U) << _U(60)
    for code in np.unique(codes[codes < ESCAPE]):
        count, which = int(COUNTS[code]), np.flatnonzero(codes == code)
        for step in range(count):
            words[which] |= cells[start[which] + step] << _U(step * (60 // count))
    escaped = np.flatnonzero(codes == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=_U)
    return words, first, cells[start[escaped]]


def decode(words: np.ndarray, first: np.ndarray, escapes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` integers that ``encode`` was given."""
    blocks = len(first) - 1
    codes = (words >> _U(60)).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(COUNTS[codes])])
    block = np.repeat(np.arange(blocks), np.diff(first))
    start = before[:-1] - before[first[:-1]][block] + block * (BLOCK + _PAD)
    cells = np.zeros(blocks * (BLOCK + _PAD), _U)
    payload = words & _U((1 << 60) - 1)
    for code in np.unique(codes):
        count, which = int(COUNTS[code]), np.flatnonzero(codes == code)
        if code == ESCAPE:
            cells[start[which]] = escapes[payload[which].astype(np.int64)]
            continue
        bits = 60 // count
        for step in range(count):
            cells[start[which] + step] = (payload[which] >> _U(step * bits)) & _U((1 << bits) - 1)
    return cells.reshape(blocks, BLOCK + _PAD)[:, :BLOCK].reshape(-1)[:size]
