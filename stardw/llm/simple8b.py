"""Simple-8b: as many small integers as fit in each 64-bit word.

The top four bits of a word select how many values it holds and how wide they
are.  Values are packed in blocks of fixed length that share no word, so all
blocks of an array are packed, and unpacked, side by side with numpy.  A value
over 60 bits is an escape: its word holds an index into a list of full values.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Values in a word and bits of each, by selector.
LAYOUTS = ((1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4), (20, 3), (30, 2), (60, 1))
ESCAPE = 15
_COUNTS = np.array([c for c, _ in LAYOUTS] + [0, 1], np.int64)


def _layouts_that_fit(values: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs the most values from there on."""
    wide = np.searchsorted(np.uint64(1) << np.arange(61, dtype=np.uint64), values, "right").astype(np.uint8)
    widest, span = wide, 1
    out = np.where(wide > 60, ESCAPE, 0).astype(np.uint8)
    for selector, (count, bits) in enumerate(LAYOUTS[1:], 1):
        while span < count:  # widest of the next `span` values; beyond the end nothing counts
            step = min(span, count - span)
            longer = widest.copy()
            np.maximum(widest[:-step], widest[step:], out=longer[:-step])
            widest, span = longer, span + step
        out[widest <= bits] = selector
    return out


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, index of each block's first word, escaped values) of an array of uint64."""
    layout = _layouts_that_fit(values)
    begin = np.arange(0, len(values), BLOCK)
    end = np.minimum(begin + BLOCK, len(values))
    at, block, starts, owners = begin.copy(), np.arange(len(begin)), [], []
    while len(at):
        starts.append(at)
        owners.append(block)
        at = at + _COUNTS[layout[at]]
        more = at < end[block]
        at, block = at[more], block[more]
    if not starts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.sort(np.concatenate(starts))
    last = np.append(first[1:], len(values))
    selector = layout[first]
    words = selector.astype(np.uint64) << np.uint64(60)
    for k, (count, bits) in enumerate(LAYOUTS):
        here = np.flatnonzero(selector == k)
        for j in range(count if len(here) else 0):
            held = here[first[here] + j < last[here]]
            words[held] |= values[first[held] + j] << np.uint64(j * bits)
    escaped = np.flatnonzero(selector == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(first, begin), values[first[escaped]]


def unpack(words: np.ndarray, blocks: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` was given."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(_COUNTS[selector])])
    owner = np.repeat(np.arange(len(blocks)), np.diff(np.append(blocks, len(words))))
    first = before[:-1] - before[blocks][owner] + owner * BLOCK
    out = np.zeros(n, np.uint64)
    end = np.minimum((owner + 1) * BLOCK, n)
    for k, (count, bits) in enumerate(LAYOUTS):
        here = np.flatnonzero(selector == k)
        for j in range(count if len(here) else 0):
            held = here[first[here] + j < end[here]]
            out[first[held] + j] = (words[held] >> np.uint64(j * bits)) & np.uint64((1 << bits) - 1)
    escaped = np.flatnonzero(selector == ESCAPE)
    out[first[escaped]] = escapes[(words[escaped] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out
