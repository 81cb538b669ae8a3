"""64-bit hashes of all words of a batch of texts, computed on the Arrow buffers at once.

A word's hash is a polynomial over random codes of its bytes.  With running
sums, every word of the batch costs two look-ups, whatever its length, and no
Python string is made.  Texts are taken in pieces cut at white space, so a very
long one needs no more memory than many short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 18
BASE = 0x9E3779B97F4A7C15

# Byte classes: 0 separates words; a word never spans two classes.
WORDS = np.ones(256, np.uint8)
WORDS[[0x20, *range(0x09, 0x0E)]] = 0
WORDS_AND_MARKS = WORDS.copy()
WORDS_AND_MARKS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2

_random = np.random.default_rng(20240229)
EXACT = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED = EXACT.copy()
FOLDED[0x41:0x5B] = EXACT[0x61:0x7B]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_tables: dict[str, np.ndarray] = {}


def _tables_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _tables or len(_tables["up"]) < n:
        _tables["up"], _tables["down"] = _powers(BASE, n), _powers(pow(BASE, -1, 1 << 64), n)
    return _tables["up"], _tables["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one bound more than texts)."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array, classes: np.ndarray = WORDS, codes: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in text order, and the index of each text's first word (one more than texts)."""
    data, bounds = text_bytes(texts)
    hashes, starts, at = [], [], 0
    while at < len(data):
        size = PIECE
        while True:
            piece = data[at : at + size]
            kind = classes[piece]
            if at + size >= len(data):
                break
            gaps = np.flatnonzero(kind == 0)
            if len(gaps):
                piece, kind = piece[: gaps[-1] + 1], kind[: gaps[-1] + 1]
                break
            size *= 2
        edge = np.ones(len(piece), bool)
        np.not_equal(kind[1:], kind[:-1], out=edge[1:])
        lo, hi = np.searchsorted(bounds, [at, at + len(piece)])
        edge[bounds[lo:hi] - at] = True
        first = np.flatnonzero(edge)
        up, down = _tables_for(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * up[: len(piece)], out=sums[1:])
        found = (sums[np.append(first[1:], len(piece))] - sums[first]) * down[first]
        full = kind[first] != 0
        hashes.append(mix(found[full]))
        starts.append(first[full] + at)
        at += len(piece)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), bounds)
