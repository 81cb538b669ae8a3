"""Benchmark passages in documents, found by exact pieces and checked by edit distance.

An item with an error budget of k edits is cut into k + 1 pieces.  Wherever the
item occurs with at most k edits, one piece must occur unchanged (the
pigeonhole principle).  One automaton finds all pieces of all items in a single
pass over a text, and around each hit Myers' bit-parallel algorithm computes
the least number of edits between the item and any part of the text.

Texts and items are compared as lower-case words joined by single spaces, so
marks, line breaks and case don't count.  Lengths and edits are in bytes of
UTF-8.  Benchmark items are taken in blocks of bounded size, each searched in
one pass over the documents, which never move between tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stardw.llm.storage import small_batches
from stardw.llm.wordhash import text_bytes

#: Characters of benchmark items that one pass searches for; a longer item is a block of its own.
BLOCK_CHARS = 2_000_000

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def normal_texts(texts: pa.Array) -> list[str]:
    """Each text as " word word ... ", one character per byte; a text without words is one space."""
    data, bounds = text_bytes(pc.utf8_lower(texts))
    plain = _PLAIN[data]
    keep = plain != 0x20
    keep[:-1] |= plain[1:] != 0x20  # of a run of spaces the last one stays
    keep[bounds[1:-1][(bounds[1:-1] > 0)] - 1] = plain[bounds[1:-1][(bounds[1:-1] > 0)] - 1] != 0x20
    cuts = np.concatenate([[0], np.cumsum(keep)])[bounds]
    kept = plain[keep].tobytes().decode("latin-1")
    return [f" {kept[a:b].strip(' ')} " if b > a else " " for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


def least_edits(item_bits: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """The fewest edits between the item and any part of ``text``, and where that part ends.

    ``item_bits`` has, per character, the bits of its positions in the item.
    """
    ones, top = (1 << length) - 1, 1 << (length - 1)
    plus, minus, score = ones, 0, length
    best, end = length, 0
    for i, c in enumerate(text, 1):
        equal = item_bits.get(c, 0)
        vertical = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | (ones & ~(across | plus)), plus & across
        if up & top:
            score += 1
        elif down & top:
            score -= 1
        up, down = (up << 1) & ones, (down << 1) & ones
        plus, minus = down | (ones & ~(vertical | up)), up & vertical
        if score < best:
            best, end = score, i
    return best, end


class Matcher:
    """Finds items, given as (id, normal text), with at most ``error_share`` edits per character."""

    def __init__(self, items: list[tuple[int, str]], error_share: float) -> None:
        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for item_id, text in items:
            if not text.strip():
                continue
            budget = int(error_share * len(text))
            bits: dict[str, int] = defaultdict(int)
            for i, c in enumerate(text):
                bits[c] |= 1 << i
            cuts = [len(text) * j // (budget + 1) for j in range(budget + 2)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                pieces[text[a:b]].append((len(self.items), b))
            self.items.append((item_id, len(text), budget, dict(bits)))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()
        self.empty = not pieces

    def __call__(self, text: str) -> list[tuple[int, int]]:
        """(item id, edits) of each item that ``text`` has."""
        if self.empty:
            return []
        begins = defaultdict(set)
        for end, places in self.automaton.iter(text):
            for item, offset in places:
                begins[item].add(end + 1 - offset)
        found = []
        for item, starts in begins.items():
            item_id, length, budget, bits = self.items[item]
            best, low, high = budget + 1, None, None
            for start in [*sorted(starts), None]:
                if low is not None and (start is None or start > high + budget):
                    best = min(best, least_edits(bits, length, text[max(0, low - budget) : high + length + budget])[0])
                    low = None
                    if best == 0:
                        break
                if start is not None:
                    low, high = (start if low is None else low), start
            if best <= budget:
                found.append((item_id, best))
        return found


def _blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[int, str]]]:
    block, chars = [], 0
    for row in items.select(F.col(id_column).cast("long").alias("i"), F.col(text_column).alias("t")).where("t IS NOT NULL").toLocalIterator():
        text = normal_texts(pa.array([row.t]))[0]
        if block and chars + len(text) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append((row.i, text))
        chars += len(text)
    if block:
        yield block


def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_share: float = 0.08,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row (doc_id, item_id, edits) for each document and benchmark item that occurs in it.

    Null and empty texts and items match nothing.  Repeated documents and
    repeated items are reported each.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], "doc_id long, item_id long, edits long")
    narrow = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    for block in _blocks(benchmark, item_column, item_text_column):
        items = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            match = Matcher(items.value, error_share)
            for batch in small_batches(batches, 1):
                ids = batch.column(0).to_pylist()
                rows = [(i, *hit) for i, text in zip(ids, normal_texts(batch.column(1)), strict=True) for hit in match(text)]
                columns = zip(*rows, strict=True) if rows else ([], [], [])
                yield pa.record_batch([pa.array(x, pa.int64()) for x in columns], names=["doc_id", "item_id", "edits"])

        found = found.union(narrow.mapInArrow(run, "doc_id long, item_id long, edits long"))
    return found


def without_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_share: float = 0.08,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs`` that have no benchmark item, with their columns."""
    schema, place = docs.schema, docs.columns.index(text_column)
    for block in _blocks(benchmark, item_column, item_text_column):
        items = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            match = Matcher(items.value, error_share)
            for batch in small_batches(batches, place):
                clean = [not match(text) for text in normal_texts(batch.column(place))]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, schema)
    return docs
