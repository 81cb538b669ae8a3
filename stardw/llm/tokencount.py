"""Token counts of texts without their token ids.

A byte-level tokenizer cuts a text into words (pre-tokens) and each word into
pieces, whatever stands around it.  So every distinct word is cut into pieces
once for the whole corpus, and a text's count is the sum over its words of
pieces times occurrences.

Texts are taken in blocks of bounded size.  A block keeps how often each text
has each of the block's words, as packed numbers; only its distinct words move,
are counted once, and come back as one number each.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stardw.llm.storage import saved, small_batches

#: Bytes of text in a block; a longer text is a block of its own.
BLOCK = 20 << 20
#: Letters of a long text that are cut into words at a time.
PART = 1 << 20

# How byte-level tokenizers cut texts into words.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_BETWEEN_WORDS = regex.compile(r"\S(?= \S)")


class WordCutter:
    """Counts of a text's words, as the tokenizer cuts it."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        if spec["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("only byte-level tokenizers that leave texts as they are can be counted word by word")
        self.added = [t["content"] for t in spec["added_tokens"]]
        # Cutting needs no vocabulary, which takes most of a tokenizer's memory.
        spec["added_tokens"], spec["model"]["vocab"], spec["model"]["merges"] = [], {}, []
        self.tokenizer = Tokenizer.from_str(json.dumps(spec))
        self.between = re.compile("|".join(map(re.escape, self.added)) or r"(?!)")
        self.letters: set[str] = set()  # met before, and known to both libraries

    def _cut(self, text: str) -> list[str]:
        if not text.isascii():
            new = set(text) - self.letters
            if any(unicodedata.category(x) == "Cn" for x in new):  # the libraries' Unicode versions may differ on these
                return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            self.letters |= new
        return _WORDS.findall(text)

    def __call__(self, text: str) -> tuple[Counter[str], int]:
        """How often each word occurs, and the number of added tokens such as an end-of-text mark."""
        found: Counter[str] = Counter()
        marked = any(x in text for x in self.added)
        between = self.between.split(text) if marked else [text]
        for stretch in between:
            at = 0
            while at < len(stretch):
                gap = _BETWEEN_WORDS.search(stretch, at + PART) if len(stretch) - at > PART else None
                upto = gap.end() if gap else len(stretch)
                found.update(self._cut(stretch[at:upto]))
                at = upto
        return found, len(between) - 1


def task_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer for a Spark task, which works in the task's own thread.

    By default the library starts a thread per core in every Python process, and
    each of them keeps memory.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(tokenizer_json)


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.astype("<i4").tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * int(n), "zstd", asbytes=True), "<i4")


_BLOCKS = "block long, ids array<long>, n_bytes array<long>, added array<long>, kinds array<long>, place binary, times binary, words array<string>"


def _pair(high: Column, low: Column) -> Column:
    return F.shiftleft(high.cast("long"), 32).bitwiseOR(low.cast("long"))


class _Block:
    """Word frequencies of some texts; a word's place is the order in which the block met it."""

    def __init__(self, number: int) -> None:
        self.number = number
        self.rows: list[tuple[int | None, int, int, int]] = []
        self.entries: list[np.ndarray] = []
        self.place: defaultdict[str, int] = defaultdict()
        self.place.default_factory = self.place.__len__
        self.size = 0

    def add(self, number: int | None, n_bytes: int, words: Counter[str], added: int) -> None:
        places = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
        self.entries.append(np.sort(places << 32 | np.fromiter(words.values(), np.int64, len(words))))
        self.rows.append((number, n_bytes, added, len(words)))
        self.size += n_bytes

    def row(self) -> pa.RecordBatch:
        entries = np.concatenate(self.entries)
        steps = _packed(np.diff(entries >> 32, prepend=0))  # ascending within a text, so mostly small
        columns = [[self.number], *([list(x)] for x in zip(*self.rows, strict=True)), [steps], [_packed(entries & 0xFFFFFFFF)], [list(self.place)]]
        long = pa.list_(pa.int64())
        types = [pa.int64(), long, long, long, long, pa.binary(), pa.binary(), pa.list_(pa.string())]
        names = ["block", "ids", "n_bytes", "added", "kinds", "place", "times", "words"]
        return pa.record_batch([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names=names)


def token_counts(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, n_bytes, n_tokens) per row of ``docs``: UTF-8 bytes and tokens of its whole text.

    ``tokenizer_json`` is the content of a byte-level tokenizer's file.  Tokens
    are those of its default encoding without added begin or end marks; marks
    that stand in a text count as one token each.  Null texts count as empty,
    empty ones have no tokens, and repeated rows or ids are counted each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    cutter = docs.sparkSession.sparkContext.broadcast(WordCutter(tokenizer_json))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 11  # a task has fewer than 2,048 blocks
        words_of, block = cutter.value, _Block(first)
        for batch in small_batches(batches, 1, 1 << 20):
            for number, text, size in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if block.rows and block.size + size > BLOCK:
                    yield block.row()
                    block = _Block(block.number + 1)
                block.add(number, size, *words_of(text))
        if block.rows:
            yield block.row()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = task_tokenizer(shared.value)
        for batch in small_batches(batches, 0, 1 << 18):  # the library keeps far more than the ids of each word
            found = tokenizer.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
            pieces = pa.array([len(x.ids) for x in found], pa.int64())
            yield pa.record_batch([pieces, batch.column(1)], names=["pieces", "places"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, n_bytes, added, kinds, counts = (batch.column(c).slice(i, 1).flatten() for c in ("ids", "n_bytes", "added", "kinds", "counts"))
                place, times, n_words = (batch.column(c)[i].as_py() for c in ("place", "times", "n_words"))
                bounds = np.concatenate([[0], np.cumsum(kinds.to_numpy())])
                pieces = np.zeros(n_words, np.int64)
                pieces[counts.to_numpy() >> 32] = counts.to_numpy() & 0xFFFFFFFF
                each = pieces[np.cumsum(_unpacked(place, bounds[-1]), dtype=np.int32)] * _unpacked(times, bounds[-1])
                sums = np.concatenate([[0], np.cumsum(each)])[bounds]
                yield pa.record_batch([ids, n_bytes, pa.array(np.diff(sums) + added.to_numpy())], names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit("")).alias("text")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), text).withColumn("size", F.octet_length("text").cast("long"))
    blocks = saved(texts.mapInArrow(cut, _BLOCKS), "word_frequencies")
    # A word's places, one per block at most, and its pieces there travel as pairs of 32-bit numbers in one.
    words = blocks.select("block", F.posexplode("words").alias("place", "word"))
    distinct = words.groupBy("word").agg(F.collect_list(_pair(F.col("block"), F.col("place"))).alias("places"))
    pieces = distinct.mapInArrow(count, "pieces long, places array<long>").select("pieces", F.explode("places").alias("at"))
    counts = F.collect_list(_pair(F.col("at").bitwiseAND(0xFFFFFFFF), F.col("pieces"))).alias("counts")
    back = pieces.groupBy(F.shiftright("at", 32).alias("block")).agg(counts)
    frequencies = blocks.select("block", "ids", "n_bytes", "added", "kinds", "place", "times", F.size("words").alias("n_words"))
    return frequencies.join(back, "block", "left").mapInArrow(total, "id long, n_bytes long, n_tokens long")
