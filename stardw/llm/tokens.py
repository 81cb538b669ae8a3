"""Tokenised texts in binary files of word-aligned codes, in the order of their ids.

Texts are range-partitioned by id, and each task tokenises its range and writes
one file.  A file is a run of chunks, each with its documents' ids and lengths,
its block index, and its token ids in Simple-8b words; a footer lists where the
chunks begin.  Tasks report their files in a manifest, so a file left by a lost
attempt is never read, and the running total of tokens needs one row per file.
"""

from __future__ import annotations

import re
import struct
import unicodedata
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from stardw.llm.simple8b import pack, unpack
from stardw.llm.storage import new_folder, open_folder, saved, small_batches

MAGIC = b"S8BTOK01"
_HEADER = struct.Struct("<5q")  # documents, ids, blocks, words, escapes
_FOOTER = struct.Struct("<q8s")  # chunks

#: Split words whose ids a task keeps, at most.
KEPT_WORDS = 900_000
_SIMPLE = re.compile(r"([^\W\d_]+)([,.;:!?]*)")
_CONTROL_SPACES = r"[\x1c-\x1f]"  # white space when words are split, but not to the tokenizer


#: Byte-level vocabularies write bytes that don't print as the letters from U+0100 on, in order.
_UNPRINTED = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b)]
_BYTE_LETTERS = {b: 0x100 + k for k, b in enumerate(_UNPRINTED)}


def _normal(word: str) -> str:
    """The word composed and in lower case, letter by letter."""
    composed = word if word.isascii() else unicodedata.normalize("NFC", word)
    # Only a sigma's lower case depends on the letters around it.
    return "".join(map(str.lower, composed)) if "\u03a3" in composed else composed.lower()


class WordTokenizer:
    """Token ids of whole texts by a byte-level tokenizer for lower-case words that drops white space.

    Ids of each distinct word are kept and reused, because tokenising is many
    times slower than looking up.  ``json`` is the tokenizer's file content.
    """

    def __init__(self, json: str) -> None:
        self.tokenizer = Tokenizer.from_str(json)
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {"": 0}  # stands before and behind outer white space; has no ids
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0
        self.start, self.size = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        cut = []
        for w in words:
            m = None if w.isalpha() else _SIMPLE.fullmatch(w)
            letters, marks = m.groups() if m else (w, "")
            normal = _normal(letters) if m or w.isalpha() else ""
            # a word that ends in a combining mark is one piece with the punctuation behind it
            cut.append((normal, marks, True) if normal.isalpha() else (w, "", False))
        parts: dict[str, list[int]] = {}
        tokenize = self.tokenizer.model.tokenize  # a normal word of letters is one piece
        for x in {a for a, _, plain in cut if plain}:
            k = self.place.get(x)
            if k is None:
                parts[x] = [t.id for t in tokenize(x if x.isascii() else x.encode().decode("latin-1").translate(_BYTE_LETTERS))]
            else:
                parts[x] = self.ids[self.start[k] : self.start[k] + self.size[k]].tolist()
        rest = list({x for a, b, plain in cut for x in (b if plain else a,) if x})
        parts.update(zip(rest, self._encode(rest), strict=True))
        found = [parts[a] + parts[b] if b else parts[a] for a, b, _ in cut]
        flat = np.fromiter(chain.from_iterable(found), np.uint32)
        known = len(self.place)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while known + len(words) > len(self.size):
            self.start, self.size = (np.concatenate([x, np.zeros_like(x)]) for x in (self.start, self.size))
        self.ids[self.used : self.used + len(flat)] = flat
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.size[known : known + len(words)] = sizes
        self.start[known : known + len(words)] = self.used + np.cumsum(sizes) - sizes
        self.used += len(flat)
        self.place.update(zip(words, range(known, known + len(words)), strict=True))

    def __call__(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, ``end`` after each, and the number of each text's ids."""
        if len(self.place) > KEPT_WORDS:
            self.clear()
        texts = pc.fill_null(texts, "")
        is_whole = pc.match_substring_regex(texts, _CONTROL_SPACES)
        split = pc.utf8_split_whitespace(pc.if_else(is_whole, "", texts))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # many times faster than to_pylist
        new = [w for w in distinct if w not in self.place]
        if new:
            self._learn(new)
        places = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))
        which = places[words.indices.to_numpy()]
        sizes = self.size[which]
        ends = np.cumsum(sizes)
        flat = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[which] - ends + sizes, sizes)]
        cuts = np.concatenate([[0], ends])[np.cumsum([0, *pc.list_value_length(split).to_numpy()])]
        counts = np.diff(cuts)
        whole = np.flatnonzero(is_whole.to_numpy(zero_copy_only=False))
        if len(whole):
            found = self._encode(texts.take(pa.array(whole)).to_pylist())
            counts[whole] = [len(x) for x in found]
            flat = np.insert(flat, np.repeat(cuts[whole], counts[whole]), np.fromiter(chain.from_iterable(found), np.uint32))
        counts += 1
        ids = np.full(len(flat) + len(texts), end, np.uint32)
        inside = np.ones(len(ids), bool)
        inside[np.cumsum(counts) - 1] = False
        ids[inside] = flat
        return ids, counts


_tokenizers: dict[int, WordTokenizer] = {}


def tokenizer_of(json: str) -> WordTokenizer:
    """The tokenizer of this Python process for a file content, with the words it has met."""
    kind = zlib.crc32(json.encode())
    if kind not in _tokenizers:
        _tokenizers[kind] = WordTokenizer(json)
    return _tokenizers[kind]


def _chunk(ids: np.ndarray, doc_ids: pa.Array, counts: np.ndarray) -> bytes:
    words, blocks, escapes = pack(ids.astype(np.uint64))
    head = _HEADER.pack(len(counts), len(ids), len(blocks), len(words), len(escapes))
    known = doc_ids.is_valid().to_numpy(zero_copy_only=False).astype(np.int64)
    numbers = doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    return b"".join([head, *(x.tobytes() for x in (known, numbers, counts, blocks.astype(np.int64), words, escapes))])


def _write_part(batches: Iterator[pa.RecordBatch], encode: WordTokenizer, end: int, folder: str) -> pa.RecordBatch:
    """Write one task's texts to a file of its own; its row of the manifest."""
    part = TaskContext.get().partitionId()
    files, base = open_folder(folder)
    files.create_dir(base, recursive=True)
    name, offsets, at, n_docs, n_ids = f"part-{part:06d}-{uuid.uuid4().hex}.tokens", [], len(MAGIC), 0, 0
    with files.open_output_stream(f"{base}/{name}", compression=None) as out:
        out.write(MAGIC)
        for batch in small_batches(batches, 1):
            ids, counts = encode(batch.column(1), end)
            data = _chunk(ids, batch.column(0), counts)
            out.write(data)
            offsets.append(at)
            at, n_docs, n_ids = at + len(data), n_docs + len(batch), n_ids + len(ids)
        out.write(np.array(offsets, np.int64).tobytes() + _FOOTER.pack(len(offsets), MAGIC))
    return pa.record_batch([pa.array([part]), pa.array([name]), pa.array([n_docs]), pa.array([n_ids])], names=["part", "file", "n_docs", "n_ids"])


def write_token_files(
    docs: DataFrame, tokenizer_json: str, end: int, folder: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Write the token ids of all texts below ``folder`` and return the manifest.

    The manifest has a row (part, file, n_docs, n_ids, start) per file; parts
    follow the order of ids, null ids first and equal ids by a hash of their
    text.  ``start`` is the number of token ids in the files before.  Each
    text's ids are followed by ``end``; null texts count as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _write_part(batches, tokenizer_of(shared.value), end, folder)

    order = [F.asc_nulls_first("id"), F.xxhash64("text").asc()]
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    manifest = saved(ranged.mapInArrow(run, "part long, file string, n_docs long, n_ids long"), "token_files").where("n_docs > 0")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def read_chunks(folder: str, name: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(document ids, ids per document, token ids) of each chunk of a file."""
    files, base = open_folder(folder)
    with files.open_input_file(f"{base}/{name}") as source:
        source.seek(source.size() - _FOOTER.size)
        chunks, magic = _FOOTER.unpack(source.read())
        if magic != MAGIC:
            raise ValueError(f"{name} is not a token file")
        source.seek(source.size() - _FOOTER.size - 8 * chunks)
        for offset in np.frombuffer(source.read(8 * chunks), np.int64):
            source.seek(int(offset))
            n_docs, n_ids, n_blocks, n_words, n_escapes = _HEADER.unpack(source.read(_HEADER.size))
            known, numbers, counts, blocks = (np.frombuffer(source.read(8 * n), np.int64) for n in (n_docs, n_docs, n_docs, n_blocks))
            words, escapes = (np.frombuffer(source.read(8 * n), np.uint64) for n in (n_words, n_escapes))
            yield pa.array(numbers, mask=known == 0), counts, unpack(words, blocks, escapes, n_ids).astype(np.uint32)


def token_summary(manifest: DataFrame, folder: str) -> DataFrame:
    """One row (doc_id, start, n_tokens, ids_crc32, file) per document, read back from the files.

    ``start`` counts the token ids of all documents before it and ``ids_crc32``
    is the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                for doc_ids, counts, ids in read_chunks(folder, row["file"]):
                    ends = np.cumsum(counts)
                    raw = memoryview(ids.astype("<u4").tobytes())
                    sums = [zlib.crc32(raw[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                    columns = [doc_ids, pa.array(start + ends - counts), pa.array(counts), pa.array(sums, pa.int64()), pa.array([row["file"]] * len(counts))]
                    yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids_crc32", "file"])
                    start += len(ids)

    tasks = max(1, manifest.count())
    return manifest.repartition(tasks).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long, file string")


def tokenized(docs: DataFrame, tokenizer_path: str, end: int = 1) -> DataFrame:
    """Write ``docs`` (doc_id, text) as token files to a new shared folder and summarise them from there."""
    with open(tokenizer_path, encoding="utf-8") as source:
        json = source.read()
    folder = new_folder(docs.sparkSession, "tokens")
    return token_summary(write_token_files(docs, json, end, folder), folder)
