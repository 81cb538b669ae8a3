"""Toxicity of texts by two Kneser-Ney models of words, letter by letter.

One model is learnt from texts labelled toxic and one from ordinary texts.  Each
predicts a word's next letter from the letters before it, by absolute discounting:
``DISCOUNT`` texts are taken off every count, and what is taken off is spread by the
counts of both classes together.  So a beginning that few texts have is equally
likely under both models, and a rare form of a known insult is told by its stem.

A word's evidence is the difference of its log-likelihoods.  A text's is that of its
``TELLING`` most toxic words, added up and divided by the logarithm of how many words
it has: among more ordinary words the highest differences are higher by chance.
What the evidence means as a probability is learnt on texts that a first pair of
models, from the other half of the labels, has not seen.

Beginnings are counted under 64-bit hashes in a Spark table that grows with the
labelled texts; only those that more than ``DISCOUNT`` texts have go to the tasks.
"""

from __future__ import annotations

import heapq
import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stardw.llm.storage import saved, small_batches
from stardw.llm.wordhash import BASE, EXACT, mix

DISCOUNT = 2
TELLING = 4
#: Labelled texts that the models learn from, at most.
LABELLED_ROWS = 100_000
#: Scored words that a task keeps, at most.
KEPT_WORDS = 500_000
_COUNTS = ["toxic_0", "plain_0", "toxic_1", "plain_1"]  # by half of the labelled texts
_LONGEST = 64  # letters of an expression; longer runs are taken in parts


def expressions(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, without marks around them."""
    out = set()
    for word in set((text or "").lower().split()):
        word = word.strip(string.punctuation)
        if len(word) <= _LONGEST:
            out.add(word)
        else:
            out.update(word[i : i + _LONGEST] for i in range(0, len(word), _LONGEST))
    out.discard("")
    return out


def _beginnings(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all beginnings of each word and of what stands before their last letter, and the number of each word's.

    A letter is a byte of UTF-8; the whole word ends with a mark that is a letter too.
    """
    data = [f"{w}$".encode() for w in words]
    codes = EXACT[np.frombuffer(b"".join(data), np.uint8)]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(place.max(initial=0) + 1, BASE, np.uint64), dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(codes * powers[place], dtype=np.uint64))
    own = mix(sums[1:] - np.repeat(sums[starts], sizes)).view(np.int64)
    before = np.append(0, own[:-1])
    before[starts] = 0
    return own, before, sizes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, texts by class and half) from (text, class and half)."""

    def rows() -> pa.RecordBatch:
        table = np.array(list(found.values()), np.int64).reshape(-1, 4)
        return pa.record_batch([pa.array(found, pa.string()), *(pa.array(table[:, k]) for k in range(4))], names=["word", *_COUNTS])

    found: dict[str, list[int]] = {}
    for batch in small_batches(batches, 0):
        for text, which in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for word in expressions(text):
                if word not in found:
                    found[word] = [0, 0, 0, 0]
                found[word][which] += 1
        if len(found) > KEPT_WORDS:
            yield rows()
            found.clear()
    yield rows()


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(beginning, context, counts) of all beginnings of (word, counts)."""
    for batch in small_batches(batches, 0, 1 << 19):
        own, before, letters = _beginnings(batch.column(0).to_pylist())
        keys, first, inverse = np.unique(own, return_index=True, return_inverse=True)
        counts = [np.repeat(batch.column(1 + k).to_numpy(), letters) for k in range(4)]
        sums = [pa.array(np.bincount(inverse, x, len(keys)).astype(np.int64)) for x in counts]
        yield pa.record_batch([pa.array(keys), pa.array(before[first]), *sums], names=["beginning", "context", *_COUNTS])


class WordModel:
    """Evidence of texts, from (beginning, own, rest): log ratios of a beginning's last letter, and of a rare letter after it."""

    def __init__(self, table: pa.Table) -> None:
        keys, own, rest = (table.column(c).to_numpy() for c in ("beginning", "own", "rest"))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.own, self.rest = (np.append(x[order], np.float32(0)) for x in (own, rest))
        self.known: dict[str, float] = {}

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, keys)
        return at, self.keys[at] == keys

    def _learn(self, words: list[str]) -> None:
        own, before, letters = _beginnings(words)
        (at, there), (context, known) = self._find(own), self._find(before)
        ratios = np.where(there, self.own[at], np.where(known, self.rest[context], 0))
        self.known.update(zip(words, np.add.reduceat(ratios, np.cumsum(letters) - letters).tolist(), strict=True))

    def __call__(self, text: str | None) -> float:
        """The evidence of a text; 0 for one without words."""
        words = expressions(text)
        new = [w for w in words if w not in self.known]
        if new:
            if len(self.known) > KEPT_WORDS:
                self.known.clear()
                new = list(words)
            self._learn(new)
        return sum(heapq.nlargest(TELLING, map(self.known.__getitem__, words))) / math.log(10 + len(words))


def _word_model(counts: DataFrame, toxic: Column, plain: Column) -> WordModel:
    """The models learnt from the given counts of each beginning."""
    counts = counts.select("beginning", "context", toxic.alias("toxic"), plain.alias("plain"))
    sums = [F.sum(c).alias(f"all_{c}") for c in ("toxic", "plain")]
    taken = [F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"taken_{c}") for c in ("toxic", "plain")]
    contexts = counts.groupBy(F.col("context").alias("key")).agg(*sums, *taken)
    rest = {c: F.when(F.col(f"all_{c}") > 0, F.col(f"taken_{c}") / F.col(f"all_{c}")).otherwise(1.0) for c in ("toxic", "plain")}
    contexts = contexts.select("key", "all_toxic", "all_plain", rest["toxic"].alias("rest_toxic"), rest["plain"].alias("rest_plain"))
    both = (F.col("toxic") + F.col("plain")) / (F.col("all_toxic") + F.col("all_plain"))

    def chance(c: str) -> Column:
        kept = F.greatest(F.col(c) - DISCOUNT, F.lit(0)) / F.greatest(F.col(f"all_{c}"), F.lit(1))
        return kept + F.col(f"rest_{c}") * both

    frequent = counts.where(F.col("toxic") + F.col("plain") > DISCOUNT).join(contexts, F.col("context") == F.col("key"))
    own = frequent.select("beginning", F.log(chance("toxic") / chance("plain")).cast("float").alias("own"))
    after = contexts.select("key", F.log(F.col("rest_toxic") / F.col("rest_plain")).cast("float").alias("rest"))
    table = own.join(after, F.col("beginning") == F.col("key"), "left").select("beginning", "own", F.coalesce("rest", F.lit(0.0)).cast("float").alias("rest"))
    return WordModel(table.toArrow())  # bounded by LABELLED_ROWS


def _evidence(docs: DataFrame, model: WordModel, columns: str) -> DataFrame:
    """(carried, evidence) from (carried, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value
        for batch in small_batches(batches, 1):
            yield pa.record_batch([batch.column(0), pa.array([score(x) for x in batch.column(1).to_pylist()], pa.float64())], names=["a", "b"])

    return docs.mapInArrow(run, columns)


def _fit(x: np.ndarray, toxic: np.ndarray, plain: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through counts at x, by Newton's method with a weak prior."""
    if not toxic.sum() or not plain.sum():
        return 1.0, -5.0
    middle, scale = np.average(x, weights=toxic + plain), max(x.std(), 1e-6)
    z, w = (x - middle) / scale, np.zeros(2)
    design = np.stack([z, np.ones_like(z)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (toxic - (toxic + plain) * p) - 0.01 * w
        curve = (design * ((toxic + plain) * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return w[0] / scale, w[1] - w[0] * middle / scale


def toxicity(
    docs: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic"
) -> DataFrame:
    """One row (doc_id, score) per row of ``docs``; score is the probability of label 1.

    Only labels of ids for which ``learn_from``, a condition on a column ``id``,
    holds are read, and ``LABELLED_ROWS`` of them at most.  A text's score depends on the text alone.  Null and empty
    texts get the score of a text without any toxic word.  Without labels of
    both classes every score is low.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    known = labels.select(F.col(id_column).cast("long").alias("id"), (F.col(label_column) == 1).alias("toxic"))
    known = known.where("id IS NOT NULL AND toxic IS NOT NULL").where(learn_from).orderBy(F.xxhash64("id"), "id", "toxic").limit(LABELLED_ROWS)
    half = F.pmod(F.xxhash64("id"), F.lit(2))
    which = (2 * half + F.when(F.col("toxic"), 0).otherwise(1)).cast("int").alias("which")
    learnt = texts.join(F.broadcast(saved(known, "labels")), "id").select("text", which)  # bounded as `known` is
    sums = [F.sum(c).alias(c) for c in _COUNTS]
    counted = "long, ".join(f"{c} " for c in _COUNTS) + "long"
    words = learnt.mapInArrow(_count_words, f"word string, {counted}").groupBy("word").agg(*sums)
    rows = words.mapInArrow(_count_beginnings, f"beginning long, context long, {counted}")
    counts = saved(rows.groupBy("beginning").agg(F.min("context").alias("context"), *sums), "beginnings")

    first = _word_model(counts, F.col("toxic_0"), F.col("plain_0"))
    unseen = _evidence(learnt.where("which >= 2").select("which", "text"), first, "which int, evidence double")
    curve = unseen.groupBy(F.round("evidence", 2).alias("x")).agg(F.sum(3 - F.col("which")).alias("toxic"), F.sum(F.col("which") - 2).alias("plain"))
    curve = curve.toPandas().astype(float)  # as many rows as two-digit values
    slope, offset = _fit(curve.x.to_numpy(), curve.toxic.to_numpy(), curve.plain.to_numpy())
    model = _word_model(counts, F.col("toxic_0") + F.col("toxic_1"), F.col("plain_0") + F.col("plain_1"))
    scored = _evidence(texts, model, "id long, evidence double")
    return scored.select(F.col("id").alias("doc_id"), (1 / (1 + F.exp(-(F.col("evidence") * slope + offset)))).alias("score"), "evidence")
