"""Quality filter by importance resampling over hashed n-grams.

Two bags of hashed n-grams are counted: one of texts labelled as good (the
target) and one of all texts (the raw corpus).  A text's log importance weight
is the sum over its n-grams of log p_target - log p_raw.  The documents to keep
are sampled without replacement in proportion to the weights by the Gumbel
top-k rule: add Gumbel noise to the log weights and take the k largest.  The
noise is a hash of the document, so reruns agree.

n-grams are single tokens and pairs, where a token is a run of letters and
digits or a run of marks, case kept.  All pairs of a token with itself are one
n-gram: texts that stutter look alike whatever they repeat.

k is the number of texts whose weight is over a border, which is set on the
labelled sample.  The k-th largest key is found by counting, 16 bits of the key
at a time, so nothing is sorted and no list of documents is gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stardw.llm.storage import saved, small_batches
from stardw.llm.wordhash import EXACT, WORDS_AND_MARKS, mix, word_hashes

BUCKETS = 10_000
#: At most so many labelled rows fit the target model and the border.
LABELLED_ROWS = 20_000
STUTTER = np.uint64(0x51ED270B)


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram, and where each text's begin (one bound more than texts)."""
    words, first = word_hashes(texts, WORDS_AND_MARKS, EXACT)
    found = np.empty(2 * len(words), np.uint64)
    found[0::2] = words
    if len(words):
        after = np.append(words[1:], np.uint64(0))
        found[1::2] = np.where(words == after, STUTTER, mix(words * np.uint64(3) + after))
        last = first[1:][first[1:] > first[:-1]] - 1
        found[2 * last + 1] = words[last]  # a text's last token has no successor and counts twice
    return (found % np.uint64(BUCKETS)).astype(np.int64), 2 * first


def _counts(docs: DataFrame, good: set[int]) -> tuple[np.ndarray, np.ndarray]:
    """n-gram counts of the texts whose id is in ``good`` and of all texts."""
    chosen = np.array(sorted(good), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, raw = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in small_batches(batches, 1):
            grams, first = _ngrams(batch.column(1))
            raw += np.bincount(grams, minlength=BUCKETS)
            is_good = np.isin(batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False), chosen)
            target += np.bincount(grams[np.repeat(is_good, np.diff(first))], minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(target), pa.array(raw)], names=["bucket", "target", "raw"])

    found = docs.mapInArrow(run, "bucket long, target long, raw long").groupBy("bucket").agg(F.sum("target"), F.sum("raw"))
    target, raw = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, a, b in found.collect():  # BUCKETS rows
        target[bucket], raw[bucket] = a, b
    return target, raw


def _scorer(weights: np.ndarray, seed: int) -> Callable[[pa.Array, pa.Array], tuple[np.ndarray, np.ndarray]]:
    def score(ids: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log importance weights, and sort keys of the weights with Gumbel noise."""
        grams, first = _ngrams(texts)
        sums = np.concatenate([[0.0], np.cumsum(weights[grams])])
        ratio = sums[first[1:]] - sums[first[:-1]]
        draw = mix(ids.fill_null(-1).to_numpy(zero_copy_only=False).view(np.uint64) ^ np.uint64(seed + 0x9E3779B9))
        uniform = ((draw >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)
        bits = (ratio - np.log(-np.log(uniform))).view(np.int64)
        return ratio, bits ^ ((bits >> 63) & 0x7FFFFFFFFFFFFFFF)

    return score


def _border(scores: np.ndarray, good: np.ndarray) -> float:
    """The weight from which texts count as good: fewest errors on the labelled sample, the middle of equals."""
    if good.all() or not good.any():
        return -np.inf if good.all() else np.inf
    order = np.argsort(scores, kind="stable")
    scores, good = scores[order], good[order]
    errors = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum(~good[::-1])[::-1], [0]])
    best = np.flatnonzero(errors == errors.min())
    ends = np.concatenate([[scores[0] - 1], (scores[1:] + scores[:-1]) / 2, [scores[-1] + 1]])
    return float(ends[best[len(best) // 2]])


def _kth_largest(keys: DataFrame, k: int) -> int:
    """The k-th largest value of the long column ``key``, from counts of at most 65,536 groups at a time."""
    prefix = None
    for shift in (48, 32, 16, 0):
        level = keys if prefix is None else keys.where(F.shiftright("key", shift + 16) == prefix)
        for value, n in sorted(level.groupBy(F.shiftright("key", shift)).count().collect(), reverse=True):
            if k <= n:
                prefix = value
                break
            k -= n
    return prefix


class Resampling:
    """A fitted filter: ``scores`` has (id, log_ratio, kept) per document, ``keep`` the rows that stay.

    ``labels`` has (id, quality) with quality 1 for good texts.  A null or empty
    text has weight 0, as has every text when nothing is labelled; then all
    stay.  Repeated rows share their noise and stay or go together.
    """

    def __init__(
        self, docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", seed: int = 0
    ) -> None:
        self.id_column, self.text_column = id_column, text_column
        known = labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("good"))
        known = known.where("id IS NOT NULL AND good IS NOT NULL").orderBy(F.xxhash64("id"), "id", "good").limit(LABELLED_ROWS)
        label = {r.id: r.good == 1 for r in known.collect()}
        narrow = docs.select(F.col(id_column).cast("long"), F.col(text_column))
        target, raw = _counts(narrow, {i for i, good in label.items() if good})
        weights = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))
        self.score = score = _scorer(weights if target.any() else np.zeros(BUCKETS), seed)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, 1):
                ratio, key = score(batch.column(0), batch.column(1))
                yield pa.record_batch([batch.column(0), pa.array(ratio), pa.array(key)], names=["id", "log_ratio", "key"])

        found = saved(narrow.mapInArrow(run, "id long, log_ratio double, key long"), "importance_weights")
        sample = found.join(F.broadcast(known.select("id").distinct()), "id").select("id", "log_ratio").collect()  # bounded as `known` is
        border = -np.inf
        if sample:
            border = _border(np.array([r.log_ratio for r in sample]), np.array([label[r.id] for r in sample]))
        k = found.where(F.col("log_ratio") >= F.lit(border)).count()
        self.least = least = _kth_largest(found, k) if k else np.iinfo(np.int64).max
        self.scores = found.select("id", "log_ratio", (F.col("key") >= F.lit(int(least))).alias("kept"))

    def keep(self, docs: DataFrame) -> DataFrame:
        """The rows of ``docs`` that stay, with their columns; no row moves between tasks."""
        score, least = self.score, self.least
        number, text = docs.columns.index(self.id_column), docs.columns.index(self.text_column)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, text):
                _, key = score(batch.column(number).cast(pa.int64()), batch.column(text))
                yield batch.filter(pa.array(key >= least))

        return docs.mapInArrow(run, docs.schema)
