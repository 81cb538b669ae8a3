"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Each document becomes its set of word shingles and a MinHash signature.
   Documents with equal sets are linked to the first of them and take part
   once from here on.
2. Signatures are cut into bands; documents that share a band are candidates.
   A band's group is not turned into all its pairs.  First every member is
   compared with the group's first document.  That joins most groups of copies
   into one component.  Where several remain, only members outside the largest
   one are compared with the rest, so no link between components is lost.
3. A pair's signatures are compared batch by batch.  It is dropped as soon as
   the posterior probability that its similarity reaches the threshold falls
   below the chosen miss probability.  In large groups, blocks of documents are
   compared with each other by longer signatures, and only survivors become rows.
4. Survivors are confirmed on their full shingle sets.

Documents are the nodes of the result; links are followed to components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stardw.llm.components import stars
from stardw.llm.storage import saved, small_batches
from stardw.llm.wordhash import mix, word_hashes

ROWS = 5  # signature values in a band
BATCH = 25  # signature values compared before each decision
#: Groups of up to so many documents are paired by a join, larger ones block by block.
SMALL_GROUP = 32
BLOCK = 1024  # documents on either side of a block
LONG = 512  # values of the longer signatures, a byte each


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of a text's shingles of ``size`` words; a shorter text is one shingle."""
    if len(words) == 0:
        return words
    span = min(size, len(words))
    out = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        out = mix(out + words[k : len(words) - span + 1 + k])
    return np.unique(out)


def band_count(similarity: float, miss: float) -> int:
    """Bands needed for a pair at the threshold to share none with probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log1p(-(similarity**ROWS)))


def least_matches(similarity: float, miss: float, hashes: int) -> dict[int, int]:
    """For each number of compared values, the fewest matches that keep a pair.

    With a uniform prior, the similarity after m matches in n has a Beta
    posterior; its mass above t is the chance of at most m hits in n + 1 trials
    at t.
    """
    out = {}
    for n in [*range(BATCH, hashes, BATCH), hashes]:
        mass, m = 0.0, -1
        while mass < miss:
            m += 1
            mass += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out[n] = m
    return out


def _signatures(docs: DataFrame, size: int, hashes: int) -> DataFrame:
    random = np.random.default_rng(7)
    scale = (random.integers(0, 1 << 31, hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
    shift = random.integers(0, 1 << 32, hashes, dtype=np.uint32)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            words, first = word_hashes(batch.column(1))
            n, a, b, signs = [], [], [], []
            for i in range(len(batch)):
                found = shingle_hashes(words[first[i] : first[i + 1]], size)
                n.append(len(found))
                a.append(int(np.bitwise_xor.reduce(found)) if len(found) else 0)
                b.append(int(mix(found ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64)) if len(found) else 0)
                least = np.full(hashes, 0xFFFFFFFF, np.uint32)
                short = (found >> np.uint64(32)).astype(np.uint32)
                for k in range(0, len(short), 2048):
                    np.minimum(least, (short[k : k + 2048] * scale + shift).min(axis=1), out=least)
                signs.append(least.tobytes())
            yield pa.record_batch(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array(n, pa.int64()),
                    pa.array(np.array(a, np.uint64).view(np.int64)),
                    pa.array(np.array(b, np.uint64).view(np.int64)),
                    pa.array(signs, pa.binary()),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "signature"],
            )

    return docs.mapInArrow(run, "id long, n_shingles long, set_a long, set_b long, signature binary")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            words, first = word_hashes(batch.column(1))
            sets = [shingle_hashes(words[first[i] : first[i + 1]], size).tobytes() for i in range(len(batch))]
            yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles binary")


def _pairs_that(test, frame: DataFrame) -> DataFrame:
    """The (a, b) of the rows whose two byte strings, as the last two columns, pass ``test``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            keep = [test(left[i].as_buffer(), right[i].as_buffer()) for i in range(len(batch))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return frame.mapInArrow(run, "a long, b long")


def _likely(similarity: float, miss: float, hashes: int) -> Callable[[pa.Buffer, pa.Buffer], bool]:
    fewest = least_matches(similarity, miss, hashes)

    def likely(x: pa.Buffer, y: pa.Buffer) -> bool:
        same = np.frombuffer(x, np.uint32) == np.frombuffer(y, np.uint32)
        matches = done = 0
        for upto, least in fewest.items():
            matches += int(np.count_nonzero(same[done:upto]))
            if matches < least:
                return False
            done = upto
        return True

    return likely


def _similar(similarity: float) -> Callable[[pa.Buffer, pa.Buffer], bool]:
    percent = round(100 * similarity)

    def similar(x: pa.Buffer, y: pa.Buffer) -> bool:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
            return False
        both = np.concatenate([x, y])
        both.sort(kind="stable")
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * shared >= percent * (len(both) - shared)

    return similar


def _beside(pairs: DataFrame, what: DataFrame, column: str) -> DataFrame:
    """The pairs (a, b) with both documents' values of a column."""
    one = what.select(F.col("id").alias("a"), F.col(column).alias("left"))
    other = what.select(F.col("id").alias("b"), F.col(column).alias("right"))
    return pairs.join(other, "b").join(one, "a").select("a", "b", "left", "right")


def _long_signatures(sets: DataFrame) -> DataFrame:
    """(id, long) with one byte of each of ``LONG`` MinHash values."""
    random = np.random.default_rng(11)
    scale = (random.integers(0, 1 << 31, LONG, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
    shift = random.integers(0, 1 << 32, LONG, dtype=np.uint32)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = []
            for value in batch.column(1):
                short = (np.frombuffer(value.as_buffer(), np.uint64) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
                least = np.full(LONG, 0xFFFFFFFF, np.uint32)
                for k in range(0, len(short), 512):
                    np.minimum(least, (short[k : k + 512] * scale + shift).min(axis=1), out=least)
                signs.append((mix(least.astype(np.uint64)) & np.uint64(255)).astype(np.uint8).tobytes())
            yield pa.record_batch([batch.column(0), pa.array(signs, pa.binary())], names=["id", "long"])

    return sets.mapInArrow(run, "id long, long binary")


def _across_blocks(open_members: DataFrame, sets: DataFrame, similarity: float, miss: float) -> DataFrame:
    """Likely pairs (a, b) of different components in large groups.

    ``open_members`` has (band, id, component, main, n).  Members outside the
    group's main component are dealt into blocks, and so are all members; each
    task compares one block with another.  Documents that share several such
    groups are paired in the first of them only.
    """
    least = least_matches(similarity, miss, LONG)[LONG]
    groups = open_members.groupBy("id").agg(F.collect_set("band").alias("bands"))  # one for each band at most
    signed = open_members.join(_long_signatures(sets.join(groups, "id", "left_semi")), "id").join(groups, "id")
    signed = signed.withColumn("earlier", F.filter("bands", lambda band: band < F.col("band")))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    mine, all_blocks = F.pmod(F.hash("id"), blocks), F.explode(F.sequence(F.lit(0), blocks - 1))
    columns = ["band", "id", "component", "main", "long", "earlier"]
    there = signed.select(*columns, mine.alias("block"), all_blocks.alias("asking"))
    asking = saved(signed.where("component <> main").select(*columns, all_blocks.alias("block"), mine.alias("asking")), "asking")

    def compare(asked: pa.Table, others: pa.Table) -> pa.Table:
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        if not len(asked) or not len(others):
            return schema.empty_table()
        signs = np.frombuffer(b"".join(others["long"].to_pylist()), np.uint8).reshape(-1, LONG)
        ids, component, earlier = others["id"].to_numpy(), others["component"].to_numpy(), others["earlier"].to_pylist()
        in_main = component == others["main"][0].as_py()
        found = []
        for i, own, sign, before in zip(*(asked[c].to_pylist() for c in ("id", "component", "long", "earlier")), strict=True):
            near = np.count_nonzero(signs == np.frombuffer(sign, np.uint8), axis=1) >= least
            near &= (component != own) & (in_main | (ids > i))  # two documents outside the main component both ask
            new = set(before).isdisjoint
            found += [(min(i, int(ids[k])), max(i, int(ids[k]))) for k in np.flatnonzero(near) if new(earlier[k])]
        return pa.table([pa.array([x[k] for x in found], pa.int64()) for k in range(2)], schema=schema)

    keys = ["band", "block", "asking"]
    return asking.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, similarity: float = 0.8, miss: float = 1e-5
) -> DataFrame:
    """One row (id, n_shingles, component_id, kept) for each row of ``docs``.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is ``similarity`` or more; a text with fewer words
    is one shingle.  ``component_id`` is the smallest id reachable over links
    and ``kept`` marks the document that has it.  Null and empty texts have no
    shingles and no links.  Rows that repeat an id count as one document that
    has all their texts.  Rows without an id have no links, no component and
    are kept.  ``miss`` bounds the chance that banding, or the Bayesian test,
    loses a pair right at the threshold.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    bands = band_count(similarity, miss)
    hashes = bands * ROWS
    found = saved(_signatures(docs, words, hashes), "signatures")
    full = found.where("n_shingles > 0 AND id IS NOT NULL")
    by_set = full.groupBy("set_a", "set_b").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    several = by_set.where("first_id < last_id")
    copies = saved(
        full.select("id", "set_a", "set_b").join(several, ["set_a", "set_b"]).where("id > first_id").select("id", "first_id"), "copies"
    )
    single = saved(full.join(copies, "id", "left_anti").select("id", "signature"), "distinct_signatures")

    width = 4 * ROWS
    keys = F.array(*[F.xxhash64(F.lit(k), F.substring("signature", 1 + width * k, width)) for k in range(bands)])
    banded = single.select("id", F.explode(keys).alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("last_id")).where("pivot < last_id")
    members = saved(banded.join(shared.select("band", "pivot"), "band"), "band_members")

    def likely_of(pairs: DataFrame) -> DataFrame:
        return _pairs_that(_likely(similarity, miss, hashes), _beside(pairs, single, "signature"))

    def linked(pairs: DataFrame) -> DataFrame:
        return _pairs_that(_similar(similarity), _beside(pairs, sets, "shingles"))

    candidates = members.select("id").distinct()
    sets = saved(_sets(docs.join(candidates, "id", "left_semi"), words), "shingle_sets")
    first = saved(likely_of(members.where("id > pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()), "first_pairs")
    links = saved(copies.select("first_id", "id").toDF("a", "b").union(linked(first)), "first_links")
    groups = stars(links)

    placed = members.join(groups, members.id == groups.node, "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    placed = saved(placed, "placed_members")
    parts = placed.groupBy("band", "component").count().groupBy("band")
    mixed = parts.agg(F.max_by("component", "count").alias("main"), F.sum("count").alias("n"), F.count("*").alias("parts")).where("parts > 1")
    open_members = saved(placed.join(mixed.drop("parts"), "band"), "open_members")
    small = open_members.where(F.col("n") <= SMALL_GROUP)
    others = small.select("band", F.col("id").alias("other"), F.col("component").alias("other_component"))
    near = small.where("component <> main").join(others, "band").where("component <> other_component")
    near = near.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
    second = likely_of(near).union(_across_blocks(open_members.where(F.col("n") > SMALL_GROUP), sets, similarity, miss)).distinct()
    more = linked(saved(second.join(first, ["a", "b"], "left_anti"), "second_pairs"))
    groups = stars(saved(groups.union(more), "links"))

    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.join(groups, found.id == groups.node, "left").select(
        "id", "n_shingles", component.alias("component_id"), (F.col("id").isNull() | component.eqNullSafe(F.col("id"))).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: float) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with their columns.

    Rows that repeat an id are one document and stay or go together.
    """
    dropped = near_duplicates(docs, id_column, text_column, **options).where("NOT kept").select(F.col("id").alias("_dropped")).distinct()
    return docs.join(dropped, F.col(id_column).cast("long") == F.col("_dropped"), "left_anti")
