"""Short codes for vectors: each of a few parts is named by the nearest entry of that part's codebook.

Codebooks are learnt by Lloyd's rounds over all vectors, with a tree on both
sides.  Vectors are kept in blocks, where a tree over each part's points has the
box, the sum and the number of the points below every node.  Codebook entries
are few and get a tree anew each round.  Both trees are descended together:
bounds between boxes drop entries that cannot be nearest to any point of a node,
and where one entry is left, the node is assigned whole and its cached sum
counted.  Only the points of leaves with several entries left are compared, in
exact whole numbers.

A round moves one sum per codebook entry and task, so it costs the same however
many vectors there are per task, and however many of them are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stardw.llm.storage import saved

#: Vectors in a block at most, and points in a leaf of its trees at least.
BLOCK = 4096
LEAF = 64
#: Components up to this size keep squared distances exact in floating-point numbers.
LARGEST = 1 << 22


@dataclass
class BoxTree:
    """A balanced tree; node k of level l has the points from k*n >> l on and stands at 2^l - 1 + k."""

    points: np.ndarray  # in the order of the leaves
    order: np.ndarray  # their places before
    low: np.ndarray  # corners of each node's box
    high: np.ndarray
    sums: np.ndarray

    @property
    def levels(self) -> int:
        return len(self.low).bit_length()

    def span(self, node: int) -> tuple[int, int]:
        level = (node + 1).bit_length() - 1
        k, n = node + 1 - (1 << level), len(self.points)
        return k * n >> level, (k + 1) * n >> level

    @classmethod
    def over(cls, points: np.ndarray, leaf: int) -> BoxTree:
        n, order = len(points), np.arange(len(points))
        levels = max(1, (n // leaf).bit_length())
        for level in range(levels - 1):
            for k in range(1 << level):
                a, b, middle = k * n >> level, (k + 1) * n >> level, (2 * k + 1) * n >> (level + 1)
                part = points[order[a:b]]
                widest = np.argmax(part.max(axis=0) - part.min(axis=0))
                order[a:b] = order[a:b][np.argpartition(part[:, widest], middle - a)]
        points = points[order]
        starts = [np.arange(1 << level) * n >> level for level in range(levels)]
        low, high, sums = (np.concatenate([f.reduceat(points, s) for s in starts]) for f in (np.minimum, np.maximum, np.add))
        return cls(points, order, low, high, sums)

    def row(self) -> dict[str, bytes]:
        return {name: getattr(self, name).astype(kind).tobytes() for name, kind in _STORED.items()}

    @classmethod
    def read(cls, row: dict[str, bytes], width: int) -> BoxTree:
        arrays = {name: np.frombuffer(row[name], kind).astype(np.int64) for name, kind in _STORED.items()}
        return cls(**{name: x if name == "order" else x.reshape(-1, width) for name, x in arrays.items()})


_STORED = {"points": np.int32, "order": np.int32, "low": np.int32, "high": np.int32, "sums": np.int64}
_TREE_TYPE = pa.list_(pa.struct([(name, pa.binary()) for name in _STORED]))
_TREES = f"array<struct<{', '.join(f'{name}: binary' for name in _STORED)}>>"


def _possible(points: BoxTree, node: int, entries: BoxTree, among: np.ndarray) -> np.ndarray:
    """The entry nodes of ``among`` that may hold the nearest entry of a point of ``node``."""
    apart = np.maximum(np.maximum(entries.low[among] - points.high[node], points.low[node] - entries.high[among]), 0)
    across = np.maximum(entries.high[among] - points.low[node], points.high[node] - entries.low[among])
    return among[(apart**2).sum(axis=1) <= (across**2).sum(axis=1).min()]


def _down(tree: BoxTree, nodes: np.ndarray) -> np.ndarray:
    """The children of ``nodes``, which are all on one level."""
    return np.concatenate([2 * nodes + 1, 2 * nodes + 2])


def nearest(points: BoxTree, entries: BoxTree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each point (the first of equals), and the sum and number of the points of each entry."""
    codes = np.zeros(len(points.points), np.int64)
    sums, counts = np.zeros_like(entries.points), np.zeros(len(entries.points), np.int64)
    first_leaf, last_level = len(points.low) // 2, len(entries.low) // 2
    lengths = (entries.points**2).sum(axis=1)
    loose = []
    todo = [(0, np.zeros(1, np.int64))]
    while todo:
        node, among = todo.pop()
        among = _possible(points, node, entries, among)
        while node >= first_leaf and among[0] < last_level:
            among = _possible(points, node, entries, _down(entries, among))
        a, b = points.span(node)
        if among[0] >= last_level:
            spans = [entries.span(int(x)) for x in among]
            places = np.concatenate([np.arange(*x) for x in spans])
            if len(places) == 1:
                codes[a:b] = entries.order[places[0]]
                sums[codes[a]] += points.sums[node]
                counts[codes[a]] += b - a
                continue
            if node >= first_leaf:
                places = places[np.argsort(entries.order[places])]  # the first of equally near ones wins
                products = points.points[a:b].astype(np.float64) @ entries.points[places].T.astype(np.float64)
                codes[a:b] = entries.order[places[np.argmin(lengths[places] - 2 * products, axis=1)]]
                loose.append(np.arange(a, b))
                continue
        below = _down(entries, among) if among[0] < last_level else among
        todo += [(2 * node + 1, below), (2 * node + 2, below)]
    if loose:
        which = np.concatenate(loose)
        which = which[np.argsort(codes[which], kind="stable")]
        found, start = np.unique(codes[which], return_index=True)
        sums[found] += np.add.reduceat(points.points[which], start)
        counts[found] += np.diff(np.append(start, len(which)))
    return codes, sums, counts


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def vector_codes(
    vectors: DataFrame,
    carried: Column,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array [part, entry, component].

    Returns (id, carried, code, error) per vector: ``carried`` as given, the entry
    of each part, and the squared distance to these entries.  Components count as
    floor(scale * x).  Vectors that are null or have a null or non-finite
    component are left out, as are those without an id.  Shorter vectors end in
    zeros, as do all if the parts don't divide the length.  Codebooks start from
    the vectors with the smallest ids, fewer than ``entries`` if there are fewer.
    A component beyond 2^22 after scaling is an error.  Without vectors there are
    no codes and no codebook entries.
    """
    spark = vectors.sparkSession
    fine = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & fine)
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    data = saved(kept.select(F.col(id_column).cast("long").alias("id"), whole.alias("v"), carried.alias("carried")), "whole_vectors")
    longest, largest = data.select(F.max(F.size("v")), F.max(F.array_max(F.transform("v", F.abs)))).first()
    if (largest or 0) > LARGEST:
        raise ValueError(f"components are too large: {largest} after scaling")
    width = -(-(longest or 0) // parts) or 1
    first = data.select("id", "v").orderBy("id", "v").limit(entries).collect()
    start = _matrix(pa.array([r.v for r in first], pa.list_(pa.int64())), parts * width)
    books = start.reshape(-1, parts, width).transpose(1, 0, 2).copy()
    kind = data.schema["carried"].dataType.simpleString()

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                block = batch.slice(at, BLOCK)
                x = _matrix(block.column(1), parts * width).reshape(len(block), parts, width)
                trees = pa.array([[BoxTree.over(x[:, p], LEAF).row() for p in range(parts)]], _TREE_TYPE)
                lists = [pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), pa.concat_arrays([block.column(k)])) for k in (0, 2)]
                yield pa.record_batch([*lists, trees], names=["ids", "carried", "trees"])

    blocks = saved(data.mapInArrow(plant, f"ids array<long>, carried array<{kind}>, trees {_TREES}"), "vector_blocks")

    def assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray, column: int) -> Iterator[tuple]:
        sides = [BoxTree.over(book, 1) for book in books if len(book)]
        for batch in batches:
            for i, row in enumerate(batch.column(column).to_pylist()):
                trees = [BoxTree.read(x, width) for x in row]
                yield batch.slice(i, 1), trees, [nearest(tree, side) for tree, side in zip(trees, sides, strict=True)]

    for _ in range(rounds if len(first) else 0):
        shared = spark.sparkContext.broadcast(books)  # parts * entries rows

        def add_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts, shared.value.shape[1], width + 1), np.int64)
            for _, _, found in assigned(batches, shared.value, 0):
                for p, (_, sums, counts) in enumerate(found):
                    total[p, :, :width] += sums
                    total[p, :, width] += counts
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "n"])

        sums = np.zeros((parts, len(first), width + 1), np.int64)
        for place, n in blocks.select("trees").mapInArrow(add_up, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
            sums.flat[place] = n
        used = sums[:, :, width] > 0
        books = np.where(used[:, :, None], sums[:, :, :width] // np.maximum(sums[:, :, width:], 1), books)

    final = spark.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, trees, found in assigned(batches, final.value, 2):
            n = len(trees[0].points)
            codes, error = np.zeros((n, parts), np.int32), np.zeros(n, np.int64)
            for p, (tree, (code, _, _)) in enumerate(zip(trees, found, strict=True)):
                codes[tree.order, p] = code
                error[tree.order] += ((tree.points - final.value[p][code]) ** 2).sum(axis=1)
            code = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, parts), pa.int32()), pa.array(codes.ravel()))
            yield pa.record_batch([block.column(0).flatten(), block.column(1).flatten(), code, pa.array(error)], names=["id", "carried", "code", "error"])

    return blocks.mapInArrow(encode, f"id long, carried {kind}, code array<int>, error long"), books
