"""Exact top-k search by inner product, as a Voronoi join.

Vectors belong to the cell of their nearest pivot.  A small summary of each
cell, its radius and the distances of its members nearest to the pivot, bounds
the scores that a query can get there:

    q.p - |q| * distance  <=  q.x  <=  q.p + |q| * radius

The members summed up near the pivots guarantee every query some k-th best
score, and the query is sent only to the cells whose upper bound reaches it.
There it is compared with the whole cell.  Cells, and the queries sent to one,
are cut into blocks of bounded size, so a cell with very many vectors is spread
over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stardw.llm.storage import saved

PIVOTS = 64
#: Vectors and queries that one task compares at a time.
BLOCK = 4096


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products; floating-point numbers hold them while they stay below 2^53."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 1 << 53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids; ``ids`` ascend."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.argsort(-scores[near], kind="stable")[:k]]


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(id, v) with v = floor(scale * component); vectors with a null or non-finite component, or none, are left out."""
    fine = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & fine).select(
        F.col(id_column).cast("long").alias("id"), whole.alias("v")
    )


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256
) -> DataFrame:
    """The k vectors with the highest inner products for each query: (query_id, rank, id, score).

    Queries are the rows where ``is_query`` holds; every other id is a
    candidate.  Components are taken as floor(scale * x).  Ranks begin at 1 and
    ties go to the smaller id.  A query with fewer than k candidates gets all.
    Vectors of unequal length count as if the shorter ended in zeros.  Rows
    that repeat an id are one candidate each, and one query with the best of
    their scores.
    """
    queries_of = whole_vectors(vectors.where(is_query), id_column, vector_column, scale)
    data = saved(whole_vectors(vectors, id_column, vector_column, scale), "whole_vectors")
    width = data.agg(F.max(F.size("v"))).first()[0] or 0
    spread = data.orderBy(F.xxhash64("id"), "id", "v").limit(PIVOTS).collect()
    pivots = _matrix(pa.array([r.v for r in spread], pa.list_(pa.int64())), width).astype(np.float64)
    lengths = (pivots**2).sum(axis=1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), width).astype(np.float64)
            away = np.maximum(0, (x**2).sum(axis=1)[:, None] - 2 * x @ pivots.T + lengths)
            cell = away.argmin(axis=1) if len(x) else np.zeros(0, np.int64)
            distance = np.sqrt(away[np.arange(len(x)), cell])
            yield pa.record_batch([*batch.columns, pa.array(cell, pa.int64()), pa.array(distance)], names=["id", "v", "cell", "distance"])

    placed = saved(data.mapInArrow(place, "id long, v array<long>, cell long, distance double"), "cells")
    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).toPandas()
    ranked = placed.withColumn("near", F.row_number().over(Window.partitionBy("cell").orderBy("distance")))
    near = ranked.where(F.col("near") <= k + 1).select("id", "cell", "distance").toPandas()  # the query itself may be among them
    n_queries = queries_of.count()
    query_blocks = max(1, math.ceil(n_queries / BLOCK))
    blocks = np.ceil(cells.n.to_numpy() / BLOCK).astype(np.int64)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, radius = cells.cell.to_numpy(), cells.radius.to_numpy()
        for batch in batches:
            x = _matrix(batch.column(1), width).astype(np.float64)
            at_pivot, norm = x @ pivots.T, np.sqrt((x**2).sum(axis=1))[:, None]
            slack = 1 + 1e-6 * norm * np.sqrt(lengths.max(initial=0))
            upper = at_pivot[:, cell] + norm * radius + slack
            sure = at_pivot[:, near.cell.to_numpy()] - norm * near.distance.to_numpy() - slack
            sure[batch.column(0).to_numpy()[:, None] == near.id.to_numpy()] = -np.inf  # no row of the query's own id is a candidate
            least = np.partition(sure, -k, axis=1)[:, -k][:, None] if sure.shape[1] >= k else -np.inf
            query, to = np.nonzero(upper >= least)
            copies = blocks[to]
            part = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            query, to = np.repeat(query, copies), np.repeat(cell[to], copies)
            rows = batch.take(pa.array(query))
            yield pa.record_batch([*rows.columns, pa.array(to, pa.int64()), pa.array(part, pa.int64())], names=["id", "v", "cell", "part"])

    routed = queries_of.mapInArrow(route, "id long, v array<long>, cell long, part long")
    routed = routed.withColumn("query_part", F.pmod(F.xxhash64("id"), F.lit(query_blocks)))
    parts = F.element_at(F.create_map(*[F.lit(int(x)) for pair in zip(cells.cell, blocks, strict=True) for x in pair]), F.col("cell")) if len(cells) else F.lit(1)
    dealt = placed.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), parts).cast("long"))
    dealt = dealt.withColumn("query_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))))

    def solve(asked: pa.Table, there: pa.Table) -> pa.Table:
        there = there.sort_by("id")
        ids, asking = there["id"].to_numpy(), asked["id"].to_numpy()
        found = []
        if len(ids) and len(asking):
            x = _matrix(there["v"].combine_chunks(), width)
            scores = _products(_matrix(asked["v"].combine_chunks(), width), x)
            order = np.argsort(asking, kind="stable")
            queries, first = np.unique(asking[order], return_index=True)
            best_scores = np.maximum.reduceat(scores[order], first)  # a candidate row is in one cell and part only
            for query, row in zip(queries, best_scores, strict=True):
                other = ids != query
                best = _best(ids[other], row[other], k)
                found.append(pd.DataFrame({"query_id": query, "id": ids[other][best], "score": row[other][best]}))
        schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
        return pa.Table.from_pandas(pd.concat(found), schema, preserve_index=False) if found else schema.empty_table()

    keys = ["cell", "part", "query_part"]
    local = routed.groupBy(*keys).cogroup(dealt.select("id", "v", *keys).groupBy(*keys)).applyInArrow(solve, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
