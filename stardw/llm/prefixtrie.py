"""Trie of the openings that conversations share, built like a burst trie.

A node is a distinct sequence of first turns.  Conversations with equal turns are
one entry with a count.  All entries start in one container under the root; a
container with more than ``BURST`` entries bursts: its top becomes a head of the
trie, and its entries go to one container per next turn.  How many entries each
container would get is counted for all depths at once, so containers burst
together instead of level by level.

The containers that remain are dealt to tasks, sorted, and swept into nodes in
one pass that holds one entry's path.  Heads add up what the containers below
them report.  Turns travel as 16-byte digests; texts stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stardw.llm.spread import join_spread
from stardw.llm.storage import saved

#: Entries that a container holds, at most, unless nothing can split it.
BURST = 256
ROOT = b""

_STATS = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_SWEPT = f"node binary, parent binary, depth int, {_STATS}, parent_conv_id long, above array<binary>"


def _paths(turns: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conversation, path) from (conversation, turn digests): a node's name is the digest of all turns up to it."""
    for batch in turns:
        paths = []
        for digests in batch.column(1).to_pylist():
            path = [ROOT]
            for turn in digests:
                path.append(hashlib.md5(path[-1] + turn, usedforsecurity=False).digest())
            paths.append(path)
        yield pa.record_batch([batch.column(0), pa.array(paths, pa.list_(pa.binary())), batch.column(2)], names=["conv_id", "path", "words"])


@dataclass(slots=True)
class _Node:
    name: bytes
    parent: bytes | None
    depth: int
    words: int
    conv_id: int
    n_convs: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    children: list[_Node] = field(default_factory=list)
    n_children: int = 0
    above: list[bytes] | None = None  # the heads over a container's top

    def row(self, parent_conv_id: int | None) -> tuple:
        stats = (self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved_tokens)
        return (self.name, self.parent, self.depth, *stats, parent_conv_id, self.above)


def _close(open_nodes: list[_Node], keep: int, rows: list[tuple]) -> None:
    """Finish the open nodes after the first ``keep``; a node's row is ready once its parent is."""
    while len(open_nodes) > keep:
        node = open_nodes.pop()
        node.n_children = len(node.children)
        node.n_leaves = node.n_leaves or 1
        node.saved_tokens += (node.n_convs - 1) * node.words
        rows.extend(child.row(node.conv_id) for child in node.children)
        node.children = []
        if open_nodes:
            over = open_nodes[-1]
            over.conv_id = min(over.conv_id, node.conv_id)
            over.n_convs += node.n_convs
            over.n_leaves += node.n_leaves
            over.saved_tokens += node.saved_tokens
            over.children.append(node)
        else:
            rows.append(node.row(None))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all containers, from entries (path, words, conv_id, n, heads) sorted by path."""
    names = [part.split()[0] for part in _SWEPT.split(", ")]
    types = [pa.binary(), pa.binary(), pa.int32(), *[pa.int64()] * 6, pa.list_(pa.binary())]
    rows: list[tuple] = []

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    open_nodes: list[_Node] = []
    for batch in batches:
        for path, words, conv_id, n, heads in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            shared = 0
            while shared < len(open_nodes) and heads + shared < len(path) and open_nodes[shared].name == path[heads + shared]:
                shared += 1
            _close(open_nodes, shared, rows)
            for depth in range(heads + shared, len(path)):
                open_nodes.append(_Node(path[depth], path[depth - 1], depth, words[depth - 1], conv_id))
            open_nodes[-1].n_convs += n
            open_nodes[-1].conv_id = min(open_nodes[-1].conv_id, conv_id)
            if open_nodes[0].above is None:
                open_nodes[0].above = path[:heads]
            if len(rows) > 5000:
                yield batch_of(rows)
                rows = []
    _close(open_nodes, 0, rows)
    if rows:
        yield batch_of(rows)


def _heads_of(tops: DataFrame, heads: DataFrame) -> DataFrame:
    """The heads' own rows, from what is directly below them: container tops and conversations that end at a head."""
    reported = tops.select("conv_id", "n_convs", "n_leaves", "saved_tokens", "is_top", F.size("above").alias("n"), F.posexplode("above").alias("depth", "node"))
    sums = reported.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("below"), F.count_if(F.col("is_top") & (F.col("depth") == F.col("n") - 1)).alias("tops"),
    )
    known = saved(heads.join(sums, "node").withColumn("own", (F.col("n_convs") - 1) * F.col("words")), "heads")
    # a head's smallest member stands in one row of `tops`, which names all heads over it
    over = known.select("conv_id", "depth", "own").join(tops.select("conv_id", "above"), "conv_id")
    over = over.select("own", F.explode(F.slice("above", F.lit(1), F.col("depth") + 1)).alias("node")).groupBy("node").agg(F.sum("own").alias("heads_own"))
    below = known.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("heads_below"))
    whole = known.join(over, "node").join(below, "node", "left")
    return whole.select(
        "node", "parent", "depth", "conv_id", "n_convs", (F.col("tops") + F.coalesce("heads_below", F.lit(0))).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.col("below") + F.col("heads_own")).alias("saved_tokens"),
    )


def prefix_trie(turns: DataFrame, is_turn: Column | None = None, id_column: str = "conv_id", turn_column: str = "turn") -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' openings: its nodes, and the node at which each conversation ends.

    ``turns`` has a row (conversation, turn, role, text) per turn.  Rows where
    ``is_turn`` doesn't hold only name a conversation, which may have no turn at
    all.  A null turn number comes first; equal numbers go by role and a digest of
    the text.  Null roles and texts count as empty, repeated rows are turns of
    their own, and rows without a conversation are left out.

    Nodes: (node, parent, depth, conv_id, n_convs, n_children, n_leaves,
    saved_tokens, parent_conv_id).  ``conv_id`` is the smallest conversation that
    begins with the node's turns, ``n_convs`` their number, ``n_leaves`` the
    childless nodes in its subtree, and ``saved_tokens`` the words saved by
    storing each turn of the subtree once.  The root has depth 0.  Ends: (conv_id,
    node).  Without conversations both are empty.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text)))
    words = F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")
    turn = F.struct(F.col(turn_column).alias("turn"), role.alias("role"), digest.alias("digest"), words.alias("words"))
    turn = turn if is_turn is None else F.when(is_turn, turn)
    of = turns.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("conv_id"), turn.alias("turn"))
    whole = of.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    paths = saved(whole.select("conv_id", "turns.digest", "turns.words").mapInArrow(_paths, "conv_id long, path array<binary>, words array<long>"), "paths")
    entries = saved(paths.groupBy("path", "words").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n")), "entries")

    steps = F.transform("path", lambda node, i: F.struct(
        node.alias("node"), i.alias("depth"), F.when(i > 0, F.get("path", i - 1)).alias("parent"),
        F.when(i > 0, F.get("words", i - 1)).otherwise(0).alias("words")))
    passed = entries.select("conv_id", F.inline(steps))
    sizes = passed.groupBy("node", "depth", "parent", "words").agg(F.count("*").alias("size"))
    heads = saved(sizes.where((F.col("size") > BURST) | (F.col("depth") == 0)).drop("size"), "burst")
    burst = join_spread(passed.select("conv_id", "node"), heads.select("node", F.lit(1).alias("is_head")), "node", F.col("conv_id"))
    counted = burst.groupBy("conv_id").agg(F.count("is_head").cast("int").alias("heads"))
    placed = saved(entries.join(counted, "conv_id"), "containers")

    inside = placed.where(F.size("path") > F.col("heads")).withColumn("container", F.get("path", F.col("heads")))
    dealt = inside.repartition("container").sortWithinPartitions("container", "path").select("path", "words", "conv_id", "n", "heads")
    swept = saved(dealt.mapInArrow(_sweep, _SWEPT), "swept")
    ending = placed.where(F.size("path") == F.col("heads")).select(
        "conv_id", F.col("n").alias("n_convs"), F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), F.lit(False).alias("is_top"), F.col("path").alias("above"))
    tops = swept.where("above IS NOT NULL").select("conv_id", "n_convs", "n_leaves", "saved_tokens", F.lit(True).alias("is_top"), "above")
    top_rows = saved(_heads_of(tops.unionByName(ending), heads), "head_rows")

    columns = ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    below_heads = swept.where("above IS NOT NULL").select(*columns).unionByName(top_rows)
    named = join_spread(below_heads, top_rows.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent", F.col("conv_id"))
    nodes = swept.where("above IS NULL").select(*columns, "parent_conv_id").unionByName(named)
    return nodes, paths.select("conv_id", F.element_at("path", -1).alias("node"))
