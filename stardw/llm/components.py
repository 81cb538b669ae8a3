"""Connected components of a table of links, by alternating large and small stars.

Each step lets every node connect its neighbours to the smallest of them.  The
links turn into one star per component within about log(n) steps, and no step
has more links than the first.  A node with very many links is only ever the
key of an equi-join and of a partly aggregated minimum, so Spark can split it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stardw.llm.storage import saved


def _star(links: DataFrame, large: bool) -> DataFrame:
    """links: (node, to) with to < node, repeats allowed."""
    around = links.union(links.select("to", "node")) if large else links
    least = around.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
    joined = around.join(least, "node")
    if large:
        out = joined.where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    else:
        out = joined.where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to")).union(least)
    return out.where("node > to")


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none itself."""
    ends = links.select(F.col("node").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("into"))
    ends = ends.union(links.select("to", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out + into > 1").isEmpty()


def stars(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node except the smallest of each component, which is its name.

    ``links`` has two columns of node ids, in any order, repeats allowed.
    """
    a, b = links.columns
    state = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node > to")
    while True:
        state = saved(_star(_star(state, large=True), large=False).distinct(), "links")
        if _all_stars(state):
            return state.withColumnRenamed("to", "component")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node; component is the smallest node that can be reached."""
    out = stars(links)
    return out.union(out.select("component", "component").distinct())
