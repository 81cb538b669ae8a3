"""Mixing sources to target weights by repeating and thinning documents.

Word counts are summed per source, the weights give each source a target, and
target / size is the source's repetition rate.  A document is taken
floor(rate) times, plus once more with probability rate - floor(rate); the draw
is a hash of the document and a seed, so reruns and retried tasks agree.  Of a
few seeds each source uses the one whose draws come nearest to its target, as a
source with few or very unequal documents could miss it by far.  Documents are
never gathered by source: only sums, one row per source, are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stardw.llm.storage import saved

#: Seeds tried for each source.
SEEDS = 32

WORD = r"[^\x20\x09-\x0D]+"


def _targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Every source gets weight * level, but ``most`` times its size at most, where
    the level makes the targets add up to all sizes.  Whatever sources are taken
    as capped, the level is no lower than what is left over the weights left, and
    it equals that for the right ones; so it is the largest of these quotients.
    The windows run over one row per source.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(filling), F.lit(0.0))
    open_weight = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))
    level = ranked.withColumn("level", left / open_weight).withColumn("level", F.max("level").over(whole))
    return level.select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))


def _extra(draw: Column, seed: Column, rate: Column) -> Column:
    """Whether a document is taken once more than floor(rate) times."""
    return F.shiftrightunsigned(F.xxhash64(draw, seed), 11) / F.lit(float(1 << 53)) < rate - F.floor(rate)


def _with_seeds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with each source's rate and the seed that comes nearest to its target."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = saved(targets.select(F.col("source").alias("of_source"), "source_size", "target", rate.alias("rate")), "source_targets")
    tries = [
        F.sum(F.when(_extra(F.col("draw"), F.lit(k), F.col("rate")), F.col("size")).otherwise(0)).alias(f"extra_{k}") for k in range(SEEDS)
    ]
    extras = sized.join(rated, F.col("source").eqNullSafe(F.col("of_source"))).groupBy("of_source").agg(*tries)
    extras = extras.withColumnRenamed("of_source", "tried")
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    misses = F.array(*[F.abs(F.col(f"extra_{k}") - wanted) for k in range(SEEDS)])
    seed = (F.array_position(misses, F.array_min(misses)) - 1).cast("int")
    best = extras.join(rated, F.col("tried").eqNullSafe(F.col("of_source")))
    return saved(best.select("of_source", "source_size", "target", "rate", seed.alias("seed")), "source_rates")


def mixture(
    docs: DataFrame,
    source_column: str = "source",
    text_column: str = "text",
    id_column: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
) -> DataFrame:
    """One row (doc, size, source_size, target, copies) per row of ``docs``; ``doc`` is the whole row.

    Sources in code-point order, null last, take the ``weights`` in turn.
    ``size`` counts words; a null text has none.  A source without words has
    target 0 and none of its documents is taken.  Repeated rows share one draw.
    """
    source = F.col(source_column).alias("source")
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    draw = F.xxhash64(F.col(id_column), F.col(text_column)).alias("draw")
    sized = saved(docs.select(source, size, draw), "document_sizes")
    targets = _with_seeds(sized, _targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most))
    whole = docs.select(F.struct("*").alias("doc"), source, size, draw)
    copies = F.floor("rate") + _extra(F.col("draw"), F.col("seed"), F.col("rate")).cast("long")
    return whole.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc", "size", "source_size", "target", copies.cast("long").alias("copies")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The documents of a ``mixture``, each as often as it is taken, with their own columns."""
    taken = mixed.where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
