"""Joins on keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that the rows of one key are dealt to.
PARTS = 64


def join_spread(rows: DataFrame, table: DataFrame, key: str, dealt_by: Column) -> DataFrame:
    """``rows`` with the columns of their row in ``table``, if any; null keys match.

    ``table`` has a row per key.  Each is repeated in ``PARTS`` parts and meets the
    rows of its part, chosen by a hash of ``dealt_by``, so no key lands in one task.
    """
    left = rows.withColumn("_part", F.pmod(F.xxhash64(dealt_by), F.lit(PARTS)).cast("int"))
    right = table.withColumnRenamed(key, "_key").withColumn("_own", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    met = (left["_part"] == right["_own"]) & left[key].eqNullSafe(right["_key"])
    return left.join(right, met, "left").drop("_part", "_own", "_key")
