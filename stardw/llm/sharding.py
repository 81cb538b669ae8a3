"""Shards of bounded size by extendible hashing.

Every row has a 64-bit code: hash bits of its key, then hash bits of the row
itself.  A shard is a prefix of the code.  Starting from one shard with the
empty prefix, a shard splits on the next bit only while it is over its byte
limit, so small neighbours stay whole.  Because the row's own bits follow the
key's, a key that holds a large part of all rows is split like any other.

The directory is built from byte counts per prefix, not by moving rows: the
sizes of all prefixes up to some depth come from one partly aggregated sum, and
a row's shard is its shortest prefix that fits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stardw.llm.storage import saved

KEY_BITS = 40
CODE_BITS = 64


def _prefix(code: Column | str, bits: int) -> Column:
    return F.lit(0).cast("long") if bits == 0 else F.shiftrightunsigned(code, CODE_BITS - bits)


def assign_shards(frame: DataFrame, keys: Sequence[str], size: Column, limit: int) -> DataFrame:
    """One row (row, n_bytes, shard, depth, shard_bytes, shard_rows) per row of ``frame``; ``row`` is the whole row.

    ``shard`` is the prefix as a string of 0 and 1; its length is ``depth``.
    No shard has more than ``limit`` bytes, except one that is a single row over
    the limit.  A null ``size`` counts as 0 and null keys are one more key.  An
    empty frame has no shards.
    """
    own = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), KEY_BITS)
    code = F.shiftleft(F.shiftrightunsigned(F.xxhash64(*keys), CODE_BITS - KEY_BITS), CODE_BITS - KEY_BITS).bitwiseOR(own)
    rows = frame.select(F.struct("*").alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("n_bytes"), code.alias("code"))
    rest = saved(rows, "coded_rows")
    total = rest.agg(F.sum("n_bytes")).first()[0] or 0
    low, high = 0, min(CODE_BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + 6)
    placed = None
    while True:
        leaves = rest.groupBy(_prefix("code", high).alias("leaf")).agg(F.sum("n_bytes").alias("b"), F.count("*").alias("n"))
        leaves = saved(leaves, "shard_leaves")
        depths = F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth")
        paths = leaves.select("*", depths).withColumn("prefix", F.expr(f"shiftrightunsigned(leaf, {high} - depth)"))
        fits = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("depth") == CODE_BITS)
        sizes = paths.groupBy("depth", "prefix").agg(F.sum("b").alias("shard_bytes"), F.sum("n").alias("shard_rows")).where(fits)
        shard = F.min(F.struct("depth", "prefix", "shard_bytes", "shard_rows")).alias("at")
        directory = saved(paths.join(sizes, ["depth", "prefix"]).groupBy("leaf").agg(shard), "shard_directory")
        found = rest.withColumn("leaf", _prefix("code", high)).join(directory, "leaf")
        name = F.when(F.col("at.depth") == 0, "").otherwise(F.expr("lpad(conv(at.prefix, 10, 2), at.depth, '0')"))
        found = found.select("row", "n_bytes", name.alias("shard"), "at.depth", "at.shard_bytes", "at.shard_rows")
        placed = found if placed is None else placed.unionByName(found)
        over = leaves.join(directory, "leaf", "left_anti").select("leaf")
        if high == CODE_BITS or over.isEmpty():
            return placed
        rest = saved(rest.withColumn("leaf", _prefix("code", high)).join(over, "leaf", "left_semi").drop("leaf"), "coded_rows")
        low, high = high + 1, min(CODE_BITS, high + 12)


def write_shards(assigned: DataFrame, path: str) -> DataFrame:
    """Write the rows below ``path``, one folder per shard, and read them back: the rows' columns and their shard's name.

    Each shard fits one task by its limit.  The last column is the shard's; it is
    called ``shard``, with underscores before it if the rows have such a column.
    """
    fields = assigned.schema["row"].dataType.fields
    name, taken = "shard", {f.name.lower() for f in fields}
    while name in taken:
        name = f"_{name}"
    # The letter keeps Spark from reading a name like 0110 as a number.
    shards = assigned.select("row.*", F.concat(F.lit("s"), "shard").alias(name))
    shards.repartition(name).write.option("compression", "zstd").partitionBy(name).parquet(path)
    stored = assigned.sparkSession.read.schema(T.StructType([*fields, T.StructField(name, T.StringType())])).parquet(path)
    return stored.withColumn(name, F.substring(name, 2, CODE_BITS))
