"""Slowly changing dimensions as pure functions ``(dimension, snapshot) -> new dimension``.

Plain Parquet has no ``MERGE``; every merge here is one full outer join of the
dimension's current rows with the snapshot on the natural key, and each
joined row expands into the zero, one or two rows it stands for.  The result
is written to a new location by the caller, so a failed run never damages the
previous state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stardw.functions.keys import UNKNOWN_SK, surrogate_key, ts_literal, utc_instant, version_key
from stardw.functions.predicates import changed, values_differ
from stardw.operators.dedup import tie_break, top_per_key

# The start of time for members and versions without a known beginning.
BEGINNING = utc_instant(1900, 1, 1)


def unknown_row(spark: SparkSession, schema: T.StructType, values: Mapping[str, object]) -> DataFrame:
    """The single Unknown member (surrogate key 0); unlisted columns are NULL."""
    row = tuple(values.get(f.name) for f in schema.fields)
    return spark.createDataFrame([row], schema)


def ensure_unknown(dim: DataFrame, unknown: DataFrame, sk: str) -> DataFrame:
    """Add the Unknown row unless a row with key 0 is already there."""
    return dim.unionByName(unknown.join(dim.where(F.col(sk) == UNKNOWN_SK).select(sk), sk, "left_anti"))


def _checked_unique(snap: DataFrame, key: str) -> DataFrame:
    """Fail the job if the snapshot holds a natural key twice."""
    cnt = F.count(F.lit(1)).over(Window.partitionBy(key))
    return snap.withColumn(
        key,
        F.when(cnt > 1, F.raise_error(F.concat(F.lit("duplicate natural key in snapshot: "), F.col(key))))
        .otherwise(F.col(key)),
    )


def scd2_initial(
    snap: DataFrame, unknown: DataFrame, sk: str, key: str, as_of: datetime
) -> DataFrame:
    """First Type 2 load: every snapshot member opens a current version at ``as_of``."""
    t = ts_literal(as_of)
    rows = (
        _checked_unique(snap, key)
        .withColumn("valid_from", t)
        .withColumn("valid_to", F.lit(None).cast("timestamp"))
        .withColumn("is_current", F.lit(True))
        .withColumn(sk, version_key(key, "valid_from"))
    )
    return unknown.unionByName(rows.select(*unknown.columns))


def scd2_merge(
    dim: DataFrame,
    snap: DataFrame,
    sk: str,
    key: str,
    tracked: Sequence[str],
    as_of: datetime,
    null_safe: bool = True,
) -> DataFrame:
    """Merge a snapshot into a Type 2 dimension at ``as_of``.

    | current row | snapshot row | tracked columns | result                              |
    |-------------|--------------|-----------------|-------------------------------------|
    | none        | present      |                 | insert ``[as_of, NULL)``            |
    | present     | present      | equal           | unchanged                           |
    | present     | present      | differ          | close at ``as_of``; insert new one  |
    | present     | none         |                 | unchanged                           |

    Closed rows and the Unknown row pass through.  Untracked columns of the
    snapshot never create a version.  ``null_safe=False`` keeps SQL's ``!=``,
    which misses changes to or from NULL.  A change dated at or before the
    current version's start is an error, and so is a snapshot that holds a
    natural key twice.
    """
    cols = dim.columns
    t = ts_literal(as_of)
    is_cur = F.coalesce(F.col("is_current"), F.lit(False))
    passthrough = dim.where(~is_cur | (F.col(sk) == UNKNOWN_SK))
    current = dim.where(is_cur & (F.col(sk) != UNKNOWN_SK))
    snap = _checked_unique(snap, key)
    attrs = [c for c in cols if c not in (sk, key, "valid_from", "valid_to", "is_current")]

    j = current.alias("o").join(snap.alias("n"), F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    has_old = F.col(f"o.{sk}").isNotNull()
    has_new = F.col(f"n.{key}").isNotNull()
    diff = has_old & has_new & changed("o", "n", tracked, null_safe)
    bad_time = diff & (t <= F.col("o.valid_from"))

    old_row = F.struct(
        F.col(f"o.{sk}").alias(sk),
        F.col(f"o.{key}").alias(key),
        *[F.col(f"o.{c}").alias(c) for c in attrs],
        F.col("o.valid_from").alias("valid_from"),
        F.when(diff, t).otherwise(F.col("o.valid_to")).alias("valid_to"),
        F.when(bad_time, F.raise_error(F.lit("a change dated at or before the current version")))
        .when(diff, F.lit(False))
        .otherwise(F.col("o.is_current"))
        .alias("is_current"),
    )
    new_row = F.struct(
        version_key(F.col(f"n.{key}"), t).alias(sk),
        F.col(f"n.{key}").alias(key),
        *[F.col(f"n.{c}").alias(c) for c in attrs],
        t.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    rows = F.array(
        F.when(has_old, old_row),
        F.when(has_new & (~has_old | diff), new_row),
    )
    merged = j.select(F.inline(F.filter(rows, lambda r: r.isNotNull())))
    return passthrough.unionByName(merged.select(*cols))


def scd1_merge(
    dim: DataFrame,
    snap: DataFrame,
    sk: str,
    key: str,
    attrs: Sequence[str],
    stamp: datetime | None = None,
) -> DataFrame:
    """Type 1 upsert: snapshot members overwrite their attributes (a NULL too), new ones are added.

    Keys are SK(natural key), so an existing member keeps its key.  Members
    absent from the snapshot and the Unknown row stay as they are.  With
    ``stamp``, every member present in the snapshot gets ``valid_from = stamp``,
    ``valid_to = NULL`` and ``is_current = true``.
    """
    cols = dim.columns
    snap = _checked_unique(snap, key)
    passthrough = dim.where(F.col(sk) == UNKNOWN_SK)
    members = dim.where(F.col(sk) != UNKNOWN_SK)
    j = members.alias("o").join(snap.alias("n"), F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    has_new = F.col(f"n.{key}").isNotNull()
    out = []
    for c in cols:
        if c == sk:
            e = F.coalesce(F.col(f"o.{sk}"), surrogate_key(F.col(f"n.{key}")))
        elif c == key:
            e = F.coalesce(F.col(f"n.{key}"), F.col(f"o.{key}"))
        elif c in attrs:
            e = F.when(has_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))
        elif stamp is not None and c == "valid_from":
            e = F.when(has_new, ts_literal(stamp)).otherwise(F.col("o.valid_from"))
        elif stamp is not None and c == "valid_to":
            e = F.when(has_new, F.lit(None).cast("timestamp")).otherwise(F.col("o.valid_to"))
        elif stamp is not None and c == "is_current":
            e = F.when(has_new, F.lit(True)).otherwise(F.col("o.is_current"))
        else:
            e = F.col(f"o.{c}")
        out.append(e.alias(c))
    return passthrough.unionByName(j.select(*out))


def scd3_merge(
    dim: DataFrame | None,
    snap: DataFrame,
    key: str,
    attr: str,
    as_of: datetime,
) -> DataFrame:
    """Type 3: keep the current and the previous value of one attribute side by side.

    Output columns: ``key``, ``attr``, ``prev_<attr>``, ``<attr>_changed_at``.
    A member whose snapshot value differs (null-safe) shifts the stored value
    into ``prev_<attr>`` and records ``as_of``; equal or absent members are
    unchanged; new members start with no previous value.
    """
    prev, at = f"prev_{attr}", f"{attr}_changed_at"
    snap = _checked_unique(snap, key).select(key, attr)
    if dim is None:
        return snap.select(
            key, attr, F.lit(None).cast("string").alias(prev), F.lit(None).cast("timestamp").alias(at)
        )
    j = dim.alias("o").join(snap.alias("n"), F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    has_old = F.col(f"o.{key}").isNotNull()
    has_new = F.col(f"n.{key}").isNotNull()
    moved = has_old & has_new & values_differ(F.col(f"o.{attr}"), F.col(f"n.{attr}"))
    return j.select(
        F.coalesce(F.col(f"o.{key}"), F.col(f"n.{key}")).alias(key),
        F.when(moved | ~has_old, F.col(f"n.{attr}")).otherwise(F.col(f"o.{attr}")).alias(attr),
        F.when(moved, F.col(f"o.{attr}")).when(has_old, F.col(f"o.{prev}")).alias(prev),
        F.when(moved, ts_literal(as_of)).when(has_old, F.col(f"o.{at}")).alias(at),
    )


def versions_from_history(
    hist: DataFrame,
    key: str,
    tracked: Sequence[str],
) -> DataFrame:
    """Type 2 version intervals backfilled from a raw history table.

    Per (key, valid_from) the latest landing wins (then the other columns
    ascending, NULL last).  In ``valid_from`` order a row whose tracked values
    all equal the previous row's (null-safe) is dropped; each kept row opens a
    version that ends where the next kept row starts, and the last version
    ends at the ``valid_to`` of the key's latest-starting row.

    Returns ``key, *tracked, valid_from, valid_to``.  The data is shuffled once,
    on ``key``; every window below reuses that partitioning.
    """
    h = hist.repartition(key)
    h = top_per_key(
        h,
        [key, "valid_from"],
        [F.col("_ingested_at").desc_nulls_last(), *tie_break(h, [key, "valid_from", "_ingested_at"])],
    )
    by_start = Window.partitionBy(key).orderBy("valid_from")
    whole = by_start.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    repeat = F.lit(True)
    for c in tracked:
        repeat = repeat & F.lag(c).over(by_start).eqNullSafe(F.col(c))
    first = F.row_number().over(by_start) == 1
    kept = (
        h.withColumn("__last_to", F.last("valid_to").over(whole))
        .withColumn("__keep", first | ~repeat)
        .where("__keep")
    )
    nxt = F.lead("valid_from").over(by_start)
    return kept.select(
        key,
        *tracked,
        "valid_from",
        F.when(nxt.isNull(), F.col("__last_to")).otherwise(nxt).alias("valid_to"),
    )
