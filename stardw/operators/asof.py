"""Interval lookup: resolve a natural key to the version valid at an event's time.

The join is an equi-join on the natural key with a range residual
``valid_from <= ts < valid_to`` (NULL end open), so Spark plans it as a hash
or sort-merge join on the key, never as a nested loop.  A miss gives key 0 and
never drops the event.  Versions of one key must not overlap (the audit jobs
check this); then each event matches at most one version.

Skew: one account or customer can own a large share of all events.  Each version
moves once, however the events are dealt, and Spark's adaptive execution splits
the partitions of busy keys.  It can do so only if the join shuffles both sides
itself, so a hash of the key joins along with the key: versions that are already
grouped by key are then shuffled like any others.  Events without a key match nothing and are spread by
their time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stardw.functions.keys import UNKNOWN_SK


def lookup_as_of(
    events: DataFrame,
    versions: DataFrame,
    on: str,
    ts: str,
    sk: str,
    out: str,
    dim_key: str | None = None,
    current_only: bool = False,
) -> DataFrame:
    """Add ``out`` = the ``sk`` of the version of ``events[on]`` valid at ``events[ts]``, else 0.

    ``versions`` needs ``dim_key`` (default ``on``), ``valid_from``, ``valid_to``,
    ``is_current`` and ``sk``.  With ``current_only`` a version matches only if
    it is also flagged current, so an event inside a closed version gets 0.
    """
    dim_key = dim_key or on
    v = versions.select(
        F.col(dim_key).alias("__k"),
        F.col("valid_from").alias("__vf"),
        F.col("valid_to").alias("__vt"),
        F.col(sk).alias("__sk"),
        F.col("is_current").alias("__cur"),
    )
    if current_only:
        v = v.where(F.col("__cur"))
    v = v.drop("__cur").withColumn("__part", F.xxhash64("__k"))
    part = F.when(F.col(on).isNotNull(), F.xxhash64(on)).otherwise(F.xxhash64(ts))
    cond = (
        (F.col(on) == F.col("__k"))
        & (F.col("__event_part") == F.col("__part"))
        & (F.col("__vf") <= F.col(ts))
        & (F.col("__vt").isNull() | (F.col(ts) < F.col("__vt")))
    )
    return (
        events.withColumn("__event_part", part)
        .join(v, cond, "left")
        .withColumn(out, F.coalesce(F.col("__sk"), F.lit(UNKNOWN_SK).cast("long")))
        .drop("__k", "__vf", "__vt", "__sk", "__part", "__event_part")
    )


def lookup_many_as_of(
    events: DataFrame,
    lookups: Sequence[tuple[DataFrame, str, str, str, str]],
    ts: str,
    current_only: bool = False,
) -> DataFrame:
    """Several interval lookups on one event set; each is ``(versions, on, dim_key, sk, out)``."""
    for versions, on, dim_key, sk, out in lookups:
        events = lookup_as_of(events, versions, on, ts, sk, out, dim_key=dim_key, current_only=current_only)
    return events
