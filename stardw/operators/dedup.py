"""One row per key: latest delivery and latest history row.

Both are ``row_number() = 1`` over a window partitioned by the key, which
Spark plans with a partial ``WindowGroupLimit`` before the shuffle, so a key
delivered many times is already cut to one row per map task before any data
moves.  Ties are broken by every remaining column, so the choice never
depends on partitioning or file order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stardw.functions.keys import ts_literal

_RN = "__rn"


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def tie_break(df: DataFrame, skip: Sequence[str]) -> list[Column]:
    """Every column not in ``skip``, in table order, ascending with NULL last."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in set(skip)]


def latest_delivery_order(df: DataFrame, keys: Sequence[str], ts: str = "_ingested_at") -> list[Column]:
    """Greatest landing time first (NULL lowest), then the remaining columns ascending, NULL last."""
    return [F.col(ts).desc_nulls_last(), *tie_break(df, [*keys, ts])]


def latest_delivery(df: DataFrame, keys: Sequence[str] | str, ts: str = "_ingested_at") -> DataFrame:
    """The latest delivery of each key.

    The row with the greatest ``ts`` wins, NULL counting lowest; exact repeated
    rows count once; rows still tied go by the remaining columns in table
    order, ascending, NULL last.  Applying it to its own output changes nothing.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return top_per_key(df, keys, latest_delivery_order(df, keys, ts))


def history_as_of(hist: DataFrame, as_of: datetime) -> DataFrame:
    """History as it stood at ``as_of``: rows started by then, later ends read as open."""
    t = ts_literal(as_of)
    return hist.where(F.col("valid_from") <= t).withColumn(
        "valid_to", F.when(F.col("valid_to") > t, F.lit(None)).otherwise(F.col("valid_to"))
    )


def latest_history_row(hist: DataFrame, key: str, as_of: datetime) -> DataFrame:
    """The latest row of each key's history as of ``as_of``.

    Open rows first, then the latest end, the latest start, the latest
    landing time (NULL last) and finally the other columns ascending.  The
    ``is_current`` flag is not trusted; it only breaks ties like any column.
    """
    h = history_as_of(hist, as_of)
    order = [
        F.col("valid_to").desc_nulls_first(),
        F.col("valid_from").desc(),
        F.col("_ingested_at").desc_nulls_last(),
        *tie_break(h, [key, "valid_to", "valid_from", "_ingested_at"]),
    ]
    return top_per_key(h, [key], order)
