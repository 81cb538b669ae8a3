"""The bank's dimensions: customer and account (Type 2), channel and ATM location (Type 1), calendar."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardw.functions.keys import UNKNOWN_SK, surrogate_key, ts_literal, utc_date, version_key
from stardw.operators.dedup import latest_delivery
from stardw.operators.scd import (
    BEGINNING,
    scd1_merge,
    scd2_initial,
    scd2_merge,
    unknown_row,
    versions_from_history,
)
from stardw.plans.snapshots import (
    ACCOUNT_TRACKED,
    ATM_ATTRS,
    CHANNEL_ATTRS,
    CUSTOMER_TRACKED,
    with_account_names,
)
from stardw.schemas import DIM_ACCOUNT, DIM_ATM_LOCATION, DIM_CHANNEL, DIM_CUSTOMER, DIM_DATE


def unknown_customer(spark: SparkSession) -> DataFrame:
    return unknown_row(spark, DIM_CUSTOMER, {
        "customer_sk": UNKNOWN_SK, "customer_id": "UNKNOWN", "valid_from": BEGINNING, "is_current": True,
    })


def unknown_account(spark: SparkSession) -> DataFrame:
    return unknown_row(spark, DIM_ACCOUNT, {
        "account_sk": UNKNOWN_SK, "account_id": "UNKNOWN", "valid_from": BEGINNING, "is_current": True,
    })


def unknown_channel(spark: SparkSession) -> DataFrame:
    # The Unknown channel: code UNK, name and type 不明 ("unknown"), platform '-', inactive.
    return unknown_row(spark, DIM_CHANNEL, {
        "channel_sk": UNKNOWN_SK, "channel_code": "UNK", "channel_name": "不明", "channel_type": "不明",
        "platform_code": "-", "active_flag": False,
    })


def unknown_atm_location(spark: SparkSession) -> DataFrame:
    return unknown_row(spark, DIM_ATM_LOCATION, {
        "atm_location_sk": UNKNOWN_SK, "atm_location_id": "UNKNOWN", "provider_name": "-",
        "active_flag": False, "valid_from": BEGINNING, "is_current": True,
    })


# --- Type 2 from history -------------------------------------------------------------------

def dim_customer_from_history(cust_master: DataFrame, address_hist: DataFrame) -> DataFrame:
    """Customer versions backfilled from the address history, plus the Unknown row.

    Every master customer appears: a version per address change, with the
    master's attributes (latest delivery) on each; a customer without history
    gets one open version from ``created_at`` (1900-01-01 if unknown).
    """
    spark = cust_master.sparkSession
    master = latest_delivery(cust_master, "customer_id")
    hist = address_hist.where(F.col("valid_from").isNotNull()).join(
        master.select("customer_id"), "customer_id", "left_semi"
    )
    versions = versions_from_history(hist, "customer_id", ["address_line", "city_name", "prefecture_code"])
    has_hist = F.col("v.valid_from").isNotNull()
    dim = master.alias("m").join(versions.alias("v"), "customer_id", "left").select(
        "customer_id",
        F.col("m.legal_name").alias("name"),
        "m.birth_date",
        "m.gender_code",
        "m.status_code",
        "v.address_line",
        "v.city_name",
        "v.prefecture_code",
        F.when(has_hist, F.col("v.valid_from"))
        .otherwise(F.coalesce(F.col("m.created_at"), ts_literal(BEGINNING)))
        .alias("valid_from"),
        F.col("v.valid_to").alias("valid_to"),
    )
    dim = dim.withColumn("is_current", F.col("valid_to").isNull()).withColumn(
        "customer_sk", version_key("customer_id", "valid_from")
    )
    return unknown_customer(spark).unionByName(dim.select(*DIM_CUSTOMER.fieldNames()))


def dim_account_from_history(
    acct_master: DataFrame, status_hist: DataFrame, ref_code: DataFrame
) -> DataFrame:
    """Account versions backfilled from the status history, plus the Unknown row.

    Type, currency and ``opened_at`` come from the master's latest delivery,
    the status from the history; an account without history gets one open
    version from ``opened_at`` (1900-01-01 if unknown) with no status.
    """
    spark = acct_master.sparkSession
    master = latest_delivery(acct_master, "account_id").drop("status_code")
    hist = status_hist.where(F.col("valid_from").isNotNull()).join(
        master.select("account_id"), "account_id", "left_semi"
    )
    versions = versions_from_history(hist, "account_id", ["status_code"])
    has_hist = F.col("v.valid_from").isNotNull()
    dim = master.alias("m").join(versions.alias("v"), "account_id", "left").select(
        "account_id",
        "m.account_type_code",
        "m.currency_code",
        "v.status_code",
        "m.opened_at",
        F.when(has_hist, F.col("v.valid_from"))
        .otherwise(F.coalesce(F.col("m.opened_at"), ts_literal(BEGINNING)))
        .alias("valid_from"),
        F.col("v.valid_to").alias("valid_to"),
    )
    dim = (
        with_account_names(dim, ref_code)
        .withColumn("is_current", F.col("valid_to").isNull())
        .withColumn("account_sk", version_key("account_id", "valid_from"))
    )
    return unknown_account(spark).unionByName(dim.select(*DIM_ACCOUNT.fieldNames()))


# --- Type 2 from snapshots -----------------------------------------------------------------

def dim_customer_load(
    dim: DataFrame | None, snapshot: DataFrame, as_of: datetime, null_safe: bool = True
) -> DataFrame:
    """One Type 2 load of the customer dimension (``dim=None`` for the first load)."""
    if dim is None:
        return scd2_initial(snapshot, unknown_customer(snapshot.sparkSession), "customer_sk", "customer_id", as_of)
    return scd2_merge(dim, snapshot, "customer_sk", "customer_id", CUSTOMER_TRACKED, as_of, null_safe)


def dim_account_load(dim: DataFrame | None, snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """One Type 2 load of the account dimension; names and ``opened_at`` are carried, not tracked."""
    if dim is None:
        return scd2_initial(snapshot, unknown_account(snapshot.sparkSession), "account_sk", "account_id", as_of)
    return scd2_merge(dim, snapshot, "account_sk", "account_id", ACCOUNT_TRACKED, as_of)


# --- Type 1 ------------------------------------------------------------------------------

def dim_channel_load(dim: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Type 1 load of the channel dimension from a channel snapshot."""
    dim = dim if dim is not None else unknown_channel(snapshot.sparkSession)
    return scd1_merge(dim, snapshot.select("channel_code", *CHANNEL_ATTRS), "channel_sk", "channel_code",
                      CHANNEL_ATTRS)


def dim_atm_location_load(dim: DataFrame | None, snapshot: DataFrame, as_of: datetime) -> DataFrame:
    """Type 1 load of the ATM location dimension; refreshed sites are restamped with ``as_of``."""
    dim = dim if dim is not None else unknown_atm_location(snapshot.sparkSession)
    return scd1_merge(dim, snapshot, "atm_location_sk", "atm_location_id", ATM_ATTRS, stamp=as_of)


def channel_keys(ref_channel: DataFrame) -> DataFrame:
    """``(code, channel_sk)`` for every code the channel lookup has ever delivered."""
    return ref_channel.select(F.col("channel_code").alias("__chan_code")).distinct().withColumn(
        "__channel_sk", surrogate_key("__chan_code")
    )


# --- Calendar ----------------------------------------------------------------------------

def earliest_date(sources: list[tuple[DataFrame, str]]) -> DataFrame:
    """One row, ``d``: the earliest UTC date over the time columns of several tables.

    Each table is reduced on its own (a partial aggregate per task), NULLs
    are ignored, and a table without any time simply does not contribute.
    """
    mins = [df.agg(F.min(utc_date(c)).alias("d")) for df, c in sources]
    u = mins[0]
    for m in mins[1:]:
        u = u.unionByName(m)
    return u.agg(F.min("d").alias("d"))


def build_calendar(sources: list[tuple[DataFrame, str]], load_date: datetime, horizon_days: int = 30) -> DataFrame:
    """The calendar from the earliest source date to ``load_date + horizon_days``, inclusive.

    Weekday counts Sunday as 0.  Empty when no source has a time.  The days
    are generated from the one-row bound with ``sequence``; a century is
    36,525 rows, so the range never needs more than one task.
    """
    upper = F.date_add(F.lit(load_date.date()), horizon_days)
    days = earliest_date(sources).where(F.col("d").isNotNull() & (F.col("d") <= upper)).select(
        F.explode(F.sequence(F.col("d"), upper)).alias("date_sk")
    )
    return days.select(
        "date_sk",
        F.year("date_sk").cast("long").alias("year"),
        F.quarter("date_sk").cast("long").alias("quarter"),
        F.month("date_sk").cast("long").alias("month"),
        F.dayofmonth("date_sk").cast("long").alias("day"),
        (F.dayofweek("date_sk") - 1).cast("long").alias("weekday"),
    ).select(*DIM_DATE.fieldNames())
