"""Warehouse load jobs: snapshots, dimension loads and full fact builds.

Each job takes the session and the folder of raw tables.  Jobs that load a
table write the new state to a fresh location below the session's shared
folder (``spark.checkpoint.dir``) and return that table read back, so the
result is what a later job would see.  No state is ever overwritten in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stardw.functions.keys import UNKNOWN_SK, month_of, ts_literal, utc_date, utc_instant
from stardw.functions.predicates import changed, changed_columns
from stardw.operators.scd import scd3_merge
from stardw.plans import dimensions as dims
from stardw.plans import snapshots as snaps
from stardw.plans.facts import FACT_CLUSTER, FACTS
from stardw.plans.warehouse import LOAD_TIME, Bank
from stardw.schemas import DIM_ACCOUNT, DIM_ATM_LOCATION, DIM_CHANNEL, DIM_CUSTOMER, DIM_DATE
from stardw.session import new_location
from stardw.sources.tables import read_table, replace_table, write_partitioned

FIRST_LOAD = utc_instant(2025, 10, 1)
SECOND_LOAD = LOAD_TIME


def persist(df: DataFrame, name: str, schema: T.StructType) -> DataFrame:
    """Write a table state to a new location and return it read back."""
    spark = df.sparkSession
    path = new_location(spark, name)
    replace_table(df.select(*schema.fieldNames()), path)
    return read_table(spark, path, schema)


def persist_fact(df: DataFrame, name: str, schema: T.StructType, cluster_by: Sequence[str] = FACT_CLUSTER) -> DataFrame:
    """Write a fact partitioned by ``date_sk`` (sorted by its keys) and return it read back."""
    spark = df.sparkSession
    path = new_location(spark, name)
    write_partitioned(df.select(*schema.fieldNames()), path, "date_sk", cluster_by)
    return read_table(spark, path, schema)


# --- snapshots ---------------------------------------------------------------------------

def customer_snapshot(spark: SparkSession, root: str, as_of: datetime = LOAD_TIME) -> DataFrame:
    b = Bank(spark, root)
    return snaps.customer_snapshot(b.raw.cust_master, b.raw.cust_address_hist, as_of)


def account_snapshot(spark: SparkSession, root: str, as_of: datetime = LOAD_TIME) -> DataFrame:
    b = Bank(spark, root)
    return snaps.account_snapshot(b.raw.acct_master, b.raw.acct_status_hist, b.raw.ref_code, as_of)


def channel_snapshot(spark: SparkSession, root: str, as_of: datetime = LOAD_TIME) -> DataFrame:
    return snaps.channel_snapshot(Bank(spark, root).raw.ref_channel, as_of)


def atm_location_snapshot(spark: SparkSession, root: str, as_of: datetime = LOAD_TIME) -> DataFrame:
    return snaps.atm_location_snapshot(Bank(spark, root).raw.atm_site, as_of)


# --- Type 2 dimensions -------------------------------------------------------------------

def dim_customer_from_history(spark: SparkSession, root: str) -> DataFrame:
    return persist(Bank(spark, root).dim_customer(), "dim_customer", DIM_CUSTOMER)


def dim_account_from_history(spark: SparkSession, root: str) -> DataFrame:
    return persist(Bank(spark, root).dim_account(), "dim_account", DIM_ACCOUNT)


def dim_customer_initial_load(spark: SparkSession, root: str, as_of: datetime = FIRST_LOAD) -> DataFrame:
    snap = customer_snapshot(spark, root, as_of)
    return persist(dims.dim_customer_load(None, snap, as_of), "dim_customer", DIM_CUSTOMER)


def dim_customer_scd2_merge(
    spark: SparkSession, root: str, null_safe: bool = True,
    first: datetime = FIRST_LOAD, second: datetime = SECOND_LOAD,
) -> DataFrame:
    state = dim_customer_initial_load(spark, root, first)
    snap = customer_snapshot(spark, root, second)
    return persist(dims.dim_customer_load(state, snap, second, null_safe), "dim_customer", DIM_CUSTOMER)


def dim_customer_scd2_merge_not_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """The customer merge with SQL's ``!=`` as change test: changes to or from NULL are missed."""
    return dim_customer_scd2_merge(spark, root, null_safe=False)


def dim_account_initial_load(spark: SparkSession, root: str, as_of: datetime = FIRST_LOAD) -> DataFrame:
    snap = account_snapshot(spark, root, as_of)
    return persist(dims.dim_account_load(None, snap, as_of), "dim_account", DIM_ACCOUNT)


def dim_account_scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    state = dim_account_initial_load(spark, root, FIRST_LOAD)
    snap = account_snapshot(spark, root, SECOND_LOAD)
    return persist(dims.dim_account_load(state, snap, SECOND_LOAD), "dim_account", DIM_ACCOUNT)


def dim_customer_as_of(spark: SparkSession, root: str, at: datetime = utc_instant(2025, 10, 15)) -> DataFrame:
    """The customer version valid at ``at``, one per customer (point-in-time reporting)."""
    p = ts_literal(at)
    d = Bank(spark, root).dim_customer()
    return d.where(
        (F.col("customer_sk") != UNKNOWN_SK)
        & (F.col("valid_from") <= p)
        & (F.col("valid_to").isNull() | (p < F.col("valid_to")))
    ).select("customer_id", "customer_sk", "status_code", "address_line", "city_name", "prefecture_code",
             "valid_from", "valid_to")


def customer_change_report(
    spark: SparkSession, root: str, t1: datetime = FIRST_LOAD, t2: datetime = SECOND_LOAD
) -> DataFrame:
    """Customers new at ``t2`` or whose tracked attributes changed since ``t1``, naming the columns."""
    old = customer_snapshot(spark, root, t1)
    new = customer_snapshot(spark, root, t2)
    tracked = list(snaps.CUSTOMER_TRACKED)
    j = new.alias("n").join(old.alias("o"), "customer_id", "left")
    is_new = F.col("o.valid_from").isNull()
    return (
        j.where(is_new | changed("o", "n", tracked))
        .select(
            "customer_id",
            F.when(is_new, F.lit("NEW")).otherwise(F.lit("CHANGED")).alias("change_kind"),
            F.when(is_new, F.array().cast("array<string>")).otherwise(changed_columns("o", "n", tracked))
            .alias("changed_columns"),
        )
    )


def dim_customer_scd3_prefecture(spark: SparkSession, root: str) -> DataFrame:
    """Current and previous prefecture side by side after loads at the two standard load times."""
    s1 = customer_snapshot(spark, root, FIRST_LOAD)
    s2 = customer_snapshot(spark, root, SECOND_LOAD)
    d1 = scd3_merge(None, s1, "customer_id", "prefecture_code", FIRST_LOAD)
    return scd3_merge(d1, s2, "customer_id", "prefecture_code", SECOND_LOAD).select(
        "customer_id",
        "prefecture_code",
        "prev_prefecture_code",
        F.col("prefecture_code_changed_at").alias("prefecture_changed_at"),
    )


def customer_prefecture_moves(spark: SparkSession, root: str, bank: Bank | None = None) -> DataFrame:
    """Monthly counts of moves between prefectures from the customer version history."""
    d = (bank or Bank(spark, root)).dim_customer().where(F.col("customer_sk") != UNKNOWN_SK)
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    prev = F.lag("prefecture_code").over(w)
    moves = (
        d.withColumn("__pos", F.row_number().over(w))
        .withColumn("from_prefecture", prev)
        .where((F.col("__pos") > 1) & ~F.col("from_prefecture").eqNullSafe(F.col("prefecture_code")))
    )
    return moves.groupBy(
        month_of(utc_date("valid_from")).alias("month"),
        "from_prefecture",
        F.col("prefecture_code").alias("to_prefecture"),
    ).agg(F.count(F.lit(1)).alias("moves"))


# --- Type 1 dimensions and the calendar -----------------------------------------------

def dim_channel_scd1_upsert(
    spark: SparkSession, root: str, first: datetime = utc_instant(2025, 5, 1), second: datetime = SECOND_LOAD
) -> DataFrame:
    ref = Bank(spark, root).raw.ref_channel
    d1 = persist(dims.dim_channel_load(None, snaps.channel_snapshot(ref, first)), "dim_channel", DIM_CHANNEL)
    return persist(dims.dim_channel_load(d1, snaps.channel_snapshot(ref, second)), "dim_channel", DIM_CHANNEL)


def dim_atm_location_scd1_upsert(
    spark: SparkSession, root: str, first: datetime = utc_instant(2025, 7, 1), second: datetime = SECOND_LOAD
) -> DataFrame:
    site = Bank(spark, root).raw.atm_site
    d1 = persist(dims.dim_atm_location_load(None, snaps.atm_location_snapshot(site, first), first),
                 "dim_atm_location", DIM_ATM_LOCATION)
    d2 = dims.dim_atm_location_load(d1, snaps.atm_location_snapshot(site, second), second)
    return persist(d2, "dim_atm_location", DIM_ATM_LOCATION)


def dim_date_calendar(spark: SparkSession, root: str, load_date: datetime = LOAD_TIME) -> DataFrame:
    """Rebuild the calendar whole, into a new location."""
    return persist(Bank(spark, root).calendar(load_date), "dim_date", DIM_DATE)


# --- facts -------------------------------------------------------------------------------

def _fact_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        spec = FACTS[name]
        return persist_fact(Bank(spark, root).fact(name), name, spec.schema)

    job.__name__ = f"{name}_load"
    job.__doc__ = f"Full build of {name}, written partitioned by date_sk and read back."
    return job


fact_deposit_load = _fact_job("fact_deposit")
fact_withdrawal_load = _fact_job("fact_withdrawal")
fact_transfer_load = _fact_job("fact_transfer")
fact_balance_view_load = _fact_job("fact_balance_view")
fact_account_open_load = _fact_job("fact_account_open")


def fact_deposit_current_only_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The deposit fact with lookups that also require ``is_current``, as the source models did."""
    spec = FACTS["fact_deposit"]
    return persist_fact(Bank(spark, root).fact("fact_deposit", current_only=True), "fact_deposit_current_only",
                        spec.schema)
