"""Current-state snapshots of the bank's entities as of a load time.

A snapshot is the source side of every dimension load: one row per natural
key, taken from the latest delivery of the master that had landed by the load
time, flattened with the latest row of its history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stardw.functions.keys import ts_literal
from stardw.operators.dedup import latest_delivery, latest_history_row
from stardw.sources.raw import delivered_by

CUSTOMER_TRACKED = (
    "name", "birth_date", "gender_code", "status_code", "address_line", "city_name", "prefecture_code",
)
ACCOUNT_TRACKED = ("account_type_code", "currency_code", "status_code")
CHANNEL_ATTRS = ("channel_name", "channel_type", "platform_code", "active_flag")
ATM_ATTRS = ("provider_name", "prefecture_code", "city_name", "active_flag")


def code_names(ref_code: DataFrame, code_set: str, code: str, name: str) -> DataFrame:
    """``(code, name)`` for one code set of the code dictionary; the smallest name per code.

    The dictionary is a fixed-size lookup, so Spark broadcasts it by its
    measured size; no hint is needed.
    """
    return (
        ref_code.where(F.col("code_set") == F.lit(code_set))
        .groupBy(F.col("code").alias(code))
        .agg(F.min("code_name").alias(name))
    )


def customer_snapshot(cust_master: DataFrame, address_hist: DataFrame, as_of: datetime) -> DataFrame:
    """Each customer with the latest address as of ``as_of``; ``valid_from`` is the load time.

    Text is kept byte for byte.  Customers without an address get NULLs;
    history rows of customers absent from the master are dropped.
    """
    master = latest_delivery(delivered_by(cust_master, as_of), "customer_id")
    addr = latest_history_row(address_hist, "customer_id", as_of).select(
        "customer_id", "address_line", "city_name", "prefecture_code"
    )
    return master.join(addr, "customer_id", "left").select(
        "customer_id",
        F.col("legal_name").alias("name"),
        "birth_date",
        "gender_code",
        "status_code",
        "address_line",
        "city_name",
        "prefecture_code",
        ts_literal(as_of).alias("valid_from"),
    )


def with_account_names(df: DataFrame, ref_code: DataFrame) -> DataFrame:
    """Add the display names of account type, currency and status (exact code match)."""
    return (
        df.join(code_names(ref_code, "ACCOUNT_TYPE", "account_type_code", "account_type_name"),
                "account_type_code", "left")
        .join(code_names(ref_code, "CURRENCY", "currency_code", "currency_name"), "currency_code", "left")
        .join(code_names(ref_code, "ACCOUNT_STATUS", "status_code", "status_name"), "status_code", "left")
    )


def account_snapshot(
    acct_master: DataFrame, status_hist: DataFrame, ref_code: DataFrame, as_of: datetime
) -> DataFrame:
    """Each account with type, currency, latest history status and their names as of ``as_of``.

    The status comes from the history, never from the master's own column.
    """
    master = latest_delivery(delivered_by(acct_master, as_of), "account_id").drop("status_code")
    status = latest_history_row(status_hist, "account_id", as_of).select("account_id", "status_code")
    return with_account_names(master.join(status, "account_id", "left"), ref_code).select(
        "account_id",
        "account_type_code",
        "account_type_name",
        "currency_code",
        "currency_name",
        "status_code",
        "status_name",
        "opened_at",
        ts_literal(as_of).alias("valid_from"),
    )


def channel_snapshot(ref_channel: DataFrame, as_of: datetime) -> DataFrame:
    """The channel lookup as it stood at ``as_of``: latest delivery per code, all columns."""
    return latest_delivery(delivered_by(ref_channel, as_of), "channel_code").select(
        "channel_code", *CHANNEL_ATTRS, "_ingested_at"
    )


def atm_location_snapshot(atm_site: DataFrame, as_of: datetime) -> DataFrame:
    """The ATM site list at ``as_of`` with five descriptive columns (no coordinates, no audit)."""
    return latest_delivery(delivered_by(atm_site, as_of), "atm_location_id").select(
        "atm_location_id", *ATM_ATTRS
    )
