"""Wiring of the bank model: raw tables -> dimensions -> facts, all lazy.

``Bank(spark, root)`` builds nothing by itself; each method returns a lazy
DataFrame, so one query that uses several facts gets one plan in which Spark
reuses the identical dimension scans and shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardw.functions.keys import UNKNOWN_SK, utc_instant
from stardw.plans.dimensions import (
    build_calendar,
    channel_keys,
    dim_account_from_history,
    dim_customer_from_history,
)
from stardw.plans.facts import FACTS, build_fact
from stardw.session import use_utc
from stardw.sources.raw import RawTables

# The load time used by the standard warehouse jobs.
LOAD_TIME = utc_instant(2026, 1, 1)


class Bank:
    """The retail-bank star schema over one folder of raw tables."""

    def __init__(self, spark: SparkSession, root: str):
        use_utc(spark)
        self.spark = spark
        self.root = root
        self.raw = RawTables(spark, root)
        self._frames: dict[str, DataFrame] = {}

    def dim_customer(self) -> DataFrame:
        return self._once("dim_customer", lambda: dim_customer_from_history(
            self.raw.cust_master, self.raw.cust_address_hist))

    def dim_account(self) -> DataFrame:
        return self._once("dim_account", lambda: dim_account_from_history(
            self.raw.acct_master, self.raw.acct_status_hist, self.raw.ref_code))

    def channel_codes(self) -> DataFrame:
        """``(code, channel_sk)`` of every known channel."""
        return channel_keys(self.raw.ref_channel)

    def fact(
        self,
        name: str,
        current_only: bool = False,
        source: DataFrame | None = None,
        routed_already: bool = False,
    ) -> DataFrame:
        """A full build of fact ``name`` (e.g. ``fact_deposit``), or of ``source`` rows if given."""
        spec = FACTS[name]

        def build() -> DataFrame:
            src = source if source is not None else getattr(self.raw, spec.source)
            return build_fact(src, spec, self.dim_customer(), self.dim_account(), self.raw.ref_channel,
                              current_only, routed_already)

        if source is not None:
            return build()
        return self._once(f"{name}/{current_only}", build)

    def use_saved(self, name: str, frame: DataFrame) -> None:
        """Take ``frame`` as table ``name`` from now on instead of building it from raw tables."""
        self._frames[name] = frame

    def _once(self, key: str, make) -> DataFrame:
        # One lazy DataFrame per table and instance: later uses share its plan.
        if key not in self._frames:
            self._frames[key] = make()
        return self._frames[key]

    def calendar(self, load_date: datetime = LOAD_TIME) -> DataFrame:
        return self._once(f"calendar/{load_date.isoformat()}", lambda: self._calendar(load_date))

    def _calendar(self, load_date: datetime) -> DataFrame:
        r = self.raw
        return build_calendar(
            [
                (r.acct_master, "opened_at"),
                (r.ledger_txn, "event_ts"),
                (r.atm_txn, "atm_txn_ts"),
                (r.transfer_order, "initiated_ts"),
                (r.app_event, "event_ts"),
            ],
            load_date,
        )


class SavedBank(Bank):
    """The star schema of a saved warehouse: reads its tables, and of the raw ones only the bank lookup."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame], ref_bank: DataFrame):
        use_utc(spark)
        self.spark = spark
        self.raw = SimpleNamespace(ref_bank=ref_bank)
        self._frames = dict(tables)

    def dim_customer(self) -> DataFrame:
        return self._frames["dim_customer"]

    def dim_account(self) -> DataFrame:
        return self._frames["dim_account"]

    def channel_codes(self) -> DataFrame:
        known = self._frames["dim_channel"].where(F.col("channel_sk") != UNKNOWN_SK)
        return known.select(F.col("channel_code").alias("__chan_code"), F.col("channel_sk").alias("__channel_sk"))

    def fact(self, name: str) -> DataFrame:
        return self._frames[name]

    def calendar(self) -> DataFrame:
        return self._frames["dim_date"]
