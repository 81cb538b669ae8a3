"""The five event facts, all built by one function from a small specification.

A fact build routes source rows by type code, keeps the latest delivery of
each event, resolves customer and account keys by interval lookup at the
event's time, resolves the channel by exact code, and adds ``date_sk``, the
event's UTC day.  A missed lookup gives key 0 and never drops a row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stardw.functions.keys import UNKNOWN_SK, ts_literal, utc_date, utc_instant
from stardw.operators.asof import lookup_many_as_of
from stardw.operators.dedup import latest_delivery
from stardw.plans.dimensions import channel_keys
from stardw.schemas import (
    FACT_ACCOUNT_OPEN,
    FACT_BALANCE_VIEW,
    FACT_DEPOSIT,
    FACT_TRANSFER,
    FACT_WITHDRAWAL,
)


@dataclass(frozen=True)
class FactSpec:
    """How one fact is cut from its source table."""

    name: str
    source: str
    event_id: str
    event_ts: str
    customer_id: str
    account_id: str
    channel: str  # a column name, or a quoted constant such as "'APP'"
    schema: T.StructType
    measures: dict[str, Callable[[], Column]] = field(default_factory=dict)
    route: Callable[[], Column] | None = None


def _c(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


def _one() -> Column:
    return F.lit(1).cast("long")


def _no_atm() -> Column:
    return F.lit(UNKNOWN_SK).cast("long")


FACTS: dict[str, FactSpec] = {
    "fact_account_open": FactSpec(
        "fact_account_open", "acct_master", "account_id", "opened_at", "customer_id", "account_id",
        "'APP'", FACT_ACCOUNT_OPEN, {"account_cnt": _one},
    ),
    "fact_deposit": FactSpec(
        "fact_deposit", "ledger_txn", "txn_id", "event_ts", "customer_id", "account_id", "channel_code",
        FACT_DEPOSIT, {"atm_location_sk": _no_atm, "amount": _c("amount"), "fee_amount": _c("fee_amount")},
        lambda: F.col("txn_type_code") == F.lit("DEPOSIT"),
    ),
    "fact_withdrawal": FactSpec(
        "fact_withdrawal", "ledger_txn", "txn_id", "event_ts", "customer_id", "account_id", "channel_code",
        FACT_WITHDRAWAL, {"atm_location_sk": _no_atm, "amount": _c("amount"), "fee_amount": _c("fee_amount")},
        lambda: F.col("txn_type_code") == F.lit("WITHDRAWAL"),
    ),
    "fact_transfer": FactSpec(
        "fact_transfer", "transfer_order", "transfer_id", "initiated_ts", "customer_id", "debit_account_id",
        "channel_code", FACT_TRANSFER,
        {"amount": _c("amount"), "fee_amount": _c("fee_amount"), "dest_bank_code": _c("dest_bank_code"),
         "dest_branch_code": _c("dest_branch_code")},
    ),
    "fact_balance_view": FactSpec(
        "fact_balance_view", "app_event", "event_id", "event_ts", "customer_id", "account_id", "channel_code",
        FACT_BALANCE_VIEW, {"view_cnt": _one},
        lambda: F.col("event_name") == F.lit("BALANCE_VIEW"),
    ),
}

# How facts are sorted within a day; the id splits an account with very many rows a day.
FACT_CLUSTER = ("account_sk", "customer_sk", "event_id")

# The mark a fact starts from when it holds no event time.
FLOOR = utc_instant(1900, 1, 1)


def routed(source: DataFrame, spec: FactSpec) -> DataFrame:
    """Source rows that belong to the fact (exact type code; case and blanks count)."""
    return source.where(spec.route()) if spec.route else source


def build_fact(
    source: DataFrame,
    spec: FactSpec,
    customers: DataFrame,
    accounts: DataFrame,
    ref_channel: DataFrame,
    current_only: bool = False,
    routed_already: bool = False,
) -> DataFrame:
    """Fact rows from raw source rows: one per event id, keys resolved as of the event's time.

    ``customers`` and ``accounts`` are Type 2 version tables.  ``current_only``
    makes the lookups also require ``is_current``, as the source models did.
    """
    rows = source if routed_already else routed(source, spec)
    latest = latest_delivery(rows, spec.event_id)
    chan = F.expr(spec.channel) if spec.channel.startswith("'") else F.col(spec.channel)
    events = latest.select(
        F.col(spec.event_id).alias("event_id"),
        F.col(spec.event_ts).alias("event_ts"),
        F.col(spec.customer_id).alias("__customer_id"),
        F.col(spec.account_id).alias("__account_id"),
        chan.alias("__code"),
        *[f().alias(n) for n, f in spec.measures.items()],
    )
    keyed = lookup_many_as_of(
        events,
        [
            (customers, "__customer_id", "customer_id", "customer_sk", "customer_sk"),
            (accounts, "__account_id", "account_id", "account_sk", "account_sk"),
        ],
        ts="event_ts",
        current_only=current_only,
    )
    codes = channel_keys(ref_channel)
    if spec.channel.startswith("'"):
        # A constant channel: one scalar subquery instead of a join against a literal.
        const = codes.where(F.col("__chan_code") == F.expr(spec.channel)).agg(F.max("__channel_sk")).scalar()
        keyed = keyed.withColumn("channel_sk", F.coalesce(const, F.lit(UNKNOWN_SK).cast("long")))
    else:
        keyed = keyed.join(codes, F.col("__code") == F.col("__chan_code"), "left").withColumn(
            "channel_sk", F.coalesce(F.col("__channel_sk"), F.lit(UNKNOWN_SK).cast("long"))
        )
    return keyed.withColumn("date_sk", utc_date("event_ts")).select(*spec.schema.fieldNames())


def high_water(fact: DataFrame, ts: str = "event_ts", floor: datetime = FLOOR) -> DataFrame:
    """One row, ``mark``: the fact's newest event time, or ``floor`` when it has none."""
    return fact.agg(F.coalesce(F.max(ts), ts_literal(floor)).alias("mark"))


def after_mark(
    source: DataFrame,
    ts: str,
    mark: datetime,
    lookback: timedelta | None = None,
    day_col: str | None = None,
) -> DataFrame:
    """Source rows strictly newer than ``mark`` (less ``lookback``); NULL times are excluded.

    The time predicate is pushed into the Parquet scan.  For a source landed
    partitioned by day, ``day_col`` adds the same bound on the partition
    column, so whole days are pruned before any file is opened.
    """
    start = mark - lookback if lookback else mark
    cond = F.col(ts) > ts_literal(start)
    if day_col:
        cond = cond & (F.col(day_col) >= F.lit(start.astimezone(timezone.utc).date()))
    return source.where(cond)
