"""Reporting marts over the bank star schema.

Every mart reads the full fact builds and the dimensions from history, and
answers through :func:`stardw.operators.star.star_query`: facts are
pre-aggregated by surrogate key before any dimension join, so a hot customer
or account never concentrates in one task.  Each function takes the session
and the folder of raw tables and returns a lazy DataFrame; with ``bank`` it
reads that warehouse's tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stardw.functions.keys import UNKNOWN_SK, utc_date
from stardw.operators.dedup import latest_delivery
from stardw.operators.star import Measure, bank_attributes, bank_dimensions, star_query
from stardw.plans.snapshots import atm_location_snapshot, code_names
from stardw.plans.warehouse import LOAD_TIME, Bank


def _dims(bank: Bank, calendar: bool = False, prefectures: bool = False):
    return bank_dimensions(
        bank.dim_customer(),
        bank.dim_account(),
        bank.channel_codes(),
        calendar=bank.calendar() if calendar else None,
        prefectures=code_names(bank.raw.ref_code, "PREFECTURE", "code", "name") if prefectures else None,
    )


def daily_deposits_by_channel_prefecture(spark: SparkSession, root: str, bank: Bank | None = None) -> DataFrame:
    """Deposits per day, channel and the customer's prefecture at the time of the deposit."""
    bank = bank or Bank(spark, root)
    out = star_query(
        {"dep": bank.fact("fact_deposit")},
        _dims(bank),
        bank_attributes(),
        ["date_sk", "channel_code", "customer.prefecture_code"],
        [Measure("deposits", "dep", "count"), Measure("amount_total", "dep", "sum", "amount")],
    )
    return out


def monthly_flow_rollup(spark: SparkSession, root: str, bank: Bank | None = None) -> DataFrame:
    """Monthly deposit and withdrawal volumes by account type, with month subtotals and a grand total."""
    bank = bank or Bank(spark, root)
    out = star_query(
        {"dep": bank.fact("fact_deposit"), "wd": bank.fact("fact_withdrawal")},
        _dims(bank),
        bank_attributes(),
        ["month", "account.account_type_code"],
        [
            Measure("deposit_count", "dep", "count"),
            Measure("withdrawal_count", "wd", "count"),
            Measure("deposit_amount", "dep", "sum", "amount"),
            Measure("withdrawal_amount", "wd", "sum", "amount"),
        ],
        subtotals=True,
        level_col="level",
        levels={0: "DETAIL", 1: "MONTH", 3: "ALL"},
    )
    return out.select(
        "level", "month", "account_type_code",
        "deposit_count", "withdrawal_count", "deposit_amount", "withdrawal_amount",
    )


def drill_across_daily_activity(spark: SparkSession, root: str, bank: Bank | None = None) -> DataFrame:
    """Deposits, withdrawals, transfers and balance views per day and customer prefecture."""
    bank = bank or Bank(spark, root)
    out = star_query(
        {
            "dep": bank.fact("fact_deposit"),
            "wd": bank.fact("fact_withdrawal"),
            "tr": bank.fact("fact_transfer"),
            "bv": bank.fact("fact_balance_view"),
        },
        _dims(bank),
        bank_attributes(),
        ["date_sk", "customer.prefecture_code"],
        [
            Measure("deposit_count", "dep", "count"),
            Measure("deposit_amount", "dep", "sum", "amount"),
            Measure("withdrawal_count", "wd", "count"),
            Measure("withdrawal_amount", "wd", "sum", "amount"),
            Measure("transfer_count", "tr", "count"),
            Measure("transfer_amount", "tr", "sum", "amount"),
            Measure("balance_views", "bv", "sum", "view_cnt"),
        ],
    )
    return out.select(
        "date_sk", "prefecture_code",
        "deposit_count", "deposit_amount", "withdrawal_count", "withdrawal_amount",
        "transfer_count", "transfer_amount",
        F.coalesce(F.col("balance_views"), F.lit(0)).cast("long").alias("balance_views"),
    )


def deposits_as_was_vs_as_is(spark: SparkSession, root: str, bank: Bank | None = None) -> DataFrame:
    """Deposit totals by the customer's prefecture when depositing and by the current prefecture."""
    bank = bank or Bank(spark, root)
    dim = bank.dim_customer()
    part = bank.fact("fact_deposit").groupBy("customer_sk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")
    )
    versions = dim.select("customer_sk", "customer_id", F.col("prefecture_code").alias("was"))
    current = dim.where(F.col("is_current") & (F.col("customer_sk") != UNKNOWN_SK)).select(
        "customer_id", F.col("prefecture_code").alias("is_")
    )
    keyed = (
        part.join(versions, "customer_sk", "left")
        .join(current, "customer_id", "left")
        .withColumn("is_", F.when(F.col("customer_sk") == UNKNOWN_SK, F.lit(None)).otherwise(F.col("is_")))
        .withColumn("was", F.when(F.col("customer_sk") == UNKNOWN_SK, F.lit(None)).otherwise(F.col("was")))
    )
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("decimal(38,9)")
    stacked = keyed.select(F.col("was").alias("prefecture_code"), F.col("n").alias("wn"), F.col("amt").alias("wa"),
                           zero.alias("in_"), none.alias("ia")).unionByName(
        keyed.select(F.col("is_").alias("prefecture_code"), zero.alias("wn"), none.alias("wa"),
                     F.col("n").alias("in_"), F.col("amt").alias("ia"))
    )
    return stacked.groupBy("prefecture_code").agg(
        F.sum("wn").cast("long").alias("deposits_as_was"),
        F.sum("wa").alias("amount_as_was"),
        F.sum("in_").cast("long").alias("deposits_as_is"),
        F.sum("ia").alias("amount_as_is"),
    )


def account_openings_by_month_type(spark: SparkSession, root: str, bank: Bank | None = None) -> DataFrame:
    """Account openings per month by account type as it was at opening."""
    bank = bank or Bank(spark, root)
    out = star_query(
        {"open": bank.fact("fact_account_open")},
        _dims(bank),
        bank_attributes(),
        ["month", "account.account_type_code"],
        [Measure("openings", "open", "sum", "account_cnt")],
    )
    return out.select("month", "account_type_code",
                      F.col("openings").cast("long"))


def transfer_volume_by_dest_bank(spark: SparkSession, root: str, bank: Bank | None = None) -> DataFrame:
    """Monthly outgoing transfer volume per destination bank, with the bank's name."""
    bank = bank or Bank(spark, root)
    out = star_query(
        {"tr": bank.fact("fact_transfer")},
        _dims(bank),
        bank_attributes(),
        ["month", "dest_bank_code"],
        [Measure("transfers", "tr", "count"), Measure("amount_total", "tr", "sum", "amount"),
         Measure("fee_total", "tr", "sum", "fee_amount")],
    )
    names = bank.raw.ref_bank.groupBy(F.col("bank_code").alias("dest_bank_code")).agg(
        F.min("bank_name").alias("bank_name")
    )
    return out.join(names, "dest_bank_code", "left").select(
        "month", "dest_bank_code", "bank_name", "transfers", "amount_total", "fee_total"
    )


def balance_views_by_channel_weekday(spark: SparkSession, root: str, bank: Bank | None = None) -> DataFrame:
    """Balance views per weekday (from the calendar, Sunday 0) and channel."""
    bank = bank or Bank(spark, root)
    out = star_query(
        {"bv": bank.fact("fact_balance_view")},
        _dims(bank, calendar=True),
        bank_attributes(),
        ["weekday", "channel_code"],
        [Measure("views", "bv", "sum", "view_cnt")],
    )
    return out.select("weekday", "channel_code", F.col("views").cast("long"))


def customer_monthly_activity(spark: SparkSession, root: str, bank: Bank | None = None) -> DataFrame:
    """Per customer and month: deposits, withdrawals and balance views."""
    bank = bank or Bank(spark, root)
    out = star_query(
        {"dep": bank.fact("fact_deposit"), "wd": bank.fact("fact_withdrawal"),
         "bv": bank.fact("fact_balance_view")},
        _dims(bank),
        bank_attributes(),
        ["customer.customer_id", "month"],
        [
            Measure("deposit_count", "dep", "count"),
            Measure("deposit_amount", "dep", "sum", "amount"),
            Measure("withdrawal_count", "wd", "count"),
            Measure("withdrawal_amount", "wd", "sum", "amount"),
            Measure("balance_views", "bv", "sum", "view_cnt"),
        ],
    )
    return out.select(
        "customer_id", "month", "deposit_count", "deposit_amount",
        "withdrawal_count", "withdrawal_amount",
        F.coalesce(F.col("balance_views"), F.lit(0)).cast("long").alias("balance_views"),
    )


def account_daily_net_flow(spark: SparkSession, root: str, bank: Bank | None = None) -> DataFrame:
    """Net money per account and day: deposits less withdrawals, outgoing transfers and all fees.

    Every contribution is negated before it is summed, never subtracted, so
    the result stays exact at scale 9 (decimal ``-`` would drop a digit).
    """
    bank = bank or Bank(spark, root)
    zero = F.lit(0).cast("decimal(38,9)")

    def signed(fact: DataFrame, sign: int) -> DataFrame:
        # Each fact row contributes its signed amount (counted as the row) and its negated fee.
        amt = F.coalesce(F.col("amount"), zero)
        fee = F.coalesce(F.col("fee_amount"), zero)
        parts = F.array(
            F.struct((amt if sign > 0 else -amt).alias("v"), F.lit(1).alias("r")),
            F.struct((-fee).alias("v"), F.lit(0).alias("r")),
        )
        return fact.select("account_sk", "date_sk", F.inline(parts))

    rows = (
        signed(bank.fact("fact_deposit"), 1)
        .unionByName(signed(bank.fact("fact_withdrawal"), -1))
        .unionByName(signed(bank.fact("fact_transfer"), -1))
    )
    part = rows.groupBy("account_sk", "date_sk").agg(
        F.sum("v").alias("v"), F.sum("r").cast("long").alias("rows")
    )
    accounts = bank.dim_account().select("account_sk", "account_id")
    return part.join(accounts, "account_sk", "left").groupBy("account_id", "date_sk").agg(
        F.sum("v").cast("decimal(38,9)").alias("net_amount"), F.sum("rows").cast("long").alias("rows")
    )


def top_accounts_by_monthly_deposits(spark: SparkSession, root: str, bank: Bank | None = None, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest deposit totals in each month (ties by account_id)."""
    bank = bank or Bank(spark, root)
    dep = bank.fact("fact_deposit").where(
        (F.col("account_sk") != UNKNOWN_SK) & F.col("date_sk").isNotNull() & F.col("amount").isNotNull()
    )
    totals = star_query(
        {"dep": dep},
        _dims(bank),
        bank_attributes(),
        ["month", "account.account_id"],
        [Measure("amount_total", "dep", "sum", "amount"), Measure("deposits", "dep", "count")],
    )
    w = Window.partitionBy("month").orderBy(F.col("amount_total").desc(), F.col("account_id").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= k)
        .select("month", "rank", "account_id", "amount_total", "deposits")
    )


def dormant_account_activity(spark: SparkSession, root: str, bank: Bank | None = None) -> DataFrame:
    """Deposits and withdrawals on accounts dormant or closed at the time of the event."""
    bank = bank or Bank(spark, root)
    parts = []
    for kind, name in (("DEPOSIT", "fact_deposit"), ("WITHDRAWAL", "fact_withdrawal")):
        out = star_query(
            {"f": bank.fact(name)},
            _dims(bank),
            bank_attributes(),
            ["month", "account.status_code"],
            [Measure("events", "f", "count"), Measure("amount_total", "f", "sum", "amount")],
            where=F.col("status_code").isin("DORMANT", "CLOSED"),
        )
        parts.append(out.select("month", "status_code",
                                F.lit(kind).alias("kind"), "events", "amount_total"))
    return parts[0].unionByName(parts[1])


def fee_revenue_by_channel_month(spark: SparkSession, root: str, bank: Bank | None = None) -> DataFrame:
    """Monthly fee income by channel and transaction kind."""
    bank = bank or Bank(spark, root)
    parts = []
    for kind, name in (("DEPOSIT", "fact_deposit"), ("WITHDRAWAL", "fact_withdrawal"),
                       ("TRANSFER", "fact_transfer")):
        out = star_query(
            {"f": bank.fact(name)},
            _dims(bank),
            bank_attributes(),
            ["month", "channel_code"],
            [Measure("rows", "f", "count"), Measure("fee_total", "f", "sum", "fee_amount")],
        )
        parts.append(out.select("month", "channel_code", F.lit(kind).alias("kind"), "rows", "fee_total"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def star_query_any_grouping(
    spark: SparkSession,
    root: str,
    by: tuple[str, ...] = ("month", "channel_code", "prefecture_name"),
    subtotals: bool = True,
    bank: Bank | None = None,
) -> DataFrame:
    """General star query over all five facts.

    By default: every fact's count and amount by month, channel and the
    customer's prefecture name (snowflaked through the prefecture lookup),
    with rollup subtotals.  ``by`` may name any conformed attribute of
    :func:`stardw.operators.star.bank_attributes`.
    """
    bank = bank or Bank(spark, root)
    facts = {
        "dep": bank.fact("fact_deposit"),
        "wd": bank.fact("fact_withdrawal"),
        "tr": bank.fact("fact_transfer"),
        "bv": bank.fact("fact_balance_view"),
        "ao": bank.fact("fact_account_open"),
    }
    if "dest_bank_code" in by:  # only transfers have one
        none = F.lit(None).cast("string")
        facts = {k: f if "dest_bank_code" in f.columns else f.withColumn("dest_bank_code", none) for k, f in facts.items()}
    measures = [
        Measure("deposits", "dep", "count"), Measure("deposit_amount", "dep", "sum", "amount"),
        Measure("withdrawals", "wd", "count"), Measure("withdrawal_amount", "wd", "sum", "amount"),
        Measure("transfers", "tr", "count"), Measure("transfer_amount", "tr", "sum", "amount"),
        Measure("balance_views", "bv", "count"), Measure("account_openings", "ao", "count"),
    ]
    out = star_query(facts, _dims(bank, calendar="weekday" in by, prefectures=True), bank_attributes(),
                     list(by), measures, subtotals=subtotals, level_col="grouping_level" if subtotals else None,
                     levels={i: f"L{i}" for i in range(2 ** len(by))})
    return out


def atm_cash_by_site_day(spark: SparkSession, root: str, bank: Bank | None = None) -> DataFrame:
    """Daily ATM cash deposits and withdrawals per site, with the site's prefecture."""
    bank = bank or Bank(spark, root)
    atm = latest_delivery(bank.raw.atm_txn, "atm_txn_id")
    sites = atm_location_snapshot(bank.raw.atm_site, LOAD_TIME).select("atm_location_id", "prefecture_code")
    per_day = atm.groupBy(
        utc_date("atm_txn_ts").alias("txn_date"), "atm_location_id", "atm_txn_type_code"
    ).agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("amount_total"))
    return per_day.join(sites, "atm_location_id", "left").select(
        "txn_date", "atm_location_id", "atm_txn_type_code", "prefecture_code", "txn_count", "amount_total"
    )


__all__ = [
    "account_daily_net_flow",
    "account_openings_by_month_type",
    "atm_cash_by_site_day",
    "balance_views_by_channel_weekday",
    "customer_monthly_activity",
    "daily_deposits_by_channel_prefecture",
    "deposits_as_was_vs_as_is",
    "dormant_account_activity",
    "drill_across_daily_activity",
    "fee_revenue_by_channel_month",
    "monthly_flow_rollup",
    "star_query_any_grouping",
    "top_accounts_by_monthly_deposits",
    "transfer_volume_by_dest_bank",
]
