"""Facts that follow one thing through time: accounts up to everyday use, transfers through their statuses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stardw.functions.keys import UNKNOWN_SK, utc_date
from stardw.operators.dedup import top_per_key
from stardw.plans.loads import persist_fact
from stardw.plans.warehouse import Bank
from stardw.schemas import FACT_TRANSFER_STATUS

MILESTONES = {
    "first_deposit_ts": "fact_deposit",
    "first_withdrawal_ts": "fact_withdrawal",
    "first_transfer_ts": "fact_transfer",
    "first_balance_view_ts": "fact_balance_view",
}
#: The statuses of a transfer, in the order that counts at the same instant.
STATUSES = ("PENDING", "SENT", "SETTLED", "FAILED")


def account_onboarding_milestones(spark: SparkSession, root: str, bank: Bank | None = None) -> DataFrame:
    """One row per account: when it was opened and first used in each way, and the days until its first use.

    The facts are reduced to one row per account version before versions are
    brought together, so a busy account moves as little as any other.
    """
    bank = bank or Bank(spark, root)
    firsts = [
        bank.fact(fact).where((F.col("account_sk") != UNKNOWN_SK) & F.col("event_ts").isNotNull())
        .groupBy("account_sk").agg(F.min("event_ts").alias("at")).withColumn("milestone", F.lit(name))
        for name, fact in MILESTONES.items()
    ]
    versions = bank.dim_account().select("account_sk", "account_id")
    reached = reduce(DataFrame.unionByName, firsts).join(versions, "account_sk").groupBy("account_id").agg(
        *[F.min(F.when(F.col("milestone") == name, F.col("at"))).alias(name) for name in MILESTONES])
    opened = bank.fact("fact_account_open").select(F.col("event_id").alias("account_id"), F.col("event_ts").alias("opened_at"))
    days = F.datediff(utc_date(F.least(*MILESTONES)), utc_date("opened_at")).cast("long")
    return opened.join(reached, "account_id", "left").select("account_id", "opened_at", *MILESTONES, days.alias("days_to_first_use"))


def status_changes(reports: DataFrame) -> DataFrame:
    """Each transfer's changes of status, in time order, with the status before and the whole seconds spent in it.

    Reports that repeat the status before them are no change.  Arrival order
    doesn't matter; of reports of one status at one instant the last to land
    counts.
    """
    valid = reports.where(F.col("status_code").isin(*STATUSES) & F.col("status_ts").isNotNull())
    once = top_per_key(valid, ["transfer_id", "status_ts", "status_code"], [F.col("_ingested_at").desc_nulls_last(), F.col("reason_code").asc_nulls_last()])
    place = F.array_position(F.array(*[F.lit(s) for s in STATUSES]), F.col("status_code"))
    in_time = Window.partitionBy("transfer_id").orderBy("status_ts", place)
    changes = once.withColumn("__before", F.lag("status_code").over(in_time)).where(~F.col("status_code").eqNullSafe(F.col("__before")))
    since = F.unix_micros("status_ts") - F.unix_micros(F.lag("status_ts").over(in_time))
    return changes.select(
        "transfer_id", "status_ts", "status_code", "reason_code",
        F.lag("status_code").over(in_time).alias("previous_status"), F.floor(since / 1_000_000).cast("long").alias("seconds_in_previous"))


def fact_transfer_status_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per transfer and status change, with the keys and amount of its transfer, written by day."""
    bank = Bank(spark, root)
    keys = ["customer_sk", "account_sk", "channel_sk"]
    transfers = bank.fact("fact_transfer").select(F.col("event_id").alias("transfer_id"), *keys, "amount", "dest_bank_code")
    keyed = status_changes(bank.raw.transfer_status_event).join(transfers, "transfer_id", "left")
    unknown = F.lit(UNKNOWN_SK).cast("long")
    whole = keyed.withColumns({k: F.coalesce(k, unknown) for k in keys}).withColumn("date_sk", utc_date("status_ts"))
    return persist_fact(whole, "fact_transfer_status", FACT_TRANSFER_STATUS, ["account_sk", "transfer_id"])
