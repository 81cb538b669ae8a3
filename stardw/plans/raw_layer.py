"""Raw-layer jobs: landing deliveries, clean lookups and the ledger's current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardw.operators.dedup import latest_delivery, top_per_key
from stardw.session import new_location, use_utc
from stardw.sources.landing import LANDING, land_table, read_landed
from stardw.sources.raw import RawTables


def _land(spark: SparkSession, root: str, table: str, target: str | None = None) -> DataFrame:
    use_utc(spark)
    return land_table(spark, root, table, target or new_location(spark, "raw"))


def land_ledger_txn(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land the ledger delivery, partitioned by event day, every delivered row kept."""
    return _land(spark, root, "ledger_txn", target)


def land_atm_txn(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land the ATM network transactions, partitioned by transaction day."""
    return _land(spark, root, "atm_txn", target)


def land_transfer_order(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land the transfer orders, partitioned by initiation day."""
    return _land(spark, root, "transfer_order", target)


def land_app_event(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land the app events, partitioned by event day, client retries included."""
    return _land(spark, root, "app_event", target)


MASTER_TABLES = ("cust_master", "cust_address_hist", "acct_master", "acct_status_hist")


def land_master_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land the customer and account masters and histories; rows landed per table and day."""
    use_utc(spark)
    target = target or new_location(spark, "raw")
    parts = []
    for t in MASTER_TABLES:
        land_table(spark, root, t, target)
        landed = read_landed(spark, target, t)
        parts.append(
            landed.groupBy(F.col(LANDING[t].day_col).alias("part_date"))
            .agg(F.count(F.lit(1)).alias("rows_landed"))
            .select(F.lit(t).alias("table_name"), "part_date", "rows_landed")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reference_lookups(ref_code: DataFrame, ref_channel: DataFrame, ref_bank: DataFrame) -> DataFrame:
    """One row per (lookup, code) across the code dictionary, channels and bank branches.

    Codes are kept exactly as given.  Channels take their latest delivery;
    for the dictionary and the banks the smallest name wins among distinct
    rows sharing a code.
    """
    codes = ref_code.select(
        F.col("code_set").alias("lookup"),
        "code",
        F.col("code_name").alias("name"),
        F.when(F.col("code_set") == F.lit("CURRENCY"), F.col("minor_unit")).alias("minor_unit"),
    )
    banks = ref_bank.select(
        F.lit("BANK_BRANCH").alias("lookup"),
        F.concat(F.col("bank_code"), F.lit("-"), F.col("branch_code")).alias("code"),
        F.concat(F.col("bank_name"), F.lit(" "), F.col("branch_name")).alias("name"),
        F.lit(None).cast("long").alias("minor_unit"),
    )
    smallest = top_per_key(
        codes.unionByName(banks).distinct(),
        ["lookup", "code"],
        [F.col("name").asc_nulls_last(), F.col("minor_unit").asc_nulls_last()],
    )
    channels = latest_delivery(ref_channel, "channel_code").select(
        F.lit("CHANNEL").alias("lookup"),
        F.col("channel_code").alias("code"),
        F.col("channel_name").alias("name"),
        F.lit(None).cast("long").alias("minor_unit"),
    )
    return smallest.unionByName(channels)


def load_reference_lookups(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Clean lookups for the dimension jobs, written as one table (partition) per code set."""
    raw = RawTables(spark, root)
    target = target or new_location(spark, "lookups")
    reference_lookups(raw.ref_code, raw.ref_channel, raw.ref_bank).write.partitionBy("lookup").parquet(target)
    return spark.read.schema("code string, name string, minor_unit bigint, lookup string").parquet(target).select(
        "lookup", "code", "name", "minor_unit"
    )


def ledger_latest_delivery(spark: SparkSession, root: str) -> DataFrame:
    """One current row per transaction: the latest delivery, corrections and repeats resolved."""
    return latest_delivery(RawTables(spark, root).ledger_txn, "txn_id")
