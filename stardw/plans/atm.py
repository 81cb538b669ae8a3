"""ATM network transactions: pairing them with the ledger rows they produced, and the use of each site.

Pairs share account, direction and amount and lie within a time band.  Both
sides are swept in time order, and each row takes the nearest row of the other
side before and after it, so the work grows with the rows and not with the
pairs.  Time is cut into spans that are swept apart, rows near a border being
seen from both sides, so a busy account is spread over many tasks.  A pair is
kept when each side is the other's best candidate (smallest gap, then smallest
id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stardw.functions.keys import UNKNOWN_SK, surrogate_key
from stardw.operators.dedup import latest_delivery
from stardw.plans.facts import FACT_CLUSTER, FACTS
from stardw.plans.snapshots import atm_location_snapshot
from stardw.plans.warehouse import LOAD_TIME, Bank
from stardw.session import new_location
from stardw.sources.raw import RawTables
from stardw.sources.tables import read_table, upsert_partitions, write_partitioned

TOLERANCE_SECONDS = 300
#: Bands of time that are swept together.
SPAN_BANDS = 288
_LEDGER, _ATM = 0, 1
_DIRECTION = {"DEPOSIT": "CASH_DEPOSIT", "WITHDRAWAL": "CASH_WITHDRAWAL"}


def ledger_side(ledger: DataFrame) -> DataFrame:
    """Latest ledger deliveries on the ATM channel that moved cash and carry a time and an amount."""
    return latest_delivery(ledger, "txn_id").where(
        (F.col("channel_code") == F.lit("ATM"))
        & F.col("txn_type_code").isin(*_DIRECTION)
        & F.col("event_ts").isNotNull()
        & F.col("amount").isNotNull()
    )


def atm_side(atm_txn: DataFrame) -> DataFrame:
    """Latest delivery of each ATM transaction."""
    return latest_delivery(atm_txn, "atm_txn_id")


def _nearest(other_first: int, descending: bool) -> Column:
    """The nearest row of the other side at or before each row in time order (at or after it, if descending).

    Of rows at the same instant the one with the smallest id counts.
    """
    at = F.col("__at").desc() if descending else F.col("__at").asc()
    order = [at, F.when(F.col("__side") == other_first, 0).otherwise(1), F.col("__id").desc()]
    swept = Window.partitionBy("__acct", "__dir", "__amt", "__span").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = F.last(F.when(F.col("__side") == other_first, F.struct("__at", "__id", "__site")), ignorenulls=True).over(swept)
    return F.when(found.isNotNull(), F.struct(F.abs(found["__at"] - F.col("__at")).alias("gap"), found["__id"].alias("id"), found["__site"].alias("site")))


def match_pairs(ledger_rows: DataFrame, atm_rows: DataFrame, tolerance_s: int = TOLERANCE_SECONDS) -> DataFrame:
    """Mutually best (ledger, ATM) pairs: ``txn_id, atm_txn_id, atm_location_id, seconds_apart``."""
    band, span = tolerance_s * 1_000_000, tolerance_s * 1_000_000 * SPAN_BANDS
    direction = F.create_map(*[F.lit(x) for kv in _DIRECTION.items() for x in kv])
    common = [F.col("account_id").alias("__acct"), F.col("amount").alias("__amt")]
    ledger = ledger_rows.select(
        *common, direction[F.col("txn_type_code")].alias("__dir"), F.lit(_LEDGER).alias("__side"),
        F.col("txn_id").alias("__id"), F.unix_micros("event_ts").alias("__at"), F.lit(None).cast("string").alias("__site"))
    machine = atm_rows.where(F.col("atm_txn_ts").isNotNull() & F.col("amount").isNotNull()).select(
        *common, F.col("atm_txn_type_code").alias("__dir"), F.lit(_ATM).alias("__side"),
        F.col("atm_txn_id").alias("__id"), F.unix_micros("atm_txn_ts").alias("__at"), F.col("atm_location_id").alias("__site"))
    own = F.floor(F.col("__at") / span)
    spans = F.array_distinct(F.array(own, F.floor((F.col("__at") - band) / span), F.floor((F.col("__at") + band) / span)))
    rows = ledger.unionByName(machine).withColumn("__own", own).withColumn("__span", F.explode(spans))
    # One struct column per direction of the sweep; the lesser of both is the best candidate, by gap and then id.
    best = rows.select(
        "__side", "__id", "__own", "__span",
        F.when(F.col("__side") == _LEDGER, F.least(_nearest(_ATM, False), _nearest(_ATM, True)))
        .otherwise(F.least(_nearest(_LEDGER, False), _nearest(_LEDGER, True))).alias("best"),
    ).where((F.col("__own") == F.col("__span")) & (F.col("best.gap") <= band))
    of_ledger = best.where(F.col("__side") == _LEDGER).select(F.col("__id").alias("txn_id"), F.col("best.id").alias("atm_txn_id"), "best.site", "best.gap")
    of_atm = best.where(F.col("__side") == _ATM).select(F.col("best.id").alias("txn_id"), F.col("__id").alias("atm_txn_id"))
    return of_ledger.join(of_atm, ["txn_id", "atm_txn_id"], "left_semi").select(
        "txn_id", "atm_txn_id", F.col("site").alias("atm_location_id"), F.floor(F.col("gap") / 1_000_000).cast("long").alias("seconds_apart"))


def match_atm_to_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of ATM network transactions and the ledger rows they produced."""
    raw = RawTables(spark, root)
    return match_pairs(ledger_side(raw.ledger_txn), atm_side(raw.atm_txn))


def atm_ledger_reconciliation_breaks(spark: SparkSession, root: str) -> DataFrame:
    """ATM cash movements without a ledger row, and ATM-channel ledger rows without an ATM record."""
    raw = RawTables(spark, root)
    lg = ledger_side(raw.ledger_txn)
    at = atm_side(raw.atm_txn)
    pairs = match_pairs(lg, at)
    atm_breaks = at.join(pairs.select("atm_txn_id"), "atm_txn_id", "left_anti").select(
        F.lit("ATM").alias("side"), F.col("atm_txn_id").alias("id"), "account_id", "amount",
        F.col("atm_txn_ts").alias("ts"),
    )
    ledger_breaks = lg.join(pairs.select("txn_id"), "txn_id", "left_anti").select(
        F.lit("LEDGER").alias("side"), F.col("txn_id").alias("id"), "account_id", "amount",
        F.col("event_ts").alias("ts"),
    )
    return atm_breaks.unionByName(ledger_breaks)


def fact_deposit_with_atm_location(spark: SparkSession, root: str) -> DataFrame:
    """The deposit fact with its ATM location key filled from matched ATM transactions.

    The key is SK(atm_location_id) when the matched ATM row's site is a known
    site, else 0.  Only deposits whose key changes are upserted into the
    written fact.
    """
    bank = Bank(spark, root)
    spec = FACTS["fact_deposit"]
    path = new_location(spark, "fact_deposit")
    write_partitioned(bank.fact("fact_deposit"), path, "date_sk", FACT_CLUSTER)
    fact = read_table(spark, path, spec.schema)
    pairs = match_pairs(ledger_side(bank.raw.ledger_txn), atm_side(bank.raw.atm_txn))
    sites = bank.raw.atm_site.select(F.col("atm_location_id").alias("__site")).distinct()
    located = (
        pairs.join(sites, F.col("atm_location_id") == F.col("__site"), "inner")
        .select(F.col("txn_id").alias("event_id"), surrogate_key("atm_location_id").alias("__atm_sk"))
    )
    changed = (
        fact.join(located, "event_id", "inner")
        .where(F.col("__atm_sk") != F.col("atm_location_sk"))
        .withColumn("atm_location_sk", F.col("__atm_sk"))
        .select(*spec.schema.fieldNames())
    )
    upsert_partitions(spark, path, changed, "event_id", spec.schema, cluster_by=FACT_CLUSTER)
    return read_table(spark, path, spec.schema).select(
        "event_id", F.coalesce("atm_location_sk", F.lit(UNKNOWN_SK).cast("long")).alias("atm_location_sk")
    )


def atm_site_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and cash per ATM site and UTC hour of day, idle hours of known sites included.

    Transactions at unknown sites, without a site or without a time have rows of
    their own, so no transaction is missing from the counts.
    """
    raw = Bank(spark, root).raw
    zero = F.lit(0).cast("decimal(38,9)")

    def cash(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("atm_txn_type_code") == kind, F.col("amount"))), zero)

    hour = F.hour("atm_txn_ts").cast("long").alias("hour_band")
    used = atm_side(raw.atm_txn).groupBy("atm_location_id", hour).agg(
        F.count(F.lit(1)).alias("txn_count"), cash("CASH_DEPOSIT").alias("deposit_amount"), cash("CASH_WITHDRAWAL").alias("withdrawal_amount"))
    sites = atm_location_snapshot(raw.atm_site, LOAD_TIME).select("atm_location_id", "active_flag")
    idle = sites.select(
        "atm_location_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("hour_band"),
        F.lit(0).cast("long").alias("txn_count"), zero.alias("deposit_amount"), zero.alias("withdrawal_amount"))
    sums = [F.sum(c).alias(c) for c in ("txn_count", "deposit_amount", "withdrawal_amount")]
    bands = used.unionByName(idle).groupBy("atm_location_id", "hour_band").agg(*sums)
    return bands.join(sites, "atm_location_id", "left").select(
        "atm_location_id", "hour_band", "active_flag", "txn_count", "deposit_amount", "withdrawal_amount")
