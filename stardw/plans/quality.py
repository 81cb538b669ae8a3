"""Data-quality audits of the raw layer and of built dimensions.

Reference checks first count the child rows per key value (a partially
aggregated ``groupBy``, so a hot key becomes one row per task) and only then
anti-join the distinct values against the parent, so no join sees the raw
rows of a hot account.  Each audit returns one small report DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stardw.functions.keys import UNKNOWN_SK
from stardw.plans import loads
from stardw.plans.warehouse import Bank
from stardw.schemas import RAW_IDS
from stardw.sources.raw import RawTables

LEDGER_TYPES = ("DEPOSIT", "WITHDRAWAL", "TRANSFER_IN", "TRANSFER_OUT")


def _one_row(report: DataFrame, **labels: str) -> DataFrame:
    return report.select(*[F.lit(v).alias(k) for k, v in labels.items()], *report.columns)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_rows(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row count frames side by side, without a join.

    Every value is stacked as ``(name, value)`` and pivoted back in one
    aggregation; the result has the frames' columns in order.
    """
    names = [c for f in frames for c in f.columns]
    stacked = _union([
        f.select(F.explode(F.array(*[F.struct(F.lit(c).alias("m"), F.col(c).cast("long").alias("v"))
                                     for c in f.columns])).alias("x")).select("x.m", "x.v")
        for f in frames
    ])
    return stacked.groupBy().pivot("m", names).agg(F.sum("v")).select(*names)


def orphan_counts(child: DataFrame, col: str, parent_values: DataFrame) -> DataFrame:
    """One row: ``orphan_rows`` and ``orphan_values`` of non-NULL ``col`` values absent from the parent."""
    per_value = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    parents = parent_values.select(F.col(parent_values.columns[0]).alias("__v")).distinct()
    orphans = per_value.join(parents, "__v", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).alias("orphan_values"),
    )


def raw_ledger_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows breaking each data rule, counted over all rows as delivered."""
    raw = RawTables(spark, root)
    ledger = raw.ledger_txn
    rules = ledger.agg(
        F.count_if(F.col("customer_id").isNull()).alias("null_customer"),
        F.count_if(F.col("event_ts").isNull()).alias("null_event_ts"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(~F.coalesce(F.col("txn_type_code").isin(*LEDGER_TYPES), F.lit(False))).alias("bad_type"),
        F.count_if(
            F.col("_ingested_at") > F.col("event_ts") + F.expr("INTERVAL 24 HOURS")
        ).alias("late_row"),
        F.count(F.lit(1)).alias("__rows"),
    )
    distinct_rows = ledger.groupBy(*ledger.columns).count().agg(F.count(F.lit(1)).alias("__distinct_rows"))
    distinct_ids = ledger.select("txn_id").distinct().agg(F.count(F.lit(1)).alias("__ids"))
    codes = raw.ref_channel.select("channel_code")
    bad_channel = orphan_counts(ledger, "channel_code", codes).select(F.col("orphan_rows").alias("n"))
    null_channel = ledger.agg(F.count_if(F.col("channel_code").isNull()).alias("n"))
    unknown_account = orphan_counts(ledger, "account_id", raw.acct_master.select("account_id")).select(
        F.col("orphan_rows").alias("n")
    )
    pairs = ledger.where(F.col("customer_id").isNotNull()).groupBy("account_id", "customer_id").agg(
        F.count(F.lit(1)).alias("__n")
    )
    owners = raw.acct_master.select("account_id", "customer_id").distinct()
    owner_mismatch = pairs.join(owners, ["account_id", "customer_id"], "left_anti").agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("n")
    )

    counts = merge_rows(
        rules,
        distinct_rows,
        distinct_ids,
        bad_channel.select(F.col("n").alias("__orphan_channel")),
        null_channel.select(F.col("n").alias("__null_channel")),
        unknown_account.select(F.col("n").alias("unknown_account")),
        owner_mismatch.select(F.col("n").alias("owner_mismatch")),
    ).select(
        "*",
        (F.col("__orphan_channel") + F.col("__null_channel")).alias("bad_channel"),
        (F.col("__rows") - F.col("__distinct_rows")).alias("repeat_row"),
        (F.col("__distinct_rows") - F.col("__ids")).alias("redelivered_id"),
    )
    order = ["null_customer", "null_event_ts", "null_amount", "bad_type", "bad_channel", "repeat_row",
             "redelivered_id", "unknown_account", "owner_mismatch", "late_row"]
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("failing_rows"))
                            for r in order])).alias("x")
    ).select("x.rule", "x.failing_rows")


_GRAIN_TIME = {
    "ledger_txn": "event_ts",
    "atm_txn": "atm_txn_ts",
    "transfer_order": "initiated_ts",
    "app_event": "event_ts",
    "cust_master": "_ingested_at",
    "acct_master": "_ingested_at",
    "atm_site": "_ingested_at",
    "ref_channel": "_ingested_at",
}


def grain_report(df: DataFrame, id_col: str, time_col: str) -> DataFrame:
    """rows, distinct_ids, repeated_rows, redelivered_ids and null_time_rows of one table."""
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_id = whole.groupBy(id_col).agg(F.count(F.lit(1)).alias("__versions"))
    totals = whole.agg(
        F.sum("__n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("__distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(time_col).isNull(), F.col("__n"))), F.lit(0)).cast("long").alias(
            "null_time_rows"
        ),
    )
    ids = per_id.agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("__versions") >= 2).alias("redelivered_ids"),
    )
    return merge_rows(totals, ids).select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "distinct_ids",
        (F.coalesce("rows", F.lit(0)) - F.col("__distinct_rows")).cast("long").alias("repeated_rows"),
        "redelivered_ids",
        "null_time_rows",
    )


def audit_source_grain(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate grain of each raw table: repeated rows, re-delivered ids, rows without a time."""
    raw = RawTables(spark, root)
    return _union([
        _one_row(grain_report(getattr(raw, t), RAW_IDS[t], c), table_name=t) for t, c in _GRAIN_TIME.items()
    ])


_REFERENCES = (
    ("ledger_txn", "account_id", "acct_master", "account_id"),
    ("atm_txn", "account_id", "acct_master", "account_id"),
    ("transfer_order", "debit_account_id", "acct_master", "account_id"),
    ("app_event", "account_id", "acct_master", "account_id"),
    ("acct_status_hist", "account_id", "acct_master", "account_id"),
    ("ledger_txn", "customer_id", "cust_master", "customer_id"),
    ("app_event", "customer_id", "cust_master", "customer_id"),
    ("acct_master", "customer_id", "cust_master", "customer_id"),
    ("cust_address_hist", "customer_id", "cust_master", "customer_id"),
    ("atm_txn", "atm_location_id", "atm_site", "atm_location_id"),
    ("transfer_order", "dest_bank_code", "ref_bank", "bank_code"),
)


def audit_orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """References in raw tables that point at no row of their master or lookup."""
    raw = RawTables(spark, root)
    return _union([
        _one_row(orphan_counts(getattr(raw, c), cc, getattr(raw, p).select(pc)),
                 child=f"{c}.{cc}", parent=f"{p}.{pc}")
        for c, cc, p, pc in _REFERENCES
    ])


def history_interval_report(hist: DataFrame, key: str) -> DataFrame:
    """keys, overlap/gap/no-open/multi-open keys, inverted and flag-mismatch rows of one history."""
    h = hist.distinct()
    w = Window.partitionBy(key).orderBy(F.col("valid_from").asc(), F.col("valid_to").asc_nulls_last())
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    far = F.lit("9999-12-31 00:00:00").cast("timestamp")
    prev_end = F.max(F.coalesce(F.col("valid_to"), far)).over(before)
    same_bounds = (F.lag("valid_from").over(w) == F.col("valid_from")) & F.lag("valid_to").over(w).eqNullSafe(
        F.col("valid_to")
    )
    rows = h.select(
        key,
        ((F.col("valid_from") < prev_end) | F.coalesce(same_bounds, F.lit(False))).alias("overlap"),
        (F.col("valid_to").isNotNull() & (F.col("valid_to") < F.lead("valid_from").over(w))).alias("gap"),
        F.col("valid_to").isNull().alias("open"),
        (F.col("valid_to") <= F.col("valid_from")).alias("inverted"),
        (F.col("is_current").isNull() | (F.col("is_current") != F.col("valid_to").isNull())).alias("mismatch"),
    )
    per_key = rows.groupBy(key).agg(
        F.max(F.coalesce("overlap", F.lit(False)).cast("int")).alias("overlap"),
        F.max(F.coalesce("gap", F.lit(False)).cast("int")).alias("gap"),
        F.sum(F.col("open").cast("int")).alias("open"),
        F.count_if(F.coalesce("inverted", F.lit(False))).alias("inverted"),
        F.count_if("mismatch").alias("mismatch"),
    )
    return per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("overlap").cast("long").alias("overlap_keys"),
        F.sum("gap").cast("long").alias("gap_keys"),
        F.count_if(F.col("open") == 0).alias("no_open_keys"),
        F.count_if(F.col("open") >= 2).alias("multi_open_keys"),
        F.coalesce(F.sum("inverted"), F.lit(0)).cast("long").alias("inverted_rows"),
        F.coalesce(F.sum("mismatch"), F.lit(0)).cast("long").alias("flag_mismatch_rows"),
    )


def audit_history_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Overlaps, gaps, open-row counts and flag mismatches in the raw history tables."""
    raw = RawTables(spark, root)
    return _union([
        _one_row(history_interval_report(raw.cust_address_hist, "customer_id"), table_name="cust_address_hist"),
        _one_row(history_interval_report(raw.acct_status_hist, "account_id"), table_name="acct_status_hist"),
    ])


def dimension_interval_report(dim: DataFrame, sk: str, key: str) -> DataFrame:
    """versions, multi-current, overlap and gap keys, duplicate and zero keys of a Type 2 dimension."""
    d = dim.where(~((F.col(sk) == UNKNOWN_SK) & (F.col(key) == F.lit("UNKNOWN"))))
    w = Window.partitionBy(key).orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    marked = d.select(
        key,
        sk,
        "is_current",
        (nxt.isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > nxt))).alias("overlap"),
        (nxt.isNotNull() & (F.col("valid_to") < nxt)).alias("gap"),
    )
    per_key = marked.groupBy(key).agg(
        F.count_if(F.coalesce("is_current", F.lit(False))).alias("cur"),
        F.max(F.col("overlap").cast("int")).alias("overlap"),
        F.max(F.coalesce("gap", F.lit(False)).cast("int")).alias("gap"),
        F.count(F.lit(1)).alias("n"),
    ).agg(
        F.sum("n").cast("long").alias("versions"),
        F.count_if(F.col("cur") > 1).alias("multi_current_keys"),
        F.coalesce(F.sum("overlap"), F.lit(0)).cast("long").alias("overlap_keys"),
        F.coalesce(F.sum("gap"), F.lit(0)).cast("long").alias("gap_keys"),
    )
    keys = d.groupBy(sk).count().agg(
        F.count_if(F.col("count") > 1).alias("duplicate_sk"),
        F.coalesce(F.sum(F.when(F.col(sk) == UNKNOWN_SK, F.col("count"))), F.lit(0)).cast("long").alias(
            "zero_sk_rows"
        ),
    )
    return merge_rows(per_key, keys).select(
        F.coalesce("versions", F.lit(0)).cast("long").alias("versions"),
        "multi_current_keys", "overlap_keys", "gap_keys", "duplicate_sk", "zero_sk_rows",
    )


def audit_dimension_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Interval and key checks of the built Type 2 customer and account dimensions."""
    bank = Bank(spark, root)
    audited = [
        ("dim_customer_scd2_merge", loads.dim_customer_scd2_merge(spark, root), "customer_sk", "customer_id"),
        ("dim_account_scd2_merge", loads.dim_account_scd2_merge(spark, root), "account_sk", "account_id"),
        ("dim_customer_from_history", bank.dim_customer(), "customer_sk", "customer_id"),
        ("dim_account_from_history", bank.dim_account(), "account_sk", "account_id"),
    ]
    return _union([_one_row(dimension_interval_report(d, sk, k), dimension=n) for n, d, sk, k in audited])
