"""Job-level checks against brute-force versions, exact counts and re-runs."""

from __future__ import annotations

import contextlib
import io
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from stardw.functions.keys import utc_instant
from stardw.plans import atm, loads, marts, quality, raw_layer, refresh, warehouse
from stardw.plans import dimensions as dims
from stardw.plans.facts import FACTS
from stardw.plans.warehouse import Bank
from stardw.schemas import DIM_CUSTOMER, RAW_SCHEMAS
from stardw.session import new_location
from stardw.sources import landing, tables
from stardw.sources.raw import RawTables, read_raw
from tests import compare


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_atm_pairs_equal_a_brute_force_pairing(spark, odd):
    raw = RawTables(spark, odd)
    got = sorted(tuple(r) for r in atm.match_atm_to_ledger(spark, odd).collect())
    lg = [r.asDict() for r in atm.ledger_side(raw.ledger_txn).collect()]
    at = [r.asDict() for r in atm.atm_side(raw.atm_txn).collect()]
    direction = {"DEPOSIT": "CASH_DEPOSIT", "WITHDRAWAL": "CASH_WITHDRAWAL"}
    cands = []
    for x in lg:
        for y in at:
            if y["atm_txn_ts"] is None or y["amount"] is None:
                continue
            if (x["account_id"], direction[x["txn_type_code"]], x["amount"]) != (
                    y["account_id"], y["atm_txn_type_code"], y["amount"]):
                continue
            gap = abs(x["event_ts"] - y["atm_txn_ts"])
            if gap <= timedelta(seconds=300):
                cands.append((gap, x["txn_id"], y["atm_txn_id"], y["atm_location_id"]))
    best_l = {}
    best_a = {}
    for gap, t, a, loc in cands:
        if t not in best_l or (gap, a) < best_l[t][:2]:
            best_l[t] = (gap, a, loc)
        if a not in best_a or (gap, t) < best_a[a]:
            best_a[a] = (gap, t)
    want = sorted(
        (t, a, loc, int(gap.total_seconds() // 1))
        for t, (gap, a, loc) in best_l.items() if best_a[a][1] == t
    )
    assert got == want


def test_reconciliation_breaks_cover_every_unpaired_row(spark, small):
    pairs = atm.match_atm_to_ledger(spark, small)
    breaks = atm.atm_ledger_reconciliation_breaks(spark, small)
    raw = RawTables(spark, small)
    n_atm = atm.atm_side(raw.atm_txn).count()
    n_ledger = atm.ledger_side(raw.ledger_txn).count()
    assert breaks.where("side = 'ATM'").count() == n_atm - pairs.count()
    assert breaks.where("side = 'LEDGER'").count() == n_ledger - pairs.count()


def test_star_query_equals_a_one_phase_group_by(spark, odd):
    out = marts.daily_deposits_by_channel_prefecture(spark, odd)
    got = compare.rows_of_spark(out)
    bank = Bank(spark, odd)
    fact = bank.fact("fact_deposit")
    cust = bank.dim_customer().select("customer_sk", "prefecture_code")
    chan = dims.channel_keys(bank.raw.ref_channel)
    direct = (
        fact.join(cust, "customer_sk", "left")
        .join(chan, F.col("channel_sk") == F.col("__channel_sk"), "left")
        .withColumn("channel_code", F.when(F.col("channel_sk") == 0, "UNK").otherwise(F.col("__chan_code")))
        .groupBy("date_sk", "channel_code", "prefecture_code")
        .agg(F.count(F.lit(1)).alias("deposits"), F.sum("amount").alias("amount_total"))
    )
    assert got == compare.rows_of_spark(direct.select(*out.columns))
    assert out.agg(F.sum("deposits")).first()[0] == fact.count()


def test_rollup_levels_add_up(spark, small):
    out = marts.monthly_flow_rollup(spark, small)
    total = out.where("level = 'ALL'").first()
    detail = out.where("level = 'DETAIL'").agg(F.sum("deposit_count"), F.sum("withdrawal_count")).first()
    assert (total.deposit_count, total.withdrawal_count) == tuple(detail)


def test_as_was_and_as_is_both_count_every_deposit(spark, odd):
    out = marts.deposits_as_was_vs_as_is(spark, odd).agg(F.sum("deposits_as_was"), F.sum("deposits_as_is")).first()
    n = Bank(spark, odd).fact("fact_deposit").count()
    assert tuple(out) == (n, n)


def test_top_accounts_has_at_most_ten_ranks_per_month(spark, small):
    out = marts.top_accounts_by_monthly_deposits(spark, small)
    assert out.groupBy("month").count().where("count > 10").count() == 0
    assert out.groupBy("month", "rank").count().where("count > 1").count() == 0


def test_landing_twice_gives_the_same_table(spark, odd):
    target = new_location(spark, "test_landing")
    once = compare.rows_of_spark(raw_layer.land_ledger_txn(spark, odd, target))
    twice = compare.rows_of_spark(raw_layer.land_ledger_txn(spark, odd, target))
    assert once == twice
    assert len(once) == read_raw(spark, odd, "ledger_txn").where("txn_id is not null and account_id is not null").count()


def test_landed_table_prunes_by_day(spark, small):
    target = new_location(spark, "test_landing")
    landed = raw_layer.land_ledger_txn(spark, small, target).where(F.col("event_date") == F.lit("2025-08-01"))
    assert "PartitionFilters: [isnotnull(event_date" in plan_text(landed)


def test_fact_scan_pushes_the_type_filter(spark, small):
    text = plan_text(Bank(spark, small).fact("fact_deposit"))
    assert "PushedFilters: [IsNotNull(txn_type_code), EqualTo(txn_type_code,DEPOSIT)]" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_quality_profile_has_every_rule(spark, odd):
    rules = {r.rule for r in quality.raw_ledger_quality_profile(spark, odd).collect()}
    assert rules == {"null_customer", "null_event_ts", "null_amount", "bad_type", "bad_channel", "repeat_row",
                     "redelivered_id", "unknown_account", "owner_mismatch", "late_row"}


def test_built_dimensions_pass_the_interval_audit(spark, small):
    for r in quality.audit_dimension_intervals(spark, small).collect():
        assert (r.multi_current_keys, r.overlap_keys, r.gap_keys, r.duplicate_sk, r.zero_sk_rows) == (0, 0, 0, 0, 0)


def test_chunked_replay_equals_daily_merges(spark, small):
    first = utc_instant(2025, 7, 1)
    n = 9
    got = compare.rows_of_spark(refresh.replay_daily_customer_scd2(spark, small, first=first, loads=n))
    dim = None
    for k in range(n):
        at = first + timedelta(days=k)
        dim = dims.dim_customer_load(dim, loads.customer_snapshot(spark, small, at), at)
        dim = loads.persist(dim, "test_replay", DIM_CUSTOMER)
    assert got == compare.rows_of_spark(dim)


def test_replay_resumes_after_a_stop(spark, small):
    first = utc_instant(2025, 7, 1)
    state = new_location(spark, "test_replay_state")
    refresh.replay_daily_customer_scd2(spark, small, first=first, loads=4, state=state)
    resumed = compare.rows_of_spark(refresh.replay_daily_customer_scd2(spark, small, first=first, loads=8,
                                                                       state=state))
    whole = compare.rows_of_spark(refresh.replay_daily_customer_scd2(spark, small, first=first, loads=8))
    assert resumed == whole


def _arrivals(spark, root, table, parts):
    """Delivery files cut from a raw table in landing-time order, one write per file."""
    folder = new_location(spark, "test_arrivals", table)
    rows = read_raw(spark, root, table).repartitionByRange(parts, F.col("_ingested_at").asc_nulls_first())
    staged = new_location(spark, "test_arrivals_staged", table)
    rows.withColumn("__slice", F.spark_partition_id()).write.partitionBy("__slice").parquet(staged)
    slices = spark.read.parquet(staged)
    return folder, [slices.where(F.col("__slice") == k).drop("__slice") for k in range(parts)]


@pytest.mark.parametrize("job", [quality.audit_orphan_keys,
                                 quality.audit_history_intervals, quality.audit_source_grain])
def test_reports_run_on_odd_rows(spark, odd, job):
    assert job(spark, odd).count() > 0


def test_star_query_by_an_attribute_that_one_fact_has(spark, small):
    found = marts.star_query_any_grouping(spark, small, by=("dest_bank_code",), subtotals=False).collect()
    transfers = Bank(spark, small).fact("fact_transfer").groupBy("dest_bank_code").count().collect()
    assert {r.dest_bank_code: r.transfers for r in found if r.transfers} == {r[0]: r[1] for r in transfers}


def _ledger(spark, *rows):
    """Ledger rows made up for a test, from (txn_id, account_id, day of January 2025, landing hour)."""
    fields = RAW_SCHEMAS["ledger_txn"]
    known = [
        {"txn_id": t, "account_id": a, "txn_type_code": "DEPOSIT", "channel_code": "ATM", "event_ts": datetime(2025, 1, day, 12),
         "_ingested_at": datetime(2025, 2, 1, hour)}
        for t, a, day, hour in rows
    ]
    return spark.createDataFrame([tuple(r.get(name) for name in fields.fieldNames()) for r in known], fields)


def test_a_corrected_delivery_replaces_the_earlier_one_whole(spark, monkeypatch):
    target, spec = new_location(spark, "test_landing"), landing.LANDING["ledger_txn"]

    def landed():
        return sorted((r.txn_id, r.event_date.day) for r in landing.read_landed(spark, target, "ledger_txn").collect())

    def refused():
        return [(r.account_id, r.reason) for r in landing.read_quarantine(spark, target, "ledger_txn").collect()]

    landing.land(_ledger(spark, ("t1", "a", 1, 0), ("t2", "a", 2, 0), (None, "b", 3, 0)), spec, target, "monday")
    landing.land(_ledger(spark, ("t9", "a", 1, 0)), spec, target, "tuesday")
    assert landed() == [("t1", 1), ("t2", 2), ("t9", 1)]
    assert refused() == [("b", "txn_id is null")]
    corrected = _ledger(spark, ("t1", "a", 3, 1), ("t2", "a", 3, 1))

    def stop(*_):
        raise RuntimeError("stopped before the marker")

    with monkeypatch.context() as patch:
        patch.setattr(landing, "write_version", stop)
        with pytest.raises(RuntimeError):
            landing.land(corrected, spec, target, "monday")
    assert landed() == [("t1", 1), ("t2", 2), ("t9", 1)]
    landing.land(corrected, spec, target, "monday")
    assert landed() == [("t1", 3), ("t2", 3), ("t9", 1)]
    assert refused() == []


def test_nightly_refresh_resumes_after_the_dimensions(spark, small, monkeypatch):
    state = new_location(spark, "nightly_test")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "build_fact", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.nightly_warehouse_refresh(spark, small, state=state)
    with monkeypatch.context() as patch:  # the dimensions are built once: facts read the committed ones
        patch.setattr(warehouse, "dim_customer_from_history", stop)
        patch.setattr(warehouse, "dim_account_from_history", stop)
        counts = {r.table_name: r.row_count for r in refresh.nightly_warehouse_refresh(spark, small, state=state).collect()}

    bank = Bank(spark, small)
    assert counts["dim_customer"] == bank.dim_customer().count()
    assert counts["dim_account"] == bank.dim_account().count()
    for name in ("fact_deposit", "fact_transfer"):
        path = tables.read_marker(spark, f"{state}/commits/{name}")
        keys = ["event_id", "customer_sk", "account_sk"]
        saved, built = tables.read_table(spark, path, FACTS[name].schema).select(*keys), bank.fact(name).select(*keys)
        assert counts[name] == built.count() > 0
        assert saved.exceptAll(built).isEmpty()


def test_the_refresh_takes_landed_masters_from_the_delivery(spark, odd):
    """Same rows as in the raw layer, but no read of its thousands of day folders."""
    target = new_location(spark, "test_masters")
    landed = landing.land_table(spark, odd, "acct_status_hist", target).drop("part_date")
    taken = refresh._Landed(spark, target, RawTables(spark, odd)).acct_status_hist
    assert compare.rows_of_spark(taken) == compare.rows_of_spark(landed)
    assert not any("part_date=" in f for f in taken.inputFiles())
