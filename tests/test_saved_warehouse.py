"""Runs on saved warehouses: a second night, repairs of late facts, reports, and reading a table as of an earlier upsert."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from stardw.plans import nights, repairs, reports
from stardw.plans.dimensions import dim_customer_load, unknown_customer
from stardw.plans.facts import FACTS
from stardw.plans.refresh import WAREHOUSE_SCHEMAS
from stardw.plans.warehouse import Bank
from stardw.schemas import DIM_CUSTOMER, FACT_DEPOSIT
from stardw.session import new_location
from stardw.sources.published import published, read_published
from stardw.sources.tables import read_marker, read_table, upsert_partitions, upserts_of, write_partitioned


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_second_night_survives_a_stop_and_a_rerun_changes_nothing(spark, odd, monkeypatch):
    state, upsert = new_location(spark, "test"), nights.upsert_partitions
    monkeypatch.setattr(nights, "upsert_partitions", lambda *a, **k: upsert(*a, **k) or 1 / 0)  # stops after the write, before its marker
    with pytest.raises(ZeroDivisionError):
        nights.warehouse_second_night(spark, odd, state=state)
    first = published(spark, state)
    assert first.run == nights.FIRST_NIGHT.isoformat()
    before = {n: rows(read_published(spark, first.tables, n, WAREHOUSE_SCHEMAS[n])) for n in FACTS}

    monkeypatch.setattr(nights, "upsert_partitions", upsert)
    report = nights.warehouse_second_night(spark, odd, state=state)
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in report.collect()}
    record = published(spark, state)
    bank = Bank(spark, odd)
    for name in ("dim_customer", "dim_account"):
        bank.use_saved(name, read_published(spark, record.tables, name, WAREHOUSE_SCHEMAS[name]))
    for name, spec in FACTS.items():
        marks = [r[1] for r in before[name] if r[1] is not None]
        source = getattr(bank.raw, spec.source)
        newer = source.where(F.col(spec.event_ts) > F.lit(max(marks))) if marks else source.where(F.col(spec.event_ts).isNotNull())
        added = {r[0]: r for r in rows(bank.fact(name, source=newer))}
        expected = sorted([r for r in before[name] if r[0] not in added] + list(added.values()), key=repr)
        assert rows(read_published(spark, record.tables, name, spec.schema)) == expected
        assert counts[name] == (len(before[name]), len(expected))
    again = nights.warehouse_second_night(spark, odd, state=state)
    assert rows(again) == rows(report) and published(spark, state) == record


def test_versions_from_history_take_a_later_load(spark):
    at, old, late = (datetime(y, 1, 1, tzinfo=timezone.utc) for y in (2026, 2020, 2027))
    version = {"name": "n", "birth_date": None, "gender_code": None, "status_code": "A", "address_line": None, "city_name": None, "prefecture_code": "01"}

    def one(sk, customer, start, end, current, **changes):
        return tuple({**version, "customer_sk": sk, "customer_id": customer, "valid_from": start, "valid_to": end, "is_current": current, **changes}[f] for f in DIM_CUSTOMER.fieldNames())

    dim = unknown_customer(spark).union(spark.createDataFrame([
        one(1, "same", old, None, True), one(2, "moved", old, None, True), one(3, "expired", old, late, False), one(4, "later", late, None, True)], DIM_CUSTOMER))
    snapshot = spark.createDataFrame(
        [(c, "n", None, None, "A", None, None, p, at) for c, p in (("same", "01"), ("moved", "02"), ("expired", "01"), ("later", "03"), ("new", "04"))],
        "customer_id string, name string, birth_date date, gender_code string, status_code string, address_line string, city_name string, prefecture_code string, valid_from timestamp")
    merged = nights.merge_versions(dim, snapshot, "customer_sk", "customer_id", dim_customer_load, at)
    utc = {None: None, at: "at", old: "old", late: "late", datetime(1900, 1, 1, tzinfo=timezone.utc): "start"}
    found = sorted((r.customer_id, utc[r.valid_from.astimezone(timezone.utc)], utc[r.valid_to and r.valid_to.astimezone(timezone.utc)], r.is_current) for r in merged.collect())
    assert found == [
        ("UNKNOWN", "start", None, True), ("expired", "at", None, True), ("expired", "old", "at", False), ("later", "late", None, True),
        ("moved", "at", None, True), ("moved", "old", "at", False), ("new", "at", None, True), ("same", "old", None, True)]


def test_repaired_facts_equal_their_full_builds(spark, odd, monkeypatch):
    state, upsert, calls = new_location(spark, "test"), repairs.upsert_partitions, []

    def stops_once(*args, **kwargs):
        upsert(*args, **kwargs)
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")

    monkeypatch.setattr(repairs, "upsert_partitions", stops_once)
    with pytest.raises(RuntimeError):
        repairs.repair_late_facts(spark, odd, state)
    report = repairs.repair_late_facts(spark, odd, state)
    assert report.where("added + replaced = 0").count() == 0 and report.count() > 0
    bank = Bank(spark, odd)
    for name, spec in FACTS.items():
        path = read_marker(spark, f"{state}/{name}.loaded")
        assert rows(read_table(spark, path, spec.schema)) == rows(bank.fact(name))
        assert repairs.repair_fact(bank, name, path, new_location(spark, "test")).count() == 0


def test_saved_reports_equal_reports_on_raw_tables(spark, odd):
    state = new_location(spark, "test")
    summary = {r.report_name: r.row_count for r in reports.saved_warehouse_reports(spark, odd, state).collect()}
    for name, report in reports.REPORTS.items():
        direct = report(spark, odd)
        saved = spark.read.schema(direct.schema).parquet(read_marker(spark, f"{state}/reports/{name}"))
        assert rows(saved) == rows(direct), name
        assert summary[name] == direct.count()


def test_tables_can_be_read_as_of_an_earlier_upsert(spark):
    path, day = new_location(spark, "test"), datetime(2025, 1, 1).date()

    def deposits(amount, *ids):
        values = [(i, None, day, 0, 0, 0, 0, None, None) for i in ids]
        return spark.createDataFrame(values, FACT_DEPOSIT).withColumn("amount", F.lit(amount).cast("decimal(38,9)"))

    write_partitioned(deposits(1, "a", "b"), path, "date_sk")
    for amount in (2, 3):
        upsert_partitions(spark, path, deposits(amount, "b"), "event_id", FACT_DEPOSIT)
    states = [{r.event_id: int(r.amount) for r in read_table(spark, path, FACT_DEPOSIT, n).collect()} for n in (0, 1, 2, None)]
    assert states == [{"a": 1, "b": b} for b in (1, 2, 3, 3)] and upserts_of(spark, path) == 2

