"""Edge cases of the generic operators on small rows built here.

All rows in this file are made up for the tests.
"""

from __future__ import annotations

import contextlib
import io
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stardw.functions.keys import surrogate_key, utc_date, utc_text, version_key
from stardw.operators.asof import lookup_as_of
from stardw.operators.dedup import latest_delivery, latest_history_row
from stardw.operators.scd import scd1_merge, scd2_initial, scd2_merge, scd3_merge, unknown_row, versions_from_history
from stardw.plans.dimensions import build_calendar
from stardw.session import LISTING_TASKS, new_location, use_utc
from stardw.sources import tables
from stardw.sources.tables import read_table, upsert_partitions


def utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


DIM = T.StructType([
    T.StructField("sk", T.LongType()), T.StructField("id", T.StringType()), T.StructField("a", T.StringType()),
    T.StructField("b", T.StringType()), T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()), T.StructField("is_current", T.BooleanType()),
])
SNAP = "id string, a string, b string"


def unknown(spark):
    return unknown_row(spark, DIM, {"sk": 0, "id": "UNKNOWN", "valid_from": utc(1900, 1, 1), "is_current": True})


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


# --- keys ------------------------------------------------------------------------------------

def test_surrogate_key_matches_published_value(spark):
    v = spark.range(1).select(surrogate_key(F.lit("CUST000001|2024-01-01 00:00:00"))).first()[0]
    assert v == 780985891340156664


def test_versions_in_the_same_second_get_different_keys(spark):
    df = spark.createDataFrame([("C1", utc(2024, 1, 1, 0, 0, 0)), ("C1", utc(2024, 1, 1, 0, 0, 0) + timedelta(microseconds=5))],
                               "id string, ts timestamp")
    keys = [r[0] for r in df.select(version_key("id", "ts")).collect()]
    assert len(set(keys)) == 2


def test_utc_texts_do_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([(utc(2025, 12, 31, 23, 30),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        r = df.select(utc_date("ts"), utc_text("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r[0] == date(2025, 12, 31)
    assert r[1] == "2025-12-31 23:30:00.000000"


# --- latest delivery -------------------------------------------------------------------------

def test_latest_delivery_prefers_landing_time_then_other_columns(spark):
    df = spark.createDataFrame(
        [
            ("T1", "x", utc(2025, 1, 2)), ("T1", "y", utc(2025, 1, 3)),  # later landing wins
            ("T2", "b", None), ("T2", "a", utc(2025, 1, 1)),  # NULL landing counts lowest
            ("T3", "b", utc(2025, 1, 1)), ("T3", "a", utc(2025, 1, 1)),  # tie: smaller text first
            ("T4", None, utc(2025, 1, 1)), ("T4", "z", utc(2025, 1, 1)),  # tie: NULL last
            ("T5", "q", utc(2025, 1, 1)), ("T5", "q", utc(2025, 1, 1)),  # exact repeat
        ],
        "id string, v string, _ingested_at timestamp",
    )
    out = latest_delivery(df, "id")
    assert rows(out, "id", "v") == [("T1", "y"), ("T2", "a"), ("T3", "a"), ("T4", "z"), ("T5", "q")]
    assert rows(latest_delivery(out, "id"), "id", "v") == rows(out, "id", "v")


def test_latest_history_row_cuts_at_the_load_time(spark):
    hist = spark.createDataFrame(
        [
            ("C1", "old", utc(2025, 1, 1), utc(2025, 6, 1), True, utc(2025, 1, 1)),
            ("C1", "new", utc(2025, 6, 1), None, None, utc(2025, 6, 1)),
            ("C2", "expired", utc(2025, 1, 1), utc(2025, 2, 1), False, None),
        ],
        "customer_id string, address_line string, valid_from timestamp, valid_to timestamp, "
        "is_current boolean, _ingested_at timestamp",
    )
    at_march = latest_history_row(hist, "customer_id", utc(2025, 3, 1))
    assert rows(at_march, "customer_id", "address_line") == [("C1", "old"), ("C2", "expired")]
    at_july = latest_history_row(hist, "customer_id", utc(2025, 7, 1))
    assert rows(at_july, "customer_id", "address_line") == [("C1", "new"), ("C2", "expired")]


# --- Type 2 ----------------------------------------------------------------------------------

def _first_load(spark):
    snap = spark.createDataFrame([("K1", "a1", "b1"), ("K2", None, "b2")], SNAP)
    return scd2_initial(snap, unknown(spark), "sk", "id", utc(2025, 1, 1))


def test_same_snapshot_twice_changes_nothing(spark):
    d1 = _first_load(spark)
    snap = spark.createDataFrame([("K1", "a1", "b1"), ("K2", None, "b2")], SNAP)
    d2 = scd2_merge(d1, snap, "sk", "id", ["a", "b"], utc(2025, 2, 1))
    assert rows(d2, *DIM.fieldNames()) == rows(d1, *DIM.fieldNames())


def test_change_closes_at_the_new_versions_start(spark):
    d1 = _first_load(spark)
    snap = spark.createDataFrame([("K1", "a2", "b1"), ("K2", None, "b2"), ("K3", "a3", "b3")], SNAP)
    d2 = scd2_merge(d1, snap, "sk", "id", ["a", "b"], utc(2025, 2, 1))
    k1 = d2.where("id = 'K1'").orderBy("valid_from").collect()
    assert [(r.a, r.valid_from, r.valid_to, r.is_current) for r in k1] == [
        ("a1", utc(2025, 1, 1).replace(tzinfo=None), utc(2025, 2, 1).replace(tzinfo=None), False),
        ("a2", utc(2025, 2, 1).replace(tzinfo=None), None, True),
    ]
    assert d2.where("id = 'K3' and is_current").count() == 1
    assert d2.groupBy("id").agg(F.count_if("is_current").alias("c")).where("c != 1").count() == 0


def test_null_to_value_is_a_change_only_when_null_safe(spark):
    d1 = _first_load(spark)
    snap = spark.createDataFrame([("K1", "a1", "b1"), ("K2", "now set", "b2")], SNAP)
    safe = scd2_merge(d1, snap, "sk", "id", ["a", "b"], utc(2025, 2, 1))
    literal = scd2_merge(d1, snap, "sk", "id", ["a", "b"], utc(2025, 2, 1), null_safe=False)
    assert safe.where("id = 'K2'").count() == 2
    assert literal.where("id = 'K2'").count() == 1


def test_untracked_change_and_missing_key_leave_rows_as_they_were(spark):
    d1 = _first_load(spark)
    snap = spark.createDataFrame([("K1", "a1", "changed b")], SNAP)
    d2 = scd2_merge(d1, snap, "sk", "id", ["a"], utc(2025, 2, 1))
    assert rows(d2, *DIM.fieldNames()) == rows(d1, *DIM.fieldNames())


def test_duplicate_key_in_snapshot_fails(spark):
    d1 = _first_load(spark)
    snap = spark.createDataFrame([("K1", "a1", "b1"), ("K1", "a9", "b1")], SNAP)
    with pytest.raises(Exception, match="duplicate natural key"):
        scd2_merge(d1, snap, "sk", "id", ["a", "b"], utc(2025, 2, 1)).collect()


def test_change_dated_before_the_current_version_fails(spark):
    d1 = _first_load(spark)
    snap = spark.createDataFrame([("K1", "a2", "b1")], SNAP)
    with pytest.raises(Exception, match="at or before"):
        scd2_merge(d1, snap, "sk", "id", ["a", "b"], utc(2024, 12, 1)).collect()


# --- Type 1 and Type 3 -----------------------------------------------------------------------

def test_type1_null_overwrites_and_keys_are_kept(spark):
    schema = "sk long, id string, name string"
    dim = spark.createDataFrame([(0, "UNK", "unknown"), (11, "A", "alpha"), (12, "B", "beta")], schema)
    snap = spark.createDataFrame([("A", None), ("C", "gamma")], "id string, name string")
    out = scd1_merge(dim, snap, "sk", "id", ["name"])
    got = {r.id: (r.sk, r.name) for r in out.collect()}
    assert got["A"] == (11, None)
    assert got["B"] == (12, "beta")
    assert got["UNK"] == (0, "unknown")
    assert got["C"][0] == spark.range(1).select(surrogate_key(F.lit("C"))).first()[0]


def test_type3_keeps_the_previous_value(spark):
    s1 = spark.createDataFrame([("C1", "01"), ("C2", None)], "customer_id string, pref string")
    s2 = spark.createDataFrame([("C1", "13"), ("C2", None), ("C3", "40")], "customer_id string, pref string")
    d1 = scd3_merge(None, s1, "customer_id", "pref", utc(2025, 1, 1))
    d2 = scd3_merge(d1, s2, "customer_id", "pref", utc(2025, 2, 1))
    got = {r.customer_id: tuple(r)[1:] for r in d2.collect()}
    assert got["C1"] == ("13", "01", utc(2025, 2, 1).replace(tzinfo=None))
    assert got["C2"] == (None, None, None)
    assert got["C3"] == ("40", None, None)


# --- history backfill ------------------------------------------------------------------------

def test_versions_from_history_drops_repeats_and_ends_at_the_latest_row(spark):
    hist = spark.createDataFrame(
        [
            ("C1", "x", utc(2025, 1, 1), utc(2025, 2, 1), utc(2025, 1, 1)),
            ("C1", "x", utc(2025, 2, 1), utc(2025, 3, 1), utc(2025, 2, 1)),  # same address: dropped
            ("C1", "y", utc(2025, 3, 1), utc(2025, 4, 1), utc(2025, 3, 1)),
            ("C1", "z", utc(2025, 3, 1), utc(2025, 5, 1), utc(2025, 3, 2)),  # same start, landed later: wins
        ],
        "customer_id string, addr string, valid_from timestamp, valid_to timestamp, _ingested_at timestamp",
    )
    v = versions_from_history(hist, "customer_id", ["addr"]).orderBy("valid_from").collect()
    assert [(r.addr, r.valid_from.month, r.valid_to.month) for r in v] == [("x", 1, 3), ("z", 3, 5)]


# --- interval lookup -------------------------------------------------------------------------

def _versions(spark):
    return spark.createDataFrame(
        [
            (1, "A", utc(2025, 1, 1), utc(2025, 2, 1), False),
            (2, "A", utc(2025, 2, 1), None, True),
            (3, "B", utc(2025, 3, 1), None, True),
        ],
        "sk long, id string, valid_from timestamp, valid_to timestamp, is_current boolean",
    )


def _events(spark):
    return spark.createDataFrame(
        [
            ("e1", "A", utc(2025, 2, 1)),  # exactly at a boundary: the newer version
            ("e2", "A", utc(2025, 1, 15)),  # inside a closed version
            ("e3", "B", utc(2025, 2, 1)),  # before the first version
            ("e4", None, utc(2025, 2, 1)),  # no key
            ("e5", "A", None),  # no time
            ("e6", "Z", utc(2025, 2, 1)),  # unknown key
        ],
        "event_id string, id string, ts timestamp",
    )


def test_interval_lookup(spark):
    out = lookup_as_of(_events(spark), _versions(spark), "id", "ts", "sk", "out")
    assert dict(rows(out, "event_id", "out")) == {"e1": 2, "e2": 1, "e3": 0, "e4": 0, "e5": 0, "e6": 0}
    cur = lookup_as_of(_events(spark), _versions(spark), "id", "ts", "sk", "out", current_only=True)
    assert dict(rows(cur, "event_id", "out"))["e2"] == 0


def test_interval_lookup_spreads_a_dominant_key_and_null_keys(spark):
    events = spark.range(3000).selectExpr(
        "id AS event_id", "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 50 = 1 THEN 'B' ELSE 'A' END AS id",
        "CASE WHEN id % 7 > 0 THEN timestamp'2024-12-31 12:00:00' + make_interval(0, 0, 0, 0, 0, id) END AS ts",
    )
    versions = _versions(spark)
    plain = events.join(
        versions.withColumnRenamed("id", "k"),
        F.expr("id = k AND valid_from <= ts AND (valid_to IS NULL OR ts < valid_to)"), "left",
    ).select("event_id", F.coalesce("sk", F.lit(0)).alias("out"))
    found = lookup_as_of(events, versions, "id", "ts", "sk", "out")
    assert rows(found, "event_id", "out") == rows(plain, "event_id", "out")


def test_interval_lookup_moves_each_version_once_and_splits_a_busy_key(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k"}
    events = spark.range(0, 40000, 1, 8).selectExpr(
        "id AS event_id", "IF(id % 10 > 0, 'A', concat('K', id)) AS id", "timestamp'2025-06-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id) AS ts")
    newest = Window.partitionBy("id").orderBy(F.desc("valid_from"))  # versions that are grouped by key already
    versions = _versions(spark).withColumn("n", F.row_number().over(newest))
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        out = lookup_as_of(events, versions, "id", "ts", "sk", "out")
        assert len(out.collect()) == 40000
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in small:
            spark.conf.unset(name)
    assert "Generate" not in plan and "skew=true" in plan


def test_interval_lookup_is_a_hash_join(spark):
    out = lookup_as_of(_events(spark), _versions(spark), "id", "ts", "sk", "out")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        out.explain("formatted")
    assert "NestedLoop" not in buf.getvalue()


# --- calendar --------------------------------------------------------------------------------

def test_calendar_weekday_and_empty_sources(spark):
    a = spark.createDataFrame([(utc(2024, 1, 7, 12),)], "ts timestamp")
    empty = spark.createDataFrame([], "ts timestamp")
    cal = build_calendar([(a, "ts"), (empty, "ts")], utc(2024, 1, 1), horizon_days=10)
    got = {r.date_sk: r.weekday for r in cal.collect()}
    assert got[date(2024, 1, 7)] == 0
    assert min(got) == date(2024, 1, 7) and max(got) == date(2024, 1, 11)
    assert build_calendar([(empty, "ts")], utc(2024, 1, 1)).count() == 0


# --- fact upsert -----------------------------------------------------------------------------

def test_many_day_folders_are_listed_by_few_tasks(spark):
    use_utc(spark)
    path, context = new_location(spark, "listed"), spark.sparkContext
    spark.range(2 * LISTING_TASKS).selectExpr("id", "id AS day").repartition(8, "day").write.partitionBy("day").parquet(path)
    context.setJobGroup("listing", "lists the day folders")
    try:
        found = read_table(spark, path, T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.LongType())]))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < sum(tracker.getStageInfo(s).numTasks for s in stages) <= LISTING_TASKS
    assert found.count() == 2 * LISTING_TASKS


def test_upsert_moves_a_key_to_its_new_day_and_is_idempotent(spark):
    schema = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("v", T.LongType()),
                           T.StructField("date_sk", T.DateType())])
    path = new_location(spark, "test_upsert")
    first = spark.createDataFrame([("e1", 1, date(2025, 1, 1)), ("e2", 2, date(2025, 1, 1)),
                                   ("e3", 3, None)], schema)
    upsert_partitions(spark, path, first, "event_id", schema)
    batch = spark.createDataFrame([("e1", 10, date(2025, 1, 2)), ("e3", 30, None)], schema)
    upsert_partitions(spark, path, batch, "event_id", schema)
    once = rows(read_table(spark, path, schema), "event_id", "v", "date_sk")
    upsert_partitions(spark, path, batch, "event_id", schema)
    twice = rows(read_table(spark, path, schema), "event_id", "v", "date_sk")
    assert once == twice == [("e1", 10, date(2025, 1, 2)), ("e2", 2, date(2025, 1, 1)), ("e3", 30, None)]


def test_rows_that_a_batch_replaces_are_found_without_moving_the_table(spark):
    """Only keys and days are looked up; the few replaced rows then come from their own days by a broadcast."""
    path = new_location(spark, "test_held")
    table = spark.range(20_000).selectExpr("id AS event_id", "repeat(uuid(), 9) AS v", "date_add(DATE'2025-01-01', CAST(id % 5 AS INT)) AS date_sk")
    table.write.partitionBy("date_sk").parquet(path)
    table, limit = read_table(spark, path, table.schema), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        held = tables.find_held(table, spark.createDataFrame([(7,), (12,), (90_000,)], "event_id long"), "event_id", "date_sk")
        replaced = held.rows(table)
        plan = replaced._jdf.queryExecution().sparkPlan().toString()
        assert plan.startswith("BroadcastHashJoin")  # below it stands how the keys were found
        assert held.keys.columns == ["event_id", "date_sk"] and held.days == ["2025-01-03"]
        assert sorted(r.event_id for r in replaced.collect()) == [7, 12]
        held.keys.unpersist()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_upsert_empties_a_day_and_survives_a_stop(spark, monkeypatch):
    schema = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("v", T.LongType()),
                           T.StructField("date_sk", T.DateType())])
    path = new_location(spark, "test_upsert")
    upsert_partitions(spark, path, spark.createDataFrame([("e1", 1, date(2025, 1, 1)), ("e2", 2, date(2025, 1, 3))], schema),
                      "event_id", schema)
    moved = spark.createDataFrame([("e1", 10, date(2025, 1, 2))], schema)

    def stop(*_):
        raise RuntimeError("stopped before the marker")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "write_version", stop)
        with pytest.raises(RuntimeError):
            upsert_partitions(spark, path, moved, "event_id", schema)
    before = rows(read_table(spark, path, schema), "event_id", "v", "date_sk")
    assert before == [("e1", 1, date(2025, 1, 1)), ("e2", 2, date(2025, 1, 3))]
    upsert_partitions(spark, path, moved, "event_id", schema)
    after = rows(read_table(spark, path, schema), "event_id", "v", "date_sk")
    assert after == [("e1", 10, date(2025, 1, 2)), ("e2", 2, date(2025, 1, 3))]
