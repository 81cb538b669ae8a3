"""Starting a warehouse, and running the nights that follow its first load."""

from __future__ import annotations

import json
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stardw.functions.keys import UNKNOWN_SK, ts_literal, utc_instant
from stardw.operators.scd import ensure_unknown
from stardw.plans import dimensions as dims
from stardw.plans import snapshots as snaps
from stardw.plans.facts import FACT_CLUSTER, FACTS, after_mark, routed
from stardw.plans.incremental import read_mark
from stardw.plans.refresh import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES, in_parallel, refresh_warehouse
from stardw.plans.warehouse import LOAD_TIME, Bank
from stardw.session import new_location, use_utc
from stardw.sources.published import Published, publish, published, read_published, table_state
from stardw.sources.tables import in_few_tasks, read_marker, replace_table, upsert_partitions, write_marker, write_partitioned

FIRST_NIGHT = utc_instant(2025, 10, 1)

_UNKNOWN = {
    "dim_customer": ("customer_sk", dims.unknown_customer),
    "dim_account": ("account_sk", dims.unknown_account),
    "dim_channel": ("channel_sk", dims.unknown_channel),
    "dim_atm_location": ("atm_location_sk", dims.unknown_atm_location),
}


def start_warehouse(spark: SparkSession, state: str) -> DataFrame:
    """Complete the warehouse published below ``state``: missing tables and missing Unknown rows.

    Missing tables start empty with their declared columns; each dimension but
    the calendar gets its Unknown row unless it has a row with key 0.  Existing
    rows stay as they are, and tables that lack nothing aren't written.  All
    changes are published together, so a stop changes nothing and a second start
    finds nothing to do.  Returns each table's columns, rows and Unknown rows.
    """
    use_utc(spark)
    now = published(spark, state)
    tables = dict(now.tables)
    for name in WAREHOUSE_TABLES:
        schema = WAREHOUSE_SCHEMAS[name]
        sk, unknown = _UNKNOWN.get(name, (None, None))
        if name not in tables:
            rows = unknown(spark) if unknown else spark.createDataFrame([], schema)
        elif unknown and read_published(spark, tables, name, schema).where(F.col(sk) == UNKNOWN_SK).isEmpty():
            rows = ensure_unknown(read_published(spark, tables, name, schema), unknown(spark), sk)
        else:
            continue
        path = new_location(spark, "warehouse_table", name)
        if name in FACTS:
            write_partitioned(rows, path, "date_sk", FACT_CLUSTER)
        else:
            replace_table(rows.select(*schema.fieldNames()), path)
        tables[name] = table_state(spark, path)
    if tables != now.tables:
        publish(spark, state, Published("start", tables, now.tables))
    report = []
    for name in WAREHOUSE_TABLES:
        sk = _UNKNOWN.get(name, (None,))[0]
        unknown_rows = F.count_if(F.col(sk) == UNKNOWN_SK) if sk else F.lit(None).cast("long")
        counts = read_published(spark, tables, name, WAREHOUSE_SCHEMAS[name]).agg(F.count(F.lit(1)).alias("row_count"), unknown_rows.alias("unknown_rows"))
        names = ",".join(WAREHOUSE_SCHEMAS[name].fieldNames())
        report.append(counts.select(F.lit(name).alias("table_name"), F.lit(names).alias("column_names"), "row_count", "unknown_rows"))
    return reduce(DataFrame.unionByName, report)


def merge_versions(dim: DataFrame, snapshot: DataFrame, sk: str, key: str, load, as_of: datetime) -> DataFrame:
    """A Type 2 load into a dimension whose versions may come from history rather than from earlier loads.

    A member without a current version counts as new, and its older versions end
    by ``as_of``.  A current version that starts at ``as_of`` or later stays.
    ``load`` merges a snapshot by the dimension's own rules.
    """
    at = ts_literal(as_of)
    later = dim.where(F.col("is_current") & (F.col(sk) != UNKNOWN_SK) & (F.col("valid_from") >= at)).select(key)
    due = snapshot.join(later, key, "left_anti")
    overrun = ~F.col("is_current") & (F.col("valid_from") < at) & (F.col("valid_to") > at) & F.col("__due")
    ended = dim.join(due.select(key, F.lit(True).alias("__due")), key, "left").withColumn(
        "valid_to", F.when(overrun, at).otherwise(F.col("valid_to"))
    )
    return load(ended.select(*dim.columns), due, as_of)


def run_night(spark: SparkSession, root: str, state: str, as_of: datetime, parallel_steps: int = 4) -> Published:
    """One nightly run on the warehouse published below ``state``; returns the new record.

    Merges the snapshots at ``as_of`` into the saved dimensions, rebuilds the
    calendar, and adds to each fact the events after its high-water mark, keyed
    by the merged dimensions.  Every table is committed by a marker of its own,
    and one record then publishes them all.  Marks are read from the record the
    night started with, so a run started again after a stop adds the same events,
    and one started again after its end changes nothing.
    """
    use_utc(spark)
    run, old = as_of.isoformat(), published(spark, state)
    if old.run == run:
        return old
    bank, folder = Bank(spark, root), f"{state}/nights/{as_of:%Y%m%dT%H%M%S}"
    raw, tables = bank.raw, {}

    def saved(name: str) -> DataFrame:
        return read_published(spark, old.tables, name, WAREHOUSE_SCHEMAS[name])

    builders = {
        "dim_customer": lambda: merge_versions(
            saved("dim_customer"), snaps.customer_snapshot(raw.cust_master, raw.cust_address_hist, as_of),
            "customer_sk", "customer_id", dims.dim_customer_load, as_of),
        "dim_account": lambda: merge_versions(
            saved("dim_account"), snaps.account_snapshot(raw.acct_master, raw.acct_status_hist, raw.ref_code, as_of),
            "account_sk", "account_id", dims.dim_account_load, as_of),
        "dim_channel": lambda: dims.dim_channel_load(saved("dim_channel"), snaps.channel_snapshot(raw.ref_channel, as_of)),
        "dim_atm_location": lambda: dims.dim_atm_location_load(
            saved("dim_atm_location"), snaps.atm_location_snapshot(raw.atm_site, as_of), as_of),
        "dim_date": lambda: bank.calendar(as_of),
    }

    def step(name: str) -> None:
        marker = f"{folder}/{name}"
        done = read_marker(spark, marker)
        if done is None:
            schema = WAREHOUSE_SCHEMAS[name]
            if name in builders:
                path = new_location(spark, "warehouse_table", name)
                replace_table(builders[name]().select(*schema.fieldNames()), path)
            else:
                path, spec = old.tables[name][0], FACTS[name]
                newer = routed(after_mark(getattr(raw, spec.source), spec.event_ts, read_mark(in_few_tasks(saved(name)))), spec)
                upsert_partitions(spark, path, bank.fact(name, source=newer), "event_id", schema, cluster_by=FACT_CLUSTER)
            done = json.dumps(table_state(spark, path))
            write_marker(spark, marker, done)
        tables[name] = tuple(json.loads(done))

    in_parallel(step, list(builders), parallel_steps)
    for name in ("dim_customer", "dim_account"):
        bank.use_saved(name, read_published(spark, tables, name, WAREHOUSE_SCHEMAS[name]))
    in_parallel(step, list(FACTS), parallel_steps)
    new = Published(run, tables, old.tables)
    publish(spark, state, new)
    return new


def warehouse_second_night(
    spark: SparkSession, root: str, first: datetime = FIRST_NIGHT, second: datetime = LOAD_TIME, state: str | None = None
) -> DataFrame:
    """Two nights: a first load of what had landed before ``first``, then a run at ``second`` on its saved tables.

    Returns each table's rows before and after the second night and, for facts,
    the rows whose customer is still unknown.
    """
    state = state or new_location(spark, "warehouse")
    if not published(spark, state).tables:
        paths = refresh_warehouse(spark, root, first, f"{state}/first", seen_before=first)
        tables = {n: table_state(spark, paths[n]) for n in WAREHOUSE_TABLES}
        publish(spark, state, Published(first.isoformat(), tables))
    record = run_night(spark, root, state, second)
    report = []
    for name in WAREHOUSE_TABLES:
        schema = WAREHOUSE_SCHEMAS[name]
        unknown = F.count_if(F.col("customer_sk") == UNKNOWN_SK) if name in FACTS else F.lit(None).cast("long")
        before = in_few_tasks(read_published(spark, record.before, name, schema)).agg(F.count(F.lit(1)).alias("rows_before"))
        after = in_few_tasks(read_published(spark, record.tables, name, schema)).agg(F.count(F.lit(1)).alias("rows_after"), unknown.alias("unknown_customer_rows"))
        report.append((name, *before.first(), *after.first()))  # one table at a time: the driver lists thousands of day folders for some
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_after long, unknown_customer_rows long")
