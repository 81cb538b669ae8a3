"""Whole-warehouse jobs: the nightly refresh and the replay of daily customer loads.

Both are restartable.  Every table state is written to a fresh folder and
then named by a small marker file; a run started again with the same
``state`` folder skips every step whose marker exists, so a stop at any point
resumes without duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stardw.functions.keys import UNKNOWN_SK, version_key
from stardw.operators.dedup import tie_break, top_per_key
from stardw.plans import dimensions as dims
from stardw.plans import snapshots as snaps
from stardw.plans.facts import FACT_CLUSTER, FACTS
from stardw.plans.warehouse import LOAD_TIME, Bank
from stardw.schemas import (
    DIM_ACCOUNT,
    DIM_ATM_LOCATION,
    DIM_CHANNEL,
    DIM_CUSTOMER,
    DIM_DATE,
    RAW_SCHEMAS,
)
from stardw.session import new_location, use_utc
from stardw.sources.landing import LANDING, land, landed_rows, read_landed
from stardw.sources.raw import RawTables, read_raw
from stardw.sources.tables import in_few_tasks, read_marker, read_table, replace_table, write_marker, write_partitioned

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_DAY_MICROS = 86_400_000_000
REPLAY_START = datetime(2025, 7, 1, tzinfo=timezone.utc)
REPLAY_LOADS = 185


def _micros(at: datetime) -> int:
    d = at - _EPOCH
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def _load_time(first: datetime, k: Column) -> Column:
    """T_k = first + k days, as a timestamp."""
    return F.timestamp_micros(F.lit(_micros(first)) + k.cast("long") * F.lit(_DAY_MICROS))


def _first_load_at_or_after(first: datetime, ts: Column) -> Column:
    """The smallest k with T_k >= ts (0 for anything at or before the first load; NULL for NULL)."""
    delta = F.unix_micros(ts) - F.lit(_micros(first))
    return F.greatest(F.lit(0).cast("long"), F.ceil(delta / F.lit(_DAY_MICROS)).cast("long"))


def _snapshots_at(master: DataFrame, hist: DataFrame, candidates: DataFrame, first: datetime) -> DataFrame:
    """The customer snapshot of each candidate ``(customer_id, k)``, exactly as at load time T_k.

    Only the rows of each candidate's own customer take part, so the work is
    proportional to the changes, not to customers times days.
    """
    m = master.withColumn("__vis", F.when(F.col("_ingested_at").isNull(), F.lit(0).cast("long"))
                          .otherwise(_first_load_at_or_after(first, F.col("_ingested_at"))))
    seen = candidates.join(m, "customer_id").where(F.col("__vis") <= F.col("k"))
    master_at = top_per_key(
        seen,
        ["customer_id", "k"],
        [F.col("_ingested_at").desc_nulls_last(), *tie_break(master, ["customer_id", "_ingested_at"])],
    ).select("customer_id", "k", F.col("legal_name").alias("name"), "birth_date", "gender_code", "status_code")

    h = hist.withColumn("__kf", _first_load_at_or_after(first, F.col("valid_from"))).withColumn(
        "__kt", _first_load_at_or_after(first, F.col("valid_to"))
    )
    cut = (
        candidates.join(h, "customer_id")
        .where(F.col("__kf") <= F.col("k"))
        .withColumn("valid_to", F.when(F.col("__kt") <= F.col("k"), F.col("valid_to")))
    )
    addr = top_per_key(
        cut,
        ["customer_id", "k"],
        [
            F.col("valid_to").desc_nulls_first(),
            F.col("valid_from").desc(),
            F.col("_ingested_at").desc_nulls_last(),
            *tie_break(hist, ["customer_id", "valid_to", "valid_from", "_ingested_at"]),
        ],
    ).select("customer_id", "k", "address_line", "city_name", "prefecture_code")
    return master_at.join(addr, ["customer_id", "k"], "left")


def _change_points(master: DataFrame, hist: DataFrame, first: datetime, k0: int, k1: int) -> DataFrame:
    """``(customer_id, k)`` for loads in [k0, k1] at which a customer's inputs may have changed."""
    vis = F.when(F.col("_ingested_at").isNull(), F.lit(0).cast("long")).otherwise(
        _first_load_at_or_after(first, F.col("_ingested_at"))
    )
    pts = [
        master.select("customer_id", vis.alias("k")),
        hist.select("customer_id", _first_load_at_or_after(first, F.col("valid_from")).alias("k")),
        hist.where(F.col("valid_to").isNotNull()).select(
            "customer_id", _first_load_at_or_after(first, F.col("valid_to")).alias("k")
        ),
    ]
    u = pts[0].unionByName(pts[1]).unionByName(pts[2])
    return u.where((F.col("k") >= k0) & (F.col("k") <= k1)).distinct()


def replay_chunk(
    state_dim: DataFrame, master: DataFrame, hist: DataFrame, first: datetime, k0: int, k1: int
) -> DataFrame:
    """The customer dimension after the daily loads k0..k1, starting from ``state_dim``.

    Equal to running the snapshot and Type 2 merge at each T_k in order: a
    version opens at every load whose snapshot differs (null-safe) from the
    previous one, and the customer's current version closes there.
    """
    tracked = list(snaps.CUSTOMER_TRACKED)
    snap = _snapshots_at(master, hist, _change_points(master, hist, first, k0, k1), first)
    is_cur = F.coalesce(F.col("is_current"), F.lit(False))
    current = state_dim.where(is_cur & (F.col("customer_sk") != UNKNOWN_SK))
    passthrough = state_dim.where(~is_cur | (F.col("customer_sk") == UNKNOWN_SK))
    seq = current.select("customer_id", F.lit(-1).cast("long").alias("k"), *tracked,
                         F.lit(False).alias("__snap")).unionByName(
        snap.select("customer_id", "k", *tracked, F.lit(True).alias("__snap"))
    )
    w = Window.partitionBy("customer_id").orderBy("k")
    prev = seq.select(
        "*",
        *[F.lag(c).over(w).alias(f"__p_{c}") for c in tracked],
        F.lag("k").over(w).alias("__pk"),
    )
    diff = F.lit(False)
    for c in tracked:
        diff = diff | ~F.col(f"__p_{c}").eqNullSafe(F.col(c))
    opens = prev.where(F.col("__snap") & (F.col("__pk").isNull() | diff))
    w_open = Window.partitionBy("customer_id").orderBy("k")
    new_versions = opens.select(
        "customer_id", *tracked,
        _load_time(first, F.col("k")).alias("valid_from"),
        _load_time(first, F.lead("k").over(w_open)).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull()).withColumn(
        "customer_sk", version_key("customer_id", "valid_from")
    )
    first_open = opens.groupBy("customer_id").agg(F.min("k").alias("__k_close"))
    closed = current.join(first_open, "customer_id", "left").select(
        *[c for c in current.columns if c not in ("valid_to", "is_current")],
        F.when(F.col("__k_close").isNotNull(), _load_time(first, F.col("__k_close")))
        .otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(F.col("__k_close").isNotNull(), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    cols = DIM_CUSTOMER.fieldNames()
    return passthrough.select(*cols).unionByName(closed.select(*cols)).unionByName(new_versions.select(*cols))


def replay_daily_customer_scd2(
    spark: SparkSession,
    root: str,
    first: datetime = REPLAY_START,
    loads: int = REPLAY_LOADS,
    state: str | None = None,
) -> DataFrame:
    """The customer dimension that daily snapshot-and-merge loads at ``first + k`` days produce.

    Every load day's changes (versions it opened, versions it closed) are
    written to the day's partition of a change log under ``state``, and a
    marker per day commits it in order; the dimension as of day k is the
    latest row of each key over the log up to k.  A replay started again with
    the same ``state`` resumes after the last committed day.  The loads after
    that day are computed together from change points (see
    :func:`replay_chunk`), which equals running them one by one.
    """
    use_utc(spark)
    state = state or new_location(spark, "replay_customer")
    log_path = f"{state}/changes"
    master = read_raw(spark, root, "cust_master")
    hist = read_raw(spark, root, "cust_address_hist").where(F.col("valid_from").isNotNull())
    base = dims.unknown_customer(spark)
    last_done = -1
    while read_marker(spark, f"{state}/commits/k={last_done + 1}") is not None:
        last_done += 1
    if last_done < loads - 1:
        current = _fold(spark, base, log_path, last_done)
        k0 = last_done + 1
        versions = replay_chunk(current, master, hist, first, k0, loads - 1)
        changes = _change_rows(versions, first, k0)
        (
            changes.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_day")
            .parquet(log_path)
        )
        for k in range(k0, loads):
            write_marker(spark, f"{state}/commits/k={k}", "")
    return _fold(spark, base, log_path, loads - 1)


def _fold(spark: SparkSession, base: DataFrame, log_path: str, upto: int) -> DataFrame:
    """The dimension as of load day ``upto``: the latest logged row of each key, over the base."""
    if upto < 0:
        return base
    schema = StructType(DIM_CUSTOMER.fields + [StructField("load_day", LongType())])
    log = spark.read.schema(schema).parquet(log_path).where(F.col("load_day") <= upto)
    rows = base.withColumn("load_day", F.lit(-1).cast("long")).unionByName(log)
    return top_per_key(rows, ["customer_sk"], [F.col("load_day").desc()]).select(*DIM_CUSTOMER.fieldNames())


def _change_rows(versions: DataFrame, first: datetime, k0: int) -> DataFrame:
    """Log rows of loads k0..: each version as opened (open, current) and, if closed, as closed."""
    start = F.lit(_micros(first))
    day = F.lit(_DAY_MICROS)
    t0 = _micros(first) + k0 * _DAY_MICROS
    opened = versions.where(F.unix_micros("valid_from") >= t0).select(
        *[c for c in DIM_CUSTOMER.fieldNames() if c not in ("valid_to", "is_current")],
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
        ((F.unix_micros("valid_from") - start) / day).cast("long").alias("load_day"),
    )
    closed = versions.where(F.unix_micros("valid_to") >= t0).withColumn(
        "load_day", ((F.unix_micros("valid_to") - start) / day).cast("long")
    )
    cols = [*DIM_CUSTOMER.fieldNames(), "load_day"]
    return opened.select(*cols).unionByName(closed.select(*cols))


# --- nightly refresh -----------------------------------------------------------------------

#: Tables with few rows in each of thousands of days.
MASTERS = ("cust_master", "cust_address_hist", "acct_master", "acct_status_hist")


class _Landed:
    """Raw tables as landed under ``target``; lookups and sites straight from the deliveries.

    So are the landed rows of :data:`MASTERS`: the dimensions need them all, and
    planning a read of thousands of day folders takes the driver's memory.
    """

    def __init__(self, spark: SparkSession, target: str, delivered: RawTables):
        self.spark, self.target, self.delivered = spark, target, delivered
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        # One DataFrame per table, so a day-partitioned folder is listed once per run.
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if name in MASTERS:
                df = landed_rows(getattr(self.delivered, name), name)
            elif name in LANDING:
                df = read_landed(self.spark, self.target, name).select(*RAW_SCHEMAS[name].fieldNames())
            else:
                df = getattr(self.delivered, name)
            self._frames[name] = df
        return self._frames[name]


WAREHOUSE_TABLES = (
    "dim_customer", "dim_account", "dim_channel", "dim_atm_location", "dim_date",
    "fact_account_open", "fact_deposit", "fact_withdrawal", "fact_transfer", "fact_balance_view",
)


WAREHOUSE_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER, "dim_account": DIM_ACCOUNT, "dim_channel": DIM_CHANNEL,
    "dim_atm_location": DIM_ATM_LOCATION, "dim_date": DIM_DATE,
    **{name: spec.schema for name, spec in FACTS.items()},
}


def save_warehouse(
    bank: Bank, state: str, as_of: datetime, parallel_steps: int = 4, tables: Sequence[str] = WAREHOUSE_TABLES
) -> dict[str, str]:
    """Write the warehouse's ``tables`` from the raw tables of ``bank``; the folder of each.

    Dimensions come first (Type 2 from history, Type 1 from a single load at
    ``as_of``, the calendar whole), then the facts, from the committed
    dimensions.  Each table is committed by a marker below ``state`` that names
    its folder, and a rerun skips committed tables.
    """
    spark = bank.spark
    builders = {
        "dim_customer": bank.dim_customer,
        "dim_account": bank.dim_account,
        "dim_channel": lambda: dims.dim_channel_load(None, snaps.channel_snapshot(bank.raw.ref_channel, as_of)),
        "dim_atm_location": lambda: dims.dim_atm_location_load(
            None, snaps.atm_location_snapshot(bank.raw.atm_site, as_of), as_of),
        "dim_date": lambda: bank.calendar(as_of),
    }
    paths: dict[str, str] = {}

    def table_step(name: str) -> None:
        marker = f"{state}/commits/{name}"
        path = read_marker(spark, marker)
        if path is None:
            path = new_location(spark, "warehouse_table", name)
            columns = WAREHOUSE_SCHEMAS[name].fieldNames()
            if name in builders:
                replace_table(builders[name]().select(*columns), path)
            else:
                write_partitioned(bank.fact(name).select(*columns), path, "date_sk", FACT_CLUSTER)
            write_marker(spark, marker, path)
        paths[name] = path

    def build(names: list[str], plan: Callable[[str], object]) -> None:
        # Lazy plans are built on this thread for the steps still to run; their writes then run together.
        for name in names:
            if read_marker(spark, f"{state}/commits/{name}") is None:
                plan(name)
        in_parallel(table_step, names, parallel_steps)

    build([n for n in tables if n in builders], lambda name: builders[name]())
    for name in ("dim_customer", "dim_account"):
        bank.use_saved(name, read_table(spark, paths[name], WAREHOUSE_SCHEMAS[name]))
    build([n for n in tables if n not in builders], bank.fact)
    return paths


def refresh_warehouse(
    spark: SparkSession, root: str, as_of: datetime, state: str, parallel_steps: int = 4, seen_before: datetime | None = None
) -> dict[str, str]:
    """Land the raw deliveries, then write the tables (see :func:`save_warehouse`); the folder of each.

    Independent steps run as concurrent Spark jobs, ``parallel_steps`` at a time.
    A rerun with the same ``state`` skips committed steps.  With ``seen_before``
    only rows landed before that time are seen.
    """
    use_utc(spark)
    raw_target = f"{state}/raw"
    delivered = RawTables(spark, root, seen_before)

    def land_step(table: str) -> None:
        marker = f"{state}/commits/land_{table}"
        if read_marker(spark, marker) is None:
            land(getattr(delivered, table), LANDING[table], raw_target, table)
            write_marker(spark, marker, table)

    in_parallel(land_step, list(LANDING), parallel_steps)
    bank = Bank(spark, root)
    bank.raw = _Landed(spark, raw_target, delivered)
    return save_warehouse(bank, state, as_of, parallel_steps)


def nightly_warehouse_refresh(
    spark: SparkSession,
    root: str,
    as_of: datetime = LOAD_TIME,
    state: str | None = None,
    parallel_steps: int = 4,
    seen_before: datetime | None = None,
) -> DataFrame:
    """Raw tables to dimensions, calendar and five facts in one restartable run (see :func:`refresh_warehouse`).

    Returns each table's row count.
    """
    paths = refresh_warehouse(spark, root, as_of, state or new_location(spark, "warehouse"), parallel_steps, seen_before)
    # One table at a time: the driver lists thousands of day folders for some.
    counts = [(n, in_few_tasks(read_table(spark, paths[n], WAREHOUSE_SCHEMAS[n])).count()) for n in WAREHOUSE_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count long")


def in_parallel(step, items: list[str], workers: int) -> None:
    """Run ``step(item)`` for every item as concurrent Spark jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        for fut in [pool.submit(step, i) for i in items]:
            fut.result()


__all__ = ["nightly_warehouse_refresh", "refresh_warehouse", "replay_chunk", "replay_daily_customer_scd2", "save_warehouse"]
