"""Writers for the warehouse: partitioned writes, whole-table replacement, fact upserts.

Plain Parquet has no transactions, so every table state is written to a new
location and becomes visible only once Spark's job commit has written its
``_SUCCESS`` marker.  Fact upserts rewrite only the days they touch: the new
days go to a folder of their own beside the table, and one small marker then
names each rewritten day's folder.  Until the marker is there, readers see the
old days, so a stop at any point loses nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stardw.functions.keys import utc_date


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True once a Spark write to ``path`` has committed."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file atomically (write a temporary file, then rename it).

    Markers are written once: an existing marker is left as it is.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    fs.rename(tmp, p)


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def version_marker(folder: str, version: int) -> str:
    return f"{folder}/{version:012d}"


def write_version(spark: SparkSession, folder: str, version: int, text: str) -> None:
    """Record version ``version`` of a pointer kept in ``folder`` (one marker file per version)."""
    write_marker(spark, version_marker(folder, version), text)


def next_version(spark: SparkSession, folder: str) -> int:
    """The number after the highest version recorded in ``folder``."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return 0
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return max((int(n) + 1 for n in names if n.isdigit()), default=0)


def read_latest_version(spark: SparkSession, folder: str) -> str | None:
    """The text of the highest version recorded in ``folder``, or None."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if not s.getPath().getName().endswith(".tmp"))
    return read_marker(spark, f"{folder}/{names[-1]}") if names else None


#: Folders of table data that this process has written; upkeep removes nothing else.
_made_here: set[str] = set()


def made_here(path: str) -> bool:
    return path in _made_here


def write_tasks(spark: SparkSession) -> int:
    """Tasks for a partitioned write: the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_few_tasks(table: DataFrame) -> DataFrame:
    """``table`` read by as many tasks as a partitioned write has.

    Spark gives a task only a few files, however small, and the driver keeps a
    record of every task, so a look at a few columns of thousands of day folders
    would cost more there than the rows are worth.
    """
    return table.coalesce(write_tasks(table.sparkSession))


def write_partitioned(
    df: DataFrame,
    path: str,
    part: str,
    cluster_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` partitioned by the column ``part``, each day sorted by ``cluster_by``.

    Rows are range-partitioned on (part, *cluster_by) into
    ``spark.sql.shuffle.partitions`` tasks: every task writes one contiguous
    slice, so a day is split across tasks when it is large and files stay
    few and sorted, which lets Parquet statistics skip row groups on the
    cluster keys.  The task count is explicit because adaptive coalescing
    would otherwise merge a small input into one task that writes every
    day's file alone.
    """
    order = [part, *cluster_by]
    if mode != "append":
        _made_here.add(path)
    (
        df.repartitionByRange(write_tasks(df.sparkSession), *order)
        .sortWithinPartitions(*order)
        .write.mode(mode)
        .partitionBy(part)
        .parquet(path)
    )


def with_day(df: DataFrame, ts: str, day: str) -> DataFrame:
    """Add the UTC date of ``ts`` as ``day`` (NULL when ``ts`` is NULL)."""
    return df.withColumn(day, utc_date(ts))


_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def day_text(part: str) -> Column:
    """A day as the name of its folder has it."""
    return F.coalesce(F.col(part).cast("string"), F.lit(_NO_DAY))


def _rewritten(spark: SparkSession, path: str, upserts: int | None = None) -> dict:
    """The part column and, for each day rewritten since the first write, its folder ("" if the day is empty now)."""
    if upserts is None:
        text = read_latest_version(spark, f"{path}.days")
    else:
        text = read_marker(spark, version_marker(f"{path}.days", upserts - 1)) if upserts else None
    return json.loads(text) if text else {}


def upserts_of(spark: SparkSession, path: str) -> int:
    """How many upserts the table at ``path`` has had."""
    return next_version(spark, f"{path}.days")


def read_table(spark: SparkSession, path: str, schema: T.StructType, upserts: int | None = None) -> DataFrame:
    """Read a written table with its declared schema, columns in schema order.

    With ``upserts`` it is read as its first so many upserts left it, as long as
    upkeep has not dropped what they replaced.
    """
    names, version = schema.fieldNames(), upserts_of(spark, path)
    table, state = spark.read.schema(schema).parquet(path).select(*names), _rewritten(spark, path, upserts)
    if not state:
        return table
    day, days = day_text(state["part"]), state["days"]
    runs = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).parquet(f"{path}.runs")
    if upserts is None and upserts_of(spark, path) != version:
        return read_table(spark, path, schema)  # replaced since the marker was read, so its folders may be gone
    current = [f"{run}/{d}" for d, run in days.items() if run]
    rewritten = runs.where(F.concat("run", F.lit("/"), day).isin(current)).select(*names)
    return table.where(~day.isin(list(days))).unionByName(rewritten)


def replace_table(df: DataFrame, path: str) -> None:
    """Write a whole table to a new location (it must not exist yet)."""
    df.write.mode("errorifexists").parquet(path)


@dataclass(frozen=True)
class Held:
    """The rows of a table that a batch replaces: ``keys`` has their key and day, ``days`` names the days as their folders are.

    ``keys`` is persisted, so the joins that follow know its size: where few rows
    are replaced, none of them moves the table.  Release it after use.
    """

    keys: DataFrame
    days: list[str]

    def rows(self, table: DataFrame) -> DataFrame:
        """The replaced rows whole, read from their days alone."""
        key, part = self.keys.columns
        return table.where(day_text(part).isin(self.days)).join(self.keys.select(key), key, "left_semi")


def find_held(table: DataFrame, batch: DataFrame, key: str, part: str) -> Held:
    """Look up the keys of ``batch`` in ``table``; only the table's keys and days are read and moved."""
    keys = in_few_tasks(table.select(key, part).join(batch.select(key), key, "left_semi")).persist()
    return Held(keys, [r[0] for r in keys.select(day_text(part)).distinct().collect()])


def upsert_partitions(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: str,
    schema: T.StructType,
    part: str = "date_sk",
    cluster_by: Sequence[str] = (),
    held: Held | None = None,
) -> None:
    """Upsert ``batch`` into the table at ``path`` on ``key``, rewriting each touched day whole.

    A touched day is a day of the batch or the old day of a key whose row is
    replaced (its time moved).  Each touched day is rewritten as its old rows
    minus the replaced keys plus the batch rows, and a day left without rows
    drops out; untouched days are not written.  Running the same batch twice
    leaves the same table.  The touched days, one value per calendar day at
    most, are collected so that the scan of the old rows skips all others.  The
    batch is written once beforehand, since several steps read it, unless it is
    persisted.  ``held`` is what :func:`find_held` gives for the batch, if the
    caller has it.
    """
    persisted = batch.is_cached
    batch = batch.select(*schema.fieldNames())
    if not committed(spark, path):
        write_partitioned(batch, path, part, [*cluster_by, key], mode="overwrite")
        return
    if persisted:
        _upsert_saved(spark, path, batch, key, schema, part, cluster_by, held)
        return
    staged = f"{path}.batches/{uuid.uuid4().hex}"
    replace_table(batch, staged)
    _upsert_saved(spark, path, spark.read.schema(schema).parquet(staged), key, schema, part, cluster_by, held)
    fs, made = _fs(spark, staged)
    fs.delete(made, True)


def _upsert_saved(
    spark: SparkSession, path: str, batch: DataFrame, key: str, schema: T.StructType, part: str, cluster_by: Sequence[str],
    known: Held | None,
) -> None:
    target = read_table(spark, path, schema)
    held = known or find_held(target, batch, key, part)
    try:
        touched = sorted({r[0] for r in batch.select(day_text(part)).distinct().collect()} | set(held.days))
        if not touched:
            return
        kept = target.where(day_text(part).isin(touched)).join(held.keys.select(key), key, "left_anti")
        run = uuid.uuid4().hex
        folder = f"{path}.runs/run={run}"
        write_partitioned(kept.unionByName(batch), folder, part, [*cluster_by, key])
    finally:
        if known is None:
            held.keys.unpersist()
    filled = {name.split("=", 1)[1] for name in list_dirs(spark, folder) if "=" in name}
    days = _rewritten(spark, path).get("days", {}) | {d: run if d in filled else "" for d in touched}
    write_version(spark, f"{path}.days", next_version(spark, f"{path}.days"), json.dumps({"part": part, "days": days}))


def merge_days(spark: SparkSession, path: str, days: Sequence[str], schema: T.StructType, part: str, cluster_by: Sequence[str] = ()) -> None:
    """Write each of ``days``, named as its folder is, as one sorted file; a day must fit one task.

    Readers see the old files until the marker names the new ones.
    """
    run = uuid.uuid4().hex
    folder = f"{path}.runs/run={run}"
    _made_here.add(folder)
    rows = read_table(spark, path, schema).where(day_text(part).isin(list(days)))
    rows.repartition(write_tasks(spark), part).sortWithinPartitions(part, *cluster_by).write.partitionBy(part).parquet(folder)
    named = _rewritten(spark, path).get("days", {}) | dict.fromkeys(days, run)
    write_version(spark, f"{path}.days", next_version(spark, f"{path}.days"), json.dumps({"part": part, "days": named}))


def current_runs(spark: SparkSession, path: str) -> dict[str, str]:
    """For each day rewritten since the first write, the run that holds it ("" if the day is empty now)."""
    return _rewritten(spark, path).get("days", {})
