"""Upkeep of tables that many upserts have filled: merge small files, drop superseded day folders."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stardw.sources.tables import _fs, current_runs, exists, made_here, merge_days

#: A day of at most so many bytes becomes one file; larger days stay as they are.
MERGED_BYTES = 128 << 20


@dataclass(frozen=True)
class DayFolder:
    """The files of one day from one write; ``run`` is "" for the table's first write."""

    run: str
    day: str
    files: int
    size: int
    current: bool


def _places(spark: SparkSession, path: str) -> list[str]:
    return [p for p in (path, f"{path}.runs") if exists(spark, p)]


def day_folders(spark: SparkSession, path: str, part: str = "date_sk") -> list[DayFolder]:
    """All day folders in the table's storage, superseded ones included: one entry per folder, not per file."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    files = reader.load(_places(spark, path)).select("path", "length")  # the files' contents are not read
    run, day = F.regexp_extract("path", "/run=([^/]+)/", 1), F.regexp_extract("path", f"/{part}=([^/]+)/", 1)
    found = files.groupBy(run.alias("run"), day.alias("day")).agg(F.count("*").alias("n"), F.sum("length").alias("size")).collect()
    runs = current_runs(spark, path)
    return [DayFolder(r.run, r.day, r.n, r["size"], runs.get(r.day, "") == r.run and (bool(r.run) or r.day not in runs)) for r in found]


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> int:
    """Rows in all data files of the table's storage, superseded copies included."""
    return sum(spark.read.schema(schema).option("recursiveFileLookup", True).parquet(p).count() for p in _places(spark, path))


def merge_small_files(spark: SparkSession, path: str, schema: T.StructType, part: str = "date_sk", cluster_by: Sequence[str] = ()) -> None:
    """Merge the files of each small day that has several; nothing is written if no day has."""
    days = [f.day for f in day_folders(spark, path, part) if f.current and f.files > 1 and f.size <= MERGED_BYTES]
    if days:
        merge_days(spark, path, days, schema, part, cluster_by)


def drop_superseded(spark: SparkSession, path: str, part: str = "date_sk") -> list[str]:
    """Remove the day folders that no current row needs; returns those left because another process wrote them.

    Readers that start afterwards, or while this runs, see every row once.  One
    that listed the old files before they were replaced fails if it still reads
    them, so let such readers end between merging and dropping.
    """
    left = []
    for old in day_folders(spark, path, part):
        if old.current:
            continue
        written = f"{path}.runs/run={old.run}" if old.run else path
        folder = f"{written}/{part}={old.day}"
        if made_here(written):
            fs, place = _fs(spark, folder)
            fs.delete(place, True)
        else:
            left.append(folder)
    return left
