"""Scans of the raw landing tables, always with their declared schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardw.functions.keys import ts_literal
from stardw.schemas import RAW_SCHEMAS


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` (a file or a folder) with the table's declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazy access to the raw tables under one root: ``RawTables(spark, root).ledger_txn``.

    Each table is one DataFrame per instance, so its files are listed once
    and every use shares the same scan in the plan.  With ``before``, tables
    that record landing times have only the rows that had landed by then.
    """

    def __init__(self, spark: SparkSession, root: str, before: datetime | None = None):
        self.spark = spark
        self.root = root
        self.before = before
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            rows = read_raw(self.spark, self.root, name)
            timed = self.before is not None and "_ingested_at" in rows.columns
            self._frames[name] = delivered_before(rows, self.before) if timed else rows
        return self._frames[name]


def delivered_by(df: DataFrame, as_of: datetime, ts: str = "_ingested_at") -> DataFrame:
    """Rows that had landed by ``as_of``; rows without a landing time count as landed."""
    return df.where(F.col(ts).isNull() | (F.col(ts) <= ts_literal(as_of)))


def delivered_before(df: DataFrame, cutoff: datetime, ts: str = "_ingested_at") -> DataFrame:
    """Rows whose landing time is strictly before ``cutoff`` (NULL landing times excluded)."""
    return df.where(F.col(ts) < ts_literal(cutoff))


def exact(col: str, value: str) -> Column:
    """Exact text match: case and blanks count."""
    return F.col(col) == F.lit(value)
