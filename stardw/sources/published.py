"""The current state of a whole warehouse, named by one small marker.

A record names the folder of every table and how many of its upserts count.
Readers take all tables from one record, so they see a run's result whole or not
at all, and a stop before the new record leaves the old one valid.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stardw.sources.tables import next_version, read_latest_version, read_table, upserts_of, write_version


@dataclass(frozen=True)
class Published:
    """``tables`` and the ones before the last run, each as name: (folder, upserts)."""

    run: str = ""
    tables: dict[str, tuple[str, int]] = field(default_factory=dict)
    before: dict[str, tuple[str, int]] = field(default_factory=dict)


def table_state(spark: SparkSession, path: str) -> tuple[str, int]:
    return path, upserts_of(spark, path)


def published(spark: SparkSession, state: str) -> Published:
    """The record in force below ``state``; an empty one if nothing was published yet."""
    text = read_latest_version(spark, f"{state}/published")
    return Published(**json.loads(text)) if text else Published()


def publish(spark: SparkSession, state: str, record: Published) -> None:
    folder = f"{state}/published"
    write_version(spark, folder, next_version(spark, folder), json.dumps(asdict(record)))


def read_published(spark: SparkSession, tables: dict[str, tuple[str, int]], name: str, schema: T.StructType) -> DataFrame:
    path, upserts = tables[name]
    return read_table(spark, path, schema, upserts)
