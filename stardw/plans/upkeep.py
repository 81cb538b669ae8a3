"""Upkeep of the saved facts after many loads."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stardw.functions.keys import ts_literal, utc_instant
from stardw.plans.facts import FACT_CLUSTER, FACTS
from stardw.plans.repairs import bank_with_saved_keys
from stardw.plans.warehouse import Bank
from stardw.session import new_location
from stardw.sources.tables import read_table, upsert_partitions
from stardw.sources.upkeep import day_folders, drop_superseded, merge_small_files, stored_rows

#: When one load of the facts ends and the next begins.
LOAD_ENDS = [*(utc_instant(2025, month, 1) for month in range(8, 13)), utc_instant(2026, 1, 1)]


def _landed(start: datetime | None, end: datetime | None) -> Column:
    """Rows landed from ``start`` until before ``end``; those without a landing time belong to the first load."""
    landed = F.col("_ingested_at")
    after = landed >= ts_literal(start) if start else F.lit(True)
    before = landed < ts_literal(end) if end else F.lit(True)
    return after & before if start else before | landed.isNull()


def load_in_steps(bank: Bank, name: str, path: str) -> None:
    """Fill fact ``name`` by one load per landing period, each upserted on the event."""
    spec = FACTS[name]
    for start, end in zip([None, *LOAD_ENDS], [*LOAD_ENDS, None], strict=True):
        batch = bank.fact(name, source=getattr(bank.raw, spec.source).where(_landed(start, end)))
        upsert_partitions(bank.spark, path, batch, "event_id", spec.schema, cluster_by=FACT_CLUSTER)


def keep_up(spark: SparkSession, name: str, path: str) -> tuple[str, int, int, int, int]:
    """Merge the fact's small files and drop superseded ones: (name, rows, stored rows, files before, files after)."""
    schema = FACTS[name].schema
    before = sum(f.files for f in day_folders(spark, path))
    merge_small_files(spark, path, schema, cluster_by=FACT_CLUSTER)
    drop_superseded(spark, path)
    after = sum(f.files for f in day_folders(spark, path))
    return name, read_table(spark, path, schema).count(), stored_rows(spark, path, schema), before, after


def saved_facts_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """Fill the five facts by seven loads, then keep up their storage; rows and files of each fact."""
    bank = bank_with_saved_keys(spark, root, new_location(spark, "upkeep"))

    def run(name: str) -> tuple[str, int, int, int, int]:
        path = new_location(spark, name)
        load_in_steps(bank, name, path)
        return keep_up(spark, name, path)

    with ThreadPoolExecutor(len(FACTS)) as pool:
        report = list(pool.map(run, FACTS))
    columns = "fact_name string, row_count long, stored_rows long, files_before long, files_after long"
    return spark.createDataFrame(report, columns)
