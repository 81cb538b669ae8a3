"""Repair of incrementally loaded facts: what strict high-water marks skipped or left stale."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stardw.plans.facts import FACT_CLUSTER, FACTS
from stardw.plans.incremental import incremental_load
from stardw.plans.refresh import WAREHOUSE_SCHEMAS
from stardw.plans.warehouse import Bank
from stardw.session import new_location
from stardw.sources.tables import read_marker, read_table, replace_table, upsert_partitions, write_marker


def differences(stored: DataFrame, full: DataFrame, key: str) -> DataFrame:
    """The rows of ``full`` that ``stored`` lacks or has otherwise, with ``added`` true for the missing ones.

    Both have one row per ``key`` and the same columns; NULL equals NULL.
    """
    whole = F.struct(*full.columns)
    old = stored.select(F.col(key).alias("__key"), F.struct(*full.columns).alias("__old"))
    met = full.join(old, F.col(key) == F.col("__key"), "left")
    return met.where(~whole.eqNullSafe(F.col("__old"))).select(*full.columns, F.col("__key").isNull().alias("added"))


def repair_fact(bank: Bank, name: str, path: str, state: str) -> DataFrame:
    """Make the fact at ``path`` equal to its full build; returns the repaired rows.

    The differences are written down before the fact is touched.  A repair
    started again with the same ``state`` upserts the same rows, so a stop at any
    point leaves neither gaps nor repeats.
    """
    spark, spec = bank.spark, FACTS[name]
    schema = T.StructType([*spec.schema.fields, T.StructField("added", T.BooleanType())])
    found = read_marker(spark, f"{state}/{name}.found")
    if found is None:
        found = new_location(spark, "repairs", name)
        replace_table(differences(read_table(spark, path, spec.schema), bank.fact(name), "event_id"), found)
        write_marker(spark, f"{state}/{name}.found", found)
    repairs = spark.read.schema(schema).parquet(found)
    if read_marker(spark, f"{state}/{name}.repaired") is None:
        upsert_partitions(spark, path, repairs, "event_id", spec.schema, cluster_by=FACT_CLUSTER)
        write_marker(spark, f"{state}/{name}.repaired")
    return repairs


def bank_with_saved_keys(spark: SparkSession, root: str, state: str) -> Bank:
    """The bank with its customer and account dimensions written once below ``state``, for several fact builds."""
    bank = Bank(spark, root)
    for name, build in (("dim_customer", bank.dim_customer), ("dim_account", bank.dim_account)):
        path = read_marker(spark, f"{state}/{name}")
        if path is None:
            path = new_location(spark, "warehouse_table", name)
            replace_table(build().select(*WAREHOUSE_SCHEMAS[name].fieldNames()), path)
            write_marker(spark, f"{state}/{name}", path)
        bank.use_saved(name, read_table(spark, path, WAREHOUSE_SCHEMAS[name]))
    return bank


def repair_late_facts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Load the five facts incrementally, then repair them; events added and replaced per fact and day."""
    state = state or new_location(spark, "repair")
    bank = bank_with_saved_keys(spark, root, state)
    report = []
    for name in FACTS:
        path = read_marker(spark, f"{state}/{name}.loaded")
        if path is None:
            path = new_location(spark, name)
            incremental_load(spark, root, name, path=path, bank=bank)
            write_marker(spark, f"{state}/{name}.loaded", path)
        by_day = repair_fact(bank, name, path, state).groupBy("date_sk").agg(
            F.count_if("added").alias("added"), F.count_if(~F.col("added")).alias("replaced"))
        report.append(by_day.select(F.lit(name).alias("fact_name"), "date_sk", "added", "replaced"))
    return reduce(DataFrame.unionByName, report)
