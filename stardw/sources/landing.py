"""Landing raw deliveries into the raw layer.

A delivery is read with the table's declared schema (no inference), rows
missing a required column go to a quarantine with the reason, and the rest
is written partitioned by day and clustered by the table's keys.  Every landing
goes to a folder of its own, and one small marker then names the current folder
of each delivery.  So landing a delivery again replaces it whole, days and
quarantined rows that it no longer has included, and a stop before the marker
leaves the earlier landing readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stardw.functions.keys import utc_date
from stardw.schemas import RAW_SCHEMAS, REQUIRED
from stardw.sources.raw import read_raw
from stardw.sources.tables import next_version, read_latest_version, write_partitioned, write_version


@dataclass(frozen=True)
class LandingSpec:
    table: str
    time_col: str
    day_col: str
    cluster_by: tuple[str, ...]


LANDING: dict[str, LandingSpec] = {
    "ledger_txn": LandingSpec("ledger_txn", "event_ts", "event_date", ("account_id", "customer_id", "txn_type_code")),
    "atm_txn": LandingSpec("atm_txn", "atm_txn_ts", "txn_date", ("account_id", "atm_txn_type_code")),
    "transfer_order": LandingSpec("transfer_order", "initiated_ts", "initiated_date",
                                  ("debit_account_id", "customer_id", "status_code")),
    "app_event": LandingSpec("app_event", "event_ts", "event_date", ("customer_id", "event_name")),
    "cust_master": LandingSpec("cust_master", "_ingested_at", "part_date", ("customer_id",)),
    "cust_address_hist": LandingSpec("cust_address_hist", "valid_from", "part_date", ("customer_id",)),
    "acct_master": LandingSpec("acct_master", "opened_at", "part_date", ("customer_id", "account_id")),
    "acct_status_hist": LandingSpec("acct_status_hist", "valid_from", "part_date", ("account_id",)),
}


def quarantine_reason(required: Sequence[str]) -> F.Column:
    """The first required column that is NULL, as ``'<column> is null'``; NULL when none is."""
    reason = F.lit(None).cast("string")
    for c in reversed(required):
        reason = F.when(F.col(c).isNull(), F.lit(f"{c} is null")).otherwise(reason)
    return reason


def landed_rows(delivery: DataFrame, table: str) -> DataFrame:
    """The rows of a delivery of ``table`` that landing keeps, straight from the delivery."""
    return delivery.where(quarantine_reason(REQUIRED[table]).isNull())


def _current_runs(spark: SparkSession, target: str, table: str) -> dict[str, str]:
    """The folder that holds each delivery's current landing."""
    return json.loads(read_latest_version(spark, f"{target}/{table}.deliveries") or "{}")


def land(
    delivery: DataFrame,
    spec: LandingSpec,
    target: str,
    delivery_id: str,
) -> None:
    """Land one delivery of ``spec.table`` under ``target``.

    Good rows go to ``target/<table>``, partitioned by day and sorted by the
    cluster keys; rows missing a required column go to
    ``target/_quarantine/<table>`` with a ``reason``.  Both replace what the
    same delivery landed before.  Deliveries of one table land one at a time.
    """
    spark, required = delivery.sparkSession, REQUIRED[spec.table]
    tagged = delivery.withColumn("reason", quarantine_reason(required))
    good = tagged.where(F.col("reason").isNull()).drop("reason").withColumn(spec.day_col, utc_date(spec.time_col))
    run = uuid.uuid4().hex
    # The row's id comes last, so that one account's day can be split between tasks.
    order = [*spec.cluster_by, *(c for c in required if c not in spec.cluster_by)]
    write_partitioned(good, f"{target}/{spec.table}/run={run}", spec.day_col, order)
    tagged.where(F.col("reason").isNotNull()).write.parquet(f"{target}/_quarantine/{spec.table}/run={run}")
    marker = f"{target}/{spec.table}.deliveries"
    runs = _current_runs(spark, target, spec.table) | {delivery_id: run}
    write_version(spark, marker, next_version(spark, marker), json.dumps(runs))


def _read_current(spark: SparkSession, target: str, table: str, folder: str, extra: T.StructField) -> DataFrame:
    schema = T.StructType([*RAW_SCHEMAS[table].fields, extra])
    runs = _current_runs(spark, target, table).values()
    if not runs:
        return spark.createDataFrame([], schema)
    current = spark.read.schema(schema).option("basePath", folder).parquet(*[f"{folder}/run={run}" for run in runs])
    return current.select(*schema.fieldNames())


def read_landed(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Every landed row of ``table`` with its declared columns plus its day column."""
    day = T.StructField(LANDING[table].day_col, T.DateType())
    return _read_current(spark, target, table, f"{target}/{table}", day)


def read_quarantine(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Every row of ``table`` that was not landed, with the ``reason``."""
    return _read_current(spark, target, table, f"{target}/_quarantine/{table}", T.StructField("reason", T.StringType()))


def land_table(spark: SparkSession, root: str, table: str, target: str, delivery_id: str | None = None) -> DataFrame:
    """Land the delivery ``{root}/{table}.parquet`` and return the landed table read back."""
    land(read_raw(spark, root, table), LANDING[table], target, delivery_id or table)
    return read_landed(spark, target, table)
