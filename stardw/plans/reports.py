"""Standard reports produced from a saved warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stardw.plans import loads, marts
from stardw.plans.refresh import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES, in_parallel, save_warehouse
from stardw.plans.warehouse import LOAD_TIME, Bank, SavedBank
from stardw.session import new_location
from stardw.sources.raw import read_raw
from stardw.sources.tables import read_marker, read_table, replace_table, write_marker

REPORTS = {
    "daily_deposits_by_channel_prefecture": marts.daily_deposits_by_channel_prefecture,
    "monthly_flow_rollup": marts.monthly_flow_rollup,
    "drill_across_daily_activity": marts.drill_across_daily_activity,
    "deposits_as_was_vs_as_is": marts.deposits_as_was_vs_as_is,
    "account_openings_by_month_type": marts.account_openings_by_month_type,
    "transfer_volume_by_dest_bank": marts.transfer_volume_by_dest_bank,
    "balance_views_by_channel_weekday": marts.balance_views_by_channel_weekday,
    "customer_monthly_activity": marts.customer_monthly_activity,
    "account_daily_net_flow": marts.account_daily_net_flow,
    "top_accounts_by_monthly_deposits": marts.top_accounts_by_monthly_deposits,
    "dormant_account_activity": marts.dormant_account_activity,
    "customer_prefecture_moves": loads.customer_prefecture_moves,
    "fee_revenue_by_channel_month": marts.fee_revenue_by_channel_month,
}


def write_reports(bank: Bank, state: str, parallel_steps: int = 4) -> dict[str, DataFrame]:
    """Write every report of ``bank`` as a table and read it back; reports committed below ``state`` are not redone."""
    spark = bank.spark
    plans = {name: report(spark, "", bank=bank) for name, report in REPORTS.items()}

    def step(name: str) -> None:
        if read_marker(spark, f"{state}/reports/{name}") is None:
            path = new_location(spark, "reports", name)
            replace_table(plans[name], path)
            write_marker(spark, f"{state}/reports/{name}", path)

    in_parallel(step, list(plans), parallel_steps)
    return {name: spark.read.schema(plan.schema).parquet(read_marker(spark, f"{state}/reports/{name}")) for name, plan in plans.items()}


def saved_warehouse_reports(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Save the warehouse once, write thirteen reports from its tables, and sum each one up.

    ``amount_total`` is the total of the report's first money column, if it has one.
    """
    state = state or new_location(spark, "warehouse")
    names = [n for n in WAREHOUSE_TABLES if n != "dim_atm_location"]  # no report uses ATM sites
    paths = save_warehouse(Bank(spark, root), state, LOAD_TIME, tables=names)
    tables = {n: read_table(spark, paths[n], WAREHOUSE_SCHEMAS[n]) for n in names}
    written = write_reports(SavedBank(spark, tables, read_raw(spark, root, "ref_bank")), state)
    summary = []
    for name, report in written.items():
        money = next((f.name for f in report.schema.fields if isinstance(f.dataType, T.DecimalType)), None)
        total = (F.sum(money) if money else F.lit(None)).cast("decimal(38,9)")
        summary.append((name, *report.agg(F.count(F.lit(1)), total).first()))
    return spark.createDataFrame(summary, "report_name string, row_count long, amount_total decimal(38,9)")
