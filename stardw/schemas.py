"""Declared schemas of the raw landing tables and of the warehouse tables.

Every read of a raw table goes through these schemas: codes and identifiers
stay text (leading zeros survive), money is decimal(38,9) and times are UTC
instants.  Nothing is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
D = T.DateType()
B = T.BooleanType()
L = T.LongType()
MONEY = T.DecimalType(38, 9)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "cust_master": _struct(
        ("customer_id", S), ("legal_name", S), ("birth_date", D), ("gender_code", S),
        ("segment_code", S), ("status_code", S), ("created_at", TS), ("updated_at", TS),
        ("_ingested_at", TS), ("_source_system", S), ("_batch_id", S), ("_file_name", S),
    ),
    "cust_address_hist": _struct(
        ("customer_id", S), ("address_line", S), ("city_name", S), ("prefecture_code", S),
        ("postal_code", S), ("country_code", S), ("valid_from", TS), ("valid_to", TS),
        ("is_current", B), ("_ingested_at", TS), ("_source_system", S),
    ),
    "acct_master": _struct(
        ("account_id", S), ("customer_id", S), ("account_type_code", S), ("currency_code", S),
        ("opened_at", TS), ("closed_at", TS), ("status_code", S), ("_ingested_at", TS),
        ("_source_system", S),
    ),
    "acct_status_hist": _struct(
        ("account_id", S), ("status_code", S), ("valid_from", TS), ("valid_to", TS),
        ("is_current", B), ("_ingested_at", TS), ("_source_system", S),
    ),
    "ledger_txn": _struct(
        ("txn_id", S), ("account_id", S), ("customer_id", S), ("txn_type_code", S),
        ("amount", MONEY), ("fee_amount", MONEY), ("currency_code", S), ("channel_code", S),
        ("counterparty_bank_code", S), ("counterparty_account", S), ("event_ts", TS),
        ("posted_ts", TS), ("_ingested_at", TS), ("_source_system", S), ("_batch_id", S),
    ),
    "atm_txn": _struct(
        ("atm_txn_id", S), ("account_id", S), ("customer_id", S), ("partner_code", S),
        ("atm_terminal_id", S), ("atm_location_id", S), ("atm_txn_type_code", S),
        ("amount", MONEY), ("fee_amount", MONEY), ("currency_code", S), ("atm_txn_ts", TS),
        ("_ingested_at", TS), ("_source_system", S),
    ),
    "atm_site": _struct(
        ("atm_location_id", S), ("provider_name", S), ("prefecture_code", S), ("city_name", S),
        ("latitude", MONEY), ("longitude", MONEY), ("active_flag", B), ("_ingested_at", TS),
        ("_source_system", S),
    ),
    "transfer_order": _struct(
        ("transfer_id", S), ("debit_account_id", S), ("customer_id", S), ("amount", MONEY),
        ("fee_amount", MONEY), ("currency_code", S), ("dest_bank_code", S),
        ("dest_branch_code", S), ("dest_account_id", S), ("dest_account_name", S),
        ("channel_code", S), ("initiated_ts", TS), ("settled_ts", TS), ("status_code", S),
        ("_ingested_at", TS), ("_source_system", S),
    ),
    "transfer_status_event": _struct(
        ("transfer_id", S), ("status_code", S), ("status_ts", TS), ("reason_code", S),
        ("_ingested_at", TS), ("_source_system", S),
    ),
    "app_event": _struct(
        ("event_id", S), ("customer_id", S), ("account_id", S), ("event_name", S),
        ("event_ts", TS), ("channel_code", S), ("platform_code", S), ("app_version", S),
        ("device_id", S), ("session_id", S), ("screen_name", S), ("_ingested_at", TS),
        ("_source_system", S),
    ),
    "ref_channel": _struct(
        ("channel_code", S), ("channel_name", S), ("channel_type", S), ("platform_code", S),
        ("active_flag", B), ("_ingested_at", TS),
    ),
    "ref_code": _struct(("code_set", S), ("code", S), ("code_name", S), ("minor_unit", L)),
    "ref_bank": _struct(("bank_code", S), ("bank_name", S), ("branch_code", S), ("branch_name", S)),
}

# The identifier column of each raw table (its intended grain) and the
# columns that may never be NULL.
RAW_IDS: dict[str, str] = {
    "cust_master": "customer_id",
    "acct_master": "account_id",
    "ledger_txn": "txn_id",
    "atm_txn": "atm_txn_id",
    "atm_site": "atm_location_id",
    "transfer_order": "transfer_id",
    "app_event": "event_id",
    "ref_channel": "channel_code",
}

REQUIRED: dict[str, tuple[str, ...]] = {
    "cust_master": ("customer_id",),
    "cust_address_hist": ("customer_id", "valid_from"),
    "acct_master": ("account_id", "customer_id"),
    "acct_status_hist": ("account_id", "valid_from"),
    "ledger_txn": ("txn_id", "account_id"),
    "atm_txn": ("atm_txn_id", "account_id"),
    "atm_site": ("atm_location_id",),
    "transfer_order": ("transfer_id", "debit_account_id"),
    "transfer_status_event": ("transfer_id",),
    "app_event": ("event_id",),
    "ref_channel": ("channel_code",),
    "ref_code": ("code_set",),
    "ref_bank": ("bank_code",),
}

DIM_CUSTOMER = _struct(
    ("customer_sk", L), ("customer_id", S), ("name", S), ("birth_date", D), ("gender_code", S),
    ("status_code", S), ("address_line", S), ("city_name", S), ("prefecture_code", S),
    ("valid_from", TS), ("valid_to", TS), ("is_current", B),
)

DIM_ACCOUNT = _struct(
    ("account_sk", L), ("account_id", S), ("account_type_code", S), ("account_type_name", S),
    ("currency_code", S), ("currency_name", S), ("status_code", S), ("status_name", S),
    ("opened_at", TS), ("valid_from", TS), ("valid_to", TS), ("is_current", B),
)

DIM_CHANNEL = _struct(
    ("channel_sk", L), ("channel_code", S), ("channel_name", S), ("channel_type", S),
    ("platform_code", S), ("active_flag", B),
)

DIM_ATM_LOCATION = _struct(
    ("atm_location_sk", L), ("atm_location_id", S), ("provider_name", S), ("prefecture_code", S),
    ("city_name", S), ("active_flag", B), ("valid_from", TS), ("valid_to", TS), ("is_current", B),
)

DIM_DATE = _struct(
    ("date_sk", D), ("year", L), ("quarter", L), ("month", L), ("day", L), ("weekday", L),
)

_FACT_HEAD = (("event_id", S), ("event_ts", TS), ("date_sk", D), ("customer_sk", L),
              ("account_sk", L), ("channel_sk", L))

FACT_ACCOUNT_OPEN = _struct(*_FACT_HEAD, ("account_cnt", L))
FACT_DEPOSIT = _struct(*_FACT_HEAD, ("atm_location_sk", L), ("amount", MONEY), ("fee_amount", MONEY))
FACT_WITHDRAWAL = FACT_DEPOSIT
FACT_TRANSFER = _struct(*_FACT_HEAD, ("amount", MONEY), ("fee_amount", MONEY),
                        ("dest_bank_code", S), ("dest_branch_code", S))
FACT_BALANCE_VIEW = _struct(*_FACT_HEAD, ("view_cnt", L))

# One row per change of a transfer's status.
FACT_TRANSFER_STATUS = _struct(
    ("transfer_id", S), ("status_ts", TS), ("status_code", S), ("reason_code", S), ("previous_status", S),
    ("seconds_in_previous", L), ("date_sk", D), ("customer_sk", L), ("account_sk", L), ("channel_sk", L),
    ("amount", MONEY), ("dest_bank_code", S),
)
