"""Independent DuckDB statements of what the core jobs return.

They are written directly against the raw tables (registered as views under
their own names) with window functions and joins, without reusing any of the
Spark code, and the tests compare each job with its statement.  Tie-break
column lists are generated from the declared schemas so they follow table
order exactly.
"""

from __future__ import annotations

from stardw.schemas import RAW_SCHEMAS


def _sk(expr: str) -> str:
    return f"('0x' || substr(md5({expr}), 1, 15))::BIGINT"


def _utc_text(expr: str) -> str:
    return f"strftime(({expr}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"


def _utc_date(expr: str) -> str:
    return f"CAST(({expr}) AT TIME ZONE 'UTC' AS DATE)"


def _rest(table: str, skip: tuple[str, ...]) -> str:
    cols = [f.name for f in RAW_SCHEMAS[table].fields if f.name not in skip]
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


def _latest(table: str, key: str, source: str | None = None) -> str:
    """Latest delivery per key: greatest _ingested_at (NULL lowest), then the other columns."""
    src = source or table
    order = f"_ingested_at DESC NULLS LAST, {_rest(table, (key, '_ingested_at'))}"
    return (
        f"(SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {key} ORDER BY {order}) AS __rn FROM {src}) WHERE __rn = 1)"
    )


T_LOAD = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"
BEGINNING = "TIMESTAMPTZ '1900-01-01 00:00:00+00'"


def _latest_hist(table: str, key: str, t: str) -> str:
    cut = (
        f"(SELECT * REPLACE (CASE WHEN valid_to > {t} THEN NULL ELSE valid_to END AS valid_to) "
        f"FROM {table} WHERE valid_from <= {t})"
    )
    order = (
        "valid_to DESC NULLS FIRST, valid_from DESC, _ingested_at DESC NULLS LAST, "
        + _rest(table, (key, "valid_to", "valid_from", "_ingested_at"))
    )
    return (
        f"(SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) "
        f"AS __rn FROM {cut}) WHERE __rn = 1)"
    )


def _names(code_set: str) -> str:
    return f"(SELECT code, min(code_name) AS name FROM ref_code WHERE code_set = '{code_set}' GROUP BY code)"


def customer_snapshot_sql(t: str = T_LOAD) -> str:
    master = _latest("cust_master", "customer_id", f"(SELECT * FROM cust_master WHERE _ingested_at IS NULL OR _ingested_at <= {t})")
    return f"""
SELECT m.customer_id, m.legal_name AS name, m.birth_date, m.gender_code, m.status_code,
       h.address_line, h.city_name, h.prefecture_code, {t} AS valid_from
FROM {master} m LEFT JOIN {_latest_hist('cust_address_hist', 'customer_id', t)} h USING (customer_id)
"""


def account_snapshot_sql(t: str = T_LOAD) -> str:
    master = _latest("acct_master", "account_id", f"(SELECT * FROM acct_master WHERE _ingested_at IS NULL OR _ingested_at <= {t})")
    return f"""
SELECT m.account_id, m.account_type_code, ty.name AS account_type_name, m.currency_code,
       cu.name AS currency_name, h.status_code, st.name AS status_name, m.opened_at, {t} AS valid_from
FROM {master} m
LEFT JOIN {_latest_hist('acct_status_hist', 'account_id', t)} h USING (account_id)
LEFT JOIN {_names('ACCOUNT_TYPE')} ty ON ty.code = m.account_type_code
LEFT JOIN {_names('CURRENCY')} cu ON cu.code = m.currency_code
LEFT JOIN {_names('ACCOUNT_STATUS')} st ON st.code = h.status_code
"""


def channel_snapshot_sql(t: str = T_LOAD) -> str:
    latest = _latest("ref_channel", "channel_code", f"(SELECT * FROM ref_channel WHERE _ingested_at IS NULL OR _ingested_at <= {t})")
    return f"SELECT channel_code, channel_name, channel_type, platform_code, active_flag, _ingested_at FROM {latest}"


def atm_location_snapshot_sql(t: str = T_LOAD) -> str:
    latest = _latest("atm_site", "atm_location_id", f"(SELECT * FROM atm_site WHERE _ingested_at IS NULL OR _ingested_at <= {t})")
    return f"SELECT atm_location_id, provider_name, prefecture_code, city_name, active_flag FROM {latest}"


def _versions(table: str, key: str, tracked: tuple[str, ...], master: str) -> str:
    dedup_order = "_ingested_at DESC NULLS LAST, " + _rest(table, (key, "valid_from", "_ingested_at"))
    same = " AND ".join(f"lag({c}) OVER w IS NOT DISTINCT FROM {c}" for c in tracked)
    cols = ", ".join(tracked)
    return f"""(
  WITH h1 AS (
    SELECT * EXCLUDE (__rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY {key}, valid_from ORDER BY {dedup_order}) AS __rn
      FROM {table} WHERE valid_from IS NOT NULL AND {key} IN (SELECT {key} FROM {master})
    ) WHERE __rn = 1),
  h2 AS (
    SELECT *, row_number() OVER w AS __pos, ({same}) AS __same,
           last_value(valid_to) OVER (PARTITION BY {key} ORDER BY valid_from
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS __last_to
    FROM h1 WINDOW w AS (PARTITION BY {key} ORDER BY valid_from)),
  h3 AS (SELECT * FROM h2 WHERE __pos = 1 OR NOT coalesce(__same, FALSE))
  SELECT {key}, {cols}, valid_from,
         coalesce(lead(valid_from) OVER (PARTITION BY {key} ORDER BY valid_from), __last_to) AS valid_to
  FROM h3
)"""


def dim_customer_from_history_sql() -> str:
    m = _latest("cust_master", "customer_id")
    v = _versions("cust_address_hist", "customer_id", ("address_line", "city_name", "prefecture_code"), m)
    return f"""
WITH m AS {m}, v AS {v},
d AS (
  SELECT m.customer_id, m.legal_name AS name, m.birth_date, m.gender_code, m.status_code,
         v.address_line, v.city_name, v.prefecture_code,
         CASE WHEN v.valid_from IS NOT NULL THEN v.valid_from ELSE coalesce(m.created_at, {BEGINNING}) END AS valid_from,
         v.valid_to
  FROM m LEFT JOIN v USING (customer_id))
SELECT {_sk("customer_id || '|' || " + _utc_text("valid_from"))} AS customer_sk, customer_id, name, birth_date,
       gender_code, status_code, address_line, city_name, prefecture_code, valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM d
UNION ALL
SELECT 0, 'UNKNOWN', NULL, NULL, NULL, NULL, NULL, NULL, NULL, {BEGINNING}, NULL, TRUE
"""


def dim_account_from_history_sql() -> str:
    m = _latest("acct_master", "account_id")
    v = _versions("acct_status_hist", "account_id", ("status_code",), m)
    return f"""
WITH m AS {m}, v AS {v},
d AS (
  SELECT m.account_id, m.account_type_code, m.currency_code, v.status_code, m.opened_at,
         CASE WHEN v.valid_from IS NOT NULL THEN v.valid_from ELSE coalesce(m.opened_at, {BEGINNING}) END AS valid_from,
         v.valid_to
  FROM m LEFT JOIN v USING (account_id))
SELECT {_sk("account_id || '|' || " + _utc_text("valid_from"))} AS account_sk, d.account_id, d.account_type_code,
       ty.name AS account_type_name, d.currency_code, cu.name AS currency_name, d.status_code,
       st.name AS status_name, d.opened_at, d.valid_from, d.valid_to, d.valid_to IS NULL AS is_current
FROM d
LEFT JOIN {_names('ACCOUNT_TYPE')} ty ON ty.code = d.account_type_code
LEFT JOIN {_names('CURRENCY')} cu ON cu.code = d.currency_code
LEFT JOIN {_names('ACCOUNT_STATUS')} st ON st.code = d.status_code
UNION ALL
SELECT 0, 'UNKNOWN', NULL, NULL, NULL, NULL, NULL, NULL, NULL, {BEGINNING}, NULL, TRUE
"""


_FACTS = {
    # name: (source, id, ts, customer, account, channel expression, route, measures)
    "fact_deposit": ("ledger_txn", "txn_id", "event_ts", "customer_id", "account_id", "s.channel_code",
                     "txn_type_code = 'DEPOSIT'",
                     "0::BIGINT AS atm_location_sk, s.amount, s.fee_amount"),
    "fact_withdrawal": ("ledger_txn", "txn_id", "event_ts", "customer_id", "account_id", "s.channel_code",
                        "txn_type_code = 'WITHDRAWAL'",
                        "0::BIGINT AS atm_location_sk, s.amount, s.fee_amount"),
    "fact_transfer": ("transfer_order", "transfer_id", "initiated_ts", "customer_id", "debit_account_id",
                      "s.channel_code", "TRUE",
                      "s.amount, s.fee_amount, s.dest_bank_code, s.dest_branch_code"),
    "fact_balance_view": ("app_event", "event_id", "event_ts", "customer_id", "account_id", "s.channel_code",
                          "event_name = 'BALANCE_VIEW'", "1::BIGINT AS view_cnt"),
    "fact_account_open": ("acct_master", "account_id", "opened_at", "customer_id", "account_id", "'APP'",
                          "TRUE", "1::BIGINT AS account_cnt"),
}


def fact_sql(name: str, current_only: bool = False, where: str = "TRUE") -> str:
    src, key, ts, cust, acct, chan, route, measures = _FACTS[name]
    latest = _latest(src, key, f"(SELECT * FROM {src} WHERE ({route}) AND ({where}))")
    cur = " AND c.is_current" if current_only else ""
    cur_a = " AND a.is_current" if current_only else ""
    return f"""
WITH dc AS ({dim_customer_from_history_sql()}), da AS ({dim_account_from_history_sql()}),
s AS {latest}
SELECT s.{key} AS event_id, s.{ts} AS event_ts, {_utc_date('s.' + ts)} AS date_sk,
       coalesce(c.customer_sk, 0) AS customer_sk, coalesce(a.account_sk, 0) AS account_sk,
       CASE WHEN {chan} IN (SELECT channel_code FROM ref_channel) THEN {_sk(chan)} ELSE 0 END AS channel_sk,
       {measures}
FROM s
LEFT JOIN dc c ON c.customer_id = s.{cust} AND c.valid_from <= s.{ts}
                  AND (c.valid_to IS NULL OR s.{ts} < c.valid_to){cur}
LEFT JOIN da a ON a.account_id = s.{acct} AND a.valid_from <= s.{ts}
                  AND (a.valid_to IS NULL OR s.{ts} < a.valid_to){cur_a}
"""


def daily_deposits_by_channel_prefecture_sql() -> str:
    return f"""
WITH f AS ({fact_sql('fact_deposit')}), dc AS ({dim_customer_from_history_sql()}),
ch AS (SELECT DISTINCT channel_code, {_sk('channel_code')} AS sk FROM ref_channel)
SELECT f.date_sk, CASE WHEN f.channel_sk = 0 THEN 'UNK' ELSE ch.channel_code END AS channel_code,
       c.prefecture_code, count(*)::BIGINT AS deposits, sum(f.amount)::DECIMAL(38,9) AS amount_total
FROM f LEFT JOIN dc c ON c.customer_sk = f.customer_sk LEFT JOIN ch ON ch.sk = f.channel_sk
GROUP BY ALL
"""


def fact_deposit_incremental_load_sql(lookback_days: int = 0) -> str:
    cutoff = "TIMESTAMPTZ '2025-10-01 00:00:00+00'"
    back = f" - INTERVAL {lookback_days} DAY" if lookback_days else ""
    return f"""
WITH r1 AS ({fact_sql('fact_deposit', where=f'_ingested_at < {cutoff}')}),
mk AS (SELECT coalesce(max(event_ts), {BEGINNING}) AS m FROM r1),
r2 AS ({fact_sql('fact_deposit', where=f'event_ts > (SELECT m FROM mk){back}')})
SELECT * FROM r1 WHERE event_id NOT IN (SELECT event_id FROM r2)
UNION ALL SELECT * FROM r2
"""


def ledger_latest_delivery_sql() -> str:
    return f"SELECT * FROM {_latest('ledger_txn', 'txn_id')}"


def dim_date_calendar_sql() -> str:
    return f"""
WITH lo AS (
  SELECT min(d) AS d FROM (
    SELECT min({_utc_date('opened_at')}) AS d FROM acct_master
    UNION ALL SELECT min({_utc_date('event_ts')}) FROM ledger_txn
    UNION ALL SELECT min({_utc_date('atm_txn_ts')}) FROM atm_txn
    UNION ALL SELECT min({_utc_date('initiated_ts')}) FROM transfer_order
    UNION ALL SELECT min({_utc_date('event_ts')}) FROM app_event))
SELECT CAST(g.d AS DATE) AS date_sk, year(g.d)::BIGINT AS year, quarter(g.d)::BIGINT AS quarter,
       month(g.d)::BIGINT AS month, day(g.d)::BIGINT AS day, dayofweek(g.d)::BIGINT AS weekday
FROM lo, LATERAL (SELECT unnest(generate_series(lo.d, DATE '2026-01-31', INTERVAL 1 DAY)) AS d) g
WHERE lo.d IS NOT NULL
"""



T1 = "TIMESTAMPTZ '2025-10-01 00:00:00+00'"


def _version_sk(key: str, ts: str) -> str:
    return _sk(f"{key} || '|' || " + _utc_text(ts))


def dim_customer_scd2_merge_sql(null_safe: bool = True) -> str:
    tracked = ("name", "birth_date", "gender_code", "status_code", "address_line", "city_name", "prefecture_code")
    if null_safe:
        diff = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in tracked)
    else:
        diff = " OR ".join(f"coalesce(o.{c} <> n.{c}, FALSE)" for c in tracked)
    cols = ", ".join(tracked)
    ocols = ", ".join(f"o.{c}" for c in tracked)
    ncols = ", ".join(f"n.{c}" for c in tracked)
    return f"""
WITH s1 AS ({customer_snapshot_sql(T1)}), s2 AS ({customer_snapshot_sql(T_LOAD)}),
d1 AS (
  SELECT {_version_sk('customer_id', 'valid_from')} AS customer_sk, customer_id, {cols}, valid_from,
         NULL::TIMESTAMPTZ AS valid_to, TRUE AS is_current FROM s1),
chg AS (SELECT o.customer_id FROM d1 o JOIN s2 n USING (customer_id) WHERE {diff})
SELECT 0::BIGINT AS customer_sk, 'UNKNOWN' AS customer_id, NULL AS name, NULL::DATE AS birth_date, NULL AS gender_code,
       NULL AS status_code, NULL AS address_line, NULL AS city_name, NULL AS prefecture_code,
       {BEGINNING} AS valid_from, NULL::TIMESTAMPTZ AS valid_to, TRUE AS is_current
UNION ALL
SELECT o.customer_sk, o.customer_id, {ocols}, o.valid_from,
       CASE WHEN c.customer_id IS NOT NULL THEN {T_LOAD} END, c.customer_id IS NULL
FROM d1 o LEFT JOIN chg c USING (customer_id)
UNION ALL
SELECT {_version_sk('n.customer_id', T_LOAD)}, n.customer_id, {ncols}, {T_LOAD}, NULL, TRUE
FROM s2 n WHERE n.customer_id NOT IN (SELECT customer_id FROM d1) OR n.customer_id IN (SELECT customer_id FROM chg)
"""


def dim_account_scd2_merge_sql() -> str:
    tracked = ("account_type_code", "currency_code", "status_code")
    allc = ("account_type_code", "account_type_name", "currency_code", "currency_name", "status_code",
            "status_name", "opened_at")
    diff = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in tracked)
    cols = ", ".join(allc)
    ocols = ", ".join(f"o.{c}" for c in allc)
    ncols = ", ".join(f"n.{c}" for c in allc)
    return f"""
WITH s1 AS ({account_snapshot_sql(T1)}), s2 AS ({account_snapshot_sql(T_LOAD)}),
d1 AS (
  SELECT {_version_sk('account_id', 'valid_from')} AS account_sk, account_id, {cols}, valid_from,
         NULL::TIMESTAMPTZ AS valid_to, TRUE AS is_current FROM s1),
chg AS (SELECT o.account_id FROM d1 o JOIN s2 n USING (account_id) WHERE {diff})
SELECT 0::BIGINT AS account_sk, 'UNKNOWN' AS account_id, NULL AS account_type_code, NULL AS account_type_name,
       NULL AS currency_code, NULL AS currency_name, NULL AS status_code, NULL AS status_name,
       NULL::TIMESTAMPTZ AS opened_at, {BEGINNING} AS valid_from, NULL::TIMESTAMPTZ AS valid_to, TRUE AS is_current
UNION ALL
SELECT o.account_sk, o.account_id, {ocols}, o.valid_from,
       CASE WHEN c.account_id IS NOT NULL THEN {T_LOAD} END, c.account_id IS NULL
FROM d1 o LEFT JOIN chg c USING (account_id)
UNION ALL
SELECT {_version_sk('n.account_id', T_LOAD)}, n.account_id, {ncols}, {T_LOAD}, NULL, TRUE
FROM s2 n WHERE n.account_id NOT IN (SELECT account_id FROM d1) OR n.account_id IN (SELECT account_id FROM chg)
"""


def monthly_flow_rollup_sql() -> str:
    return f"""
WITH dep AS ({fact_sql('fact_deposit')}), wd AS ({fact_sql('fact_withdrawal')}), da AS ({dim_account_from_history_sql()}),
rows_ AS (
  SELECT strftime(f.date_sk, '%Y-%m') AS month, a.account_type_code, 1 AS dc, 0 AS wc, f.amount AS da_, NULL::DECIMAL(38,9) AS wa
  FROM dep f LEFT JOIN da a ON a.account_sk = f.account_sk
  UNION ALL
  SELECT strftime(f.date_sk, '%Y-%m'), a.account_type_code, 0, 1, NULL, f.amount
  FROM wd f LEFT JOIN da a ON a.account_sk = f.account_sk)
SELECT CASE GROUPING(month, account_type_code) WHEN 0 THEN 'DETAIL' WHEN 1 THEN 'MONTH' ELSE 'ALL' END AS level,
       month, account_type_code, sum(dc)::BIGINT AS deposit_count, sum(wc)::BIGINT AS withdrawal_count,
       sum(da_)::DECIMAL(38,9) AS deposit_amount, sum(wa)::DECIMAL(38,9) AS withdrawal_amount
FROM rows_ GROUP BY ROLLUP (month, account_type_code)
"""


def account_daily_net_flow_sql() -> str:
    return f"""
WITH dep AS ({fact_sql('fact_deposit')}), wd AS ({fact_sql('fact_withdrawal')}), tr AS ({fact_sql('fact_transfer')}),
da AS ({dim_account_from_history_sql()}),
rows_ AS (
  SELECT account_sk, date_sk, coalesce(amount, 0) - coalesce(fee_amount, 0) AS v FROM dep
  UNION ALL SELECT account_sk, date_sk, -coalesce(amount, 0) - coalesce(fee_amount, 0) FROM wd
  UNION ALL SELECT account_sk, date_sk, -coalesce(amount, 0) - coalesce(fee_amount, 0) FROM tr)
SELECT a.account_id, r.date_sk, sum(r.v)::DECIMAL(38,9) AS net_amount, count(*)::BIGINT AS rows
FROM rows_ r LEFT JOIN da a ON a.account_sk = r.account_sk GROUP BY ALL
"""


def late_rows_missed_by_watermark_sql() -> str:
    cut = T1
    dep = "(SELECT * FROM ledger_txn WHERE txn_type_code = 'DEPOSIT')"
    return f"""
WITH mk AS (SELECT max(event_ts) AS m FROM {dep} WHERE _ingested_at < {cut}),
l AS {_latest('ledger_txn', 'txn_id', dep)}
SELECT l.txn_id,
       CASE WHEN l.txn_id IN (SELECT txn_id FROM {dep} WHERE _ingested_at < {cut}) THEN 'STALE' ELSE 'MISSING' END AS status,
       l.event_ts, l._ingested_at
FROM l WHERE l._ingested_at >= {cut} AND (l.event_ts IS NULL OR l.event_ts <= (SELECT m FROM mk))
"""


def match_atm_to_ledger_sql() -> str:
    lg = _latest("ledger_txn", "txn_id")
    at = _latest("atm_txn", "atm_txn_id")
    return f"""
WITH l AS (SELECT * FROM {lg} WHERE channel_code = 'ATM' AND txn_type_code IN ('DEPOSIT', 'WITHDRAWAL')
                                 AND event_ts IS NOT NULL AND amount IS NOT NULL),
a AS {at},
c AS (
  SELECT l.txn_id, a.atm_txn_id, a.atm_location_id,
         abs(epoch_us(l.event_ts) - epoch_us(a.atm_txn_ts)) AS gap
  FROM l JOIN a ON a.account_id = l.account_id AND a.amount = l.amount
   AND ((l.txn_type_code = 'DEPOSIT' AND a.atm_txn_type_code = 'CASH_DEPOSIT')
     OR (l.txn_type_code = 'WITHDRAWAL' AND a.atm_txn_type_code = 'CASH_WITHDRAWAL'))
  WHERE abs(epoch_us(l.event_ts) - epoch_us(a.atm_txn_ts)) <= 300000000),
r AS (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY gap, atm_txn_id) AS rl,
                row_number() OVER (PARTITION BY atm_txn_id ORDER BY gap, txn_id) AS ra FROM c)
SELECT txn_id, atm_txn_id, atm_location_id, (gap // 1000000)::BIGINT AS seconds_apart FROM r WHERE rl = 1 AND ra = 1
"""


def raw_ledger_quality_profile_sql() -> str:
    return """
WITH l AS (SELECT * FROM ledger_txn),
counts AS (
  SELECT
    count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
    count(*) FILTER (WHERE event_ts IS NULL) AS null_event_ts,
    count(*) FILTER (WHERE amount IS NULL) AS null_amount,
    count(*) FILTER (WHERE txn_type_code IS NULL
                     OR txn_type_code NOT IN ('DEPOSIT', 'WITHDRAWAL', 'TRANSFER_IN', 'TRANSFER_OUT')) AS bad_type,
    count(*) FILTER (WHERE channel_code IS NULL
                     OR channel_code NOT IN (SELECT channel_code FROM ref_channel WHERE channel_code IS NOT NULL)) AS bad_channel,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_txn)) AS repeat_row,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_txn)) - count(DISTINCT txn_id) AS redelivered_id,
    count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM acct_master)) AS unknown_account,
    count(*) FILTER (WHERE customer_id IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM acct_master m WHERE m.account_id = l.account_id AND m.customer_id = l.customer_id)) AS owner_mismatch,
    count(*) FILTER (WHERE _ingested_at > event_ts + INTERVAL 24 HOUR) AS late_row
  FROM l)
SELECT rule, failing_rows::BIGINT AS failing_rows FROM counts
UNPIVOT (failing_rows FOR rule IN (null_customer, null_event_ts, null_amount, bad_type, bad_channel, repeat_row,
                                   redelivered_id, unknown_account, owner_mismatch, late_row))
"""


_GRAIN = (
    ("ledger_txn", "txn_id", "event_ts"), ("atm_txn", "atm_txn_id", "atm_txn_ts"),
    ("transfer_order", "transfer_id", "initiated_ts"), ("app_event", "event_id", "event_ts"),
    ("cust_master", "customer_id", "_ingested_at"), ("acct_master", "account_id", "_ingested_at"),
    ("atm_site", "atm_location_id", "_ingested_at"), ("ref_channel", "channel_code", "_ingested_at"),
)


def audit_source_grain_sql() -> str:
    parts = [
        f"""SELECT '{t}' AS table_name, count(*)::BIGINT AS rows, count(DISTINCT {i})::BIGINT AS distinct_ids,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS repeated_rows,
       (SELECT count(*) FROM (SELECT {i} FROM (SELECT DISTINCT * FROM {t}) GROUP BY {i} HAVING count(*) >= 2))::BIGINT
         AS redelivered_ids,
       count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_time_rows
FROM {t}"""
        for t, i, c in _GRAIN
    ]
    return "\nUNION ALL\n".join(parts)


_ORPHANS = (
    ("ledger_txn", "account_id", "acct_master", "account_id"),
    ("atm_txn", "account_id", "acct_master", "account_id"),
    ("transfer_order", "debit_account_id", "acct_master", "account_id"),
    ("app_event", "account_id", "acct_master", "account_id"),
    ("acct_status_hist", "account_id", "acct_master", "account_id"),
    ("ledger_txn", "customer_id", "cust_master", "customer_id"),
    ("app_event", "customer_id", "cust_master", "customer_id"),
    ("acct_master", "customer_id", "cust_master", "customer_id"),
    ("cust_address_hist", "customer_id", "cust_master", "customer_id"),
    ("atm_txn", "atm_location_id", "atm_site", "atm_location_id"),
    ("transfer_order", "dest_bank_code", "ref_bank", "bank_code"),
)


def audit_orphan_keys_sql() -> str:
    parts = [
        f"""SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, count(*)::BIGINT AS orphan_rows,
       count(DISTINCT x.{cc})::BIGINT AS orphan_values
FROM {c} x WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})"""
        for c, cc, p, pc in _ORPHANS
    ]
    return "\nUNION ALL\n".join(parts)


def atm_cash_by_site_day_sql() -> str:
    return f"""
WITH a AS {_latest('atm_txn', 'atm_txn_id')}, s AS ({atm_location_snapshot_sql()})
SELECT {_utc_date('a.atm_txn_ts')} AS txn_date, a.atm_location_id, a.atm_txn_type_code, s.prefecture_code,
       count(*)::BIGINT AS txn_count, sum(a.amount)::DECIMAL(38,9) AS amount_total
FROM a LEFT JOIN s ON s.atm_location_id = a.atm_location_id GROUP BY ALL
"""


def transfer_volume_by_dest_bank_sql() -> str:
    return f"""
WITH f AS ({fact_sql('fact_transfer')}),
b AS (SELECT bank_code, min(bank_name) AS bank_name FROM ref_bank GROUP BY bank_code)
SELECT strftime(f.date_sk, '%Y-%m') AS month, f.dest_bank_code, b.bank_name, count(*)::BIGINT AS transfers,
       sum(f.amount)::DECIMAL(38,9) AS amount_total, sum(f.fee_amount)::DECIMAL(38,9) AS fee_total
FROM f LEFT JOIN b ON b.bank_code = f.dest_bank_code GROUP BY ALL
"""


def top_accounts_by_monthly_deposits_sql() -> str:
    return f"""
WITH f AS ({fact_sql('fact_deposit')}), da AS ({dim_account_from_history_sql()}),
t AS (
  SELECT strftime(f.date_sk, '%Y-%m') AS month, a.account_id, sum(f.amount)::DECIMAL(38,9) AS amount_total,
         count(*)::BIGINT AS deposits
  FROM f JOIN da a ON a.account_sk = f.account_sk
  WHERE f.account_sk <> 0 AND f.date_sk IS NOT NULL AND f.amount IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY amount_total DESC, account_id) AS rank FROM t)
SELECT month, rank::BIGINT AS rank, account_id, amount_total, deposits FROM r WHERE rank <= 10
"""


def fact_load_watermarks_sql() -> str:
    parts = [
        f"""SELECT '{n}' AS fact_name, coalesce(max(event_ts), {BEGINNING}) AS high_water, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE event_ts IS NULL)::BIGINT AS null_ts_rows FROM ({fact_sql(n)})"""
        for n in ("fact_account_open", "fact_deposit", "fact_withdrawal", "fact_transfer", "fact_balance_view")
    ]
    return "\nUNION ALL\n".join(parts)


def _channel_code(sk: str) -> str:
    return (f"CASE WHEN {sk} = 0 THEN 'UNK' ELSE (SELECT min(channel_code) FROM ref_channel "
            f"WHERE {_sk('channel_code')} = {sk}) END")


def customer_change_report_sql() -> str:
    tracked = ("name", "birth_date", "gender_code", "status_code", "address_line", "city_name", "prefecture_code")
    arr = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in tracked)
    return f"""
WITH o AS ({customer_snapshot_sql(T1)}), n AS ({customer_snapshot_sql(T_LOAD)}),
j AS (SELECT n.customer_id, o.customer_id IS NULL AS is_new,
             list_filter([{arr}], lambda x: x IS NOT NULL) AS cols
      FROM n LEFT JOIN o USING (customer_id))
SELECT customer_id, CASE WHEN is_new THEN 'NEW' ELSE 'CHANGED' END AS change_kind,
       CASE WHEN is_new THEN []::VARCHAR[] ELSE cols END AS changed_columns
FROM j WHERE is_new OR len(cols) > 0
"""


def dim_customer_as_of_sql() -> str:
    p = "TIMESTAMPTZ '2025-10-15 00:00:00+00'"
    return f"""
SELECT customer_id, customer_sk, status_code, address_line, city_name, prefecture_code, valid_from, valid_to
FROM ({dim_customer_from_history_sql()})
WHERE customer_sk <> 0 AND valid_from <= {p} AND (valid_to IS NULL OR {p} < valid_to)
"""


def customer_prefecture_moves_sql() -> str:
    return f"""
WITH d AS (SELECT * FROM ({dim_customer_from_history_sql()}) WHERE customer_sk <> 0),
m AS (SELECT *, lag(prefecture_code) OVER w AS prev, row_number() OVER w AS pos FROM d
      WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT strftime(valid_from AT TIME ZONE 'UTC', '%Y-%m') AS month, prev AS from_prefecture,
       prefecture_code AS to_prefecture, count(*)::BIGINT AS moves
FROM m WHERE pos > 1 AND prev IS DISTINCT FROM prefecture_code GROUP BY ALL
"""


def dim_customer_scd3_prefecture_sql() -> str:
    return f"""
WITH s1 AS ({customer_snapshot_sql(T1)}), s2 AS ({customer_snapshot_sql(T_LOAD)})
SELECT coalesce(s1.customer_id, s2.customer_id) AS customer_id,
       CASE WHEN s1.customer_id IS NULL THEN s2.prefecture_code
            WHEN s2.customer_id IS NULL THEN s1.prefecture_code ELSE s2.prefecture_code END AS prefecture_code,
       CASE WHEN s1.customer_id IS NOT NULL AND s2.customer_id IS NOT NULL
                 AND s1.prefecture_code IS DISTINCT FROM s2.prefecture_code THEN s1.prefecture_code END
         AS prev_prefecture_code,
       CASE WHEN s1.customer_id IS NOT NULL AND s2.customer_id IS NOT NULL
                 AND s1.prefecture_code IS DISTINCT FROM s2.prefecture_code THEN {T_LOAD} END AS prefecture_changed_at
FROM s1 FULL JOIN s2 USING (customer_id)
"""


def dim_channel_scd1_upsert_sql() -> str:
    t1 = "TIMESTAMPTZ '2025-05-01 00:00:00+00'"
    return f"""
WITH a AS ({channel_snapshot_sql(t1)}), b AS ({channel_snapshot_sql(T_LOAD)}),
m AS (SELECT coalesce(b.channel_code, a.channel_code) AS channel_code,
             CASE WHEN b.channel_code IS NOT NULL THEN b.channel_name ELSE a.channel_name END AS channel_name,
             CASE WHEN b.channel_code IS NOT NULL THEN b.channel_type ELSE a.channel_type END AS channel_type,
             CASE WHEN b.channel_code IS NOT NULL THEN b.platform_code ELSE a.platform_code END AS platform_code,
             CASE WHEN b.channel_code IS NOT NULL THEN b.active_flag ELSE a.active_flag END AS active_flag
      FROM a FULL JOIN b USING (channel_code))
SELECT 0::BIGINT AS channel_sk, 'UNK' AS channel_code, '不明' AS channel_name, '不明' AS channel_type,
       '-' AS platform_code, FALSE AS active_flag
UNION ALL
SELECT {_sk('channel_code')}, channel_code, channel_name, channel_type, platform_code, active_flag FROM m
"""


def dim_atm_location_scd1_upsert_sql() -> str:
    t1 = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"

    def pick(c: str) -> str:
        return f"CASE WHEN b.atm_location_id IS NOT NULL THEN b.{c} ELSE a.{c} END AS {c}"

    return f"""
WITH a AS ({atm_location_snapshot_sql(t1)}), b AS ({atm_location_snapshot_sql(T_LOAD)})
SELECT 0::BIGINT AS atm_location_sk, 'UNKNOWN' AS atm_location_id, '-' AS provider_name, NULL AS prefecture_code,
       NULL AS city_name, FALSE AS active_flag, {BEGINNING} AS valid_from, NULL::TIMESTAMPTZ AS valid_to,
       TRUE AS is_current
UNION ALL
SELECT {_sk('coalesce(b.atm_location_id, a.atm_location_id)')}, coalesce(b.atm_location_id, a.atm_location_id),
       {pick('provider_name')}, {pick('prefecture_code')}, {pick('city_name')}, {pick('active_flag')},
       CASE WHEN b.atm_location_id IS NOT NULL THEN {T_LOAD} ELSE {t1} END, NULL, TRUE
FROM a FULL JOIN b USING (atm_location_id)
"""


def account_openings_by_month_type_sql() -> str:
    return f"""
WITH f AS ({fact_sql('fact_account_open')}), da AS ({dim_account_from_history_sql()})
SELECT strftime(f.date_sk, '%Y-%m') AS month, a.account_type_code, sum(f.account_cnt)::BIGINT AS openings
FROM f LEFT JOIN da a ON a.account_sk = f.account_sk GROUP BY ALL
"""


def balance_views_by_channel_weekday_sql() -> str:
    return f"""
WITH f AS ({fact_sql('fact_balance_view')}), cal AS ({dim_date_calendar_sql()})
SELECT c.weekday, {_channel_code('f.channel_sk')} AS channel_code, sum(f.view_cnt)::BIGINT AS views
FROM f LEFT JOIN cal c ON c.date_sk = f.date_sk GROUP BY ALL
"""


def fee_revenue_by_channel_month_sql() -> str:
    parts = [
        f"""SELECT strftime(date_sk, '%Y-%m') AS month, {_channel_code('channel_sk')} AS channel_code, '{k}' AS kind,
       count(*)::BIGINT AS rows, sum(fee_amount)::DECIMAL(38,9) AS fee_total FROM ({fact_sql(n)}) GROUP BY ALL"""
        for k, n in (("DEPOSIT", "fact_deposit"), ("WITHDRAWAL", "fact_withdrawal"), ("TRANSFER", "fact_transfer"))
    ]
    return "\nUNION ALL\n".join(parts)


def dormant_account_activity_sql() -> str:
    parts = [
        f"""SELECT strftime(f.date_sk, '%Y-%m') AS month, a.status_code, '{k}' AS kind, count(*)::BIGINT AS events,
       sum(f.amount)::DECIMAL(38,9) AS amount_total
FROM ({fact_sql(n)}) f JOIN ({dim_account_from_history_sql()}) a ON a.account_sk = f.account_sk
WHERE a.status_code IN ('DORMANT', 'CLOSED') GROUP BY ALL"""
        for k, n in (("DEPOSIT", "fact_deposit"), ("WITHDRAWAL", "fact_withdrawal"))
    ]
    return "\nUNION ALL\n".join(parts)


def customer_monthly_activity_sql() -> str:
    return f"""
WITH dc AS ({dim_customer_from_history_sql()}),
r AS (
  SELECT customer_sk, date_sk, 1 AS dc_, amount AS da_, 0 AS wc_, NULL::DECIMAL(38,9) AS wa_, 0 AS bv_
  FROM ({fact_sql('fact_deposit')})
  UNION ALL SELECT customer_sk, date_sk, 0, NULL, 1, amount, 0 FROM ({fact_sql('fact_withdrawal')})
  UNION ALL SELECT customer_sk, date_sk, 0, NULL, 0, NULL, view_cnt FROM ({fact_sql('fact_balance_view')}))
SELECT c.customer_id, strftime(r.date_sk, '%Y-%m') AS month, sum(dc_)::BIGINT AS deposit_count,
       sum(da_)::DECIMAL(38,9) AS deposit_amount, sum(wc_)::BIGINT AS withdrawal_count,
       sum(wa_)::DECIMAL(38,9) AS withdrawal_amount, sum(bv_)::BIGINT AS balance_views
FROM r LEFT JOIN dc c ON c.customer_sk = r.customer_sk GROUP BY ALL
"""


def drill_across_daily_activity_sql() -> str:
    return f"""
WITH dc AS ({dim_customer_from_history_sql()}),
r AS (
  SELECT customer_sk, date_sk, 1 AS dc_, amount AS da_, 0 AS wc_, NULL::DECIMAL(38,9) AS wa_, 0 AS tc_,
         NULL::DECIMAL(38,9) AS ta_, 0 AS bv_ FROM ({fact_sql('fact_deposit')})
  UNION ALL SELECT customer_sk, date_sk, 0, NULL, 1, amount, 0, NULL, 0 FROM ({fact_sql('fact_withdrawal')})
  UNION ALL SELECT customer_sk, date_sk, 0, NULL, 0, NULL, 1, amount, 0 FROM ({fact_sql('fact_transfer')})
  UNION ALL SELECT customer_sk, date_sk, 0, NULL, 0, NULL, 0, NULL, view_cnt FROM ({fact_sql('fact_balance_view')}))
SELECT r.date_sk, c.prefecture_code, sum(dc_)::BIGINT AS deposit_count, sum(da_)::DECIMAL(38,9) AS deposit_amount,
       sum(wc_)::BIGINT AS withdrawal_count, sum(wa_)::DECIMAL(38,9) AS withdrawal_amount,
       sum(tc_)::BIGINT AS transfer_count, sum(ta_)::DECIMAL(38,9) AS transfer_amount,
       sum(bv_)::BIGINT AS balance_views
FROM r LEFT JOIN dc c ON c.customer_sk = r.customer_sk GROUP BY ALL
"""


def deposits_as_was_vs_as_is_sql() -> str:
    return f"""
WITH dc AS ({dim_customer_from_history_sql()}), f AS ({fact_sql('fact_deposit')}),
k AS (
  SELECT f.amount, CASE WHEN f.customer_sk = 0 THEN NULL ELSE v.prefecture_code END AS was,
         CASE WHEN f.customer_sk = 0 THEN NULL ELSE cur.prefecture_code END AS now_
  FROM f LEFT JOIN dc v ON v.customer_sk = f.customer_sk
  LEFT JOIN (SELECT * FROM dc WHERE is_current AND customer_sk <> 0) cur ON cur.customer_id = v.customer_id),
r AS (SELECT was AS p, 1 AS wn, amount AS wa, 0 AS nn, NULL::DECIMAL(38,9) AS na FROM k
      UNION ALL SELECT now_, 0, NULL, 1, amount FROM k)
SELECT p AS prefecture_code, sum(wn)::BIGINT AS deposits_as_was, sum(wa)::DECIMAL(38,9) AS amount_as_was,
       sum(nn)::BIGINT AS deposits_as_is, sum(na)::DECIMAL(38,9) AS amount_as_is
FROM r GROUP BY p
"""


def load_reference_lookups_sql() -> str:
    return f"""
WITH c AS (
  SELECT DISTINCT code_set AS lookup, code, code_name AS name,
         CASE WHEN code_set = 'CURRENCY' THEN minor_unit END AS minor_unit FROM ref_code
  UNION
  SELECT DISTINCT 'BANK_BRANCH', bank_code || '-' || branch_code, bank_name || ' ' || branch_name, NULL::BIGINT
  FROM ref_bank),
s AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY lookup, code
        ORDER BY name ASC NULLS LAST, minor_unit ASC NULLS LAST) AS rn FROM c) WHERE rn = 1)
SELECT lookup, code, name, minor_unit FROM s
UNION ALL
SELECT 'CHANNEL', channel_code, channel_name, NULL::BIGINT FROM {_latest('ref_channel', 'channel_code')}
"""


_LAND = {
    "land_ledger_txn": ("ledger_txn", "event_ts", "event_date", ("txn_id", "account_id")),
    "land_atm_txn": ("atm_txn", "atm_txn_ts", "txn_date", ("atm_txn_id", "account_id")),
    "land_transfer_order": ("transfer_order", "initiated_ts", "initiated_date", ("transfer_id", "debit_account_id")),
    "land_app_event": ("app_event", "event_ts", "event_date", ("event_id",)),
}


def land_sql(name: str) -> str:
    table, ts, day, required = _LAND[name]
    keep = " AND ".join(f"{c} IS NOT NULL" for c in required)
    return f"SELECT *, {_utc_date(ts)} AS {day} FROM {table} WHERE {keep}"


def land_master_tables_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, {_utc_date(c)} AS part_date, count(*)::BIGINT AS rows_landed "
        f"FROM {t} WHERE {keep} GROUP BY ALL"
        for t, c, keep in (
            ("cust_master", "_ingested_at", "customer_id IS NOT NULL"),
            ("cust_address_hist", "valid_from", "customer_id IS NOT NULL AND valid_from IS NOT NULL"),
            ("acct_master", "opened_at", "account_id IS NOT NULL AND customer_id IS NOT NULL"),
            ("acct_status_hist", "valid_from", "account_id IS NOT NULL AND valid_from IS NOT NULL"),
        )
    ]
    return "\nUNION ALL\n".join(parts)


def fact_dimension_coverage_matrix_sql() -> str:
    parts = []
    for n in ("fact_account_open", "fact_deposit", "fact_withdrawal", "fact_transfer", "fact_balance_view"):
        dims_ = [("customer", "customer_sk"), ("account", "account_sk"), ("channel", "channel_sk")]
        if n in ("fact_deposit", "fact_withdrawal"):
            dims_.append(("atm_location", "atm_location_sk"))
        for d, c in dims_:
            parts.append(
                f"SELECT '{n}' AS fact_name, '{d}' AS dimension, count(*)::BIGINT AS rows, "
                f"count(*) FILTER (WHERE {c} <> 0)::BIGINT AS resolved_rows, "
                f"CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE {c} <> 0))::DOUBLE / count(*) END "
                f"AS resolved_share FROM ({fact_sql(n)})"
            )
    return "\nUNION ALL\n".join(parts)

# The statements by query name.
CUSTOMER_SNAPSHOT_SQL = customer_snapshot_sql()
ACCOUNT_SNAPSHOT_SQL = account_snapshot_sql()
CHANNEL_SNAPSHOT_SQL = channel_snapshot_sql()
ATM_LOCATION_SNAPSHOT_SQL = atm_location_snapshot_sql()
DIM_CUSTOMER_FROM_HISTORY_SQL = dim_customer_from_history_sql()
DIM_ACCOUNT_FROM_HISTORY_SQL = dim_account_from_history_sql()
FACT_DEPOSIT_LOAD_SQL = fact_sql("fact_deposit")
FACT_WITHDRAWAL_LOAD_SQL = fact_sql("fact_withdrawal")
FACT_TRANSFER_LOAD_SQL = fact_sql("fact_transfer")
FACT_BALANCE_VIEW_LOAD_SQL = fact_sql("fact_balance_view")
FACT_ACCOUNT_OPEN_LOAD_SQL = fact_sql("fact_account_open")
FACT_DEPOSIT_CURRENT_ONLY_LOOKUP_SQL = fact_sql("fact_deposit", current_only=True)
DAILY_DEPOSITS_BY_CHANNEL_PREFECTURE_SQL = daily_deposits_by_channel_prefecture_sql()
LEDGER_LATEST_DELIVERY_SQL = ledger_latest_delivery_sql()
FACT_DEPOSIT_INCREMENTAL_LOAD_SQL = fact_deposit_incremental_load_sql()
FACT_DEPOSIT_LOOKBACK_LOAD_SQL = fact_deposit_incremental_load_sql(3)
DIM_DATE_CALENDAR_SQL = dim_date_calendar_sql()

DIM_CUSTOMER_SCD2_MERGE_SQL = dim_customer_scd2_merge_sql()
DIM_CUSTOMER_SCD2_MERGE_NOT_NULL_SAFE_SQL = dim_customer_scd2_merge_sql(null_safe=False)
DIM_ACCOUNT_SCD2_MERGE_SQL = dim_account_scd2_merge_sql()
MONTHLY_FLOW_ROLLUP_SQL = monthly_flow_rollup_sql()
ACCOUNT_DAILY_NET_FLOW_SQL = account_daily_net_flow_sql()
LATE_ROWS_MISSED_BY_WATERMARK_SQL = late_rows_missed_by_watermark_sql()
MATCH_ATM_TO_LEDGER_SQL = match_atm_to_ledger_sql()
RAW_LEDGER_QUALITY_PROFILE_SQL = raw_ledger_quality_profile_sql()

AUDIT_SOURCE_GRAIN_SQL = audit_source_grain_sql()
AUDIT_ORPHAN_KEYS_SQL = audit_orphan_keys_sql()
ATM_CASH_BY_SITE_DAY_SQL = atm_cash_by_site_day_sql()
TRANSFER_VOLUME_BY_DEST_BANK_SQL = transfer_volume_by_dest_bank_sql()
TOP_ACCOUNTS_BY_MONTHLY_DEPOSITS_SQL = top_accounts_by_monthly_deposits_sql()
FACT_LOAD_WATERMARKS_SQL = fact_load_watermarks_sql()

CUSTOMER_CHANGE_REPORT_SQL = customer_change_report_sql()
DIM_CUSTOMER_AS_OF_SQL = dim_customer_as_of_sql()
CUSTOMER_PREFECTURE_MOVES_SQL = customer_prefecture_moves_sql()
DIM_CUSTOMER_SCD3_PREFECTURE_SQL = dim_customer_scd3_prefecture_sql()
DIM_CHANNEL_SCD1_UPSERT_SQL = dim_channel_scd1_upsert_sql()
DIM_ATM_LOCATION_SCD1_UPSERT_SQL = dim_atm_location_scd1_upsert_sql()
ACCOUNT_OPENINGS_BY_MONTH_TYPE_SQL = account_openings_by_month_type_sql()
BALANCE_VIEWS_BY_CHANNEL_WEEKDAY_SQL = balance_views_by_channel_weekday_sql()
FEE_REVENUE_BY_CHANNEL_MONTH_SQL = fee_revenue_by_channel_month_sql()
DORMANT_ACCOUNT_ACTIVITY_SQL = dormant_account_activity_sql()
CUSTOMER_MONTHLY_ACTIVITY_SQL = customer_monthly_activity_sql()
DRILL_ACROSS_DAILY_ACTIVITY_SQL = drill_across_daily_activity_sql()
DEPOSITS_AS_WAS_VS_AS_IS_SQL = deposits_as_was_vs_as_is_sql()
LOAD_REFERENCE_LOOKUPS_SQL = load_reference_lookups_sql()
LAND_MASTER_TABLES_SQL = land_master_tables_sql()
FACT_DIMENSION_COVERAGE_MATRIX_SQL = fact_dimension_coverage_matrix_sql()
LAND_LEDGER_TXN_SQL = land_sql("land_ledger_txn")
LAND_ATM_TXN_SQL = land_sql("land_atm_txn")
LAND_TRANSFER_ORDER_SQL = land_sql("land_transfer_order")
LAND_APP_EVENT_SQL = land_sql("land_app_event")

ATM_SITE_UTILISATION_SQL = f"""
WITH t AS (SELECT *, date_part('hour', atm_txn_ts AT TIME ZONE 'UTC') AS hour_band FROM {_latest("atm_txn", "atm_txn_id")}),
s AS ({atm_location_snapshot_sql()}),
bands AS (
  SELECT atm_location_id, hour_band FROM s, range(24) r(hour_band)
  UNION SELECT atm_location_id, hour_band FROM t)
SELECT b.atm_location_id, b.hour_band, any_value(s.active_flag) AS active_flag, count(t.atm_txn_id) AS txn_count,
       coalesce(sum(t.amount) FILTER (t.atm_txn_type_code = 'CASH_DEPOSIT'), 0) AS deposit_amount,
       coalesce(sum(t.amount) FILTER (t.atm_txn_type_code = 'CASH_WITHDRAWAL'), 0) AS withdrawal_amount
FROM bands b LEFT JOIN s ON s.atm_location_id = b.atm_location_id
LEFT JOIN t ON t.atm_location_id IS NOT DISTINCT FROM b.atm_location_id AND t.hour_band IS NOT DISTINCT FROM b.hour_band
GROUP BY ALL
"""


def _first_use(fact_sql: str, name: str) -> str:
    return f"""(SELECT a.account_id, min(f.event_ts) AS {name} FROM ({fact_sql}) f JOIN a USING (account_sk)
                WHERE f.account_sk <> 0 GROUP BY ALL)"""


ACCOUNT_ONBOARDING_MILESTONES_SQL = f"""
WITH a AS ({DIM_ACCOUNT_FROM_HISTORY_SQL}),
m AS (
  SELECT o.event_id AS account_id, o.event_ts AS opened_at, first_deposit_ts, first_withdrawal_ts, first_transfer_ts, first_balance_view_ts,
         least(first_deposit_ts, first_withdrawal_ts, first_transfer_ts, first_balance_view_ts) AS first_use
  FROM ({FACT_ACCOUNT_OPEN_LOAD_SQL}) o
  LEFT JOIN {_first_use(FACT_DEPOSIT_LOAD_SQL, "first_deposit_ts")} d ON d.account_id = o.event_id
  LEFT JOIN {_first_use(FACT_WITHDRAWAL_LOAD_SQL, "first_withdrawal_ts")} w ON w.account_id = o.event_id
  LEFT JOIN {_first_use(FACT_TRANSFER_LOAD_SQL, "first_transfer_ts")} t ON t.account_id = o.event_id
  LEFT JOIN {_first_use(FACT_BALANCE_VIEW_LOAD_SQL, "first_balance_view_ts")} b ON b.account_id = o.event_id)
SELECT * EXCLUDE (first_use), date_diff('day', {_utc_date("opened_at")}, {_utc_date("first_use")}) AS days_to_first_use FROM m
"""

FACT_TRANSFER_STATUS_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, list_position(['PENDING', 'SENT', 'SETTLED', 'FAILED'], status_code) AS place FROM transfer_status_event
  WHERE status_ts IS NOT NULL AND status_code IN ('PENDING', 'SENT', 'SETTLED', 'FAILED')
  QUALIFY row_number() OVER (PARTITION BY transfer_id, status_ts, status_code
                             ORDER BY _ingested_at DESC NULLS LAST, reason_code ASC NULLS LAST) = 1),
c AS (SELECT * FROM r QUALIFY lag(status_code) OVER (PARTITION BY transfer_id ORDER BY status_ts, place) IS DISTINCT FROM status_code),
h AS (
  SELECT *, lag(status_code) OVER w AS previous_status,
         (epoch_us(status_ts) - epoch_us(lag(status_ts) OVER w)) // 1000000 AS seconds_in_previous
  FROM c WINDOW w AS (PARTITION BY transfer_id ORDER BY status_ts, place))
SELECT h.transfer_id, status_ts, status_code, reason_code, previous_status, seconds_in_previous, {_utc_date("status_ts")} AS date_sk,
       coalesce(customer_sk, 0) AS customer_sk, coalesce(account_sk, 0) AS account_sk, coalesce(channel_sk, 0) AS channel_sk, amount, dest_bank_code
FROM h LEFT JOIN ({FACT_TRANSFER_LOAD_SQL}) t ON t.event_id = h.transfer_id
"""

REFERENCE_SQL: dict[str, str] = {
    "atm_site_utilisation": ATM_SITE_UTILISATION_SQL,
    "account_onboarding_milestones": ACCOUNT_ONBOARDING_MILESTONES_SQL,
    "fact_transfer_status_history": FACT_TRANSFER_STATUS_HISTORY_SQL,
    "customer_snapshot": CUSTOMER_SNAPSHOT_SQL,
    "account_snapshot": ACCOUNT_SNAPSHOT_SQL,
    "channel_snapshot": CHANNEL_SNAPSHOT_SQL,
    "atm_location_snapshot": ATM_LOCATION_SNAPSHOT_SQL,
    "dim_customer_from_history": DIM_CUSTOMER_FROM_HISTORY_SQL,
    "dim_account_from_history": DIM_ACCOUNT_FROM_HISTORY_SQL,
    "fact_deposit_load": FACT_DEPOSIT_LOAD_SQL,
    "fact_withdrawal_load": FACT_WITHDRAWAL_LOAD_SQL,
    "fact_transfer_load": FACT_TRANSFER_LOAD_SQL,
    "fact_balance_view_load": FACT_BALANCE_VIEW_LOAD_SQL,
    "fact_account_open_load": FACT_ACCOUNT_OPEN_LOAD_SQL,
    "fact_deposit_current_only_lookup": FACT_DEPOSIT_CURRENT_ONLY_LOOKUP_SQL,
    "daily_deposits_by_channel_prefecture": DAILY_DEPOSITS_BY_CHANNEL_PREFECTURE_SQL,
    "ledger_latest_delivery": LEDGER_LATEST_DELIVERY_SQL,
    "dim_customer_scd2_merge": DIM_CUSTOMER_SCD2_MERGE_SQL,
    "dim_customer_scd2_merge_not_null_safe": DIM_CUSTOMER_SCD2_MERGE_NOT_NULL_SAFE_SQL,
    "dim_account_scd2_merge": DIM_ACCOUNT_SCD2_MERGE_SQL,
    "monthly_flow_rollup": MONTHLY_FLOW_ROLLUP_SQL,
    "account_daily_net_flow": ACCOUNT_DAILY_NET_FLOW_SQL,
    "match_atm_to_ledger": MATCH_ATM_TO_LEDGER_SQL,
    "raw_ledger_quality_profile": RAW_LEDGER_QUALITY_PROFILE_SQL,
    "audit_source_grain": AUDIT_SOURCE_GRAIN_SQL,
    "audit_orphan_keys": AUDIT_ORPHAN_KEYS_SQL,
    "atm_cash_by_site_day": ATM_CASH_BY_SITE_DAY_SQL,
    "transfer_volume_by_dest_bank": TRANSFER_VOLUME_BY_DEST_BANK_SQL,
    "top_accounts_by_monthly_deposits": TOP_ACCOUNTS_BY_MONTHLY_DEPOSITS_SQL,
    "customer_change_report": CUSTOMER_CHANGE_REPORT_SQL,
    "dim_customer_as_of": DIM_CUSTOMER_AS_OF_SQL,
    "customer_prefecture_moves": CUSTOMER_PREFECTURE_MOVES_SQL,
    "dim_customer_scd3_prefecture": DIM_CUSTOMER_SCD3_PREFECTURE_SQL,
    "dim_channel_scd1_upsert": DIM_CHANNEL_SCD1_UPSERT_SQL,
    "dim_atm_location_scd1_upsert": DIM_ATM_LOCATION_SCD1_UPSERT_SQL,
    "account_openings_by_month_type": ACCOUNT_OPENINGS_BY_MONTH_TYPE_SQL,
    "balance_views_by_channel_weekday": BALANCE_VIEWS_BY_CHANNEL_WEEKDAY_SQL,
    "fee_revenue_by_channel_month": FEE_REVENUE_BY_CHANNEL_MONTH_SQL,
    "dormant_account_activity": DORMANT_ACCOUNT_ACTIVITY_SQL,
    "customer_monthly_activity": CUSTOMER_MONTHLY_ACTIVITY_SQL,
    "drill_across_daily_activity": DRILL_ACROSS_DAILY_ACTIVITY_SQL,
    "deposits_as_was_vs_as_is": DEPOSITS_AS_WAS_VS_AS_IS_SQL,
    "load_reference_lookups": LOAD_REFERENCE_LOOKUPS_SQL,
    "land_master_tables": LAND_MASTER_TABLES_SQL,
    "land_ledger_txn": LAND_LEDGER_TXN_SQL,
    "land_atm_txn": LAND_ATM_TXN_SQL,
    "land_transfer_order": LAND_TRANSFER_ORDER_SQL,
    "land_app_event": LAND_APP_EVENT_SQL,
    "dim_date_calendar": DIM_DATE_CALENDAR_SQL,
}
