"""Reference SQL (DuckDB dialect) for the feed and history checks, used as test oracles."""

from ledgerloom.plans.warehouse_sql import ALL_GOLD, DIM_CUSTOMERS_CTE

# Keys delivered more than once on one record date.
FEED_DUPLICATE_KEYS_SQL = """
SELECT 'customers' AS table_name, cust_id AS key1, CAST(NULL AS VARCHAR) AS key2, record_date, count(*) AS rows,
       count(DISTINCT (cust_id, cust_no, cust_name, record_date, cust_join_date)) AS distinct_rows
FROM customers WHERE cust_id IS NOT NULL GROUP BY cust_id, record_date HAVING count(*) > 1
UNION ALL
SELECT 'accounts', acct_id, NULL, record_date, count(*),
       count(DISTINCT (acct_id, record_date, acct_open_date, acct_no, product, sub_product, is_actv, retail_acct,
                       holding_type))
FROM accounts WHERE acct_id IS NOT NULL GROUP BY acct_id, record_date HAVING count(*) > 1
UNION ALL
SELECT 'cust_acct', cust_id, acct_id, record_date, count(*), count(DISTINCT (record_date, acct_id, cust_id))
FROM cust_acct WHERE cust_id IS NOT NULL AND acct_id IS NOT NULL
GROUP BY cust_id, acct_id, record_date HAVING count(*) > 1
UNION ALL
SELECT 'transactions', tran_id, NULL, record_date, count(*),
       count(DISTINCT (record_date, tran_id, acct_id, tran_type, amount, tran_date))
FROM transactions WHERE tran_id IS NOT NULL GROUP BY tran_id, record_date HAVING count(*) > 1"""

# Rows with a NULL key part per feed and record date.
FEED_NULL_KEYS_SQL = """
SELECT 'customers' AS table_name, record_date, count(*) AS null_key_rows FROM customers
WHERE cust_id IS NULL GROUP BY record_date
UNION ALL SELECT 'accounts', record_date, count(*) FROM accounts WHERE acct_id IS NULL GROUP BY record_date
UNION ALL SELECT 'cust_acct', record_date, count(*) FROM cust_acct
WHERE cust_id IS NULL OR acct_id IS NULL GROUP BY record_date
UNION ALL SELECT 'transactions', record_date, count(*) FROM transactions WHERE tran_id IS NULL GROUP BY record_date"""

# Row counts read through each registered feed.
REGISTER_BRONZE_SOURCES_SQL = """
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'accounts', count(*) FROM accounts
UNION ALL SELECT 'cust_acct', count(*) FROM cust_acct
UNION ALL SELECT 'transactions', count(*) FROM transactions"""


def _redelivery(feed: str, keys: list[str], tracked: list[str]) -> str:
    match = " AND ".join([f"e.{k} = r.{k}" for k in keys] + [f"e.{c} IS NOT DISTINCT FROM r.{c}" for c in tracked])
    key_tuple = "(" + ", ".join(f"r.{k}" for k in keys) + ")" if len(keys) > 1 else f"r.{keys[0]}"
    return f"""SELECT '{feed}' AS table_name, (SELECT count(*) FROM {feed}) AS total_rows,
       count(*) AS redelivered_rows, count(DISTINCT {key_tuple}) AS keys_affected
FROM {feed} r WHERE {" AND ".join(f"r.{k} IS NOT NULL" for k in keys)}
  AND EXISTS (SELECT 1 FROM {feed} e WHERE {match}
              AND e.record_date < r.record_date)"""


# Rows repeating an earlier-dated row of the same key, per feed.
REDELIVERY_REPORT_SQL = "\nUNION ALL\n".join([
    _redelivery("customers", ["cust_id"], ["cust_no", "cust_name", "cust_join_date"]),
    _redelivery("accounts", ["acct_id"], ["acct_open_date", "acct_no", "product", "sub_product", "is_actv",
                                          "retail_acct", "holding_type"]),
    _redelivery("cust_acct", ["cust_id", "acct_id"], []),
    _redelivery("transactions", ["tran_id"], ["acct_id", "tran_type", "amount", "tran_date"]),
])

# References to ids no feed defines.
ORPHAN_REFERENCES_CHECK_SQL = """
SELECT 'transactions' AS table_name, 'acct_id' AS column_name, acct_id AS orphan_value, count(*) AS rows
FROM transactions WHERE acct_id IS NOT NULL AND acct_id NOT IN (SELECT acct_id FROM accounts WHERE acct_id IS NOT NULL)
GROUP BY acct_id
UNION ALL
SELECT 'cust_acct', 'acct_id', acct_id, count(*) FROM cust_acct
WHERE acct_id IS NOT NULL AND acct_id NOT IN (SELECT acct_id FROM accounts WHERE acct_id IS NOT NULL) GROUP BY acct_id
UNION ALL
SELECT 'cust_acct', 'cust_id', cust_id, count(*) FROM cust_acct
WHERE cust_id IS NOT NULL AND cust_id NOT IN (SELECT cust_id FROM customers WHERE cust_id IS NOT NULL) GROUP BY cust_id"""

# Broken validity intervals in the backfilled customer history (pairs counted by brute force).
HISTORY_INTEGRITY_CHECK_SQL = f"""WITH {DIM_CUSTOMERS_CTE},
h AS (SELECT row_number() OVER () AS id, cust_id, valid_from, valid_to FROM dim_customers),
open_v AS (SELECT cust_id, 'multiple_open' AS problem, count(*) AS violations FROM h
           WHERE valid_to = DATE '9999-12-31' GROUP BY cust_id HAVING count(*) > 1),
empty_v AS (SELECT cust_id, 'empty_interval', count(*) FROM h WHERE valid_to < valid_from GROUP BY cust_id),
overlap_v AS (SELECT a.cust_id, 'overlap', count(*) FROM h a JOIN h b
              ON a.cust_id IS NOT DISTINCT FROM b.cust_id AND a.id < b.id
              AND a.valid_to >= a.valid_from AND b.valid_to >= b.valid_from
              AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to
              GROUP BY a.cust_id)
SELECT * FROM open_v UNION ALL SELECT * FROM empty_v UNION ALL SELECT * FROM overlap_v"""

# Per customer: rows, delivery dates, names, first and last date, latest name.
CUSTOMER_HISTORY_AUDIT_SQL = """SELECT c.cust_id, count(*) AS rows, count(DISTINCT record_date) AS versions,
       count(DISTINCT cust_name) AS distinct_names, min(record_date) AS first_record_date,
       max(record_date) AS last_record_date,
       (SELECT max(x.cust_name) FROM customers x WHERE x.cust_id = c.cust_id
        AND x.record_date = max(c.record_date)) AS open_name
FROM customers c WHERE c.cust_id IS NOT NULL GROUP BY c.cust_id"""

# Holders added to existing accounts, per month of the link's first delivery.
NEW_HOLDERS_MONTHLY_SQL = """WITH links AS (
  SELECT cust_id, acct_id, min(record_date) AS first_date FROM cust_acct
  WHERE cust_id IS NOT NULL AND acct_id IS NOT NULL GROUP BY 1, 2),
acct AS (SELECT acct_id, min(first_date) AS acct_first FROM links GROUP BY 1)
SELECT CAST(date_trunc('month', l.first_date) AS DATE) AS month, count(*) AS added_holders,
       count(DISTINCT l.acct_id) AS accounts
FROM links l JOIN acct a ON l.acct_id = a.acct_id WHERE l.first_date > a.acct_first GROUP BY 1"""

# Changes of the active flag between consecutive delivery dates.
ACCOUNT_STATUS_CHANGES_SQL = """WITH pairs AS (SELECT DISTINCT acct_id, record_date, is_actv FROM accounts
                                  WHERE acct_id IS NOT NULL),
bad AS (SELECT DISTINCT acct_id FROM pairs GROUP BY acct_id, record_date HAVING count(*) > 1),
seq AS (SELECT acct_id, record_date, is_actv,
               lag(is_actv) OVER (PARTITION BY acct_id ORDER BY record_date) AS prev,
               lag(record_date) OVER (PARTITION BY acct_id ORDER BY record_date) AS prev_date
        FROM pairs WHERE acct_id NOT IN (SELECT acct_id FROM bad))
SELECT CAST(date_trunc('month', record_date) AS DATE) AS month, prev AS from_value, is_actv AS to_value,
       count(*) AS changes
FROM seq WHERE prev_date IS NOT NULL AND prev IS DISTINCT FROM is_actv GROUP BY 1, 2, 3"""


def _gold_checks(table: str, cte: str, keys: list[str]) -> str:
    key_list = ", ".join(keys)
    null_test = " OR ".join(f"{k} IS NULL" for k in keys)
    nonnull = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""SELECT '{table}' AS table_name, 'unique' AS "check", '{key_list}' AS columns,
       (SELECT count(*) FROM (SELECT 1 FROM {cte} WHERE {nonnull} GROUP BY snp_dt_mth_prtn, {key_list}
                              HAVING count(*) > 1)) AS failures
UNION ALL
SELECT '{table}', 'not_null', '{key_list}', (SELECT count(*) FROM {cte} WHERE {null_test})"""


# Unique and not-null key checks on the default month's gold batches.
GOLD_KEY_CHECKS_SQL = ALL_GOLD + """
SELECT *, failures = 0 AS passed FROM (
""" + "\nUNION ALL\n".join([
    _gold_checks("monthly_customers", "mc", ["cust_id"]),
    _gold_checks("monthly_accounts", "ma", ["acct_id"]),
    _gold_checks("monthly_cust_acct", "ml", ["cust_id", "acct_id"]),
    _gold_checks("monthly_transactions", "mt", ["acct_id", "tran_type"]),
]) + ")"

# Ids in several spellings that differ only by case or outer white space.
ID_SPELLING_REPORT_SQL = """WITH ids AS (
  SELECT 'customer' AS id_kind, cust_id AS id FROM customers UNION ALL
  SELECT 'customer', cust_id FROM cust_acct UNION ALL
  SELECT 'account', acct_id FROM accounts UNION ALL
  SELECT 'account', acct_id FROM cust_acct UNION ALL
  SELECT 'account', acct_id FROM transactions),
cleaned AS (
  SELECT id_kind, id, translate(trim(id, chr(32) || chr(9) || chr(13) || chr(10)),
                                'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS clean_id
  FROM ids WHERE id IS NOT NULL)
SELECT id_kind, clean_id, count(DISTINCT id) AS spellings, count(*) AS total_rows,
       count(*) FILTER (WHERE id <> clean_id) AS unclean_rows
FROM cleaned GROUP BY id_kind, clean_id HAVING count(DISTINCT id) > 1"""
