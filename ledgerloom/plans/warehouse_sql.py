"""Reference SQL (DuckDB dialect) for the warehouse jobs, used as independent test oracles.

Each constant states one job's result set-wise over the landed tables,
registered as views under their feed names.  The month parameter is the
default one: the month before the current date.  Same-date rows of a key are
tied by the highest ``row_hash``, as the Spark backfill breaks them.
"""

# Default gold month and its last day.
PARAMS_CTE = """params AS (
  SELECT CAST(date_trunc('month', current_date) - INTERVAL 1 MONTH AS DATE) AS m,
         last_day(CAST(date_trunc('month', current_date) - INTERVAL 1 MONTH AS DATE)) AS eom)"""


def _fingerprint(cols):
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '<null>')" for c in cols)
    return f"md5(concat_ws('-', {parts}))"


def _history_cte(name, feed, keys, tracked):
    part = ", ".join(keys)
    match = " AND ".join(f"h.{k} IS NOT DISTINCT FROM n.{k}" for k in keys)
    return f"""{name} AS (
  SELECT h.* EXCLUDE (rn), h.record_date AS valid_from,
         CASE WHEN h.rn = 1 THEN coalesce(CAST(n.next_date - 1 AS DATE), DATE '9999-12-31')
              ELSE CAST(h.record_date - 1 AS DATE) END AS valid_to,
         0 AS delete_flag
  FROM (SELECT *, row_number() OVER (PARTITION BY {part}, record_date ORDER BY row_hash DESC) AS rn
        FROM (SELECT *, {_fingerprint(tracked)} AS row_hash FROM {feed})) h
  JOIN (SELECT {part}, record_date,
               lead(record_date) OVER (PARTITION BY {part} ORDER BY record_date) AS next_date
        FROM (SELECT DISTINCT {part}, record_date FROM {feed})) n
    ON {match} AND h.record_date = n.record_date)"""


# Backfilled histories of the four feeds, as CTEs.
DIM_CUSTOMERS_CTE = _history_cte("dim_customers", "customers", ["cust_id"],
                                 ["cust_no", "cust_name", "cust_join_date"])
DIM_ACCOUNTS_CTE = _history_cte("dim_accounts", "accounts", ["acct_id"],
                                ["acct_no", "product", "sub_product", "is_actv", "retail_acct",
                                 "holding_type", "acct_open_date"])
BRIDGE_CUST_ACCT_CTE = _history_cte("bridge_cust_acct", "cust_acct", ["cust_id", "acct_id"],
                                    ["cust_id", "acct_id"])
FACT_TRANSACTIONS_CTE = _history_cte("fact_transactions", "transactions", ["tran_id"],
                                     ["acct_id", "tran_type", "amount", "tran_date"])

# Month-M gold rows from the histories (delete_flag 0, valid_from <= EOM < valid_to).
GOLD_CTES = """mc AS (SELECT p.m AS snp_dt_mth_prtn, cust_id, cust_no, cust_name, cust_join_date
             FROM dim_customers, params p
             WHERE delete_flag = 0 AND valid_from <= p.eom AND valid_to > p.eom),
ma AS (SELECT p.m AS snp_dt_mth_prtn, acct_id, acct_no, product, sub_product, is_actv, retail_acct,
              holding_type, acct_open_date
       FROM dim_accounts, params p
       WHERE delete_flag = 0 AND valid_from <= p.eom AND valid_to > p.eom),
ml AS (SELECT p.m AS snp_dt_mth_prtn, cust_id, acct_id
       FROM bridge_cust_acct, params p
       WHERE delete_flag = 0 AND valid_from <= p.eom AND valid_to > p.eom),
mt AS (SELECT p.m AS snp_dt_mth_prtn, acct_id, tran_type, count(tran_id) AS total_trans_count,
              sum(amount) AS total_amount
       FROM fact_transactions, params p
       WHERE delete_flag = 0 AND tran_date BETWEEN p.m AND p.eom
       GROUP BY p.m, acct_id, tran_type)"""

ALL_GOLD = (f"WITH {PARAMS_CTE},\n{DIM_CUSTOMERS_CTE},\n{DIM_ACCOUNTS_CTE},\n{BRIDGE_CUST_ACCT_CTE},\n"
            f"{FACT_TRANSACTIONS_CTE},\n{GOLD_CTES}")

# The customer report over month-end customers (mc), links (ml), accounts (ma) and transaction totals (mt).
REPORT_SELECT = """SELECT c.snp_dt_mth_prtn, c.cust_id, c.cust_name, c.cust_no,
       count(DISTINCT a.acct_id) AS total_active_accounts,
       CAST(coalesce(sum(CASE WHEN t.tran_type = 'Debit' THEN t.total_trans_count END), 0) AS BIGINT)
         AS debit_trans_count,
       coalesce(sum(CASE WHEN t.tran_type = 'Debit' THEN t.total_amount END), 0) AS debit_amount,
       CAST(coalesce(sum(CASE WHEN t.tran_type = 'Credit' THEN t.total_trans_count END), 0) AS BIGINT)
         AS credit_trans_count,
       coalesce(sum(CASE WHEN t.tran_type = 'Credit' THEN t.total_amount END), 0) AS credit_amount
FROM mc c
JOIN ml l ON c.cust_id = l.cust_id AND c.snp_dt_mth_prtn = l.snp_dt_mth_prtn
JOIN ma a ON l.acct_id = a.acct_id AND l.snp_dt_mth_prtn = a.snp_dt_mth_prtn
           AND a.retail_acct = 'Y' AND a.is_actv = 'Y'
LEFT JOIN mt t ON a.acct_id = t.acct_id AND a.snp_dt_mth_prtn = t.snp_dt_mth_prtn
GROUP BY c.snp_dt_mth_prtn, c.cust_id, c.cust_name, c.cust_no"""

# Flagship report for the default month.
CUSTOMER_REPORT_SQL = ALL_GOLD + "\n" + REPORT_SELECT


# Month-end gold snapshots for the default month, without the run-time stamp column.
MONTHLY_CUSTOMERS_SQL = ALL_GOLD + "\nSELECT * FROM mc"
MONTHLY_ACCOUNTS_SQL = ALL_GOLD + "\nSELECT * FROM ma"
MONTHLY_CUST_ACCT_SQL = ALL_GOLD + "\nSELECT * FROM ml"
MONTHLY_TRANSACTIONS_SQL = ALL_GOLD + "\nSELECT * FROM mt"

# Backfilled histories without the run-time stamp column.
DIM_CUSTOMERS_SQL = f"WITH {DIM_CUSTOMERS_CTE}\nSELECT * FROM dim_customers"
DIM_ACCOUNTS_SQL = f"WITH {DIM_ACCOUNTS_CTE}\nSELECT * FROM dim_accounts"
BRIDGE_CUST_ACCT_SQL = f"WITH {BRIDGE_CUST_ACCT_CTE}\nSELECT * FROM bridge_cust_acct"
FACT_TRANSACTIONS_SQL = (f"WITH {FACT_TRANSACTIONS_CTE}\n"
                         "SELECT * EXCLUDE (row_hash) FROM fact_transactions")

# Which of several rows of one date stays open depends on the fingerprint's number format; the intervals do not.
TRANSACTION_INTERVALS_SQL = f"WITH {FACT_TRANSACTIONS_CTE}\nSELECT tran_id, valid_from, valid_to FROM fact_transactions"

# Per-table version counts of the four rebuilt histories.
CORE_HISTORY_REBUILD_SQL = (
    f"WITH {DIM_CUSTOMERS_CTE},\n{DIM_ACCOUNTS_CTE},\n{BRIDGE_CUST_ACCT_CTE},\n{FACT_TRANSACTIONS_CTE}\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS versions, "
        f"count(*) FILTER (WHERE valid_to = DATE '9999-12-31') AS open_versions FROM {t}"
        for t in ("dim_customers", "dim_accounts", "bridge_cust_acct", "fact_transactions")))
