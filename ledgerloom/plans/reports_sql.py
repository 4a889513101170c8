"""Reference SQL (DuckDB dialect) for the month-end reports, used as test oracles.

Built on the history and gold CTEs of ``warehouse_sql``; the month parameter
is the default one (the month before the current date), the all-month
reports cover 2025-01 to 2026-12.
"""

from ledgerloom.plans.warehouse_sql import (
    ALL_GOLD, BRIDGE_CUST_ACCT_CTE, DIM_ACCOUNTS_CTE, DIM_CUSTOMERS_CTE, FACT_TRANSACTIONS_CTE, PARAMS_CTE,
    REPORT_SELECT,
)

# Months of the all-month reports, with their last days.
MONTHS_CTE = """months AS (
  SELECT CAST(range AS DATE) AS m, last_day(CAST(range AS DATE)) AS eom
  FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 MONTH))"""

# Debit and credit activity per (month of tran_date, account) over every transaction row.
ACTIVITY_CTE = """act AS (
  SELECT CAST(date_trunc('month', tran_date) AS DATE) AS month, acct_id,
         count(tran_id) FILTER (WHERE tran_type = 'Debit') AS debit_trans_count,
         sum(amount) FILTER (WHERE tran_type = 'Debit') AS debit_amount,
         count(tran_id) FILTER (WHERE tran_type = 'Credit') AS credit_trans_count,
         sum(amount) FILTER (WHERE tran_type = 'Credit') AS credit_amount
  FROM transactions WHERE tran_date IS NOT NULL AND acct_id IS NOT NULL
  GROUP BY 1, 2)"""

ACCOUNTS_ALL_MONTHS = f"""WITH {MONTHS_CTE},
{DIM_ACCOUNTS_CTE},
{ACTIVITY_CTE},
accts AS (SELECT mo.m AS month, a.* FROM dim_accounts a JOIN months mo
          ON a.delete_flag = 0 AND a.valid_from <= mo.eom AND a.valid_to > mo.eom)"""

# Per month and product: month-end accounts, active ones, debit and credit activity.
MONTHLY_PRODUCT_TOTALS_SQL = ACCOUNTS_ALL_MONTHS + """
SELECT a.month, a.product, count(*) AS accounts,
       count(*) FILTER (WHERE a.is_actv = 'Y') AS active_accounts,
       CAST(coalesce(sum(t.debit_trans_count), 0) AS BIGINT) AS debit_trans_count,
       coalesce(sum(t.debit_amount), 0) AS debit_amount,
       CAST(coalesce(sum(t.credit_trans_count), 0) AS BIGINT) AS credit_trans_count,
       coalesce(sum(t.credit_amount), 0) AS credit_amount
FROM accts a LEFT JOIN act t ON a.month = t.month AND a.acct_id = t.acct_id
GROUP BY a.month, a.product"""

# Per month and holding type: month-end accounts and active retail ones.
HOLDING_TYPE_MIX_MONTHLY_SQL = ACCOUNTS_ALL_MONTHS + """
SELECT month, holding_type, count(*) AS accounts,
       count(*) FILTER (WHERE retail_acct = 'Y' AND is_actv = 'Y') AS active_retail_accounts
FROM accts GROUP BY month, holding_type"""

# Active month-end accounts without a transaction in the month, with their last transaction date.
DORMANT_ACTIVE_ACCOUNTS_SQL = ALL_GOLD + """
SELECT a.snp_dt_mth_prtn, a.acct_id, a.product,
       (SELECT max(t.tran_date) FROM transactions t, params p
        WHERE t.acct_id = a.acct_id AND t.tran_date <= p.eom) AS last_tran_date
FROM ma a, params p
WHERE a.is_actv = 'Y' AND a.acct_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM transactions t
                  WHERE t.acct_id = a.acct_id AND t.tran_date BETWEEN p.m AND p.eom)"""

# Month-end accounts with two or more distinct holders.
JOINT_ACCOUNT_HOLDERS_SQL = ALL_GOLD + """
SELECT l.snp_dt_mth_prtn, l.acct_id, count(DISTINCT l.cust_id) AS holders, any_value(a.holding_type) AS holding_type
FROM ml l LEFT JOIN ma a ON l.acct_id = a.acct_id
WHERE l.acct_id IS NOT NULL AND l.cust_id IS NOT NULL
GROUP BY l.snp_dt_mth_prtn, l.acct_id
HAVING count(DISTINCT l.cust_id) >= 2"""

# Customer report rows (see warehouse_sql.CUSTOMER_REPORT_SQL) as a CTE.
REPORT_CTE = f"report AS ({REPORT_SELECT})"

# The hundred customers with the largest credit amount.
TOP_CUSTOMERS_BY_CREDIT_SQL = ALL_GOLD + ",\n" + REPORT_CTE + """
SELECT * FROM (
  SELECT snp_dt_mth_prtn,
         CAST(row_number() OVER (ORDER BY credit_amount DESC, cust_id ASC NULLS LAST,
                                 cust_name ASC NULLS LAST, cust_no ASC NULLS LAST) AS INTEGER) AS rank,
         cust_id, cust_name, cust_no, credit_trans_count, credit_amount
  FROM report) WHERE rank <= 100"""

# Accounts per product held by each month-end customer.
CUSTOMER_PRODUCT_HOLDINGS_SQL = ALL_GOLD + """
SELECT c.snp_dt_mth_prtn, c.cust_id, c.cust_name, c.cust_no,
       count(DISTINCT a.acct_id) FILTER (WHERE a.product = 'Savings') AS savings_accounts,
       count(DISTINCT a.acct_id) FILTER (WHERE a.product = 'Checking') AS checking_accounts,
       count(DISTINCT a.acct_id) FILTER (WHERE a.product = 'Credit Card') AS credit_card_accounts,
       count(DISTINCT a.acct_id) FILTER (WHERE a.product = 'Loan') AS loan_accounts,
       count(DISTINCT a.acct_id) FILTER (WHERE a.product IS NULL
                                         OR a.product NOT IN ('Savings', 'Checking', 'Credit Card', 'Loan'))
         AS other_accounts
FROM mc c JOIN ml l ON c.cust_id = l.cust_id JOIN ma a ON l.acct_id = a.acct_id
GROUP BY c.snp_dt_mth_prtn, c.cust_id, c.cust_name, c.cust_no"""

# Report totals against each reported account counted once.
REPORT_RECONCILIATION_SQL = ALL_GOLD + ",\n" + REPORT_CTE + """,
accts AS (SELECT DISTINCT a.acct_id FROM mc c JOIN ml l ON c.cust_id = l.cust_id
          JOIN ma a ON l.acct_id = a.acct_id AND a.retail_acct = 'Y' AND a.is_actv = 'Y'),
acct_tot AS (SELECT coalesce(sum(t.total_amount) FILTER (WHERE t.tran_type = 'Debit'), 0) AS ad,
                    coalesce(sum(t.total_amount) FILTER (WHERE t.tran_type = 'Credit'), 0) AS ac
             FROM accts x JOIN mt t ON x.acct_id = t.acct_id),
rep AS (SELECT coalesce(sum(debit_amount), 0) AS rd, coalesce(sum(credit_amount), 0) AS rc FROM report)
SELECT p.m AS snp_dt_mth_prtn, rd AS report_debit_amount, ad AS account_debit_amount,
       rd - ad AS overcount_debit, rc AS report_credit_amount, ac AS account_credit_amount,
       rc - ac AS overcount_credit
FROM rep, acct_tot, params p"""

# Customer report over all months of 2025-01 to 2026-12.
GOLD_BACKFILL_ALL_MONTHS_SQL = f"""WITH {MONTHS_CTE},
{DIM_CUSTOMERS_CTE},
{DIM_ACCOUNTS_CTE},
{BRIDGE_CUST_ACCT_CTE},
{FACT_TRANSACTIONS_CTE},
mc AS (SELECT mo.m AS snp_dt_mth_prtn, d.* FROM dim_customers d JOIN months mo
       ON d.delete_flag = 0 AND d.valid_from <= mo.eom AND d.valid_to > mo.eom),
ma AS (SELECT mo.m AS snp_dt_mth_prtn, d.* FROM dim_accounts d JOIN months mo
       ON d.delete_flag = 0 AND d.valid_from <= mo.eom AND d.valid_to > mo.eom),
ml AS (SELECT mo.m AS snp_dt_mth_prtn, d.* FROM bridge_cust_acct d JOIN months mo
       ON d.delete_flag = 0 AND d.valid_from <= mo.eom AND d.valid_to > mo.eom),
mt AS (SELECT CAST(date_trunc('month', tran_date) AS DATE) AS snp_dt_mth_prtn, acct_id, tran_type,
              count(tran_id) AS total_trans_count, sum(amount) AS total_amount
       FROM fact_transactions
       WHERE delete_flag = 0 AND tran_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
       GROUP BY 1, 2, 3)
""" + REPORT_SELECT

# The corrected report: month-end-inclusive snapshots and open transaction versions only.
CUSTOMER_REPORT_CORRECTED_SQL = f"""WITH {PARAMS_CTE},
{DIM_CUSTOMERS_CTE},
{DIM_ACCOUNTS_CTE},
{BRIDGE_CUST_ACCT_CTE},
{FACT_TRANSACTIONS_CTE},
mc AS (SELECT p.m AS snp_dt_mth_prtn, d.* FROM dim_customers d, params p
       WHERE d.delete_flag = 0 AND d.valid_from <= p.eom AND d.valid_to >= p.eom),
ma AS (SELECT p.m AS snp_dt_mth_prtn, d.* FROM dim_accounts d, params p
       WHERE d.delete_flag = 0 AND d.valid_from <= p.eom AND d.valid_to >= p.eom),
ml AS (SELECT p.m AS snp_dt_mth_prtn, d.* FROM bridge_cust_acct d, params p
       WHERE d.delete_flag = 0 AND d.valid_from <= p.eom AND d.valid_to >= p.eom),
mt AS (SELECT p.m AS snp_dt_mth_prtn, acct_id, tran_type, count(tran_id) AS total_trans_count, sum(amount) AS total_amount
       FROM fact_transactions, params p
       WHERE delete_flag = 0 AND valid_to = DATE '9999-12-31' AND tran_date BETWEEN p.m AND p.eom
       GROUP BY 1, 2, 3)
""" + REPORT_SELECT

# Customers and accounts as they stood today.
CUSTOMERS_AS_OF_SQL = f"""WITH {DIM_CUSTOMERS_CTE}
SELECT cust_id, cust_no, cust_name, cust_join_date, valid_from FROM dim_customers
WHERE cust_id IS NOT NULL AND valid_from <= current_date AND valid_to >= current_date"""
ACCOUNTS_AS_OF_SQL = f"""WITH {DIM_ACCOUNTS_CTE}
SELECT acct_id, acct_no, product, sub_product, is_actv, retail_acct, holding_type, acct_open_date, valid_from
FROM dim_accounts
WHERE acct_id IS NOT NULL AND valid_from <= current_date AND valid_to >= current_date"""

# Fingerprint of each customer row.
CUSTOMER_ROW_HASH_SQL = """SELECT *, md5(concat_ws('-', coalesce(CAST(cust_no AS VARCHAR), '<null>'),
  coalesce(CAST(cust_name AS VARCHAR), '<null>'), coalesce(CAST(cust_join_date AS VARCHAR), '<null>'))) AS row_hash
FROM customers"""
