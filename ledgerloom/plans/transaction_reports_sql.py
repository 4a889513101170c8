"""Reference SQL (DuckDB dialect) for the transaction-feed reports, used as test oracles."""

# Daily totals per transaction type.
DAILY_TRANSACTION_TOTALS_SQL = """SELECT tran_date, tran_type, count(*) AS rows, sum(amount) AS total_amount,
       count(DISTINCT acct_id) AS distinct_accounts
FROM transactions WHERE tran_date IS NOT NULL GROUP BY tran_date, tran_type"""

# Ten busiest accounts per month.
TOP_ACCOUNTS_BY_VOLUME_SQL = """SELECT * FROM (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY trans_count DESC, acct_id ASC) AS INTEGER)
           AS rank, acct_id, trans_count, total_amount
  FROM (SELECT CAST(date_trunc('month', tran_date) AS DATE) AS month, acct_id, count(*) AS trans_count,
               sum(amount) AS total_amount
        FROM transactions WHERE acct_id IS NOT NULL AND tran_date IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10"""

# Net flow per account and month and its running total.
ACCOUNT_RUNNING_NET_FLOW_SQL = """SELECT acct_id, month, net_flow,
       sum(net_flow) OVER (PARTITION BY acct_id ORDER BY month) AS cumulative_net_flow
FROM (SELECT acct_id, CAST(date_trunc('month', tran_date) AS DATE) AS month,
             coalesce(sum(amount) FILTER (WHERE tran_type = 'Credit'), 0)
             - coalesce(sum(amount) FILTER (WHERE tran_type = 'Debit'), 0) AS net_flow
      FROM transactions WHERE acct_id IS NOT NULL AND tran_date IS NOT NULL GROUP BY 1, 2)"""

# Rows landing after their month closed, per month of tran_date.
LATE_TRANSACTIONS_REPORT_SQL = """SELECT CAST(date_trunc('month', tran_date) AS DATE) AS month, count(*) AS total_rows,
       count(*) FILTER (WHERE record_date > last_day(tran_date)) AS late_rows,
       coalesce(sum(amount) FILTER (WHERE record_date > last_day(tran_date)), 0) AS late_amount,
       CAST(max(record_date - tran_date) AS INTEGER) AS max_delay_days
FROM transactions WHERE tran_date IS NOT NULL GROUP BY 1"""

# Transactions delivered with differing tracked values.
TRANSACTION_CORRECTIONS_REPORT_SQL = """SELECT tran_id, count(*) AS rows,
       count(DISTINCT (acct_id, tran_type, amount, tran_date)) AS versions,
       min(record_date) AS first_record_date, max(record_date) AS last_record_date,
       max(amount) - min(amount) AS amount_spread
FROM transactions WHERE tran_id IS NOT NULL GROUP BY tran_id
HAVING count(DISTINCT (acct_id, tran_type, amount, tran_date)) >= 2"""

# Exact row counts per month (the approximate distinct count is checked against its bound).
MONTHLY_ROWS_SQL = """SELECT CAST(date_trunc('month', tran_date) AS DATE) AS month, count(*) AS exact_rows,
       count(DISTINCT acct_id) AS accounts
FROM transactions WHERE acct_id IS NOT NULL AND tran_date IS NOT NULL GROUP BY 1"""
