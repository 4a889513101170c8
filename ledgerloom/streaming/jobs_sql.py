"""Reference SQL (DuckDB dialect) for the streaming jobs: the batch result each converges to."""

# Bronze copy: every landed row once per occurrence.
STREAM_TRANSACTIONS_TO_BRONZE_SQL = "SELECT * FROM transactions"

# One row per distinct whole row.
STREAMING_DEDUP_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM transactions"

# Per-account daily totals.
STREAMING_DAILY_ACCOUNT_TOTALS_SQL = """SELECT acct_id, tran_date, count(*) AS rows, sum(amount) AS total_amount,
       max(record_date) AS last_record_date
FROM transactions WHERE acct_id IS NOT NULL AND tran_date IS NOT NULL GROUP BY 1, 2"""

# Landing delay per landing day.
STREAMING_LATE_ARRIVAL_MONITOR_SQL = """SELECT record_date, count(*) AS arrived_rows,
       count(*) FILTER (WHERE tran_date IS NOT NULL AND record_date - tran_date > 2) AS late_rows,
       count(*) FILTER (WHERE tran_date IS NULL) AS undated_rows, min(tran_date) AS oldest_tran_date
FROM transactions GROUP BY record_date"""

# Monthly per-account, per-type rollup over every row.
STREAMING_MONTHLY_TRANSACTIONS_SQL = """SELECT CAST(date_trunc('month', tran_date) AS DATE) AS snp_dt_mth_prtn,
       acct_id, tran_type, count(tran_id) AS total_trans_count, sum(amount) AS total_amount
FROM transactions WHERE tran_date IS NOT NULL GROUP BY 1, 2, 3"""

# Typed projection of the feed.
TYPED_TRANSACTIONS_SQL = "SELECT tran_id, acct_id, tran_type, amount, tran_date FROM transactions"
