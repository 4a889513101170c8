"""Transactions with their account's attributes as they stood on the transaction date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.point_in_time import FIRST_VERSION, VERSION, as_of_join
from ledgerloom.sources.feeds import load

STATE_COLUMNS = ("product", "sub_product", "is_actv", "retail_acct", "holding_type")

TRANSACTIONS_WITH_ACCOUNT_STATE_SQL = """
WITH days AS (
  SELECT acct_id, record_date, count(DISTINCT row(product, sub_product, is_actv, retail_acct, holding_type)) AS states,
         any_value(row(product, sub_product, is_actv, retail_acct, holding_type)) AS state
  FROM accounts WHERE acct_id IS NOT NULL GROUP BY ALL),
firsts AS (SELECT acct_id, min(record_date) AS first_date FROM days GROUP BY acct_id)
SELECT t.tran_id, t.acct_id, t.tran_type, t.amount, t.tran_date,
       CASE WHEN f.acct_id IS NULL THEN 'unknown' WHEN t.tran_date IS NULL THEN 'undated'
            WHEN t.tran_date < f.first_date THEN 'before_first' WHEN d.states > 1 THEN 'ambiguous' ELSE 'found' END AS account_match,
       CASE WHEN d.states = 1 THEN d.state[1] END AS product, CASE WHEN d.states = 1 THEN d.state[2] END AS sub_product,
       CASE WHEN d.states = 1 THEN d.state[3] END AS is_actv, CASE WHEN d.states = 1 THEN d.state[4] END AS retail_acct,
       CASE WHEN d.states = 1 THEN d.state[5] END AS holding_type, CASE WHEN d.states = 1 THEN d.record_date END AS state_since
FROM transactions t LEFT JOIN firsts f ON f.acct_id = t.acct_id
LEFT JOIN days d ON d.acct_id = t.acct_id AND d.record_date =
  (SELECT max(record_date) FROM days e WHERE e.acct_id = t.acct_id AND e.record_date <= t.tran_date)
"""


def transactions_with_account_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its account's state on the transaction date, and how the state was found.

    ``account_match`` is ``unknown`` for an account that no feed row defines,
    ``undated`` for a transaction without a date, ``before_first`` if the account
    was first delivered later, ``ambiguous`` if the rows of the latest day up to
    the transaction differ, and else ``found``.  Only then is there a state.
    """
    state = F.struct(*STATE_COLUMNS)
    # One row per account and day; its rows agree exactly when the smallest and the largest state do.
    days = load(spark, data_dir, "accounts").groupBy("acct_id", "record_date").agg(
        F.min(state).alias("state"), F.max(state).alias("__other")) \
        .select("acct_id", "record_date", "state", (F.col("state") == F.col("__other")).alias("agreed"))
    rows = load(spark, data_dir, "transactions").select("tran_id", "acct_id", "tran_type", "amount", "tran_date")
    joined = as_of_join(rows, days, ["acct_id"], "tran_date", "record_date")
    match = F.when(F.col(FIRST_VERSION).isNull(), "unknown").when(F.col("tran_date").isNull(), "undated") \
        .when(F.col(VERSION).isNull(), "before_first").when(~F.col(f"{VERSION}.agreed"), "ambiguous").otherwise("found")
    found = F.col("account_match") == "found"
    return joined.withColumn("account_match", match).select(
        *rows.columns, "account_match", *[F.when(found, F.col(f"{VERSION}.state.{c}")).alias(c) for c in STATE_COLUMNS],
        F.when(found, F.col(f"{VERSION}.record_date")).alias("state_since"))
