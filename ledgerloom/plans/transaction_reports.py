"""Reports straight over the transaction feed: daily and monthly activity, lateness,
corrections, concentration, and approximate statistics for dashboards.

Every transaction row counts (redeliveries and corrections included) unless a
report says otherwise.  All aggregations combine map-side, so the account that
carries a large share of the rows is reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.sketches import frequent_items
from ledgerloom.sources.feeds import load



def _month():
    """First day of the transaction's month."""
    return F.trunc("tran_date", "month")


def _txns(spark, data_dir):
    return load(spark, data_dir, "transactions")


def daily_transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and transaction type: rows, amount and distinct accounts."""
    rows = _txns(spark, data_dir).filter(F.col("tran_date").isNotNull())
    return rows.groupBy("tran_date", "tran_type").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("total_amount"),
        F.count_distinct("acct_id").alias("distinct_accounts"))


def top_accounts_by_volume(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per month, the accounts with the most transactions (ties by account id), ranked 1 to ``top``.

    Counts are reduced to one row per (month, account) first; the ranking
    window then sees one row per account of a month.
    """
    rows = _txns(spark, data_dir).filter(F.col("acct_id").isNotNull() & F.col("tran_date").isNotNull())
    per_acct = rows.groupBy(_month().alias("month"), "acct_id").agg(
        F.count(F.lit(1)).alias("trans_count"), F.sum("amount").alias("total_amount"))
    order = [F.col("trans_count").desc(), F.col("acct_id").asc()]
    ranked = top_k_per_group(per_acct, ["month"], order, top)
    return ranked.select("month", "rank", "acct_id", "trans_count", "total_amount")


def top_k_per_group(df: DataFrame, groups: list[str], order: list, k: int, buckets: int = 256) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), ranked 1..k.

    Rows are first ranked within (group, hash bucket) and only each bucket's
    first ``k`` survive, so the final ranking window sees at most
    ``k * buckets`` rows per group instead of the whole group.  Exact: a row
    among the group's first ``k`` is among its bucket's first ``k``.
    """
    bucket = F.pmod(F.xxhash64(*[c for c in df.columns if c not in groups]), F.lit(buckets))
    local = Window.partitionBy(*groups, "__bucket").orderBy(*order)
    shortlist = df.withColumn("__bucket", bucket).withColumn("__r", F.row_number().over(local)) \
        .filter(F.col("__r") <= k).drop("__r", "__bucket")
    final = Window.partitionBy(*groups).orderBy(*order)
    return shortlist.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)


def account_running_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month: credits minus debits and its running total over the account's months."""
    rows = _txns(spark, data_dir).filter(F.col("acct_id").isNotNull() & F.col("tran_date").isNotNull())
    amt = F.coalesce(F.col("amount"), F.lit(0.0))
    per = rows.groupBy("acct_id", _month().alias("month")).agg(
        F.sum(F.when(F.col("tran_type") == "Credit", amt).otherwise(0.0)).alias("credit"),
        F.sum(F.when(F.col("tran_type") == "Debit", amt).otherwise(0.0)).alias("debit"))
    per = per.withColumn("net_flow", F.col("credit") - F.col("debit"))
    w = Window.partitionBy("acct_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select("acct_id", "month", "net_flow", F.sum("net_flow").over(w).alias("cumulative_net_flow"))


def late_transactions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of tran_date: rows, rows landing after the month closed, their amount, worst delay."""
    rows = _txns(spark, data_dir).filter(F.col("tran_date").isNotNull())
    late = F.col("record_date") > F.last_day("tran_date")
    return rows.groupBy(_month().alias("month")).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0.0)).alias("late_amount"),
        F.max(F.datediff("record_date", "tran_date")).cast("int").alias("max_delay_days"))


def transaction_corrections_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered with at least two distinct tracked tuples, with their spread."""
    rows = _txns(spark, data_dir).filter(F.col("tran_id").isNotNull())
    tracked = F.struct("acct_id", "tran_type", "amount", "tran_date")
    per = rows.groupBy("tran_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(tracked).alias("versions"),
        F.min("record_date").alias("first_record_date"), F.max("record_date").alias("last_record_date"),
        (F.max("amount") - F.min("amount")).alias("amount_spread"))
    return per.filter(F.col("versions") >= 2)


def approx_distinct_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: exact row count and a HyperLogLog estimate of distinct transacting accounts.

    Relative standard deviation 1%, well inside a 5% allowance; each task
    keeps only a fixed-size sketch per month.
    """
    rows = _txns(spark, data_dir).filter(F.col("acct_id").isNotNull() & F.col("tran_date").isNotNull())
    return rows.groupBy(_month().alias("month")).agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("acct_id", rsd=0.01).alias("approx_accounts"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amounts per month and type (Debit, Credit).

    ``percentile_approx`` keeps a bounded summary per group; accuracy 10000
    bounds the rank error to n/10000, well inside the 1% allowance.
    """
    rows = _txns(spark, data_dir).filter(F.col("amount").isNotNull() & F.col("tran_date").isNotNull()
                                         & F.col("tran_type").isin("Debit", "Credit"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000)
    agg = rows.groupBy(_month().alias("month"), "tran_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("month", "tran_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_heavy_accounts(spark: SparkSession, data_dir: str, share: float = 0.01,
                          epsilon: float = 0.0005) -> DataFrame:
    """Accounts carrying at least ``share`` of a month's transactions, found in bounded memory.

    See ``frequent_items``: one sketch of fixed size per month, so memory does
    not grow with the number of accounts.
    """
    rows = _txns(spark, data_dir).filter(F.col("acct_id").isNotNull() & F.col("tran_date").isNotNull())
    rows = rows.select(_month().alias("month"), "acct_id")
    return frequent_items(rows, "month", "acct_id", share, epsilon).select(
        "month", "acct_id", F.col("estimate").alias("est_rows"))


def sampled_transaction_audit(spark: SparkSession, data_dir: str, seed: int = 20240101,
                              fraction: float = 0.01) -> DataFrame:
    """A reproducible Bernoulli sample of transaction rows (each kept with probability ``fraction``).

    A row is kept when a hash of the seed, its file's path below the table's
    folder and its row index in the file falls under the threshold.  The same
    seed and files give the same sample wherever the folder lies and however the
    files are split into tasks or re-run after a loss, and identical copies of a
    row are decided independently, with no shuffle.
    """
    rows = _txns(spark, data_dir)
    cols = rows.columns
    below = F.regexp_replace("_metadata.file_path", r"^.*?/transactions\.parquet(/|$)", "")
    h = F.xxhash64(F.lit(seed), below, F.col("_metadata.row_index"))
    scale = 1 << 24
    kept = rows.filter(F.pmod(h, F.lit(scale)) < F.lit(int(round(fraction * scale))))
    return kept.select(*cols)
