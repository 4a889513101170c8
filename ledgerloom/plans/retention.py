"""Active accounts over any span of months, from one small stored summary per month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.plans.runs import run_store
from ledgerloom.plans.warehouse import MONTH
from ledgerloom.sources.feeds import load
from ledgerloom.sources.store import TableStore, part_name

SUMMARIES = "account_activity"
#: Binary logarithm of the accounts that a summary keeps: 16,384 (128 KB), for a standard error of 0.8 %.
SUMMARY_SIZE = 14


def summarise_months(store: TableStore, transactions: DataFrame, months: Iterable[dt.date] | None = None) -> DataFrame:
    """Store a theta sketch of each month's active accounts; return all stored summaries.

    By default months without a stored summary are added and the others stay as
    they are; ``months`` names those to build anew, for example after late rows.
    """
    rows = transactions.filter("acct_id is not null and tran_date is not null") \
        .select(F.trunc("tran_date", "month").alias(MONTH), "acct_id")
    stored = store.current_paths(SUMMARIES)
    # At most one row per month of the data.
    wanted = list(months) if months is not None else [
        r[0] for r in rows.select(MONTH).distinct().collect() if part_name(MONTH, r[0]) not in stored]
    if wanted or not stored:
        store.commit_partitioned(SUMMARIES, rows.filter(F.col(MONTH).isin(wanted)).groupBy(MONTH).agg(
            F.theta_sketch_agg("acct_id", SUMMARY_SIZE).alias("accounts")), MONTH)
    return store.read(SUMMARIES)


def spans(summaries: DataFrame) -> DataFrame:
    """Estimates for every pair of months, from their summaries alone.

    Each month goes to every span that starts with it or earlier; a span's
    accounts are united month by month, so a pair costs one union.
    """
    # One date per month of the data.
    months = sorted(r[0] for r in summaries.select(MONTH).collect())
    starts = F.filter(F.array(*[F.lit(m) for m in months]).cast("array<date>"), lambda m: m <= F.col(MONTH))
    by_span = Window.partitionBy("from_month").orderBy(MONTH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return summaries.withColumn("from_month", F.explode(starts)).select(
        "from_month", F.col(MONTH).alias("to_month"),
        F.theta_sketch_estimate(F.theta_union_agg("accounts", SUMMARY_SIZE).over(by_span)).alias("active_accounts"),
        F.theta_sketch_estimate(F.theta_intersection(F.first("accounts").over(by_span), F.col("accounts"))).alias("kept_accounts")) \
        .filter("from_month < to_month")


def account_retention_spans(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Per pair of months: accounts active at any time from one to the other, and those active in both."""
    store = store or run_store(spark)
    summaries = summarise_months(store, load(spark, data_dir, "transactions"))
    if summaries is None:
        return spark.createDataFrame([], "from_month date, to_month date, active_accounts long, kept_accounts long")
    return spans(summaries)
