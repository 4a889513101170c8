"""The warehouse in daily mode, and reports over histories kept by full snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_end, months_of, require_month
from ledgerloom.operators.replay import distinct_dates
from ledgerloom.plans.daily_jobs import OPEN_PART, STATE, apply_snapshots, daily_history
from ledgerloom.plans.runs import run_store
from ledgerloom.plans.warehouse import GOLD_SOURCES, MONTH, gold_batch, load_gold_month, publish_report
from ledgerloom.schemas import ACCOUNTS, CUST_ACCT, CUSTOMERS, DAILY_FEEDS
from ledgerloom.sources.feeds import load
from ledgerloom.sources.store import TableStore, part_name


def run_daily(spark: SparkSession, data_dir: str, month=None, store: TableStore | None = None) -> DataFrame:
    """Apply every business date to all four histories, load month M's gold and publish the report for M.

    A date is applied to each table that has rows that day before the next date
    begins.  Every apply is one commit, so a restart skips what is in.  A date
    that turns up behind one already applied is an error.
    """
    store = store or run_store(spark)
    month = require_month(month)
    feeds = {name: load(spark, data_dir, name) for name in DAILY_FEEDS}
    dates = {name: set(distinct_dates(feed)) for name, feed in feeds.items()}
    for day in sorted(set().union(*dates.values())):
        for name, spec in DAILY_FEEDS.items():
            table = f"{spec.history}_daily"
            if day in dates[name] and day not in store.applied_dates(table):
                apply_snapshots(store, table, spec, feeds[name], [day])
    for table, spec in GOLD_SOURCES.items():
        history = daily_history(store, f"{spec.history}_daily", spec)
        load_gold_month(store, table, gold_batch(table, history, month), month)
    report = publish_report(spark, store)
    return report.filter(F.col(MONTH) == F.lit(month))


def scd2_single_day_apply(spark: SparkSession, data_dir: str, day: dt.date | None = None,
                          store: TableStore | None = None) -> DataFrame:
    """Apply one snapshot date (default: the latest) to the customer history; return the versions it touched.

    Earlier dates not applied yet go first.  A date already applied last
    touches nothing; one before it is an error.
    """
    store = store or run_store(spark)
    table = "dim_customers_daily"
    snapshots = load(spark, data_dir, "customer_snapshots")
    dates = distinct_dates(snapshots)
    day = day or max(dates)
    applied = store.applied_through(table)
    pending = [d for d in dates if d < day and (applied is None or d > applied)]
    if pending:
        apply_snapshots(store, table, CUSTOMERS, snapshots, pending)
    history = apply_snapshots(store, table, CUSTOMERS, snapshots, [day])
    columns = ["cust_id", "action", "valid_from", "valid_to", "delete_flag"]
    if day == applied:
        return history.withColumn("action", F.lit("")).filter(F.lit(False)).select(*columns)
    # The apply left the versions that it closed in a part of their own.
    parts = [OPEN_PART, part_name(STATE, f"closed-{day}")]
    return store.read(table, parts=parts) \
        .filter((F.col(STATE) != "open") | (F.col("valid_from") == F.lit(day))) \
        .withColumn("action", F.when(F.col(STATE) == "open", "opened").otherwise("closed")).select(*columns)


def month_end_keep_later_deletes(spark: SparkSession, data_dir: str, month=None,
                                 store: TableStore | None = None) -> DataFrame:
    """Month M's accounts as they stood on its last day, whatever happened to them later.

    Versions ending on that very day count, and so do those whose account was
    deleted afterwards.
    """
    store = store or run_store(spark)
    month = require_month(month)
    history = apply_snapshots(store, "dim_accounts_daily", ACCOUNTS, load(spark, data_dir, "account_month_ends"))
    batch = gold_batch("monthly_accounts", history, month, inclusive_end=True, keep_later_deletes=True)
    return load_gold_month(store, "monthly_accounts", batch, month).select(MONTH, *ACCOUNTS.gold_columns)


def _on_days(history: DataFrame, days: list[dt.date]) -> DataFrame:
    """Every version once for each of ``days`` on which it holds, both ends included."""
    held = F.filter(F.array(*[F.lit(d) for d in days]), lambda d: d.between(F.col("valid_from"), F.col("valid_to")))
    return history.withColumn("day", F.explode(held))


def customer_churn_monthly(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Customers who lost their last active account in a month, with tenure and last transaction.

    Per month after the first snapshot's: customers with active accounts on
    the day before it and none on its last day, if at least one of those
    accounts was closed or deactivated.
    """
    store = store or run_store(spark)
    snapshots = load(spark, data_dir, "account_month_ends")
    dates = distinct_dates(snapshots)
    days = [month_end(m) for m in months_of(dates[0], dates[-1])] if dates else [dt.date.min]
    accounts = apply_snapshots(store, "dim_accounts_daily", ACCOUNTS, snapshots)
    links = apply_snapshots(store, "bridge_cust_acct_daily", CUST_ACCT, load(spark, data_dir, "link_month_ends"))

    accounts = _on_days(accounts, days).select("day", "acct_id", F.coalesce(F.col("is_actv") == "Y", F.lit(False)).alias("active"))
    held = _on_days(links, days).select("day", "cust_id", "acct_id") \
        .join(accounts.filter("active").drop("active"), ["day", "acct_id"])
    # Active holdings of one month end, labelled with the next one.
    earlier = held.filter(F.col("day") < F.lit(days[-1])) \
        .withColumn("day", F.last_day(F.date_add("day", 1)))
    lost = earlier.join(held.select("day", "cust_id").distinct(), ["day", "cust_id"], "left_anti") \
        .join(accounts, ["day", "acct_id"], "left")

    # Latest transaction up to each month end: first per account and month, then over the months before.
    activity = load(spark, data_dir, "transactions").filter(F.col("tran_date") <= F.lit(days[-1])) \
        .groupBy("acct_id", F.last_day("tran_date").alias("tran_month")).agg(F.max("tran_date").alias("tran_date"))
    wanted = lost.select("day", "acct_id").distinct()
    last_dates = wanted.join(activity, "acct_id").filter(F.col("tran_month") <= F.col("day")) \
        .groupBy("day", "acct_id").agg(F.max("tran_date").alias("tran_date"))
    joined = load(spark, data_dir, "customers").groupBy("cust_id").agg(F.min("cust_join_date").alias("joined"))

    return lost.join(last_dates, ["day", "acct_id"], "left").groupBy("day", "cust_id").agg(
        F.count_if(F.col("active").isNull()).alias("closed_accounts"),
        F.count_if(~F.col("active")).alias("deactivated_accounts"),
        F.max("tran_date").alias("last_tran_date"),
    ).filter("closed_accounts + deactivated_accounts > 0").join(joined, "cust_id", "left").select(
        F.trunc("day", "month").alias(MONTH), "cust_id", "closed_accounts", "deactivated_accounts",
        F.datediff("day", "joined").alias("tenure_days"), "last_tran_date")
