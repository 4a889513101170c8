"""Warehouse models: silver histories, gold month snapshots and the customer report.

Silver: each feed becomes a type 2 history (``dim_customers``, ``dim_accounts``,
``bridge_cust_acct``, ``fact_transactions``).  Gold: per month, the versions
live at month end (customers, accounts, links) and the month's transactions
rolled up per account and type.  Report: per month and customer, active retail
accounts and debit/credit activity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_end
from ledgerloom.operators.history import PLACE, month_end_snapshot, scd2_backfill
from ledgerloom.schemas import ACCOUNTS, CUST_ACCT, CUSTOMERS, FEEDS, OPEN_DATE, TRANSACTIONS, FeedSpec
from ledgerloom.plans.warehouse_sql import REPORT_SELECT
from ledgerloom.sources import catalog
from ledgerloom.sources.sinks import counting_repeats, delete_insert
from ledgerloom.sources.store import TableStore, part_name

MONTH = "snp_dt_mth_prtn"

GOLD_KEYS = {
    "monthly_customers": ["cust_id"],
    "monthly_accounts": ["acct_id"],
    "monthly_cust_acct": ["cust_id", "acct_id"],
    "monthly_transactions": ["acct_id", "tran_type"],
}


def backfill(feed: DataFrame, spec: FeedSpec, now: dt.datetime | None = None) -> DataFrame:
    """Full type 2 history of one feed (one version per delivered row)."""
    place = [PLACE] if PLACE in feed.columns else []
    return scd2_backfill(feed.select(*spec.columns, *place), spec.keys, spec.tracked, now=now)


def gold_snapshot(history: DataFrame, spec: FeedSpec, month: dt.date, inclusive_end: bool = False,
                  keep_later_deletes: bool = False, now: dt.datetime | None = None) -> DataFrame:
    """Month-end snapshot of a dimension or link history for one gold month."""
    return month_end_snapshot(history, month, spec.gold_columns, inclusive_end, keep_later_deletes, now)


def monthly_transactions(history: DataFrame, month: dt.date, current_only: bool = False,
                         now: dt.datetime | None = None) -> DataFrame:
    """Count and sum of undeleted transaction versions dated in the month, per account and type.

    Every version counts, so a corrected transaction counts once per version;
    ``current_only`` keeps only open versions.  The month test is a date range,
    which Parquet can prune on, and the aggregation combines map-side, so an
    account holding a large share of the rows is reduced before the shuffle.
    """
    rows = history.filter((F.col("delete_flag") == 0)
                          & F.col("tran_date").between(F.lit(month), F.lit(month_end(month))))
    if current_only:
        rows = rows.filter(F.col("valid_to") == F.lit(OPEN_DATE))
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return rows.groupBy("acct_id", "tran_type").agg(
        F.count("tran_id").alias("total_trans_count"),
        F.sum("amount").alias("total_amount"),
    ).select(F.lit(month).alias(MONTH), "acct_id", "tran_type", "total_trans_count", "total_amount",
             stamp.alias("last_updated_at"))


REPORT_COLUMNS = [MONTH, "cust_id", "cust_name", "cust_no", "total_active_accounts",
                  "debit_trans_count", "debit_amount", "credit_trans_count", "credit_amount"]


def account_activity(txns_m: DataFrame) -> DataFrame:
    """Monthly totals pivoted to one row per (month, account): debit and credit count and amount.

    Only types exactly 'Debit' and 'Credit' count; NULL totals add nothing.
    """
    def part(kind: str, col: str) -> F.Column:
        return F.sum(F.when(F.col("tran_type") == kind, F.col(col)))
    return txns_m.groupBy(MONTH, "acct_id").agg(
        part("Debit", "total_trans_count").alias("debit_trans_count"),
        part("Debit", "total_amount").alias("debit_amount"),
        part("Credit", "total_trans_count").alias("credit_trans_count"),
        part("Credit", "total_amount").alias("credit_amount"))


def active_retail(accounts_m: DataFrame) -> DataFrame:
    """Accounts with both flags exactly 'Y' (case-sensitive; NULL fails)."""
    return accounts_m.filter((F.col("retail_acct") == "Y") & (F.col("is_actv") == "Y"))


def report_accounts(customers_m: DataFrame, links_m: DataFrame, accounts_m: DataFrame) -> DataFrame:
    """(month, customer, active retail account) triples: customers to links to accounts, inner joins."""
    cust = customers_m.select(MONTH, "cust_id", "cust_name", "cust_no")
    links = links_m.select(MONTH, "cust_id", "acct_id")
    accts = active_retail(accounts_m).select(MONTH, "acct_id")
    return cust.join(links, [MONTH, "cust_id"]).join(accts, [MONTH, "acct_id"])


def customer_report(customers_m: DataFrame, links_m: DataFrame, accounts_m: DataFrame,
                    txns_m: DataFrame) -> DataFrame:
    """Per month and customer: active retail accounts, debit and credit counts and amounts.

    A joint account counts in full for each holder, so summing the report
    over customers overstates bank totals.  Customers without an active retail
    account are absent.  Totals are pivoted per account before the join, so
    the join carries one row per holder and account.  Customers join last: their
    names are shuffled once, and the rows then lie where the sums need them.
    """
    held = links_m.select(MONTH, "cust_id", "acct_id").join(active_retail(accounts_m).select(MONTH, "acct_id"), [MONTH, "acct_id"]) \
        .join(account_activity(txns_m), [MONTH, "acct_id"], "left")
    return report_sums(customers_m.select(MONTH, "cust_id", "cust_name", "cust_no").join(held, [MONTH, "cust_id"]))


def report_sums(holdings: DataFrame) -> DataFrame:
    """The report's figures from one row per month, customer and active retail account, with the account's activity."""
    return holdings.groupBy(MONTH, "cust_id", "cust_name", "cust_no").agg(
        F.count_distinct("acct_id").alias("total_active_accounts"),
        F.coalesce(F.sum("debit_trans_count"), F.lit(0)).cast("long").alias("debit_trans_count"),
        F.coalesce(F.sum("debit_amount"), F.lit(0.0)).alias("debit_amount"),
        F.coalesce(F.sum("credit_trans_count"), F.lit(0)).cast("long").alias("credit_trans_count"),
        F.coalesce(F.sum("credit_amount"), F.lit(0.0)).alias("credit_amount"),
    ).select(*REPORT_COLUMNS)


def backfilled_versions(feed: DataFrame) -> DataFrame:
    """The undeleted versions of a feed's backfilled history, without their intervals.

    A backfill turns every feed row into exactly one version with delete flag
    0, so anything that counts versions regardless of their validity (the
    default monthly rollup) can read the feed itself: the month filter then
    reaches the Parquet scan and no per-key work is done at all.
    """
    return feed.withColumn("delete_flag", F.lit(0))


class Histories:
    """The four silver histories of one run, built lazily from the feeds."""

    def __init__(self, feeds: dict[str, DataFrame], now: dt.datetime | None = None):
        self.feeds = feeds
        self.now = now
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, feed: str) -> DataFrame:
        if feed not in self._built:
            self._built[feed] = backfill(self.feeds[feed], FEEDS[feed], self.now)
        return self._built[feed]

    def versions(self, feed: str) -> DataFrame:
        """Undeleted versions without intervals (see ``backfilled_versions``)."""
        return backfilled_versions(self.feeds[feed])


GOLD_SOURCES = {
    "monthly_customers": CUSTOMERS,
    "monthly_accounts": ACCOUNTS,
    "monthly_cust_acct": CUST_ACCT,
    "monthly_transactions": TRANSACTIONS,
}


def gold_batch(table: str, history: DataFrame, month: dt.date, inclusive_end: bool = False,
               current_only: bool = False, keep_later_deletes: bool = False,
               now: dt.datetime | None = None) -> DataFrame:
    """One gold table's rows for one month, from the matching silver history."""
    if table == "monthly_transactions":
        return monthly_transactions(history, month, current_only, now)
    return gold_snapshot(history, GOLD_SOURCES[table], month, inclusive_end, keep_later_deletes, now)


def gold_month(histories, month: dt.date, inclusive_end: bool = False, current_only: bool = False,
               keep_later_deletes: bool = False, now: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The four gold batches of one month from the silver histories (indexed by feed name).

    The default transaction rollup counts every version whatever its interval,
    so with backfilled histories it reads the feed's versions directly.
    """
    def source(spec):
        if spec is TRANSACTIONS and not current_only and isinstance(histories, Histories):
            return histories.versions(spec.name)
        return histories[spec.name]
    return {table: gold_batch(table, source(spec), month, inclusive_end, current_only,
                              keep_later_deletes, now)
            for table, spec in GOLD_SOURCES.items()}


def report_for(gold: dict[str, DataFrame]) -> DataFrame:
    return customer_report(gold["monthly_customers"], gold["monthly_cust_acct"],
                           gold["monthly_accounts"], gold["monthly_transactions"])


def load_gold_month(store: TableStore, table: str, batch: DataFrame, month: dt.date,
                    nulls_match: bool = True, refuse_repeats: bool = False) -> DataFrame:
    """Keyed delete+insert of one month's batch into a gold table; other months untouched.

    Rows of the month whose key is in the batch are replaced, others stay; with
    ``nulls_match`` that holds for keys with NULL parts too, so a month can be
    loaded again without change.
    The new month is written as a new version of that month's part, so the
    old one stays readable until the commit and the month is never half-loaded.
    With ``refuse_repeats``, a key that the month would hold more than once is an
    error, and the old version stays; the pass that writes counts such rows.
    """
    part = part_name(MONTH, month)
    existing = store.read(table, parts=[part])
    content = batch if existing is None else delete_insert(existing, batch, GOLD_KEYS[table], nulls_match)
    guards = []
    if refuse_repeats:
        content, repeats = counting_repeats(content, GOLD_KEYS[table])
        guards.append(repeats)
    store.replace(table, content, part=part, guards=guards)
    catalog.follow(store, table, catalog.GOLD, MONTH)
    return store.read(table, parts=[part])


def write_histories(store: TableStore, histories: Histories, feeds: list[str] | None = None) -> dict[str, DataFrame]:
    """Replace the silver history tables whole; each becomes readable only once fully written."""
    out = {}
    for feed in feeds or list(FEEDS):
        spec = FEEDS[feed]
        store.replace(spec.history, histories[feed])
        catalog.follow(store, spec.history, catalog.SILVER)
        out[feed] = store.read(spec.history)
    return out


REPORT_VIEW = f"{catalog.VIEWS}.cust_agg_transactions"


def publish_report(spark: SparkSession, store: TableStore) -> DataFrame:
    """Publish the customer report as a lasting view over the four gold tables; return its rows.

    The view reads the gold tables by their catalog names, so months loaded or
    reloaded later show in it.  The returned DataFrame reads this store, even
    if another one takes the names over.
    """
    names = {t: catalog.publish_table(store, t, catalog.GOLD, MONTH) for t in GOLD_KEYS}
    catalog.ensure_schema(spark, catalog.VIEWS)
    spark.sql(f"""CREATE OR REPLACE VIEW {REPORT_VIEW} AS
        WITH mc AS (SELECT * FROM {names["monthly_customers"]}),
             ml AS (SELECT * FROM {names["monthly_cust_acct"]}),
             ma AS (SELECT * FROM {names["monthly_accounts"]}),
             mt AS (SELECT * FROM {names["monthly_transactions"]})
        {REPORT_SELECT}""")
    return report_for({t: store.read(t) for t in GOLD_KEYS})


