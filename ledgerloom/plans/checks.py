"""Feed and history checks run before or after loading.

Each job reads the landed feeds in ``data_dir`` and returns its findings;
an empty result means the check passed.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.history import scd2_backfill
from ledgerloom.operators.quality import (
    duplicate_keys, interval_problems, null_key_rows, orphan_values, redeliveries,
)
from ledgerloom.plans.runs import run_store
from ledgerloom.schemas import CUSTOMERS, FEEDS
from ledgerloom.sources.feeds import feed_path, load, register_sources, validate_feeds
from ledgerloom.sources.store import TableStore


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def feed_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business keys delivered more than once on one record date, per change-log feed."""
    frames = []
    for name, spec in FEEDS.items():
        dup = duplicate_keys(load(spark, data_dir, name), spec.keys)
        key2 = F.col(spec.keys[1]) if len(spec.keys) > 1 else F.lit(None).cast("string")
        frames.append(dup.select(F.lit(name).alias("table_name"), F.col(spec.keys[0]).alias("key1"),
                                 key2.alias("key2"), "record_date", "rows", "distinct_rows"))
    return _union(frames)


def feed_null_keys(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rows with a NULL key part, counted per feed and record date; the rows go to a quarantine table per feed."""
    store = store or run_store(spark)
    frames = []
    for name, spec in FEEDS.items():
        store.replace(f"{name}_null_keys", null_key_rows(load(spark, data_dir, name), spec.keys))
        bad = store.read(f"{name}_null_keys")
        frames.append(bad.groupBy("record_date").agg(F.count(F.lit(1)).alias("null_key_rows"))
                      .select(F.lit(name).alias("table_name"), "record_date", "null_key_rows"))
    return _union(frames)


def _feed_paths(data_dir: str) -> dict[str, str]:
    return {name: feed_path(data_dir, name) for name in FEEDS}


def feed_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, extra and mistyped columns of each landed feed against its declared schema."""
    return validate_feeds(spark, _feed_paths(data_dir))


def register_bronze_sources(spark: SparkSession, data_dir: str, only=None) -> DataFrame:
    """Register the four feeds as external catalog tables; row counts read through them."""
    return register_sources(spark, _feed_paths(data_dir), only=only)


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows repeating an earlier-dated row of the same key, and keys affected."""
    frames = []
    for name, spec in FEEDS.items():
        feed = load(spark, data_dir, name)
        tracked = [c for c in feed.columns if c not in spec.keys and c != "record_date"]
        red = redeliveries(feed, spec.keys, tracked)
        key = F.struct(*spec.keys)
        stats = red.groupBy().agg(F.coalesce(F.sum("redelivered"), F.lit(0)).cast("long").alias("redelivered_rows"),
                                  F.count_distinct(key).alias("keys_affected"))
        total = feed.groupBy().agg(F.count(F.lit(1)).alias("total_rows"))
        frames.append(total.crossJoin(stats).select(
            F.lit(name).alias("table_name"), "total_rows", "redelivered_rows", "keys_affected"))
    return _union(frames)


def orphan_references_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to account or customer ids that no feed defines, with row counts."""
    txns = load(spark, data_dir, "transactions")
    links = load(spark, data_dir, "cust_acct")
    accounts = load(spark, data_dir, "accounts")
    customers = load(spark, data_dir, "customers")
    checks = [("transactions", "acct_id", txns, accounts, "acct_id"),
              ("cust_acct", "acct_id", links, accounts, "acct_id"),
              ("cust_acct", "cust_id", links, customers, "cust_id")]
    return _union([orphan_values(refs, col, known, kcol).select(
        F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "orphan_value", "rows")
        for table, col, refs, known, kcol in checks])


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken validity intervals in the backfilled customer history, per key and problem."""
    hist = scd2_backfill(load(spark, data_dir, "customers"), CUSTOMERS.keys, CUSTOMERS.tracked)
    return interval_problems(hist, CUSTOMERS.keys)


def customer_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: rows, distinct delivery dates, distinct names, first and last date, latest name."""
    rows = load(spark, data_dir, "customers").filter(F.col("cust_id").isNotNull())
    return rows.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("record_date").alias("versions"),
        F.count_distinct("cust_name").alias("distinct_names"),
        F.min("record_date").alias("first_record_date"),
        F.max("record_date").alias("last_record_date"),
        F.max_by("cust_name", F.struct("record_date", "cust_name")).alias("open_name"))


def new_holders_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: links first delivered after their account's first link, and their accounts."""
    links = load(spark, data_dir, "cust_acct").filter(F.col("cust_id").isNotNull() & F.col("acct_id").isNotNull())
    first = links.groupBy("cust_id", "acct_id").agg(F.min("record_date").alias("link_first"))
    acct_first = first.groupBy("acct_id").agg(F.min("link_first").alias("acct_first"))
    added = first.join(acct_first, "acct_id").filter(F.col("link_first") > F.col("acct_first"))
    return added.groupBy(F.trunc("link_first", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("added_holders"), F.count_distinct("acct_id").alias("accounts"))


def account_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the active flag between consecutive delivery dates, per month and direction.

    Accounts delivered with two different flags on one date are left out.
    One row per (account, date) meets the ordering window.
    """
    rows = load(spark, data_dir, "accounts").filter(F.col("acct_id").isNotNull())
    per_day = rows.groupBy("acct_id", "record_date").agg(
        (F.count_distinct("is_actv") + F.max(F.col("is_actv").isNull().cast("int"))).alias("__values"),
        F.first("is_actv", ignorenulls=True).alias("is_actv"))
    bad = per_day.filter(F.col("__values") > 1).select("acct_id").distinct()
    good = per_day.join(bad, "acct_id", "left_anti")
    w = Window.partitionBy("acct_id").orderBy("record_date")
    flips = good.withColumn("from_value", F.lag("is_actv").over(w)) \
        .withColumn("__has_prev", F.lag("record_date").over(w).isNotNull()) \
        .filter(F.col("__has_prev") & ~F.col("from_value").eqNullSafe(F.col("is_actv")))
    return flips.groupBy(F.trunc("record_date", "month").alias("month"), "from_value",
                         F.col("is_actv").alias("to_value")).agg(F.count(F.lit(1)).alias("changes"))


def gold_key_checks(spark: SparkSession, data_dir: str, month=None) -> DataFrame:
    """Unique and not-null checks on the business keys of the four gold batches of month M.

    One row per (table, check): ``failures`` counts repeated key values
    (unique) or rows with a NULL key part (not_null); ``passed`` when zero.
    """
    from ledgerloom.functions.dates import require_month
    from ledgerloom.operators.quality import check_unique
    from ledgerloom.plans.runs import load_feeds
    from ledgerloom.plans.warehouse import GOLD_KEYS, MONTH, Histories, gold_month

    month = require_month(month)
    gold = gold_month(Histories(load_feeds(spark, data_dir)), month)
    frames = []
    for table, keys in GOLD_KEYS.items():
        batch = gold[table]
        dup = check_unique(batch, [MONTH] + keys).groupBy().agg(F.count(F.lit(1)).alias("failures"))
        nulls = null_key_rows(batch, keys).groupBy().agg(F.count(F.lit(1)).alias("failures"))
        for check, counted in (("unique", dup), ("not_null", nulls)):
            frames.append(counted.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                                         F.lit(", ".join(keys)).alias("columns"), "failures",
                                         (F.col("failures") == 0).alias("passed")))
    return _union(frames)


# Columns that hold customer and account ids.
ID_COLUMNS = {
    "customer": [("customers", "cust_id"), ("cust_acct", "cust_id")],
    "account": [("accounts", "acct_id"), ("cust_acct", "acct_id"), ("transactions", "acct_id")],
}


def id_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that arrive in several spellings, differing only by case or outer white space.

    Rows are counted per exact spelling first, so an id on a large share of
    the rows is reduced before any shuffle.
    """
    ids = _union([load(spark, data_dir, table).select(F.lit(kind).alias("id_kind"), F.col(column).alias("id"))
                  for kind, columns in ID_COLUMNS.items() for table, column in columns])
    spelled = ids.filter("id IS NOT NULL").groupBy("id_kind", "id").agg(F.count(F.lit(1)).alias("rows"))
    clean = F.translate(F.btrim("id", F.lit(" \t\r\n")), string.ascii_lowercase, string.ascii_uppercase)
    return spelled.withColumn("clean_id", clean).groupBy("id_kind", "clean_id").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("rows").alias("total_rows"),
        F.sum(F.when(F.col("id") != F.col("clean_id"), F.col("rows")).otherwise(0)).alias("unclean_rows"),
    ).filter("spellings > 1")
