"""Daily full-snapshot maintenance of the type 2 histories.

``apply_snapshots`` is the production entry: it applies every snapshot date
later than the last one committed to the store, in date order, and commits the
next history once per date (never half-applied).  Rows set aside are written
before the history of their date, so a stopped run restarts from the last
committed date without losing any; asking for a date earlier than that is an error.  The stored
history keeps open versions apart from closed ones, so each apply rewrites only
the open set and appends what it closed.

Two methods give the same history.  ``"change_sets"``, the default, computes all
pending dates in one pass and writes one folder per date with the versions that
the date opened or closed.  Each date is then a commit that adds its folder, and
the last one folds them into the open and closed versions.  ``"stepwise"``
computes, writes and commits one date at a time.  ``daily_history`` reads the
table at any moment, also after a stop between two dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import require_month
from ledgerloom.operators.history import compare_batch, empty_history, month_end_snapshot, prepare_batch, scd2_apply
from ledgerloom.operators.replay import distinct_dates, history_sizes, scd2_replay
from ledgerloom.plans.runs import run_store
from ledgerloom.plans.warehouse import MONTH, load_gold_month
from ledgerloom.schemas import ACCOUNTS, CUST_ACCT, CUSTOMERS, OPEN_DATE, SNAPSHOT_FEEDS, TRANSACTIONS, FeedSpec
from ledgerloom.sources.feeds import load
from ledgerloom.sources.store import TableStore

STATE = "__state"
OPEN_PART = f"{STATE}=open"
CHANGES = f"{STATE}=changes-"


def _pending(store: TableStore, table: str, snapshots: DataFrame,
             dates: Sequence[dt.date] | None) -> list[dt.date]:
    applied = store.applied_through(table)
    if dates is not None:
        early = [d for d in dates if applied is not None and d < applied]
        if early:
            raise ValueError(f"{table}: {min(early)} is earlier than the last applied date {applied}")
        wanted = sorted(set(dates))
    else:
        wanted = distinct_dates(snapshots)
    # A date equal to the last applied one is already in: re-applying it changes nothing.
    return [d for d in wanted if applied is None or d > applied]


def apply_snapshots(store: TableStore, table: str, spec: FeedSpec, snapshots: DataFrame,
                    dates: Sequence[dt.date] | None = None, method: str = "change_sets",
                    now: dt.datetime | None = None) -> DataFrame:
    """Apply pending snapshot dates to the stored history ``table``; return the whole history.

    Rows with a NULL key part and keys delivered with differing rows on a date
    are set aside in ``<table>_quarantine`` and leave their key unchanged.
    """
    if method not in ("change_sets", "stepwise"):
        raise ValueError(f"unknown method {method!r}")
    snapshots = snapshots.select(*spec.columns)
    pending = _pending(store, table, snapshots, dates)
    if pending:
        _fold_changes(store, table, spec)
    if pending and method == "change_sets":
        _apply_change_sets(store, table, spec, snapshots, pending, now)
    elif pending:
        for d in pending:
            open_now = _open_versions(store, table)
            if open_now is None:
                open_now = empty_history(snapshots)
            after, _, quarantined = scd2_apply(open_now, snapshots, spec.keys, spec.tracked, d, now=now)
            store.replace(f"{table}_quarantine", quarantined, part=f"applied={d}")
            _commit(store, table, after, d, str(d))
    history = daily_history(store, table, spec)
    if history is None:
        raise ValueError(f"{table}: no snapshot dates to apply")
    return history


def _apply_change_sets(store: TableStore, table: str, spec: FeedSpec, snapshots: DataFrame, pending: list[dt.date],
                       now: dt.datetime | None) -> None:
    """Apply ``pending`` in one pass, then commit date by date."""
    wanted = snapshots.sparkSession.createDataFrame([(d,) for d in pending], "record_date date")
    # One row per pending date: a size-bounded broadcast.
    batches = snapshots.join(F.broadcast(wanted), "record_date", "left_semi").select(*spec.columns)
    # Both the history and the quarantine writes need the compared rows: compare them once.
    compared = compare_batch(batches, spec.keys).persist(StorageLevel.MEMORY_AND_DISK)
    clean, conflicts, quarantined = prepare_batch(batches, spec.keys, compared=compared)
    conflicts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Once their number is known, a few conflicts are broadcast to the rows instead of shuffling all rows to them.
        conflicts.count()
        rows = compared.count()
        store.replace(f"{table}_quarantine", quarantined, part=f"applied={pending[0]}..{pending[-1]}")
        versions, _, _ = scd2_replay(_open_versions(store, table), batches, spec.keys, spec.tracked, pending, now=now,
                                     prepared=(clean, conflicts, quarantined), rows=rows)
        label = str(pending[-1]) if len(pending) == 1 else f"{pending[0]}..{pending[-1]}"
        final = store.stage(table, _with_state(versions, label), STATE, ["open"])
    finally:
        conflicts.unpersist()
        compared.unpersist()
    if len(pending) > 1:
        versions = store.spark.read.schema(versions.schema).parquet(*final.values())
        changes = store.stage(table, _changes(versions, pending), STATE, [f"changes-{d}" for d in pending[:-1]])
        for d in pending[:-1]:
            store.adopt(table, {f"{CHANGES}{d}": changes[f"{CHANGES}{d}"]}, d)
    store.adopt(table, final, pending[-1], [f"{CHANGES}{d}" for d in pending[:-1]])


def _changes(versions: DataFrame, dates: list[dt.date]) -> DataFrame:
    """What each of ``dates`` but the last did: versions it opened, as they then were, and versions it closed."""
    first, last = F.lit(dates[0]), F.lit(dates[-1])
    opened = versions.filter(F.col("valid_from").between(first, last)) \
        .withColumns({STATE: F.col("valid_from"), "valid_to": F.lit(OPEN_DATE), "delete_flag": F.lit(0)})
    closed = versions.filter(F.col("valid_to") < last).withColumn(STATE, F.date_add("valid_to", 1))
    return opened.unionByName(closed).filter(F.col(STATE) < last) \
        .withColumn(STATE, F.concat(F.lit("changes-"), F.col(STATE).cast("string")))


def daily_history(store: TableStore, table: str, spec: FeedSpec) -> DataFrame | None:
    """The stored history as of its last committed date; None if there is none.

    After a stop between two dates, versions closed since the last folding also
    stand in the table as they were when open; the closed form counts.
    """
    stored = store.read(table)
    if stored is None:
        return None
    stored = stored.drop(STATE)
    if not _change_parts(store, table):
        return stored
    is_open, version = F.col("valid_to") == F.lit(OPEN_DATE), [*spec.keys, "valid_from"]
    ended = stored.filter(~is_open)
    return stored.filter(is_open).join(ended.select(*version), version, "left_anti").select(*stored.columns) \
        .unionByName(ended)


def _change_parts(store: TableStore, table: str) -> list[str]:
    return [part for part in store.current_paths(table) if part.startswith(CHANGES)]


def _fold_changes(store: TableStore, table: str, spec: FeedSpec) -> None:
    """Fold the change sets that a stopped run left into the open and closed versions."""
    left = _change_parts(store, table)
    if left:
        applied = store.applied_through(table)
        closed = [p for p in store.current_paths(table) if p not in left and p != OPEN_PART]
        store.commit_partitioned(table, _with_state(daily_history(store, table, spec), f"through-{applied}"), STATE,
                                 applied_through=applied, required=["open"], retired=[*left, *closed])


def _with_state(versions: DataFrame, label: str) -> DataFrame:
    state = F.when(F.col("valid_to") == F.lit(OPEN_DATE), F.lit("open")).otherwise(F.lit(f"closed-{label}"))
    return versions.drop(STATE).withColumn(STATE, state)


def _commit(store: TableStore, table: str, versions: DataFrame, last: dt.date, label: str) -> None:
    """Write the new open set and the newly closed versions in one job and commit them together."""
    store.commit_partitioned(table, _with_state(versions, label), STATE, applied_through=last, required=["open"])


def _open_versions(store: TableStore, table: str) -> DataFrame | None:
    current = store.read(table, parts=[OPEN_PART])
    return current.drop(STATE) if current is not None else None


def _daily_job(spark, data_dir, feed, spec, store, method):
    store = store or run_store(spark)
    return apply_snapshots(store, f"{spec.history}_daily", spec, load(spark, data_dir, feed), method=method)


def dim_customers_daily_apply(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                              method: str = "change_sets") -> DataFrame:
    """Customer history maintained from full daily snapshots, all dates in order."""
    return _daily_job(spark, data_dir, "customer_snapshots", CUSTOMERS, store, method)


def dim_accounts_daily_apply(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                             method: str = "change_sets") -> DataFrame:
    """Account history maintained from full daily snapshots, all dates in order."""
    return _daily_job(spark, data_dir, "account_snapshots", ACCOUNTS, store, method)


def bridge_cust_acct_daily_apply(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                                 method: str = "change_sets") -> DataFrame:
    """Customer-account link history maintained from full daily snapshots."""
    return _daily_job(spark, data_dir, "link_snapshots", CUST_ACCT, store, method)


def fact_transactions_daily_apply(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                                  method: str = "change_sets") -> DataFrame:
    """Transaction history in daily mode: each landing date's slice is that day's full batch.

    Keys absent from a day's slice are soft-deleted, as daily mode does for
    every feed; the transaction feed is a change log, so most versions last
    until the next landing date.
    """
    return _daily_job(spark, data_dir, "transactions", TRANSACTIONS, store, method)


def customer_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer key on each snapshot date labelled new, changed, missing or unchanged."""
    snaps = load(spark, data_dir, "customer_snapshots")
    _, _, changes = scd2_replay(None, snaps, CUSTOMERS.keys, CUSTOMERS.tracked)
    return changes.select("record_date", "cust_id", "change_type")


def daily_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot date: keys by change type, rows quarantined and history size after the apply."""
    snaps = load(spark, data_dir, "customer_snapshots")
    dates = distinct_dates(snaps)
    versions, quarantined, changes = scd2_replay(None, snaps, CUSTOMERS.keys, CUSTOMERS.tracked, dates)
    # A key has one change a day, so that no task needs to hold the keys to count them.
    counts = changes.groupBy("record_date").agg(*[
        F.count_if(F.col("change_type") == t).alias(f"{t}_keys") for t in ("new", "changed", "missing", "unchanged")])
    bad = quarantined.groupBy("record_date").agg(F.count(F.lit(1)).alias("quarantined_rows"))
    sizes = history_sizes(versions, dates)
    out = sizes.join(counts, "record_date", "left").join(bad, "record_date", "left")
    return out.select(
        "record_date",
        *[F.coalesce(F.col(f"{t}_keys"), F.lit(0)).cast("long").alias(f"{t}_keys")
          for t in ("new", "changed", "missing", "unchanged")],
        F.coalesce(F.col("quarantined_rows"), F.lit(0)).cast("long").alias("quarantined_rows"),
        "history_rows")


def snapshot_batch_quarantine(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Per snapshot table, date and reason: rows set aside before apply and their distinct keys.

    The quarantined rows themselves are written beside the counts.
    """
    store = store or run_store(spark)
    frames = []
    for table, spec in SNAPSHOT_FEEDS.items():
        snaps = load(spark, data_dir, table)
        _, _, quarantined = prepare_batch(snaps, spec.keys, "record_date")
        store.replace(f"{table}_quarantine", quarantined)
        rows = store.read(f"{table}_quarantine")
        key = F.struct(*spec.keys)
        frames.append(rows.groupBy("record_date", "reason").agg(
            F.count(F.lit(1)).alias("bad_rows"),
            F.count_distinct(F.when(F.col("reason") != "null_key", key)).alias("bad_keys"),
        ).select(F.lit(table).alias("table_name"), "record_date", "reason", "bad_rows", "bad_keys"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def monthly_accounts_from_daily_history(spark: SparkSession, data_dir: str, month=None,
                                        store: TableStore | None = None) -> DataFrame:
    """Month-end account gold rows loaded from the daily-applied account history."""
    store = store or run_store(spark)
    month = require_month(month)
    history = apply_snapshots(store, "dim_accounts_daily", ACCOUNTS, load(spark, data_dir, "account_snapshots"))
    batch = month_end_snapshot(history, month, ACCOUNTS.gold_columns)
    loaded = load_gold_month(store, "monthly_accounts", batch, month)
    return loaded.select(MONTH, *ACCOUNTS.gold_columns)


def customer_report_from_daily_history(spark: SparkSession, data_dir: str, month=None,
                                       store: TableStore | None = None) -> DataFrame:
    """The customer report for month M over histories kept by daily full-snapshot applies.

    Customers, accounts and links come from their daily-applied histories (all
    snapshot dates in order); transactions, which arrive as a change log, from
    the backfilled transaction history.  Same joins and measures as the
    standard report.
    """
    from ledgerloom.plans.warehouse import backfill, gold_batch, report_for
    store = store or run_store(spark)
    month = require_month(month)
    histories = {}
    for table, spec in SNAPSHOT_FEEDS.items():
        histories[spec.name] = apply_snapshots(store, f"{spec.history}_daily", spec, load(spark, data_dir, table))
    histories["transactions"] = backfill(load(spark, data_dir, "transactions"), TRANSACTIONS)
    gold = {t: gold_batch(t, histories[s], month) for t, s in (
        ("monthly_customers", "customers"), ("monthly_accounts", "accounts"),
        ("monthly_cust_acct", "cust_acct"), ("monthly_transactions", "transactions"))}
    return report_for(gold)
