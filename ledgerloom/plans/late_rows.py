"""Rows that land after a load: catching up histories, restating months, comparing loads.

``cutoff`` splits each change-log feed by ``record_date``: rows before it were
there at the first load, the others landed later.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import add_months, month_end, month_start, require_month
from ledgerloom.operators.history import missing_rows, null_safe_join, scd2_splice
from ledgerloom.operators.sketches import possible_matches
from ledgerloom.plans.daily_jobs import OPEN_PART, STATE
from ledgerloom.plans.reports import load_all_gold, load_gold_months, monthly_totals
from ledgerloom.plans.runs import load_feeds, run_store, written_once
from ledgerloom.plans.warehouse import (
    GOLD_KEYS, MONTH, Histories, backfill, gold_month, report_for,
)
from ledgerloom.schemas import FEEDS, OPEN_DATE, FeedSpec
from ledgerloom.sources import catalog
from ledgerloom.sources.store import TableStore, part_name

VERSION_CHANGES = "table_name string, key1 string, key2 string, change string, valid_from date, valid_to date, old_valid_to date"

RESTATED = (f"{MONTH} date, cust_id string, cust_name string, cust_no string, total_active_accounts long, "
            "debit_trans_count long, debit_amount double, credit_trans_count long, credit_amount double, "
            "debit_amount_before double, credit_amount_before double")


def _before(feeds: dict[str, DataFrame], cutoff: dt.date) -> dict[str, DataFrame]:
    return {name: feed.filter(F.col("record_date") < F.lit(cutoff)) for name, feed in feeds.items()}


def _key_columns(keys) -> list[F.Column]:
    """Business keys as ``key1`` and ``key2``."""
    second = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
    return [F.col(keys[0]).alias("key1"), second.alias("key2")]


def catch_up(store: TableStore, spec: FeedSpec, feed: DataFrame) -> DataFrame | None:
    """Splice the feed rows that the stored history lacks into it; return the versions added or shortened.

    Rows may be of any date and land in any order: each takes its place among
    its key's versions, and only the neighbours' intervals change.  Open
    versions are kept apart from closed ones, so a load rewrites the open set and
    the parts with a version that changes, and adds one part of closed
    versions, all committed together.  A history written whole is split so by
    its first load.  Landing rows again adds nothing.  None when nothing is new.
    """
    table = spec.history
    parts = store.current_paths(table)
    stored = store.read(table)
    if OPEN_PART not in parts:
        is_open = F.col("valid_to") == F.lit(OPEN_DATE)
        stored = stored.withColumn(STATE, F.when(is_open, "open").otherwise("closed-0"))
    landed = written_once(missing_rows(feed.select(*spec.columns), stored))
    if landed.isEmpty():
        return None
    # Only versions of landed keys can change: the others take part in no join and are written back as they are.
    flagged = possible_matches(stored, landed, spec.keys, "__near")
    near, far = written_once(flagged.filter("__near").drop("__near")), flagged.filter("NOT __near").drop("__near")
    added, shortened = (written_once(df) for df in scd2_splice(near, landed, spec.keys, spec.tracked))

    version = [*spec.keys, "valid_from"]
    holding = F.col("valid_to") >= F.col("valid_from")
    changed = written_once(null_safe_join(near.filter(holding), shortened.select(*version, F.col("valid_to").alias("__end")),
                                          version, "inner"))
    # At most one row per part of the table.
    touched = sorted({"open", *(r[0] for r in changed.select(STATE).distinct().collect())})
    rewritten = F.col(STATE).isin(touched) if OPEN_PART in parts else F.lit(True)
    kept = near.filter(rewritten)
    unchanged = null_safe_join(kept.filter(holding), shortened.select(*version), version, "left_anti") \
        .unionByName(kept.filter(~holding)).unionByName(far.filter(rewritten & (F.col(STATE) != "open")))
    ended = changed.withColumns({"valid_to": F.col("__end"), "updated_at": F.current_timestamp()}).drop("__end")
    newly_closed = f"closed-{max(1, len(parts))}"
    state = F.when(F.col("valid_to") == F.lit(OPEN_DATE), "open") \
        .when(F.coalesce(F.col(STATE) != "open", F.lit(False)), F.col(STATE)).otherwise(newly_closed)
    content = unchanged.unionByName(ended).unionByName(added, allowMissingColumns=True).withColumn(STATE, state)
    last = max(filter(None, [store.applied_through(table), landed.agg(F.max("record_date")).first()[0]]))
    store.commit_partitioned(table, content, STATE, applied_through=last,
                             required=[s for s in touched if OPEN_PART in parts or s == "open"],
                             retired=[] if OPEN_PART in parts else [""], carried={"open": far.filter(F.col(STATE) == "open")})
    catalog.follow(store, table, catalog.SILVER)
    columns = [F.lit(table).alias("table_name"), *_key_columns(spec.keys)]
    return added.select(*columns, F.lit("added").alias("change"), "valid_from", "valid_to",
                        F.lit(None).cast("date").alias("old_valid_to")).unionByName(
        shortened.select(*columns, F.lit("shortened").alias("change"), "valid_from", "valid_to", "old_valid_to"))


def _caught_up(store: TableStore, feeds: dict[str, DataFrame], stored_before: F.Column) -> DataFrame:
    """Bring the four histories up to date with their feeds; histories not stored yet start from ``stored_before``."""
    changes = store.spark.createDataFrame([], VERSION_CHANGES)
    for name, spec in FEEDS.items():
        if not store.exists(spec.history):
            store.replace(spec.history, backfill(feeds[name].filter(stored_before), spec))
        changed = catch_up(store, spec, feeds[name])
        if changed is not None:
            changes = changes.unionByName(changed)
    return changes


def core_history_catch_up(spark: SparkSession, data_dir: str, cutoff: dt.date | None = None,
                          store: TableStore | None = None) -> DataFrame:
    """Bring the four histories up to date with rows landed since the last load; return what changed.

    Histories not stored yet are first rebuilt from the rows before ``cutoff``
    (default: the first day of last month).  Keys without new rows keep their
    versions: a change log says nothing about absent keys.  Each history is
    committed on its own, so a restart continues with those still behind.
    """
    earlier = F.col("record_date") < F.lit(cutoff or require_month(None))
    changes = _caught_up(store or run_store(spark), load_feeds(spark, data_dir), earlier)
    was_open = F.col("old_valid_to") == F.lit(OPEN_DATE)
    return changes.withColumn("change", F.when(was_open, "closed").otherwise(F.col("change"))).drop("old_valid_to")


def history_gap_repair(spark: SparkSession, data_dir: str, first: dt.date | None = None, last: dt.date | None = None,
                       store: TableStore | None = None) -> DataFrame:
    """Repair the four histories after an outage in which the rows dated ``first`` to ``last`` did not land.

    By default the outage is the month before last.  Histories not stored yet
    are first rebuilt from the rows outside it.  The missed rows then take their
    places behind versions that are already stored; returned are the versions
    added and those that now end earlier, with their end before the repair.
    """
    first = first or add_months(require_month(None), -1)
    last = last or month_end(first)
    outside = ~F.col("record_date").between(F.lit(first), F.lit(last))
    return _caught_up(store or run_store(spark), load_feeds(spark, data_dir), outside)


def restate_late_months(spark: SparkSession, data_dir: str, cutoff: dt.date | None = None,
                        store: TableStore | None = None) -> DataFrame:
    """Reload the transaction totals of closed months that late rows reached; report them beside the old amounts.

    Months that ended before ``cutoff`` (default: the first day of last month)
    are closed; gold not stored yet is first loaded for them from the rows
    before ``cutoff``.  Only the totals of months with late rows are written:
    their customers, links and accounts, and all other months, stay as loaded.
    """
    store = store or run_store(spark)
    cutoff = cutoff or require_month(None)
    feeds = load_feeds(spark, data_dir)
    txns = feeds["transactions"]
    if not store.exists("monthly_transactions"):
        first = txns.agg(F.min(F.least("tran_date", "record_date"))).first()[0]
        for name in ("customers", "accounts", "cust_acct"):
            first = min(filter(None, [first, feeds[name].agg(F.min("record_date")).first()[0]]), default=None)
        if first is not None and month_start(first) < month_start(cutoff):
            load_all_gold(store, Histories(_before(feeds, cutoff)), month_start(first),
                          add_months(month_start(cutoff), -1))

    closed = txns.filter(F.col("tran_date") < F.lit(month_start(cutoff))) \
        .withColumn(MONTH, F.trunc("tran_date", "month"))
    # At most one row for each month of the data.
    stale = [r[0] for r in closed.filter(F.col("record_date") >= F.lit(cutoff)).select(MONTH).distinct().collect()]
    parts = [part_name(MONTH, m) for m in stale]
    totals = monthly_totals(closed.filter(F.col(MONTH).isin(stale)))
    earlier = store.read("monthly_transactions", parts=parts)
    if earlier is None:
        earlier = totals.filter(F.lit(False))
    if stale:
        load_gold_months(store, "monthly_transactions", totals, stale)
    gold = {table: store.read(table, parts=parts) for table in GOLD_KEYS}
    if any(rows is None for rows in gold.values()):  # no closed month has both customers and late rows
        return spark.createDataFrame([], RESTATED)
    group = [MONTH, "cust_id", "cust_name", "cust_no"]
    before = report_for(gold | {"monthly_transactions": earlier}).select(
        *group, F.col("debit_amount").alias("debit_amount_before"), F.col("credit_amount").alias("credit_amount_before"))
    return null_safe_join(report_for(gold), before, group, "inner")


def gold_differences(table: str, first: DataFrame, second: DataFrame) -> DataFrame:
    """Keys of one gold table that differ between two loads: added, removed or changed.

    NULL equals NULL, amounts may differ by 0.005, and the load time is left
    out.  One aggregation on the key compares both loads.
    """
    keys = GOLD_KEYS[table]
    values = [c for c in first.columns if c not in (MONTH, "last_updated_at", *keys)]
    row = F.struct(F.lit(1).alias("found"), *values)
    both = first.select(MONTH, *keys, row.alias("a")).unionByName(
        second.select(MONTH, *keys, row.alias("b")), allowMissingColumns=True)
    pairs = both.groupBy(MONTH, *keys).agg(F.max("a").alias("a"), F.max("b").alias("b"))

    def same(column: str) -> F.Column:
        a, b = F.col(f"a.{column}"), F.col(f"b.{column}")
        close = F.coalesce(F.abs(a - b) <= 0.005, F.lit(False)) if column == "total_amount" else F.lit(False)
        return a.eqNullSafe(b) | close

    equal = reduce(lambda x, y: x & y, map(same, values), F.lit(True))
    change = F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed").when(~equal, "changed")
    return pairs.withColumn("change", change).filter("change IS NOT NULL") \
        .select(MONTH, F.lit(table).alias("table_name"), *_key_columns(keys), "change")


def gold_month_diff(spark: SparkSession, data_dir: str, month=None, cutoff: dt.date | None = None) -> DataFrame:
    """What a reload of month M changes: its load from the rows before ``cutoff`` against one from all rows.

    ``cutoff`` is by default the day after the month, when it is first loaded.
    """
    month = require_month(month)
    feeds = load_feeds(spark, data_dir)
    first = gold_month(Histories(_before(feeds, cutoff or add_months(month, 1))), month)
    second = gold_month(Histories(feeds), month)
    return reduce(DataFrame.unionByName, [gold_differences(t, first[t], second[t]) for t in GOLD_KEYS])
