"""The monthly job as it runs in production: month after month, each on the tables of those before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import add_months, month_end, months_of, require_month
from ledgerloom.plans.late_rows import catch_up
from ledgerloom.plans.reports import load_gold_months, monthly_totals
from ledgerloom.plans.runs import load_feeds, run_store
from ledgerloom.plans.warehouse import GOLD_SOURCES, MONTH, backfill, gold_batch, load_gold_month, publish_report
from ledgerloom.schemas import FEEDS, TRANSACTIONS
from ledgerloom.sources.store import TableStore, part_name

#: One row per finished month.
RUNS = "monthly_runs"


def _run(store: TableStore, feeds: dict[str, DataFrame], first: dt.date, month: dt.date) -> None:
    """Run one month over what has landed by its last day.

    Every step can be repeated: landed rows join the histories once, and gold
    rows replace those of the same key.
    """
    landed = {name: feed.filter(F.col("record_date") <= F.lit(month_end(month))) for name, feed in feeds.items()}
    for name, spec in FEEDS.items():
        if store.exists(spec.history):
            catch_up(store, spec, landed[name])
        else:
            store.replace(spec.history, backfill(landed[name], spec))
    for table, spec in GOLD_SOURCES.items():
        load_gold_month(store, table, gold_batch(table, store.read(spec.history), month), month, refuse_repeats=True)
    if month > first:
        # Rows that landed this month and are dated in an earlier one change that month's totals.
        dated = F.trunc("tran_date", "month")
        history = store.read(TRANSACTIONS.history).withColumn(MONTH, dated)
        late = history.filter(F.col("record_date").between(F.lit(month), F.lit(month_end(month)))
                              & (dated >= F.lit(first)) & (dated < F.lit(month)))
        # At most one row per month of the run.
        reached = [r[0] for r in late.select(MONTH).distinct().collect()]
        if reached:
            load_gold_months(store, "monthly_transactions", monthly_totals(history.filter(F.col(MONTH).isin(reached))), reached)
    store.replace(RUNS, store.spark.createDataFrame([(month,)], f"{MONTH} date"), part_name(MONTH, month), applied_through=month)


def monthly_cycle(spark: SparkSession, data_dir: str, first_month=None, last_month=None,
                  store: TableStore | None = None) -> DataFrame:
    """Run every month from ``first_month`` to ``last_month`` in order; return their customer report.

    By default these are the three months up to last month.  A month's customers,
    links and accounts are those known at its own end; its amounts hold all that
    has landed by the end of the last month.  A stopped run goes on with the
    month that it had not finished.
    """
    store = store or run_store(spark)
    last = require_month(last_month)
    first = require_month(first_month) if first_month else add_months(last, -2)
    feeds = load_feeds(spark, data_dir)
    finished = store.applied_through(RUNS)
    for month in months_of(first, last):
        if finished is None or month > finished:
            _run(store, feeds, first, month)
    return publish_report(spark, store).filter(F.col(MONTH).between(F.lit(first), F.lit(last)))
