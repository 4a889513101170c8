"""Rows landing after a load: caught-up histories, restated months, load differences."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import late_rows
from ledgerloom.plans.runs import load_feeds, run_store
from ledgerloom.plans.warehouse import MONTH, Histories, monthly_transactions
from ledgerloom.schemas import FEEDS, OPEN_DATE

CUTOFF = dt.date(2026, 7, 15)


def same_rows(a, b, ignore=()):
    columns = [c for c in b.columns if c not in ignore]
    a, b = a.select(*columns), b.select(*columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_caught_up_histories_equal_a_rebuild(spark, odd):
    store = run_store(spark)
    changes = late_rows.core_history_catch_up(spark, odd, CUTOFF, store)
    feeds = load_feeds(spark, odd)
    for name, spec in FEEDS.items():
        rebuilt = Histories(feeds)[name]
        assert same_rows(store.read(spec.history), rebuilt, ["updated_at"])
        mine = changes.filter(F.col("table_name") == spec.history)
        assert mine.filter("change = 'added'").count() == feeds[name].filter(F.col("record_date") >= F.lit(CUTOFF)).count()
        early = Histories({name: feeds[name].filter(F.col("record_date") < F.lit(CUTOFF))})[name]
        ended = early.filter(F.col("valid_to") == F.lit(OPEN_DATE)).count() - store.read(spec.history).filter(
            (F.col("valid_to") == F.lit(OPEN_DATE)) & (F.col("valid_from") < F.lit(CUTOFF))).count()
        assert mine.filter("change = 'closed'").count() == ended
    assert late_rows.core_history_catch_up(spark, odd, CUTOFF, store).isEmpty()


def test_restating_reloads_only_months_with_late_rows(spark, sf0001):
    store = run_store(spark)
    cutoff = dt.date(2026, 8, 1)
    report = late_rows.restate_late_months(spark, sf0001, cutoff, store)
    feeds = load_feeds(spark, sf0001)
    late = feeds["transactions"].filter((F.col("record_date") >= F.lit(cutoff)) & (F.col("tran_date") < F.lit(cutoff)))
    stale = {r[0] for r in late.select(F.trunc("tran_date", "month")).distinct().collect()}
    assert {r[0] for r in report.select(MONTH).distinct().collect()} == stale
    stored = store.read("monthly_transactions")
    for month in sorted(stale)[-1:] + [dt.date(2025, 2, 1)]:
        rows = feeds["transactions"].withColumn("delete_flag", F.lit(0))
        if month not in stale:
            rows = rows.filter(F.col("record_date") < F.lit(cutoff))
        expected = monthly_transactions(rows, month).withColumn("total_amount", F.round("total_amount", 3))
        got = stored.filter(F.col(MONTH) == F.lit(month)).withColumn("total_amount", F.round("total_amount", 3))
        assert same_rows(got, expected, ["last_updated_at"])
    assert not report.filter("debit_amount <> debit_amount_before OR credit_amount <> credit_amount_before").isEmpty()
    paths = store.current_paths("monthly_customers")
    late_rows.restate_late_months(spark, sf0001, cutoff, store)
    assert store.current_paths("monthly_customers") == paths


def test_equal_loads_do_not_differ(spark, odd):
    assert late_rows.gold_month_diff(spark, odd, dt.date(2026, 6, 1), dt.date(2100, 1, 1)).isEmpty()


@pytest.mark.parametrize("first, second, change", [
    ([], [("A", None, 1, 2.0)], "added"),
    ([(None, "Debit", 1, 2.0)], [], "removed"),
    ([(None, "Debit", 1, 2.0)], [(None, "Debit", 2, 2.0)], "changed"),
    ([("A", "Debit", 1, None)], [("A", "Debit", 1, 0.001)], "changed"),
    ([("A", "Debit", 1, 2.0)], [("A", "Debit", 1, 2.004)], None),
])
def test_differences_of_one_key(spark, first, second, change):
    schema = "acct_id string, tran_type string, total_trans_count long, total_amount double"
    loads = [spark.createDataFrame(rows, schema).select(F.lit(dt.date(2026, 1, 1)).alias(MONTH), "*",
                                                        F.current_timestamp().alias("last_updated_at"))
             for rows in (first, second)]
    found = late_rows.gold_differences("monthly_transactions", *loads).collect()
    assert [r["change"] for r in found] == ([change] if change else [])


def test_rows_of_any_date_in_any_order_give_the_rebuilt_histories(spark, odd):
    """The outage's rows land in two parts, the later days first; a second landing changes nothing."""
    store, feeds = run_store(spark), load_feeds(spark, odd)
    first, middle, last = dt.date(2026, 3, 1), dt.date(2026, 4, 10), dt.date(2026, 5, 31)
    missed = F.col("record_date").between(F.lit(first), F.lit(last))
    for name, spec in FEEDS.items():
        store.replace(spec.history, Histories({name: feeds[name].filter(~missed)})[name])
        stored = store.read(spec.history)
        assert late_rows.catch_up(store, spec, feeds[name].filter(~missed)) is None
        # Some rows of the first missed day come with the later days, the others find the day there.
        part = feeds[name].filter(~missed | (F.col("record_date") > F.lit(middle))
                                  | ((F.col("record_date") == F.lit(first)) & (F.hash(*spec.columns) % 2 == 0)))
        late_rows.catch_up(store, spec, part)
        late_rows.catch_up(store, spec, feeds[name])
        assert same_rows(store.read(spec.history), Histories(feeds)[name], ["updated_at"])
        assert late_rows.catch_up(store, spec, feeds[name]) is None
        assert stored.count() + feeds[name].filter(missed).count() == store.read(spec.history).count()


def test_gap_repair_reports_each_added_and_shortened_version(spark, odd):
    store, feeds = run_store(spark), load_feeds(spark, odd)
    first, last = dt.date(2026, 2, 1), dt.date(2026, 6, 30)
    changes = late_rows.history_gap_repair(spark, odd, first, last, store)
    missed = F.col("record_date").between(F.lit(first), F.lit(last))
    for name, spec in FEEDS.items():
        rebuilt, mine = Histories(feeds)[name], changes.filter(F.col("table_name") == spec.history)
        assert same_rows(store.read(spec.history), rebuilt, ["updated_at"])
        key = F.struct(*spec.keys).cast("string").alias("key")
        ends = [h.filter(~missed).groupBy(key, "valid_from").agg(F.sort_array(F.collect_list("valid_to")).alias("ends"))
                for h in (Histories({name: feeds[name].filter(~missed)})[name], rebuilt)]
        moved = ends[0].join(ends[1].withColumnRenamed("ends", "after"), ["key", "valid_from"]).filter("ends <> after")
        assert mine.filter("change = 'shortened'").count() == moved.count()
        assert mine.filter("change = 'added' and old_valid_to is null").count() == feeds[name].filter(missed).count()
        assert mine.filter("change = 'shortened' and valid_to >= old_valid_to").isEmpty()
    assert late_rows.history_gap_repair(spark, odd, first, last, store).isEmpty()
