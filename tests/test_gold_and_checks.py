import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.history import month_end_snapshot, month_end_snapshots
from ledgerloom.operators.quality import interval_problems
from ledgerloom.plans.runs import load_feeds, run_store
from ledgerloom.plans.warehouse import (
    Histories, backfill, gold_month, load_gold_month, report_for,
)
from ledgerloom.schemas import ACCOUNTS, CUSTOMERS, FEEDS, OPEN_DATE
from ledgerloom.sources.feeds import load, register_sources, validate_feeds



def D(m, d):
    return dt.date(2024, m, d)


def golden_feeds(spark):
    # Made-up feeds: five customers, six accounts, seven transactions in early 2024.
    customers = [("C1", "N1", "Ann", D(1, 1), D(1, 1)), ("C1", "N1", "Ann Lee", D(1, 20), D(1, 1)),
                 ("C2", "N2", "Bo", D(1, 1), D(1, 1)), ("C2", "N2", "Bo Kim", D(2, 1), D(1, 1)),
                 ("C3", "N3", "Cy", D(1, 1), D(1, 1)), ("C3", "N3", "Cy", D(1, 10), D(1, 1)),
                 ("C4", "N4", "Di", D(1, 1), D(1, 1)), ("C5", "N5", "Eve", D(1, 1), D(1, 1))]
    accounts = [(f"A{i}", D(1, 1), D(1, 1), f"AN{i}", "Savings", "Basic",
                 "N" if i == 3 else "Y", "N" if i == 4 else "Y", "Single") for i in range(1, 7)]
    links = [(D(1, 1), a, c) for c, a in [("C1", "A1"), ("C1", "A2"), ("C3", "A2"), ("C2", "A6"), ("C4", "A3"),
                                          ("C4", "A4"), ("C5", "A5")]]
    txns = [(D(1, 5), "T1", "A1", "Debit", 10.0, D(1, 5)), (D(1, 6), "T2", "A1", "Credit", 100.0, D(1, 6)),
            (D(1, 7), "T3", "A2", "Debit", 20.0, D(1, 7)), (D(1, 9), "T3", "A2", "Debit", 25.0, D(1, 7)),
            (D(2, 2), "T4", "A1", "Debit", 7.0, D(2, 2)), (D(1, 8), "T5", "A3", "Debit", 50.0, D(1, 8)),
            (D(1, 9), "T6", "A6", "Credit", 30.0, D(1, 9)), (D(1, 10), "T7", "A1", "Fee", 1.0, D(1, 10))]
    folder = tempfile.mkdtemp(prefix="golden-feeds-")
    for name, rows in {"customers": customers, "accounts": accounts, "cust_acct": links, "transactions": txns}.items():
        spark.createDataFrame(rows, FEEDS[name].schema).write.parquet(f"{folder}/{name}.parquet")
    return load_feeds(spark, folder)


def _report(spark, **options):
    got = report_for(gold_month(Histories(golden_feeds(spark)), D(1, 1), **options)).collect()
    return {(r.cust_id, r.cust_name): (r.total_active_accounts, r.debit_trans_count, r.debit_amount,
                                       r.credit_trans_count, r.credit_amount) for r in got}


def test_golden_report_default(spark):
    assert _report(spark) == {("C1", "Ann Lee"): (2, 3, 55.0, 1, 100.0), ("C3", "Cy"): (1, 2, 45.0, 0, 0.0),
                              ("C5", "Eve"): (1, 0, 0.0, 0, 0.0)}


def test_golden_report_corrected(spark):
    assert _report(spark, inclusive_end=True, current_only=True) == {
        ("C1", "Ann Lee"): (2, 2, 35.0, 1, 100.0), ("C2", "Bo"): (1, 0, 0.0, 1, 30.0),
        ("C3", "Cy"): (1, 1, 25.0, 0, 0.0), ("C5", "Eve"): (1, 0, 0.0, 0, 0.0)}


def test_golden_backfill_intervals(spark):
    hist = backfill(golden_feeds(spark)["customers"], CUSTOMERS)
    got = sorted((r.cust_id, r.valid_from, r.valid_to) for r in hist.collect())
    assert got[:6] == [("C1", D(1, 1), D(1, 19)), ("C1", D(1, 20), OPEN_DATE), ("C2", D(1, 1), D(1, 31)),
                       ("C2", D(2, 1), OPEN_DATE), ("C3", D(1, 1), D(1, 9)), ("C3", D(1, 10), OPEN_DATE)]


def test_all_month_snapshots_equal_single_months(spark, odd):
    hist = backfill(load(spark, odd, "accounts"), ACCOUNTS)
    months = [dt.date(2025, m, 1) for m in (1, 6, 12)] + [dt.date(2026, 12, 1)]
    many = month_end_snapshots(hist, months[0], months[-1], ACCOUNTS.gold_columns).drop("last_updated_at")
    for m in months:
        one = month_end_snapshot(hist, m, ACCOUNTS.gold_columns).drop("last_updated_at")
        part = many.filter(F.col("snp_dt_mth_prtn") == F.lit(m))
        assert one.exceptAll(part).count() == 0 and part.exceptAll(one).count() == 0


def test_keyed_delete_insert_keeps_other_months_and_departed_keys(spark, odd):
    store = run_store(spark)
    hist = backfill(load(spark, odd, "customers"), CUSTOMERS)
    jan, feb = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    batch = month_end_snapshot(hist, jan, CUSTOMERS.gold_columns)
    load_gold_month(store, "monthly_customers", batch, jan)
    load_gold_month(store, "monthly_customers", month_end_snapshot(hist, feb, CUSTOMERS.gold_columns), feb)
    before = store.read("monthly_customers").filter(F.col("snp_dt_mth_prtn") == F.lit(feb)).drop("last_updated_at")
    smaller = batch.filter(F.col("cust_id") < "C00000005")
    load_gold_month(store, "monthly_customers", smaller, jan)
    table = store.read("monthly_customers").drop("last_updated_at")
    after_feb = table.filter(F.col("snp_dt_mth_prtn") == F.lit(feb))
    assert before.exceptAll(after_feb).count() == 0 and after_feb.exceptAll(before).count() == 0
    jan_rows = table.filter(F.col("snp_dt_mth_prtn") == F.lit(jan))
    expected = batch.drop("last_updated_at")
    # Keys that left the smaller batch stay and keys in it are replaced.
    assert jan_rows.exceptAll(expected).count() == 0 and expected.exceptAll(jan_rows).count() == 0


def test_failed_write_leaves_previous_version_readable(spark, odd):
    store = run_store(spark)
    hist = backfill(load(spark, odd, "customers"), CUSTOMERS)
    store.replace("dim_customers", hist)
    good = store.read("dim_customers").count()
    broken = hist.withColumn("cust_no", F.col("cust_no").cast("int"))  # fails at run time under ANSI
    with pytest.raises(Exception):
        store.replace("dim_customers", broken)
    assert store.read("dim_customers").count() == good


def test_interval_problems_against_pairs(spark):
    # Made-up history with every kind of problem.
    rows = [("K1", D(1, 1), OPEN_DATE), ("K1", D(2, 1), OPEN_DATE), ("K1", D(1, 15), D(3, 1)),
            ("K2", D(1, 5), D(1, 4)), ("K2", D(1, 1), D(1, 10)), ("K2", D(1, 10), D(1, 20)),
            ("K2", D(1, 10), D(1, 12)), (None, D(1, 1), D(1, 31)), (None, D(1, 31), OPEN_DATE)]
    hist = spark.createDataFrame(rows, "cust_id string, valid_from date, valid_to date")
    got = {(r.cust_id, r.problem): r.violations for r in interval_problems(hist, ["cust_id"]).collect()}
    assert got == {("K1", "multiple_open"): 2, ("K1", "overlap"): 3, ("K2", "empty_interval"): 1,
                   ("K2", "overlap"): 3, (None, "overlap"): 1}


def test_schema_validation_and_registration(spark, tmp_path, sf0001):
    # Made-up landed folder: customers with a mistyped and an extra column, accounts missing one.
    good = load(spark, sf0001, "cust_acct")
    cust = load(spark, sf0001, "customers").withColumn("cust_no", F.lit(1)).withColumn("extra", F.lit("x"))
    accts = load(spark, sf0001, "accounts").drop("sub_product")
    paths = {"customers": str(tmp_path / "customers.parquet"), "accounts": str(tmp_path / "accounts.parquet"),
             "cust_acct": str(tmp_path / "cust_acct.parquet")}
    cust.write.parquet(paths["customers"])
    accts.write.parquet(paths["accounts"])
    good.write.parquet(paths["cust_acct"])
    got = {r.table_name: tuple(r)[1:] for r in validate_feeds(spark, paths).collect()}
    assert got["customers"] == (0, 1, 1, cust.count(), False)
    assert got["accounts"] == (1, 0, 0, accts.count(), False)
    assert got["cust_acct"] == (0, 0, 0, good.count(), True)
    with pytest.raises(ValueError):
        register_sources(spark, paths)
    with pytest.raises(ValueError):
        register_sources(spark, paths, only=["accounts", "cust_acct"])
    assert spark.table("cust_acct").count() == good.count()
    again = register_sources(spark, {"cust_acct": paths["cust_acct"]}).collect()
    assert again[0].row_count == good.count() and os.path.exists(paths["cust_acct"])


def test_orphans_are_found_without_sorting_or_joining_the_ids(spark):
    from ledgerloom.operators.quality import orphan_values

    refs = spark.createDataFrame([("a",), ("b",), ("b",), ("B",), (None,)], "acct_id string")
    known = spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "id string")
    found = orphan_values(refs, "acct_id", known, "id")
    assert sorted(map(tuple, found.collect())) == [("B", 1), ("b", 2)]
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
