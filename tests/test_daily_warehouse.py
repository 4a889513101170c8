"""The warehouse in daily mode, reports over snapshot histories, and lasting catalog names."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import daily_jobs, daily_warehouse
from ledgerloom.plans.runs import run_store
from ledgerloom.plans.warehouse import MONTH
from ledgerloom.schemas import ACCOUNTS
from ledgerloom.sources.feeds import load
from tests.test_late_rows import same_rows

DECEMBER = dt.date(2026, 12, 1)


def test_single_day_lists_what_it_changed(spark, odd):
    store = run_store(spark)
    days = [dt.date(2026, 12, 2), dt.date(2026, 12, 16)]
    daily_warehouse.scd2_single_day_apply(spark, odd, days[0], store)
    before = store.read("dim_customers_daily")
    touched = daily_warehouse.scd2_single_day_apply(spark, odd, days[1], store)
    after = store.read("dim_customers_daily")
    columns = ["cust_id", "valid_from", "valid_to", "delete_flag"]
    assert same_rows(touched.select(*columns), after.select(*columns).exceptAll(before.select(*columns)))
    assert touched.filter("action = 'opened'").count() == after.count() - before.count()
    assert daily_warehouse.scd2_single_day_apply(spark, odd, days[1], store).isEmpty()
    with pytest.raises(ValueError):
        daily_warehouse.scd2_single_day_apply(spark, odd, days[0], store)


def test_later_dates_do_not_change_a_month_end(spark, odd):
    month = dt.date(2026, 9, 1)
    got = daily_warehouse.month_end_keep_later_deletes(spark, odd, month)
    until = load(spark, odd, "account_month_ends").filter("record_date <= '2026-09-30'")
    history = daily_jobs.apply_snapshots(run_store(spark), "accounts", ACCOUNTS, until)
    expected = history.filter("valid_to = '9999-12-31'").select(F.lit(month).alias(MONTH), *ACCOUNTS.gold_columns)
    assert got.count() > 0 and same_rows(got, expected)


def test_churn_matches_a_plain_walk(spark, sf001):
    store = run_store(spark)
    got = {(r[MONTH], r["cust_id"]): (r["closed_accounts"], r["deactivated_accounts"], r["last_tran_date"])
           for r in daily_warehouse.customer_churn_monthly(spark, sf001, store).collect()}
    accounts = store.read("dim_accounts_daily").collect()
    links = store.read("bridge_cust_acct_daily").collect()
    tran_dates = defaultdict(list)
    for r in load(spark, sf001, "transactions").filter("tran_date IS NOT NULL").collect():
        tran_dates[r["acct_id"]].append(r["tran_date"])

    def state(day):
        flags = {r["acct_id"]: r["is_actv"] for r in accounts if r["valid_from"] <= day <= r["valid_to"]}
        held = defaultdict(set)
        for r in links:
            if r["valid_from"] <= day <= r["valid_to"] and flags.get(r["acct_id"]) == "Y":
                held[r["cust_id"]].add(r["acct_id"])
        return flags, held

    expected = {}
    for month, eom in [(dt.date(2026, 9, 1), dt.date(2026, 9, 30)), (dt.date(2026, 10, 1), dt.date(2026, 10, 31))]:
        (_, before), (flags, now) = state(month - dt.timedelta(1)), state(eom)
        for customer, held in before.items():
            closed = sum(a not in flags for a in held)
            off = sum(a in flags and flags[a] != "Y" for a in held)
            if customer not in now and closed + off:
                last = max((d for a in held for d in tran_dates[a] if d <= eom), default=None)
                expected[month, customer] = (closed, off, last)
    assert got == expected and expected


def test_daily_run_is_repeatable_and_keeps_all_histories(spark, sf0001):
    store = run_store(spark)
    first = daily_warehouse.run_daily(spark, sf0001, DECEMBER, store).collect()
    histories = {t: store.current_paths(f"{t}_daily") for t in ("dim_customers", "fact_transactions")}
    again = daily_warehouse.run_daily(spark, sf0001, DECEMBER, store).collect()
    key = lambda r: tuple(str(v) for v in r[:5])
    assert sorted(map(key, first)) == sorted(map(key, again)) and first
    assert histories == {t: store.current_paths(f"{t}_daily") for t in histories}
    assert same_rows(store.read("dim_customers_daily"), daily_jobs.dim_customers_daily_apply(spark, sf0001), ["updated_at"])
