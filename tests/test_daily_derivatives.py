"""Daily-apply derivatives against a plain Python walk through the snapshot dates."""

import datetime as dt

import duckdb
from pyspark.sql import functions as F
from ledgerloom.plans import daily_jobs
from ledgerloom.schemas import OPEN_DATE


def walk(rows):
    """Apply snapshots date by date; return (changes, per-date counts, final history)."""
    history = []  # [key, values, from, to, flag]
    changes, counts = set(), {}
    for d in sorted({r[0] for r in rows}):
        day = [r for r in rows if r[0] == d]
        by_key, null_rows = {}, 0
        for _, k, vals in day:
            if k is None:
                null_rows += 1
            else:
                by_key.setdefault(k, []).append(vals)
        clean = {k: v[0] for k, v in by_key.items() if len(set(v)) == 1}
        bad = {k for k, v in by_key.items() if len(set(v)) > 1}
        quarantined = null_rows + sum(len(by_key[k]) for k in bad)
        open_rows = {h[0]: h for h in history if h[3] == OPEN_DATE}
        tally = {"new": 0, "changed": 0, "missing": 0, "unchanged": 0}
        for k, h in open_rows.items():
            if k in bad:
                continue
            if k not in clean:
                h[3], h[4] = d - dt.timedelta(days=1), 1
                changes.add((d, k, "missing"))
                tally["missing"] += 1
            elif clean[k] != h[1]:
                h[3], h[4] = d - dt.timedelta(days=1), 0
                changes.add((d, k, "changed"))
                tally["changed"] += 1
            else:
                changes.add((d, k, "unchanged"))
                tally["unchanged"] += 1
        for k, vals in clean.items():
            if k not in open_rows:
                changes.add((d, k, "new"))
                tally["new"] += 1
            if k not in open_rows or open_rows[k][3] != OPEN_DATE:
                history.append([k, vals, d, OPEN_DATE, 0])
        counts[d] = (tally["new"], tally["changed"], tally["missing"], tally["unchanged"], quarantined, len(history))
    return changes, counts, history


def _snapshot_rows(data, table, key, cols):
    sql = f"SELECT record_date, {key}, {', '.join(cols)} FROM read_parquet('{data}/{table}.parquet')"
    return [(r[0], r[1], tuple(r[2:])) for r in duckdb.sql(sql).fetchall()]


def test_changes_and_counts_match_walk(spark, odd):
    rows = _snapshot_rows(odd, "customer_snapshots", "cust_id", ["cust_no", "cust_name", "cust_join_date"])
    changes, counts, _ = walk(rows)
    got = {(r.record_date, r.cust_id, r.change_type) for r in daily_jobs.customer_snapshot_changes(spark, odd).collect()}
    assert got == changes
    got_counts = {r.record_date: tuple(r)[1:] for r in daily_jobs.daily_change_counts(spark, odd).collect()}
    assert got_counts == counts


def test_month_end_accounts_from_daily_history_match_walk(spark, odd):
    cols = ["acct_no", "product", "sub_product", "is_actv", "retail_acct", "holding_type", "acct_open_date"]
    _, _, history = walk(_snapshot_rows(odd, "account_snapshots", "acct_id", cols))
    month = dt.date(2026, 12, 1)
    eom = dt.date(2026, 12, 31)
    expected = sorted(((h[0],) + h[1] for h in history if h[4] == 0 and h[2] <= eom < h[3]), key=repr)
    got = daily_jobs.monthly_accounts_from_daily_history(spark, odd, month).collect()
    assert all(r.snp_dt_mth_prtn == month for r in got)
    assert sorted(((r.acct_id, r.acct_no, r.product, r.sub_product, r.is_actv, r.retail_acct, r.holding_type,
                   r.acct_open_date) for r in got), key=repr) == expected


def test_report_from_daily_history_matches_stepwise_histories(spark, odd):
    from ledgerloom.plans.runs import run_store
    from ledgerloom.plans.warehouse import backfill, gold_batch, report_for
    from ledgerloom.schemas import SNAPSHOT_FEEDS, TRANSACTIONS
    from ledgerloom.sources.feeds import load

    month = dt.date(2026, 12, 1)
    got = daily_jobs.customer_report_from_daily_history(spark, odd, month)
    store = run_store(spark)
    hist = {spec.name: daily_jobs.apply_snapshots(store, spec.history, spec, load(spark, odd, table), method="stepwise")
            for table, spec in SNAPSHOT_FEEDS.items()}
    hist["transactions"] = backfill(load(spark, odd, "transactions"), TRANSACTIONS)
    gold = {t: gold_batch(t, hist[s], month) for t, s in (
        ("monthly_customers", "customers"), ("monthly_accounts", "accounts"),
        ("monthly_cust_acct", "cust_acct"), ("monthly_transactions", "transactions"))}
    expected = report_for(gold)
    assert got.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
