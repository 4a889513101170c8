import math
import shutil

from pyspark.sql import functions as F
from ledgerloom.plans import retention
from ledgerloom.plans import transaction_reports as tr
from ledgerloom.plans.runs import run_store
from ledgerloom.sources.feeds import load


def _rows(spark, data):
    return load(spark, data, "transactions").filter(F.col("acct_id").isNotNull() & F.col("tran_date").isNotNull()) \
        .withColumn("month", F.trunc("tran_date", "month"))


def test_approx_distinct_within_bound(spark, sf001):
    got = {r.month: (r.exact_rows, r.approx_accounts) for r in tr.approx_distinct_active_accounts(spark, sf001).collect()}
    exact = _rows(spark, sf001).groupBy("month").agg(F.count(F.lit(1)).alias("n"),
                                                     F.count_distinct("acct_id").alias("d")).collect()
    assert len(got) == len(exact)
    for r in exact:
        n, approx = got[r.month]
        assert n == r.n
        assert abs(approx - r.d) <= (3 if r.d < 60 else 0.05 * r.d)


def test_quantiles_within_rank_bound(spark, sf001):
    got = tr.approx_amount_quantiles(spark, sf001).collect()
    base = load(spark, sf001, "transactions").filter(
        F.col("amount").isNotNull() & F.col("tran_date").isNotNull() & F.col("tran_type").isin("Debit", "Credit"))
    values = {}
    for r in base.select(F.trunc("tran_date", "month").alias("m"), "tran_type", "amount").collect():
        values.setdefault((r.m, r.tran_type), []).append(r.amount)
    for r in got:
        vals = sorted(values[(r.month, r.tran_type)])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, "quantile must be an amount of the group"
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_accounts_complete_and_exact(spark, sf001):
    got = {(r.month, r.acct_id): r.est_rows for r in tr.approx_heavy_accounts(spark, sf001).collect()}
    rows = _rows(spark, sf001)
    totals = {r.month: r.n for r in rows.groupBy("month").agg(F.count(F.lit(1)).alias("n")).collect()}
    per = rows.groupBy("month", "acct_id").agg(F.count(F.lit(1)).alias("c")).collect()
    for r in per:
        n = totals[r.month]
        if r.c >= 0.01 * n:
            assert got.get((r.month, r.acct_id)) is not None
        if (r.month, r.acct_id) in got:
            assert r.c >= 0.009 * n and abs(got[(r.month, r.acct_id)] - r.c) <= 0.001 * n


def test_sample_is_reproducible_and_within_bounds(spark, sf001):
    a = tr.sampled_transaction_audit(spark, sf001, seed=11)
    b = tr.sampled_transaction_audit(spark, sf001, seed=11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    txns = load(spark, sf001, "transactions")
    month = F.trunc("tran_date", "month")
    n = {r.m: r.c for r in txns.groupBy(month.alias("m")).count().withColumnRenamed("count", "c").collect()}
    k = {r.m: r.c for r in a.groupBy(month.alias("m")).count().withColumnRenamed("count", "c").collect()}
    for m, total in n.items():
        expected = 0.01 * total
        assert abs(k.get(m, 0) - expected) <= 4 * math.sqrt(expected) + 2


def test_sample_keeps_its_bounds_on_a_partitioned_feed_and_moves_with_it(spark, sf001, tmp_path):
    """Files of different dates share a name, and so do the folders of a copy."""
    feed = load(spark, sf001, "transactions").withColumn("day", F.col("record_date"))
    folder = str(tmp_path / "first" / "transactions.parquet")
    feed.repartition("day").sortWithinPartitions("day").write.partitionBy("day").parquet(folder)
    for path in (tmp_path / "first").rglob("part-*.parquet"):
        path.rename(path.with_name("part-0.parquet"))
    shutil.copytree(folder, tmp_path / "second" / "transactions.parquet", ignore=shutil.ignore_patterns("*.crc"))
    for crc in (tmp_path / "first").rglob("*.crc"):
        crc.unlink()
    month = F.trunc("tran_date", "month").alias("m")
    totals = {r.m: r["count"] for r in feed.groupBy(month).count().collect()}
    for seed in range(10):
        sample = tr.sampled_transaction_audit(spark, str(tmp_path / "first"), seed=seed)
        kept = {r.m: r["count"] for r in sample.groupBy(month).count().collect()}
        assert all(abs(kept.get(m, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2 for m, n in totals.items())
    copy = tr.sampled_transaction_audit(spark, str(tmp_path / "second"), seed=9)
    assert copy.exceptAll(sample).isEmpty() and sample.exceptAll(copy).isEmpty()


def test_retention_spans_within_bound_from_stored_summaries(spark, sf001):
    store = run_store(spark)
    txns = load(spark, sf001, "transactions")
    last = txns.agg(F.max(F.trunc("tran_date", "month"))).first()[0]
    retention.summarise_months(store, txns.filter(F.col("tran_date") < F.lit(last)))
    earlier = store.current_paths(retention.SUMMARIES)
    got = {(r.from_month, r.to_month): (r.active_accounts, r.kept_accounts)
           for r in retention.account_retention_spans(spark, sf001, store).collect()}
    later = store.current_paths(retention.SUMMARIES)
    assert len(later) == len(earlier) + 1 and earlier.items() <= later.items()

    active = {}
    for r in _rows(spark, sf001).select("month", "acct_id").distinct().collect():
        active.setdefault(r.month, set()).add(r.acct_id)
    months = sorted(active)
    assert set(got) == {(a, b) for a in months for b in months if a < b}
    for (a, b), (span, kept) in got.items():
        exact = len(set().union(*[active[m] for m in months if a <= m <= b]))
        either = len(active[a] | active[b])
        assert abs(span - exact) <= (0.05 * exact if exact >= 60 else 3)
        assert abs(kept - len(active[a] & active[b])) <= (0.05 * either if either >= 60 else 3)
