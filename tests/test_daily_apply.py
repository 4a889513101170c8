import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.history import scd2_apply, empty_history
from ledgerloom.plans import daily_jobs as D
from ledgerloom.plans.runs import run_store
from ledgerloom.schemas import CUSTOMERS, FeedSpec, OPEN_DATE
from ledgerloom.sources.store import TableStore
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType()),
                       T.StructField("record_date", T.DateType())])
SPEC = FeedSpec("kv", SCHEMA, ("k",), ("v",), "kv_hist", "kv_gold")


def day(n):
    return dt.date(2024, 1, n)


def _rows(batch, d):
    return [(k, v, d) for k, v in batch]


def _history_tuples(df):
    return sorted((r.k, r.v, r.valid_from, r.valid_to, r.delete_flag) for r in df.collect())


GOLDEN_EXPECTED = [
    ("K1", "a", day(1), OPEN_DATE, 0),
    ("K2", "a", day(1), day(1), 0),
    ("K2", "b", day(2), OPEN_DATE, 0),
    ("K3", "a", day(1), day(1), 1),
    ("K3", "a", day(4), OPEN_DATE, 0),
    ("K4", "a", day(2), OPEN_DATE, 0),
]


def test_golden_daily_sequence_stepwise(spark):
    runs = [
        (day(1), [("K1", "a"), ("K2", "a"), ("K3", "a")]),
        (day(2), [("K1", "a"), ("K2", "b"), ("K4", "a")]),
        (day(2), [("K1", "a"), ("K2", "b"), ("K4", "a")]),
        (day(2), [("K1", "a"), ("K2", "c"), ("K4", "a")]),
        (day(4), [("K1", "a"), ("K2", "b"), ("K3", "a"), ("K4", "a")]),
    ]
    first = spark.createDataFrame(_rows(runs[0][1], runs[0][0]), SCHEMA)
    hist = empty_history(first)
    sizes = []
    for d, batch in runs:
        df = spark.createDataFrame(_rows(batch, d), SCHEMA)
        hist, _, _ = scd2_apply(hist, df, ["k"], ["v"], d)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
        sizes.append(hist.count())
    assert sizes == [3, 5, 5, 5, 6]
    assert _history_tuples(hist) == GOLDEN_EXPECTED


@pytest.mark.parametrize("job", ["dim_customers_daily_apply", "bridge_cust_acct_daily_apply",
                                 "dim_accounts_daily_apply"])
def test_change_sets_equal_stepwise(spark, odd, job):
    a = getattr(D, job)(spark, odd)
    b = getattr(D, job)(spark, odd, method="stepwise")
    cols = [c for c in a.columns if c != "updated_at"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    assert b.select(cols).exceptAll(a.select(cols)).count() == 0


def test_restart_continues_and_rejects_earlier_dates(spark, odd):
    from ledgerloom.sources.feeds import load
    snaps = load(spark, odd, "customer_snapshots")
    dates = sorted(r[0] for r in snaps.select("record_date").distinct().collect())
    store = run_store(spark)
    D.apply_snapshots(store, "h", CUSTOMERS, snaps, dates=dates[:2])
    assert store.applied_through("h") == dates[1]
    with pytest.raises(ValueError):
        D.apply_snapshots(store, "h", CUSTOMERS, snaps, dates=[dates[0]])
    resumed = D.apply_snapshots(store, "h", CUSTOMERS, snaps)
    again = D.apply_snapshots(store, "h", CUSTOMERS, snaps, dates=[dates[-1]])
    whole = D.apply_snapshots(run_store(spark), "h", CUSTOMERS, snaps)
    cols = [c for c in whole.columns if c != "updated_at"]
    for other in (resumed, again):
        assert other.select(cols).exceptAll(whole.select(cols)).count() == 0
        assert whole.select(cols).exceptAll(other.select(cols)).count() == 0


def test_history_intervals_are_sound(spark, odd):
    hist = D.dim_accounts_daily_apply(spark, odd)
    open_per_key = hist.filter(F.col("valid_to") == F.lit(OPEN_DATE)).groupBy("acct_id").count()
    assert open_per_key.filter("count > 1").count() == 0
    a, b = hist.alias("a"), hist.alias("b")
    overlaps = a.join(b, (F.col("a.acct_id") == F.col("b.acct_id"))
                      & (F.col("a.valid_from") < F.col("b.valid_from"))
                      & (F.col("a.valid_to") >= F.col("b.valid_from")))
    assert overlaps.count() == 0
    assert hist.filter(F.col("acct_id").isNull()).count() == 0


@pytest.mark.parametrize("job,spec", [("dim_customers_daily_apply", "customers"),
                                      ("dim_accounts_daily_apply", "accounts"),
                                      ("bridge_cust_acct_daily_apply", "cust_acct")])
def test_daily_history_column_layout(spark, sf0001, job, spec):
    from ledgerloom.schemas import FEEDS, HISTORY_COLUMNS

    for method in ("change_sets", "stepwise"):
        df = getattr(D, job)(spark, sf0001, method=method)
        assert df.columns == FEEDS[spec].columns + HISTORY_COLUMNS


class StoppingStore(TableStore):
    """A store whose run is stopped at one of its writes or commits."""

    def __init__(self, spark, root, stop_at):
        super().__init__(spark, root)
        self.calls, self.stop_at = 0, stop_at

    def _step(self):
        self.calls += 1
        if self.calls == self.stop_at:
            raise KeyboardInterrupt

    def _append_log(self, table, rows):
        self._step()
        super()._append_log(table, rows)

    def stage(self, *args, **kwargs):
        self._step()
        return super().stage(*args, **kwargs)


def test_a_stop_at_any_write_or_between_dates_loses_nothing(spark):
    """Made-up snapshots: keys change, leave, return and arrive in conflict."""
    days = {1: [("A", "x"), ("B", "x"), ("C", "x")], 2: [("A", "y"), ("B", "x"), ("D", "x")],
            3: [("A", "y"), ("B", "u"), ("B", "v"), ("C", "x"), (None, "x")], 4: [("A", "x"), ("C", "z")], 5: [("C", "z"), ("B", "w")]}
    snaps = spark.createDataFrame([(k, v, day(d)) for d, batch in days.items() for k, v in batch], SCHEMA).cache()
    after = {None: []}
    stepwise = run_store(spark)
    for d in days:
        after[day(d)] = _history_tuples(D.apply_snapshots(stepwise, "h", SPEC, snaps, [day(d)], method="stepwise"))

    seen, stop_at = set(), 1
    while True:
        root = run_store(spark).root
        store = StoppingStore(spark, root, stop_at)
        try:
            D.apply_snapshots(store, "h", SPEC, snaps)
            break
        except KeyboardInterrupt:
            pass
        reread = TableStore(spark, root)
        applied = reread.applied_through("h")
        stored = D.daily_history(reread, "h", SPEC)
        assert (_history_tuples(stored) if stored is not None else []) == after[applied]
        assert _history_tuples(D.apply_snapshots(reread, "h", SPEC, snaps)) == after[day(5)]
        assert _history_tuples(reread.read("h")) == after[day(5)]
        seen.add(applied)
        stop_at += 1
    assert seen == {None, *map(day, range(1, 5))} and stop_at > 7


def test_kept_comparison_serves_every_part_of_a_batch(spark):
    from ledgerloom.operators.history import compare_batch, prepare_batch

    first = day(1)
    rows = [("a", 1, first), ("a", 1, first), ("b", 1, first), ("b", None, first), (None, 1, first)]
    batch = spark.createDataFrame(rows, "id string, value int, record_date date")
    kept = compare_batch(batch, ["id"]).persist()
    kept.count()
    clean, conflicts, quarantined = prepare_batch(batch, ["id"], compared=kept)
    assert clean.collect() == [("a", 1, first)] and conflicts.collect() == [("b", first)]
    assert sorted(r["reason"] for r in quarantined.collect()) == ["conflicting_rows", "conflicting_rows", "null_key"]
    for part in (clean, conflicts):
        assert "Exchange" not in part._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    kept.unpersist()
