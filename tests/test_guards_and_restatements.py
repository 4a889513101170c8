"""Guarded daily applies, and totals that repeat to the last bit."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.sums import exact_sum
from ledgerloom.plans import guarded_apply, restatements
from ledgerloom.plans.daily_jobs import apply_snapshots, daily_history
from ledgerloom.plans.runs import run_store
from ledgerloom.schemas import FeedSpec
from tests.compare import assert_matches_sql

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType()),
                       T.StructField("record_date", T.DateType())])
SPEC = FeedSpec("kv", SCHEMA, ("k",), ("v",), "kv_hist", "kv_gold")


def day(n):
    return dt.date(2026, 1, n)


def test_a_cut_off_snapshot_is_held_and_the_next_one_meets_the_same_history(spark, monkeypatch):
    """Made-up snapshots of ten keys; the second one breaks off, the fourth lacks one key."""
    names = [f"K{i}" for i in range(10)]
    rows = [(k, "a", day(1)) for k in names] + [(k, "b", day(2)) for k in names[:4]] \
        + [(k, "a", day(3)) for k in names] + [(None, "a", day(3)), ("K1", "x", day(3))] + [(k, "a", day(4)) for k in names[1:]]
    snapshots = spark.createDataFrame(rows, SCHEMA)
    store = run_store(spark)
    monkeypatch.setattr(guarded_apply, "apply_snapshots", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):  # stopped after the verdict, before the apply
        guarded_apply.guarded_apply(store, "kv", SPEC, snapshots, 0.1)
    monkeypatch.setattr(guarded_apply, "apply_snapshots", apply_snapshots)
    for _ in range(2):
        guarded_apply.guarded_apply(store, "kv", SPEC, snapshots, 0.1)
    found = sorted(tuple(r)[1:] for r in store.read(guarded_apply.VERDICTS).collect())
    assert found == [(day(1), 0, 0, 0, 0, "applied"), (day(2), 10, 6, 0, 0, "held"), (day(3), 10, 0, 1, 1, "applied"),
                     (day(4), 10, 1, 0, 0, "applied")]
    assert store.read("kv_hist_held").count() == 4
    without = apply_snapshots(run_store(spark), "h", SPEC, snapshots.filter(F.col("record_date") != F.lit(day(2))))
    history = daily_history(store, "kv_hist_guarded", SPEC)
    assert history.drop("updated_at").exceptAll(without.drop("updated_at")).isEmpty() and history.count() == without.count()
    with pytest.raises(ValueError, match="not later"):
        guarded_apply.guarded_apply(store, "kv", SPEC, spark.createDataFrame([("K1", "a", dt.date(2025, 1, 1))], SCHEMA), 0.1)


def test_no_date_is_held_when_all_may_be_missing(spark, odd):
    verdicts = guarded_apply.guarded_daily_apply(spark, odd, 1.0).collect()
    assert {r.outcome for r in verdicts} == {"applied"} and len({r.table_name for r in verdicts}) == 4


def test_sums_do_not_depend_on_order(spark):
    rng = random.Random(1)
    numbers = [rng.choice([1, -1]) * round(10 ** rng.uniform(-4, 11), rng.choice([2, 4])) for _ in range(20_000)]
    numbers += [0.1, -0.0, 2.0 ** 60, 1e-9, None]
    sums = set()
    for parts in (1, 7, 40):
        rng.shuffle(numbers)
        sums.add(spark.createDataFrame([(n,) for n in numbers], "n double").repartition(parts).agg(exact_sum(F.col("n"))).first()[0])
    whole = sum(int(n * 2 ** 52) if abs(n) < 1 else n.as_integer_ratio()[0] * 2 ** 52 // n.as_integer_ratio()[1] for n in numbers if n is not None)
    assert sums == {whole / 2 ** 52}
    assert spark.createDataFrame([(None,)], "n double").agg(exact_sum(F.col("n"))).first()[0] is None


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_triangle_matches_sql_and_repeats_where_nothing_lands(spark, request, folder):
    data = request.getfixturevalue(folder)
    found = restatements.month_restatement_triangle(spark, data)
    assert_matches_sql(found, restatements.MONTH_RESTATEMENT_TRIANGLE_SQL, data, digits=2)
    early = restatements.month_restatement_triangle(spark, data, last_known=dt.date(2030, 1, 31)).filter("known_on > '2028-01-01'")
    assert early.select("month", "transactions", "debit_amount", "credit_amount").distinct().count() == 24
