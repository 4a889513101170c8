import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.dates import require_month
from ledgerloom.plans.warehouse import backfill
from ledgerloom.schemas import CUSTOMERS, FEEDS, OPEN_DATE
from ledgerloom.sources.feeds import load


def test_one_of_many_identical_rows_stays_open(spark, tmp_path):
    day = dt.date(2026, 1, 5)
    # Made up for this test: one record delivered 5000 times on one day.
    spark.range(5000).select(F.lit("C1").alias("cust_id"), F.lit("N1").alias("cust_no"), F.lit("Ann").alias("cust_name"),
                             F.lit(day).alias("record_date"), F.lit(day).alias("cust_join_date")) \
        .write.parquet(str(tmp_path / "customers.parquet"))
    history = backfill(load(spark, str(tmp_path), "customers"), CUSTOMERS)
    ends = {r.valid_to: r["count"] for r in history.groupBy("valid_to").count().collect()}
    assert ends == {OPEN_DATE: 1, day - dt.timedelta(days=1): 4999}


def test_month_parameter_rejects_other_days():
    with pytest.raises(ValueError):
        require_month(dt.date(2026, 6, 2))
    assert require_month(None, today=dt.date(2027, 1, 10)) == dt.date(2026, 12, 1)


def test_backfill_invariants_hold_under_any_layout(spark, odd):

    from ledgerloom.operators.history import scd2_backfill

    feed = load(spark, odd, "customers").repartition(5)
    hist = scd2_backfill(feed, CUSTOMERS.keys, CUSTOMERS.tracked)
    keys = feed.select("cust_id").distinct().count()
    days = feed.select("cust_id", "record_date").distinct().count()
    assert hist.filter(F.col("valid_to") == F.lit(dt.date(9999, 12, 31))).count() == keys
    assert hist.filter(F.col("valid_to") >= F.col("valid_from")).select("cust_id").count() == days
    assert hist.count() == feed.count()
    open_names = hist.filter(F.col("valid_to") == F.lit(dt.date(9999, 12, 31))).select("cust_id", "cust_name")
    assert open_names.count() == keys


def test_backfill_sends_each_row_once_and_treats_heavy_keys_alike(spark, odd):
    from ledgerloom.operators.history import scd2_backfill

    for name in ("customers", "cust_acct"):
        spec, feed = FEEDS[name], load(spark, odd, name)
        usual = scd2_backfill(feed, spec.keys, spec.tracked).drop("updated_at")
        heavy = scd2_backfill(feed, spec.keys, spec.tracked, heavy_rows=2).drop("updated_at")
        assert usual.exceptAll(heavy).isEmpty() and heavy.exceptAll(usual).isEmpty()
    assert len(usual.collect()) == feed.count()
    final = usual._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortMergeJoin" not in final and final.count("Exchange hashpartitioning") == 1


def test_backfill_uses_more_tasks_for_more_rows(spark, tmp_path, monkeypatch):
    spark.range(100).select(F.concat(F.lit("C"), F.col("id") % 60).alias("cust_id"), F.col("id").cast("string").alias("cust_no"),
                            F.lit("Ann").alias("cust_name"), F.date_add(F.lit(dt.date(2026, 1, 1)), (F.col("id") / 7).cast("int")).alias("record_date"),
                            F.lit(dt.date(2020, 1, 1)).alias("cust_join_date")).write.parquet(f"{tmp_path}/customers.parquet")
    feed = load(spark, str(tmp_path), "customers")
    usual = backfill(feed, CUSTOMERS).drop("updated_at")
    monkeypatch.setattr("ledgerloom.operators.history.ROWS_PER_TASK", 5)
    spread = backfill(feed, CUSTOMERS).drop("updated_at")
    tasks = spread.select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spread.exceptAll(usual).isEmpty() and usual.exceptAll(spread).isEmpty()
