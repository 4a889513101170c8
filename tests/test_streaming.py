import pytest
from pyspark.sql import functions as F

from ledgerloom.plans.runs import run_store


def test_run_month_rerun_repeats_no_ingest(spark, sf0001):
    import datetime as dt

    from ledgerloom.plans.pipeline import run_month

    store = run_store(spark)
    month = dt.date(2026, 6, 1)
    first = sorted(map(tuple, run_month(spark, sf0001, month, store).collect()))
    ingested = store.read("bronze_transactions_json").count()
    second = sorted(map(tuple, run_month(spark, sf0001, month, store).collect()))
    assert first == second
    assert store.read("bronze_transactions_json").count() == ingested
