"""Months run one after another, guarded gold loads, and the refreshed report, against full computations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ledgerloom.plans import monthly_cycle
from ledgerloom.plans.runs import load_feeds, run_store
from ledgerloom.plans.warehouse import GOLD_KEYS, MONTH, Histories, gold_month, load_gold_month, report_for
from ledgerloom.sources.store import LoadRefused


def rounded(df):
    amounts = ("debit_amount", "credit_amount", "debit_amount_before", "credit_amount_before")
    return sorted((tuple(None if v is None else str(round(v + 0.0, 2)) if c in amounts else str(v) for c, v in zip(df.columns, r))
                   for r in df.collect()), key=repr)


def test_a_load_with_repeated_keys_is_refused_before_its_commit(spark):
    month = dt.date(2026, 1, 1)
    schema = f"{MONTH} date, acct_id string, product string"
    good = spark.createDataFrame([(month, "A", "x"), (month, None, "x"), (month, None, "x")], schema)
    store = run_store(spark)
    load_gold_month(store, "monthly_accounts", good, month, refuse_repeats=True)
    paths = store.current_paths("monthly_accounts")
    with pytest.raises(LoadRefused, match="2 rows with a repeated acct_id"):
        load_gold_month(store, "monthly_accounts", good.unionByName(good.limit(1)), month, refuse_repeats=True)
    assert store.current_paths("monthly_accounts") == paths and store.read("monthly_accounts").columns == good.columns


@pytest.fixture
def as_with_large_tables(spark):
    """No table is small enough to be broadcast."""
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


def test_report_shuffles_customer_names_once(spark, odd, capsys, as_with_large_tables):
    month, store = dt.date(2026, 5, 1), run_store(spark)
    for table, batch in gold_month(Histories(load_feeds(spark, odd)), month).items():
        load_gold_month(store, table, batch, month)
    report_for({table: store.read(table) for table in GOLD_KEYS}).explain()
    # Links, accounts and activity by account, then holdings and customers by customer.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 5
