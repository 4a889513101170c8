"""The monthly job: ingest landed JSON, register feeds, rebuild silver, load gold, publish the report.

Every step can be repeated after a stop: ingest resumes from its bookmark and
never converts a document twice, histories are replaced whole, and gold
months are keyed delete+inserts, so a rerun yields the same report.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import require_month
from ledgerloom.operators.history import with_place
from ledgerloom.plans.checks import register_bronze_sources
from ledgerloom.plans.runs import load_feeds, run_store
from ledgerloom.plans.warehouse import (
    GOLD_SOURCES, MONTH, REPORT_VIEW, Histories, gold_batch, load_gold_month, publish_report, write_histories,
)
from ledgerloom.schemas import FEEDS
from ledgerloom.sources import catalog
from ledgerloom.sources.store import TableStore
from ledgerloom.streaming.jobs import ingest_transactions_json


def run_month(spark: SparkSession, data_dir: str, month: dt.date | None = None,
              store: TableStore | None = None, reset: bool = False) -> DataFrame:
    """Run the whole monthly job for month M (default: last month); return the report for M.

    ``reset`` starts the ingest bookmark anew, so every landed document is converted again.
    """
    store = store or run_store(spark)
    month = require_month(month)
    ingested = ingest_transactions_json(spark, data_dir, store, reset)
    register_bronze_sources(spark, data_dir).collect()
    feeds = load_feeds(spark, data_dir)
    feeds["transactions"] = with_place(feeds["transactions"]).unionByName(with_place(ingested))
    histories = write_histories(store, Histories(feeds))
    for table, spec in GOLD_SOURCES.items():
        load_gold_month(store, table, gold_batch(table, histories[spec.name], month), month)
    report = publish_report(spark, store)
    return report.filter(report[MONTH] == month)


def publish_warehouse(spark: SparkSession, data_dir: str, month: dt.date | None = None, reset: bool = False,
                      store: TableStore | None = None) -> DataFrame:
    """Run month M and give histories, gold tables and the report lasting catalog names; list them with row counts.

    Histories count all versions, gold tables the rows of M; the view stores none.
    """
    store = store or run_store(spark)
    month = require_month(month)
    run_month(spark, data_dir, month, store, reset)
    names = [(catalog.SILVER, catalog.publish_table(store, spec.history, catalog.SILVER)) for spec in FEEDS.values()]
    names += [(catalog.GOLD, f"{catalog.GOLD}.{table}") for table in GOLD_SOURCES]
    counts = []
    for schema, name in names:
        rows = spark.table(name)
        if schema == catalog.GOLD:
            rows = rows.filter(F.col(MONTH) == F.lit(month))
        counts.append(rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(schema).alias("schema_name"), F.lit(name.split(".")[1]).alias("table_name"), "row_count"))
    view = spark.range(1).select(F.lit(catalog.VIEWS).alias("schema_name"),
                                 F.lit(REPORT_VIEW.split(".")[1]).alias("table_name"),
                                 F.lit(None).cast("long").alias("row_count"))
    return reduce(DataFrame.unionByName, counts + [view])
