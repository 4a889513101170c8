"""Shared plumbing for jobs: feed loading and the table store a run writes to."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import FEEDS
from ledgerloom.session import warehouse_dir
from ledgerloom.sources.feeds import load
from ledgerloom.sources.store import TableStore


def run_store(spark: SparkSession, name: str | None = None) -> TableStore:
    """A store of its own for one job run, under the session's warehouse folder.

    Jobs whose result is defined from an empty target (a first load, a
    history built from nothing) write here unless the caller passes a store.
    """
    tag = name or f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    return TableStore(spark, f"{warehouse_dir(spark)}/runs/{tag}")


def load_feeds(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    return {n: load(spark, data_dir, n) for n in (names or FEEDS)}


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written to a run's own table and read back, for steps that read it several times."""
    store = run_store(df.sparkSession)
    store.replace("features", df)
    return store.read("features", df.schema)
