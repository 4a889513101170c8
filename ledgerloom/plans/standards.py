"""Feeds with their ids, flags and codes spelled one way, so that joins and totals lose no rows to spelling."""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.json_fields import TRIM_CHARS
from ledgerloom.plans.runs import load_feeds, run_store
from ledgerloom.sources.store import TableStore

FLAG = {"y": "Y", "yes": "Y", "n": "N", "no": "N"}


def _spelled(*names: str) -> dict[str, str]:
    return {name.lower(): name for name in names}


#: Columns to clean; ``None`` marks ids, a table the spellings known of a code.
STANDARDS: dict[str, dict[str, dict[str, str] | None]] = {
    "customers": {"cust_id": None},
    "accounts": {"acct_id": None, "product": _spelled("Savings", "Checking", "Credit Card", "Loan"), "is_actv": FLAG,
                 "retail_acct": FLAG, "holding_type": _spelled("Single", "Joint", "Corporate")},
    "cust_acct": {"acct_id": None, "cust_id": None},
    "transactions": {"tran_id": None, "acct_id": None, "tran_type": _spelled("Debit", "Credit")},
}


def standard(value: Column, spellings: dict[str, str] | None) -> Column:
    """The value without outer white space, NULL if nothing is left; ids in upper case (a-z), codes as they are spelled."""
    bare = F.btrim(value, F.lit(TRIM_CHARS))
    bare = F.when(bare != "", bare)
    if spellings is None:
        return F.translate(bare, string.ascii_lowercase, string.ascii_uppercase)
    known = F.create_map(*[F.lit(x) for pair in spellings.items() for x in pair])
    return F.coalesce(known[F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)], bare)


def standardised(feed: DataFrame, columns: dict[str, dict[str, str] | None]) -> DataFrame:
    """The feed with the named columns cleaned, all rows and other columns as they are."""
    return feed.withColumns({c: standard(F.col(c), spellings) for c, spellings in columns.items()})


def standardised_feeds(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the four feeds standardised; return every value that changed, with its number of rows."""
    store = store or run_store(spark)
    changes = []
    for name, feed in load_feeds(spark, data_dir).items():
        columns = STANDARDS[name]
        store.replace(f"standardised_{name}", standardised(feed, columns))
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                                              standard(F.col(c), s).alias("clean_value")) for c, s in columns.items()]))
        changes.append(feed.select(values.alias("v")).select("v.*").filter(~F.col("raw_value").eqNullSafe(F.col("clean_value")))
                       .groupBy("column_name", "raw_value", "clean_value").agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, changes)
