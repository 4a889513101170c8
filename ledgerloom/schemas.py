"""Declared feed schemas, business keys, tracked columns and warehouse constants."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

# End date of a version that is still current.
OPEN_DATE = dt.date(9999, 12, 31)

# History columns appended to every feed row kept in a type 2 table.
HISTORY_COLUMNS = ["row_hash", "valid_from", "valid_to", "delete_flag", "updated_at"]

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("cust_id", T.StringType()),
    T.StructField("cust_no", T.StringType()),
    T.StructField("cust_name", T.StringType()),
    T.StructField("record_date", T.DateType()),
    T.StructField("cust_join_date", T.DateType()),
])

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("acct_id", T.StringType()),
    T.StructField("record_date", T.DateType()),
    T.StructField("acct_open_date", T.DateType()),
    T.StructField("acct_no", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("sub_product", T.StringType()),
    T.StructField("is_actv", T.StringType()),
    T.StructField("retail_acct", T.StringType()),
    T.StructField("holding_type", T.StringType()),
])

CUST_ACCT_SCHEMA = T.StructType([
    T.StructField("record_date", T.DateType()),
    T.StructField("acct_id", T.StringType()),
    T.StructField("cust_id", T.StringType()),
])

TRANSACTIONS_SCHEMA = T.StructType([
    T.StructField("record_date", T.DateType()),
    T.StructField("tran_id", T.StringType()),
    T.StructField("acct_id", T.StringType()),
    T.StructField("tran_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("tran_date", T.DateType()),
])

PAYLOADS_SCHEMA = T.StructType([T.StructField("json_payload", T.StringType())])


@dataclass(frozen=True)
class FeedSpec:
    """One bronze feed: its declared schema, business key and tracked columns.

    ``history`` names the silver type 2 table built from the feed, ``gold`` the
    monthly table loaded from that history and ``gold_columns`` the history
    columns copied into it.
    """

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    history: str
    gold: str
    gold_columns: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


CUSTOMERS = FeedSpec(
    "customers", CUSTOMERS_SCHEMA, ("cust_id",),
    ("cust_no", "cust_name", "cust_join_date"),
    "dim_customers", "monthly_customers",
    ("cust_id", "cust_no", "cust_name", "cust_join_date"),
)
ACCOUNTS = FeedSpec(
    "accounts", ACCOUNTS_SCHEMA, ("acct_id",),
    ("acct_no", "product", "sub_product", "is_actv", "retail_acct", "holding_type", "acct_open_date"),
    "dim_accounts", "monthly_accounts",
    ("acct_id", "acct_no", "product", "sub_product", "is_actv", "retail_acct", "holding_type",
     "acct_open_date"),
)
CUST_ACCT = FeedSpec(
    "cust_acct", CUST_ACCT_SCHEMA, ("cust_id", "acct_id"),
    ("cust_id", "acct_id"),
    "bridge_cust_acct", "monthly_cust_acct",
    ("cust_id", "acct_id"),
)
TRANSACTIONS = FeedSpec(
    "transactions", TRANSACTIONS_SCHEMA, ("tran_id",),
    ("acct_id", "tran_type", "amount", "tran_date"),
    "fact_transactions", "monthly_transactions",
)

FEEDS: dict[str, FeedSpec] = {f.name: f for f in (CUSTOMERS, ACCOUNTS, CUST_ACCT, TRANSACTIONS)}

# Full daily snapshots share the columns and keys of their change-log feed.
SNAPSHOT_FEEDS: dict[str, FeedSpec] = {
    "customer_snapshots": CUSTOMERS,
    "account_snapshots": ACCOUNTS,
    "link_snapshots": CUST_ACCT,
}

# Every feed that daily mode applies, transactions included.
DAILY_FEEDS: dict[str, FeedSpec] = SNAPSHOT_FEEDS | {"transaction_snapshots": TRANSACTIONS}

# Full snapshots taken around month ends.
MONTH_END_FEEDS: dict[str, FeedSpec] = {"account_month_ends": ACCOUNTS, "link_month_ends": CUST_ACCT}

# Top-level keys a landed JSON transaction document is expected to carry.
DECLARED_JSON_KEYS = ("tran_id", "acct_id", "tran_type", "amount", "tran_date", "record_date")
