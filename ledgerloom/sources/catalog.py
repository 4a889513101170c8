"""Lasting catalog names for tables of a ``TableStore``.

A published table is an external catalog table with one catalog partition per
stored part, so any SQL session on the same metastore can read it.  Loads call
``follow`` after each commit: it points the changed partitions at their new
version, and views over the names see the load without publishing again.
Names outlast the application only where the session has a lasting metastore
(``enableHiveSupport``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerloom.session import warehouse_dir
from ledgerloom.sources.store import TableStore

SILVER = "il_silver"
GOLD = "consumption_gold"
VIEWS = "consumption_views"

STORE_PROPERTY = "ledgerloom.store"
# Partition column of tables whose parts are not values of one of their own columns.
PART = "part"


def ensure_schema(spark: SparkSession, schema: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{warehouse_dir(spark)}/catalog/{schema}'")


def publish_table(store: TableStore, table: str, schema: str, column: str = PART) -> str:
    """Give a stored table the name ``schema.table``; ``column`` holds its part values."""
    spark, name = store.spark, f"{schema}.{table}"
    ensure_schema(spark, schema)
    if _store_of(spark, name) != store.root:
        fields = [f for f in store.read(table).schema.fields if f.name != column and not f.name.startswith("__")]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        kind = "STRING" if column == PART else "DATE"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}, `{column}` {kind}) USING parquet PARTITIONED BY (`{column}`) "
                  f"LOCATION '{store.table_dir(table)}/_catalog' TBLPROPERTIES ('{STORE_PROPERTY}' = '{store.root}')")
    _point_partitions(store, table, name, column)
    return name


def follow(store: TableStore, table: str, schema: str, column: str = PART) -> None:
    """Bring ``schema.table`` up to date if it was published from this store."""
    name = f"{schema}.{table}"
    if _store_of(store.spark, name) == store.root:
        _point_partitions(store, table, name, column)


def _store_of(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return found.get(STORE_PROPERTY)


def _point_partitions(store: TableStore, table: str, name: str, column: str) -> None:
    """One partition per current part, at the folder of its current version."""
    spark = store.spark
    wanted = {part.split("=", 1)[-1] or "all": path for part, path in store.current_paths(table).items()}
    listed = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for value in listed - set(wanted):
        spark.sql(f"ALTER TABLE {name} DROP PARTITION (`{column}` = '{value}')")
    for value, path in wanted.items():
        partition = f"PARTITION (`{column}` = '{value}')"
        if value not in listed:
            spark.sql(f"ALTER TABLE {name} ADD {partition} LOCATION '{path}'")
        else:
            spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
