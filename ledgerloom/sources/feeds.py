"""Bronze feeds: declared-schema scans, catalog registration and schema checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.schemas import DAILY_FEEDS, FEEDS, MONTH_END_FEEDS, PAYLOADS_SCHEMA


def feed_path(data_dir: str, name: str) -> str:
    """Location of a landed table: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed_schema(name: str) -> T.StructType:
    if name in FEEDS:
        return FEEDS[name].schema
    for group in (DAILY_FEEDS, MONTH_END_FEEDS):
        if name in group:
            return group[name].schema
    if name == "transactions_json":
        return PAYLOADS_SCHEMA
    raise KeyError(f"no declared schema for {name}")


def read_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan Parquet with the declared schema (no inference).

    A declared column missing from the files reads as NULL; a stored column of
    a conflicting type fails the scan.
    """
    return spark.read.schema(schema).parquet(path)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table of ``data_dir`` by name with its declared schema."""
    return read_feed(spark, feed_path(data_dir, name), feed_schema(name))


def schema_differences(actual: T.StructType, declared: T.StructType) -> tuple[int, int, int]:
    """(missing, extra, mistyped) column counts; names compare exactly."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = sum(1 for n in want if n not in have)
    extra = sum(1 for n in have if n not in want)
    mistyped = sum(1 for n, t in want.items() if n in have and have[n] != t)
    return missing, extra, mistyped


def validate_feeds(spark: SparkSession, paths: dict[str, str],
                   declared: dict[str, T.StructType] | None = None) -> DataFrame:
    """Compare each landed feed's stored schema with its declared one.

    One row per feed: missing, extra and mistyped column counts, the row count
    and ``valid`` when all three are zero.  Schemas come from file footers; the
    row count is a Spark count over the files.
    """
    declared = declared or {n: feed_schema(n) for n in paths}
    frames = []
    for name, path in paths.items():
        stored = spark.read.parquet(path)
        missing, extra, mistyped = schema_differences(stored.schema, declared[name])
        counts = stored.groupBy().count()
        frames.append(counts.select(
            F.lit(name).alias("table_name"),
            F.lit(missing).cast("int").alias("missing_columns"),
            F.lit(extra).cast("int").alias("extra_columns"),
            F.lit(mistyped).cast("int").alias("mistyped_columns"),
            F.col("count").cast("long").alias("rows"),
            F.lit(missing == 0 and extra == 0 and mistyped == 0).alias("valid")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Source group of the landed feeds; ``register_sources(only=[SOURCE_GROUP])`` selects them all.
SOURCE_GROUP = "bronze"


def register_sources(spark: SparkSession, paths: dict[str, str], only: Iterable[str] | None = None,
                     database: str | None = None) -> DataFrame:
    """Drop and recreate a catalog table over each feed's files with its declared schema.

    The tables are external: dropping one leaves its files in place.  ``only``
    names the source group or individual feeds to register.  A feed with
    missing, extra or mistyped columns is refused (ValueError) after the valid
    ones are registered.  Returns one row per registered table with
    the number of rows read through it.
    """
    wanted = set(only) if only is not None else None
    if wanted is not None and SOURCE_GROUP in wanted:
        wanted = None
    frames, refused = [], []
    for name, path in paths.items():
        if wanted is not None and name not in wanted:
            continue
        schema = feed_schema(name)
        if any(schema_differences(spark.read.parquet(path).schema, schema)):
            refused.append(name)
            continue
        qualified = f"{database}.{name}" if database else name
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(qualified, path=path, source="parquet", schema=schema)
        frames.append(spark.table(qualified).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").cast("long").alias("row_count")))
    if refused:
        raise ValueError(f"stored columns differ from the declared schema: {', '.join(refused)}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
