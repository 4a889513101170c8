"""Histories without needless versions: a record delivered again unchanged extends its version."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.hashing import row_hash
from ledgerloom.operators.history import heavy_keys
from ledgerloom.operators.sketches import possible_matches
from ledgerloom.plans.runs import load_feeds, run_store
from ledgerloom.schemas import FEEDS, OPEN_DATE, FeedSpec
from ledgerloom.sources.store import TableStore


def compacted(feed: DataFrame, spec: FeedSpec, heavy_rows: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """``(history, quarantined)`` of a change log.

    A version lasts from the first delivery of its values to the day before the
    key is delivered with others; ``delivered_rows`` counts its rows, repeats
    included.  Set aside are rows with a NULL in the key and the days on which a
    key's rows differ.  Whole rows are shuffled once, by key: its days and
    versions then follow without another shuffle.  Only a key on ``heavy_rows``
    rows or more is reduced to one row per day before it reaches one task.
    """
    keys = list(spec.keys)
    feed = feed.select(*spec.columns)
    has_null = F.expr(" or ".join(f"{k} is null" for k in keys))
    rows = feed.filter(~has_null)
    heavy = F.broadcast(heavy_keys(rows, keys, heavy_rows))
    placed = rows.withColumn("__key", F.xxhash64(*keys))
    history = _versions(placed.join(heavy, "__key", "left_anti").repartition(*keys), spec) \
        .unionByName(_versions(placed.join(heavy, "__key", "left_semi"), spec))
    quarantined = feed.filter(has_null).withColumn("reason", F.lit("null_key")).unionByName(
        _conflicting(rows, spec).withColumn("reason", F.lit("conflicting_rows")))
    return history, quarantined


def _days(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per key and day: its values, whether all rows of the day agree on them, and their number."""
    row = F.struct(F.lit(0).alias("__"), *_values(spec))
    return rows.groupBy(*spec.keys, "record_date").agg(
        F.min(row).alias("__row"), F.max(row).alias("__other"), F.count(F.lit(1)).alias("__n")) \
        .withColumn("__agree", F.col("__row").eqNullSafe(F.col("__other"))).drop("__other")


def _values(spec: FeedSpec) -> list[str]:
    return [c for c in spec.columns if c not in (*spec.keys, "record_date")]


def _conflicting(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """All rows of the days on which a key's rows differ.  Only days with several rows are compared."""
    day = [*spec.keys, "record_date"]
    marked = rows.withColumn("__day", F.xxhash64(*day))
    repeated = marked.groupBy("__day").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
    several = possible_matches(marked, repeated, ["__day"], "__several").filter("__several").select(*rows.columns)
    return several.join(_days(several, spec).filter("NOT __agree").select(*day), day, "left_semi")


def _versions(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    keys, date_col = list(spec.keys), "record_date"
    by_key = Window.partitionBy(*keys).orderBy(date_col)
    starts = ~F.coalesce(F.lag("__row").over(by_key) == F.col("__row"), F.lit(False))
    versions = _days(rows, spec).filter("__agree").withColumn("__starts", starts) \
        .withColumn("__version", F.sum(F.col("__starts").cast("int")).over(by_key)) \
        .groupBy(*keys, "__version").agg(F.min(date_col).alias(date_col), F.first("__row").alias("__row"),
                                         F.sum("__n").alias("delivered_rows"))
    valid_to = F.coalesce(F.date_sub(F.lead(date_col).over(by_key), 1), F.lit(OPEN_DATE))
    history = versions.select(*keys, date_col, *[F.col(f"__row.{c}").alias(c) for c in _values(spec)], "delivered_rows",
                              F.col(date_col).alias("valid_from"), valid_to.alias("valid_to"))
    return history.select(*spec.columns, row_hash(spec.tracked).alias("row_hash"), "valid_from", "valid_to",
                          F.lit(0).alias("delete_flag"), F.current_timestamp().alias("updated_at"), "delivered_rows")


def history_compaction(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the four compacted histories and the rows set aside; return every version with its delivered rows."""
    store = store or run_store(spark)
    versions = []
    for name, feed in load_feeds(spark, data_dir).items():
        spec = FEEDS[name]
        history, quarantined = compacted(feed, spec)
        store.replace(f"{spec.history}_compact_quarantine", quarantined)
        store.replace(f"{spec.history}_compact", history)
        second = F.col(spec.keys[1]) if len(spec.keys) > 1 else F.lit(None).cast("string")
        versions.append(store.read(f"{spec.history}_compact").select(
            F.lit(spec.history).alias("table_name"), F.col(spec.keys[0]).alias("key1"), second.alias("key2"),
            "valid_from", "valid_to", "delivered_rows"))
    return reduce(DataFrame.unionByName, versions)
