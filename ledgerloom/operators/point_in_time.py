"""As-of joins: each row meets the version in force on the row's own date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.history import null_safe_join

VERSION, FIRST_VERSION = "version", "first_version"


def as_of_join(rows: DataFrame, versions: DataFrame, keys: Sequence[str], date_col: str, version_date: str) -> DataFrame:
    """Every row with ``version``, the key's latest version dated on or before the row's date.

    ``versions`` has one row per key and ``version_date``; all its columns but the
    keys come as one struct, null if there is no such version.
    ``first_version`` is the date of the key's first version, null for a key that
    has none or with a NULL part, which never matches.  A row without a date
    gets ``first_version`` alone.  Rows are neither lost nor repeated.

    Both sides are merged in date order, and the last version seen is carried
    forward.  Of the rows only the distinct dates of each key take part, so a key
    holds at most one entry per day there however many rows it has; the rows then
    fetch their result by key and date, which spreads a frequent key over its
    dates.
    """
    keys = list(keys)
    known = [F.col(k).isNotNull() for k in keys]
    valued = [c for c in versions.columns if c not in keys]
    dates = rows.select(*keys, F.col(date_col).alias("__date"))
    states = versions.select(*keys, F.col(version_date).alias("__date"), F.struct(*valued).alias(VERSION))
    for is_known in known:
        dates, states = dates.filter(is_known), states.filter(is_known)
    merged = dates.groupBy(*keys, "__date").agg(F.lit(True).alias("__asked")).unionByName(states, allowMissingColumns=True) \
        .groupBy(*keys, "__date").agg(F.max("__asked").alias("__asked"), F.max(VERSION).alias(VERSION))
    by_key = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("__date"))
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = merged.withColumns({
        FIRST_VERSION: F.min(F.when(F.col(VERSION).isNotNull(), F.col("__date"))).over(whole),
        VERSION: F.last(VERSION, ignorenulls=True).over(by_key)}).filter("__asked").drop("__asked")
    return null_safe_join(rows, carried.withColumnRenamed("__date", date_col), [*keys, date_col], "left")
