"""Data-quality operators: key checks, duplicate and NULL keys, redeliveries,
orphan references and history interval checks.

Each returns the offending rows or groups; an empty result means the check
passes.  All of them aggregate before they compare, so a key or a group of
identical rows holding a large share of the data is reduced map-side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.history import null_safe_join
from ledgerloom.schemas import OPEN_DATE


def _any_null(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        term = F.col(k).isNull()
        cond = term if cond is None else cond | term
    return cond


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-NULL values (tuples) of ``cols`` that occur more than once, with their count."""
    return df.dropna(subset=list(cols)).groupBy(*cols).count().filter(F.col("count") > 1)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def null_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with any NULL key part (empty or blank text is not NULL)."""
    return df.filter(_any_null(keys))


def duplicate_keys(df: DataFrame, keys: Sequence[str], date_col: str = "record_date") -> DataFrame:
    """(key, date) groups with more than one row and no NULL key part.

    ``rows`` counts the group, exact repeats included; ``distinct_rows`` counts
    distinct whole rows, NULL equal to NULL.
    """
    rows = df.filter(~_any_null(keys))
    return rows.groupBy(*keys, date_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"),
    ).filter(F.col("rows") > 1)


def redeliveries(df: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                 date_col: str = "record_date") -> DataFrame:
    """Per (key, tracked values, date): rows that repeat an earlier-dated row of the same key.

    Columns: the keys, ``redelivered`` (rows of that date that are
    redeliveries).  Identical rows are first counted per date, so the window
    that finds each value's first date sees one row per date.
    """
    group = list(keys) + list(tracked)
    per_day = df.filter(~_any_null(keys)).groupBy(*group, date_col).agg(F.count(F.lit(1)).alias("__n"))
    first = F.min(date_col).over(Window.partitionBy(*group))
    marked = per_day.withColumn("__first", first)
    return marked.filter(F.col(date_col) > F.col("__first")).select(*keys, F.col("__n").alias("redelivered"))


def orphan_values(refs: DataFrame, column: str, known: DataFrame, known_column: str) -> DataFrame:
    """Values of ``refs.column`` absent from ``known.known_column`` (exact text), with row counts.

    References and known ids meet in one aggregation, which combines before the
    shuffle: a value used by many rows is one row by then, and nothing is sorted.
    """
    used = refs.select(F.col(column).alias("orphan_value"), F.lit(1).alias("__used"))
    ids = known.select(F.col(known_column).alias("orphan_value"), F.lit(0).alias("__used"))
    return used.unionByName(ids).filter("orphan_value IS NOT NULL").groupBy("orphan_value") \
        .agg(F.sum("__used").alias("rows"), F.min("__used").alias("__least")) \
        .filter("__least = 1").select("orphan_value", "rows")


def interval_problems(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: several open versions, overlapping versions, versions ending before they start.

    Rows ``(keys..., problem, violations)`` with violations > 0:
    ``multiple_open`` counts open versions when there are several;
    ``overlap`` counts pairs of (non-empty) versions sharing a day;
    ``empty_interval`` counts versions with valid_to before valid_from.

    Overlapping pairs are counted without pairing rows: with versions sorted
    by start, a version overlaps every earlier-starting one that has not ended
    before it starts, so per start date s with c versions the count is
    c * (starts before s - ends before s) + c * (c - 1) / 2.  Only per-date
    counts meet in the window, one row per key and date.
    """
    keys = list(keys)
    h = history.select(*keys, "valid_from", "valid_to")
    per_key = h.groupBy(*keys).agg(
        F.count(F.when(F.col("valid_to") == F.lit(OPEN_DATE), 1)).alias("open"),
        F.count(F.when(F.col("valid_to") < F.col("valid_from"), 1)).alias("empty"))
    ok = h.filter(F.col("valid_to") >= F.col("valid_from"))
    starts = ok.select(*keys, F.col("valid_from").alias("d"), F.lit(1).alias("s"), F.lit(0).alias("e"))
    ends = ok.select(*keys, F.col("valid_to").alias("d"), F.lit(0).alias("s"), F.lit(1).alias("e"))
    events = starts.unionByName(ends).groupBy(*keys, "d").agg(F.sum("s").alias("s"), F.sum("e").alias("e"))
    before = Window.partitionBy(*keys).orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("s_before", F.coalesce(F.sum("s").over(before), F.lit(0))) \
        .withColumn("e_before", F.coalesce(F.sum("e").over(before), F.lit(0)))
    pairs = events.filter(F.col("s") > 0).groupBy(*keys).agg(
        F.sum(F.col("s") * (F.col("s_before") - F.col("e_before")) + F.col("s") * (F.col("s") - 1) / 2)
        .cast("long").alias("overlap"))
    merged = null_safe_join(per_key, pairs, keys, "left")
    out = merged.select(*keys, F.explode(F.array(
        F.struct(F.lit("multiple_open").alias("problem"),
                 F.when(F.col("open") > 1, F.col("open")).otherwise(0).cast("long").alias("violations")),
        F.struct(F.lit("overlap").alias("problem"), F.coalesce(F.col("overlap"), F.lit(0)).cast("long")
                 .alias("violations")),
        F.struct(F.lit("empty_interval").alias("problem"), F.col("empty").cast("long").alias("violations")),
    )).alias("p"))
    return out.select(*keys, "p.problem", "p.violations").filter(F.col("violations") > 0)
