"""Type 2 history operators: backfill, single-day apply, point-in-time selection.

A history row is a feed row plus ``row_hash``, ``valid_from``, ``valid_to``
(both inclusive; ``OPEN_DATE`` while current), ``delete_flag`` (1 on the last
version of a key that disappeared) and ``updated_at``.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.hashing import row_hash
from ledgerloom.schemas import OPEN_DATE


def _now(now: dt.datetime | None) -> Column:
    return F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()


def _open() -> Column:
    return F.lit(OPEN_DATE)


def null_safe_join(left: DataFrame, right: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    """Join on ``columns`` with NULL matching NULL, keeping one copy of each column."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in columns else F.col(c)
                             for c in right.columns])
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"__r_{c}" for c in columns])


#: Column with each row's place, for feeds that are not a plain scan of files.
PLACE = "__place"


def with_place(scan: DataFrame) -> DataFrame:
    """``scan`` with each row's place in its files, which tells identical rows apart after a union or join."""
    return scan.withColumn(PLACE, F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def _rank() -> Column:
    """Orders the rows of one (key, date): by row_hash (first 60 bits), then by a hash of the row's place in its file.

    A fixed-width DECIMAL(38,0) (60-bit prefix * 2^63 + 63-bit hash), so hash
    aggregation keeps the maximum in place.  A place never changes, so every
    scan of the feed, and every retry of one, ranks a row alike.
    """
    prefix = F.conv(F.substring("row_hash", 1, 15), 16, 10).cast("decimal(38,0)")
    span = F.expr("CAST(9223372036854775808 AS DECIMAL(38,0))")
    return prefix * span + F.pmod(PLACE, F.lit(9223372036854775807)).cast("decimal(38,0)")


def scd2_backfill(feed: DataFrame, keys: Sequence[str], check_cols: Sequence[str],
                  date_col: str = "record_date", now: dt.datetime | None = None,
                  heavy_rows: int = 100_000) -> DataFrame:
    """Rebuild a whole history from a change-log feed: one version per feed row.

    Each row is valid from its ``date_col`` to the day before the key's next
    strictly later date, else ``OPEN_DATE``, with ``delete_flag`` 0.  When a key
    has several rows on one date, one of them (the highest ``row_hash``) takes
    that rule and the others end the day before they start.  NULL keys form
    one group of their own.  ``feed`` is a scan of Parquet files, filtered or
    projected at will, or has the column that ``with_place`` adds: a row's place
    in its file tells identical rows apart.

    Plan: whole rows are shuffled once, by key, and ordered within it; the
    fingerprint is computed after that.  The rows are counted first, so that no
    task has to sort more than its memory holds (``spread_by_key``).  A key on
    ``heavy_rows`` rows or more is not sorted in one task, see ``_heavy_versions``.
    """
    keys = list(keys)
    columns = [c for c in feed.columns if c != PLACE]
    placed = feed if PLACE in feed.columns else with_place(feed)
    heavy = F.broadcast(heavy_keys(feed, keys, heavy_rows))
    placed = placed.withColumn("__key", F.xxhash64(*keys))

    rows = spread_by_key(placed.join(heavy, "__key", "left_anti").drop("__key"), keys, feed.count()) \
        .withColumn("row_hash", row_hash(check_cols))
    latest_first = Window.partitionBy(*keys).orderBy(
        F.desc(date_col), F.desc("row_hash"), F.pmod(PLACE, F.lit(9223372036854775807)).desc())
    # The first row of a date follows a row of the next date, all others one of their own date.
    usual = rows.withColumn("__later", F.lag(F.struct(F.col(date_col).alias("date"))).over(latest_first)) \
        .withColumns({"__next_date": F.col("__later.date"),
                      "__holds": F.col("__later").isNull() | ~F.col("__later.date").eqNullSafe(F.col(date_col))})
    versions = usual.select(*columns, "row_hash", "__next_date", "__holds").unionByName(
        _heavy_versions(placed.join(heavy, "__key", "left_semi").drop("__key"), keys, check_cols, date_col)
        .select(*columns, "row_hash", "__next_date", "__holds"))
    valid_to = F.when(F.col("__holds"), F.coalesce(F.date_sub("__next_date", 1), _open())).otherwise(F.date_sub(date_col, 1))
    return versions.select(
        *columns, "row_hash",
        F.col(date_col).alias("valid_from"),
        valid_to.alias("valid_to"),
        F.lit(0).cast("int").alias("delete_flag"),
        _now(now).alias("updated_at"))


#: Rows that one task sorts by key, on average at most: some 200 MB.
ROWS_PER_TASK = 1_000_000


def spread_by_key(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df`` partitioned by ``keys``, in more partitions than the session's default if its ``rows`` need them.

    A fixed number of partitions would let each task's sort grow with the table
    until it spills all rows to disk.
    """
    needed = math.ceil(rows / ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(needed, *keys) if needed > usual else df.repartition(*keys)


def heavy_keys(feed: DataFrame, keys: list[str], heavy_rows: int) -> DataFrame:
    """``__key``, the hash, of keys on ``heavy_rows`` rows or more; at most 1000.

    Found with a sketch of fixed size, which may miss a key that holds less than
    a thousandth of the rows.
    """
    top = feed.select(F.xxhash64(*keys).alias("__key")).agg(F.expr("approx_top_k(__key, 1000, 10000)").alias("top"))
    return top.select(F.explode("top").alias("top")).filter(F.col("top.count") >= heavy_rows) \
        .select(F.col("top.item").alias("__key"))


def _heavy_versions(rows: DataFrame, keys: list[str], check_cols: Sequence[str], date_col: str) -> DataFrame:
    """``rows`` with ``__next_date`` and ``__holds``, without sorting all rows of a key in one task.

    The winning row and the next date are computed on one narrow row per (key,
    date), which aggregates map-side; the rows then meet that result in a join
    on (key, date), whose oversized partitions adaptive execution splits.
    """
    rows = rows.withColumn("row_hash", row_hash(check_cols)).withColumn("__rank", _rank()).drop(PLACE)
    per_day = rows.groupBy(*keys, date_col).agg(F.max("__rank").alias("__winner")) \
        .withColumn("__next_date", F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col)))
    return null_safe_join(rows, per_day, keys + [date_col], "inner").withColumn("__holds", F.col("__rank") == F.col("__winner"))


def missing_rows(feed: DataFrame, history: DataFrame, date_col: str = "record_date") -> DataFrame:
    """Feed rows that the history has no version for yet, repeats included.

    A backfilled history has one version per feed row, so a row that stands more
    often in the feed than in the history is new, whatever its date.  Only dates
    with more feed rows than versions are compared in full.
    """
    columns = feed.columns
    per_date = feed.groupBy(date_col).agg(F.count(F.lit(1)).alias("__landed")).join(
        history.groupBy(date_col).agg(F.count(F.lit(1)).alias("__stored")), date_col, "left")
    # At most one row per calendar day of the data.
    behind = [r[0] for r in per_date.filter(F.col("__landed") > F.coalesce("__stored", F.lit(0))).select(date_col).collect()]
    on_these = F.col(date_col).isin(behind)
    both = feed.filter(on_these).withColumn("__n", F.lit(1)).unionByName(
        history.filter(on_these).select(*columns).withColumn("__n", F.lit(-1)))
    return both.groupBy(*columns).agg(F.sum("__n").alias("__n")).filter("__n > 0") \
        .withColumn("__n", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__n")))).drop("__n")


def scd2_splice(history: DataFrame, landed: DataFrame, keys: Sequence[str], check_cols: Sequence[str],
                date_col: str = "record_date", now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Add feed rows of any date to a backfilled history, as a rebuild would have placed them.

    Returns ``(added, shortened)``: one new version per landed row, and the keys,
    ``valid_from``, ``valid_to`` and ``old_valid_to`` of the stored versions that
    now end earlier.  All other versions stay as they are.  Of the rows of a key
    and date, the one with the highest ``row_hash`` holds until the next date,
    stored or landed; the others end the day before they start.  So a stored
    version can be identified by its key and start among those that do not.

    Only stored versions that end on or after the first landed date are read,
    and each key is ordered by its dates, one narrow row per date.
    """
    keys, columns = list(keys), landed.columns
    rows = landed.withColumn("row_hash", row_hash(check_cols)) \
        .groupBy(*columns, "row_hash").agg(F.count(F.lit(1)).alias("__copies"))
    news = rows.groupBy(*keys, F.col(date_col).alias("valid_from")).agg(F.max("row_hash").alias("__new"))
    first = landed.agg(F.min(date_col)).first()[0]
    holding = history.filter((F.col("valid_to") >= F.col("valid_from")) & (F.col("valid_to") >= F.lit(first)))
    holding = null_safe_join(holding.select(*keys, "valid_from", F.col("row_hash").alias("__old"),
                                            F.col("valid_to").alias("old_valid_to")),
                             news.select(*keys).distinct(), keys, "left_semi")
    by_key = Window.partitionBy(*keys).orderBy("valid_from")
    dates = news.unionByName(holding, allowMissingColumns=True).groupBy(*keys, "valid_from").agg(
        *[F.max(c).alias(c) for c in ("__new", "__old", "old_valid_to")]) \
        .withColumn("__end", F.coalesce(F.date_sub(F.lead("valid_from").over(by_key), 1), _open())) \
        .withColumn("__wins", F.coalesce(F.col("__new") > F.col("__old"), F.col("__new").isNotNull()))
    before = F.date_sub("valid_from", 1)
    shortened = dates.withColumn("valid_to", F.when(F.col("__wins"), before).otherwise(F.col("__end"))) \
        .filter("valid_to < old_valid_to").select(*keys, "valid_from", "valid_to", "old_valid_to")

    placed = null_safe_join(rows.withColumn("valid_from", F.col(date_col)),
                            dates.filter("__new is not null").select(*keys, "valid_from", "__new", "__wins", "__end"),
                            [*keys, "valid_from"], "inner")
    holds = F.col("__wins") & (F.col("row_hash") == F.col("__new")) & (F.col("__copy") == 1)
    added = placed.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies")))).select(
        *columns, "row_hash", "valid_from", F.when(holds, F.col("__end")).otherwise(before).alias("valid_to"),
        F.lit(0).cast("int").alias("delete_flag"), _now(now).alias("updated_at"))
    return added, shortened


def empty_history(batch: DataFrame, business_date: dt.date | None = None) -> DataFrame:
    """A zero-row history with the batch's columns and the history columns."""
    d = F.lit(business_date).cast("date") if business_date else F.lit(None).cast("date")
    return batch.select(*batch.columns, F.lit(None).cast("string").alias("row_hash"),
                        d.alias("valid_from"), _open().alias("valid_to"),
                        F.lit(0).cast("int").alias("delete_flag"),
                        F.current_timestamp().alias("updated_at")).limit(0)


def live_on(history: DataFrame, day: dt.date, inclusive_end: bool = False,
            keep_later_deletes: bool = False) -> DataFrame:
    """Versions in force at the end of ``day``.

    Default: undeleted versions with ``valid_from <= day < valid_to`` (or no end),
    so a version ending exactly on ``day`` is left out.  ``inclusive_end`` keeps
    it; ``keep_later_deletes`` ignores the delete flag, which is set on the last
    live version of a key deleted later and would otherwise hide it here.
    """
    d = F.lit(day)
    end_ok = (F.col("valid_to") >= d) if inclusive_end else (F.col("valid_to") > d)
    cond = (F.col("valid_from") <= d) & (end_ok | F.col("valid_to").isNull())
    if not keep_later_deletes:
        cond = (F.col("delete_flag") == 0) & cond
    return history.filter(cond)


def month_end_snapshot(history: DataFrame, month: dt.date, columns: Sequence[str],
                       inclusive_end: bool = False, keep_later_deletes: bool = False,
                       now: dt.datetime | None = None) -> DataFrame:
    """Versions live at the month's last day, labelled ``snp_dt_mth_prtn = month``."""
    from ledgerloom.functions.dates import month_end
    live = live_on(history, month_end(month), inclusive_end, keep_later_deletes)
    return live.select(F.lit(month).alias("snp_dt_mth_prtn"), *columns,
                       _now(now).alias("last_updated_at"))


def as_of(history: DataFrame, day: dt.date, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Each non-NULL key as it stood on ``day``: the version with valid_from <= day <= valid_to."""
    d = F.lit(day)
    cond = (F.col("valid_from") <= d) & (F.col("valid_to") >= d)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return history.filter(cond).select(*columns, "valid_from")


def _null_key(keys: Sequence[str]) -> Column:
    return reduce(Column.__or__, [F.col(k).isNull() for k in keys])


def compare_batch(batch: DataFrame, keys: Sequence[str], date_col: str = "record_date") -> DataFrame:
    """One row per date and key without a NULL: the values of its smallest row, and ``__same``, whether all rows agree.

    One map-side-combined aggregation does the comparison: the smallest and
    largest row of a key agree exactly when all rows do.
    """
    others = [c for c in batch.columns if c not in keys and c != date_col]
    usable = batch.filter(~_null_key(keys))
    if not others:
        return usable.select(*batch.columns).distinct().withColumn("__same", F.lit(True))
    rows = usable.groupBy(*keys, date_col).agg(F.min(F.struct(*others)).alias("__lo"), F.max(F.struct(*others)).alias("__hi"))
    same = reduce(Column.__and__, [F.col(f"__lo.{c}").eqNullSafe(F.col(f"__hi.{c}")) for c in others])
    return rows.select(*[F.col(f"__lo.{c}").alias(c) if c in others else c for c in batch.columns], same.alias("__same"))


def prepare_batch(batch: DataFrame, keys: Sequence[str], date_col: str = "record_date",
                  compared: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a snapshot batch into usable rows and quarantine.

    Returns ``(clean, conflicts, quarantined)``: ``clean`` has one row per
    (key, date) whose rows are all identical (exact repeats count once);
    ``conflicts`` lists (key, date) pairs delivered with differing rows (NULL
    equal to NULL); ``quarantined`` holds the set-aside rows themselves, those
    with any NULL key part plus every row of a conflicting key, with a
    ``reason`` column.  ``compared`` is ``compare_batch`` of the batch, when the
    caller keeps it for several uses.
    """
    keys = list(keys)
    compared = compare_batch(batch, keys, date_col) if compared is None else compared
    clean = compared.filter("__same").select(*batch.columns)
    conflicts = compared.filter("NOT __same").select(*keys, date_col)
    bad_rows = batch.filter(~_null_key(keys)).join(conflicts, keys + [date_col], "left_semi") \
        .withColumn("reason", F.lit("conflicting_rows"))
    null_rows = batch.filter(_null_key(keys)).withColumn("reason", F.lit("null_key"))
    return clean, conflicts, null_rows.unionByName(bad_rows)


def scd2_changes(open_versions: DataFrame, clean_batch: DataFrame, conflicts: DataFrame,
                 keys: Sequence[str], check_cols: Sequence[str]) -> DataFrame:
    """Label keys of one day's batch against the open versions.

    One full outer join on the key gives, per key, ``change_type`` 'new' (no
    open version), 'changed' (tracked values differ, NULL equal to NULL),
    'unchanged' or 'missing' (open version, absent from the batch).  Keys
    quarantined that day are left out.  Columns: the keys, ``change_type``, the
    open version's columns prefixed ``t_`` and the batch row's prefixed ``s_``.
    """
    keys = list(keys)
    t = open_versions.select(*[F.col(c).alias(f"t_{c}") for c in open_versions.columns]) \
        .withColumn("__t", F.lit(True))
    s = clean_batch.select(*[F.col(c).alias(f"s_{c}") for c in clean_batch.columns]) \
        .withColumn("__s", F.lit(True))
    cond = None
    for k in keys:
        term = F.col(f"t_{k}") == F.col(f"s_{k}")
        cond = term if cond is None else cond & term
    j = t.join(s, cond, "full_outer")
    key_cols = [F.coalesce(F.col(f"s_{k}"), F.col(f"t_{k}")).alias(k) for k in keys]
    same = F.lit(True)
    for c in check_cols:
        same = same & F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}"))
    change = F.when(F.col("__t").isNull(), "new") \
        .when(F.col("__s").isNull(), "missing") \
        .when(same, "unchanged").otherwise("changed")
    labelled = j.select(*key_cols, change.alias("change_type"), *t.columns, *s.columns)
    quarantined_keys = conflicts.select(*keys).distinct()
    return labelled.join(quarantined_keys, keys, "left_anti").drop("__t", "__s")


def scd2_apply(history: DataFrame, batch: DataFrame, keys: Sequence[str], check_cols: Sequence[str],
               business_date: dt.date, date_col: str = "record_date",
               now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply one day's full snapshot to a history.

    Returns ``(history_after, open_after, quarantined)``.  Per key: an open
    version begun before the day closes at the day before, with delete flag 1
    if the key is absent and 0 if its tracked values changed; a present key
    without an open version then opens ``[day, OPEN_DATE]``.  A key whose open
    version begins on the day itself is left alone, so re-applying a day changes
    nothing.  NULL keys and keys delivered with differing rows are quarantined
    and left unchanged.  Closed versions pass through untouched; only open
    versions meet the batch, in one full outer join on the key.
    """
    keys = list(keys)
    d = F.lit(business_date)
    stamp = _now(now)
    day_batch = batch.filter(F.col(date_col) == d)
    clean, conflicts, quarantined = prepare_batch(day_batch, keys, date_col)
    clean = clean.withColumn("row_hash", row_hash(check_cols))
    is_open = F.col("valid_to") == _open()
    open_versions = history.filter(is_open)
    closed = history.filter(~is_open)
    labelled = scd2_changes(open_versions, clean, conflicts, keys, check_cols)
    hist_cols = history.columns
    began_before = F.col("t_valid_from") < d

    # Open versions: closed when missing or changed and begun before the day.
    old = labelled.filter(F.col("change_type") != "new")
    close_now = began_before & F.col("change_type").isin("missing", "changed")
    old_rows = old.select(*[
        (F.when(close_now, F.date_sub(d, 1)).otherwise(F.col("t_valid_to")) if c == "valid_to"
         else F.when(close_now, F.when(F.col("change_type") == "missing", 1).otherwise(0))
         .otherwise(F.col("t_delete_flag")) if c == "delete_flag"
         else F.when(close_now, stamp).otherwise(F.col("t_updated_at")) if c == "updated_at"
         else F.col(f"t_{c}")).alias(c)
        for c in hist_cols])
    # Keys left open by quarantine are not in ``labelled``: carry them over.
    untouched = open_versions.join(conflicts.select(*keys).distinct(), keys, "left_semi")

    inserts = labelled.filter((F.col("change_type") == "new")
                              | ((F.col("change_type") == "changed") & began_before))
    inserts = inserts.select(*[
        (d if c == "valid_from" else _open() if c == "valid_to"
         else F.lit(0) if c == "delete_flag" else stamp if c == "updated_at"
         else F.col(f"s_{c}")).alias(c) for c in hist_cols])
    started_today = history.filter(F.col("valid_from") == d).select(*keys).distinct()
    inserts = inserts.join(started_today, keys, "left_anti")

    after_open_side = old_rows.unionByName(untouched).unionByName(inserts)
    history_after = closed.unionByName(after_open_side)
    open_after = after_open_side.filter(is_open)
    return history_after, open_after, quarantined


def month_end_snapshots(history: DataFrame, first_month: dt.date, last_month: dt.date,
                        columns: Sequence[str], inclusive_end: bool = False,
                        now: dt.datetime | None = None) -> DataFrame:
    """Month-end snapshots for every month from ``first_month`` to ``last_month``, in one pass.

    A version with ``valid_from <= EOM < valid_to`` belongs to month M exactly
    when M runs from the month of ``valid_from`` to the month before the one of
    ``valid_to``; with ``inclusive_end``, to the month that ``valid_to`` is the last day of.  Each
    live version is expanded into those months instead of filtering the
    history once per month.  Same rows as ``month_end_snapshot`` per month.
    """
    live = month_end_spans(history, first_month, last_month, inclusive_end)
    return live.select(months_between(F.col(FIRST), F.col(LAST)).alias("snp_dt_mth_prtn"), *columns,
                       _now(now).alias("last_updated_at"))


#: Columns with the first and last month at whose end a version is live.
FIRST, LAST = "__first_month", "__last_month"


def months_between(first: Column, last: Column) -> Column:
    """One row for each month from ``first`` to ``last``."""
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def month_end_spans(history: DataFrame, first_month: dt.date, last_month: dt.date, inclusive_end: bool = False) -> DataFrame:
    """Versions live at a month end of the range, once each, with the months in ``FIRST`` and ``LAST``."""
    lo, hi = F.lit(first_month), F.lit(last_month)
    end_month = F.add_months(F.trunc("valid_to", "month"), -1)
    if inclusive_end:  # the month of ``valid_to`` counts only if that is its last day
        end_month = F.when(F.col("valid_to") == F.last_day("valid_to"), F.trunc("valid_to", "month")).otherwise(end_month)
    start = F.greatest(F.trunc("valid_from", "month"), lo)
    stop = F.least(F.coalesce(end_month, hi), hi)
    return history.filter(F.col("delete_flag") == 0).withColumns({FIRST: start, LAST: stop}).filter(F.col(FIRST) <= F.col(LAST))
