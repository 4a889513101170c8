"""Daily applies that hold back a snapshot which looks cut off.

Daily mode takes a missing key for a deleted one, so half a file would close
half the history.  Each date is therefore judged first, by the share of open keys
that its snapshot lacks.  The verdict is stored before anything else of the
date, so that a stopped run goes on with the date it was at and judges none twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.history import prepare_batch
from ledgerloom.operators.replay import distinct_dates
from ledgerloom.plans.daily_jobs import apply_snapshots, daily_history
from ledgerloom.plans.runs import run_store
from ledgerloom.schemas import DAILY_FEEDS, OPEN_DATE, FeedSpec
from ledgerloom.sources.feeds import load
from ledgerloom.sources.store import TableStore, part_name

VERDICTS = "guarded_applies"
HELD, APPLIED = "held", "applied"
MAX_MISSING = 0.01
_COLUMNS = ("table_name string, record_date date, open_keys long, missing_keys long, null_key_rows long, "
            "conflicting_keys long, outcome string")


def judge(history: DataFrame | None, day_rows: DataFrame, spec: FeedSpec, max_missing: float) -> tuple[int, int, int, int, str]:
    """Open keys, those missing that day, rows with a NULL key, keys in conflict, and whether to apply the day."""
    keys = list(spec.keys)
    _, conflicts, _ = prepare_batch(day_rows, keys)
    has_null = F.expr(" or ".join(f"{k} is null" for k in keys))
    open_keys = missing = 0
    if history is not None:
        delivered = day_rows.select(*keys).distinct().withColumn("__delivered", F.lit(1))
        open_keys, missing = history.filter(F.col("valid_to") == F.lit(OPEN_DATE)).select(*keys).distinct() \
            .join(delivered, keys, "left").agg(F.count(F.lit(1)), F.count_if(F.col("__delivered").isNull())).first()
    outcome = HELD if missing > max_missing * open_keys else APPLIED
    return open_keys, missing, day_rows.filter(has_null).count(), conflicts.count(), outcome


def guarded_apply(store: TableStore, name: str, spec: FeedSpec, snapshots: DataFrame, max_missing: float) -> None:
    """Judge and apply every date of one snapshot table that has no verdict yet; keep held rows in ``<history>_held``."""
    table = f"{spec.history}_guarded"
    snapshots = snapshots.select(*spec.columns)
    for day in distinct_dates(snapshots):
        day_rows = snapshots.filter(F.col("record_date") == F.lit(day))
        part = f"table={name}/{part_name('record_date', day)}"
        stored = store.read(VERDICTS, parts=[part])
        if stored is None:
            applied = store.applied_through(table)
            if applied is not None and day <= applied:
                raise ValueError(f"{name}: {day} is not later than the last applied date {applied}")
            found = judge(daily_history(store, table, spec), day_rows, spec, max_missing)
            store.replace(VERDICTS, store.spark.createDataFrame([(name, day, *found)], _COLUMNS), part)
            outcome = found[-1]
        else:
            outcome = stored.first()["outcome"]
        if outcome == APPLIED:
            if day not in store.applied_dates(table):
                apply_snapshots(store, table, spec, snapshots, [day])
        elif part_name("record_date", day) not in store.current_paths(f"{spec.history}_held"):
            store.replace(f"{spec.history}_held", day_rows, part_name("record_date", day))


def guarded_daily_apply(spark: SparkSession, data_dir: str, max_missing: float = MAX_MISSING,
                        store: TableStore | None = None) -> DataFrame:
    """Apply the daily snapshots to the four histories, date by date; return the verdict on each.

    A date is held back, and its history left as it was, if more than the share
    ``max_missing`` of the open keys have no row that day.  The next date is
    compared with that same history.
    """
    store = store or run_store(spark)
    for name, spec in DAILY_FEEDS.items():
        guarded_apply(store, name, spec, load(spark, data_dir, name), max_missing)
    return store.read(VERDICTS)
