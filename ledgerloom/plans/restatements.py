"""How each month's transaction totals still move after month end."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_end
from ledgerloom.functions.sums import as_double, exact_parts
from ledgerloom.plans.reports import FIRST_MONTH, LAST_MONTH
from ledgerloom.sources.feeds import load

LAST_KNOWN = dt.date(2027, 1, 31)

MONTH_RESTATEMENT_TRIANGLE_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) r(m)),
ends AS (SELECT last_day(CAST(m AS DATE)) AS known_on FROM range(DATE '2025-01-01', DATE '2027-02-01', INTERVAL 1 MONTH) r(m)),
rows AS (SELECT DISTINCT * FROM transactions WHERE tran_id IS NOT NULL),
known AS (SELECT e.known_on, t.*, max(record_date) OVER (PARTITION BY e.known_on, tran_id) AS latest
          FROM rows t JOIN ends e ON t.record_date <= e.known_on)
SELECT m.month, e.known_on, count(k.tran_id) AS transactions,
       coalesce(sum(CASE WHEN k.tran_type = 'Debit' THEN k.amount END), 0) AS debit_amount,
       coalesce(sum(CASE WHEN k.tran_type = 'Credit' THEN k.amount END), 0) AS credit_amount
FROM months m JOIN ends e ON e.known_on >= m.month
LEFT JOIN known k ON k.known_on = e.known_on AND k.record_date = k.latest AND date_trunc('month', k.tran_date) = m.month
GROUP BY ALL
"""


def month_restatement_triangle(spark: SparkSession, data_dir: str, first_month: dt.date = FIRST_MONTH,
                               last_month: dt.date = LAST_MONTH, last_known: dt.date = LAST_KNOWN) -> DataFrame:
    """Every month's count and amounts as they were known at each month end from its own on.

    A transaction counts as last delivered by that day: a correction takes the
    place of the earlier row and may move it to another month.  Each delivered
    row adds to its month at the end of the month it landed in, and is taken back
    when a later delivery replaces it.  These few signed sums per month are then
    added up over the month ends.  They are whole numbers until the end, so what
    is added and taken back leaves no trace.
    """
    rows = load(spark, data_dir, "transactions").filter("tran_id is not null").distinct()
    day = F.unix_date("record_date")
    later = Window.partitionBy("tran_id").orderBy(day).rangeBetween(1, Window.unboundedFollowing)
    amount = exact_parts(F.col("amount"))
    versions = rows.withColumn("replaced", F.min("record_date").over(later)) \
        .filter(F.col("tran_date").between(F.lit(first_month), F.lit(month_end(last_month)))) \
        .select(F.trunc("tran_date", "month").alias("month"), "record_date", "replaced",
                F.when(F.col("tran_type") == "Debit", amount).alias("debit"),
                F.when(F.col("tran_type") == "Credit", amount).alias("credit"))
    moves = versions.select("month", "debit", "credit", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("record_date").alias("day")),
        F.struct(F.lit(-1).alias("sign"), F.col("replaced").alias("day")))).alias("move")).filter("move.day is not null")
    sign = F.col("move.sign").cast("decimal(1,0)")
    figures = ("transactions", "debit", "credit")
    moved = moves.groupBy("month", F.greatest(F.last_day("move.day"), F.last_day("month")).alias("known_on")).agg(
        F.sum("move.sign").cast("decimal(38,0)").alias("transactions"),
        *[F.sum(F.when(sign > 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in figures[1:]])
    # One row per pair of months.
    grid = spark.range(1).select(F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("interval 1 month"))).alias("month")) \
        .select("month", F.explode(F.transform(F.sequence("month", F.trunc(F.lit(last_known), "month"), F.expr("interval 1 month")),
                                               lambda m: F.last_day(m))).alias("known_on"))
    so_far = Window.partitionBy("month").orderBy("known_on").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = grid.join(moved, ["month", "known_on"], "left").select(
        "month", "known_on", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in figures])
    return totals.select("month", "known_on", F.col("transactions").cast("long").alias("transactions"),
                         as_double(F.col("debit")).alias("debit_amount"), as_double(F.col("credit")).alias("credit_amount"))
