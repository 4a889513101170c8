"""What each quality filter removes, alone and together with the others.

Five filters run one after the other, and what one removes depends on those
before it.  The audit treats them as a game: a coalition of filters is worth
the documents that at least one of them removes.  The game's Hart-Mas-Colell
potential follows from the 32 coalitions by recursion; a filter's Shapley value,
its fair share of the removals, is the potential of all filters minus the one
without it.  A filter's step in an order is the difference between the two
coalitions before and after it, so no order is ever run.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import read_table

#: A: few words; B: few distinct words; C: many capitals; D: signs; E: copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SIGNS = "#$%&*|"
EVERY = (1 << len(FILTERS)) - 1
_CAPITALS = bytes(range(65, 91))


def failures(text: str) -> int:
    """Bits of the filters A to D that reject a text; bit 0 stands for A."""
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * len(text)) << 2
            | any(sign in text for sign in SIGNS) << 3)


def _failures(texts: pa.Array) -> pa.Array:
    return pa.array([failures(t.as_py() or "") for t in texts], pa.int32())


def failed_filters(docs: DataFrame) -> DataFrame:
    """``(doc_id, lang, failed)`` for every row: the bits of all filters it fails.

    A copy is a row whose text a smaller doc_id has too.  Texts meet by digest,
    one row per distinct text, and only that row's doc_id goes back to the
    documents, so a text that a third of them share makes no large group.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", "lang", F.arrow_udf(_failures, "int")(text).alias("failed"),
                       F.sha2(text, 256).alias("digest"))
    first = docs.groupBy(F.sha2(text, 256).alias("digest")).agg(F.min("doc_id").alias("doc_id")) \
        .filter("doc_id is not null").withColumn("is_first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return rows.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "lang", F.col("failed").bitwiseOR(F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"))


def scaled_potentials(worth: Column) -> list[Column]:
    """Potential of every coalition, times the factorial of its size, which keeps it whole.

    The potential of S is its worth plus the potentials of all coalitions one
    filter smaller, divided by the size of S.
    """
    found = [F.lit(0).cast("long")]
    for s in range(1, EVERY + 1):
        smaller = [found[s & ~(1 << i)] for i in range(len(FILTERS)) if s >> i & 1]
        found.append(reduce(Column.__add__, smaller, worth[s] * math.factorial(len(smaller) - 1)))
    return found


def _coalition(order: str, length: Column) -> Column:
    """The coalition of the first ``length`` filters of an order."""
    return reduce(Column.__add__, [F.when(F.instr(order, name) <= length, 1 << i).otherwise(0)
                                   for i, name in enumerate(FILTERS)])


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language, order of the filters and step, from ``docs(doc_id, text, lang)``.

    A null text counts as empty, a null language as the part named by the empty
    string.  Rows that repeat a doc_id each count; rows without one count, but
    neither are copies nor make others so.  Documents without labels are
    neither good nor toxic.  An empty table gives an empty result.

    Documents are counted once per language; all else follows from those counts.
    """
    known = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = failed_filters(docs).join(known, "doc_id", "left")
    counted = rows.groupBy(F.coalesce("lang", F.lit("")).alias("part"), "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    def removed(column: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(F.lit(s)) != 0, F.col(column)).otherwise(0))
                         for s in range(EVERY + 1)])

    games = counted.groupBy("part").agg(F.sum("n").alias("total"), removed("n").alias("worth"),
                                        removed("good").alias("good"), removed("toxic").alias("toxic"))
    games = games.withColumn("potential", F.array(*scaled_potentials(F.col("worth"))))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    every = games.withColumn("filter_order", F.explode(orders)) \
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))) \
        .withColumns({"earlier": _coalition("filter_order", F.col("step") - 1),
                      "later": _coalition("filter_order", F.col("step"))})

    def at(column: str, coalition: Column) -> Column:
        return F.get(column, coalition)

    everyone, alone = F.lit(EVERY), F.col("later") - F.col("earlier")
    others = everyone - alone
    here = at("worth", F.col("later")) - at("worth", F.col("earlier"))
    return every.select(
        "part", "filter_order", "step",
        (F.col("total") - at("worth", F.col("later"))).alias("kept"),
        here.alias("removed"),
        (at("worth", alone) - here).alias("redundant"),
        (at("worth", everyone) - at("worth", others)).alias("unique_fails"),
        (at("good", F.col("later")) - at("good", F.col("earlier"))).alias("good_lost"),
        (at("toxic", F.col("later")) - at("toxic", F.col("earlier"))).alias("toxic_lost"),
        (at("potential", everyone) - len(FILTERS) * at("potential", others)).alias("shapley"))


def document_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters' interactions over all documents; ``shapley`` is summed over all orders, not averaged."""
    return filter_interactions(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
