"""Quality rules with risk-controlled thresholds.

Some texts fail by fixed limits.  The others are measured on several scales
where higher means worse, such as the share of symbols.  Where to cut is
learned from labelled documents, per language: one half proposes ever stricter
sets of cutoffs, the other half tests them in that order.  A set may only be used
if an exact binomial bound guarantees that it rejects few good documents, for
it and all laxer sets.  Testing stops at the first set that fails, so only the
number of languages has to be corrected for.

Languages with too few labels to guarantee anything, or none, share one set of
cutoffs, which is tested on all of them together.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import carried, read_table, written

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: What each scale counts, in thousandths.
SCALES = ("symbols", "repeats", "repeated_lines", "capitals", "exclamations", "long_words")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Shares of good documents that the proposed cutoff sets leave above each scale's cutoff.
TAILS = (0.0, 0.0005, 0.001, 0.002, 0.004, 0.008)
MAX_FALSE_REJECTION = 0.01
CONFIDENCE = 0.95
#: The languages without thresholds of their own.
OTHER = "other"
_CAPITALS = bytes(range(65, 91))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered, reach = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(at, reach)
            reach = at + 3
    return covered


def measure(text: str) -> tuple[int, ...]:
    """The counts of one text, then its place on each scale."""
    raw = text.encode()
    words = raw.split()
    n = len(words)
    chars = len(text) - sum(text.count(c) for c in SPACE)
    symbols = sum(text.count(c) for c in SYMBOLS)
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    doubled, repeats = len(lines) - len(set(lines)), repeated_words(words)
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    return (n, chars, symbols, doubled, repeats,
            1000 * symbols // max(chars, 1), 1000 * repeats // max(n, 1), 1000 * doubled // max(len(lines), 1),
            1000 * capitals // max(chars, 1), 1000 * text.count("!") // max(n, 1), 100 * chars // max(n, 1))


def _measured(texts: pa.Array) -> pa.Array:
    rows = zip(*[measure(t or "") for t in texts.to_pylist()]) if len(texts) else [()] * (len(COUNTS) + len(SCALES))
    return pa.StructArray.from_arrays([pa.array(r, pa.int64()) for r in rows], names=[*COUNTS, *SCALES])


def measures(text: str) -> Column:
    """Counts and scales of the text column as one struct."""
    kind = ", ".join(f"{n}: long" for n in (*COUNTS, *SCALES))
    return F.arrow_udf(_measured, f"struct<{kind}>")(F.col(text).cast("string"))


def base_failed(m: str = "m") -> Column:
    return (F.col(f"{m}.n_words") < MIN_WORDS) | (
        100 * F.col(f"{m}.n_repeat_words") > MAX_REPEAT_PERCENT * F.col(f"{m}.n_words"))


def _beta_share(a: float, b: float, x: float) -> float:
    """The regularised incomplete beta function, by its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - _beta_share(b, a, 1 - x)
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1))
    total, m = d, 1
    while m < 100_000:
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 / (1 + step * d)
            c = 1 + step / c
            total *= c * d
        if abs(c * d - 1) < 1e-12:
            break
        m += 1
    return front * total


def upper_bound(hits: int, trials: int, error: float) -> float:
    """The largest rate at which ``hits`` or fewer in ``trials`` still has a chance of ``error``."""
    if hits >= trials:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(60):
        rate = (low + high) / 2
        # P(X <= hits) falls as the rate grows.
        low, high = (rate, high) if _beta_share(trials - hits, hits + 1, 1 - rate) > error else (low, rate)
    return high


def testable(good: dict[str, int], max_false_rejection: float, error: float) -> list[str]:
    """The languages with enough good holdout documents for a test of their own, beside one of all others."""
    ranked = sorted(good, key=lambda lang: (-good[lang], lang))
    for tests in range(len(ranked) + 1, 1, -1):
        # Without a single rejection, so many documents prove the bound.
        needed = math.log(error / tests) / math.log1p(-max_false_rejection)
        if good[ranked[tests - 2]] >= needed:
            return ranked[:tests - 1]
    return []


@dataclass(frozen=True)
class Cutoffs:
    """The largest value that passes, per scale, in one stratum; and what the holdout showed."""

    stratum: str
    limits: tuple[int, ...]
    good: int
    good_rejected: int
    bound: float


def _proposals(rows: list) -> dict[str, list[tuple[int, ...]]]:
    """Per stratum, one cutoff set per tail, from histograms of good documents."""
    histograms: dict[tuple[str, int], Counter] = {}
    for stratum, scale, value, n in rows:
        histograms.setdefault((stratum, scale), Counter())[value] += n
    found = {}
    for stratum in {s for s, _ in histograms}:
        sets = []
        for tail in TAILS:
            limits = []
            for scale in range(len(SCALES)):
                counts = histograms[stratum, scale]
                spare, limit = int(tail * counts.total()), max(counts)
                for value in sorted(counts, reverse=True):
                    limit = value
                    if spare < counts[value]:
                        break
                    spare -= counts[value]
                limits.append(limit)
            sets.append(tuple(limits))
        found[stratum] = sets
    return found


def fit_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                confidence: float = CONFIDENCE) -> list[Cutoffs]:
    """Choose cutoffs per language from ``measured(doc_id, lang, m)`` and ``labels(doc_id, quality)``.

    Of the sets that pass, the one that tells bad from good best on the proposing
    half is taken, the laxer one on a tie.  A stratum for which no set can be
    vouched for has no limits.
    """
    known = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = written(measured.filter(~base_failed()).join(known, "doc_id").select(
        F.coalesce("lang", F.lit(OTHER)).alias("lang"), (F.col("quality") > 0).alias("good"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("proposes"),
        F.array(*[F.col(f"m.{s}") for s in SCALES]).alias("place")))
    # One row per labelled language.
    good = {r["lang"]: r["count"] for r in rows.filter("good and not proposes").groupBy("lang").count().collect()}
    good.pop(OTHER, None)
    common = testable(good, max_false_rejection, 1 - confidence)
    rows = rows.withColumn("stratum", F.when(F.col("lang").isin(common), F.col("lang")).otherwise(F.lit(OTHER)))
    sets = _proposals(rows.filter("good and proposes").select("stratum", F.posexplode("place").alias("scale", "value"))
                      .groupBy("stratum", "scale", "value").count().collect())
    if not sets:
        return []
    tried = rows.sparkSession.createDataFrame(
        [(s, i, list(limits)) for s, found in sets.items() for i, limits in enumerate(found)],
        "stratum string, step int, limits array<long>")
    over = F.exists(F.arrays_zip("place", "limits"), lambda p: p["place"] > p["limits"])
    counted = rows.join(F.broadcast(tried), "stratum").groupBy("stratum", "step").agg(
        F.count_if(F.col("good") & ~F.col("proposes")).alias("good"),
        F.count_if(F.col("good") & ~F.col("proposes") & over).alias("good_rejected"),
        F.count_if(~F.col("good") & F.col("proposes") & over).alias("caught"),
        F.count_if(F.col("good") & F.col("proposes") & over).alias("lost")).collect()
    error, best, failed = (1 - confidence) / len(sets), {}, set()
    for r in sorted(counted, key=lambda r: r["step"]):
        bound = upper_bound(r["good_rejected"], r["good"], error)
        if bound > max_false_rejection:
            failed.add(r["stratum"])
        worth = r["caught"] - r["lost"]
        if r["stratum"] not in failed and worth > best.get(r["stratum"], (0,))[0]:
            best[r["stratum"]] = worth, Cutoffs(r["stratum"], sets[r["stratum"]][r["step"]], r["good"], r["good_rejected"], bound)
    return [best[s][1] if s in best else Cutoffs(s, (), 0, 0, 1.0) for s in sorted({*common, *best})]


def passes(cutoffs: list[Cutoffs], lang: str = "lang", m: str = "m") -> Column:
    """Whether a measured text passes the fixed limits and its language's cutoffs, or the shared ones if it has none of its own."""
    verdict = F.lit(True)
    for c in sorted(cutoffs, key=lambda c: c.stratum != OTHER):
        within = F.lit(True)
        for scale, limit in zip(SCALES, c.limits):
            within = within & (F.col(f"{m}.{scale}") <= limit)
        verdict = within if c.stratum == OTHER else F.when(F.coalesce(F.col(lang) == c.stratum, F.lit(False)), within).otherwise(verdict)
    return ~base_failed(m) & verdict


def _measured_table(docs: DataFrame) -> DataFrame:
    return written(docs.select("doc_id", "lang", measures("text").alias("m")))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs(doc_id, text, lang)``.

    A null or empty text has no words and fails.  Repeated rows get the same
    verdict; rows without doc_id or language are judged too.  Without usable
    labels only the fixed limits apply.  An empty table gives an empty result.
    """
    measured = _measured_table(docs)
    cutoffs = fit_cutoffs(measured, labels)
    return measured.select("doc_id", *[F.col(f"m.{c}") for c in COUNTS], base_failed().alias("base_failed"),
                           passes(cutoffs).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged.

    A null or empty text fails; repeated rows stay or go together; rows without
    doc_id or language are judged too.  An empty table gives an empty result.

    Texts are measured again for the filter, which costs less than sending
    them across the cluster to meet their verdict.
    """
    cutoffs = fit_cutoffs(_measured_table(docs), labels)
    rows = carried(docs).withColumn("m", measures("row.text"))
    return rows.filter(passes(cutoffs, "row.lang")).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for all documents, with cutoffs learned from the labelled ones."""
    return judged(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
