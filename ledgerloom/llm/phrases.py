"""Frequent phrases and how firmly their words belong together, by Toivonen's sampling.

A phrase can only be frequent if the two phrases one word shorter inside it
are.  A sample proposes the frequent phrases; one pass over all texts then
counts these and their negative border, the phrases whose shorter parts were all
proposed but which were not proposed themselves.  When a border phrase turns
out to be frequent, phrases that contain it may have been missed, and a further
pass counts all phrases around the missed ones.  That closes the search: a
frequent phrase that the first pass did not reach contains a border phrase that
it found frequent.

Between passes the proposed phrases are known by a bit table of bounded size.  It
never denies a phrase it holds; where it wrongly admits one, a phrase too many
is counted.  Phrases are counted under 125-bit keys; their words are looked up at
the end, in the sample first, and in all texts for those that it lacks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import read_table, written

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
#: One document in so many is in the sample.
SAMPLE_EVERY = 10
#: The sample proposes what it holds at least this share of the expected number of times.
SAMPLE_SHARE = 0.3
#: Bits for each phrase in the table that knows them, and the most a table may have (16 MB).
#: A fuller table lets more phrases be counted, never fewer.
PHRASE_BITS, TABLE_BITS = 16, 1 << 27
NO_LANGUAGE = "und"
#: Bytes of text worked on at a time, and phrases gathered before they are sent on.
CHUNK, GATHERED = 2_000_000, 2_000_000
#: Words whose hashes, and phrases whose counts, a task remembers before it starts anew.
REMEMBERED = 250_000

_BREAK = b"\xff"  # never part of UTF-8 text
_CLEANED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + _BREAK * 10)
_FACTORS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(29)


class WordHashes(dict):
    """Hashes of words, remembered; a break between pieces is zero."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        found = self[word] = 0 if word == _BREAK else xxhash.xxh64_intdigest(word) | 1
        return found


class PhraseTable:
    """A set of phrase keys as bits: three places for each key."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, keys: DataFrame, most_bits: int) -> PhraseTable:
        """A table of the keys in the written table ``keys(key)``, sized for their number."""
        bits = 1 << max(PHRASE_BITS * keys.count(), 1 << 12).bit_length()
        return cls(np.zeros(min(bits, most_bits) // 64, np.uint64)).with_keys(keys)

    @staticmethod
    def places(keys: np.ndarray, bits: int) -> list[np.ndarray]:
        mask = np.uint64(bits - 1)
        return [(keys * np.uint64(odd) >> _SHIFT) & mask
                for odd in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for place in self.places(keys, 64 * len(self.words)):
            found &= (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found

    def with_keys(self, keys: DataFrame) -> PhraseTable:
        """This table with the keys of ``keys(key)`` too.  At most as many rows as the table has words reach the driver."""
        bits, places = 64 * len(self.words), self.places

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                place = np.concatenate(places(batch.column("key").to_numpy().view(np.uint64), bits))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((place >> np.uint64(6)).astype(np.int64)),
                     pa.array((np.uint64(1) << (place & np.uint64(63))).view(np.int64))], names=["at", "bits"])

        found = keys.select("key").mapInArrow(run, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
        words = self.words.copy()
        words[found.column("at").to_numpy()] |= found.column("bits").to_numpy().view(np.uint64)
        return PhraseTable(words)


class _Rolling:
    """Keys of ever longer phrases at all places of a text.

    A key has two parts: a number with the phrase's length in the lowest three
    bits, by which tables know it, and one more that tells apart what shares it.
    """

    def __init__(self, hashes: np.ndarray, seed: int):
        self.hashes = hashes
        self.states = [np.full(len(hashes), seed, np.uint64), np.full(len(hashes), ~np.uint64(seed), np.uint64)]

    def keys(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        last = self.hashes[at + (length - 1)]
        for state, factor in zip(self.states, _FACTORS):
            mixed = (state[at] ^ last) * factor
            mixed ^= mixed >> _SHIFT
            state[at] = mixed
        return self.states[0][at] & ~np.uint64(7) | np.uint64(length), self.states[1][at]


def _words_left(hashes: np.ndarray) -> np.ndarray:
    """Number of words from each place to the end of its piece."""
    places = np.arange(len(hashes))
    breaks = np.where(hashes == 0, places, len(hashes))
    return np.minimum.accumulate(breaks[::-1])[::-1] - places


#: Length, places and both parts of the keys of the phrases of one length.
Phrases = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def with_known_parts(hashes: np.ndarray, seed: int, known: PhraseTable | None, longest: int) -> Iterator[Phrases]:
    """The phrases both of whose shorter parts ``known`` holds; all, without ``known``."""
    left, rolling = _words_left(hashes), _Rolling(hashes, seed)
    at = np.flatnonzero(left)
    for length in range(1, longest + 1):
        keys, checks = rolling.keys(at, length)
        yield length, at, keys, checks
        inside = np.zeros(len(hashes) + 1, bool)
        inside[at] = True if known is None else known.holds(keys)
        at = np.flatnonzero(inside[:-1] & inside[1:] & (left > length))


def around(hashes: np.ndarray, seed: int, missed: PhraseTable, longest: int) -> Iterator[Phrases]:
    """The phrases with a shorter phrase inside that ``missed`` holds."""
    left, rolling = _words_left(hashes), _Rolling(hashes, seed)
    within = np.zeros(len(hashes) + 1, bool)
    for length in range(1, longest + 1):
        at = np.flatnonzero(left >= length)
        keys, checks = rolling.keys(at, length)
        yield length, at[within[at]], keys[within[at]], checks[within[at]]
        within[at] |= missed.holds(keys)
        within[:-1] |= within[1:]


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """Texts of one language joined by breaks, some megabytes at a time."""
    waiting: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
        waiting.setdefault(lang, []).append(text.as_py())
        sizes[lang] = sizes.get(lang, 0) + len(waiting[lang][-1])
        if sizes[lang] > CHUNK:
            yield lang, b"\n".join(waiting.pop(lang))
            sizes[lang] = 0
    for lang, texts in waiting.items():
        yield lang, b"\n".join(texts)


def _words(text: bytes) -> list[bytes]:
    """Words in order, with a break between pieces."""
    return text.translate(_CLEANED).replace(_BREAK, b" " + _BREAK + b" ").split()


def _seed(lang: str) -> int:
    return xxhash.xxh64_intdigest(lang.encode(), 1)  # unlike the hash of the same letters as a word


def _key_batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64, copy=False).view(np.int64)) for c in columns],
                                      names=["key", "check", "n"][:len(columns)])


def _key_counts(gathered: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    if not gathered:
        return
    keys, checks = (np.concatenate(part) for part in zip(*gathered))
    order = np.argsort(keys)
    keys, checks = keys[order], checks[order]
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])][:len(keys)])
    counts = np.diff(np.r_[starts, len(keys)])
    for i in range(0, len(starts), 500_000):
        some = starts[i:i + 500_000]
        yield _key_batch(keys[some], checks[some], counts[i:i + 500_000])


def _all_words(lang: str) -> tuple[np.uint64, np.uint64]:
    """The key under which a language's words are all counted, with length 0."""
    return np.uint64(_seed(lang)) & ~np.uint64(7), np.uint64(_seed(lang))


def count_keys(texts: DataFrame, phrases: Callable[..., Iterator[Phrases]], table: PhraseTable | None, least: int,
               longest: int) -> DataFrame:
    """A written table ``(key, check, n)`` of what stands at least ``least`` times in ``texts(lang, text)``.

    ``phrases`` is ``with_known_parts`` or ``around`` and says, with ``table``,
    which phrases are counted.  Each language's number of words is there too.
    """
    shared = texts.sparkSession.sparkContext.broadcast(table)  # of bounded size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, gathered, size = WordHashes(), [], 0
        for batch in batches:
            for lang, text in _chunks(batch):
                words = _words(text)
                found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
                yield _key_batch(*np.array([_all_words(lang)]).T, np.array([np.count_nonzero(found)]))
                for _, _, keys, checks in phrases(found, _seed(lang), shared.value, longest):
                    gathered.append((keys, checks))
                    size += len(keys)
                if size > GATHERED:
                    yield from _key_counts(gathered)
                    gathered, size = [], 0
        yield from _key_counts(gathered)

    found = written(texts.mapInArrow(run, "key long, check long, n long").groupBy("key", "check")
                    .agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("key").bitwiseAND(7) == 0)))
    shared.destroy()
    return found


def phrase_texts(texts: DataFrame, frequent: PhraseTable, wanted: PhraseTable, longest: int) -> DataFrame:
    """A written table ``(key, check, lang, phrase, size)`` of the frequent phrases in ``texts`` that are wanted."""
    shared = texts.sparkSession.sparkContext.broadcast((frequent, wanted))  # of bounded size

    def rows(found: dict) -> pa.RecordBatch:
        keys, values = np.array(list(found), np.uint64).reshape(-1, 2), list(zip(*found.values())) or [(), (), ()]
        names = [pa.array(values[0], pa.string()), pa.array(values[1], pa.binary()).cast(pa.string()),
                 pa.array(values[2], pa.int32())]
        return pa.RecordBatch.from_arrays([*_key_batch(*keys.T.copy()).columns, *names],
                                          names=["key", "check", "lang", "phrase", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, (parts, sought), seen = WordHashes(), shared.value, {}
        for batch in batches:
            for lang, text in _chunks(batch):
                words = _words(text)
                found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
                seen[_all_words(lang)] = lang, b"", 0
                for length, at, keys, checks in with_known_parts(found, _seed(lang), parts, longest):
                    kept = np.flatnonzero(sought.holds(keys))
                    kept = kept[np.unique(checks[kept], return_index=True)[1]]
                    for key, check, i in zip(keys[kept].tolist(), checks[kept].tolist(), at[kept].tolist()):
                        if (key, check) not in seen:
                            seen[key, check] = lang, b" ".join(words[i:i + length]), length
                if len(seen) > REMEMBERED:
                    yield rows(seen)
                    seen = {}
        yield rows(seen)

    found = written(texts.mapInArrow(run, "key long, check long, lang string, phrase string, size int")
                    .dropDuplicates(["key", "check"]))
    shared.destroy()
    return found


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS,
                     sample_every: int = SAMPLE_EVERY, table_bits: int = TABLE_BITS) -> DataFrame:
    """``(lang, phrase, size, n)``: every phrase of up to ``longest`` words that stands ``min_count`` times in its language.

    ``docs`` has ``doc_id``, ``text`` and ``lang``.  Texts are lower-cased (A-Z)
    and cut into pieces at punctuation and line ends; a phrase lies within one
    piece, overlapping ones all count.  A row of size 0 gives each language's
    number of words.  A null text counts as empty, a null language as ``und``.
    Repeated rows each count.  An empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string")) \
        .filter("text is not null")
    sample = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(sample_every)) == 0)
    texts, sample = texts.select("lang", "text"), sample.select("lang", "text")
    proposed_at = max(2, int(SAMPLE_SHARE * min_count / sample_every))
    known = PhraseTable.of(count_keys(sample, with_known_parts, None, proposed_at, longest), table_bits)
    frequent = count_keys(texts, with_known_parts, known, min_count, longest)
    missed = _outside(frequent, known, longest)
    if not missed.isEmpty():
        frequent = written(frequent.unionByName(
            count_keys(texts, around, PhraseTable.of(missed, table_bits), min_count, longest)).dropDuplicates(["key", "check"]))
    parts = PhraseTable.of(frequent, table_bits)
    named = phrase_texts(sample, parts, parts, longest)
    nameless = written(frequent.join(named, ["key", "check"], "left_anti"))
    if not nameless.isEmpty():
        named = named.unionByName(phrase_texts(texts, parts, PhraseTable.of(nameless, table_bits), longest)) \
            .dropDuplicates(["key", "check"])
    return written(frequent.join(named, ["key", "check"]).select("lang", "phrase", "size", "n"))


def _outside(keys: DataFrame, known: PhraseTable, longest: int) -> DataFrame:
    """A written table of the keys that ``known`` lacks and that longer phrases may hold."""
    shared = keys.sparkSession.sparkContext.broadcast(known)  # of bounded size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("key").to_numpy().view(np.uint64)
            length = found & np.uint64(7)
            yield batch.filter(pa.array(~shared.value.holds(found) & (length > 0) & (length < longest)))

    missed = written(keys.select("key").mapInArrow(run, "key long"))
    shared.destroy()
    return missed


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS, top: int = TOP,
                 **mining: int) -> DataFrame:
    """The ``top`` phrases of each language whose words stand together most firmly.

    A phrase of ``a`` occurrences, cut into parts of ``l`` and ``r``, scores
    ``floor(1000 * a * n / (l * r))`` among ``n`` words; its weakest cut counts,
    the first one on a tie.  A phrase that only stands inside a longer one is
    left out.  Odd input is treated as in ``frequent_phrases``.
    """
    found = frequent_phrases(docs, min_count, longest, **mining)
    counts = found.filter("size > 0").select("lang", "phrase", "n")
    words = found.filter("size = 0").select("lang", "n")
    phrases = found.filter("size > 1").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))) \
        .withColumn("first", F.expr("substring_index(phrase, ' ', cut)")) \
        .withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]) \
        .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]) \
        .join(words, "lang")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "anlr"}
    over, under = wide["a"] * wide["n"] * F.lit(1000).cast("decimal(4,0)"), wide["l"] * wide["r"]
    scored = cuts.withColumns({"over": over.cast("decimal(38,0)"), "under": under.cast("decimal(38,0)")}) \
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r")).alias("worst"))
    # A longer phrase as frequent as this one passes through one that is a word longer.
    longer = phrases.filter("size > 2").select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.join(longer, ["lang", "phrase"], "left").filter("longer is null or longer < a") \
        .select("lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score") \
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top) \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
