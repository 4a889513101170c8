"""SimHash near-duplicate grouping through deletion-variant signatures.

Two 64-bit fingerprints at most four bits apart, cut into three segments,
agree in at least one segment but for a single bit.  Each distinct fingerprint
is therefore indexed under 64 keys: a segment with one of its bits left out.
Equal keys bring candidates together, the full bit distance verifies them, and
connected components join the links into groups.

Copies share a fingerprint and are collapsed before anything is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import carried, read_table, written
from ledgerloom.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Bit ranges of the three segments.
SEGMENTS = ((0, 22), (22, 43), (43, 64))
#: Key groups up to this size are compared pair by pair; larger ones by growing clusters.
SMALL_GROUP = 32
#: Tasks over which the fingerprints of one component are dealt when they learn its name.
SPREAD = 64
_LOW_BITS = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes | None, size: int = SHINGLE_WORDS) -> list[int]:
    """XXH64 of every run of ``size`` lower-cased words, repeats included."""
    words = (text or b"").lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], HASH_SEED)
            for a, b in zip(starts[:-size].tolist(), (starts[size:] - 1).tolist())]


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """One fingerprint per document: the bits set in over half of its hashes.

    ``hashes`` holds all documents' hashes back to back, ``lengths`` how many
    each has.  Eight bit columns are counted per pass, one in each byte, over
    runs of at most 255 hashes so that no byte overflows.
    """
    out = np.zeros(len(lengths), np.uint64)
    full = np.flatnonzero(lengths)
    if not len(full):
        return out
    size = lengths[full]
    runs = -(-size // 255)
    first_run = np.cumsum(runs) - runs
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    run_start = np.repeat(np.cumsum(size) - size, runs) + within * 255
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & _LOW_BITS
        sums = np.add.reduceat(lanes, run_start).view(np.uint8).reshape(-1, 8)
        counts = np.add.reduceat(sums.astype(np.int64), first_run, axis=0)
        for byte in range(8):
            is_set = (2 * counts[:, byte] > size).astype(np.uint64)
            out[full] |= is_set << np.uint64(8 * byte + bit)
    return out


def _fingerprint_batches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, lengths = [np.zeros(0, np.uint64)], []
            for text in batch.column("text").cast(pa.binary()):
                found = np.array(shingle_hashes(text.as_py(), size), np.uint64)
                hashes.append(found)
                lengths.append(len(found))
            prints = majority_bits(np.concatenate(hashes), np.array(lengths, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])
    return run


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row; a text without words has fingerprint zero."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_fingerprint_batches(shingle_words), "doc_id long, fingerprint long")


def variant_keys(fingerprint: str) -> F.Column:
    """The 64 index keys of a fingerprint: per bit, its segment without that bit, and the bit's number."""
    keys = []
    for low, high in SEGMENTS:
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            signed = mask - (1 << 64) if mask >> 63 else mask
            segment = F.shiftrightunsigned(F.col(fingerprint).bitwiseAND(F.lit(signed)), low)
            keys.append(segment * 64 + bit)
    return F.array(*keys)


def _grow_clusters(group: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected in one large key group, at most one per member."""
    while len(group) > 1:
        frontier, group = [group[0]], group[1:]
        while frontier and len(group):
            centre = frontier.pop()
            near = np.bitwise_count(group ^ centre) <= distance
            if near.any():
                hits = group[near]
                yield np.full(len(hits), centre), hits
                frontier.extend(hits)
                group = group[~near]


def links_within(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links between fingerprints of equal key; ``keys`` is sorted."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    left, right = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for step in range(1, min(SMALL_GROUP, int(sizes.max()))):
        same = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        a, b = prints[same], prints[same + step]
        near = np.bitwise_count(a ^ b) <= distance
        left.append(a[near])
        right.append(b[near])
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        for a, b in _grow_clusters(prints[start:start + size], distance):
            left.append(a)
            right.append(b)
    return np.concatenate(left), np.concatenate(right)


def _link_batches(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by key; whole key groups are compared, the last one waits for more."""
        keys, prints, waiting = [], [], 0

        def compared(last: bool) -> Iterator[pa.RecordBatch]:
            k, p = np.concatenate(keys), np.concatenate(prints)
            cut = len(k) if last else int(np.searchsorted(k, k[-1]))
            keys[:], prints[:] = [k[cut:]], [p[cut:]]
            if cut:
                a, b = links_within(k[:cut], p[:cut].view(np.uint64), distance)
                pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs[:, i].copy().view(np.int64)) for i in (0, 1)], names=["u", "v"])

        for batch in batches:
            keys.append(batch.column("key").to_numpy())
            prints.append(batch.column("fingerprint").to_numpy())
            waiting += len(batch)
            if waiting >= 500_000:
                yield from compared(last=False)
                waiting = 0
        if keys:
            yield from compared(last=True)
    return run


def fingerprint_links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(u, v)`` that connect distinct fingerprints at most ``distance`` (up to 5) bits apart."""
    if not 0 <= distance <= 5:
        raise ValueError("three segments with one free bit each find distances up to 5")
    keyed = distinct.select(F.explode(variant_keys("fingerprint")).alias("key"), "fingerprint")
    return keyed.repartition("key").sortWithinPartitions("key") \
        .mapInArrow(_link_batches(distance), "u long, v long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over fingerprints at most
    ``distance`` bits apart.  A null text counts as empty; documents without
    words share fingerprint zero and so one group.  Rows that repeat a doc_id
    each get their own line.  A null doc_id stays null and never names a group.
    An empty table gives an empty result.
    """
    prints = written(fingerprints(docs, shingle_words))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    components = connected_components(fingerprint_links(first.select("fingerprint"), distance))
    placed = first.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    smallest = placed.filter("component is not null").groupBy("component").agg(F.min("first_doc").alias("component_id"))
    # One component may hold a third of all fingerprints, so each meets its name in SPREAD places.
    named = placed.withColumn("component", F.coalesce("component", "fingerprint")) \
        .withColumn("place", F.pmod(F.xxhash64("fingerprint"), F.lit(SPREAD))) \
        .join(smallest.withColumn("place", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long")))),
              ["component", "place"], "left") \
        .select("fingerprint", F.coalesce("component_id", "first_doc").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one of smallest doc_id.

    Of rows that repeat a doc_id one stays, and so it is with rows that have no
    doc_id and the same text.
    """
    groups = near_duplicate_groups(docs, shingle_words, distance)
    later = groups.filter(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("id")).distinct()
    rows = carried(docs, id="doc_id", text="text") \
        .withColumn("text", F.when(F.col("id").isNull(), F.xxhash64("text")))
    return rows.join(later, "id", "left_anti").dropDuplicates(["id", "text"]).select("row.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hex digits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
