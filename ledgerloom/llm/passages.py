"""Removal of passages that an earlier document already holds, by blockwise suffix sorting.

Every string of ``window`` bytes that also starts in a document with a smaller
doc_id is removed.  Finding them is a suffix-array question: which suffixes
agree in their first ``window`` bytes?  The corpus is far too large for one
array, so suffixes are dealt into buckets and one bucket is sorted at a time:

1. A cover sample is drawn from each text: in every window, the 24 bytes with
   the smallest hash.  Equal windows hold the same sample at the same offset
   wherever they stand, which is what a difference cover is for.
2. Sample hashes alone are compared first.  Text around a sample that no other
   document has cannot repeat and is never sent anywhere.
3. The surviving samples travel with their surroundings to the bucket of their
   hash.  There they are sorted once forwards and once backwards; a window's
   place in the order follows from the two ranks of its sample, so long ties
   are settled by table look-up and memory is bounded by the bucket.

Documents lie in blocks of bounded size.  A block sends each distinct sample
once, however often its documents repeat it, so a passage shared by a third of
all documents still reaches its bucket as one entry per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import carried, read_table

WINDOW = 50
#: Long enough that few samples agree by chance.
SAMPLE = 24
#: Text per block of documents and per bucket of samples.  Each is the working set of one task.
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20
_STRIDE = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def pack(*arrays: np.ndarray) -> bytes:
    """Integer arrays of one length as compressed bytes, byte planes apart."""
    planes = [a.view(np.uint8).reshape(len(a), a.itemsize).T for a in arrays]
    raw = np.concatenate(planes).tobytes() if len(arrays[0]) else b""
    return len(arrays[0]).to_bytes(8, "little") + (pa.compress(raw, "zstd", asbytes=True) if raw else b"")


def unpack(blob: bytes, *types: type) -> list[np.ndarray]:
    """The arrays that ``pack`` was given, as the same types."""
    n, sizes = int.from_bytes(blob[:8], "little"), [np.dtype(t).itemsize for t in types]
    if not n:
        return [np.zeros(0, t) for t in types]
    planes = np.frombuffer(pa.decompress(blob[8:], n * sum(sizes), "zstd"), np.uint8).reshape(-1, n)
    ends = np.cumsum(sizes)
    return [np.ascontiguousarray(planes[e - s:e].T).view(t).reshape(n) for t, s, e in zip(types, sizes, ends)]


class Block:
    """The documents of one block back to back, in order of doc_id."""

    def __init__(self, table: pa.Table):
        order = table.select(["id", "text"]).append_column("n", pa.array(np.arange(len(table)))) \
            .sort_by([("id", "ascending"), ("text", "ascending")])
        self.table = table.select(["row"]).take(order["n"])
        texts = order["text"].to_pylist()
        self.missing = [t is None for t in texts]
        texts = [t or b"" for t in texts]
        self.ids = np.array([np.iinfo(np.int64).max if i is None else i for i in order["id"].to_pylist()], np.int64)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.starts = np.r_[0, self.ends[:-1]].astype(np.int64)
        self.data = np.frombuffer(b"".join(texts) + bytes(WINDOW + 8), np.uint8)

    def document(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, places, side="right")


def cover_samples(block: Block, window: int) -> tuple[np.ndarray, ...]:
    """Where the block's samples lie, their hashes, and the first and last window start each one covers."""
    span, size = window - SAMPLE + 1, int(block.ends[-1]) if len(block.ends) else 0
    whole = np.zeros(size + 1, np.int8)
    long = block.ends - block.starts >= window
    np.add.at(whole, block.starts[long], 1)
    np.add.at(whole, block.ends[long] - window + 1, -1)
    whole = np.cumsum(whole, dtype=np.int8)[:-1].astype(bool)
    words = np.ndarray((len(block.data) - 7,), "<u8", block.data, strides=(1,))
    found = []
    for at in range(0, size, _STRIDE):
        stop = min(at + _STRIDE, size)
        reach = min(stop + span - 1, len(words) - 16)
        key = words[at:reach] * _MIX[0]
        key ^= words[at + 8:reach + 8] * _MIX[1]
        key ^= key >> np.uint64(31)
        key += words[at + 16:reach + 16] * _MIX[1]
        key ^= key >> np.uint64(29)
        key *= _MIX[2]
        key ^= key >> np.uint64(32)
        low = (key & ~_PLACE) | np.arange(len(key), dtype=np.uint64)
        width = 1
        while width * 2 <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[:len(low) - (span - width)], low[span - width:])[:stop - at]
        place = np.where(whole[at:at + len(low)], (low & _PLACE).astype(np.int64), -1)
        edge = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        last = np.r_[edge[1:], len(place)] - 1
        real = place[edge] >= 0
        spot = place[edge][real]
        found.append((spot + at, key[spot], edge[real] + at, last[real] + at))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    spot, key, first, last = (np.concatenate(x) for x in zip(*found))
    begins = np.r_[True, spot[1:] != spot[:-1]]  # a sample may cover windows on both sides of a stride's edge
    ends = np.r_[begins[1:], True] if len(spot) else begins[:0]
    begins = begins[:len(spot)]
    # Samples have small hashes by choice; mixed once more, they fill all buckets alike.
    spread = key[begins] * _MIX[1]
    spread ^= spread >> np.uint64(32)
    return spot[begins], spread * _MIX[0] >> np.uint64(16), first[begins], last[ends]


def _bucket_edges(buckets: int) -> np.ndarray:
    return np.array([((i << 48) + buckets - 1) // buckets for i in range(1, buckets)], np.uint64)


def _sample_hashes(window: int, buckets: int):
    edges = _bucket_edges(buckets)

    def run(key: tuple, table: pa.Table) -> pa.Table:
        """Per bucket, the block's distinct sample hashes, doubled, plus one if several documents have it."""
        block = Block(table)
        spot, hashes, _, _ = cover_samples(block, window)
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], block.ids[block.document(spot[order])]
        begins = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
        if len(begins):
            shared = np.minimum.reduceat(owner, begins) != np.maximum.reduceat(owner, begins)
            hashes = hashes[begins]
        else:
            shared = np.zeros(0, bool)
        values, cuts = hashes * np.uint64(2) + shared, np.r_[0, np.searchsorted(hashes, edges), len(hashes)]
        used = np.flatnonzero(np.diff(cuts))
        steps = [np.diff(values[cuts[b]:cuts[b + 1]], prepend=np.uint64(0)) for b in used]
        return pa.table({"bucket": pa.array(used, pa.int64()), "block": pa.array([key[0].as_py()] * len(used), pa.int64()),
                         "hashes": pa.array([pack(s) for s in steps], pa.binary())})
    return run


def _shared_hashes(key: tuple, table: pa.Table) -> pa.Table:
    """Per block, those of its hashes in this bucket that several documents have."""
    parts = [np.cumsum(unpack(b, np.uint64)[0]) for b in table["hashes"].to_pylist()]
    sizes = [len(p) for p in parts]
    values, source = np.concatenate(parts), np.repeat(np.arange(len(parts)), sizes)
    hashes = values >> np.uint64(1)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    shared = np.zeros(len(values), bool)
    shared[order] = np.r_[False, same] | np.r_[same, False]
    shared |= (values & np.uint64(1)).astype(bool)
    cuts = np.cumsum(sizes)[:-1]
    kept = [h[s] for h, s in zip(np.split(hashes, cuts), np.split(shared, cuts))]
    return pa.table({"block": table["block"], "hashes": pa.array(
        [pack(np.diff(k, prepend=np.uint64(0))) for k in kept], pa.binary())})


def _surroundings(block: Block, spot: np.ndarray, first: np.ndarray, last: np.ndarray, window: int) -> np.ndarray:
    """The bytes that the windows around each sample cover, aligned on the sample; others are zero."""
    before = window - SAMPLE
    out = np.zeros((len(spot), before + window), np.uint8)
    for column in range(out.shape[1]):
        place = spot + (column - before)
        covered = np.flatnonzero((place >= first) & (place < last + window))
        out[covered, column] = block.data[place[covered]]
    return out


def _row_hashes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, :rows.shape[1]] = rows
    one, two = np.zeros(len(rows), np.uint64), np.zeros(len(rows), np.uint64)
    for word in padded.view(np.uint64).T:
        one = (one ^ word) * _MIX[0]
        one ^= one >> np.uint64(31)
        two = (two ^ word) * _MIX[1]
        two ^= two >> np.uint64(29)
    return one, two


def _candidates(window: int, buckets: int):
    edges = _bucket_edges(buckets)

    def run(key: tuple, texts: pa.Table, shared: pa.Table) -> pa.Table:
        """Per bucket, the surroundings of samples that others may hold too.

        Of equal surroundings only the earliest document's go out.  Later
        documents lose theirs whatever the bucket says; those spans go along
        as they are and come back with the rest.
        """
        number = key[0].as_py()
        empty = pa.table({"bucket": pa.array([], pa.int64()), "block": pa.array([], pa.int64()),
                          "entries": pa.array([], pa.binary()), "rows": pa.array([], pa.binary()),
                          "spans": pa.array([], pa.binary())})
        if not len(texts) or not len(shared):
            return empty
        block = Block(texts)
        known = np.sort(np.concatenate([np.cumsum(unpack(b, np.uint64)[0]) for b in shared["hashes"].to_pylist()]))
        spot, hashes, first, last = cover_samples(block, window)
        if not len(known) or not len(spot):
            return empty
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        spot, hashes, first, last = (x[known[at] == hashes] for x in (spot, hashes, first, last))
        rows = _surroundings(block, spot, first, last, window)
        one, two = _row_hashes(rows)
        shape = ((spot - first) * window + spot - last).astype(np.uint64)
        order = np.lexsort((np.arange(len(spot)), shape, two, one))
        fresh = np.r_[True, (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
                      | (shape[order][1:] != shape[order][:-1])][:len(order)]
        owner = block.ids[block.document(spot)]
        earliest = owner[order][np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
        repeats = np.zeros(len(spot), bool)
        repeats[order] = owner[order] > earliest
        spans = pack(first[repeats], last[repeats] + window)
        keep = np.flatnonzero(~repeats)
        keep = keep[np.argsort(hashes[keep], kind="stable")]
        cuts = np.r_[0, np.searchsorted(hashes[keep], edges), len(keep)]
        used = np.flatnonzero(np.diff(cuts))
        if not len(used):
            return empty
        parts = [keep[cuts[b]:cuts[b + 1]] for b in used]
        return pa.table({
            "bucket": pa.array(used, pa.int64()), "block": pa.array([number] * len(used), pa.int64()),
            "entries": pa.array([pack(owner[p], spot[p], (spot - first)[p].astype(np.uint8),
                                      (spot - last)[p].astype(np.uint8)) for p in parts], pa.binary()),
            "rows": pa.array([pa.compress(rows[p].tobytes(), "zstd", asbytes=True) for p in parts], pa.binary()),
            "spans": pa.array([spans] + [None] * (len(parts) - 1), pa.binary())})
    return run


def prefix_classes(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each row in sorted order, and how many bytes each sorted row shares with the one before."""
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, :strings.shape[1]] = strings
    words = padded.view(">u8").astype(np.uint64)
    order = np.lexsort(words.T[::-1])
    differs = strings[order[1:]] != strings[order[:-1]]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), strings.shape[1])
    rank = np.empty(len(strings), np.int64)
    rank[order] = np.arange(len(strings))
    return rank, np.r_[0, common]


def earlier_windows(rows: np.ndarray, owner: np.ndarray, most: np.ndarray, least: np.ndarray,
                    window: int) -> np.ndarray:
    """For each sample and each distance back to a window's start: does an earlier document hold that window?

    Two windows are equal if their samples lie equally far in, the bytes before
    the samples agree, and so do the bytes from there on.
    """
    before = window - SAMPLE
    rank, common = prefix_classes(rows[:, before:])
    back_rank, back_common = prefix_classes(rows[:, :before][:, ::-1])
    found = np.zeros((len(rows), before + 1), bool)
    for back in range(before + 1):
        own = np.flatnonzero((least <= back) & (back <= most))
        if not len(own):
            continue
        forward = np.cumsum(common < window - back)[rank[own]]
        backward = np.cumsum(back_common < back)[back_rank[own]] if back else np.zeros(len(own), np.int64)
        name = forward * (len(rows) + 1) + backward
        order = np.argsort(name, kind="stable")
        begins = np.r_[True, name[order][1:] != name[order][:-1]]
        first = np.minimum.reduceat(owner[own][order], np.flatnonzero(begins))[np.cumsum(begins) - 1]
        found[own[order], back] = first < owner[own][order]
    return found


def _resolve(window: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        """Sort one bucket and return, per block, the spans that an earlier document holds."""
        parts = [unpack(b, np.int64, np.int64, np.uint8, np.uint8) for b in table["entries"].to_pylist()]
        sizes = [len(p[0]) for p in parts]
        owner, spot, most, least = (np.concatenate(x) for x in zip(*parts))
        width = 2 * window - SAMPLE
        rows = np.concatenate([np.frombuffer(pa.decompress(b, n * width, "zstd"), np.uint8).reshape(n, width)
                               for b, n in zip(table["rows"].to_pylist(), sizes)])
        found = np.pad(earlier_windows(rows, owner, most, least, window).astype(np.int8), ((0, 0), (1, 1)))
        change = np.diff(found, axis=1)
        entry, near = np.nonzero(change == 1)
        far = np.nonzero(change == -1)[1] - 1
        starts, ends = spot[entry] - far, spot[entry] - near + window
        cuts = np.searchsorted(entry, np.cumsum(sizes)[:-1])
        answers = [pack(s, e) for s, e in zip(np.split(starts, cuts), np.split(ends, cuts))]
        passed = table["spans"].to_pylist()
        return pa.table({"block": pa.concat_arrays([c for x in (table["block"], table["block"]) for c in x.chunks]),
                         "spans": pa.array(answers + passed, pa.binary())})
    return run


def _cut(whole_characters: bool):
    def run(key: tuple, texts: pa.Table, found: pa.Table) -> pa.Table:
        """The block's rows with what is left of each text."""
        block = Block(texts)
        size = int(block.ends[-1]) if len(block.ends) else 0
        spans = [unpack(b, np.int64, np.int64) for b in found["spans"].to_pylist() if b]
        gone = np.zeros(size, bool)
        if spans:
            starts, ends = (np.concatenate(x) for x in zip(*spans))
            depth = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
            gone = np.cumsum(depth)[:-1] > 0
        kept, counts, removed = [], [], []
        for start, end, missing in zip(block.starts, block.ends, block.missing):
            mask, data = gone[start:end], block.data[start:end]
            edge = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
            if whole_characters and len(edge):
                stay = np.r_[0, edge, end - start].reshape(-1, 2)
                left = b"".join(data[a:b].tobytes().decode(errors="ignore").encode() for a, b in stay)
            else:
                left = data[~mask].tobytes()
            kept.append(None if missing else left)
            counts.append(int(mask.sum()))
            removed.append([{"start": int(a), "end": int(b)} for a, b in edge.reshape(-1, 2)])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"row": block.table["row"], "kept": pa.array(kept, pa.binary()),
                         "n_bytes": pa.array(block.ends - block.starts), "n_removed": pa.array(counts, pa.int64()),
                         "removed": pa.array(removed, kind)})
    return run


def block_of(doc_id: str, text: str, n_blocks: int) -> Column:
    """The block of a row: by doc_id, or by text where there is none, so that such rows do not all meet in one block."""
    return F.pmod(F.when(F.col(doc_id).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id)), F.lit(n_blocks))


def repeated_passages(docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
                      bucket_bytes: int = BUCKET_BYTES, whole_characters: bool = False) -> DataFrame:
    """Each row of ``docs(doc_id, text)`` as ``row`` without its text, and what is left of that.

    ``kept`` holds the remaining UTF-8 bytes, without any character of which a
    part is gone if ``whole_characters`` is set.  ``n_bytes`` and ``n_removed``
    count bytes before and removed, and ``removed`` lists the maximal removed runs.
    ``window`` may be 25 to 255 bytes.  A null text stays null and holds nothing.  Rows that
    repeat a doc_id are one document to each other: neither removes anything
    from the other.  A row without doc_id counts as later than all others.
    An empty table gives an empty result.
    """
    if not SAMPLE < window <= 255:
        raise ValueError(f"window must be over {SAMPLE} and at most 255 bytes")
    total = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    n_blocks, n_buckets = 1 + total // block_bytes, 1 + total // bucket_bytes
    rest = [F.col(f"row.`{c}`") for c in docs.columns if c != "text"]
    rows = carried(docs, id="doc_id", text="text").select(
        F.struct(*rest).alias("row"), F.col("id").cast("long"), F.col("text").cast("string").cast("binary"),
        block_of("id", "text", n_blocks).alias("block"))
    blocks = rows.groupBy("block")
    hashes = blocks.applyInArrow(_sample_hashes(window, n_buckets), "bucket long, block long, hashes binary")
    shared = hashes.groupBy("bucket").applyInArrow(_shared_hashes, "block long, hashes binary")
    entries = blocks.cogroup(shared.groupBy("block")).applyInArrow(
        _candidates(window, n_buckets), "bucket long, block long, entries binary, rows binary, spans binary")
    found = entries.groupBy("bucket").applyInArrow(_resolve(window), "block long, spans binary")
    kind = rows.schema["row"].dataType.simpleString()
    return blocks.cogroup(found.groupBy("block")).applyInArrow(
        _cut(whole_characters), f"row {kind}, kept binary, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>")


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut from the texts.

    A character that loses one of its bytes goes as a whole.  Null texts stay
    null; a text that was copied in full becomes empty, and its row stays.
    """
    left = repeated_passages(docs, window, whole_characters=True)
    return left.select(*[F.col("kept").cast("string").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c)
                         for c in docs.columns])


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as repeats of earlier documents, digest of the rest."""
    left = repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select("row.doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                       F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"))
