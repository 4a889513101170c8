"""Near-duplicate groups and repeated passages against plain versions of both."""

import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerloom.llm import passages, simhash

SCHEMA = "doc_id long, text string, row string, text_id int"


def docs_of(spark, texts):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"r{n}", n) for n, (i, t) in enumerate(texts)], SCHEMA)


def words(n, seed):
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(2, 9))) for _ in range(n))


def made_up_texts():
    """Copies, near copies, shared passages, empty, null and long texts, repeated rows and ids."""
    base, shared = words(400, 1), words(30, 2)
    texts = [(10, base), (3, base), (7, base.replace(" a", " b", 1)), (4, base + " tail"), (5, base.upper())]
    texts += [(20 + k, words(60, 30 + k) + " " + shared + " " + words(40, 60 + k)) for k in range(6)]
    texts += [(40, ""), (41, None), (42, " \n\t"), (43, "é" * 60), (44, "x" + "é" * 60), (45, shared[:49]), (46, shared[:50])]
    texts += [(50, words(20, 5)), (50, words(20, 5)), (None, base), (None, None), (60, words(9000, 6) + shared), (61, "ab " * 200)]
    return texts


def fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(prints):
    names = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and names[b] < names[a]:
                    names[a], changed = names[b], True
    return names


def test_near_duplicate_groups_match_all_pairs(spark):
    texts = [(i, t) for i, t in made_up_texts() if i is not None]
    found = simhash.near_duplicate_groups(docs_of(spark, texts)).collect()
    assert len(found) == len(texts)
    prints = {i: fingerprint(t) for i, t in texts}
    want = groups_by_all_pairs(prints)
    assert {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in found} == {
        i: (prints[i], want[i]) for i in prints}


def test_links_reach_every_pair_within_four_bits():
    rng = np.random.default_rng(3)
    base = int(rng.integers(0, 1 << 63))
    for _ in range(300):
        other = base
        for bit in rng.choice(64, 4, replace=False):
            other ^= 1 << int(bit)
        shared = False
        for low, high in simhash.SEGMENTS:
            shared |= ((base ^ other) >> low & (1 << high - low) - 1).bit_count() <= 1
        assert shared


def test_large_key_group_is_connected_without_all_pairs():
    chain = np.array([(1 << k) - 1 for k in range(60)], np.uint64)  # neighbours differ in one bit
    a, b = simhash.links_within(np.zeros(60, np.int64), chain, 4)
    assert len(a) == 59
    reached = {int(chain[0])}
    for _ in range(60):
        reached |= {int(y) for x, y in zip(a, b) if int(x) in reached} | {int(x) for x, y in zip(a, b) if int(y) in reached}
    assert len(reached) == 60


def test_one_document_of_each_group_stays(spark):
    kept = simhash.drop_near_duplicates(docs_of(spark, made_up_texts()))
    assert kept.columns == ["doc_id", "text", "row", "text_id"]
    ids = [r.doc_id for r in kept.collect()]
    assert 3 in ids and 10 not in ids and 5 not in ids
    assert ids.count(50) == 1 and ids.count(40) == 1 and 41 not in ids


def plain_removal(texts, window=50):
    late = 1 << 62
    first = {}
    coded = [(late if i is None else i, (t or "").encode()) for i, t in texts]
    for i, b in coded:
        for p in range(len(b) - window + 1):
            first[b[p:p + window]] = min(i, first.get(b[p:p + window], late))
    out = []
    for i, b in coded:
        gone = np.zeros(len(b) + 1, bool)
        for p in range(len(b) - window + 1):
            if first[b[p:p + window]] < i:
                gone[p:p + window] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((int(gone.sum()), runs, hashlib.sha256(bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])).hexdigest()))
    return out


@pytest.mark.parametrize("block_bytes", [1000, 1 << 20])
def test_repeated_passages_match_a_plain_search(spark, block_bytes):
    texts = made_up_texts()
    found = passages.repeated_passages(docs_of(spark, texts), block_bytes=block_bytes, bucket_bytes=4 * block_bytes).select(
        "row.text_id", "n_removed", F.size("removed"), F.sha2(F.coalesce("kept", F.lit(b"")), 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == dict(enumerate(plain_removal(texts)))


def test_rows_without_doc_id_are_dealt_over_the_blocks(spark):
    texts = [(None, words(60, 100 + k) + " " + words(30, 2)) for k in range(40)] + [(1, words(60, 110))]
    docs = docs_of(spark, texts)
    assert docs.filter("doc_id is null").select(passages.block_of("doc_id", "text", 8)).distinct().count() > 4
    found = passages.repeated_passages(docs, block_bytes=1000, bucket_bytes=4000).select(
        "row.text_id", "n_removed", F.size("removed"), F.sha2("kept", 256)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == dict(enumerate(plain_removal(texts)))


def test_cut_texts_stay_valid_and_keep_their_columns(spark):
    cut = passages.cut_repeated_passages(docs_of(spark, made_up_texts()))
    assert cut.columns == ["doc_id", "text", "row", "text_id"]
    by_id = {r.doc_id: r.text for r in cut.collect()}
    assert by_id[41] is None and by_id[40] == "" and by_id[10] == "" and by_id[44] == "x"


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert simhash.drop_near_duplicates(empty).count() == 0
    assert passages.repeated_passages(empty).count() == 0
