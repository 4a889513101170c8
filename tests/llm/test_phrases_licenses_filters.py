"""Phrase mining, license notices and the filter audit against plain versions, on made-up rows."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from ledgerloom.llm import filter_audit, licenses, phrases

SCHEMA = "doc_id long, text string, lang string, row int, n int, phrase string, word string, size int, part string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def docs_of(spark, rows):
    """``(doc_id, text, lang)`` with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, 2, "x", "y", 3, "z") for r in rows], SCHEMA)


def odd_documents(rng, count=400):
    """Repeats, nulls, empty and long texts over a small vocabulary with skewed words."""
    words = ["The", "the", "a", "CAT", "sat", "é", "日本", "on-a", "en", "de", "x\x00y", "#"]
    marks = [" ", " ", " ", "  ", "\t", ". ", "\n", ", "]
    rows = []
    for i in range(count):
        size = int(rng.integers(0, 40)) if i else 30_000
        picked = rng.choice(len(words), size, p=np.arange(len(words), 0, -1) / 78)
        rows.append((i, "".join(words[w] + marks[rng.integers(8)] for w in picked), [None, "en", "de"][i % 3]))
    return [*rows, *rows[5:9], (None, "the cat sat", "en"), (None, None, "en"), (900, None, None), (901, "", "fr")]


def plain_collocations(rows, least, top):
    f, n, out = defaultdict(Counter), Counter(), []
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + k] for q, a in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if a >= frequent[q[i:i + k]]}
        found = []
        for p, a in frequent.items():
            score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("sample_every, table_bits", [(3, 1 << 20), (40, 1 << 12)])
def test_phrases_match_a_plain_count(spark, sample_every, table_bits):
    """A small sample misses phrases, a full table admits too many: the result stays the same."""
    rows = odd_documents(np.random.default_rng(3))
    found = phrases.collocations(docs_of(spark, rows), min_count=12, top=60, sample_every=sample_every, table_bits=table_bits)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(rows, 12, 60)


def test_scores_beyond_64_bits_are_exact(spark):
    big = 3_000_000_000
    counts = spark.createDataFrame([(big,)], "a long").selectExpr(
        "(cast(a as decimal(19,0)) * cast(a * 1000 as decimal(19,0)) * cast(1000 as decimal(4,0)))"
        " div cast(a - 1 as decimal(38,0)) as score")
    assert counts.first().score == big * big * 1000 * 1000 // (big - 1)


def test_no_rows_give_no_phrases_licenses_or_steps(spark):
    none = docs_of(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert phrases.collocations(none).count() == 0
    assert licenses.license_notices(none).count() == 0
    assert filter_audit.filter_interactions(none, labels).count() == 0


def test_every_block_that_meets_a_template_is_found():
    rng = np.random.default_rng(4)
    templates = {"long": ["one two three four five six seven"], "short": ["two eight"], "twice": ["nine one nine"]}
    counts = {w.encode(): int(rng.integers(1, 50)) for w in "one two three four five six seven eight nine".split()}
    index = licenses.TemplateIndex(templates, {"three four": "pair"}, counts)
    vocabulary = [*counts, b"other", "日".encode()]
    for _ in range(300):
        words = [vocabulary[i] for i in rng.integers(0, len(vocabulary), rng.integers(0, 70))]
        expected = set()
        for label, (text,) in templates.items():
            sought = text.encode().split()
            size = next(b for b in licenses.BLOCKS if len(sought) <= b // 2 + 1)
            for start in range(0, len(words), size // 2):
                block = words[start:start + size]
                share = len(set(sought) & set(block)) / len(set(sought))
                if share >= 0.8:
                    expected.add((label, start, len(block), share, False))
        expected |= {("pair", i, 2, 1.0, True) for i in range(len(words) - 1) if words[i:i + 2] == [b"three", b"four"]}
        assert {tuple(vars(m).values()) for m in index.matches(words)} == expected


def test_license_notices_of_odd_texts(spark):
    """Made-up documents: each license is told from the others, wherever its lines break."""
    texts = {0: (None, set()), 1: ("", set()), 2: ("All Rights\nReserved. CC-BY", {"reserved", "cc-by"}),
             3: ("Das ist mit.\nLicensed under the Apache License,\nVersion 2.0.", {"apache-2.0"}),
             4: ("word " * 50_000 + "Released under the MIT License", {"mit"}),
             5: ("GNU General Public License", {"gpl"}), 6: ("by cc, general license, rights", set()),
             7: ("Redistribution and use in source or binary forms, with or without changes,\n are permitted provided "
                 "that these following conditions are met:", {"bsd"})}
    found = licenses.license_notices(docs_of(spark, [(i, t, "en") for i, (t, _) in texts.items()])).collect()
    assert {r.row.doc_id: {m.label for m in r.matches} for r in found} == {i: labels for i, (_, labels) in texts.items()}
    assert found[0].row.asDict()["word"] == "y" and {r.row.doc_id: r.n_words for r in found}[4] == 50_005


def test_filter_steps_match_running_every_order(spark):
    rng = np.random.default_rng(5)
    rows = odd_documents(rng, 60)
    rows += [(100 + i, f"w{i % 7} " * 3 + " ".join(f"u{k}" for k in range(250)) + "A" * int(rng.integers(0, 90)), "en")
             for i in range(30)]
    labels = [(i, int(rng.integers(2)), int(rng.integers(2))) for i in range(0, 130, 2)] + [(3, None, 1), (None, 1, 1)]
    found = filter_audit.filter_interactions(
        docs_of(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()

    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    marks = {i: (q == 1, t == 1) for i, q, t in labels if i is not None}
    parts = defaultdict(list)
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": i is not None and first[text] < i}
        parts[lang or ""].append((failed, *marks.get(i, (False, False))))
    expected, shapley = {}, Counter()
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[0][name]]
                left = [d for d in left if not d[0][name]]
                shapley[part, name] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(d[0][name] for d in docs) - len(gone),
                    sum(d[0][name] and sum(d[0].values()) == 1 for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone))
    assert len(found) == len(expected) == 600 * len(parts)
    for r in found:
        key = r.part, r.filter_order, r.step
        assert tuple(r)[3:] == (*expected[key], shapley[r.part, r.filter_order[r.step - 1]]), key
