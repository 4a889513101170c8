"""License notices in texts, by an exact set-similarity join with known wordings.

Texts are cut into blocks, half-overlapping windows of words, and a block
matches a template when it holds a large enough share of the template's
distinct words.  Comparing every block with every template is avoided by three
filters that lose no match.  Words are ordered by how often they stand in all
texts, the rarest first:

* prefix: a match must share one of the template's rarest words, so that blocks
  without any of these are never looked at;
* length: a block with too few of the templates' words can't match;
* position: once the first shared word is found, only the words after it, in the
  template and in the block, can still be shared.

What passes is compared in full.  Fixed phrases are templates whose words must
also stand in order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import carried, read_table

#: Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.8
#: Block lengths in words; a template is sought in the shortest blocks that hold it whole wherever it starts.
BLOCKS = (4, 8, 16, 32, 64, 128)
#: Phrases whose words must stand in order, and the label of each.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Names and central sentences of common licenses, by label.  A name has at most four distinct words, so that a block
#: must hold all of them and one license is not taken for another.
TEMPLATES = {
    "apache-2.0": ("Apache License 2.0",
                   "you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "mit": ("MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction"),
    "bsd": ("BSD License", "BSD 3-Clause", "BSD 2-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    "isc": ("ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL version 3", "GPL version 2"),
    "lgpl": ("Lesser General Public License", "GNU LGPL"),
    "agpl": ("Affero General Public License", "GNU AGPL"),
    "mpl": ("Mozilla Public License",),
    "cc-by": ("Creative Commons Attribution",),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc0": ("CC0 1.0", "CC0 Public Domain Dedication"),
    "unlicense": ("This is free and unencumbered software released into the public domain",),
    "reserved": ("No part of this publication may be reproduced, stored in a retrieval system, or transmitted "
                 "in any form without prior permission",),
}

#: Bytes that are no part of a word become spaces; A-Z become lower case.
_CLEANED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of digits, letters and all characters beyond ASCII."""
    return text.translate(_CLEANED).split()


@dataclass(frozen=True)
class Match:
    """A block, or a phrase, that meets a template; ``start`` counts words from 0."""

    label: str
    start: int
    words: int
    containment: float
    is_phrase: bool


@dataclass(frozen=True)
class _Template:
    label: str
    words: tuple[bytes, ...]
    ranks: tuple[int, ...]
    needed: int
    block: int
    in_order: bool


class TemplateIndex:
    """Templates by their rarest words, given how often each word stands in the texts."""

    def __init__(self, templates: Mapping[str, Iterable[str]], phrases: Mapping[str, str], counts: Mapping[bytes, int],
                 containment: float = CONTAINMENT):
        sought = [(label, words_of(text.encode()), False) for label, texts in templates.items() for text in texts]
        sought += [(label, words_of(phrase.encode()), True) for phrase, label in phrases.items()]
        known = sorted({w for _, words, _ in sought for w in words}, key=lambda w: (counts.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(known)}
        #: Block length -> rare word -> templates to compare, with the word's place among the template's.
        self.prefixes: dict[int, dict[int, list[tuple[_Template, int]]]] = {}
        for label, words, in_order in sought:
            ranks = tuple(sorted({self.rank[w] for w in words}))
            needed = len(ranks) if in_order else needed_words(len(ranks), containment)
            block = next(b for b in BLOCKS if len(words) <= b // 2 + 1)
            template = _Template(label, tuple(words), ranks, needed, block, in_order)
            for place, r in enumerate(ranks[:len(ranks) - needed + 1]):
                self.prefixes.setdefault(block, {}).setdefault(r, []).append((template, place))
        self.rare = {known[r] for by_word in self.prefixes.values() for r in by_word}

    def matches(self, words: list[bytes]) -> list[Match]:
        """Every block that meets a template, and every place of a phrase, by start."""
        hits = [i for i, w in enumerate(words) if w in self.rare]
        found = set()
        for size, by_word in self.prefixes.items():
            step, last = size // 2, -1
            for i in hits:
                if self.rank[words[i]] in by_word:
                    # A word lies in two blocks; those already looked at are skipped.
                    for b in range(max(i // step - 1, last + 1, 0), i // step + 1):
                        found.update(self._compared(words, b * step, size, by_word))
                        last = b
        return sorted(found, key=lambda m: (m.start, m.words, m.label))

    def _compared(self, words: list[bytes], start: int, size: int, by_word: dict) -> Iterator[Match]:
        block = words[start:start + size]
        ranks = sorted({self.rank[w] for w in block if w in self.rank})
        seen = set()
        for at, r in enumerate(ranks):
            for template, place in by_word.get(r, ()):
                if id(template) in seen:
                    continue
                seen.add(id(template))
                # This is the first word both share: only later ones can follow.
                if len(ranks) < template.needed or \
                        min(len(template.ranks) - place, len(ranks) - at) < template.needed:
                    continue
                shared = len(set(template.ranks).intersection(ranks))
                if shared < template.needed:
                    continue
                if not template.in_order:
                    yield Match(template.label, start, len(block), shared / len(template.ranks), False)
                    continue
                length = len(template.words)
                for i in range(len(block) - length + 1):
                    if tuple(block[i:i + length]) == template.words:
                        yield Match(template.label, start + i, length, 1.0, True)


def needed_words(size: int, containment: float) -> int:
    """The fewest shared words that reach the share, in exact arithmetic."""
    return next(n for n in range(1, size + 1) if 1000 * n >= round(1000 * containment) * size)


def word_counts(docs: DataFrame, known: Iterable[bytes]) -> dict[bytes, int]:
    """How often each of the known words stands in all texts; one row per known word reaches the driver."""
    known = frozenset(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()):
                total.update(filter(known.__contains__, words_of(text.as_py() or b"")))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(total.values(), pa.int64())],
                                         names=["word", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(run, "word binary, n long")
    return {bytes(r["word"]): r["total"] for r in counted.groupBy("word").agg(F.sum("n").alias("total")).collect()}


MATCH_SQL = "struct<label: string, start: long, words: long, containment: double, is_phrase: boolean>"


def license_notices(docs: DataFrame, templates: Mapping[str, Iterable[str]] = TEMPLATES,
                    phrases: Mapping[str, str] = PHRASES, containment: float = CONTAINMENT) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its number of words and its matches.

    Columns: ``row`` (all columns of ``docs``), ``n_words`` and ``matches``, an
    array of blocks and phrases by start.  A null or empty text has no words and
    no matches.  Repeated rows are matched alike.  An empty table gives an empty
    result.
    """
    index_of = {w for texts in [*templates.values(), phrases] for t in texts for w in words_of(t.encode())}
    index = TemplateIndex(templates, phrases, word_counts(docs, index_of), containment)

    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()):
            words = words_of(text.as_py() or b"")
            rows.append({"n_words": len(words), "matches": [vars(m) for m in index.matches(words)]})
        kind = pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64()),
                          ("containment", pa.float64()), ("is_phrase", pa.bool_())])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("matches", pa.list_(kind))]))

    found = F.arrow_udf(run, f"struct<n_words: long, matches: array<{MATCH_SQL}>>")(F.col("text"))
    return carried(docs, text="text").withColumn("text", F.col("text").cast("string")) \
        .select("row", found.alias("found")).select("row", "found.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the places of the fixed phrases, all license labels, and the best match's share of its template."""
    found = license_notices(read_table(spark, data_dir, "documents"))
    phrases = F.filter("matches", lambda m: m["is_phrase"])
    starts = F.transform(phrases, lambda m: m["start"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "row.doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["containment"])), F.lit(0.0)).alias("score"))
