"""Packing by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two, the
longest first.  Each piece is a training sequence of its own, and sequences of
equal length form a bucket to draw batches from.  So no sequence crosses
documents and none needs padding.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import carried, read_table

VOCABULARY = "word_bpe_49k.json"
MAX_LENGTH = 2048
END_ID = 1
#: Words whose ids a worker remembers; then only those that come up again stay.
REMEMBERED_WORDS = 250_000
#: Tokens that go out in one batch.
BATCH_TOKENS = 4_000_000


class WordEncoder:
    """Ids of whole texts, with the ids of each distinct word worked out once.

    The vocabulary drops case and white space and never joins what white space
    parts, nor letters with the signs after them.  So a text's ids are those of
    its words in a row, and a word's are those of its letters and signs.
    """

    #: Signs that are split off the end of a word.
    SIGNS = b"!#$%&*,-./:;=?@_~)"
    _LETTERS = frozenset(b"abcdefghijklmnopqrstuvwxyz")

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def _learn(self, parts: list[bytes]) -> None:
        """Words of letters go to the tokenizer as one text, whose ids tell where each word closes."""
        texts = [p.decode() for p in parts]
        plain = [t for t in texts if t.isalpha()]
        for at in range(0, len(plain), 1000):
            group = plain[at:at + 1000]
            ids = np.array(self.tokenizer.encode(" ".join(group), add_special_tokens=False).ids, "<u4")
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(group):
                self.known.update((w.encode(), ids[a:b].tobytes()) for w, a, b in zip(group, [0, *ends[:-1]], ends))
        rest = [t for t in texts if t.encode() not in self.known]
        found = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        self.known.update((t.encode(), np.array(e.ids, "<u4").tobytes()) for t, e in zip(rest, found))

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.earlier = {}, self.known
        # Control strings such as <|endoftext|> are known by their exact case.
        words = [(t if b"<|" in t else t.lower()).split() for t in texts]
        new, split = set().union(*words) - self.known.keys(), {}
        again = new & self.earlier.keys()
        self.known.update((w, self.earlier[w]) for w in again)
        new -= again
        for word in new:
            stem = word.rstrip(self.SIGNS)
            if len(stem) < len(word) and stem and stem[-1] in self._LETTERS:
                split[word] = stem, word[len(stem):]
        parts = (new - split.keys()) | {p for pair in split.values() for p in pair}
        self._learn(list(parts - self.known.keys()))
        self.known.update((w, self.known[a] + self.known[b]) for w, (a, b) in split.items())
        return [np.frombuffer(b"".join(map(self.known.__getitem__, ws)), "<u4") for ws in words]


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder, which keeps its words from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


def binary_pieces(tokens: int, longest: int = MAX_LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths that cut ``tokens`` into powers of two up to ``longest``, longest first."""
    rest = tokens % longest
    lengths = np.r_[np.full(tokens // longest, longest, np.int64),
                    [1 << b for b in range(longest.bit_length() - 1, -1, -1) if rest >> b & 1]].astype(np.int64)
    return np.cumsum(lengths) - lengths, lengths


def _pieces(path: str, longest: int, end_id: int, checksums: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            size = np.cumsum([len(t.as_py() or b"") for t in texts])
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(size // BATCH_TOKENS)) + 1):
                if not len(rows):
                    continue
                part = [texts[int(i)].as_py() or b"" for i in rows]
                ids = [np.append(i, np.uint32(end_id)) for i in encoder.encode(part)]
                cuts = [binary_pieces(len(i), longest) for i in ids]
                count = [len(s) for s, _ in cuts]
                starts, lengths = (np.concatenate(x) for x in zip(*cuts))
                tokens, ends = np.concatenate(ids), np.r_[0, np.cumsum(lengths)].astype(np.int32)
                if checksums:
                    content = pa.array([zlib.crc32(tokens[a:b]) for a, b in pairwise(ends.tolist())], pa.int64())
                else:
                    content = pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(np.repeat(rows, count))), pa.array(starts), pa.array(lengths),
                     pa.array(np.repeat([len(i) for i in ids], count), pa.int64()),
                     content],
                    names=["row", "start", "length", "doc_tokens", "ids_crc32" if checksums else "ids"])
    return run


def packed_pieces(docs: DataFrame, vocabulary: str, max_length: int = MAX_LENGTH, end_id: int = END_ID,
                  keep: tuple[str, ...] = ("doc_id",), checksums: bool = False) -> DataFrame:
    """One row per piece of ``docs(text, ...)``: a whole training sequence.

    ``row`` holds the ``keep`` columns of the document, ``ids`` the tokens,
    ``start`` the document's tokens before them, and ``doc_tokens`` all of its
    tokens with the closing ``end_id``.  With ``checksums``, ``ids_crc32`` comes in
    place of ``ids``: the CRC-32 of the tokens as little-endian unsigned 32-bit
    numbers.  ``length`` is a power of two up to
    ``max_length`` and names the bucket.  ``sequence_id`` is unique in the
    result and ``offset`` is always 0.  A null or empty text is one piece with
    just the closing id; repeated rows are packed like any other; an empty
    table gives an empty result.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    rows = carried(docs.select(*keep, "text"), text="text").select(
        F.struct(*[F.col(f"row.`{c}`") for c in keep]).alias("row"), F.col("text").cast("string"))
    kind = rows.schema["row"].dataType.simpleString()
    content = "ids_crc32 long" if checksums else "ids array<int>"
    pieces = rows.mapInArrow(_pieces(vocabulary, max_length, end_id, checksums),
                             f"row {kind}, start long, length long, doc_tokens long, {content}")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as power-of-two sequences, each with a checksum of its tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = packed_pieces(read_table(spark, data_dir, "documents"), path, checksums=True)
    return pieces.select("row.doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
