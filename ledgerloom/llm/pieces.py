"""SentencePiece encoding with seeded merge-dropout, and decoding.

Merges are taken from an agenda, best score first.  Each occurrence of a word
draws from its document and its place there which merges are skipped, so a word
is cut in other ways from one occurrence to the next, and the same text in the
same way under the same seed.  Every segmentation decodes to the source text,
byte for byte.
"""

from __future__ import annotations

import heapq
import math
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import carried, read_table

MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1
SEED = 7
#: Segmentations a worker remembers, and ids in them; it starts afresh when there are more.
REMEMBERED_CUTS, REMEMBERED_IDS = 500_000, 8_000_000
#: Rows that are coded at a time.
SLICE_ROWS = 500
SIGNS = "!#$%&*,-./:;=?@_|)"
SPACE = "▁"
#: Spaces lead the word after them; no merge crosses from a word into spaces or over a line's end.
_CHUNK = re.compile("\n+| *[^ \n]+| +")
#: Up to this length a plain list is the faster agenda, and segmentations are remembered.
SHORT_WORD = 40
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Well spread 64-bit numbers, one for each key."""
    keys = (keys ^ keys >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> np.uint64(31)


class WordCuts(dict):
    """Words with the numbers of their segmentations, which are worked out when first drawn.

    A segmentation follows from the merges that were skipped.  Its ``following``
    merges are those after the last skipped one; skipping one of them as well
    leads to the segmentation that ``others`` names, or to -1 if none has been
    drawn yet.  Long words have -1 following merges and are cut anew each time.
    """

    def __init__(self, coder: PieceCoder):
        super().__init__()
        self.coder, self.made_of, self.unskipped = coder, [], {}
        self.following, self.others_at, self.others = array("i"), array("q"), array("i")
        self.ids_at, self.n_ids, self.ids = array("q"), array("i"), array("i")

    def __missing__(self, chunk: str) -> bytes:
        stem = chunk.rstrip(SIGNS)
        # Signs at a word's end stand alone if no piece joins them to it.
        if stem and len(stem) < len(chunk) and stem[-1] + chunk[len(stem)] not in self.coder.joined:
            numbers = self[stem] + self[chunk[len(stem):]]
        else:
            numbers = array("i", [self.add(chunk, 0, 0) if len(chunk) <= SHORT_WORD else self._put(chunk, 0, 0, -1, [])]).tobytes()
        self[chunk] = numbers
        return numbers

    def prepare(self, chunks: set[str]) -> None:
        """Let the model itself cut new words that it cuts as here when no merge is skipped, which is faster."""
        stems = {c.rstrip(SIGNS) for c in chunks if c not in self}
        # The model puts the leading space back.
        stems = [s for s in stems if s[:1] == " " and 1 < len(s) <= SHORT_WORD and SPACE not in s]
        lowest = max(self.coder.byte_ids)
        self.unskipped = {s: (ids, len(s) - len(ids)) for s, ids in zip(
            stems, self.coder.model.encode([s[1:] for s in stems], num_threads=1)) if min(ids) > lowest} if stems else {}

    def _put(self, chunk: str, skips: int, settled: int, following: int, ids: list[int]) -> int:
        self.made_of.append((chunk, skips, settled))
        self.following.append(following)
        self.others_at.append(len(self.others))
        self.others.extend([-1] * following)
        self.ids_at.append(len(self.ids))
        self.n_ids.append(len(ids))
        self.ids.extend(ids)
        return len(self.made_of) - 1

    def add(self, chunk: str, skips: int, settled: int) -> int:
        """The number of a new segmentation, whose first ``settled`` merges are taken or skipped for good."""
        ids, merges = not skips and self.unskipped.get(chunk) or self.coder.segment(chunk, skips)
        return self._put(chunk, skips, settled, merges - settled if len(chunk) <= SHORT_WORD else 0, ids)

    def skip(self, number: int, merge: int) -> None:
        """Work out what comes of skipping one of the merges that follow."""
        chunk, skips, settled = self.made_of[number]
        self.others[self.others_at[number] + merge] = self.add(chunk, skips | 1 << settled + merge, settled + merge + 1)


class PieceCoder:
    """Encoder and decoder for a byte-fallback BPE model file."""

    def __init__(self, path: str, dropout: float = DROPOUT, seed: int = SEED):
        from sentencepiece import SentencePieceProcessor
        model = self.model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        self.ids, self.scores, self.bytes, self.byte_ids = {}, {}, [], [0] * 256
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                self.bytes.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.bytes.append(b"")
            else:
                text = piece.replace(SPACE, " ")
                self.ids[text], self.scores[text] = i, -model.get_score(i)
                self.bytes.append(text.encode())
        #: Neighbouring characters within any piece; no merge joins others.
        self.joined = {a + b for text in self.ids for a, b in zip(text, text[1:])}
        self.dropout, self.seed = dropout, np.uint64(seed & 0xFFFFFFFFFFFFFFFF)
        self.words = WordCuts(self)

    def _merged_short(self, parts: list[str], skips: int) -> tuple[list[str], int]:
        """The parts after all merges but those whose bit is set in ``skips``, and how many came up."""
        score_of, never, merges = self.scores.get, float("inf"), 0
        agenda = [score_of(a + b, never) for a, b in zip(parts, parts[1:])]
        while agenda:
            score = min(agenda)
            if score == never:
                break
            i = agenda.index(score)
            merges += 1
            if skips >> merges - 1 & 1:
                agenda[i] = never
                continue
            merged = parts[i] + parts.pop(i + 1)
            parts[i] = merged
            del agenda[i]
            if i < len(agenda):
                agenda[i] = score_of(merged + parts[i + 1], never)
            if i:
                agenda[i - 1] = score_of(parts[i - 1] + merged, never)
        return parts, merges

    def _merged_long(self, parts: list, skips: int) -> tuple[list[str], int]:
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        scores, merges, skipped = self.scores, 0, skips.to_bytes(len(parts) // 2 + 1, "little")
        agenda = [(scores[a + b], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
        heapq.heapify(agenda)
        while agenda:
            score, i, merged = heapq.heappop(agenda)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != merged:
                continue
            merges += 1
            if skipped[merges - 1 >> 3] >> (merges - 1 & 7) & 1:
                continue
            parts[i], parts[j], after[i] = merged, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left, right in ((i, after[i]), (before[i], i)):
                if left >= 0 and right < len(parts) and parts[left] + parts[right] in scores:
                    new = parts[left] + parts[right]
                    heapq.heappush(agenda, (scores[new], left, new))
        return [p for p in parts if p is not None], merges

    def segment(self, chunk: str, skips: int) -> tuple[list[int], int]:
        """Ids of one word and how many merges came up: merge by agenda, then spell what has no piece in bytes."""
        merge = self._merged_short if len(chunk) <= SHORT_WORD else self._merged_long
        parts, merges = merge(list(chunk), skips)
        out: list[int] = []
        for part in parts:
            own = self.ids.get(part)
            out.extend([own] if own is not None else [self.byte_ids[b] for b in part.encode()])
        return out, merges

    def _drawn(self, cuts: np.ndarray, keys: np.ndarray) -> None:
        """Let each occurrence in ``cuts`` skip every merge with the chance of ``dropout``."""
        words = self.words
        for at in np.flatnonzero(np.frombuffer(words.following, "i4")[cuts] < 0):
            chunk = words.made_of[cuts[at]][0]
            draws = _mixed(keys[at] ^ _mixed(np.arange(1, 3 * len(chunk), dtype=np.uint64) * _STEP))
            skipped = (draws >> np.uint64(11)) * 2.0 ** -53 < self.dropout
            cuts[at] = words.add(chunk, int.from_bytes(np.packbits(skipped, bitorder="little").tobytes(), "little"), 0)
        waiting = np.arange(len(cuts) if self.dropout else 0)
        scale = math.log1p(-self.dropout) if self.dropout < 1 else -math.inf
        while len(waiting):
            # How many merges are taken before the next skipped one follows a geometric distribution.
            keys = _mixed(keys + _STEP)
            taken = (np.log(((keys >> np.uint64(11)) + 0.5) * 2.0 ** -53) / scale).astype(np.int64)
            here = cuts[waiting]
            more = taken < np.frombuffer(words.following, "i4")[here]
            waiting, keys, here, taken = waiting[more], keys[more], here[more], taken[more]
            slots = np.frombuffer(words.others_at, "i8")[here] + taken
            unknown = np.flatnonzero(np.frombuffer(words.others, "i4")[slots] < 0) if len(slots) else slots
            for k in unknown[np.unique(slots[unknown], return_index=True)[1]].tolist():
                words.skip(int(here[k]), int(taken[k]))
            if len(slots):
                cuts[waiting] = np.frombuffer(words.others, "i4")[slots]

    def encode_all(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids end; ``keys`` tell documents apart.

        Like the model's own encoder, a space is put before each text.
        """
        if len(self.words.made_of) > REMEMBERED_CUTS or len(self.words.ids) > REMEMBERED_IDS:
            self.words = WordCuts(self)
        words = self.words
        chunks = [_CHUNK.findall(" " + t) if t else [] for t in texts]
        words.prepare(set().union(*chunks))
        found = [b"".join(map(words.__getitem__, c)) for c in chunks]
        ends = np.cumsum([len(f) // 4 for f in found])
        if not len(ends) or not ends[-1]:
            return np.zeros(0, "<i4"), np.zeros(len(texts), np.int64)
        sizes = np.diff(ends, prepend=0)
        cuts = np.frombuffer(b"".join(found), "i4").copy()
        places = np.arange(len(cuts)) - np.repeat(ends - sizes, sizes)
        self._drawn(cuts, _mixed(np.repeat(_mixed(keys ^ self.seed), sizes) + places.astype(np.uint64) * _STEP))
        counts = np.frombuffer(words.n_ids, "i4")[cuts].astype(np.int64)
        id_ends = np.cumsum(counts)
        spots = np.repeat(np.frombuffer(words.ids_at, "i8")[cuts] - id_ends + counts, counts) + np.arange(id_ends[-1])
        return np.frombuffer(words.ids, "i4")[spots], np.r_[0, id_ends][ends]

    def encode(self, text: str, key: int = 0) -> np.ndarray:
        """Ids of one text."""
        return self.encode_all([text], np.array([key], np.uint64))[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode()[1:]


def encoded_texts(docs: DataFrame, model: str, dropout: float = DROPOUT, seed: int = SEED) -> DataFrame:
    """Each row of ``docs(doc_id, text)`` as ``row`` without its text, with the text's ``ids``.

    Which merges a word skips follows from its document, its place there and the seed.  A null
    or empty text has no ids; repeated rows are encoded alike; an empty table
    gives an empty result.
    """
    rest = [c for c in docs.columns if c != "text"]
    rows = carried(docs, text="text").select(
        F.struct(*[F.col(f"row.`{c}`") for c in rest]).alias("row"), F.col("text").cast("string"),
        F.xxhash64("row.doc_id", "text").alias("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model, dropout, seed)
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                keys = part.column("key").to_numpy().view(np.uint64)
                ids, ends = coder.encode_all(part.column("text").to_pylist(), keys)
                ends = np.r_[0, ends].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))],
                    names=["row", "ids"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>")


def decoded_texts(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model)
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                ids = part.column("ids")
                flat, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
                texts = [coder.decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, "text"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{kinds}, text string")


def _checksums(ids: pa.Array) -> pa.Array:
    flat, ends = ids.values.to_numpy().astype("<i4"), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many pieces it has, a checksum of them, and length and digest of the decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decoded_texts(encoded_texts(docs, path), path)
    return decoded.select("row.doc_id", F.size("ids").cast("long").alias("n_ids"),
                          F.arrow_udf(_checksums, "long")("ids").alias("ids_crc32"),
                          F.length("text").cast("long").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))
