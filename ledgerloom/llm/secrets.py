"""Secrets in texts: fixed patterns, and a conditional random field for what they miss.

The field labels tokens as the beginning of a secret, its inside, or outside.
It looks at a token's shape, the tokens around it and the text it stands in, and
the best labelling of a passage is found by Viterbi's algorithm.  It is fitted
on texts of the input in which the fixed patterns found something.  There the
secrets are also swapped for random ones of other make in other settings, with
other names, signs and quotes or none, so that it learns more than the patterns
know.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left, bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.spans import Span, beyond, digest_function, digest_sql
from ledgerloom.llm.tables import read_table, written

KINDS = ("assign", "access", "hex", "token")
PLAIN_KINDS = KINDS[:3]
KEYWORDS = ("password", "passwd", "secret", "token", "api")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Texts that the field is fitted on: at most so many with a secret, and as many without.
SAMPLE_TEXTS = 300
SEED = 5
REACH = 4
#: From this length on a token counts as long.
MIN_LENGTH = 8
#: Tokens keep one blank before them, which tells that they do not adjoin the token before.
_TOKEN = re.compile(r"\s?(?:[A-Za-z0-9+/_-]+(?:\.[A-Za-z0-9+/_-]+)*|\S)")
#: Tokens whose features a worker remembers.
REMEMBERED_TOKENS = 300_000
#: Words that name a secret; before one, they all count alike.
NAMES = ("password", "passwd", "secret", "token", "key", "apikey", "api_key", "auth", "credential", "pwd", "bearer",
         "private_key", "access_key", "client_secret", "authorization", "passphrase", "credentials")
CUES = ("", "name", "=", ":", '"', "'", "`", ",", ".", ";", "(", ")", "@", "other word", "number")
#: What may stand between a name and its secret, and around the secret.
SIGNS, QUOTES = ("=", ":", " =", " :", "=>", ""), ("", "", "", '"', "'", "`")
#: Beginnings that some issuers give their secrets.
PREFIXES = ("", "", "", "ghp_", "sk-", "xoxb-", "glpat-", "key-")
SHAPES, PLACES = 5 * 3 * 3 * 2 * 2, 4
OUTSIDE, BEGIN, INSIDE = range(3)
PASSAGE_SQL = "array<struct<place: int, words: array<string>, labels: array<int>>>"
PASSAGE_TYPE = pa.list_(pa.struct([("place", pa.int32()), ("words", pa.list_(pa.string())), ("labels", pa.list_(pa.int32()))]))


def plain_spans(text: str) -> list[Span]:
    """Secrets by fixed pattern."""
    found: list[Span] = []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return found


def _shape(token: str) -> int:
    """Length, share of digits, letter case, whether all is hexadecimal and whether a blank leads, as one number."""
    blank = token[:1].isspace()
    token = token[blank:]
    size, digits = len(token), sum(c.isdigit() for c in token)
    length = 0 if size < MIN_LENGTH else 1 if size < 16 else 2 if size < 24 else 3 if size < 40 else 4
    share = 0 if not digits else 1 if 2 * digits < size else 2
    # A capital at the start says nothing: sentences begin with one.
    case = 0 if token[1:] == token[1:].lower() else 1 if token == token.upper() else 2
    return ((length * 3 + share) * 3 + case) * 4 + 2 * all(c in string.hexdigits for c in token) + blank


def _cue(token: str) -> int:
    low = token.lower().strip()
    if low in NAMES:
        return CUES.index("name")
    return CUES.index(low) if low in CUES and low != "name" else len(CUES) - (1 if low.isdigit() else 2)


def _place(text: str) -> int:
    """What kind of text it is: does it name secrets at all, and does it look like settings or code?"""
    lower = text.lower()
    return 2 * any(k in lower for k in KEYWORDS) + (20 * (text.count("=") + text.count("{")) > text.count("\n") + 20)


@dataclass
class SecretField:
    """Weights per label: of a token's shape, the token, the two before and the one after, the text, and label pairs."""

    shape: np.ndarray
    cues: np.ndarray
    place: np.ndarray
    pairs: np.ndarray

    @staticmethod
    def empty() -> SecretField:
        return SecretField(np.zeros((SHAPES, 3)), np.zeros((4, len(CUES), 3)), np.zeros((PLACES, 3)), np.zeros((3, 3)))

    def emissions(self, shapes: np.ndarray, cues: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self.shape[shapes] + sum(self.cues[k][cues[..., k]] for k in range(4)) + self.place[places][..., None, :]

    def viterbi(self, scores: np.ndarray) -> list[int]:
        """The best labels for one passage."""
        best, back = scores[0], []
        for row in scores[1:]:
            paths = best[:, None] + self.pairs
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        out = [int(best.argmax())]
        for step in reversed(back):
            out.append(int(step[out[-1]]))
        return out[::-1]


def _features(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    shapes, cues = [_shape(t) for t in tokens], [0, 0, *map(_cue, tokens), 0]
    return np.array(shapes), np.array([cues[:-3], cues[1:-2], cues[2:-1], cues[3:]]).T


class TokenCodes(dict):
    """Shape and cue of tokens as one number, worked out when first asked for."""

    def __missing__(self, token: str) -> int:
        code = _shape(token) * len(CUES) + _cue(token)
        if len(token) <= 40:
            self[token] = code
        return code


def most_gain(field: SecretField) -> np.ndarray:
    """Per label, what label pairs can at most add for each token of a run that is not outside.

    A potential that cancels out over a run spreads the cost of its beginning
    and end over the labels; the one with the lowest bound is taken.
    """
    steps = field.pairs - field.pairs[OUTSIDE, OUTSIDE]
    below = np.linspace(0, 20, 81)
    first, inner = (x.ravel() for x in np.meshgrid(-steps[BEGIN, OUTSIDE] - below, -steps[INSIDE, OUTSIDE] - below))
    level = np.stack([np.zeros_like(first), first, inner])
    gains = (steps[:, :, None] + level[:, None] - level[None]).max(axis=0)
    return gains[:, gains[1:].max(axis=0).argmin()]


def best_labels(field: SecretField, gain: np.ndarray, codes: np.ndarray, place: int) -> dict[int, int]:
    """The best labelling of a whole text between outsides: the tokens that are not outside, with their labels.

    A run of other labels is only better than ``outside`` if its tokens' leads
    and ``most_gain`` sum to zero or more, so tokens in no such run need no search.
    """
    shapes, cues = np.divmod(codes, len(CUES))
    cues = np.r_[0, 0, cues, 0]
    scores = (field.shape + field.place[place])[shapes]
    for k, part in enumerate((cues[:-3], cues[1:-2], cues[2:-1], cues[3:])):
        scores += field.cues[k][part]
    leads = np.maximum(scores[:, 1] + gain[1], scores[:, 2] + gain[2]) - scores[:, 0]
    if leads.max() < -1e-6:
        return {}
    sums = np.r_[0, np.cumsum(leads)]
    highest = np.maximum.accumulate(sums[:0:-1])[::-1]
    unsure = np.flatnonzero(highest - np.minimum.accumulate(sums[:-1]) >= -1e-6)
    out: dict[int, int] = {}
    for run in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1):
        own = scores[run]
        own[0] += field.pairs[OUTSIDE]
        own[-1] += field.pairs[:, OUTSIDE]
        out.update((k, label) for k, label in zip(run.tolist(), field.viterbi(own)) if label != OUTSIDE)
    return out


def marked_passages(text: str) -> list[dict]:
    """Passages to learn from: around each secret that a fixed pattern finds, each word that may name one, and three others.

    Each has the tokens, two more before and one after for their features, and all their labels.
    """
    tokens = list(_TOKEN.finditer(text))
    if not tokens:
        return []
    words, ends, rng = [t[0] for t in tokens], [t.end() for t in tokens], random.Random(f"{SEED} {text}")
    labels, centres = [OUTSIDE] * len(words), {rng.randrange(len(words)) for _ in range(3)}
    secrets = [(m.start(2), m.end(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    secrets += [(a, b) for kind, a, b in plain_spans(text) if kind != "assign"]
    for start, end in sorted(secrets):
        first, last = bisect_right(ends, start), bisect_left(ends, end)
        centres.add(first)
        for k in range(first, last + 1):
            labels[k] = labels[k] or (INSIDE if k > first else BEGIN)
    centres |= {k for k, w in enumerate(words) if w.strip().lower() in NAMES}
    # Long tokens with digits or inner capitals that no pattern takes for a secret show what else looks like one.
    centres |= set([k for k, w in enumerate(words) if len(w) > MIN_LENGTH and not labels[k]
                    and (any(map(str.isdigit, w)) or w[2:] != w[2:].lower())][:5])
    size, place, out = 2 * REACH + 1, _place(text), []
    words, labels = ["", "", *words, *[""] * size], [OUTSIDE, OUTSIDE, *labels, *[OUTSIDE] * size]
    for first in sorted({max(0, k - REACH) for k in centres}):
        out.append({"place": place, "words": words[first:first + size + 3], "labels": labels[first:first + size + 3]})
    return out


def _setting(rng: random.Random, alphabet: str) -> tuple[list[str], list[str], str]:
    """Made-up tokens that lead to a secret and close it, and the secret's own beginning."""
    # What looks like a word can only be told by a name and a sign before it.
    like_words = not any(map(str.isdigit, alphabet))
    named = like_words or rng.random() < 0.6
    quote, prefix, sign = rng.choice(QUOTES), "" if like_words else rng.choice(PREFIXES), rng.choice(SIGNS[:4] if like_words else SIGNS)
    lead = [" " + rng.choice(NAMES), *_TOKEN.findall(sign)] if named else []
    blank = rng.choice(("", " ")) if named and lead[1:] else " "
    return lead + [blank + quote] * bool(quote), [quote] * bool(quote), ("" if quote else blank) + prefix


def _examples(passages: list) -> tuple[np.ndarray, ...]:
    """Features and labels; secrets also appear as random strings, whole or split by a sign, in other settings."""
    rng = random.Random(SEED)
    alphabets = (string.ascii_letters + string.digits, string.hexdigits, string.ascii_lowercase + string.digits + "_-",
                 string.ascii_letters + string.digits + "+/", string.ascii_lowercase, string.ascii_lowercase)
    ordinary = [p["words"] for p in passages if not any(p["labels"]) and all(p["words"][2:])]
    shapes, cues, places, labels = [], [], [], []

    def add(words: list[str], marks: list[int], place: int) -> None:
        size = 2 * REACH + 4
        shape, cue = _features(words[:size])
        shapes.append(shape[2:-1])
        cues.append(cue[2:-1])
        places.append(place)
        labels.append(marks[2:size - 1])

    for passage in passages:
        add(passage["words"], passage["labels"], passage["place"])
        for alphabet in alphabets if BEGIN in passage["labels"] and ordinary else ():
            lead, close, prefix = _setting(rng, alphabet)
            around = rng.choice(ordinary)
            made = [rng.choices(alphabet, k=rng.choice([12, 20, 32, 40] if len(lead) > 1 else [20, 32, 40]))
                    for _ in range(1 + (rng.random() < 0.3))]
            secret = [prefix + "".join(made[0]), *[w for m in made[1:] for w in (rng.choice("!#$%&*^~"), "".join(m))]]
            start = rng.randint(2, 2 + REACH)
            words = [*around[2:2 + start], *lead, *secret, *close, *around[2 + start:], *around]
            first = start + len(lead)
            marks = [INSIDE if first < k < first + len(secret) else BEGIN if k == first else OUTSIDE for k in range(len(words))]
            names_one = any(k in "".join(lead).lower() for k in KEYWORDS)
            add(words, marks, passage["place"] % 2 + 2 * names_one)
    return np.array(shapes), np.array(cues), np.array(places), np.array(labels)


def _sums(scores: np.ndarray) -> np.ndarray:
    most = scores.max(axis=-1, keepdims=True)
    return (most + np.log(np.exp(scores - most).sum(axis=-1, keepdims=True)))[..., 0]


def fit_field(texts: list[str], **options) -> SecretField:
    """The field that the marked passages of ``texts`` teach."""
    return fit_passages([p for t in texts for p in marked_passages(t)], **options)


def fit_passages(passages: list, steps: int = 150, rate: float = 1.0, decay: float = 1e-4) -> SecretField:
    """Fit by gradient ascent on the likelihood, with forward and backward sums over whole passages."""
    field = SecretField.empty()
    shapes, cues, places, labels = _examples(passages)
    if not len(labels) or not labels.any():
        field.shape[:, OUTSIDE] = 10.0  # nothing to learn from: everything is outside
        return field
    n, size = labels.shape
    truth, squares = np.eye(3)[labels], [np.zeros_like(w) + 1e-8 for w in (field.shape, field.cues, field.place, field.pairs)]
    for _ in range(steps):
        scores = field.emissions(shapes, cues, places)
        ahead, behind = [scores[:, 0]], [np.zeros((n, 3))]
        for k in range(1, size):
            ahead.append(scores[:, k] + _sums((ahead[-1][:, :, None] + field.pairs).transpose(0, 2, 1)))
            behind.append(_sums(field.pairs + (scores[:, size - k] + behind[-1])[:, None, :]))
        ahead, behind = np.stack(ahead, 1), np.stack(behind[::-1], 1)
        whole = _sums(ahead[:, -1])[:, None]
        gap = truth - np.exp(ahead + behind - whole[:, :, None])
        slopes = [np.zeros_like(w) for w in (field.shape, field.cues, field.place, field.pairs)]
        np.add.at(slopes[0], shapes, gap)
        for k in range(4):
            np.add.at(slopes[1][k], cues[..., k], gap)
        np.add.at(slopes[2], places, gap.sum(axis=1))
        for k in range(1, size):
            joint = np.exp(ahead[:, k - 1, :, None] + field.pairs + (scores[:, k] + behind[:, k])[:, None, :] - whole[:, :, None])
            slopes[3] += truth[:, k - 1].T @ truth[:, k] - joint.sum(axis=0)
        for weight, slope, square in zip((field.shape, field.cues, field.place, field.pairs), slopes, squares):
            slope = slope / n - decay * weight
            square += slope ** 2
            weight += rate * slope / np.sqrt(square)
    return field


def finder(field: SecretField):
    """A function from a text to its plain spans and those that the field adds.

    A secret is a beginning with all that is inside after it.  One that a plain
    span covers is not added; one that reaches beyond it is.
    """
    codes, gain = TokenCodes(), most_gain(field)

    def find(text: str) -> tuple[list[Span], list[Span]]:
        plain = plain_spans(text)
        tokens = _TOKEN.findall(text)
        if not tokens:
            return plain, []
        if len(codes) > REMEMBERED_TOKENS:
            codes.clear()
        labels = best_labels(field, gain, np.fromiter(map(codes.__getitem__, tokens), np.int64, len(tokens)), _place(text))
        if not labels:
            return plain, []
        runs: list[list[int]] = []
        for k, label in labels.items():
            if label == INSIDE and runs and runs[-1][1] == k - 1:
                runs[-1][1] = k
            else:
                runs.append([k, k])
        places = [(m.end() - len(m[0].lstrip()), m.end()) for m in _TOKEN.finditer(text)]
        return plain, beyond([("token", places[a][0], places[b][1]) for a, b in runs], plain)
    return find


def secret_sample(docs: DataFrame, size: int = SAMPLE_TEXTS) -> list:
    """Marked passages of at most ``size`` texts that name or hold a secret and of as many others, by lowest hash."""
    named = F.col("text").rlike(r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}")
    texts = docs.filter("text is not null").select(F.col("text").cast("string"), F.xxhash64("doc_id", "text").alias("key"))
    judged = written(texts.select("key", named.alias("named")).distinct())
    keys = [r["key"] for wanted in (F.col("named"), ~F.col("named"))
            for r in judged.filter(wanted).orderBy("key").limit(size).collect()]
    marked = F.arrow_udf(lambda found: pa.array([marked_passages(t) for t in found.to_pylist()], PASSAGE_TYPE), PASSAGE_SQL)
    rows = texts.filter(F.col("key").isin(keys)).dropDuplicates(["key"]).select("key", marked("text")).collect()
    return [passage for _, passages in sorted(rows, key=lambda r: r[0]) for passage in passages]


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets by fixed pattern, their digest, and all spans with those that the field adds.

    A null text counts as empty and has no spans; repeated rows are read alike.
    """
    docs = read_table(spark, data_dir, "documents")
    found = F.arrow_udf(digest_function(finder(fit_passages(secret_sample(docs))), KINDS), digest_sql(KINDS))
    return docs.select("doc_id", found(F.col("text").cast("string")).alias("found")).select("doc_id", "found.*")
