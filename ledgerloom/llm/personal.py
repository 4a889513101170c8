"""Personal data in texts, also where it is disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found as they
stand.  For disguised ones the text is rewritten by small transducers:
look-alike letters become Latin, spelled digits become digits, and the words
``at`` and ``dot`` become their signs.  Every character of the rewritten text
remembers which characters of the source it stands for, so what the same
detectors find there is reported at its place in the source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.spans import Span, beyond, digest_function, digest_sql, ordered
from ledgerloom.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
               "seven": "7", "eight": "8", "nine": "9"}
#: Cyrillic and Greek letters that look like the Latin ones below them.
LOOKALIKES = dict(zip("аеорсухіјѕкмтвнАЕОРСУХІЈЅКМТВНαοντικρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ＠",
                      "aeopcyxijskmtbhAEOPCYXIJSKMTBHaovtikpyABEZHIKMNOPTYX@"))
#: Full-width forms of the printable ASCII characters.
LOOKALIKES |= {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}

_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
_SPELLED = re.compile(rf"\b(?:plus[ -](?=[0-9])|(?:plus[ -])?{_WORD}(?:[ ,.-]{{1,2}}{_WORD})*\b)", re.IGNORECASE)
#: A shorter run of spelled digits counts if it starts with a plus or one of these adjoins it.
LONG_RUN = 7
_BEFORE = re.compile(r"(?:[\d+]|\bdot)[ ,.()\[\]{}<>-]{0,5}$", re.IGNORECASE)
_AFTER = re.compile(r"[ ,.()\[\]{}<>-]{0,5}(?:\d|dot\b)", re.IGNORECASE)
_SPELLED_PART = re.compile(rf"(plus)[ -]|({_WORD})|[ ,.-]+", re.IGNORECASE)
_SIGN = re.compile(r" {0,3}[(\[{<] {0,3}(at|dot) {0,3}[)\]}>] {0,3}"
                   r"|(?<=[A-Za-z0-9]) {1,3}(at) {1,3}(?=[A-Za-z0-9-]{1,63} {1,3}dot {1,3}[A-Za-z])"
                   r"|(?<=[A-Za-z0-9]) {1,3}(dot) {1,3}(?=[A-Za-z0-9])", re.IGNORECASE)
_LOOKALIKE = re.compile("[" + "".join(map(re.escape, LOOKALIKES)) + "]")


def _emails(text: str) -> Iterator[Span]:
    """Runs of ``[A-Za-z0-9._%+-]`` before an @ that a domain follows, read outwards from each @."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(at + 1, free))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers that stand in the text as they are."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def _rewrites(text: str) -> Iterator[tuple[int, int, str]]:
    """Stretches of the source and what they stand for."""
    if " dot " in text or "dot" in text.lower() or "at" in text.lower():
        for m in _SIGN.finditer(text):
            yield *m.span(), "@" if (m[1] or m[2] or m[3]).lower() == "at" else "."
    for run in _SPELLED.finditer(text):
        parts = list(_SPELLED_PART.finditer(text, *run.span()))
        if parts[0][1] or sum(m[2] is not None for m in parts) >= LONG_RUN or _AFTER.match(text, run.end()) \
                or _BEFORE.search(text[max(0, run.start() - 9):run.start()]):
            for m in parts:
                yield *m.span(), "+" if m[1] else DIGIT_WORDS[m[2].lower()] if m[2] else ""
    if not text.isascii():
        for m in _LOOKALIKE.finditer(text):
            yield *m.span(), LOOKALIKES[m[0]]


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that appear only once disguises are undone, at their place in the source."""
    edits = sorted(_rewrites(text))
    if not edits:
        return []
    out, starts, ends, changed, at = [], [], [], [], 0
    for start, end, new in edits:
        if start < at:
            continue
        for piece, first, last, own in ((text[at:start], at, None, False), (new, start, end, True)):
            out.append(piece)
            for k in range(len(piece)):
                starts.append(first if own else first + k)
                ends.append(last if own else first + k + 1)
                changed.append(own)
        at = end
    out.append(text[at:])
    starts.extend(range(at, len(text)))
    ends.extend(range(at + 1, len(text) + 1))
    changed.extend([False] * (len(text) - at))
    return [(kind, starts[a], ends[b - 1]) for kind, a, b in ordered(plain_spans("".join(out)), KINDS) if any(changed[a:b])]


def find_personal(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and disguised ones that no other span covers.

    A disguised span may hold a plain one, such as the part of an address after a look-alike letter.
    """
    plain, added, reach = plain_spans(text), [], 0
    for span in beyond(disguised_spans(text), plain):
        if span[2] > reach:
            added.append(span)
            reach = span[2]
    return plain, added


def _masked(texts: pa.Array) -> pa.Array:
    out = []
    for text in texts.to_pylist():
        if text:
            plain, added = find_personal(text)
            parts, at = [], 0
            for kind, start, end in ordered([*plain, *added], KINDS):
                if start >= at:
                    parts += [text[at:start], f"<{kind}>"]
                at = max(at, end)
            text = "".join(parts) + text[at:]
        out.append(text)
    return pa.array(out, pa.string())


def mask_personal(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind in angle brackets.

    Where two overlap, both go and the first one's kind stands for them.  Null
    and empty texts stay as they are, and so do all other columns and rows.
    """
    masked = F.arrow_udf(_masked, "string")
    return docs.withColumn("text", masked(F.col("text").cast("string")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: plain identifiers by kind, their digest, and all spans found.

    A null or empty text has none; repeated rows are read alike; an empty table
    gives an empty result.
    """
    found = F.arrow_udf(digest_function(find_personal, KINDS), digest_sql(KINDS))
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", found(F.col("text")).alias("found")).select("doc_id", "found.*")
