"""Spans that detectors find in texts: their order, text form and digests."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Callable, Sequence

import pyarrow as pa

#: Kind, start and end in code points; the end is exclusive.
Span = tuple[str, int, int]


def ordered(spans: Sequence[Span], kinds: Sequence[str]) -> list[Span]:
    """By start, then by the kinds' own order."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def as_text(spans: Sequence[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def beyond(new: Sequence[Span], old: Sequence[Span]) -> list[Span]:
    """The spans of ``new`` that do not lie within one of ``old``."""
    reach, starts, ends = 0, [], []
    for _, start, end in sorted(old, key=lambda s: s[1]):
        reach = max(reach, end)
        starts.append(start)
        ends.append(reach)
    return [s for s in new if not (k := bisect_right(starts, s[1])) or ends[k - 1] < s[2]]


def digest_function(find: Callable[[str], tuple[list[Span], list[Span]]], kinds: Sequence[str]):
    """An Arrow function from texts to counts and digest of the plain spans, and all spans as text."""
    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            plain, added = find(text or "")
            listed = as_text(ordered(plain, kinds))
            rows.append({**{f"n_{k}": sum(s[0] == k for s in plain) for k in kinds},
                         "base_sha256": hashlib.sha256(listed.encode()).hexdigest(),
                         "spans": as_text(ordered([*plain, *added], kinds)) if added else listed})
        return pa.array(rows, pa.struct([*[(f"n_{k}", pa.int64()) for k in kinds],
                                         ("base_sha256", pa.string()), ("spans", pa.string())]))
    return run


def digest_sql(kinds: Sequence[str]) -> str:
    return "struct<" + ", ".join(f"n_{k}: long" for k in kinds) + ", base_sha256: string, spans: string>"
