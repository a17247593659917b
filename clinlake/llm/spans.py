"""Spans of characters that an operator finds in texts."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: (kind, start, end) in code points, end exclusive.
Span = tuple[str, int, int]

SPANS = "array<struct<kind:string,start:int,end:int>>"


def outside(spans: Iterable[Span], taken: Iterable[Span]) -> list[Span]:
    """Those of ``spans`` that overlap none of ``taken``, nor one another."""
    starts: list[int] = []
    ends: list[int] = []
    for _, a, b in sorted(taken, key=lambda s: s[1:]):
        if ends and a < ends[-1]:
            ends[-1] = max(b, ends[-1])
        else:
            starts.append(a)
            ends.append(b)
    out = []
    for span in spans:
        at = bisect_right(ends, span[1])
        if at == len(ends) or span[2] <= starts[at]:
            out.append(span)
            starts.insert(at, span[1])
            ends.insert(at, span[2])
    return out


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
