"""Judge URLs by many wildcard rules at once with a bit-parallel automaton.

Every rule is a glob over the canonical URL.  The globs of all rules are laid
side by side in the bits of a few 64-bit words, one bit per pattern position
(Shift-And).  One pass over the characters moves all patterns forward
together, and it does so for a whole batch of URLs at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.session import ship_package

U64 = np.uint64


@dataclass(frozen=True)
class Rule:
    """``glob`` over the canonical URL (a dot, the host, the path).  ``*`` is
    any run of characters without a slash and ``**`` any run at all; the glob
    covers the whole URL.  Of the rules that fit, the one with the highest
    ``weight`` decides, the earlier one if several have it."""

    glob: str
    verdict: str
    name: str | None = None
    weight: int = 0


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """A rule for a host, its subdomains and the paths that start with ``path``;
    the longest such rule decides."""
    name = host + path
    return Rule(f"*.{host}{path}**", verdict, name, 1 + len(name))


class Automaton:
    """Shift-And masks of several globs over bytes."""

    def __init__(self, globs: Sequence[str]):
        positions: list[tuple[int, int]] = []  # (byte, wildcard that may precede it)
        starts, ends = [], []
        for glob in globs:
            starts.append(len(positions))
            wild = 0
            raw = glob.encode()
            i = 0
            while i < len(raw):
                if raw[i] == 42:
                    both = raw[i : i + 2] == b"**"
                    wild = 2 if both else max(wild, 1)
                    i += 2 if both else 1
                    continue
                positions.append((raw[i], wild))
                wild = 0
                i += 1
            positions.append((-1, wild))  # the end of the URL
            ends.append(len(positions) - 1)
        self.width = len(positions) // 64 + 1
        self.reads = np.zeros((256, self.width), dtype=np.uint64)
        self.waits = np.zeros((256, self.width), dtype=np.uint64)
        self.first = np.zeros(self.width, dtype=np.uint64)
        for bit, (byte, wild) in enumerate(positions):
            word, mask = bit >> 6, U64(1 << (bit & 63))
            if byte >= 0:
                self.reads[byte, word] |= mask
            if wild:
                self.waits[:, word] |= mask
            if wild == 1:
                self.waits[47, word] &= ~mask
        for bit in starts:
            self.first[bit >> 6] |= U64(1 << (bit & 63))
        self.ends = [(bit >> 6, U64(1 << (bit & 63))) for bit in ends]

    def matches(self, urls: Sequence[bytes]) -> np.ndarray:
        """Which globs (columns) cover which URLs (rows).

        A set bit means that the position is expected next.  URLs are ordered
        by length, so that each step moves only those that go on."""
        lengths = np.array([len(u) for u in urls], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        at = np.concatenate(([0], np.cumsum(lengths)))[:-1][order]
        raw = np.frombuffer(b"".join(urls), dtype=np.uint8)
        state = np.tile(self.first, (len(urls), 1))
        longest = lengths[order]
        live = len(urls)
        for step in range(int(longest[0]) if len(urls) else 0):
            while longest[live - 1] <= step:
                live -= 1
            byte = raw[at[:live] + step]
            now = state[:live]
            moved = now & self.reads[byte]
            now &= self.waits[byte]
            now |= moved << U64(1)
            now[:, 1:] |= moved[:, :-1] >> U64(63)
        out = np.empty((len(urls), len(self.ends)), dtype=bool)
        for i, (word, mask) in enumerate(self.ends):
            out[order, i] = (state[:, word] & mask) != 0
        return out


def judge_urls(df: DataFrame, rules: Sequence[Rule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``df``.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
    end, A-Z in lower case; the path goes on from there up to ``?``, ``#`` or
    the end.  Both are empty for a null URL or one without ``://``.  ``rule``
    is the deciding rule's name, or null if it has none.  Where no rule fits,
    the verdict is ``default``.  Columns of these names in ``df`` are replaced.
    """
    ship_package(df.sparkSession)
    rules = sorted(rules, key=lambda r: -r.weight)
    automaton = Automaton([r.glob for r in rules])
    names = np.array([*(r.name for r in rules), None], dtype=object)
    verdicts = np.array([*(r.verdict for r in rules), default], dtype=object)

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for canonical in batches:
            fits = automaton.matches([u.encode("utf-8", "replace") for u in canonical])
            best = np.where(fits.any(axis=1), fits.argmax(axis=1) if len(rules) else 0, len(rules))
            yield pd.DataFrame({"rule": names[best], "verdict": verdicts[best]})

    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (
        df.withColumn("_url", F.coalesce(F.col(url_col).cast("string"), F.lit("")))
        .withColumn("_rest", F.regexp_extract("_url", r"(?s)^.*?://([^?#]*)", 1))
        .withColumn("host", F.translate(F.regexp_extract("_rest", r"(?s)^[^/]*", 0), upper, lower))
        .withColumn("path", F.regexp_extract("_rest", r"(?s)^[^/]*(.*)$", 1))
        .withColumn("_judged", judge(F.concat(F.lit("."), "host", "path")))
        .withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")})
        .drop("_url", "_rest", "_judged")
    )
