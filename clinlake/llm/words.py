"""Words and word windows of many texts as numpy arrays.

Texts are joined into one UTF-8 buffer and every word gets a 64-bit hash of
its bytes, so that counting, shingling and window look-ups run on arrays
instead of Python strings.  A word is a maximal run of bytes of one class;
A-Z counts as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

U64 = np.uint64
SLICE_BYTES = 1 << 20

_ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * U64(2) + U64(1)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Membership table of a byte class given as inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but ASCII white space: space, tab, line feed to carriage return.
NON_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: ASCII digits and letters and every character outside ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return h ^ (h >> U64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of a batch of texts: ``start`` and ``end`` index ``data`` (the
    lower-cased buffer), ``text`` is the position of the text in the batch and
    ``after`` holds the two bytes that follow each word."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray
    n_texts: int
    after: np.ndarray

    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.bincount(self.text, minlength=self.n_texts)

    def phrase(self, first: int, n: int) -> bytes:
        """``n`` words from ``first`` on, joined by single spaces."""
        return b" ".join(self.data[self.start[i] : self.end[i]] for i in range(first, first + n))


_TABLES: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_TABLES.get("up", ())) < n:
        _TABLES["up"] = _powers(_MULTIPLIER, n)
        _TABLES["down"] = _powers(pow(_MULTIPLIER, -1, 1 << 64), n)
    return _TABLES["up"], _TABLES["down"]


def _slices(in_word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a buffer into slices of about SLICE_BYTES that end between words."""
    at, n = 0, len(in_word)
    while at < n:
        end = min(at + SLICE_BYTES, n)
        while end < n and in_word[end]:
            gap = np.flatnonzero(~in_word[end : end + 4096])
            end = min(end + (int(gap[0]) if len(gap) else 4096), n)
        yield at, end
        at = end


def scan(texts: Sequence[str | None], kind: np.ndarray = NON_SPACE) -> Words:
    """Words of ``texts``; a null text has none."""
    parts = [b"" if t is None else t.encode("utf-8", "replace") for t in texts]
    limits = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)
    data = b"\n".join(parts).translate(_ASCII_LOWER)
    raw = np.frombuffer(data, dtype=np.uint8)
    in_word = kind[raw]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], in_word, [False])).view(np.int8)))
    start, end = edges[0::2], edges[1::2]
    hashes = np.empty(len(start), dtype=np.uint64)
    for low, high in _slices(in_word):
        a, b = np.searchsorted(start, (low, high))
        if a == b:
            continue
        up, down = _tables(high - low)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[raw[low:high]] * up[: high - low], out=sums[1:])
        hashes[a:b] = (sums[end[a:b] - low] - sums[start[a:b] - low]) * down[start[a:b] - low]
    padded = np.concatenate((raw, np.full(2, 10, dtype=np.uint8)))
    after = padded[end].astype(np.int64) << 8 | padded[end + 1]
    return Words(data, start, end, mix(hashes), np.searchsorted(limits, start, side="right"), len(parts), after)


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``n`` consecutive words of one text, and the
    position of its first word."""
    size = len(words.hash) - n + 1
    if size <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    at = np.flatnonzero(words.text[:size] == words.text[n - 1 :])
    return combine(words.hash, n)[at], at


def combine(hashes: np.ndarray, n: int) -> np.ndarray:
    """Order-dependent hash of each ``n`` consecutive hashes."""
    size = len(hashes) - n + 1
    out = np.full(size, n, dtype=np.uint64)
    for i, factor in enumerate(_powers(0xC2B2AE3D27D4EB4F, n + 1)[1:]):
        out += hashes[i : i + size] * factor
    return mix(out)


def shingles(texts: Sequence[str | None], n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of each text: (hashes, offsets), the
    hashes of text i lying sorted between offsets i and i + 1.  A text with
    fewer words has its whole word sequence as its only shingle; one without
    words has none."""
    words = scan(texts)
    counts = words.counts()
    hashes, at = windows(words, n)
    owner = words.text[at]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        first = np.concatenate(([0], np.cumsum(counts)))
        extra = [combine(words.hash[first[i] : first[i + 1]], int(counts[i]))[0] for i in short]
        hashes = np.concatenate((hashes, np.array(extra, dtype=np.uint64)))
        owner = np.concatenate((owner, short))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    if len(hashes):
        new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))
        hashes, owner = hashes[new], owner[new]
    return hashes, np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(texts))))).astype(np.int64)


def pieces(texts: pd.Series, size: int = 4 << 20) -> Iterator[slice]:
    """Cut a batch into runs of rows of about ``size`` characters, so that the
    arrays made from them stay small; a longer text is a run of its own."""
    lengths = texts.str.len().fillna(0).to_numpy()
    start, total = 0, 0
    for i, n in enumerate(lengths):
        if i > start and total + n > size:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield slice(start, len(lengths))
