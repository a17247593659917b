"""Find and mask personal data in texts.

Patterns with exact checks find addresses, numbers and phones in their usual
form.  A character-level bidirectional LSTM with a CRF on top finds the ways of
writing them that the patterns miss (``name (at) host dot com``).  It is fitted
in numpy on spans that the patterns label in a bounded sample of the corpus,
partly rewritten into such forms.  Long texts are read in overlapping windows;
where two windows disagree, the one that sees more context decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.spans import SPANS, Span, outside
from clinlake.session import prepare_workers

KINDS = ("email", "ip", "card", "phone")
ORDER = {kind: i for i, kind in enumerate(KINDS)}

# Each pattern also consumes what cannot be the start of a match, so that a
# long run of its characters is read once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_CUE = re.compile("[0-9@]")
#: An at sign in words, and a dot, in words or not, where an address can have it.
_SPELT_AT = re.compile(r"\bat\b(?=(.{1,80}?(?:\bdot\b|\.\w)))", re.IGNORECASE | re.DOTALL)


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def patterns(text: str) -> list[Span]:
    """Personal data in its usual form, by kind in the order of KINDS, then by
    start."""
    found: list[Span] = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if m[1] and all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = re.sub("[ -]", "", m[0]) if m.end() - m.start() >= 16 else ""
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


# The model ------------------------------------------------------------------

#: Characters a window holds, and how many it shares with the next one.
WINDOW, OVERLAP = 64, 32
#: Outside, then begin and inside of each kind.
TAGS = 1 + 2 * len(KINDS)
HIDDEN = 24


def _codes(text: str) -> np.ndarray:
    """ASCII characters as they are, all letters beyond as one, the rest as another."""
    raw = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    return np.where(raw < 128, raw, np.where(raw < 0x2000, 128, 129)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def _lstm(codes: np.ndarray, table: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each character of (window, character); the gates are kept
    for the gradient."""
    n, steps = codes.shape
    h, c = np.zeros((2, n, HIDDEN), dtype=np.float32)
    out, kept = np.empty((steps, n, HIDDEN), dtype=np.float32), []
    for t in range(steps):
        z = table[codes[:, t]] + h @ back
        gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        keep, write, show = np.split(gates, 3, axis=1)
        before, c = c, keep * c + write * new
        kept.append((h, before, keep, write, show, new, np.tanh(c)))
        h = out[t] = show * kept[-1][-1]
    return out, kept


def _lstm_gradient(codes: np.ndarray, back: np.ndarray, kept: list, wanted: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    by_table, by_back = np.zeros((size, 4 * HIDDEN), dtype=np.float32), np.zeros_like(back)
    dh = dc = np.zeros_like(kept[0][0])
    for t in reversed(range(len(kept))):
        h, before, keep, write, show, new, squashed = kept[t]
        dh = dh + wanted[t]
        dc = dc + dh * show * (1 - squashed**2)
        dz = np.concatenate(
            (dc * before * keep * (1 - keep), dc * new * write * (1 - write), dh * squashed * show * (1 - show), dc * write * (1 - new**2)), axis=1
        )
        np.add.at(by_table, codes[:, t], dz)
        by_back += h.T @ dz
        dh, dc = dz @ back.T, dc * keep
    return by_table, by_back


@dataclass
class Tagger:
    """Weights: input tables and recurrences of both directions, the output
    layer, its bias and the CRF transitions."""

    ahead: np.ndarray
    ahead_back: np.ndarray
    behind: np.ndarray
    behind_back: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    moves: np.ndarray

    @classmethod
    def new(cls, seed: int) -> Tagger:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) * 0.2).astype(np.float32)
        sizes = ((130, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN)) * 2
        return cls(*(draw(*s) for s in sizes), draw(2 * HIDDEN, TAGS), np.zeros(TAGS, np.float32), np.zeros((TAGS, TAGS), np.float32))

    def scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        """Score of each tag at each (character, window)."""
        left, kept = _lstm(codes, self.ahead, self.ahead_back)
        right, kept_back = _lstm(codes[:, ::-1], self.behind, self.behind_back)
        states = np.concatenate((left, right[::-1]), axis=2)
        return states @ self.output + self.bias, states, kept, kept_back

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Of the mean negative log-likelihood of the tag sequences."""
        emit, states, kept, kept_back = self.scores(codes)
        steps, n, _ = emit.shape
        alpha, beta = np.empty_like(emit), np.zeros_like(emit)
        alpha[0] = emit[0]
        for t in range(1, steps):
            alpha[t] = emit[t] + _logsumexp(alpha[t - 1][:, :, None] + self.moves, 1)
        for t in reversed(range(steps - 1)):
            beta[t] = _logsumexp(self.moves + (emit[t + 1] + beta[t + 1])[:, None, :], 2)
        whole = _logsumexp(alpha[-1], 1)
        wrong = np.exp(alpha + beta - whole[:, None])
        by_moves = np.zeros_like(self.moves)
        for t in range(1, steps):
            both = alpha[t - 1][:, :, None] + self.moves + (emit[t] + beta[t])[:, None, :] - whole[:, None, None]
            by_moves += np.exp(both).sum(axis=0)
        np.subtract.at(by_moves, (tags[:, :-1], tags[:, 1:]), 1)
        wrong[np.arange(steps)[:, None], np.arange(n), tags.T] -= 1
        wanted = wrong @ self.output.T
        ahead = _lstm_gradient(codes, self.ahead_back, kept, wanted[:, :, :HIDDEN], 130)
        behind = _lstm_gradient(codes[:, ::-1], self.behind_back, kept_back, wanted[::-1, :, HIDDEN:], 130)
        by_output = np.einsum("tnh,tnk->hk", states, wrong)
        return [g / n for g in (*ahead, *behind, by_output, wrong.sum(axis=(0, 1)), by_moves)]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window."""
        emit = self.scores(codes)[0]
        best, came = emit[0], []
        for t in range(1, len(emit)):
            ways = best[:, :, None] + self.moves
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + emit[t]
        tags = [best.argmax(axis=1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(codes)), tags[-1]])
        return np.stack(tags[::-1], axis=1)


def _rewrite(kind: str, value: str, rng: np.random.Generator) -> str:
    """The same datum in a form that the patterns don't cover."""
    if kind == "email":
        at, dot = ((" at ", " dot "), (" AT ", " DOT "), (" (at) ", "."), ("[at]", "[dot]"), (" @ ", "."))[rng.integers(5)]
        name, _, host = value.partition("@")
        return name + at + host.replace(".", dot)
    if kind == "ip":
        return value.replace(".", ("[.]", " . ", "(.)")[rng.integers(3)])
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return ("." if rng.integers(2) else "  ").join(digits[i : i + 4] for i in range(0, len(digits), 4))
    return ("00" if rng.integers(2) else "tel. ") + ("/" if rng.integers(2) else " ").join((digits[:-7], digits[-7:-4] + "-" + digits[-4:]))


def _examples(texts: list[str], rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Windows around labelled spans, half of them rewritten, and as many
    windows without any."""
    codes, tags = [], []
    for text in texts:
        found = sorted(outside(patterns(text), []), key=lambda s: s[1])
        for kind, a, b in found:
            value = text[a:b] if rng.integers(2) else _rewrite(kind, text[a:b], rng)
            before = int(rng.integers(0, max(1, WINDOW - len(value))))
            head, tail = text[max(0, a - before) : a], text[b : b + WINDOW]
            if any(a - before < y and x < b + WINDOW and (x, y) != (a, b) for _, x, y in found):
                continue
            tag = np.zeros(WINDOW, dtype=np.int64)
            tag[len(head) : len(head) + len(value)] = 2 + 2 * ORDER[kind]
            tag[len(head) : len(head) + 1] = 1 + 2 * ORDER[kind]
            codes.append((head + value + tail)[:WINDOW].ljust(WINDOW, "\n"))
            tags.append(tag)
        at = int(rng.integers(0, max(1, len(text) - WINDOW)))
        for m in [at, *(m.start() for m in _DIGIT.finditer(text))][:4]:
            low = max(0, m - WINDOW // 2)
            if not any(x < low + WINDOW and low < y for _, x, y in found):
                codes.append(text[low : low + WINDOW].ljust(WINDOW, "\n"))
                tags.append(np.zeros(WINDOW, dtype=np.int64))
    if not codes:
        return np.zeros((0, WINDOW), dtype=np.int64), np.zeros((0, WINDOW), dtype=np.int64)
    return np.stack([_codes(c) for c in codes]), np.stack(tags)


def fit(texts: list[str], steps: int = 250, batch: int = 64, rate: float = 0.01, seed: int = 1) -> Tagger:
    """Fit a tagger to the spans that the patterns label in ``texts`` (Adam)."""
    rng = np.random.default_rng(seed)
    codes, tags = _examples(texts, rng)
    model = Tagger.new(seed)
    weights = list(vars(model).values())
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1 if len(codes) else 1):
        rows = rng.integers(0, len(codes), batch)
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, a, b in zip(weights, model.gradient(codes[rows], tags[rows]), first, second):
            g = np.clip(g, -1, 1)
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            w -= pace * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-6)
    return model


def fit_on(docs: DataFrame, text_col: str = "text", rows: int = 4000) -> Tagger:
    """Fit on at most ``rows`` documents that hold a digit, taken by the hash
    of their text, with at most 20,000 characters of each."""
    texts = docs.filter(F.col(text_col).rlike("[0-9]{2}")).select(F.col(text_col).cast("string").alias("text"), F.xxhash64(text_col).alias("h"))
    chosen = texts.select("h").distinct().orderBy("h").limit(rows)
    sample = texts.join(F.broadcast(chosen), "h").groupBy("h").agg(F.min(F.substring("text", 1, 20_000)).alias("text")).orderBy("h")
    return fit([r.text for r in sample.collect()])


_SOUND = {
    "email": lambda v: re.search(r"(?i)\w\W*(@|\bat\b)\W*\w+.*(\.|dot).*\w", v) and len(v) < 80,
    "ip": lambda v: (parts := re.findall("[0-9]+", v)) and len(parts) == 4 and all(len(p) < 4 and int(p) < 256 for p in parts) and not re.search("[a-z]", v),
    "card": lambda v: 16 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and _luhn(d),
    "phone": lambda v: 8 <= len(re.sub("[^0-9]", "", v)) <= 17 and not re.search(r"[^\W\d]{4}", v),
}


def _windows(text: str) -> list[int]:
    """Starts of the windows that can hold personal data: every kind has a
    digit or an at sign, spelt or not."""
    starts = {m.start() // OVERLAP for m in _CUE.finditer(text)}
    for m in _SPELT_AT.finditer(text):
        starts.update(range(m.start() // OVERLAP, m.end(1) // OVERLAP + 1))
    return sorted({max(0, s + d) * OVERLAP for s in starts for d in (-1, 0)})


def tagged(texts: list[str], model: Tagger) -> list[list[Span]]:
    """Spans that the model finds in each text.  Each character takes its tag
    from the window in which it lies farthest from an edge."""
    where = [(i, start) for i, text in enumerate(texts) for start in _windows(text)]
    tags: dict[int, dict[int, np.ndarray]] = {}
    for low in range(0, len(where), 2048):
        part = where[low : low + 2048]
        codes = np.stack([_codes(texts[i][s : s + WINDOW].ljust(WINDOW, "\n")) for i, s in part])
        for (i, start), row in zip(part, model.decode(codes)):
            if row.any():
                tags.setdefault(i, {})[start] = row
    out: list[list[Span]] = [[] for _ in texts]
    edge = (WINDOW - OVERLAP) // 2
    for i, rows in tags.items():
        text, starts = texts[i], set(_windows(texts[i]))
        merged: dict[int, int] = {}
        for start, row in sorted(rows.items()):
            low = edge if start - OVERLAP in starts else 0
            high = WINDOW - edge if start + OVERLAP in starts else WINDOW
            merged |= {start + int(k): int(row[k]) for k in np.flatnonzero(row) if low <= k < high}
        open_span: list = []
        for at in [*sorted(merged), None]:
            tag = merged.get(at, 0)
            if open_span and (at != open_span[2] or tag != 2 + 2 * ORDER[open_span[0]]):
                kind, a, b = open_span
                while a < b and not text[b - 1 : b].isalnum():
                    b -= 1
                while a and not text[a - 1].isspace() and (kind == "email" or text[a - 1].isalnum()):
                    a -= 1
                if b <= len(text) and _SOUND[kind](text[a:b]):
                    out[i].append((kind, a, b))
                open_span = []
            if open_span:
                open_span[2] = at + 1
            elif tag:
                open_span = [KINDS[(tag - 1) // 2], at, at + 1]
    return out


def _both(batch: pd.Series, model: Tagger) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Each text, the spans of the patterns, and the model's that overlap none of them."""
    texts = [t or "" for t in batch.where(batch.notna(), "")]
    for text, found in zip(texts, tagged(texts, model)):
        base = patterns(text)
        yield text, base, outside(found, base)


def _masked(text: str, spans: list[Span]) -> str:
    kept, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if end > at:
            kept += [text[at:start], f"[{kind}]"] if start >= at else []
            at = end
    return "".join([*kept, text[at:]])


def find_personal_data(docs: DataFrame, model: Tagger, text_col: str = "text", name: str = "personal") -> DataFrame:
    """Add ``name``: a struct of ``base`` (spans of the patterns) and ``all``
    (those and the model's spans that overlap none of them), each by kind in
    the order of KINDS, then by start.  Offsets count code points, the end
    exclusive.  A null or empty text has no spans."""
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    def rows(spans: list[Span]) -> list[dict]:
        return [dict(zip(("kind", "start", "end"), s)) for s in sorted(spans, key=lambda s: (ORDER[s[0]], s[1]))]

    @F.pandas_udf(f"base {SPANS}, all {SPANS}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(_both(batch, shared.value))
            yield pd.DataFrame({"base": [rows(b) for _, b, _ in found], "all": [rows(b + a) for _, b, a in found]})

    return docs.withColumn(name, scan(F.col(text_col).cast("string")))


def mask(docs: DataFrame, model: Tagger, text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data replaced by its kind in brackets; other
    texts pass unchanged.  Texts are searched and masked in one go, so a task
    holds each of them once and needs one Python worker."""
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = _both(batch, shared.value)
            yield pd.Series([None if old is None else _masked(t, b + a) for old, (t, b, a) in zip(batch, found)], dtype=object)

    return docs.withColumn(text_col, replace(F.col(text_col).cast("string")))
