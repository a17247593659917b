"""Find secrets in source code, configuration and prose.

Three patterns find well-known forms.  Beyond them, name-literal pairs are
read from assignments in any common syntax (``a.b = "x"``, ``"a": "x"``,
``A=x``, ``a => x``), constants are followed to the names they are assigned to,
and a literal is scored by how sensitive its names are and how much it looks
like a key.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.spans import SPANS, Span, outside
from clinlake.session import prepare_workers

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STEMS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Parts of names and how strongly each marks its value as a secret.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "pass": 2, "secret": 3, "token": 3, "apikey": 3,
    "credential": 3, "credentials": 3, "key": 2, "private": 1, "access": 1, "auth": 2, "bearer": 2, "signing": 1,
}
#: A text without any of these has no sensitive name.
_HINTS = tuple(part for part in SENSITIVE if not any(other in part for other in SENSITIVE if other != part))

#: A name and the sign that assigns to it.  Names start where a run of their characters does, so each run is read once.
_TARGET = re.compile(r"""(?<![\w.$-])[\d.-]*+([A-Za-z_$][\w.$-]*+)["'\]]{0,2}[ \t]*+(:=|=>|==?|:)""", re.ASCII)
#: A quoted value, or a bare one, which ends before a further ``=`` unless that pads it.
_VALUE = re.compile(
    r"""[ \t]*+(?:"([^"\n]*)"|'([^'\n]*)'|`([^`\n]*)`|([^\s,;"'(){}\[\]<>=]+(?:=+(?![^\s,;"'(){}\[\]<>]))?))"""
)
_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
#: Least score of a reported literal.
THRESHOLD = 5.0


def known_forms(text: str) -> list[Span]:
    """Spans of the three patterns, by start, then in the order of KINDS."""
    found: list[Span] = []
    low = text.lower()
    if any(stem in low for stem in _STEMS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def pairs(text: str) -> Iterator[tuple[str, str, bool, int, int]]:
    """(name, value, quoted, start, end) of every assignment; the place is that
    of the value."""
    bare_until = 0
    for target in _TARGET.finditer(text):
        if target[2] == ":" and target.end() <= bare_until:
            continue  # a colon within a bare value, as in a time or an address
        value = _VALUE.match(text, target.end())
        if value:
            group = value.lastindex
            bare_until = value.end() if group == 4 else bare_until
            yield target[1], value[group], group < 4, *value.span(group)


def name_score(name: str) -> int:
    """How sensitive a name is, by its parts in snake, kebab or camel case."""
    return sum(SENSITIVE.get(part.lower(), 0) for part in _PART.findall(name))


def literal_score(value: str) -> float:
    """How much a literal looks like a key: long, mixed and irregular."""
    if len(value) < 6 or re.fullmatch(r"(?i)[a-z]+|[\d.]+|\W+|(.)\1*|[$%]?\{.*\}?|<.*>|https?://[^@]*", value):
        return -2.0
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    kinds = sum(any(map(test, value)) for test in (str.isdigit, str.islower, str.isupper))
    return min(len(value), 24) / 12 + entropy / 2 + kinds / 2 - 2 * (" " in value)


def assigned_literals(text: str) -> list[Span]:
    """Literals that reach a sensitive name, directly or through constants."""
    low = text.lower()
    if not any(hint in low for hint in _HINTS):
        return []
    sources: dict[str, list[str]] = {}
    literals: dict[str, list[tuple[int, int, str]]] = {}
    for name, value, quoted, start, end in pairs(text):
        literals.setdefault(name, []).append((start, end, value))
        if not quoted:
            sources.setdefault(name, []).append(value)
    # A constant is as sensitive as the most sensitive name that it is handed on to.
    # Starting from the most sensitive names, each constant is reached once.
    scores: dict[str, int] = {}
    for score, first in sorted(((name_score(name), name) for name in literals), reverse=True):
        todo = [first]
        while todo:
            name = todo.pop()
            if name in literals and name not in scores:
                scores[name] = score
                todo.extend(sources.get(name, ()))
    found = []
    for name, places in literals.items():
        score = scores[name]
        found += [("literal", a, b) for a, b, value in places if score and value not in literals and score + literal_score(value) >= THRESHOLD]
    return sorted(found, key=lambda s: s[1])


def find_secrets(docs: DataFrame, text_col: str = "text", name: str = "secrets") -> DataFrame:
    """Add ``name``: the spans of secrets in every text, by start.

    Kinds are assign, access and hex (known forms) and literal (a sensitive
    assignment outside those).  Offsets count code points, the end exclusive.
    A null or empty text has none.
    """
    prepare_workers(docs.sparkSession)

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            base = known_forms(text) if text else []
            added = outside(assigned_literals(text), base) if text else []
            order = (*KINDS, "literal")
            out.append([dict(zip(("kind", "start", "end"), s)) for s in sorted(base + added, key=lambda s: (s[1], order.index(s[0])))])
        return pd.Series(out)

    return docs.withColumn(name, scan(F.col(text_col).cast("string")))
