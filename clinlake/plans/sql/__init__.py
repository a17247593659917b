"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``<report>.sql`` file beside this module is one SELECT over the input
tables registered as views under their own names.  The files use a few
shorthands for phrases that repeat across them; ``load`` expands them:

``@WS``                 the white space characters trimmed from text
``@INSTANT(col)``       text time to a UTC timestamp (offsets honoured,
                        zone-less and date-only as UTC, junk as null)
``@TRIMMED(type)``      the Bronze table trimmed, blank ids dropped
``@TRIMMED_ALL(type)``  the Bronze table trimmed, every row kept
``@LATEST(type)``       one latest row per id of ``@TRIMMED``
``@CURRENT(type)``      ``@LATEST`` with history columns opened at the
                        newest extraction time of the table
``@REPLAY(type)``       full history from merging the runs in order
``@CURRENT_BEFORE_NEWEST(type)``  ``@CURRENT`` over the rows extracted
                        before the newest extraction time
``@LATEST_OF_NEWEST(type)``  ``@LATEST`` over the rows from that time on
``@NEWEST_EXTRACTION(type)``  the newest extraction instant
``@HASH(type)``         the version digest over a type's columns
``@INCLUDE(report)``    the text of another report's file
``@PAGES``              one landed page per path (the later landing wins)
``@RESOURCES``          one row per entry of the distinct JSON pages:
                        page_path, run_id, resource (searched type),
                        page_no, entry_no, entry, and ``r``, the entry's
                        resource as JSON text
"""

from __future__ import annotations

import re
from pathlib import Path

from clinlake.functions.text import WHITESPACE
from clinlake.schemas import BOOLEAN_COLUMNS, HASH_EXCLUDE, RESOURCE_TYPES, bronze_columns

HERE = Path(__file__).parent

WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def _type(name: str) -> str:
    for t in RESOURCE_TYPES:
        if t.lower() == name.strip().lower():
            return t
    raise ValueError(f"unknown resource type {name!r}")


def instant(col: str) -> str:
    x = f"regexp_replace(trim({col}, {WS}), '(\\.[0-9]{{6}})[0-9]+', '\\1')"
    return (
        f"(CASE WHEN regexp_matches({x}, '(Z|[+-][0-9][0-9]:[0-9][0-9])$') "
        f"THEN timezone('UTC', try_cast({x} AS TIMESTAMPTZ)) ELSE try_cast({x} AS TIMESTAMP) END)"
    )


def newest_extraction(t: str) -> str:
    return f"(SELECT coalesce(max({instant('extraction_timestamp')}), TIMESTAMP '1970-01-01') FROM bronze_{t.lower()})"


def _source(t: str, part: str) -> str:
    """The Bronze table, or its rows before / from the newest extraction."""
    if part == "all":
        return f"bronze_{t.lower()}"
    cut = newest_extraction(t)
    if part == "before":
        return f"(SELECT * FROM bronze_{t.lower()} WHERE {instant('extraction_timestamp')} < {cut})"
    return (
        f"(SELECT * FROM bronze_{t.lower()} WHERE NOT coalesce({instant('extraction_timestamp')} < {cut}, false))"
    )


def trimmed(t: str, keep_blank: bool = False, part: str = "all") -> str:
    cols = ", ".join(
        c if c in BOOLEAN_COLUMNS or c == "raw_json" else f"trim({c}, {WS}) AS {c}" for c in bronze_columns(t)
    )
    where = "" if keep_blank else f" WHERE length(trim(resource_id, {WS})) > 0"
    return f"(SELECT {cols} FROM {_source(t, part)}{where})"


def _tiebreak(t: str) -> str:
    """Newest update, newest extraction, greatest resource text, then the whole
    row in column order, nulls lowest."""
    keys = [
        f"{instant('fhir_last_updated')} DESC NULLS LAST",
        f"{instant('extraction_timestamp')} DESC NULLS LAST",
        "raw_json DESC NULLS LAST",
    ] + [f"{c} DESC NULLS LAST" for c in bronze_columns(t)]
    return ", ".join(keys)


def latest(t: str, extra_partition: str = "", part: str = "all") -> str:
    by = "resource_id" + (f", {extra_partition}" if extra_partition else "")
    return (
        f"(SELECT * EXCLUDE (_rn) FROM (SELECT _t.*, row_number() OVER (PARTITION BY {by} ORDER BY {_tiebreak(t)}) AS _rn "
        f"FROM {trimmed(t, part=part)} _t) WHERE _rn = 1)"
    )


def digest(t: str) -> str:
    parts = []
    for c in sorted(c for c in bronze_columns(t) if c not in HASH_EXCLUDE):
        v = f"CAST({c} AS VARCHAR)"
        parts.append(f"CASE WHEN {c} IS NULL THEN '' ELSE '{c}=' || strlen({v}) || ':' || {v} || ';' END")
    return "sha256(" + " || ".join(parts) + ")"


def current(t: str, part: str = "all") -> str:
    cols = ", ".join(bronze_columns(t))
    as_of = newest_extraction(t)
    return (
        f"(SELECT {cols}, {digest(t)} AS version_hash, {as_of} AS effective_from, "
        f"CAST(NULL AS TIMESTAMP) AS effective_to, true AS is_current FROM {latest(t, part=part)} _l)"
    )


def replay(t: str) -> str:
    cols = ", ".join(bronze_columns(t))
    order = "_bi ASC NULLS FIRST, extraction_timestamp"
    return f"""(
WITH _b AS {latest(t, 'extraction_timestamp')},
_h AS (SELECT _b.*, {digest(t)} AS version_hash, {instant('extraction_timestamp')} AS _bi,
              {instant('fhir_last_updated')} AS _ui FROM _b),
_w AS (SELECT _h.*,
              max(_ui) OVER (PARTITION BY resource_id ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _pm,
              count(*) OVER (PARTITION BY resource_id ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _seen
       FROM _h),
_k AS (SELECT * FROM _w WHERE NOT (_seen > 0 AND _pm IS NOT NULL AND (_ui IS NULL OR _ui < _pm))),
_v AS (SELECT _k.*, lag(version_hash) OVER (PARTITION BY resource_id ORDER BY {order}) AS _ph FROM _k),
_o AS (SELECT * FROM _v WHERE _ph IS NULL OR _ph <> version_hash),
_e AS (SELECT _o.*, lead(_bi) OVER (PARTITION BY resource_id ORDER BY {order}) AS _next,
              lead(1) OVER (PARTITION BY resource_id ORDER BY {order}) IS NULL AS _last FROM _o)
SELECT {cols}, version_hash, _bi AS effective_from, _next AS effective_to, _last AS is_current FROM _e
)"""


_PATTERNS = (
    (re.compile(r"@INSTANT\(((?:[^()]|\([^()]*\))*)\)"), lambda m: instant(m.group(1))),
    (re.compile(r"@TRIMMED_ALL\((\w+)\)"), lambda m: trimmed(_type(m.group(1)), keep_blank=True)),
    (re.compile(r"@TRIMMED\((\w+)\)"), lambda m: trimmed(_type(m.group(1)))),
    (re.compile(r"@LATEST\((\w+)\)"), lambda m: latest(_type(m.group(1)))),
    (re.compile(r"@CURRENT_BEFORE_NEWEST\((\w+)\)"), lambda m: current(_type(m.group(1)), part="before")),
    (re.compile(r"@LATEST_OF_NEWEST\((\w+)\)"), lambda m: latest(_type(m.group(1)), part="from")),
    (re.compile(r"@NEWEST_EXTRACTION\((\w+)\)"), lambda m: newest_extraction(_type(m.group(1)))),
    (re.compile(r"@CURRENT\((\w+)\)"), lambda m: current(_type(m.group(1)))),
    (re.compile(r"@REPLAY\((\w+)\)"), lambda m: replay(_type(m.group(1)))),
    (re.compile(r"@HASH\((\w+)\)"), lambda m: digest(_type(m.group(1)))),
)


_INCLUDE = re.compile(r"@INCLUDE\((\w+)\)")

def pages() -> str:
    """One landed page per path: the later landing wins.  (The library breaks
    a tie on every landing attribute with a body digest; SQL uses the body.)"""
    order = ", ".join(
        ["(starts_with(page_path, lower(resource) || '/') AND contains(page_path, printf('bundle_%s_p%04d.', run_id, page_no))) DESC NULLS LAST"]
        + [f"{instant('saved_timestamp')} DESC NULLS LAST", f"{instant('api_call_timestamp')} DESC NULLS LAST"]
        + [f"{c} DESC NULLS LAST" for c in ("api_url", "run_id", "resource", "page_no")]
        + ["bundle DESC"]
    )
    return f"(SELECT * FROM search_pages QUALIFY row_number() OVER (PARTITION BY page_path ORDER BY {order}) = 1)"


RESOURCES = """(
  SELECT page_path, run_id, resource, page_no, entry_no, entry,
         CASE WHEN json_extract_string(entry, '$.resource') LIKE '{%'
                   AND json_extract_string(entry, '$.resource') <> '{}'
              THEN json_extract_string(entry, '$.resource') ELSE CAST(entry AS VARCHAR) END AS r
  FROM (
    SELECT page_path, run_id, resource, page_no,
           unnest(json_extract(bundle, '$.entry[*]')) AS entry,
           unnest(range(len(json_extract(bundle, '$.entry[*]')))) AS entry_no
    FROM @PAGES
    WHERE NOT ends_with(lower(page_path), '.xml') AND json_valid(bundle)
  )
)"""


def expand(text: str) -> str:
    text = _INCLUDE.sub(lambda m: (HERE / f"{m.group(1)}.sql").read_text(), text)
    for pattern, fn in _PATTERNS:
        text = pattern.sub(fn, text)
    return text.replace("@RESOURCES", RESOURCES).replace("@PAGES", pages()).replace("@WS", WS)


def load(name: str) -> str:
    """The expanded reference SQL of report ``name``."""
    return expand((HERE / f"{name}.sql").read_text())


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
