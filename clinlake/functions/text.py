"""Text cleaning, instant parsing and reference handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes (ASCII white space, the
# information separators, NEL, NBSP and the Unicode space, line and paragraph
# separators), taken from Python's own definition so both sides agree.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (Unicode included); null stays null."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def nonblank(c: Column | str) -> Column:
    """True when the text is non-null and not empty after stripping."""
    return F.coalesce(F.length(strip_ws(c)) > 0, F.lit(False))


def parse_instant(c: Column | str) -> Column:
    """Parse FHIR instant text to a timestamp: offsets honoured, date-only at
    00:00 UTC, zone-less as UTC (the session zone is UTC); junk gives null, and so does a
    time without a date, which Spark alone would place on the current day."""
    text = strip_ws(c)
    return F.when(text.rlike("^[0-9]{4}"), F.try_to_timestamp(text))


def iso_utc(ts: Column | str) -> Column:
    """Format a timestamp as ISO-8601 UTC text with microseconds and +00:00."""
    return F.date_format(col_of(ts), ISO_UTC_FORMAT)


def or_else(a: Column, b: Column) -> Column:
    """Python's ``a or b`` for text: an empty or null ``a`` falls back to ``b``."""
    return F.coalesce(F.nullif(a, F.lit("")), b)


def reference_id(ref: Column | str) -> Column:
    """Id part of a reference: the text after its last '/', the whole text when
    it has none; null when the reference is null or that text is empty."""
    return F.nullif(F.substring_index(col_of(ref), "/", -1), F.lit(""))
