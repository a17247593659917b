"""JSON kept as text: numbers as sent, and lookups along paths of keys.

Spark's JSON functions read a number into its value, so ``72.00`` would come
out as ``72.0``.  Numbers are therefore turned into strings before a text is
parsed; where a part of it is handed on as JSON they carry a mark, by which
they become numbers again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinlake.functions.text import col_of

#: Stands before a number that was made a string.  It is no character, so texts don't hold it.
MARK = "\ufdd0"

#: What comes before a number (whole strings are stepped over), and the number.
#: Every part is possessive, so long texts take linear time and no stack.
NUMBER = r'(?s)\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'


def numbers_as_text(json: Column | str) -> Column:
    """The JSON text with every number as a string."""
    return F.regexp_replace(col_of(json), NUMBER, '$1"$2"')


def mark_numbers(json: Column | str) -> Column:
    """The JSON text with every number as a marked string."""
    return F.regexp_replace(col_of(json), NUMBER, f'$1"{MARK}$2"')


def restore_numbers(json: Column | str) -> Column:
    """JSON text with its marked strings as numbers again."""
    return F.regexp_replace(col_of(json), f'"{MARK}([^"]*)"', "$1")


def json_field(json: Column | str, path: Sequence[str], default: str | None = None) -> Column:
    """The value at the end of a path of object keys, which are case-sensitive.

    Text is given as sent, anything else as JSON text.  ``default`` takes the
    place of an absent or null value; a step that is no object, such as an
    array, has no keys."""
    value = mark_numbers(json)
    for key in path:
        value = F.from_json(value, "map<string,string>")[F.lit(key)]
    value = F.when(value.startswith(MARK), F.translate(value, MARK, "")).otherwise(restore_numbers(value))
    return F.coalesce(value, F.lit(default)) if default is not None else value
