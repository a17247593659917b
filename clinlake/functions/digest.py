"""Row digests used for change detection in type 2 history."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from clinlake.schemas import HASH_EXCLUDE


def hashed_columns(df: DataFrame, exclude: Iterable[str] = HASH_EXCLUDE) -> list[str]:
    skip = set(exclude)
    return [c for c in df.columns if c not in skip]


def version_hash(df: DataFrame, exclude: Iterable[str] = HASH_EXCLUDE) -> Column:
    """SHA-256 hex digest of the row's non-null values of every non-excluded
    column, serialised with their column names in name order.

    Each non-null value contributes ``name=<UTF-8 byte length>:value;`` (booleans
    as ``true``/``false``), so the serialisation is unambiguous, and a null
    (or NaN) contributes nothing: a null column and an absent column give the
    same digest, and adding an all-null column re-versions nothing."""
    parts = []
    for name in sorted(hashed_columns(df, exclude)):
        c = F.col(name)
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c), c)
        text = c.cast("string")
        parts.append(
            F.when(text.isNotNull(), F.concat(F.lit(f"{name}="), F.octet_length(text).cast("string"), F.lit(":"), text, F.lit(";")))
        )
    payload = F.concat_ws("", *parts) if parts else F.lit("")
    return F.sha2(payload, 256)


def version_hash_concat(df: DataFrame, exclude: Iterable[str] = HASH_EXCLUDE, sep: str = "||") -> Column:
    """Compatibility digest: SHA-256 of the non-excluded columns in table order,
    each as text (booleans ``true``/``false``, null as ``""``), joined by ``sep``.
    It depends on column order and cannot tell null from ``""``."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in hashed_columns(df, exclude)]
    return F.sha2(F.concat_ws(sep, *parts) if parts else F.lit(""), 256)
