"""Digests of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clinlake.session import prepare_workers


def joined_digest(rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column, separator: str) -> DataFrame:
    """``keys`` and sha256: the SHA-256 of every group's values, joined in order.

    SHA-256 reads its input from front to back, so the values of a group pass
    through one task; they do so as a sorted stream that Spark spills, and the
    joined text of a large group is never held."""
    prepare_workers(rows.sparkSession)
    schema = StructType([*(rows.schema[key] for key in keys), StructField("sha256", StringType())])
    narrow = rows.select(*keys, *(F.col(o).alias(f"_o{i}") if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)), value.alias("_value"))
    orders = [f"_o{i}" for i in range(len(order))]
    names = list(keys)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, state = None, None
        for batch in batches:
            done = []
            for key, value in zip(zip(*(batch[name] for name in names)), batch["_value"]):
                if key != held:
                    if state is not None:
                        done.append((*held, state.hexdigest()))
                    held, state = key, hashlib.sha256()
                else:
                    state.update(separator.encode())
                state.update(value.encode("utf-8", "replace"))
            yield pd.DataFrame(done, columns=[*names, "sha256"])
        if state is not None:
            yield pd.DataFrame([(*held, state.hexdigest())], columns=[*names, "sha256"])

    dealt = narrow.repartition(*keys).sortWithinPartitions(*keys, *orders).drop(*orders)
    return dealt.mapInPandas(digest, schema)
