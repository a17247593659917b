"""Small helpers for functions that run on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from clinlake.session import scratch_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back: a
    result that is used more than once is computed once, and a lost executor
    costs a re-read instead of a recomputation."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Yield the rows of each key from batches that are sorted by it.  Only
    the rows of one key are held beyond a batch."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        cuts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
        if held and held[0][key].iat[0] != keys[0]:
            yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
            held = []
        for a, b in zip(cuts[:-2], cuts[1:-1]):
            part = batch.iloc[a:b]
            yield pd.concat([*held, part], ignore_index=True) if held else part
            held = []
        held.append(batch.iloc[cuts[-2] :])
    if held:
        yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
