"""Remove benchmark passages from training documents.

The benchmark's texts are cut into windows of thirteen normalised words and
their hashes are broadcast; every document's own windows are looked up in that
set, and each hit is verified word by word.  A document word inside any
verified window counts as hit.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm import words
from clinlake.llm.batches import stored
from clinlake.session import prepare_workers

#: Words in a window; a shorter text is one window.
WINDOW = 13
#: Most characters of benchmark text that are broadcast at once.
BLOCK_CHARS = 32_000_000

Passages = dict[int, dict[int, list[tuple[bytes, str | None]]]]

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")


def _passages(items: list[tuple[str | None, str | None]]) -> Passages:
    """By window length, by hash: the windows' words and their items."""
    out: Passages = defaultdict(lambda: defaultdict(list))
    found = words.scan([text for _, text in items], words.ALPHANUMERIC)
    first = 0
    for (item, _), n in zip(items, found.counts()):
        size = min(int(n), WINDOW)
        if size:
            for i, h in enumerate(words.combine(found.hash[first : first + n], size)):
                out[size][int(h)].append((found.phrase(first + i, size), item))
        first += int(n)
    return {size: dict(by_hash) for size, by_hash in out.items()}


def _spans(words_hit: np.ndarray) -> np.ndarray:
    """First and last index of each run of consecutive indexes."""
    cut = np.flatnonzero(np.diff(words_hit) > 1)
    return np.stack((words_hit[np.concatenate(([0], cut + 1))], words_hit[np.concatenate((cut, [-1]))]), axis=1)


def _hits(texts: list[str | None], passages: Passages, known: dict[int, np.ndarray]):
    """Words per text; and by text, the indexes of hit words and the items."""
    found = words.scan(texts, words.ALPHANUMERIC)
    counts = found.counts()
    hit: dict[int, list[np.ndarray]] = defaultdict(list)
    items: dict[int, set[str]] = defaultdict(set)
    for size, by_hash in passages.items():
        hashes, at = words.windows(found, size)
        keys = known[size]
        place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        for i in np.flatnonzero(keys[place] == hashes):
            phrase = found.phrase(at[i], size)
            same = [item for own, item in by_hash[int(hashes[i])] if own == phrase]
            if same:
                text = int(found.text[at[i]])
                hit[text].append(np.arange(at[i], at[i] + size))
                items[text].update(item for item in same if item is not None)
    first = np.concatenate(([0], np.cumsum(counts)))
    return counts, {t: np.unique(np.concatenate(parts)) - first[t] for t, parts in hit.items()}, items


def _scan(batches: Iterator[pd.DataFrame], shared: Broadcast) -> Iterator[pd.DataFrame]:
    passages: Passages = shared.value
    known = {size: np.sort(np.fromiter(by_hash, dtype=np.uint64)) for size, by_hash in passages.items()}
    for batch in batches:
        for part in words.pieces(batch["text"]):
            rows = batch.iloc[part]
            counts, hit, items = _hits(rows["text"].tolist(), passages, known)
            yield pd.DataFrame(
                {
                    "id": rows["id"].to_numpy(),
                    "n_words": counts,
                    "spans": [_spans(hit[i]).tolist() if i in hit else [] for i in range(len(rows))],
                    "items": [sorted(items.get(i, ())) for i in range(len(rows))],
                }
            )


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark in blocks that are small enough to broadcast."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-size // BLOCK_CHARS) or 1
    block = F.pmod(F.xxhash64("item", "text"), F.lit(n))
    return [benchmark.filter(block == i) for i in range(n)]


def _merged(scans: list[DataFrame]) -> DataFrame:
    """One row per document row from the scans of several blocks."""

    @F.pandas_udf("array<array<long>>")
    def joined(spans: pd.Series) -> pd.Series:
        words_hit = ([np.arange(a, b + 1) for a, b in own] for own in spans)
        return pd.Series([_spans(np.unique(np.concatenate(runs))).tolist() if runs else [] for runs in words_hit])

    found = (
        reduce(DataFrame.union, scans)
        .groupBy("id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    )
    return found.select("id.id", "n_words", joined("spans").alias("spans"), "items")


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark words in every document.

    Words are runs of digits, letters and characters outside ASCII, A-Z as
    a-z.  Returns ``id_col``, n_words, n_hit (words inside a benchmark window),
    spans (first and last index of each run of hit words), items (the
    benchmark items with a window in the document, sorted as strings) and
    contaminated (at least a twentieth of the words is hit).

    Null and empty texts have no words and no hits; items without words match
    nothing, and items without an id are searched for but not listed.  Rows
    that repeat an id are judged one by one.  A benchmark beyond BLOCK_CHARS is
    searched for in blocks, one scan each: a block's hits are written before
    the next one is read, so only one block is in memory at a time.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text")
    ).filter("text IS NOT NULL")

    def scan(block: DataFrame, rows: DataFrame) -> tuple[DataFrame, Broadcast]:
        shared = spark.sparkContext.broadcast(_passages([tuple(r) for r in block.toLocalIterator()]))
        schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, spans array<array<long>>, items array<string>"
        return rows.mapInPandas(lambda batches: _scan(batches, shared), schema), shared

    blocks = _blocks(items)
    if len(blocks) == 1:
        found, _ = scan(blocks[0], texts)
    else:
        rows = stored(texts.select(F.struct("id", F.monotonically_increasing_id().alias("row")).alias("id"), "text"), "texts")
        scans = []
        for i, block in enumerate(blocks):
            hits, shared = scan(block, rows)
            # The first block's scan keeps every row, with its number of words.
            scans.append(stored(hits.filter(F.lit(i == 0) | (F.size("spans") > 0)), "hits"))
            shared.destroy()
        found = _merged(scans)
    inside = F.when(F.size("spans") == 0, F.lit(0)).otherwise(
        F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s[0], s[1])))))
    )
    return found.select(F.col("id").alias(id_col), "n_words", inside.cast("long").alias("n_hit"), "spans", "items").withColumn(
        "contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words")
    )


def _cut(text: str, spans: list) -> str:
    """``text`` without the given runs of words."""
    raw = text.encode("utf-8", "replace")
    place = [m.span() for m in _WORD.finditer(raw)]
    kept, at = [], 0
    for first, last in sorted(map(tuple, spans)):
        kept.append(raw[at : max(at, place[first][0])])
        at = max(at, place[last][1])
    return b"".join([*kept, raw[at:]]).decode()


def remove_spans(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the hit words cut out of their texts; ``found`` comes from
    ``contamination``.  Documents without hits pass unchanged."""
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or s is None or not len(s) else _cut(t, s) for t, s in zip(text, spans)])

    hits = found.filter("n_hit > 0").select(F.col(id_col).alias("_hit_id"), F.col("spans").alias("_hit_spans"))
    return (
        docs.join(hits, docs[id_col] == hits["_hit_id"], "left")
        .withColumn(text_col, cut(F.col(text_col), F.col("_hit_spans")))
        .drop("_hit_id", "_hit_spans")
    )


def remove_documents(docs: DataFrame, found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without those that ``contamination`` calls contaminated."""
    bad = found.filter("contaminated").select(F.col(id_col).alias("_bad_id"))
    return docs.join(bad, docs[id_col] == bad["_bad_id"], "left_anti")
