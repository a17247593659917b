"""Grade documents by ordinal regression on hashed text features.

The model is a cumulative-link regression: one weight per hashed feature gives
a document its score, and ordered thresholds turn the score into the chance
that its grade is at least 1, 2 and so on.  Sharing the weights between the
thresholds lets every rated document inform all grades.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm import words
from clinlake.session import prepare_workers

BITS = 18
#: Bins for the shares of repeated and of distinct words.
BINS = 20
#: Least chi-square statistic between a word and the grades for the word to count.
TELLING = 40.0


@dataclass(frozen=True)
class Model:
    """``weights`` by feature bucket and ascending ``thresholds``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... in the columns."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -30, 30)))


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket, value) of every feature that isn't zero: the words that
    occur, what follows words (share of the text), and how often words repeat."""
    found = words.scan(texts, words.ALPHANUMERIC)
    n = np.maximum(found.counts(), 1)

    def distinct(code: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        key, count = np.unique(found.text.astype(np.int64) << bits | code, return_counts=True)
        return key >> bits, key & (1 << bits) - 1, count

    text, bucket, _ = distinct((found.hash >> np.uint64(64 - BITS)).astype(np.int64), BITS)
    word_count = np.bincount(text, minlength=len(texts))
    parts = [(text, bucket, np.ones(len(text)))]
    text, follower, count = distinct(found.after, 16)
    parts.append((text, (1 << BITS) + follower, 8 * count / n[text]))
    same = found.text[1:][(found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1])]
    every = np.flatnonzero(found.counts())
    shares = (np.bincount(same, minlength=len(texts)) / n, word_count / n)
    for i, share in enumerate(shares):
        at = (1 << BITS) + (1 << 16) + i * (BINS + 1) + (share[every] * BINS).astype(np.int64)
        parts.append((every, at, np.ones(len(every))))
    return tuple(np.concatenate(column) for column in zip(*parts))


SIZE = (1 << BITS) + (1 << 16) + 2 * (BINS + 1)


def fit(texts: list[str | None], grades: np.ndarray, steps: int = 200, rate: float = 0.3, decay: float = 2e-4) -> Model:
    """Maximum likelihood with a ridge penalty, by AdaGrad on all rows."""
    top = max(int(grades.max(initial=0)), 1)
    parts = [(part.start, features(texts[part])) for part in words.pieces(pd.Series(texts, dtype=object), 1 << 20)]
    text = np.concatenate([first + own[0] for first, own in parts] or [np.empty(0, dtype=np.int64)])
    bucket, value = (np.concatenate([own[i] for _, own in parts] or [np.empty(0, dtype=t)]) for i, t in ((1, np.int64), (2, float)))
    del parts
    # Words that are spread over the grades as by chance would explain the sample, but no other text.
    seen = np.stack([np.bincount(bucket[grades[text] == g], minlength=SIZE) for g in range(top + 1)])
    by_chance = seen.sum(axis=0) * np.bincount(grades, minlength=top + 1)[:, None] / max(len(grades), 1)
    telling = ((seen - by_chance) ** 2 / np.maximum(by_chance, 1e-9)).sum(axis=0) >= TELLING
    telling[1 << BITS :] = True
    text, bucket, value = (column[telling[bucket]] for column in (text, bucket, value))
    used, bucket = np.unique(bucket, return_inverse=True)
    weights, memory = np.zeros(len(used)), np.full(len(used), 1e-8)
    reached = (grades[:, None] >= np.arange(1, top + 1)).astype(float)
    share = np.clip(reached.mean(axis=0) if len(grades) else np.full(top, 0.5), 1e-3, 1 - 1e-3)
    first, gaps = np.log(1 / share[0] - 1), np.log(np.maximum(np.diff(np.log(1 / share - 1)), 0.1))
    gap_memory = np.full(top, 1e-8)
    for _ in range(steps if len(grades) else 0):
        thresholds = first + np.concatenate(([0], np.cumsum(np.exp(gaps))))
        score = np.bincount(text, value * weights[bucket], minlength=len(texts))
        tail = Model(weights, thresholds).tails(score)
        # The chance of a grade is the difference of two neighbouring tails.
        edges = np.concatenate((np.ones((len(grades), 1)), tail, np.zeros((len(grades), 1))), axis=1)
        slope = edges * (1 - edges)
        row = np.arange(len(grades))
        chance = np.maximum(edges[row, grades] - edges[row, grades + 1], 1e-9)
        by_score = -(slope[row, grades] - slope[row, grades + 1]) / chance
        by_threshold = np.zeros_like(edges)
        by_threshold[row, grades] = slope[row, grades] / chance
        by_threshold[row, grades + 1] -= slope[row, grades + 1] / chance
        by_threshold = by_threshold[:, 1:-1].mean(axis=0)
        gradient = np.bincount(bucket, value * by_score[text], minlength=len(used)) / len(grades) + decay * weights
        memory += gradient**2
        weights -= rate * gradient / np.sqrt(memory)
        later = np.cumsum(by_threshold[::-1])[::-1]
        step = np.concatenate((later[:1], later[1:] * np.exp(gaps)))
        gap_memory += step**2
        step = rate * step / np.sqrt(gap_memory)
        first, gaps = first - step[0], gaps - step[1:]
    full = np.zeros(SIZE)
    full[used] = weights
    return Model(full, first + np.concatenate(([0], np.cumsum(np.exp(gaps)))))


def fit_on(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade", rows: int = 8000) -> Model:
    """Fit on at most ``rows`` rated documents, taken by the hash of their id.
    Every grade gets an equal part of them; what a rare one leaves goes to the
    others."""
    rated = ratings.select(F.col(id_col).alias("_id"), F.col(grade_col).cast("int").alias("_grade")).dropna().dropDuplicates(["_id"])
    counts = sorted((r["count"], r["_grade"]) for r in rated.groupBy("_grade").count().collect())
    chosen = rated.limit(0)
    for i, (n, grade) in enumerate(counts):
        part = min(n, rows // (len(counts) - i))
        rows -= part
        chosen = chosen.union(rated.filter(F.col("_grade") == grade).orderBy(F.xxhash64("_id")).limit(part))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text"))
    table = texts.join(F.broadcast(chosen), "_id").dropDuplicates(["_id"]).orderBy("_id").toPandas()
    return fit([t if isinstance(t, str) else None for t in table["text"]], table["_grade"].to_numpy(dtype=np.int64))


def grade_documents(docs: DataFrame, model: Model, least_grade: int, least_chance: float = 0.5, text_col: str = "text") -> DataFrame:
    """Add to every document expected_grade, tail_probability (the chance that
    its grade is ``least_grade`` or more) and accepted (that chance is at least
    ``least_chance``).  Null and empty texts are graded by the thresholds
    alone.  Columns of these names in ``docs`` are replaced."""
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("expected double, tail double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own: Model = shared.value
        for batch in batches:
            tails = [np.empty((0, len(own.thresholds)))]
            for part in words.pieces(batch):
                texts = batch.iloc[part].tolist()
                text, bucket, value = features(texts)
                tails.append(own.tails(np.bincount(text, value * own.weights[bucket], minlength=len(texts))))
            every = np.concatenate(tails)
            yield pd.DataFrame({"expected": every.sum(axis=1), "tail": every[:, least_grade - 1]})

    judged = docs.withColumn("_judged", judge(F.col(text_col).cast("string")))
    return judged.withColumns(
        {
            "expected_grade": F.col("_judged.expected"),
            "tail_probability": F.col("_judged.tail"),
            "accepted": F.col("_judged.tail") >= least_chance,
        }
    ).drop("_judged")
