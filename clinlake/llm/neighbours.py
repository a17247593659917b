"""Nearest neighbours by cosine with vantage-point trees.

The vectors are dealt to shards of bounded size, and each shard gets a tree:
a node holds one vector, its vantage point, and parts the others into the half
near to it and the half far from it.  A search skips a half if the triangle
inequality leaves no room for a nearer vector there.  ``factor`` relaxes the
pruning: at one the search is exact, above one it skips more.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.batches import stored
from clinlake.session import ship_package


@dataclass(frozen=True)
class Search:
    """``k`` nearest per query, ``factor`` of the pruning, vectors per shard
    and per leaf, and queries that one task searches at a time."""

    k: int = 5
    factor: float = 2.0
    shard_rows: int = 8192
    leaf_rows: int = 128
    query_rows: int = 1024


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def _arrange(vectors: np.ndarray, leaf_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the vectors in the tree, and at the place of each vantage point
    the largest distance in its near half and the least in its far half."""
    unit = _unit(vectors)
    order = np.arange(len(unit))
    near, far = np.zeros((2, len(unit)))
    todo = [(0, len(unit))]
    while todo:
        low, high = todo.pop()
        if high - low <= leaf_rows:
            continue
        rest = order[low + 1 : high]
        distance = np.sqrt(np.maximum(0, 2 - 2 * (unit[rest] @ unit[order[low]])))
        by = np.argsort(distance, kind="stable")
        order[low + 1 : high] = rest[by]
        half = (high - low - 1) // 2
        near[low], far[low] = distance[by[half - 1]], distance[by[half]]
        todo += [(low + 1, low + 1 + half), (low + 1 + half, high)]
    return order, near, far


def _plant(shard: pd.DataFrame, search: Search) -> pd.DataFrame:
    """One row with the tree of a shard."""
    shard = shard.sort_values("id")
    vectors = np.stack(shard["vector"]).astype(np.float64)
    order, near, far = _arrange(vectors, search.leaf_rows)
    return pd.DataFrame(
        {
            "shard": shard["shard"].iloc[:1],
            "size": shard["size"].iloc[:1],
            "ids": [shard["id"].to_numpy()[order].tobytes()],
            "vectors": [vectors[order].tobytes()],
            "near": [near.tobytes()],
            "far": [far.tobytes()],
        }
    )


class _Best:
    """The k best candidates of each query so far, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, k: int):
        self.queries, self.own, self.k = queries, own, k
        self.length = np.sqrt((queries * queries).sum(axis=1))
        self.score = np.full((len(queries), k), -np.inf)
        self.id = np.full((len(queries), k), np.iinfo(np.int64).max)

    def offer(self, at: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Score vectors for the queries ``at``.  Scores are compared to twelve
        digits, so that equal vectors tie whatever the order of summation."""
        size = np.sqrt((vectors * vectors).sum(axis=1))
        score = np.round(self.queries[at] @ vectors.T / (self.length[at][:, None] * size), 12)
        own = ids == self.own[at][:, None]
        free = np.where(own, -np.inf, score) if own.any() else score
        better = free.max(axis=1) >= self.score[at, -1]
        at, free = at[better], free[better]
        score_all = np.concatenate((self.score[at], free), axis=1)
        id_all = np.concatenate((self.id[at], np.broadcast_to(ids, free.shape)), axis=1)
        first = np.lexsort((id_all, -score_all), axis=1)[:, : self.k]
        self.score[at] = np.take_along_axis(score_all, first, axis=1)
        self.id[at] = np.take_along_axis(id_all, first, axis=1)
        return score

    def reach(self, at: np.ndarray) -> np.ndarray:
        """Distance within which a vector would still count."""
        worst = self.score[at, -1]
        return np.where(np.isinf(worst), np.inf, np.sqrt(np.maximum(0, 2 - 2 * worst))) + 1e-7


def _search(tree: pd.DataFrame, block: pd.DataFrame, search: Search) -> pd.DataFrame:
    """The k nearest of a shard for each query of a block."""
    found = {"query_id": [], "id": [], "score": []}
    if len(tree) and len(block):
        ids, near, far = (np.frombuffer(tree[c].iat[0], dtype=t) for c, t in (("ids", "i8"), ("near", "f8"), ("far", "f8")))
        vectors = np.frombuffer(tree["vectors"].iat[0]).reshape(len(ids), -1)
        own = block["id"].to_numpy()
        best = _Best(np.stack(block["vector"]).astype(np.float64), own, search.k)

        def visit(low: int, high: int, at: np.ndarray) -> None:
            if not len(at) or low >= high:
                return
            if high - low <= search.leaf_rows:
                best.offer(at, ids[low:high], vectors[low:high])
                return
            cosine = best.offer(at, ids[low : low + 1], vectors[low : low + 1])[:, 0]
            distance = np.sqrt(np.maximum(0, 2 - 2 * cosine))
            middle = low + 1 + (high - low - 1) // 2
            inner = distance - near[low], (low + 1, middle)
            outer = far[low] - distance, (middle, high)
            close = distance * 2 <= near[low] + far[low]
            visit(*inner[1], at[close])
            visit(*outer[1], at[~close])
            for (gap, part), other in ((outer, close), (inner, ~close)):
                rest = at[other]
                visit(*part, rest[gap[other] * search.factor <= best.reach(rest)])

        visit(0, len(ids), np.arange(len(own)))
        query, rank = np.nonzero(~np.isinf(best.score))
        by_id = np.argsort(ids)
        place = by_id[np.searchsorted(ids, best.id[query, rank], sorter=by_id)]
        a, b = best.queries[query], vectors[place]
        exact = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
        found = {"query_id": own[query], "id": ids[place], "score": exact}
    return pd.DataFrame(found)


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors that have a direction."""
    plain = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & plain & F.exists("vector", lambda x: x != 0))
        .withColumn("size", F.size("vector"))
    )


def build_index(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", search: Search = Search()) -> DataFrame:
    """One tree per shard over every usable vector.  Vectors that are null,
    zero, or hold null or non-finite components take no part; vectors of
    different length are never compared."""
    ship_package(df.sparkSession)
    vectors = _usable(df, id_col, vector_col)
    shards = -(-vectors.count() // search.shard_rows) or 1
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    trees = dealt.groupBy("shard", "size").applyInPandas(
        lambda shard: _plant(shard, search), "shard int, size int, ids binary, vectors binary, near binary, far binary"
    )
    return stored(trees, "trees")


def nearest(index: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", search: Search = Search()) -> DataFrame:
    """The k nearest indexed vectors of every query but the query's own id.

    Returns query_id, rank (from 1), vec_id and score (cosine of the original
    vectors in double precision), ties to the smaller id.  Each block of
    queries meets each shard's tree once.
    """
    wanted = _usable(queries, id_col, vector_col)
    blocks = -(-wanted.count() // search.query_rows) or 1
    shards = index.agg(F.max("shard")).first()[0] or 0
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    dealt = wanted.withColumns({"block": block, "shard": F.explode(F.sequence(F.lit(0), F.lit(shards)))})
    trees = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["shard", "size", "block"]
    found = (
        trees.groupBy(*key)
        .cogroup(dealt.groupBy(*key))
        .applyInPandas(lambda tree, block: _search(tree, block, search), "query_id long, id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= search.k)
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")
    )
