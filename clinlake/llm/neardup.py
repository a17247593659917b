"""Near-duplicate documents by a chosen-path similarity join.

Every document becomes the set of its five-word shingles.  Documents with
equal sets are one from then on.  Each of several independent trees branches
the sets by selected minwise tokens: a node splits its sets by the value of
one of their minwise coordinates, so similar sets keep meeting while others
part.  Every split also parts some similar pairs, so a node is split only until
its sets are few, and never so often that all trees together would miss a pair
at the threshold with a chance of more than one in five thousand.  What is left in
a node is compared exhaustively, first by signature, then on the full sets.

What crosses the network is narrow: node keys for all documents, signatures
for those that share a node, and full sets for those that resemble another
one there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm import words
from clinlake.llm.batches import runs, stored
from clinlake.operators.components import components
from clinlake.session import prepare_workers

U64 = np.uint64
#: Largest chance that a pair at the threshold shares no node.
MISSED = 2e-4


@dataclass(frozen=True)
class Join:
    """Parameters of the join.

    ``percent``: least Jaccard similarity of linked sets.  ``trees``: number of
    independent trees.  ``coordinates``: minwise values per signature.
    ``depth``: coordinates that select a root node.  ``node_rows``: sets that
    one task branches in memory; a larger node is branched further by Spark.
    ``leaf_rows``: a node of at most so many sets is not split any more.
    ``cluster_shingles``: shingles of the full sets that one task compares.
    ``slack``: how far a signature's estimate may fall short of the threshold
    (four standard deviations at 128 coordinates).
    """

    percent: int = 85
    trees: int = 12
    coordinates: int = 128
    depth: int = 2
    node_rows: int = 20_000
    leaf_rows: int = 512
    cluster_shingles: int = 3 << 20
    slack: float = 0.13

    @property
    def deepest(self) -> int:
        """Most coordinates that may split a node, see ``MISSED``."""
        if self.percent >= 100:
            return self.coordinates
        together = 1 - MISSED ** (1 / self.trees)
        return min(int(math.log(together) / math.log(self.percent / 100)), self.coordinates)

    @property
    def root(self) -> int:
        """Coordinates that select a root node."""
        return min(self.depth, self.deepest)

    def order(self, tree: int) -> np.ndarray:
        """The coordinates in the order in which a tree selects them.  Trees
        select different ones while there are enough, as shared ones would let
        the same pairs be missed again."""
        return np.roll(np.arange(self.coordinates), -tree * self.deepest)


def _signatures(hashes: np.ndarray, offsets: np.ndarray, k: int) -> np.ndarray:
    """k minwise values of 16 bits for each set that isn't empty."""
    factors = np.random.default_rng(5).integers(0, 1 << 32, k, dtype=np.uint32) | np.uint32(1)
    low = (hashes >> U64(32)).astype(np.uint32)
    out = np.empty((len(offsets) - 1, k), dtype=np.uint16)
    starts = offsets[:-1]
    for i, factor in enumerate(factors):
        least = np.minimum.reduceat(low * factor, starts)
        out[:, i] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def _features(batches: Iterator[pd.DataFrame], join: Join) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in words.pieces(batch["text"]):
            rows = batch.iloc[part]
            hashes, offsets = words.shingles(rows["text"].tolist())
            n = np.diff(offsets)
            full = np.flatnonzero(n)
            out = pd.DataFrame({"id": rows["id"].to_numpy(), "n_shingles": n, "low": 0, "high": 0, "signature": None})
            if len(full):
                starts = offsets[:-1][full]
                ends = np.concatenate((starts, offsets[-1:]))
                low, high = np.zeros((2, len(n)), dtype=np.int64)
                low[full] = np.add.reduceat(hashes, starts).view(np.int64)
                high[full] = np.add.reduceat(words.mix(hashes ^ U64(0xA5A5A5A5A5A5A5A5)), starts).view(np.int64)
                signature = np.full(len(n), None, dtype=object)
                signature[full] = [x.tobytes() for x in _signatures(hashes, ends, join.coordinates)]
                out = out.assign(low=low, high=high, signature=signature)
            yield out


def _unpack(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), dtype=np.uint16).reshape(len(signatures), -1)


def _node(signatures: np.ndarray, tree: int, chosen: np.ndarray) -> np.ndarray:
    key = np.full(len(signatures), tree + 1, dtype=np.uint64)
    for c in chosen:
        key = words.mix(key * U64(0x9E3779B97F4A7C15) + signatures[:, c] + U64(1))
    return key.view(np.int64)


def _roots(batches: Iterator[pd.DataFrame], join: Join, depth: int) -> Iterator[pd.DataFrame]:
    """The node of every set in every tree, or in its given tree if it has one."""
    for batch in batches:
        if not len(batch):
            continue
        signatures = _unpack(batch["signature"])
        for tree in range(join.trees):
            at = np.flatnonzero(batch["tree"] == tree) if "tree" in batch else slice(None)
            node = _node(signatures[at], tree, join.order(tree)[:depth])
            yield pd.DataFrame({"id": batch["id"].to_numpy()[at], "tree": tree, "node": node})


def _leaves(signatures: np.ndarray, rows: np.ndarray, order: np.ndarray, join: Join) -> Iterator[np.ndarray]:
    """Split a node until its sets are few or the coordinates in ``order`` are used."""
    if len(rows) < 2:
        return
    if len(rows) <= join.leaf_rows or not len(order):
        yield rows
        return
    values = signatures[rows, order[0]]
    by = np.argsort(values, kind="stable")
    for part in np.split(rows[by], np.flatnonzero(np.diff(values[by])) + 1):
        yield from _leaves(signatures, part, order[1:], join)


def _dealt(members: np.ndarray, sizes: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """The members at once, or pairs of blocks of them if their sets are more
    than ``most`` shingles, so that any two members still meet."""
    block = np.cumsum(sizes) // max(most // 2, 1)
    parts = np.split(members, np.flatnonzero(np.diff(block)) + 1)
    if sizes.sum() <= most or len(parts) < 3:
        yield members
        return
    for i, part in enumerate(parts):
        for other in parts[i + 1 :]:
            yield np.concatenate((part, other))


def reach(n: int, near) -> np.ndarray:
    """Label the components of a graph over 0..n-1.  ``near(i, rest)`` says
    which nodes of ``rest`` are linked to i.  A node that has been reached is
    never compared with another such node, so a tight group costs little more
    than one pass."""
    label = np.full(n, -1)
    rest = np.arange(n)
    while len(rest):
        start, rest = rest[0], rest[1:]
        label[start] = start
        front = [start]
        while front and len(rest):
            hit = near(front.pop(), rest)
            label[rest[hit]] = start
            front.extend(rest[hit])
            rest = rest[~hit]
    return label


def _clusters(batches: Iterator[pd.DataFrame], join: Join) -> Iterator[pd.DataFrame]:
    """Groups of sets that resemble each other by signature within a leaf."""
    least = (join.percent / 100 - join.slack) * join.coordinates
    names: list[np.ndarray] = []
    found: list[np.ndarray] = []
    for group in runs(batches, "node"):
        if sum(map(len, found)) > 10_000:
            yield pd.DataFrame({"cluster": np.concatenate(names), "id": np.concatenate(found)})
            names, found = [], []
        ids = group["id"].to_numpy()
        signatures = _unpack(group["signature"])
        sizes = group["n_shingles"].to_numpy()
        order = join.order(int(group["tree"].iat[0]))[join.root : join.deepest]
        for leaf in _leaves(signatures, np.arange(len(ids)), order, join):
            own = signatures[leaf]
            label = reach(len(leaf), lambda i, rest: (own[rest] == own[i]).sum(axis=1) >= least)
            for head in np.flatnonzero(np.bincount(label) > 1):
                rows = leaf[label == head]
                every, first = np.unique(ids[rows], return_index=True)
                for members in _dealt(every, sizes[rows[first]], join.cluster_shingles) if len(every) > 1 else ():
                    name = words.mix(words.mix(members.view(np.uint64)).sum(keepdims=True)).view(np.int64)
                    names.append(np.repeat(name, len(members)))
                    found.append(members)
    if found:
        yield pd.DataFrame({"cluster": np.concatenate(names), "id": np.concatenate(found)})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for part in words.pieces(batch["text"], 1 << 20):
            rows = batch.iloc[part]
            hashes, offsets = words.shingles(rows["text"].tolist())
            full = [hashes[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pd.DataFrame({"id": rows["id"].to_numpy(), "clusters": rows["clusters"].to_numpy(), "shingles": full}).explode(
                "clusters"
            ).rename(columns={"clusters": "cluster"})


def _links(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Tie each set of a cluster to the least id that it reaches by links
    confirmed on full sets."""
    for group in runs(batches, "cluster"):
        group = group.drop_duplicates("id").sort_values("id")
        ids = group["id"].to_numpy()
        size = group["shingles"].str.len().to_numpy() // 8
        start = np.concatenate(([0], np.cumsum(size)))
        names, code = np.unique(np.frombuffer(b"".join(group["shingles"]), dtype=np.uint64), return_inverse=True)
        marked = np.zeros(len(names), dtype=np.int32)
        # The sets that are still to be reached, packed again whenever half of them are gone.
        held, packed, first = np.arange(len(ids)), code, start[:-1]

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            nonlocal held, packed, first
            if len(rest) * 2 <= len(held):
                held, packed = rest, np.concatenate([code[start[j] : start[j + 1]] for j in rest])
                first = np.cumsum(size[rest]) - size[rest]
            own = code[start[i] : start[i + 1]]
            marked[own] = 1
            shared = np.add.reduceat(marked[packed], first)[np.searchsorted(held, rest)]
            marked[own] = 0
            return 100 * shared >= percent * (size[i] + size[rest] - shared)

        label = reach(len(ids), near)
        tied = np.flatnonzero(label != np.arange(len(ids)))
        if len(tied):
            yield pd.DataFrame({"a": ids[tied], "b": ids[label[tied]]})


def _crowded(nodes: DataFrame, counts: DataFrame, join: Join) -> DataFrame:
    """Deal a node that may not be split any more into blocks, and every pair of
    blocks into a node of its own, so that all of its pairs still meet."""
    blocks = F.ceil(2 * F.col("count") / join.node_rows)
    block = F.pmod(F.xxhash64("id"), blocks)
    return (
        nodes.join(counts, "node")
        .select("id", "tree", "node", block.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .select("id", "tree", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"))
    )


def _shared_nodes(sets: DataFrame, join: Join) -> DataFrame:
    """(id, tree, node) of sets that share a node of at most ``node_rows`` sets."""
    schema = "id long, tree int, node long"
    narrow = sets.select("id", "signature")
    nodes = narrow.mapInPandas(partial(_roots, join=join, depth=join.root), schema)
    found, depth = None, join.root
    while True:
        counts = nodes.groupBy("node").count().filter("count > 1")
        fit = nodes.join(counts.filter(F.col("count") <= join.node_rows), "node").select("id", "tree", "node")
        found = fit if found is None else found.union(fit)
        large = counts.filter(F.col("count") > join.node_rows)
        if large.isEmpty():
            return found
        if depth == join.deepest:
            return found.union(_crowded(nodes, large, join))
        depth += 1
        wide = nodes.join(large, "node").select("id", "tree").join(narrow, "id")
        nodes = stored(wide.mapInPandas(partial(_roots, join=join, depth=depth), schema), "nodes")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", join: Join = Join()) -> DataFrame:
    """Component of near-duplicates of every document.

    Words are runs of anything but ASCII white space, A-Z as a-z.  A document
    with fewer than five words has its word sequence as its only shingle; one
    without words or text is linked with nothing.  Two documents are linked if
    the Jaccard similarity of their sets is ``join.percent`` or more.

    Returns ``id_col``, n_shingles, component_id (least id reachable) and kept
    (the document is that least one).  Rows with a null id are left out; rows
    that repeat an id count as one document and share its fate.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).filter(
        "id IS NOT NULL"
    )
    schema = "id long, n_shingles long, low long, high long, signature binary"
    features = stored(texts.mapInPandas(partial(_features, join=join), schema), "shingles")
    same = ["low", "high", "n_shingles"]
    groups = features.filter("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("head"))
    sets = features.filter("n_shingles > 0").join(groups.select(F.col("head").alias("id")), "id", "left_semi")

    nodes = _shared_nodes(sets, join).join(sets.select("id", "n_shingles", "signature"), "id")
    clusters = nodes.repartition("node").sortWithinPartitions("node").mapInPandas(
        partial(_clusters, join=join), "cluster long, id long"
    )
    members = stored(clusters.groupBy("id").agg(F.collect_set("cluster").alias("clusters")), "clusters")
    # The members grow with the corpus, so the texts are dealt by id at every size.
    confirmed = (
        texts.join(members.hint("merge"), "id")
        .mapInPandas(_sets, "id long, cluster long, shingles binary")
        .repartition("cluster")
        .sortWithinPartitions("cluster")
        .mapInPandas(partial(_links, percent=join.percent), "a long, b long")
    )
    reached = components(confirmed).withColumnRenamed("id", "head")
    groups = groups.join(reached, "head", "left").select(*same, F.coalesce("component", "head").alias("component_id"))
    return (
        features.select("id", *same)
        .join(groups, same, "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce("component_id", "id").alias("component_id"),
            (F.col("id") == F.coalesce("component_id", "id")).alias("kept"),
        )
    )
