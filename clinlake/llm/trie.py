"""Prefix tree of conversations, with totals over every subtree.

A node stands for a sequence of turns with which some conversations begin; the
root is the empty one.  A node is known by the least id of its conversations
and its depth, since a conversation has one node at each depth.

Totals over subtrees are rolled up by centroid decomposition, as most of the
conversations may share their first turns, or one may have most of the turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinlake.llm.batches import stored
from clinlake.llm.digests import joined_digest
from clinlake.operators.ordering import with_group_index
from clinlake.session import prepare_workers

#: Turns of one conversation whose running hashes are added up in one task.
BLOCK = 4096
#: Turns of conversations in a part of the tree that one task rolls up.
PART = 1 << 16

_SUM = "decimal(38,0)"


def _placed(turns: DataFrame) -> DataFrame:
    """(conv, depth, node, parent, size) per turn: ``node`` and ``parent``
    identify the turns so far with and without this one.

    They are made from sums of hashes, each taken with its place.  Unlike nested
    digests, sums can be taken over parts of a long conversation."""
    order = [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")]
    narrow = turns.select(
        "conv",
        "turn",
        F.xxhash64("role", "text").alias("a"),
        F.xxhash64("text", F.length("role"), "role").alias("b"),
        F.length("text").alias("size"),
    )
    hashed = with_group_index(narrow, "conv", order, "depth").select(
        "conv",
        "depth",
        F.floor((F.col("depth") - 1) / BLOCK).alias("block"),
        F.xxhash64("depth", "a", "b").cast(_SUM).alias("a"),
        F.xxhash64("b", "depth", "a").cast(_SUM).alias("b"),
        "size",
    )
    so_far = Window.partitionBy("conv", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = hashed.withColumns({"sum_a": F.sum("a").over(so_far), "sum_b": F.sum("b").over(so_far)})
    blocks = hashed.groupBy("conv", "block").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    before = blocks.select("conv", "block", F.sum("a").over(earlier).alias("more_a"), F.sum("b").over(earlier).alias("more_b"))
    joined = sums.join(before.filter("block > 0"), ["conv", "block"], "left").fillna(0, ["more_a", "more_b"])

    def identity(depth: Column, *sums: Column) -> Column:
        return F.md5(F.concat_ws(":", depth, *(s.cast(_SUM).cast("string") for s in sums)).cast("binary"))

    a, b = F.col("sum_a") + F.col("more_a"), F.col("sum_b") + F.col("more_b")
    node, parent = identity(F.col("depth"), a, b), identity(F.col("depth") - 1, a - F.col("a"), b - F.col("b"))
    return joined.select("conv", "depth", node.alias("node"), parent.alias("parent"), "size")


def _linked(placed: DataFrame) -> DataFrame:
    """The nodes below the root: conv, depth, above (the parent's conv; null at
    depth 1), top (the conv of their first turn's node), n_convs, n_children,
    and what they add to their subtree, leaves and saved."""
    nodes = placed.groupBy("node", "depth").agg(
        F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs"), F.first("size").alias("size"), F.first("parent").alias("parent")
    )
    nodes = stored(nodes, "prefix-nodes")
    children = nodes.filter("depth > 1").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("above"))
    firsts = placed.filter("depth = 1").select("conv", F.col("node").alias("parent")).join(parents, "parent")
    linked = nodes.filter("depth > 1").join(parents, "parent").unionByName(nodes.filter("depth = 1"), allowMissingColumns=True)
    linked = linked.join(children, "node", "left").join(firsts.select("conv", F.col("above").alias("top")), "conv")
    return linked.select(
        *("node", "conv", "depth", "above", "n_convs"),
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
        *("top", F.lit(1).cast("long").alias("top_depth")),
        *(F.lit(0).cast("long").alias(name) for name in ("more_leaves", "more_saved")),
    )


def _weighed(nodes: DataFrame, placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes with weight, the turns that conversations have from them on,
    and the way of each node's conversation: (conv, depth, step, above) with the
    node at that depth and its parent."""
    lengths = placed.groupBy("conv").agg(F.max("depth").alias("last"))
    weights = placed.join(lengths, "conv").groupBy("node").agg(F.sum(F.col("last") - F.col("depth") + 1).alias("weight"))
    named = nodes.select("node", F.col("conv").alias("step"), "above")
    own = placed.join(nodes.select("conv").distinct(), "conv", "left_semi")
    ways = own.join(named, "node").select("conv", "depth", "step", "above")
    return nodes.join(weights, "node"), ways


def _split(nodes: DataFrame, ways: DataFrame, part: int) -> DataFrame:
    """Split every part of the tree that weighs more than ``part`` at its
    centroid, until none does.

    The centroid is the deepest node with half of the part's weight.  What lies
    below it falls into a part for each of its children.  Its total, known then,
    is added (as more_leaves and more_saved) to the nodes from its parent to the
    top of the part, and the rest is split further.  Every split halves the
    weight, so even a path of n nodes takes log n rounds."""
    top = ["top", "top_depth"]
    nodes = stored(nodes, "prefix-parts")
    while True:
        heavy = nodes.filter((F.col("conv") == F.col("top")) & (F.col("depth") == F.col("top_depth")) & (F.col("weight") > part))
        if heavy.isEmpty():
            return nodes
        heavy = heavy.select(*top, F.col("weight").alias("whole"))
        active = nodes.join(heavy, top)
        deepest = F.max(F.struct("depth", "conv", "weight")).alias("c")
        centroids = active.filter("2 * weight >= whole").groupBy(*top).agg(deepest)
        centroids = centroids.select(*top, F.col("c.conv").alias("c_conv"), F.col("c.depth").alias("c_depth"), F.col("c.weight").alias("c_weight"))
        entries = ways.select("conv", (F.col("depth") - 1).alias("c_depth"), F.col("step").alias("child"), F.col("above").alias("via"))
        placed = active.join(centroids, top).join(entries, ["conv", "c_depth"], "left")
        is_centroid = (F.col("conv") == F.col("c_conv")) & (F.col("depth") == F.col("c_depth"))
        is_below = F.coalesce((F.col("depth") > F.col("c_depth")) & (F.col("via") == F.col("c_conv")), F.lit(False))
        placed = stored(placed.withColumns({"is_centroid": is_centroid, "is_below": is_below}), "prefix-split")

        totals = placed.filter("is_centroid OR is_below").groupBy(*top).agg(F.sum("leaves").alias("c_leaves"), F.sum("saved").alias("c_saved"))
        known = centroids.join(totals, top).select(F.col("c_conv").alias("conv"), "c_depth", F.col("top_depth").alias("from"), "c_leaves", "c_saved")
        path = ways.join(known, "conv").filter("depth >= from AND depth <= c_depth")
        path = path.select(F.col("step").alias("conv"), "depth", F.lit(True).alias("on_path"), "c_leaves", "c_saved")
        met = placed.join(path, ["conv", "depth"], "left").fillna(0, ["c_leaves", "c_saved"]).fillna(False, ["on_path"])

        def more(name: str) -> Column:
            own = F.when(F.col("is_centroid"), F.col(name)).otherwise(0)
            return (F.col(f"more_{name}") + F.col(f"c_{name}") - own).alias(f"more_{name}")

        alone = {
            "top": F.when(F.col("is_centroid"), F.col("conv")).when(F.col("is_below"), F.col("child")).otherwise(F.col("top")),
            "top_depth": F.when(F.col("is_centroid"), F.col("depth")).when(F.col("is_below"), F.col("c_depth") + 1).otherwise(F.col("top_depth")),
            "weight": F.when(F.col("is_centroid"), 1).when(F.col("on_path"), F.col("weight") - F.col("c_weight")).otherwise(F.col("weight")),
            "more_leaves": more("leaves"),
            "more_saved": more("saved"),
        }
        changed = met.select(*(alone[c].alias(c) if c in alone else c for c in nodes.columns))
        nodes = stored(nodes.join(heavy, top, "left_anti").unionByName(changed), "prefix-parts")


def _rolled(part: pd.DataFrame) -> pd.DataFrame:
    """Add the leaves and saved of every node to its ancestors in the same part."""
    part = part.reset_index(drop=True)
    codes, _ = pd.factorize(pd.concat([part["conv"], part["above"]], ignore_index=True))
    depth = part["depth"].to_numpy()
    width = int(depth.max()) + 1
    own, above = codes[: len(part)] * width + depth, codes[len(part) :] * width + depth - 1
    by_key = np.argsort(own)
    parent = by_key[np.minimum(np.searchsorted(own, above, sorter=by_key), len(part) - 1)]
    inner = np.flatnonzero(~((part["conv"] == part["top"]) & (part["depth"] == part["top_depth"])).to_numpy())
    inner = inner[np.argsort(-depth[inner], kind="stable")]
    sums = part[["leaves", "saved"]].to_numpy(dtype=np.int64, copy=True)
    for level in np.split(inner, np.flatnonzero(np.diff(depth[inner])) + 1):
        np.add.at(sums, parent[level], sums[level])
    return part.assign(leaves=sums[:, 0] + part["more_leaves"], saved=sums[:, 1] + part["more_saved"])


def _roll_up(nodes: DataFrame) -> DataFrame:
    """Nodes with the totals of their subtrees, part by part."""
    kept = ["node", "conv", "depth", "above", "n_convs", "n_children", "leaves", "saved"]
    schema = StructType([nodes.schema[name] for name in kept])

    def roll(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(rows):
                last = (rows["top"] == rows["top"].iat[-1]) & (rows["top_depth"] == rows["top_depth"].iat[-1])
                if not last.all():
                    yield _rolled(rows[~last])[kept]
                held = rows[last]
        if held is not None:
            yield _rolled(held)[kept]

    return nodes.repartition("top", "top_depth").sortWithinPartitions("top", "top_depth").mapInPandas(roll, schema)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, part: int = PART) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (conv_id, turn, role,
    text), which are taken by turn, nulls first; turns that tie are put in an
    order that depends on their content alone.  Null roles and texts are empty,
    rows without a conv_id are left out.  ``conversations`` may list more ids:
    those without turns belong to the root only.

    Returns conv_id and depth of the node, parent_conv_id (null for the root),
    n_convs, n_children, n_leaves (nodes of its subtree without children),
    saved_tokens (characters that the subtree holds once instead of once per
    conversation) and ends_sha256, the digest of the ids that end there.
    Without any conversation there are no rows."""
    prepare_workers(turns.sparkSession)
    rows = turns.select(
        F.col("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).filter("conv IS NOT NULL")
    placed = stored(_placed(rows), "prefix-turns")
    ids = placed.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").dropna())
    ids = ids.distinct()

    nodes = stored(_linked(placed), "prefix-links")
    if not nodes.groupBy("top").agg(F.sum("n_convs").alias("n")).filter(F.col("n") > part).isEmpty():
        nodes = _split(*_weighed(nodes, placed), part)
    totals = stored(_roll_up(nodes), "prefix-totals")

    ends = ids.join(placed.groupBy("conv").agg(F.max_by("node", "depth").alias("node")), "conv", "left").fillna("root", ["node"])
    digests = joined_digest(ends, ["node"], ["conv"], F.col("conv").cast("string"), ",")
    first = ids.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
    under = totals.filter("depth = 1").agg(F.count(F.lit(1)), F.sum("leaves"), F.sum("saved")).first()
    root = first.select(
        F.lit("root").alias("node"),
        "conv",
        F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast(totals.schema["conv"].dataType).alias("above"),
        "n_convs",
        *(F.lit(value).cast("long").alias(name) for name, value in zip(("n_children", "leaves", "saved"), (under[0], under[1] or 1, under[2] or 0))),
    )
    least = root.select("conv").first()
    above = F.when(F.col("depth") == 1, F.lit(least["conv"] if least else None)).otherwise(F.col("above"))
    return (
        totals.withColumn("above", above)
        .unionByName(root)
        .join(digests, "node", "left")
        .select(
            F.col("conv").alias("conv_id"),
            "depth",
            F.col("above").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
