"""The prefix tree against one built in plain Python.  All turns are made up."""

import hashlib
import random

import pytest

from clinlake.llm.trie import prefix_nodes


def plain(convs):
    members = {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = {}
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(node))
        out[min(own), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(own),
            len(children),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


def rows_of(convs):
    return [(c, t, role, text) for c, turns in convs.items() for t, (role, text) in enumerate(turns)]


def found(nodes):
    rows = nodes.collect()
    assert len({tuple(r)[:2] for r in rows}) == len(rows)
    return {tuple(r)[:2]: tuple(r)[2:] for r in rows}


@pytest.mark.parametrize("part", [1 << 16, 12])
def test_tree_equals_plain_one(spark, part):
    rng = random.Random(3)
    convs = {c: [("user", rng.choice("ab") * rng.randint(1, 2)) for _ in range(rng.randint(0, 6))] for c in range(60)}
    convs[60] = convs[61] = [("user", "a")] + [("assistant", str(i)) for i in range(40)]
    rows = rows_of(convs)
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert found(prefix_nodes(turns, ids, part)) == plain(convs)


def test_nulls_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string, node string"
    turns = spark.createDataFrame([(5, 1, None, "b", "x"), (5, None, "user", None, "x"), (None, 1, "user", "c", "x")], schema)
    assert found(prefix_nodes(turns)) == plain({5: [("user", ""), ("", "b")]})
    assert prefix_nodes(turns.filter("false")).collect() == []
    assert found(prefix_nodes(turns.filter("false"), turns.select("conv_id"))) == plain({5: []})
