"""Near-duplicate components against an exhaustive comparison."""

import random

import pytest

from clinlake.operators.components import components
from clinlake.llm.neardup import Join, near_duplicates


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]) and least[a] > least[b]:
                    least[a], changed = least[b], True
    return {i: (len(sets[i]), least[i], least[i] == i) for i in sets}


def corpus(seed=3, families=8, size=12):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = []
    for _ in range(families):
        text = [word() for _ in range(120)]
        for _ in range(size):
            rows.append(" ".join(text))
            text = list(text)
            text[rng.randrange(len(text))] = word()
    rows += [None, "", "  \n\t ", "one two", "One  TWO", "one two three four five", " ".join(["same"] * 5000), "é É"]
    order = list(range(len(rows)))
    rng.shuffle(order)
    return list(zip(order, rows))


@pytest.mark.parametrize("join", [Join(), Join(leaf_rows=4, trees=40), Join(node_rows=6, leaf_rows=4, depth=1, coordinates=64, trees=8)])
def test_components_equal_exhaustive_comparison(spark, join):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, n_shingles string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, join=join).collect()}
    assert got == expected(rows)


@pytest.mark.parametrize("join", [Join(), Join(node_rows=600, cluster_shingles=300_000)])
def test_many_edits_of_one_template_are_all_linked(spark, join):
    """Every edit resembles the template at 0.86 and the other edits at about 0.75."""
    rng = random.Random(8)
    template = [f"w{i}" for i in range(600)]
    rows = [(0, " ".join(template))]
    for i in range(1, 1501):
        text = list(template)
        for at in rng.sample(range(10, 590, 10), 9):
            text[at] = f"edit{i}"
        rows.append((i, " ".join(text)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), join=join)
    assert found.filter("component_id = 0").count() == len(rows)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in near_duplicates(docs).collect()] == [(4, 1, 4, True)] * 2


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 160)}
