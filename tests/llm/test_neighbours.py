"""Vantage-point search against brute force."""

import numpy as np

from clinlake.llm.neighbours import Search, build_index, nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, queries, k):
    good = [(i, np.array(v, dtype=np.float32).astype(float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    out = set()
    for i, q in good:
        if i in queries:
            scored = [(-round(float(q @ v / np.sqrt((q @ q) * (v @ v))), 12), j) for j, v in good if j != i and len(v) == len(q)]
            out |= {(i, n + 1, j) for n, (_, j) in enumerate(sorted(scored)[:k])}
    return out


def test_exact_at_factor_one_with_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(0)
    rows = [(i, v.tolist()) for i, v in enumerate(np.round(rng.normal(size=(300, 4)), 1).astype(np.float32))]
    rows += [(i, [1.0, 2.0, 3.0, 4.0]) for i in range(300, 420)]
    rows += [(900, None), (901, [0.0] * 4), (902, [float("nan")] * 4), (903, [None, 1.0, 1.0, 1.0]), (904, [float("inf")] * 4), (905, [])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    search = Search(factor=1, shard_rows=100, leaf_rows=8, query_rows=5)
    queries = {i for i, _ in rows if i % 20 == 0}
    got = nearest(build_index(df, search=search), df.filter("vec_id % 20 = 0"), search=search).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in got} == brute(rows, queries, 5)


def test_recall_with_relaxed_pruning(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + 0.3 * rng.normal(size=16)).tolist()) for i in range(2000)]
    df = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    got = {(r.query_id, r.vec_id) for r in nearest(build_index(df), df.filter("vec_id % 50 = 0")).collect()}
    want = {(i, j) for i, _, j in brute(rows, set(range(0, 2000, 50)), 5)}
    assert len(got & want) >= 0.9 * len(want)


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], None), (1, [1.0, 1.0], None)], SCHEMA)
    assert [(r.query_id, r["rank"], r.vec_id) for r in nearest(build_index(df), df.filter("vec_id = 0")).collect()] == [(0, 1, 1)]
    assert nearest(build_index(df.limit(0)), df).collect() == []
