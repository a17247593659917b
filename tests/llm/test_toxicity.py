"""Toxicity scores: the index against brute force, accuracy on held-out texts.
All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from clinlake.llm import toxicity

KIND = ["morning", "garden", "letter", "window", "river", "music", "bread", "travel"]
HARSH = ["grumbol", "snarkel", "vilifax"]


def examples(rng, n):
    rows = []
    for i in range(n):
        toxic = i % 4 == 0
        text = rng.choices(KIND, k=rng.randint(3, 40))
        if toxic:
            text += [rng.choice(HARSH) + rng.choice(["", "s", "ung"]) for _ in range(rng.randint(1, 3))]
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_nearest_equals_brute_force():
    rng = np.random.default_rng(2)
    n_terms = 30
    vectors = [(np.sort(rng.choice(n_terms, rng.integers(1, 5), replace=False)), rng.integers(1, 4, 1)) for _ in range(700)]
    vectors = [(at, np.resize(counts, len(at))) for at, counts in vectors]
    ones = np.ones(len(vectors), dtype=np.int64)
    index = toxicity.Examples(np.arange(n_terms), rng.random(n_terms) + 1, vectors, ones, ones, list(range(700)), 0.1, 0.1)
    dense = np.zeros((len(vectors), n_terms))
    for i, (at, counts) in enumerate(vectors):
        dense[i, at] = index.weigh(at, counts)
    for _ in range(200):
        at = np.sort(rng.choice(n_terms, rng.integers(1, 6), replace=False))
        weight = index.weigh(at, rng.integers(1, 5, len(at)))
        cosine = np.round(dense[:, at] @ weight, 12)
        wanted = [i for i in np.lexsort((np.arange(len(cosine)), -cosine))[: toxicity.NEAREST] if cosine[i] > 0]
        best, found = index.nearest(at, weight)
        assert best.tolist() == wanted
        assert np.allclose(found, cosine[wanted])


def test_held_out_texts_are_told_apart(spark):
    rows = examples(random.Random(4), 1200)
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i % 3], "doc_id long, toxic int")
    model = toxicity.fit_on(docs, labels)
    scored = toxicity.score_documents(docs, model)
    scores = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows)
    held = [abs(scores[i] - toxic) for i, _, toxic in rows if i % 3 == 0]
    assert sum(held) / len(held) < 0.1
    first = scored.filter("score > 0.5").select(F.explode("evidence").alias("e")).select("e.*").first()
    assert first["similarity"] > 0 and first["toxic"] > 0.5


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "grumbol"), (3, "a" * 100_000), (3, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None), (9, 1)], "doc_id long, toxic int")
    for known, score in ((labels, 0.0), (labels.filter("false"), 0.5)):
        scored = toxicity.score_documents(docs, toxicity.fit_on(docs, known)).collect()
        assert [r["score"] for r in scored] == [score] * 5
        assert all(r["evidence"] == [] for r in scored)
    assert toxicity.score_documents(docs.filter("false"), toxicity.fit_on(docs.filter("false"), labels)).collect() == []


def test_fitting_stores_one_row_per_example(spark, monkeypatch):
    rows, sizes = examples(random.Random(4), 200), {}
    keep = toxicity.stored

    def stored(df, purpose):
        kept = keep(df, purpose)
        sizes[purpose] = kept.count()
        return kept

    monkeypatch.setattr(toxicity, "stored", stored)
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert len(toxicity.fit_on(docs, docs).terms)
    assert sizes["toxicity-examples"] == 200
