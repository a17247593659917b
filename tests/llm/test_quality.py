"""Held-out accuracy of the ordinal grades, and odd texts."""

import random

import numpy as np

from clinlake.llm import quality


def sample(n, seed):
    """Made-up texts: shouting is grade 0, a slur among normal words grade 1."""
    rng = random.Random(seed)
    texts, grades = [], []
    for i in range(n):
        words = ["".join(rng.choice("aeionrst") for _ in range(rng.randint(1, 6))) for _ in range(rng.randint(20, 80))]
        grades.append(i % 3)
        if i % 3 == 0:
            words = [w.upper() + "!!" for w in words]
        elif i % 3 == 1:
            words[rng.randrange(len(words))] = rng.choice(["blockhead", "nitwit"])
        texts.append(" ".join(words))
    return texts, np.array(grades)


def test_held_out_grades(spark):
    model = quality.fit(*sample(2400, 1))
    assert (np.diff(model.thresholds) > 0).all()
    texts, grades = sample(150, 2)
    docs = spark.createDataFrame([(t, int(g), 1.0) for t, g in zip(texts, grades)], "text string, grade int, expected_grade double")
    rows = quality.grade_documents(docs, model, 2).collect()
    assert np.mean([r.accepted == (r.grade == 2) for r in rows]) > 0.95
    assert all(0 <= r.tail_probability <= r.expected_grade <= 2 for r in rows)
    means = [np.mean([r.expected_grade for r in rows if r.grade == g]) for g in range(3)]
    assert means == sorted(means)


def test_odd_texts_and_tables(spark):
    texts, grades = sample(60, 3)
    docs = spark.createDataFrame([*enumerate(texts), (90, None), (91, ""), (92, "a " * 50_000), (92, "a")], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, int(g)) for i, g in enumerate(grades)] + [(90, 1), (92, None), (None, 1)], "doc_id long, grade int")
    model = quality.fit_on(docs, ratings)
    assert quality.grade_documents(docs, model, 2).filter("tail_probability between 0 and 1").count() == 64
    assert quality.grade_documents(docs.limit(0), model, 1).collect() == []
    unfitted = quality.fit_on(docs, ratings.limit(0))
    assert quality.grade_documents(docs, unfitted, 1).count() == 64


def test_few_telling_words_among_many_rare_ones():
    """Made-up texts: one in ten holds one of ten words that mark grade 1."""
    rng = np.random.default_rng(4)

    def draw(n):
        grades = np.where(np.arange(n) % 10 == 0, 1, 2)
        rows = [[f"w{int(x)}" for x in 30_000 * rng.random(150) ** 2] for _ in range(n)]
        return [" ".join([*row, f"slur{rng.integers(10)}"] if g == 1 else row) for row, g in zip(rows, grades)], grades

    model = quality.fit(*draw(3000))
    texts, grades = draw(600)
    text, bucket, value = quality.features(texts)
    good = model.tails(np.bincount(text, value * model.weights[bucket], minlength=len(texts)))[:, 1] >= 0.5
    assert good[grades == 2].mean() > 0.95 and good[grades == 1].mean() < 0.15
