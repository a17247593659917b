"""The pipeline over a folder of tables."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = raw = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        assert kept.columns == raw.columns
        assert kept.count() <= docs.count()
        docs = kept
    assert 0.5 * raw.count() < docs.count() < raw.count()
    name, last = corpus_pipeline.STAGES[-1]
    assert last(spark, docs, folder).select("doc_id").distinct().count() == docs.count()


def test_near_duplicates_without_an_id_and_repeated_rows(spark):
    rows = [(None, "one of a kind"), (None, "a b c"), (7, "a b c"), (3, "A b c"), (4, "x y"), (4, "x y"), (None, "p q"), (None, "p q")]
    rows += [(5, ""), (5, ""), (6, ""), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    wanted = [(None, "one of a kind"), (3, "A b c"), (4, "x y"), (None, "p q"), (5, ""), (6, ""), (None, None), (None, None)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, wanted))
