"""Turn raw documents into training data, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents that it
keeps; the last one returns their segmentations.  Every stage's result is
written as Parquet and read again, so a lost executor never costs more than
the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import decontaminate, neardup, pii, quality, segment
from clinlake.llm.batches import stored
from clinlake.llm.queries import GOOD, rated


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = quality.fit_on(docs, rated(spark, tables_dir))
    return quality.grade_documents(docs, model, GOOD).filter("accepted").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the least
    id, or any if none has an id.  Texts without words are no duplicates, but of
    rows that repeat an id and such a text one is kept."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    found = neardup.near_duplicates(rows, "_row").select("_row", "component_id")
    blank = F.when(F.col("doc_id").isNotNull() & ~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False)), F.struct("doc_id", "text"))
    groups = rows.select("_row", "doc_id", blank.alias("blank")).join(found, "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = groups.groupBy("blank", F.when(F.col("blank").isNull(), F.col("component_id"))).agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold too much of the benchmark.  Rows are told apart
    by their texts, as ids may be missing or repeated."""
    keyed = docs.withColumn("_digest", F.sha2("text", 256))
    found = decontaminate.contamination(keyed, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), "_digest")
    return decontaminate.remove_documents(keyed, found, "_digest").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.mask(docs, pii.fit_on(docs)).select(docs.columns)


def segment_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every document by two sampled segmentations."""
    return segment.sample_segmentations(docs, segment.Vocabulary.load())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("personal data", mask_personal_data),
    ("segmentation", segment_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
