"""Landed pages as a stream, appended to Bronze exactly once per page.

Each micro-batch drops pages it has seen before (within the batch and in
earlier batches' page index), then writes two parts under its own batch id:
the page index and the flattened entry rows of new pages.  Both
writes replace their batch-id folder, so a micro-batch replayed after a crash
rewrites the same folders, and the anti-join only looks at batches before
the current one, so a replay never hides its own pages.  The checkpoint
records which input files each batch covered.

Lineage values are per search (request summary, first call time, extraction
and save times), and a search's pages may arrive in different micro-batches,
so lineage is joined when Bronze is read: ``streamed_bronze`` gives each
row the lineage of its whole search, equal to the batch result whatever the
arrival order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType

from clinlake.functions.text import parse_instant
from clinlake.operators import flatten
from clinlake.schemas import (
    BRONZE_SUFFIX,
    FLAT_COLUMNS,
    RESOURCE_TYPES,
    SEARCH_PAGES_SCHEMA,
    bronze_schema,
    check_type,
    flat_schema,
)
from clinlake.sources.pages import SEARCH_PAGE, bundle_entries, landing_key

INDEX_COLUMNS = ("page_path", *SEARCH_PAGE, "api_url", "api_call_timestamp", "saved_timestamp", "landing_key")
LANDING = [*SEARCH_PAGE, "landing_key"]


def _paths(root: str) -> tuple[str, str]:
    return f"{root}/page_index", f"{root}/entries"


def _seen_landings(spark: SparkSession, index_path: str, batch_id: int) -> DataFrame:
    try:
        idx = spark.read.parquet(index_path)
    except AnalysisException:
        return spark.createDataFrame([], "run_id string, resource string, page_no int, landing_key string")
    return idx.filter(F.col("batch_id") < batch_id).select(*LANDING)


def process_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Write one micro-batch's new landings and their flattened rows.

    A landing repeated exactly (same search, page number and body) is skipped; a
    page landed again with another body is kept, and ``streamed_bronze`` picks
    the one that ``distinct_search_pages`` would.  The index holds the bodies in
    a column that is read only where save times leave that open."""
    spark = batch.sparkSession
    index_path, entries_path = _paths(root)
    # Of exact repeats the latest save time counts, in this batch and over all of them.
    latest = Window.partitionBy(*LANDING).orderBy(parse_instant("saved_timestamp").desc_nulls_last(), "page_path")
    keyed = batch.withColumn("landing_key", landing_key()).withColumn("_rank", F.row_number().over(latest)).filter("_rank = 1").drop("_rank")
    index = keyed.select(*INDEX_COLUMNS, "bundle", F.lit(batch_id).cast(LongType()).alias("batch_id"))
    index.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(index_path)
    # What was stored is read back, so the source is read and its pages are ranked once.
    stored = spark.read.schema(index.schema).parquet(index_path).filter(F.col("batch_id") == batch_id).drop("batch_id")
    new = stored.join(_seen_landings(spark, index_path, batch_id), LANDING, "left_anti")
    # The batch's entries feed four projections; keep them for this batch only, each text once.
    entries = bundle_entries(new, deduped=True).select(*LANDING, "resource_json").persist()
    try:
        for t in RESOURCE_TYPES:
            flat = flatten.flatten_resources(entries.withColumn("raw_json", F.col("resource_json")), t, keep=("raw_json", *LANDING))
            (
                flat.withColumn("batch_id", F.lit(batch_id).cast(LongType()))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(f"{entries_path}/{t.lower()}")
            )
    finally:
        entries.unpersist()


def start_bronze_ingest(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Stream the landed-pages table files under ``source_dir`` into the
    Bronze parts under ``root`` and stop when the available input is drained."""
    stream = (
        spark.readStream.schema(SEARCH_PAGES_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def winning_landings(spark: SparkSession, root: str) -> DataFrame:
    """Per page of a search, the landing that ``distinct_search_pages`` would keep."""
    stored = spark.read.parquet(_paths(root)[0])
    last = Window.partitionBy(*SEARCH_PAGE).orderBy(parse_instant("saved_timestamp").desc_nulls_last())
    newest = stored.select(*INDEX_COLUMNS).withColumn("_rank", F.rank().over(last)).filter("_rank = 1").drop("_rank")
    newest = newest.dropDuplicates(LANDING)
    bodies = newest.groupBy(*SEARCH_PAGE).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    greatest = stored.join(bodies, [*SEARCH_PAGE]).join(newest.select(*LANDING), LANDING, "left_semi")
    greatest = greatest.groupBy(*SEARCH_PAGE).agg(F.max_by("landing_key", "bundle").alias("chosen"))
    chosen = newest.join(greatest, [*SEARCH_PAGE], "left")
    return chosen.filter(F.col("chosen").isNull() | (F.col("chosen") == F.col("landing_key"))).drop("chosen")


def streamed_bronze(spark: SparkSession, root: str, resource_type: str) -> DataFrame:
    """Bronze rows of one type written by the stream: the rows of each page's
    winning landing, with the lineage of their whole search."""
    check_type(resource_type)
    schema = flat_schema(resource_type).add("raw_json", StringType())
    schema = schema.add("run_id", StringType()).add("resource", StringType()).add("page_no", IntegerType()).add("landing_key", StringType())
    try:
        rows = spark.read.schema(schema).parquet(f"{_paths(root)[1]}/{resource_type.lower()}")
        winners = winning_landings(spark, root)
    except AnalysisException:
        return spark.createDataFrame([], bronze_schema(resource_type))
    own = winners.filter(F.col("resource") == resource_type)
    kept = rows.join(own.select(*LANDING), LANDING, "left_semi")
    joined = kept.join(flatten.search_lineage(own, deduped=True), ["run_id", "resource"], "inner")
    return joined.select(*FLAT_COLUMNS[resource_type], *BRONZE_SUFFIX)
