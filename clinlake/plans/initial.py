"""Initial load: everything a search service holds, in time slices.

Every slice is one search.  Its pages are landed as received, flattened to
Bronze and merged into Silver; a slice that fails leaves nothing behind and the
others go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import iso_utc
from clinlake.operators import flatten, history
from clinlake.plans.ingest import SilverState, bronze_batch_path, newest_state, publish_state, read_current, write_state
from clinlake.plans.lakehouse import Lakehouse
from clinlake.schemas import RESOURCE_TYPES, SEARCH_PAGES_SCHEMA
from clinlake.session import scratch_dir
from clinlake.sources import landing
from clinlake.sources.paged_load import SEARCH, follow_links, read_answers
from clinlake.sources.pages import bundle_entries
from clinlake.sources.tables import table_replace, table_scan


def _bound(url: Column, kind: str) -> Column:
    """Date of the search's lower (``ge``) or upper (``lt``) update bound."""
    return F.regexp_extract(url, rf"[?&]_lastUpdated={kind}(\d{{4}}-\d\d-\d\d)", 1).try_cast("date")


def _searched_type(url: Column) -> Column:
    return F.regexp_extract(url, r"([A-Za-z]+)/?\?", 1)


def _landed_pages(read: DataFrame, answers: DataFrame) -> DataFrame:
    """The pages of the complete searches in the form of landed pages.  Each
    slice counts as a run of its own: its pages are numbered from 0."""
    resource, day = _searched_type(F.col("search")), F.date_format(_bound(F.col("search"), "ge"), "yyyyMMdd")
    run = F.concat_ws("-", "load_id", day)
    called = F.to_timestamp("load_id", "yyyyMMdd'T'HHmmssX")
    name = F.format_string("bundle_%s_p%04d.", run, F.col("page_no"))
    path = F.concat(F.lower(resource), F.date_format(called, "/yyyy/MM/dd/"), name, F.when(F.col("is_xml"), "xml").otherwise("json"))
    return read.join(answers, ["load_id", "url"]).select(
        *SEARCH,
        path.alias("page_path"),
        run.alias("run_id"),
        resource.alias("resource"),
        F.col("page_no").cast("int").alias("page_no"),
        F.col("url").alias("api_url"),
        iso_utc(called).alias("api_call_timestamp"),
        iso_utc(called).alias("saved_timestamp"),
        F.col("body").alias("bundle"),
    )


def _merge(spark: SparkSession, lake: Lakehouse, resource_type: str, batch: DataFrame, as_of: Column) -> None:
    """Merge the latest row of each id into Silver, or open it."""
    state = newest_state(spark, lake, resource_type)
    if state is None:
        state = SilverState(resource_type, 0)
        merged = history.scd2_initial_load(batch, as_of)
    else:
        current = read_current(spark, lake, state)
        merged = history.scd2_merge(current, history.latest_per_key(batch), as_of, check_unique=False, skip_stale=True)
        state = SilverState(resource_type, state.version + 1)
    write_state(merged, lake, state)
    publish_state(spark, lake, state)


def initial_load(spark: SparkSession, lake: Lakehouse, responses: DataFrame) -> DataFrame:
    """Load every search in ``responses`` (load_id, url, attempt, status,
    content_type, body), the recorded calls of a search service.

    Every URL with an update bound starts a search of its type.  Returns one row
    per search: load_id, resource, slice_from, slice_to, status (complete or
    failed), pages, entries and bronze_rows, which are 0 for failed ones.
    Loading the same answers again rewrites the same files and adds no
    versions."""
    root = scratch_dir(spark, "initial-load")
    read_answers(responses).write.parquet(f"{root}/answers")
    answers = spark.read.parquet(f"{root}/answers")
    starts = responses.filter(F.col("url").contains("_lastUpdated")).select("load_id", "url").distinct()
    read = follow_links(starts, answers.select("load_id", "url", "next_url"))
    _landed_pages(read, answers).write.parquet(f"{root}/pages")
    pages = spark.read.parquet(f"{root}/pages")

    searched = pages.select(*SEARCH_PAGES_SCHEMA.fieldNames())
    landing.land_pages(searched, lake.raw)
    newest = responses.agg(F.max(F.to_timestamp("load_id", "yyyyMMdd'T'HHmmssX"))).first()[0]
    for resource_type in RESOURCE_TYPES:
        bronze = flatten.bronze_records(searched, resource_type, deduped=True)
        path = bronze_batch_path(lake, resource_type, "initial")
        table_replace(bronze, path)
        _merge(spark, lake, resource_type, table_scan(spark, path, bronze.schema), F.lit(newest).cast("timestamp"))

    own = (F.col("stated_type") == F.col("resource")) & (F.col("resource_id") != "")
    entries = bundle_entries(searched, deduped=True).groupBy("run_id", "resource").agg(F.count(F.lit(1)).alias("entries"), F.count_if(own).alias("bronze_rows"))
    counts = pages.groupBy(*SEARCH, "run_id", "resource").agg(F.count(F.lit(1)).alias("pages")).join(entries, ["run_id", "resource"], "left")
    report = starts.withColumnRenamed("url", "search").join(counts.drop("resource", "run_id"), SEARCH, "left")
    figures = ("pages", "entries", "bronze_rows")
    url = F.col("search")
    return report.select(
        "load_id",
        _searched_type(url).alias("resource"),
        _bound(url, "ge").alias("slice_from"),
        _bound(url, "lt").alias("slice_to"),
        F.when(F.col("pages").isNull(), "failed").otherwise("complete").alias("status"),
        *(F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in figures),
    )
