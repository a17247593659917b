"""Landed search pages: deduplication, Bundle parsing and entry explosion.

A landed page is one row holding the response body as text.  Pages may be
landed twice; identical rows share a ``page_path`` and count once.  JSON pages
are parsed once into the declared Bundle struct and exploded into one row per
entry, keeping each entry as JSON text so bare resources and unknown fields
survive.
"""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.functions.fhir import entry_resource
from clinlake.functions.json_text import MARK, mark_numbers, restore_numbers
from clinlake.functions.text import parse_instant
from clinlake.schemas import BUNDLE_SCHEMA, SEARCH_PAGES_SCHEMA
from clinlake.session import scratch_dir

#: What tells the pages of searches apart.
SEARCH_PAGE = ("run_id", "resource", "page_no")

PAGE_KEY = ("run_id", "resource", "page_no", "page_path", "api_url", "api_call_timestamp", "saved_timestamp")


def read_search_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed-pages Parquet table with its declared schema."""
    return spark.read.schema(SEARCH_PAGES_SCHEMA).parquet(path)


def stored_by_search(pages: DataFrame) -> DataFrame:
    """The pages, stored in a folder per search (run and type), so that
    ``pages_of`` reads one search without the others."""
    path = scratch_dir(pages.sparkSession, "searches")
    placed = pages.withColumn("search", F.xxhash64("run_id", "resource"))
    placed.repartition("search", F.floor(F.col("page_no") / 64)).write.partitionBy("search").parquet(path)
    return pages.sparkSession.read.parquet(path)


def pages_of(stored: DataFrame, run_id: str, resource: str) -> DataFrame:
    """The pages of one search from ``stored_by_search``."""
    own = stored.filter(F.col("search") == F.xxhash64(F.lit(run_id), F.lit(resource))).drop("search")
    return own.filter((F.col("run_id") == run_id) & (F.col("resource") == resource))


def is_xml_page(df: DataFrame):
    return F.lower(F.col("page_path")).endswith(".xml")


def landing_rank(df: DataFrame) -> list:
    """Order of landings of one page path, best first when maximised: the one
    whose type, run and page number the path names, then by save time, call time, URL, run, type, page number, then a 64-bit digest of the
    body (a cheap, repeatable last resort for landings equal in all else)."""
    digest = F.col("body_digest") if "body_digest" in df.columns else body_digest()
    named = F.format_string("bundle_%s_p%04d.", F.col("run_id"), F.col("page_no"))
    return [
        F.coalesce(
            F.col("page_path").startswith(F.concat(F.lower("resource"), F.lit("/"))) & F.col("page_path").contains(named), F.lit(False)
        ).alias("_own"),
        F.try_to_timestamp(F.trim(F.col("saved_timestamp"))).alias("_saved"),
        F.try_to_timestamp(F.trim(F.col("api_call_timestamp"))).alias("_called"),
        F.col("api_url").alias("_url"),
        F.col("run_id").alias("_run"),
        F.col("resource").alias("_type"),
        F.col("page_no").alias("_no"),
        digest.alias("_digest"),
    ]


def body_digest() -> F.Column:
    """64-bit digest of a landed page body, used to order landings."""
    return F.xxhash64(F.coalesce(F.col("bundle"), F.lit("")))


def landing_key() -> F.Column:
    """SHA-256 of a landed page body: the identity of a landing."""
    return F.sha2(F.coalesce(F.col("bundle"), F.lit("")), 256)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per ``page_path``.  A page landed twice keeps the landing
    that belongs under its path, and of several such the later one, as a second
    write replaces the first (see ``landing_rank``).  The choice is a grouped max, combined per partition
    before the shuffle."""
    cols = pages.columns
    best = F.max(F.struct(*landing_rank(pages), F.struct(*[F.col(c) for c in cols]).alias("_row"))).alias("_best")
    return pages.groupBy(F.col("page_path").alias("_page")).agg(best).select(*[F.col("_best._row")[c].alias(c) for c in cols])


def distinct_search_pages(pages: DataFrame) -> DataFrame:
    """One row per page of a search (run, type and page number), whatever path
    it was landed under: the one saved last, then the greatest body."""
    latest = [parse_instant("saved_timestamp").desc_nulls_last(), F.col("bundle").desc_nulls_last(), F.col("page_path")]
    ranked = pages.withColumn("_rank", F.row_number().over(Window.partitionBy(*SEARCH_PAGE).orderBy(*latest)))
    return ranked.filter("_rank = 1").drop("_rank")


def json_pages(pages: DataFrame, deduped: bool = False) -> DataFrame:
    """Distinct pages whose body is a JSON Bundle.  Pass ``deduped=True``
    for pages that already went through ``distinct_pages``."""
    distinct = pages if deduped else distinct_pages(pages)
    return distinct.filter(~is_xml_page(distinct))


def xml_pages(pages: DataFrame, deduped: bool = False) -> DataFrame:
    """Distinct pages stored as XML text; they yield no entries."""
    distinct = pages if deduped else distinct_pages(pages)
    return distinct.filter(is_xml_page(distinct))


def parsed_pages(pages: DataFrame, deduped: bool = False) -> DataFrame:
    """Distinct JSON pages with the Bundle parsed into ``b``, in which numbers
    are marked (see ``json_text``)."""
    parsed = F.from_json(mark_numbers("bundle"), BUNDLE_SCHEMA, {"mode": "PERMISSIVE"})
    return json_pages(pages, deduped).withColumn("b", parsed)


def next_link(b) -> F.Column:
    """Url of the first link whose relation is exactly ``next``."""
    return F.get(F.filter(b["link"], lambda l: l["relation"] == "next"), 0)["url"]


def next_link_of(body) -> F.Column:
    """The next link in the text of a page; null for XML."""
    return next_link(F.from_json(body, "link array<struct<relation:string,url:string>>"))


def page_manifest(pages: DataFrame) -> DataFrame:
    """Per distinct JSON page: its next link, entry count and declared total."""
    p = parsed_pages(pages)
    return p.select(
        "page_path",
        "run_id",
        "resource",
        "page_no",
        next_link(p["b"]).alias("next_url"),
        F.coalesce(F.size(p["b"]["entry"]).cast("long"), F.lit(0).cast("long")).alias("entries"),
        F.translate(p["b"]["total"], MARK, "").try_cast("long").alias("declared_total"),
    ).withColumn("entries", F.when(F.col("entries") < 0, F.lit(0).cast("long")).otherwise(F.col("entries")))


def bundle_entries(pages: DataFrame, deduped: bool = False) -> DataFrame:
    """One row per entry of every distinct JSON page, pages without entries
    giving none.  ``resource_json`` is the entry's resource text (its
    ``resource`` object, or the entry itself when it is bare).  Numbers keep
    their text.  A column ``landing_key`` of the pages is carried along."""
    p = parsed_pages(pages, deduped)
    landing = [name for name in ("landing_key",) if name in pages.columns]
    exploded = p.select(*PAGE_KEY, *landing, F.posexplode(p["b"]["entry"]).alias("entry_no", "entry"))
    typed = exploded.withColumn("resource_json", restore_numbers(entry_resource("entry")))
    return typed.select(
        "page_path",
        "run_id",
        "resource",
        "page_no",
        F.col("entry_no").cast("int").alias("entry_no"),
        F.get_json_object("resource_json", "$.resourceType").alias("stated_type"),
        F.get_json_object("resource_json", "$.id").alias("resource_id"),
        restore_numbers("entry").alias("entry"),
        "resource_json",
        "api_url",
        "api_call_timestamp",
        "saved_timestamp",
        *landing,
    )


def query_params(url) -> F.Column:
    """Query parameters of a URL as a name -> value map.  A name given more
    than once keeps all its values, joined by commas in URL order; a part
    without ``=`` has a null value."""
    query = F.when(url.contains("?"), F.substring_index(url, "?", -1))
    parts = F.filter(F.split(F.coalesce(query, F.lit("")), "&"), lambda p: p != "")
    pairs = F.transform(
        parts,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("k"),
            F.when(p.contains("="), F.substr(p, F.instr(p, "=") + F.lit(1))).alias("v"),
        ),
    )
    named = F.filter(pairs, lambda kv: kv["k"] != "")
    names = F.array_distinct(F.transform(named, lambda kv: kv["k"]))
    values = F.transform(
        names,
        lambda k: F.when(
            F.exists(F.filter(named, lambda kv: kv["k"] == k), lambda kv: kv["v"].isNotNull()),
            F.array_join(F.transform(F.filter(named, lambda kv: kv["k"] == k), lambda kv: kv["v"]), ","),
        ),
    )
    return F.map_from_arrays(names, values)


def request_summary(pages: DataFrame, deduped: bool = False, figures: Mapping[str, Column] = MappingProxyType({})) -> DataFrame:
    """Per (run_id, resource) search with JSON pages: the api_url of pages 0, 1
    and 2 in page order, the number of distinct pages, the query parameters of
    page 0's URL, and a JSON summary of the three.  ``figures`` names
    further aggregates of the call and save times of a search's pages, given as columns.

    The grouping pre-aggregates on each partition and collects at most three
    URLs per search, so a search of any size stays one small row."""
    p = json_pages(pages, deduped).select("run_id", "resource", "page_no", "api_url", "api_call_timestamp", "saved_timestamp")
    g = p.groupBy("run_id", "resource").agg(
        F.sort_array(F.collect_list(F.when(F.col("page_no") < 3, F.struct("page_no", "api_url")))).alias("first"),
        F.count(F.lit(1)).alias("pages"),
        F.min_by("api_url", "page_no").alias("first_url"),
        *[figure.alias(name) for name, figure in figures.items()],
    )
    params = query_params(F.col("first_url"))
    out = g.select(
        "run_id",
        "resource",
        F.transform("first", lambda s: s["api_url"]).alias("urls"),
        F.col("pages").cast("long").alias("pages"),
        params.alias("params"),
        *figures,
    )
    return out.withColumn("summary", F.to_json(F.struct("urls", "pages", "params")))
