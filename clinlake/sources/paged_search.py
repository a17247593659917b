"""A paged FHIR search as a Spark data source.

``next`` links are opaque and sequential, so one search is read by one task;
parallelism comes from reading many searches (runs, types or time slices) at
once, one input partition each.  Calls go through a transport object, so the
same reader talks to a live server or to recorded pages.

Options of the ``fhir_search`` format:

``searches``   JSON list of ``{"run_id", "resource", "url"}``, one per search
``transport``  ``recorded`` (pages stored by ``record_pages``) or ``http``
``recorded``   folder of the recorded pages (for ``recorded``)
``max_pages``  page cap per search (default unlimited)
``attempts``   calls per page before the read fails (default 3)
``backoff``    seconds; attempt ``n`` waits ``backoff * n`` after failing
"""

from __future__ import annotations

import json
import time
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from clinlake.session import scratch_dir, ship_package
from clinlake.sources.landing import filesystem_of
from clinlake.sources.pages import read_search_pages

SCHEMA = "run_id string, resource string, page_no int, api_url string, entries long, next_url string"


#: Recorded pages that one call has to look through, on average.
SLOT_PAGES = 32


class PageNotFound(Exception):
    """The server has no page for a URL; paging stops there."""


def record_pages(pages: DataFrame) -> str:
    """Store the JSON pages so that one is found by its URL without reading the
    others: in slots by the CRC-32 of the URL, some ``SLOT_PAGES`` in each.
    Returns the folder."""
    spark = pages.sparkSession
    json_pages = pages.filter(~F.lower("page_path").endswith(".xml") & F.col("api_url").isNotNull())
    slots = max(1, json_pages.count() // SLOT_PAGES)
    path = f"{scratch_dir(spark, 'recorded-pages')}/{slots}"
    placed = json_pages.select("api_url", "bundle", F.monotonically_increasing_id().alias("landed"), (F.crc32("api_url") % slots).alias("slot"))
    placed.repartition("slot").sortWithinPartitions("slot", "landed").write.partitionBy("slot").parquet(path)
    return path


class RecordedPages:
    """Stand-in server answering a URL with the recorded page whose
    ``api_url`` equals it, from a folder of ``record_pages``.  A call reads one
    slot, however many pages there are."""

    def __init__(self, path: str):
        self.filesystem, self.path = filesystem_of(path)
        self.slots = int(path.rstrip("/").rsplit("/", 1)[-1])

    def get(self, url: str) -> str:
        import pyarrow.dataset as ds

        slot = f"{self.path}/slot={zlib.crc32(url.encode('utf-8')) % self.slots}"
        try:
            pages = ds.dataset(slot, format="parquet", filesystem=self.filesystem)
        except FileNotFoundError:
            raise PageNotFound(url) from None
        found = pages.to_table(columns=["bundle"], filter=ds.field("api_url") == url, use_threads=False)
        if not found.num_rows:
            raise PageNotFound(url)
        return found["bundle"][0].as_py()


class HttpTransport:
    """GET with the FHIR JSON media type; HTTP errors raise."""

    def __init__(self, timeout: float = 120.0, accept: str = "application/fhir+json"):
        self.timeout = timeout
        self.accept = accept

    def get(self, url: str) -> str:
        import urllib.request

        request = urllib.request.Request(url, headers={"Accept": self.accept})
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return response.read().decode("utf-8")


def fetch_with_retries(
    get: Callable[[str], str], url: str, attempts: int = 3, backoff: float = 2.0, sleep: Callable[[float], None] = time.sleep
) -> str:
    """Call ``get(url)`` up to ``attempts`` times in all, waiting
    ``backoff * attempt`` seconds after each failure; the last failure raises.
    A missing page is an answer, not a failure, and is raised at once."""
    for attempt in range(1, attempts + 1):
        try:
            return get(url)
        except PageNotFound:
            raise
        except Exception:
            if attempt == attempts:
                raise
            sleep(backoff * attempt)
    raise AssertionError("unreachable")


def next_url(bundle: dict) -> str | None:
    """Url of the first link whose relation is exactly ``next``."""
    for link in bundle.get("link") or []:
        if isinstance(link, dict) and link.get("relation") == "next":
            return link.get("url")
    return None


@dataclass(frozen=True)
class Search(InputPartition):
    run_id: str
    resource: str
    url: str


def read_search(
    search: Search,
    get: Callable[[str], str],
    max_pages: int | None = None,
    attempts: int = 3,
    backoff: float = 2.0,
    sleep: Callable[[float], None] = time.sleep,
) -> Iterator[tuple]:
    """Follow one search from its first URL: one row per page reached.  A next
    link back to a page already read is an error."""
    url, page_no, seen = search.url, 0, set()
    while url and (max_pages is None or page_no < max_pages):
        if url in seen:
            raise ValueError(f"search {search.run_id} {search.resource} leads back to {url}")
        seen.add(url)
        try:
            text = fetch_with_retries(get, url, attempts, backoff, sleep)
        except PageNotFound:
            return
        bundle = json.loads(text)
        entries = bundle.get("entry") or []
        following = next_url(bundle)
        yield (search.run_id, search.resource, page_no, url, len(entries), following)
        url, page_no = following, page_no + 1


class SearchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        return [Search(s["run_id"], s["resource"], s["url"]) for s in json.loads(self.options["searches"])]

    def _transport(self):
        kind = self.options.get("transport", "recorded")
        if kind == "recorded":
            return RecordedPages(self.options["recorded"])
        if kind == "http":
            return HttpTransport(float(self.options.get("timeout", "120")))
        raise ValueError(f"unknown transport {kind!r}")

    def read(self, partition: Search):
        cap = self.options.get("max_pages")
        yield from read_search(
            partition,
            self._transport().get,
            int(cap) if cap not in (None, "") else None,
            int(self.options.get("attempts", "3")),
            float(self.options.get("backoff", "2")),
        )


class FhirSearchSource(DataSource):
    """``spark.read.format("fhir_search")``: one partition per search."""

    @classmethod
    def name(cls) -> str:
        return "fhir_search"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return SearchReader(dict(self.options))


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.dataSource.register(FhirSearchSource)


def first_pages(pages: DataFrame) -> DataFrame:
    """The first URL of every search of a landed-pages table (page 0)."""
    return (
        pages.filter((F.col("page_no") == 0) & ~F.lower("page_path").endswith(".xml"))
        .groupBy("run_id", "resource")
        .agg(F.min("api_url").alias("url"))
    )


def read_searches(
    spark: SparkSession, searches: list[dict], recorded: str | None = None, max_pages: int | None = None, **options: str
) -> DataFrame:
    """Read the given searches, one task each.  ``recorded`` is the path of a
    landed-pages table that stands in for the server."""
    register(spark)
    reader = spark.read.format("fhir_search").option("searches", json.dumps(searches))
    if recorded is not None:
        reader = reader.option("transport", "recorded").option("recorded", record_pages(read_search_pages(spark, recorded)))
    if max_pages is not None:
        reader = reader.option("max_pages", str(max_pages))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def lookback_start(as_of, days: int = 3) -> str:
    """The UTC date ``days`` before ``as_of``'s UTC date, as ``YYYY-MM-DD``:
    the lower bound of an incremental search."""
    from datetime import timedelta, timezone

    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(timezone.utc)
    return (as_of.date() - timedelta(days=days)).isoformat()


def search_url(base_url: str, resource: str, count: int = 50, since: str | None = None, until: str | None = None, **params: str) -> str:
    """First URL of a search: ``{base}/{Resource}?_count=N`` with
    ``_lastUpdated=ge<since>`` (and ``lt<until>`` for a time slice) plus extra
    parameters."""
    from urllib.parse import urlencode

    query: list[tuple[str, str]] = [("_count", str(count))]
    if since:
        query.append(("_lastUpdated", f"ge{since}"))
    if until:
        query.append(("_lastUpdated", f"lt{until}"))
    query.extend(params.items())
    return f"{base_url.rstrip('/')}/{resource}?{urlencode(query, safe=':')}"


def time_sliced_searches(
    base_url: str, run_id: str, resources: list[str], since: str, until: str, slices: int, count: int = 50
) -> list[dict]:
    """Split each search over [since, until) into ``slices`` disjoint
    ``_lastUpdated`` ranges (by whole days), one input partition each, so one
    type's search is read by several tasks at once.  A retried task re-reads
    only its slice; repeats across retries are removed downstream by the
    latest-row-per-id step."""
    from datetime import date

    start, end = date.fromisoformat(since), date.fromisoformat(until)
    days = max((end - start).days, 1)
    step = max(-(-days // max(slices, 1)), 1)
    bounds = [start.fromordinal(start.toordinal() + i) for i in range(0, days, step)] + [end]
    out = []
    for resource in resources:
        for lo, hi in zip(bounds, bounds[1:]):
            out.append({"run_id": run_id, "resource": resource, "url": search_url(base_url, resource, count, lo.isoformat(), hi.isoformat())})
    return out
