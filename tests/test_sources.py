import json
import os

import pytest
from pyspark.sql import functions as F

from clinlake.schemas import bronze_schema
from clinlake.sources.paged_search import SLOT_PAGES, PageNotFound, RecordedPages, Search, fetch_with_retries, read_search, read_searches, record_pages
from clinlake.sources.tables import bronze_append, read_appended, read_table, table_replace, table_scan
from tests.helpers import page, pages_frame, wrap

RUN = "20260621T060000Z"


def _pages(spark):
    p0 = page(RUN, "Observation", 0, [wrap({"resourceType": "Observation", "id": "1", "code": {"text": "Ä"}})],
              next_url="https://server.test/r4?page=1", api_call_timestamp="2026-06-21T23:59:59.000000-04:00")
    p1 = page(RUN, "Observation", 1, [], api_url="https://server.test/r4?page=1")
    xml = {"page_path": f"encounter/2026/06/21/bundle_{RUN}_p0000.xml", "run_id": RUN, "resource": "Encounter",
           "bundle": '<Bundle xmlns="http://hl7.org/fhir"><id value="é"/></Bundle>'}
    return pages_frame(spark, [p0, p0, p1, xml])


class FlakyServer:
    """Answers from a dict of URL to page; fails the first ``fail`` calls."""

    def __init__(self, pages, fail=0):
        self.pages, self.fail, self.calls = pages, fail, 0

    def get(self, url):
        self.calls += 1
        if self.calls <= self.fail:
            raise ConnectionError("made-up outage for the test")
        if url not in self.pages:
            raise PageNotFound(url)
        return self.pages[url]


def _chain(n):
    out = {}
    for i in range(n):
        body = {"resourceType": "Bundle", "entry": [{"resource": {"id": str(i)}}] * (i + 1), "link": []}
        if i + 1 < n:
            body["link"] = [{"relation": "self", "url": f"u{i}"}, {"relation": "next", "url": f"u{i + 1}"}]
        out[f"u{i}"] = json.dumps(body)
    return out


def test_paging_follows_next_links_and_honours_cap():
    server = FlakyServer(_chain(4))
    rows = list(read_search(Search("r", "Observation", "u0"), server.get, sleep=lambda s: None))
    assert [(r[2], r[4], r[5]) for r in rows] == [(0, 1, "u1"), (1, 2, "u2"), (2, 3, "u3"), (3, 4, None)]
    capped = list(read_search(Search("r", "Observation", "u0"), FlakyServer(_chain(4)).get, max_pages=2, sleep=lambda s: None))
    assert len(capped) == 2
    missing = FlakyServer({"u0": json.dumps({"link": [{"relation": "next", "url": "gone"}]})})
    assert len(list(read_search(Search("r", "Observation", "u0"), missing.get, sleep=lambda s: None))) == 1


def test_three_attempts_with_growing_waits():
    waits = []
    server = FlakyServer(_chain(1), fail=2)
    assert fetch_with_retries(server.get, "u0", sleep=waits.append)
    assert waits == [2.0, 4.0] and server.calls == 3
    failing = FlakyServer(_chain(1), fail=3)
    with pytest.raises(ConnectionError):
        fetch_with_retries(failing.get, "u0", sleep=waits.append)
    assert failing.calls == 3


def test_search_source_reads_recorded_pages(spark, tmp_dir):
    path = os.path.join(tmp_dir, "pages.parquet")
    _pages(spark).write.parquet(path)
    searches = [{"run_id": RUN, "resource": "Observation", "url": "https://server.test/r4/Observation?_count=50&_lastUpdated=ge2026-06-18"}]
    rows = read_searches(spark, searches, recorded=path).orderBy("page_no").collect()
    assert [(r.page_no, r.entries, r.next_url) for r in rows] == [(0, 1, "https://server.test/r4?page=1"), (1, 0, None)]
    assert read_searches(spark, searches, recorded=path, max_pages=1).count() == 1


def test_table_scan_missing_and_mixed_files(spark, tmp_dir):
    schema = bronze_schema("Encounter")
    assert table_scan(spark, os.path.join(tmp_dir, "nope"), schema).count() == 0
    rows = spark.createDataFrame([("1", "Encounter")], "resource_id string, resource_type string")
    rows.write.parquet(os.path.join(tmp_dir, "t", "a"))
    spark.createDataFrame([("2", "x")], "resource_id string, status string").write.parquet(os.path.join(tmp_dir, "t", "b", "c"))
    got = {r.resource_id: r for r in table_scan(spark, os.path.join(tmp_dir, "t"), schema).collect()}
    assert got["1"].resource_type == "Encounter" and got["1"].status is None and got["2"].status == "x"


def test_table_replace_and_partitions(spark, tmp_dir):
    path = os.path.join(tmp_dir, "snap")
    a = spark.createDataFrame([("1", "Condition"), ("2", "Condition")], "resource_id string, resource_type string")
    b = spark.createDataFrame([("3", "Condition")], "resource_id string, resource_type string")
    table_replace(a, path, ("resource_type",))
    table_replace(b, path, ("resource_type",))
    assert [tuple(r) for r in read_table(spark, path, a.schema).collect()] == [("3", "Condition")]
    table_replace(b.limit(0), path)
    assert read_table(spark, path, a.schema).count() == 0


def test_bronze_append_skips_empty_and_keeps_new_columns(spark, tmp_dir):
    path = os.path.join(tmp_dir, "bronze")
    first = spark.createDataFrame([("1", "a")], "resource_id string, status string")
    assert bronze_append(first, path)
    assert not bronze_append(first.limit(0), path)
    second = spark.createDataFrame([("2", "b", "new")], "resource_id string, status string, extra string")
    bronze_append(second, path)
    got = {r.resource_id: r for r in read_appended(spark, path).collect()}
    assert got["1"].extra is None and got["2"].extra == "new" and len(got) == 2


def test_lookback_and_time_sliced_searches():
    import datetime

    from clinlake.sources.paged_search import lookback_start, search_url, time_sliced_searches

    assert lookback_start(datetime.datetime(2026, 6, 21, 2, tzinfo=datetime.timezone(datetime.timedelta(hours=9))), 3) == "2026-06-17"
    assert search_url("https://s.test/r4/", "Patient", 50, "2026-06-18") == "https://s.test/r4/Patient?_count=50&_lastUpdated=ge2026-06-18"
    slices = time_sliced_searches("https://s.test/r4", "r1", ["Observation"], "2026-06-18", "2026-06-21", 3)
    assert [s["url"].split("?")[1] for s in slices] == [
        "_count=50&_lastUpdated=ge2026-06-18&_lastUpdated=lt2026-06-19",
        "_count=50&_lastUpdated=ge2026-06-19&_lastUpdated=lt2026-06-20",
        "_count=50&_lastUpdated=ge2026-06-20&_lastUpdated=lt2026-06-21",
    ]


def test_query_params_keep_repeated_names(spark):
    from clinlake.sources.pages import query_params

    urls = ["https://s.test/r4/Observation?_lastUpdated=ge2026-06-18&_lastUpdated=lt2026-06-19&flag&=x&a=b=c", "https://s.test/r4/Patient", None]
    got = [r.m for r in spark.createDataFrame([(u,) for u in urls], "u string").select(query_params(F.col("u")).alias("m")).collect()]
    assert got[0] == {"_lastUpdated": "ge2026-06-18,lt2026-06-19", "flag": None, "a": "b=c"}
    assert got[1] == {} and got[2] == {}


def test_a_recorded_page_is_found_without_reading_the_others(spark):
    urls = [f"https://server.test/r4?page={i}" for i in range(200)]
    path = record_pages(pages_frame(spark, [page(RUN, "Observation", i, [], api_url=url) for i, url in enumerate(urls)]))
    server = RecordedPages(path)
    assert server.slots == 200 // SLOT_PAGES
    assert all(json.loads(server.get(url))["resourceType"] == "Bundle" for url in urls[::20])
    with pytest.raises(PageNotFound):
        server.get("https://server.test/r4?page=200")
