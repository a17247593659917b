"""Repeated landings, times without a date, and searches that go in circles."""

import json

import pytest
from pyspark.sql import functions as F

from clinlake.functions.text import parse_instant
from clinlake.sources.pages import page_manifest
from clinlake.sources.paged_search import Search, read_search
from helpers import page, pages_frame


def test_a_foreign_copy_never_replaces_a_page(spark):
    own = page("20260621T060000Z", "Observation", 1, [{"resource": {"resourceType": "Observation", "id": "1"}}])
    first = page("20260621T060000Z", "Observation", 0, [], next_url="https://server.test/r4/X?page=1")
    foreign = page("20260621T060000Z", "Encounter", 4, [], next_url="https://server.test/r4/Y", saved_timestamp="2026-06-22T06:00:05+00:00")
    rows = page_manifest(pages_frame(spark, [own, first, foreign | {"page_path": own["page_path"]}])).collect()
    assert sorted((r.resource, r.page_no, r.entries) for r in rows) == [("Observation", 0, 0), ("Observation", 1, 1)]
    assert [r.page_no for r in rows if r.next_url is None] == [1]


def test_a_time_needs_a_date(spark):
    texts = ["12:30", "T10:00", "2026", "2026-06-21T10:00:00Z", " 2026-06-21", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_instant("t").isNotNull() & F.lit(True)).collect()]
    assert got == [False, False, True, True, True, False, False]


def test_a_search_that_leads_back_fails():
    bundle = json.dumps({"link": [{"relation": "next", "url": "u"}], "entry": []})
    with pytest.raises(ValueError, match="leads back"):
        list(read_search(Search("r", "Patient", "u"), lambda url: bundle))


def test_a_missing_page_fails_after_three_attempts():
    calls = []

    def get(url):
        calls.append(url)
        raise OSError("404")

    with pytest.raises(OSError):
        list(read_search(Search("r", "Patient", "u"), get, sleep=lambda s: None))
    assert len(calls) == 3
