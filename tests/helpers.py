"""Builders of small FHIR inputs for tests."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from clinlake.schemas import SEARCH_PAGES_SCHEMA


def bundle(entries: list, next_url: str | None = None, total: int | None = None) -> str:
    links = [{"relation": "self", "url": "https://server.test/r4/X"}]
    if next_url:
        links.append({"relation": "next", "url": next_url})
    body = {"resourceType": "Bundle", "type": "searchset", "link": links, "entry": entries}
    if total is not None:
        body["total"] = total
    return json.dumps(body, ensure_ascii=False)


def wrap(resource: dict) -> dict:
    return {"fullUrl": f"https://server.test/r4/{resource.get('resourceType')}/{resource.get('id')}", "resource": resource, "search": {"mode": "match"}}


def pages_frame(spark: SparkSession, rows: list[dict]):
    """Landed pages from dicts with page_path, run_id, resource, page_no,
    api_url, bundle (times default to fixed values)."""
    full = []
    for r in rows:
        full.append(
            (
                r["page_path"],
                r["run_id"],
                r["resource"],
                r.get("page_no", 0),
                r.get("api_url", f"https://server.test/r4/{r['resource']}?_count=50&_lastUpdated=ge2026-06-18"),
                r.get("api_call_timestamp", "2026-06-21T06:00:00.000000+00:00"),
                r.get("saved_timestamp", "2026-06-21T06:00:05.000000+00:00"),
                r["bundle"],
            )
        )
    return spark.createDataFrame(full, SEARCH_PAGES_SCHEMA)


def page(run_id: str, resource: str, page_no: int, entries: list, next_url=None, **kw) -> dict:
    return {
        "page_path": f"{resource.lower()}/2026/06/21/bundle_{run_id}_p{page_no:04d}.json",
        "run_id": run_id,
        "resource": resource,
        "page_no": page_no,
        "bundle": bundle(entries, next_url),
        **kw,
    }
