import os

from clinlake.operators import flatten, history
from clinlake.schemas import bronze_schema
from clinlake.streaming.bronze_ingest import process_batch, start_bronze_ingest, streamed_bronze
from clinlake.streaming.current_upsert import read_current, start_current_upsert
from tests.helpers import page, pages_frame, wrap

RUN = "20260621T060000Z"


def obs(i, value):
    return wrap({"resourceType": "Observation", "id": str(i), "valueInteger": value, "subject": {"reference": "Patient/1"}})


def test_stream_of_pages_gives_the_batch_bronze_once_per_page(spark, tmp_dir):
    p0 = page(RUN, "Observation", 0, [obs(1, 1), obs(2, 2)], next_url="n", saved_timestamp="2026-06-21T06:00:01.000000+00:00")
    p1 = page(RUN, "Observation", 1, [obs(3, 3)], api_url="n", saved_timestamp="2026-06-21T06:00:02.000000+00:00")
    p2 = page(RUN, "Patient", 0, [wrap({"resourceType": "Patient", "id": "1"})])
    source, out, ckpt = (os.path.join(tmp_dir, x) for x in ("source", "bronze", "ckpt"))
    # first delivery: page 0 (twice), then a restart, then page 0 again and page 1
    pages_frame(spark, [p0, p0]).coalesce(1).write.mode("append").parquet(source)
    start_bronze_ingest(spark, source, out, ckpt).awaitTermination()
    pages_frame(spark, [p0]).coalesce(1).write.mode("append").parquet(source)
    pages_frame(spark, [p1, p2]).coalesce(1).write.mode("append").parquet(source)
    start_bronze_ingest(spark, source, out, ckpt).awaitTermination()
    got = streamed_bronze(spark, out, "Observation").collect()
    expected = flatten.bronze_records(pages_frame(spark, [p0, p1, p2]), "Observation").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))
    assert len(got) == 3
    assert streamed_bronze(spark, out, "Patient").count() == 1


def test_stream_upsert_keeps_latest_with_late_and_repeated_rows(spark, tmp_dir):
    schema = bronze_schema("Observation")
    cols = schema.fieldNames()

    def row(i, updated, extracted, value):
        d = dict.fromkeys(cols)
        d.update(resource_id=i, resource_type="Observation", fhir_last_updated=updated, value=value,
                 raw_json="{}", extraction_timestamp=extracted, api_url_or_params="{}", api_call_timestamp=extracted,
                 saved_timestamp=extracted, load_timestamp=extracted)
        return tuple(d[c] for c in cols)

    new = [row("1", "2026-06-05T00:00:00Z", "2026-06-06T00:00:00Z", "new"), row(" 2 ", "2026-06-05", "2026-06-06T00:00:00Z", "b")]
    late = [row("1", "2026-06-01T00:00:00Z", "2026-06-02T00:00:00Z", "old"), row("3", None, "2026-06-02T00:00:00Z", "c")]
    source, path, ckpt = (os.path.join(tmp_dir, x) for x in ("source", "current", "ckpt"))
    spark.createDataFrame(new, schema).coalesce(1).write.mode("append").parquet(source)
    start_current_upsert(spark, source, schema, path, ckpt).awaitTermination()
    spark.createDataFrame(late + new, schema).coalesce(1).write.mode("append").parquet(source)
    start_current_upsert(spark, source, schema, path, ckpt).awaitTermination()
    assert not os.path.exists(os.path.join(ckpt, "state"))
    got = {r.resource_id: r.value for r in read_current(spark, path, schema).collect()}
    assert got == {"1": "new", "2": "b", "3": "c"}
    everything = spark.createDataFrame(new + late + new, schema)
    expected = history.latest_per_key(everything).collect()
    assert sorted(map(tuple, read_current(spark, path, schema).collect())) == sorted(map(tuple, expected))


def test_pages_are_told_apart_by_search_and_number(spark, tmp_dir):
    """Two pages under one path both count; one page under two paths, or landed
    again with another body, counts once, as it was saved last."""
    early, late = "2026-06-21T06:00:01+00:00", "2026-06-21T06:00:02+00:00"
    p0 = page(RUN, "Observation", 0, [obs(1, 1), obs(2, 2)], saved_timestamp=early)
    same_path = {**page(RUN, "Observation", 1, [obs(2, 2), obs(3, 3)], saved_timestamp=early), "page_path": p0["page_path"]}
    other_path = {**p0, "page_path": "observation/2026/06/21/again.json"}
    replaced = page(RUN, "Observation", 2, [obs(4, 4)], saved_timestamp=early)
    latest = page(RUN, "Observation", 2, [obs(5, 5)], saved_timestamp=late)
    tied = page(RUN, "Observation", 2, [obs(6, 6)], saved_timestamp=late)
    pages = pages_frame(spark, [p0, same_path, other_path, replaced, latest, tied])
    last = max(latest["bundle"], tied["bundle"])
    rows = flatten.bronze_records(pages, "Observation").collect()
    ids = sorted(r["resource_id"] for r in rows)
    assert ids == ["1", "2", "2", "3", "5" if last == latest["bundle"] else "6"]
    source, out, ckpt = (os.path.join(tmp_dir, x) for x in ("source", "bronze", "ckpt"))
    for part in ([latest, p0, same_path], [tied, replaced, other_path]):
        pages_frame(spark, part).coalesce(1).write.mode("append").parquet(source)
    start_bronze_ingest(spark, source, out, ckpt).awaitTermination()
    assert sorted(map(tuple, streamed_bronze(spark, out, "Observation").collect())) == sorted(map(tuple, rows))


def test_a_batch_keeps_each_resource_text_once(spark, tmp_dir, monkeypatch):
    """What a batch keeps in memory has one text per entry, and none that no table needs."""
    kept = []
    frame = type(spark.range(1))
    persist = frame.persist

    def noted(self, *args):
        kept.append(self.columns)
        return persist(self, *args)

    monkeypatch.setattr(frame, "persist", noted)
    pages = pages_frame(spark, [page(RUN, "Observation", 0, [obs(1, 1), obs(2, 2)])])
    process_batch(pages, 0, tmp_dir)
    assert kept == [["run_id", "resource", "page_no", "landing_key", "resource_json"]]
    assert streamed_bronze(spark, tmp_dir, "Observation").count() == 2
