"""Archives read back record by record, whatever the payloads hold."""

import base64
import hashlib

from clinlake.llm.warc import MAGIC, read_records, write_archives
from clinlake.session import scratch_dir

# Made-up payloads that imitate records and record ends.
FAKE = f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:fake>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAYLOADS = {
    1: "plain",
    2: FAKE,
    3: f"x{MAGIC}{MAGIC}y\r\n\r\n{FAKE}{FAKE}",
    4: None,
    5: "",
    6: "plain",
    7: "é" * 40_000,
    8: MAGIC,
    9: FAKE,
    10: "plain ",
}


def written(spark, rows, **options):
    path = scratch_dir(spark, "warc-test")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").coalesce(2)
    write_archives(pages, path, **options)
    return {r.record_id: r for r in read_records(spark, path).collect()}


def test_records_survive_magic_in_payloads_and_small_splits(spark):
    rows = [(i, None if i == 5 else f"http://x/{i}\r\nX: y", p, None) for i, p in PAYLOADS.items()]
    for split in ("700", "20000", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            got = written(spark, rows)
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert set(got) == {f"<urn:page:{i}>" for i in PAYLOADS}
        for i, p in PAYLOADS.items():
            raw, r = (p or "").encode(), got[f"<urn:page:{i}>"]
            assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
            first = min(j for j, q in PAYLOADS.items() if (q or "") == (p or ""))
            assert r.refers_to == (None if first == i else f"<urn:page:{first}>")
            assert r.record_type == ("response" if first == i else "revisit")


def test_least_size_of_revisits_and_empty_table(spark):
    rows = [(i, "u", p, None) for i, p in ((1, "ab"), (2, "ab"), (3, "abcdef"), (4, "abcdef"))]
    kinds = {k: r.record_type for k, r in written(spark, rows, least_bytes=3).items()}
    assert kinds == {"<urn:page:1>": "response", "<urn:page:2>": "response", "<urn:page:3>": "response", "<urn:page:4>": "revisit"}
    assert written(spark, []) == {}
