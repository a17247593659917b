"""Write pages as WARC archives and read archives back in parallel.

Archives are plain files that Spark splits, so a task may start in the middle
of a payload, and a payload may hold the bytes that open a record.  Reading
therefore takes every occurrence of those bytes as a candidate, and lets the
record lengths decide: each candidate points to the offset where its successor
must start, and only candidates that the chain from the start of the file
reaches are records.  Tasks shorten the chain to one pointer per split, and
pointer jumping then joins the splits in a logarithmic number of rounds.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.llm.batches import runs, stored
from clinlake.session import checkpoint_root, ship_package

MAGIC = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = (
    "file string, block long, local long, length long, next long, whole boolean, record_id string, record_type string, "
    "target_uri string, refers_to string, payload_bytes long, payload_digest string"
)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column: the digest's twenty-bit
    groups become four characters each."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    least_bytes: int = 0,
) -> None:
    """Write one record per page to WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the least id is a response and the others are revisits of it without
    the payload; all other pages are responses.  A null payload is empty, a
    null URL has no target field.  Ids should be unique and not null.
    """
    body = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), body.alias("payload"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("payload").cast("binary")), "size": F.octet_length("payload")})
    repeated = (
        rows.filter(F.col("size") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "first")
    )
    rows = rows.join(stored(repeated, "payloads"), "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.lit(False))

    def name(c: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.url_encode(F.col(c).cast("string")), F.lit(">"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        _field("Content-Length", F.col("size").cast("string")),
        F.lit("\r\n"),
    )
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    uri = F.regexp_replace("url", r"[\r\n]", "")
    record = F.concat(
        F.lit(MAGIC),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.coalesce(name("id"), F.lit("<urn:page:>"))),
        F.coalesce(_field("WARC-Target-URI", uri), F.lit("")),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(_field("WARC-Refers-To", name("first")), _field("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _field("Content-Length", length.cast("string")),
        F.lit("\r\n"),
        http,
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    rows.select(record.alias("value")).write.text(path, lineSep=RECORD_END)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _parse(raw: bytes) -> tuple:
    """What the bytes after a magic say, taken as a record: the distance from
    the magic to the successor, whether the record ends with ``raw``, and its
    columns."""
    end = raw.find(b"\r\n\r\n")
    head = _fields(raw[:end]) if end >= 0 else {}
    if not head.get("content-length", "").isdigit():
        return (None, False, *[None] * 6)
    start, size = end + 4, int(head["content-length"])
    total = start + size + len(RECORD_END)
    payload, length = raw[start : start + size], None
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length = _fields(http).get("content-length")
    kind = head.get("warc-type")
    revisit = kind == "revisit"
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        total + len(MAGIC),
        total == len(raw) and raw.endswith(RECORD_END.encode()),
        head.get("warc-record-id"),
        kind,
        head.get("warc-target-uri"),
        head.get("warc-refers-to"),
        int(length) if revisit and (length or "").isdigit() else len(payload),
        digest,
    )


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per piece between two magics, with its place in its split."""
    place, at = None, 0
    for batch in batches:
        rows = []
        for file, block, raw in zip(batch["file"], batch["block"], batch["raw"]):
            if (file, block) != place:
                place, at = (file, block), 0
            size = len(raw) + len(MAGIC)
            rows.append((file, block, at, size, *_parse(raw)))
            at += size
        yield pd.DataFrame(rows, columns=[f.split()[0] for f in _INDEX.split(", ")])


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep=MAGIC).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("raw")
    )


def _exits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each candidate, where the chain from it leaves its split."""
    for split in runs(batches, "split"):
        leave: dict[int, int] = {}
        for start, follow in zip(split["start"].to_numpy()[::-1], split["follow"].to_numpy()[::-1]):
            leave[start] = leave.get(follow, follow)
        yield split[["file", "split", "start"]].assign(leave=[leave[s] for s in split["start"]])


def _on_chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The candidates of a split that are reached from its marked entries."""
    for split in runs(batches, "split"):
        reached: set[int] = set(split["start"][split["entry"]])
        keep = []
        for start, follow in zip(split["start"], split["follow"]):
            keep.append(start in reached)
            if keep[-1]:
                reached.add(follow)
        yield split.loc[keep, ["file", "start"]]


def _entries(exits: DataFrame) -> DataFrame:
    """(file, start) of the candidates at which the chain enters each split.

    The reached set and the pointers both double their range in each round."""
    reached = exits.filter("start = 0").select("file", "start")
    jumps = exits.select("file", "start", "leave")
    while True:
        ahead = jumps.select("file", F.col("start").alias("leave"), F.col("leave").alias("far"))
        reached = reached.union(
            reached.join(jumps, ["file", "start"]).select("file", F.col("leave").alias("start")).join(exits, ["file", "start"], "left_semi")
        ).distinct().checkpoint()
        jumps = jumps.join(ahead, ["file", "leave"]).select("file", "start", F.col("far").alias("leave")).checkpoint()
        if jumps.isEmpty():
            return reached


def _whole(spark: SparkSession, path: str, pieces: DataFrame, cut: DataFrame) -> DataFrame:
    """Parse again the records that a magic in their payload cuts in pieces."""
    by_place = Window.partitionBy("file").orderBy("start")
    opens = cut.select("file", "start", F.struct(F.col("start").alias("first"), F.col("follow").alias("stop")).alias("opened"))
    parts = (
        pieces.join(cut.select("file").distinct(), "file", "left_semi")
        .join(opens, ["file", "start"], "left")
        .withColumn("owner", F.last("opened", ignorenulls=True).over(by_place))
        .filter("start < owner.stop")
        .select("file", "block", "local", "start", F.col("owner.first").alias("first"))
    )

    @F.udf("record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string")
    def parse(raw: list) -> tuple:
        return _parse(MAGIC.encode().join(map(bytes, raw)))[2:]

    placed = _pieces(spark, path).mapInPandas(_placed, "file string, block long, local long, raw binary")
    joined = placed.join(parts, ["file", "block", "local"]).groupBy("file", "first")
    raw = F.transform(F.array_sort(F.collect_list(F.struct("start", "raw"))), lambda p: p["raw"])
    return joined.agg(parse(raw).alias("r")).select("file", F.col("first").alias("start"), "r.*")


def _placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    place, at = None, 0
    for batch in batches:
        local = []
        for file, block, size in zip(batch["file"], batch["block"], batch["raw"].map(len)):
            if (file, block) != place:
                place, at = (file, block), 0
            local.append(at)
            at += size + len(MAGIC)
        yield batch.assign(local=local)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path``: file, start (byte offset),
    record_id, record_type, target_uri, refers_to, payload_bytes and
    payload_digest (upper-case base32 SHA-1), the last two as computed from the
    payload, or for a revisit as it states them.

    A file that doesn't open with a record has none, and a broken record ends
    its file's chain.
    """
    ship_package(spark)
    checkpoint_root(spark)
    index = stored(_pieces(spark, path).mapInPandas(_candidates, _INDEX), "candidates")
    before = F.sum("size").over(Window.partitionBy("file").orderBy("block")) - F.col("size")
    splits = index.groupBy("file", "block").agg(F.sum("length").alias("size")).withColumn("base", before).drop("size")
    # What lies before the first magic is no candidate; the others start at their magic.
    pieces = index.join(splits, ["file", "block"]).withColumn("start", F.col("base") + F.col("local") - len(MAGIC))
    index = (
        pieces.withColumns({"follow": F.col("start") + F.col("next"), "split": F.xxhash64("file", "block")}).filter("start >= 0 AND next IS NOT NULL")
    )
    narrow = index.select("file", "split", "start", "follow")
    dealt = narrow.repartition("split").sortWithinPartitions("split", "start")
    exits = stored(dealt.mapInPandas(_exits, "file string, split long, start long, leave long"), "exits")
    entries = _entries(exits).withColumn("entry", F.lit(True))
    marked = narrow.join(entries, ["file", "start"], "left").fillna(False, ["entry"])
    chain = marked.repartition("split").sortWithinPartitions("split", "start").mapInPandas(_on_chain, "file string, start long")
    records = stored(index.join(chain, ["file", "start"], "left_semi"), "records")
    columns = ["file", "start", "record_id", "record_type", "target_uri", "refers_to", "payload_bytes", "payload_digest"]
    found = records.filter("whole").select(columns)
    cut = records.filter("NOT whole")
    return found if cut.isEmpty() else found.union(_whole(spark, path, pieces, cut).select(columns))
