"""Named corpus jobs over a folder of tables: functions of (spark, tables_dir).

Each one runs an operator of this package over its whole table and reduces
the operator's own output (spans, items, records) to compact columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm import decontaminate, html, neardup, neighbours, pii, quality, secrets, segment, toxicity, urlfilter, warc
from clinlake.llm.spans import count_of, listed
from clinlake.session import scratch_dir

#: Rules by host and path; the longest that fits decides.
SITE_RULES = (
    urlfilter.site_rule("allow", "org", "/"),
    urlfilter.site_rule("block", "example.org", "/es/"),
    urlfilter.site_rule("block", "example.org", "/en/1"),
    urlfilter.site_rule("allow", "com", "/fr/"),
    urlfilter.site_rule("block", "com", "/de/"),
)
#: Hosts that are blocked where no rule above fits.
HOST_GLOBS = ("*adult*", "*casino*", "*bets*", "*spam*", "*porn*", "*torrent*")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


#: The grade from which a document is good enough, see ``rated``.
GOOD = 2


def rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The graded documents: doc_id and grade, which is 0 for poor, 1 for well
    written but toxic and 2 for good."""
    labels = _table(spark, tables_dir, "labels").dropna(subset=["quality", "toxic"])
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(GOOD)
    return labels.select("doc_id", grade.alias("grade"))


def graded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.fit_on(docs, rated(spark, tables_dir))
    graded = quality.grade_documents(docs, model, GOOD)
    return graded.select("doc_id", "expected_grade", "tail_probability", "accepted")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of the benchmark."""
    found = decontaminate.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = _table(spark, tables_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.nearest(index, vectors.filter("vec_id % 50 = 0"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    rules = [*SITE_RULES, *(urlfilter.Rule(f"{glob}**", "block") for glob in HOST_GLOBS)]
    judged = urlfilter.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = html.extract_text(_table(spark, tables_dir, "pages"), html.fit_scorer())
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records read back."""
    pages = _table(spark, tables_dir, "pages")
    path = scratch_dir(spark, "archives")
    warc.write_archives(pages, path)

    def page(name: str):
        return F.url_decode(F.regexp_extract(name, "^<urn:page:(.*)>$", 1)).cast(pages.schema["page_id"].dataType)

    return warc.read_records(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def segmented_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return segment.sample_segmentations(_table(spark, tables_dir, "documents"), segment.Vocabulary.load())


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    docs = _table(spark, tables_dir, "documents")
    found = pii.find_personal_data(docs.select("doc_id", "text"), pii.fit_on(docs))
    base = F.col("personal.base")
    return found.select(
        "doc_id",
        *(count_of(base, kind).alias(f"n_{kind}") for kind in pii.KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("personal.all")).alias("spans"),
    )


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document."""
    found = secrets.find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.KINDS))
    return found.select(
        "doc_id",
        *(count_of(base, kind).alias(f"n_{kind}") for kind in secrets.KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document; one of each is kept."""
    return neardup.near_duplicates(_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic.  The labels of a fifth of the
    documents are held out, to measure the scores on."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    examples = toxicity.fit_on(docs, _table(spark, tables_dir, "labels").filter(~held_out))
    scored = toxicity.score_documents(docs, examples)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
