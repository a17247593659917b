"""Follow the next links of many paged searches at once.

The answers of a search service lie in a table (one row per call); each search
starts at its first URL and goes on from page to page.  All searches advance
together by doubling: once a table says which URL lies 1, 2, 4, ... pages after
each, a search of n pages is complete after log n joins, and no table is read
once per page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.session import scratch_dir
from clinlake.sources.pages import next_link_of

#: Calls of one URL before its page counts as lost.
ATTEMPTS = 3
SEARCH = ["load_id", "search"]


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_answers(responses: DataFrame) -> DataFrame:
    """The answer to each URL of a load: of its first ``ATTEMPTS`` calls, the
    first with status 200.  Adds is_xml and next_url; an XML answer has none."""
    good = responses.filter((F.col("status") == 200) & F.col("attempt").between(1, ATTEMPTS))
    first = good.groupBy("load_id", "url").agg(F.min("attempt").alias("attempt"))
    answers = good.join(first, ["load_id", "url", "attempt"], "left_semi").dropDuplicates(["load_id", "url"])
    is_xml = F.coalesce(F.lower("content_type").contains("xml"), F.lit(False))
    return answers.withColumn("is_xml", is_xml).withColumn("next_url", F.when(~is_xml, next_link_of("body")))


def follow_links(starts: DataFrame, answers: DataFrame) -> DataFrame:
    """The pages of the searches that begin at ``starts`` (load_id, url) and end
    well: load_id, search (the first URL), url and page_no.

     A search fails if a page has no answer or
    a link leads back to a page that the search has read."""
    jump = _stored(answers.filter("next_url IS NOT NULL").select("load_id", "url", F.col("next_url").alias("to")), "links")
    reached = _stored(starts.select("load_id", F.col("url").alias("search"), "url", F.lit(0).cast("long").alias("page_no")), "pages-reached")
    hops = 1
    while True:
        more = reached.join(jump, ["load_id", "url"]).select(*SEARCH, F.col("to").alias("url"), (F.col("page_no") + hops).alias("page_no"))
        more = _stored(more, "pages-found")
        if more.isEmpty():
            break
        both = reached.union(more)
        loops = both.groupBy(*SEARCH, "url").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*SEARCH).distinct()
        reached = _stored(both.join(loops, SEARCH, "left_anti"), "pages-reached")
        onward = jump.select("load_id", F.col("url").alias("to"), F.col("to").alias("beyond"))
        jump = _stored(jump.join(onward, ["load_id", "to"]).select("load_id", "url", F.col("beyond").alias("to")), "links")
        hops *= 2
    lost = reached.join(answers, ["load_id", "url"], "left_anti").select(*SEARCH).distinct()
    return reached.join(lost, SEARCH, "left_anti")
