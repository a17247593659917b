"""Benchmark passages in documents: hits, items and removal."""

import random
import re

from clinlake.llm import decontaminate as d

PASSAGE = " ".join(f"w{i}" for i in range(20))


def frames(spark):
    docs = spark.createDataFrame(
        [
            (1, f"before, {PASSAGE.upper()}! after", "x"),
            (2, "nothing of the kind", "x"),
            (3, None, "x"),
            (4, "", "x"),
            (5, " ".join(["filler"] * 700) + " Short item. " + "end", "x"),
            (6, " ".join(f"w{i}" for i in range(12)), "x"),
            (7, "été à Paris; ÉTÉ", "x"),
        ],
        "doc_id long, text string, items string",
    )
    benchmark = spark.createDataFrame(
        [(10, PASSAGE), (9, PASSAGE), (2, "short item"), (3, None), (4, "..."), (None, "été à paris")], "item_id long, text string"
    )
    return docs, benchmark


def found(spark):
    docs, benchmark = frames(spark)
    return docs, d.contamination(docs, benchmark)


def test_hits_and_items(spark):
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found(spark)[1].collect()}
    assert rows == {
        1: (22, 20, ["10", "9"], True),
        2: (4, 0, [], False),
        3: (0, 0, [], False),
        4: (0, 0, [], False),
        5: (703, 2, ["2"], False),
        6: (12, 0, [], False),
        7: (4, 3, [], True),
    }


def test_blocks_of_a_large_benchmark_give_the_same(spark, monkeypatch):
    docs, benchmark = frames(spark)
    docs = docs.union(docs).unionByName(spark.createDataFrame([(1, "short item", "x"), (None, PASSAGE, "x")], docs.schema))
    whole = sorted(map(str, d.contamination(docs, benchmark).collect()))
    assert len(whole) == 16
    monkeypatch.setattr(d, "BLOCK_CHARS", 40)
    assert sorted(map(str, d.contamination(docs, benchmark).collect())) == whole


def plain(text, items):
    """Words, hit words and items of one text, window by window."""
    def split(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    own, hit, found = split(text), set(), set()
    for item, passage in items:
        theirs = split(passage)
        size = min(len(theirs), 13)
        for i in range(len(theirs) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == theirs[i : i + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def test_same_as_comparing_every_window(spark):
    pick = random.Random(3)
    items = [(i, " ".join(pick.choices("ab", k=pick.choice((0, 2, 5, 13, 14, 20))))) for i in range(12)]
    texts = [" ".join(pick.choices("aAbB", k=pick.randrange(60))) + pick.choice(("", ". É-é", "\u00a0x")) for _ in range(40)]
    texts += [f"{'z ' * 30}{passage}, {passage}" for _, passage in items]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = d.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == {
        i: plain(text, items) for i, text in enumerate(texts)
    }


def test_removal(spark):
    docs, hits = found(spark)
    assert {r.doc_id for r in d.remove_documents(docs, hits).collect()} == {2, 3, 4, 5, 6}
    texts = {r.doc_id: r.text for r in d.remove_spans(docs, hits).collect()}
    assert texts[1] == "before, ! after"
    assert texts[7] == "; ÉTÉ"
    assert texts[5].endswith("filler . end")
    assert texts[3] is None and texts[2] == "nothing of the kind"


def test_empty_benchmark(spark):
    docs, benchmark = frames(spark)
    assert d.contamination(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0
