"""Score how toxic texts are by their nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over telling terms:
words, and beginnings of words (which inflected forms share), that go with one
of the labels.  A block-max inverted index finds the nearest examples exactly:
it knows the greatest weight of each term in every block of examples, so most
blocks are ruled out unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm import words
from clinlake.llm.batches import stored
from clinlake.session import prepare_workers

U64 = np.uint64
#: Lengths in bytes of the beginnings of words that count as terms.
BEGINNINGS = (4, 5, 6)
#: Least chi-square statistic between a term and the labels for the term to count.
TELLING = 60.0
#: Examples per block of the index.
BLOCK = 64
#: Different vectors that vote on a text.
NEAREST = 16
#: Added to the distance of a neighbour before its vote is divided by it.
SOFTEN = 0.1
#: Weight of the share of toxic examples among the votes.
PRIOR = 1.0
#: Results of searches that a task remembers, as many texts have the same terms.
REMEMBERED = 1 << 16


def term_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, count) of every term of every text."""
    found = words.scan(texts, words.ALPHANUMERIC)
    raw = np.frombuffer(found.data + bytes(max(BEGINNINGS)), dtype=np.uint8)
    length = found.end - found.start
    parts = [(found.text, found.hash)]
    code = np.zeros(len(found.start), dtype=U64)
    for at in range(max(BEGINNINGS)):
        code |= raw[found.start + at].astype(U64) << U64(8 * at)
        if at + 1 in BEGINNINGS:
            longer = np.flatnonzero(length > at + 1)
            parts.append((found.text[longer], words.mix(code[longer] | U64(at + 1) << U64(56))))
    text, term = (np.concatenate(column) for column in zip(*parts))
    term = term.view(np.int64)
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    new = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (term[1:] != term[:-1])))[: len(text)])
    return text[new], term[new], np.diff(np.concatenate((new, [len(text)])))


def _placed(terms: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each term is in the sorted ``terms``, and whether it is there."""
    if not len(terms):
        return np.zeros(len(term), dtype=np.int64), np.zeros(len(term), dtype=bool)
    place = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
    return place, terms[place] == term


@dataclass
class Examples:
    """Labelled examples, those with the same vector taken together.

    ``terms`` (sorted) and ``idf`` define the vectors.  ``vectors`` holds, for
    each different one, the places of its terms and their counts; ``total``,
    ``toxic`` and ``example`` its number of examples, of toxic ones, and the id
    of one of them.  ``bare`` is the share of toxic examples without any term, ``share``
    that of all."""

    terms: np.ndarray
    idf: np.ndarray
    vectors: list[tuple[np.ndarray, np.ndarray]]
    total: np.ndarray
    toxic: np.ndarray
    example: list
    bare: float
    share: float
    remembered: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        """Lay out the postings of every term by block, with the blocks' greatest weights."""
        blocks = max(1, -(-len(self.vectors) // BLOCK))
        self.greatest = np.zeros((len(self.terms), blocks))
        owner = np.repeat(np.arange(len(self.vectors)), [len(at) for at, _ in self.vectors]).astype(np.int64)
        term = np.concatenate([at for at, _ in self.vectors] or [np.empty(0, dtype=np.int64)])
        weight = np.concatenate([self.weigh(at, counts) for at, counts in self.vectors] or [np.empty(0)])
        np.maximum.at(self.greatest, (term, owner // BLOCK), weight)
        order = np.lexsort((owner, term))
        self.owner, self.weight = owner[order], weight[order]
        self.starts = np.searchsorted(term[order] * blocks + self.owner // BLOCK, np.arange(len(self.terms) * blocks + 1))
        self.blocks = blocks

    def weigh(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Unit vector of a text that has terms ``at`` so many times."""
        weight = (1 + np.log(counts)) * self.idf[at]
        return weight / np.sqrt((weight**2).sum())

    def nearest(self, at: np.ndarray, weight: np.ndarray, k: int = NEAREST) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` vectors with the greatest cosine above 0, and the cosines;
        the nearest first, ties by number."""
        limits = weight @ self.greatest[at]
        best, cosine = np.empty(0, dtype=np.int64), np.empty(0)
        for block in np.argsort(-limits, kind="stable"):
            if limits[block] <= 0 or (len(best) == k and limits[block] < cosine[-1] - 1e-12):
                break
            sums = np.zeros(BLOCK)
            for term, w in zip(at, weight):
                own = slice(self.starts[term * self.blocks + block], self.starts[term * self.blocks + block + 1])
                sums[self.owner[own] - block * BLOCK] += w * self.weight[own]
            hit = np.flatnonzero(sums)
            best, cosine = np.concatenate((best, hit + block * BLOCK)), np.concatenate((cosine, sums[hit]))
            first = np.lexsort((best, -np.round(cosine, 12)))[:k]
            best, cosine = best[first], cosine[first]
        return best, cosine

    def judge(self, at: np.ndarray, counts: np.ndarray) -> tuple[float, list[dict]]:
        """(score, evidence) of a text that has terms ``at`` so many times."""
        if not len(at):
            return self.bare, []
        key = (at.tobytes(), counts.tobytes())
        if key not in self.remembered:
            best, cosine = self.nearest(at, self.weigh(at, counts))
            vote = 1 / (SOFTEN + 1 - np.minimum(cosine, 1))
            score = (PRIOR * self.share + (vote * self.toxic[best]).sum()) / (PRIOR + (vote * self.total[best]).sum())
            names = [{"example": str(self.example[i]), "similarity": float(c), "toxic": float(self.toxic[i] / self.total[i])} for i, c in zip(best, cosine)]
            if len(self.remembered) >= REMEMBERED:
                self.remembered.clear()
            self.remembered[key] = (float(score), names)
        return self.remembered[key]

    def known(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per text, the terms of the index that it has and how often."""
        text, term, count = term_counts(texts)
        place, hit = _placed(self.terms, term)
        text, place, count = text[hit], place[hit], count[hit]
        edges = np.searchsorted(text, np.arange(len(texts) + 1))
        for a, b in zip(edges[:-1], edges[1:]):
            yield place[a:b], count[a:b]


def _texts(batch: pd.Series) -> list[str | None]:
    return [t if isinstance(t, str) else None for t in batch]


def _frequencies(texts: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many of ``texts`` have each of the sorted ``terms``; before these, how many there are."""
    held = texts.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(len(held.value) + 1, dtype=np.int64)
        for batch in batches:
            seen[0] += len(batch)
            for part in words.pieces(batch["text"]):
                place, hit = _placed(held.value, term_counts(_texts(batch["text"].iloc[part]))[1])
                seen[1:] += np.bincount(place[hit], minlength=len(held.value))
        yield pd.DataFrame({"place": np.arange(len(seen)), "n": seen})

    sums = np.zeros(len(terms) + 1, dtype=np.int64)
    for place, n in texts.select("text").mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        sums[place] = n
    return sums


def fit_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = 20_000) -> Examples:
    """Index at most ``rows`` labelled documents, taken by the hash of their id.
    They decide which terms are telling; how rare a term is, is counted over all
    of ``docs``.  Only what the examples have of the telling terms reaches the
    driver, never their texts.  Without examples of both labels no term counts,
    and every text gets the share of toxic examples, or 0.5 without any."""
    prepare_workers(docs.sparkSession)
    sample = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna().dropDuplicates(["id"])
    sample = sample.orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    chosen = texts.join(F.broadcast(sample), "id").dropDuplicates(["id"])
    id_type = chosen.schema["id"].dataType.simpleString()

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in words.pieces(batch["text"], 1 << 20):
                own = batch.iloc[part]
                text, term, count = term_counts(_texts(own["text"]))
                cuts = np.searchsorted(text, np.arange(1, len(own)))
                yield pd.DataFrame({"id": own["id"], "toxic": own["toxic"], "terms": np.split(term, cuts), "counts": np.split(count, cuts)})

    found = stored(chosen.mapInPandas(listed, f"id {id_type}, toxic int, terms array<long>, counts array<long>"), "toxicity-examples")
    n, toxic = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = toxic / n if n else 0.5
    known = found.select("toxic", F.explode("terms").alias("term"))
    telling = known.filter("false").select("term")
    if 0 < toxic < n:
        off = F.col("toxic") - share * F.col("n")
        totals = known.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
        telling = totals.filter(off * off / (F.col("n") * share * (1 - share)) >= TELLING).select("term")
    telling = stored(telling, "toxicity-terms")
    terms = np.sort(telling.toPandas()["term"].to_numpy(dtype=np.int64))
    frequency = _frequencies(texts, terms)
    idf = np.log((1 + frequency[0]) / (1 + frequency[1:])) + 1

    held = docs.sparkSession.sparkContext.broadcast(terms)

    def tell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = [_placed(held.value, own)[1] for own in batch["terms"]]
            for name in ("terms", "counts"):
                batch[name] = [own[hit] for own, hit in zip(batch[name], hits)]
            yield batch

    vectors = found.mapInPandas(tell, found.schema).filter("size(terms) > 0")
    vectors = vectors.select("id", "toxic", F.arrays_zip(F.col("terms").alias("term"), F.col("counts").alias("count")).alias("vector"))
    same = vectors.groupBy("vector").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"), F.min("id").alias("id"))
    entries = same.orderBy("vector").collect()
    total, harmful = (np.array([e[name] for e in entries], dtype=np.int64) for name in ("n", "toxic"))
    bare = (toxic - harmful.sum() + PRIOR * share) / (n - total.sum() + PRIOR)
    vectors = [(np.searchsorted(terms, [t for t, _ in e["vector"]]), np.array([c for _, c in e["vector"]])) for e in entries]
    return Examples(terms, idf, vectors, total, harmful, [e["id"] for e in entries], float(bare), float(share))


def score_documents(docs: DataFrame, examples: Examples, text_col: str = "text") -> DataFrame:
    """Add to every document score, the chance (0 to 1) that it is toxic, and
    evidence, its nearest examples: the id of one, its similarity, and the share
    of toxic ones among those like it.  Null and empty texts, and those without
    a telling term, get the share of toxic examples among such.  Columns of
    these names in ``docs`` are replaced."""
    prepare_workers(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(examples)

    @F.pandas_udf("score double, evidence array<struct<example:string,similarity:double,toxic:double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own: Examples = held.value
        for batch in batches:
            judged = [own.judge(at, count) for part in words.pieces(batch) for at, count in own.known(_texts(batch.iloc[part]))]
            yield pd.DataFrame(judged, columns=["score", "evidence"])

    judged = docs.withColumn("_judged", judge(F.col(text_col).cast("string")))
    return judged.withColumns({"score": F.col("_judged.score"), "evidence": F.col("_judged.evidence")}).drop("_judged")
