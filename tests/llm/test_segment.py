"""Sampled segmentations: exact round trips, distinctness and distribution."""

from collections import Counter

import numpy as np

from clinlake.llm import segment, words

TEXTS = ["Hello  world\n a", "  x ", "▁lit eral▁", "日本 \t\x00x 𝄞", None, "", "a", "the " * 3000, "z" * 5000]


def test_round_trip_and_distinct(spark):
    vocabulary = segment.Vocabulary.load()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, pieces int")
    found = segment.sample_segmentations(docs, vocabulary, k=3)
    rows = found.withColumn("back", segment.decode("pieces", vocabulary)).collect()
    assert all(r.back == (TEXTS[r.doc_id] or "") for r in rows)
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows)
    count = Counter(r.doc_id for r in rows)
    assert count[0] == count[7] == 3 and count[4] == count[5] == 1
    again = found.repartition(3).collect()
    assert sorted(map(str, again)) == sorted(str(r).replace(f", back={r.back!r}", "") for r in rows)
    assert segment.sample_segmentations(docs.limit(0), vocabulary).collect() == []


def test_samples_follow_the_lattice():
    pieces = ("<unk>", *(f"<0x{i:02X}>" for i in range(256)), "▁a", "▁", "a", "b", "ab", "▁ab")
    lattice = segment.Lattice(segment.Vocabulary(pieces, 1, 1))
    n = 20_000
    keys = words.mix(np.arange(n, dtype=np.uint64))
    first, chance, estimate = Counter(), {}, Counter()
    for _, rank, ids, log, inclusion in segment.segmentations(["ab"] * n, keys, lattice, 2):
        path = tuple(ids)
        chance[path] = np.exp(log)
        first[path] += rank == 1
        estimate[path] += chance[path] / inclusion / n
    assert abs(sum(chance.values()) - 1) < 1e-6 and len(chance) == 4
    for path, p in chance.items():
        assert abs(first[path] / n - p) < 0.02
        assert abs(estimate[path] - p) < 0.03


def test_pieces_anywhere_in_a_long_run_are_sampled():
    pieces = ("<unk>", *(f"<0x{i:02X}>" for i in range(256)), "▁", "a", "b", "c", "ab", "cd")
    lattice = segment.Lattice(segment.Vocabulary(pieces, 1, 1))
    for before in (*range(20, 30), 5000):
        found = list(segment.segmentations(["c" * before + "ab" + "c" * 40], np.array([before], dtype=np.uint64), lattice, 3))
        assert sorted(pieces.index("ab") in ids for _, _, ids, _, _ in found) == [False, True]
        assert abs(sum(np.exp(log) for _, _, _, log, _ in found) - 1) < 1e-6
    assert lattice.units("▁" + "c" * 30 + "ab") == ["▁", *"c" * 30, "ab"]


def test_long_units_keep_their_chances():
    pieces = ("<unk>", *(f"<0x{i:02X}>" for i in range(256)), "▁", "a", "aa")
    lattice = segment.Lattice(segment.Vocabulary(pieces, 1, 1))
    found = list(segment.segmentations(["a" * 3000], np.array([1], dtype=np.uint64), lattice, 2))
    assert len(found) == 2 and all(np.isfinite(log) and 0 <= inclusion <= 1 for *_, log, inclusion in found)
