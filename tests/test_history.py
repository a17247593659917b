import datetime
import random


from clinlake.operators import history

SCHEMA = "resource_id string, fhir_last_updated string, extraction_timestamp string, gender string, raw_json string"
T0 = datetime.datetime(2026, 6, 1)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_per_key_later_update_wins_and_ties_are_repeatable(spark):
    rows = [
        ("1", "2026-06-01T00:00:00Z", "2026-06-02T06:00:00+00:00", "male", "a"),
        ("1", "2026-06-02T00:00:00Z", "2026-06-03T06:00:00+00:00", "female", "b"),
        # text order differs from time order: 09:00+09:00 is 00:00Z
        ("2", "2026-06-02T09:00:00+09:00", "2026-06-03T06:00:00+00:00", "x", "a"),
        ("2", "2026-06-01T23:00:00-04:00", "2026-06-03T06:00:00+00:00", "y", "a"),
        ("3", None, "2026-06-09T06:00:00+00:00", "null update", "a"),
        ("3", "2026-06-01", "2026-06-02T06:00:00+00:00", "dated", "a"),
        ("4", "2026-06-01", "2026-06-02T06:00:00+00:00", "tie", "a"),
        ("4", "2026-06-01", "2026-06-02T06:00:00+00:00", "tie", "b"),
        (" \t", "2026-06-01", "2026-06-02T06:00:00+00:00", "blank id", "a"),
        (None, "2026-06-01", "2026-06-02T06:00:00+00:00", "null id", "a"),
        (" 5 ", " 2026-06-01 ", "2026-06-02T06:00:00+00:00", "\tpadded\n", "a"),
    ]
    got = {r.resource_id: r for r in history.latest_per_key(frame(spark, rows)).collect()}
    assert sorted(got) == ["1", "2", "3", "4", "5"]
    assert got["1"].gender == "female"
    assert got["2"].gender == "y"
    assert got["3"].gender == "dated"
    assert got["4"].raw_json == "b"
    assert got["5"].gender == "padded" and got["5"].fhir_last_updated == "2026-06-01"
    shuffled = frame(spark, list(reversed(rows))).repartition(3)
    assert sorted(map(tuple, history.latest_per_key(shuffled).collect())) == sorted(map(tuple, got.values()))


def test_scd2_insert_then_change(spark):
    first = frame(spark, [("1", "2026-06-01", "2026-06-01T06:00:00+00:00", "male", "a")])
    h1 = history.scd2_initial_load(first, T0)
    assert h1.count() == 1 and h1.first().is_current
    second = history.latest_per_key(frame(spark, [("1", "2026-06-02", "2026-06-02T06:00:00+00:00", "female", "b")]))
    t1 = T0 + datetime.timedelta(days=1)
    h2 = history.scd2_merge(h1, second, t1).orderBy("effective_from").collect()
    assert [(r.gender, r.is_current, r.effective_to) for r in h2] == [("male", False, t1), ("female", True, None)]


def test_scd2_merge_unchanged_absent_and_empty_batch(spark):
    base = frame(
        spark,
        [
            ("1", "2026-06-01", "2026-06-01T06:00:00+00:00", "a", "r"),
            ("2", "2026-06-01", "2026-06-01T06:00:00+00:00", "b", "r"),
        ],
    )
    h = history.scd2_initial_load(base, T0)
    # same content, new lineage: unchanged keeps the old row
    again = history.latest_per_key(frame(spark, [("1", "2026-06-01", "2026-06-05T06:00:00+00:00", "a", "r2")]))
    merged = history.scd2_merge(h, again, T0 + datetime.timedelta(days=4)).collect()
    assert len(merged) == 2 and all(r.is_current for r in merged)
    assert {r.extraction_timestamp for r in merged} == {"2026-06-01T06:00:00+00:00"}
    empty = history.latest_per_key(frame(spark, []))
    assert sorted(map(tuple, history.scd2_merge(h, empty, T0 + datetime.timedelta(days=4)).collect())) == sorted(
        map(tuple, h.collect())
    )


def test_scd2_changes_classification(spark):
    h = history.scd2_initial_load(
        frame(spark, [("1", "2026-06-01", "e1", "a", "r"), ("2", "2026-06-01", "e1", "b", "r"), ("9", "2026-06-01", "e1", "z", "r")]),
        T0,
    )
    batch = history.latest_per_key(
        frame(spark, [("1", "2026-06-01", "e2", "a", "r"), ("2", "2026-06-02", "e2", "B", "r"), ("3", "2026-06-02", "e2", "c", "r")])
    )
    got = {r.resource_id: r.change for r in history.scd2_changes(h, batch).collect()}
    assert got == {"1": "unchanged", "2": "changed", "3": "new"}


def test_adopted_rows_are_reversioned(spark):
    plain = history.latest_per_key(frame(spark, [("1", "2026-06-01", "e1", "a", "r")]))
    adopted = history.scd2_adopt_table(plain, T0)
    row = adopted.first()
    assert (row.version_hash, row.is_current, row.effective_from, row.effective_to) == ("", True, T0, None)
    merged = history.scd2_merge(adopted, plain, T0 + datetime.timedelta(days=1))
    assert merged.count() == 2


def _loop_replay(batches):
    """Brute-force replay: one python merge per batch, in batch order."""
    hist = {}
    out = []
    for as_of, rows in batches:
        for key, inst, content in rows:
            cur = hist.get(key)
            if cur is not None:
                cur_inst = cur["inst"]
                if cur_inst is not None and (inst is None or inst < cur_inst):
                    continue
                if cur["content"] == content and cur["inst_text"] == inst:
                    continue
                cur["to"] = as_of
            new = {"key": key, "inst": inst, "inst_text": inst, "content": content, "from": as_of, "to": None}
            hist[key] = new
            out.append(new)
    return sorted((r["key"], r["content"], r["from"], r["to"]) for r in out)


def test_replay_matches_a_loop_of_merges(spark):
    rng = random.Random(7)
    for trial in range(3):
        batches, rows = [], []
        for b in range(6):
            ext = f"2026-06-{b + 1:02d}T06:00:00+00:00"
            seen = set()
            batch_rows = []
            for _ in range(rng.randint(0, 8)):
                key = str(rng.randint(1, 5))
                if key in seen:
                    continue
                seen.add(key)
                day = rng.choice([None, 1, 2, 3, 4, 5, 6])
                inst = None if day is None else f"2026-06-{day:02d}T00:00:00Z"
                content = rng.choice(["A", "B", "C"])
                batch_rows.append((key, inst, content))
                rows.append((key, inst, ext, content, "r"))
            batches.append((datetime.datetime(2026, 6, b + 1, 6), batch_rows))
        expected = _loop_replay(batches)
        df = frame(spark, rows).repartition(3)
        got = sorted(
            (r.resource_id, r.gender, r.effective_from, r.effective_to) for r in history.scd2_replay(df).collect()
        )
        assert got == expected, trial


def test_replay_laws(spark):
    rows = [
        ("1", "2026-06-01", "2026-06-01T06:00:00+00:00", "A", "r"),
        ("1", "2026-06-02", "2026-06-02T06:00:00+00:00", "B", "r"),
        ("1", "2026-06-03", "2026-06-03T06:00:00+00:00", "A", "r"),
        ("2", "2026-06-02", "2026-06-01T06:00:00+00:00", "x", "r"),
        ("2", "2026-06-01", "2026-06-02T06:00:00+00:00", "stale", "r"),
        # the same batch repeated adds nothing
        ("2", "2026-06-02", "2026-06-03T06:00:00+00:00", "x", "r"),
    ]
    h = history.scd2_replay(frame(spark, rows)).collect()
    ones = sorted((r for r in h if r.resource_id == "1"), key=lambda r: r.effective_from)
    assert [r.gender for r in ones] == ["A", "B", "A"]
    assert ones[0].effective_to == ones[1].effective_from and ones[1].effective_to == ones[2].effective_from
    assert [r.is_current for r in ones] == [False, False, True]
    twos = [r for r in h if r.resource_id == "2"]
    assert [(r.gender, r.is_current) for r in twos] == [("x", True)]


def test_incremental_lookback(spark):
    df = frame(
        spark,
        [
            ("1", "2026-06-07T23:00:00-04:00", "e", "a", "r"),  # 2026-06-08 UTC
            ("2", "2026-06-06T23:59:59Z", "e", "a", "r"),
            ("3", None, "e", "a", "r"),
            ("4", "2027-01-01", "e", "a", "r"),
        ],
    )
    kept = history.incremental_lookback(df, datetime.datetime(2026, 6, 10, 12), 3)
    assert sorted(r.resource_id for r in kept.collect()) == ["1", "4"]


def test_trim_strings_is_idempotent_and_skips_raw_json(spark):
    df = spark.createDataFrame([(" a ", True, " {x} ")], "gender string, active boolean, raw_json string")
    once = history.trim_strings(df)
    assert once.first() == (("a", True, " {x} "))
    assert history.trim_strings(once).collect() == once.collect()
    assert once.schema == df.schema


def test_current_rows_filter(spark):
    h = history.scd2_replay(frame(spark, [("1", "2026-06-01", "e1", "A", "r"), ("1", "2026-06-02", "e2", "B", "r")]))
    cur = history.current_snapshot(h).collect()
    assert len(cur) == 1 and cur[0].gender == "B"



def test_merge_rejects_repeated_keys(spark):
    import pytest

    h = history.scd2_initial_load(frame(spark, [("1", "2026-06-01", "e1", "a", "r")]), T0)
    batch = frame(spark, [("2", "2026-06-01", "e2", "a", "r"), ("2", "2026-06-02", "e2", "b", "r")])
    with pytest.raises(ValueError):
        history.scd2_merge(h, batch, T0 + datetime.timedelta(days=1))
