"""Conversation repair against a plain search.  All turns are made up."""

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from clinlake.llm import repair


def plain(shape):
    """Least (cost, edits) by relaxing all prefixes turn by turn."""
    def inserts(best):
        for _ in range(3):
            for state, (cost, edits) in list(best.items()):
                _, after = repair.NEXT[state]
                way = (cost + 3, edits + "I")
                if way < best.get(after, (1 << 30, "")):
                    best[after] = way
        return best

    best = inserts({repair.NOTHING: (0, "")})
    for code in shape:
        later = {}
        for state, (cost, edits) in best.items():
            role, after = repair.NEXT[state]
            ways = [(state, (cost + 4, edits + "D"))]
            if code != "d":
                extra = 3 if code.isupper() else 0
                if code.lower() == role[0]:
                    ways.append((after, (cost + extra, edits + "K")))
                else:
                    ways.append((after, (cost + extra + 3, edits + "R")))
                if code.lower() == "s" and state == repair.NOTHING:
                    ways.append((repair.SYSTEM, (cost + extra, edits + "K")))
            for end, way in ways:
                later[end] = min(way, later.get(end, (1 << 30, "")))
        best = inserts(later)
    return min(best[end] for end in repair.SOUND if end in best)


def test_search_finds_the_least_repair():
    rng = random.Random(5)
    shapes = ["".join(s) for n in range(4) for s in itertools.product("uasxdUAS", repeat=n)]
    shapes += ["".join(rng.choices("uuuaaasxdUASX", k=rng.randint(4, 14))) for _ in range(400)]
    for shape in shapes:
        for size in (2, 5, 256):
            parts = [shape[i : i + size] for i in range(0, len(shape), size)] or [""]
            taken = repair.chain([repair.outcomes(part, i == 0) for i, part in enumerate(parts)])
            assert (sum(t[1] for t in taken), "".join(t[2] for t in taken)) == plain(shape), (shape, size)


def test_long_hostile_blocks_end_quickly():
    for letters in ("s", "x", "U", "ua", "uu", "sua", "d"):
        shape = (letters * 256)[:256]
        assert repair.cheapest(shape, repair.NOTHING, repair.REPLY) is not None


def test_reports_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief.", 7),
        (1, 1, "user", "Hello?", 7),
        (1, 1, "user", "Hello?", 7),
        (1, 4, "assistant", "Hi", 7),
        (2, None, None, None, 7),
        (2, 3, "user", "Why?", 7),
        (3, 0, "tool", "Done.", 7),
        (3, 1, "assistant", "Fine.", 7),
        (None, 0, "user", "Lost.", 7),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id long")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_report(turns, ids).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (2, 0, 1, 1, 1, 7, "KKDK", sha("system:Be brief.\nuser:Hello?\nassistant:Hi")),
        2: (0, 1, 0, 0, 1, 7, "DKI", sha("user:Why?\nassistant:")),
        3: (0, 0, 0, 0, 1, 3, "RK", sha("user:Done.\nassistant:Fine.")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    none = repair.repair_report(turns.filter("false"))
    assert none.collect() == []


def test_a_long_conversation_is_repaired_in_parts(spark):
    turns = spark.range(2000).select(
        F.lit("one").alias("conv_id"), F.col("id").alias("turn"),
        F.when(F.col("id") % 7 == 3, "user").when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("Turn "), F.col("id"), F.lit(".")).alias("text"),
    )
    whole = repair.repair_conversations(turns, size=4096).report.first()
    parts = repair.repair_conversations(turns, size=50)
    assert parts.report.first() == whole
    text = [r["role"][0] for r in parts.turns.orderBy("block", "place").collect()]
    assert "".join(text) == "ua" * (len(text) // 2)
