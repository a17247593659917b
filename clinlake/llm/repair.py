"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or it is an optional system turn followed by
user and assistant turns in alternation, the last one by the assistant.  Turns
that are blank or repeat an earlier one must go; others may be kept, given
another role or deleted, and empty turns may be put in.  Among the cheapest
repairs the one whose edits read least in ASCII order is taken.

The search is a depth-first branch and bound over blocks of turns: every block
is solved for each state in which the conversation can enter and leave it, and
the blocks of a conversation are then chained.  So a conversation of any length
is repaired in parts of bounded size.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinlake.llm.batches import stored
from clinlake.llm.digests import joined_digest
from clinlake.operators.ordering import with_group_index
from clinlake.session import prepare_workers

#: Turns that are searched at once.
BLOCK = 256

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a truncated turn adds to the cost of a repair that retains it.
TRUNCATED = 3

#: What has been said so far: nothing, only a system turn, a user's turn or a reply.
NOTHING, SYSTEM, USER, REPLY = range(4)
STATES = (NOTHING, SYSTEM, USER, REPLY)
#: A conversation may end in these states.
SOUND = (NOTHING, REPLY)
#: The role that is due after each state, and the state that it leads to.
NEXT = {NOTHING: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", REPLY), REPLY: ("user", USER)}

#: Most that a repair can cost above the lower bound of the search: a system
#: turn that the bound lets stay, and two turns put in at an empty end.
SLACK = COST[DELETE] + 2 * COST[INSERT]

Outcome = tuple[int, str]


class Way(NamedTuple):
    """A repair of one block that leads from one state to another."""

    start: int
    end: int
    cost: int
    edits: str


def _suffix_bounds(shape: str, end: int) -> tuple[list[int], list[int]]:
    """Least cost of the turns from each position on, when a user's turn or a
    reply is due; system turns count as out of place."""
    due_user, due_reply = (COST[INSERT], 0) if end == USER else (0, COST[INSERT])
    users, replies = [due_user], [due_reply]
    for code in reversed(shape):
        after_user, after_reply = replies[-1], users[-1]
        user, reply = users[-1] + COST[DELETE], replies[-1] + COST[DELETE]
        if code != "d":
            extra = TRUNCATED if code.isupper() else 0
            kept = code.lower()
            user = min(user, after_user + extra + (0 if kept == "u" else COST[REROLE]))
            reply = min(reply, after_reply + extra + (0 if kept == "a" else COST[REROLE]))
        users.append(min(user, reply + COST[INSERT]))
        replies.append(min(reply, user + COST[INSERT]))
    return users[::-1], replies[::-1]


def _silent(shape: str, start: int, end: int) -> Outcome | None:
    """The repair that leaves no user's turn and no reply."""
    if start == end:
        return COST[DELETE] * len(shape), DELETE * len(shape)
    at = shape.rfind("s" if "s" in shape else "S")
    if (start, end) != (NOTHING, SYSTEM) or at < 0:
        return None
    extra = TRUNCATED if shape[at] == "S" else 0
    return COST[DELETE] * (len(shape) - 1) + extra, DELETE * at + KEEP + DELETE * (len(shape) - at - 1)


def cheapest(shape: str, start: int, end: int) -> Outcome | None:
    """(cost, edits) of the best repair of a block of turns from state
    ``start`` to state ``end``; None if there is none.

    ``shape`` has a letter per turn: ``d`` if it must go, else the initial of
    its role (``x`` for roles without a place), in upper case if truncated.

    Branches are taken in ASCII order from an explicit stack.  A branch ends if
    its cost and the bound of the turns left exceed the incumbent, or if its
    turn was reached before in the same state by a better prefix: of two
    prefixes of equal cost neither begins with the other, so the order of the
    whole edits is that of the prefixes."""
    if end in (NOTHING, SYSTEM):
        return _silent(shape, start, end)
    users, replies = _suffix_bounds(shape, end)

    def bound(at: int, state: int) -> int:
        if state == USER:
            return replies[at]
        # Before anything is said a system turn may stay, which saves its deletion.
        return users[at] if state != NOTHING else max(0, users[at] - COST[DELETE])

    limit = bound(0, start) + SLACK
    incumbent: Outcome | None = None
    reached: dict[tuple[int, int], Outcome] = {}
    stack = [(0, start, 0, "")]
    while stack:
        at, state, cost, edits = stack.pop()
        least = cost + bound(at, state)
        if least > limit or (incumbent and least == limit and edits > incumbent[1]):
            continue
        if reached.get((at, state), (cost + 1, "")) <= (cost, edits):
            continue
        reached[at, state] = (cost, edits)
        if at == len(shape) and state == end and (incumbent is None or (cost, edits) < incumbent):
            incumbent, limit = (cost, edits), cost
        role, after = NEXT[state]
        branches = []
        if at < len(shape):
            code = shape[at]
            branches.append((at + 1, state, cost + COST[DELETE], edits + DELETE))
            extra = TRUNCATED if code.isupper() else 0
            kept = code.lower()
        branches.append((at, after, cost + COST[INSERT], edits + INSERT))
        if at < len(shape) and code != "d":
            if kept == role[0]:
                branches.append((at + 1, after, cost + extra, edits + KEEP))
            elif kept == "s" and state == NOTHING:
                branches.append((at + 1, SYSTEM, cost + extra, edits + KEEP))
            if kept != role[0]:
                branches.append((at + 1, after, cost + extra + COST[REROLE], edits + REROLE))
        stack.extend(reversed(branches))
    return incumbent


@functools.lru_cache(maxsize=1 << 16)
def outcomes(shape: str, first: bool) -> tuple[Way, ...]:
    """The best repair of a block for all states that it can begin and end in."""
    found = []
    for start in STATES[:1] if first else STATES:
        for end in STATES:
            best = cheapest(shape, start, end)
            if best is not None:
                found.append(Way(start, end, *best))
    return tuple(found)


def chain(blocks: list[list[Way]]) -> list[tuple[int, int, str]]:
    """The (start, cost, edits) to take in each block so that the whole
    conversation is sound, at the least cost."""
    best: dict[int, Outcome] = {NOTHING: (0, "")}
    steps = []
    for found in blocks:
        later: dict[int, tuple[int, str, int, int, str]] = {}
        for start, end, cost, edits in found:
            if start in best:
                way = (best[start][0] + cost, best[start][1] + edits, start, cost, edits)
                if end not in later or way < later[end]:
                    later[end] = way
        best = {end: way[:2] for end, way in later.items()}
        steps.append({end: way[2:] for end, way in later.items()})
    state = min((end for end in SOUND if end in best), key=lambda end: best[end])
    taken = []
    for step in reversed(steps):
        start, cost, edits = step[state]
        taken.append((start, cost, edits))
        state = start
    return taken[::-1]


def _slots(edits: str, state: int, shape: str, rows: list[int]) -> Iterator[tuple[int | None, str | None]]:
    """(row, new role) of each turn after the repair; no row for one put in, no
    role for one that keeps its own."""
    at = 0
    for edit in edits:
        role, after = NEXT[state]
        if edit == INSERT:
            yield None, role
            state = after
            continue
        if edit != DELETE:
            yield int(rows[at]), role if edit == REROLE else None
            state = SYSTEM if edit == KEEP and shape[at].lower() == "s" else after
        at += 1


@dataclass(frozen=True)
class Repair:
    """``report`` has a row per conversation: its id, gaps, blank, duplicate,
    truncated, illegal, cost and edits.  ``turns`` are the repaired
    conversations: id, block and place (their order), role and text."""

    report: DataFrame
    turns: DataFrame


def _illegal(initials: str) -> int:
    return sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(initials) - 1))


def _examined(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of up to ``size`` turns in order: their shape (see ``cheapest``),
    the initials of their roles, the rows they come from and their faults."""
    text = F.col("text")
    judged = rows.select(
        "id",
        "turn",
        "role",
        "row",
        F.sha2(text, 256).alias("digest"),
        (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"),
    )
    copies = Window.partitionBy("id", "role", "digest").orderBy(F.col("turn").asc_nulls_first(), "row")
    judged = judged.withColumn("again", ~F.col("blank") & (F.row_number().over(copies) > 1))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest"), F.col("row")]
    numbered = with_group_index(judged, "id", order, "at", start=0)

    initial = F.when(F.col("role") == "", "-").otherwise(F.substring("role", 1, 1))
    gone = F.col("blank") | F.col("again")
    place = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(gone, "d").when(F.col("cut"), F.upper(place)).otherwise(place)
    parts = numbered.groupBy("id", F.floor(F.col("at") / size).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", letter.alias("letter"), initial.alias("initial"), "row"))).alias("t"),
        F.count_if("blank").alias("blank"),
        F.count_if("again").alias("duplicate"),
        F.count_if(~gone & F.col("cut")).alias("truncated"),
    )
    return parts.select(
        "id",
        "block",
        F.array_join(F.col("t.letter"), "").alias("shape"),
        F.array_join(F.col("t.initial"), "").alias("initials"),
        F.col("t.row").alias("rows"),
        "blank",
        "duplicate",
        "truncated",
    )


def _chained(blocks: DataFrame) -> DataFrame:
    """Add illegal, cost, edits and slots (see ``_slots``) to every block."""
    ways = "array<struct<start:int,end:int,cost:int,edits:string>>"

    @F.pandas_udf(ways)
    def solve(shapes: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([[way._asdict() for way in outcomes(shape, at == 0)] for shape, at in zip(shapes, numbers)], dtype=object)

    solved = blocks.withColumn("ways", solve("shape", "block"))
    added = StructType.fromDDL(
        "block long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "edits string, slots array<struct<row:long,role:string>>"
    )
    schema = StructType([blocks.schema["id"], *added])

    def conversation(parts: list) -> Iterator[tuple]:
        taken = chain([[Way(**way) for way in part.ways] for part in parts])
        before = ""
        for part, (start, cost, edits) in zip(parts, taken):
            slots = [{"row": row, "role": role} for row, role in _slots(edits, start, part.shape, part.rows)]
            yield part.id, part.block, part.blank, part.duplicate, part.truncated, _illegal(before + part.initials), cost, edits, slots
            before = part.initials[-1]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list = []
        for batch in batches:
            out: list[tuple] = []
            for part in batch.itertuples(index=False):
                if held and held[0].id != part.id:
                    out.extend(conversation(held))
                    held = []
                held.append(part)
            yield pd.DataFrame(out, columns=schema.names)
        if held:
            yield pd.DataFrame(conversation(held), columns=schema.names)

    return solved.repartition("id").sortWithinPartitions("id", "block").mapInPandas(link, schema)


def repair_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    size: int = BLOCK,
) -> Repair:
    """Repair every conversation in ``turns``, its turns taken by ``turn_col``
    (nulls first, ties by role and text).  Null roles and texts are empty, rows
    without an id are left out.

    The report counts gaps (numbers missing between the least and the greatest
    turn) and each turn's first fault: blank, duplicate (role and text occur
    earlier) or truncated (the end is no full stop, exclamation or question
    mark).  Illegal counts neighbours whose roles don't follow one another.
    ``conversations`` may list more ids; one without turns has no faults and an
    empty repair."""
    spark = turns.sparkSession
    prepare_workers(spark)
    own = {"id": F.col(id_col), "turn": F.col(turn_col), "role": F.coalesce(role_col, F.lit("")), "text": F.coalesce(text_col, F.lit(""))}
    named = turns.select(*(column.alias(name) for name, column in own.items())).filter("id IS NOT NULL")
    rows = stored(named.withColumn("row", F.monotonically_increasing_id()), "conversation-turns")
    blocks = stored(_chained(_examined(rows, size)), "conversation-repairs")

    numbers = rows.groupBy("id").agg(F.max("turn").alias("last"), F.min("turn").alias("first"), F.count_distinct("turn").alias("n"))
    gaps = numbers.select("id", F.coalesce(F.col("last") - F.col("first") + 1 - F.col("n"), F.lit(0)).cast("long").alias("gaps"))
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    edits = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "edits"))), lambda part: part["edits"]), "")
    report = gaps.join(blocks.groupBy("id").agg(*(F.sum(name).alias(name) for name in counts), edits.alias("edits")), "id")
    if conversations is not None:
        ids = conversations.select(F.col(id_col).alias("id")).dropna().distinct()
        report = ids.join(report, "id", "left").fillna(0, ["gaps", *counts]).fillna("", ["edits"])

    slots = blocks.select("id", "block", F.posexplode("slots").alias("place", "slot"))
    slots = slots.select("id", "block", "place", "slot.row", F.col("slot.role").alias("new_role"))
    added = slots.filter("row IS NULL").select("id", "block", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    kept = slots.filter("row IS NOT NULL").join(rows.select("row", "role", "text"), "row")
    kept = kept.select("id", "block", "place", F.coalesce("new_role", "role").alias("role"), "text")
    return Repair(report.withColumnRenamed("id", id_col), kept.union(added).withColumnRenamed("id", id_col))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The report of ``repair_conversations`` with the edits as audit and
    repaired_sha256, the digest of the repaired ``role:text`` lines."""
    repair = repair_conversations(turns, conversations)
    line = F.concat_ws(":", "role", "text")
    digests = joined_digest(repair.turns, ["conv_id"], ["block", "place"], line, "\n")
    return repair.report.join(digests, "conv_id", "left").select(
        "conv_id",
        *("gaps", "blank", "duplicate", "truncated", "illegal", "cost"),
        F.col("edits").alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
