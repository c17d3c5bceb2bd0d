"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty or holds user and assistant turns in
alternation, from a user to an assistant turn, with at most one system turn in
front. Blank and repeated turns have to go; turns that break off may stay at a
price. The edits are found by iterative-deepening A*: a depth-first search that
tries edits in the order of their letters, under a bound on the cost that rises
until a path fits. A table holds what each failed state needs at least, so no
state is searched twice under one bound.

Faults, order and edits are worked out on short rows without the texts, which
are dealt out by range, so one very long conversation is read by many tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tarmac.llm.grouping import written

WHITE = " \t\n\v\f\r"
ORDER = ("conv_id", "turn", "role", "head", "same")
HEAD = 32
LEGAL = {"su", "ua", "au"}
BLANK, TRUNCATED, WHOLE = 0, 1, 2

# What comes first in a conversation, after a system, a user and an assistant turn.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
STATES = (BEGIN, SYSTEM, USER, ASSISTANT)
DELETE, INSERT, REROLE, BROKEN = 2, 5, 1, 5
STEP_TURNS = 64

COUNTS = ("blank", "duplicate", "truncated", "illegal")
PART = "part int, first_turn long, last_turn long, turns long, first string, last string, blank long, duplicate long, truncated long, illegal long, codes string"
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
BATCH_ROWS = 4096


def after(state: int) -> int:
    """The state after a turn of the role that is due."""
    return ASSISTANT if state == USER else USER


def moves(codes: str, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits by letter, with cost, next turn and next state.

    A turn's code is its role's first letter, a capital if it breaks off, or
    `-` if it has to go.
    """
    turn = codes[at : at + 1]
    if turn:
        yield "D", DELETE, at + 1, state
    yield "I", INSERT, at, after(state)
    if turn and turn != "-":
        price = BROKEN if turn.isupper() else 0
        if turn.lower() == "s" and state == BEGIN:
            yield "K", price, at + 1, SYSTEM
        if turn.lower() == ("a" if state == USER else "u"):
            yield "K", price, at + 1, after(state)
        yield "R", price + REROLE, at + 1, after(state)


def search(codes: str, start: int, goals: tuple[int, ...], last: bool) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that lead from `start` to a goal, of equal ones the first in ASCII order.

    Turns are only inserted after all others if `last` is set.
    """
    end = len(codes)
    faulty = [0] * (end + 1)
    for at in range(end - 1, -1, -1):
        faulty[at] = faulty[at + 1] + DELETE * (codes[at] == "-" or codes[at].isupper())
    need = {(at, state): faulty[at] for at in range(end + 1) for state in STATES}
    if not last:
        need.update({(end, state): inf for state in STATES if state not in goals})

    def extend(at: int, state: int, budget: float) -> str | None:
        if need[at, state] > budget:
            return None
        if at == end and state in goals:
            return ""
        least = inf
        for letter, cost, to, then in moves(codes, at, state):
            rest = extend(to, then, budget - cost)
            if rest is not None:
                return letter + rest
            least = min(least, cost + need[to, then])
        need[at, state] = least
        return None

    while (found := extend(0, start, bound := need[0, start])) is None:
        pass
    return int(bound), found


def reachable(codes: str, start: int) -> list[int]:
    """States that some edits of `codes` lead to."""
    first = [BEGIN] * (start == BEGIN) + [SYSTEM] * (start == SYSTEM or start == BEGIN and "s" in codes.lower())
    return [*first, USER, ASSISTANT]


@lru_cache(maxsize=1 << 16)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a whole conversation, of equal ones the first in ASCII order.

    A long conversation is searched in steps, for each state that a step can
    start and end with. The steps' edits are then joined from the end. Of two
    edits of one step neither begins with the other, so the first difference
    between two paths lies in the step where they part.
    """
    cut = max(0, (len(codes) - 1) // STEP_TURNS * STEP_TURNS)
    ends = {state: search(codes[cut:], state, (BEGIN, ASSISTANT), True) for state in (STATES if cut else (BEGIN,))}
    tail = {state: (cost, (letters, None)) for state, (cost, letters) in ends.items()}
    for low in range(cut - STEP_TURNS, -1, -STEP_TURNS):
        step = codes[low : low + STEP_TURNS]
        tail = {start: join_step(step, start, tail) for start in (STATES if low else (BEGIN,))}
    cost, path = tail[BEGIN]
    letters = []
    while path:
        letters.append(path[0])
        path = path[1]
    return cost, "".join(letters)


def join_step(step: str, start: int, tail: dict[int, tuple[int, tuple]]) -> tuple[int, tuple]:
    options = []
    for goal in reachable(step, start):
        cost, letters = search_step(step, start, goal)
        options.append((cost + tail[goal][0], letters, goal))
    cost, letters, goal = min(options)
    return cost, (letters, tail[goal][1])


@lru_cache(maxsize=1 << 14)
def search_step(step: str, start: int, goal: int) -> tuple[int, str]:
    return search(step, start, (goal,), False)


def kind_of(turns: DataFrame) -> str:
    return turns.schema["conv_id"].dataType.simpleString()


def short_rows(turns: DataFrame) -> DataFrame:
    """Turns in the form that is put in order: nulls read as one blank, the text as its beginning and a hash."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    ending = F.right(F.rtrim(text, F.lit(WHITE)), F.lit(1))
    state = F.when(ending == "", BLANK).when(ending.isin(*".!?"), WHOLE).otherwise(TRUNCATED)
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), F.left(text, F.lit(HEAD)).alias("head"),
                        F.xxhash64(text).alias("same"), state.alias("state"), text.alias("text"))


def map_rows(rows: DataFrame, work: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Call `work` once for each partition on its rows in order, none held longer than its batch."""
    arrow = to_arrow_schema(rows.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = work(row for batch in batches for row in batch.to_pylist())
        while held := list(islice(made, BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(held, arrow)

    return rows.mapInArrow(run, schema)


def list_faults(rows: Iterator[dict]) -> Iterator[dict]:
    """Counts and codes of the part of each conversation that lies in one partition.

    A row with n = 0 comes right before the first of equal turns.
    """
    part = TaskContext.get().partitionId()
    for conv, own in groupby(rows, itemgetter("conv_id")):
        found, codes, turns, ends, first = Counter(dict.fromkeys((*COUNTS, "turns"), 0)), [], [], [], None
        for row in own:
            n, state, turn, initial = row["n"], row["state"], row["turn"], row["role"][:1]
            place = turn, row["role"], row["head"], row["same"]
            if not n:
                first = place
                continue
            new = int(state != BLANK and place == first)
            found["blank" if state == BLANK else "duplicate"] += n - new
            found["illegal"] += n - 1 + (len(ends) > 0 and ends[-1] + initial not in LEGAL)
            ends = [*ends[:1], initial] if ends else [initial, initial]
            if turn is not None and (not turns or turns[1] != turn):
                found["turns"] += 1
                turns = [*turns[:1], turn] if turns else [turn, turn]
            if new:
                found["truncated"] += state == TRUNCATED
                code = initial if initial in ("u", "a", "s") else "x"
                codes.append(code.upper() if state == TRUNCATED else code)
            codes.append("-" * (n - new))
        first_turn, last_turn = turns or (None, None)
        yield {"conv_id": conv, "part": part, "first_turn": first_turn, "last_turn": last_turn, "first": ends[0], "last": ends[1], **found, "codes": "".join(codes)}


def report(conv: dict) -> dict:
    """Join the parts of a conversation and search for its cheapest repair."""
    parts = [p for p in conv["parts"] if p["codes"]]
    total = {name: sum(p[name] for p in parts) for name in COUNTS}
    total["illegal"] += sum(a["last"] + b["first"] not in LEGAL for a, b in zip(parts, parts[1:]))
    timed = [p for p in parts if p["turns"]]
    turns = sum(p["turns"] for p in timed) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(timed, timed[1:]))
    gaps = timed[-1]["last_turn"] - timed[0]["first_turn"] + 1 - turns if timed else 0
    cost, audit = cheapest_edits("".join(p["codes"] for p in parts))
    return {"conv_id": conv["conv_id"], "gaps": gaps, **total, "cost": cost, "audit": audit}


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the edits that repair it at the least cost.

    Reads the columns conv_id, turn, role and text; others are ignored. Returns
    one row for each conv_id, null included: gaps (turn numbers missing between
    the first and the last), blank, duplicate and truncated (turns by their
    first fault), illegal (neighbours whose roles do not follow each other),
    cost and audit, the edits in order: Delete (2), Insert an empty turn (5),
    Keep (0) and Rerole (1); a turn that breaks off and stays costs 5 more.

    Turns come in order of their number, nulls first, those with one number by
    role, the first 32 characters and a hash of the text. A null role or text
    counts as one blank. Ids of `conversations` without any turn get zeros and
    an empty audit.
    """
    rows = written(short_rows(turns).groupBy(*ORDER, "state").agg(F.count("*").alias("n")))
    firsts = rows.groupBy("conv_id", "role", "same").agg(F.min(F.struct("turn", "head")).alias("at"))
    marks = firsts.select("conv_id", "at.turn", "role", "at.head", "same", F.lit(BLANK).alias("state"), F.lit(0).cast("long").alias("n"))
    ordered = rows.union(marks).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER, "n")
    kind = kind_of(turns)
    parts = written(map_rows(ordered, list_faults, f"conv_id {kind}, {PART}"))
    if conversations is not None:
        parts = parts.unionByName(conversations.select("conv_id", F.lit("").alias("codes")).distinct(), allowMissingColumns=True)
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*parts.columns[1:]))).alias("parts"))

    return map_rows(whole, lambda rows: map(report, rows), f"conv_id {kind}, {REPORT}")


def repairs(rows: Iterator[dict]) -> Iterator[tuple[dict, Iterator[tuple[str, str]]]]:
    """Each conversation's report and, read as they are asked for, role and text of its repaired turns."""
    for _, own in groupby(rows, itemgetter("conv_id")):
        found = next(own)["report"]
        yield found, apply_edits(found["audit"], own)


def apply_edits(audit: str, turns: Iterator[dict]) -> Iterator[tuple[str, str]]:
    last = ""
    for edit in audit:
        turn = {"text": ""} if edit == "I" else next(turns)
        if edit != "D":
            role = turn["role"] if edit == "K" else "assistant" if last == "u" else "user"
            last = role[:1]
            yield role, turn["text"]


def beside_reports(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The report of each conversation and then its turns in order, each conversation in one partition."""
    rows = short_rows(turns).drop("state").withColumn("report", F.lit(None))
    reports = audits.select("conv_id", F.struct(*audits.columns).alias("report"))
    together = reports.unionByName(rows, allowMissingColumns=True)
    return together.repartition("conv_id").sortWithinPartitions("conv_id", F.col("report").isNull(), *ORDER[1:])


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns that are left or added when the edits of `audit_conversations` are applied: conv_id, place (from 0), role and text."""

    def work(rows: Iterator[dict]) -> Iterator[dict]:
        for found, kept in repairs(rows):
            for place, (role, text) in enumerate(kept):
                yield {"conv_id": found["conv_id"], "place": place, "role": role, "text": text}

    return map_rows(beside_reports(turns, audits), work, f"conv_id {kind_of(turns)}, place long, role string, text string")


def repaired_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """`audits` with repaired_sha256, the digest of the repaired turns as lines `role:text`.

    A digest has to read its text in order, so a conversation's texts pass
    through one task, a batch at a time.
    """

    def work(rows: Iterator[dict]) -> Iterator[dict]:
        for found, kept in repairs(rows):
            digest = sha256()
            for place, (role, text) in enumerate(kept):
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield {**found, "repaired_sha256": digest.hexdigest()}

    return map_rows(beside_reports(turns, audits), work, f"conv_id {kind_of(turns)}, {REPORT}, repaired_sha256 string")
