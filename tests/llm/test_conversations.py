"""Conversation repair against a shortest-path search over all edits."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

import pytest

from tarmac.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, part int, report string"


def plain_repair(rows):
    """(cost, audit) of the cheapest edits of [(role, fault)], found by trying paths in order of cost and letters."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (at, roles[-1:], roles == "") in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles[-1:], roles == ""))
        for role in "ua":
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role))
        if at < len(rows):
            initial, fault = rows[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", at + 1, roles + role))


def plain_report(turns):
    """Everything reported about one conversation, turn by turn."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, rows = set(), []
    for _, role, text in turns:
        left = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        rows.append((role[:1], "blank" if not left else "duplicate" if (role, text) in seen else "" if left[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    times = {t for t, _, _ in turns if t is not None}
    faults = [fault for _, fault in rows]
    cost, audit = plain_repair(rows)
    kept, todo = [], iter(turns)
    for edit in audit:
        turn = None if edit == "I" else next(todo)
        due = "assistant" if kept and kept[-1].startswith("u") else "user"
        if edit != "D":
            kept.append(f"{turn[1] if edit == 'K' else due}:{turn[2] if turn else ''}")
    return (
        max(times) - min(times) + 1 - len(times) if times else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(rows, rows[1:])), cost, audit, sha256("\n".join(kept).encode()).hexdigest(),
    )


def made_up_conversations():
    """Invented turns with every fault, ties, nulls and one long conversation."""
    rng = random.Random(4)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "and then", "x? \n", "", " \t", None, "é.", "Sure."]
    return {conv: [(rng.choice([*range(size), None]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.") for _ in range(size)] for conv, size in enumerate([*(k % 9 for k in range(150)), 300])}


def test_reports_and_digests_equal_a_plain_search(spark):
    made = made_up_conversations()
    rows = [(conv, *turn, 1, "x") for conv, turns in made.items() for turn in turns]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "Hello.", 1, "x")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(conv,) for conv in made] * 2, "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repaired_digests(turns, conversations.audit_conversations(turns, ids)).collect()}
    assert found.pop(None)[5:7] == (2, "D")
    assert found == {conv: plain_report(own) for conv, own in made.items()}


def test_steps_of_long_conversations_give_the_same_edits(monkeypatch):
    rng = random.Random(8)
    made = ["".join(rng.choices("uasxUASX-", (9, 9, 1, 1, 2, 2, 1, 1, 3), k=rng.randrange(40))) for _ in range(400)]
    whole = [conversations.cheapest_edits.__wrapped__(codes) for codes in made]
    monkeypatch.setattr(conversations, "STEP_TURNS", 3)
    assert [conversations.cheapest_edits.__wrapped__(codes) for codes in made] == whole


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 3, "tool", "Hello!"), (2, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    audits = conversations.audit_conversations(turns)
    assert {r.conv_id: r.audit for r in audits.collect()} == {1: "KKDR", 2: "D"}
    assert sorted(map(tuple, conversations.repaired_turns(turns, audits).collect())) == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!")]


@pytest.mark.parametrize("ids", [[], [(7,)]])
def test_conversations_without_turns(spark, ids):
    turns = spark.createDataFrame([], SCHEMA)
    audits = conversations.audit_conversations(turns, spark.createDataFrame(ids, "conv_id long"))
    assert [tuple(r) for r in conversations.repaired_digests(turns, audits).collect()] == [(7, 0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())] * len(ids)
