"""Conversation repair against a search through all edits, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from scalelab.llm.conversations import WHITE_SPACE, plan_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest_repair(turns: list[tuple]) -> tuple:
    """(faults, cost, audit, mended lines) by trying edits in order of cost and audit."""
    seen, faults = set(), []
    for _, role, text in turns:
        body = (text or "").strip(WHITE_SPACE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None
        faults.append(fault or ("truncated" if body[-1] not in ".!?" else None))
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, lines = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return faults, cost, audit, lines
        after, name = ("a", "assistant") if last == "u" else ("u", "user")
        heapq.heappush(heap, (cost + 2, audit + "I", i, after, (*lines, f"{name}:")))
        if i == len(turns):
            continue
        _, role, text = turns[i]
        heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, lines))
        if faults[i] in (None, "truncated"):
            extra = faults[i] == "truncated"
            heapq.heappush(heap, (cost + 2 + extra, audit + "R", i + 1, after, (*lines, f"{name}:{text}")))
            speaker = (role or "")[:1]
            if speaker == after or (speaker == "s" and not last):
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, speaker, (*lines, f"{role}:{text}")))


def made_up_turns(rng: random.Random, conversations: int) -> list[tuple]:
    rows = []
    for conv_id in [None, *range(conversations)]:
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "What?", "It breaks off", " \t", "", None, f"Turn {turn}."])
            rows += [(conv_id, rng.choice([turn, turn, turn + 3, None]), role, text, "a column of the same name")] * rng.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("block_turns", [2, 1000])
def test_repairs_are_the_cheapest_and_first_in_order(spark, block_turns):
    rows = made_up_turns(random.Random(4), 150)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    plans = plan_repairs(turns, block_turns=block_turns)
    found = {r["conv_id"]: r for r in plans.collect()}
    mended = defaultdict(list)
    for r in repaired_turns(turns, plans).orderBy("conv_id", "position").collect():
        mended[r["conv_id"]].append(f"{r['role']}:{r['text']}")

    conversations = defaultdict(list)
    for conv_id, *turn, _ in rows:
        conversations[conv_id].append(tuple(turn))
    assert found.keys() == conversations.keys()
    null_first = lambda turn: [(v is not None, v or (0 if i == 0 else "")) for i, v in enumerate(turn)]
    for conv_id, own in conversations.items():
        faults, cost, audit, lines = cheapest_repair(sorted(own, key=null_first))
        got = found[conv_id]
        assert (got["cost"], got["audit"]) == (cost, audit)
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert tuple(mended[conv_id]) == lines
        assert got["checksum"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_gaps_and_neighbours_that_may_not_follow(spark):
    # Made up: turns 2 to 4 are lost, and the user speaks twice.
    rows = [(7, 0, "user", "Hello.", ""), (7, 1, "user", "Anyone?", ""), (7, 5, "assistant", "Yes.", "")]
    got = plan_repairs(spark.createDataFrame(rows, SCHEMA)).first()
    assert (got["gaps"], got["illegal"], got["cost"], got["audit"]) == (3, 1, 2, "KIKK")


def test_an_empty_table_has_no_repairs(spark):
    assert plan_repairs(spark.createDataFrame([], SCHEMA)).count() == 0
