"""Conversation repair against a search over all edits, on chats made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

import numpy as np
import pytest

from cartcast.llm import conversation_repair as repair

NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
NAMES = {"u": "user", "a": "assistant"}


def search_all_edits(rows):
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, repaired turns) by cheapest-first search."""
    rows = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    seen, faults = set(), []
    for _, role, text in rows:
        said = re.sub("[\x20\x09-\x0D]+$", "", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, row, state, turns = heapq.heappop(heap)
        if row == len(rows) and state in (0, 3):
            return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, list(turns))
        if (row, state) in done:
            continue
        done.add((row, state))
        made = next(i for i in "ua" if i in NEXT[state])
        heapq.heappush(heap, (cost + 2, audit + "I", row, NEXT[state][made], (*turns, (NAMES[made], ""))))
        if row < len(rows):
            _, role, text = rows[row]
            heapq.heappush(heap, (cost + 3, audit + "D", row + 1, state, turns))
            if faults[row] in ("", "truncated"):
                more = cost + (faults[row] == "truncated")
                heapq.heappush(heap, (more + 2, audit + "R", row + 1, NEXT[state][made], (*turns, (NAMES[made], text))))
                if role[:1] in NEXT[state]:
                    heapq.heappush(heap, (more, audit + "K", row + 1, NEXT[state][role[:1]], (*turns, (role, text))))


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(4)
    roles, texts = ["system", "user", "assistant", "assistant", "user", "tool", "", None], ["Yes.", "No!", "Well", "", " \n", None, "Why? ", "Ü", "Ok.\n"]
    made = {i: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"{i} {rng.random()}.")
                for _ in range(rng.randint(1, 14))] for i in range(150)}
    made[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    made[0] = [(k, ["user", "assistant"][k % 2], f"Turn {k}.") for k in range(500) if k % 50]
    return made


def test_repairs_match_a_search_over_all_edits(spark, chats):
    rows = [(key, *row, "x", 1) for key, own in chats.items() for row in own]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conv string, cost int")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # conversations span batches
    try:
        found = {r.conv_id: (*r[1:8], [tuple(t) for t in r.repaired]) for r in repair.repair_conversations(df).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == {key: search_all_edits(own) for key, own in chats.items()}


@pytest.mark.parametrize("size", [1, 2, 3])
def test_edits_do_not_depend_on_the_block_length(monkeypatch, size):
    rng = np.random.default_rng(6)
    kinds, first = rng.integers(1, repair.KINDS, 3000), np.unique([0, *rng.integers(0, 3000, 300), 3000])
    cost, letters = repair.cheapest_edits(kinds, first)
    tables = repair.BlockTables(size)
    monkeypatch.setattr(repair, "block_tables", lambda: tables)
    other_cost, other_letters = repair.cheapest_edits(kinds, first)
    assert letters == other_letters and (cost == other_cost).all()


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_conversations(none).count() == 0
