"""Repair damaged conversations with the fewest edits.

A good conversation is an optional system turn and then user and assistant turns in
alternation.  Turns can be kept, given another role, deleted, and inserted without text.
The cheapest edits are found from the last turn to the first: for every state of the
role pattern, a cost vector holds what the rest of the conversation costs.

Few vectors differ by more than a constant, so what a block of four turns of any kind
does to each of them is worked out once (the Four Russians' method) and then looked up,
for all conversations of a batch together.  The edits are read off from the first turn
on, going back through the blocks in the order opposite to their processing: each block
is expanded from the vector at its end, and the first letter in ASCII order that keeps
the cost lowest is taken, which settles ties the same way for every block length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
BLOCK = 4
WHITE_SPACE = " \t\n\v\f\r"

# States of the role pattern: nothing yet, after system, after user, after assistant.
NEXT_BY_ROLE = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
NEXT_ROLE = ("u", "u", "a", "u")  # what an inserted or changed turn must be
ROLE_NAMES = {"u": "user", "a": "assistant"}
GOOD_PAIRS = ("su", "ua", "au")
# Kinds of turns: 0 none (fills up blocks), 1 to be deleted, then role initial and whether truncated.
NONE, FAULTY = 0, 1
INITIALS = "sua?"
KINDS = 2 + 2 * len(INITIALS)


def edits_of(kind: int, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of all edits that use up a turn of this kind, by letter."""
    found = [(DELETE, COST[DELETE], state)]
    if kind != FAULTY:
        truncated, role = divmod(kind - 2, len(INITIALS))
        extra = TRUNCATED_COST * truncated
        if INITIALS[role] in NEXT_BY_ROLE[state]:
            found.append((KEEP, COST[KEEP] + extra, NEXT_BY_ROLE[state][INITIALS[role]]))
        found.append((REROLE, COST[REROLE] + extra, NEXT_BY_ROLE[state][NEXT_ROLE[state]]))
    return found


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(3):  # at most three inserts lead from any state to any other
        costs = [min(c, COST[INSERT] + costs[NEXT_BY_ROLE[q][NEXT_ROLE[q]]]) for q, c in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, 99, 99, 0])  # an empty conversation is good, and one that ends with an assistant


def costs_before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost of the rest from each state, before a turn of this kind."""
    if kind == NONE:
        return after
    return _with_inserts([min(cost + after[q] for _, cost, q in edits_of(kind, state)) for state in range(4)])


class BlockTables:
    """For every reachable cost vector, less its smallest entry, and every block: the vector before it."""

    def __init__(self, size: int = BLOCK):
        self.vectors, self.size = [END], size
        before, added = [], []
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for kind in range(KINDS):
                costs = costs_before(kind, vector)
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in self.vectors:
                    self.vectors.append(costs)
                row.append((self.vectors.index(costs), least))
            before.append([v for v, _ in row])
            added.append([c for _, c in row])
        self.step, step_cost = np.array(before), np.array(added)
        self.before, self.added = self.step, step_cost
        for _ in range(size - 1):  # one more turn in front
            more = step_cost[self.before]
            self.added = (self.added[:, :, None] + more).reshape(len(before), -1)
            self.before = self.step[self.before].reshape(len(before), -1)
        self.scale = KINDS ** np.arange(size)  # the last turn of a block counts most
        self._edits: dict[tuple[int, int, int], tuple[str, int]] = {}

    def edits(self, after: int, kind: int, state: int) -> tuple[str, int]:
        """First cheapest letters up to and with the edit of one turn, and the next state."""
        key = after, kind, state
        if key not in self._edits:
            rest, letters = self.vectors[after], ""
            here = costs_before(kind, rest)
            while True:
                options = [(letter, q) for letter, cost, q in edits_of(kind, state) if cost + rest[q] == here[state]]
                into = NEXT_BY_ROLE[state][NEXT_ROLE[state]]
                if COST[INSERT] + here[into] == here[state]:
                    options.append((INSERT, -1))
                letter, q = min(options)
                letters += letter
                if letter != INSERT:
                    break
                state = into
            self._edits[key] = letters, q
        return self._edits[key]


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    return BlockTables()


def cheapest_edits(kinds: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Cost and edit letters of each conversation; ``first`` holds n + 1 positions in ``kinds``."""
    tables = block_tables()
    size, count = tables.size, np.diff(first)
    blocks = -(-count // size)
    start = np.concatenate([[0], np.cumsum(blocks)])
    padded = np.full(start[-1] * size, NONE)
    row = np.repeat(np.arange(len(count)), count)
    padded[np.arange(len(kinds)) - first[row] + (start[row] + blocks[row]) * size - count[row]] = kinds
    code = padded.reshape(-1, size)[:, ::-1] @ tables.scale[::-1]
    vector, cost = np.zeros(len(count), int), np.zeros(len(count), np.int64)
    after = np.zeros(len(code), int)  # the vector at each block's end
    for k in range(1, int(blocks.max(initial=0)) + 1):
        own = np.flatnonzero(blocks >= k)
        at = start[own + 1] - k
        after[at] = vector[own]
        cost[own] += tables.added[vector[own], code[at]]
        vector[own] = tables.before[vector[own], code[at]]
    cost += np.array([v[0] for v in tables.vectors])[vector]
    letters = []
    for a, b in zip(start[:-1], start[1:]):
        state, found = 0, []
        for block in range(a, b):
            own, behind = padded[block * size:(block + 1) * size], [int(after[block])]
            for kind in own[:0:-1]:
                behind.append(int(tables.step[behind[-1], kind]))
            for kind, vector_after in zip(own, reversed(behind)):
                if kind != NONE:
                    edit, state = tables.edits(vector_after, int(kind), state)
                    found.append(edit)
        while END[state]:
            found.append(INSERT)
            state = NEXT_BY_ROLE[state][NEXT_ROLE[state]]
        letters.append("".join(found))
    return cost, letters


def repaired_turns(letters: str, roles: list[str], texts: list[str]) -> list[dict[str, str]]:
    """Apply edit letters to the turns of a conversation."""
    state, row, turns = 0, 0, []
    for letter in letters:
        if letter != DELETE:
            role = roles[row] if letter == KEEP else ROLE_NAMES[NEXT_ROLE[state]]
            turns.append({"role": role, "text": "" if letter == INSERT else texts[row]})
            state = NEXT_BY_ROLE[state][role[:1]]
        row += letter != INSERT
    return turns


def _starts(changed: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(np.concatenate([[True], changed])), len(changed) + 1)


def repair_batch(table: pa.RecordBatch) -> pa.RecordBatch:
    """Repair whole conversations, given as rows in order."""
    conv, turn, role, text = (table.column(name) for name in ("conv", "turn", "role", "text"))
    key, no_key = conv.fill_null(0).to_numpy(), conv.is_null().to_numpy(zero_copy_only=False)
    first = _starts((key[1:] != key[:-1]) | (no_key[1:] != no_key[:-1]))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))

    said = pc.utf8_rtrim(text, WHITE_SPACE)
    blank = pc.equal(said, "").to_numpy(zero_copy_only=False)
    whole = pc.match_substring_regex(said, r"[.!?]\z").to_numpy(zero_copy_only=False)
    same = np.stack([owner, role.dictionary_encode().indices.to_numpy(), text.dictionary_encode().indices.to_numpy()], 1)
    repeated = np.ones(len(owner), bool)
    repeated[np.unique(same, axis=0, return_index=True)[1]] = False
    repeated &= ~blank
    truncated = ~blank & ~repeated & ~whole

    initial = np.array([r[:1] for r in role.to_pylist()], object)
    illegal = np.array([x + y not in GOOD_PAIRS for x, y in zip(initial[:-1], initial[1:])] + [False], bool)
    illegal[first[1:] - 1] = False
    place = np.array([INITIALS.find(i) if i else -1 for i in initial])
    place[place < 0] = len(INITIALS) - 1
    kinds = np.where(blank | repeated, FAULTY, 2 + place + len(INITIALS) * truncated)
    cost, letters = cheapest_edits(kinds, first)

    numbered = turn.is_valid().to_numpy(zero_copy_only=False)
    number = turn.fill_null(0).to_numpy()
    new = numbered.copy()
    new[1:] &= (owner[1:] != owner[:-1]) | ~numbered[:-1] | (number[1:] != number[:-1])
    known = np.add.reduceat(numbered, first[:-1], dtype=np.int64)
    last = first[1:] - 1  # numbered turns stand behind the others
    gaps = np.where(known > 0, number[last] - number[last - np.maximum(known, 1) + 1] + 1
                    - np.add.reduceat(new, first[:-1], dtype=np.int64), 0)

    def total(flags: np.ndarray) -> pa.Array:
        return pa.array(np.add.reduceat(flags, first[:-1], dtype=np.int64))

    roles, texts = role.to_pylist(), text.to_pylist()
    turns = [repaired_turns(edit, roles[a:b], texts[a:b]) for edit, a, b in zip(letters, first[:-1], first[1:])]
    return pa.RecordBatch.from_arrays(
        [conv.take(pa.array(first[:-1])), pa.array(gaps), total(blank), total(repeated), total(truncated), total(illegal),
         pa.array(cost), pa.array(letters, pa.string()),
         pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))],
        ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: what was wrong, the cheapest edits, and the repaired turns.

    Rows count in order of ``turn``, null first; rows of one turn by role and text.  ``gaps``
    counts missing turn numbers; ``blank``, ``duplicate`` (role and text seen earlier) and
    ``truncated`` (no end mark) count rows by their first fault; ``illegal`` counts neighbours
    whose roles may not follow each other.  ``cost`` is that of the edits in ``audit``: K keep,
    R change role, D delete, I insert.  ``repaired`` lists the turns that result.

    Null roles and texts count as one space.  Rows without a conversation id are one
    conversation.  Other columns are ignored, whatever their names; an empty table gives an empty
    result.  A task reads its rows in order and holds one conversation at a time, or a batch of
    short ones.
    """
    space = F.lit(" ")
    rows = turns.select(turns[conversation].cast("long").alias("conv"), turns[turn].cast("long").alias("turn"),
                        F.coalesce(turns[role].cast("string"), space).alias("role"),
                        F.coalesce(turns[text].cast("string"), space).alias("text"))
    rows = rows.repartition("conv").sortWithinPartitions("conv", F.asc_nulls_first("turn"), "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # rows of a conversation that may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            conv = batch.column("conv")
            same = np.array(pc.equal(conv.fill_null(0), conv[-1].as_py() or 0)) & \
                (np.array(conv.is_null()) == (not conv[-1].is_valid))
            begin = int(np.argmax(same))  # where the last conversation begins
            if waiting and (begin or waiting[-1].column("conv")[-1] != conv[0]):
                waiting.append(batch.slice(0, begin))
                yield repair_batch(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0])
                waiting = []
            elif begin:
                yield repair_batch(batch.slice(0, begin))
            waiting.append(batch.slice(begin))
        if waiting:
            yield repair_batch(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0])

    fixed = rows.mapInArrow(repair, "conv bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                            "illegal bigint, cost bigint, audit string, repaired array<struct<role string, text string>>")
    return fixed.withColumnRenamed("conv", conversation)
