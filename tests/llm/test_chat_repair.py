"""Conversation repair against a plain recurrence over all edits; conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tablesync.llm import chat_repair

AFTER = [("user", 2), ("user", 2), ("assistant", 3), ("user", 2)]


def cheapest(turns):
    """Cost, audit and repaired lines of ``(role, text, fault)`` turns, by comparing whole strings of edits."""
    best = {(len(turns), 0): (0, "", ()), (len(turns), 3): (0, "", ())}
    never = (10**9, "", ())

    def then(cost, letter, line, rest):
        return cost + rest[0], letter + rest[1], line + rest[2]

    for at in range(len(turns), -1, -1):
        for _ in range(4):  # inserts stay at the same turn
            for state in range(4):
                role, after = AFTER[state]
                options = [best.get((at, state), never), then(3, "I", (role + ":",), best.get((at, after), never))]
                if at < len(turns):
                    had, text, fault = turns[at]
                    options.append(then(4, "D", (), best[at + 1, state]))
                    if fault not in ("blank", "duplicate"):
                        extra = 3 * (fault == "truncated")
                        options.append(then(3 + extra, "R", (f"{role}:{text}",), best[at + 1, after]))
                        if had[:1] == role[:1]:
                            options.append(then(extra, "K", (f"{had}:{text}",), best[at + 1, after]))
                        if had[:1] == "s" and state == 0:
                            options.append(then(extra, "K", (f"{had}:{text}",), best[at + 1, 1]))
                best[at, state] = min(options, key=lambda x: x[:2])
    return best[0, 0]


def expected(rows):
    """What the repair of one conversation's ``(turn, role, text)`` rows should return."""
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1], hashlib.md5(row[2].encode()).hexdigest()))
    seen, turns = set(), []
    for _, role, text in rows:
        written = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not written else "duplicate" if (role, text) in seen else "truncated" if written[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {turn for turn, *_ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [sum(turn[2] == fault for turn in turns) for fault in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = cheapest(turns)
    return (gaps, *counts, illegal, cost, audit), hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None


def repaired(spark, rows):
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, audit string")
    plans = chat_repair.plan_repairs(table)
    digests = chat_repair.conversation_digests(chat_repair.repaired_turns(table, plans))
    found = {row.conv_id: row.sha256 for row in digests.collect()}
    return {conv_id: (tuple(plan), found.get(conv_id)) for conv_id, *plan in plans.collect()}


def test_repairs_match_comparing_all_edits(spark):
    random.seed(5)
    texts = ["Yes.", "No!", "Why?", "cut off", "so.  \n", " \t", "", None, "é…"]
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    rows = [
        (conv_id, random.choice([turn, turn, turn, turn + 2, None]), random.choice(roles), random.choice(texts[:5] if conv_id % 2 else texts))
        for conv_id in range(300) for turn in range(random.randint(1, 9))
    ]
    rows += [(None, 1, "user", "Hi."), (None, 5, "user", "Hi."), (900, None, None, None)]
    groups = defaultdict(list)
    for conv_id, *row in rows:
        groups[conv_id].append(row)
    assert repaired(spark, rows) == {conv_id: expected(group) for conv_id, group in groups.items()}


def test_empty_table(spark):
    assert repaired(spark, []) == {}


@pytest.mark.parametrize("pattern", ["ua", "uaUAxsoa", "uu"])
def test_long_conversations(pattern):
    cost, audit = chat_repair.cheapest_edits(pattern * 2000)
    least, first = chat_repair.cheapest_edits(pattern * 20)
    assert sum(letter != "I" for letter in audit) == len(pattern) * 2000
    assert cost <= 100 * least and (pattern != "ua" or (cost, audit) == (0, "K" * 4000)) and first
