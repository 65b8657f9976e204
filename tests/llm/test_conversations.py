"""Conversation repair against every possible sequence of edits.

All turns are made up for the test.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from salescast.llm.conversations import repair_conversations

SCHEMA = "chat long, turn long, role string, text string, cost string"


def _brute(rows):
    """All counts, and the cheapest edits of at most five turns with at most three insertions."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        body = text.rstrip(" \t\n\v\f\r")
        again = any((role, text) == r[1:] for r in rows[:i])
        faults.append("blank" if not body else "duplicate" if again else "truncated" if body[-1] not in ".!?" else "")
    best = None
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults)):
            continue
        for many in range(4):
            for places in itertools.combinations_with_replacement(range(len(rows) + 1), many):
                letters = "".join("I" * places.count(i) + (edits[i] if i < len(rows) else "") for i in range(len(rows) + 1))
                cost = sum({"K": 0, "R": 1, "D": 2, "I": 5}[x] for x in letters) + sum(5 for e, f in zip(edits, faults) if e != "D" and f == "truncated")
                if best and (cost, letters) >= best[:2]:
                    continue
                left, lines = iter(rows), []
                for letter in letters:
                    _, role, text = (None, "", "") if letter == "I" else next(left)
                    if letter in "RI":
                        role = "assistant" if lines and lines[-1][0] == "u" else "user"
                    if letter != "D":
                        lines.append(f"{role}:{text}")
                if re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in lines)):
                    best = cost, letters, "\n".join(lines)
    known = [r[0] for r in rows if r[0] is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    initials = [r[1][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, *best)


def test_repair_is_the_cheapest_of_all(spark):
    chance = random.Random(4)
    chats = {}
    for chat in range(150):
        texts = ["Yes.", "No!", "Why?", "cut off", " ", "", None, f"Say {chat}. "]
        roles = ["user", "assistant", "user", "assistant", "system", None]
        chats[chat] = [(chance.choice([None, *range(6)]), chance.choice(roles), chance.choice(texts)) for _ in range(chance.randrange(1, 6))]
    chats[None] = [(0, "user", "Hello there."), (1, "assistant", "Hello.")]
    rows = [(chat, *turn, "extra") for chat, turns in chats.items() for turn in turns]
    got = {r[0]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA), "chat", with_text=True).collect()}
    assert set(got) == set(chats)
    for chat, turns in chats.items():
        want = _brute(turns)
        assert (*got[chat][1:8], got[chat].repaired) == want, (chat, turns)
        assert got[chat].repaired_sha256 == hashlib.sha256(want[-1].encode()).hexdigest()


def test_long_conversations_are_settled_on_the_way(spark):
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}." * (1 + i % 3), "") for i in range(5000)]
    turns[3000] = (1, 3000, "user", "é" * 300_000, "")
    row = repair_conversations(spark.createDataFrame(turns, SCHEMA), "chat").first()
    assert (row.cost, row.audit) == (4, "K" * 2999 + "DD" + "K" * 1999)


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA), "chat").count() == 0
