"""Repairs against trying every sequence of edits.  All turns are made up for the test."""

import hashlib
import random
import re
from itertools import product

from wellcast.llm.conversation_repair import repair_conversations, report_repairs

TURNS = "conv_id long, turn long, role string, text string, edit string, fault string"


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        visible = text.strip(" \t\n\v\f\r")
        found.append("blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def applied(letters, turns, found):
    """Cost and lines of a sequence of edits, or None if it isn't allowed."""
    cost, lines, at, initials = 0, [], 0, ""
    for letter in letters:
        new = "user" if initials[-1:] in ("", "s", "a") else "assistant"
        if letter == "I":
            cost, initials = cost + 2, initials + new[0]
            lines.append(f"{new}:")
            continue
        if at == len(turns):
            return None
        (_, role, text), fault = turns[at], found[at]
        at += 1
        if letter == "D":
            cost += 3
            continue
        if fault in ("blank", "duplicate"):
            return None
        cost += (letter == "R") * 2 + (fault == "truncated")
        role = new if letter == "R" else role
        initials += role[:1] or "?"
        lines.append(f"{role}:{text}")
    return (cost, letters, lines) if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials) else None


def plain(conv_id, turns):
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
    found = faults(turns)
    tries = (applied("".join(letters), turns, found) for n in range(len(turns), len(turns) + 4) for letters in product("DIKR", repeat=n)
             if len(turns) + letters.count("I") == n)
    cost, audit, lines = min(t for t in tries if t)
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (conv_id, gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_are_the_cheapest_of_all(spark):
    pick = random.Random(11)
    rows = {}
    for conv_id in range(150):
        rows[conv_id] = [(pick.choice([None, *range(9)]), pick.choice(["user", "assistant", "system", "user", "assistant", "tool", None, ""]),
                          pick.choice(["Yes.", "No", "Why? ", "", " \n", None, "Fine!", "a:b\nc."])) for _ in range(pick.randint(1, 5))]
    rows[None] = [(0, "user", "Hello."), (1, "assistant", "Hi.")]
    docs = spark.createDataFrame([(c, *turn, "x", "y") for c, turns in rows.items() for turn in turns], TURNS).repartition(4)
    found = {r["conv_id"]: tuple(r) for r in report_repairs(repair_conversations(docs)).collect()}
    assert found == {c: plain(c, turns) for c, turns in rows.items()}


def test_a_long_conversation_is_repaired_as_its_parts_are(spark):
    turns = [(0, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(20_000)]
    turns[7000] = (0, 7000, "assistant", "Turn 7000.")
    turns[9001] = (0, 9001, "assistant", "Turn 9001")
    report = report_repairs(repair_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).first()
    assert (report["cost"], report["audit"]) == (3, "K" * 7000 + "R" + "K" * 12_999)


def test_edits_hold_the_repaired_turns(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "Hello.")]
    edits = repair_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert [(e["edit"], e["fault"], e["role"], e["text"]) for e in edits] == [
        ("K", None, "system", "Be kind."), ("I", None, "user", ""), ("K", None, "assistant", "Hello."), ("D", "duplicate", None, None)]


def test_no_conversations(spark):
    assert report_repairs(repair_conversations(spark.createDataFrame([], TURNS))).count() == 0
