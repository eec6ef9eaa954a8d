"""Conversation repair against trying every edit."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from poststream.llm.conversation_repair import repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(turns):
    """The cheapest repair of a short conversation, by trying all of them."""
    seen, faults = set(), []
    for _, role, text in turns:
        if not (text or "").strip(" \t\n\v\f\r"):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = None if text.strip(" \t\n\v\f\r")[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    best = None
    inserts = ["", "u", "a", "ua", "au"]
    for edits in product(*[["D"] if f in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"]
                           for f in faults]):
        for added in product(inserts, repeat=len(turns) + 1):
            cost, audit, initials, lines = 0, "", "", []
            for i, extra in enumerate(added):
                for c in extra:
                    cost, audit, initials = cost + 3, audit + "I", initials + c
                    lines.append({"u": "user:", "a": "assistant:"}[c])
                if i == len(turns):
                    break
                edit, (_, role, text) = edits[i], turns[i]
                audit += edit[0]
                if edit == "D":
                    cost += 4
                    continue
                cost += 3 * (faults[i] == "truncated") + 3 * (edit[0] == "R")
                role = {"K": role, "Ru": "user", "Ra": "assistant"}[edit]
                initials += (role or "?")[0]
                lines.append(f"{role}:{text}")
            if re.fullmatch("(s?(ua)+)?", initials) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return faults, *best


# The turns below are made up for the test, broken ones included.
TEXTS = ["Yes.", "Why?", "No!", "and then", "", "  ", "Fine. \n", None, "Stop. now"]


def test_equals_trying_every_edit(spark):
    rng = random.Random(4)
    rows = []
    for conversation in range(120):
        for turn in range(rng.choice([1, 2, 3, 3])):
            role = rng.choice(["user", "user", "assistant", "assistant", "system", "tool", None])
            rows.append((conversation, rng.choice([None, turn, turn, turn * 2]), role, rng.choice(TEXTS)))
    got = {r["conv_id"]: r for r in report_repairs(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    for conversation in range(120):
        turns = sorted([r[1:] for r in rows if r[0] == conversation],
                       key=lambda r: tuple((x is not None, x) for x in r))
        faults, cost, audit, digest = plain_repair(turns)
        r = got[conversation]
        assert (r["cost"], r["audit"], r["repaired_sha256"]) == (cost, audit, digest)
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [
            faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [(t[1] or "")[:1] for t in turns]
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t[0] for t in turns} - {None}
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_long_conversation_is_decided_as_it_is_read(spark):
    rng = random.Random(6)
    rows = [(1, i, rng.choice(["user", "assistant"]), f"Turn {i}{rng.choice(['.', '.', ''])}")
            for i in range(5000)] + [(2, 0, "user", "x" * 3_000_000 + "."), (2, 1, "assistant", "Ok.")]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    first = sorted((r for r in edits if r["conv_id"] == 1), key=lambda r: r["place"])
    assert [r["place"] for r in first] == list(range(len(first)))
    assert [r["turn"] for r in first if r["edit"] != "I"] == list(range(5000))
    assert re.fullmatch("(ua)+", "".join(r["role"][0] for r in first if r["edit"] != "D"))
    assert all(r["role"] == r["old_role"] for r in first if r["edit"] in "KD")
    report = {r["conv_id"]: r for r in report_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert report[1]["audit"] == "".join(r["edit"] for r in first)
    assert report[1]["cost"] == sum(r["cost"] for r in first)
    assert report[2]["audit"] == "KK"


def test_odd_tables(spark):
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."), (1, 1, "user", "Hi."),
            (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello.")]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("'x' AS edit", "0.5 AS cost", "*")
    got = {r["conv_id"]: (r["audit"], r["duplicate"]) for r in report_repairs(df).collect()}
    assert got == {None: ("KK", 0), 1: ("KDK", 1)}
    assert repair_conversations(df.limit(0)).count() == report_repairs(df.limit(0)).count() == 0
