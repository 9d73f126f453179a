"""Conversation repair against a plain search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from gagetrail.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, audit long"


def plain_repair(turns):
    """(cost, audit) by trying every edit at every turn."""

    @lru_cache(None)
    def best(i, at, inserted):
        found = [(0, "")] if i == len(turns) and at in "BE" else []
        step = lambda cost, edit, rest: found.append((cost + rest[0], edit + rest[1])) if rest else None
        wanted = "a" if at == "U" else "u"
        after = "E" if at == "U" else "U"
        if inserted < 2:
            step(5, "I", best(i, after, inserted + 1))
        if i < len(turns):
            role, fault = turns[i]
            step(2, "D", best(i + 1, at, 0))
            if fault not in "bd":
                late = 5 * (fault == "t")
                if role[:1] == "s" and at == "B":
                    step(late, "K", best(i + 1, "S", 0))
                if role[:1] == wanted:
                    step(late, "K", best(i + 1, after, 0))
                else:
                    step(1 + late, "R", best(i + 1, after, 0))
        return min(found, default=None)

    return best(0, "B", 0)


def repaired(turns, audit):
    out, i, first = [], 0, True
    for edit in audit:
        role = "user" if not out or out[-1][0][0] in "sa" else "assistant"
        if edit == "I":
            out.append((role, ""))
            continue
        if edit != "D":
            out.append((turns[i][0] if edit == "K" else role, turns[i][1]))
        i += 1
    return out


def expected(rows):
    """Figures and repaired turns of one conversation, given in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = (text or "").strip(" \t\n\x0b\f\r")
        faults.append("b" if not body else "d" if (role, text) in seen else "-" if body[-1] in ".!?" else "t")
        seen.add((role, text))
    cost, audit = plain_repair(tuple(zip([r or "" for _, r, _ in rows], faults)))
    numbers = {t for t, _, _ in rows if t is not None}
    initials = [(r or " ")[0] for _, r, _ in rows]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "blank": faults.count("b"), "duplicate": faults.count("d"),
        "truncated": faults.count("t"), "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit}, repaired([(r or "", t or "") for _, r, t in rows], audit)


def test_alignment_of_every_short_conversation():
    rng = random.Random(2)
    for _ in range(1500):
        turns = tuple((rng.choice(["system", "user", "assistant", "user", "assistant", "other"]), rng.choice("----tbd")) for _ in range(rng.randint(0, 9)))
        marks = "".join("-" if f in "bd" else (r[0] if r[0] in "sua" else "x").upper() if f == "t" else r[0] if r[0] in "sua" else "x" for r, f in turns)
        for size in (3, 32):  # in pieces and at once
            paths = [{k: (c, a, (len(a),), (k[0],)) for k, (c, a) in repair.alignments(marks[i:i + size]).items()} for i in range(0, max(len(marks), 1), size)]
            assert repair.whole_repair(paths)[:2] == plain_repair(turns), turns


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    made = {}
    for conv in range(1, 60):
        rows = []
        for turn in range(rng.choice([0, 1, 2, 5, 8, 90])):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.2 else ["user", "assistant"][turn % 2]
            text = rng.choice(["Fine.", "cut of", " \n", "", None, "Yes!", f"Turn {turn}. "]) if rng.random() < 0.3 else f"{conv} {turn} all good."
            if turn == 0 and rng.random() < 0.3:
                role = "system"
            rows.append((turn + 2 * (turn > 4), role, text))
            if rng.random() < 0.1:
                rows.append(rows[-1])
        made[conv] = rows
    made[60] = [(None, None, "No role."), (3, "user", "Hello?")]
    return made


def test_repaired_conversations(spark, conversations, monkeypatch):
    rows = [(c, t, r, x, "x", 1) for c, turns in conversations.items() for t, r, x in turns]
    table = spark.createDataFrame(rows + [(None, 1, "user", "No conversation.", "x", 1)], SCHEMA).repartition(3)
    figures, turns = repair.repair_conversations(table)
    figures = {r["conv_id"]: r.asDict() for r in figures.collect()}
    left = {}
    for r in sorted(turns.collect(), key=lambda r: (r["conv_id"], r["place"])):
        left.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    digests = dict(repair.conversation_digests(turns).collect())
    assert figures.keys() == {c for c, turns in conversations.items() if turns}
    for conv in figures:
        numbers, kept = expected(conversations[conv])
        assert {k: figures[conv][k] for k in numbers} == numbers
        assert left.get(conv, []) == kept
        if kept:
            assert digests[conv] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()


def test_no_conversations(spark):
    figures, turns = repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert figures.count() == 0 and turns.count() == 0 and repair.conversation_digests(turns).count() == 0
