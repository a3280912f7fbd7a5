"""Repair of conversations against a plain recursive search, on chat turns made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np

from roadpulse.llm.conversations import cheapest_edits, repair_conversations, repair_summary

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost and letters of the cheapest edits of (first letter of the role, fault) turns."""
    best = {"": (0, ""), "a": (0, "")}
    for row in [None, *reversed(turns)]:
        now = {}
        for state in AFTER:
            options = [best[state]] if row is None and state in best else []
            if row:
                role, fault = row
                options.append((best[state][0] + 3, "D" + best[state][1]))
                if fault not in ("blank", "duplicate"):
                    if role == AFTER[state] or (role == "s" and not state):
                        options.append((best[role][0] + (fault == "truncated"), "K" + best[role][1]))
                    other = best[AFTER[state]]
                    options.append((other[0] + 2 + (fault == "truncated"), "R" + other[1]))
            if options:
                now[state] = min(options)
        for _ in range(2):
            for state, then in AFTER.items():
                if then in now:
                    now[state] = min(now.get(state, (1 << 30, "")), (now[then][0] + 2, "I" + now[then][1]))
        best = now
    return best[""]


def test_edits_equal_a_recursive_search():
    rng = random.Random(2)
    faults = ["", "", "", "blank", "duplicate", "truncated"]
    turns = [[(rng.choice("suax"), rng.choice(faults)) for _ in range(rng.choice([0, 1, 2, 3, 5, 9, 40]))] for _ in range(400)]
    flat = [t for c in turns for t in c]
    roles = np.array(["xsua".index(r) for r, _ in flat])
    bad, cut = (np.array([f in some for _, f in flat]) for some in (("blank", "duplicate"), ("truncated",)))
    got = cheapest_edits(roles, bad, cut, np.array([len(c) for c in turns]))
    assert [g.decode() for g in got] == [cheapest(c)[1] for c in turns]


def test_repaired_conversations(spark):
    rng = random.Random(4)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Hello.", "Why?", "Because", "", " \n", None, "Fine!\n", "é"]
    rows = [(c % 60 or None, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts), "x", 1) for c in range(400)]
    rows += [(1000, k, ("user", "assistant")[k % 2], f"Turn {k}.", "x", 1) for k in range(3000)] + rows[:20]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, place int").repartition(5)
    repaired = repair_conversations(df)
    got = {r.conv_id: r for r in repair_summary(repaired).collect()}
    conversations = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        conversations[conv_id].append((turn, role, text))
    assert got.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda t: [(x is not None, x or (0 if k == 0 else "")) for k, x in enumerate(t)])
        seen, coded = set(), []
        for _, role, text in turns:
            words = (text or "").strip(" \t\n\x0b\x0c\r")
            fault = "blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated"
            seen.add((role, text))
            coded.append(((role or " ")[0], fault))
        cost, audit = cheapest(coded)
        left, state, lines = iter(turns), "", []
        for edit in audit:
            _, role, text = (None, None, "") if edit == "I" else next(left)
            if edit != "D":
                state = role[0] if edit == "K" else AFTER[state]
                lines.append(f"{role if edit == 'K' else NAMES[state]}:{text}")
        numbers = {t for t, *_ in turns if t is not None}
        faults, r = Counter(f for _, f in coded), got[conv_id]
        assert (r.audit, r.cost, r.repaired_sha256) == (audit, cost, hashlib.sha256("\n".join(lines).encode()).hexdigest())
        assert (r.blank, r.duplicate, r.truncated) == (faults["blank"], faults["duplicate"], faults["truncated"])
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(coded, coded[1:]))
    assert repaired.where("edit = 'I'").where("turn IS NOT NULL OR text != ''").count() == 0
    assert repair_summary(repair_conversations(df.limit(0))).count() == 0
