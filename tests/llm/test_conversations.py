"""Conversation repair against exhaustive search. All chat turns are made up for these tests."""

import hashlib
import itertools

import numpy as np
import pytest

from tablelearn.llm import conversations
from tablelearn.llm.conversations import repair_conversations, repair_digests

SCHEMA = "conv_id long, turn long, role string, text string"
NAMES = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def well_formed(roles):
    rest = roles[1:] if roles[:1] == "s" else roles
    return not roles or (len(rest) > 0 and rest == "ua" * (len(rest) // 2))


def slow_repair(turns):
    """Try every sequence of edits with up to two inserts in each gap."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", t[2] or " "))
    seen, faults, rows = set(), [], []
    for number, role, text in turns:
        role, text = role or " ", text if text is not None else " "
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
        rows.append((number, role, text))
    gap = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    options = []
    for (_, role, text), fault in zip(rows, faults):
        options.append([([("I", r, "") for r in g], 2 * len(g)) for g in gap])
        own = [([("D", None, None)], 3)]
        if fault not in ("blank", "duplicate"):
            more = fault == "truncated"
            own += [([("K", role, text)], more)] + [([("R", r, text)], 2 + more) for r in ("user", "assistant")]
        options.append(own)
    options.append([([("I", r, "") for r in g], 2 * len(g)) for g in gap])
    best = None
    for choice in itertools.product(*options):
        edits = [e for part, _ in choice for e in part]
        if well_formed("".join(role[:1] for _, role, _ in edits if role is not None)):
            found = sum(c for _, c in choice), "".join(e for e, _, _ in edits), "\n".join(f"{r}:{t}" for _, r, t in edits if r is not None)
            best = found if best is None or found < best else best
    numbers = [n for n, _, _ in rows if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, sum(p not in ("su", "ua", "au") for p in pairs), best[0], best[1], hashlib.sha256(best[2].encode()).hexdigest())


def made_up(rng, n):
    texts = ["Hi.", "Well?", "and then", "", " \n", None, "Ünï!", "so it goes. "]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    return [(None if rng.random() < 0.1 else int(rng.integers(0, 6)), str(r) if (r := rng.choice(roles)) else None,
             None if (t := rng.choice(texts)) is None else str(t)) for _ in range(n)]


@pytest.fixture(scope="module")
def talks():
    rng = np.random.default_rng(8)
    made = [made_up(rng, i % 3 + 1) for i in range(60)] + [made_up(rng, 4) for _ in range(3)]
    return {i: (talk, slow_repair(talk)) for i, talk in enumerate(made)}


def test_repairs_equal_exhaustive_search(spark, talks):
    rows = [(i, *t) for i, (talk, _) in talks.items() for t in talk]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.conv_id: tuple(r)[1:] for r in repair_digests(repair_conversations(turns)).collect()}
    assert got == {i: expected for i, (_, expected) in talks.items()}


@pytest.mark.parametrize("part_turns", [1, 2])
def test_parts_do_not_change_repairs(monkeypatch, talks, part_turns):
    monkeypatch.setattr(conversations, "PART_TURNS", part_turns)
    for i, (talk, expected) in talks.items():
        ordered = sorted(((n, r or " ", " " if t is None else t) for n, r, t in talk), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
        repair, seen, done = conversations._Repair(i), {}, []
        for n, r, t in ordered:
            seen[r, t] = seen.get((r, t), 0) + 1
            done += repair.add((n, r, t, conversations._fault(t, seen[r, t])))
        done += repair.finish()
        assert "".join(d[2][0].upper() for d in done) == expected[6]
        assert [d[1] for d in done] == list(range(len(done)))


def test_long_conversations_are_repaired_in_parts(monkeypatch):
    def edits(rows):
        repair = conversations._Repair(1)
        return [e for r in rows for e in repair.add(r)] + list(repair.finish())

    rng = np.random.default_rng(5)
    rows = [(i, str(rng.choice(["user", "assistant", "tool"])), f"Line {i}.", None) for i in range(900)]
    monkeypatch.setattr(conversations, "PART_TURNS", 7)
    in_parts = edits(rows)
    monkeypatch.setattr(conversations, "PART_TURNS", 10_000)
    assert edits(rows) == in_parts
    assert well_formed("".join(e[6][0] for e in in_parts if e[2] != "delete"))


def test_conversations_without_turns_and_extra_columns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes.")], SCHEMA)
    turns = turns.selectExpr("*", "7 AS step", "'x' AS real", "1 AS copy")
    listed = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_digests(repair_conversations(turns, listed)).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {1: (0, 0, 0, 0, 0, 0, "KK", hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest()), 2: empty, None: empty}
    assert repair_digests(repair_conversations(turns.limit(0))).columns == NAMES
    assert repair_conversations(turns.limit(0)).count() == 0
