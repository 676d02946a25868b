"""Repairs of conversations against a search of all cheap edits; all turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from jobstar.llm import turn_repair


def brute_force(roles, must_go, truncated):
    """Cheapest cost and first audit, by a search over (turn, state of the grammar)."""
    # States: 0 nothing yet, 1 after the system turn, 2 after a user's, 3 after an assistant's turn.
    step = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, audit, i, state = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(roles) and state in (0, 3):
            return cost, audit
        for role in "ua":
            if (state, role) in step:
                heapq.heappush(heap, (cost + 3, audit + "I", i, step[state, role]))
                if i < len(roles) and not must_go[i]:
                    heapq.heappush(heap, (cost + 3 + 3 * truncated[i], audit + "R", i + 1, step[state, role]))
        if i < len(roles):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state))
            if not must_go[i] and (state, roles[i]) in step:
                heapq.heappush(heap, (cost + 3 * truncated[i], audit + "K", i + 1, step[state, roles[i]]))


def test_cost_and_audit_are_those_of_a_full_search():
    rng = random.Random(2)
    for n in [*range(9)] * 150:
        roles = "".join(rng.choice("ssuuuaaa?") for _ in range(n))
        truncated = [rng.random() < 0.2 for _ in roles]
        assert turn_repair.cheapest(roles, tuple(truncated)) == brute_force(roles, [False] * n, truncated), (roles, truncated)


def test_long_conversations_keep_few_rows():
    rng = random.Random(3)
    roles = "s" + "ua" * 700
    roles = "".join(r for r in roles if rng.random() > 0.02)
    truncated = tuple(rng.random() < 0.01 for _ in roles)
    assert turn_repair.cheapest(roles, truncated) == brute_force(roles, [False] * len(roles), truncated)


def expected(turns):
    """The result row of one conversation's turns, in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        blank, cut = not re.search(r"[^ \t-\r]", text), not re.search(r"[.!?][ \t-\r]*\Z", text)
        faults.append("blank" if blank else "duplicate" if (role, text) in seen else "truncated" if cut else "")
        seen.add((role, text))
    roles = [role[:1] for _, role, _ in turns]
    cost, audit = brute_force(roles, [f in ("blank", "duplicate") for f in faults], [f == "truncated" for f in faults])
    left, lines, total = iter(turns), [], len(audit) - audit.count("D")
    for edit in audit:
        turn = next(left) if edit != "I" else (0, "", "")
        if edit != "D":
            role = turn[1] if edit == "K" else "user" if (total - len(lines)) % 2 == 0 else "assistant"
            lines.append(f"{role}:{turn[2]}")
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_whole_conversations(spark):
    rng = random.Random(6)
    texts = ["Yes.", "No!", "Why? ", "and then", "", " \t", "Well.\n", "Ends ", "é?"]
    given = {c: sorted((t, rng.choice(["system", "user", "assistant", "tool"]), rng.choice(texts) + rng.choice(["", str(t) + "."])) for t in rng.sample(range(12), rng.randrange(1, 9))) for c in range(60)}
    given[100] = [(None, "user", "Hello."), (0, " ", "There."), (0, "user", "x" * 300_000)]
    rows = [(c, t, None if r == " " else r, x, 7, "x") for c, turns in given.items() for t, r, x in turns]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int, audit string")
    ids = spark.createDataFrame([(c,) for c in [*given, 777]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in turn_repair.repair(table, ids).collect()}
    given[777] = []
    assert got == {c: expected(turns) for c, turns in given.items()}
    assert turn_repair.repair(table.limit(0)).count() == 0
