"""Repair of chats against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from propcast.llm.repair import continued, repair_report, repaired


def cheapest(turns: str) -> tuple[int, str]:
    """The first of the cheapest edits, found by trying them in order of cost and text."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        if (at, last) in done:
            continue
        done.add((at, last))
        following = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in following.replace("s", ""):
            heapq.heappush(heap, (cost + 2, audit + "I", at, role))
        if at == len(turns):
            continue
        heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last))
        own, cut = turns[at].lower(), turns[at].isupper()
        for role in following if turns[at] != "x" else "":
            if own == role:
                heapq.heappush(heap, (cost + cut, audit + "K", at + 1, role))
            elif role != "s":
                heapq.heappush(heap, (cost + cut + 2, audit + "R", at + 1, role))


def test_repairs_are_the_first_of_the_cheapest():
    rng = random.Random(1)
    for _ in range(1500):
        turns = "".join(rng.choices("suaSUAoOx", weights=[1, 4, 4, 1, 1, 1, 1, 1, 3], k=rng.randrange(40)))
        assert repaired(turns) == cheapest(turns), turns
    assert repaired("s") == (3, "D") and repaired("") == (0, "")
    continued.cache_clear()


def test_report_on_faults_of_every_kind(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),  # sound
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "cut off"),  # repeated, two missing, cut off
        (3, 0, "user", "Same role."), (3, 1, "user", "Again."),
        (4, None, None, None), (4, None, "system", " \t"),  # nothing to keep
        (None, 5, "assistant", "Yes! "), (9, 0, "user", "not asked for"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS cost", "2 AS place")
    chats = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (5,), (None,)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in repair_report(turns, chats).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.", "assistant:Hello.")),
        2: (2, 0, 1, 1, 1, 4, "KDK", digest("user:One?", "assistant:cut off")),
        3: (0, 0, 0, 0, 1, 2, "KR", digest("user:Same role.", "assistant:Again.")),
        4: (0, 2, 0, 0, 1, 6, "DD", digest()),
        5: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Yes! ")),
    }
    assert repair_report(turns.limit(0), chats.limit(0)).count() == 0
