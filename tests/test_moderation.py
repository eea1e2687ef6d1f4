"""Precedents of reposted texts against brute force, and the decision that holds."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tocsin.operators.decisions import precedents, standing_decisions

START = datetime(2024, 5, 1)


def test_precedents_match_brute_force(spark):
    """One key is shared by half of all posts; times and comments tie."""
    rng = random.Random(11)
    posts = [(i, rng.choice("aaaabcde"), START + timedelta(minutes=30 * rng.randrange(400)) if rng.random() > 0.05 else None) for i in range(300)]
    made = []
    for n in range(200):
        i, key, _ = rng.choice(posts[:60] if n % 2 else posts)
        made.append((n, i, rng.choice(["removed", "kept"]), START + timedelta(minutes=30 * rng.randrange(400)), key))
    want = {}
    for i, key, at in posts:
        earlier = [(d[3], d[0]) for d in made if d[4] == key and d[1] != i and at and d[3] < at]
        if earlier:
            want[i] = max(earlier)[1]
    posts = spark.createDataFrame(posts, "comment_id long, key string, posted_at timestamp")
    decisions = spark.createDataFrame(made, "decision_id long, comment_id long, decision string, decided_at timestamp, key string")
    for hours in (1, 5, 10_000):
        got = precedents(posts, decisions, hours).collect()
        assert {r.comment_id: r.precedent.decision_id for r in got} == want and len(got) == len(want)


def test_latest_decision_holds(spark):
    day = timedelta(days=1)
    rows = [(1, 7, "removed", START), (2, 7, "kept", START + day), (3, 7, "removed", START + day), (4, 8, "kept", START)]
    made = spark.createDataFrame(rows, "decision_id long, comment_id long, decision string, decided_at timestamp")
    got = {r.comment_id: (r.decision, r.first_removed) for r in standing_decisions(made).collect()}
    assert got == {7: ("removed", START), 8: ("kept", None)}
