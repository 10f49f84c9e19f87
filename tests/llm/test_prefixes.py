"""The tree of shared beginnings against a plain computation, on conversations made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from sheetlens.llm.prefix_tree import shared_prefixes


@pytest.fixture
def many_ranges(spark):
    """Keeps small ranges apart, so that nodes lie in several of them."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    yield
    spark.conf.set(setting, before)


def _plain(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            below[tuple(turns[: d - 1])] |= {tuple(turns[:d])} if d else set()
        ends[tuple(turns)].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[b] for b in below[node]) or 1
        saved[node] = sum(saved[b] for b in below[node]) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    return sorted(
        (len(n), min(m), min(members[n[:-1]]) if n else -1, len(m), len(below[n]), leaves[n], saved[n], sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n, m in members.items()
    )


def test_nodes_over_many_ranges_equal_a_plain_computation(spark, many_ranges):
    draw = random.Random(5)
    turns = [("user", "héllo"), ("assistant", ""), ("user", "again"), ("", "")]
    talks = {c: [draw.choice(turns) for _ in range(draw.randrange(6))] for c in range(-20, 200)}
    talks |= {c: turns[:3] for c in range(200, 420)}  # half of all are the same
    talks[999] = [("user", "long")] * 300
    rows = [(c, i or None, r or None, t or None, "x") for c, own in talks.items() for i, (r, t) in enumerate(own)]
    frame = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "c long, at int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in talks], "c long")
    found = shared_prefixes(frame, "c", "at", conversations=ids).collect()
    nodes = [(r.depth, r.first_id, -1 if r.parent_id is None else r.parent_id, r.members, r.children, r.leaves, r.saved, r.ends_sha256) for r in found]
    assert sorted(nodes) == _plain(talks)


def test_no_conversations_have_no_nodes(spark):
    assert shared_prefixes(spark.createDataFrame([], "c long, at int, role string, text string"), "c", "at").collect() == []
