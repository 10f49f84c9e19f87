"""Personal data against plain patterns, long texts in linear time, and test items against alignment with every text."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from sheetlens.llm.benchmark_overlap import SIMILARITY, _seeds, align, find_items
from sheetlens.llm.personal_data import candidates, fixed_spans


def _plain_spans(text: str) -> set[tuple[int, int, str]]:
    """The four fixed kinds by their patterns alone."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    doubled = lambda d: sum(divmod(2 * int(d), 10))
    luhn = lambda n: sum(int(d) if i % 2 == 0 else doubled(d) for i, d in enumerate(reversed(n))) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    return {(*m.span(), kind) for kind, (pattern, holds) in rules.items() for m in re.finditer(pattern, text) if holds(m)}


def test_fixed_kinds_equal_their_patterns():
    draw = random.Random(3)
    # Numbers and addresses are put together at random.
    parts = ["a", "b.c", "@", "@x.org", ".", "1", "25", "255.", "0001.", "4111 1111 1111 1111", "-", " ", "+", "+49 ", "(0)", "30", "é", "_", "%"]
    for _ in range(4000):
        text = "".join(draw.choices(parts, k=draw.randrange(14)))
        assert set(fixed_spans(text)) == _plain_spans(text), text


@pytest.mark.parametrize(
    "text",
    ["1.2.3." + "9" * 5000, "7" * 1_000_000, "x" * 1_000_000 + " @", "a-" * 500_000, "ab_" * 300_000 + "!", "1." * 400_000, "a.b@" * 200_000, "Anna Keller, " * 50_000],
    ids=["long part", "digits", "letters", "dashes", "words", "dotted", "at signs", "names"],
)
def test_long_texts_take_linear_time(text):
    began = time.process_time()
    candidates(text, fixed_spans(text))
    assert time.process_time() - began < 10


def test_items_equal_alignment_with_every_text(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(60)]  # few words, so that runs repeat by chance
    items = [[draw.choice(words) for _ in range(draw.randrange(8, 30))] for _ in range(12)]
    docs = []
    for i in range(60):
        text = [draw.choice(words) for _ in range(40)]
        if i % 2:
            copy = [w for w in draw.choice(items) if draw.random() > 0.1]
            text[20:20] = [draw.choice(words) if draw.random() < 0.1 else w for w in copy]
        docs.append(text)
    number = {w: i for i, w in enumerate(words)}
    score = lambda item, text: align(np.array([number[w] for w in item]), np.array([number[w] for w in text]))[0] / (2 * len(item))
    want = {(d, i) for d, text in enumerate(docs) for i, item in enumerate(items) if score(item, text) >= SIMILARITY}
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], "id int, text string")
    tests = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item int, text string")
    found = {(r.id, x.item) for r in find_items(frame, tests, "item").collect() for x in r.leaks}
    assert found <= want and len(want - found) <= len(want) // 20  # scattered matches without three words in a row


def test_seeds_do_not_depend_on_the_size_of_the_corpus():
    draw = np.random.default_rng(1)
    items = [draw.integers(1, 500, 40).astype(np.uint64) for _ in range(20)]
    counts = {i: int(2_000_000 / i**1.1) for i in range(1, 450)}
    total = sum(counts.values())
    small, large = (_seeds(items, {w: n * k for w, n in counts.items()}, total * k) for k in (1, 1_000_000))
    assert small.equals(large) and small.groupby("item").size().min() > 30
