"""Near-duplicate classes and repeated line runs against brute force, on small texts made up for the test."""

from __future__ import annotations

import itertools
import random

import pytest

from sheetlens.llm.line_runs import delete_repeats
from sheetlens.llm.ngram_join import choose_bands, similar_documents


def _grams(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_and_classes_match_brute_force(spark):
    draw = random.Random(3)
    texts = [None, "", "two words", "two words"]
    for _ in range(12):
        words = [f"w{draw.randrange(900)}" for _ in range(120)]
        for _ in range(draw.randrange(1, 6)):
            changed = list(words)
            for _ in range(draw.randrange(4)):
                changed[draw.randrange(120)] = "new"
            texts.append(" ".join(changed))
    links = {i: set() for i in range(len(texts))}
    for (a, x), (b, y) in itertools.combinations([(i, _grams(t or "")) for i, t in enumerate(texts)], 2):
        if x and y and len(x & y) >= 0.8 * len(x | y):
            links[a].add(b)
            links[b].add(a)
    docs = spark.createDataFrame([*enumerate(texts)], "id long, text string")
    found = {r.id: r for r in similar_documents(docs, "id").collect()}
    assert {i: r.links for i, r in found.items()} == {i: len(x) for i, x in links.items()}
    assert all(found[a].class_id == found[b].class_id <= a for a, own in links.items() for b in own)
    assert found[0].class_id == 0 and found[1].class_id == 1
    assert similar_documents(docs.limit(0), "id").count() == 0


def test_bands_reach_the_recall():
    assert 1 - (1 - 0.8**6) ** choose_bands(0.8, 0.999, 6) >= 0.999


@pytest.mark.parametrize("least", [1, 6])
def test_deleted_lines_match_brute_force(spark, least):
    draw = random.Random(least)
    texts = ["\n".join(draw.choice(["a b c", "d e", "f", "", "g h i j k l m"]) for _ in range(draw.randrange(9))) for _ in range(25)]
    want, seen = [], set()
    for text in texts:
        lines, gone = text.split("\n"), set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:stop])
                if sum(len(line.split()) for line in run) >= least:
                    if run in seen:
                        gone.update(range(start, stop))
                    seen.add(run)
        want.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(99, None, 0)], "id long, text string, line int")
    found = {r.id: r for r in delete_repeats(docs, "id", least=least).collect()}
    assert [found[i].text for i in range(len(texts))] == want
    assert found[99].text is None and found[3].line == 3


def test_thousands_of_blank_lines_before_a_copied_passage(spark):
    passage = "\n" * 5000 + " ".join(f"word{i}" for i in range(60))
    rows = [(1, passage), (2, f"first\n{passage}\nown"), (3, passage + "\n\nlast")]
    found = {r.id: (r.text, r.deleted_lines) for r in delete_repeats(spark.createDataFrame(rows, "id long, text string"), "id").collect()}
    assert found == {1: (passage, 0), 2: ("first\nown", 5001), 3: ("\nlast", 5001)}
