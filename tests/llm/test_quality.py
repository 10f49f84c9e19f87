"""Quality measures against a plain count, and votes against a filter that wants every rule to pass."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sheetlens.llm.quality_votes import RULES, judge, measure

BLANK = " \t\n\x0b\x0c\r"


def _words(text: str) -> list[str]:
    for c in BLANK:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def _plain(text: str) -> tuple[int, ...]:
    words = _words(text)
    lines = [x for x in text.split("\n") if _words(x)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) for k in range(8) if windows[tuple(words[i : i + 8])] > 1}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside), len(set(words))


def test_measures_equal_a_plain_count(spark):
    draw = random.Random(2)
    parts = ["a", "bb", "é#", "$", "|", "\n", "\n\n", " ", "\t", "the same words come again and again here", "x\u00a0y", "\x1c"]
    texts = ["", None, *("".join(p + draw.choice(["", " "]) for p in draw.choices(parts, k=draw.randrange(30))) for _ in range(300))]
    found = measure(spark.createDataFrame([(t,) for t in texts], "text string"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct")
    assert {(r.text, *(r[n] for n in names)) for r in found.collect()} == {(t, *_plain(t or "")) for t in texts}


@pytest.fixture
def texts() -> dict[str, list[str]]:
    """Texts made up for the test: sound ones, some full of years or cut off at the end, and junk of two kinds."""
    draw = random.Random(7)
    words = [a + b for a in ("riv", "ston", "gard", "wind", "lett", "mead") for b in ("er", "es", "en", "ow", "ing", "ly", "al")]
    sentence = lambda: " ".join(draw.sample(words, 9)).capitalize() + "."
    prose = lambda: " ".join(sentence() for _ in range(8))
    return {
        "sound": [prose() for _ in range(200)],
        "years": [" ".join(f"In {draw.randrange(1000, 2000)} {sentence()}" for _ in range(8)) for _ in range(12)],
        "symbols": [" ".join(w + draw.choice("#$*") * 3 for w in _words(prose())) for _ in range(30)],
        "stutter": [" ".join(f"{w} {w} {w}" for w in draw.sample(words, 30)) for _ in range(30)],
    }


def test_one_bad_vote_does_not_reject_sound_texts(spark, texts):
    rows = [(kind, t) for kind, own in texts.items() for t in own]
    bad = " OR ".join(f"({rule})" for rule, _ in RULES.values())
    found = judge(spark.createDataFrame(rows, "kind string, text string")).select("kind", "quality.*").selectExpr("kind", "kept", f"{bad} AS any_bad").collect()
    kept = Counter(r.kind for r in found if r.kept)
    assert kept == {"sound": 200, "years": 12}
    assert all(r.any_bad for r in found if r.kind == "years")
