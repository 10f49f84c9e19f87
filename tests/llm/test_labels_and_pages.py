"""Quality votes, personal data, benchmark overlap, pages, shards and scores on small rows made up for the test."""

from __future__ import annotations

import itertools
import math
import random
import time
from collections import Counter

import numpy as np

from sheetlens.llm.benchmark_overlap import align, find_items
from sheetlens.llm.curve_shards import along_curve, deal_rows, hilbert_index
from sheetlens.llm.language_model import score_texts
from sheetlens.llm.page_text import extract_text, main_text
from sheetlens.llm.personal_data import find_spans
from sheetlens.llm.quality_votes import judge

PROSE = " ".join(f"{a}{b}" for a in ("river", "stone", "garden", "window", "letter") for b in ("ing", "ed", "s", "er", "ly", "ful"))


def test_quality_keeps_prose_and_rejects_junk(spark):
    good, symbols = [PROSE, PROSE + " again"], " ".join(w + "###" for w in PROSE.split())
    rows = [(t, "q") for t in [*good, symbols, PROSE.upper(), "stutter " * 40, "short", "", None]]
    found = judge(spark.createDataFrame(rows, "text string, kept string")).collect()
    assert {r.text for r in found if r.quality.kept} == set(good) and len(found) == len(rows)
    assert all(r.kept == "q" for r in found)


def test_personal_data_of_all_kinds(spark):
    # Addresses, numbers and keys are invented.
    text = "é ann@mail.example.com 10.0.0.1 999.1.1.1 card 4111 1111 1111 1111 or +1 (555) 555-0100 token = \"9f86d081884c7d659a2feaa0c55ad015\""
    rows = find_spans(spark.createDataFrame([(text,), (None,), ("plain words only",)], "text string")).collect()
    assert [(s.kind, text[s.start : s.stop]) for s in rows[0].found] == [
        ("email", "ann@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100"),
        ("secret", "9f86d081884c7d659a2feaa0c55ad015"),
    ]
    assert rows[1].found == rows[2].found == []


def test_short_and_spaced_personal_data_and_names(spark):
    # Numbers, passwords and persons are invented.
    cases = [
        ("ssn: 123-45-6789", ["123-45-6789"]), ("password: hunter2x", ["hunter2x"]), ('password = "two wet 7 cats"', ["two wet 7 cats"]),
        ("IBAN DE89 3704 0044 0532 0130 00 BIC", ["DE89 3704 0044 0532 0130 00"]), ("we met Anna Keller today", ["Anna Keller"]),
        ("Then Peter O'Neill left", ["Peter O'Neill"]), ("ask Mrs Brown or Dr. Lopez", ["Brown", "Lopez"]),
        ("the password reset page", []), ("at Victoria Station Road", []), ("a token was lost", []),
    ]
    rows = find_spans(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "id int, text string")).collect()
    assert {r.text: [r.text[s.start : s.stop] for s in r.found] for r in rows} == dict(cases)


def test_edited_items_are_found_and_others_are_not(spark):
    words = PROSE.split()
    edited = " ".join(w for i, w in enumerate(words) if i not in (7, 19)).replace("windows", "pane")
    other = " ".join(random.Random(1).sample(words, len(words)))
    docs = spark.createDataFrame([(1, f"before {edited} after"), (2, other), (3, None), (4, PROSE.upper())], "id long, text string")
    items = spark.createDataFrame([("x", PROSE), ("y", None), (None, PROSE)], "item string, text string")
    found = {r.id: [x.item for x in r.leaks] for r in find_items(docs, items, "item").collect()}
    assert found == {1: ["x"], 2: [], 3: [], 4: ["x"]}
    assert align(np.array([1, 2, 3]), np.array([9, 1, 2, 8, 3])) == (5, 5)


def test_article_without_its_surroundings(spark):
    page = """<html><head><title>t</title><script>var a="<p>no</p>"</script></head><body><header>Site</header>
    <nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies, always.</div>
    <article><h1>Head &amp; line</h1><p>One <b>bold</b>
    word.<p>Two.</article><section class="comments"><p>Nice, said a reader.</p></section><footer>&copy;</footer>"""
    want = "Head & line One bold word. Two."
    assert main_text(page) == want
    rows = extract_text(spark.createDataFrame([(1, page), (2, None), (3, "<p")], "id long, html string")).collect()
    assert [r.text for r in rows] == [want, "", ""]


def test_ratios_decide_with_and_without_article_elements():
    body = "".join(f"<p>{PROSE}, part {i}. It goes on, and on.</p>" for i in range(3))
    want = " ".join(f"{PROSE}, part {i}. It goes on, and on." for i in range(3))
    links = "<ul>" + "".join(f'<li><a href="/{i}">Another page {i}</a></li>' for i in range(9)) + "</ul>"
    teaser = '<article><h3><a href="/n">Next story</a></h3><p>Read it soon</p></article>'
    assert main_text(f"<body><div>{body}</div>{teaser}{teaser}</body>") == want
    assert main_text(f"<body><main><h1><a href='/'>Title</a></h1>{body}{links}</main></body>") == f"Title {want}"
    assert main_text(f"<body><div>{body}</div><div>{links}</div></body>") == want


def test_a_page_inside_one_form_keeps_its_text():
    body = "".join(f"<p>{PROSE}, part {i}. It goes on, and on.</p>" for i in range(2))
    want = " ".join(f"{PROSE}, part {i}. It goes on, and on." for i in range(2))
    controls = "<div>Your name: <input name='n'> <label>Town</label><select><option>Ulm</select><button>Send</button></div>"
    assert main_text(f"<body><form action='/'><input type='hidden'><div>{body}</div>{controls}</form></body>") == want


def test_marks_lower_a_part_but_do_not_remove_the_only_text():
    body = "".join(f"<p>{PROSE}, part {i}. It goes on, and on.</p>" for i in range(3))
    want = " ".join(f"{PROSE}, part {i}. It goes on, and on." for i in range(3))
    aside = f"<div class='sidebar'><p>{PROSE}. See also, perhaps, this.</p></div>"
    for name in ("no-sidebar", "has-sidebar", "content-sidebar-wrap", "search-results", "social-science"):
        assert main_text(f"<body><div class='{name}'><div>{body}</div>{aside}</div></body>") == want
    entry = f"<article><div class='entry-header'><h1>Headline</h1></div>{body}<div class='comments'><p>{PROSE}, I say. Yes, yes.</p></div></article>"
    assert main_text(f"<body><header><h1>Site</h1></header>{entry}</body>") == f"Headline {want}"


def test_unclosed_tags_take_linear_time():
    began = time.process_time()
    assert main_text("<div>" * 50_000 + f"{PROSE}." + "</p>" * 50_000 + "<p>" * 50_000) == f"{PROSE}."
    assert time.process_time() - began < 10


def test_curve_visits_neighbours_and_shards_are_even(spark):
    cells = np.array(list(itertools.product(range(4), repeat=3)))
    order = cells[np.argsort(hilbert_index(cells, 2))]
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()
    rows = spark.createDataFrame([(i, i % 3, None) for i in range(50)], "id long, a int, b int")
    dealt = deal_rows(along_curve(rows, ["a", "b"]), ["curve", "id"], 7).collect()
    sizes = Counter(r.shard for r in dealt)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) == 1
    assert {(r.shard, r.slot) for r in dealt} == {(s, k) for s, n in sizes.items() for k in range(n)}


def test_base_score_is_exact_and_the_model_beats_it_on_known_phrases(spark, tmp_path):
    draw = random.Random(4)
    phrases = [" ".join(f"p{k}w{i}" for i in range(10)) for k in range(30)]
    texts = [" ".join(draw.choices(phrases, k=20)) for _ in range(60)] + ["", None]
    rows = [(i, i % 5 != 1, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "id long, train boolean, text string").write.parquet(str(tmp_path / "d"))
    found = {r.id: r for r in score_texts(spark.read.parquet(str(tmp_path / "d")), "train").collect()}
    tokens = [(t or "").lower().split() + ["\n"] for t in texts]
    counts = Counter(w for (i, train, _), own in zip(rows, tokens) if train for w in own)
    total, kinds = sum(counts.values()), len(counts)
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9) and found[i].n_tokens == len(own)
    assert sum(r.score - r.base_score for r in found.values() if not r.train) > 0


def test_rare_pairs_count_in_a_large_corpus(spark, tmp_path):
    phrases = [" ".join(f"p{k}w{i}" for i in range(10)) for k in range(40)]
    rows = [(100 + i, i < 80, phrases[i % 40]) for i in range(81)]  # each twice, and one more to score
    filler = spark.range(33).selectExpr("id", "true AS train", f"repeat('x ', {2**20}) AS text")
    filler.union(spark.createDataFrame(rows, "id long, train boolean, text string")).write.parquet(str(tmp_path / "d"))
    found = score_texts(spark.read.parquet(str(tmp_path / "d")), "train").where("NOT train").first()
    assert found.train_tokens > 2**25 and found.score - found.base_score > 10


def test_probabilities_of_all_texts_sum_to_one(spark, tmp_path):
    draw = random.Random(7)
    words = ["a", "b", "c", "d", "new"]  # the last is in no training text
    texts = [" ".join(draw.choices(words[:4], [8, 4, 2, 1], k=draw.randint(0, 12))) for _ in range(60)]
    asked = [[], *([w] for w in words), *(list(pair) for pair in itertools.product(words, repeat=2))]
    rows = [(i, True, t) for i, t in enumerate(texts)] + [(1000 + i, False, " ".join(t)) for i, t in enumerate(asked)]
    spark.createDataFrame(rows, "id long, train boolean, text string").write.parquet(str(tmp_path / "d"))
    found = {r.id - 1000: 10**r.score for r in score_texts(spark.read.parquet(str(tmp_path / "d")), "train").where("NOT train").collect()}
    single = np.array([found[1 + i] for i in range(5)])
    step = np.array([found[6 + i] for i in range(25)]).reshape(5, 5) / single[:, None]
    # texts of every length: one word, then any number of further steps
    total = found[0] + single @ np.linalg.inv(np.eye(5) - step) @ np.ones(5)
    assert abs(total - 1) < 0.001


def test_equal_files_keep_exact_base_scores(spark, tmp_path):
    spark.createDataFrame([(1, True, "b a a c"), (2, True, "c a")], "id long, train boolean, text string").coalesce(1).write.parquet(str(tmp_path / "d"))
    once = spark.read.parquet(str(tmp_path / "d"))
    once.union(once).write.parquet(str(tmp_path / "twice"))
    counts = {"a": 6, "b": 2, "c": 4, "\n": 4}
    for row in score_texts(spark.read.parquet(str(tmp_path / "twice")), "train").collect():
        own = ["b", "a", "a", "c", "\n"] if row.id == 1 else ["c", "a", "\n"]
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 0.5) / (16 + 2.5)) for w in own))
