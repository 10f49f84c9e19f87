"""Exact copies against a plain grouping, on rows made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from sheetlens.llm.exact_copies import find_copies, sha256

TEXTS = ["One text", "one TEXT", "Ünlike", "ünlike", "", None, "tail ", "tail", "x" * 50_000, "X" * 50_000, *["often seen"] * 40, "alone"]


def _lower(text: str | None) -> bytes:
    return b"".join(bytes([b + 32]) if 65 <= b <= 90 else bytes([b]) for b in (text or "").encode())


@pytest.mark.parametrize("digest", [sha256, lambda text: len(text).to_bytes(8, "big")], ids=["strong", "length only"])
def test_copies_equal_a_plain_grouping(spark, tmp_path, digest):
    rows = [(i, "clash", t) for i, t in enumerate(TEXTS)] + [(3, "a repeated row", "ünlike")]
    spark.createDataFrame(rows, "id long, digest string, text string").repartition(5).write.parquet(str(tmp_path / "d"))
    groups = defaultdict(list)
    for i, _, text in rows:
        groups[_lower(text)].append(i)
    want = sorted((i, digest(_lower(t)), max(groups[_lower(t)]), len(groups[_lower(t)])) for i, _, t in rows)
    found = find_copies(spark, str(tmp_path / "d"), "id", digest=digest, files_at_once=2)
    assert sorted((r.id, bytes(r.digest), r.keep_id, r.group_size) for r in found.collect()) == want
    assert hashlib.sha256(b"").digest() == sha256(_lower(None))


def test_an_empty_table_has_no_copies(spark, tmp_path):
    spark.createDataFrame([], "id long, text string").write.parquet(str(tmp_path / "d"))
    assert find_copies(spark, str(tmp_path / "d"), "id").collect() == []
