"""Token ids and counts against the tokenizer libraries, on odd texts made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
import regex
from tokenizers import Tokenizer

from sheetlens.llm import byte_pairs, pieces, token_counts

TEXTS = [
    None, "", " ", "\n\n  x", "don't we'll 'tis 's's ''s", "naïve café 日本語 １２", "a" * 3000, "tab\tend 　", "<|endoftext|> twice <|endoftext|>",
    "same", "same", "trailing   ", "1234 !?! --", "\U0001f600\U0001f600",
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts") / "docs")
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)]
    spark.createDataFrame([*rows, rows[-1]], "id long, text string, note string").write.parquet(path)
    return spark.read.parquet(path)


def test_pretokens_are_the_matches_of_the_pattern():
    texts = [t or "" for t in TEXTS]
    counts, found = pieces.pretokens(pa.array(texts))
    cuts = np.split(np.array(found.to_pylist(), object), np.cumsum(counts)[:-1])
    assert [[w.decode() for w in own] for own in cuts] == [regex.findall(pieces.PRETOKEN_PATTERN, t) for t in texts]


def test_ids_match_the_library_and_decode_to_the_text(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    own = byte_pairs._encoding(open(ranks, "rb").read())
    rows = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = TEXTS[r.id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == own.encode_ordinary(text)
        assert (r.decoded.decode(), r.n_tokens, r.note) == (text, len(r.ids) // 4, "kept")
    assert byte_pairs.encode(docs.limit(0), ranks).count() == 0


def test_counts_match_the_library(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    for r in token_counts.count_tokens(docs, file).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False)), r.text
