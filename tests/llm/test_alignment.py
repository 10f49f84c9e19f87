"""Token alignment against a plain computation by the tokenizers' own libraries."""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sheetlens.llm.token_alignment import align_tokens, overlap_groups

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = (f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model")
#: Made up for the test, with blanks, marks and characters that the vocabularies treat in their own ways.
TEXTS = [
    "The cat sat on the mat.", "the  cat   sat", "", None, " ", "   ", "\n\n a\tb \r\n", "naïve café 東京 🙂🙂", "a▁b", "<|endoftext|> <s> </s> <unk>",
    "x" * 3000, "don't we'll 12345 ... !!", "The cat sat on the mat.", "é́  z​", "trailing ", "<0x41>", "\x00\x01", "ﬁ ½ Å",
]


def _plain(texts: list[str | None]) -> list[tuple]:
    a_side, b_side = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_side.encode_special_tokens = True
    rows, links = [], Counter()
    for text in texts:
        want = (" " + (text or "")).encode()
        encoded = a_side.encode(" " + (text or ""), add_special_tokens=False)
        # tokens are spelled with one character for each byte
        a = list(zip(encoded.ids, np.cumsum([len(a_side.id_to_token(i)) for i in encoded.ids]).tolist()))
        b_ids = b_side.encode(text or "")
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        b = list(zip(b_ids, np.cumsum([len(x) for x in b_bytes]).tolist()))
        if not text or b"".join(b_bytes) != want:
            rows.append(([], [], ""))
            continue
        both = sorted({e for _, e in a} & {e for _, e in b})
        groups = defaultdict(lambda: ([], []))
        for side, tokens in enumerate((a, b)):
            for i, end in tokens:
                groups[both[bisect_left(both, end)]][side].append(i)
        own = [(x[-1], y[-1]) for _, (x, y) in sorted(groups.items())]
        links.update(own)
        rows.append((a, b, ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for _, (x, y) in sorted(groups.items())), own))
    most = defaultdict(int)
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    out = []
    for a, b, groups, *own in rows:
        own = own[0] if own else []
        out.append((len(a), len(b), len(own), len(own), sum(links[p] == most[p[1]] for p in own), sum(links[p] for p in own), groups))
    return out


def test_alignment_equals_a_plain_computation(spark):
    rows = [(i, "kept", t) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "id int, n_a string, text string").repartition(3, "id")
    found = align_tokens(docs, *FILES).orderBy("id").collect()
    assert [tuple(r.alignment) for r in found] == _plain(TEXTS)
    assert {r.n_a for r in found} == {"kept"}


def test_an_empty_table_has_an_empty_alignment(spark):
    assert align_tokens(spark.createDataFrame([], "id int, text string"), *FILES).collect() == []


def test_intervals_that_only_touch_are_apart():
    starts, ends = np.array([5, 0, 2, 7, 0]), np.array([7, 3, 5, 9, 2])
    assert overlap_groups(starts, ends).tolist() == [1, 0, 0, 2, 0]
    assert overlap_groups(starts[:0], ends[:0]).tolist() == []
