"""Counts tokens with a compiled transducer instead of a tokenizer run.

The vocabulary of a byte-level BPE tokenizer becomes a deterministic machine over bytes:
each transition says by how much the number of tokens changes when the byte is added.
Its states are built when first met and stay for the life of the worker.
Every pre-token takes the machine back to its start state, so pre-tokens are the chunks
of a text: the state map of a chunk is one number, all distinct chunks advance side by
side, and a prefix sum over a text's chunks composes their maps.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.llm.blocks import slices
from sheetlens.llm.pieces import PRETOKEN_PATTERN, pretokens, text_column, utf8_bytes

#: A machine with more states than this starts anew with the next batch of texts.
MOST_STATES = 600_000
#: Nodes with at most this many tokens below them are told apart by which of those tokens can follow.
FEW_TOKENS = 6


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary: printable ones for themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class CountingMachine:
    """States are what may still matter of a prefix: its last token, and the starts of tokens that could yet grow.

    A start is (node in the tree of tokens, last token before it, tokens before it relative to now).
    Two adjacent tokens are part of an encoding only if encoding both together gives them back,
    and exactly one last token fits each prefix, so the machine is deterministic.
    """

    def __init__(self, model: dict):
        letters = _byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ranks = {bytes([b]): b for b in range(256)}
        for a, b in pairs:
            ranks.setdefault(as_bytes(a + b), len(ranks))
        self.encode = tiktoken.Encoding(
            "merges", pat_str=PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )._encode_single_piece
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.child: list[dict[int, int]] = [{}]
        self.token_at: dict[int, int] = {}
        self.below: list[list[int]] = [[]]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                if len(self.below[node]) <= FEW_TOKENS:
                    self.below[node].append(rank)
                if byte not in self.child[node]:
                    self.child[node][byte] = len(self.child)
                    self.child.append({})
                    self.below.append([])
                node = self.child[node][byte]
            self.token_at[node] = rank
        self.fits: dict[tuple[int, int], bool] = {}
        self.forget()

    def forget(self) -> None:
        """Drops all states but the first."""
        self.states = {((0, -1, 0),): 0}
        self.starts = [((0, -1, 0),)]
        self.moves: dict[int, int] = {}
        self.fits.clear()

    def _follows(self, last: int, token: int) -> bool:
        if last < 0:
            return True
        known = self.fits.get((last, token))
        if known is None:
            known = self.encode(self.tokens[last] + self.tokens[token]) == [last, token]
            self.fits[last, token] = known
        return known

    def _waiting(self, node: int, last: int, count: int) -> tuple | None:
        """A start in its shortest form; None if no longer token can come of it."""
        below = self.below[node]
        if last < 0 or len(below) > FEW_TOKENS:
            return node, last, count
        able = [token for token in below if self._follows(last, token)]
        if not able:
            return None
        # any last token that lets the same tokens follow will do; the set names it
        return node, -2 - sum(1 << below.index(token) for token in able), count

    def _fit(self, node: int, last: int, above: int) -> bool:
        token = self.token_at[node]
        if last < -1:
            return bool((-2 - last) >> self.below[above].index(token) & 1)
        return self._follows(last, token)

    def move(self, key: int) -> int:
        """The move of state ``key // 256`` on byte ``key % 256``: next state * 256 + added tokens + 128."""
        state, byte = divmod(key, 256)
        grown, token, added = [], -1, 0
        for node, last, count in self.starts[state]:
            below = self.child[node].get(byte)
            if below is None:
                continue
            if below in self.token_at and self._fit(below, last, node):
                token, added = self.token_at[below], count + 1
            if self.child[below]:
                grown.append((below, last, count, node))
        starts = []
        for node, last, count, above in grown:
            if last < -1:  # a set of tokens below the node above: keep those below this node
                able = [t for i, t in enumerate(self.below[above]) if (-2 - last) >> i & 1 and t in self.below[node]]
                able = [t for t in able if t != self.token_at.get(node)]
                if able:
                    starts.append((node, -2 - sum(1 << self.below[node].index(t) for t in able), count - added))
            elif (start := self._waiting(node, last, count - added)) is not None:
                starts.append(start)
        starts = (*starts, (0, token, 0))
        to = self.states.setdefault(starts, len(self.starts))
        if to == len(self.starts):
            self.starts.append(starts)
        self.moves[key] = found = to * 256 + added + 128
        return found

    def count(self, pieces: pa.Array) -> np.ndarray:
        """The number of tokens of each piece; all pieces advance by one byte at a time."""
        if len(self.starts) > MOST_STATES:
            self.forget()
        raw, bounds = utf8_bytes(pieces)
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        begins, left = bounds[:-1][order], lengths[order]
        state, counts = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        get, make = self.moves.get, self.move
        for at in range(int(left[0]) if len(left) else 0):
            n = int(np.searchsorted(-left, -at, side="left"))
            keys, where = np.unique(state[:n] * 256 + raw[begins[:n] + at], return_inverse=True)
            moves = np.array([get(k) or make(k) for k in keys.tolist()], np.int64)[where]
            state[:n] = moves >> 8
            counts[:n] += (moves & 255) - 128
        out = np.empty_like(counts)
        out[order] = counts
        return out


@lru_cache(maxsize=1)
def _machine(settings: bytes) -> tuple[CountingMachine, str]:
    parsed = json.loads(settings)
    added = sorted((t["content"] for t in parsed["added_tokens"]), key=len, reverse=True)
    escape = lambda text: "".join(f"\\x{{{ord(c):x}}}" for c in text)
    return CountingMachine(parsed["model"]), "|".join(map(escape, added))


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of each whole text as column ``into``.

    ``tokenizer_file`` is the JSON of a byte-level BPE tokenizer that splits by PRETOKEN_PATTERN.
    Its added tokens count as one token wherever they stand in a text.  Null and empty texts
    have 0 tokens.  Repeated rows each keep their row.  No row leaves its partition.
    """
    settings = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, added = _machine(settings.value)
        for batch in slices(batches, text):
            texts = text_column(batch, text)
            parts = pc.split_pattern_regex(texts, added) if added else None
            several = pc.list_value_length(parts).to_numpy() if added else np.ones(len(texts), np.int64)
            counts, found = pretokens(parts.flatten() if added else texts)
            coded = found.dictionary_encode()
            each = machine.count(coded.dictionary)[coded.indices.to_numpy()] if len(found) else np.zeros(0, np.int64)
            sums = np.concatenate([[0], np.cumsum(each)])[np.concatenate([[0], np.cumsum(counts)])]
            totals = np.diff(sums[np.concatenate([[0], np.cumsum(several)])]) + several - 1
            yield batch.append_column(into, pa.array(totals, pa.int64()))

    return docs.mapInArrow(run, f"{docs.schema.simpleString()[7:-1]},{into}:bigint")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it has more than ``limit`` tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
