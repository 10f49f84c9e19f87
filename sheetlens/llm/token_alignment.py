"""Aligns the tokens of two tokenizers and counts which tokens stand for each other in a corpus.

Both tokenizers cut the same bytes.  All tokens of a block of documents are sorted by their
start; where a token starts at or beyond the furthest end so far, every earlier token of both
sides has ended, and a new group begins.  The last tokens of a group end together: they are
linked, and how often a pair is linked in the whole corpus says which token of one vocabulary
is the usual counterpart of one in the other, as needed for moving scores or embeddings over.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.llm.blocks import pack, slices, unpack
from sheetlens.llm.pieces import pretokens, text_column, utf8_bytes
from sheetlens.session import scratch_path

#: Bytes of text that share one table of linked pairs.
BLOCK_BYTES = 3 << 20
#: A task forgets the ids of earlier pieces after so many.
MOST_KNOWN = 100_000
SPACE_MARK = "▁"

Encoder = Callable[[list[bytes]], list[list[int]]]


def overlap_groups(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each interval: intervals that overlap, directly or through others, share one.

    Groups count from 0 in the order of their place.  Intervals that only touch are apart.
    """
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(starts), np.int64)
    if len(starts):
        groups[order[1:]] = np.cumsum(starts[order][1:] >= reach[:-1])
    return groups


def spaced_pieces(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each run of spaces with what follows it up to the next space; every text begins with a space.

    No piece of the vocabulary has a space after another character, so none lies across these borders.
    """
    raw, bounds = utf8_bytes(texts)
    begins = raw == 32
    begins[1:] &= raw[:-1] != 32
    begins[bounds[:-1]] = True
    starts = np.flatnonzero(begins)
    offsets = pa.py_buffer(np.append(starts, len(raw)).astype(np.int32))
    pieces = pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(np.ascontiguousarray(raw))])
    return np.diff(np.searchsorted(starts, bounds)), pieces


@lru_cache(maxsize=2)
def _byte_level(content: bytes) -> tuple[Encoder, list[bytes]]:
    """Encodes pre-tokens with a byte-level vocabulary; and the bytes of its tokens."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    # the byte-level alphabet: printable bytes stand for themselves, the others follow from 256 on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    vocabulary = tokenizer.get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()

    def encode(pieces: list[bytes]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch([p.decode() for p in pieces], add_special_tokens=False)]

    return encode, tokens


@lru_cache(maxsize=2)
def _spaced(content: bytes) -> tuple[Encoder, list[bytes]]:
    """Encodes the pieces of ``spaced_pieces``, whose first space the library adds itself; and the bytes of its tokens."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)
    size = model.get_piece_size()
    tokens = [
        bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE_MARK, " ").encode()
        for i, p in enumerate(map(model.id_to_piece, range(size)))
    ]
    alone = [model.piece_to_id(SPACE_MARK)]  # an empty text gets no space from the library

    def encode(pieces: list[bytes]) -> list[list[int]]:
        found = model.encode([p[1:].decode() for p in pieces], num_threads=1)
        return [ids if len(p) > 1 else alone for p, ids in zip(pieces, found)]

    return encode, tokens


class _Side:
    """One tokenizer within a task: encodes each distinct piece once."""

    def __init__(self, split: Callable, encode: Encoder, tokens: list[bytes]):
        self.split, self.encode, self.tokens = split, encode, tokens
        self.sizes = np.fromiter(map(len, tokens), np.int64)
        self.known: dict[bytes, list[int] | None] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in order, how many each text has, and which texts the tokens give back exactly."""
        counts, found = self.split(texts)
        coded = found.dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False)
        pieces = coded.dictionary.to_pylist()
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
        new = [p for p in pieces if p not in self.known]
        for piece, ids in zip(new, self.encode(new)):
            self.known[piece] = ids if b"".join(map(self.tokens.__getitem__, ids)) == piece else None
        ids = [self.known[p] for p in pieces]
        wrong = np.fromiter((i is None for i in ids), bool, len(ids))
        sizes = np.fromiter((len(i or ()) for i in ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(i or () for i in ids), np.int64, int(sizes.sum()))
        each = sizes[codes]
        shift = (np.cumsum(sizes) - sizes)[codes] - np.cumsum(each) + each
        ends = np.concatenate([[0], np.cumsum(counts)])
        total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
        return flat[np.repeat(shift, each) + np.arange(each.sum())], total(each), total(wrong[codes]) == 0


@lru_cache(maxsize=1)
def _numbers(most: int) -> pa.Array:
    """Each number followed by ',', '|' and ';', at three times the number and on."""
    return pa.array([f"{i}{mark}" for i in range(most) for mark in ",|;"], pa.binary())


def _written(ids_a: np.ndarray, ids_b: np.ndarray, groups_a: np.ndarray, groups_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, most: int) -> tuple[memoryview, np.ndarray]:
    """All groups as text, a1,a2|b1;a3|b2;..., and where each group ends in it."""
    codes = np.empty(len(ids_a) + len(ids_b), np.int64)
    codes[np.arange(len(ids_a)) + np.searchsorted(groups_b, groups_a)] = 3 * ids_a + last_a
    at_b = np.arange(len(ids_b)) + np.searchsorted(groups_a, groups_b, side="right")
    codes[at_b] = 3 * ids_b + 2 * last_b
    text, offsets = utf8_bytes(_numbers(most).take(pa.array(codes)))
    return memoryview(np.ascontiguousarray(text)), offsets[at_b[last_b] + 1]


def _aligned(texts: pa.Array, a: _Side, b: _Side, digest: bool) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
    """Counts, groups and links of each text; the distinct linked pairs and how often each occurs."""
    filled = pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0
    spaced = pc.binary_join_element_wise(" ", texts, "")
    (ids_a, n_a, right_a), (ids_b, n_b, right_b) = a(spaced), b(spaced)
    used = filled & right_a & right_b
    ids_a, ids_b = ids_a[np.repeat(used, n_a)], ids_b[np.repeat(used, n_b)]
    n_a, n_b = n_a * used, n_b * used
    ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
    groups = overlap_groups(
        np.concatenate([ends_a - a.sizes[ids_a], ends_b - b.sizes[ids_b]]), np.concatenate([ends_a, ends_b])
    )
    groups_a, groups_b = groups[: len(ids_a)], groups[len(ids_a) :]
    last_a, last_b = (np.diff(g, append=-1) != 0 for g in (groups_a, groups_b))
    text, ends = _written(ids_a, ids_b, groups_a, groups_b, last_a, last_b, max(len(a.tokens), len(b.tokens)))
    bounds = np.concatenate([[0], np.cumsum(np.diff(np.concatenate([[0], np.cumsum(last_b)])[np.concatenate([[0], np.cumsum(n_b)])]))])
    ends = np.concatenate([[0], ends])[bounds]
    own = [bytes(text[x : max(x, y - 1)]) for x, y in zip(ends, ends[1:])]
    pairs, codes, uses = np.unique(ids_a[last_a] << 32 | ids_b[last_b], return_inverse=True, return_counts=True)
    order = np.argsort(-uses, kind="stable")  # frequent pairs get low codes, which pack well
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    codes = place[codes]
    columns = {
        "n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()), "n_groups": pa.array(np.diff(bounds), pa.int64()),
        "groups": pa.array([(sha256(g).hexdigest() if g else "") if digest else g.decode() for g in own], pa.string()),
        "links": pa.array([pack(codes[x:y]) for x, y in zip(bounds, bounds[1:])], pa.binary()),
    }
    return columns, pairs[order], uses[order]


def _counted(texts: pa.Table, pairs: pa.Table, names: list[str]) -> pa.Table:
    """Sums up for each document of a block what the corpus knows about its links."""
    size = len(pairs)
    counts, best = np.zeros(size, np.int64), np.zeros(size, bool)
    counts[pairs["place"].to_numpy()] = pairs["n"].to_numpy()
    best[pairs["place"].to_numpy()] = pairs["best"].to_numpy()
    codes = [unpack(x) for x in texts["links"].to_pylist()]
    out = texts.select(names)
    for name, values in (("n_links", map(len, codes)), ("n_best", (best[c].sum() for c in codes)), ("count_sum", (counts[c].sum() for c in codes))):
        out = out.append_column(name, pa.array([int(v) for v in values], pa.int64()))
    return out


def align_tokens(
    docs: DataFrame, byte_level: str, spaced: str, text: str = "text", into: str = "alignment", digest: bool = False
) -> DataFrame:
    """Replaces every text by the alignment of its tokens by two vocabularies, as struct ``into``.

    ``byte_level`` is a file of the tokenizers library with a byte-level vocabulary (side a), which
    gets the text after a space; ``spaced`` is a sentencepiece model that adds the space itself (side
    b).  The struct has ``n_a`` and ``n_b`` tokens, ``n_groups``, ``groups`` (as a1,a2|b1;a3|b2,b3 in
    ids; its SHA-256 with ``digest``), ``n_links`` pairs that end together, ``n_best`` (links whose pair
    is the corpus's most frequent one for its b token, ties included) and ``count_sum`` (how often
    the corpus has each link's pair, summed up).

    Null and empty texts, and those that a vocabulary doesn't give back byte for byte, have
    zeros and an empty text.  Every row stays, repeated rows too, and other columns may have any names.
    """
    spark = docs.sparkSession
    names = [f"c{i}" for i, c in enumerate(docs.columns) if c != text]
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns)))).withColumnRenamed(f"c{docs.columns.index(text)}", "text")
    models = spark.sparkContext.broadcast([Path(p).read_bytes() for p in (byte_level, spaced)])
    found = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "groups": "string"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = _Side(pretokens, *_byte_level(models.value[0]))
        b = _Side(spaced_pieces, *_spaced(models.value[1]))
        for number, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
            columns, pairs, uses = _aligned(text_column(batch, "text"), a, b, digest)
            batch = batch.drop_columns(["text"])
            for name, column in columns.items():
                batch = batch.append_column(name, column)
            block = (TaskContext.get().partitionId() << 32) + number
            batch = batch.append_column("block", pa.repeat(block, len(batch)))
            rest = [None] * (len(batch) - 1)  # the block's pairs go with its first row
            batch = batch.append_column("pairs", pa.array([pairs, *rest], pa.list_(pa.int64())))
            yield batch.append_column("uses", pa.array([uses, *rest], pa.list_(pa.int64())))

    kept = "".join(f"{f.name} {f.dataType.simpleString()}," for f in plain.drop("text").schema)
    path = scratch_path(spark, "aligned")
    plain.mapInArrow(
        run, f"{kept}{','.join(map(' '.join, found.items()))}, links binary, block bigint, pairs array<bigint>, uses array<bigint>"
    ).write.parquet(path)
    pairs = spark.read.parquet(path).where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "uses")).alias("place", "pair"))
    pairs = pairs.select("block", "place", "pair.pairs", "pair.uses")
    totals = pairs.groupBy("pairs").agg(F.sum("uses").alias("n")).withColumn("b", F.expr("pairs & 4294967295"))
    most = totals.groupBy("b").agg(F.max("n").alias("most"))
    totals = totals.join(most, "b").select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    known = pairs.join(totals, "pairs").select("block", "place", "n", "best")
    out = [*names, *found]
    result = spark.read.parquet(path).select(*out, "links", "block").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        lambda texts, own: _counted(texts, own, out), f"{kept}{','.join(map(' '.join, found.items()))}, n_links bigint, n_best bigint, count_sum bigint"
    )
    verdict = F.struct("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    return result.select(*names, verdict.alias("alignment")).toDF(*(c for c in docs.columns if c != text), into)


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    folder = os.environ["TOKENIZER_DIR"]
    found = align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", digest=True)
    counts = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return found.select("doc_id", *(f"alignment.{c}" for c in counts), F.col("alignment.groups").alias("groups_sha256"))
