"""Byte-level BPE encoding and decoding of whole corpora.

Each distinct pre-token of the corpus is encoded once: the pre-tokens of every block
of documents are dealt out by their hash and encoded where all blocks' copies meet; the ids
go back to the blocks, where they are put in the order of the text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.llm.blocks import code_rows, dictionary_packets, pack, packet_pieces, unpack
from sheetlens.llm.pieces import PRETOKEN_PATTERN, pretokens

#: A task forgets the ids of earlier pre-tokens after so many.
MOST_KNOWN = 200_000


@lru_cache(maxsize=2)
def _ranks(table: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines()) if token}


@lru_cache(maxsize=2)
def _pieces(table: bytes) -> dict[int, bytes]:
    return {rank: piece for piece, rank in _ranks(table).items()}


@lru_cache(maxsize=2)
def _encoding(table: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=PRETOKEN_PATTERN, mergeable_ranks=_ranks(table), special_tokens={}
    )


def _decoded(packed: pa.Array, table: bytes) -> pa.Array:
    """The bytes of each row of packed ids, joined from the table of token bytes."""
    token = _pieces(table)
    rows = (row.as_py() for row in packed)
    texts = (None if row is None else b"".join(map(token.__getitem__, np.frombuffer(row, "<u4").tolist())) for row in rows)
    return pa.array(texts, pa.binary())


def encode(docs: DataFrame, ranks_file: str, text: str = "text", decoded: str | None = None) -> DataFrame:
    """Replaces the text of every row by its token ids.

    Returns the other columns, ``n_tokens`` and ``ids``: the ids as unsigned 32-bit
    little-endian integers in one binary value, as token files hold them.  With ``decoded``, a column
    of that name gets what the ids decode to, so that a run can prove its round trip.  Null and
    empty texts have no tokens; repeated rows and ids each keep their row.  Columns
    named ``codes``, ``block``, ``n_tokens`` or ``ids`` must be renamed or dropped before.
    ``docs`` is read twice and must give the same rows in the same order, as a written table does.
    """
    table = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def ids_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, known = _encoding(table.value)._encode_single_piece, {}
        for batch in batches:
            for row in batch.to_pylist():
                if len(known) > MOST_KNOWN:
                    known.clear()
                ids = []
                for piece in packet_pieces(row["sizes"], row["letters"]).to_pylist():
                    if piece not in known:
                        known[piece] = one(piece)
                    ids.append(known[piece])
                flat = np.fromiter(chain.from_iterable(ids), np.uint32)
                found = [row["block"], row["codes"], pack(np.fromiter(map(len, ids), np.uint32)), pack(flat)]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in found], ["block", "codes", "sizes", "ids"])

    names = [c for c in docs.columns if c != text]

    def assemble(texts: pa.Table, found: pa.Table) -> pa.Table:
        joined = lambda name: np.concatenate([unpack(x) for x in found[name].to_pylist()] or [np.zeros(0, np.uint32)])
        place, lengths, flat = joined("codes"), joined("sizes").astype(np.int64), joined("ids")
        sizes, starts = np.zeros((2, len(place)), np.int64)
        sizes[place], starts[place] = lengths, np.cumsum(lengths) - lengths
        counts, out = [], []
        for packed in texts["codes"].to_pylist():
            codes = unpack(packed)
            if len(codes) and codes.max() >= len(sizes):
                raise ValueError("the documents changed between two reads; write them to a table first")
            each = sizes[codes]
            total = int(each.sum())
            shift = starts[codes] - np.cumsum(each) + each
            counts.append(total)
            out.append(flat[np.repeat(shift, each) + np.arange(total)].astype("<u4").tobytes())
        ids = pa.array(out, pa.binary())
        result = texts.select(names).append_column("n_tokens", pa.array(counts, pa.int64())).append_column("ids", ids)
        return result.append_column(decoded, _decoded(ids, table.value)) if decoded else result

    encoded = (
        dictionary_packets(docs.select(*names, text), text, pretokens).repartition("part")
        .mapInArrow(ids_of, "block bigint, codes binary, sizes binary, ids binary")
    )
    schema = docs.select(*names).schema.simpleString()[7:-1]
    return (
        code_rows(docs.select(*names, text), text, pretokens).groupBy("block")
        .cogroup(encoded.groupBy("block"))
        .applyInArrow(assemble, f"{schema},n_tokens:bigint,ids:binary" + (f",{decoded}:binary" if decoded else ""))
    )


def decode(encoded: DataFrame, ranks_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Adds the bytes of the tokens in ``ids`` as column ``into``, by the table of token bytes.

    Null ids give null.  An id outside the table is an error.
    """
    table = encoded.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(into, _decoded(batch.column(ids), table.value))

    return encoded.mapInArrow(run, f"{encoded.schema.simpleString()[7:-1]},{into}:binary")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes and decodes every document: its number of tokens, digests of its ids and of the decoded text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = encode(docs, ranks, decoded="decoded")
    return found.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
