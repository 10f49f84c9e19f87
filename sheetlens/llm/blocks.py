"""Looks up something about every distinct piece of a corpus without shuffling the texts.

Documents are taken in blocks of some megabytes.  A block has a dictionary of its
distinct pieces; its texts become short codes into it.  Only the dictionaries are
dealt out by piece, so that each distinct piece meets its result once, and go back
to their blocks, where the codes put everything in place again.  A piece that is
frequent everywhere costs one row a block, however often it occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sheetlens.llm.pieces import piece_hashes, text_column, utf8_bytes

Splitter = Callable[[pa.Array], tuple[np.ndarray, pa.Array]]
BLOCK_BYTES = 8 << 20
SLICE_BYTES = 1 << 20


@dataclass
class Block:
    """Some documents: their other columns, the pieces of each, codes into the distinct pieces."""

    rows: pa.Table
    counts: np.ndarray
    codes: np.ndarray
    pieces: pa.Array

    def key(self) -> int:
        """Depends on everything in the block, so that parts of unlike blocks never meet."""
        seen = hashlib.blake2b(digest_size=8)
        for part in (self.codes, self.counts, *utf8_bytes(self.pieces)):
            seen.update(np.ascontiguousarray(part))
        for column in self.rows.columns:
            seen.update(repr(column.to_pylist()).encode())
        return int.from_bytes(seen.digest(), "little", signed=True)


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows in order, in slices whose texts hold about ``size`` bytes (or one longer text)."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def blocks(batches: Iterator[pa.RecordBatch], text: str, split: Splitter, most: int = BLOCK_BYTES) -> Iterator[Block]:
    """The documents of one task as blocks of about ``most`` bytes of text."""
    held: list[tuple[pa.RecordBatch, np.ndarray, pa.DictionaryArray]] = []
    size = 0
    for batch in slices(batches, text):
        texts = text_column(batch, text)
        counts, found = split(texts)
        held.append((batch.drop_columns([text]), counts, found.dictionary_encode()))
        size += texts.nbytes
        if size >= most:
            yield _block(held)
            held, size = [], 0
    if held:
        yield _block(held)


def _block(held: list[tuple[pa.RecordBatch, np.ndarray, pa.DictionaryArray]]) -> Block:
    joined = pa.chunked_array([x[2] for x in held]).unify_dictionaries()
    codes = np.concatenate([c.indices.to_numpy(zero_copy_only=False) for c in joined.chunks])
    pieces = joined.chunk(0).dictionary
    order = np.argsort(-np.bincount(codes, minlength=len(pieces)), kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order), dtype=np.uint32)
    return Block(
        pa.Table.from_batches([x[0] for x in held]),
        np.concatenate([x[1] for x in held]),
        place[codes] if len(codes) else np.zeros(0, np.uint32),
        pieces.take(pa.array(order)),
    )


def pack(values: np.ndarray, width: int = 4) -> bytes:
    """The low ``width`` bytes of each value, all first bytes, then all second ones and so on.

    Frequent pieces have low codes, so most of these planes shrink to nothing when compressed.
    """
    kind = "<u4" if width <= 4 else "<u8"
    return values.astype(kind).view(np.uint8).reshape(-1, int(kind[2]))[:, :width].T.tobytes()


def unpack(packed: bytes, width: int = 4) -> np.ndarray:
    """The values that ``pack`` has packed."""
    kind = "<u4" if width <= 4 else "<u8"
    planes = np.frombuffer(packed, np.uint8).reshape(width, -1)
    full = np.zeros((planes.shape[1], int(kind[2])), np.uint8)
    full[:, :width] = planes.T
    return full.view(kind).ravel()


PACKET = "part int, block bigint, codes binary, sizes binary, letters binary, uses binary"


def dictionary_packets(
    docs: DataFrame, text: str, split: Splitter, used: str | None = None, most: int = BLOCK_BYTES
) -> DataFrame:
    """The distinct pieces of every block, parted by their hash: all packets of a part hold the same pieces.

    ``uses`` has how often each piece occurs in documents where the boolean column ``used`` is true.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, split, most):
            if not len(block.pieces):
                continue
            part = (piece_hashes(block.pieces) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            pieces, key = block.pieces.take(pa.array(order)), block.key()
            shown = np.repeat(block.rows[used].to_numpy(), block.counts) if used else np.zeros(len(block.codes), bool)
            uses = np.bincount(block.codes[shown], minlength=len(order))[order]
            raw, bounds = utf8_bytes(pieces)
            cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=parts))
            rows = [
                (int(part[order[a]]), key, pack(order[a:b]), pack(np.diff(bounds[a : b + 1])), compress(raw[bounds[a] : bounds[b]]), pack(uses[a:b]))
                for a, b in zip(cuts, cuts[1:])
            ]
            names = [field.split()[0] for field in PACKET.split(", ")]
            kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.mapInArrow(run, PACKET)


def compress(data: np.ndarray) -> bytes:
    """Bytes in Zstandard's format."""
    return pa.compress(np.ascontiguousarray(data), codec="zstd", asbytes=True)


def packet_pieces(sizes: bytes, letters: bytes) -> pa.Array:
    """The pieces of one packet."""
    offsets = np.concatenate([[0], np.cumsum(unpack(sizes), dtype=np.int64)]).astype(np.int32)
    raw = pa.decompress(letters, decompressed_size=int(offsets[-1]), codec="zstd")
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), raw])


def code_rows(docs: DataFrame, text: str, split: Splitter, most: int = BLOCK_BYTES) -> DataFrame:
    """A row for each document: its other columns, its block, and its text as packed codes.

    ``docs`` must give the same rows in the same order each time it is read, as a written table does.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, split, most):
            ends = np.cumsum(block.counts)
            packed = [pack(block.codes[b - n : b]) for b, n in zip(ends, block.counts)]
            table = block.rows.append_column("codes", pa.array(packed, pa.binary()))
            yield from table.append_column("block", pa.repeat(block.key(), len(packed))).to_batches(2000)

    kept = docs.drop(text).schema.simpleString()[7:-1]
    return docs.mapInArrow(run, f"{kept},codes:binary,block:bigint")
