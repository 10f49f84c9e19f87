"""Cuts batches of texts into words or pre-tokens, whole Arrow columns at a time.

Every splitter takes an Arrow column of texts without nulls and returns the number
of pieces of each text and one binary column with all pieces in order.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: The split pattern that the byte-level vocabularies were made with.
PRETOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LETTER, _NUMBER, _BLANK, _SPACE, _APOSTROPHE, _OTHER = 1, 2, 3, 4, 5, 6
_GROUP = np.array([0, 1, 2, 0, 0, 3, 3], np.uint8)


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The named column as plain strings, null texts as empty ones."""
    return pc.fill_null(batch.column(name).cast(pa.string()), "")


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and the offset at which each begins (and the end)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def _binary(raw: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(raw))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, pa.Array]:
    """Words between blanks and the control characters 9 to 13; A-Z in lower case if asked."""
    raw, bounds = utf8_bytes(texts)
    if lower:
        raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    inside = ~((raw == 32) | ((raw >= 9) & (raw <= 13)))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = bounds[:-1][bounds[:-1] < len(raw)]
    first[begins] = inside[begins]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = bounds[1:][bounds[1:] > 0] - 1
    last[ends] = inside[ends]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    counts = np.diff(np.searchsorted(starts, bounds))
    # the bytes between words are left out, so that the words lie one after the other
    return counts, _binary(raw[inside], np.concatenate([[0], np.cumsum(stops - starts)]))


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    """The class of every code point, as the tokenizer library itself sees letters, numbers and white space."""
    single = {bytes([i]): i for i in range(256)}
    table = np.full(0x110000, _OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", _LETTER), (r"\p{N}", _NUMBER), (r"\s", _SPACE)):
        probe = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        for plane in range(0, 0x110000, 0x4000):  # in parts, to keep the worker small
            text = "".join(chr(c) for c in range(plane, plane + 0x4000) if not 0xD800 <= c < 0xE000)
            found = bytes(probe.encode_ordinary(text)).decode()
            table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    table[ord(" ")], table[ord("'")] = _BLANK, _APOSTROPHE
    return table


def pretokens(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The matches of PRETOKEN_PATTERN.

    The pattern looks one character back and three ahead at most, so whether a match
    begins at a character follows from its neighbours, for all characters at once.
    """
    raw, bounds = utf8_bytes(texts)
    if not len(raw):
        return np.zeros(len(texts), np.int64), pa.array([], pa.binary())
    at_byte = np.flatnonzero((raw & 0xC0) != 0x80)  # the first byte of each character
    chars = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    kinds = _character_classes()[chars]
    edges = np.searchsorted(at_byte, bounds)
    before, after = np.zeros_like(kinds), np.zeros_like(kinds)
    before[1:], after[:-1] = kinds[:-1], kinds[1:]
    filled = edges[:-1] < edges[1:]
    before[edges[:-1][filled]] = 0
    after[edges[1:][filled] - 1] = 0
    space = (kinds == _BLANK) | (kinds == _SPACE)
    space_before = (before == _BLANK) | (before == _SPACE)
    solid_after = _GROUP[after] > 0
    begins = np.where(
        space, ~space_before | solid_after, (before != _BLANK) & (_GROUP[before] != _GROUP[kinds])
    )
    marks = np.flatnonzero((kinds == _APOSTROPHE) & begins & (after == _LETTER))
    if len(marks):
        _join_contractions(begins, chars, marks, edges)
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, edges))
    return counts, _binary(raw, np.append(at_byte[starts], len(raw)))


def _join_contractions(begins: np.ndarray, chars: np.ndarray, marks: np.ndarray, edges: np.ndarray) -> None:
    """Lets 's, 't, 'm, 'd, 're, 've and 'll be matches of their own."""
    padded = np.append(chars, [0, 0])
    ends = edges[np.searchsorted(edges, marks, side="right")]
    one, two = padded[marks + 1], np.where(marks + 2 < ends, padded[marks + 2], 0)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros_like(short)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    for at, size in ((marks[short], 1), (marks[long], 2)):
        for k in range(1, size + 1):
            begins[at + k] = False
        following = at + size + 1
        begins[following[following < len(begins)]] = True


def piece_hashes(pieces: pa.Array) -> np.ndarray:
    """A 64-bit hash of each piece, the same on every machine."""
    coded = pieces.dictionary_encode()
    if not len(coded):
        return np.zeros(0, np.uint64)
    known = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), dtype=object), categorize=False)
    return known[coded.indices.to_numpy()]


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of so many neighbours; text borders are the caller's matter."""
    n = max(0, len(hashes) - length + 1)
    keys = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(length):
            keys = (keys ^ hashes[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(32)
    return keys


def whole_runs(counts: np.ndarray, length: int) -> np.ndarray:
    """Which of the runs of ``run_hashes`` lie within one text, given the pieces of each text."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner[: max(0, len(owner) - length + 1)] == owner[length - 1 :]
