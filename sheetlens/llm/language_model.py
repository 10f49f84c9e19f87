"""Scores texts by a word-pair language model whose counts live in a log-frequency Bloom filter.

Word frequencies are exact.  Counts of word pairs are quantised to eight binary digits.  The filter
holds one entry for each pair and level (power of two) up to its own, and one for each later digit
that is set: probing level after level until one is missing, then the digits, gives the count back
at a few bits a pair.  How far the pairs of a word are trusted depends on that word alone, so the
probabilities of all next words sum to 1, but for the rounding of large counts and the few pairs
that the filter holds by mistake.  Every pair is kept, so the filter grows with
the corpus.  It is written in parts by ranges of pair keys; the pairs of the texts go to the part of
their range and only their levels come back, so no machine ever holds more than a part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.llm.blocks import code_rows, dictionary_packets, pack, packet_pieces, unpack
from sheetlens.llm.pieces import piece_hashes, words
from sheetlens.session import scratch_path

BITS_PER_ENTRY, PROBES, LEVELS = 10, 4, 64
#: Binary digits of a count that are kept after the first.
DIGITS = 7
#: Words are classed by how often they occur; these are the borders, as powers of two.
CLASSES = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 18, 22, 27, 33])
#: Octaves of how much more often than by chance a pair occurs, from 2 ** -15 on; the first is for pairs not seen.
RATIOS = 64
#: Word pairs that meet one part of the filter.
PAIRS_PER_TASK = 1_000_000
KEY_BITS = 48
#: Bytes of text in one block: its word pairs are counted and scored at once.
BLOCK = 4 << 20
END = b"\n"


def _words_and_end(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of each text and one end."""
    counts, found = words(texts)
    order = np.insert(np.arange(len(found)), np.cumsum(counts), len(found))
    return counts + 1, pa.concat_arrays([found, pa.array([END], pa.binary())]).take(pa.array(order))


def _counted(docs: DataFrame, text: str, train: str) -> DataFrame:
    """Blocks of documents as word codes, with the training count and hash of every word.  One row a block."""

    def total(packets: pa.Table) -> pa.Table:
        pieces = [packet_pieces(a, b) for a, b in zip(packets["sizes"].to_pylist(), packets["letters"].to_pylist())]
        coded = pa.concat_arrays(pieces).dictionary_encode()
        places = coded.indices.to_numpy()
        uses = np.concatenate([unpack(x) for x in packets["uses"].to_pylist()])
        counts = np.bincount(places, weights=uses, minlength=len(coded.dictionary)).astype(np.int64)
        hashes, cuts = piece_hashes(coded.dictionary), np.cumsum([len(p) for p in pieces])[:-1]
        kinds = [int((counts > 0).sum()), *[0] * (len(pieces) - 1)]
        columns = [[pack(v, w) for v in np.split(values[places], cuts)] for values, w in ((counts, 6), (hashes, 8))]
        return packets.select(["block", "codes"]).append_column("counts", pa.array(columns[0], pa.binary())).append_column(
            "hashes", pa.array(columns[1], pa.binary())).append_column("kinds", pa.array(kinds, pa.int64()))

    counts = dictionary_packets(docs, text, _words_and_end, train, BLOCK).groupBy("part").applyInArrow(
        total, "block bigint, codes binary, counts binary, hashes binary, kinds bigint"
    )
    names = [c for c in docs.columns if c != text]

    def gather(texts: pa.Table, found: pa.Table) -> pa.Table:
        joined = lambda name, width: np.concatenate([unpack(x, width) for x in found[name].to_pylist()])
        # equal blocks share their key, and then every code comes once for each of them
        order = np.unique(joined("codes", 4), return_index=True)[1]
        count, hashes = joined("counts", 6)[order].astype(np.int64), joined("hashes", 8)[order]
        each = [unpack(packed) for packed in texts["codes"].to_pylist()]
        codes, lengths = np.concatenate(each), np.array([len(c) for c in each])
        if codes.max() >= len(count):
            raise ValueError("the documents changed between two reads; write them to a table first")
        ends = np.cumsum(lengths)
        known = count[codes] > 0
        sums = lambda values: np.add.reduceat(values, ends - lengths)
        rows = texts.select(names).combine_chunks()
        columns = [rows[c].combine_chunks() if isinstance(rows[c], pa.ChunkedArray) else rows[c] for c in names]
        columns += [pa.array(lengths, pa.int64()), pa.array(sums(known.astype(np.int64)), pa.int64()), pa.array(sums(np.log10(count[codes] + 0.5)), pa.float64())]
        inner = pa.StructArray.from_arrays(columns, [*names, "n_tokens", "n_known", "log_sum"])
        used = texts[train].to_numpy()
        return pa.table({
            "block": texts["block"].slice(0, 1),
            "docs": pa.ListArray.from_arrays(pa.array([0, len(inner)], pa.int32()), inner),
            "codes": pa.array([pack(codes, 3)], pa.binary()),
            "counts": pa.array([pack(count, 6)], pa.binary()),
            "hashes": pa.array([pack(hashes, 8)], pa.binary()),
            "kinds": pa.array([int(found["kinds"].to_numpy().sum())], pa.int64()),
            "trained": pa.array([int(lengths[used].sum())], pa.int64()),
            "length": pa.array([len(codes)], pa.int64()),
        })

    fields = docs.select(*names).schema.simpleString()[7:-1]
    schema = (
        f"block bigint, docs array<struct<{fields},n_tokens:bigint,n_known:bigint,log_sum:double>>,"
        "codes binary, counts binary, hashes binary, kinds bigint, trained bigint, length bigint"
    )
    return code_rows(docs, text, _words_and_end, BLOCK).groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(gather, schema)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows one by one, for each holds a whole block."""
    for i in range(len(batch)):
        yield batch.slice(i, 1).to_pylist()[0]


def _pairs(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every token of a block: key of the pair with the word before, both counts, and which text it is in.

    An end stands before the first word of a text.
    """
    codes, counts, hashes = unpack(row["codes"], 3), unpack(row["counts"], 6).astype(np.int64), unpack(row["hashes"], 8)
    lengths = np.array(row["sizes"])
    ends = np.cumsum(lengths)
    before = np.empty_like(codes)
    before[1:] = codes[:-1]
    before[ends - lengths] = codes[ends - 1]
    with np.errstate(over="ignore"):
        keys = (hashes[before] * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[codes]
        keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys >> np.uint64(64 - KEY_BITS), counts[before], counts[codes], np.repeat(np.arange(len(lengths)), lengths)


def _class(counts: np.ndarray) -> np.ndarray:
    """The class of words that occur so often."""
    return np.searchsorted(CLASSES, np.log2(np.maximum(counts, 1)), side="right").astype(np.uint8)


def _ratio(others: np.ndarray, classes: np.ndarray, tokens: int) -> np.ndarray:
    """The octave of a pair's count, over the count that words of these classes would have together by chance."""
    middle = (np.concatenate([[0], CLASSES]) + np.concatenate([CLASSES, [36]])) / 2
    expected = middle[classes >> 4] + middle[classes & 15] - np.log2(max(tokens, 1))
    octave = np.clip(np.rint(np.log2(np.maximum(others, 1)) - expected) + 16, 1, RATIOS - 1)
    return np.where(others > 0, octave, 0).astype(np.int64)


def _places(keys: np.ndarray, level: int, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """The bits that stand for each key at this level, in filters of these sizes."""
    with np.errstate(over="ignore"):
        mixed = (keys + np.uint64(level) * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(33)
        step = (mixed * np.uint64(0xC4CEB9FE1A85EC53)) | np.uint64(1)
        for k in range(PROBES):
            yield ((mixed + np.uint64(k) * step) >> np.uint64(20)) % sizes


def _quantised(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level (1 for one, then one more for every doubling) and later digits of each count, rounded to the nearest."""
    step = 2 ** np.maximum(np.frexp(counts)[1].astype(np.int64) - 1 - DIGITS, 0)
    rounded = np.rint(counts / step) * step
    part, level = np.frexp(rounded)
    return level.astype(np.int64), (part * 2 ** (DIGITS + 1)).astype(np.int64) - 2**DIGITS


def _counts(codes: np.ndarray) -> np.ndarray:
    """The counts for codes made of level and digits; 0 for pairs not seen."""
    return np.where(codes > 0, 2.0 ** ((codes >> DIGITS) - 1.0) * (1 + (codes & (2**DIGITS - 1)) / 2**DIGITS), 0)


def _by_range(keys: np.ndarray, parts_log: int, *others: np.ndarray) -> Iterator[tuple]:
    """Sorted pair keys and what belongs to them, cut at the borders of the filter's parts: part, packed keys, others.

    Keys are packed as steps from one to the next, which are shorter.
    """
    cuts = np.searchsorted(keys, np.arange(1, 2**parts_log, dtype=np.uint64) << np.uint64(KEY_BITS - parts_log))
    for part, (own, *rest) in enumerate(zip(*(np.split(values, cuts) for values in (keys, *others)))):
        if len(own):
            yield part, pack(np.diff(own, prepend=np.uint64(0)), KEY_BITS // 8), *rest


def _keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, KEY_BITS // 8), dtype=np.uint64)


def _filters(blocks_: DataFrame, tokens: int, parts_log: int) -> DataFrame:
    """The filter of each range of pair keys, and how often words of each class met each ratio when a pair is left out once."""

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                keys, first, second, owner = _pairs(row)
                used = np.array(row["used"])[owner]
                found, at, n = np.unique(keys[used], return_index=True, return_counts=True)
                if not len(found):
                    continue
                rows = list(_by_range(found, parts_log, n, _class(first[used][at]) << 4 | _class(second[used][at])))
                yield pa.RecordBatch.from_arrays([
                    pa.array([r[0] for r in rows], pa.int32()),
                    pa.array([r[1] for r in rows], pa.binary()),
                    pa.array([pack(r[2]) for r in rows], pa.binary()),
                    pa.array([r[3].tobytes() for r in rows], pa.binary()),
                ], ["part", "keys", "n", "classes"])

    def build(group: pa.Table) -> pa.Table:
        keys = np.concatenate([_keys(x) for x in group["keys"].to_pylist()])
        n = np.concatenate([unpack(x) for x in group["n"].to_pylist()]).astype(np.int64)
        classes = np.frombuffer(b"".join(group["classes"].to_pylist()), np.uint8)
        order = np.argsort(keys)
        starts = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
        counts = np.add.reduceat(n[order], starts)
        keys, classes = keys[order][starts], classes[order][starts]
        levels, digits = _quantised(counts)
        entries = [(level, keys[levels >= level]) for level in range(1, int(levels.max()) + 1)]
        entries += [(LEVELS + digit, keys[digits >> digit & 1 > 0]) for digit in range(DIGITS)]
        size = max(4096, sum(len(own) for _, own in entries) * BITS_PER_ENTRY)
        bits = np.zeros(size, bool)
        for level, own in entries:
            for place in _places(own, level, np.uint64(size)):
                bits[place] = True
        # each occurrence of a pair, judged by the others
        places = (classes >> 4).astype(np.int64) * RATIOS + _ratio(counts - 1, classes, tokens)
        met = np.bincount(places, weights=counts, minlength=16 * RATIOS).astype(np.int64)
        return pa.table({"part": group["part"].slice(0, 1), "size": [size], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()), "met": [met.tolist()]})

    slim = blocks_.select("codes", "counts", "hashes", F.col("docs.n_tokens").alias("sizes"), F.col("docs.used").alias("used"))
    return (
        slim.mapInArrow(pair_counts, "part int, keys binary, n binary, classes binary")
        .groupBy("part").applyInArrow(build, "part int, size bigint, bits binary, met array<bigint>")
    )


def _seen_pairs(keys: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the pairs whose words both occur in training texts, their distinct keys in order, and which each has."""
    places = np.flatnonzero((first > 0) & (second > 0))
    return places, *np.unique(keys[places], return_inverse=True)


def _levels(blocks_: DataFrame, filters: DataFrame, parts_log: int) -> DataFrame:
    """Level and digits that the filter has for every distinct pair of each block, in a row for each part."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in _rows(batch):
                rows = list(_by_range(_seen_pairs(*_pairs(row)[:3])[1], parts_log))
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["block"]] * len(rows), pa.int64()),
                    pa.array([r[0] for r in rows], pa.int32()),
                    pa.array([r[1] for r in rows], pa.binary()),
                ], ["block", "part", "keys"])

    def probe(asked: pa.Table, held: pa.Table) -> pa.Table:
        each = [_keys(x) for x in asked["keys"].to_pylist()]
        keys = np.concatenate([np.zeros(0, np.uint64), *each])
        level, left = np.zeros(len(keys), np.uint8), np.arange(len(keys) if len(held) else 0)
        if len(left):
            size, bits = np.uint64(held["size"][0].as_py()), np.frombuffer(held["bits"][0].as_py(), np.uint8)

        def held_at(wanted: np.ndarray, now: int) -> np.ndarray:
            there = np.ones(len(wanted), bool)
            for place in _places(wanted, now, size):
                there &= (bits[place >> np.uint64(3)] >> (7 - (place & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
            return there

        for now in range(1, LEVELS):
            if not len(left):
                break
            left = left[held_at(keys[left], now)]
            level[left] = now
        codes = level.astype(np.uint32) << DIGITS
        for digit in range(DIGITS):
            able = np.flatnonzero(level > DIGITS - digit)  # smaller counts have no such digit
            if len(able):
                codes[able] |= held_at(keys[able], LEVELS + digit).astype(np.uint32) << digit
        cuts = np.cumsum([len(k) for k in each])[:-1].astype(np.int64)
        levels = [pack(x, 2) for x in np.split(codes, cuts)] if each else []
        return asked.select(["block", "part"]).append_column("levels", pa.array(levels, pa.binary()))

    slim = blocks_.select("block", "codes", "counts", "hashes", F.col("docs.n_tokens").alias("sizes"))
    asked = slim.mapInArrow(ask, "block bigint, part int, keys binary")
    return asked.groupBy("part").cogroup(filters.select("part", "size", "bits").groupBy("part")).applyInArrow(
        probe, "block bigint, part int, levels binary"
    )


def _weights(met: np.ndarray) -> np.ndarray:
    """How far the pairs of each class of first words can be trusted: the mixture weight most likely for pairs left out once."""
    ratio = np.concatenate([[0], 2.0 ** (np.arange(1, RATIOS) - 16)])
    weight, total = np.full((len(met), 1), 0.5), np.maximum(met.sum(axis=1, keepdims=True), 1)
    for _ in range(200):
        weight = (met * (weight * ratio / (1 - weight + weight * ratio))).sum(axis=1, keepdims=True) / total
        weight = np.clip(weight, 1e-9, 0.999)
    return np.where(met.sum(axis=1) > 0, weight[:, 0], 0)


def score_texts(docs: DataFrame, train: str, text: str = "text") -> DataFrame:
    """Learns from the rows where the boolean column ``train`` is true and scores every row's whole text.

    Replaces the text by ``n_tokens`` (words and one end), ``n_known`` (those that occur in training
    texts), ``train_tokens``, ``base_score`` (log10 probability by smoothed word frequencies) and
    ``score`` (by the pair model: the frequencies mixed with the pair counts of the filter).
    A null or empty text has the end only.  A null in ``train`` counts as false.  Repeated rows each
    keep their row and count each time.  ``docs`` must give the same rows in the same order each time
    it is read, as a written table does; other columns must not have the names above.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c != text]
    flagged = docs.withColumn("used", F.coalesce(F.col(train), F.lit(False)))
    path = scratch_path(spark, "words")
    # Spark reads thousands of rows of a file at once, and here each row is a whole block
    _counted(flagged, text, "used").write.option("maxRecordsPerFile", 4).parquet(path)
    counted = spark.read.parquet(path)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    tokens, kinds, length = counted.agg(total("trained"), total("kinds"), total("length")).first()
    parts_log = max(0, int(np.ceil(np.log2(max(length, 1) / PAIRS_PER_TASK))))
    path = scratch_path(spark, "pairs")
    _filters(counted, tokens, parts_log).write.option("maxRecordsPerFile", 16).parquet(path)
    filters = spark.read.parquet(path)
    met = np.zeros(16 * RATIOS)
    for place, n in filters.select(F.posexplode("met")).groupBy("pos").agg(F.sum("col")).collect():
        met[place] = n
    weights = _weights(met.reshape(16, RATIOS))
    scale = tokens + 0.5 * (kinds + 1)

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        row = texts.select(["codes", "counts", "hashes", "sizes"]).to_pylist()[0]
        keys, first, second, owner = _pairs(row)
        places, _, which = _seen_pairs(keys, first, second)
        together = np.zeros(len(keys))
        if len(places):
            packets = found.sort_by("part")["levels"].to_pylist()
            together[places] = _counts(np.concatenate([unpack(x, 2) for x in packets]))[which]
        weight = np.where(first > 0, weights[_class(first)], 0)
        chance = (1 - weight) * (second + 0.5) / scale + weight * together / np.maximum(first, 1)
        scores = np.bincount(owner, np.log10(chance)).tolist()
        return texts.select(["docs"]).append_column("scores", pa.array([scores], pa.list_(pa.float64())))

    inner = counted.schema["docs"].dataType.simpleString()
    whole = counted.select("block", "docs", "codes", "counts", "hashes", F.col("docs.n_tokens").alias("sizes"))
    scored = whole.groupBy("block").cogroup(_levels(counted, filters, parts_log).groupBy("block")).applyInArrow(
        score, f"docs {inner}, scores array<double>"
    )
    each = scored.select(F.explode(F.arrays_zip("docs", "scores")).alias("d"))
    base = F.col("d.docs.log_sum") - F.col("d.docs.n_tokens") * float(np.log10(scale))
    return each.select(
        *(F.col("d.docs")[c].alias(c) for c in kept), F.col("d.docs.n_tokens").alias("n_tokens"), F.col("d.docs.n_known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), F.col("d.scores").alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document by a model of four fifths of them; the rest, by a checksum of their id, are held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = docs.select("doc_id", held_out.alias("held_out"), (~held_out).alias("train"), "text")
    return score_texts(docs, "train").drop("train")
