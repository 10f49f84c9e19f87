"""Joins documents whose sets of word n-grams are alike, found by MinHash bands.

Documents with the same words are one class from the start, so copies never meet in pairs.
The classes' representatives are compared if they agree in a whole band of MinHash values,
and every such pair is verified on the full sets of n-grams.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.llm.blocks import slices
from sheetlens.llm.components import connected
from sheetlens.llm.pieces import piece_hashes, run_hashes, text_column, whole_runs, words
from sheetlens.session import scratch_path

WORDS = 5
SIMILARITY = 0.8


def choose_bands(similarity: float, recall: float = 0.999, rows: int = 6) -> int:
    """The fewest bands of ``rows`` values that find a pair of this similarity with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, words of each text, n-gram hashes and n-grams of each text.

    A text with fewer words than an n-gram has one n-gram of all its words; one without words has none.
    """
    counts, found = words(texts)
    hashes = piece_hashes(found)
    ends = np.cumsum(counts)
    whole = np.flatnonzero(whole_runs(counts, size))
    owner = np.searchsorted(ends, whole, side="right")
    runs = run_hashes(hashes, size)[whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        alone = [run_hashes(hashes[ends[i] - counts[i] : ends[i]], int(counts[i]))[0] for i in short]
        owner, runs = np.append(owner, short), np.append(runs, np.array(alone, np.uint64))
        order = np.argsort(owner, kind="stable")
        owner, runs = owner[order], runs[order]
    return hashes, counts, runs, np.bincount(owner, minlength=len(counts))


def _bands(runs: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for each band of each text that has n-grams."""
    seeds = np.random.default_rng(20).integers(1, 2**63, (bands * rows, 2), dtype=np.uint64)
    starts = (np.cumsum(counts) - counts)[counts > 0]
    out = np.zeros((len(starts), bands), np.uint64)
    with np.errstate(over="ignore"):
        for k, (factor, term) in enumerate(seeds):
            least = np.minimum.reduceat(((runs ^ term) * (factor | np.uint64(1))) >> np.uint64(16), starts)
            band = k // rows
            out[:, band] = (out[:, band] ^ least) * np.uint64(0x9E3779B97F4A7C15)
            out[:, band] ^= out[:, band] >> np.uint64(29)
    return out ^ np.arange(bands, dtype=np.uint64)


def _sketch(docs: DataFrame, key: str, text: str, size: int, bands: int, rows: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            hashes, counts, runs, n = _shingles(text_column(batch, text), size)
            ends = np.cumsum(counts)
            same = [hashlib.blake2b(hashes[b - c : b], digest_size=16).digest() if c else None for b, c in zip(ends, counts)]
            found = iter(_bands(runs, n, bands, rows).view(np.int64) if n.any() else ())
            columns = [batch.column(key), pa.array(same, pa.binary()), pa.array([next(found) if k else None for k in n], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "same", "bands"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"id {kind}, same binary, bands array<bigint>")


def _marked(ids: DataFrame) -> np.ndarray:
    """A bitmap of the ids' hashes, of MARKS bits whatever their number."""
    places = ids.select(F.pmod(F.xxhash64("id"), F.lit(MARKS)).alias("place"))
    found = places.groupBy(F.expr("place DIV 32").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place % 32 AS int)))").alias("bits"))
    bits = np.zeros(MARKS // 32, np.uint32)
    for row in found.collect():
        bits[row["word"]] = row["bits"]
    return bits


def _sets(docs: DataFrame, key: str, text: str, size: int, ids: DataFrame) -> DataFrame:
    """The sorted n-gram hashes of the texts whose key is in ``ids``, and of a few others that share its mark."""
    marks = docs.sparkSession.sparkContext.broadcast(_marked(ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((marks.value[place >> 5] >> (place & 31).astype(np.uint32) & 1).astype(bool)))
            for part in slices([batch], text):
                _, _, runs, n = _shingles(text_column(part, text), size)
                ends = np.cumsum(n)
                sets = [np.unique((runs[b - c : b] >> np.uint64(32)).astype("<u4")).tobytes() for b, c in zip(ends, n)]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sets, pa.binary())], ["id", "grams"])

    placed = docs.select(F.col(key).alias("id"), F.pmod(F.xxhash64(key), F.lit(MARKS)).alias("place"), text)
    return placed.mapInArrow(run, f"id {docs.schema[key].dataType.simpleString()}, grams binary")


#: Members of a band's bucket that one task compares with as many others.
PART = 256
#: Bits of the map that tells workers which texts are compared at all.
MARKS = 1 << 23


def _alike(group: pa.Table, similarity: float) -> pa.Table:
    """Links between two parts of a bucket: for each member the documents linked, and its least neighbour's group."""
    part = group["part"].to_numpy()
    first, second = group["left"][0].as_py(), group["right"][0].as_py()
    bands = np.array(group["bands"].to_pylist(), np.int64)
    place = group["band"][0].as_py()
    sets = [np.frombuffer(g, "<u4") for g in group["grams"].to_pylist()]
    sizes, copies = np.array([len(s) for s in sets]), group["copies"].to_numpy()
    links, root = np.zeros(len(sets), np.int64), np.arange(len(sets))
    for a in np.flatnonzero(part == first):
        others = np.flatnonzero((part == second) & ((first != second) | (np.arange(len(sets)) > a)))
        # a pair is compared only in the first band that it shares
        others = others[np.argmax(bands[others] == bands[a], axis=1) == place]
        others = others[np.minimum(sizes[others], sizes[a]) >= similarity * np.maximum(sizes[others], sizes[a])]
        if not len(others):
            continue
        joined = np.concatenate([sets[b] for b in others])
        at = np.minimum(np.searchsorted(sets[a], joined), sizes[a] - 1)
        ends = np.cumsum(sizes[others])
        shared = np.add.reduceat((sets[a][at] == joined).astype(np.int64), ends - sizes[others])
        found = others[shared * (1 + similarity) >= similarity * (sizes[others] + sizes[a]) - 1e-9]
        links[a] += copies[found].sum()
        links[found] += copies[a]
        for b in found:  # one tree for each connected group
            x, y = int(a), int(b)
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
    linked = np.flatnonzero(links)
    return pa.table({"id": group["id"].take(linked), "links": links[linked], "other": group["id"].take(root[linked])})


def similar_documents(
    docs: DataFrame, key: str, text: str = "text", similarity: float = SIMILARITY, size: int = WORDS, rows: int = 6
) -> DataFrame:
    """For every key its class among documents linked by alike n-gram sets, and its number of links.

    Returns ``id``, ``copy_of`` (the least key with the same words), ``class_id`` (the least key of
    all documents connected by links) and ``links`` (other documents whose Jaccard similarity is at
    least ``similarity``, copies included).  Words are compared without regard to A-Z capitals.
    Texts without words, and null texts, link to nothing.  Rows with a null key are left out; rows
    that repeat a key give as many rows.  Buckets with many members are compared in parts, so that no
    task holds a whole one, and pairs never leave their task.
    """
    spark = docs.sparkSession
    bands = choose_bands(similarity, rows=rows)
    docs = docs.where(F.col(key).isNotNull())
    path = scratch_path(spark, "sketches")
    _sketch(docs, key, text, size, bands, rows).write.parquet(path)
    sketches = spark.read.parquet(path)
    classes = sketches.where("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands"))
    members = classes.select("id", F.posexplode("bands").alias("band", "bucket"))
    buckets = members.groupBy("bucket").count().where("count > 1")
    shared = members.join(buckets, "bucket").withColumn("parts", F.ceil(F.col("count") / PART).cast("int"))
    path = scratch_path(spark, "buckets")
    shared.write.parquet(path)
    shared = spark.read.parquet(path)
    grams = _sets(docs, key, text, size, shared.select("id")).dropDuplicates(["id"])
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    pairs = F.explode(F.expr("transform(sequence(0, parts - 1), p -> struct(least(p, part) AS left, greatest(p, part) AS right))"))
    tasks = (
        shared.withColumn("part", own).join(classes.select("id", "copies", "bands").join(grams, "id"), "id")
        .withColumn("pair", pairs).select("bucket", "band", "part", "pair.left", "pair.right", "id", "copies", "bands", "grams")
    )
    kind = docs.schema[key].dataType.simpleString()
    path = scratch_path(spark, "alike")
    tasks.groupBy("bucket", "left", "right").applyInArrow(
        lambda group: _alike(group, similarity), f"id {kind}, links bigint, other {kind}"
    ).write.parquet(path)
    found = spark.read.parquet(path)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_class = (
        classes.join(links, "id", "left").join(connected(found.select("id", "other")), "id", "left")
        .select("same", F.col("id").alias("copy_of"), F.coalesce("root", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    return sketches.select("id", "same").join(by_class, "same", "left").select(
        "id", F.coalesce("copy_of", "id").alias("copy_of"), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return similar_documents(docs, "doc_id").withColumnRenamed("id", "doc_id")
