"""Finds passages of test items in a corpus, edited copies included.

Short word runs of the items that would hardly occur by chance are looked for in every
document; where one is met, the item is aligned with the text around it.  How likely a run
is by chance follows from the corpus frequencies of its words, not from how often the run is
found: a test item copied into thousands of documents still gives it away.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.llm.blocks import slices
from sheetlens.llm.pieces import piece_hashes, run_hashes, text_column, whole_runs, words

#: Words of a seed; where so few are common, the run goes on up to the longer length.
SEED, LONGEST_SEED = 3, 6
#: Runs are seeds if chance puts them at no more than this share of places, whatever the size of the corpus.
RARE = 2e-7
#: The share of places of a word that the corpus doesn't have.
UNSEEN = 1e-9
#: The least number of seeds of an item; the rarest ones, if fewer are that rare.
LEAST_SEEDS = 8
#: The least share of the best possible alignment score.
SIMILARITY = 0.5
ITEM_BYTES = 8 << 20


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman score of two word sequences and where the best alignment ends in ``text``.

    A match adds 2, a changed, added or missing word takes 1.
    """
    columns = np.arange(1, len(text) + 1)
    above = np.zeros(len(text) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        row = np.maximum(above[:-1] + np.where(text == word, 2, -1), above[1:] - 1)
        row = np.maximum.accumulate(np.maximum(row, 0) + columns) - columns
        above = np.concatenate([[0], row])
        at = int(np.argmax(row))
        if row[at] > best:
            best, end = int(row[at]), at + 1
    return best, end


def _word_counts(docs: DataFrame, text: str, wanted: np.ndarray) -> tuple[dict[int, int], int]:
    """How often the words with these hashes occur, and the number of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, sums = 0, np.zeros(len(wanted), np.int64)
        for batch in slices(batches, text):
            coded = words(text_column(batch, text))[1].dictionary_encode()
            if not len(coded):
                continue
            total += len(coded)
            hashes = piece_hashes(coded.dictionary)
            at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
            known = wanted[at] == hashes
            np.add.at(sums, at[known], np.bincount(coded.indices.to_numpy(), minlength=len(hashes))[known])
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"place": np.append(found, -1), "n": np.append(sums[found], total)})

    rows = docs.select(text).mapInArrow(run, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).collect()
    counts = {r["place"]: r["n"] for r in rows}
    return {int(wanted[p]): n for p, n in counts.items() if p >= 0}, counts.get(-1, 0)


def _seeds(items: list[np.ndarray], counts: dict[int, int], total: int) -> pd.DataFrame:
    """Hash, item and place in the item of every seed, by hash."""
    found = []
    for i, hashes in enumerate(items):
        share = np.log([max(counts.get(int(h), 0) / max(total, 1), UNSEEN) for h in hashes])
        common = np.arange(len(hashes))  # places where no run is rare yet
        for size in range(min(SEED, len(hashes)), min(LONGEST_SEED, len(hashes)) + 1) if len(hashes) else ():
            chance = np.convolve(share, np.ones(size), "valid")
            least = np.sort(chance)[:LEAST_SEEDS][-1] if size <= SEED else -np.inf
            common = common[common < len(chance)]
            rare = common[chance[common] <= max(np.log(RARE), least)]
            common = np.setdiff1d(common, rare)
            found.append(pd.DataFrame({"hash": run_hashes(hashes, size)[rare], "item": i, "place": rare, "size": size}))
    return pd.concat(found).sort_values("hash", ignore_index=True) if found else pd.DataFrame(columns=["hash", "item", "place", "size"])


def _hits(hashes: np.ndarray, counts: np.ndarray, seeds: pd.DataFrame) -> dict[tuple[int, int], list[int]]:
    """For each (text, item) where the item would begin in the batch's words, once for each seed met."""
    ends, out = np.cumsum(counts), defaultdict(list)
    for size, own in seeds.groupby("size"):
        keys = own["hash"].to_numpy(np.uint64)
        runs = run_hashes(hashes, int(size))
        low = np.searchsorted(keys, runs)
        met = np.flatnonzero((keys[np.minimum(low, len(keys) - 1)] == runs) & whole_runs(counts, int(size)))
        high = np.searchsorted(keys, runs[met], side="right")
        items, places = own["item"].to_numpy(), own["place"].to_numpy()
        owner = np.searchsorted(ends, met, side="right")
        for at, a, b, text in zip(met.tolist(), low[met].tolist(), high.tolist(), owner.tolist()):
            for k in range(a, b):
                out[text, int(items[k])].append(at - int(places[k]))
    return out


def _best(item: np.ndarray, hashes: np.ndarray, begin: int, end: int, starts: list[int]) -> tuple[float, int]:
    """The best similarity around the places where the item may begin, and the word where it ends."""
    slack, best = len(item) // 3 + 3, (0.0, 0)
    starts = sorted(starts)
    groups = np.split(starts, np.flatnonzero(np.diff(starts) > slack) + 1)
    for near in groups:
        a, b = max(begin, int(near[0]) - slack), min(end, int(near[-1]) + len(item) + slack)
        score, stop = align(item, hashes[a:b])
        best = max(best, (score / (2 * len(item)), a - begin + stop))
    return best


def find_items(
    docs: DataFrame, items: DataFrame, item_key: str, text: str = "text", item_text: str = "text",
    into: str = "leaks", similarity: float = SIMILARITY,
) -> DataFrame:
    """Adds ``into``: an array of structs item, similarity, stop for the test items found in each text.

    ``similarity`` is the alignment score as a share of the item's best possible one; ``stop`` is the
    number of words up to the passage's end.  Words are compared without regard to A-Z capitals.
    Every row stays; null and empty texts have an empty array, and items without words or with a null
    key are never found.  Items are taken in blocks of about ITEM_BYTES, each sent to all workers and
    held against all documents, so the number of test items is not limited.
    """
    kind = items.schema[item_key].dataType.simpleString()
    filled = items.where(F.col(item_key).isNotNull()).select(F.col(item_key).alias("key"), F.col(item_text).alias("text"))
    size = filled.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, names = size // ITEM_BYTES + 1, docs.columns
    if into in names:
        raise ValueError(f"the documents already have a column {into}")
    source = docs
    for part in range(parts):
        rows = filled.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part).collect()
        counts, found = words(pa.array([r["text"] or "" for r in rows], pa.string()))
        each = np.split(piece_hashes(found), np.cumsum(counts)[:-1]) if rows else []
        wanted = np.unique(np.concatenate(each)) if len(found) else np.zeros(0, np.uint64)
        frequency, total = _word_counts(source, text, wanted) if len(wanted) else ({}, 0)
        known = docs.sparkSession.sparkContext.broadcast(([r["key"] for r in rows], each, _seeds(each, frequency, total)))
        docs = docs.mapInArrow(
            _finder(known, text, f"{into}{part}", similarity, items.schema[item_key].dataType),
            f"{docs.schema.simpleString()[7:-1]},{into}{part}:array<struct<item:{kind},similarity:double,stop:int>>",
        )
    return docs.select(*names, F.concat(*(f"{into}{p}" for p in range(parts))).alias(into))


def _finder(known, text: str, into: str, similarity: float, key_type):
    from pyspark.sql.pandas.types import to_arrow_type

    kind = pa.list_(pa.struct([("item", to_arrow_type(key_type)), ("similarity", pa.float64()), ("stop", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, items, seeds = known.value
        for batch in slices(batches, text):
            counts, found = words(text_column(batch, text))
            hashes, ends = piece_hashes(found), np.cumsum(counts)
            out: list[list[dict]] = [[] for _ in counts]
            for (row, item), starts in sorted(_hits(hashes, counts, seeds).items()) if len(seeds) else ():
                score, stop = _best(items[item], hashes, int(ends[row] - counts[row]), int(ends[row]), starts)
                if score >= similarity:
                    out[row].append({"item": keys[item], "similarity": score, "stop": stop})
            yield batch.append_column(into, pa.array(out, kind))

    return run


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document and benchmark item of which it holds a copy or an edited copy."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), "item_id")
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", F.col("leak.item").alias("item_id"), "leak.similarity", F.col("leak.stop").alias("stop_word")
    )
