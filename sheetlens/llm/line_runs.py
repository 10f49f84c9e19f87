"""Deletes later copies of runs of lines that a corpus holds more than once.

The corpus is one long sequence of lines.  Its suffixes are named by prefix doubling: in round
k, suffixes that begin with the same 2 ** k lines get the same name, the place where that run
first occurs, and suffixes whose run is unique leave.  Suffixes with one name are an interval
of the suffix array with a longest common prefix of 2 ** k lines or more; two overlapping names
tell the same for every length between.  So whole repeated runs are found however long they are,
and no round touches lines that have proved unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlens.llm.blocks import slices
from sheetlens.llm.pieces import text_column
from sheetlens.session import scratch_path

#: Runs with fewer words are common phrases, notices or headings, and stay.
LEAST_WORDS = 50


def _shortest(counts: np.ndarray, least: int) -> np.ndarray:
    """For each line the length of the shortest run from it on with ``least`` words; 0 if the text ends before."""
    total = np.concatenate([[0], np.cumsum(counts)])
    stop = np.searchsorted(total, total[:-1] + least)
    return np.where(stop < len(total), np.maximum(stop - np.arange(len(counts)), 1), 0)


def _lines(docs: DataFrame, text: str, least: int) -> DataFrame:
    """A row for each line: its hash, and the shortest runs with enough words from it on and up to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            owner, place, same, ahead, behind = [], [], [], [], []
            for i, value in enumerate(text_column(batch, text).to_pylist()):
                lines = [line.encode() for line in value.split("\n")]
                counts = np.array([len(line.split()) for line in lines])
                owner.append(np.full(len(lines), i))
                place.append(np.arange(len(lines)))
                ahead.append(_shortest(counts, least))
                behind.append(_shortest(counts[::-1], least)[::-1])
                same += [hashlib.blake2b(line, digest_size=16).digest() for line in lines]
            if same:
                rows = batch.drop_columns([text]).take(pa.array(np.concatenate(owner)))
                new = {"line": place, "ahead": ahead, "behind": behind}
                for name, values in new.items():
                    rows = rows.append_column(name, pa.array(np.concatenate(values), pa.int32()))
                yield rows.append_column("same", pa.array(same, pa.binary()))

    kept = docs.drop(text).schema.simpleString()[7:-1]
    return docs.mapInArrow(run, f"{kept}, line int, ahead int, behind int, same binary")


def _written(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _named(rows: DataFrame, by: list[str]) -> DataFrame:
    """Keeps rows whose ``by`` occurs in several places and adds ``name``, the first of them."""
    place = F.struct("key", "doc", "line")
    several = rows.groupBy(*by).agg(F.min(place).alias("name"), F.max(place).alias("last")).where("name < last").drop("last")
    return rows.join(several, by)


def repeated_lines(docs: DataFrame, key: str, text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """The lines to delete, as rows (doc, line): those in a run of ``least`` words or more that occurs earlier.

    ``doc`` is the hash of key and text.  Earlier means a smaller key, or further up in the same text.
    """
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("doc"), F.col(text).alias("text"))
    first = _lines(rows, "text", least)
    # identical rows count as one document, hence the distinct places
    runs = _written(_named(first, ["same"]).drop("same").distinct(), "runs")
    ahead = runs.where("ahead > 0").select("key", "doc", "line", F.col("ahead").alias("length"))
    behind = runs.where("behind > 0").select("key", "doc", (F.col("line") - F.col("behind") + 1).alias("line"), F.col("behind").alias("length"))
    windows = ahead.unionByName(behind).distinct()
    names, length, found = runs.select("key", "doc", "line", "name"), 1, []
    while True:
        # windows whose first lines are unique are unique themselves
        windows = _written(windows.join(names.select("doc", "line", F.col("name").alias("head")), ["doc", "line"]).drop("name").withColumnRenamed("head", "name"), "windows")
        tails = names.select("doc", F.col("line").alias("end"), F.col("name").alias("tail"))
        now = windows.where(F.col("length") < 2 * length).withColumn("end", F.col("line") + F.col("length") - length)
        whole = now.join(tails, ["doc", "end"]).withColumnRenamed("name", "head")
        later = _named(whole, ["length", "head", "tail"]).where(F.struct("key", "doc", "line") > F.col("name"))
        found.append(_written(later.select("doc", "line", "length"), "copies"))
        windows = windows.where(F.col("length") >= 2 * length).drop("name")
        if windows.isEmpty():
            break
        tails = names.select("doc", (F.col("line") - length).alias("line"), F.col("name").alias("tail"))
        pairs = names.withColumnRenamed("name", "head").join(tails, ["doc", "line"])
        names = _written(_named(pairs, ["head", "tail"]).select("key", "doc", "line", "name"), "names")
        length *= 2
    copies = found[0]
    for more in found[1:]:
        copies = copies.unionByName(more)
    # runs overlap, so each gives only the lines after those before it
    earlier = Window.partitionBy("doc").orderBy("line", "length").rowsBetween(Window.unboundedPreceding, -1)
    stop = F.col("line") + F.col("length")
    ranges = copies.select("doc", F.greatest("line", F.max(stop).over(earlier)).alias("start"), stop.alias("stop"))
    return ranges.where("start < stop").select("doc", F.explode(F.expr("sequence(start, stop - 1)")).alias("line"))


def delete_repeats(docs: DataFrame, key: str, text: str = "text", least: int = LEAST_WORDS, into: str = "deleted_lines") -> DataFrame:
    """Deletes from every text the lines of ``repeated_lines`` and adds ``into``, their number.

    All rows stay; a text that consisted of copies only is empty afterwards.  Null and empty texts
    stay as they are.  Identical rows count as one document, so each keeps the same lines.
    Other columns keep their values and may have any names but ``into``.
    """
    names = docs.columns
    plain = docs.toDF(*(f"c{i}" for i in range(len(names))))
    own_key, own_text = f"c{names.index(key)}", f"c{names.index(text)}"
    gone = repeated_lines(plain, own_key, own_text, least).groupBy("doc").agg(F.array_sort(F.collect_list("line")).alias("gone"))
    joined = plain.withColumn("doc", F.xxhash64(own_key, own_text)).join(gone, "doc", "left")
    # what stays are the stretches between one deleted line and the next
    start, stop = "IF(i = 0, 0, gone[i - 1] + 1)", "IF(i = size(gone), size(lines), gone[i])"
    rest = F.expr(f"array_join(flatten(transform(sequence(0, size(gone)), i -> slice(lines, {start} + 1, {stop} - {start}))), '\\n')")
    parted = joined.withColumn("lines", F.when(F.col("gone").isNotNull(), F.split(own_text, "\n", -1)))
    cleaned = parted.withColumn(own_text, F.when(F.col("gone").isNull(), F.col(own_text)).otherwise(rest))
    return cleaned.select(*plain.columns, F.coalesce(F.size("gone"), F.lit(0)).alias("n")).withColumn("n", F.greatest("n", F.lit(0))).toDF(*names, into)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that copy a longer passage of an earlier one."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return delete_repeats(docs, "doc_id")
