"""Deals rows into shards along a Hilbert curve, so that each shard covers a small range of every dimension.

A reader that filters on any of the dimensions can then skip most shards by their minima
and maxima.  The curve index comes from the row's metadata only; texts never move for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlens.session import scratch_path

BITS = 8


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (rows by dimensions, each below 2 ** bits).

    Skilling's transform: turn and mirror the axes from the highest bit down, then read the
    Gray code of the interleaved bits.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(n):
            high = (x[i] & bit) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where((x[n - 1] & bit) > 0, bit - 1, 0)
        bit >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            index = (index << 1) | ((x[i] >> b) & 1)
    return index


def along_curve(rows: DataFrame, dimensions: list[str], into: str = "curve", bits: int = BITS) -> DataFrame:
    """Adds the curve index of the integer columns ``dimensions``; values beyond 0 to 2 ** bits - 1 go to the ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [batch.column(d).fill_null(0).to_numpy(zero_copy_only=False) for d in dimensions]
            index = hilbert_index(np.clip(np.column_stack(cells), 0, 2**bits - 1), bits)
            yield batch.append_column(into, pa.array(index, pa.int64()))

    return rows.mapInArrow(run, f"{rows.schema.simpleString()[7:-1]},{into}:bigint")


def deal_rows(rows: DataFrame, order: list[str], shards: int) -> DataFrame:
    """Cuts the rows, sorted by ``order``, into runs whose lengths differ by one at most.

    Adds ``shard`` and ``slot`` (0 onwards in each shard).  ``order`` should end with a key, so that
    equal rows do not all fall into one range of the sort; rows equal in all of it may take any order.
    The rows are written once to the shared scratch folder, for their ranges must not change
    between counting and numbering.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "ranges")
    rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    # one row for each partition of the sort
    sizes = {r["range"]: r["count"] for r in ranged.groupBy("range").count().collect()}
    total, before, starts = sum(sizes.values()), 0, []
    for key in sorted(sizes):
        starts.append((key, before))
        before += sizes[key]
    offsets = F.broadcast(spark.createDataFrame(starts, "range int, before long"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    # shard s holds the places from ceil(s * total / shards) on
    shard = F.expr(f"place * {shards} DIV {max(total, 1)}").cast("int")
    first = F.expr(f"(shard * {total} + {shards - 1}) DIV {shards}")
    return (
        ranged.join(offsets, "range").withColumn("place", place).withColumn("shard", shard)
        .withColumn("slot", F.col("place") - first).drop("range", "before", "place")
    )


def _level(column: Column) -> Column:
    """Half-octaves: values a factor of about 1.4 apart fall into neighbouring cells."""
    return F.floor(2 * F.log2(F.greatest(F.coalesce(column, F.lit(0)), F.lit(0)) + 1)).cast("long")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shards all documents by language, source and length, with equal numbers of rows.

    Names become cells by a hash, so equal names share a cell.  Documents with equal text and
    metadata lie next to each other.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    cell = lambda name: F.pmod(F.xxhash64(F.coalesce(F.col(name), F.lit(""))), F.lit(2**BITS))
    facts = docs.select(
        "doc_id", (size + 16).alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        cell("lang").alias("lang_cell"), cell("source").alias("source_cell"), (4 * _level(size)).alias("size_cell"),
    )
    dealt = deal_rows(along_curve(facts, ["lang_cell", "source_cell", "size_cell"]), ["curve", "text_crc32", "doc_id"], shards)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )


def write_shards(docs: DataFrame, dealt: DataFrame, key: str, path: str) -> None:
    """Writes the documents as one folder for each shard, in curve order, for readers that prune by statistics."""
    joined = docs.join(dealt.select(key, "shard", "slot"), key)
    joined.repartition("shard").sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(path)
