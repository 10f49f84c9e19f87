"""Finds texts that are copies of each other, while documents keep arriving.

The stream's state has one entry for each distinct text ever seen and never forgets one: its
digest, the id of the document that stays, and the place where that document lies.  It is kept
on the executors' disks and saved to the checkpoint, so a later run, or one that
takes over from a lost machine, goes on from there.  Rows meet the state as counts by digest, so a
text that makes up a third of the corpus costs one row a task.  Where a digest was seen more than once,
the whole texts are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sheetlens.llm.blocks import slices
from sheetlens.llm.pieces import text_column, utf8_bytes
from sheetlens.session import scratch_path

Digest = Callable[[bytes], bytes]
#: State on local disk, with bounded memory for all of an executor's partitions together.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else each partition takes megabytes of disk in advance
}
FINGERPRINT = "digest binary, file string, place bigint"


def sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def _lowered(texts: pa.Array) -> Iterator[bytes]:
    """The bytes of each text with A-Z in lower case."""
    raw, bounds = utf8_bytes(texts)
    raw = memoryview(np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8))
    return (bytes(raw[a:b]) for a, b in zip(bounds, bounds[1:]))


def fingerprints(docs: DataFrame, key: str, text: str = "text", digest: Digest = sha256) -> DataFrame:
    """Id, digest and place of each document; ``docs`` comes from files, at once or as a stream."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = pa.array(map(digest, _lowered(text_column(batch, "text"))), pa.binary())
            yield batch.drop_columns(["text"]).add_column(1, "digest", found)

    located = docs.select(
        F.col(key).alias("id"), F.col(text).alias("text"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")
    )
    return located.mapInArrow(run, f"id {kind}, {FINGERPRINT}")


def start_grouping(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keeps the groups of equal digests up to date from a stream of fingerprints.

    Each batch writes the groups it changed to a folder of its own below ``out``; a batch that runs
    again after a failure replaces its folder.  The session of ``stream`` should have STATE_SETTINGS.
    """
    groups = stream.groupBy("digest").agg(F.max(F.struct("id", "file", "place")).alias("keeper"), F.count("*").alias("size"))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={number}")

    writer = groups.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_groups(spark: SparkSession, out: str) -> DataFrame:
    """Every group as its last batch left it: digest, size and keeper (id, file, place)."""
    written = spark.read.parquet(out)
    # a group only grows, so its last version is its largest
    return written.groupBy("digest").agg(F.max(F.struct("size", "keeper")).alias("last")).select("digest", "last.size", "last.keeper")


#: Bits of a digest that tell workers which texts to compare; their map has a fixed size of 2 MB.
MARK_BITS = 24
_MARK = f"cast(conv(hex(substring(digest, 1, {MARK_BITS // 8})), 16, 10) AS bigint) + 1"


def _shared_marks(groups: DataFrame) -> np.ndarray:
    """A bitmap of the beginnings of all digests that more than one document has."""
    marks = groups.where("size > 1").select(F.expr(_MARK).alias("mark"))
    parts = marks.groupBy(F.bitmap_bucket_number("mark").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    out = np.zeros(2**MARK_BITS // 8, np.uint8)
    for row in parts.collect():
        bits = np.frombuffer(row["bits"], np.uint8)
        out[(row["bucket"] - 1) * len(bits) :][: len(bits)] = bits
    return out


def _texts_of_shared(docs: DataFrame, text: str, groups: DataFrame, digest: Digest) -> DataFrame:
    """The texts whose digest is shared, each once for a slice of a task, and a few others with the same mark."""
    marks = docs.sparkSession.sparkContext.broadcast(_shared_marks(groups))

    def shared(found: bytes) -> bool:
        mark = int.from_bytes(found[: MARK_BITS // 8], "big")
        return bool(marks.value[mark >> 3] >> (mark & 7) & 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = {t: d for t in _lowered(text_column(batch, "text")) if shared(d := digest(t))}
            yield pa.RecordBatch.from_arrays([pa.array(rows.values(), pa.binary()), pa.array(rows, pa.binary())], ["digest", "content"])

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "digest binary, content binary")


def _by_whole_text(docs: DataFrame, key: str, text: str, unlike: DataFrame, digest: Digest) -> DataFrame:
    """Groups by the texts themselves, for documents whose digest stands for several texts."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = list(_lowered(text_column(batch, "text")))
            columns = [batch.column("id"), pa.array(map(digest, texts), pa.binary()), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "digest", "content"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {kind}, digest binary, content binary")
    rows = rows.join(unlike, "digest", "left_semi")
    groups = rows.groupBy("content").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, "content").select("id", "digest", "keep_id", "group_size")


def find_copies(
    spark: SparkSession, path: str, key: str, text: str = "text", digest: Digest = sha256, files_at_once: int | None = None
) -> DataFrame:
    """For every document of a Parquet table the one that stays of all with the same text.

    Returns ``id``, ``digest``, ``keep_id`` (the largest id of the group) and ``group_size``.  Texts are
    equal if they are after lower-casing A-Z; null counts as empty.  Every row stays: rows that
    repeat an id count each, and a null id stays only if its whole group has none.  Other columns are not read.
    ``files_at_once`` bounds a batch of the stream.  ``digest`` may be weaker than SHA-256: texts that share
    one by chance are told apart by comparing them.
    """
    docs = spark.read.parquet(path)
    run = scratch_path(spark, "copies")
    fingerprints(docs, key, text, digest).write.parquet(f"{run}/fingerprints")
    members = spark.read.parquet(f"{run}/fingerprints")

    session = spark.newSession()  # the settings of the state are this stream's alone
    partitions = {"spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}
    for name, value in (STATE_SETTINGS | partitions).items():
        session.conf.set(name, value)
    reader = session.readStream.schema(members.schema)
    reader = reader.option("maxFilesPerTrigger", files_at_once) if files_at_once else reader
    start_grouping(reader.parquet(f"{run}/fingerprints"), f"{run}/groups", f"{run}/state").awaitTermination()
    # read from a table, so that the join below may split a group that holds many rows
    current_groups(spark, f"{run}/groups").write.parquet(f"{run}/current")
    groups = spark.read.parquet(f"{run}/current")

    contents = _texts_of_shared(docs, text, groups, digest)
    unlike = contents.groupBy("digest").agg(F.min("content").alias("least"), F.max("content").alias("most")).where("least <> most")
    unlike.select("digest").write.parquet(f"{run}/unlike")
    unlike = spark.read.parquet(f"{run}/unlike")
    found = members.select("id", "digest").join(groups, "digest").select("id", "digest", F.col("keeper.id").alias("keep_id"), F.col("size").alias("group_size"))
    if unlike.isEmpty():
        return found
    return found.join(unlike, "digest", "left_anti").unionByName(_by_whole_text(docs, key, text, unlike, digest))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether the document stays."""
    found = find_copies(spark, f"{tables_dir}/documents.parquet", "doc_id")
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.expr("id <=> keep_id").alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
