"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlens.session import scratch_path


def connected(links: DataFrame) -> DataFrame:
    """The least ``id`` of the connected group of every id in ``links`` (columns id, other), as column ``root``.

    Each round hangs the neighbours of every id onto the least of them (large star, small
    star), which never adds links and ends after about as many rounds as the longest path has
    bits.  Rounds are written to the shared scratch folder.  Ids without links are not returned.
    """
    spark = links.sparkSession
    edges, before = links.where("id <> other").select("id", "other").distinct(), None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("id"), F.col("id").alias("other")))
        edges = _hang(both, larger=True)
        edges = _hang(edges.select(F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")), larger=False)
        path = scratch_path(spark, "links")
        edges.write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.withColumnRenamed("other", "root")
        before = now


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    least = edges.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("least"))
    joined = edges.join(least, "id")
    moved = joined.where("other > id") if larger else joined
    moved = moved.select(F.col("other").alias("id"), F.col("least").alias("other"))
    # the small star also hangs the id itself
    return (moved if larger else moved.unionByName(least.withColumnRenamed("least", "other"))).where("id <> other").distinct()
