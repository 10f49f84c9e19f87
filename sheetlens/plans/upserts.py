"""Current-orders table: a later re-export of an order replaces all its earlier lines.

Each order sheet may re-export an order with all its lines and revised
values.  The current table keeps, per order_id, the version (the lines of one
order in one sheet) with the latest arrival time.  It is maintained from an
append-only lines table keyed by (upload_id, line_no): merging a batch adds
unseen lines and recomputes only the orders the batch touches, so applying a
batch twice, or the same rows split into any batches in any order, gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.plans import sqltext as q
from sheetlens.plans.orders import load_typed_orders
from sheetlens.sources.tables import read_existing

LINE_KEY = ["upload_id", "line_no"]
CURRENT_SCHEMA = (
    "order_id string, upload_id bigint, last_received timestamp_ntz, n_lines bigint, revenue double, versions bigint"
)


def current_orders(lines: DataFrame) -> DataFrame:
    """One row per order_id from its typed lines: the latest version and the number of versions."""
    versions = lines.where(F.col("order_id").isNotNull()).groupBy("order_id", "upload_id").agg(
        F.max("received_at").alias("last_received"),
        F.count("*").alias("n_lines"),
        F.sum("revenue").alias("revenue"),
    )
    pick = F.struct("last_received", "upload_id")
    best = versions.groupBy("order_id").agg(
        F.max_by(F.struct("upload_id", "last_received", "n_lines", "revenue"), pick).alias("v"),
        F.count("*").alias("versions"),
    )
    return best.select("order_id", "v.upload_id", "v.last_received", "v.n_lines", "v.revenue", "versions")


def merge_batch(lines: DataFrame, current: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of typed lines; returns the lines to append and the new current table.

    Lines already stored are ignored; only orders with new lines are
    recomputed and replace their previous row.
    """
    fresh = batch.dropDuplicates(LINE_KEY).join(lines.select(*LINE_KEY), LINE_KEY, "left_anti")
    touched = fresh.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    recomputed = current_orders(lines.unionByName(fresh).join(touched, "order_id", "left_semi"))
    kept = current.join(touched, "order_id", "left_anti")
    return fresh, kept.unionByName(recomputed)


def empty_tables(spark: SparkSession, like: DataFrame) -> tuple[DataFrame, DataFrame]:
    return spark.createDataFrame([], like.schema), spark.createDataFrame([], CURRENT_SCHEMA)


def upsert_to_path(spark: SparkSession, table_dir: str, batch: DataFrame, version: int) -> str:
    """Merge a batch into the persistent tables under ``table_dir`` and write version ``version``.

    A version holds its new lines and the whole current table in folders of its own, so readers keep a consistent
    snapshot while a merge runs, and a merge that fails half-way leaves the
    previous version in place.  A version names its batch: one that is already
    merged is left as it is, so a batch can be run again.
    """
    base = table_dir.rstrip("/")
    previous = latest_version(spark, base)
    if previous is not None and version <= previous:
        return f"{base}/current/v={previous}"
    if previous is None:
        lines, current = empty_tables(spark, batch)
    else:
        # lines of a merge that failed half-way have a higher version
        lines = spark.read.parquet(f"{base}/lines").where(F.col("v") <= previous).drop("v")
        current = spark.read.parquet(f"{base}/current/v={previous}")
    fresh, current = merge_batch(lines, current, batch)
    fresh.write.mode("overwrite").parquet(f"{base}/lines/v={version}")
    current.write.mode("overwrite").parquet(f"{base}/current/v={version}")
    return f"{base}/current/v={version}"


def latest_version(spark: SparkSession, base: str) -> int | None:
    """The highest version number merged under ``base``; None before the first merge."""
    table = read_existing(spark, f"{base}/current")
    return None if table is None else table.agg(F.max("v")).first()[0]


def upsert_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-orders table of all typed order rows."""
    return current_orders(load_typed_orders(spark, tables_dir))


UPSERT_ORDERS_SQL = f"""WITH {q.TYPED},
v AS (SELECT order_id, upload_id, max(received_at) AS last_received, count(*) AS n_lines, sum(revenue) AS revenue
      FROM typed WHERE order_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_received DESC, upload_id DESC) AS rn,
             count(*) OVER (PARTITION BY order_id) AS versions FROM v)
SELECT order_id, upload_id, last_received, n_lines, revenue, versions FROM r WHERE rn = 1"""
