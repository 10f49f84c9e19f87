"""Monthly revenue after corrections, beside the figure first reported.

A later sheet may export an order again.  The lines of an order in one sheet are a version; the
latest version counts, and the earliest is what was first reported.  The monthly table can
be kept as a ledger: when new sheets arrive, the orders in them take back what they had added to
their months and add their new amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlens.functions.parse import month_key
from sheetlens.plans import sqltext as q
from sheetlens.plans.orders import SHEET_COLUMNS, type_rows
from sheetlens.plans.profiling import deduplicated_orders
from sheetlens.sources.tables import ORDER_COLUMNS, read_existing, read_table

AMOUNTS = ("first_revenue", "current_revenue", "orders", "revised_orders", "lines")


def order_versions(raw: DataFrame) -> DataFrame:
    """Revenue and lines of every order by sheet and month, from raw rows; rows repeated in a sheet count once."""
    typed = type_rows(deduplicated_orders(raw))
    return typed.groupBy("order_id", "upload_id", month_key("order_ts").alias("month")).agg(
        F.max("received_at").alias("received_at"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"), F.count("*").alias("lines")
    )


def monthly_amounts(versions: DataFrame) -> DataFrame:
    """What the orders add to each month; ``lines`` are those of first and current versions."""
    order = Window.partitionBy("order_id")
    known = versions.where("order_id IS NOT NULL").withColumn("time", F.max("received_at").over(Window.partitionBy("order_id", "upload_id")))
    version = F.struct("time", "upload_id")
    known = known.withColumn("first", version == F.min(version).over(order)).withColumn("current", version == F.max(version).over(order))
    unnamed = versions.where("order_id IS NULL").withColumns({"first": F.lit(True), "current": F.lit(True)})
    kept = known.drop("time").unionByName(unnamed).where("first OR current")
    named = F.col("current") & F.col("order_id").isNotNull()
    # an order's current version has one row for each month
    return kept.groupBy("month").agg(
        F.sum(F.when(F.col("first"), F.col("revenue")).otherwise(0.0)).alias("first_revenue"),
        F.sum(F.when(F.col("current"), F.col("revenue")).otherwise(0.0)).alias("current_revenue"),
        F.count_if(named).alias("orders"), F.count_if(named & ~F.col("first")).alias("revised_orders"), F.sum("lines").alias("lines"),
    )


def merge_sheets(spark: SparkSession, ledger: str, raw: DataFrame, version: int) -> None:
    """Adds whole new sheets to the ledger in the folder ``ledger``; sheets that it has are ignored.

    Writes the new order versions and, for the months that they change, what is taken back and added.
    A version of the ledger that was merged before is left as it is, so a merge can be run again.
    """
    changes = read_existing(spark, f"{ledger}/changes")
    if changes is not None and (changes.agg(F.max("v")).first()[0] or 0) >= version:
        return
    fresh = order_versions(raw)
    stored = read_existing(spark, f"{ledger}/versions")
    stored = fresh.limit(0) if stored is None else stored.where(F.col("v") < version).drop("v")
    fresh = fresh.join(stored.select("upload_id").distinct(), "upload_id", "left_anti")
    fresh.write.mode("overwrite").parquet(f"{ledger}/versions/v={version}")
    fresh = spark.read.schema(fresh.schema).parquet(f"{ledger}/versions/v={version}")
    before = stored.join(fresh.select("order_id").distinct(), "order_id", "left_semi")
    taken = monthly_amounts(before).select("month", *((-F.col(c)).alias(c) for c in AMOUNTS))
    both = taken.unionByName(monthly_amounts(before.unionByName(fresh))).groupBy("month").agg(*(F.sum(c).alias(c) for c in AMOUNTS))
    both.where(" OR ".join(f"{c} <> 0" for c in AMOUNTS)).write.mode("overwrite").parquet(f"{ledger}/changes/v={version}")


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The monthly revenue that the ledger's changes add up to."""
    months = spark.read.parquet(f"{ledger}/changes").groupBy("month").agg(*(F.sum(c).alias(c) for c in AMOUNTS))
    return months.where("lines > 0").drop("lines")


def restated_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue as first reported and after all corrections, with its orders and how many were revised."""
    return monthly_amounts(order_versions(read_table(spark, tables_dir, "retail_rows"))).drop("lines")


_FIRST_LINES = f"""SELECT {", ".join(c for c in ORDER_COLUMNS)} FROM retail_rows
  QUALIFY row_number() OVER (PARTITION BY upload_id, {", ".join(SHEET_COLUMNS)} ORDER BY line_no, received_at) = 1"""

RESTATED_MONTHLY_REVENUE_SQL = f"""WITH kept AS ({_FIRST_LINES}), typed AS ({q.typed_orders_select("kept")}),
t AS (SELECT *, strftime(order_ts, '%Y-%m') AS month FROM typed),
v AS (SELECT order_id, upload_id, max(received_at) AS time FROM t WHERE order_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY time, upload_id) AS a,
             row_number() OVER (PARTITION BY order_id ORDER BY time DESC, upload_id DESC) AS b FROM v),
j AS (SELECT t.*, t.order_id IS NULL OR r.a = 1 AS first, t.order_id IS NULL OR r.b = 1 AS current, r.a > 1 AS revised
      FROM t LEFT JOIN r ON t.order_id = r.order_id AND t.upload_id = r.upload_id)
SELECT month, CAST(coalesce(sum(revenue) FILTER (WHERE first), 0) AS DOUBLE) AS first_revenue,
       CAST(coalesce(sum(revenue) FILTER (WHERE current), 0) AS DOUBLE) AS current_revenue,
       count(DISTINCT order_id) FILTER (WHERE current) AS orders, count(DISTINCT order_id) FILTER (WHERE current AND revised) AS revised_orders
FROM j WHERE first OR current GROUP BY month"""
