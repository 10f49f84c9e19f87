"""Recorded steps and dashboard filters applied to the typed order table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.functions.text import strip_space
from sheetlens.operators import transforms as tf
from sheetlens.operators.profile import detect_roles
from sheetlens.operators.roles import carry_roles, column_roles, complete_roles, keep_roles
from sheetlens.plans import sqltext as q
from sheetlens.plans.orders import load_typed_orders
from sheetlens.session import scratch_path
from sheetlens.sources.tables import read_table

PRICE_COLUMNS = ("product_name", "category", "list_price", "tax_rate", "supplier")


def select_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep region, order_id, revenue (in that order), then rename revenue to net_revenue."""
    steps = [
        {"op": "select", "columns": ["region", "order_id", "revenue"]},
        {"op": "rename", "old": "revenue", "new": "net_revenue"},
    ]
    result = tf.replay(load_typed_orders(spark, tables_dir), steps)
    if result.errors:
        raise tf.StepError(result.errors[0])
    return result.frame


SELECT_RENAME_SQL = f"WITH {q.TYPED} SELECT region, order_id, revenue AS net_revenue FROM typed"


def split_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sales_rep cut at every single space into trimmed parts, as wide as the widest row."""
    typed = load_typed_orders(spark, tables_dir)
    with_parts, _ = tf.split_parts(typed, "sales_rep", " ")
    return with_parts.select("upload_id", "line_no", "sales_rep", "parts")


SPLIT_COLUMN_SQL = f"""WITH {q.TYPED}, s AS (SELECT upload_id, line_no, sales_rep, string_split(sales_rep, ' ') AS p FROM typed),
w AS (SELECT max(len(p)) AS w FROM s)
SELECT upload_id, line_no, sales_rep,
       CASE WHEN sales_rep IS NULL THEN list_transform(range(w), lambda i: CAST(NULL AS VARCHAR))
            ELSE list_transform(range(w), lambda i: {q.strip('p[i + 1]')}) END AS parts
FROM s, w"""


def merge_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """region and sales_rep joined by ' @ ' into one text column, nulls as ''."""
    typed = load_typed_orders(spark, tables_dir)
    merged = tf.merge_columns(typed, ["region", "sales_rep"], " @ ", "merged")
    return merged.select("upload_id", "line_no", "merged")


MERGE_COLUMNS_SQL = f"""WITH {q.TYPED}
SELECT upload_id, line_no, coalesce(region, '') || ' @ ' || coalesce(sales_rep, '') AS merged FROM typed"""


def range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with revenue between 100 and 1000 inclusive (bounds given swapped)."""
    typed = load_typed_orders(spark, tables_dir)
    return tf.range_filter(typed, "revenue", 1000, 100).select("upload_id", "line_no", "revenue")


RANGE_FILTER_SQL = f"WITH {q.TYPED} SELECT upload_id, line_no, revenue FROM typed WHERE revenue BETWEEN 100 AND 1000"


def filter_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with region North, WEST or no region, that were returned."""
    typed = load_typed_orders(spark, tables_dir)
    kept = tf.filter_members(typed, {"region": ["North", "WEST", None], "returned": [True]})
    return kept.select("upload_id", "line_no", "region")


FILTER_MEMBERS_SQL = f"""WITH {q.TYPED} SELECT upload_id, line_no, region FROM typed
WHERE (region IN ('North', 'WEST') OR region IS NULL) AND returned"""


def filter_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows ordered during March 2024."""
    typed = load_typed_orders(spark, tables_dir)
    kept = tf.filter_date_range(typed, "order_ts", dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    return kept.select("upload_id", "line_no", "order_ts")


FILTER_DATE_RANGE_SQL = f"""WITH {q.TYPED} SELECT upload_id, line_no, order_ts FROM typed
WHERE order_ts >= TIMESTAMP '2024-03-01 00:00:00' AND order_ts < TIMESTAMP '2024-04-01 00:00:00'"""


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region choices left after keeping returned rows, sorted, null last."""
    typed = load_typed_orders(spark, tables_dir)
    return tf.filter_options(tf.filter_members(typed, {"returned": [True]}), "region")


FILTER_OPTIONS_SQL = f"""WITH {q.TYPED}, d AS (SELECT DISTINCT region FROM typed WHERE returned)
SELECT region, CAST(row_number() OVER (ORDER BY region ASC NULLS LAST) AS INTEGER) AS position FROM d"""


def _price_join(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    typed = load_typed_orders(spark, tables_dir).select("upload_id", "line_no", "sku", "revenue")
    prices = read_table(spark, tables_dir, "price_list")
    joined = tf.join_tables(typed, prices, "sku", "sku", how)
    return joined.select("upload_id", "line_no", "sku", "revenue", *PRICE_COLUMNS)


def join_price_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row with the matching price-list rows (null-safe, repeated keys multiply)."""
    return _price_join(spark, tables_dir, "left")


def join_price_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows that match a price-list row on SKU, once per match."""
    return _price_join(spark, tables_dir, "inner")


def _price_join_sql(how: str) -> str:
    return f"""WITH {q.TYPED}
SELECT t.upload_id, t.line_no, t.sku, t.revenue, p.product_name, p.category, p.list_price, p.tax_rate, p.supplier
FROM typed t {how} JOIN price_list p ON t.sku IS NOT DISTINCT FROM p.sku"""


JOIN_PRICE_LEFT_SQL = _price_join_sql("LEFT")
JOIN_PRICE_INNER_SQL = _price_join_sql("INNER")

# A recorded edit session: join the price list, label rows by region and rep,
# keep mid-size orders, then keep and rename the report columns.
RECORDED_STEPS = (
    {"op": "join", "left_key": "sku", "right_key": "sku", "how": "left"},
    {"op": "merge", "columns": ["region", "sales_rep"], "sep": " @ ", "new_name": "owner"},
    {"op": "range", "column": "revenue", "min": 1000, "max": 100},
    {"op": "split", "column": "owner", "sep": " @ "},
    {"op": "select", "columns": ["upload_id", "line_no", "order_id", "owner 1", "owner 2", "revenue", "list_price"]},
    {"op": "rename", "old": "owner 1", "new": "region_label"},
)


def replay_steps(spark: SparkSession, tables_dir: str, steps=RECORDED_STEPS) -> DataFrame:
    """Replay a recorded step list on the typed orders; stop at the first failing step."""
    typed = load_typed_orders(spark, tables_dir)
    prices = read_table(spark, tables_dir, "price_list")
    ops = [dict(op, right=prices) if op.get("op") == "join" else dict(op) for op in steps]
    result = tf.replay(typed, ops)
    if result.errors:
        raise tf.StepError(result.errors[0])
    return result.frame


REPLAY_STEPS_SQL = f"""WITH {q.TYPED}, j AS (
  SELECT t.*, coalesce(t.region, '') || ' @ ' || coalesce(t.sales_rep, '') AS owner, p.list_price
  FROM typed t LEFT JOIN price_list p ON t.sku IS NOT DISTINCT FROM p.sku)
SELECT upload_id, line_no, order_id, {q.strip("string_split(owner, ' @ ')[1]")} AS region_label,
       {q.strip("string_split(owner, ' @ ')[2]")} AS "owner 2", revenue, list_price
FROM j WHERE revenue BETWEEN 100 AND 1000"""


def price_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every SKU of the orders with its price rows, and the listed SKU that was probably meant where there is none.

    The price list is indexed a second time by trimmed upper-case SKU; only SKUs without a price look there.
    """
    orders = load_typed_orders(spark, tables_dir).groupBy("sku").agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    )
    prices = read_table(spark, tables_dir, "price_list").select(F.col("sku").alias("listed"))
    exact = prices.groupBy("listed").agg(F.count("*").alias("found"))
    matched = orders.join(exact, F.col("sku").eqNullSafe(F.col("listed")), "left").select(
        "sku", "lines", "revenue", F.coalesce("found", F.lit(0)).alias("price_rows"),
        # null where a price was found, so that the next join passes these rows by
        F.when(F.col("found").isNull(), F.upper(strip_space("sku"))).alias("plain"),
    )
    alike = prices.groupBy(F.upper(strip_space("listed")).alias("plain")).agg(F.min("listed").alias("suggestion"))
    return matched.join(alike, "plain", "left").drop("plain")


PRICE_MATCH_AUDIT_SQL = f"""WITH {q.TYPED},
o AS (SELECT sku, count(*) AS lines, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue FROM typed GROUP BY sku),
m AS (SELECT o.*, (SELECT count(*) FROM price_list p WHERE p.sku IS NOT DISTINCT FROM o.sku) AS price_rows FROM o)
SELECT *, CASE WHEN price_rows = 0 THEN
  (SELECT min(p.sku) FROM price_list p WHERE upper({q.strip("p.sku")}) = upper({q.strip("m.sku")})) END AS suggestion FROM m"""


def lasting_roles(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Roles of the raw order columns after typing, a rename, a merge and a way through files.

    ``path`` is the new table's folder, by default one in the scratch folder.
    """
    raw = read_table(spark, tables_dir, "retail_rows")
    raw = keep_roles(raw, {r["column_name"]: r["role"] for r in detect_roles(raw).collect()})
    typed = carry_roles(raw, load_typed_orders(spark, tables_dir), {"order_ts": "order_date", "margin_rate": "margin"})
    changed = tf.replay(typed, [
        {"op": "rename", "old": "unit_price", "new": "paid"},
        {"op": "merge", "columns": ["region", "product_category"], "sep": " / ", "new_name": "market"},
    ])
    path = path or scratch_path(spark, "table-with-roles")
    complete_roles(changed.frame).write.parquet(path)
    return column_roles(spark.read.parquet(path))
