"""Dashboard chart series over the typed order table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.operators import series
from sheetlens.operators.stats import correlation_grid
from sheetlens.plans import sqltext as q
from sheetlens.plans.orders import MEASURES, load_typed_orders

DATE_COLUMNS = ("order_ts", "received_at")
LINE_MEASURES = ("revenue", "quantity")
BAR_DIMENSIONS = ("region", "product_category", "returned")


def line_month_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue and quantity sums per month of each date column."""
    return series.line_month_series(load_typed_orders(spark, tables_dir), DATE_COLUMNS, LINE_MEASURES)


LINE_MONTH_SERIES_SQL = f"""WITH {q.TYPED},
d AS (SELECT 'order_ts' AS date_column, CAST(date_trunc('month', order_ts) AS DATE) AS month, revenue, quantity
      FROM typed WHERE order_ts IS NOT NULL
      UNION ALL SELECT 'received_at', CAST(date_trunc('month', received_at) AS DATE), revenue, quantity
      FROM typed WHERE received_at IS NOT NULL),
m AS (SELECT date_column, month, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue,
             CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS quantity FROM d GROUP BY 1, 2),
l AS (SELECT date_column, 'revenue' AS measure, month, revenue AS value FROM m
      UNION ALL SELECT date_column, 'quantity', month, quantity FROM m)
SELECT date_column, measure, month, value FROM l
QUALIFY count(*) OVER (PARTITION BY date_column, measure) >= 2"""


def bar_top_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest regions, categories and returned flags by revenue and by quantity."""
    return series.bar_top_series(load_typed_orders(spark, tables_dir), BAR_DIMENSIONS, LINE_MEASURES, 10)


BAR_TOP_SERIES_SQL = f"""WITH {q.TYPED},
d AS (SELECT 'region' AS dimension, region AS category, revenue, quantity FROM typed WHERE region IS NOT NULL
      UNION ALL SELECT 'product_category', product_category, revenue, quantity FROM typed WHERE product_category IS NOT NULL
      UNION ALL SELECT 'returned', CASE WHEN returned THEN 'true' ELSE 'false' END, revenue, quantity FROM typed
      WHERE returned IS NOT NULL),
t AS (SELECT dimension, category, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue,
             CAST(coalesce(sum(quantity), 0) AS DOUBLE) AS quantity FROM d GROUP BY 1, 2),
l AS (SELECT dimension, 'revenue' AS measure, category, revenue AS value FROM t
      UNION ALL SELECT dimension, 'quantity', category, quantity FROM t),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dimension, measure ORDER BY value DESC, category) AS INTEGER) AS rank FROM l)
SELECT dimension, measure, rank, category, value FROM r WHERE rank <= 10"""


def sorted_category_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per product category in descending, ascending and alphabetical order."""
    return series.sorted_category_series(load_typed_orders(spark, tables_dir), "product_category", "revenue")


SORTED_CATEGORY_SERIES_SQL = f"""WITH {q.TYPED},
g AS (SELECT product_category AS category, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS value FROM typed
      WHERE product_category IS NOT NULL GROUP BY 1)
SELECT 'desc' AS sort_order, CAST(row_number() OVER (ORDER BY value DESC, category) AS INTEGER) AS position, category, value FROM g
UNION ALL SELECT 'asc', CAST(row_number() OVER (ORDER BY value, category) AS INTEGER), category, value FROM g
UNION ALL SELECT 'alpha', CAST(row_number() OVER (ORDER BY category) AS INTEGER), category, value FROM g"""


def custom_bar_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by region under sum, mean, median, min, max and count, plus row counts."""
    return series.custom_bar_series(load_typed_orders(spark, tables_dir), "region", "revenue")


CUSTOM_BAR_SERIES_SQL = f"""WITH {q.TYPED}
SELECT region, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS sum, avg(revenue) AS mean, median(revenue) AS median,
       min(revenue) AS min, max(revenue) AS max, count(revenue) AS count, count(*) AS records
FROM typed GROUP BY region"""


def custom_line_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean revenue for each quantity value, in quantity order."""
    return series.custom_line_series(load_typed_orders(spark, tables_dir), "quantity", "revenue")


CUSTOM_LINE_SERIES_SQL = f"""WITH {q.TYPED},
g AS (SELECT quantity, avg(revenue) AS value, count(revenue) AS points FROM typed WHERE quantity IS NOT NULL GROUP BY 1)
SELECT quantity, value, points, CAST(row_number() OVER (ORDER BY quantity) AS INTEGER) AS position FROM g"""


def pie_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue share per product category (at most eight segments)."""
    return series.pie_series(load_typed_orders(spark, tables_dir), "product_category", "revenue")


PIE_SERIES_SQL = f"""WITH {q.TYPED},
g AS (SELECT product_category AS category, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS value FROM typed
      WHERE product_category IS NOT NULL GROUP BY 1)
SELECT category, value, CASE WHEN sum(value) OVER () <> 0 THEN 100.0 * value / sum(value) OVER () END AS share_pct FROM g"""


def histogram_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue in 35 equal-width bins, empty bins included."""
    return series.histogram_series(load_typed_orders(spark, tables_dir), "revenue", 35)


HISTOGRAM_SERIES_SQL = f"""WITH {q.TYPED},
v AS (SELECT revenue AS x FROM typed WHERE revenue IS NOT NULL),
e AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
w AS (SELECT lo, (hi - lo) / 35 AS w FROM e WHERE lo IS NOT NULL),
c AS (SELECT CAST(least(34, floor((x - lo) / w)) AS INTEGER) AS bin, count(*) AS n FROM v, w GROUP BY 1),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(35))
SELECT b.bin, lo + b.bin * w AS lower, lo + (b.bin + 1) * w AS upper, CAST(coalesce(n, 0) AS BIGINT) AS count
FROM b CROSS JOIN w LEFT JOIN c USING (bin) ORDER BY b.bin"""


def scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity against revenue for every row with both finite, labelled by region."""
    return series.scatter_points(load_typed_orders(spark, tables_dir), "quantity", "revenue", "region",
                                 ["upload_id", "line_no"])


def scatter_sample(spark: SparkSession, tables_dir: str, most: int = 5000) -> DataFrame:
    """The same chart with at most ``most`` points, an even sample that a browser can draw."""
    return series.scatter_points(load_typed_orders(spark, tables_dir), "quantity", "revenue", "region",
                                 ["upload_id", "line_no"], most)


SCATTER_POINTS_SQL = f"""WITH {q.TYPED}
SELECT upload_id, line_no, CAST(quantity AS DOUBLE) AS x, revenue AS y, coalesce(region, '(missing)') AS label
FROM typed WHERE quantity IS NOT NULL AND revenue IS NOT NULL"""


@dataclass
class ChartSpec:
    """One planned chart: its title, kind and the series it plots."""

    title: str
    kind: str
    data: DataFrame


def plan_charts(typed: DataFrame) -> list[ChartSpec]:
    """Plan the dashboard: monthly lines, top bars, pie (or why there is none), histogram,
    box, scatter and correlation heatmap (when at least three measures)."""
    dates = [f.name for f in typed.schema.fields if f.dataType.simpleString().startswith("timestamp")]
    specs = [
        ChartSpec("Monthly trends", "line", series.line_month_series(typed, dates, LINE_MEASURES)),
        ChartSpec("Top categories", "bar", series.bar_top_series(typed, BAR_DIMENSIONS, LINE_MEASURES)),
    ]
    try:
        specs.append(ChartSpec("Revenue share by category", "pie", series.pie_series(typed, "product_category", "revenue")))
    except series.ChartError as error:
        reason = typed.sparkSession.createDataFrame([(str(error),)], "reason string")
        specs.append(ChartSpec("Revenue share by category", "pie", reason))
    specs.append(ChartSpec("Revenue distribution", "histogram", series.histogram_series(typed, "revenue")))
    specs.append(ChartSpec("Quantity vs revenue", "scatter",
                           series.scatter_points(typed, "quantity", "revenue", "region", ["upload_id", "line_no"])))
    specs.append(ChartSpec("Correlation heatmap", "heatmap", correlation_grid(typed, MEASURES)))
    return specs


def _as_long(spec: ChartSpec) -> DataFrame:
    """A chart's rows in one shared shape: chart, kind, series, x, y, label."""
    d = spec.data
    if d.columns == ["reason"]:
        cols = [F.lit(None).cast(t).alias(c) for c, t in (("series", "string"), ("x", "string"), ("y", "double"))]
        cols.append(F.col("reason").alias("label"))
    elif spec.kind == "line":
        cols = [F.concat_ws(" / ", "date_column", "measure").alias("series"), F.col("month").cast("string").alias("x"),
                F.col("value").alias("y"), F.lit(None).cast("string").alias("label")]
    elif spec.kind == "bar":
        cols = [F.concat_ws(" / ", "dimension", "measure").alias("series"), F.col("category").alias("x"),
                F.col("value").alias("y"), F.col("rank").cast("string").alias("label")]
    elif spec.kind == "pie":
        cols = [F.lit("revenue").alias("series"), F.col("category").alias("x"), F.col("value").alias("y"),
                F.format_number("share_pct", 1).alias("label")]
    elif spec.kind == "histogram":
        cols = [F.lit("revenue").alias("series"), F.col("lower").cast("string").alias("x"),
                F.col("count").cast("double").alias("y"), F.col("bin").cast("string").alias("label")]
    elif spec.kind == "scatter":
        cols = [F.lit("quantity / revenue").alias("series"), F.col("x").cast("string").alias("x"), F.col("y"),
                F.col("label")]
    else:
        cols = [F.col("row_column").alias("series"), F.col("col_column").alias("x"), F.col("corr").alias("y"),
                F.lit(None).cast("string").alias("label")]
    return d.select(F.lit(spec.title).alias("chart"), F.lit(spec.kind).alias("kind"), *cols)


def chart_series_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All planned dashboard series in one long table (chart, kind, series, x, y, label)."""
    specs = plan_charts(load_typed_orders(spark, tables_dir))
    out = _as_long(specs[0])
    for spec in specs[1:]:
        out = out.unionByName(_as_long(spec))
    return out
