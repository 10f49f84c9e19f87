"""Revenue reports over the typed order table: pivots, growth, rankings, trends.

Each job reads the raw order rows, types them (``typed_orders``) and applies
one generic operator with the order sheet's roles: ``revenue`` is the
headline measure, ``region`` and ``product_category`` the dimensions and
``order_ts`` the order date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.operators import aggregates as agg
from sheetlens.operators.matrices import wide_correlations
from sheetlens.plans import sqltext as q
from sheetlens.plans.orders import load_typed_orders

MEASURE = "revenue"
DATE = "order_ts"
DIMENSIONS = ("region", "product_category")


def pivot_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by region: sum, mean, median, count, share of total; top 10 by sum."""
    return agg.category_pivot(load_typed_orders(spark, tables_dir), "region", MEASURE, top_n=10)


PIVOT_BY_CATEGORY_SQL = f"""WITH {q.TYPED},
g AS (SELECT region, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS sum_revenue, avg(revenue) AS mean_revenue,
             median(revenue) AS median_revenue, count(revenue) AS count_revenue
      FROM typed GROUP BY region),
t AS (SELECT sum(revenue) AS total FROM typed),
r AS (SELECT g.*, CASE WHEN total > 0 THEN 100.0 * sum_revenue / total ELSE 0.0 END AS share_pct,
             CAST(row_number() OVER (ORDER BY sum_revenue DESC, region ASC NULLS LAST) AS INTEGER) AS rank
      FROM g, t)
SELECT * FROM r WHERE rank <= 10 ORDER BY rank"""


def pivot_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by calendar month of the order date: sum, mean, count."""
    return agg.month_pivot(load_typed_orders(spark, tables_dir), DATE, MEASURE)


PIVOT_BY_MONTH_SQL = f"""WITH {q.TYPED}
SELECT strftime(order_ts, '%Y-%m') AS month, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS sum_revenue,
       avg(revenue) AS mean_revenue, count(revenue) AS count_revenue
FROM typed WHERE order_ts IS NOT NULL GROUP BY 1 ORDER BY 1"""


def record_count_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per region with their share of all rows, top 10."""
    return agg.record_count_pivot(load_typed_orders(spark, tables_dir), "region", top_n=10)


RECORD_COUNT_PIVOT_SQL = f"""WITH {q.TYPED},
g AS (SELECT region, count(*) AS record_count FROM typed GROUP BY region),
r AS (SELECT region, record_count, 100.0 * record_count / (SELECT count(*) FROM typed) AS share_pct,
             CAST(row_number() OVER (ORDER BY record_count DESC, region ASC NULLS LAST) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 10 ORDER BY rank"""

MONTHLY_SQL = f"""{q.TYPED},
m AS (SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month_start,
             CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS value
      FROM typed WHERE order_ts IS NOT NULL GROUP BY 1),
s AS (SELECT *, row_number() OVER (ORDER BY month_start) AS idx, count(*) OVER () AS k,
             lag(value) OVER (ORDER BY month_start) AS prev FROM m)"""


def growth_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of monthly revenue, first to last month and previous to last month."""
    return agg.growth(load_typed_orders(spark, tables_dir), DATE, MEASURE, "sum")


GROWTH_MONTHLY_SQL = f"""WITH {MONTHLY_SQL}
SELECT f.value AS first_value, l.prev AS prev_value, l.value AS last_value,
       CASE WHEN f.value = 0 THEN 0.0 ELSE (l.value - f.value) / abs(f.value) * 100 END AS growth_pct,
       CASE WHEN l.prev = 0 THEN 0.0 ELSE (l.value - l.prev) / abs(l.prev) * 100 END AS mom_pct,
       f.month_start AS start, l.month_start AS "end", CAST(l.k AS INTEGER) AS periods
FROM s f JOIN s l ON f.idx = 1 AND l.idx = l.k WHERE l.k >= 2"""


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five regions by total revenue."""
    return agg.ranked_totals(load_typed_orders(spark, tables_dir), "region", MEASURE, 5, ascending=False)


def bottom_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bottom five regions by total revenue."""
    return agg.ranked_totals(load_typed_orders(spark, tables_dir), "region", MEASURE, 5, ascending=True)


def _ranked_sql(direction: str) -> str:
    return f"""WITH {q.TYPED},
g AS (SELECT region, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS total FROM typed WHERE region IS NOT NULL GROUP BY 1),
r AS (SELECT region, total, CAST(row_number() OVER (ORDER BY total {direction}, region ASC) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 5 ORDER BY rank"""


TOP_CATEGORIES_SQL = _ranked_sql("DESC")
BOTTOM_CATEGORIES_SQL = _ranked_sql("ASC")


def segment_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which segments (region and category) sell well on the same days: correlation of their daily revenue."""
    typed = load_typed_orders(spark, tables_dir).where("order_ts IS NOT NULL AND revenue IS NOT NULL")
    named = [F.coalesce(F.col(c), F.lit("(missing)")) for c in ("region", "product_category")]
    segments = typed.select(F.to_date("order_ts").alias("day"), F.concat_ws(" / ", *named).alias("segment"), "revenue")
    daily = segments.groupBy("day").pivot("segment").agg(F.sum("revenue"))
    return wide_correlations(daily, sorted(c for c in daily.columns if c != "day"))


SEGMENT_CORRELATIONS_SQL = f"""WITH {q.TYPED},
d AS (SELECT CAST(order_ts AS DATE) AS day, coalesce(region, '(missing)') || ' / ' || coalesce(product_category, '(missing)') AS segment,
             sum(revenue) AS revenue
      FROM typed WHERE order_ts IS NOT NULL AND revenue IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT segment FROM d),
p AS (SELECT a.segment AS col_a, b.segment AS col_b, count(*) AS n, corr(a.revenue, b.revenue) AS r,
             min(a.revenue) < max(a.revenue) AND min(b.revenue) < max(b.revenue) AS varies
      FROM d a JOIN d b ON a.day = b.day AND a.segment < b.segment GROUP BY ALL)
SELECT x.segment AS col_a, y.segment AS col_b, coalesce(n, 0) AS n_pairs, CASE WHEN n >= 2 AND varies THEN r END AS corr
FROM s x JOIN s y ON x.segment < y.segment LEFT JOIN p ON p.col_a = x.segment AND p.col_b = y.segment"""


def performers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best and worst region by revenue, best share of the total, region count."""
    return agg.performers(load_typed_orders(spark, tables_dir), "region", MEASURE)


PERFORMERS_SQL = f"""WITH {q.TYPED},
g AS (SELECT region, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS total FROM typed WHERE region IS NOT NULL GROUP BY 1),
o AS (SELECT *, row_number() OVER (ORDER BY total DESC, region ASC) AS i, count(*) OVER () AS k,
             sum(total) OVER () AS s FROM g)
SELECT t.region AS top, t.total AS top_value,
       CASE WHEN t.s = 0 THEN 0.0 ELSE 100.0 * t.total / t.s END AS top_share,
       w.region AS worst, w.total AS worst_value, t.k AS categories
FROM o t JOIN o w ON t.i = 1 AND w.i = w.k"""


def segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five segments of revenue per dimension (region, product_category)."""
    return agg.segments(load_typed_orders(spark, tables_dir), DIMENSIONS, MEASURE, 5)


SEGMENTS_SQL = f"""WITH {q.TYPED},
tot AS (SELECT sum(revenue) AS r, count(*) AS n FROM typed),
g AS (SELECT 'region' AS dimension, region AS category, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS total,
             avg(revenue) AS average, count(revenue) AS record_count FROM typed WHERE region IS NOT NULL GROUP BY 2
      UNION ALL
      SELECT 'product_category', product_category, CAST(coalesce(sum(revenue), 0) AS DOUBLE), avg(revenue),
             count(revenue) FROM typed WHERE product_category IS NOT NULL GROUP BY 2),
r AS (SELECT g.*, CASE WHEN r > 0 THEN 100.0 * total / r ELSE 0.0 END AS share_of_measure,
             100.0 * record_count / n AS share_of_records,
             CAST(row_number() OVER (PARTITION BY dimension ORDER BY total DESC, category ASC) AS INTEGER) AS rank
      FROM g, tot)
SELECT * FROM r WHERE rank <= 5 ORDER BY dimension, rank"""


def trend_halves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend verdicts on monthly revenue: halves and last-versus-first month."""
    return agg.trend_halves(load_typed_orders(spark, tables_dir), DATE, MEASURE)


TREND_HALVES_SQL = f"""WITH {MONTHLY_SQL},
h AS (SELECT max(k) AS months,
             CAST(coalesce(sum(value) FILTER (WHERE idx <= floor(k / 2)), 0) AS DOUBLE) AS first_half,
             CAST(coalesce(sum(value) FILTER (WHERE idx > floor(k / 2)), 0) AS DOUBLE) AS second_half,
             max(value) FILTER (WHERE idx = 1) AS f, max(value) FILTER (WHERE idx = k) AS l FROM s),
v AS (SELECT CAST(months AS INTEGER) AS months, first_half, second_half,
             CASE WHEN first_half > 0 THEN (second_half - first_half) / first_half * 100 END AS half_growth_pct,
             CASE WHEN f = 0 THEN 0.0 ELSE (l - f) / abs(f) * 100 END AS span_pct FROM h WHERE months >= 2)
SELECT months, first_half, second_half, half_growth_pct,
       CASE WHEN half_growth_pct > 5 THEN 'up' WHEN half_growth_pct < -5 THEN 'down'
            WHEN half_growth_pct IS NOT NULL THEN 'flat' END AS half_verdict,
       span_pct,
       CASE WHEN span_pct > 5 THEN 'up' WHEN span_pct < -5 THEN 'down' WHEN span_pct IS NOT NULL THEN 'flat' END
         AS span_verdict
FROM v"""


def month_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose revenue deviates from the average month by 30 percent or more."""
    return agg.month_deviation(load_typed_orders(spark, tables_dir), DATE, MEASURE)


MONTH_DEVIATION_SQL = f"""WITH {MONTHLY_SQL},
a AS (SELECT *, avg(value) OVER () AS av FROM s),
d AS (SELECT strftime(month_start, '%Y-%m') AS month, strftime(month_start, '%B %Y') AS label, value AS revenue,
             (value - av) / abs(av) * 100 AS deviation_pct FROM a WHERE k >= 3 AND av <> 0)
SELECT *, abs(deviation_pct) >= 30 AS flagged,
       CASE WHEN abs(deviation_pct) >= 30 AND deviation_pct > 0 THEN 'spike'
            WHEN abs(deviation_pct) >= 30 AND deviation_pct < 0 THEN 'drop' END AS kind
FROM d ORDER BY month"""
