"""Business reports joining orders with prices and targets, KPI cards, fact sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlens.functions.parse import month_key, whole_days
from sheetlens.functions.text import strip_space
from sheetlens.operators import kpis
from sheetlens.operators.stats import headline_metric
from sheetlens.plans import sqltext as q
from sheetlens.plans.orders import MEASURES, load_typed_orders
from sheetlens.sources.tables import read_table

FACT_DIMENSIONS = ("region", "product_category", "sales_rep")


def kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, data quality, total and average revenue, and first-to-last month growth."""
    return kpis.kpi_cards(load_typed_orders(spark, tables_dir), "revenue", "order_ts", "additive", "region")


_NULL_CELLS = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in (
    "upload_id", "line_no", "order_id", "order_ts", "region", "product_category", "product", "sku", "quantity",
    "unit_price", "revenue", "cost", "margin_rate", "discount", "returned", "sales_rep", "notes", "received_at"))

KPI_CARDS_SQL = f"""WITH {q.TYPED},
s AS (SELECT count(*) AS rows, round(100.0 * ({_NULL_CELLS}) / (count(*) * 18), 2) AS m,
             sum(revenue) AS total, avg(revenue) AS mean FROM typed),
mo AS (SELECT CAST(date_trunc('month', order_ts) AS DATE) AS ms, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS v
       FROM typed WHERE order_ts IS NOT NULL GROUP BY 1),
g AS (SELECT arg_min(v, ms) AS f, arg_max(v, ms) AS l, min(ms) AS a, max(ms) AS b, count(*) AS k FROM mo),
gg AS (SELECT CASE WHEN f = 0 THEN 0.0 ELSE (l - f) / abs(f) * 100 END AS g, a, b FROM g WHERE k >= 2)
SELECT 'Records' AS kpi, CAST(rows AS DOUBLE) AS raw_value, format('{{:,}}', rows) AS value,
       '18 columns analyzed' AS note FROM s
UNION ALL SELECT 'Data Quality', 100 - m, printf('%.1f%%', 100 - m), 'Completeness score' FROM s
UNION ALL SELECT 'Total revenue', total, format('{{:,.2f}}', total), 'Sum of revenue' FROM s
UNION ALL SELECT 'Average revenue', mean, format('{{:,.2f}}', mean), 'Avg revenue' FROM s
UNION ALL SELECT 'Growth', g, CASE WHEN round(g, 1) >= 0 THEN '▲ ' ELSE '▼ ' END || printf('%.1f%%', abs(g)),
       strftime(a, '%Y-%m-%d') || ' → ' || strftime(b, '%Y-%m-%d') FROM gg"""


def kpi_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metric contract behind the KPI cards, with expected KPIs that are unavailable."""
    typed = load_typed_orders(spark, tables_dir)
    head = headline_metric(typed, MEASURES).first()
    dates = [f.name for f in typed.schema.fields if f.dataType.simpleString().startswith("timestamp")]
    return kpis.kpi_contract(typed, head["measure"] if head else None, dates)


def fact_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-measure sum, mean, min, max and the top five groups by revenue of three dimensions."""
    typed = load_typed_orders(spark, tables_dir)
    wide = typed.agg(*[
        e for c in MEASURES for e in (
            F.count(c).alias(f"{c}__n"), F.sum(F.col(c).cast("double")).alias(f"{c}__sum"),
            F.avg(F.col(c).cast("double")).alias(f"{c}__mean"), F.min(F.col(c).cast("double")).alias(f"{c}__min"),
            F.max(F.col(c).cast("double")).alias(f"{c}__max"),
        )
    ])
    stat = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(item).alias("item"), F.col(f"{c}__{item}").alias("value"),
                 F.col(f"{c}__n").alias("n"))
        for c in MEASURES for item in ("sum", "mean", "min", "max")
    ])).alias("s")).select("s.*").where(F.col("n") > 0)
    stat = stat.select(F.lit("stat").alias("section"), "column_name", "item", "value")
    long = typed.select(
        "revenue", *[F.col(d).cast("string").alias(d) for d in FACT_DIMENSIONS]
    ).unpivot(["revenue"], list(FACT_DIMENSIONS), "column_name", "item").where(F.col("item").isNotNull())
    totals = long.groupBy("column_name", "item").agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("value"))
    w = Window.partitionBy("column_name").orderBy(F.col("value").desc(), F.col("item").asc())
    top = totals.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 5)
    return stat.unionByName(top.select(F.lit("top").alias("section"), "column_name", "item", "value"))


FACT_SHEET_SQL = f"""WITH {q.TYPED},
st AS ({" UNION ALL ".join(
    f"SELECT 'stat' AS section, '{c}' AS column_name, '{item}' AS item, {fn}(CAST({c} AS DOUBLE)) AS value, "
    f"count({c}) AS n FROM typed"
    for c in MEASURES for item, fn in (("sum", "sum"), ("mean", "avg"), ("min", "min"), ("max", "max")))}),
lv AS ({" UNION ALL ".join(f"SELECT '{d}' AS column_name, {d} AS item, revenue FROM typed WHERE {d} IS NOT NULL"
                          for d in FACT_DIMENSIONS)}),
t AS (SELECT column_name, item, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS value FROM lv GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY value DESC, item) AS rn FROM t)
SELECT section, column_name, item, value FROM st WHERE n > 0
UNION ALL SELECT 'top', column_name, item, value FROM r WHERE rn <= 5"""


def target_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per region against the regional targets sheet, with attainment percent."""
    typed = load_typed_orders(spark, tables_dir)
    actual = (
        typed.where(F.col("region").isNotNull() & F.col("order_ts").isNotNull())
        .groupBy(F.lower(strip_space("region")).alias("region_key"), month_key("order_ts").alias("month"))
        .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("actual"))
    )
    targets = (
        read_table(spark, tables_dir, "region_targets")
        .groupBy(F.lower(strip_space("region")).alias("region_key"), F.col("month"))
        .agg(F.max(F.when(~F.isnan("target_revenue"), F.col("target_revenue"))).alias("target"))
    )
    both = actual.join(targets, ["region_key", "month"], "full_outer").withColumn(
        "actual", F.coalesce("actual", F.lit(0.0))
    )
    pct = F.when(F.col("target").isNotNull() & (F.col("target") != 0), F.lit(100.0) * F.col("actual") / F.col("target"))
    return both.select("region_key", "month", "actual", "target", pct.alias("attainment_pct"))


TARGET_ATTAINMENT_SQL = f"""WITH {q.TYPED},
a AS (SELECT lower(region) AS region_key, strftime(order_ts, '%Y-%m') AS month,
             CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS actual
      FROM typed WHERE region IS NOT NULL AND order_ts IS NOT NULL GROUP BY 1, 2),
t AS (SELECT lower({q.strip('region')}) AS region_key, month,
             max(CASE WHEN NOT isnan(target_revenue) THEN target_revenue END) AS target FROM region_targets GROUP BY 1, 2)
SELECT coalesce(a.region_key, t.region_key) AS region_key, coalesce(a.month, t.month) AS month,
       coalesce(actual, 0.0) AS actual, target,
       CASE WHEN target IS NOT NULL AND target <> 0 THEN 100.0 * coalesce(actual, 0.0) / target END AS attainment_pct
FROM a FULL OUTER JOIN t ON a.region_key = t.region_key AND a.month = t.month"""


def price_deviation_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average charged price per SKU against its (lowest) list price.

    Both sides are aggregated to one row per SKU key before the join, so a
    SKU holding a large share of the order rows is reduced map-side and never
    skews the join.
    """
    typed = load_typed_orders(spark, tables_dir)
    key = F.upper(strip_space("sku"))
    charged = typed.where(F.col("sku").isNotNull()).groupBy(key.alias("sku_key")).agg(
        F.count("*").alias("lines"), F.avg("unit_price").alias("avg_unit_price")
    )
    listed = read_table(spark, tables_dir, "price_list").where(F.col("sku").isNotNull()).groupBy(
        key.alias("sku_key")
    ).agg(F.min("list_price").alias("list_price"))
    joined = charged.join(listed, "sku_key")
    dev = F.when(
        F.col("avg_unit_price").isNotNull() & F.col("list_price").isNotNull() & (F.col("list_price") != 0),
        F.lit(100.0) * (F.col("avg_unit_price") - F.col("list_price")) / F.col("list_price"),
    )
    return joined.select("sku_key", "lines", "avg_unit_price", "list_price", dev.alias("deviation_pct"))


PRICE_DEVIATION_BY_SKU_SQL = f"""WITH {q.TYPED},
c AS (SELECT upper(sku) AS sku_key, count(*) AS lines, avg(unit_price) AS avg_unit_price FROM typed
      WHERE sku IS NOT NULL GROUP BY 1),
l AS (SELECT upper({q.strip('sku')}) AS sku_key, min(list_price) AS list_price FROM price_list WHERE sku IS NOT NULL GROUP BY 1)
SELECT sku_key, lines, avg_unit_price, list_price,
       CASE WHEN avg_unit_price IS NOT NULL AND list_price IS NOT NULL AND list_price <> 0
            THEN 100.0 * (avg_unit_price - list_price) / list_price END AS deviation_pct
FROM c JOIN l USING (sku_key)"""


def return_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of returned lines and returned revenue per product category."""
    typed = load_typed_orders(spark, tables_dir)
    out = typed.groupBy("product_category").agg(
        F.count("*").alias("lines"),
        F.count("returned").alias("known"),
        F.count(F.when(F.col("returned"), 1)).alias("returned_lines"),
        F.coalesce(F.sum(F.when(F.col("returned"), F.col("revenue"))), F.lit(0.0)).alias("returned_revenue"),
    )
    return out.select(
        "product_category", "lines", "known", "returned_lines",
        F.when(F.col("known") > 0, F.col("returned_lines") / F.col("known")).alias("return_rate"), "returned_revenue",
    )


RETURN_RATE_BY_CATEGORY_SQL = f"""WITH {q.TYPED}
SELECT product_category, count(*) AS lines, count(returned) AS known, count(*) FILTER (WHERE returned) AS returned_lines,
       CASE WHEN count(returned) > 0 THEN count(*) FILTER (WHERE returned) / count(returned) END AS return_rate,
       CAST(coalesce(sum(revenue) FILTER (WHERE returned), 0) AS DOUBLE) AS returned_revenue
FROM typed GROUP BY product_category"""


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after the order date rows arrive, per order month."""
    typed = load_typed_orders(spark, tables_dir).where(F.col("order_ts").isNotNull())
    delay = whole_days("received_at", "order_ts")
    return typed.groupBy(month_key("order_ts").alias("month")).agg(
        F.count("*").alias("lines"),
        F.count(F.when(delay > 7, 1)).alias("late_7d"),
        F.count(F.when(delay > 30, 1)).alias("late_30d"),
        F.max(delay).alias("max_delay_days"),
        F.min(delay).alias("min_delay_days"),
    )


LATE_ARRIVAL_PROFILE_SQL = f"""WITH {q.TYPED},
d AS (SELECT strftime(order_ts, '%Y-%m') AS month,
             CAST(floor(epoch_us(received_at - order_ts) / 86400000000.0) AS BIGINT) AS delay FROM typed
      WHERE order_ts IS NOT NULL)
SELECT month, count(*) AS lines, count(*) FILTER (WHERE delay > 7) AS late_7d, count(*) FILTER (WHERE delay > 30) AS late_30d,
       max(delay) AS max_delay_days, min(delay) AS min_delay_days FROM d GROUP BY month"""


def monthly_order_sketches(typed: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per month: exact line count and mergeable HyperLogLog sketches of orders and reps.

    The sketches of different parts or stream batches combine with
    ``hll_union_agg``, so a month's estimate can be kept up to date without
    re-reading old rows.
    """
    dated = typed.where(F.col("order_ts").isNotNull())
    return dated.groupBy(month_key("order_ts").alias("month")).agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg(F.concat(F.lit("v"), "order_id"), lg_k).alias("orders_sketch"),
        F.hll_sketch_agg(F.concat(F.lit("v"), "sales_rep"), lg_k).alias("reps_sketch"),
    )


def merge_order_sketches(parts: DataFrame) -> DataFrame:
    """Combine monthly sketch rows from several parts into one row per month."""
    return parts.groupBy("month").agg(
        F.sum("lines").alias("lines"),
        F.hll_union_agg("orders_sketch").alias("orders_sketch"),
        F.hll_union_agg("reps_sketch").alias("reps_sketch"),
    )


def approx_orders_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct orders and sales reps per month, with exact line counts."""
    sketches = monthly_order_sketches(load_typed_orders(spark, tables_dir))
    return sketches.select(
        "month", "lines",
        F.hll_sketch_estimate("orders_sketch").cast("double").alias("approx_orders"),
        F.hll_sketch_estimate("reps_sketch").cast("double").alias("approx_reps"),
    )
