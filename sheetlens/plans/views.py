"""Figures for every part of the order data that a dashboard can show: subtotals and KPI cards of each sheet and month."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sheetlens.functions import fmt
from sheetlens.functions.parse import month_key
from sheetlens.operators.aggregates import _pct_change
from sheetlens.operators.cubes import cube
from sheetlens.plans import sqltext as q
from sheetlens.plans.orders import TYPED_COLUMNS, load_typed_orders

CUBE_DIMENSIONS = ("month", "region", "product_category", "returned")
#: A segment card needs so many different segments.
SEGMENTS = (2, 50)


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by month, region, category and returned flag, in every combination and with all subtotals."""
    typed = load_typed_orders(spark, tables_dir).withColumn("month", month_key("order_ts"))
    return cube(typed, CUBE_DIMENSIONS, "revenue")


REVENUE_CUBE_SQL = f"""WITH {q.TYPED}, t AS (SELECT strftime(order_ts, '%Y-%m') AS month, region, product_category, returned, revenue FROM typed)
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in CUBE_DIMENSIONS)}) AS grouped_by,
       {", ".join(CUBE_DIMENSIONS)}, count(*) AS records, count(revenue) AS count_revenue,
       CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS sum_revenue, avg(revenue) AS mean_revenue, median(revenue) AS median_revenue
FROM t GROUP BY CUBE ({", ".join(CUBE_DIMENSIONS)})"""


@F.pandas_udf(StringType())
def _shown(kpi: pd.Series, raw: pd.Series, segment: pd.Series) -> pd.Series:
    """The text of each card."""
    styles = {
        "Records": fmt.thousands, "Data Quality": fmt.percent_text, "Growth": fmt.growth_text,
        "Average margin_rate": lambda x: fmt.percent_text(100 * x),
    }
    texts = [s[:18] if k == "Top Segment" else styles.get(k, lambda v: fmt.thousands(v, 2))(x) for k, x, s in zip(kpi, raw, segment)]
    return pd.Series(texts, dtype=object)


def view_cards(typed: DataFrame, sheet: str = "upload_id", date: str = "order_ts", measure: str = "revenue",
               rate: str = "margin_rate", segment: str = "region") -> DataFrame:
    """KPI cards of every sheet as a whole (month null) and of each of its months.

    Everything comes from one small table of sums by sheet, month and segment; the number of
    jobs doesn't depend on the number of sheets.  Rows without a date count for the sheet only.
    """
    filled = sum(F.col(c).isNotNull().cast("int") for c in typed.columns)
    sums = ("rows", "cells", "total", "n", "rates", "n_rates")
    base = typed.groupBy(sheet, month_key(date).alias("month"), F.col(segment).alias("segment")).agg(
        F.count("*").alias("rows"), F.sum(filled).alias("cells"), F.sum(measure).alias("total"), F.count(measure).alias("n"),
        F.sum(rate).alias("rates"), F.count(rate).alias("n_rates"),
    ).checkpoint()
    own = F.when(F.col("month").isNotNull(), F.struct(F.lit(False).alias("whole"), F.col("month")))
    whole = F.struct(F.lit(True).alias("whole"), F.lit(None).cast("string").alias("month"))
    views = base.select(sheet, F.explode(F.array_compact(F.array(whole, own))).alias("view"), "segment", *sums, F.col("month").alias("part"))

    segments = views.groupBy(sheet, "view", "segment").agg(*(F.sum(c).alias(c) for c in sums))
    best = F.min(F.when(F.col("segment").isNotNull(), F.struct((-F.coalesce("total", F.lit(0.0))).alias("minus"), "segment")))
    totals = segments.groupBy(sheet, "view").agg(*(F.sum(c).alias(c) for c in sums), F.count("segment").alias("segments"), best.alias("best"))
    months = views.where("view.whole AND part IS NOT NULL").groupBy(sheet, "view", "part").agg(F.coalesce(F.sum("total"), F.lit(0.0)).alias("value"))
    series = months.groupBy(sheet, "view").agg(
        F.count("*").alias("months"), F.min_by("value", "part").alias("first"), F.max_by("value", "part").alias("last")
    )
    known = totals.join(series, [sheet, "view"], "left")

    several = F.coalesce(F.col("months") >= 2, F.lit(False))
    some = F.col("n") > 0
    card = lambda name, raw, when=F.lit(True), of=F.lit(None).cast("string"): F.when(
        when, F.struct(F.lit(name).alias("kpi"), raw.cast("double").alias("raw_value"), of.alias("segment"))
    )
    cards = F.array_compact(F.array(
        card("Records", F.col("rows")),
        card("Data Quality", 100.0 * F.col("cells") / (F.col("rows") * len(typed.columns))),
        card(f"Total {measure}", F.col("total"), some),
        card(f"Average {measure}", F.try_divide("total", "n"), some),
        card(f"Average {rate}", F.try_divide("rates", "n_rates"), F.col("n_rates") > 0),
        card("Growth", _pct_change(F.col("last"), F.col("first")), some & several),
        card("Top Segment", F.abs("best.minus") * -F.signum("best.minus"), some & ~several & F.col("segments").between(*SEGMENTS), F.col("best.segment")),
    ))
    rows = known.select(sheet, "view.month", F.explode(cards).alias("card")).select(sheet, "month", "card.*")
    return rows.withColumn("value", _shown("kpi", "raw_value", "segment"))


def upload_kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI cards of every order sheet and of each of its months."""
    return view_cards(load_typed_orders(spark, tables_dir))


_CELLS = " + ".join(f"count({c})" for c in TYPED_COLUMNS)
_GROWTH = "CASE WHEN f = 0 THEN 0.0 ELSE (l - f) / abs(f) * 100 END"
UPLOAD_KPI_CARDS_SQL = f"""WITH {q.TYPED}, t AS (SELECT *, strftime(order_ts, '%Y-%m') AS m FROM typed),
x AS (SELECT *, NULL AS month, TRUE AS whole FROM t UNION ALL SELECT *, m, FALSE FROM t WHERE m IS NOT NULL),
s AS (SELECT upload_id, month, whole, count(*) AS rows, 100.0 * ({_CELLS}) / (count(*) * 18) AS quality, sum(revenue) AS total,
             avg(revenue) AS mean, avg(margin_rate) AS rate, count(DISTINCT m) AS months, count(DISTINCT region) AS regions
      FROM x GROUP BY 1, 2, 3),
p AS (SELECT upload_id, m, coalesce(sum(revenue), 0) AS v FROM t WHERE m IS NOT NULL GROUP BY 1, 2),
g AS (SELECT upload_id, arg_min(v, m) AS f, arg_max(v, m) AS l FROM p GROUP BY 1),
r AS (SELECT upload_id, month, whole, region, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS v FROM x WHERE region IS NOT NULL GROUP BY 1, 2, 3, 4
      QUALIFY row_number() OVER (PARTITION BY upload_id, month, whole ORDER BY v DESC, region) = 1),
c AS (SELECT upload_id, month, 'Records' AS kpi, CAST(rows AS DOUBLE) AS raw_value, NULL AS segment, format('{{:,}}', rows) AS value FROM s
UNION ALL SELECT upload_id, month, 'Data Quality', quality, NULL, printf('%.1f%%', quality) FROM s
UNION ALL SELECT upload_id, month, 'Total revenue', total, NULL, format('{{:,.2f}}', total) FROM s WHERE total IS NOT NULL
UNION ALL SELECT upload_id, month, 'Average revenue', mean, NULL, format('{{:,.2f}}', mean) FROM s WHERE mean IS NOT NULL
UNION ALL SELECT upload_id, month, 'Average margin_rate', rate, NULL, printf('%.1f%%', 100 * rate) FROM s WHERE rate IS NOT NULL
UNION ALL SELECT upload_id, NULL, 'Growth', {_GROWTH}, NULL, CASE WHEN round({_GROWTH}, 1) >= 0 THEN '▲ ' ELSE '▼ ' END || printf('%.1f%%', abs({_GROWTH}))
  FROM s JOIN g USING (upload_id) WHERE whole AND months >= 2 AND total IS NOT NULL
UNION ALL SELECT s.upload_id, s.month, 'Top Segment', r.v, r.region, substr(r.region, 1, 18)
  FROM s JOIN r ON s.upload_id = r.upload_id AND s.month IS NOT DISTINCT FROM r.month WHERE months < 2 AND regions BETWEEN 2 AND 50 AND total IS NOT NULL)
SELECT * FROM c"""
