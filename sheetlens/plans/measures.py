"""Statistics of the numeric order columns: describe, correlations, outliers, shape.

The measures are the typed order table's numeric columns in sheet order:
quantity, unit_price, revenue, cost, margin_rate, discount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.functions.parse import month_key
from sheetlens.operators import sketches, stats
from sheetlens.operators.quantiles import exact_percentiles
from sheetlens.plans import sqltext as q
from sheetlens.plans.orders import MEASURES, TYPED_COLUMNS, load_typed_orders
from sheetlens.session import checkpoint_root, scratch_path

# The first measures shown on shape and outlier reports.
SHAPE_MEASURES = MEASURES[:3]
OUTLIER_MEASURES = MEASURES[:4]
#: The largest summary there is, for percentiles that are near the exact ones in value, not only in rank.
LARGEST_SKETCH = 65_535

_NAMES = "(VALUES " + ", ".join(f"('{c}', {i})" for i, c in enumerate(MEASURES)) + ") AS names(column_name, pos)"
_LONG = (
    "long AS (UNPIVOT (SELECT " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MEASURES)
    + " FROM typed) ON " + ", ".join(MEASURES) + " INTO NAME column_name VALUE value)"
)


def describe_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """mean, median, sample std, min, quartiles and max of each measure."""
    return stats.describe(load_typed_orders(spark, tables_dir), MEASURES)


DESCRIBE_MEASURES_SQL = f"""WITH {q.TYPED}, {_LONG},
d AS (SELECT column_name, avg(value) AS mean, quantile_cont(value, 0.5) AS median, stddev_samp(value) AS std,
             min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
             quantile_cont(value, 0.75) AS p75, max(value) AS max FROM long GROUP BY 1)
SELECT names.column_name, mean, median, std, min, p25, p50, p75, max
FROM {_NAMES} LEFT JOIN d USING (column_name) ORDER BY pos"""


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every measure pair over rows where both are present."""
    return stats.correlation_pairs(load_typed_orders(spark, tables_dir), MEASURES)


def _pairs_sql() -> str:
    parts = []
    for i, a in enumerate(MEASURES):
        for b in MEASURES[i + 1:]:
            x = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN CAST({a} AS DOUBLE) END"
            y = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN CAST({b} AS DOUBLE) END"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, count({x}) AS n_pairs, "
                f"CASE WHEN stddev_samp({x}) * stddev_samp({y}) > 0 "
                f"THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END AS corr, "
                f"{len(parts)} AS pos FROM typed"
            )
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = f"WITH {q.TYPED}, p AS ({_pairs_sql()}) SELECT col_a, col_b, n_pairs, corr FROM p ORDER BY pos"


def strongest_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measure pair with the strongest correlation below perfect."""
    return stats.strongest_pair(load_typed_orders(spark, tables_dir), MEASURES)


STRONGEST_PAIR_SQL = f"""WITH {q.TYPED}, p AS ({_pairs_sql()})
SELECT col_a, col_b, corr FROM p WHERE corr IS NOT NULL AND abs(corr) < 1 ORDER BY abs(corr) DESC, pos LIMIT 1"""


def correlation_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Square correlation grid of the measures for the heatmap, diagonal included."""
    return stats.correlation_grid(load_typed_orders(spark, tables_dir), MEASURES)


CORRELATION_HEATMAP_SQL = f"""WITH {q.TYPED}, p AS ({_pairs_sql()}), {_LONG},
diag AS (SELECT column_name, CASE WHEN count(value) >= 2 AND stddev_samp(value) > 0 THEN 1.0 END AS corr
         FROM long GROUP BY 1)
SELECT col_a AS row_column, col_b AS col_column, corr FROM p
UNION ALL SELECT col_b, col_a, corr FROM p
UNION ALL SELECT names.column_name, names.column_name, diag.corr FROM {_NAMES} LEFT JOIN diag USING (column_name)"""


def skew_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongly skewed measures (|adjusted skewness| > 1) with direction."""
    return stats.skew_flags(load_typed_orders(spark, tables_dir), SHAPE_MEASURES)


def peak_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures whose maximum lies more than three population std above the mean."""
    return stats.peak_flags(load_typed_orders(spark, tables_dir), SHAPE_MEASURES)


_SHAPE_NAMES = "(VALUES " + ", ".join(f"('{c}', {i})" for i, c in enumerate(SHAPE_MEASURES)) + ") AS names(column_name, pos)"

SKEW_FLAGS_SQL = f"""WITH {q.TYPED}, {_LONG},
m AS (SELECT column_name, count(value) AS n, avg(value) AS mu FROM long GROUP BY 1),
c AS (SELECT l.column_name, n, avg(power(value - mu, 2)) AS m2, avg(power(value - mu, 3)) AS m3
      FROM long l JOIN m USING (column_name) GROUP BY l.column_name, n),
s AS (SELECT names.column_name, pos,
             CASE WHEN n >= 3 AND m2 > 0 THEN m3 / power(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2) END AS skew
      FROM {_SHAPE_NAMES} LEFT JOIN c USING (column_name))
SELECT column_name, skew, coalesce(abs(skew) > 1, FALSE) AS flagged,
       CASE WHEN abs(skew) > 1 AND skew > 0 THEN 'right-skewed' WHEN abs(skew) > 1 AND skew < 0 THEN 'left-skewed' END
         AS direction
FROM s ORDER BY pos"""

PEAK_FLAGS_SQL = f"""WITH {q.TYPED}, {_LONG},
m AS (SELECT column_name, max(value) AS max, avg(value) AS mean, stddev_pop(value) AS std_pop FROM long GROUP BY 1)
SELECT names.column_name, max, mean, std_pop, coalesce(std_pop <> 0 AND max > mean + 3 * std_pop, FALSE) AS flagged
FROM {_SHAPE_NAMES} LEFT JOIN m USING (column_name) ORDER BY pos"""


def zscore_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values more than two sample std from the mean per measure, with five examples."""
    return stats.zscore_anomalies(load_typed_orders(spark, tables_dir), MEASURES, ["upload_id", "line_no"])


ZSCORE_ANOMALIES_SQL = f"""WITH {q.TYPED},
lv AS (UNPIVOT (SELECT upload_id, line_no, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MEASURES)} FROM typed)
       ON {", ".join(MEASURES)} INTO NAME column_name VALUE value),
st AS (SELECT names.column_name, pos, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std
       FROM {_NAMES} LEFT JOIN lv USING (column_name) GROUP BY names.column_name, pos),
fl AS (SELECT lv.*, row_number() OVER (PARTITION BY lv.column_name ORDER BY upload_id, line_no) AS rn
       FROM lv JOIN st USING (column_name)
       WHERE st.n >= 3 AND st.std IS NOT NULL AND st.std <> 0 AND abs(value - st.mean) / st.std > 2.0),
agg AS (SELECT column_name, count(*) AS anomalies,
               list(value ORDER BY rn) FILTER (WHERE rn <= 5) AS examples FROM fl GROUP BY 1)
SELECT st.column_name, st.n, st.mean, st.std, CAST(coalesce(anomalies, 0) AS BIGINT) AS anomalies,
       CASE WHEN anomalies IS NULL THEN 0.0 ELSE 100.0 * anomalies / st.n END AS pct,
       coalesce(examples, CAST([] AS DOUBLE[])) AS examples
FROM st LEFT JOIN agg USING (column_name) ORDER BY pos"""


def iqr_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures with a small share of values outside the 1.5 IQR fences."""
    return stats.iqr_outlier_report(load_typed_orders(spark, tables_dir), OUTLIER_MEASURES)


_FENCES = """f AS (SELECT column_name, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM long GROUP BY 1),
fe AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM f),
o AS (SELECT fe.column_name, count(*) FILTER (WHERE value < lower OR value > upper) AS outliers
      FROM long JOIN fe USING (column_name) GROUP BY 1)"""

IQR_OUTLIER_REPORT_SQL = f"""WITH {q.TYPED}, {_LONG}, {_FENCES}
SELECT names.column_name, CAST(coalesce(n, 0) AS BIGINT) AS n, lower, upper, CAST(coalesce(outliers, 0) AS BIGINT) AS outliers,
       coalesce(n >= 8 AND q3 <> q1 AND outliers > 0 AND outliers <= 0.15 * n, FALSE) AS reported
FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(OUTLIER_MEASURES))}) AS names(column_name, pos)
LEFT JOIN fe USING (column_name) LEFT JOIN o USING (column_name) ORDER BY pos"""


def cap_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per measure: IQR fences, outlier count and whether values are capped."""
    return stats.cap_plan(load_typed_orders(spark, tables_dir), MEASURES)


CAP_OUTLIERS_SQL = f"""WITH {q.TYPED}, {_LONG}, {_FENCES}
SELECT names.column_name, q1, q3, lower, upper, CAST(coalesce(outliers, 0) AS BIGINT) AS outliers,
       coalesce(q3 - q1 <> 0 AND outliers > 0 AND outliers <= 0.05 * (SELECT count(*) FROM typed), FALSE) AS capped
FROM {_NAMES} LEFT JOIN fe USING (column_name) LEFT JOIN o USING (column_name) ORDER BY pos"""


def capped_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed order table with capped measures clipped to their fences."""
    typed = load_typed_orders(spark, tables_dir)
    return stats.apply_caps(typed, stats.cap_plan(typed, MEASURES).collect())


def usable_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which measures are usable business measures, and their semantics."""
    return stats.usable_measures(load_typed_orders(spark, tables_dir), MEASURES)


def headline_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline business metric by name priority, else by largest absolute total."""
    return stats.headline_metric(load_typed_orders(spark, tables_dir), MEASURES)


_USABLE_SQL = f"""{q.TYPED}, {_LONG},
c AS (SELECT column_name, value, count(*) AS k FROM long GROUP BY 1, 2),
d AS (SELECT column_name, max(k) / sum(k) AS dominant_share FROM c GROUP BY 1),
s AS (SELECT column_name, stddev_pop(value) AS std_pop, count(DISTINCT value) AS distinct_values,
             min(value) AS mn, max(value) AS mx, count(value) AS n, sum(abs(value)) AS abs_total FROM long GROUP BY 1),
u AS (SELECT names.column_name, pos, std_pop, coalesce(distinct_values, 0) AS distinct_values, dominant_share,
             NOT coalesce(coalesce(n, 0) = 0 OR std_pop = 0 OR (distinct_values <= 2 AND mn IN (0, 1) AND mx IN (0, 1))
                          OR dominant_share > 0.99, TRUE) AS usable,
             CASE WHEN regexp_matches(names.column_name, 'margin|conversion|rate') THEN 'rate'
                  WHEN regexp_matches(names.column_name, 'revenue|sales|amount|profit|cost|total|sum|units|quantity|count')
                  THEN 'additive' ELSE 'continuous' END AS semantics, abs_total
      FROM {_NAMES} LEFT JOIN s USING (column_name) LEFT JOIN d USING (column_name))"""

USABLE_MEASURES_SQL = f"""WITH {_USABLE_SQL}
SELECT column_name, std_pop, CAST(distinct_values AS BIGINT) AS distinct_values, dominant_share, usable, semantics
FROM u ORDER BY pos"""

HEADLINE_METRIC_SQL = f"""WITH {_USABLE_SQL},
words AS (SELECT * FROM (VALUES ('revenue', 0), ('sales', 1), ('amount', 2), ('profit', 3), ('cost', 4), ('price', 5),
                                ('total', 6)) AS w(word, wpos)),
ranked AS (SELECT u.column_name, u.pos, u.abs_total, min(wpos) AS wp FROM u LEFT JOIN words
             ON contains(lower(u.column_name), word) WHERE usable GROUP BY 1, 2, 3),
pick AS (SELECT column_name AS measure, CASE WHEN (SELECT count(wp) FROM ranked) > 0 THEN 'name'
                ELSE 'largest_abs_total' END AS rule, abs_total FROM ranked
         ORDER BY CASE WHEN (SELECT count(wp) FROM ranked) > 0 THEN coalesce(wp, 99) ELSE 0 END,
                  CASE WHEN (SELECT count(wp) FROM ranked) > 0 THEN 0 ELSE -abs_total END, pos LIMIT 1)
SELECT * FROM pick"""


def concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the leading value dominates the top five of region, category and sales rep."""
    return stats.concentration(load_typed_orders(spark, tables_dir), ["region", "product_category", "sales_rep"])


CONCENTRATION_SQL = f"""WITH {q.TYPED},
lv AS (SELECT 'region' AS column_name, 0 AS pos, region AS value FROM typed
       UNION ALL SELECT 'product_category', 1, product_category FROM typed
       UNION ALL SELECT 'sales_rep', 2, sales_rep FROM typed),
c AS (SELECT column_name, pos, value, count(*) AS cnt FROM lv GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value ASC NULLS LAST) AS rank FROM c),
t AS (SELECT * FROM r WHERE rank <= 5)
SELECT column_name, max(value) FILTER (WHERE rank = 1) AS leader, max(cnt) FILTER (WHERE rank = 1) AS leader_count,
       CAST(sum(cnt) AS BIGINT) AS top_five_count,
       100.0 * max(cnt) FILTER (WHERE rank = 1) / sum(cnt) AS concentration_pct
FROM t GROUP BY column_name, pos HAVING count(*) >= 2 ORDER BY pos"""


def dominant_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the most frequent value of each typed column (near-constant check)."""
    typed = load_typed_orders(spark, tables_dir)
    return stats.dominant_share(typed, [c for c in typed.columns if c not in ("upload_id", "line_no")])


def missing_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing values per typed column, flagged at 20 percent."""
    return stats.missing_ratio(load_typed_orders(spark, tables_dir))


MISSING_RATIO_SQL = f"""WITH {q.TYPED}, m AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) / count(*) AS missing_ratio FROM typed"
    for c in TYPED_COLUMNS)})
SELECT column_name, missing_ratio, missing_ratio >= 0.2 AS flagged,
       CAST(row_number() OVER (ORDER BY missing_ratio DESC, column_name) AS INTEGER) AS rank FROM m"""


def date_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end and whole-day span of each date column of the typed orders."""
    return stats.date_ranges(load_typed_orders(spark, tables_dir), ["order_ts", "received_at"])


DATE_RANGES_SQL = f"""WITH {q.TYPED},
d AS (SELECT 'order_ts' AS column_name, 0 AS pos, min(order_ts) AS lo, max(order_ts) AS hi FROM typed
      UNION ALL SELECT 'received_at', 1, min(received_at), max(received_at) FROM typed)
SELECT column_name, CAST(lo AS DATE) AS start, CAST(hi AS DATE) AS "end",
       CAST(floor(epoch_us(hi - lo) / 86400000000.0) AS INTEGER) AS days
FROM d WHERE lo IS NOT NULL ORDER BY pos"""


def box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot summary of revenue: min, quartiles, median, max and value count."""
    typed = load_typed_orders(spark, tables_dir)
    pct = exact_percentiles(typed, ["revenue"], [0.25, 0.5, 0.75])
    ext = typed.agg(F.min("revenue").alias("min"), F.max("revenue").alias("max"), F.count("revenue").alias("n"))
    return ext.join(pct.select("p_0", "p_1", "p_2"), how="left").select(
        "n", "min", F.col("p_0").alias("q1"), F.col("p_1").alias("median"), F.col("p_2").alias("q3"), "max"
    )


BOX_SUMMARY_SQL = f"""WITH {q.TYPED}
SELECT count(revenue) AS n, min(revenue) AS min, quantile_cont(revenue, 0.25) AS q1, quantile_cont(revenue, 0.5) AS median,
       quantile_cont(revenue, 0.75) AS q3, max(revenue) AS max FROM typed"""


def approx_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each measure in one pass over the table."""
    checkpoint_root(spark)
    # one row with a summary of each measure; it tells the ranks to ask for
    wide = load_typed_orders(spark, tables_dir).agg(*(F.struct(*sketches.summarize(m, LARGEST_SKETCH)).alias(m) for m in MEASURES)).checkpoint()
    sizes = wide.select(*(F.col(f"{m}.n").alias(m) for m in MEASURES)).first()
    rows = [
        F.struct(F.lit(m).alias("column_name"), F.col(f"{m}.n"), *(
            (sketches.interpolated(p, sizes[m], f"{m}.sketch") if sizes[m] else F.lit(None).cast("double")).alias(f"p{round(100 * p)}")
            for p in (0.25, 0.5, 0.75)
        )) for m in MEASURES
    ]
    return wide.select(F.explode(F.array(*rows)).alias("row")).select("row.*")


def add_to_monthly_summaries(rows: DataFrame, path: str, version: int) -> None:
    """Stores a summary of revenue for each month of the rows, beside those of earlier versions.

    A version that runs again replaces its own summaries.
    """
    dated = rows.where("order_ts IS NOT NULL AND revenue IS NOT NULL")
    dated.groupBy(month_key("order_ts").alias("month")).agg(*sketches.summarize("revenue")).write.mode("overwrite").parquet(f"{path}/v={version}")


def period_box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot figures of revenue for every month, quarter and year, from stored monthly summaries alone."""
    path = scratch_path(spark, "monthly-summaries")
    add_to_monthly_summaries(load_typed_orders(spark, tables_dir), path, 1)
    found = sketches.period_summaries(spark.read.parquet(path))
    return found.withColumnsRenamed({"least": "min_revenue", "most": "max_revenue"})
