"""Cleaning jobs over the order rows: fills, date repair and the full cleaning run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.operators import cleaning
from sheetlens.plans import sqltext as q
from sheetlens.plans.orders import MEASURES, load_typed_orders
from sheetlens.session import scratch_path
from sheetlens.sources.tables import read_table

MODE_COLUMNS = ("order_id", "region", "product_category", "product", "sku", "sales_rep", "notes", "returned")


def fill_median(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Writes the typed orders with numeric nulls replaced by their column's median; returns fill values and counts.

    ``path`` is the new table's folder, by default one in the scratch folder.
    """
    typed = load_typed_orders(spark, tables_dir)
    report = cleaning.median_fills(typed, MEASURES)
    rows = report.collect()
    filled = cleaning.apply_fills(typed, {r["column_name"]: r["fill_value"] for r in rows})
    filled.write.parquet(path or scratch_path(spark, "filled-by-median"))
    return spark.createDataFrame(rows, report.schema)


FILL_MEDIAN_SQL = f"""WITH {q.TYPED}, long AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS pos, CAST({c} AS DOUBLE) AS value FROM typed" for i, c in enumerate(MEASURES))})
SELECT column_name, coalesce(median(value), avg(value)) AS fill_value,
       CAST(CASE WHEN median(value) IS NULL THEN 0 ELSE count(*) - count(value) END AS BIGINT) AS filled
FROM long GROUP BY column_name, pos ORDER BY pos"""


def fill_mode(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Writes the typed orders with category, text and flag nulls replaced by the most frequent value; returns those and counts.

    ``path`` is the new table's folder, by default one in the scratch folder.
    """
    typed = load_typed_orders(spark, tables_dir)
    report = cleaning.mode_fills(typed, MODE_COLUMNS)
    rows = report.collect()
    fills = {r["column_name"]: r["fill_value"] == "true" if r["column_name"] == "returned" else r["fill_value"] for r in rows}
    cleaning.apply_fills(typed, fills).write.parquet(path or scratch_path(spark, "filled-by-mode"))
    return spark.createDataFrame(rows, report.schema)


FILL_MODE_SQL = f"""WITH {q.TYPED},
long AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS pos, CAST({c} AS VARCHAR) AS value FROM typed" if c != "returned" else
    f"SELECT '{c}', {i}, CASE WHEN returned THEN 'true' WHEN NOT returned THEN 'false' END FROM typed"
    for i, c in enumerate(MODE_COLUMNS))}),
c AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
m AS (SELECT column_name, value FROM c QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) = 1),
z AS (SELECT column_name, pos, count(*) FILTER (WHERE value IS NULL) AS nulls FROM long GROUP BY 1, 2)
SELECT z.column_name, coalesce(m.value, CASE WHEN z.column_name = 'returned' THEN 'false' ELSE 'Unknown' END) AS fill_value,
       CAST(nulls AS BIGINT) AS filled
FROM z LEFT JOIN m USING (column_name) ORDER BY pos"""


def fill_dates_forward_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing order dates filled from the previous dated row of the sheet, else the next."""
    typed = load_typed_orders(spark, tables_dir).select("upload_id", "line_no", "order_ts")
    filled = cleaning.fill_forward_back(typed, "upload_id", "line_no", "order_ts")
    return filled.select(
        "upload_id", "line_no", "order_ts_filled",
        (F.col("order_ts").isNull() & F.col("order_ts_filled").isNotNull()).alias("was_filled"),
    )


FILL_DATES_FORWARD_BACK_SQL = f"""WITH {q.TYPED},
f AS (SELECT upload_id, line_no, order_ts,
             last_value(order_ts IGNORE NULLS) OVER (PARTITION BY upload_id ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff,
             first_value(order_ts IGNORE NULLS) OVER (PARTITION BY upload_id ORDER BY line_no
                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS bf FROM typed)
SELECT upload_id, line_no, coalesce(order_ts, ff, bf) AS order_ts_filled,
       order_ts IS NULL AND coalesce(ff, bf) IS NOT NULL AS was_filled FROM f"""


def _clean(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, cleaning.CleaningReport]:
    return cleaning.clean_table(read_table(spark, tables_dir, "retail_rows"), keys=("upload_id", "line_no"), group_col="upload_id",
                                order_col="line_no", places=("line_no", "received_at"))


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows after the full cleaning run (names, placeholders, empty columns,
    duplicates, role-driven types, fills and outlier caps)."""
    table, _ = _clean(spark, tables_dir)
    return table


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters of the full cleaning run of the order rows, one (step, value) row each."""
    _, report = _clean(spark, tables_dir)
    return spark.createDataFrame(report.as_rows(), "step string, value bigint")
