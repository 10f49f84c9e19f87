"""Profiles of the raw order and staff rows: structure, roles, parse reports.

These jobs look at the sheets as delivered (before typing), which is what a
reporting service needs to decide how to read a new upload: which columns
hold money, dates, flags or categories, how much is missing, and which raw
texts fail to parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.functions import parse as cell
from sheetlens.operators import profile
from sheetlens.plans import sqltext as q
from sheetlens.plans.orders import SHEET_COLUMNS, normalize_frame
from sheetlens.session import scratch_path
from sheetlens.sources.tables import ORDER_COLUMNS, RAW_SCHEMAS, read_table

ORDER_TEXT_COLUMNS = tuple(
    c for c in ORDER_COLUMNS
    if c not in ("upload_id", "line_no", "quantity", "revenue", "cost", "discount", "received_at")
)
STAFF_COLUMNS = tuple(part.strip().split(" ")[0] for part in RAW_SCHEMAS["staff_rows"].split(","))
STAFF_TEXT_COLUMNS = tuple(
    c for c in STAFF_COLUMNS if c not in ("upload_id", "age", "performance_rating", "leave_days")
)


def _orders(spark, tables_dir):
    return read_table(spark, tables_dir, "retail_rows")


def _staff(spark, tables_dir):
    return read_table(spark, tables_dir, "staff_rows")


def _order_types() -> dict[str, str]:
    return {p.strip().split(" ")[0]: p.strip().split(" ")[1] for p in RAW_SCHEMAS["retail_rows"].split(",")}


def _values_sql(names) -> str:
    return "(VALUES " + ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(names)) + ")"


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, non-null, missing and distinct counts of each raw order column."""
    return profile.column_profile(_orders(spark, tables_dir))


def _present_sql(c: str, t: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END" if t == "double" else c


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, '{t if t != 'timestamp_ntz' else 'timestamp_ntz'}'"
    f" AS data_type, count({_present_sql(c, t)}) AS non_null, count(*) - count({_present_sql(c, t)}) AS missing, "
    f"count(DISTINCT {_present_sql(c, t)}) AS distinct_values FROM retail_rows"
    for i, (c, t) in enumerate((c, _order_types()[c]) for c in ORDER_COLUMNS)
)


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, missing cells and completeness of the raw order rows."""
    return profile.dataset_overview(_orders(spark, tables_dir))


DATASET_OVERVIEW_SQL = (
    "WITH m AS (SELECT count(*) AS rows, "
    + " + ".join(
        f"count(*) FILTER (WHERE {c} IS NULL" + (f" OR isnan({c}))" if _order_types()[c] == "double" else ")")
        for c in ORDER_COLUMNS
    )
    + f" AS missing_cells FROM retail_rows) SELECT rows, CAST({len(ORDER_COLUMNS)} AS INTEGER) AS columns, "
    "CAST(missing_cells AS BIGINT) AS missing_cells, "
    f"100.0 * missing_cells / (rows * {len(ORDER_COLUMNS)}) AS missing_pct, "
    f"100.0 - 100.0 * missing_cells / (rows * {len(ORDER_COLUMNS)}) AS completeness_pct FROM m"
)


def drop_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which raw order columns hold no value after text normalisation."""
    return profile.empty_columns(normalize_frame(_orders(spark, tables_dir)))


DROP_EMPTY_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count("
    + (q.clean(c) if _order_types()[c] == "string" else _present_sql(c, _order_types()[c]))
    + f") = 0 AS all_missing, {i} AS pos FROM retail_rows"
    for i, c in enumerate(ORDER_COLUMNS)
)
DROP_EMPTY_COLUMNS_SQL = f"SELECT column_name, all_missing FROM ({DROP_EMPTY_COLUMNS_SQL}) ORDER BY pos"


def detect_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business role of every raw order column, from one profiling pass."""
    return profile.detect_roles(_orders(spark, tables_dir))


def _role_sql(c: str, t: str) -> str:
    low = c.lower()
    text = c if t == "string" else (f"CASE WHEN isnan({c}) THEN NULL ELSE CAST({c} AS VARCHAR) END" if t == "double"
                                    else f"CAST({c} AS VARCHAR)")
    w = f"lower({q.strip(text)})"
    words = "('true','false','yes','no','y','n','0','1')"
    pct_name = any(k in low for k in ("rate", "percent", "margin"))
    cur_name = any(k in low for k in ("revenue", "sales", "price", "cost", "amount", "profit", "total"))
    dates = ", ".join(f"count({q.date_in(q.strip(text), layout)})" for layout in q.DATE_LAYOUTS)
    numeric = t in ("bigint", "double")
    return f"""SELECT '{c}' AS column_name, CASE
  WHEN count({text}) = 0 THEN 'text'
  WHEN count(DISTINCT {w}) BETWEEN 1 AND 2 AND count(*) FILTER (WHERE {w} IS NOT NULL AND {w} NOT IN {words}) = 0
    THEN 'boolean'
  WHEN {str(t.startswith('timestamp')).upper()} THEN 'datetime'
  WHEN {str(numeric and pct_name).upper()} THEN 'percentage'
  WHEN {str(numeric).upper()} THEN 'numeric'
  WHEN count(*) FILTER (WHERE regexp_matches({text}, '{_PCT_RE}')) >= 0.75 * count({text}) THEN 'percentage'
  WHEN (count(*) FILTER (WHERE regexp_matches({text}, '{_CUR_RE}')) >= 0.75 * count({text}) OR {str(cur_name).upper()})
       AND count({q.money(text)}) >= 0.65 * count(*) THEN 'currency'
  WHEN greatest({dates}) >= 0.8 * count(*) THEN 'datetime'
  WHEN count(DISTINCT {text}) <= 30 OR count(DISTINCT {text}) <= 0.35 * count(*) THEN 'categorical'
  ELSE 'text' END AS role FROM retail_rows"""


def structure_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, role counts, missing share and date/measure presence of the raw order rows."""
    return profile.structure_snapshot(_orders(spark, tables_dir))


def value_pattern_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent, currency, money-parse rates and yes/no likeness of each raw text column."""
    return profile.value_pattern_rates(_orders(spark, tables_dir))


_PCT_RE = "^\\s*-?\\d+(\\.\\d+)?\\s*%\\s*$"
_CUR_RE = "^\\s*[$€£₹¥]?\\s*-?(\\d{1,3}(,\\d{3})*|\\d+)(\\.\\d+)?\\s*$"


def _bool_like_sql(c: str) -> str:
    w = f"lower({q.strip(c)})"
    return (
        f"(count(DISTINCT {w}) BETWEEN 1 AND 2 AND "
        f"count(*) FILTER (WHERE {w} IS NOT NULL AND {w} NOT IN ('true','false','yes','no','y','n','0','1')) = 0)"
    )


DETECT_ROLES_SQL = " UNION ALL ".join(_role_sql(c, _order_types()[c]) for c in ORDER_COLUMNS)

VALUE_PATTERN_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"CASE WHEN count({c}) > 0 THEN count(*) FILTER (WHERE regexp_matches({c}, '{_PCT_RE}')) / count({c}) END AS percent_rate, "
    f"CASE WHEN count({c}) > 0 THEN count(*) FILTER (WHERE regexp_matches({c}, '{_CUR_RE}')) / count({c}) END AS currency_rate, "
    f"count({q.money(c)}) / count(*) AS money_parse_rate, {_bool_like_sql(c)} AS bool_like FROM retail_rows"
    for c in ORDER_TEXT_COLUMNS
)


def date_parse_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows each text column parses in each date layout, best layout flagged."""
    return profile.date_parse_rates(_orders(spark, tables_dir), "retail_rows").unionByName(
        profile.date_parse_rates(_staff(spark, tables_dir), "staff_rows")
    )


def _date_rates_sql(table: str, cols) -> str:
    parts = []
    for i, c in enumerate(cols):
        for j, layout in enumerate(q.DATE_LAYOUTS):
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{layout[0]}' AS format, "
                f"count({q.date_in(q.strip(c), layout)}) / count(*) AS parse_rate, {i} AS cpos, {j} AS fpos FROM {table}"
            )
    return " UNION ALL ".join(parts)


DATE_PARSE_RATES_SQL = f"""WITH r AS ({_date_rates_sql('retail_rows', ORDER_TEXT_COLUMNS)} UNION ALL
{_date_rates_sql('staff_rows', STAFF_TEXT_COLUMNS)}),
b AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY parse_rate DESC, fpos) = 1 AS best FROM r)
SELECT table_name, column_name, format, parse_rate, best FROM b ORDER BY table_name, cpos, fpos"""


def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct values, unique ratio and category/dimension decisions per column."""
    return profile.cardinality(_orders(spark, tables_dir), "retail_rows").unionByName(
        profile.cardinality(_staff(spark, tables_dir), "staff_rows")
    )


def _card_sql(table: str, cols, types) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(DISTINCT {_present_sql(c, types[c])}) AS distinct_values FROM {table}"
        for c in cols
    )


_STAFF_TYPES = {p.strip().split(" ")[0]: p.strip().split(" ")[1] for p in RAW_SCHEMAS["staff_rows"].split(",")}

COLUMN_CARDINALITY_SQL = f"""WITH c AS ({_card_sql('retail_rows', ORDER_COLUMNS, _order_types())} UNION ALL
{_card_sql('staff_rows', STAFF_COLUMNS, _STAFF_TYPES)})
SELECT table_name, column_name, rows, distinct_values, distinct_values / rows AS unique_ratio,
       distinct_values <= 30 OR distinct_values / rows <= 0.35 AS low_cardinality,
       distinct_values BETWEEN 2 AND 50 AS dimension_ok FROM c"""


def approx_column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values of every raw text column, in one pass."""
    return profile.approx_cardinality(_orders(spark, tables_dir), ORDER_TEXT_COLUMNS)


def parse_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct unit_price and salary text with its number and row count."""
    return profile.value_report(_orders(spark, tables_dir), "unit_price", cell.parse_money, "retail_rows").unionByName(
        profile.value_report(_staff(spark, tables_dir), "salary", cell.parse_money, "staff_rows")
    )


PARSE_MONEY_SQL = f"""SELECT 'retail_rows' AS table_name, 'unit_price' AS column_name, unit_price AS raw_value,
  {q.money('unit_price')} AS value, count(*) AS rows FROM retail_rows GROUP BY unit_price
UNION ALL SELECT 'staff_rows', 'salary', salary, {q.money('salary')}, count(*) FROM staff_rows GROUP BY salary"""


def parse_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct margin text with its fraction and row count."""
    return profile.value_report(_orders(spark, tables_dir), "margin", cell.parse_percent)


PARSE_PERCENT_SQL = f"""SELECT margin AS raw_value, {q.percent('margin')} AS value, count(*) AS rows
FROM retail_rows GROUP BY margin"""


def parse_booleans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct returned and attrition text with its boolean and row count."""
    return profile.value_report(_orders(spark, tables_dir), "returned", cell.parse_bool, "retail_rows").unionByName(
        profile.value_report(_staff(spark, tables_dir), "attrition", cell.parse_bool, "staff_rows")
    )


PARSE_BOOLEANS_SQL = f"""SELECT 'retail_rows' AS table_name, 'returned' AS column_name, returned AS raw_value,
  {q.boolean('returned')} AS value, count(*) AS rows FROM retail_rows GROUP BY returned
UNION ALL SELECT 'staff_rows', 'attrition', attrition, {q.boolean('attrition')}, count(*) FROM staff_rows GROUP BY attrition"""


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct order_date and hire_date text with its timestamp, validity and count."""
    return profile.date_value_report(_orders(spark, tables_dir), "order_date", "retail_rows").unionByName(
        profile.date_value_report(_staff(spark, tables_dir), "hire_date", "staff_rows")
    )


PARSE_DATES_SQL = f"""WITH r AS (
  SELECT 'retail_rows' AS table_name, 'order_date' AS column_name, order_date AS raw_value,
         CAST({q.date('order_date')} AS TIMESTAMP) AS value, count(*) AS rows FROM retail_rows GROUP BY order_date
  UNION ALL SELECT 'staff_rows', 'hire_date', hire_date, CAST({q.date('hire_date')} AS TIMESTAMP), count(*)
  FROM staff_rows GROUP BY hire_date)
SELECT table_name, column_name, raw_value, value, raw_value IS NOT NULL AND value IS NULL AS newly_invalid, rows FROM r"""


def coerce_numeric_text(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Writes the staff rows with text columns as doubles where at least 75 percent of rows read as plain numbers.

    Returns that share for every text column.  ``path`` is the new table's folder, by default one in the scratch folder.
    """
    staff = _staff(spark, tables_dir)
    plan = profile.coerce_plan(staff)
    rows = plan.collect()
    converted = [r["column_name"] for r in rows if r["converted"]]
    profile.apply_coercion(staff, converted).write.parquet(path or scratch_path(spark, "coerced-staff"))
    return spark.createDataFrame(rows, plan.schema)


COERCE_NUMERIC_TEXT_SQL = "SELECT column_name, parse_rate, parse_rate >= 0.75 AS converted FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS pos, count({q.plain_number(q.strip(c))}) / count(*) AS parse_rate FROM staff_rows"
    for i, c in enumerate(STAFF_TEXT_COLUMNS)
) + ") ORDER BY pos"


def dedupe_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical rows within each sheet: first line, copies and removed count."""
    raw = _orders(spark, tables_dir)
    groups = raw.groupBy("upload_id", *SHEET_COLUMNS).agg(
        F.min("line_no").alias("first_line_no"), F.count("*").alias("copies")
    )
    return groups.select("upload_id", "first_line_no", "copies", (F.col("copies") - 1).alias("removed"))


def deduplicated_orders(raw: DataFrame) -> DataFrame:
    """One row per group of identical sheet rows, keeping the first line."""
    w_cols = ["upload_id", *SHEET_COLUMNS]
    first = raw.groupBy(*w_cols).agg(F.min(F.struct("line_no", "received_at")).alias("_first"))
    return first.select("upload_id", "_first.line_no", *SHEET_COLUMNS, "_first.received_at").select(*ORDER_COLUMNS)


def write_deduplicated_orders(spark: SparkSession, tables_dir: str, path: str) -> int:
    """Write the order rows without repeated sheet rows; returns how many rows were removed."""
    raw = _orders(spark, tables_dir)
    deduplicated_orders(raw).write.parquet(path)
    return raw.count() - spark.read.parquet(path).count()


DEDUPE_ROWS_SQL = f"""SELECT upload_id, min(line_no) AS first_line_no, count(*) AS copies, count(*) - 1 AS removed
FROM retail_rows GROUP BY upload_id, {", ".join(SHEET_COLUMNS)}"""


def per_upload_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order sheet: rows, repeated rows, missing cells, order date span and revenue."""
    rows = _orders(spark, tables_dir).dropDuplicates(["upload_id", "line_no"])
    missing = sum(
        (F.when(F.col(c).isNull(), 1).otherwise(0) for c in SHEET_COLUMNS), F.lit(0)
    ) + F.when(F.isnan("revenue"), 1).otherwise(0)
    stats = rows.groupBy("upload_id").agg(
        F.count("*").alias("rows"),
        F.sum(missing).cast("bigint").alias("missing_cells"),
        F.min(cell.parse_date("order_date")).alias("first_order"),
        F.max(cell.parse_date("order_date")).alias("last_order"),
        F.coalesce(F.sum(cell.finite("revenue")), F.lit(0.0)).alias("revenue"),
    )
    distinct = rows.groupBy("upload_id", *SHEET_COLUMNS).agg(F.lit(1).alias("_g")).groupBy("upload_id").agg(
        F.count("*").alias("_distinct")
    )
    return stats.join(distinct, "upload_id").select(
        "upload_id", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"), "missing_cells",
        "first_order", "last_order", "revenue",
    )


PER_UPLOAD_PROFILE_SQL = f"""WITH d AS (SELECT DISTINCT ON (upload_id, line_no) * FROM retail_rows),
s AS (SELECT upload_id, count(*) AS rows,
             CAST(sum({" + ".join(f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END" for c in SHEET_COLUMNS)}
                      + CASE WHEN isnan(revenue) THEN 1 ELSE 0 END) AS BIGINT) AS missing_cells,
             CAST(min({q.date('order_date')}) AS TIMESTAMP) AS first_order,
             CAST(max({q.date('order_date')}) AS TIMESTAMP) AS last_order,
             CAST(coalesce(sum({q.finite('revenue')}), 0) AS DOUBLE) AS revenue FROM d GROUP BY upload_id),
g AS (SELECT upload_id, count(*) AS k FROM (SELECT DISTINCT upload_id, {", ".join(SHEET_COLUMNS)} FROM d) GROUP BY 1)
SELECT s.upload_id, rows, rows - k AS repeated_rows, missing_cells, first_order, last_order, revenue
FROM s JOIN g USING (upload_id)"""

