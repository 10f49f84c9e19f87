"""Typing of raw order rows and the row-level jobs around it.

``typed_orders`` is the base of nearly every report: it trims every text
cell, turns placeholders into nulls, parses dates, money, percentages and
yes/no flags, turns non-finite revenue into null, and keeps one row per sheet
row (a row delivered twice is stored once).  The de-duplication moves only
keys and the few rows that may be there twice; it is keyed on ``(upload_id, line_no)``,
which spreads evenly even when one sheet holds most of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.functions.parse import (
    finite,
    parse_bool,
    parse_date,
    parse_date_text,
    parse_money,
    parse_percent,
)
from sheetlens.functions.text import clean_text, null_placeholders, strip_space, truncate
from sheetlens.operators.cleaning import normalize_text as normalize_text_columns
from sheetlens.operators.repeats import one_of_each
from sheetlens.plans import sqltext as q
from sheetlens.session import scratch_path
from sheetlens.sinks.export import guard_frame, write_csv
from sheetlens.sources.tables import ORDER_COLUMNS, read_table, table_path

# Text columns of the order sheet that are kept as trimmed text.
ORDER_TEXT = ("order_id", "region", "product_category", "product", "sku", "sales_rep", "notes")

# The 16 columns a person fills in on an order sheet (order_id .. empty_col).
SHEET_COLUMNS = ORDER_COLUMNS[2:18]

# Numeric measures of the typed order table, in column order.
MEASURES = ("quantity", "unit_price", "revenue", "cost", "margin_rate", "discount")

TYPED_COLUMNS = (
    "upload_id", "line_no", "order_id", "order_ts", "region", "product_category", "product",
    "sku", "quantity", "unit_price", "revenue", "cost", "margin_rate", "discount", "returned",
    "sales_rep", "notes", "received_at",
)


def type_rows(raw: DataFrame) -> DataFrame:
    """Typed projection of raw order rows (no de-duplication).

    Text is trimmed in a first projection and parsed in a second one, so each
    cell is trimmed once even though the parsers test it several times.
    """
    trimmed = raw.select(
        "upload_id", "line_no", "quantity", "revenue", "cost", "discount", "received_at",
        *[strip_space(c).alias(c) for c in (*ORDER_TEXT, "order_date", "margin", "returned")],
        "unit_price",
    )
    return trimmed.select(
        "upload_id",
        "line_no",
        null_placeholders("order_id").alias("order_id"),
        parse_date_text("order_date").alias("order_ts"),
        null_placeholders("region").alias("region"),
        null_placeholders("product_category").alias("product_category"),
        null_placeholders("product").alias("product"),
        null_placeholders("sku").alias("sku"),
        "quantity",
        parse_money("unit_price").alias("unit_price"),
        finite("revenue").alias("revenue"),
        "cost",
        parse_percent("margin").alias("margin_rate"),
        "discount",
        parse_bool("returned").alias("returned"),
        null_placeholders("sales_rep").alias("sales_rep"),
        null_placeholders("notes").alias("notes"),
        "received_at",
    )


def typed_orders(raw: DataFrame) -> DataFrame:
    """One typed row per (upload_id, line_no)."""
    return type_rows(one_of_each(raw, ["upload_id", "line_no"]))


def quarantined_orders(raw: DataFrame) -> DataFrame:
    """Cells whose non-empty order_date or unit_price text does not parse.

    One row per (upload_id, line_no, column_name) with the raw text, so a
    sheet owner can fix the source cell.
    """
    checks = [
        ("order_date", parse_date("order_date")),
        ("unit_price", parse_money("unit_price")),
    ]
    failures = F.array(*[
        F.when(clean_text(name).isNotNull() & parsed.isNull(),
               F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")))
        for name, parsed in checks
    ])
    bad = raw.select("upload_id", "line_no", "received_at", F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f"))
    return bad.select("upload_id", "line_no", "f.column_name", "f.raw_value", "received_at").dropDuplicates(
        ["upload_id", "line_no", "column_name"]
    )


# Session setting naming a typed order table written by ``write_typed_orders``;
# when set, reports read that table (with column pruning and filter pushdown)
# instead of typing the raw rows again.
TYPED_TABLE_SETTING = "sheetlens.typedOrdersPath"


#: Typed tables that this process has written, by application, source folder and state of its files.
_WRITTEN: dict[tuple[str, str, int], str] = {}


def _state_of_files(spark: SparkSession, path: str) -> int:
    """Changes when a file is added, replaced or removed; no file is opened."""
    files = spark.read.format("binaryFile").load(path)
    return files.agg(F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first()[0] or 0


def load_typed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed order table of a folder, written once per session; reports read only the columns they need.

    It lies in the shared scratch folder unless ``sheetlens.typedOrdersPath`` names a table
    of ``write_typed_orders``.  When files of the source table have changed, it is written anew.
    """
    path = spark.conf.get(TYPED_TABLE_SETTING, None)
    if not path:
        state = _state_of_files(spark, table_path(tables_dir, "retail_rows"))
        key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"), state)
        if key not in _WRITTEN:
            new = scratch_path(spark, "typed-orders")
            typed_orders(read_table(spark, tables_dir, "retail_rows")).write.parquet(new)
            _WRITTEN[key] = new
        path = _WRITTEN[key]
    return spark.read.parquet(path).select(*TYPED_COLUMNS)


def write_typed_orders(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the typed order table and the quarantine of unparsable cells."""
    raw = read_table(spark, tables_dir, "retail_rows")
    paths = {"typed": f"{out_dir}/typed_orders", "quarantine": f"{out_dir}/order_quarantine"}
    typed_orders(raw).write.mode("overwrite").parquet(paths["typed"])
    quarantined_orders(raw).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


# --- jobs -------------------------------------------------------------------


def order_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order cells whose non-empty order date or unit price text does not parse."""
    return quarantined_orders(read_table(spark, tables_dir, "retail_rows"))


ORDER_QUARANTINE_SQL = f"""SELECT DISTINCT ON (upload_id, line_no, column_name) upload_id, line_no, column_name, raw_value,
       received_at FROM (
  SELECT upload_id, line_no, 'order_date' AS column_name, order_date AS raw_value, received_at FROM retail_rows
  WHERE {q.clean('order_date')} IS NOT NULL AND {q.date('order_date')} IS NULL
  UNION ALL
  SELECT upload_id, line_no, 'unit_price', unit_price, received_at FROM retail_rows
  WHERE {q.clean('unit_price')} IS NOT NULL AND {q.money('unit_price')} IS NULL)"""


def type_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed order table, one row for each sheet row."""
    return load_typed_orders(spark, tables_dir)


TYPE_ORDERS_SQL = q.typed_orders_select()


def normalize_frame(df: DataFrame) -> DataFrame:
    """Every text column trimmed, then '', 'nan' and 'None' turned into null."""
    return normalize_text_columns(df)


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order rows with every text cell trimmed and placeholders nulled."""
    return normalize_frame(read_table(spark, tables_dir, "retail_rows"))


NORMALIZE_TEXT_SQL = "SELECT " + ", ".join(
    q.clean(c) + f" AS {c}" if c in ORDER_TEXT + ("order_date", "unit_price", "margin", "returned", "empty_col") else c
    for c in ORDER_COLUMNS
) + " FROM retail_rows"


def finite_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """revenue, cost and discount with NaN and infinities turned into nulls."""
    raw = read_table(spark, tables_dir, "retail_rows")
    return raw.select("upload_id", "line_no", *[finite(c).alias(c) for c in ("revenue", "cost", "discount")])


FINITE_VALUES_SQL = (
    "SELECT upload_id, line_no, "
    + ", ".join(f"{q.finite(c)} AS {c}" for c in ("revenue", "cost", "discount"))
    + " FROM retail_rows"
)


def preview_rows(spark: SparkSession, tables_dir: str, rows: int = 150) -> DataFrame:
    """The first rows of the typed order table in sheet order."""
    typed = load_typed_orders(spark, tables_dir)
    return typed.orderBy("upload_id", "line_no").limit(rows)


PREVIEW_ROWS_SQL = f"WITH {q.TYPED} SELECT * FROM typed ORDER BY upload_id, line_no LIMIT 150"


def report_extract(spark: SparkSession, tables_dir: str, rows: int = 12, columns: int = 6,
                   cell_chars: int = 34) -> DataFrame:
    """First rows and columns of the typed order table as truncated text."""
    typed = load_typed_orders(spark, tables_dir)
    head = typed.orderBy("upload_id", "line_no").limit(rows)
    cells = []
    for field in typed.schema.fields[:columns]:
        c = F.col(field.name)
        if field.dataType.simpleString().startswith("timestamp"):
            text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        else:
            text = c.cast("string")
        cells.append(truncate(F.coalesce(text, F.lit("")), cell_chars).alias(field.name[:24]))
    return head.select(*cells)


REPORT_EXTRACT_SQL = f"""WITH {q.TYPED}
SELECT substr(coalesce(CAST(upload_id AS VARCHAR), ''), 1, 34) AS upload_id,
       substr(coalesce(CAST(line_no AS VARCHAR), ''), 1, 34) AS line_no,
       substr(coalesce(order_id, ''), 1, 34) AS order_id,
       substr(coalesce(strftime(order_ts, '%Y-%m-%d %H:%M:%S'), ''), 1, 34) AS order_ts,
       substr(coalesce(region, ''), 1, 34) AS region,
       substr(coalesce(product_category, ''), 1, 34) AS product_category
FROM typed ORDER BY typed.upload_id, typed.line_no LIMIT 12"""


def export_view_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows as they are written to a CSV export (text cells guarded)."""
    return guard_frame(read_table(spark, tables_dir, "retail_rows"))


def write_orders_csv(spark: SparkSession, tables_dir: str, path: str) -> str:
    """Write the order rows as a guarded UTF-8 CSV folder with a header."""
    return write_csv(read_table(spark, tables_dir, "retail_rows"), path)


EXPORT_VIEW_CSV_SQL = "SELECT " + ", ".join(
    f"CASE WHEN regexp_matches({c}, '^[=+@\\t\\r]') THEN '''' || {c} ELSE {c} END AS {c}"
    if c in ORDER_TEXT + ("order_date", "unit_price", "margin", "returned", "empty_col") else c
    for c in ORDER_COLUMNS
) + " FROM retail_rows"
