"""The upload registry: which sheets arrived, how to read them, what they are about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetlens.functions.text import WHITE_SPACE, clean_header, collapse_space, formula_guard, slug
from sheetlens.operators.naming import unique_names
from sheetlens.plans import sqltext as q
from sheetlens.sources.tables import read_table

# File formats a sheet can be read from (compared in lower case).
READABLE_FORMATS = ("csv", "xlsx", "xls")

# Domain keywords, matched as substrings of lower-cased header names; ties
# between domains go to the earlier domain in this list.
DOMAIN_KEYWORDS = (
    ("sales", ("sales", "revenue", "order", "customer", "product", "quantity", "discount", "price", "region",
               "channel")),
    ("finance", ("revenue", "expense", "cost", "profit", "budget", "account", "balance", "transaction", "invoice",
                 "tax", "cash", "margin")),
    ("hr", ("employee", "salary", "department", "hire", "attrition", "gender", "age", "performance", "manager",
            "tenure", "headcount", "leave")),
    ("inventory", ("stock", "sku", "warehouse", "supplier", "reorder", "inventory", "units", "quantity", "category",
                   "lead time")),
    ("marketing", ("campaign", "clicks", "impressions", "ctr", "conversion", "spend", "leads", "channel", "roi",
                   "engagement")),
)

# Characters a workbook does not allow in sheet names, and the longest name.
SHEET_NAME_FORBIDDEN = "\\/*?:[]"
SHEET_NAME_MAX = 31


def _uploads(spark, tables_dir):
    return read_table(spark, tables_dir, "uploads")


def _readable() -> F.Column:
    return F.lower("file_format").isin(*READABLE_FORMATS)


def ingest_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status row per upload: accepted, empty or unsupported_format, with row and column counts."""
    uploads = _uploads(spark, tables_dir)
    order_rows = (
        read_table(spark, tables_dir, "retail_rows").select("upload_id", "line_no").distinct()
        .groupBy("upload_id").agg(F.count("*").alias("_orders"))
    )
    staff_rows = read_table(spark, tables_dir, "staff_rows").groupBy("upload_id").agg(F.count("*").alias("_staff"))
    columns = read_table(spark, tables_dir, "sheet_columns").groupBy("upload_id").agg(F.count("*").alias("_cols"))
    joined = uploads.join(order_rows, "upload_id", "left").join(staff_rows, "upload_id", "left").join(
        columns, "upload_id", "left"
    )
    data_rows = F.coalesce(
        F.when(F.col("sheet_kind") == "orders", F.col("_orders")).when(F.col("sheet_kind") == "staff", F.col("_staff")),
        F.lit(0),
    )
    status = (
        F.when(~_readable(), "unsupported_format")
        .when((F.col("byte_size") == 0) | (data_rows == 0), "empty")
        .otherwise("accepted")
    )
    return joined.select(
        "upload_id", "file_name", "sheet_name", status.alias("status"),
        F.when(status == "accepted", data_rows).otherwise(F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("_cols", F.lit(0)).cast("bigint").alias("n_columns"),
    )


def ingest_messages(registry: DataFrame) -> DataFrame:
    """The registry with a readable message per status."""
    message = (
        F.when(F.col("status") == "unsupported_format",
               F.lit(f"unsupported file format; accepted formats are {', '.join(READABLE_FORMATS)}"))
        .when(F.col("status") == "empty", F.lit("the file is empty or holds no data rows"))
        .otherwise(F.lit("accepted"))
    )
    return registry.withColumn("message", message)


def write_ingested(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write accepted rows as one raw table per sheet kind, plus the status registry."""
    registry = ingest_messages(ingest_uploads(spark, tables_dir))
    accepted = registry.where(F.col("status") == "accepted").select("upload_id")
    paths = {
        "registry": f"{out_dir}/upload_registry",
        "orders": f"{out_dir}/orders_raw",
        "staff": f"{out_dir}/staff_raw",
        "headers": f"{out_dir}/sheet_headers",
    }
    registry.write.mode("overwrite").parquet(paths["registry"])
    read_table(spark, tables_dir, "retail_rows").join(accepted, "upload_id", "left_semi").write.mode(
        "overwrite").parquet(paths["orders"])
    read_table(spark, tables_dir, "staff_rows").join(accepted, "upload_id", "left_semi").write.mode(
        "overwrite").parquet(paths["staff"])
    headers = read_table(spark, tables_dir, "sheet_columns").withColumn("clean_name", collapse_space("raw_name"))
    headers.write.mode("overwrite").parquet(paths["headers"])
    return paths


INGEST_UPLOADS_SQL = """WITH o AS (SELECT upload_id, count(DISTINCT line_no) AS n FROM retail_rows GROUP BY 1),
s AS (SELECT upload_id, count(*) AS n FROM staff_rows GROUP BY 1),
c AS (SELECT upload_id, count(*) AS n FROM sheet_columns GROUP BY 1),
j AS (SELECT u.*, coalesce(CASE WHEN sheet_kind = 'orders' THEN o.n WHEN sheet_kind = 'staff' THEN s.n END, 0) AS d,
             coalesce(c.n, 0) AS cols
      FROM uploads u LEFT JOIN o USING (upload_id) LEFT JOIN s USING (upload_id) LEFT JOIN c USING (upload_id)),
t AS (SELECT *, CASE WHEN lower(file_format) NOT IN ('csv', 'xlsx', 'xls') THEN 'unsupported_format'
                     WHEN byte_size = 0 OR d = 0 THEN 'empty' ELSE 'accepted' END AS status FROM j)
SELECT upload_id, file_name, sheet_name, status, CAST(CASE WHEN status = 'accepted' THEN d ELSE 0 END AS BIGINT) AS n_rows,
       CAST(cols AS BIGINT) AS n_columns FROM t"""


def list_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheets of each readable, non-empty file in workbook order, with the default sheet."""
    uploads = _uploads(spark, tables_dir).where(_readable() & (F.col("byte_size") > 0))
    sheets = uploads.groupBy("file_name", "sheet_name").agg(
        F.min("sheet_index").alias("first_index"), F.count("*").alias("uploads")
    )
    first = Window.partitionBy("file_name").orderBy("first_index", "sheet_name")
    return sheets.withColumn("is_default", F.row_number().over(first) == 1)


LIST_SHEETS_SQL = """WITH s AS (SELECT file_name, sheet_name, min(sheet_index) AS first_index, count(*) AS uploads
  FROM uploads WHERE lower(file_format) IN ('csv', 'xlsx', 'xls') AND byte_size > 0 GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY first_index, sheet_name) = 1 AS is_default FROM s"""


def clean_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised header names per upload: trimmed, collapsed, blanks named, repeats numbered."""
    cols = read_table(spark, tables_dir, "sheet_columns").select("upload_id", "col_pos", clean_header("raw_name").alias("name"))
    nth = Window.partitionBy("upload_id", "name").orderBy("col_pos")
    k = F.row_number().over(nth)
    return cols.select(
        "upload_id", "col_pos",
        F.when(k == 1, F.col("name")).otherwise(F.concat(F.col("name"), F.lit("_"), k.cast("string"))).alias("clean_name"),
    )


_HEADER = f"regexp_replace({q.strip('raw_name')}, '{q.WS}+', ' ', 'g')"
CLEAN_HEADERS_SQL = f"""WITH c AS (SELECT upload_id, col_pos,
  CASE WHEN raw_name IS NULL OR {_HEADER} = '' OR lower({_HEADER}) = 'nan' THEN 'Unnamed' ELSE {_HEADER} END AS name
  FROM sheet_columns),
k AS (SELECT *, row_number() OVER (PARTITION BY upload_id, name ORDER BY col_pos) AS k FROM c)
SELECT upload_id, col_pos, CASE WHEN k = 1 THEN name ELSE name || '_' || CAST(k AS VARCHAR) END AS clean_name FROM k"""


def formula_guard_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header texts with an apostrophe in front of anything a spreadsheet would run as a formula."""
    cols = read_table(spark, tables_dir, "sheet_columns")
    return cols.select("upload_id", "col_pos", formula_guard("raw_name").alias("guarded"))


FORMULA_GUARD_SQL = """SELECT upload_id, col_pos,
  CASE WHEN regexp_matches(raw_name, '^[=+@\\t\\r]') THEN '''' || raw_name ELSE raw_name END AS guarded
FROM sheet_columns"""


def _base_title(title: F.Column) -> F.Column:
    replaced = F.translate(title, SHEET_NAME_FORBIDDEN, "-" * len(SHEET_NAME_FORBIDDEN))
    collapsed = F.regexp_replace(replaced, f"{WHITE_SPACE}+", " ")
    cut = F.trim(F.substring(collapsed, 1, SHEET_NAME_MAX))
    return F.when(cut == "", F.lit("Sheet")).otherwise(cut)


def safe_sheet_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A unique workbook-safe name (at most 31 characters) and a slug for every uploaded sheet.

    Names are given in upload_id order; a taken name gets ' (k)'.
    """
    title = F.concat_ws(" - ", F.col("file_name"), F.col("sheet_name"))
    based = _uploads(spark, tables_dir).select("upload_id", slug(title).alias("slug"), _base_title(title).alias("base"))
    return unique_names(based, "upload_id", "base", SHEET_NAME_MAX, "sheet_title").drop("base")


def _domain_keywords_array() -> F.Column:
    return F.array(*[
        F.struct(F.lit(d).alias("domain"), F.lit(i).alias("dpos"), F.lit(kw).alias("kw"))
        for i, (d, kws) in enumerate(DOMAIN_KEYWORDS) for kw in kws
    ])


def upload_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business domain of each upload from keyword hits in its header names."""
    cols = read_table(spark, tables_dir, "sheet_columns")
    headers = cols.where(F.col("raw_name").isNotNull()).select(
        "upload_id", F.regexp_replace(F.lower("raw_name"), f"{WHITE_SPACE}+", " ").alias("h")
    )
    hits = headers.select(
        "upload_id", F.explode(F.filter(_domain_keywords_array(), lambda k: F.col("h").contains(k["kw"]))).alias("k")
    ).select("upload_id", "k.domain", "k.dpos", "k.kw").distinct()
    scores = hits.groupBy("upload_id", "domain", "dpos").agg(F.count("*").cast("int").alias("score"))
    best = scores.groupBy("upload_id").agg(
        F.max_by(F.struct("domain", "score"), F.struct("score", (-F.col("dpos")).alias("p"))).alias("b")
    )
    ids = cols.select("upload_id").distinct()
    out = ids.join(best, "upload_id", "left")
    score = F.coalesce(F.col("b.score"), F.lit(0)).cast("int")
    return out.select(
        "upload_id", F.when(score >= 2, F.col("b.domain")).otherwise(F.lit("general")).alias("domain"), score.alias("score")
    )


def _domain_values() -> str:
    rows = [f"('{d}', {i}, '{kw}')" for i, (d, kws) in enumerate(DOMAIN_KEYWORDS) for kw in kws]
    return "(VALUES " + ", ".join(rows) + ") AS k(domain, dpos, kw)"


UPLOAD_DOMAIN_SQL = f"""WITH h AS (SELECT upload_id, regexp_replace(lower(raw_name), '{q.WS}+', ' ', 'g') AS h
  FROM sheet_columns WHERE raw_name IS NOT NULL),
hits AS (SELECT DISTINCT upload_id, domain, dpos, kw FROM h JOIN {_domain_values()} ON contains(h.h, k.kw)),
s AS (SELECT upload_id, domain, dpos, count(*) AS score FROM hits GROUP BY ALL),
b AS (SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY score DESC, dpos) AS r FROM s),
ids AS (SELECT DISTINCT upload_id FROM sheet_columns)
SELECT ids.upload_id, CASE WHEN coalesce(score, 0) >= 2 THEN domain ELSE 'general' END AS domain,
       CAST(coalesce(score, 0) AS INTEGER) AS score
FROM ids LEFT JOIN (SELECT * FROM b WHERE r = 1) USING (upload_id)"""
