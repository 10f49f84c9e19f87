"""Declared schemas of the raw sheet tables and readers that use them.

Raw tables are always read with a declared schema, never inferred per file:
inference costs an extra pass over the data and lets one odd file change the
types of a whole table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Column layout of each raw table, in sheet order.
RAW_SCHEMAS: dict[str, str] = {
    "uploads": (
        "upload_id bigint, file_name string, sheet_name string, sheet_index int, "
        "file_format string, sheet_kind string, byte_size bigint, uploaded_at timestamp_ntz"
    ),
    "sheet_columns": "upload_id bigint, col_pos int, raw_name string",
    "retail_rows": (
        "upload_id bigint, line_no bigint, received_at timestamp_ntz, order_id string, "
        "order_date string, region string, product_category string, product string, sku string, "
        "quantity bigint, unit_price string, revenue double, cost double, discount double, "
        "margin string, returned string, sales_rep string, notes string, empty_col string"
    ),
    "staff_rows": (
        "employee_id string, upload_id bigint, full_name string, department string, "
        "job_title string, hire_date string, age bigint, salary string, "
        "performance_rating double, attrition string, manager string, leave_days bigint, "
        "location string"
    ),
    "price_list": (
        "sku string, product_name string, category string, list_price double, "
        "tax_rate double, supplier string"
    ),
    "region_targets": "region string, month string, target_revenue double",
}

# Column order of the order sheet as delivered.
ORDER_COLUMNS = (
    "upload_id", "line_no", "order_id", "order_date", "region", "product_category", "product",
    "sku", "quantity", "unit_price", "revenue", "cost", "margin", "discount", "returned",
    "sales_rep", "notes", "empty_col", "received_at",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table with its declared schema, columns in sheet order."""
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))
    if name == "retail_rows":
        df = df.select(*ORDER_COLUMNS)
    return df


def read_table_set(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Several tables of one folder, each read lazily; the first is the default."""
    return {name: read_table(spark, tables_dir, name) for name in names}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A CSV file or folder with a header row, read with a declared schema."""
    return (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("escape", '"')
        .schema(schema)
        .csv(path)
    )


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None if there is none yet; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
