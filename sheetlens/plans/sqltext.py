"""DuckDB spellings of the column rules, used to write each job's SQL statement.

Each function returns SQL text for one expression, mirroring a helper of
``sheetlens.functions``; the statements built from them state what a job
returns independently of the Spark code.
"""

from __future__ import annotations

# Unicode White_Space characters as an RE2 class (same set as the Spark rule).
WS = "[\\t\\n\\x0B\\f\\r \\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def clean(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN {s} IN ('', 'nan', 'None') THEN NULL ELSE {s} END)"


def plain_number(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({x} AS DOUBLE) END)"


def money(x: str) -> str:
    return plain_number(f"regexp_replace({x}, '[$€£₹¥,]|{WS}', '', 'g')")


def percent(x: str) -> str:
    without = f"replace({x}, '%', '')"
    return f"({plain_number(strip(without))} / 100.0)"


def boolean(x: str) -> str:
    w = f"lower({strip(x)})"
    return (
        f"(CASE WHEN {w} IN ('true', 'yes', 'y', '1') THEN TRUE "
        f"WHEN {w} IN ('false', 'no', 'n', '0') THEN FALSE END)"
    )


def finite(x: str) -> str:
    return f"(CASE WHEN isnan({x}) OR isinf({x}) THEN NULL ELSE {x} END)"


# The four date layouts: whole-text pattern and strptime format, in order.
DATE_LAYOUTS = (
    ("yyyy-MM-dd", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    ("yyyy-MM-dd HH:mm:ss", "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
     "%Y-%m-%d %H:%M:%S"),
    ("MM/dd/yyyy", "[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"),
    ("dd.MM.yyyy", "[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}", "%d.%m.%Y"),
)


def date_in(x: str, layout: tuple[str, str, str]) -> str:
    _, pattern, fmt = layout
    return f"(CASE WHEN regexp_full_match({x}, '{pattern}') THEN try_strptime({x}, '{fmt}') END)"


def date(x: str) -> str:
    t = strip(x)
    return "coalesce(" + ", ".join(date_in(t, layout) for layout in DATE_LAYOUTS) + ")"


def typed_orders_select(source: str = "retail_rows") -> str:
    """SELECT that types the raw order rows, one row per (upload_id, line_no)."""
    return f"""
SELECT DISTINCT ON (upload_id, line_no)
  upload_id, line_no,
  {clean('order_id')} AS order_id,
  CAST({date('order_date')} AS TIMESTAMP) AS order_ts,
  {clean('region')} AS region,
  {clean('product_category')} AS product_category,
  {clean('product')} AS product,
  {clean('sku')} AS sku,
  quantity,
  {money('unit_price')} AS unit_price,
  {finite('revenue')} AS revenue,
  cost,
  {percent('margin')} AS margin_rate,
  discount,
  {boolean('returned')} AS returned,
  {clean('sales_rep')} AS sales_rep,
  {clean('notes')} AS notes,
  received_at
FROM {source}
"""


TYPED = f"typed AS ({typed_orders_select()})"
