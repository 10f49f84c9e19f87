"""Rule-based insight rows built from the small aggregate tables.

Every rule reads one already-aggregated table (concentration, skew flags,
growth, performers, monthly deviations, ...), turns its rows into candidate
``(order, rule, item, value)`` rows, and the candidates are ranked and cut.
Nothing here touches raw rows directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSIGHT_SCHEMA = "rank int, rule string, item string, value double"


def candidates(df: DataFrame, order: float, rule, item, value, sub_order=None) -> DataFrame:
    """Candidate rows from a small table: a sort key, a rule name, an item and a value."""
    rule_col = F.lit(rule) if isinstance(rule, str) else rule
    item_col = F.lit(item).cast("string") if item is None or isinstance(item, str) else item.cast("string")
    value_col = F.lit(value).cast("double") if value is None or isinstance(value, (int, float)) else value.cast("double")
    sub = F.lit(0.0) if sub_order is None else sub_order.cast("double")
    return df.select(
        F.lit(float(order)).alias("_o"), sub.alias("_s"), rule_col.alias("rule"), item_col.alias("item"),
        value_col.alias("value"),
    )


def ranked(parts: Sequence[DataFrame], limit: int) -> DataFrame:
    """Union candidate tables, rank them by their sort keys and keep the first ``limit``."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.orderBy("_o", "_s")
    return out.orderBy("_o", "_s").limit(limit).select(
        F.row_number().over(w).cast("int").alias("rank"), "rule", "item", "value"
    )


def one_row(df: DataFrame) -> DataFrame:
    """A one-row frame to hang constant candidates on (empty when ``df`` is empty)."""
    return df.limit(1)
