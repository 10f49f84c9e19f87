"""Report bundles: the automatic pivot set and the summary report tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.functions.naming import NameBook
from sheetlens.operators import aggregates as agg
from sheetlens.operators import profile, stats
from sheetlens.plans import insights
from sheetlens.plans.business import kpi_cards
from sheetlens.plans.cleaning import cleaning_report
from sheetlens.plans.orders import MEASURES, load_typed_orders
from sheetlens.sinks.export import write_bundle


@dataclass
class Pivot:
    """One planned pivot table."""

    title: str
    slug: str
    kind: str
    data: DataFrame


def _planned(typed: DataFrame) -> Iterator[tuple[str, str, DataFrame]]:
    """Title, kind and data of every pivot that the table supports."""
    kinds = {f.name: f.dataType.simpleString() for f in typed.schema.fields}
    dimensions = profile.dimension_columns(typed, [c for c, k in kinds.items() if k in ("string", "boolean")], 2, 50)
    measures = [r["column_name"] for r in stats.usable_measures(typed, MEASURES).where("usable").collect()]
    if dimensions and measures:
        for (d, m), data in agg.category_pivots(typed, dimensions, measures, 10).items():
            yield f"{m} by {d}", "category", data
    if dimensions:
        for d, data in agg.record_count_pivots(typed, dimensions, 10).items():
            yield f"records by {d}", "count", data
    if measures:
        for date in (c for c, k in kinds.items() if k.startswith("timestamp")):
            for m, data in agg.month_pivots(typed, date, measures).items():
                yield f"{m} by month of {date}", "month", data


def plan_pivots(typed: DataFrame) -> list[Pivot]:
    """Every usable measure by every dimension and month, and record counts by every dimension."""
    slugs = NameBook("_{}")
    name = lambda title: slugs.take(re.sub(r"\W", "_", title.lower()).strip("_"))
    return [Pivot(title, name(title), kind, data) for title, kind, data in _planned(typed)]


def _long(p: Pivot) -> DataFrame:
    key = p.data.columns[0]
    metrics = [c for c in p.data.columns[1:] if c != "rank"]
    return p.data.select(
        F.lit(p.slug).alias("pivot"), F.lit(p.title).alias("title"), F.col(key).cast("string").alias("key"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
        .alias("m"),
    ).select("pivot", "title", "key", "m.metric", "m.value")


def pivot_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The automatic pivot set as one long table (pivot slug, title, key, metric, value)."""
    out = spark.createDataFrame([], "pivot string, title string, key string, metric string, value double")
    for p in plan_pivots(load_typed_orders(spark, tables_dir)):
        out = out.unionByName(_long(p))
    return out


def write_pivot_bundle(spark: SparkSession, tables_dir: str, out_dir: str, fmt: str = "csv") -> dict[str, str]:
    """Write every planned pivot as its own table named by slug."""
    pivots = plan_pivots(load_typed_orders(spark, tables_dir))
    return write_bundle({p.slug: p.data for p in pivots}, out_dir, fmt)


def summary_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Overview, KPIs, cleaning report, insights, recommendations and pivots, by table name."""
    typed = load_typed_orders(spark, tables_dir)
    kinds = [f.dataType.simpleString() for f in typed.schema.fields]
    overview = profile.dataset_overview(typed).withColumns({
        "numeric_fields": F.lit(sum(k in profile.NUMERIC_TYPES for k in kinds)),
        "categorical_fields": F.lit(sum(k in ("string", "boolean") for k in kinds)),
        "datetime_fields": F.lit(sum(k.startswith(("timestamp", "date")) for k in kinds)),
    })
    overview_long = overview.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("Metric"), F.col(c).cast("double").alias("Value")) for c in overview.columns
    ])).alias("m")).select("m.*")
    tables = {
        "Overview": overview_long,
        "KPIs": kpi_cards(spark, tables_dir),
        "Cleaning Report": cleaning_report(spark, tables_dir).withColumnRenamed("step", "Step").withColumnRenamed(
            "value", "Value"),
        "Insights": insights.key_insight_rows(typed),
        "Recommendations": insights.recommendation_rows(typed),
    }
    for p in plan_pivots(typed):
        tables[p.title] = p.data
    return tables


def summary_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All summary report tables as one long table (table, row, column, value as text)."""
    parts = []
    for name, df in summary_tables(spark, tables_dir).items():
        cols = df.columns
        parts.append(df.select(
            F.lit(name).alias("table_name"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols
            ])).alias("cell"),
            F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols[:1]])).alias("row_key"),
        ).select("table_name", "row_key", "cell.column_name", "cell.value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_summary_bundle(spark: SparkSession, tables_dir: str, out_dir: str, fmt: str = "csv") -> dict[str, str]:
    """Write the summary report tables, one named table each."""
    return write_bundle(summary_tables(spark, tables_dir), out_dir, fmt)

