"""KPI cards and the metric contract behind them.

A card's numbers come from one aggregate over the table plus the monthly
growth series; only those few scalars reach the driver, where they are
formatted for display.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlens.functions import fmt
from sheetlens.operators.aggregates import growth, ranked_totals
from sheetlens.operators.quantiles import exact_percentiles
from sheetlens.operators.stats import measure_semantics

CARD_SCHEMA = "kpi string, raw_value double, value string, note string"


def _completeness(df: DataFrame) -> tuple[int, float]:
    """Row count and missing percent (rounded to 2 decimals) over all cells."""
    cols = df.columns
    nulls = sum((F.count(F.when(F.col(c).isNull(), 1)) for c in cols), F.lit(0))
    row = df.agg(F.count("*").alias("rows"), nulls.alias("nulls")).first()
    rows = row["rows"]
    missing = round(100.0 * row["nulls"] / (rows * len(cols)), 2) if rows else 0.0
    return rows, missing


def kpi_cards(df: DataFrame, measure: str | None, date_col: str | None, semantics: str | None = None,
              dimension: str | None = None) -> DataFrame:
    """Records, Data Quality, measure cards by semantics, and Growth when two months exist,
    else the Top Segment of ``dimension``.

    Additive measures show a total and an average (monthly sums for growth);
    continuous ones an average and a median and rate ones an average
    (monthly means for growth).
    """
    rows, missing = _completeness(df)
    if measure is None:
        numeric = [f.name for f in df.schema.fields if f.dataType.simpleString() in ("bigint", "int", "double", "float")]
        text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        cards = [
            ("Records", float(rows), fmt.thousands(rows, 0), f"{len(df.columns)} columns analyzed"),
            ("Data Quality", 100.0 - missing, fmt.percent_text(100.0 - missing, 1), "Completeness score"),
            ("Numeric Fields", float(len(numeric)), str(len(numeric)), "No usable measure found"),
            ("Segments", float(len(text)), str(len(text)), "Text columns available for grouping"),
        ]
        return df.sparkSession.createDataFrame(cards, CARD_SCHEMA)
    semantics = semantics or measure_semantics(measure)
    stats = df.agg(F.sum(measure).cast("double").alias("s"), F.avg(measure).cast("double").alias("a")).first()
    cards: list[tuple] = [
        ("Records", float(rows), fmt.thousands(rows, 0), f"{len(df.columns)} columns analyzed"),
        ("Data Quality", 100.0 - missing, fmt.percent_text(100.0 - missing, 1), "Completeness score"),
    ]
    if semantics == "additive":
        cards.append((f"Total {measure}", stats["s"], fmt.thousands(stats["s"], 2), f"Sum of {measure}"))
        cards.append((f"Average {measure}", stats["a"], fmt.thousands(stats["a"], 2), f"Avg {measure}"))
    else:
        shown = fmt.plain(stats["a"], 2)
        if semantics == "rate" and stats["a"] is not None:
            shown = fmt.percent_text(100 * stats["a"], 1)
        cards.append((f"Average {measure}", stats["a"], shown, f"Avg {measure}"))
        if semantics == "continuous":
            med = exact_percentiles(df, [measure], [0.5]).first()
            median = med["p_0"] if med else None
            cards.append((f"Median {measure}", median, fmt.plain(median, 2), f"Median {measure}"))
    g = growth(df, date_col, measure, "sum" if semantics == "additive" else "mean").first() if date_col else None
    if g is not None:
        note = f"{g['start'].isoformat()} → {g['end'].isoformat()}"
        cards.append(("Growth", g["growth_pct"], fmt.growth_text(g["growth_pct"]), note))
    elif dimension:
        top = ranked_totals(df.where(F.col(dimension).isNotNull()), dimension, measure, 1, ascending=False).first()
        if top is not None:
            cards.append(("Top Segment", top["total"], str(top[dimension])[:18], f"Top {dimension}"))
    return df.sparkSession.createDataFrame(cards, CARD_SCHEMA)


# KPIs a sales report is expected to show; listed as unavailable when absent.
EXPECTED_KPIS = (
    ("Total Revenue", "additive"),
    ("Average Unit Price", "continuous"),
    ("Total Quantity", "additive"),
    ("Profit Margin", "rate"),
    ("Record Count", "additive"),
)

CONTRACT_SCHEMA = (
    "name string, semantics string, applicable boolean, required_columns array<string>, unit string, "
    "caveats array<string>"
)


def kpi_contract(df: DataFrame, measure: str | None, date_cols: Sequence[str]) -> DataFrame:
    """Semantics, availability, required columns, unit and caveats of each KPI card."""
    rows: list[tuple] = []
    if measure:
        sem = measure_semantics(measure)
        unit = "%" if sem == "rate" else ""
        if sem == "additive":
            rows.append((f"Total {measure}", sem, True, [measure], unit, []))
        rows.append((f"Average {measure}", sem, True, [measure], unit, []))
        if sem == "continuous":
            rows.append((f"Median {measure}", sem, True, [measure], unit, []))
        if date_cols:
            rows.append(("Growth", "rate", True, [measure, *date_cols], "%", ["Growth is period-over-period, not CAGR"]))
    rows.append(("Records", "count", True, [], "", []))
    rows.append(("Data Quality", "rate", True, [], "%", ["Based on missing value percentage"]))
    present = {r[0] for r in rows}
    for name, sem in EXPECTED_KPIS:
        if name not in present:
            rows.append((name, sem, False, [], "%", [f"No {name.lower()} column found in data"]))
    return df.sparkSession.createDataFrame(rows, CONTRACT_SCHEMA)
