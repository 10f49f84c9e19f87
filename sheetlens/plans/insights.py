"""Insight, anomaly and recommendation rows, the long report and the narrative report."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.operators import aggregates as agg
from sheetlens.operators import stats
from sheetlens.operators.insights import INSIGHT_SCHEMA, candidates, ranked
from sheetlens.plans.business import fact_sheet
from sheetlens.plans.orders import MEASURES, load_typed_orders

CONCENTRATION_COLUMNS = ("region", "product_category", "sales_rep")
SHAPE_COLUMNS = MEASURES[:3]
OUTLIER_COLUMNS = MEASURES[:4]


def _missing_pct(typed: DataFrame) -> DataFrame:
    """One row: 100 x null cells / all cells of the typed table."""
    nulls = sum((F.count(F.when(F.col(c).isNull(), 1)) for c in typed.columns), F.lit(0))
    return typed.agg((F.lit(100.0) * nulls / (F.count("*") * len(typed.columns))).alias("missing_pct"))


def _position(col: str, names) -> F.Column:
    return F.array_position(F.array(*[F.lit(n) for n in names]), F.col(col)).cast("double")


def stat_insight_rows(typed: DataFrame) -> DataFrame:
    """Size, concentration, skew, peak, growth and strongest-pair rows, first ten."""
    size = candidates(_missing_pct(typed), 0, "size", None, F.lit(100.0) - F.col("missing_pct"))
    conc = stats.concentration(typed, CONCENTRATION_COLUMNS)
    conc_rows = candidates(conc, 1, "concentration", F.col("leader"), F.col("concentration_pct"),
                           _position("column_name", CONCENTRATION_COLUMNS))
    skew = stats.skew_flags(typed, SHAPE_COLUMNS).where("flagged")
    skew_rows = candidates(skew, 2, "skew", F.col("column_name"), F.col("skew"),
                           _position("column_name", SHAPE_COLUMNS) * 2)
    peak = stats.peak_flags(typed, SHAPE_COLUMNS).where("flagged")
    peak_rows = candidates(peak, 2, "peak", F.col("column_name"), F.col("max"),
                           _position("column_name", SHAPE_COLUMNS) * 2 + 1)
    growth = agg.growth(typed, "order_ts", "revenue")
    growth_rows = candidates(growth, 3, "growth", "revenue", F.col("growth_pct"))
    pair = stats.strongest_pair(typed, MEASURES)
    pair_rows = candidates(pair, 4, "strongest_pair", F.concat_ws(" & ", "col_a", "col_b"), F.col("corr"))
    return ranked([size, conc_rows, skew_rows, peak_rows, growth_rows, pair_rows], 10)


def stat_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistical insight rows of the order data, first ten."""
    return stat_insight_rows(load_typed_orders(spark, tables_dir))


def key_insight_rows(typed: DataFrame, stat_rows: DataFrame | None = None) -> DataFrame:
    """Best and worst region, overall trend, then statistical insights 2-4; first six.

    ``stat_rows`` may pass already computed statistical insight rows.
    """
    perf = agg.performers(typed, "region", "revenue")
    top = candidates(perf, 0, "top_performer", F.col("top"), F.col("top_share"))
    worst = candidates(perf.where(F.col("categories") >= 3), 1, "worst_performer", F.col("worst"), F.col("worst_value"))
    trend = candidates(agg.growth(typed, "order_ts", "revenue"), 2, "trend", "revenue", F.col("growth_pct"))
    stat = (stat_rows if stat_rows is not None else stat_insight_rows(typed)).where(F.col("rank").between(2, 4))
    stat_rows = candidates(stat, 3, F.col("rule"), F.col("item"), F.col("value"), F.col("rank"))
    return ranked([top, worst, trend, stat_rows], 6)


def key_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key insight rows of the order data, first six."""
    return key_insight_rows(load_typed_orders(spark, tables_dir))


def anomaly_rows(typed: DataFrame) -> DataFrame:
    """Monthly spikes and drops, columns with outliers, columns with many missing values; first eight."""
    months = agg.month_deviation(typed, "order_ts", "revenue").where("flagged")
    month_order = F.substring("month", 1, 4).cast("double") * 12 + F.substring("month", 6, 2).cast("double")
    month_rows = candidates(months, 0, F.concat(F.lit("month_"), F.col("kind")), F.col("label"),
                            F.col("deviation_pct"), month_order)
    iqr = stats.iqr_outlier_report(typed, OUTLIER_COLUMNS).where("reported")
    iqr_rows = candidates(iqr, 1, "iqr_outliers", F.col("column_name"), F.col("outliers"),
                          _position("column_name", OUTLIER_COLUMNS))
    missing = stats.missing_ratio(typed).where(F.col("missing_ratio") >= 0.2)
    missing_rows = candidates(missing, 2, "missing", F.col("column_name"), F.col("missing_ratio") * 100.0, F.col("rank"))
    rows = [tuple(r) for r in ranked([month_rows, iqr_rows, missing_rows], 8).collect()]
    return typed.sparkSession.createDataFrame(rows or [(1, "stable", None, None)], INSIGHT_SCHEMA)


def anomaly_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problem rows of the order data, first eight (one 'stable' row when there are none)."""
    return anomaly_rows(load_typed_orders(spark, tables_dir))


def recommendation_rows(typed: DataFrame, dimension: str = "region", date_col: str = "order_ts") -> DataFrame:
    """Recommendations led by the revenue leader, cut to five."""
    perf = agg.performers(typed, dimension, "revenue")
    parts = [
        candidates(perf, 0, "focus_top", F.col("top"), F.col("top_share")),
        candidates(perf.where(F.col("categories") >= 3), 1, "review_worst", F.col("worst"), None),
    ]
    quality = _missing_pct(typed)
    rule = F.when(F.col("missing_pct") > 5, "data_quality_warning").otherwise("data_clean")
    parts.append(candidates(quality, 2, rule, None, F.col("missing_pct")))
    groups = typed.where(F.col(dimension).isNotNull()).agg(F.count_distinct(dimension).alias("k")).where(F.col("k") >= 3)
    parts.append(candidates(groups, 3, "prioritize_top_segments", dimension, None))
    parts.append(candidates(groups, 4, "investigate_low_segments", dimension, None))
    dated = typed.where(F.col(date_col).isNotNull()).limit(1)
    parts.append(candidates(dated, 5, "review_trends", None, None))
    filled = [(F.count(m) > 0).cast("int") for m in MEASURES if m in typed.columns]
    related = typed.agg(sum(filled, F.lit(0)).alias("k")).where("k >= 2")
    parts.append(candidates(related, 6, "use_correlations", None, None))
    parts.append(candidates(typed.limit(1), 7, "export_pack", None, None))
    return ranked(parts, 5)


def recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based recommendation rows of the order data, first five."""
    return recommendation_rows(load_typed_orders(spark, tables_dir))


# Sentences of the long report, by rule (filled from item and value).
SENTENCES = {
    "size": "Data completeness is {value:.1f}%.",
    "concentration": "'{item}' leads its top five values with {value:.1f}% of their rows.",
    "skew": "{item} is strongly skewed (skewness {value:.2f}).",
    "peak": "{item} has a peak value of {value:,.2f}, far above its mean.",
    "growth": "Monthly {item} changed by {value:+.1f}% from the first to the last month.",
    "strongest_pair": "{item} move together (correlation {value:.2f}).",
    "top_performer": "{item} is the top region with {value:.1f}% of revenue.",
    "worst_performer": "{item} is the weakest region with revenue of {value:,.2f}.",
    "trend": "Overall {item} trend: {value:+.1f}% from the first to the last month.",
    "month_spike": "{item} was a spike: {value:+.1f}% against the average month.",
    "month_drop": "{item} was a drop: {value:+.1f}% against the average month.",
    "iqr_outliers": "{item} has {value:.0f} values outside the usual range.",
    "missing": "{item} is missing in {value:.1f}% of rows.",
    "stable": "No unusual months, outliers or missing-value problems were found.",
    "focus_top": "Focus on {item}, which brings {value:.1f}% of revenue.",
    "review_worst": "Review why {item} trails the other regions.",
    "data_quality_warning": "Improve data quality: {value:.1f}% of cells are missing.",
    "data_clean": "Data quality is good: only {value:.1f}% of cells are missing.",
    "prioritize_top_segments": "Prioritise the strongest {item} segments.",
    "investigate_low_segments": "Investigate the weakest {item} segments.",
    "review_trends": "Review the monthly trend lines for seasonality.",
    "use_correlations": "Use the correlation heatmap to find related measures.",
    "export_pack": "Export the report pack to share these results.",
}


def _sentence(rule: str, item, value) -> str:
    template = SENTENCES.get(rule, "{rule}: {item} {value}")
    try:
        return template.format(rule=rule, item=item, value=value if value is not None else float("nan"))
    except (ValueError, TypeError):
        return f"{rule}: {item} {value}"


def report_rows(typed: DataFrame) -> list[tuple]:
    """(section, rank, rule, item, value, text) rows of the rule-based report (small, on the driver)."""
    out = []
    overview = typed.agg(F.count("*").alias("rows")).first()["rows"]
    missing = _missing_pct(typed).first()["missing_pct"]
    out.append(("summary", 1, "rows", None, float(overview), f"The order table holds {overview:,} rows."))
    out.append(("summary", 2, "columns", None, float(len(typed.columns)),
                f"It has {len(typed.columns)} columns with {100 - missing:.1f}% of cells filled."))
    spark = typed.sparkSession
    stat = spark.createDataFrame([tuple(r) for r in stat_insight_rows(typed).collect()], INSIGHT_SCHEMA)
    for section, frame in (("key_insights", key_insight_rows(typed, stat)), ("anomalies", anomaly_rows(typed)),
                           ("recommendations", recommendation_rows(typed))):
        for r in frame.collect():
            out.append((section, r["rank"], r["rule"], r["item"], r["value"], _sentence(r["rule"], r["item"], r["value"])))
    trend = agg.trend_halves(typed, "order_ts", "revenue").first()
    if trend is not None:
        text = (f"Revenue is {trend['half_verdict'] or 'not comparable'} in the second half of the months "
                f"and {trend['span_verdict']} from the first to the last month.")
        out.append(("trend", 1, "trend_halves", "revenue", trend["half_growth_pct"], text))
    for i, r in enumerate(agg.segments(typed, ("region", "product_category"), "revenue", 3).collect(), start=1):
        text = f"{r['dimension']} '{r['category']}' brings {r['share_of_measure']:.1f}% of revenue."
        out.append(("segments", i, "segment", r["category"], r["share_of_measure"], text))
    return out


REPORT_SCHEMA = "section string, rank int, rule string, item string, value double, text string"


def insight_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule-based business report as one long table of sections and sentences."""
    typed = load_typed_orders(spark, tables_dir)
    return spark.createDataFrame(report_rows(typed), REPORT_SCHEMA)


def fact_sheet_json(spark: SparkSession, tables_dir: str) -> str:
    """The compact fact sheet as JSON text, the only input a narrative writer receives."""
    facts = fact_sheet(spark, tables_dir).collect()
    sheet: dict = {"stat": {}, "top": {}}
    for r in facts:
        sheet[r["section"]].setdefault(r["column_name"], {})[r["item"]] = r["value"]
    return json.dumps(sheet, sort_keys=True)


NarrativeWriter = Callable[[str], list[tuple[str, str]]]


def llm_insight_report(spark: SparkSession, tables_dir: str, writer: NarrativeWriter | None = None) -> DataFrame:
    """Narrative report from the fact sheet by an external writer, else the rule-based text.

    ``writer`` receives the fact sheet JSON and returns (section, text) pairs;
    no writer is configured by default, and a failing writer falls back too.
    Deterministic anomaly rows are always kept.
    """
    typed = load_typed_orders(spark, tables_dir)
    rows = report_rows(typed)
    narrative = None
    if writer is not None:
        try:
            narrative = writer(fact_sheet_json(spark, tables_dir))
        except Exception:
            narrative = None
    if narrative:
        kept = [(r[0], r[5], "rule_based") for r in rows if r[0] == "anomalies"]
        out = [(section, text, "writer") for section, text in narrative] + kept
    else:
        out = [(r[0], r[5], "rule_based") for r in rows]
    return spark.createDataFrame(out, "section string, text string, source string")
