"""Insight rows rebuilt in plain Python from the SQL-checked building blocks."""

from __future__ import annotations

import os

import pytest
from comparing import run_sql

from sheetlens.plans import insights, measures, orders, revenue


def _rows(df):
    return [(r["rank"], r["rule"], r["item"], r["value"]) for r in df.orderBy("rank").collect()]


def _same(got, expected):
    assert len(got) == len(expected), (got, expected)
    for g, e in zip(got, expected):
        assert g[:3] == e[:3], (g, e)
        assert (g[3] is None and e[3] is None) or g[3] == pytest.approx(e[3])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _expected_stat(spark, tables):
    t = run_sql(tables, orders.TYPE_ORDERS_SQL)
    cand = [("size", None, 100 - 100 * t.isna().sum().sum() / (len(t) * 18))]
    for r in measures.concentration(spark, tables).collect():
        cand.append(("concentration", r["leader"], r["concentration_pct"]))
    skew = {r["column_name"]: r for r in measures.skew_flags(spark, tables).collect()}
    peak = {r["column_name"]: r for r in measures.peak_flags(spark, tables).collect()}
    for c in ("quantity", "unit_price", "revenue"):
        if skew[c]["flagged"]:
            cand.append(("skew", c, skew[c]["skew"]))
        if peak[c]["flagged"]:
            cand.append(("peak", c, peak[c]["max"]))
    g = revenue.growth_monthly(spark, tables).collect()
    if g:
        cand.append(("growth", "revenue", g[0]["growth_pct"]))
    p = measures.strongest_pair(spark, tables).collect()
    if p:
        cand.append(("strongest_pair", f"{p[0]['col_a']} & {p[0]['col_b']}", p[0]["corr"]))
    return [(i + 1, *c) for i, c in enumerate(cand[:10])]


def test_stat_insights(spark, tables):
    _same(_rows(insights.stat_insights(spark, tables)), _expected_stat(spark, tables))


def test_key_insights(spark, tables):
    cand = []
    perf = revenue.performers(spark, tables).collect()
    if perf:
        cand.append(("top_performer", perf[0]["top"], perf[0]["top_share"]))
        if perf[0]["categories"] >= 3:
            cand.append(("worst_performer", perf[0]["worst"], perf[0]["worst_value"]))
    g = revenue.growth_monthly(spark, tables).collect()
    if g:
        cand.append(("trend", "revenue", g[0]["growth_pct"]))
    cand += [s[1:] for s in _expected_stat(spark, tables) if 2 <= s[0] <= 4]
    _same(_rows(insights.key_insights(spark, tables)), [(i + 1, *c) for i, c in enumerate(cand[:6])])


def test_anomaly_insights(spark, tables):
    cand = [(f"month_{r['kind']}", r["label"], r["deviation_pct"])
            for r in revenue.month_deviation(spark, tables).orderBy("month").collect() if r["flagged"]]
    cand += [("iqr_outliers", r["column_name"], float(r["outliers"]))
             for r in measures.iqr_outlier_report(spark, tables).collect() if r["reported"]]
    cand += [("missing", r["column_name"], 100 * r["missing_ratio"])
             for r in measures.missing_ratio(spark, tables).orderBy("rank").collect() if r["missing_ratio"] >= 0.2]
    expected = [(i + 1, *c) for i, c in enumerate(cand[:8])] or [(1, "stable", None, None)]
    _same(_rows(insights.anomaly_insights(spark, tables)), expected)


def test_recommendations(spark, tables):
    t = run_sql(tables, orders.TYPE_ORDERS_SQL)
    missing = 100 * t.isna().sum().sum() / (len(t) * 18)
    cand = []
    perf = revenue.performers(spark, tables).collect()
    if perf:
        cand.append(("focus_top", perf[0]["top"], perf[0]["top_share"]))
        if perf[0]["categories"] >= 3:
            cand.append(("review_worst", perf[0]["worst"], None))
    cand.append(("data_quality_warning" if missing > 5 else "data_clean", None, missing))
    if t["region"].dropna().nunique() >= 3:
        cand += [("prioritize_top_segments", "region", None), ("investigate_low_segments", "region", None)]
    if t["order_ts"].notna().any():
        cand.append(("review_trends", None, None))
    cand += [("use_correlations", None, None), ("export_pack", None, None)]
    _same(_rows(insights.recommendations(spark, tables)), [(i + 1, *c) for i, c in enumerate(cand[:5])])


def test_reports(spark, small_dir):
    report = insights.insight_report(spark, small_dir).toPandas()
    assert {"summary", "key_insights", "anomalies", "recommendations", "trend", "segments"} <= set(report["section"])
    assert report["text"].notna().all()
    fallback = insights.llm_insight_report(spark, small_dir).toPandas()
    assert set(fallback["source"]) == {"rule_based"}

    def writer(facts_json):
        # A stand-in narrative writer made up for the test; it only sees the fact sheet.
        assert '"revenue"' in facts_json
        return [("narrative", "Revenue is concentrated in a few regions.")]

    written = insights.llm_insight_report(spark, small_dir, writer).toPandas()
    assert "writer" in set(written["source"]) and (written["section"] == "narrative").any()
