"""Chart series checked against SQL, plus the chart error rules."""

from __future__ import annotations

import os

import pytest
from comparing import assert_same, run_sql

from sheetlens.operators import series
from sheetlens.plans import charts

CASES = [
    (charts.line_month_series, charts.LINE_MONTH_SERIES_SQL, ["date_column", "measure", "month"]),
    (charts.bar_top_series, charts.BAR_TOP_SERIES_SQL, ["dimension", "measure", "rank"]),
    (charts.sorted_category_series, charts.SORTED_CATEGORY_SERIES_SQL, ["sort_order", "position"]),
    (charts.custom_bar_series, charts.CUSTOM_BAR_SERIES_SQL, ["region"]),
    (charts.custom_line_series, charts.CUSTOM_LINE_SERIES_SQL, ["quantity"]),
    (charts.pie_series, charts.PIE_SERIES_SQL, ["category"]),
    (charts.histogram_series, charts.HISTOGRAM_SERIES_SQL, ["bin"]),
    (charts.scatter_points, charts.SCATTER_POINTS_SQL, ["upload_id", "line_no"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_chart_job_matches_sql(spark, folder, job, sql, key):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), run_sql(tables, sql), key=key)


def test_chart_rules_on_made_up_rows(spark):
    # Depots and their pallets, made up for the test: two depots tie, and one row has no depot.
    pallets = [("Ulm", 40), ("Kiel", 15), ("Ulm", -5), ("Bonn", 35), (None, 90), ("Kiel", 2), ("Gera", None)]
    depots = spark.createDataFrame(pallets, "depot string, pallets bigint")
    ranked = series.sorted_category_series(depots, "depot", "pallets").orderBy("sort_order", "position").collect()
    order = {how: [r["category"] for r in ranked if r["sort_order"] == how and r["category"]] for how in ("desc", "asc", "alpha")}
    assert order == {"desc": ["Bonn", "Ulm", "Kiel", "Gera"], "asc": ["Gera", "Kiel", "Bonn", "Ulm"], "alpha": ["Bonn", "Gera", "Kiel", "Ulm"]}
    with pytest.raises(series.ChartError, match="sort order"):
        series.sorted_category_series(depots, "depot", "pallets", ["by weight"])
    many = spark.createDataFrame([(f"s{i}", i) for i in range(12)], "seg string, rev bigint")
    with pytest.raises(series.ChartError, match="8 segments or fewer"):
        series.pie_series(many, "seg", "rev")
    odd = spark.createDataFrame([("g", 1.0), ("g", float("inf")), ("g", float("nan"))], "g string, v double")
    hist = series.histogram_series(odd, "v", 35).collect()
    assert sum(r["count"] for r in hist) == 1 and len(hist) == 35


def test_bundle_has_every_chart_kind(spark, small_dir):
    kinds = {r["kind"] for r in charts.chart_series_bundle(spark, small_dir).select("kind").distinct().collect()}
    assert kinds == {"line", "bar", "pie", "histogram", "scatter", "heatmap"}
