"""Exports and bundles: CSV round trips, guards, safe names, pivot and summary bundles."""

from __future__ import annotations

import glob
import os
import tempfile

import pandas as pd

from sheetlens.functions.naming import NameBook
from sheetlens.plans import bundles, orders
from sheetlens.sinks import export


def _read_csv_folder(path):
    parts = sorted(glob.glob(os.path.join(path, "part-*.csv")))
    frames = [pd.read_csv(p, dtype=str, keep_default_na=False) for p in parts]
    return pd.concat(frames) if frames else pd.DataFrame()


def test_csv_round_trip_with_guard_and_unicode(spark):
    # Cell texts made up for the test: formula-like text, Unicode names and an empty frame.
    df = spark.createDataFrame(
        [("=HYPERLINK(\"x\")", 1.0, "Straße"), ("+1+1", 2.0, "東京"), ("@handle", 3.0, "ok"), ("-50%", 4.0, "x"),
         ("\tTab", 5.0, "y")],
        "Name string, Value double, `Städte 都市` string",
    )
    out = tempfile.mkdtemp(prefix="csv-test-")
    back = _read_csv_folder(export.write_csv(df.coalesce(1), os.path.join(out, "a")))
    assert list(back.columns) == ["Name", "Value", "Städte 都市"]
    assert list(back["Name"]) == ["'=HYPERLINK(\"x\")", "'+1+1", "'@handle", "-50%", "'\tTab"]
    assert list(back["Städte 都市"]) == ["Straße", "東京", "ok", "x", "y"]
    empty = spark.createDataFrame([], "a string, b bigint")
    path = export.write_csv(empty, os.path.join(out, "empty"))
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(os.path.join(path, "part-*")))
    assert text.strip() == "a,b"


def test_safe_table_names():
    taken = NameBook(longest=31)
    names = [export.safe_table_name(n, taken) for n in ["=Tricky/Name?", "a" * 40, "a" * 40, "", "Sheet"]]
    assert names[0] == "=Tricky-Name-"
    assert names[1] == "a" * 31 and names[2] == "a" * 27 + " (2)"
    assert names[3] == "Sheet" and names[4] == "Sheet (2)"
    assert all(len(n) <= 31 for n in names)


def test_pivot_bundle_plans_and_writes(spark, small_dir):
    typed = orders.load_typed_orders(spark, small_dir)
    pivots = bundles.plan_pivots(typed)
    assert {p.kind for p in pivots} == {"category", "count", "month"}
    assert len({p.slug for p in pivots}) == len(pivots)
    long = bundles.pivot_bundle(spark, small_dir)
    assert set(long.select("pivot").distinct().toPandas()["pivot"]) == {p.slug for p in pivots}
    out = tempfile.mkdtemp(prefix="pivots-")
    written = bundles.write_pivot_bundle(spark, small_dir, out)
    assert len(written) == len(pivots)
    for path in written.values():
        assert glob.glob(os.path.join(path, "part-*"))


def test_summary_bundle_tables(spark, small_dir):
    tables = bundles.summary_tables(spark, small_dir)
    assert list(tables)[:5] == ["Overview", "KPIs", "Cleaning Report", "Insights", "Recommendations"]
    long = bundles.summary_bundle(spark, small_dir)
    assert set(long.select("table_name").distinct().toPandas()["table_name"]) == set(tables)


def test_write_summary_bundle(spark, small_dir):
    out = tempfile.mkdtemp(prefix="summary-")
    written = bundles.write_summary_bundle(spark, small_dir, out)
    assert {"Overview", "KPIs", "Cleaning Report", "Insights", "Recommendations"} <= set(written)
    assert all(len(name) <= 31 for name in written)
    overview = _read_csv_folder(written["Overview"])
    assert list(overview.columns) == ["Metric", "Value"] and "rows" in set(overview["Metric"])


def test_bundle_keeps_spaces_and_gives_every_table_a_folder(spark, tmp_path):
    cells = spark.createDataFrame([("  lead",), ("trail  ",), (" -5",)], "a string")
    written = export.write_bundle({"Q1 Q2": cells, "Q1+Q2": cells}, str(tmp_path / "out"), "csv")
    assert len(set(written.values())) == 2
    for folder in written.values():
        assert sorted(r["a"] for r in spark.read.csv(folder, header=True).collect()) == ["  lead", " -5", "trail  "]


def test_every_dimension_measure_and_month_has_its_pivot(spark, small_dir):
    typed = orders.load_typed_orders(spark, small_dir)
    titles = {p.title for p in bundles.plan_pivots(typed)}
    assert {"revenue by region", "records by region", "revenue by month of order_ts"} <= titles
    dimensions = {t.removeprefix("records by ") for t in titles if t.startswith("records by ")}
    measures = {t.split(" by ")[0] for t in titles} - {"records"}
    assert {f"{m} by {d}" for m in measures for d in dimensions} <= titles


def test_pivots_do_not_read_the_order_table_once_each(spark, small_dir):
    assert orders.load_typed_orders(spark, small_dir).inputFiles()
    assert not any(p.data.inputFiles() for p in bundles.plan_pivots(orders.load_typed_orders(spark, small_dir)))
