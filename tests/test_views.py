"""Subtotals, restated months, cards of every sheet and the price audit: against SQL and on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from comparing import assert_same, run_sql
from pyspark.sql import functions as F

from sheetlens.operators import cubes
from sheetlens.plans import restatements, steps, views
from sheetlens.sources.tables import RAW_SCHEMAS, read_table

CASES = [
    (views.revenue_cube, views.REVENUE_CUBE_SQL, ["grouped_by", "month", "region", "product_category", "returned"]),
    (restatements.restated_monthly_revenue, restatements.RESTATED_MONTHLY_REVENUE_SQL, ["month"]),
    (steps.price_match_audit, steps.PRICE_MATCH_AUDIT_SQL, ["sku"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, key):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), run_sql(tables, sql), key=key)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upload_cards_match_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found, want = views.upload_kpi_cards(spark, tables), run_sql(tables, views.UPLOAD_KPI_CARDS_SQL)
    assert_same(found.drop("value"), want.drop(columns="value"), key=["upload_id", "month", "kpi"])
    # a mean right between two roundings may be shown as either, as its last bit depends on the order of summing
    texts = {(r.upload_id, r.month, r.kpi): r.value for r in found.collect()}
    differing = [w for w in want.itertuples() if texts[w.upload_id, None if w.month != w.month else w.month, w.kpi] != w.value]
    assert all(w.kpi.startswith("Average") for w in differing) and len(differing) < len(want) / 50


def test_price_rows_add_up_to_the_joined_rows(spark, small_dir):
    joined = steps.price_match_audit(spark, small_dir).agg(F.sum(F.col("lines") * F.greatest("price_rows", F.lit(1)))).first()[0]
    assert joined == steps.join_price_left(spark, small_dir).count()


@pytest.mark.parametrize("most_sent", [0, 100])
def test_cube_of_a_few_rows(spark, monkeypatch, most_sent):
    monkeypatch.setattr(cubes, "MOST_SENT", most_sent)
    rows = [("a", True, 1.0), ("a", True, 3.0), ("a", None, 8.0), (None, True, None), (None, True, float("nan"))]
    found = cubes.cube(spark.createDataFrame(rows, "k string, f boolean, v double"), ["k", "f"], "v").collect()
    assert {tuple(r) for r in found} == {
        ("k,f", "a", True, 2, 2, 4.0, 2.0, 2.0), ("k,f", "a", None, 1, 1, 8.0, 8.0, 8.0), ("k,f", None, True, 2, 0, 0.0, None, None),
        ("k", "a", None, 3, 3, 12.0, 4.0, 3.0), ("k", None, None, 2, 0, 0.0, None, None),
        ("f", None, True, 4, 2, 4.0, 2.0, 2.0), ("f", None, None, 1, 1, 8.0, 8.0, 8.0), ("", None, None, 5, 3, 12.0, 4.0, 3.0),
    }


def _sheet(spark, upload: int, day: int, lines: list[tuple]):
    """Order rows (order_id, order_date, revenue) of one sheet, made up for the test."""
    names = [f.split()[0] for f in RAW_SCHEMAS["retail_rows"].split(", ")]
    given = [{"upload_id": upload, "line_no": i, "received_at": dt.datetime(2024, 3, day), "order_id": o, "order_date": d, "revenue": r} for i, (o, d, r) in enumerate(lines)]
    return spark.createDataFrame([tuple(g.get(n) for n in names) for g in given], RAW_SCHEMAS["retail_rows"])


def test_a_correction_changes_only_its_months(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = _sheet(spark, 1, 1, [("A", "2024-01-05", 10.0), ("A", "2024-01-05", 5.0), ("B", "2024-02-01", 7.0), (None, "2024-02-02", 1.0), ("A", "2024-01-05", 5.0)])
    second = _sheet(spark, 2, 9, [("A", "2024-03-05", 20.0), ("C", None, 4.0)])
    restatements.merge_sheets(spark, ledger, first, 1)
    months = lambda: {tuple(r) for r in restatements.read_ledger(spark, ledger).collect()}
    assert months() == {("2024-01", 15.0, 15.0, 1, 0), ("2024-02", 8.0, 8.0, 1, 0)}
    for again in range(2):  # a merge that runs again changes nothing
        restatements.merge_sheets(spark, ledger, second, 2)
    want = {("2024-01", 15.0, 0.0, 0, 0), ("2024-02", 8.0, 8.0, 1, 0), ("2024-03", 0.0, 20.0, 1, 1), (None, 4.0, 4.0, 1, 0)}
    assert months() == want
    assert {r.month for r in spark.read.parquet(f"{ledger}/changes/v=2").collect()} == {"2024-01", "2024-03", None}
    whole = restatements.monthly_amounts(restatements.order_versions(first.union(second))).drop("lines")
    assert {tuple(r) for r in whole.collect()} == want


def test_merged_sheets_add_up_to_the_whole_table(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "retail_rows")
    for part in range(2):
        restatements.merge_sheets(spark, str(tmp_path / "l"), raw.where(F.col("upload_id") % 2 == part), part + 1)
    found = restatements.read_ledger(spark, str(tmp_path / "l"))
    assert_same(found, run_sql(small_dir, restatements.RESTATED_MONTHLY_REVENUE_SQL), key=["month"], rel=1e-7)


def test_cards_of_one_sheet_and_its_months(spark):
    rows = [(1, dt.datetime(2024, 1, 3), 10.0, 0.25, "North"), (1, dt.datetime(2024, 1, 9), 30.0, None, "South"), (1, dt.datetime(2024, 2, 1), 50.0, None, "South"), (1, None, None, None, None)]
    frame = spark.createDataFrame(rows, "upload_id long, order_ts timestamp_ntz, revenue double, margin_rate double, region string")
    found = {(r.month, r.kpi): (r.value, r.segment) for r in views.view_cards(frame).collect()}
    assert found[None, "Growth"] == ("▲ 25.0%", None) and (None, "Top Segment") not in found
    assert found["2024-01", "Top Segment"] == ("South", "South") and ("2024-02", "Top Segment") not in found
    assert found[None, "Records"] == ("4", None) and found["2024-01", "Total revenue"] == ("40.00", None)
    assert found["2024-01", "Average margin_rate"] == ("25.0%", None) and found["2024-02", "Data Quality"] == ("80.0%", None)
