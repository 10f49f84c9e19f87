"""Business and staff reports checked against SQL."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from comparing import assert_same, run_sql
from pyspark.sql import functions as F

from sheetlens.operators.kpis import kpi_cards
from sheetlens.plans import business, orders, staff

CASES = [
    (business.kpi_cards, business.KPI_CARDS_SQL, ["kpi"]),
    (business.fact_sheet, business.FACT_SHEET_SQL, ["section", "column_name", "item"]),
    (business.target_attainment, business.TARGET_ATTAINMENT_SQL, ["region_key", "month"]),
    (business.price_deviation_by_sku, business.PRICE_DEVIATION_BY_SKU_SQL, ["sku_key"]),
    (business.return_rate_by_category, business.RETURN_RATE_BY_CATEGORY_SQL, ["product_category"]),
    (business.late_arrival_profile, business.LATE_ARRIVAL_PROFILE_SQL, ["month"]),
    (staff.staff_kpis, staff.STAFF_KPIS_SQL, ["department"]),
    (staff.staff_kpi_cards, staff.STAFF_KPI_CARDS_SQL, ["kpi"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_business_job_matches_sql(spark, folder, job, sql, key):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), run_sql(tables, sql), key=key, rel=1e-9)


def test_kpi_contract_lists_unavailable_expected_kpis(spark, small_dir):
    rows = {r["name"]: r for r in business.kpi_contract(spark, small_dir).collect()}
    assert rows["Total revenue"]["semantics"] == "additive" and rows["Total revenue"]["applicable"]
    assert rows["Growth"]["required_columns"] == ["revenue", "order_ts", "received_at"]
    assert rows["Growth"]["caveats"] == ["Growth is period-over-period, not CAGR"]
    assert rows["Data Quality"]["unit"] == "%"
    assert rows["Profit Margin"]["caveats"] == ["No profit margin column found in data"]
    assert not rows["Total Revenue"]["applicable"]
    assert len(rows) == 10


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_orders_by_month_within_five_percent(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = business.approx_orders_by_month(spark, tables).toPandas().set_index("month")
    t = run_sql(tables, orders.TYPE_ORDERS_SQL)
    t = t[t["order_ts"].notna()]
    t["month"] = pd.to_datetime(t["order_ts"]).dt.strftime("%Y-%m")
    exact = t.groupby("month").agg(lines=("line_no", "size"), orders=("order_id", "nunique"), reps=("sales_rep", "nunique"))
    assert set(got.index) == set(exact.index)
    for m, row in exact.iterrows():
        assert got.loc[m, "lines"] == row["lines"]
        assert abs(got.loc[m, "approx_orders"] - row["orders"]) <= 0.05 * row["orders"]
        assert abs(got.loc[m, "approx_reps"] - row["reps"]) <= 0.05 * row["reps"]


def test_sketches_merge_across_parts(spark, small_dir):
    from pyspark.sql import functions as F

    typed = orders.load_typed_orders(spark, small_dir)
    left = business.monthly_order_sketches(typed.where(F.col("line_no") % 2 == 0))
    right = business.monthly_order_sketches(typed.where(F.col("line_no") % 2 == 1))
    merged = business.merge_order_sketches(left.unionByName(right)).select(
        "month", "lines", F.hll_sketch_estimate("orders_sketch").alias("o")
    )
    whole = business.monthly_order_sketches(typed).select("month", "lines", F.hll_sketch_estimate("orders_sketch").alias("o"))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))


def test_staff_cleaning_report(spark, small_dir):
    import pandas as pd

    report = dict(staff.staff_cleaning_report(spark, small_dir).toPandas().values.tolist())
    raw = pd.read_parquet(f"{small_dir}/staff_rows.parquet")
    assert report["starting_rows"] == len(raw) and report["starting_columns"] == 13
    assert report["duplicates_removed"] == len(raw) - len(raw.drop_duplicates())
    assert report["final_rows"] == report["starting_rows"] - report["rows_removed"]
    assert report["columns_corrected"] >= 2


def test_top_segment_stands_in_for_growth(spark):
    # rows made up for the test, all of one month
    rows = [("North", 10.0, "2024-01-03"), ("South", 30.0, "2024-01-04"), (None, 90.0, "2024-01-05")]
    df = spark.createDataFrame(rows, "region string, revenue double, day string").withColumn("day", F.col("day").cast("timestamp_ntz"))
    cards = {r["kpi"]: r for r in kpi_cards(df, "revenue", "day", "additive", "region").collect()}
    assert "Growth" not in cards
    assert (cards["Top Segment"]["value"], cards["Top Segment"]["raw_value"]) == ("South", 30.0)
