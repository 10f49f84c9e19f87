"""Roles that stay with their columns, and percentiles from stored summaries."""

from __future__ import annotations

import os

import numpy as np
import pytest
from comparing import run_sql
from pyspark.sql import functions as F

from sheetlens.operators.cleaning import clean_table
from sheetlens.operators.roles import column_roles
from sheetlens.operators.sketches import period_summaries
from sheetlens.plans import measures, orders, profiling, steps


def test_roles_outlast_typing_steps_and_files(spark, small_dir):
    first = {r.column_name: r.role for r in profiling.detect_roles(spark, small_dir).collect()}
    found = {r.column_name: (r.source_column, r.role) for r in steps.lasting_roles(spark, small_dir).collect()}
    renamed = {"order_ts": "order_date", "margin_rate": "margin", "unit_price": "unit_price"}
    want = {("paid" if c == "unit_price" else c): (renamed.get(c, c), first[renamed.get(c, c)]) for c in orders.TYPED_COLUMNS}
    assert found.pop("market") == (None, "categorical") and found == want


def test_money_is_still_money_after_cleaning_and_files(spark, tmp_path):
    # Rows made up for the test.
    rows = [(f"item {i}", f"${i}.50") for i in range(1, 60)]
    table, _ = clean_table(spark.createDataFrame(rows, "name string, paid string"))
    table.withColumnRenamed("paid", "amount").write.parquet(str(tmp_path / "t"))
    found = {r.column_name: (r.source_column, r.role) for r in column_roles(spark.read.parquet(str(tmp_path / "t"))).collect()}
    assert found["amount"] == ("paid", "currency")


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_period_percentiles_are_near_in_rank(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    dated = run_sql(tables, f"SELECT order_ts, revenue FROM ({orders.TYPE_ORDERS_SQL}) WHERE order_ts IS NOT NULL AND revenue IS NOT NULL")
    found = measures.period_box_summary(spark, tables).collect()
    when, seen = dated["order_ts"].dt, 0
    for r in found:
        month, quarter = when.strftime("%Y-%m"), when.year.astype(str) + "-Q" + when.quarter.astype(str)
        own = np.sort(dated["revenue"][(month == r.period) | (quarter == r.period) | (when.year.astype(str) == r.period) | (r.period == "all")])
        assert (r.n, r.min_revenue, r.max_revenue) == (len(own), own[0], own[-1])
        slack = max(1, 0.01 * r.n)
        for share, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert np.searchsorted(own, value) <= share * r.n + slack and np.searchsorted(own, value, "right") >= share * r.n - slack
        seen += r.n
    assert seen == 4 * len(dated)


def test_late_rows_only_add_to_their_month(spark, small_dir, tmp_path):
    typed, path = orders.load_typed_orders(spark, small_dir), str(tmp_path / "s")
    late = F.date_format("order_ts", "yyyy-MM") == "2023-05"
    measures.add_to_monthly_summaries(typed.where(~late), path, 1)
    measures.add_to_monthly_summaries(typed.where(late & F.col("order_ts").isNotNull()), path, 2)
    assert [r.month for r in spark.read.parquet(f"{path}/v=2").collect()] == ["2023-05"]
    both = {r.period: r.n for r in period_summaries(spark.read.parquet(path)).collect()}
    assert both == {r.period: r.n for r in measures.period_box_summary(spark, small_dir).collect()}


def test_percentiles_interpolate_between_whole_numbers(spark, tmp_path):
    # Orders made up for the test: the median of 1, 2, 10, 20 lies between 2 and 10.
    raw = spark.createDataFrame([(i, q) for i, q in enumerate([1, 2, 10, 20])], "line_no bigint, quantity bigint")
    schema = orders.read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "retail_rows").schema
    full = raw.select(*[F.col(f.name) if f.name in raw.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    full.write.parquet(str(tmp_path / "retail_rows.parquet"))
    rows = {r.column_name: (r.n, r.p25, r.p50, r.p75) for r in measures.approx_describe(spark, str(tmp_path)).collect()}
    assert rows["quantity"] == (4, 1.75, 6.0, 12.5) and rows["revenue"] == (0, None, None, None)
