"""Typing of order rows and the row-level jobs, checked against their SQL."""

from __future__ import annotations

import pytest
from comparing import assert_same, run_sql

from sheetlens.plans import orders


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_type_orders_matches_sql(spark, folder):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = orders.type_orders(spark, tables)
    assert_same(got, run_sql(tables, orders.TYPE_ORDERS_SQL), key=["upload_id", "line_no"])


def test_normalize_text(spark, small_dir):
    assert_same(orders.normalize_text(spark, small_dir), run_sql(small_dir, orders.NORMALIZE_TEXT_SQL))


def test_finite_values(spark, small_dir):
    assert_same(orders.finite_values(spark, small_dir), run_sql(small_dir, orders.FINITE_VALUES_SQL))


def test_preview_and_extract(spark, small_dir):
    assert_same(orders.preview_rows(spark, small_dir), run_sql(small_dir, orders.PREVIEW_ROWS_SQL),
                key=["upload_id", "line_no"])
    assert_same(orders.report_extract(spark, small_dir), run_sql(small_dir, orders.REPORT_EXTRACT_SQL),
                key=["upload_id", "line_no"])


def test_export_view_guards_formulas(spark, small_dir):
    assert_same(orders.export_view_csv(spark, small_dir), run_sql(small_dir, orders.EXPORT_VIEW_CSV_SQL))


def test_parsers_on_made_up_cells(spark):
    from pyspark.sql import functions as F

    from sheetlens.functions.parse import parse_bool, parse_date, parse_money, parse_percent

    # Cell texts made up for the test, covering each accepted and rejected form.
    df = spark.createDataFrame(
        [(" $1,234.50 ", "23.4%", " Yes ", "2024-02-29"),
         (" £ 12 ", "23 %", "n", "02/29/2024"),
         ("call", "#DIV/0!", "maybe", "2024-13-45"),
         ("-5", "15.2", "TRUE", "31.12.2023"),
         (None, None, None, "2024-01-02 23:59:59")],
        "m string, p string, b string, d string",
    )
    got = df.select(parse_money("m"), parse_percent("p"), parse_bool("b"), parse_date("d").cast("string")).collect()
    assert [tuple(r) for r in got] == [
        (1234.5, pytest.approx(0.234), True, "2024-02-29 00:00:00"),
        (12.0, 0.23, False, "2024-02-29 00:00:00"),
        (None, None, None, None),
        (-5.0, pytest.approx(0.152), True, "2023-12-31 00:00:00"),
        (None, None, None, "2024-01-02 23:59:59"),
    ]
    assert df.select(F.lit(1)).count() == 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_quarantine_matches_sql(spark, folder):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(orders.order_quarantine(spark, tables), run_sql(tables, orders.ORDER_QUARANTINE_SQL),
                key=["upload_id", "line_no", "column_name"])


def test_capped_orders_clip_only_capped_columns(spark, small_dir):
    from sheetlens.plans import measures

    plan = {r["column_name"]: r for r in measures.cap_outliers(spark, small_dir).collect()}
    capped = measures.capped_orders(spark, small_dir).toPandas()
    typed = orders.load_typed_orders(spark, small_dir).toPandas()
    for c, r in plan.items():
        if r["capped"]:
            assert capped[c].dropna().between(r["lower"], r["upper"]).all()
        else:
            assert capped[c].dropna().sort_values().tolist() == typed[c].dropna().astype(float).sort_values().tolist()


def test_reports_can_read_a_written_typed_table(spark, small_dir):
    import tempfile

    from sheetlens.plans import revenue

    out = tempfile.mkdtemp(prefix="typed-")
    paths = orders.write_typed_orders(spark, small_dir, out)
    expected = sorted(map(tuple, revenue.pivot_by_month(spark, small_dir).collect()))
    spark.conf.set(orders.TYPED_TABLE_SETTING, paths["typed"])
    try:
        got = sorted(map(tuple, revenue.pivot_by_month(spark, small_dir).collect()))
    finally:
        spark.conf.unset(orders.TYPED_TABLE_SETTING)
    assert [g[0] for g in got] == [e[0] for e in expected]
    for g, e in zip(got, expected):
        assert g[1:] == pytest.approx(e[1:])
    assert spark.read.parquet(paths["quarantine"]).count() > 0
