"""Profiles of the raw sheets checked against SQL, or against pandas."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from comparing import assert_same, run_sql

from sheetlens.operators import profile
from sheetlens.plans import profiling

CASES = [
    (profiling.column_profile, profiling.COLUMN_PROFILE_SQL, ["column_name"]),
    (profiling.dataset_overview, profiling.DATASET_OVERVIEW_SQL, None),
    (profiling.drop_empty_columns, profiling.DROP_EMPTY_COLUMNS_SQL, ["column_name"]),
    (profiling.value_pattern_rates, profiling.VALUE_PATTERN_RATES_SQL, ["column_name"]),
    (profiling.date_parse_rates, profiling.DATE_PARSE_RATES_SQL, ["table_name", "column_name", "format"]),
    (profiling.column_cardinality, profiling.COLUMN_CARDINALITY_SQL, ["table_name", "column_name"]),
    (profiling.parse_money, profiling.PARSE_MONEY_SQL, ["table_name", "column_name", "raw_value"]),
    (profiling.parse_percent, profiling.PARSE_PERCENT_SQL, ["raw_value"]),
    (profiling.parse_booleans, profiling.PARSE_BOOLEANS_SQL, ["table_name", "column_name", "raw_value"]),
    (profiling.parse_dates, profiling.PARSE_DATES_SQL, ["table_name", "column_name", "raw_value"]),
    (profiling.coerce_numeric_text, profiling.COERCE_NUMERIC_TEXT_SQL, ["column_name"]),
    (profiling.dedupe_rows, profiling.DEDUPE_ROWS_SQL, ["upload_id", "first_line_no"]),
    (profiling.per_upload_profile, profiling.PER_UPLOAD_PROFILE_SQL, ["upload_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_job_matches_sql(spark, folder, job, sql, key):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), run_sql(tables, sql), key=key)


def test_detect_roles_on_order_rows(spark, small_dir):
    roles = dict(profiling.detect_roles(spark, small_dir).toPandas().values.tolist())
    assert roles["revenue"] == "numeric" and roles["quantity"] == "numeric"
    assert roles["received_at"] == "datetime"
    assert roles["empty_col"] == "text"
    assert roles["unit_price"] == "currency"
    assert roles["region"] == "categorical"
    assert len(roles) == 19


def test_detect_roles_on_made_up_sheet(spark):
    # A small sheet made up for the test, one column per role.
    rows = [
        (100.5, "$1,000.00", "12%", "yes", "Paris", "2024-01-05", "alpha one"),
        (200.0, "$2,000.50", "30%", "no", "Lyon", "2024-02-05", "beta two"),
        (150.0, "N/A", "45%", "yes", "Paris", "2024-03-05", "gamma three"),
    ]
    df = spark.createDataFrame(rows, "Revenue double, `Price Text` string, Margin string, `Signed Up` string, "
                                     "City string, Joined string, Note string")
    from sheetlens.operators.profile import detect_roles

    got = dict(detect_roles(df).toPandas().values.tolist())
    assert got == {"Revenue": "numeric", "Price Text": "currency", "Margin": "percentage", "Signed Up": "boolean",
                   "City": "categorical", "Joined": "datetime", "Note": "categorical"}


def test_approx_cardinality_within_five_percent(spark, mid_dir):
    got = profiling.approx_column_cardinality(spark, mid_dir).toPandas().set_index("column_name")
    raw = pd.read_parquet(os.path.join(mid_dir, "retail_rows.parquet"))
    for c in profiling.ORDER_TEXT_COLUMNS:
        exact = raw[c].dropna().nunique()
        assert got.loc[c, "non_null"] == raw[c].notna().sum()
        assert abs(got.loc[c, "approx_distinct"] - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_detect_roles_matches_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(profiling.detect_roles(spark, tables), run_sql(tables, profiling.DETECT_ROLES_SQL), key=["column_name"])


def test_structure_snapshot(spark, small_dir):
    snap = profiling.structure_snapshot(spark, small_dir).first()
    roles = dict(profiling.detect_roles(spark, small_dir).toPandas().values.tolist())
    assert snap["columns"] == 19 and sum(snap[r] for r in set(roles.values())) == 19
    assert snap["has_dates"] and snap["has_measures"]


def test_csv_read_round_trip(spark):
    import tempfile

    from sheetlens.sinks.export import write_csv
    from sheetlens.sources.tables import read_csv

    # Rows made up for the test, with a comma, a quote and a line break inside cells.
    df = spark.createDataFrame([(1, 'a, "b"', 2.5), (2, "line\\nbreak", None)], "id bigint, txt string, x double")
    path = write_csv(df, tempfile.mkdtemp(prefix="csvr-") + "/t", guard=False)
    back = read_csv(spark, path, "id bigint, txt string, x double").orderBy("id").collect()
    assert [tuple(r) for r in back] == [(1, 'a, "b"', 2.5), (2, "line\\nbreak", None)]


def test_kpi_fallback_without_measures(spark):
    from sheetlens.operators.kpis import kpi_cards

    # A text-only sheet made up for the test.
    df = spark.createDataFrame([("Ann", "Paris"), ("Bob", "Lyon"), ("Cid", None)], "name string, city string")
    cards = {r["kpi"]: r for r in kpi_cards(df, None, None).collect()}
    assert set(cards) == {"Records", "Data Quality", "Numeric Fields", "Segments"}
    assert cards["Records"]["value"] == "3" and cards["Numeric Fields"]["raw_value"] == 0


def test_written_orders_have_no_repeated_sheet_row(spark, small_dir, tmp_path):
    removed = profiling.write_deduplicated_orders(spark, small_dir, str(tmp_path / "orders"))
    report = profiling.dedupe_rows(spark, small_dir).agg({"removed": "sum"}).first()[0]
    kept = spark.read.parquet(str(tmp_path / "orders")).drop("line_no", "received_at")
    assert removed == report > 0
    assert kept.count() == kept.distinct().count()


def test_long_texts_are_told_apart_and_padded_cells_still_read(spark):
    # Cells made up for the test: long notes that differ at the end, and short ones in wide white space.
    wide = " " * 40
    notes = ["renewal of the yearly contract, part " + "x" * i for i in range(5)]
    rows = [(n, f"{wide}{w}{wide}", f"{wide}{i},000.50", f"2024-01-0{i + 1}{wide}", float("nan") if i else 1.0)
            for i, (n, w) in enumerate(zip(notes, ["yes", "No", "yes", "no", "NO"]))] * 2
    df = spark.createDataFrame(rows, "note string, flag string, paid string, day string, units double")
    facts = {r.column_name: r for r in profile.column_facts(df).collect()}
    assert facts["note"].distinct == 5 and facts["note"].rows == 10 and not facts["note"].bool_like
    assert facts["flag"].bool_like and facts["paid"].money_ok == 10 and facts["day"].date_ok[0] == 10
    assert facts["units"].nonnull == 2
