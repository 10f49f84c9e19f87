"""Measure statistics checked against SQL, or against pandas on the typed table."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from comparing import assert_same, run_sql

from sheetlens.operators import stats
from sheetlens.plans import measures, orders

CASES = [
    (measures.describe_measures, measures.DESCRIBE_MEASURES_SQL, ["column_name"]),
    (measures.correlation_matrix, measures.CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    (measures.strongest_pair, measures.STRONGEST_PAIR_SQL, None),
    (measures.correlation_heatmap, measures.CORRELATION_HEATMAP_SQL, ["row_column", "col_column"]),
    (measures.skew_flags, measures.SKEW_FLAGS_SQL, ["column_name"]),
    (measures.peak_flags, measures.PEAK_FLAGS_SQL, ["column_name"]),
    (measures.zscore_anomalies, measures.ZSCORE_ANOMALIES_SQL, ["column_name"]),
    (measures.iqr_outlier_report, measures.IQR_OUTLIER_REPORT_SQL, ["column_name"]),
    (measures.cap_outliers, measures.CAP_OUTLIERS_SQL, ["column_name"]),
    (measures.concentration, measures.CONCENTRATION_SQL, ["column_name"]),
    (measures.date_ranges, measures.DATE_RANGES_SQL, ["column_name"]),
    (measures.box_summary, measures.BOX_SUMMARY_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_measure_job_matches_sql(spark, folder, job, sql, key):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), run_sql(tables, sql), key=key, rel=1e-7)


@pytest.fixture(scope="module")
def typed_pd(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return tables, run_sql(tables, orders.TYPE_ORDERS_SQL)


def test_missing_ratio_matches_pandas(spark, typed_pd):
    tables, t = typed_pd
    got = measures.missing_ratio(spark, tables).toPandas().set_index("column_name")
    ratio = t.isna().mean()
    for col, r in ratio.items():
        assert got.loc[col, "missing_ratio"] == pytest.approx(r)
        assert got.loc[col, "flagged"] == (r >= 0.2)
    expected_order = sorted(ratio.index, key=lambda c: (-ratio[c], c))
    assert list(got.sort_values("rank").index) == expected_order


def test_usable_measures_and_headline(spark, typed_pd):
    tables, t = typed_pd
    got = measures.usable_measures(spark, tables).toPandas().set_index("column_name")
    for c in orders.MEASURES:
        v = t[c].dropna().astype(float)
        assert got.loc[c, "distinct_values"] == v.nunique()
        assert got.loc[c, "std_pop"] == pytest.approx(v.std(ddof=0))
        assert got.loc[c, "dominant_share"] == pytest.approx(v.value_counts().max() / len(v))
    assert got.loc["discount", "semantics"] == "additive"
    assert got.loc["margin_rate", "semantics"] == "rate"
    head = measures.headline_metric(spark, tables).collect()
    assert head[0]["measure"] == "revenue" and head[0]["rule"] == "name"
    assert head[0]["abs_total"] == pytest.approx(t["revenue"].abs().sum())


def test_dominant_share_matches_pandas(spark, typed_pd):
    tables, t = typed_pd
    got = measures.dominant_share(spark, tables).toPandas().set_index("column_name")
    for c in ["region", "sku", "quantity", "returned"]:
        counts = t[c].dropna().value_counts()
        best = counts[counts == counts.max()].index
        top = sorted(best)[0]
        text = str(top).lower() if isinstance(top, (bool, np.bool_)) else str(top)
        assert got.loc[c, "top_value"] == text
        assert got.loc[c, "top_share"] == pytest.approx(counts.max() / counts.sum())


def test_approx_describe_within_one_percent(spark, small_dir):
    got = measures.approx_describe(spark, small_dir).toPandas().set_index("column_name")
    exact = measures.describe_measures(spark, small_dir).toPandas().set_index("column_name")
    for c in orders.MEASURES:
        for a, e in (("p25", "p25"), ("p50", "p50"), ("p75", "p75")):
            if pd.isna(exact.loc[c, e]):
                assert pd.isna(got.loc[c, a])
            else:
                assert abs(got.loc[c, a] - exact.loc[c, e]) <= 0.01 * abs(exact.loc[c, e]) + 1e-12


SQL_CASES = [
    (measures.missing_ratio, measures.MISSING_RATIO_SQL, ["column_name"]),
    (measures.usable_measures, measures.USABLE_MEASURES_SQL, ["column_name"]),
    (measures.headline_metric, measures.HEADLINE_METRIC_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_measure_choice_matches_sql(spark, folder, job, sql, key):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), run_sql(tables, sql), key=key, rel=1e-7)


def test_identifier_sequences_are_not_measures(spark):
    from sheetlens.operators.stats import headline_metric, usable_measures

    # A table made up for the test: a shuffled row number, an id with a gap and two measures.
    rows = [(5, 10, 3.0, 7.5), (1, 20, 1.0, 2.5), (3, 30, 4.0, 1.0), (2, 45, 1.0, 9.0), (4, 50, 5.0, 3.5)]
    df = spark.createDataFrame(rows, "`Row Number` bigint, `Customer ID` bigint, Units double, Score double")
    got = {r["column_name"]: r["usable"] for r in usable_measures(df, df.columns).collect()}
    assert got == {"Row Number": False, "Customer ID": True, "Units": True, "Score": True}
    assert headline_metric(df, ["Row Number", "Units"]).first()["measure"] == "Units"


def test_pairs_without_common_rows_keep_their_place(spark):
    rows = [(1.0, 2, None), (2.0, 4, None), (3.0, 6, None), (None, None, 5.0)]
    found = stats.correlation_pairs(spark.createDataFrame(rows, "a double, b bigint, c double"), ["a", "b", "c"])
    assert [(r.col_a, r.col_b, r.n_pairs) for r in found.collect()] == [("a", "b", 3), ("a", "c", 0), ("b", "c", 0)]
    assert [r.corr and round(r.corr, 12) for r in found.collect()] == [1.0, None, None]
