"""Correlations of wide tables and charts with a bounded number of points."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from comparing import assert_same, run_sql

from sheetlens.operators.matrices import wide_correlations
from sheetlens.operators.series import scatter_points
from sheetlens.plans import charts, revenue


def test_three_hundred_columns_match_numpy(spark, tmp_path):
    draw = np.random.default_rng(5)
    values = draw.normal(1e6, 1, (200, 300)) + draw.normal(0, 1, (200, 1))
    values[draw.random(values.shape) < 0.2] = np.nan
    values[:, 7] = 3.0  # constant
    values[1:, 8] = np.nan  # a single value
    names = [f"m.{i}" for i in range(300)]
    frame = pd.DataFrame(values, columns=names)
    frame.to_parquet(tmp_path / "wide.parquet")
    got = wide_correlations(spark.read.parquet(str(tmp_path / "wide.parquet")).repartition(5), names).toPandas()
    assert len(got) == 300 * 299 // 2
    want = frame.corr(min_periods=2).to_numpy()
    want[7], want[:, 7] = np.nan, np.nan
    place = {n: i for i, n in enumerate(names)}
    a, b = got["col_a"].map(place).to_numpy(), got["col_b"].map(place).to_numpy()
    assert (a < b).all()
    np.testing.assert_allclose(got["corr"].to_numpy(float), want[a, b], atol=1e-8)
    there = frame.notna().to_numpy().astype(int)
    assert (got["n_pairs"].to_numpy() == (there.T @ there)[a, b]).all()


def test_correlations_of_odd_tables(spark):
    schema = "a double, b double"
    empty = wide_correlations(spark.createDataFrame([], schema), ["a", "b"]).collect()
    assert [(r.n_pairs, r.corr) for r in empty] in ([], [(0, None)])
    odd = [(1.0, 2.0), (2.0, 4.0), (float("inf"), 1.0), (float("nan"), 1.0), (None, 1.0)]
    row = wide_correlations(spark.createDataFrame(odd, schema), ["a", "b"]).first()
    assert row.n_pairs == 2 and row.corr == pytest.approx(1)
    assert wide_correlations(spark.createDataFrame(odd, schema), ["a"]).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_segment_correlations_match_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(revenue.segment_correlations(spark, tables), run_sql(tables, revenue.SEGMENT_CORRELATIONS_SQL), key=["col_a", "col_b"])


def test_bounded_scatter_keeps_the_same_points_in_any_partitioning(spark, small_dir):
    every = {tuple(r) for r in charts.scatter_points(spark, small_dir).collect()}
    some = {tuple(r) for r in charts.scatter_sample(spark, small_dir, 100).collect()}
    assert len(some) == 100 and some <= every
    assert {tuple(r) for r in charts.scatter_sample(spark, small_dir, 10**6).collect()} == every
    rows = spark.range(1000).selectExpr("id", "id % 7 AS x", "id % 11 AS y", "'made up' AS label")
    kept = [sorted(map(tuple, scatter_points(rows.repartition(n), "x", "y", "label", ["id"], 50).collect())) for n in (1, 9)]
    assert kept[0] == kept[1] and len(kept[0]) == 50
