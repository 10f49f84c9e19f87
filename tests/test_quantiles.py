"""Exact percentiles against NumPy and Spark's own, with a hot group over many sorting tasks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetlens.operators.quantiles import exact_percentiles
from sheetlens.plans.orders import load_typed_orders


@pytest.mark.parametrize("slices", [1, 9, None])
def test_percentiles_match_numpy(spark, slices):
    rng = np.random.default_rng(7)
    # Values made up for the test: one hot group with a third of the rows, repeated
    # values, negative numbers, a constant group and a group with one value.
    rows = [("hot", float(v)) for v in np.round(rng.lognormal(3, 1, 600), 2)]
    rows += [("cold", float(v)) for v in rng.integers(-5, 5, 400)]
    rows += [("const", 3.5)] * 50 + [("single", -1.25)] + [("cold", None), ("hot", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_percentiles(df, ["v"], probs, ["g"], slices=slices)
    got = {r["g"]: r for r in got.collect()}
    for g in {"hot", "cold", "const", "single"}:
        vals = np.array([v for k, v in rows if k == g and v is not None and not np.isnan(v)])
        assert got[g]["n"] == len(vals)
        for i, p in enumerate(probs):
            assert got[g][f"p_{i}"] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12)


def test_no_values_gives_no_rows(spark):
    df = spark.createDataFrame([("a", None)], "g string, v double")
    assert exact_percentiles(df, ["v"], [0.5], ["g"]).count() == 0


def test_order_rows_match_percentile(spark, mid_dir):
    typed = load_typed_orders(spark, mid_dir)
    got = {r["region"]: r for r in exact_percentiles(typed, ["revenue"], [0.25, 0.5, 0.75], ["region"]).collect()}
    direct = typed.groupBy("region").agg(F.percentile("revenue", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("p"))
    expected = {r["region"]: r["p"] for r in direct.collect()}
    assert None in expected and got.keys() == expected.keys()
    for region, p in expected.items():
        assert [got[region][f"p_{i}"] for i in range(3)] == pytest.approx(p, rel=1e-12)


def test_percentiles_without_groups(spark):
    rng = np.random.default_rng(3)
    # Values made up for the test, with many repeats.
    vals = [float(v) for v in rng.integers(0, 30, 500)] + [float(v) for v in rng.normal(0, 1, 300)]
    df = spark.createDataFrame([(v, v * 2) for v in vals], "a double, b double")
    got = {r["column_name"]: r for r in
           exact_percentiles(df, ["a", "b"], [0.1, 0.5, 0.95], slices=7).collect()}
    for c, scale in (("a", 1), ("b", 2)):
        for i, p in enumerate([0.1, 0.5, 0.95]):
            assert got[c][f"p_{i}"] == pytest.approx(np.quantile(np.array(vals) * scale, p), rel=1e-12, abs=1e-12)
