"""Randomized checks of pivots, describe and fills against pandas on small made-up frames."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetlens.operators import aggregates as agg
from sheetlens.operators import cleaning, stats

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d", None]),
              st.one_of(st.none(), st.integers(-50, 50).map(float), st.floats(-1e3, 1e3, allow_nan=False))),
    min_size=1, max_size=40,
)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "cat string, x double")


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_category_pivot_matches_pandas(spark, rows):
    got = agg.category_pivot(_frame(spark, rows), "cat", "x", top_n=3).toPandas()
    pdf = pd.DataFrame(rows, columns=["cat", "x"])
    g = pdf.groupby("cat", dropna=False)["x"]
    exp = pd.DataFrame({"sum": g.sum(min_count=0), "mean": g.mean(), "median": g.median(), "count": g.count()})
    exp = exp.reset_index()
    exp["key"] = [(-s, c is None or (isinstance(c, float) and math.isnan(c)), c or "") for s, c in zip(exp["sum"], exp["cat"])]
    exp = exp.sort_values("key", key=lambda col: col.map(lambda k: k)).head(3)
    total = pdf["x"].sum()
    assert len(got) == len(exp)
    for (_, g_row), (_, e_row) in zip(got.iterrows(), exp.iterrows()):
        e_cat = None if (isinstance(e_row["cat"], float) and math.isnan(e_row["cat"])) else e_row["cat"]
        assert g_row["cat"] == e_cat
        assert g_row["sum_x"] == pytest.approx(e_row["sum"])
        assert (pd.isna(g_row["median_x"]) and pd.isna(e_row["median"])) or g_row["median_x"] == pytest.approx(e_row["median"])
        assert g_row["count_x"] == e_row["count"]
        share = 100 * e_row["sum"] / total if total > 0 else 0.0
        assert g_row["share_pct"] == pytest.approx(share)


@settings(max_examples=15, deadline=None)
@given(ROWS)
def test_describe_and_median_fill_match_pandas(spark, rows):
    df = _frame(spark, rows)
    x = pd.Series([r[1] for r in rows], dtype="float64")
    got = stats.describe(df, ["x"]).first()
    v = x.dropna()
    if v.empty:
        assert got["mean"] is None and got["median"] is None
    else:
        assert got["mean"] == pytest.approx(v.mean())
        assert got["p25"] == pytest.approx(np.quantile(v, 0.25))
        assert got["p75"] == pytest.approx(np.quantile(v, 0.75))
        assert (got["std"] is None and len(v) < 2) or got["std"] == pytest.approx(v.std(ddof=1))
    fill = cleaning.median_fills(df, ["x"]).first()
    if v.empty:
        assert fill["fill_value"] is None and fill["filled"] == 0
    else:
        assert fill["fill_value"] == pytest.approx(v.median()) and fill["filled"] == x.isna().sum()


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.text("abc", min_size=1, max_size=3)), min_size=1, max_size=60,
                unique=True))
def test_numbered_in_slices_matches_sorting(spark, rows):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, "v bigint, k string")
    order = [F.col("v").desc(), F.col("k").asc()]
    got = {(r["v"], r["k"]): r["position"] for r in agg.numbered(df, order, slices=5).collect()}
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert got == {r: i + 1 for i, r in enumerate(expected)}
