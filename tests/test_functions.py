"""Column helpers against plain Python versions, including property tests."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from sheetlens.functions import text
from sheetlens.functions.parse import parse_money, parse_percent


def _collect(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(df["v"])).collect()]


def test_text_helpers(spark):
    # Header and cell texts made up for the test.
    values = ["  Order   Date ", "\tnan", "", None, "None", " Straße ", "=SUM(A1)", "-5", " @x"]
    assert _collect(spark, values, text.clean_text) == ["Order   Date", None, None, None, None, "Straße", "=SUM(A1)",
                                                        "-5", "@x"]
    assert _collect(spark, values, text.clean_header) == ["Order Date", "Unnamed", "Unnamed", "Unnamed", "None",
                                                          "Straße", "=SUM(A1)", "-5", "@x"]
    assert _collect(spark, values, text.formula_guard) == ["  Order   Date ", "'\tnan", "", None, "None", " Straße ",
                                                           "'=SUM(A1)", "-5", " @x"]
    assert _collect(spark, ["Sales Report (2).xlsx - Q1", "__a__", "Ümsatz 2024"], text.slug) == [
        "sales_report__2__xlsx___q1", "a", "ümsatz_2024"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: f"{x:,.2f}"),
    st.sampled_from(["$1,234.50", " £ 12 ", "€3", "N/A", "call", "-", "", "12.", ".5", "1e5", "1 234"]),
), min_size=1, max_size=20))
def test_money_matches_python_rule(spark, values):
    def rule(v):
        s = re.sub(r"[$€£₹¥,\s]", "", v)
        return float(s) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s) else None

    assert _collect(spark, values, parse_money) == [rule(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.sampled_from(["23.4%", "23 %", " 7%", "15.2", "n/a", "#DIV/0!", "", "-3%", "1.5.2%"]),
                min_size=1, max_size=10))
def test_percent_matches_python_rule(spark, values):
    def rule(v):
        s = v.replace("%", "").strip()
        return float(s) / 100 if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s) else None

    got = _collect(spark, values, parse_percent)
    for g, e in zip(got, [rule(v) for v in values]):
        assert (g is None and e is None) or abs(g - e) < 1e-12
