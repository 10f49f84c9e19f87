"""Revenue reports checked against their SQL statements on two table sets."""

from __future__ import annotations

import os

import pytest
from comparing import assert_same, run_sql

from sheetlens.operators import aggregates
from sheetlens.plans import revenue
from sheetlens.plans.orders import load_typed_orders

CASES = [
    (revenue.pivot_by_category, revenue.PIVOT_BY_CATEGORY_SQL, ["rank"]),
    (revenue.pivot_by_month, revenue.PIVOT_BY_MONTH_SQL, ["month"]),
    (revenue.record_count_pivot, revenue.RECORD_COUNT_PIVOT_SQL, ["rank"]),
    (revenue.growth_monthly, revenue.GROWTH_MONTHLY_SQL, None),
    (revenue.top_categories, revenue.TOP_CATEGORIES_SQL, ["rank"]),
    (revenue.bottom_categories, revenue.BOTTOM_CATEGORIES_SQL, ["rank"]),
    (revenue.performers, revenue.PERFORMERS_SQL, None),
    (revenue.segments, revenue.SEGMENTS_SQL, ["dimension", "rank"]),
    (revenue.trend_halves, revenue.TREND_HALVES_SQL, None),
    (revenue.month_deviation, revenue.MONTH_DEVIATION_SQL, ["month"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_revenue_job_matches_sql(spark, folder, job, sql, key):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), run_sql(tables, sql), key=key)


def test_pivots_from_shared_passes_equal_single_ones(spark, small_dir):
    typed = load_typed_orders(spark, small_dir)
    shared = aggregates.category_pivots(typed, ["region", "returned"], ["revenue", "quantity"])
    assert len(shared) == 4
    for (category, measure), pivot in shared.items():
        single = aggregates.category_pivot(typed, category, measure)
        assert pivot.dtypes == single.dtypes
        assert_same(pivot, single.toPandas(), key=["rank"])


def test_month_and_count_pivots_from_one_pass_equal_single_ones(spark, small_dir):
    typed = load_typed_orders(spark, small_dir)
    months = aggregates.month_pivots(typed, "order_ts", ["revenue", "quantity"])
    counts = aggregates.record_count_pivots(typed, ["region", "returned"])
    assert list(months) == ["revenue", "quantity"] and list(counts) == ["region", "returned"]
    pairs = [(p, aggregates.month_pivot(typed, "order_ts", m)) for m, p in months.items()]
    for pivot, single in pairs + [(p, aggregates.record_count_pivot(typed, c)) for c, p in counts.items()]:
        assert pivot.dtypes == single.dtypes
        assert_same(pivot, single.toPandas(), key=[pivot.columns[0]])
