"""Recorded steps and filters checked against SQL, plus the step error rules."""

from __future__ import annotations

import os

import pytest
from comparing import assert_same, run_sql
from sheetlens.plans import steps
from sheetlens.plans.orders import load_typed_orders

CASES = [
    (steps.select_rename, steps.SELECT_RENAME_SQL, None),
    (steps.split_column, steps.SPLIT_COLUMN_SQL, ["upload_id", "line_no"]),
    (steps.merge_columns, steps.MERGE_COLUMNS_SQL, ["upload_id", "line_no"]),
    (steps.range_filter, steps.RANGE_FILTER_SQL, ["upload_id", "line_no"]),
    (steps.filter_members, steps.FILTER_MEMBERS_SQL, ["upload_id", "line_no"]),
    (steps.filter_date_range, steps.FILTER_DATE_RANGE_SQL, ["upload_id", "line_no"]),
    (steps.filter_options, steps.FILTER_OPTIONS_SQL, ["position"]),
    (steps.join_price_left, steps.JOIN_PRICE_LEFT_SQL, None),
    (steps.join_price_inner, steps.JOIN_PRICE_INNER_SQL, None),
    (steps.replay_steps, steps.REPLAY_STEPS_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_job_matches_sql(spark, folder, job, sql, key):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), run_sql(tables, sql), key=key)


@pytest.fixture()
def sold(spark, small_dir):
    return load_typed_orders(spark, small_dir).select("order_id", "region", "product", "quantity", "revenue")
