"""Streams give the batch results for any batching, across restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pytest
from comparing import assert_same, run_sql

from sheetlens.plans import orders, upserts

MONTHLY_SQL = f"""WITH typed AS ({orders.TYPE_ORDERS_SQL})
SELECT strftime(order_ts, '%Y-%m') AS month, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue,
       count(*) AS lines, count(DISTINCT order_id) AS orders
FROM typed WHERE order_ts IS NOT NULL GROUP BY 1"""


@pytest.fixture(scope="module")
def arrivals(spark):
    """The order rows split into three arrival files by received_at, plus a second delivery
    of some rows in the last file (copies of real rows, delivered again)."""
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = spark.read.parquet(os.path.join(tables, "retail_rows.parquet"))
    src = tempfile.mkdtemp(prefix="arrivals-")
    cuts = ["2023-09-01", "2024-06-01"]
    parts = [raw.where(f"received_at < '{cuts[0]}'"),
             raw.where(f"received_at >= '{cuts[0]}' and received_at < '{cuts[1]}'"),
             raw.where(f"received_at >= '{cuts[1]}'").unionByName(raw.where("line_no % 5 = 0"))]
    return tables, src, parts


def _deliver(spark, src, part, i):
    part.write.mode("overwrite").parquet(os.path.join(src, f"arrival={i}"))


def test_upsert_is_batch_and_order_independent(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    typed = orders.load_typed_orders(spark, tables)
    expected = run_sql(tables, upserts.UPSERT_ORDERS_SQL)
    assert_same(upserts.upsert_orders(spark, tables), expected, key=["order_id"])
    lines, current = upserts.empty_tables(spark, typed)
    batches = [typed.where("upload_id % 3 = 2"), typed.where("upload_id % 3 = 0"), typed.where("upload_id % 3 = 1")]
    for b in batches + batches[:1]:
        fresh, current = upserts.merge_batch(lines, current, b)
        lines, current = lines.unionByName(fresh).checkpoint(), current.checkpoint()
    assert_same(current, expected, key=["order_id"])
    base = tempfile.mkdtemp(prefix="upsert-")
    for v, b in enumerate(batches[::-1]):
        path = upserts.upsert_to_path(spark, base, b, v)
    assert_same(spark.read.parquet(path), expected, key=["order_id"])
