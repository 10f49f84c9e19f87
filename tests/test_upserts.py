"""The stored current-orders table survives repeated batches and failed reads."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from sheetlens.functions.text import slug
from sheetlens.plans.orders import load_typed_orders
from sheetlens.plans.upserts import current_orders, upsert_to_path
from sheetlens.sources.tables import read_existing


def test_running_a_batch_again_changes_nothing(spark, small_dir, tmp_path):
    typed, out = load_typed_orders(spark, small_dir), str(tmp_path / "orders")
    upsert_to_path(spark, out, typed.where("line_no % 2 = 0"), 1)
    once = sorted(spark.read.parquet(upsert_to_path(spark, out, typed.where("line_no % 2 = 1"), 2)).collect())
    again = sorted(spark.read.parquet(upsert_to_path(spark, out, typed.where("line_no % 2 = 1"), 2)).collect())
    assert once and once == again


def test_lines_of_a_merge_that_failed_are_merged_again(spark, small_dir, tmp_path):
    typed, out = load_typed_orders(spark, small_dir), str(tmp_path / "orders")
    first, second = typed.where("line_no % 2 = 0"), typed.where("line_no % 2 = 1")
    upsert_to_path(spark, out, first, 1)
    second.limit(20).write.parquet(f"{out}/lines/v=2")  # as if the merge had stopped here
    merged = spark.read.parquet(upsert_to_path(spark, out, second, 2))
    assert sorted(merged.select("order_id", "n_lines").collect()) == sorted(current_orders(typed).select("order_id", "n_lines").collect())


def test_only_a_missing_path_counts_as_no_table(spark, tmp_path):
    assert read_existing(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception) as failure:
        read_existing(spark, str(tmp_path / "broken"))
    assert not isinstance(failure.value, AnalysisException) or failure.value.getCondition() != "PATH_NOT_FOUND"


def test_slug_replaces_before_it_lowers(spark):
    row = spark.createDataFrame([("\u0130stanbul Q1",)], "t string").select(slug("t")).first()
    assert row[0] == "\u0130stanbul_Q1".lower()
