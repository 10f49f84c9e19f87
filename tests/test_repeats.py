"""Repeated rows: one stays, and rows without an equal are never moved."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetlens.operators.repeats import one_of_each, split_repeats
from sheetlens.plans.orders import typed_orders
from sheetlens.sources.tables import RAW_SCHEMAS


def test_one_row_of_each_key_stays(spark):
    # Rows made up for the test: missing keys are equal to each other, and so are both zeros.
    rows = [(i, float(i), i) for i in range(500)] + [(None, 1.0, 7), (None, 1.0, 5), (3, 3.0, -1), (0, -0.0, -2), (None, None, 1)]
    df = spark.createDataFrame(rows, "a bigint, b double, place bigint").repartition(5)
    found = one_of_each(df, ["a", "b"], ["place"]).collect()
    first = {}
    for a, b, place in rows:
        first[a, b] = min(place, first.get((a, b), place))
    assert {(r.a, r.b): r.place for r in found} == first and len(found) == len(first)
    alone, shared = split_repeats(df, ["a", "b"])
    assert alone.count() + shared.count() == len(rows) and shared.count() < 20


def test_typing_moves_only_rows_delivered_twice(spark):
    # Order rows made up for the test, six of them delivered twice.
    ids = spark.range(0, 1000, 1, 4).union(spark.range(6)).select(F.col("id").alias("upload_id"), F.lit(1).cast("bigint").alias("line_no"))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(RAW_SCHEMAS["retail_rows"]) if f.name not in ids.columns]
    found = typed_orders(ids.select("*", *missing)).select("upload_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.upload_id for r in found) == list(range(1000))
    assert sum(r.task != r.upload_id // 250 for r in found) < 30
