"""Tables that the cleaning jobs write, new source files, and reports over empty or nearly empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sheetlens.plans import bundles, cleaning, insights, orders, profiling
from sheetlens.sources.tables import RAW_SCHEMAS, read_table


def test_fills_replace_every_null(spark, small_dir, tmp_path):
    typed = orders.load_typed_orders(spark, small_dir)
    for job, columns in ((cleaning.fill_median, orders.MEASURES), (cleaning.fill_mode, cleaning.MODE_COLUMNS)):
        path = str(tmp_path / job.__name__)
        report = {r.column_name: r for r in job(spark, small_dir, path).collect()}
        written = spark.read.parquet(path)
        assert written.count() == typed.count()
        for c in columns:
            value = F.col(c).cast("string") if job is cleaning.fill_mode else F.col(c)
            assert report[c].filled == typed.where(F.col(c).isNull()).count() and written.where(F.col(c).isNull()).count() == 0
            added = written.where(value == report[c].fill_value).count() - typed.where(value == report[c].fill_value).count()
            assert added == report[c].filled


def test_number_like_text_is_written_as_numbers(spark, tmp_path):
    # Staff rows made up for the test: salaries are plain numbers in three of four rows.
    names = [f.split()[0] for f in RAW_SCHEMAS["staff_rows"].split(", ")]
    rows = [{"employee_id": f"E{i}", "salary": s, "location": "remote"} for i, s in enumerate([" 100 ", "2.5", "-7", "$5"])]
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMAS["staff_rows"]).write.parquet(str(tmp_path / "staff_rows.parquet"))
    profiling.coerce_numeric_text(spark, str(tmp_path), str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out")).orderBy("employee_id")
    assert [r.salary for r in written.collect()] == [100.0, 2.5, -7.0, None] and dict(written.dtypes)["location"] == "string"


def test_reports_see_files_that_arrive_later(spark, small_dir, tmp_path):
    rows = read_table(spark, small_dir, "retail_rows").limit(40).cache()
    folder = str(tmp_path / "retail_rows.parquet")
    rows.where("line_no % 2 = 0").write.parquet(folder)
    before = orders.load_typed_orders(spark, str(tmp_path)).count()
    rows.where("line_no % 2 = 1").write.mode("append").parquet(folder)
    assert before < orders.load_typed_orders(spark, str(tmp_path)).count() == rows.dropDuplicates(["upload_id", "line_no"]).count()


@pytest.mark.parametrize("job", [bundles.pivot_bundle])
def test_an_empty_order_table_gives_an_empty_report(spark, tmp_path, job):
    spark.createDataFrame([], RAW_SCHEMAS["retail_rows"]).write.parquet(str(tmp_path / "retail_rows.parquet"))
    found = job(spark, str(tmp_path))
    assert found.columns and found.collect() == []


def test_correlations_need_two_measures_with_values(spark, small_dir):
    typed = orders.load_typed_orders(spark, small_dir).limit(50)
    bare = typed.withColumns({c: F.lit(None).cast(typed.schema[c].dataType) for c in typed.columns if c != "revenue"})
    rules = lambda frame: {r.rule for r in insights.recommendation_rows(frame).collect()}
    assert "use_correlations" not in rules(bare) and "export_pack" in rules(bare)
    assert "use_correlations" in rules(bare.withColumn("cost", F.col("revenue")))
