"""CSV uploads: rows over several splits, cells with line breaks, refused files and sheets by name."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql.types import StructType

from sheetlens.sources.csv_uploads import UploadError, csv_rows, list_sheets, open_sheet, read_csv_uploads

SCHEMA = StructType().add("note", "string").add("amount", "double").add("n", "long")


def _write(path, rows, header=("amount", " note ", "extra", "n"), **style):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, **style).writerows([header, *rows])


@pytest.fixture
def tiny_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_cells_with_line_breaks_over_many_splits(spark, tmp_path, tiny_splits, end):
    # Notes made up for the test: breaks, blank lines, quotes and commas inside cells.
    notes = ["plain", "two\nlines", '"quoted", and\n\n\nmore', " spaces ", "\ttab \\ back", "", "a,b", "ünï\r\ncode", "x\n" * 40, '"', "N/A"] * 3
    rows = [(i / 4, note, "?", i) for i, note in enumerate(notes)]
    (tmp_path / "up").mkdir()
    _write(tmp_path / "up" / "one.csv", rows, lineterminator=end)
    _write(tmp_path / "up" / "two.CSV", [(9, "only", "", "many"), ("NaN", "x", "", "")], lineterminator=end)
    assert csv_rows(spark, str(tmp_path / "up")).count() == len(rows) + 4
    found = read_csv_uploads(spark, str(tmp_path / "up"), SCHEMA).collect()
    one = sorted((r.row_no, r.note, r.amount, r.n) for r in found if r.file.endswith("one.csv"))
    assert one == [(i + 1, note or None, i / 4, i) for i, note in enumerate(notes)]
    assert sorted((r.row_no, r.note, r.amount, r.n) for r in found if r.file.endswith("two.CSV")) == [(1, "only", 9.0, None), (2, "x", None, None)]


def test_wrong_and_empty_files_are_refused(spark, tmp_path):
    (tmp_path / "a.pdf").write_text("x")
    with pytest.raises(UploadError, match="csv, xlsx, xls"):
        read_csv_uploads(spark, str(tmp_path / "a.pdf"), SCHEMA)
    (tmp_path / "b.csv").write_text("")
    with pytest.raises(UploadError, match="empty"):
        read_csv_uploads(spark, str(tmp_path / "b.csv"), SCHEMA)


def test_sheets_open_by_name(spark):
    one, two = spark.range(1), spark.range(2)
    sheets = {"Orders": one, "Prices": two}
    assert list_sheets(sheets) == ["Orders", "Prices"] and list_sheets(one) == ["Sheet1"]
    assert open_sheet(sheets) is one and open_sheet(sheets, "Prices") is two and open_sheet(one, "Sheet1") is one
    with pytest.raises(UploadError, match="Orders, Prices"):
        open_sheet(sheets, "Staff")


def test_rows_of_one_line_stay_where_they_were_read(spark, tmp_path):
    (tmp_path / "up").mkdir()
    _write(tmp_path / "up" / "one.csv", [(i, "note", "", i) for i in range(300)])
    assert [r.row_no for r in csv_rows(spark, str(tmp_path / "up")).collect()] == list(range(301))
