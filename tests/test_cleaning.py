"""Cleaning jobs: fills against SQL, the distributed date fill against a plain window,
and the cleaning run on a made-up dirty sheet."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from comparing import assert_same, run_sql

from sheetlens.operators import cleaning
from sheetlens.plans import cleaning as jobs
from sheetlens.session import checkpoint_root

CASES = [
    (jobs.fill_median, jobs.FILL_MEDIAN_SQL, ["column_name"]),
    (jobs.fill_mode, jobs.FILL_MODE_SQL, ["column_name"]),
    (jobs.fill_dates_forward_back, jobs.FILL_DATES_FORWARD_BACK_SQL, ["upload_id", "line_no"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_cleaning_job_matches_sql(spark, folder, job, sql, key):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), run_sql(tables, sql), key=key)


def test_forward_back_fill_across_many_slices(spark):
    # One large sheet and two small ones, made up for the test; the large one
    # is split over many slices so values must carry across slice borders.
    rows = []
    for i in range(400):
        rows.append((1, i, dt.datetime(2024, 1, 1) + dt.timedelta(days=i) if i % 97 == 5 else None))
    rows += [(2, 1, None), (2, 2, None), (3, 7, dt.datetime(2023, 5, 1)), (3, 9, None)]
    df = spark.createDataFrame(rows, "g bigint, o bigint, v timestamp_ntz")
    got = {(r["g"], r["o"]): r["v_filled"] for r in cleaning.fill_forward_back(df, "g", "o", "v", partitions=13).collect()}
    last = None
    expected = {}
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    for g in {r[0] for r in rows}:
        seq = [r for r in ordered if r[0] == g]
        vals = [r[2] for r in seq]
        for i, r in enumerate(seq):
            prev = next((v for v in reversed(vals[: i + 1]) if v is not None), None)
            nxt = next((v for v in vals[i:] if v is not None), None)
            expected[(g, r[1])] = prev if prev is not None else nxt
    assert got == expected
    assert last is None


def test_clean_table_on_made_up_dirty_sheet(spark):
    # A dirty sheet made up for the test: five repeated rows, an empty column,
    # money text, percent text, yes/no text, placeholders and missing values.
    base = []
    for i in range(60):
        base.append((f"SO-{i:03d}", f"2024-{1 + i % 12:02d}-{1 + i % 28:02d}", ["North", "South", "East"][i % 3] if i % 11 else "nan",
                     f"${100 + i * 10:,.2f}" if i % 13 else "N/A", f"{10 + i % 30}%", ["yes", "no"][i % 2],
                     float(100 + i) if i % 7 else None, None))
    rows = base + base[:5]
    df = spark.createDataFrame(rows, "`Order ID` string, ` Order  Date ` string, Region string, Price string, "
                                     "Margin string, Returned string, Units double, `Empty Col` string")
    table, report = cleaning.clean_table(df)
    assert report.starting_rows == 65 and report.final_rows == 60
    assert report.duplicates_removed == 5 and report.empty_columns_removed == 1
    assert report.final_columns == 7 and "Order Date" in table.columns
    types = dict(table.dtypes)
    assert types["Price"] == "double" and types["Margin"] == "double" and types["Returned"] == "boolean"
    assert types["Order Date"] == "timestamp_ntz"
    assert report.missing_values_fixed >= 8
    assert table.where(" or ".join(f"`{c}` is null" for c in table.columns)).count() == 0


def test_forward_back_fill_keeps_a_null_group(spark):
    # Rows made up for the test: the group key itself is missing for one group.
    rows = [(None, i, dt.datetime(2024, 1, 1) if i == 30 else None) for i in range(60)] + [(1, 1, None)]
    df = spark.createDataFrame(rows, "g bigint, o bigint, v timestamp_ntz")
    got = cleaning.fill_forward_back(df, "g", "o", "v", partitions=7).collect()
    null_group = [r["v_filled"] for r in got if r["g"] is None]
    assert len(null_group) == 60 and all(v == dt.datetime(2024, 1, 1) for v in null_group)
    assert [r["v_filled"] for r in got if r["g"] == 1] == [None]


def test_cleaning_counts_while_it_writes(spark):
    # A sheet made up for the test; every counter is worked out by hand.
    rows = [(i, f"2024-01-{1 + i % 28:02d}" if i % 10 else "soon", float(i % 5) if i % 4 else None, "x" if i % 5 else None) for i in range(40)]
    df = spark.createDataFrame(rows + rows[:3], "id bigint, day string, amount double, tag string").repartition(6)
    table, report = cleaning.clean_table(df, keys=["id"])
    assert (report.starting_rows, report.final_rows, report.duplicates_removed) == (43, 40, 3)
    assert report.invalid_dates_fixed == 4  # "soon" is no date
    assert report.missing_values_fixed == 10 + 8  # amounts and tags; dates have no order to be filled in
    assert table.count() == 40 and table.where("amount IS NULL OR tag IS NULL").isEmpty()


def test_cleaning_writes_all_rows_only_twice(spark):
    # A sheet made up for the test, with a repeated row and a missing date in every sheet part.
    rows = [(i % 3, i, f"2024-02-{1 + i % 28:02d}" if i % 50 else None, f"{i}.5") for i in range(300)]
    df = spark.createDataFrame(rows + [(0, 900, "2024-02-04", "3.5")], "part bigint, line bigint, day string, amount string")
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("cleaning-*"))
    table, report = cleaning.clean_table(df, keys=["part", "line"], group_col="part", order_col="line", places=["line"])
    assert (report.duplicates_removed, report.missing_values_fixed, table.count()) == (1, 6, 300)
    assert table.where("day IS NULL").isEmpty()
    written = [spark.read.parquet(str(p)).count() for p in set(root.glob("cleaning-*")) - before]
    assert sum(written) < 2.2 * len(rows)
