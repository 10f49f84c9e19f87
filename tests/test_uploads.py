"""Upload registry jobs checked against SQL, or against a plain Python version."""

from __future__ import annotations

import os
import random
import re

import pandas as pd
import pytest
from comparing import assert_same, run_sql

from sheetlens.functions.naming import NameBook
from sheetlens.operators.naming import unique_names
from sheetlens.plans import uploads

CASES = [
    (uploads.ingest_uploads, uploads.INGEST_UPLOADS_SQL, ["upload_id"]),
    (uploads.list_sheets, uploads.LIST_SHEETS_SQL, ["file_name", "sheet_name"]),
    (uploads.clean_headers, uploads.CLEAN_HEADERS_SQL, ["upload_id", "col_pos"]),
    (uploads.formula_guard_headers, uploads.FORMULA_GUARD_SQL, ["upload_id", "col_pos"]),
    (uploads.upload_domain, uploads.UPLOAD_DOMAIN_SQL, ["upload_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_upload_job_matches_sql(spark, folder, job, sql, key):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), run_sql(tables, sql), key=key)


def _python_names(frame: pd.DataFrame) -> dict[int, tuple[str, str]]:
    taken, out = set(), {}
    for row in frame.sort_values("upload_id").itertuples():
        title = f"{row.file_name} - {row.sheet_name}"
        sl = re.sub(r"[^\w]|_", "_", title.lower()).strip("_")
        base = re.sub(r"\s+", " ", re.sub(r"[\\/*?:\[\]]", "-", title))[:31].strip() or "Sheet"
        name, k = base, 2
        while name in taken:
            name = base[: 31 - len(f" ({k})")].rstrip() + f" ({k})"
            k += 1
        taken.add(name)
        out[row.upload_id] = (sl, name)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_safe_sheet_names_match_sequential_rule(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = uploads.safe_sheet_names(spark, tables).toPandas()
    expected = _python_names(pd.read_parquet(os.path.join(tables, "uploads.parquet")))
    assert len(got) == len(expected)
    for row in got.itertuples():
        assert (row.slug, row.sheet_title) == expected[row.upload_id]
        assert len(row.sheet_title) <= 31
    assert got["sheet_title"].is_unique


def test_safe_names_on_made_up_titles(spark):
    from pyspark.sql import functions as F

    # File and sheet names made up for the test: forbidden characters, long and repeated titles.
    rows = [(1, "=Tricky/Name?.xlsx", "Q1:[a]"), (2, "report.csv", "Sheet1"), (3, "report.csv", "Sheet1"),
            (4, "a" * 40 + ".xlsx", "S"), (5, "a" * 40 + ".xlsx", "S"), (6, "report.csv - Sheet1 (2)", "x")]
    df = spark.createDataFrame(rows, "upload_id bigint, file_name string, sheet_name string")
    title = F.concat_ws(" - ", "file_name", "sheet_name")
    based = df.select("upload_id", uploads._base_title(title).alias("base"))
    names = {r.upload_id: r.name for r in unique_names(based, "upload_id", "base", 31).collect()}
    assert names[1] == "=Tricky-Name-.xlsx - Q1--a-"
    assert names[3] == "report.csv - Sheet1 (2)"
    assert names[5] == ("a" * 40)[:27] + " (2)"
    assert len(set(names.values())) == len(names)


def test_write_ingested_keeps_accepted_sheets_only(spark, small_dir):
    import tempfile

    out = tempfile.mkdtemp(prefix="ingest-")
    paths = uploads.write_ingested(spark, small_dir, out)
    registry = spark.read.parquet(paths["registry"]).toPandas()
    accepted = set(registry.loc[registry["status"] == "accepted", "upload_id"])
    written = {r["upload_id"] for r in spark.read.parquet(paths["orders"]).select("upload_id").distinct().collect()}
    written |= {r["upload_id"] for r in spark.read.parquet(paths["staff"]).select("upload_id").distinct().collect()}
    assert written <= accepted
    rejected = registry.loc[registry["status"] == "unsupported_format", "message"]
    assert all(all(f in m for f in ("csv", "xlsx", "xls")) for m in rejected)
    headers = spark.read.parquet(paths["headers"]).toPandas()
    assert not headers["clean_name"].dropna().str.contains(r"^\s|\s$|\s\s").any()


def test_names_equal_those_given_one_by_one_when_all_share_a_beginning(spark):
    # Titles made up for the test: they differ in their last characters only, and some end in a number.
    draw = random.Random(3)
    ends = ["", "a", "b", "ab", "ab c", " (2)", " (3)", " (12)", "a (2)"]
    rows = [(i, "Quarterly report of all st"[: draw.choice([9, 26])] + draw.choice(ends)) for i in range(400)]
    book = NameBook(longest=31)
    expected = {i: book.take(base) for i, base in rows}
    df = spark.createDataFrame(rows, "upload_id bigint, base string")
    assert {r.upload_id: r.name for r in unique_names(df, "upload_id", "base", 31).collect()} == expected


def test_safe_names_of_short_titles_and_their_numbered_forms(spark):
    # Titles made up for the test: a one-character base whose suffixed form is also a real title.
    rows = [(1, "A"), (2, "A"), (3, "A (2)"), (4, "A (2)")]
    df = spark.createDataFrame(rows, "upload_id bigint, base string")
    names = {r.upload_id: r.name for r in unique_names(df, "upload_id", "base", 31).collect()}
    assert names == {1: "A", 2: "A (2)", 3: "A (2) (2)", 4: "A (2) (3)"}
