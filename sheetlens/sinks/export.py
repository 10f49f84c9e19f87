"""Exports: guarded CSV folders and bundles of named tables.

A bundle is one folder holding one sub-folder per table (the distributed
stand-in for a multi-sheet workbook); table names are made safe for
spreadsheets and unique, as sheet names must be.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlens.functions.naming import NameBook
from sheetlens.functions.text import formula_guard

SHEET_NAME_FORBIDDEN = re.compile(r"[\\/*?:\[\]]")
SHEET_NAME_MAX = 31


def guard_frame(df: DataFrame) -> DataFrame:
    """Every text column passed through the formula guard; other columns unchanged."""
    return df.select(*[
        formula_guard(F.col(f"`{f.name}`")).alias(f.name) if f.dataType.simpleString() == "string"
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def write_csv(df: DataFrame, path: str, guard: bool = True, mode: str = "overwrite") -> str:
    """Write a CSV folder with a header row in UTF-8 (header only when the frame is empty)."""
    out = guard_frame(df) if guard else df
    (out.write.mode(mode).option("header", True).option("encoding", "UTF-8").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def safe_table_name(name: str, names: NameBook) -> str:
    """A spreadsheet-safe, unique name of at most 31 characters ('Sheet' when blank)."""
    plain = re.sub(r"\s+", " ", SHEET_NAME_FORBIDDEN.sub("-", name))
    return names.take(plain[:SHEET_NAME_MAX].strip() or "Sheet")


def folder_name(name: str) -> str:
    """A file-system friendly folder name for a table name."""
    return re.sub(r"[^\w\-]+", "_", name, flags=re.UNICODE).strip("_") or "table"


def write_bundle(tables: Mapping[str, DataFrame], path: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each table to its own folder under ``path``; returns table name -> folder."""
    names, folders = NameBook(longest=SHEET_NAME_MAX), NameBook("_{}")
    written = {}
    for name, df in tables.items():
        safe = safe_table_name(name, names)
        target = f"{path.rstrip('/')}/{folders.take(folder_name(safe))}"
        if fmt == "csv":
            write_csv(df, target)
        else:
            df.write.mode("overwrite").parquet(target)
        written[safe] = target
    return written
