"""Business roles that stay with their columns.

A role is found once and kept in the column's metadata, beside the name of the column it was
found on.  Selecting, filtering and renaming keep metadata, and so do Parquet files; where a column is
computed from another, ``carry_roles`` hands the role on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlens.operators.profile import detect_roles

ROLE, SOURCE = "role", "source_column"


def _marked(df: DataFrame, notes: Mapping[str, dict]) -> DataFrame:
    old = {f.name: f.metadata for f in df.schema}
    return df.select(*[F.col(f"`{c}`").alias(c, metadata={**old[c], **notes[c]}) if c in notes else F.col(f"`{c}`") for c in df.columns])


def keep_roles(df: DataFrame, roles: Mapping[str, str]) -> DataFrame:
    """The table with these roles on its columns; a column that has one already keeps it."""
    have = {f.name for f in df.schema if ROLE in f.metadata}
    return _marked(df, {c: {ROLE: r, SOURCE: c} for c, r in roles.items() if c in df.columns and c not in have})


def carry_roles(before: DataFrame, after: DataFrame, made_from: Mapping[str, str] | None = None) -> DataFrame:
    """``after`` with the roles of ``before``: by ``made_from`` (new name: old name), else by equal names."""
    notes = {f.name: {k: f.metadata[k] for k in (ROLE, SOURCE)} for f in before.schema if ROLE in f.metadata}
    sources = {c: c for c in after.columns} | dict(made_from or {})
    return _marked(after, {c: notes[s] for c, s in sources.items() if s in notes and c in after.columns})


def complete_roles(df: DataFrame) -> DataFrame:
    """Finds the roles of columns without one, from all their values; such columns have no source."""
    missing = [f.name for f in df.schema if ROLE not in f.metadata]
    if not missing:
        return df
    found = detect_roles(df.select(*(f"`{c}`" for c in missing))).collect()
    return _marked(df, {r["column_name"]: {ROLE: r["role"]} for r in found})


def column_roles(df: DataFrame) -> DataFrame:
    """Name, source column and role of every column, from the metadata alone; no row is read."""
    rows = [(f.name, f.metadata.get(SOURCE), f.metadata.get(ROLE)) for f in df.schema]
    return df.sparkSession.createDataFrame(rows, "column_name string, source_column string, role string")
