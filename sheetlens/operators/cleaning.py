"""Cleaning: names, placeholders, empty columns, duplicates, type fixes, fills, caps.

``clean_table`` runs the whole sequence and returns the cleaned DataFrame with
a counter report.  Each stage's decision (which columns are empty, which
role a column has, which fill value or fence applies) comes from one
aggregate over the current table; only those per-column scalars reach the
driver.  The table is written to the shared checkpoint folder twice, trimmed and
typed, so later stages read it instead of recomputing the lineage; rows and missing
cells are counted while it is written.  Of later changes only the rows with filled
dates are written; fills and caps are applied where the typed table is read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from sheetlens.functions.parse import finite, parse_bool, parse_date_text, parse_money, parse_percent, read_plain_number
from sheetlens.functions.text import strip_space
from sheetlens.operators import profile, stats
from sheetlens.operators.quantiles import exact_percentiles
from sheetlens.operators.repeats import first_of_each, key_hash, split_repeats
from sheetlens.operators.roles import keep_roles
from sheetlens.session import checkpoint_root, scratch_path

NUMERIC_TYPES = ("bigint", "int", "smallint", "tinyint", "double", "float")


def standard_names(names: Sequence[str]) -> list[str]:
    """Trimmed, collapsed names; blanks become 'Unnamed'; repeats get '_2', '_3' ..."""
    tidy = pd.Series([" ".join((name or "").split()) for name in names], dtype=object)
    tidy = tidy.mask(tidy.str.lower().isin(["", "nan"]), "Unnamed")
    repeat = tidy.groupby(tidy).cumcount() + 1
    return [name if n == 1 else f"{name}_{n}" for name, n in zip(tidy, repeat)]


def normalize_text(df: DataFrame) -> DataFrame:
    """Trim every text column; '', 'nan' and 'None' become null (two projections, trim once)."""
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    trimmed = df.select(*[strip_space(F.col(f"`{c}`")).alias(c) if c in text else F.col(f"`{c}`") for c in df.columns])
    return trimmed.select(*[
        F.when(F.col(f"`{c}`").isin("", "nan", "None"), F.lit(None).cast("string")).otherwise(F.col(f"`{c}`")).alias(c)
        if c in text else F.col(f"`{c}`")
        for c in df.columns
    ])


def median_fills(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per numeric column: the median of its values (mean if no median) and the nulls it fills."""
    med = exact_percentiles(df, cols, [0.5]).select("column_name", F.col("p_0").alias("median"))
    wide = df.agg(*[
        e for c in cols for e in (
            F.avg(F.col(c).cast("double")).alias(f"{c}__mean"), F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls")
        )
    ])
    base = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__nulls").alias("nulls"),
                 F.lit(i).alias("pos"))
        for i, c in enumerate(cols)
    ])).alias("s")).select("s.*")
    out = base.join(med, "column_name", "left")
    value = F.coalesce("median", "mean")
    return out.orderBy("pos").select(
        "column_name", value.alias("fill_value"),
        F.when(value.isNull(), F.lit(0)).otherwise(F.col("nulls")).cast("bigint").alias("filled"),
    )


def mode_fills(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per category/text/flag column: its most frequent value as text (ties to the smallest),
    'false' for flag columns and 'Unknown' for others without values, and the nulls it fills."""
    flags = {c for c in cols if df.schema[c].dataType.simpleString() == "boolean"}
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("cnt"))
    modes = counts.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("cnt")).alias("c"), F.col("value").alias("v"))).alias("mode")
    )
    nulls = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    base = nulls.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls"), F.lit(i).alias("pos"),
                 F.lit("false" if c in flags else "Unknown").alias("fallback"))
        for i, c in enumerate(cols)
    ])).alias("s")).select("s.*")
    out = base.join(modes, "column_name", "left")
    return out.orderBy("pos").select(
        "column_name", F.coalesce("mode", "fallback").alias("fill_value"), F.col("nulls").cast("bigint").alias("filled")
    )


def apply_fills(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Replace nulls of each column with its fill value.

    An integer column filled with a fractional value (a median between two
    values) becomes a double column rather than losing the fraction.
    """
    out = []
    for f in df.schema.fields:
        value = fills.get(f.name)
        col = F.col(f"`{f.name}`")
        if value is None:
            out.append(col)
            continue
        t = f.dataType.simpleString()
        if t in ("bigint", "int", "smallint", "tinyint") and float(value) != int(float(value)):
            out.append(F.coalesce(col.cast("double"), F.lit(float(value))).alias(f.name))
        else:
            out.append(F.coalesce(col, F.lit(value).cast(f.dataType)).alias(f.name))
    return df.select(*out)


def fill_forward_back(df: DataFrame, group_col: str, order_col: str, value_cols: str | Sequence[str],
                      partitions: int | None = None) -> DataFrame:
    """Fill nulls of each value column from the previous non-null row of the same group, else the next.

    Rows are range-partitioned on (group, order), so one large group is split
    over many tasks.  Each task fills within its own slice; a small table of
    per-slice first/last values then carries values across slice borders.
    All value columns share the one repartition; each gets ``{col}_filled``.
    """
    cols = [value_cols] if isinstance(value_cols, str) else list(value_cols)
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        df.repartitionByRange(n, group_col, order_col)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint()
    )
    part = ["_slice", group_col]
    # Both directions are running frames (a frame reaching to the end of the
    # partition would be recomputed for every row).
    before = Window.partitionBy(*part).orderBy(F.col(order_col).asc()).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*part).orderBy(F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    local = sliced
    for c in cols:
        local = local.withColumn(f"_ff_{c}", F.last(c, ignorenulls=True).over(before))
    for c in cols:
        local = local.withColumn(f"_bf_{c}", F.last(c, ignorenulls=True).over(after))
    ends_exprs = []
    for c in cols:
        present = F.col(c).isNotNull()
        ends_exprs += [
            F.min_by(F.when(present, F.col(c)), F.when(present, F.col(order_col))).alias(f"_first_{c}"),
            F.max_by(F.when(present, F.col(c)), F.when(present, F.col(order_col))).alias(f"_last_{c}"),
        ]
    ends = sliced.groupBy(*part).agg(*ends_exprs)
    earlier = Window.partitionBy(group_col).orderBy(F.col("_slice").asc()).rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy(group_col).orderBy(F.col("_slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carries = ends.select(*part, *[
        F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_in_{c}") for c in cols
    ], *[
        F.last(f"_first_{c}", ignorenulls=True).over(later).alias(f"_back_{c}") for c in cols
    ])
    carries = carries.withColumnRenamed("_slice", "_c_slice").withColumnRenamed(group_col, "_c_group")
    on = (F.col("_slice") == F.col("_c_slice")) & F.col(group_col).eqNullSafe(F.col("_c_group"))
    joined = local.join(carries, on, "left").drop("_c_slice", "_c_group")
    for c in cols:
        joined = joined.withColumn(
            f"{c}_filled", F.coalesce(F.col(c), f"_ff_{c}", f"_in_{c}", f"_bf_{c}", f"_back_{c}")
        )
    helpers = ["_slice"] + [f"_{k}_{c}" for c in cols for k in ("ff", "bf", "in", "back")]
    return joined.drop(*helpers)


def _fill_gaps(df: DataFrame, group_col: str, order_col: str, dates: Sequence[str]) -> tuple[DataFrame, dict[str, int]]:
    """Missing dates filled as by ``fill_forward_back``, and how many cells of each date column stay empty.

    Only rows with a gap are moved whole, of the others the dates.  They alone are written anew.
    """
    gap = F.greatest(*(F.col(f"`{c}`").isNull() for c in dates), F.lit(False))
    others = F.struct(*(F.col(f"`{c}`") for c in df.columns if c not in dates))
    line = df.select(group_col, order_col, *dates, F.when(gap, others).alias("_others"))
    filled = fill_forward_back(line, group_col, order_col, dates).where("_others IS NOT NULL")
    filled, _, left = _written(filled.select("_others.*", *(F.col(f"`{c}_filled`").alias(c) for c in dates)))
    return df.where(~gap).unionByName(filled), {c: left[c] for c in dates}


def _fix_column(role: str, c: str) -> Column | None:
    """How trimmed text of a role is read; None if it stays text."""
    col = F.col(f"`{c}`")
    if role == "currency":
        return parse_money(col)
    if role == "percentage":
        return parse_percent(col)
    if role == "datetime":
        return parse_date_text(col)
    if role == "boolean":
        return parse_bool(col)
    return None


@dataclass
class CleaningReport:
    """Counters of one cleaning run."""

    starting_rows: int = 0
    starting_columns: int = 0
    rows_removed: int = 0
    empty_columns_removed: int = 0
    duplicates_removed: int = 0
    missing_values_fixed: int = 0
    columns_corrected: int = 0
    outliers_capped: int = 0
    invalid_dates_fixed: int = 0
    final_rows: int = 0
    final_columns: int = 0
    roles: dict[str, str] = field(default_factory=dict)

    def as_rows(self) -> list[tuple[str, int]]:
        return [(k, int(v)) for k, v in self.__dict__.items() if k != "roles"]


def _is_null(df: DataFrame, c: str) -> Column:
    return F.col(c).isNull()


def _written(df: DataFrame, missing: Callable[[DataFrame, str], Column] = _is_null) -> tuple[DataFrame, int, dict[str, int]]:
    """The table as written to the scratch folder, with its rows and each column's missing cells, counted on the way."""
    spark, seen = df.sparkSession, Observation()
    plain = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    path = scratch_path(spark, "cleaning")
    nulls = [F.count(F.when(missing(plain, c), 1)).alias(c) for c in plain.columns]
    plain.observe(seen, F.count("*").alias("rows"), *nulls).write.parquet(path)
    found = seen.get
    table = spark.read.schema(plain.schema).parquet(path).toDF(*df.columns)
    return table, found.get("rows", 0), {name: found.get(c, 0) for name, c in zip(df.columns, plain.columns)}


def clean_table(df: DataFrame, keys: Sequence[str] = (), group_col: str | None = None,
                order_col: str | None = None, places: Sequence[str] = ()) -> tuple[DataFrame, CleaningReport]:
    """Clean a raw sheet table and count what changed.

    ``keys`` are identifier columns left out of fills and outlier caps;
    ``group_col``/``order_col`` give the row order used to fill dates
    forward then backward (within each group).  ``places`` are the columns that only
    say where and when a row arrived: rows equal in all others are duplicates.
    Columns keep the role they were cleaned by in their metadata.
    """
    report = CleaningReport()
    report.starting_columns = len(df.columns)
    names = standard_names(df.columns)
    current = df.toDF(*names)
    keys = [names[df.columns.index(k)] if k in df.columns else k for k in keys]
    # a repeated row of a sheet differs in its place only; the first one stays
    places = [names[df.columns.index(c)] for c in places]
    current = normalize_text(current)
    current = current.withColumn("_row", key_hash(current, [c for c in names if c not in places]))
    current, report.starting_rows, absent = _written(current, profile.is_missing)
    empty = [c for c in names if absent[c] == report.starting_rows]
    current = current.drop(*empty)
    report.empty_columns_removed = len(empty)
    cells = [c for c in names if c not in places and c not in empty]
    alone, shared = split_repeats(current, cells, "_row")
    current = alone.unionByName(_written(first_of_each(shared, cells, places))[0])
    facts = profile.roles_from_facts(profile.column_facts(current)).orderBy("position").collect()
    roles = {r["column_name"]: r["role"] for r in facts}
    there = {r["column_name"]: r["nonnull"] for r in facts}
    report.roles = roles
    fixes = {}
    for c, role in roles.items():
        t = current.schema[c].dataType.simpleString()
        fix = _fix_column(role, c) if t == "string" else None
        if fix is None and t == "string" and role in ("numeric",):
            fix = read_plain_number(strip_space(F.col(f"`{c}`")))
        if fix is None and t in ("double", "float"):
            fix = finite(F.col(f"`{c}`"))
        if fix is not None:
            fixes[c] = (role, fix)
    current, report.final_rows, nulls = _written(current.select(*[
        fixes[c][1].alias(c) if c in fixes else F.col(f"`{c}`") for c in current.columns
    ]))
    report.duplicates_removed = report.starting_rows - report.final_rows
    report.columns_corrected = sum(1 for c, (role, _) in fixes.items() if current.schema[c].dataType.simpleString() != "string"
                                   and role in ("currency", "percentage", "datetime", "boolean"))
    report.invalid_dates_fixed = sum(nulls[c] - (report.final_rows - there[c]) for c, (role, _) in fixes.items() if role == "datetime")
    # Roles are kept from the first detection: a fixed column's role follows
    # from its new type, so the table is not profiled a second time.
    roles = dict(report.roles)
    numeric = [c for c, r in roles.items() if r in ("numeric", "currency", "percentage") and c not in keys
               and current.schema[c].dataType.simpleString() in NUMERIC_TYPES]
    dates = [c for c, r in roles.items() if r == "datetime" and c not in keys
             and current.schema[c].dataType.simpleString().startswith("timestamp")]
    others = [c for c in current.columns if c not in numeric and c not in dates and c not in keys
              and current.schema[c].dataType.simpleString() in ("string", "boolean")]
    fills: dict[str, object] = {}
    if numeric:
        fills.update({r["column_name"]: r["fill_value"] for r in median_fills(current, numeric).collect()})
    if others:
        for r in mode_fills(current, others).collect():
            t = current.schema[r["column_name"]].dataType.simpleString()
            fills[r["column_name"]] = (r["fill_value"] == "true") if t == "boolean" else r["fill_value"]
    current = apply_fills(current, fills)
    report.missing_values_fixed = sum(nulls[c] for c, value in fills.items() if value is not None)
    if group_col and order_col and dates:
        current, left = _fill_gaps(current, group_col, order_col, dates)
        report.missing_values_fixed += sum(nulls[c] - left[c] for c in dates)
    if numeric:
        plan = stats.cap_plan(current, numeric).collect()
        report.outliers_capped = sum(r["outliers"] for r in plan if r["capped"])
        current = stats.apply_caps(current, plan)
    report.final_columns = len(current.columns)
    report.rows_removed = report.starting_rows - report.final_rows
    return keep_roles(current, report.roles), report
