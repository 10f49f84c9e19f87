"""Counts, sums, means and exact medians of a measure for every combination of dimensions and all subtotals."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetlens.operators.quantiles import sorted_slices

#: With more places of medians than this, values and places are dealt out by group instead of sending the places to all tasks.
MOST_SENT = 200_000


def _groupings(dimensions: Sequence[str]) -> list[tuple[str, ...]]:
    """All subsets of the dimensions, the largest first."""
    return [s for k in range(len(dimensions), -1, -1) for s in combinations(dimensions, k)]


def _keys(df: DataFrame, dimensions: Sequence[str]) -> Column:
    """A row's group in every grouping; nulls inside a struct are equal, so joins keep them."""
    none = {d: F.lit(None).cast(df.schema[d].dataType) for d in dimensions}
    return F.array(*[
        F.struct(F.lit(",".join(s)).alias("grouped_by"), *[(F.col(d) if d in s else none[d]).alias(d) for d in dimensions])
        for s in _groupings(dimensions)
    ])


def cube(df: DataFrame, dimensions: Sequence[str], measure: str) -> DataFrame:
    """One row for each grouping and combination of values that occurs.

    Returns ``grouped_by`` (the grouping's dimensions, comma-joined; '' for the grand total), the
    dimensions (null outside the grouping; a null value is a group too), ``records``,
    ``count_``, ``sum_`` (0 without values), ``mean_`` and ``median_`` of the measure (null
    without values).  NaN counts as no value.

    The table is read once, into counts of equal values, which are sorted by value into slices.  A
    group's sizes by slice tell in which one or two slices its median lies, so only values of
    those slices are looked at for it, and no task holds a whole group.
    """
    value = F.col(measure).cast("double")
    counts = df.select(*dimensions, F.when(~F.isnan(value), value).alias("_value")).groupBy(*dimensions, "_value").agg(F.count("*").alias("_c"))
    sliced = sorted_slices(counts, [F.col("_value"), *map(F.col, dimensions)])
    has = F.col("_value").isNotNull()
    cells = sliced.groupBy("_slice", *dimensions).agg(
        F.sum("_c").alias("records"), F.coalesce(F.sum(F.when(has, F.col("_c"))), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.col("_value") * F.col("_c")), F.lit(0.0)).alias("total"),
    )
    keyed = cells.select(F.explode(_keys(df, dimensions)).alias("_key"), "_slice", "records", "n", "total")
    parts = keyed.groupBy("_key", "_slice").agg(*(F.sum(c).alias(c) for c in ("records", "n", "total"))).checkpoint()
    groups = parts.groupBy("_key").agg(*(F.sum(c).alias(c) for c in ("records", "n", "total")))

    within = Window.partitionBy("_key")
    earlier = within.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.where("n > 0").select(
        "_key", "_slice", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"), F.sum("n").over(within).alias("_all")
    )
    low, high = F.floor((F.col("_all") - 1) / 2), F.floor(F.col("_all") / 2)
    holds = lambda rank: (rank >= F.col("_before")) & (rank < F.col("_before") + F.col("n"))
    wanted = placed.where(holds(low) | holds(high)).select(
        F.struct("_key", "_slice").alias("_part"), "_before", low.alias("_low"), high.alias("_high")
    ).checkpoint()
    wanted = F.broadcast(wanted) if wanted.count() <= MOST_SENT else wanted.hint("merge")
    values = sliced.where(has).select(F.explode(_keys(df, dimensions)).alias("_key"), "_slice", "_value", "_c")
    near = values.withColumn("_part", F.struct("_key", "_slice")).join(wanted, "_part").groupBy("_part", "_before", "_low", "_high", "_value").agg(F.sum("_c").alias("_c"))
    stop = F.col("_before") + F.sum("_c").over(Window.partitionBy("_part").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0))
    at = lambda rank: F.max(F.when((rank >= F.col("_stop") - F.col("_c")) & (rank < F.col("_stop")), F.col("_value")))
    medians = near.withColumn("_stop", stop).groupBy("_part._key").agg(((at(F.col("_low")) + at(F.col("_high"))) / 2).alias("median"))
    return groups.join(medians, "_key", "left").select(
        "_key.grouped_by", *(F.col("_key")[d].alias(d) for d in dimensions), "records", F.col("n").alias(f"count_{measure}"),
        F.col("total").alias(f"sum_{measure}"), F.try_divide("total", "n").alias(f"mean_{measure}"), F.col("median").alias(f"median_{measure}"),
    )
