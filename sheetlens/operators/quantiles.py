"""Exact positions and percentiles in sorted order, however large a group is.

Rows are sorted over many tasks: each takes one range of the order (a slice).  The number of
rows in every slice, one small row each, tells how many come before it, so that a task can
number its own rows.  No task holds a whole group.

Percentiles interpolate linearly between the order statistics at ``floor(p·(n-1))`` and
``ceil(p·(n-1))``, as NumPy's default and Spark's ``percentile`` do.  NaN and null values are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetlens.session import checkpoint_root


def long_values(df: DataFrame, value_cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """(group..., column_name, value) rows of the non-null, non-NaN values."""
    narrow = df.select(*group_cols, *[F.col(c).cast("double").alias(c) for c in value_cols])
    long = narrow.unpivot(list(group_cols), list(value_cols), "column_name", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def sorted_slices(df: DataFrame, order: Sequence[Column], slices: int | None = None) -> DataFrame:
    """The rows with ``_slice``, the number of their range in this order."""
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(slices, *order) if slices else df.repartitionByRange(*order)
    return ranged.withColumn("_slice", F.spark_partition_id()).checkpoint()


def exact_percentiles(
    df: DataFrame,
    value_cols: Sequence[str],
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    *,
    slices: int | None = None,
) -> DataFrame:
    """Exact percentiles per (group..., column_name).

    Returns ``group..., column_name, n, p_0 .. p_k`` with one ``p_i`` double column per entry of
    ``probs``.  Groups without values are absent; a null group is a group.  ``slices`` is the
    number of sorting tasks, by default that of other shuffles.
    """
    # One key for all group columns: null groups are equal inside a struct, so joins keep them.
    values = long_values(df, value_cols, group_cols).withColumn("_key", F.struct("column_name", *group_cols))
    counts = values.groupBy("_key", "value").agg(F.count("*").alias("_c"))
    sliced = sorted_slices(counts, [F.col("_key"), F.col("value")], slices)
    within = Window.partitionBy("_key")
    earlier = within.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy("_key", "_slice").agg(F.sum("_c").alias("_size")).select(
        F.struct("_key", "_slice").alias("_part"), F.sum("_size").over(within).alias("n"),
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
    )
    so_far = Window.partitionBy("_part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = sliced.select(F.struct("_key", "_slice").alias("_part"), "value", "_c").withColumn("_upto", F.sum("_c").over(so_far))
    stop = F.col("_before") + F.col("_upto")

    def at(rank: Column) -> Column:
        return F.max(F.when((rank >= stop - F.col("_c")) & (rank < stop), F.col("value")))

    places = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    found = placed.join(sizes, "_part").groupBy("_part._key", "n").agg(
        *[e for i, p in enumerate(places) for e in (at(F.floor(p)).alias(f"_lo_{i}"), at(F.ceil(p)).alias(f"_hi_{i}"))]
    )
    return found.select(
        *[F.col("_key")[g].alias(g) for g in (*group_cols, "column_name")], "n",
        *[(F.col(f"_lo_{i}") + (p - F.floor(p)) * (F.col(f"_hi_{i}") - F.col(f"_lo_{i}"))).alias(f"p_{i}")
          for i, p in enumerate(places)],
    )
