"""Gives every row of a table a name of its own, over many tasks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetlens.operators.quantiles import sorted_slices


def _stem(base: str, number: Column, longest: int) -> Column:
    """The part of a base that stands before `` (number)``."""
    room = F.lit(longest - 3) - F.length(number.cast("string"))
    return F.rtrim(F.col(base).substr(F.lit(1), room))


def _apart(rows: DataFrame, order: str) -> DataFrame:
    """Raises numbers so that they grow with the order inside each ``_group``; groups may span many tasks."""
    sliced = sorted_slices(rows, [F.col("_group"), F.col(order)])
    own = Window.partitionBy("_group", "_slice").orderBy(order)
    lead = F.col("_number") - F.col("_row")
    local = sliced.withColumn("_row", F.row_number().over(own)).withColumn(
        "_lead", F.max(lead).over(own.rowsBetween(Window.unboundedPreceding, 0))
    )
    earlier = Window.partitionBy("_group").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = local.groupBy("_group", "_slice").agg(F.count("*").alias("_size"), F.max(lead).alias("_most"))
    slices = slices.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    slices = slices.withColumn("_earlier", F.max(F.col("_most") - F.col("_before")).over(earlier))
    number = F.col("_row") + F.col("_before") + F.greatest(F.col("_lead") - F.col("_before"), F.col("_earlier"))
    return local.join(slices, ["_group", "_slice"]).withColumn("_number", number.cast("int")).select(*rows.columns)


def unique_names(df: DataFrame, order: str, base: str, longest: int, into: str = "name") -> DataFrame:
    """Adds ``into``: the base, or its first free numbered form, as if rows took their names one by one in ``order``.

    A numbered form is the base, cut so that the whole has at most ``longest`` characters, and
    `` (k)`` with k from 2 on.  All rows ask for a name at once; the first in order gets it, the
    others ask for their next one, until nobody is refused.  As every name prefers the same rows,
    this ends with the names of the one-by-one rule.  Rows that share their numbered forms keep
    their order, so thousands of equal bases take a few rounds; each further round settles one
    name that a numbered form and another base both want.  Rows equal in ``order`` and base share
    a name.  Null bases must be filled before.
    """
    columns, done = [*df.columns, into], []
    asking = df.withColumn("_number", F.lit(1))
    while True:
        number = F.col("_number")
        numbered = F.concat(_stem(base, number, longest), F.lit(" ("), number.cast("string"), F.lit(")"))
        named = asking.withColumn(into, F.when(number == 1, F.col(base)).otherwise(numbered))
        first = named.groupBy(into).agg(F.min(order).alias("_first"))
        judged = named.join(first, into).withColumn("_refused", F.col(order) > F.col("_first")).drop("_first").checkpoint()
        # nobody can ask later for a name that does not end in a number
        settled = ~F.col("_refused") & (number == 1) & ~F.col(into).rlike(r" \([0-9]+\)$")
        done.append(judged.where(settled).select(*columns))
        rest = judged.where(~settled)
        if rest.where("_refused").isEmpty():
            return reduce(DataFrame.unionByName, [*done, rest.select(*columns)])
        moved = rest.withColumn("_number", number + F.col("_refused").cast("int")).drop("_refused", into)
        group = F.concat(F.length(number.cast("string")).cast("string"), F.lit(":"), _stem(base, number, longest))
        apart = _apart(moved.where("_number > 1").withColumn("_group", group), order).drop("_group")
        asking = moved.where("_number = 1").unionByName(apart)
