"""Approximate percentiles from small summaries that can be stored, added to and merged."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a summary; its percentiles are off by about 0.2 % of the ranks at most.
SIZE = 2000


def summarize(value: str, size: int = SIZE) -> list[Column]:
    """Aggregates that make a summary of a column's values: n, least, most and sketch."""
    number = F.col(value).cast("double")
    return [F.count(value).alias("n"), F.min(number).alias("least"), F.max(number).alias("most"), F.kll_sketch_agg_double(number, size).alias("sketch")]


def merge(size: int = SIZE) -> list[Column]:
    """Aggregates that join summaries into one."""
    return [F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most"), F.kll_merge_agg_double("sketch", size).alias("sketch")]


def percentile(share: float, sketch: str = "sketch") -> Column:
    """The value at this share of a summary's ranks."""
    return F.kll_sketch_get_quantile_double(sketch, F.lit(float(share)))


def interpolated(share: float, n: int, sketch: str = "sketch") -> Column:
    """The percentile of a summary of ``n`` values, interpolated between the values of both neighbouring ranks."""
    place = share * (n - 1)
    low, high = (percentile((rank + 0.5) / n, sketch) for rank in (floor(place), ceil(place)))
    return low + F.lit(place - floor(place)) * (high - low)


def period_summaries(months: DataFrame, shares: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Percentiles of months, quarters, years and 'all' from summaries by ``month`` (yyyy-MM), several for a month allowed."""
    year, quarter = F.substring("month", 1, 4), F.ceil(F.substring("month", 6, 2).cast("int") / 3).cast("string")
    periods = F.array(F.col("month"), F.concat(year, F.lit("-Q"), quarter), year, F.lit("all"))
    joined = months.withColumn("period", F.explode(periods)).groupBy("period").agg(*merge())
    return joined.select("period", "n", "least", *(percentile(s).alias(f"p{round(100 * s)}") for s in shares), "most")
