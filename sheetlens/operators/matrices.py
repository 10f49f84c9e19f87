"""Correlations of tables with hundreds of columns, from sums that tasks build as matrices."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlens.functions.parse import finite

SUMS = ("n", "x", "y", "xx", "yy", "xy")
#: Rows that a task multiplies at once.
ROWS = 4096


def wide_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair of columns (the earlier first) over the rows where both have a value.

    Null, NaN and infinite values are missing.  ``corr`` is null for fewer than two such rows or
    where a column is constant over them; pairs that never meet have ``n_pairs`` 0.  Each task turns its rows into products of matrices,
    and only these sums, a row for each pair, are shuffled.
    """
    names = list(cols)
    schema = "col_a string, col_b string, n_pairs bigint, corr double"
    if len(names) < 2:
        return df.sparkSession.createDataFrame([], schema)
    plain = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    values = plain.select(*(finite(F.col(f"c{df.columns.index(c)}").cast("double")).alias(f"v{i}") for i, c in enumerate(names)))
    # sums around the mean keep their digits where values are large and vary little
    middle = np.array([m or 0.0 for m in values.agg(*(F.avg(c) for c in values.columns)).first()])
    first, second = np.triu_indices(len(names), 1)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(SUMS), len(names), len(names)))
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in part.columns]) - middle
                there = ~np.isnan(x)
                x, there = np.where(there, x, 0), there.astype(float)
                totals += [there.T @ there, x.T @ there, there.T @ x, (x * x).T @ there, there.T @ (x * x), x.T @ x]
        pairs = [pa.array(first, pa.int32()), pa.array(second, pa.int32())]
        yield pa.RecordBatch.from_arrays([*pairs, *(pa.array(t[first, second]) for t in totals)], ["a", "b", *SUMS])

    sums = values.mapInArrow(multiply, "a int, b int, " + ", ".join(f"{s} double" for s in SUMS))
    total = sums.groupBy("a", "b").agg(*(F.sum(s).alias(s) for s in SUMS))
    n = F.nullif(F.col("n"), F.lit(0.0))
    spread = lambda one, square: F.col(square) - F.col(one) * F.col(one) / n
    varies = lambda one, square: spread(one, square) > 1e-12 * F.col(square)
    corr = (F.col("xy") - F.col("x") * F.col("y") / n) / F.sqrt(spread("x", "xx") * spread("y", "yy"))
    labels = F.array(*map(F.lit, names))
    return total.select(
        labels[F.col("a")].alias("col_a"), labels[F.col("b")].alias("col_b"), F.col("n").cast("bigint").alias("n_pairs"),
        F.when((F.col("n") >= 2) & varies("x", "xx") & varies("y", "yy"), corr).alias("corr"),
    )
