"""Chart series as data: monthly lines, top bars, sorted bars, pie, histogram, box, scatter.

Figures are not drawn here; each function returns the small table a chart
library plots.  Every series is one grouped aggregate over the table (several
series of the same kind share one scan by unpivoting first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetlens.functions.parse import finite, month_start
from sheetlens.operators.aggregates import numbered
from sheetlens.operators.quantiles import exact_percentiles


class ChartError(ValueError):
    """A chart that cannot be drawn from the chosen columns."""


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def line_month_series(df: DataFrame, date_cols: Sequence[str], measures: Sequence[str], min_months: int = 2) -> DataFrame:
    """Monthly sums of each measure per month of each date column; short series dropped."""
    dated = df.select(
        *[F.col(m).cast("double").alias(m) for m in measures],
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("date_column"), month_start(d).alias("month")) for d in date_cols
        ])).alias("d"),
    ).where(F.col("d.month").isNotNull())
    monthly = dated.groupBy(F.col("d.date_column").alias("date_column"), F.col("d.month").alias("month")).agg(
        *[_sum0(F.col(m)).alias(m) for m in measures]
    )
    long = monthly.unpivot(["date_column", "month"], list(measures), "measure", "value")
    months = Window.partitionBy("date_column", "measure")
    return (
        long.withColumn("_k", F.count("*").over(months)).where(F.col("_k") >= min_months)
        .select("date_column", "measure", "month", "value")
    )


def bar_top_series(df: DataFrame, dimensions: Sequence[str], measures: Sequence[str], top_n: int = 10) -> DataFrame:
    """The largest categories by the sum of each measure, per dimension (nulls left out)."""
    long = df.select(
        *[F.col(m).cast("double").alias(m) for m in measures],
        F.explode(F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("category")) for d in dimensions
        ])).alias("d"),
    ).where(F.col("d.category").isNotNull())
    totals = long.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.category").alias("category")).agg(
        *[_sum0(F.col(m)).alias(m) for m in measures]
    )
    per_measure = totals.unpivot(["dimension", "category"], list(measures), "measure", "value")
    w = Window.partitionBy("dimension", "measure").orderBy(F.col("value").desc(), F.col("category").asc())
    ranked = per_measure.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top_n)
    return ranked.select("dimension", "measure", "rank", "category", "value")


SORT_ORDERS = ("desc", "asc", "alpha")


def sorted_category_series(df: DataFrame, category: str, measure: str, orders: Sequence[str] = SORT_ORDERS) -> DataFrame:
    """Category sums listed in each chosen order: by value desc/asc or alphabetically."""
    if category not in df.columns or measure not in df.columns:
        raise ChartError(f"unknown column; available columns: {', '.join(df.columns)}")
    unknown = [o for o in orders if o not in SORT_ORDERS]
    if unknown:
        raise ChartError(f"unknown sort order {unknown[0]!r}; choose one of {', '.join(SORT_ORDERS)}")
    groups = df.where(F.col(category).isNotNull()).groupBy(F.col(category).cast("string").alias("category")).agg(
        _sum0(F.col(measure)).alias("value")
    )
    keys = {
        "desc": [F.col("value").desc(), F.col("category").asc()],
        "asc": [F.col("value").asc(), F.col("category").asc()],
        "alpha": [F.col("category").asc()],
    }
    parts = [
        numbered(groups, keys[o]).select(F.lit(o).alias("sort_order"), "position", "category", "value")
        for o in orders
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def custom_bar_series(df: DataFrame, x: str, y: str) -> DataFrame:
    """y by x under every aggregation the chart builder offers (null x kept), plus row counts."""
    grouped = df.groupBy(x).agg(
        _sum0(F.col(y)).alias("sum"), F.avg(y).cast("double").alias("mean"),
        F.min(F.col(y).cast("double")).alias("min"), F.max(F.col(y).cast("double")).alias("max"),
        F.count(y).alias("count"), F.count("*").alias("records"),
    )
    med = exact_percentiles(df, [y], [0.5], [x]).select(F.col(x).alias("_x"), F.col("p_0").alias("median"))
    out = grouped.join(med, grouped[x].eqNullSafe(med["_x"]), "left")
    return out.select(x, "sum", "mean", "median", "min", "max", "count", "records")


def custom_line_series(df: DataFrame, x: str, y: str) -> DataFrame:
    """Mean of y per distinct x (null x dropped), in ascending x order with positions."""
    pts = df.where(F.col(x).isNotNull()).groupBy(x).agg(
        F.avg(y).cast("double").alias("value"), F.count(y).alias("points")
    )
    return numbered(pts, [F.col(x).asc()])


def pie_series(df: DataFrame, category: str, measure: str, max_segments: int = 8) -> DataFrame:
    """Share of the measure per category; refused when there are too many segments."""
    seg = df.where(F.col(category).isNotNull()).groupBy(F.col(category).alias("category")).agg(
        _sum0(F.col(measure)).alias("value")
    )
    row = seg.agg(F.count("*").alias("n"), F.sum("value").alias("total")).first()
    if row["n"] > max_segments:
        raise ChartError(
            f"'{category}' has {row['n']} segments; a pie chart needs {max_segments} segments or fewer"
        )
    total = row["total"]
    share = F.lit(100.0) * F.col("value") / F.lit(total) if total else F.lit(None).cast("double")
    return seg.select("category", "value", share.alias("share_pct"))


def histogram_series(df: DataFrame, column: str, bins: int = 35) -> DataFrame:
    """Equal-width bins over the finite values, empty bins included, max in the last bin."""
    values = df.select(finite(column).alias("x")).where(F.col("x").isNotNull())
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.lit(bins - 1), F.floor((F.col("x") - F.lit(lo)) / F.lit(width))).cast("int")
    counts = values.groupBy(b.alias("bin")).agg(F.count("*").alias("count"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = frame.join(F.broadcast(counts), "bin", "left")
    return out.select(
        "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    ).orderBy("bin")


def scatter_points(df: DataFrame, x: str, y: str, label: str, keys: Sequence[str], most: int | None = None) -> DataFrame:
    """Every row whose x and y are finite, with a label ('(missing)' when null).

    With ``most``, so many of them at most, for charts that a browser has to draw: those with the
    smallest hashes of their keys.  These are an even sample, and the same ones however the rows
    are spread over tasks.
    """
    pts = df.select(*keys, finite(F.col(x).cast("double")).alias("x"), finite(F.col(y).cast("double")).alias("y"),
                    F.coalesce(F.col(label).cast("string"), F.lit("(missing)")).alias("label"))
    found = pts.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return found if most is None else found.orderBy(F.xxhash64(*keys), *found.columns).limit(most)
