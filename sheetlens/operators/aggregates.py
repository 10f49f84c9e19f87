"""Business aggregates: pivots, monthly growth, rankings, segments, trends.

Conventions shared by every operator:

* sums of a group without values are 0, means and medians are null;
* rankings break ties on the category (ascending, nulls last), so results
  are deterministic;
* a top-k is ``orderBy(...).limit(k)`` (per-task top-k then a merge) or a
  ``row_number() <= k`` filter that Spark turns into a per-partition group
  limit before the shuffle, so no task ever holds a whole group;
* grand totals come from a one-row aggregate joined back, never from a
  window spanning the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetlens.functions.parse import month_key, month_start
from sheetlens.operators.quantiles import exact_percentiles, sorted_slices
from sheetlens.session import checkpoint_root


def scalar(one_row: DataFrame):
    """The single value of a one-row, one-column aggregate (a small driver-side result)."""
    return one_row.first()[0]


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def _ratio_pct(part: Column, whole: Column, zero_when_nonpositive: bool = True) -> Column:
    if zero_when_nonpositive:
        return F.when(whole > 0, F.lit(100.0) * part / whole).otherwise(F.lit(0.0))
    return F.when(whole != 0, F.lit(100.0) * part / whole)


def _rank_rows(df: DataFrame, order: list[Column], n: int | None, partition: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``rank`` by ``order`` (within ``partition``), keeping ranks <= n."""
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        ranked = df.withColumn("rank", F.row_number().over(w))
        return ranked.where(F.col("rank") <= n) if n else ranked
    head = df.orderBy(*order)
    if n:
        head = head.limit(n)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def numbered(df: DataFrame, order: list[Column], name: str = "position", slices: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order`` over the whole frame (``order`` must be a total order).

    The rows are sorted in slices; each slice numbers its own rows, and the
    sizes of the slices before it (one small row per slice) give its offset.
    """
    sliced = sorted_slices(df, order, slices)
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("_slice").agg(F.count("*").alias("_size")).select(
        "_slice", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")
    )
    local = sliced.withColumn(name, F.row_number().over(Window.partitionBy("_slice").orderBy(*order)))
    return local.join(offsets, "_slice").withColumn(name, (F.col(name) + F.col("_offset")).cast("int")).drop("_slice", "_offset")


def _null_safe_join(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    r = right.withColumnRenamed(key, "_k")
    return left.join(r, left[key].eqNullSafe(r["_k"]), how).drop("_k")


def _pivot_parts(df: DataFrame, by: list[str], measures: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Sums, means and counts of every measure by group, and the medians of every measure by group."""
    grouped = df.groupBy(*by).agg(*[
        e for m in measures for e in (
            _sum0(m).alias(f"sum_{m}"), F.avg(m).cast("double").alias(f"mean_{m}"), F.count(m).alias(f"count_{m}"),
        )
    ])
    return grouped, exact_percentiles(df, list(measures), [0.5], by)


def _pivot(grouped: DataFrame, medians: DataFrame, category: str, measure: str, total: float | None, top_n: int) -> DataFrame:
    ranked = _rank_rows(
        grouped.select(category, f"sum_{measure}", f"mean_{measure}", f"count_{measure}"),
        [F.col(f"sum_{measure}").desc(), F.col(category).asc_nulls_last()],
        top_n,
    )
    own = medians.where(F.col("column_name") == measure).select(category, F.col("p_0").alias(f"median_{measure}"))
    share = _ratio_pct(F.col(f"sum_{measure}"), F.lit(total).cast("double"))
    return _null_safe_join(ranked, own, category).select(
        category, f"sum_{measure}", f"mean_{measure}", f"median_{measure}", f"count_{measure}",
        F.coalesce(share, F.lit(0.0)).alias("share_pct"), F.col("rank").cast("int"),
    ).orderBy("rank")


def _stacked(df: DataFrame, categories: Sequence[str], measures: Sequence[str] = ()) -> DataFrame:
    """Each row once for each category, as ``_category`` (its name) and ``_value`` (text), with the measures."""
    cells = [F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in categories]
    return df.select(F.explode(F.array(*cells)).alias("_cell"), *measures).select(
        F.col("_cell.name").alias("_category"), F.col("_cell.value").alias("_value"), *measures
    )


def _of_category(part: DataFrame, df: DataFrame, category: str) -> DataFrame:
    """One category's rows of a result over ``_stacked`` rows, its values typed as in ``df``."""
    own = part.where(F.col("_category") == category)
    return own.withColumn(category, F.col("_value").cast(df.schema[category].dataType))


def category_pivots(
    df: DataFrame, categories: Sequence[str], measures: Sequence[str], top_n: int = 10
) -> dict[tuple[str, str], DataFrame]:
    """``category_pivot`` for every category and measure, from shared passes.

    Each row counts once for each category, so that one grouped aggregate and one
    percentile pass serve all pivots.  Both results have a row or a few per category
    value and are kept, for every pivot reads them.
    """
    totals = df.agg(*[F.sum(m).cast("double").alias(m) for m in measures]).first()
    grouped, medians = (part.checkpoint() for part in _pivot_parts(_stacked(df, categories, measures), ["_category", "_value"], measures))

    return {
        (c, m): _pivot(_of_category(grouped, df, c), _of_category(medians, df, c), c, m, totals[m], top_n)
        for c in categories for m in measures
    }


def category_pivot(df: DataFrame, category: str, measure: str, top_n: int = 10) -> DataFrame:
    """Measure by category: sum, mean, median, count, share of the full total, top n by sum.

    A null category is its own group.  share_pct divides by the total of all
    values (not only the shown rows); it is 0 when that total is not positive.
    """
    total = scalar(df.agg(F.sum(measure).cast("double")))
    return _pivot(*_pivot_parts(df, [category], [measure]), category, measure, total, top_n)


def _by_month(df: DataFrame, date_col: str, measures: Sequence[str]) -> DataFrame:
    return df.where(F.col(date_col).isNotNull()).groupBy(month_key(date_col).alias("month")).agg(*[
        e for m in measures for e in (
            _sum0(m).alias(f"sum_{m}"), F.avg(m).alias(f"mean_{m}"), F.count(m).alias(f"count_{m}"),
        )
    ])


def month_pivots(df: DataFrame, date_col: str, measures: Sequence[str]) -> dict[str, DataFrame]:
    """``month_pivot`` for every measure, from one pass; its result, one row a month, is kept."""
    checkpoint_root(df.sparkSession)
    months = _by_month(df, date_col, measures).checkpoint()
    return {m: months.select("month", f"sum_{m}", f"mean_{m}", f"count_{m}").orderBy("month") for m in measures}


def month_pivot(df: DataFrame, date_col: str, measure: str) -> DataFrame:
    """Measure by calendar month (yyyy-MM) of a date column: sum, mean, count."""
    return _by_month(df, date_col, [measure]).orderBy("month")


def _count_pivot(grouped: DataFrame, category: str, total: int, top_n: int) -> DataFrame:
    top = _rank_rows(
        grouped.select(category, "record_count", F.lit(total).alias("_rows")),
        [F.col("record_count").desc(), F.col(category).asc_nulls_last()],
        top_n,
    )
    return top.select(
        category, "record_count",
        (F.lit(100.0) * F.col("record_count") / F.col("_rows")).alias("share_pct"),
        F.col("rank").cast("int"),
    ).orderBy("rank")


def record_count_pivots(df: DataFrame, categories: Sequence[str], top_n: int = 10) -> dict[str, DataFrame]:
    """``record_count_pivot`` for every category, from one pass; its result, one row a category value, is kept."""
    checkpoint_root(df.sparkSession)
    grouped = _stacked(df, categories).groupBy("_category", "_value").agg(F.count("*").alias("record_count")).checkpoint()
    total = df.count()
    return {c: _count_pivot(_of_category(grouped, df, c), c, total, top_n) for c in categories}


def record_count_pivot(df: DataFrame, category: str, top_n: int = 10) -> DataFrame:
    """Rows per category with their share of all rows, top n by count."""
    grouped = df.groupBy(category).agg(F.count("*").alias("record_count"))
    return _count_pivot(grouped, category, df.count(), top_n)


def monthly_totals(df: DataFrame, date_col: str, measure: str, how: str = "sum") -> DataFrame:
    """(month_start date, value) per calendar month; months without a date dropped.

    ``how`` is 'sum' (0 for a month without values) or 'mean'.
    """
    agg = _sum0(measure) if how == "sum" else F.avg(measure).cast("double")
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(month_start(date_col).alias("month_start"))
        .agg(agg.alias("value"))
    )


def _pct_change(new: Column, base: Column) -> Column:
    return F.when(base == 0, F.lit(0.0)).otherwise((new - base) / F.abs(base) * F.lit(100.0))


def growth(df: DataFrame, date_col: str, measure: str, how: str = "sum") -> DataFrame:
    """First-to-last and previous-to-last growth of the monthly series.

    One row (none when fewer than two months): first, previous and last
    monthly values, growth_pct, mom_pct, start and end month, period count.
    The monthly series has one row per calendar month, so the window below
    runs over a small table.
    """
    months = monthly_totals(df, date_col, measure, how)
    w = Window.orderBy("month_start")
    seq = months.withColumn("prev", F.lag("value").over(w)).withColumn("idx", F.row_number().over(w))
    summary = seq.agg(
        F.min_by("value", "month_start").alias("first_value"),
        F.max_by("prev", "month_start").alias("prev_value"),
        F.max_by("value", "month_start").alias("last_value"),
        F.min("month_start").alias("start"),
        F.max("month_start").alias("end"),
        F.count("*").cast("int").alias("periods"),
    ).where(F.col("periods") >= 2)
    return summary.select(
        "first_value", "prev_value", "last_value",
        _pct_change(F.col("last_value"), F.col("first_value")).alias("growth_pct"),
        _pct_change(F.col("last_value"), F.col("prev_value")).alias("mom_pct"),
        "start", "end", "periods",
    )


def ranked_totals(df: DataFrame, category: str, measure: str, n: int = 5, ascending: bool = False) -> DataFrame:
    """Categories (nulls left out) ranked by the sum of a measure."""
    grouped = df.where(F.col(category).isNotNull()).groupBy(category).agg(_sum0(measure).alias("total"))
    order = [F.col("total").asc() if ascending else F.col("total").desc(), F.col(category).asc()]
    return _rank_rows(grouped, order, n).select(category, "total", F.col("rank").cast("int")).orderBy("rank")


def performers(df: DataFrame, category: str, measure: str) -> DataFrame:
    """Best and worst category by total, best share of all totals, category count."""
    grouped = df.where(F.col(category).isNotNull()).groupBy(category).agg(_sum0(measure).alias("total"))
    order_key = F.struct((-F.col("total")).alias("t"), F.col(category).alias("c"))
    summary = grouped.agg(
        F.min_by(category, order_key).alias("top"),
        F.max("total").alias("top_value"),
        F.max_by(category, order_key).alias("worst"),
        F.min("total").alias("worst_value"),
        F.sum("total").alias("_all"),
        F.count("*").alias("categories"),
    ).where(F.col("categories") > 0)
    return summary.select(
        "top", "top_value",
        F.when(F.col("_all") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("top_value") / F.col("_all")).alias(
            "top_share"
        ),
        "worst", "worst_value", "categories",
    )


def segments(df: DataFrame, dimensions: Sequence[str], measure: str, n: int = 5) -> DataFrame:
    """Per dimension: top n categories by total, with average, records and shares.

    All dimensions and the grand total come from one grouping-sets aggregate
    (one scan and one shuffle); the grand-total row is read back as two
    scalars.
    """
    sets = [[d] for d in dimensions] + [[]]
    gid = F.grouping_id(*dimensions)
    grouped = df.groupingSets(sets, *dimensions).agg(
        _sum0(measure).alias("total"),
        F.avg(measure).alias("average"),
        F.count(measure).alias("record_count"),
        F.count("*").alias("rows"),
        gid.alias("_gid"),
    )
    width = len(dimensions)
    grand_row = grouped.where(F.col("_gid") == (1 << width) - 1).select("total", "rows").first()
    r_total, n_rows = grand_row[0], grand_row[1]
    parts = []
    for i, d in enumerate(dimensions):
        mask = ((1 << width) - 1) ^ (1 << (width - 1 - i))
        parts.append(
            grouped.where((F.col("_gid") == mask) & F.col(d).isNotNull()).select(
                F.lit(d).alias("dimension"), F.col(d).cast("string").alias("category"),
                "total", "average", "record_count",
            )
        )
    cats = parts[0]
    for p in parts[1:]:
        cats = cats.unionByName(p)
    ranked = _rank_rows(cats, [F.col("total").desc(), F.col("category").asc()], n, partition=["dimension"])
    out = ranked.withColumn("_R", F.lit(r_total).cast("double")).withColumn("_n", F.lit(n_rows).cast("bigint"))
    return out.select(
        "dimension", "category", "total", "average", "record_count",
        F.when(F.col("_R") > 0, F.lit(100.0) * F.col("total") / F.col("_R")).otherwise(F.lit(0.0)).alias(
            "share_of_measure"
        ),
        (F.lit(100.0) * F.col("record_count") / F.col("_n")).alias("share_of_records"),
        F.col("rank").cast("int"),
    ).orderBy("dimension", "rank")


def _verdict(c: Column, threshold: float = 5.0) -> Column:
    return F.when(c > threshold, "up").when(c < -threshold, "down").when(c.isNotNull(), "flat")


def trend_halves(df: DataFrame, date_col: str, measure: str) -> DataFrame:
    """Second half of months versus first half, and last month versus first."""
    months = monthly_totals(df, date_col, measure)
    w = Window.orderBy("month_start")
    seq = months.withColumn("idx", F.row_number().over(w)).withColumn("k", F.count("*").over(Window.partitionBy()))
    m = F.floor(F.col("k") / 2)
    summary = seq.agg(
        F.max("k").cast("int").alias("months"),
        _sum0_expr(F.when(F.col("idx") <= m, F.col("value"))).alias("first_half"),
        _sum0_expr(F.when(F.col("idx") > m, F.col("value"))).alias("second_half"),
        F.min_by("value", "month_start").alias("_first"),
        F.max_by("value", "month_start").alias("_last"),
    ).where(F.col("months") >= 2)
    half = F.when(F.col("first_half") > 0, (F.col("second_half") - F.col("first_half")) / F.col("first_half") * 100.0)
    span = _pct_change(F.col("_last"), F.col("_first"))
    return summary.select(
        "months", "first_half", "second_half",
        half.alias("half_growth_pct"), _verdict(half).alias("half_verdict"),
        span.alias("span_pct"), _verdict(span).alias("span_verdict"),
    )


def _sum0_expr(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")


def month_deviation(df: DataFrame, date_col: str, measure: str, threshold_pct: float = 30.0,
                    min_months: int = 3) -> DataFrame:
    """Months whose total deviates from the average month by at least the threshold."""
    months = monthly_totals(df, date_col, measure)
    everything = Window.partitionBy()
    with_avg = months.withColumn("_a", F.avg("value").over(everything)).withColumn(
        "_k", F.count("*").over(everything)
    )
    dev = (F.col("value") - F.col("_a")) / F.abs(F.col("_a")) * 100.0
    flagged = F.abs(F.col("deviation_pct")) >= threshold_pct
    return (
        with_avg.where((F.col("_k") >= min_months) & (F.col("_a") != 0))
        .select(
            F.date_format("month_start", "yyyy-MM").alias("month"),
            F.date_format("month_start", "MMMM yyyy").alias("label"),
            F.col("value").alias(measure),
            dev.alias("deviation_pct"),
        )
        .withColumn("flagged", flagged)
        .withColumn(
            "kind",
            F.when(flagged & (F.col("deviation_pct") > 0), "spike").when(flagged & (F.col("deviation_pct") < 0), "drop"),
        )
        .orderBy("month")
    )
