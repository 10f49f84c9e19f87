"""Column statistics: describe, correlations, skew, peaks, outliers, concentration.

Every operator computes all requested columns in one aggregate (or one
unpivoted group-by) instead of one job per column, and returns one small row
per column (or per column pair).
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetlens.operators.quantiles import exact_percentiles


def _rows(spark, data: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(data, schema)


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """mean, median, sample std, min, p25, p50, p75, max per column (non-null values)."""
    moments = df.agg(*[
        e for c in cols for e in (
            F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std"),
            F.min(F.col(c).cast("double")).alias(f"{c}__min"), F.max(F.col(c).cast("double")).alias(f"{c}__max"),
        )
    ])
    long = moments.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
                 F.lit(i).alias("pos"))
        for i, c in enumerate(cols)
    ])).alias("s")).select("s.*")
    pct = exact_percentiles(df, cols, [0.25, 0.5, 0.75])
    out = long.join(pct, "column_name", "left")
    return out.select(
        "column_name", F.col("mean").cast("double").alias("mean"), F.col("p_1").alias("median"),
        F.col("std").cast("double").alias("std"), "min",
        F.col("p_0").alias("p25"), F.col("p_1").alias("p50"), F.col("p_2").alias("p75"), "max",
    ).orderBy(F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name")))


def correlation_pairs(df: DataFrame, cols: Sequence[str], keep_pos: bool = False) -> DataFrame:
    """Pearson correlation of every pair (a before b) over rows where both are present.

    Null when fewer than two such rows or either column is constant over them.
    All pairs come from one pass: each row counts once for each pair, so that one short
    aggregate grouped by pair does the work of one long aggregate with columns for every pair.
    """
    pairs = list(itertools.combinations(cols, 2))
    if not pairs:
        return _rows(df.sparkSession, [], "col_a string, col_b string, n_pairs bigint, corr double")
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    cells = [F.struct(F.lit(i).alias("pos"), F.col(a).alias("x"), F.col(b).alias("y")) for i, (a, b) in enumerate(pairs)]
    both = values.select(F.inline(F.array(*cells))).where("x IS NOT NULL AND y IS NOT NULL")
    found = both.groupBy("pos").agg(
        F.count("*").alias("n"),
        F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y")).alias("corr"),
    )
    names = _rows(df.sparkSession, [(a, b, i) for i, (a, b) in enumerate(pairs)], "col_a string, col_b string, pos int")
    out = names.join(found, "pos", "left").orderBy("pos").select(
        "col_a", "col_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_pairs"), "corr", "pos"
    )
    return out if keep_pos else out.drop("pos")


def correlation_grid(df: DataFrame, cols: Sequence[str], max_cols: int = 12, min_cols: int = 3) -> DataFrame:
    """Square correlation grid (both orders and the diagonal) of at most ``max_cols`` columns."""
    cols = list(cols)[:max_cols]
    schema = "row_column string, col_column string, corr double"
    if len(cols) < min_cols:
        return _rows(df.sparkSession, [], schema)
    pairs = correlation_pairs(df, cols)
    diag = df.agg(*[
        F.when((F.count(c) >= 2) & (F.stddev_samp(F.col(c).cast("double")) > 0), F.lit(1.0)).alias(c) for c in cols
    ])
    diag_long = diag.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("row_column"), F.lit(c).alias("col_column"), F.col(c).cast("double").alias("corr"))
        for c in cols
    ])).alias("s")).select("s.*")
    upper = pairs.select(F.col("col_a").alias("row_column"), F.col("col_b").alias("col_column"), "corr")
    lower = pairs.select(F.col("col_b").alias("row_column"), F.col("col_a").alias("col_column"), "corr")
    return diag_long.unionByName(upper).unionByName(lower)


def strongest_pair(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The pair with the largest |corr| below 1 (ties to the earlier pair)."""
    pairs = correlation_pairs(df, cols, keep_pos=True)
    ok = pairs.where(F.col("corr").isNotNull() & (F.abs("corr") < 1))
    return ok.orderBy(F.abs("corr").desc(), F.col("pos")).limit(1).select("col_a", "col_b", "corr")


def skew_flags(df: DataFrame, cols: Sequence[str], threshold: float = 1.0) -> DataFrame:
    """Bias-adjusted sample skewness G1 per column, flagged when |G1| > threshold."""
    stats = df.agg(*[
        e for c in cols for e in (
            F.count(c).alias(f"{c}__n"), F.var_pop(F.col(c).cast("double")).alias(f"{c}__m2"),
            F.skewness(F.col(c).cast("double")).alias(f"{c}__g1"),
        )
    ])
    long = stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__m2").alias("m2"),
                 F.col(f"{c}__g1").alias("g1"), F.lit(i).alias("pos"))
        for i, c in enumerate(cols)
    ])).alias("s")).select("s.*")
    n = F.col("n").cast("double")
    skew = F.when((F.col("n") >= 3) & (F.col("m2") > 0), F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    flagged = F.coalesce(F.abs(F.col("skew")) > threshold, F.lit(False))
    return long.select("column_name", "pos", skew.alias("skew")).select(
        "column_name", "skew", flagged.alias("flagged"),
        F.when(flagged & (F.col("skew") > 0), "right-skewed").when(flagged & (F.col("skew") < 0), "left-skewed").alias(
            "direction"
        ),
        "pos",
    ).orderBy("pos").drop("pos")


def peak_flags(df: DataFrame, cols: Sequence[str], sigmas: float = 3.0) -> DataFrame:
    """max, mean, population std; flagged when max > mean + sigmas * std (std non-zero)."""
    stats = df.agg(*[
        e for c in cols for e in (
            F.max(F.col(c).cast("double")).alias(f"{c}__max"), F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
            F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__std"),
        )
    ])
    long = stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__max").alias("max"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__std").alias("std_pop"), F.lit(i).alias("pos"))
        for i, c in enumerate(cols)
    ])).alias("s")).select("s.*")
    flagged = F.coalesce(
        (F.col("std_pop") != 0) & (F.col("max") > F.col("mean") + sigmas * F.col("std_pop")), F.lit(False)
    )
    return long.orderBy("pos").select("column_name", "max", "mean", "std_pop", flagged.alias("flagged"))


def zscore_anomalies(df: DataFrame, cols: Sequence[str], order_cols: Sequence[str], threshold: float = 2.0,
                     examples: int = 5) -> DataFrame:
    """Values more than ``threshold`` sample std from the mean, per column, with examples.

    Examples are the anomalous values of the first rows in ``order_cols``
    order; the per-column limit is applied before any shuffle.
    """
    stats = df.agg(*[
        e for c in cols for e in (
            F.count(c).alias(f"{c}__n"), F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
            F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__std"),
        )
    ])
    long_stats = stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__std").alias("std"), F.lit(i).alias("pos"))
        for i, c in enumerate(cols)
    ])).alias("s")).select("s.*")
    active = (F.col("n") >= 3) & F.col("std").isNotNull() & (F.col("std") != 0)
    values = df.select(*order_cols, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(order_cols), list(cols), "column_name", "value"
    ).where(F.col("value").isNotNull())
    flagged = values.join(F.broadcast(long_stats.where(active)), "column_name").where(
        F.abs(F.col("value") - F.col("mean")) / F.col("std") > threshold
    )
    counts = flagged.groupBy("column_name").agg(F.count("*").alias("anomalies"))
    w = Window.partitionBy("column_name").orderBy(*order_cols)
    first = flagged.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= examples)
    ex = first.groupBy("column_name").agg(
        F.sort_array(F.collect_list(F.struct("_rn", "value"))).alias("_ex")
    ).select("column_name", F.transform("_ex", lambda s: s["value"]).alias("examples"))
    out = long_stats.join(counts, "column_name", "left").join(ex, "column_name", "left")
    anomalies = F.when(active, F.coalesce(F.col("anomalies"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return out.orderBy("pos").select(
        "column_name", "n", "mean", "std", anomalies.alias("anomalies"),
        F.when(active, F.lit(100.0) * anomalies / F.col("n")).otherwise(F.lit(0.0)).alias("pct"),
        F.when(active, F.coalesce(F.col("examples"), F.array().cast("array<double>"))).otherwise(
            F.array().cast("array<double>")
        ).alias("examples"),
    )


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """q1, q3, lower and upper fences and the outlier count per column."""
    pct = exact_percentiles(df, cols, [0.25, 0.75]).select(
        "column_name", "n", F.col("p_0").alias("q1"), F.col("p_1").alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fences = pct.select("column_name", "n", "q1", "q3", (F.col("q1") - k * iqr).alias("lower"),
                        (F.col("q3") + k * iqr).alias("upper"))
    names = _rows(df.sparkSession, [(c, i) for i, c in enumerate(cols)], "column_name string, pos int")
    fences = names.join(fences, "column_name", "left")
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value"
    ).where(F.col("value").isNotNull() & ~F.isnan("value"))
    outside = values.join(F.broadcast(fences.where(F.col("q1").isNotNull())), "column_name").where(
        (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    ).groupBy("column_name").agg(F.count("*").alias("outliers"))
    return fences.join(outside, "column_name", "left").select(
        "column_name", "pos", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "q1", "q3", "lower", "upper",
        F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"),
    ).orderBy("pos")


def iqr_outlier_report(df: DataFrame, cols: Sequence[str], min_values: int = 8, max_share: float = 0.15) -> DataFrame:
    """Columns with a small share of values outside the 1.5 IQR fences (nothing changed)."""
    f = iqr_fences(df, cols)
    reported = (F.col("n") >= min_values) & (F.col("q3") != F.col("q1")) & (F.col("outliers") > 0) & (
        F.col("outliers") <= max_share * F.col("n")
    )
    return f.select("column_name", "n", "lower", "upper", "outliers",
                    F.coalesce(reported, F.lit(False)).alias("reported"))


def cap_plan(df: DataFrame, cols: Sequence[str], max_share: float = 0.05) -> DataFrame:
    """Per column: fences, outliers and whether capping applies (share of all rows)."""
    f = iqr_fences(df, cols)
    rows = df.count()
    capped = (F.col("q3") - F.col("q1") != 0) & (F.col("outliers") > 0) & (F.col("outliers") <= max_share * F.lit(rows))
    return f.select(
        "column_name", "q1", "q3", "lower", "upper", "outliers", F.coalesce(capped, F.lit(False)).alias("capped")
    )


def apply_caps(df: DataFrame, plan_rows: list) -> DataFrame:
    """Clip the planned columns to their fences; nulls stay null."""
    caps = {r["column_name"]: (r["lower"], r["upper"]) for r in plan_rows if r["capped"]}
    out = []
    for f in df.schema.fields:
        if f.name in caps:
            lo, hi = caps[f.name]
            c = F.col(f.name).cast("double")
            out.append(F.when(c.isNull(), c).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi))).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def value_counts_top(df: DataFrame, cols: Sequence[str], k: int = 5) -> DataFrame:
    """Per column, the k most frequent values (null counted as a value) with counts.

    One unpivoted group-by; the per-column limit runs before the final shuffle.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("cnt"))
    w = Window.partitionBy("column_name").orderBy(F.col("cnt").desc(), F.col("value").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def concentration(df: DataFrame, cols: Sequence[str], k: int = 5) -> DataFrame:
    """Leader's share of the k most frequent values of each category column."""
    top = value_counts_top(df, cols, k)
    pos = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    summary = top.groupBy("column_name").agg(
        F.first(F.when(F.col("rank") == 1, F.col("value")), ignorenulls=True).alias("leader"),
        F.max(F.when(F.col("rank") == 1, F.col("cnt"))).alias("leader_count"),
        F.sum("cnt").alias("top_five_count"),
        F.count("*").alias("_values"),
    ).where(F.col("_values") >= 2)
    return summary.orderBy(pos).select(
        "column_name", "leader", "leader_count", "top_five_count",
        (F.lit(100.0) * F.col("leader_count") / F.col("top_five_count")).alias("concentration_pct"),
    )


def _sort_key(df: DataFrame, c: str) -> Column:
    """A struct ordering values of any simple type in their own order."""
    t = df.schema[c].dataType.simpleString()
    col = F.col(c)
    num = col.cast("double") if t in ("bigint", "int", "double", "float", "smallint", "tinyint") else F.lit(None).cast("double")
    ts = col.cast("timestamp_ntz") if t.startswith("timestamp") else F.lit(None).cast("timestamp_ntz")
    bo = col if t == "boolean" else F.lit(None).cast("boolean")
    st = col if t == "string" else F.lit(None).cast("string")
    return F.struct(num.alias("num"), ts.alias("ts"), bo.alias("bo"), st.alias("st"))


def _as_text(df: DataFrame, c: str) -> Column:
    t = df.schema[c].dataType.simpleString()
    col = F.col(c)
    if t.startswith("timestamp"):
        return F.when(F.date_format(col, "SSSSSS") == "000000", F.date_format(col, "yyyy-MM-dd HH:mm:ss")).otherwise(
            F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        )
    return col.cast("string")


def dominant_share(df: DataFrame, cols: Sequence[str], near: float = 0.99) -> DataFrame:
    """Most frequent value (as text) and its share of non-null values per column."""
    long = df.select(*[F.struct(_sort_key(df, c).alias("k"), _as_text(df, c).alias("t")).alias(c) for c in cols])
    long = long.unpivot([], list(cols), "column_name", "v").where(F.col("v.t").isNotNull())
    counts = long.groupBy("column_name", F.col("v.k").alias("k"), F.col("v.t").alias("t")).agg(F.count("*").alias("cnt"))
    order = F.struct((-F.col("cnt")).alias("c"), F.col("k"))
    summary = counts.groupBy("column_name").agg(
        F.min_by("t", order).alias("top_value"), F.max("cnt").alias("_top"), F.sum("cnt").alias("_all")
    )
    names = _rows(df.sparkSession, [(c, i) for i, c in enumerate(cols)], "column_name string, pos int")
    out = names.join(summary, "column_name", "left")
    share = F.col("_top") / F.col("_all")
    return out.orderBy("pos").select(
        "column_name", "top_value", share.alias("top_share"), F.coalesce(share > near, F.lit(False)).alias("near_constant")
    )


# Name words deciding a measure's semantics: rate-like first, then additive.
RATE_WORDS = ("margin", "conversion", "rate")
ADDITIVE_WORDS = ("revenue", "sales", "amount", "profit", "cost", "total", "sum", "units", "quantity", "count")


def measure_semantics(name: str) -> str:
    low = name.lower()
    if any(w in low for w in RATE_WORDS):
        return "rate"
    if any(w in low for w in ADDITIVE_WORDS):
        return "additive"
    return "continuous"


# Name words that mark a column as a possible identifier (matched as substrings).
ID_NAME_WORDS = ("id", "number", "code", "row", "index")


def _sequence_columns(counts: DataFrame) -> DataFrame:
    """Columns whose values (at least three, none repeated) form an arithmetic progression
    with a positive step: row numbers and generated identifiers, in any row order."""
    per = counts.groupBy("column_name").agg(
        F.count("*").alias("d"), F.sum("k").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    step = (F.col("hi") - F.col("lo")) / (F.col("d") - 1)
    grid = counts.join(F.broadcast(per), "column_name").withColumn("pos", (F.col("v") - F.col("lo")) / step)
    off = grid.groupBy("column_name", "d", "n", "hi", "lo").agg(F.max(F.abs(F.col("pos") - F.round("pos"))).alias("off"))
    return off.select(
        "column_name",
        ((F.col("d") >= 3) & (F.col("n") == F.col("d")) & (F.col("hi") > F.col("lo")) & (F.col("off") < 1e-9)).alias(
            "is_sequence"),
    )


def usable_measures(df: DataFrame, cols: Sequence[str], near: float = 0.99) -> DataFrame:
    """Whether each numeric column is a usable measure, and its semantics.

    Distinct values, the dominant value's share and the value range come
    from one (column, value) count shuffle; the population std from one
    plain aggregate.
    """
    std = df.agg(*[F.stddev_pop(F.col(c).cast("double")).alias(c) for c in cols]).first()
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "v")
    counts = long.where(F.col("v").isNotNull() & ~F.isnan("v")).groupBy("column_name", (F.col("v") + 0.0).alias("v")).agg(
        F.count("*").alias("k"))
    per = counts.groupBy("column_name").agg(
        F.count("*").alias("distinct_values"), (F.max("k") / F.sum("k")).alias("dominant_share"),
        F.min("v").alias("mn"), F.max("v").alias("mx"), F.sum("k").alias("n"),
    )
    id_like = [c for c in cols if any(w in c.lower() for w in ID_NAME_WORDS)]
    names = _rows(df.sparkSession, [(c, i, std[c], measure_semantics(c), c in id_like) for i, c in enumerate(cols)],
                  "column_name string, pos int, std_pop double, semantics string, id_like boolean")
    out = names.join(per, "column_name", "left")
    if id_like:
        out = out.join(_sequence_columns(counts.where(F.col("column_name").isin(*id_like))), "column_name", "left")
    else:
        out = out.withColumn("is_sequence", F.lit(False))
    binary = (F.col("distinct_values") <= 2) & F.col("mn").isin(0.0, 1.0) & F.col("mx").isin(0.0, 1.0)
    sequence = F.col("id_like") & F.coalesce(F.col("is_sequence"), F.lit(False))
    unusable = F.col("n").isNull() | (F.col("std_pop") == 0) | binary | (F.col("dominant_share") > near) | sequence
    return out.orderBy("pos").select(
        "column_name", "std_pop", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        "dominant_share", (~F.coalesce(unusable, F.lit(True))).alias("usable"), "semantics",
    )


# Headline measure preference, by name word.
HEADLINE_WORDS = ("revenue", "sales", "amount", "profit", "cost", "price", "total")


def headline_metric(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """The headline measure among usable candidates: by name word, else largest |total|."""
    usable = [r["column_name"] for r in usable_measures(df, candidates).where("usable").collect()]
    schema = "measure string, rule string, abs_total double"
    if not usable:
        return _rows(df.sparkSession, [], schema)
    chosen, rule = None, "name"
    for word in HEADLINE_WORDS:
        chosen = next((c for c in usable if word in c.lower()), None)
        if chosen:
            break
    totals = df.agg(*[F.sum(F.abs(F.col(c).cast("double"))).alias(c) for c in usable]).first()
    if chosen is None:
        rule = "largest_abs_total"
        chosen = max(usable, key=lambda c: (totals[c] if totals[c] is not None else float("-inf"), -usable.index(c)))
    return _rows(df.sparkSession, [(chosen, rule, totals[chosen])], schema)


def missing_ratio(df: DataFrame, flag_at: float = 0.2) -> DataFrame:
    """Share of nulls per column, flagged at ``flag_at``, ranked by share then name."""
    cols = df.columns
    stats = df.agg(F.count("*").alias("_rows"), *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    long = stats.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("nulls")) for c in cols
    ])).alias("s")).select("_rows", "s.*")
    ratio = F.col("nulls") / F.col("_rows")
    w = Window.orderBy(F.col("missing_ratio").desc(), F.col("column_name").asc())
    return long.select("column_name", ratio.alias("missing_ratio")).select(
        "column_name", "missing_ratio", (F.col("missing_ratio") >= flag_at).alias("flagged"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def date_ranges(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Start date, end date and whole-day span of each date column with values."""
    stats = df.agg(*[e for c in cols for e in (F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi"))])
    long = stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__lo").cast("timestamp_ntz").alias("lo"),
                 F.col(f"{c}__hi").cast("timestamp_ntz").alias("hi"), F.lit(i).alias("pos"))
        for i, c in enumerate(cols)
    ])).alias("s")).select("s.*").where(F.col("lo").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("lo"), F.col("hi"))
    return long.orderBy("pos").select(
        "column_name", F.to_date("lo").alias("start"), F.to_date("hi").alias("end"),
        F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("days"),
    )
