"""Column profiling and role detection in as few scans as possible.

``column_facts`` computes, in one pass over the table, everything role
detection needs for every column: value counts, the yes/no vocabulary seen,
pattern match rates, money and date parse rates and exact distinct counts.
The role cascade is then a column expression over that one-row-per-column
result, so no per-column job and no sample of "the first rows" is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetlens.functions.parse import (
    BOOL_WORDS,
    CURRENCY_PATTERN,
    DATE_FORMATS,
    PERCENT_PATTERN,
    parse_date_text,
    parse_money,
    read_plain_number,
)
from sheetlens.functions.text import strip_space

NUMERIC_TYPES = ("bigint", "int", "smallint", "tinyint", "double", "float")

# The business roles a column can have.
ROLES = ("numeric", "currency", "percentage", "boolean", "datetime", "categorical", "text")

# Column-name words that decide a role on their own.
PERCENT_NAME_WORDS = ("rate", "percent", "margin")
CURRENCY_NAME_WORDS = ("revenue", "sales", "price", "cost", "amount", "profit", "total")


def type_name(df: DataFrame, c: str) -> str:
    return df.schema[c].dataType.simpleString()


def is_missing(df: DataFrame, c: str) -> Column:
    """Null, or NaN for floating columns."""
    if type_name(df, c) in ("double", "float"):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def present(df: DataFrame, c: str) -> Column:
    """The value when present (NaN counts as missing), else null."""
    return F.when(~is_missing(df, c), F.col(c))


def _explode(wide: DataFrame, cols: Sequence[str], fields: dict[str, str], extra: dict | None = None) -> DataFrame:
    """Turn ``{column}__{field}`` columns of a one-row frame into one row per column."""
    structs = []
    for i, c in enumerate(cols):
        parts = [F.lit(c).alias("column_name"), F.lit(i + 1).alias("position")]
        parts += [F.col(f"{c}__{k}").cast(t).alias(k) for k, t in fields.items()]
        for k, v in (extra or {}).get(c, {}).items():
            parts.append(F.lit(v).alias(k))
        structs.append(F.struct(*parts))
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def column_profile(df: DataFrame) -> DataFrame:
    """Type, non-null, missing and distinct counts per column."""
    cols = df.columns
    names = df.sparkSession.createDataFrame(
        [(c, i + 1, type_name(df, c)) for i, c in enumerate(cols)], "column_name string, position int, data_type string"
    )
    return names.join(value_totals(df, cols), "column_name", "left").select(
        "column_name", "position", "data_type", "non_null", (F.col("rows") - F.col("non_null")).alias("missing"),
        "distinct_values",
    ).orderBy("position")


def dataset_overview(df: DataFrame) -> DataFrame:
    """rows, columns, missing cells (null, or NaN in floating columns), missing and complete percent."""
    cols = df.columns
    missing = sum((F.count(F.when(is_missing(df, c), 1)) for c in cols), F.lit(0))
    wide = df.agg(F.count("*").alias("rows"), missing.cast("bigint").alias("missing_cells"))
    pct = F.lit(100.0) * F.col("missing_cells") / (F.col("rows") * len(cols))
    return wide.select(
        "rows", F.lit(len(cols)).cast("int").alias("columns"), "missing_cells",
        pct.alias("missing_pct"), (F.lit(100.0) - pct).alias("completeness_pct"),
    )


def _cells(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, t): every cell as text.

    Doubles lose NaN (counted as missing) and -0.0 (written as 0.0) first, so
    distinct text values are distinct numbers.
    """
    cells = []
    for c in cols:
        v = F.col(f"`{c}`")
        if type_name(df, c) in ("double", "float"):
            v = F.when(~F.isnan(v), v + F.lit(0.0))
        cells.append(v.cast("string").alias(c))
    return df.select(*cells).unpivot([], [F.col(f"`{c}`") for c in cols], "column_name", "t")


def value_totals(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: rows, non-null cells and distinct values.

    Values are told apart by 128 bits of two hashes, so the shuffle carries 16
    bytes per distinct value of a task, however long the texts are.
    """
    keys = _cells(df, cols).select(
        "column_name", F.col("t").isNotNull().alias("_there"),
        F.xxhash64(F.lit(1), "t").alias("_h1"), F.xxhash64(F.lit(2), "t").alias("_h2"),
    )
    counts = keys.groupBy("column_name", "_there", "_h1", "_h2").agg(F.count("*").alias("_n"))
    return counts.groupBy("column_name").agg(
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_there"), F.col("_n"))), F.lit(0)).cast("bigint").alias("non_null"),
        F.count_if("_there").alias("distinct_values"),
    )


def _role_cells(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, t): every cell as text; of numbers and dates only whether there is one, or a yes/no digit."""
    cells = []
    for c in cols:
        v, kind = F.col(f"`{c}`"), type_name(df, c)
        if kind in ("double", "float") or kind.startswith(("timestamp", "date")):
            there = v.isNotNull() & ~F.isnan(v) if kind in ("double", "float") else v.isNotNull()
            text = F.when(there, F.lit("+"))
        elif kind in NUMERIC_TYPES:
            text = F.when(v.isin(0, 1), v.cast("string")).when(v.isNotNull(), F.lit("+"))
        else:
            text = v.cast("string")
        cells.append(text.alias(c))
    return df.select(*cells).unpivot([], [F.col(f"`{c}`") for c in cols], "column_name", "t")


def column_facts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column with the rates role detection uses.

    Equal cells of a column are counted first, so that patterns and parsers run once for each
    distinct value.  Long texts that can't be a figure, a date or a yes/no word are told apart by
    their digests, so that none is moved.  Numbers and dates have no ``distinct``.
    """
    cols = list(cols or df.columns)
    t, n = F.col("t"), F.col("_n")
    # letters that far apart are in no yes/no word, and figures and dates have none; the short text passes as neither, too
    other = (F.octet_length(t) > 32) & t.rlike("(?s)[A-Za-z].{5,}?[A-Za-z]")
    short = F.when(other, F.concat(F.lit("text with digest "), F.md5(t))).otherwise(t)
    counts = _role_cells(df, cols).groupBy("column_name", short.alias("t")).agg(F.count("*").alias("_n"))
    word = F.when(F.octet_length("s") <= max(map(len, BOOL_WORDS)), F.lower("s"))
    figure = ~t.rlike("[A-Za-z]")
    values = counts.withColumn("s", strip_space("t")).select(
        "column_name", "_n", t.isNotNull().alias("there"),
        F.array_position(F.array(*map(F.lit, BOOL_WORDS)), word).alias("word"),
        F.when(figure, t).alias("text"), F.when(figure, F.col("s")).alias("trimmed"),
    )
    text, trimmed = F.col("text"), F.col("trimmed")
    tests = {
        "nonnull": F.col("there"),
        "_other": F.col("there") & ~F.ifnull(F.col("word") > 0, F.lit(False)),
        "pct_hits": text.rlike(PERCENT_PATTERN),
        "cur_hits": text.rlike(CURRENCY_PATTERN),
        "money_ok": parse_money(text).isNotNull(),
        "plain_ok": read_plain_number(trimmed).isNotNull(),
    } | {f"_date_{i}": fmt.parse(trimmed).isNotNull() for i, fmt in enumerate(DATE_FORMATS)}
    values = values.select("column_name", "_n", "word", F.array(*tests.values()).alias("passed"))
    passed = [F.col("passed")[i] for i in range(len(tests))]
    facts = values.groupBy("column_name").agg(
        F.sum(n).alias("rows"), F.count_if(passed[0]).alias("distinct"),
        *[F.sum(F.when(ok, n).otherwise(0)).alias(name) for name, ok in zip(tests, passed)],
        *[F.max(F.ifnull(F.col("word") == i + 1, F.lit(False)).cast("int")).alias(f"_word_{i}") for i in range(len(BOOL_WORDS))],
    ).withColumn("date_ok", F.array(*[f"_date_{i}" for i in range(len(DATE_FORMATS))]))
    names = df.sparkSession.createDataFrame(
        [(c, i + 1, type_name(df, c)) for i, c in enumerate(cols)], "column_name string, position int, data_type string"
    )
    out = names.join(facts, "column_name", "left")
    seen = sum((F.col(f"_word_{i}") for i in range(len(BOOL_WORDS))), F.lit(0))
    text_only = F.col("data_type") == "string"
    counted_only = F.col("data_type").isin(*NUMERIC_TYPES) | F.col("data_type").rlike("^(timestamp|date)")
    return out.select(
        "column_name", "position", "data_type", "rows", "nonnull",
        ((F.col("_other") == 0) & (seen >= 1) & (seen <= 2)).alias("bool_like"),
        *[F.when(text_only, F.col(k)).alias(k) for k in ("pct_hits", "cur_hits", "money_ok")],
        F.when(~counted_only, F.col("distinct")).alias("distinct"),
        F.when(text_only, F.col("plain_ok")).alias("plain_ok"),
        "date_ok",
    )


def _name_has(words: Sequence[str]) -> Column:
    low = F.lower(F.col("column_name"))
    return F.greatest(*[low.contains(w) for w in words]) if len(words) > 1 else low.contains(words[0])


def roles_from_facts(facts: DataFrame) -> DataFrame:
    """The first-match role cascade over ``column_facts`` rows; the number of values stays with each role."""
    n = F.col("rows")
    v = F.col("nonnull")
    best_date = F.array_max("date_ok")
    numeric = F.col("data_type").isin(*NUMERIC_TYPES)
    role = (
        F.when(v == 0, "text")
        .when(F.col("bool_like"), "boolean")
        .when(F.col("data_type").startswith("timestamp") | (F.col("data_type") == "date"), "datetime")
        .when(numeric & _name_has(PERCENT_NAME_WORDS), "percentage")
        .when(numeric, "numeric")
        .when(F.col("pct_hits") >= 0.75 * v, "percentage")
        .when(((F.col("cur_hits") >= 0.75 * v) | _name_has(CURRENCY_NAME_WORDS)) & (F.col("money_ok") >= 0.65 * n),
              "currency")
        .when(best_date >= 0.8 * n, "datetime")
        .when((F.col("distinct") <= 30) | (F.col("distinct") <= 0.35 * n), "categorical")
        .otherwise("text")
    )
    return facts.select("column_name", role.alias("role"), "position", "nonnull")


def detect_roles(df: DataFrame) -> DataFrame:
    """Business role of every column: numeric, currency, percentage, boolean, datetime, categorical, text."""
    return roles_from_facts(column_facts(df)).orderBy("position").select("column_name", "role")


def structure_snapshot(df: DataFrame) -> DataFrame:
    """One row: rows, columns, columns per role, missing cells and percent, has dates, has measures."""
    roles = detect_roles(df)
    counts = roles.groupBy().pivot("role", list(ROLES)).count()
    overview = dataset_overview(df)
    row = {**overview.first().asDict(), **{k: (v or 0) for k, v in counts.first().asDict().items()}}
    row["has_dates"] = row["datetime"] > 0
    row["has_measures"] = (row["numeric"] + row["currency"] + row["percentage"]) > 0
    fields = ["rows", "columns", *ROLES, "missing_cells", "missing_pct", "has_dates", "has_measures"]
    schema = ("rows bigint, columns int, " + ", ".join(f"{r} bigint" for r in ROLES)
              + ", missing_cells bigint, missing_pct double, has_dates boolean, has_measures boolean")
    return df.sparkSession.createDataFrame([tuple(row[f] for f in fields)], schema)


def value_pattern_rates(df: DataFrame) -> DataFrame:
    """Per text column: percent, currency and money-parse rates and yes/no likeness."""
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    facts = column_facts(df, text_cols)
    v = F.col("nonnull")
    return facts.orderBy("position").select(
        "column_name",
        F.when(v > 0, F.col("pct_hits") / v).alias("percent_rate"),
        F.when(v > 0, F.col("cur_hits") / v).alias("currency_rate"),
        (F.col("money_ok") / F.col("rows")).alias("money_parse_rate"),
        F.col("bool_like").alias("bool_like"),
    )


def date_parse_rates(df: DataFrame, table_name: str) -> DataFrame:
    """Per text column and date layout: share of all rows that parse; the best layout flagged."""
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    facts = column_facts(df, text_cols)
    fmts = F.array(*[F.lit(f.name) for f in DATE_FORMATS])
    rows = facts.select(
        "column_name", "position", "rows", "date_ok",
        F.posexplode(fmts).alias("fpos", "format"),
    )
    rate = F.col("date_ok")[F.col("fpos")] / F.col("rows")
    best_pos = F.array_position(F.col("date_ok"), F.array_max("date_ok")) - 1
    return rows.select(
        F.lit(table_name).alias("table_name"), "column_name", "format", rate.alias("parse_rate"),
        (F.col("fpos") == best_pos).alias("best"), "position", "fpos",
    ).orderBy("position", "fpos").drop("position", "fpos")


def coerce_plan(df: DataFrame, min_rate: float = 0.75) -> DataFrame:
    """Per text column: share of rows that read as plain numbers, and whether to convert."""
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    facts = column_facts(df, text_cols)
    rate = F.col("plain_ok") / F.col("rows")
    return facts.orderBy("position").select("column_name", rate.alias("parse_rate"), (rate >= min_rate).alias("converted"))


def apply_coercion(df: DataFrame, converted: Sequence[str]) -> DataFrame:
    """Converted text columns read as doubles (trimmed plain numbers), others unchanged."""
    return df.select(*[
        read_plain_number(strip_space(c)).alias(c) if c in converted else F.col(c) for c in df.columns
    ])


def cardinality(df: DataFrame, table_name: str) -> DataFrame:
    """Distinct values and unique ratio per column with the category/dimension decisions."""
    cols = df.columns
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, pos int")
    out = names.join(value_totals(df, cols), "column_name", "left")
    ratio = F.col("distinct_values") / F.col("rows")
    return out.orderBy("pos").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"), ratio.alias("unique_ratio"),
        ((F.col("distinct_values") <= 30) | (ratio <= 0.35)).alias("low_cardinality"),
        F.col("distinct_values").between(2, 50).alias("dimension_ok"),
    )


def _sketch_key(c: Column) -> Column:
    """The value as non-empty text (sketches skip empty strings, which are real values here)."""
    return F.concat(F.lit("v"), c.cast("string"))


def approx_cardinality(df: DataFrame, cols: Sequence[str], lg_k: int = 14) -> DataFrame:
    """HyperLogLog distinct estimates (one pass, mergeable sketches) with exact non-null counts.

    ``lg_k`` = 14 keeps the relative standard error near 0.8 %.
    """
    wide = df.agg(*[
        e for c in cols for e in (
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_key(F.col(c)), lg_k)), F.lit(0)).alias(
                f"{c}__approx_distinct"),
            F.count(c).alias(f"{c}__non_null"),
        )
    ])
    return _explode(wide, cols, {"approx_distinct": "double", "non_null": "bigint"}).orderBy("position").select(
        "column_name", "approx_distinct", "non_null"
    )


def dimension_columns(df: DataFrame, cols: Sequence[str], low: int = 2, high: int = 50) -> list[str]:
    """Columns whose exact number of distinct non-null values lies in [low, high], in order.

    One sketch pass estimates every column; only columns whose estimate is
    within twice ``high`` (so their values are few) get an exact count.  The
    sketch is exact-count accurate far below its 16K buckets, so a column
    estimated above 2 x ``high`` cannot hold ``high`` or fewer values.
    """
    est = approx_cardinality(df, cols).collect()
    maybe = [r["column_name"] for r in est if r["approx_distinct"] <= 2 * high]
    if not maybe:
        return []
    counts = {r["column_name"]: r["distinct_values"] for r in value_totals(df, maybe).collect()}
    return [c for c in cols if c in counts and low <= counts[c] <= high]


def value_report(df: DataFrame, column: str, parse, table_name: str | None = None) -> DataFrame:
    """Every distinct raw value of a column with its parsed value and row count.

    Rows are counted first and each distinct text is parsed once, so the
    parser runs on the (much smaller) set of distinct values.
    """
    counts = df.groupBy(F.col(column).alias("raw_value")).agg(F.count("*").alias("rows"))
    prefix = [F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name")] if table_name else []
    return counts.select(*prefix, "raw_value", parse(F.col("raw_value")).alias("value"), "rows")


def date_value_report(df: DataFrame, column: str, table_name: str) -> DataFrame:
    counts = df.groupBy(F.col(column).alias("raw_value")).agg(F.count("*").alias("rows"))
    trimmed = counts.select("raw_value", "rows", strip_space("raw_value").alias("_t"))
    value = parse_date_text("_t")
    return trimmed.select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "raw_value",
        value.alias("value"), (F.col("raw_value").isNotNull() & value.isNull()).alias("newly_invalid"), "rows",
    )


def empty_columns(df: DataFrame) -> DataFrame:
    """Whether each column holds no value at all (null, or NaN for floating columns)."""
    cols = df.columns
    wide = df.agg(*[F.count(present(df, c)).alias(c) for c in cols])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), (F.col(c) == 0).alias("all_missing"), F.lit(i).alias("pos"))
        for i, c in enumerate(cols)
    ])).alias("s")).select("s.*").orderBy("pos").drop("pos")
