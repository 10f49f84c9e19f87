"""Uploaded CSV files with line breaks in their cells, read over many tasks and numbered by their place in the file.

A file is read line by line in splits of any size.  A line begins a row if an even number of
quotes comes before it in the file.  Each task counts quotes and rows as it reads on; for files cut into
several splits these are summed first, one small row a split, so every task knows whether its first line
continues a cell.  Most rows are one line and stay where they were read; only the lines of the others are
brought together.  Then rows are taken apart into cells.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from sheetlens.functions.text import strip_space
from sheetlens.session import scratch_path

#: File types that a sheet can be uploaded as.
ACCEPTED = ("csv", "xlsx", "xls")
#: The name of the only sheet of a CSV file.
SINGLE_SHEET = "Sheet1"
_CELLS = {
    "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


class UploadError(ValueError):
    """An uploaded file that can't be read; the message says why."""


def check_files(spark: SparkSession, path: str) -> None:
    """Refuses a file, or a folder of files, of another type than ACCEPTED or without content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length")
    kind = F.lower(F.regexp_extract("path", r"\.([^./]*)$", 1))
    wrong = files.where(~kind.isin(*ACCEPTED)).first()
    if wrong:
        raise UploadError(f"{wrong['path']}: unsupported file type; upload one of {', '.join(ACCEPTED)}")
    empty = files.where("length = 0").first()
    if empty or files.isEmpty():
        raise UploadError(f"{empty['path'] if empty else path}: the file is empty")
    book = files.where(kind != "csv").first()
    if book:
        raise UploadError(f"{book['path']}: workbooks are read as folders with one CSV file for each sheet")


def _running(counted: np.ndarray, first: np.ndarray, carried: int) -> np.ndarray:
    """Sums up to each line since the first one of its split; ``carried`` is what earlier batches counted of the split."""
    sums = np.cumsum(counted) + carried
    before = np.where(first, sums - counted, 0)
    return sums - before[np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))]


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to the lines of a task, in their order: whether the quotes before a line of its split are odd, and the
    rows begun so far if the split starts outside a cell (``begun_0``) or within one (``begun_1``)."""
    last, quotes_so_far, begun_so_far = None, 0, [0, 0]
    for batch in batches:
        if not batch.num_rows:
            continue
        files, splits = batch["file"].dictionary_encode(), batch["split"].to_numpy()
        codes, own = files.indices.to_numpy(), batch["quotes"].to_numpy()
        first = np.append((batch["file"][0].as_py(), splits[0]) != last, (codes[1:] != codes[:-1]) | (splits[1:] != splits[:-1]))
        quotes = _running(own, first, quotes_so_far)
        odd = (quotes - own) % 2
        filled = ~batch["blank"].to_numpy(zero_copy_only=False)
        begun = [_running((filled & (odd == side)).astype("int64"), first, begun_so_far[side]) for side in (0, 1)]
        last, quotes_so_far, begun_so_far = (batch["file"][-1].as_py(), splits[-1]), quotes[-1], [b[-1] for b in begun]
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (odd, *begun))], [*batch.schema.names, "odd", "begun_0", "begun_1"])


def csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the CSV files as text: ``file``, ``row_no`` (0: the header) and ``line``.

    Line breaks inside quotes belong to their cell; blank lines between rows don't count.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))

    def counted(lines: DataFrame, *columns: str) -> DataFrame:
        lines = lines.select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
            quotes.cast("bigint").alias("quotes"), F.col("value").isin("", "\r").alias("blank"), *columns,
        )
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.schema)
        return lines.mapInArrow(_count_lines, f"{fields}, odd bigint, begun_0 bigint, begun_1 bigint")

    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    sum_before = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    splits = counted(text.where("_metadata.file_block_length < _metadata.file_size")).groupBy("file", "split").agg(
        F.sum("quotes").alias("quotes"), F.max("begun_0").alias("begun_0"), F.max("begun_1").alias("begun_1")
    )
    splits = splits.withColumn("inside", sum_before("quotes") % 2)
    splits = splits.withColumn("begun", F.when(F.col("inside") == 0, F.col("begun_0")).otherwise(F.col("begun_1")))
    splits = splits.select("file", "split", "inside", sum_before("begun").alias("rows_before"))

    lines = counted(text, "value").withColumn("place", F.monotonically_increasing_id())
    lines = lines.join(F.broadcast(splits), ["file", "split"], "left").fillna(0, ["inside", "rows_before"])
    outside = (F.col("odd") + F.col("inside")) % 2 == 0
    begun = F.when(F.col("inside") == 0, F.col("begun_0")).otherwise(F.col("begun_1"))
    run = scratch_path(spark, "csv-lines")
    lines.where(~(outside & F.col("blank"))).select(
        "file", (F.col("rows_before") + begun - 1).alias("row_no"), "split", "place", "value",
        (outside & (F.col("quotes") % 2 == 0)).alias("whole"),
    ).write.parquet(run)
    placed = spark.read.parquet(run)
    parts = placed.where(~F.col("whole")).groupBy("file", "row_no").agg(F.collect_list(F.struct("split", "place", "value")).alias("parts"))
    joined = F.array_join(F.transform(F.sort_array("parts"), lambda p: p["value"]), "\n")
    rows = placed.where("whole").select("file", "row_no", "value").union(parts.select("file", "row_no", joined))
    return rows.select("file", "row_no", F.regexp_replace("value", r"\r$", "").alias("line"))


def _typed(text: Column, kind) -> Column:
    value = text if kind.simpleString() == "string" else text.try_cast(kind)
    return F.when(~F.isnan(value), value) if isinstance(kind, DoubleType) else value


def read_csv_uploads(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a CSV file or a folder of them: ``file``, ``row_no`` from 1, and the columns of ``schema``.

    Columns are found by their trimmed header name in each file, in any order; a file without one
    has nulls there, and further columns are left out.  Text stays as it is; empty cells and NaN are null,
    and so are cells that don't read as a number where one is expected.
    """
    check_files(spark, path)
    rows = csv_rows(spark, path)
    headers = rows.where("row_no = 0")
    width = headers.agg(F.max(F.length("line") - F.length(F.replace("line", F.lit(","), F.lit(""))))).first()[0] or 0
    cells = F.from_csv("line", ", ".join(f"c{i} string" for i in range(width + 1)), _CELLS)
    split = lambda frame: frame.withColumn("cell", cells).withColumn("cells", F.array(*(f"cell.c{i}" for i in range(width + 1))))
    names = split(headers).select("file", F.transform("cells", strip_space).alias("names"))
    # one header a file, about what the list of files takes
    found = split(rows.where("row_no > 0")).join(F.broadcast(names), "file")
    # the position of a missing name is 0, and there is no cell before the first
    of = lambda name: F.get("cells", F.array_position("names", F.lit(name)).cast("int") - 1)
    return found.select("file", "row_no", *(_typed(of(f.name), f.dataType).alias(f.name) for f in schema))


def list_sheets(sheets: Mapping[str, DataFrame] | DataFrame) -> list[str]:
    """The names of an upload's sheets in their order; a single table is one sheet."""
    return [SINGLE_SHEET] if isinstance(sheets, DataFrame) else list(sheets)


def open_sheet(sheets: Mapping[str, DataFrame] | DataFrame, name: str | None = None) -> DataFrame:
    """One sheet by its name, the first if none is given."""
    names = list_sheets(sheets)
    if not names or (name is not None and name not in names):
        raise UploadError(f"no sheet named {name!r}; there are: {', '.join(names) or 'none'}")
    return sheets if isinstance(sheets, DataFrame) else sheets[names[0] if name is None else name]
