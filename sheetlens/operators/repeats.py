"""Rows that may repeat others of a table, set apart so that only they have to be brought together.

Most rows of a sheet table are there once.  A first pass counts hashes of the key columns alone; the
hashes found twice or more set bits in a map of at most 8 MB.  A row whose bit isn't set has no equal,
so it never leaves its task.  A bit may be set for another key too, which costs a move but changes no result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetlens.session import checkpoint_root

#: Bits of a hash that choose a word of the map; each word has 64 bits.
_WORD_BITS = 20


def _bit(key: Column) -> Column:
    return key.bitwiseAND(F.lit(63)).cast("int")


def key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """A hash that is equal wherever the key columns are; NaN counts as null."""
    floats = {f.name for f in df.schema.fields if f.dataType.simpleString() in ("double", "float")}
    cols = {c: F.col(f"`{c}`") for c in keys}
    return F.xxhash64(F.lit(0), *(F.when(~F.isnan(v), v) if c in floats else v for c, v in cols.items()))


def split_repeats(df: DataFrame, keys: Sequence[str], hashed: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows whose key columns no other row shares, and all others (with few that are alone too).

    ``hashed`` names a column with the ``key_hash`` of at least these columns.  The map is then made
    once, however often the rows are read, and the column is left out of the results.
    """
    key = F.col(hashed) if hashed else key_hash(df, keys)
    word = F.shiftright("_key", 64 - _WORD_BITS)
    repeated = df.select(key.alias("_key")).groupBy("_key").agg(F.count("*").alias("_n")).where("_n > 1")
    set_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit(F.col("_key")))
    words = repeated.groupBy(word.alias("_word")).agg(F.bit_or(set_bit).alias("_bits"))
    if hashed:
        checkpoint_root(df.sparkSession)
        words = words.checkpoint()
    marked = df.withColumn("_key", key).withColumn("_word", word).join(F.broadcast(words), "_word", "left")
    shared = F.coalesce(F.getbit("_bits", _bit(F.col("_key"))), F.lit(0)) == 1
    alone, others = (marked.where(rows).drop("_key", "_word", "_bits", *filter(None, [hashed])) for rows in (~shared, shared))
    return alone, others


def first_of_each(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row for each value of the key columns, as ``one_of_each``, but every row is moved."""
    if not order:
        return df.dropDuplicates(list(keys))
    same = Window.partitionBy(*(f"`{c}`" for c in keys)).orderBy(*(f"`{c}`" for c in order))
    return df.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy")


def one_of_each(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """One row for each value of the key columns: the first by ``order``, or any if there is none."""
    alone, shared = split_repeats(df, keys)
    return alone.unionByName(first_of_each(shared, keys, order))
