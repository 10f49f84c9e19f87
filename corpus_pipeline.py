"""Prepares a corpus for training: judges, deduplicates, decontaminates and tokenizes documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.llm.benchmark_overlap import find_items
from sheetlens.llm.byte_pairs import encode
from sheetlens.llm.line_runs import delete_repeats
from sheetlens.llm.ngram_join import similar_documents
from sheetlens.llm.quality_votes import judge
from sheetlens.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return judge(docs, into="_quality").where("_quality.kept").select(*docs.columns)


def delete_copied_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes passages of whole lines that an earlier document has; documents with nothing else go.

    ``n_chars`` follows the new text.
    """
    rest = delete_repeats(docs, "doc_id", into="_deleted").where("_deleted = 0 OR trim(text) <> ''")
    length = F.when(F.col("_deleted") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return rest.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of each near-duplicate class, and documents without an id."""
    others = similar_documents(docs, "doc_id").where("class_id <> id").select(F.col("id").alias("doc_id"))
    return docs.join(others.distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a test item or an edited copy of one."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_items(docs, items, "item_id", into="_leaks").where("size(_leaks) = 0").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turns texts into token ids."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


#: In this order; each works on the written result of the one before.
STAGES = [
    ("quality rules", keep_good),
    ("line dedup", delete_copied_passages),
    ("n-gram Jaccard join", keep_one_of_each_class),
    ("benchmark decontamination", keep_clean_of_benchmarks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the token ids of those that stay."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
