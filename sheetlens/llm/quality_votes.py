"""Judges texts by rules that vote or abstain, weighted by their estimated reliability.

A filter that wants every rule to pass loses good texts to the least reliable rule.  Here
each rule votes good, bad or not at all; the votes of the whole corpus tell how far each
rule can be trusted, and a text is kept if it is more probably good than bad.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlens.llm.blocks import slices
from sheetlens.llm.pieces import text_column, utf8_bytes, words
from sheetlens.llm.weak_labels import posteriors

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
#: What ends a sentence, and what may follow it.
STOPS, CLOSING = ".!?…。！？", "\"'”’»)]"
MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower", "n_stutters",
    "n_distinct", "n_digits", "n_stops", "n_open_ends",
)
#: Texts that fail this are never kept: hardly any words, or mostly repeated passages.
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
#: What a text must not be for its sentences and words to speak for it.
_PLAIN = "100 * n_symbols <= word_chars AND 20 * n_stutters <= n_words"
#: For each rule, when it votes for a bad text and when for a good one; else it abstains.
RULES = {
    "length": ("n_words < 20", "FALSE"),
    "repeated passages": ("10 * n_repeat_words > 3 * n_words", "FALSE"),
    "repeated lines": ("n_dup_lines > 3 AND 10 * n_dup_lines > 3 * n_lines", "FALSE"),
    "stuttering": ("10 * n_stutters > n_words", "FALSE"),
    "symbols": ("20 * n_symbols > word_chars", "FALSE"),
    "capitals": ("n_upper > n_lower", "FALSE"),
    "prose": ("FALSE", "100 * n_symbols <= word_chars AND 4 * n_upper <= n_lower AND 50 * n_stutters <= n_words"),
    "word length": ("word_chars < 2 * n_words OR word_chars > 15 * n_words", "FALSE"),
    "numbers": ("20 * n_digits > word_chars", "FALSE"),
    "open end": ("n_open_ends > 0", "FALSE"),
    "sentences": ("FALSE", f"n_open_ends = 0 AND 5 * n_stops <= n_words AND 40 * n_stops >= n_words AND {_PLAIN}"),
    "variety": ("FALSE", f"2 * n_distinct > n_words AND {_PLAIN}"),
}


def _repeated(codes: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """For each text the words inside windows of so many words that it has at least twice."""
    if len(codes) < window:
        return np.zeros(len(counts), np.int64)
    with np.errstate(over="ignore"):
        mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        n = len(codes) - window + 1
        keys = np.zeros(n, np.uint64)
        for k in range(window):
            keys = keys * np.uint64(0x100000001B3) + mixed[k : k + n]
        owner = np.repeat(np.arange(len(counts)), counts)
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + owner[:n].astype(np.uint64)
    whole = np.flatnonzero(owner[:n] == owner[window - 1 :])
    order = whole[np.argsort(keys[whole])]
    same = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    starts = order[twice]
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    covered = np.cumsum(change[:-1]) > 0
    return np.diff(np.concatenate([[0], np.cumsum(covered)])[np.concatenate([[0], np.cumsum(counts)])])


def _measure(texts: pa.Array) -> list[np.ndarray]:
    raw, bounds = utf8_bytes(texts)

    def having(marked: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])[bounds])

    counts, found = words(texts, lower=False)
    coded = found.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    stutters = owner[1:][(codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])]
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    own_words = np.unique(owner << 32 | codes) >> 32
    lines, repeated, open_ends = [], [], []
    for text in texts.to_pylist():
        end = text.rstrip().rstrip(CLOSING)
        open_ends.append(int(bool(end) and end[-1] not in STOPS))
        own = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        lines.append(len(own))
        repeated.append(len(own) - len(set(own)))
    return [
        counts,
        having(~blank & ((raw & 0xC0) != 0x80)),
        having(np.isin(raw, np.frombuffer(SYMBOLS, np.uint8))),
        np.array(repeated, np.int64),
        _repeated(codes, counts, WINDOW),
        np.array(lines, np.int64),
        having((raw >= 65) & (raw <= 90)),
        having((raw >= 97) & (raw <= 122)),
        np.bincount(stutters, minlength=len(counts)),
        np.bincount(own_words, minlength=len(counts)),
        having((raw >= 48) & (raw <= 57)),
        having(np.isin(raw, np.frombuffer(b".!?", np.uint8))),
        np.array(open_ends, np.int64),
    ]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds a column for each of MEASURES, counted over the whole text; null and empty texts have zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            for name, found in zip(MEASURES, _measure(text_column(batch, text))):
                batch = batch.append_column(name, pa.array(found, pa.int64()))
            yield batch

    return docs.mapInArrow(run, docs.schema.simpleString()[7:-1] + "".join(f",{m}:bigint" for m in MEASURES))


def _votes(rules: dict[str, tuple[str, str]]) -> Column:
    """All votes as one number, a digit to the base of three for each rule."""
    cases = [f"{3**k} * CASE WHEN {bad} THEN 0 WHEN {good} THEN 2 ELSE 1 END" for k, (bad, good) in enumerate(rules.values())]
    return F.expr(" + ".join(cases)).cast("int")


def judge(
    docs: DataFrame, text: str = "text", into: str = "quality", rules: dict[str, tuple[str, str]] = RULES
) -> DataFrame:
    """Adds a struct ``into`` with the counts of MEASURES, ``base_failed``, ``probability`` and ``kept``.

    The votes of all rows are counted by pattern first; then every row gets the probability
    of its own pattern.  Every row stays, repeated ones too.  Null and empty texts fail the
    base test.  An empty table gives an empty result.  Other columns may have any names.
    """
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    source = f"c{docs.columns.index(text)}"
    patterns = measure(plain.select(source), source).groupBy(_votes(rules).alias("votes")).count().collect()
    seen = np.array([r["votes"] for r in patterns], np.int64)
    good = posteriors(seen[:, None] // 3 ** np.arange(len(rules)) % 3 - 1, np.array([r["count"] for r in patterns]))
    # at most 3 ** rules rows, however large the corpus
    table = docs.sparkSession.createDataFrame(list(zip(seen.tolist(), good.tolist())), "votes int, probability double")
    judged = (
        measure(plain, source).withColumn("votes", _votes(rules)).join(F.broadcast(table), "votes", "left")
        .withColumn("base_failed", F.expr(BASE_FAILED))
        .withColumn("kept", F.expr("NOT base_failed AND probability >= 0.5"))
    )
    verdict = F.struct(*MEASURES, "base_failed", "probability", "kept").alias("verdict")
    return judged.select(*plain.columns, verdict).toDF(*docs.columns, into)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")
    return judge(docs).select("doc_id", *(f"quality.{c}" for c in columns))
