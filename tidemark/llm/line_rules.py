"""Quality rules: shape limits of single texts, and lines that too many documents of a host share."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.chunks import WHITE_SPACE, Numbering, numbered, text_chunks, utf8
from tidemark.llm.hot_keys import join_known
from tidemark.llm.text_statistics import SYMBOLS, repeated_window_words, worded_lines
from tidemark.session import ship_package, stage
from tidemark.sources.tables import read_table

DIGITS = re.compile(rb"[0-9]+")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: A text with fewer words fails, and so does one with a larger percentage of words in repeated windows.
MIN_WORDS, MAX_REPEATED = 50, 50
#: A line in more different texts of a host than this is shared too widely.
LINE_TEXTS = 10
#: A text that loses more than this part of its words with such lines is depleted.
MAX_LOST = 0.8
ROW = "__row"


def line_key(line: bytes) -> int:
    """Hash of a line in lower case, with numbers alike and single spaces."""
    return xxhash.xxh64_intdigest(b" ".join(DIGITS.sub(b"0", line.lower()).split())) - 2**63


def measure_lines(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """Counts of each whole text, and the hash and number of words of each of its lines that has a word.

    Null text counts as empty; documents without a host have one in common.  The result is written, so that ``row``
    (a number of its own for each row, drawn here if not given) stays the same when it is read again.
    """
    ship_package(docs.sparkSession)
    schema = ("row long, doc_id long, host string, " + ", ".join(f"{c} long" for c in COUNTS)
              + ", line_keys array<long>, line_words array<int>")

    def measure(batches):
        for part in text_chunks(batches):
            numbers, counts, keys, sizes = Numbering(), [], [], []
            split = [(t, t.split()) for t in utf8(part)]
            ids = [numbered(words, numbers) for _, words in split]
            for (text, words), own in zip(split, ids, strict=True):
                lines = worded_lines(text)
                chars = len(text.translate(None, WHITE_SPACE).decode())
                counts.append((len(words), chars, len(text) - len(text.translate(None, SYMBOLS)),
                               len(lines) - len(set(lines)), repeated_window_words(own, len(numbers))))
                keys.append([line_key(x) for x in lines])
                sizes.append([len(x.split()) for x in lines])
            table = np.array(counts, np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), part.column("host"), *(pa.array(table[:, k]) for k in range(len(COUNTS))),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int32()))],
                ["row", "doc_id", "host", *COUNTS, "line_keys", "line_words"])

    row = F.monotonically_increasing_id() if row is None else row
    columns = (row.alias("row"), F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
               F.col("text").cast("string"))
    return stage(docs.select(*columns).mapInArrow(measure, schema), "lines")


def frequent_lines(measured: DataFrame, most: int = LINE_TEXTS) -> DataFrame:
    """``host``, ``line_key`` and ``n`` of lines that more than ``most`` different texts of the host have.

    Copies of a text (but for letter case and numbers) count once: they are for deduplication to remove, and a text
    isn't poor because it was copied.
    """
    lines = measured.select("host", F.xxhash64("line_keys").alias("content"), F.explode("line_keys").alias("line_key")).distinct()
    return lines.groupBy("host", "line_key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > most)


def lines_found(measured: DataFrame, frequent: DataFrame) -> DataFrame:
    """``row``, ``line_key`` and ``words`` of every line of a document that is frequent at its host."""
    lines = measured.select("row", "host", F.explode(F.arrays_zip("line_keys", "line_words")).alias("line")).select(
        "row", "host", F.col("line.line_keys").alias("line_key"), F.col("line.line_words").alias("words"))
    return join_known(lines, frequent, ["host", "line_key"])


def apply_rules(measured: DataFrame, frequent: DataFrame) -> DataFrame:
    """Adds ``lost_words`` (those in frequent lines), ``base_failed`` and the verdict ``kept``."""
    lost = lines_found(measured, frequent).groupBy("row").agg(F.sum("words").alias("lost_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (measured.join(lost, "row", "left").withColumn("lost_words", F.coalesce("lost_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_words") <= MAX_LOST * F.col("n_words"))))


def remove_frequent_lines(docs: DataFrame, most: int = LINE_TEXTS) -> DataFrame:
    """``docs`` with the lines that too many texts of their host share cut from ``text``; all rows and columns stay.

    Null text stays null; lines without words stay as they are.
    """
    rows = stage(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")
    measured = measure_lines(rows, F.col(ROW))
    gone = (lines_found(measured, frequent_lines(measured, most)).groupBy(F.col("row").alias(ROW))
            .agg(F.collect_set("line_key").alias("__gone")))

    @F.pandas_udf("string")
    def cut(texts, lines):
        out = []
        for text, keys in zip(texts, lines, strict=True):
            if text is not None and keys is not None:
                keys = set(keys)
                text = "\n".join(x for x in text.split("\n") if line_key(x.encode()) not in keys)
            out.append(text)
        return type(texts)(out, dtype=object)

    return rows.join(gone, ROW, "left").withColumn("text", cut(F.col("text").cast("string"), "__gone")).select(*docs.columns)


def quality_rules_job(spark: SparkSession, base: str) -> DataFrame:
    """Counts of every document, whether it breaks a limit by itself, and whether the rules keep it."""
    measured = measure_lines(read_table(spark, base, "documents"))
    return apply_rules(measured, frequent_lines(measured)).select("doc_id", *COUNTS, "base_failed", "kept", "lost_words")
