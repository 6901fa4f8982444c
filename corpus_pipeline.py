"""From raw documents to packed training sequences, in stages that each read what the one before kept.

Every stage takes ``(spark, docs, base)`` and returns a DataFrame; ``base`` is the folder of the landed tables.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, near_duplicates, packing, quality_classifier, secret_scan
from tidemark.session import stage
from tidemark.sources.tables import read_table


KEY = "__row_key"


def row_key() -> Column:
    """Names a row by its id and text, so a decision reaches the rows it was made for, also where ids are missing or repeated."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")))


def by_key(docs: DataFrame) -> DataFrame:
    """``docs`` as the operators take them, with the row's key for an id."""
    return docs.select(row_key().alias("doc_id"), "text")


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose keys are the ``doc_id`` of ``found``."""
    gone = found.select(F.col("doc_id").alias(KEY)).distinct()
    return docs.withColumn(KEY, row_key()).join(gone, KEY, "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    labels = read_table(spark, base, "labels").filter(~quality_classifier.held_out())
    known = docs.select("doc_id", row_key().alias(KEY)).join(labels.select("doc_id", "quality"), "doc_id").select(F.col(KEY).alias("doc_id"), "quality")
    rows = stage(quality_classifier.document_statistics(by_key(docs)), "statistics")
    scores = quality_classifier.score(rows, quality_classifier.train(rows, known))
    return without(docs, scores.filter("score < 0.5"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each near-duplicate class: that with the smallest id, or any where none has one."""
    classes = near_duplicates.near_duplicates(by_key(docs)).select(F.col("doc_id").alias(KEY), "class_id").distinct()
    named = stage(docs.select(row_key().alias(KEY), "doc_id").distinct().join(classes, KEY), "classes")
    first = named.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", KEY)).alias("first"))
    copies = named.join(first, "class_id").filter(F.col(KEY) != F.col(f"first.{KEY}"))
    kept = without(docs, copies.select(F.col(KEY).alias("doc_id")))
    return kept.withColumn(KEY, row_key()).dropDuplicates([KEY]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return without(docs, decontamination.benchmark_matches(by_key(docs), read_table(spark, base, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mask."""
    ratios = secret_scan.train(secret_scan.random_strings(spark), secret_scan.ordinary_identifiers(docs))
    masked = docs.withColumn("text", secret_scan.redact(F.col("text"), ratios))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pieces of token sequences of equal length, with their ids."""
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is written and read again."""
    docs = read_table(spark, base, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, base), f"corpus-{name.replace(' ', '-')}")
    return docs
