"""Quality scores: boosted trees over statistics of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.boosted_trees import Trees, fit
from tidemark.llm.chunks import Numbering, numbered, text_chunks, utf8
from tidemark.llm.text_statistics import STATISTICS, statistics
from tidemark.session import ship_package, stage
from tidemark.sources.tables import read_table

#: Most labelled rows that a model is fitted on; beyond it, those with the smallest hashes of their ids.
SAMPLE_ROWS = 20_000


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` (array of :data:`STATISTICS`), a row for each row of ``docs``.

    Null and empty texts, and texts of white space, have zeros throughout.
    """
    ship_package(docs.sparkSession)

    def measure(batches):
        for part in text_chunks(batches):
            numbers, rows = Numbering(), []
            split = [(t, t.split()) for t in utf8(part)]
            ids = [numbered(words, numbers) for _, words in split]
            for (text, words), own in zip(split, ids, strict=True):
                rows.append(statistics(text, words, own, len(numbers)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                             ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        measure, "doc_id long, statistics array<double>")


def train(rows: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit on the rows of :func:`document_statistics` that ``labels`` marks 0 or 1.

    A document that is labelled twice counts twice; null ids and labels are left out.
    """
    known = (rows.join(labels.select(F.col("doc_id").cast("long"), F.col(label).cast("double").alias("label")), "doc_id")
             .filter(F.col("label").isin(0.0, 1.0)))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows).toPandas()
    table = np.array(picked["statistics"].tolist(), float).reshape(-1, len(STATISTICS))
    return fit(table, picked["label"].to_numpy(float))


def score(rows: DataFrame, model: Trees) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for rows of :func:`document_statistics`."""

    def run(batches):
        for b in batches:
            table = b.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(model.score(table))], ["doc_id", "score"])

    return rows.mapInArrow(run, "doc_id long, score double")


def held_out() -> F.Column:
    """Every third document, by a hash of its id, is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document by a model that learns from the labelled documents outside the held-out third."""
    rows = stage(document_statistics(docs), "statistics")
    model = train(rows, labels.filter(~held_out()))
    return score(rows, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document: its id, whether it was held out, the score and the predicted label."""
    return quality_scores(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
