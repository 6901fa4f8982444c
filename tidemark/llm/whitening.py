"""Embeddings turned into uncorrelated components of unit variance, the strongest first."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.eigenpairs import leading
from tidemark.session import ship_package, stage
from tidemark.sources.tables import read_table

#: Steps of the lattice in a unit, and the lattice point of zero.
STEPS, ZERO = 64, 1_000_000
COMPONENTS = 16


@dataclass
class Whitening:
    """What was learned from ``n`` distinct vectors: their sums by dimension, and the components of their covariance."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Points less the mean; whole numbers are taken off first, so nothing is lost to rounding."""
        middle = np.rint(self.sums / max(self.n, 1)).astype(np.int64)
        return (points - middle) - (self.sums - self.n * middle) / max(self.n, 1)


def on_lattice(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """Adds ``point``, the vector as whole numbers: ``floor(64 * entry) + 1,000,000``.

    Rows whose vector is null, empty, or holds a null or non-finite entry are dropped.
    """
    entry = F.col(column).cast("array<double>")
    sound = F.forall(entry, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return (embeddings.filter(entry.isNotNull() & (F.size(entry) > 0) & F.coalesce(sound, F.lit(False)))
            .withColumn("point", F.transform(entry, lambda c: F.floor(c * STEPS).cast("long") + ZERO)))


def matrix_of(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit(points: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn the components of the distinct vectors in ``point``; repeated vectors count once, however many rows hold them.

    Each task sums the products of its centred vectors, and Spark adds up those sums, so only one matrix with the square of the
    dimensions reaches the caller.  Vectors that are not as long as most are left out.  An empty table has no components,
    nor has one whose vectors are all equal.
    """
    ship_package(points.sparkSession)
    distinct = stage(points.select("point").distinct(), "vectors")
    most = distinct.groupBy(F.size("point").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if most is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    width, n = most
    alike = distinct.filter(F.size("point") == width)
    sums = np.array([r["total"] for r in alike.select(F.posexplode("point")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()], np.int64)
    model = Whitening(n, sums, np.zeros(0), np.zeros((width, 0)), np.zeros(0), 0.0)
    upper = np.triu_indices(width)

    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            centred = model.centred(matrix_of(batch.column("point"), width))
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(upper[0])), "product": total[upper]})

    cells = alike.mapInArrow(products, "cell long, product double").groupBy("cell").agg(F.sum("product").alias("product")).collect()
    covariance = np.zeros((width, width))
    for cell, product in cells:
        i, j = upper[0][cell], upper[1][cell]
        covariance[i, j] = covariance[j, i] = product / n
    values, vectors = leading(covariance, components)
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0))
    return Whitening(n, sums, values, vectors, values / max(np.trace(covariance), np.finfo(float).tiny), error)


def whiten(points: DataFrame, model: Whitening, key: str = "vec_id") -> DataFrame:
    """``key``, ``deviation`` and ``whitened`` (a number for each component) for every row as long as the model's vectors.

    ``deviation`` is the exact sum over dimensions of the square of n * point - sum.
    """
    ship_package(points.sparkSession)
    width, scaled = len(model.sums), model.vectors / np.sqrt(model.values)

    def run(batches):
        for batch in batches:
            own = matrix_of(batch.column("point"), width)
            apart = model.n * own - model.sums
            white = model.centred(own) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array((apart * apart).sum(1)),
                 pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * white.shape[1], white.ravel())], [key, "deviation", "whitened"])

    kind = points.schema[key].dataType.simpleString()
    return (points.filter(F.size("point") == width).select(key, "point")
            .mapInArrow(run, f"`{key}` {kind}, deviation long, whitened array<double>"))


def whitened_embeddings_job(spark: SparkSession, base: str) -> DataFrame:
    """The sixteen strongest components of every embedding, a row for each."""
    points = on_lattice(read_table(spark, base, "embeddings").select("vec_id", "embedding"))
    model = fit(points)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (whiten(points, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(explained, F.col("at") + 1).alias("explained"), F.lit(model.identity_error).alias("identity_error")))
