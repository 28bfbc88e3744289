"""Whiten embeddings: their principal directions, scaled to unit variance.

The covariance matrix is never formed. Each pass multiplies it with a few directions at once,
as a sum over all vectors. A Chebyshev polynomial of such passes damps all directions but the
strongest; those are then made orthogonal and rotated to eigenvectors, until the remaining
error of each is certified to be at rounding level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlab.llm.common import packed, unpacked, written

#: Directions that are followed beside the wanted ones; they make the wanted ones converge faster.
GUARDS = 16
#: Passes over the data between two rotations.
DEGREE = 8
MAX_ROUNDS = 60
#: Certified error of an eigenvector's product with the covariance, as a part of the largest eigenvalue.
TOLERANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What a fit has found: ``directions`` has a unit eigenvector in each column."""

    n: int
    sums: np.ndarray
    variance: float
    directions: np.ndarray
    eigenvalues: np.ndarray
    identity_error: float | None

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    @property
    def weights(self) -> np.ndarray:
        return self.directions / np.sqrt(self.eigenvalues)


def matrix(vectors: pa.Array) -> np.ndarray:
    """A column of vectors of equal size as one matrix of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def summed(fit: DataFrame, size: int, columns: int, part) -> np.ndarray:
    """The sum over all vectors of ``part(matrix)``, which makes a ``size`` by ``columns`` matrix of some of them."""
    names = [f"c{j}" for j in range(columns)]

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, columns))
        for batch in batches:
            if batch.num_rows:
                total += part(matrix(batch["x"]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), *map(pa.array, np.ascontiguousarray(total.T))], ["i", *names])

    rows = fit.mapInArrow(tasks, ", ".join(["i long", *(f"{c} double" for c in names)]))
    out = np.zeros((size, columns))
    for row in rows.groupBy("i").agg(*[F.sum(c).alias(c) for c in names]).collect():
        out[row["i"]] = row[1:]
    return out


def strongest(multiply, size: int, wanted: int, guards: int = GUARDS, degree: int = DEGREE) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance matrix and their eigenvectors.

    ``multiply(Q)`` gives the matrix times Q. With a block as large as the matrix, the first rotation is exact.
    """
    block = min(size, wanted + guards)
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((size, block)))[0] if block < size else np.eye(size)
    for _ in range(MAX_ROUNDS):
        product = multiply(q)
        inner = q.T @ product
        values, rotation = np.linalg.eigh((inner + inner.T) / 2)
        values, rotation = values[::-1], rotation[:, ::-1]
        q, product = q @ rotation, product @ rotation
        errors = np.linalg.norm(product - q * values, axis=0)[:wanted]
        if block == size or errors.max() <= TOLERANCE * max(values[0], 0):
            return values[:wanted], q[:, :wanted]
        # Eigenvalues from 0 to the smallest one followed are damped; the scaling keeps the largest at 1.
        middle = max(values[-1], values[0] * 1e-6) / 2
        first = scale = middle / (values[0] - middle)
        before, now = q, (product - middle * q) * (scale / middle)
        for _ in range(degree - 1):
            following = 1 / (2 / first - scale)
            before, now = now, (multiply(now) - middle * now) * (2 * following / middle) - scale * following * before
            scale = following
        q = np.linalg.qr(now)[0]
    raise ArithmeticError(f"eigenvectors are not certified after {MAX_ROUNDS} rounds; the largest error is {errors.max():g}")


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite."""
    value = lambda v: v.cast("double")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(value(v)) & (F.abs(value(v)) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening:
    """Fit on each different vector once. All vectors have the same size and finite entries."""
    fit = written(vectors.select(F.col(column).alias("x")).distinct(), "whitening-fit")
    first = fit.first()
    if first is None:
        return Whitening(0, np.zeros(0), 0.0, np.zeros((0, 0)), np.zeros(0), None)
    size, n = len(first["x"]), fit.count()
    sums = summed(fit, size, 1, lambda x: x.sum(axis=0)[:, None])[:, 0]
    mean = sums / n
    variance = float(summed(fit, size, 1, lambda x: ((x - mean) ** 2).sum(axis=0)[:, None]).sum() / n)
    if not variance:
        return Whitening(n, sums, variance, np.zeros((size, 0)), np.zeros(0), None)

    def multiply(q: np.ndarray) -> np.ndarray:
        return summed(fit, size, q.shape[1], lambda x: (x - mean).T @ ((x - mean) @ q)) / n

    values, directions = strongest(multiply, size, min(components, size))
    # Directions in which the vectors do not vary cannot be scaled to unit variance.
    real = values > size * np.finfo(float).eps * values[0]
    model = Whitening(n, sums, variance, directions[:, real], values[real], None)
    weights, k = model.weights, int(real.sum())
    moments = summed(fit, k + 1, k, lambda x: (z := (x - mean) @ weights, np.vstack([z.T @ z, z.sum(axis=0)]))[1]) / n
    covariance = moments[:k] - np.outer(moments[k], moments[k])
    return Whitening(n, sums, variance, model.directions, model.eigenvalues, float(np.abs(covariance - np.eye(k)).max()))


def whiten(embeddings: DataFrame, column: str = "embedding", components: int = 4) -> tuple[DataFrame, Whitening]:
    """Rows with ``whitened``, up to ``components`` values of unit variance, and the fit behind them.

    The fit counts equal vectors once. Rows whose vector is null, empty or holds null or non-finite entries
    are dropped, as are those of another size than most (of equally frequent sizes, the largest counts).
    Directions without variance are left out, so a single or constant vector has no values. An input column
    named ``whitened`` is replaced. An empty table stays empty.
    """
    rows = embeddings.select(packed(embeddings, "row"), F.col(column).alias("x")).filter(usable(F.col("x")))
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.filter(F.size("x") == (sizes["size"] if sizes else 0))
    model = fit_whitening(rows, "x", components)
    mean, weights = model.mean, model.weights

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def projected(vectors: pa.Array) -> pa.Array:
        values = (matrix(vectors) - mean) @ weights if len(vectors) else np.zeros((0, weights.shape[1]))
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * weights.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))

    return rows.select(*unpacked(embeddings, ["whitened"], "row"), projected("x").alias("whitened")), model


def whiten_embeddings(spark, folder: str) -> DataFrame:
    """The four strongest whitened components of every stored embedding, on a grid of 1/256."""
    stored = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").filter(usable(F.col("embedding")))
    grid = stored.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 256)).alias("x"))
    rows, model = whiten(grid, "x")
    exact = lambda total: F.lit(int(total)).cast("decimal(38,0)")
    # Entries too large for exact sums make the deviation null.
    inner = lambda a, b: F.aggregate(F.zip_with(a, b, F.try_multiply), F.lit(0).cast("long"), F.try_add).cast("decimal(38,0)")
    sums = F.array(*[F.lit(str(int(s))).try_cast("long") for s in model.sums]).cast("array<long>")
    n = model.n
    deviation = exact(n * n) * inner("x", "x") - exact(2 * n) * inner(F.col("x"), sums) + exact(sum(int(s) ** 2 for s in model.sums))
    share = F.array(*[F.lit(float(e / model.variance)) for e in model.eigenvalues]).cast("array<double>")
    return rows.withColumn("deviation", deviation.try_cast("long")).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(share, "at").alias("explained"),
        F.lit(model.identity_error).cast("double").alias("identity_error"),
    )
