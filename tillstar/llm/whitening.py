"""Whitening of embeddings: principal components scaled to unit deviation.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred vectors X,
a block of directions at a time. Each pass over the vectors forms u = Xv and Xᵀu where they
lie, and sends back only the sums. Every u is a combination Xw of the vectors, so w stands for
it, and the long columns u are never stored. All u and all v are kept orthogonal to the
earlier ones. The singular values and vectors of the small band matrix give the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import ensure_checkpoint_dir
from tillstar.sources.tables import read_table

#: Entries are rounded down to multiples of 1 / STEPS and moved by OFFSET.
STEPS, OFFSET = 64, 1_000_000
COMPONENTS = 16
#: Directions per pass over the vectors.
BLOCK = 16
#: Directions shorter than this share of the longest count as none.
LEAST_SHARE = 1e-7


def grid(vector: Column) -> Column:
    """A vector's entries as whole numbers; NULL if it is empty or has an entry that is NULL,
    not a number or infinite."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    fine = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return F.when(fine & (F.size(entries) > 0), F.transform(entries, lambda c: F.floor(c * STEPS) + OFFSET))


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    """The column x as a matrix."""
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


@dataclass
class Centre:
    """Number of vectors and exact sum of each dimension."""

    n: int
    sums: list[int]

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exact while it fits 64 bits: first less the whole part of the mean."""
        whole = np.array([s // self.n for s in self.sums])
        return (x - whole) * self.n - np.array([s % self.n for s in self.sums])

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x) / self.n


@dataclass
class Whitening:
    """Components as unit columns by falling variance, and what was measured with them."""

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def apply(self, vectors: DataFrame) -> DataFrame:
        """``vectors`` (vec_id and x) with deviation and the array ``whitened`` in place of x.

        deviation is the sum of (n * x - sums) squared, NULL where it passes 64 bits.
        """
        scale = self.components / np.sqrt(self.variances)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                scaled = self.centre.scaled(_vectors(batch))
                fits = (scaled.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
                white = scaled / self.centre.n @ scale
                yield pa.record_batch([
                    batch.column("vec_id"), pa.array((scaled ** 2).sum(axis=1), mask=~fits),
                    pa.array(list(white), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

        kind = vectors.schema["vec_id"].dataType.simpleString()
        return vectors.select("vec_id", "x").mapInArrow(
            project, f"vec_id {kind}, deviation long, whitened array<double>")


def _products(vectors: DataFrame, centre: Centre, w: np.ndarray) -> tuple[np.ndarray, float]:
    """Xᵀ(Xw) and the sum of all squares of X, for the centred vectors X."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(w.size + 1)
        for batch in batches:
            if batch.num_rows:
                x = centre.centred(_vectors(batch))
                total += np.append((x.T @ (x @ w)).ravel(), (x ** 2).sum())
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["at", "value"])

    sums = vectors.select("x").mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros(w.size + 1)
    for row in sums.collect():  # as many as w has entries
        total[row["at"]] = row["value"]
    return total[:-1].reshape(w.shape), float(total[-1])


def _orthonormal(r: np.ndarray, basis: np.ndarray, least: float) -> np.ndarray:
    """Unit columns that span what of ``r`` is orthogonal to ``basis`` and longer than ``least``."""
    for _ in range(2):  # once more removes what rounding left
        r = r - basis @ (basis.T @ r)
    columns, lengths, _ = np.linalg.svd(r, full_matrices=False)
    return columns[:, lengths > least]


def bidiagonalise(vectors: DataFrame, centre: Centre, components: int, block: int = BLOCK,
                  tolerance: float = 1e-13) -> tuple[np.ndarray, np.ndarray, float]:
    """The largest singular values of the centred vectors, their right singular vectors as
    columns, and the sum of all squares.

    Stops when the wanted ones are settled, or when the directions fill the space. A space
    that is exhausted early is left for new directions, so that equal values are all found.
    """
    size, random = len(centre.sums), np.random.default_rng(0)
    v, w, xu = np.zeros((size, 0)), np.zeros((size, 0)), np.zeros((size, 0))
    band = np.zeros((0, 0))
    new = _orthonormal(random.standard_normal((size, min(block, size))), v, 0)
    while True:
        xu_new, squares = _products(vectors, centre, new)
        w_new, shared = new, np.zeros((w.shape[1], new.shape[1]))
        for _ in range(2):
            overlap = w.T @ xu_new
            w_new, xu_new, shared = w_new - w @ overlap, xu_new - xu @ overlap, shared + overlap
        lengths, axes = np.linalg.eigh(w_new.T @ xu_new)  # of uᵀu
        kept = lengths > max(squares, 1e-300) * LEAST_SHARE ** 2
        root = np.sqrt(lengths[kept])
        w_new, xu_new = w_new @ axes[:, kept] / root, xu_new @ axes[:, kept] / root
        band = np.block([[band, shared], [np.zeros((len(root), v.shape[1])), root[:, None] * axes[:, kept].T]])
        v, w, xu = np.hstack([v, new]), np.hstack([w, w_new]), np.hstack([xu, xu_new])
        left, values, right = np.linalg.svd(band, full_matrices=False)
        count = min(components, int((values > np.sqrt(squares) * LEAST_SHARE).sum()))
        rest = xu_new - v @ (v.T @ xu_new)
        open_ends = np.linalg.norm(rest @ left[-len(root):, :count], axis=0) if len(root) else np.zeros(count)
        if v.shape[1] == size or count == components and (open_ends <= tolerance * values[0]).all():
            return values[:count], v @ right[:count].T, squares
        new = _orthonormal(rest, v, np.sqrt(squares) * LEAST_SHARE)
        more = min(block, size - v.shape[1]) - new.shape[1]
        if more > 0:
            new = np.hstack([new, _orthonormal(random.standard_normal((size, more)), np.hstack([v, new]), 0)])
        new = new[:, :size - v.shape[1]]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the distinct rows of ``vectors``, whose column x holds whole numbers;
    None without any. Directions in which the vectors don't vary are no components.

    The distinct rows are written to the checkpoint folder once, as every pass reads them.
    """
    spark = vectors.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/distinct-vectors-{uuid.uuid4().hex}"
    vectors.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    sums = distinct.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(
        F.count("x").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("total")).orderBy("at").collect()
    if not sums:
        return None
    centre = Centre(sums[0]["n"], [int(r["total"]) for r in sums])
    values, found, squares = bidiagonalise(distinct, centre, components)
    found = found * np.sign(found[np.abs(found).argmax(axis=0), np.arange(found.shape[1])])
    variances = values ** 2 / centre.n
    error = 0.0
    if len(values):
        scale = found / np.sqrt(variances)
        covariance = scale.T @ _products(distinct, centre, scale)[0] / centre.n
        error = float(np.abs(covariance - np.eye(len(values))).max())
    return Whitening(centre, found, variances, squares / centre.n, error)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable embedding on each component, with the figures of the fit.

    Rows with the same vector all stay, but count once in the fit. Vectors of a length other
    than the most common one (of equally common ones the largest) can't be compared and are left out.
    """
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", grid(F.col("embedding")).alias("x")).where("x IS NOT NULL")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    usable = rows.where(F.size("x") == (length["length"] if length else 0))
    model = fit_whitening(usable)
    if model is None or not len(model.variances):
        figures, out = (0, 0.0, 0.0), usable.where("false").select(
            "vec_id", F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
        shares = F.array(F.lit(0.0))
    else:
        figures, out = (model.centre.n, model.total_variance, model.identity_error), model.apply(usable)
        shares = F.array(*(F.lit(float(e / model.total_variance)) for e in model.variances))
    return out.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(figures[0]).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(figures[2]).alias("identity_error"))
