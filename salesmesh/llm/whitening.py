"""Whitened principal components of embeddings.

Components become whole numbers, so sums over any number of rows are exact.  The
covariance of the different vectors is factored by a pivoted Cholesky
decomposition, and one-sided Jacobi rotations make the columns of the factor
orthogonal: their squared lengths are the eigenvalues, their directions the
components.  This keeps the small eigenvalues accurate, which whitening divides
by.  Spark sums the covariance; only its d * d entries reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmesh.llm.storage import stored
from salesmesh.session import ship_package

#: Embedding entries are counted in steps of 1 / SCALE, and shifted to be positive.
SCALE, SHIFT = 64, 1_000_000
#: Entries beyond this (after scaling) count as this much.
LARGEST = 1 << 40


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """A factor g with ``g @ g.T == v``, lower triangular up to the order of its rows.

    Rows are eliminated by falling remaining variance.  The factor has as many
    columns as ``v`` has rank within rounding.
    """
    rest = np.array(np.diag(v), dtype=float)
    least = len(v) * np.finfo(float).eps * rest.max(initial=0.0)
    g = np.zeros_like(v, dtype=float)
    done = np.zeros(len(v), dtype=bool)
    for k in range(len(v)):
        pivot = int(np.argmax(np.where(done, -np.inf, rest)))
        if not rest[pivot] > least:
            return g[:, :k]
        column = (v[:, pivot] - g[:, :k] @ g[pivot, :k]) / np.sqrt(rest[pivot])
        column[done] = 0.0
        column[pivot] = np.sqrt(rest[pivot])
        g[:, k] = column
        rest -= column**2
        done[pivot] = True
    return g


def orthogonal_columns(g: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate the columns of ``g`` against each other until all are orthogonal (one-sided Jacobi).

    Every sweep meets each pair of columns once, in turns of disjoint pairs.
    """
    g = g.copy()
    width = g.shape[1]
    seats = np.arange(width + width % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(seats) - 1):
            a, b = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            both = (a < width) & (b < width)  # an odd column sits out
            a, b = a[both], b[both]
            x, y = g[:, a], g[:, b]
            xx, yy, xy = (x * x).sum(axis=0), (y * y).sum(axis=0), (x * y).sum(axis=0)
            cosine = np.abs(xy) / np.sqrt(np.maximum(xx * yy, np.finfo(float).tiny))
            worst = max(worst, cosine.max(initial=0.0))
            turn = np.where(cosine > 1e-16, xy, 0.0)
            half = (yy - xx) / (2 * np.where(turn == 0, 1.0, turn))
            tangent = np.where(half < 0, -1.0, 1.0) / (np.abs(half) + np.hypot(1.0, half))
            tangent = np.where(turn == 0, 0.0, tangent)
            cos = 1 / np.hypot(1.0, tangent)
            g[:, a], g[:, b] = cos * (x - tangent * y), cos * (tangent * x + y)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst < 1e-15:
            break
    return g


def principal_components(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a covariance, falling, and its unit eigenvectors, one per row."""
    g = orthogonal_columns(pivoted_cholesky(v))
    lengths = np.sqrt((g * g).sum(axis=0))
    order = np.argsort(-lengths, kind="stable")
    return lengths[order] ** 2, (g[:, order] / lengths[order]).T


@dataclass
class Centre:
    """Count and exact sums of the fitted vectors."""

    n: int
    sums: list[int]

    def __post_init__(self):
        self.base = np.array([s // self.n for s in self.sums], dtype=np.int64)
        self.over = [s % self.n for s in self.sums]  # n * (mean - base)
        self.fraction = np.array([o / self.n for o in self.over])

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean."""
        return (x - self.base).astype(float) - self.fraction

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The sums of ``(n * x - sums) ** 2`` over each row; None where one exceeds 64 bits."""
        x = x - self.base
        widest = self.n * (int(np.abs(x).max(initial=0)) + 1)
        if widest**2 * x.shape[1] < 1 << 63:
            return ((self.n * x - np.array(self.over, dtype=np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((self.n * x.astype(object) - np.array(self.over, dtype=object)) ** 2).sum(axis=1)
        return [d if d < 1 << 63 else None for d in exact.tolist()]


def _rows(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def _sums(width: int):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * width
        for batch in batches:
            total = [a + b for a, b in zip(total, _rows(batch.column(0), width).sum(axis=0).tolist())]
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(width), pa.int32()), "total": list(map(str, total))})

    return sums


def second_moments(vectors: DataFrame, width: int, size: int, prepared: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``outer(y, y)`` over all vectors, y being the ``size`` numbers that ``prepared`` makes of one.

    Each task adds up its own vectors; Spark adds up the tasks' entries.
    """
    i, j = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = prepared(_rows(batch.column(0), width))
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "part"])

    parts = vectors.mapInArrow(products, "i int, j int, part double").groupBy("i", "j").agg(F.sum("part").alias("total"))
    moments = np.zeros((size, size))
    for row in parts.collect():
        moments[row["i"], row["j"]] = moments[row["j"], row["i"]] = row["total"]
    return moments


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Project every embedding on the leading principal components, scaled to unit variance.

    ``embeddings`` has vec_id and embedding; other columns are ignored.  An entry
    c counts as ``floor(64 * c) + 1000000``.  Mean and covariance are those of the
    different vectors, so copies do not weigh more.  Returns for every row and
    component (from 1, by falling eigenvalue): vec_id, component, n (the
    different vectors), deviation (the exact sum of ``(n * x - sum) ** 2``; NULL
    if it exceeds 64 bits), whitened, explained (the component's share of the
    variance) and identity_error (how far the covariance of the whitened vectors
    is from the identity, at most).

    Rows with a NULL or empty vector, or with NULL, NaN or infinite entries, are
    left out, and so are vectors of another length than most different vectors
    have.  Rows with a NULL or repeated vec_id stay.  There are no more components
    than directions in which the vectors differ: none, and so no rows, if all are
    equal.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(c * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))) + SHIFT)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.size("embedding") > 0).where(finite).select("vec_id", steps.alias("x"))

    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    widths = distinct.groupBy(F.size("x").alias("width")).count()
    most = widths.orderBy(F.desc("count"), F.desc("width")).first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if most is None:
        return spark.createDataFrame([], schema)
    width, n = most
    fitted = distinct.where(F.size("x") == width)
    totals = fitted.mapInArrow(_sums(width), "i int, total string").groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    centre = Centre(n, [int(r["total"]) for r in totals.orderBy("i").collect()])

    covariance = second_moments(fitted, width, width, centre.centred) / n
    values, directions = principal_components(covariance)
    values, directions = values[:components], directions[:components]
    count = len(values)
    if not count:
        return spark.createDataFrame([], schema)
    scaled = (directions / np.sqrt(values)[:, None]).T
    spread = second_moments(fitted, width, count, lambda x: centre.centred(x) @ scaled) / n
    error = float(np.abs(spread - np.eye(count)).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _rows(batch.column(1), width)
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(centre.deviations(x), pa.int64()).take(pa.array(each)),
                    pa.array((centre.centred(x) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(x))),
                ],
                ["vec_id", "component", "deviation", "whitened", "explained"],
            )

    projected = rows.where(F.size("x") == width).mapInArrow(project, "vec_id long, component int, deviation long, whitened double, explained double")
    return projected.select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their first sixteen whitened components."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"), components=16)
