"""Embedding whitening: uncorrelated components of unit variance.

The covariance comes from one distributed pass over the distinct vectors, centred in whole
numbers before anything is multiplied, so a mean far from zero costs no precision.  Its
eigenvectors are found by spectral divide and conquer.  The polar factor of the shifted
covariance, computed by the QR-based dynamically weighted Halley iteration (QDWH), is the sign
of the covariance around the shift.  Half of it and the identity projects onto the
eigenvectors above the shift.  That splits the space into two invariant parts, which are
split in the same way until they hold one eigenvalue each.  Only matrices of the size of one
vector's dimensions reach the driver; the components go back to all tasks, which whiten the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.vectors import floored, matrix, usable_vectors
from tabforge.sources.tables import read_table
from tabforge.workspace import discard, ship_package, written

COMPONENTS = 16
SCALE = 64
LARGEST = 1 << 40
EPS = float(np.finfo(np.float64).eps)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by QDWH."""
    size = len(a)
    x = a / max(np.abs(a).sum(0).max(), np.finfo(np.float64).tiny)
    low = EPS / 4  # below every singular value that differs from zero in double precision
    while abs(1 - low) > 4 * EPS:
        s = low * low
        d = np.cbrt(4 * (1 - s) / (s * s))
        a_ = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - s) / (s * np.sqrt(1 + d))) / 2
        b = (a_ - 1) ** 2 / 4
        c = a_ + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))[0]
        x = b / c * x + (a_ - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        x = (x + x.T) / 2
        low = min(low * (a_ + b * s) / (1 + c * s), 1.0)
    return x


def eigen(a: np.ndarray, noise: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    size = len(a)
    noise = 4 * len(a) * EPS * np.linalg.norm(a) if noise is None else noise
    diagonal = np.diag(a)
    if size < 2 or np.linalg.norm(a - np.diag(np.full(size, diagonal.mean()))) <= noise:
        return diagonal.copy(), np.eye(size)
    rng = np.random.default_rng(size)
    # The mean lies strictly between the outer eigenvalues; the median splits more evenly where it can.
    shifts = [np.median(diagonal), diagonal.mean(), *rng.uniform(diagonal.min(), diagonal.max(), 8), diagonal.mean()]
    best = None
    for shift in shifts:
        above = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(float(np.trace(above)))
        if not 0 < rank < size:
            continue
        basis = rng.standard_normal((size, rank))
        for _ in range(3):
            q = np.linalg.qr(above @ basis, mode="complete")[0]
            basis = q[:, :rank]
        left = np.linalg.norm(q[:, :rank].T @ a @ q[:, rank:])  # zero if the parts are invariant
        if best is None or left < best[0]:
            best = left, q, rank
        if left <= noise:
            break
    if best is None:
        return diagonal.copy(), np.eye(size)  # one eigenvalue, up to rounding
    _, q, rank = best
    halves = [(part, *eigen(part.T @ a @ part, noise)) for part in (q[:, :rank], q[:, rank:])]
    values = np.concatenate([v for _, v, _ in halves])
    vectors = np.concatenate([part @ v for part, _, v in halves], 1)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """Fitted components of whole-number vectors ``floor(scale * x)``.

    ``count`` distinct vectors add up to ``sums``.  ``components`` holds one unit eigenvector of
    the covariance per row, ``variances`` its eigenvalues and ``explained`` their shares of the
    whole variance.  ``identity_error`` is how far the covariance of the whitened
    distinct vectors is from the identity, in its worst entry.
    """

    count: int
    sums: np.ndarray
    scale: float
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, values: np.ndarray) -> np.ndarray:
        """``count * values - sums``, exactly: in Python's integers where 64 bits might not do for the squares."""
        gaps = np.abs(values - self.sums / max(self.count, 1)).max(initial=0) + 1
        wide = values.shape[1] * (self.count * float(gaps)) ** 2 >= 2.0**62 or self.count * float(np.abs(values).max(initial=0)) >= 2.0**62
        return self.count * values.astype(object) - self.sums.astype(object) if wide else self.count * values - self.sums

    def whitened(self, values: np.ndarray) -> np.ndarray:
        """One row of whitened components for each row of ``values``."""
        return (self.centred(values).astype(np.float64) / self.count) @ (self.components / np.sqrt(self.variances)[:, None]).T


def _integers(length: int, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = floored(matrix(batch["v"], length), scale, LARGEST)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in values], pa.binary())], ["x"])
    return run


def _total(distinct: DataFrame, length: int, measure, kind: str) -> list:
    """Entries of the array ``measure(vectors)``, added up over all batches of ``distinct``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = np.frombuffer(b"".join(batch["x"].to_pylist()), np.int64).reshape(-1, length)
                part = measure(values)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.reshape(-1)])], ["total"])

    rows = (distinct.mapInArrow(run, f"total array<{kind}>").select(F.posexplode("total").alias("at", "part"))
            .groupBy("at").agg(F.sum("part").alias("part")).orderBy("at").collect())
    return [r["part"] for r in rows]


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS, scale: float = SCALE) -> Whitening:
    """Fit components to the distinct vectors, each counted once however many copies there are.

    Vectors that are null, empty, of an unusual length or hold null or non-finite components
    are left out.  At most ``components`` are kept, those of the largest variance, and none whose variance is
    zero up to rounding: a table of equal vectors, or an empty one, has no components.
    """
    ship_package(vectors.sparkSession)
    usable, length = usable_vectors(vectors, vector_col, {})
    if not length:
        return Whitening(0, np.zeros(0, np.int64), scale, np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    distinct = written(usable.mapInArrow(_integers(length, scale), "x binary").distinct(), "whitening")
    count, *sums = _total(distinct, length, lambda x: np.r_[len(x), x.sum(0)], "long")
    fitted = Whitening(count, np.array(sums, np.int64), scale, np.zeros((0, length)), np.zeros(0), np.zeros(0), 0.0)

    def products(values: np.ndarray) -> np.ndarray:
        centred = fitted.centred(values).astype(np.float64) / fitted.count
        return centred.T @ centred

    covariance = np.array(_total(distinct, length, products, "double")).reshape(length, length) / count
    covariance = (covariance + covariance.T) / 2
    values, columns = eigen(covariance)
    kept = np.flatnonzero(values > 4 * length * EPS * max(np.abs(values).max(), 1))[:components]
    fitted.components, fitted.variances = columns[:, kept].T, values[kept]
    fitted.explained = values[kept] / max(np.trace(covariance), EPS)
    if len(kept):
        spread = np.array(_total(distinct, length, lambda x: (w := fitted.whitened(x)).T @ w, "double")) / count
        fitted.identity_error = float(np.abs(spread.reshape(len(kept), -1) - np.eye(len(kept))).max())
    discard(distinct)
    return fitted


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(<id_col>, whitened, deviation)`` for each vector that the components can be applied to.

    ``whitened`` has one number per component.  ``deviation`` is the exact squared distance from
    the mean, times the squared number of distinct vectors.  Vectors that ``fit_whitening`` leaves out
    have no row; repeated ids and null ids are rows like others.  Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    length = len(fitted.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = floored(matrix(batch["v"], length), fitted.scale, LARGEST)
            out = fitted.whitened(values)
            far = (fitted.centred(values) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * out.shape[1], pa.int32()), pa.array(out.reshape(-1))),
                 pa.array([Decimal(int(x)) for x in far], pa.decimal128(38, 0))], ["id", "whitened", "deviation"])

    usable, found = usable_vectors(vectors, vector_col, {"id": id_col})
    if found != length:
        raise ValueError(f"the components are for vectors of {length} components, not {found}")
    kind = usable.schema["id"].dataType.simpleString()
    return usable.mapInArrow(run, f"id {kind}, whitened array<double>, deviation decimal(38,0)").withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``embeddings`` table by whitened component, with how well the components fit.

    A constant added to every component of the vectors would change none of these columns.
    ``deviation`` is null where it exceeds a 64-bit integer.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    fitted = fit_whitening(vectors)
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    return (whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(fitted.identity_error).alias("identity_error")))
