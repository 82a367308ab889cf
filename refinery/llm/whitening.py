"""Whitening of embeddings by the leading eigenvectors of their covariance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.session import cut_lineage

_LARGEST = 2**31 - 1  # of a grid step; vectors with larger entries count as not finite


# --- The spectrum of a small symmetric matrix ---


def tridiagonal(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and subdiagonal of a matrix with the eigenvalues of ``v`` (Householder reflections)."""
    a = v.astype(float).copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        if size > 0:
            x /= size
            a[k + 1 :] -= 2 * np.outer(x, x @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ x, x)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def above(diagonal: np.ndarray, below: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the LDL' factors of the shifted matrix."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(below).max(initial=0.0)) ** 2 + np.finfo(float).tiny
    count, pivot = 0, 1.0
    for d, b in zip(diagonal - shift, np.r_[0.0, below]):
        pivot = d - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def leading(v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues that aren't zero to double precision, falling, and unit eigenvectors as columns.

    Counts of eigenvalues above a shift slice the spectrum until an interval
    holds the wanted one alone (or is as narrow as rounding); Rayleigh quotient
    iteration then converges within it. A quotient that leaves the interval, and so
    would carry another number, is dropped and the interval sliced further.
    Vectors of equal eigenvalues are kept at right angles.
    """
    size = len(v)
    scale = np.abs(v).sum(1).max(initial=0.0)  # no eigenvalue is larger
    if not scale > 0:
        return np.empty(0), np.empty((size, 0))
    diagonal, below = tridiagonal(v / scale)
    v = v / scale
    rounding = 4 * size * np.finfo(float).eps
    start = np.random.default_rng(0)
    values, vectors = [], np.empty((size, 0))
    for i in range(min(k, size)):
        low, high = -rounding, 1 + rounding
        narrow = 1 / 16
        while True:
            while high - low > rounding and not (high - low <= narrow and above(diagonal, below, low) == i + 1 and above(diagonal, below, high) == i):
                middle = (low + high) / 2
                if above(diagonal, below, middle) > i:
                    low = middle
                else:
                    high = middle
            error, value, x = _quotient_iteration(v, (low + high) / 2, vectors, start.standard_normal(size), rounding)
            if error <= rounding and low - rounding <= value <= high + rounding or high - low <= rounding:
                break
            narrow = (high - low) / 16
        if value <= rounding:
            break
        values.append(value)
        vectors = np.c_[vectors, x]
    return np.array(values) * scale, vectors


def _quotient_iteration(v: np.ndarray, shift: float, known: np.ndarray, x: np.ndarray, rounding: float) -> tuple[float, float, np.ndarray]:
    """What is left of the error, an eigenvalue near ``shift`` and its unit vector, at right angles to the ``known`` ones."""

    def unit(x: np.ndarray) -> np.ndarray:
        for _ in range(2):  # once more, for what rounding left
            x = x - known @ (known.T @ x)
        return x / np.linalg.norm(x)

    def step(shift: float, x: np.ndarray) -> np.ndarray:
        shifted = v - shift * np.eye(len(v))
        try:
            return unit(np.linalg.solve(shifted, x))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            return unit(np.linalg.solve(shifted + rounding * np.eye(len(v)), x))

    x = unit(x)
    for _ in range(3):  # with a fixed shift at first, which draws to the nearest eigenvalue
        x = step(shift, x)
    best = (np.inf, shift, x)
    for _ in range(12):
        value = float(x @ v @ x)
        error = np.linalg.norm(v @ x - value * x)
        if best[0] <= rounding and error >= best[0] / 2:
            break
        best = min(best, (error, value, x), key=lambda b: b[0])
        x = step(value, x)
    return best


# --- Covariance of a table of vectors ---


@dataclass
class Whitening:
    """What ``fit`` learned from ``n`` distinct vectors on the grid; ``axes`` has a column for each component."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float


def _steps(vector: np.ndarray | None, scale: int) -> np.ndarray | None:
    """A vector on the grid; None if an entry is missing, not finite or too large."""
    if vector is None:
        return None
    steps = np.floor(scale * np.asarray(vector, float))
    return steps.astype(np.int64) if (np.abs(steps) <= _LARGEST).all() else None


def _packed(steps: np.ndarray) -> bytes:
    """Equal vectors give equal bytes, mostly one for each entry."""
    most = np.abs(steps).max(initial=0)
    kind = "b" if most < 2**7 else "h" if most < 2**15 else "i"
    return kind.encode() + steps.astype(kind).tobytes()


def _unpacked(codes: pd.Series) -> Iterator[np.ndarray]:
    """The vectors as matrices, one for each number of dimensions."""
    vectors = [np.frombuffer(c, chr(c[0]), offset=1) for c in codes]
    for size in {len(x) for x in vectors}:
        yield np.stack([x for x in vectors if len(x) == size]).astype(np.int64)


def _scatter(listed: DataFrame, centre: np.ndarray, rest: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Sum over the vectors of the products of their coordinates on ``axes``, centred first."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((axes.shape[1],) * 2)
        for b in batches:
            for x in _unpacked(b["code"]):
                if x.shape[1] == len(centre):
                    y = (x - centre - rest) @ axes
                    total += y.T @ y
        yield pd.DataFrame({"line": range(len(total)), "products": list(total)})

    def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": [key[0]], "products": [np.sum(np.stack(list(parts["products"])), 0)]})

    kind = "line int, products array<double>"
    lines = listed.mapInPandas(products, kind).groupBy("line").applyInPandas(add, kind).toPandas().sort_values("line")
    return np.stack(list(lines["products"]))


def fit(vectors: DataFrame, components: int = 16, scale: int = 64, column: str = "embedding") -> Whitening | None:
    """Learns from the distinct vectors on a grid of ``1 / scale``; None if no vector can be used.

    All have the number of dimensions that most distinct vectors have. Only sums
    for each dimension and pair of dimensions reach Spark's driver.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            steps = [_steps(v, scale) for v in b["vector"]]
            yield pd.DataFrame({"code": [_packed(s) for s in steps if s is not None and len(s)]})

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for b in batches:
            for x in _unpacked(b["code"]):
                n, sums = found.get(x.shape[1], (0, 0))
                found[x.shape[1]] = n + len(x), sums + x.sum(0)
        yield pd.DataFrame([(d, i, n, s) for d, (n, sums) in found.items() for i, s in enumerate(sums)], columns=["size", "at", "n", "total"])

    listed = vectors.select(F.col(column).alias("vector")).mapInPandas(pack, "code binary").distinct().transform(cut_lineage)
    sums = listed.mapInPandas(total, "size int, at int, n long, total long").groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    widest = sums.where("at = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if widest is None:
        return None
    n, size = widest["n"], widest["size"]
    totals = [r["total"] for r in sums.where(F.col("size") == size).orderBy("at").collect()]
    centre = np.array([t // n for t in totals])  # whole steps first, so that what is left keeps all its digits
    rest = np.array([t % n / n for t in totals])
    covariance = _scatter(listed, centre, rest, np.eye(size)) / n
    values, directions = leading(covariance, components)
    axes = directions / np.sqrt(values)
    error = np.abs(_scatter(listed, centre, rest, axes) / n - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(n, totals, axes, values / np.trace(covariance), float(error))


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each vector and leading component.

    ``whitened`` are coordinates with unit variance and no correlation over the
    ``n`` distinct vectors; ``deviation`` is the squared distance from their mean, times n
    squared, in whole grid steps, or NULL past 64 bits; ``identity_error``
    tells how far the covariance of the result is from the identity. Vectors
    that are NULL, hold NULL or non-finite entries or have another length than
    most are left out; repeated rows count once in the fit and each get their
    rows. An empty table, or one whose vectors are all equal, gives no rows.
    """
    model = fit(vectors, components, scale, column)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if model is None or not model.axes.shape[1]:
            return
        sums, k = np.array(model.sums), model.axes.shape[1]
        centre, rest = sums // model.n, sums % model.n / model.n
        for b in batches:
            steps = [_steps(v, scale) for v in b["vector"]]
            use = [i for i, s in enumerate(steps) if s is not None and len(s) == len(sums)]
            if not use:
                continue
            x = np.stack([steps[i] for i in use])
            off = x.astype(object) * model.n - sums if model.n * float(np.abs(x - centre).max() + 1) > 2**31 / len(sums) else x * model.n - sums
            far = (off**2).sum(1)
            yield pd.DataFrame({
                "vec_id": b["vec_id"].iloc[use].repeat(k), "component": np.tile(np.arange(1, k + 1), len(use)), "n": model.n,
                "deviation": pd.array([int(f) if f < 2**63 else None for f in far], "Int64").repeat(k),
                "whitened": ((x - centre - rest) @ model.axes).ravel(), "explained": np.tile(model.explained, len(use)), "identity_error": model.identity_error})

    return vectors.select(F.col(key).alias("vec_id"), F.col(column).alias("vector")).mapInPandas(
        project, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitening_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
