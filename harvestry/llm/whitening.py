"""Whitened embeddings: principal components with unit variance, fitted on the distinct vectors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.llm.common import read, saved
from harvestry.session import ship_package

STEPS = 256       # entries are rounded down to so many steps a unit, which makes close vectors equal
COMPONENTS = 4
FLAT = 1e-12      # components with less than this share of the variance have no direction of their own

EXACT = pa.decimal128(38, 0)
RESULT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
          "identity_error double")


def grid_vectors(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """`vec_id` and `x`, the vector's entries in whole steps; vectors that are null or hold null or non-finite entries go."""
    number = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(number, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.filter(finite).select("vec_id", F.transform(number, lambda c: F.floor(c * steps)).alias("x"))


def _matrix(x: pa.Array, dims: int) -> np.ndarray:
    return x.flatten().to_numpy().reshape(-1, dims)


def _wide(x: np.ndarray, bound: int) -> np.ndarray:
    """`x` as it is if results up to `bound` fit its 64-bit numbers, else as numbers of any size."""
    return x if bound < 1 << 63 else x.astype(object)


def _largest(x: np.ndarray) -> int:
    return max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0))))


def _sums(fit: DataFrame, dims: int) -> tuple[int, list[int]]:
    """Total weight and the weighted sum of each dimension, exact at any size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, w = _matrix(b["x"], dims), b["weight"].to_numpy()
            x = _wide(x, _largest(x) * int(w.sum()))
            total = [int(t) for t in (x * w[:, None]).sum(0)] + [int(w.sum())]
            yield pa.RecordBatch.from_arrays([pa.array(range(dims + 1), pa.int32()), pa.array(total, EXACT)], ["at", "total"])

    rows = fit.select("x", "weight").mapInArrow(run, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    total = {r["at"]: int(r["total"]) for r in rows.collect()}
    return total[dims], [total[k] for k in range(dims)]


def _covariance(fit: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Weighted covariance, centred before multiplying. Each task adds up one matrix; its rows are then added across tasks."""
    dims = len(mean)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for b in batches:
            x = _matrix(b["x"], dims) - mean
            total += (x * b["weight"].to_numpy()[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array([r.tobytes() for r in total])], ["at", "total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for at, row in zip(b["at"].to_pylist(), b["total"]):
                total[at] = total.get(at, 0) + np.frombuffer(row.as_py())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([r.tobytes() for r in total.values()], pa.binary())], ["at", "total"])

    schema = "at int, total binary"
    rows = fit.select("x", "weight").mapInArrow(multiply, schema).repartition("at").mapInArrow(add, schema).collect()
    return np.array([np.frombuffer(r["total"]) for r in sorted(rows, key=lambda r: r["at"])]) / n


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns, whose largest entries are positive."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
    some = values > FLAT * np.trace(covariance)
    values, vectors = values[some], vectors[:, some]
    top = np.abs(vectors).argmax(0)
    return values, vectors * np.sign(vectors[top, np.arange(len(top))])


def _projected(fit: DataFrame, n: int, sums: list[int], axes: np.ndarray) -> DataFrame:
    """Every distinct vector's `deviation` from the mean and its coordinates on `axes`."""
    dims, mean = len(sums), np.array([s / n for s in sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _matrix(b["x"], dims)
            far = n * _largest(x) + max(map(abs, sums))
            gaps = _wide(x, dims * far * far) * n - np.array(sums, object if dims * far * far >= 1 << 63 else np.int64)
            y = (x - mean) @ axes
            yield pa.RecordBatch.from_arrays(
                [b["copy"], b["weight"], pa.array([int(g) for g in (gaps * gaps).sum(1)], EXACT), pa.array(y.tolist(), pa.list_(pa.float64()))],
                ["copy", "weight", "deviation", "whitened"])

    return fit.select("copy", "weight", "x").mapInArrow(
        run, "copy string, weight long, deviation decimal(38,0), whitened array<double>")


def _identity_error(rows: DataFrame, n: int, count: int) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity."""
    total = rows.agg(*[F.sum(F.col("x")[k] * F.col("weight")) for k in range(count)]).first()
    return float(np.abs(_covariance(rows, np.array(total) / n, n) - np.eye(count)).max())


def _fitted(fit: DataFrame, dims: int, count: int) -> DataFrame:
    """Distinct vectors of one length with everything that the fit says about them."""
    n, sums = _sums(fit, dims)
    covariance = _covariance(fit, np.array([s / n for s in sums]), n)
    values, axes = principal_components(covariance, count)
    rows = saved(_projected(fit, n, sums, axes / np.sqrt(values)))
    error = _identity_error(rows.select(F.col("whitened").alias("x"), "weight"), n, len(values)) if len(values) else 0.0
    explained = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)]) if len(values) else F.array().cast("array<double>")
    return rows.select("copy", F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
                       F.lit(error).alias("identity_error"))


def whitened(vectors: DataFrame, steps: int = STEPS, count: int = COMPONENTS, weigh_copies: bool = False) -> DataFrame:
    """Coordinates of every vector on the leading principal components, scaled to unit variance.

    vectors: `vec_id`, `embedding` (array of numbers); other columns are ignored. Entries are rounded down to `steps` a
    unit. Equal vectors are grouped; each distinct one counts once in the fit, or with `weigh_copies` as often as it
    occurs. It is projected once, and the result is joined back to its copies.

    Returns per vector and component (from 1, by falling variance): `n`, the weight of the fit; `deviation`, the sum over
    dimensions of (n x - sum of all x)^2, exact; `whitened`; `explained`, the component's share of the variance;
    `identity_error`, how far the covariance of all whitened vectors is from the identity. Vectors that are null or hold
    null or non-finite entries give no rows, nor do components without variance, so that a table of equal vectors gives
    none. Vectors of different lengths are fitted apart. Repeated rows each return their rows; an empty table gives an
    empty result.
    """
    ship_package(vectors.sparkSession)
    rows = grid_vectors(vectors, steps)
    copy = F.md5(F.col("x").cast("string")).alias("copy")
    weight = F.count("*") if weigh_copies else F.lit(1).cast("long")
    fit = saved(rows.groupBy("x").agg(weight.alias("weight")).select("x", "weight", copy))
    lengths = [r[0] for r in fit.select(F.size("x")).distinct().collect()]
    parts = [_fitted(fit.filter(F.size("x") == dims), dims, count) for dims in sorted(lengths) if dims]
    if not parts:
        return vectors.sparkSession.createDataFrame([], RESULT)
    joined = rows.select("vec_id", copy).join(reduce(DataFrame.union, parts), "copy")
    return joined.select("vec_id", "n", "deviation", "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.col("explained")[F.col("at")].alias("explained"),
        "identity_error")


def whitening_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four whitened components of every embedding."""
    return whitened(read(spark, base_dir, "embeddings", "vec_id", "embedding")).withColumn("deviation", F.col("deviation").cast("long"))
