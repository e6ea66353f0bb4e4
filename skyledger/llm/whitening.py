"""Whiten vectors: turn and scale them so that components have variance 1 and don't correlate.

Covariances come from variances alone.  For two dimensions, the variance of
their sum exceeds the sum of their variances by twice their covariance.  So each
task adds up squares, of every dimension and of the sum of every two, and the
matrix is put together from these totals.  Components are whole numbers, measured from
a whole number near their mean before they are squared, so all totals are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

_BITS = 62  # whole numbers up to this size are summed by NumPy, larger ones by Python


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & good, F.lit(False))


def _levels(batch: pd.Series, scale: int, offset: int) -> np.ndarray:
    """Components as whole numbers floor(scale * c) + offset, one row per vector."""
    if not len(batch):
        return np.zeros((0, 1), np.int64)
    found = np.floor(np.stack(batch.to_list()).astype(np.float64) * scale)
    if np.abs(found).max() >= 2.0 ** 52:
        raise ValueError("a component is too large to be a whole number of exact size")
    return found.astype(np.int64) + offset


def _square_sums(levels: np.ndarray) -> list[int]:
    """Sum of each dimension, then sum of squares of each sum of dimensions i <= j; i = j gives the dimension itself."""
    top = int(np.abs(levels).max()) * 2
    if top * top * len(levels) >= 1 << _BITS:
        levels = levels.astype(object)
    out = levels.sum(0).tolist()
    for i in range(levels.shape[1]):
        pair = levels[:, i:] + levels[:, i:i + 1]
        pair[:, 0] = levels[:, i]
        out += (pair * pair).sum(0).tolist()
    return out


def _totals(vectors: DataFrame, scale: int, offset: int, centre: np.ndarray | None, width: int) -> list[int]:
    """Add up ``_square_sums``, or just the sums where there is no centre yet, over all tasks."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                levels = _levels(batch["vector"], scale, offset)
                own = levels.sum(0).tolist() if centre is None else _square_sums(levels - centre)
                total = own if total is None else [a + b for a, b in zip(total, own)]
        if total is not None:
            yield pd.DataFrame({"place": np.arange(len(total)), "total": [Decimal(x) for x in total]})

    found = (vectors.select("vector").mapInPandas(add, "place int, total decimal(38,0)")
             .groupBy("place").agg(F.sum("total").cast("decimal(38,0)").alias("total")).toPandas())  # bounded by the dimensions
    return [int(x) for x in found.sort_values("place")["total"]]


def covariance(n: int, sums: list[int], squares: list[int]) -> np.ndarray:
    """Covariance matrix from exact sums and from the sums of squares of dimensions and of their sums."""
    size = len(sums)
    spread = np.zeros((size, size), object)  # n squared times the variance of each sum of two dimensions
    at = iter(squares)
    for i in range(size):
        for j in range(i, size):
            spread[i, j] = n * next(at) - (sums[i] if i == j else sums[i] + sums[j]) ** 2
    out = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            twice = 2 * spread[i, i] if i == j else spread[i, j] - spread[i, i] - spread[j, j]
            out[i, j] = out[j, i] = twice / (2 * n * n)  # a quotient of whole numbers, rounded once
    return out


def whiten(rows: DataFrame, key: str, vector: str, components: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Rows key, component, n, deviation, whitened, explained, identity_error: the first principal components of each vector.

    Vectors that are null, empty or hold a null or non-finite component take no
    part; all others must have one length.  Components are whole numbers
    ``floor(scale * c) + offset``.  ``deviation`` is the exact sum of squares of
    ``n * x - sum``, ``explained`` a component's share of all variance, and
    ``identity_error`` the largest difference between the result's covariance and the
    identity.  Components without variance are left out, so equal vectors, or a
    single one, give no rows.  Repeated rows count and return each time.
    """
    vectors = rows.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    schema = f"{key} {rows.schema[key].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    shape = vectors.agg(F.count("*").alias("n"), F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("most")).first()
    n, width = shape["n"], shape["most"]
    if not n:
        return rows.sparkSession.createDataFrame([], schema)
    if shape["least"] != width:
        raise ValueError(f"vectors have {shape['least']} to {width} components; whitening needs one length")
    centre = np.array([round(x / n) for x in _totals(vectors, scale, offset, None, width)])
    totals = _totals(vectors, scale, offset, centre, width)
    sums = totals[:width]
    value, turn = np.linalg.eigh(covariance(n, sums, totals[width:]))
    value, turn = value[::-1], turn[:, ::-1]
    real = int((value > value[0] * width * np.finfo(float).eps * 8).sum()) if value[0] > 0 else 0
    if not (kept := min(components, real)):
        return rows.sparkSession.createDataFrame([], schema)
    turn, explained = turn[:, :kept] / np.sqrt(value[:kept]), (value / value.sum())[:kept]
    mean = np.array([x / n for x in sums])

    @F.pandas_udf("squares decimal(38,0), along decimal(38,0), whitened array<double>")
    def turned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            levels = _levels(batch, scale, offset) - centre
            exact = levels.astype(object) if int(np.abs(levels).max(initial=0)) ** 2 * width * n >= 1 << _BITS else levels
            yield pd.DataFrame({"squares": [Decimal(x) for x in (exact * exact).sum(1).tolist()],
                                "along": [Decimal(x) for x in (exact * np.array(sums, exact.dtype)).sum(1).tolist()],
                                "whitened": list((levels - mean) @ turn)})

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((kept + 1, kept))
        for batch in batches:
            if len(batch):
                found = (_levels(batch["vector"], scale, offset) - centre - mean) @ turn
                total += np.vstack((found.T @ found, found.sum(0)))
        yield pd.DataFrame({"place": np.arange(total.size), "total": total.ravel()})

    found = vectors.select("vector").mapInPandas(products, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    found = found.toPandas().sort_values("place")["total"].to_numpy().reshape(kept + 1, kept) / n
    error = float(np.abs(found[:kept] - np.outer(found[kept], found[kept]) - np.eye(kept)).max())
    # Sum over dimensions of (n * y - s)^2, for y measured from the centre.
    whole = lambda x: F.lit(str(x)).cast("decimal(38,0)")
    deviation = whole(n) * (whole(n) * F.col("t.squares") - whole(2) * F.col("t.along")) + whole(sum(s * s for s in sums))
    return (vectors.select("key", turned("vector").alias("t"))
            .select(F.col("key").alias(key), deviation.cast("decimal(38,0)").alias("deviation"), F.posexplode("t.whitened").alias("place", "whitened"))
            .select(key, (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(F.array(*map(F.lit, explained.tolist())), F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error")))
