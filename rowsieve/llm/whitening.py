"""Whitening of embeddings: components that are uncorrelated and have unit variance.

Vectors are rounded to integers, so all sums are exact and don't depend on how
Spark deals the rows. Products of two dimensions are summed in slices of bits:
the numbers of a block of rows are shifted to start at zero, each bit of a
dimension is packed over the rows into words, and the ones that two such rows of
bits have in common are counted and weighted by their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components of a vector become whole numbers of 1/64, with zero at a million.
SCALE, ZERO = 64, 1_000_000
BLOCK_ROWS = 1 << 16
SUM_SCHEMA = "a int, b int, n long, total decimal(38,0)"
COVARIANCE_SCHEMA = "a int, b int, n long, total double"


@dataclass(frozen=True)
class Whitening:
    """n: vectors learned from; sums: of each dimension; directions: one row for each
    component, divided by its spread; explained: its share of all variance."""

    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exactly: 64-bit where that fits, else Python integers."""
        low = np.array([s // self.n for s in self.sums], dtype=object)
        rest = np.array([s % self.n for s in self.sums], dtype=object)
        most = max((int(np.abs(x.astype(object) - low).max()) + 1) * self.n, 1) if len(x) else 1
        kind = np.int64 if most**2 * max(1, len(low)) < 2**63 else object
        return (x.astype(kind) - low.astype(kind)) * self.n - rest.astype(kind)

    def __call__(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(np.float64) @ self.directions.T


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of all rows whose vector is whole: no null, NaN or infinite entry,
    and the length that most such vectors have (the greater one if two are as common)."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where((F.size("vector") > 0) & F.forall("vector", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == (common["size"] if common else 0))


def whole_numbers(column: pa.Array) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers; out of range ones take the nearest."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(SCALE * flat), -(2.0**62), 2.0**62).astype(np.int64).reshape(len(column), -1) + ZERO


def products(x: np.ndarray) -> np.ndarray:
    """Exact sums of the products of every two columns of ``x``, as Python integers."""
    rows, dims = x.shape
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    planes = max(1, int(shifted.max()).bit_length())
    bits = np.zeros((dims, planes, -(-rows // 64) * 8), dtype=np.uint8)
    for p in range(planes):
        packed = np.packbits((shifted >> np.uint64(p) & np.uint64(1)).astype(np.uint8), axis=0)
        bits[:, p, : len(packed)] = packed.T
    words = bits.reshape(dims * planes, -1).view(np.uint64)
    ones = np.zeros((len(words), len(words)), dtype=np.int64)
    for i, row in enumerate(words):
        ones[i, i:] = ones[i:, i] = np.bitwise_count(words[i:] & row).sum(axis=1, dtype=np.int64)
    ones = ones.reshape(dims, planes, dims, planes)
    kind = np.int64 if 2 * planes + rows.bit_length() < 63 else object
    total = np.zeros((dims, dims), dtype=kind)
    for p in range(planes):
        for q in range(planes):
            total += ones[:, p, :, q].astype(kind) * (1 << p + q)
    # (u + low_a)(v + low_b), summed over the rows
    low = low.astype(object)
    sums = shifted.sum(axis=0, dtype=np.uint64).astype(object) if planes + rows.bit_length() < 64 else shifted.astype(object).sum(axis=0)
    return total.astype(object) + np.outer(sums, low) + np.outer(low, sums) + rows * np.outer(low, low)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's sums: of products for a <= b, and of each dimension b beside a = -1."""
    n, plain, crossed, waiting = 0, 0, 0, []

    def add() -> None:
        nonlocal n, plain, crossed, waiting
        x = np.concatenate(waiting)
        n, waiting = n + len(x), []
        plain = plain + x.astype(object).sum(axis=0)
        crossed = crossed + products(x)

    for batch in batches:
        if batch.num_rows:
            waiting.append(whole_numbers(batch["vector"]))
        if sum(map(len, waiting)) >= BLOCK_ROWS:
            add()
    if waiting:
        add()
    if n:
        a, b = np.triu_indices(len(plain))
        values = [Decimal(int(v)) for v in (*plain, *crossed[a, b])]
        a, b = np.concatenate([np.full(len(plain), -1), a]), np.concatenate([np.arange(len(plain)), b])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array([n] * len(a), pa.int64()), pa.array(values, pa.decimal128(38, 0))], ["a", "b", "n", "total"])


def learn_whitening(vectors: DataFrame, most: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> Whitening | None:
    """Learn up to ``most`` components, those with the greatest variance first.

    Rows without a whole vector (see ``usable``) don't count, repeated ones do. The
    driver gets one number for each two dimensions, whatever the number of rows.
    Directions without variance are no components. None if no vector is usable.
    """
    found = usable(vectors, id_col, vector_col).select("vector").mapInArrow(_sums, SUM_SCHEMA).groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    if not found:
        return None
    n, dims = found[0]["n"], 1 + max(r["b"] for r in found)
    sums, crossed = [0] * dims, {}
    for r in found:
        if r["a"] < 0:
            sums[r["b"]] = int(r["total"])
        else:
            crossed[r["a"], r["b"]] = int(r["total"])
    covariance = np.zeros((dims, dims))
    for (a, b), total in crossed.items():
        covariance[a, b] = covariance[b, a] = (n * total - sums[a] * sums[b]) / (n * n)  # centred before it is rounded
    values, directions = np.linalg.eigh(covariance)
    real = [i for i in reversed(range(dims)) if values[i] > values[-1] * dims * np.finfo(float).eps][:most]
    return Whitening(n, tuple(sums), directions[:, real].T / np.sqrt(values[real])[:, None], values[real] / max(np.trace(covariance), np.finfo(float).tiny))


def whiten(vectors: DataFrame, by: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, deviation, whitened) of every row with a whole vector: the components, and
    the exact squared length of ``n * x - sums`` (null beyond 38 digits)."""
    rows = usable(vectors, id_col, vector_col)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and by:
                centred = by.centred(whole_numbers(batch["vector"]))
                squares = [Decimal(v) if v < 10**38 else None for v in (centred**2).sum(axis=1).tolist()]
                out = by(centred)
                ends = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
                whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(out).ravel()))
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(squares, pa.decimal128(38, 0)), whitened], ["id", "deviation", "whitened"])

    found = rows.mapInArrow(apply, f"id {rows.schema['id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")
    return found.withColumnRenamed("id", id_col)


def identity_error(whitened: DataFrame) -> float:
    """The largest absolute entry of the covariance of ``whitened`` minus the identity; 0 without rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0.0
        for batch in batches:
            if batch.num_rows:
                x = batch["whitened"].flatten().to_numpy().reshape(batch.num_rows, -1)
                x = np.hstack([x, np.ones((len(x), 1))])  # the last column sums the others
                n, total = n + len(x), total + x.T @ x
        if n:
            a, b = (x.ravel() for x in np.indices(total.shape))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array([n] * len(a), pa.int64()), pa.array(total.ravel())], ["a", "b", "n", "total"])

    found = whitened.select("whitened").mapInArrow(sums, COVARIANCE_SCHEMA).groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    if len(found) < 2:
        return 0.0
    size = 1 + max(r["a"] for r in found)
    total = np.zeros((size, size))
    for r in found:
        total[r["a"], r["b"]] = r["total"] / r["n"]
    means = total[:-1, -1]
    return float(np.abs(total[:-1, :-1] - np.outer(means, means) - np.eye(size - 1)).max())
