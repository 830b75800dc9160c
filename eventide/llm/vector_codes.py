"""Vectors as short codes: product quantisation in exact whole numbers.

Every vector is cut into equal parts, and each part becomes the index of the
nearest entry of a small codebook. The nearest entry is found without comparing
all of them: per dimension the entries are sorted, and a mask for each place in
that order tells which entries lie before it. Two masks give the entries within a
range of coordinates; the ranges of all dimensions, ANDed, leave few candidates.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of up to 64 ``entries`` to each of ``points``, and the squared
    distance; the lower index wins ties. Both hold whole numbers, a row each."""
    n, dims = points.shape
    order = np.argsort(entries, axis=0, kind="stable")
    along = np.take_along_axis(entries, order, axis=0)
    before = np.zeros((len(entries) + 1, dims), np.uint64)
    before[1:] = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
    # The entry after the point in the widest dimension lies near; none farther matters.
    near = np.zeros(n, np.int64)
    if dims:
        wide = int(np.argmax(along[-1] - along[0]))
        near = order[np.minimum(np.searchsorted(along[:, wide], points[:, wide]), len(entries) - 1), wide]
    radius = np.sqrt(((points - entries[near]) ** 2).sum(axis=1)).astype(np.int64) + 1
    candidates = np.full(n, (1 << len(entries)) - 1, np.uint64)
    for d in range(dims):
        low = np.searchsorted(along[:, d], points[:, d] - radius, "left")
        high = np.searchsorted(along[:, d], points[:, d] + radius, "right")
        candidates &= before[high, d] ^ before[low, d]
    index, least = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max)
    for i, entry in enumerate(entries):
        rows = np.flatnonzero(candidates >> np.uint64(i) & np.uint64(1))
        distance = ((points[rows] - entry) ** 2).sum(axis=1)
        closer = distance < least[rows]
        index[rows[closer]], least[rows[closer]] = i, distance[closer]
    return index, least


def _whole(vectors: pa.ListArray, width: int) -> np.ndarray:
    """``floor(SCALE * x)`` as an array of ``width`` columns. Shorter vectors end in
    zeros; values whose distances would not fit 64 bits are held at the limit."""
    limit = isqrt(2**61 // max(width, 1))
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    out[np.arange(width) < lengths[:, None]] = np.clip(values, -limit, limit).astype(np.int64)
    return out


def _assigned(points: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every part: two arrays of (rows, parts)."""
    dims = books.shape[2]
    found = [nearest(points[:, p * dims : (p + 1) * dims], book) for p, book in enumerate(books)]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _list_column(batch: pa.RecordBatch) -> pa.ListArray:
    column = batch.column("embedding")
    return column if isinstance(column, pa.ListArray) else column.cast(pa.list_(column.type.value_type))


def _sums(kept: DataFrame, books: np.ndarray) -> np.ndarray:
    """Per part, entry and dimension the sum and the number of the parts nearest to it."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, dims = books.shape
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            points = _whole(_list_column(batch), parts * dims)
            index, _ = _assigned(points, books)
            for p in range(parts):
                np.add.at(sums[p], index[:, p], points[:, p * dims : (p + 1) * dims])
                counts[p] += np.bincount(index[:, p], minlength=entries)[:, None]
        yield pa.RecordBatch.from_pydict({"cell": np.arange(books.size), "total": sums.ravel(), "n": counts.ravel()})

    cells = kept.select("embedding").mapInArrow(add, "cell long, total long, n long").groupBy("cell").agg(F.sum("total"), F.sum("n"))
    out = np.zeros((books.size, 2), np.int64)
    for cell, total, n in cells.collect():
        out[cell] = total, n
    return out.reshape(*books.shape, 2)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is there and holds finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite)


def learned_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray | None:
    """Codebooks as an array of (parts, entries, dimensions), learned from all ``vectors``
    (``vec_id``, ``embedding``); none if there is no vector.

    They start as the vectors of the smallest ids and move to the mean of their parts
    in each round, rounded down. Only the codebooks pass through the driver. Fewer
    vectors than ``entries`` make smaller codebooks; of vectors that share an id, the
    smallest starts one; a missing id counts as the greatest. Vectors are filled up with zeros to a common length that
    ``parts`` divides.
    """
    kept = whole_vectors(vectors)
    longest = kept.agg(F.max(F.size("embedding"))).first()[0]
    if longest is None:
        return None
    dims = -(-longest // parts)
    named = kept.select(F.coalesce("vec_id", F.lit(2**63 - 1)).alias("id"), "embedding")
    ids = [r[0] for r in named.select("id").distinct().orderBy("id").limit(entries).collect()]
    first = named.where(F.col("id").isin(ids)).groupBy("id").agg(F.min("embedding").alias("embedding")).orderBy("id").collect()
    points = _whole(pa.array([r[1] for r in first], pa.list_(pa.float64())), parts * dims)
    books = points.reshape(len(first), parts, dims).transpose(1, 0, 2)
    for _ in range(rounds):
        total, n = np.moveaxis(_sums(kept, books), -1, 0)
        books = np.where(n > 0, total // np.maximum(n, 1), books)
    return books


def coded(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Adds ``code``, two hex digits for the entry of each part, and ``error``, the squared
    distance of the vector from what the code stands for."""
    columns = [c for c in vectors.columns if c not in ("embedding", "code", "error")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, distance = _assigned(_whole(_list_column(batch), books.shape[0] * books.shape[2]), books)
            codes = [bytes(row).hex() for row in index.astype(np.uint8)]
            arrays = [*(batch.column(c) for c in columns), pa.array(codes, pa.string()), pa.array(distance.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(arrays, names=[*columns, "code", "error"])

    kept = whole_vectors(vectors).select(*columns, "embedding")
    schema = kept.drop("embedding").schema.add("code", "string").add("error", "long")
    return kept.mapInArrow(encode, schema)
