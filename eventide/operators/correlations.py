"""Correlations of many series with gaps, each pair over the times that both have.

Series are dealt into blocks. For two blocks and a week, products of whole matrices
give the count, sums and products of all pairs at once; weeks are added up one after
the other, so a task holds one week of two blocks, however long the history is.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Functions on groups run in Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SERIES = 1000
WEEK = 7 * 24 * 60
# The epoch was a Thursday; weeks start on Monday, so that a trading week stays whole.
MONDAY = 3 * 24 * 60
# Below this share of the squares, a variance from sums has lost too many digits.
CLOSE = 1e-4
PAIRS = "one string, other string, minutes long, correlation double"


def _series(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        steps, ends = batch["steps"].flatten(), np.cumsum(batch["steps"].value_lengths().to_numpy())
        minutes, changes = (steps.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        keys = zip(*(batch[c].to_pylist() for c in ("week", "block", "symbol")))
        for (week, block, symbol), start, end in zip(keys, [0, *ends], ends):
            yield week, block, symbol, minutes[start:end], changes[start:end]


def _table(rows: list[tuple], places: dict[str, int], minutes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values (0 where there is none) and whether there is one, by series and minute."""
    for row in rows:
        places.setdefault(row[2], len(places))
    values, there = np.zeros((len(places), len(minutes))), np.zeros((len(places), len(minutes)))
    for _, _, symbol, at, changes in rows:
        column = np.searchsorted(minutes, at)
        values[places[symbol], column], there[places[symbol], column] = changes, 1
    return values, there


def _moments(a: np.ndarray, in_a: np.ndarray, b: np.ndarray, in_b: np.ndarray) -> np.ndarray:
    """For each pair of rows over their common columns: count, both means, both sums of
    squared deviations and the sum of their products. A constant row deviates by exactly 0."""
    odd_a, odd_b = ~np.isfinite(a), ~np.isfinite(b)
    a, b = np.where(odd_a, 0, a), np.where(odd_b, 0, b)
    n, sum_a, sum_b = in_a @ in_b.T, a @ in_b.T, in_a @ b.T
    square_a, square_b, some = (a * a) @ in_b.T, in_a @ (b * b).T, np.maximum(n, 1)
    out = np.stack([n, sum_a / some, sum_b / some, square_a - sum_a**2 / some, square_b - sum_b**2 / some, a @ b.T - sum_a * sum_b / some])
    out[3:, n < 2] = 0
    close = (n > 1) & (((out[3] < CLOSE * square_a) & (square_a > 0)) | ((out[4] < CLOSE * square_b) & (square_b > 0)))
    for i in np.flatnonzero(close.any(axis=1)):
        columns = np.flatnonzero(in_a[i])
        for j in np.flatnonzero(close[i]):
            both = columns[in_b[j, columns] > 0]
            x, y = a[i, both], b[j, both]
            # The mean of equal values may be rounded.
            means = [v[0] if (v == v[0]).all() else v.mean() for v in (x, y)]
            x, y = x - means[0], y - means[1]
            out[1:, i, j] = *means, x @ x, y @ y, x @ y
    if odd_a.any() or odd_b.any():
        out[3:, (odd_a @ in_b.T + in_a @ odd_b.T) > 0] = np.nan
    return out


def _added(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Moments over the columns of both."""
    n = one[0] + two[0]
    share = two[0] / np.maximum(n, 1)
    a, b = two[1] - one[1], two[2] - one[2]
    between = one[0] * share
    return np.stack([n, one[1] + a * share, one[2] + b * share, one[3] + two[3] + a * a * between, one[4] + two[4] + b * b * between, one[5] + two[5] + a * b * between])


def _correlate(key: tuple, batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    blocks = [k.as_py() for k in key]
    places: list[dict[str, int]] = [{}, {}]
    total = np.zeros((6, 0, 0))
    for _, rows in groupby(_series(batches), key=lambda row: row[0]):
        rows = list(rows)
        minutes = np.unique(np.concatenate([row[3] for row in rows]))
        tables = [_table([row for row in rows if row[1] == block], at, minutes) for block, at in zip(blocks, places)]
        total = np.pad(total, [(0, 0), *((0, len(at) - size) for at, size in zip(places, total.shape[1:]))])
        total = _added(total, _moments(*tables[0], *tables[1]))
    names = [np.array(list(at), dtype=object) for at in places]
    for i, one in enumerate(names[0]):
        found = total[0, i] >= least
        if blocks[0] == blocks[1]:
            found[: i + 1] = False
        n, _, _, square_a, square_b, product = total[:, i, found]
        varies = (square_a != 0) & (square_b != 0)
        correlation = product / np.where(varies, np.sqrt(square_a) * np.sqrt(square_b), 1)
        columns = [pa.array([one] * len(n), pa.string()), pa.array(names[1][found], pa.string()), pa.array(n.astype("int64")), pa.array(correlation, mask=~varies)]
        yield pa.RecordBatch.from_arrays(columns, ["one", "other", "minutes", "correlation"])


def pair_correlations(returns: DataFrame, least: int) -> DataFrame:
    """Correlation of ``change`` for each pair of symbols with at least ``least`` common
    minutes; null where one of them never changes there. ``returns`` has one row per
    ``symbol`` and ``minute`` and is read twice."""
    returns = returns.where(F.col("symbol").isNotNull())
    # Four blocks make ten pairs of blocks, so that few symbols are shared out too.
    blocks = max(4, ceil(returns.select("symbol").distinct().count() / BLOCK_SERIES))
    weeks = returns.groupBy("symbol", F.floor((F.col("minute") + MONDAY) / WEEK).alias("week")).agg(F.collect_list(F.struct("minute", "change")).alias("steps"))
    # Each block meets every block, itself included.
    dealt = weeks.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks))).withColumn("_with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumn("block_a", F.least("block", "_with")).withColumn("block_b", F.greatest("block", "_with")).drop("_with")
    by_week = dealt.repartition("block_a", "block_b").sortWithinPartitions("block_a", "block_b", "week")

    def correlate(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _correlate(key, batches, least)

    pairs = by_week.groupBy("block_a", "block_b").applyInArrow(correlate, PAIRS)
    # Rounding may carry a correlation just beyond 1.
    bounded = F.when(F.col("correlation").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "correlation")))
    return pairs.select(F.least("one", "other").alias("symbol_a"), F.greatest("one", "other").alias("symbol_b"), "minutes", bounded.alias("correlation"))
