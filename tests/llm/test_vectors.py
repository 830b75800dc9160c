"""Vector codes against a plain version that compares every entry."""

import math

import numpy as np
import pytest

from eventide.llm import jobs
from eventide.llm.vector_codes import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, code string, extra long"


def all_distances(points, entries):
    return ((points[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


@pytest.mark.parametrize("dims, spread, count", [(1, 4, 16), (8, 3, 16), (8, 5000, 16), (3, 50, 64), (2, 1, 5), (0, 1, 3), (4, 9, 1)])
def test_nearest_equals_all_distances(dims, spread, count):
    rng = np.random.default_rng(dims * 100 + count)
    points, entries = rng.integers(-spread, spread + 1, (2000, dims)), rng.integers(-spread, spread + 1, (count, dims))
    index, distance = nearest(points, entries)
    plain = all_distances(points, entries)
    assert (index == plain.argmin(axis=1)).all()
    assert (distance == plain.min(axis=1)).all()


def plain_codes(rows):
    """Codes, errors and final codebooks by the definition, part by part."""
    kept = sorted((i, [math.floor(4096 * np.float32(x)) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 8
    points = np.array([v for _, v in kept]).reshape(len(kept), 8, width)
    books = points[:16].transpose(1, 0, 2).copy()
    for last in [False] * 6 + [True]:
        index = np.stack([all_distances(points[:, p], books[p]).argmin(axis=1) for p in range(8)], axis=1)
        for p in range(8):
            for e in range(books.shape[1]):
                own = points[index[:, p] == e, p]
                if len(own) and not last:
                    books[p, e] = [sum(map(int, column)) // len(own) for column in own.T]
    errors = sum(((points[:, p] - books[p][index[:, p]]) ** 2).sum(axis=1) for p in range(8))
    return {i: (bytes(map(int, index[n])).hex(), int(errors[n])) for n, (i, _) in enumerate(kept)}


def test_codes_equal_the_definition(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(0, 0.3, 16).astype(np.float32)], None if i % 7 == 0 else i % 3, "clash", i) for i in range(3, 300)]
    rows[50] = (53, rows[20][1], 1, None, None)
    odd = [(0, None, 1, None, None), (1, [None] * 16, 1, None, None), (2, [math.nan] + [0.0] * 15, 2, None, None), (400, [math.inf] * 16, None, None, None)]
    spark.createDataFrame(rows + odd, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.vector_codes(spark, str(tmp_path)).collect()
    want = plain_codes([(r[0], r[1]) for r in rows])
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    label = {r[0]: r[2] for r in rows}
    for row in got:
        assert row.label_error == sum(e for i, (_, e) in want.items() if label[i] == label[row.vec_id])
    assert len({r.codebooks_sha256 for r in got}) == 1


@pytest.mark.parametrize("rows, codes", [
    ([], 0),
    ([(1, None, 1, None, None)], 0),
    ([(1, [0.5] * 3, 1, None, None), (1, [0.5] * 3, 1, None, None), (None, [3e38] * 9, None, None, None), (4, [], 2, None, None)], 4),
])
def test_odd_tables(spark, tmp_path, rows, codes):
    """No vectors; repeated and missing ids, uneven lengths and huge values."""
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert len(jobs.vector_codes(spark, str(tmp_path)).collect()) == codes
