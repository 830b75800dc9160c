"""Correlations of all pairs by blocks, against plain Python for each pair."""

import itertools
import random

import numpy as np
import pytest

from eventide.operators import correlations


def test_blocks_and_weeks_add_up(spark, monkeypatch):
    rng = random.Random(5)
    names = [f"S{i}" for i in range(9)]
    series = {s: {m: rng.choice([0.0, 0.01, -0.02, rng.random()]) for m in range(0, 40000, 400) if rng.random() < 0.7} for s in names}
    series["flat"] = dict.fromkeys(range(0, 40000, 400), 0.1)
    # Almost equal values: sums of squares alone would lose their differences.
    series["near"] = {m: 0.3 + (m % 1200) * 1e-12 for m in range(0, 40000, 400)}
    series["short"] = {m: 0.01 * m for m in range(0, 2000, 400)}
    monkeypatch.setattr(correlations, "BLOCK_SERIES", 4)
    returns = spark.createDataFrame([(s, m, x) for s, at in series.items() for m, x in at.items()], "symbol string, minute long, change double")
    found = {(r.symbol_a, r.symbol_b): (r.minutes, r.correlation) for r in correlations.pair_correlations(returns, 10).collect()}
    expected = {}
    for a, b in itertools.combinations(sorted(series), 2):
        both = sorted(series[a].keys() & series[b].keys())
        x, y = ([series[s][m] for m in both] for s in (a, b))
        if len(both) >= 10:
            expected[a, b] = len(both), None if len(set(x)) == 1 or len(set(y)) == 1 else np.corrcoef(x, y)[0, 1]
    assert found.keys() == expected.keys()
    for pair, (minutes, correlation) in expected.items():
        assert found[pair] == (minutes, correlation if correlation is None else pytest.approx(correlation, abs=1e-6)), pair
