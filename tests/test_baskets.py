"""Items wanted together against a count over all pairs, on made-up wants."""

import random
from collections import Counter
from itertools import combinations

import pytest

from eventide.operators import partitioning
from eventide.operators.baskets import sized_wants, wanted_together


@pytest.mark.parametrize("many", [0, 6, 1000])
def test_shoppers_of_many_items_count_for_every_pair(spark, many):
    pick = random.Random(4)
    wants = {user: set(pick.sample(range(60), 25 if user < 3 else pick.randint(1, 8))) for user in range(25)}
    pairs = Counter(pair for items in wants.values() for pair in combinations(sorted(items), 2))
    items = Counter(item for own in wants.values() for item in own)
    want = sorted((a, b, n, items[a], items[b]) for (a, b), n in pairs.items() if n > 1)
    rows = spark.createDataFrame([(u, i) for u, own in wants.items() for i in own], "user_id long, item_id long")
    assert sorted(tuple(r) for r in wanted_together(sized_wants(rows), many).collect()) == want


def test_pairs_are_held_by_as_many_tasks_as_they_need(spark, monkeypatch):
    """Three shoppers who want the same 80 items name 3 * 3160 pairs."""
    wants = spark.range(240).selectExpr("id % 3 AS user_id", "id div 3 AS item_id")
    monkeypatch.setattr(partitioning, "TASK_ROWS", 100)
    pairs = wanted_together(sized_wants(wants))
    assert "REPARTITION_BY_NUM" in pairs._jdf.queryExecution().toString()
    assert [tuple(r) for r in pairs.select("shoppers", "shoppers_a", "shoppers_b").distinct().collect()] == [(3, 3, 3)]
    assert pairs.count() == 3160
