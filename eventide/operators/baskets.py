"""What shoppers want: items they put in the cart, marked as favourite or bought."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.partitioning import tasks_for

PAIR = ["item_a", "item_b"]


def wanted_items(actions: DataFrame) -> DataFrame:
    """Each shopper's wanted items once, as ``user_id, item_id``."""
    return actions.where(F.col("behavior").isin("cart", "fav", "buy")).select("user_id", "item_id").distinct()


def sized_wants(wants: DataFrame) -> DataFrame:
    """``wants`` of items that at least two shoppers want, with those ``shoppers`` and the
    number of such ``items`` of the shopper."""
    items = wants.groupBy("item_id").agg(F.count(F.lit(1)).alias("shoppers")).where("shoppers > 1")
    shared = wants.join(items, "item_id")
    return shared.join(shared.groupBy("user_id").agg(F.count(F.lit(1)).alias("items")), "user_id")


def _pairs(wants: DataFrame, by: list[str]) -> DataFrame:
    a, b = (wants.select(*by, F.col("item_id").alias(name)) for name in PAIR)
    return a.join(b, by).where("item_a < item_b")


def wanted_together(wants: DataFrame, many: int = 1000) -> DataFrame:
    """Pairs of items that at least two shoppers both want, with the number of shoppers
    of the pair and of each item. ``wants`` comes from :func:`sized_wants`.

    Shoppers of up to ``many`` items name all their pairs. The pairs of one with more
    would grow with the square of the items, though most have no second shopper.
    These shoppers are only counted for pairs that another shopper has too: those
    named already, and those within what two of them have in common.

    Pairs are far more than wants, so their number decides how many tasks hold them.
    """
    usual = wants.where(F.col("items") <= many)
    heavy = wants.where(F.col("items") > many).select("user_id", "item_id")
    # Each want of a shopper is in (items - 1) pairs of two wants.
    named_pairs = usual.agg(F.sum(F.col("items") - 1)).first()[0] or 0
    tasks = tasks_for(wants, named_pairs // 2)

    def deal(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.repartition(tasks, *keys) if tasks else rows

    named = deal(_pairs(usual, ["user_id"]), *PAIR).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("shoppers"))
    one, other = (heavy.select("item_id", F.col("user_id").alias(name)) for name in ("one", "other"))
    common = _pairs(one.join(other, "item_id").where("one < other"), ["one", "other"])
    asked = deal(named.select(*PAIR).unionByName(common.select(*PAIR)), *PAIR).distinct()
    first, second = (heavy.select("user_id", F.col("item_id").alias(name)) for name in PAIR)
    of_first = deal(deal(asked, "item_a").join(first, "item_a"), "user_id", "item_b")
    added = deal(of_first.join(second, ["user_id", "item_b"]), *PAIR).groupBy(*PAIR).agg(F.count(F.lit(1)).alias("shoppers"))
    pairs = deal(named.unionByName(added), *PAIR).groupBy(*PAIR).agg(F.sum("shoppers").alias("shoppers")).where("shoppers > 1")
    for name in PAIR:
        of_item = wants.groupBy(F.col("item_id").alias(name)).agg(F.first("shoppers").alias(name.replace("item", "shoppers")))
        pairs = pairs.join(of_item, name)
    return pairs.select(*PAIR, "shoppers", "shoppers_a", "shoppers_b")
