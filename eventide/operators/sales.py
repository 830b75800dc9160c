"""Live sales board: day-to-date category totals re-stated every few seconds of
event time, their grand total and the leading categories.

Amounts are exact decimals: summed as DECIMAL and rounded half up to cents.
Snapshots are dense: once a category has sold on a day, it appears in every
later snapshot of that day, so totals and rankings always include quiet
categories. The dense table has (days x categories x snapshots per day) rows,
which depends on the calendar, not on the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import duration_micros, epoch_window_start
from eventide.operators.scan import running_by_key, running_sum, span_bucket

MONEY = "decimal(38,2)"


def category_sales(orders: DataFrame, every: str = "5s", day: str = "1d") -> DataFrame:
    """``day_start, as_of, category, total_amount`` for every snapshot
    ``as_of = day_start + every * k`` after the category's first sale that day;
    the total covers orders with ``ts < as_of``.

    ``orders`` carries ``ts``, ``category`` and a decimal ``amount``.
    """
    e, d = duration_micros(every), duration_micros(day)
    n = d // e
    us = F.unix_micros("ts")
    day_us = us - F.pmod(us, F.lit(d))
    per_interval = orders.groupBy(
        F.timestamp_micros(day_us).alias("day_start"),
        "category",
        (F.floor((us - day_us) / e) + 1).alias("_k"),
    ).agg(F.sum("amount").alias("_s"))
    w = Window.partitionBy("day_start", "category").orderBy("_k")
    running = per_interval.select(
        "day_start",
        "category",
        "_k",
        F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_total"),
        F.coalesce(F.lead("_k").over(w) - 1, F.lit(n)).alias("_until"),
    )
    dense = running.withColumn("_k", F.explode(F.sequence("_k", "_until")))
    return dense.select(
        "day_start",
        F.timestamp_micros(F.unix_micros("day_start") + F.col("_k") * F.lit(e)).alias("as_of"),
        "category",
        F.round("_total", 2).cast(MONEY).alias("total_amount"),
    )


def sales_total(snapshots: DataFrame, label: str = "all") -> DataFrame:
    """Per snapshot, the sum of the already rounded category totals."""
    return snapshots.groupBy("day_start", "as_of").agg(
        F.lit(label).alias("category"), F.sum("total_amount").cast(MONEY).alias("total_amount")
    )


def top_categories(snapshots: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest totals per snapshot; ties by category in code-point order."""
    w = Window.partitionBy("day_start", "as_of").orderBy(F.col("total_amount").desc(), F.col("category"))
    return (
        snapshots.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day_start", "as_of", "rank", "category", "total_amount")
    )


def dashboard(snapshots: DataFrame, k: int = 3) -> DataFrame:
    """Per snapshot: grand total, and the top ``k`` category names and totals.

    One aggregate per snapshot; each group holds one row per category, so the
    sorted list is bounded by the number of categories.
    """
    entry = F.struct((-F.col("total_amount")).alias("neg"), F.col("category"), F.col("total_amount"))
    agg = snapshots.groupBy("day_start", "as_of").agg(
        F.sum("total_amount").cast(MONEY).alias("total_amount"),
        F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("_top"),
    )
    return agg.select(
        "day_start",
        "as_of",
        "total_amount",
        F.transform("_top", lambda e: e["category"]).alias("top_categories"),
        F.transform("_top", lambda e: e["total_amount"].cast(MONEY)).alias("top_amounts"),
    )


def hourly_orders(orders: DataFrame) -> DataFrame:
    """Orders and their exact amount per category and clock hour."""
    return orders.groupBy("category", epoch_window_start(F.col("ts"), "1h").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").cast(MONEY).alias("total_amount")
    )


def buyers(orders: DataFrame) -> DataFrame:
    """Per user: time of the last order, number of orders and their exact amount."""
    return orders.groupBy("user_id").agg(
        F.max("ts").alias("last_order"), F.count(F.lit(1)).alias("order_count"), F.sum("amount").cast(MONEY).alias("total_amount")
    )


def score_by_rank(df: DataFrame, value: Column, slice_width: int, scores: int = 5) -> Column:
    """Score of a row from 1 to ``scores``: 1 plus the whole part of ``scores`` times the
    share of rows with a strictly lower ``value`` (a whole number).

    Rows are counted per value, and the values are ranked in slices of
    ``slice_width``, so no task sees all of them. What reaches the rows is the least
    value of each score.
    """
    total = df.count()
    counts = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranked = running_by_key(counts, [], ["value"], [running_sum("below", F.col("n"), inclusive=False)], span_bucket("value", slice_width))
    score = F.floor(F.coalesce("below", F.lit(0)) * scores / F.lit(total)).cast("int") + 1
    least = ranked.groupBy(score.alias("score")).agg(F.min("value").alias("least")).collect()
    return F.greatest(F.lit(1), *[F.when(value >= row["least"], row["score"]) for row in least])


def rfm_scores(buyers: DataFrame) -> DataFrame:
    """Buyers with scores from 1 to 5 for how recently, how often and for how much
    they ordered; equal values get equal scores. Reads ``buyers`` several times, so
    give a stored table."""
    return buyers.select(
        "*",
        score_by_rank(buyers, F.unix_micros("last_order"), duration_micros("1min")).alias("recency_score"),
        score_by_rank(buyers, F.col("order_count"), 1000).alias("frequency_score"),
        score_by_rank(buyers, (F.col("total_amount") * 100).cast("long"), 100_000).alias("amount_score"),
    )
