"""Shopper behaviour: running counts, adjacent-action patterns, time to first
purchase, sessions and hot items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.partitioning import tasks_for
from eventide.operators.scan import previous, running_by_key, running_count, running_sum, sized_slices
from eventide.operators.sessions import with_session
from eventide.operators.windows import sliding_aggregate, with_window


def running_behavior_count(actions: DataFrame, times: str | None = None) -> DataFrame:
    """How many times the user has done this kind of action so far, in arrival order. A row
    counts once, or as often as its column ``times`` says."""
    count = running_sum("behavior_count", F.col(times)) if times else running_count("behavior_count")
    sliced = sized_slices(actions.select("seq", "user_id", "behavior", *([times] if times else [])), ["user_id"], "seq")
    tasks = tasks_for(actions)
    out = running_by_key(sliced, ["user_id", "behavior"], ["seq"], [count], F.col("slice"), tasks)
    return out.select("seq", "user_id", "behavior", "behavior_count")


def rule_ranges(rules: DataFrame) -> DataFrame:
    """Each rule with the half-open range ``[valid_from, valid_to)`` in which it is
    the active one (``valid_to`` null for the latest rule)."""
    w = Window.orderBy("valid_from")
    return rules.select(
        "valid_from", F.lead("valid_from").over(w).alias("valid_to"), "first_behavior", "second_behavior"
    )


def with_previous(actions: DataFrame, ts: str = "ts") -> DataFrame:
    """Each action with ``prev_behavior``, that of the same user's action before it in
    arrival order."""
    sliced = sized_slices(actions.select("seq", "user_id", "behavior", ts), ["user_id"], "seq")
    tasks = tasks_for(actions)
    pairs = running_by_key(sliced, ["user_id"], ["seq"], [previous("prev_behavior", F.col("behavior"))], F.col("slice"), tasks)
    return pairs.drop("slice")


def match_rules(pairs: DataFrame, rules: DataFrame, ts: str = "ts") -> DataFrame:
    """Actions which, with the one before, equal the rule active at their time."""
    ranges = rule_ranges(rules)
    cond = (
        (pairs["prev_behavior"] == ranges["first_behavior"])
        & (pairs["behavior"] == ranges["second_behavior"])
        & (pairs[ts] >= ranges["valid_from"])
        & (ranges["valid_to"].isNull() | (pairs[ts] < ranges["valid_to"]))
    )
    return pairs.join(ranges, cond).select(
        pairs["seq"],
        pairs["user_id"],
        ranges["first_behavior"],
        ranges["second_behavior"],
        F.timestamp_seconds(pairs[ts]).alias("ts"),
    )


def match_pattern(actions: DataFrame, rules: DataFrame, ts_seconds: str = "ts") -> DataFrame:
    """Rows whose previous action (same user, arrival order) and own action equal
    the rule active at the row's time.

    ``actions`` carries ``ts`` in epoch seconds. The previous action comes from
    the bucketed scan; the rule lookup is an equi-join on the two behaviours
    plus the rule's validity range; Spark broadcasts the rules if they are small.
    """
    return match_rules(with_previous(actions, ts_seconds), rules, ts_seconds)


def time_to_first_buy(actions: DataFrame, buy: str = "buy") -> DataFrame:
    """Per buying user: seconds from the first action to the first purchase
    (arrival order). One hash aggregate with map-side combine."""
    is_buy = F.col("behavior") == buy
    agg = actions.groupBy("user_id").agg(
        F.min_by("ts", "seq").alias("_first"),
        F.min_by(F.col("ts"), F.when(is_buy, F.col("seq"))).alias("_first_buy"),
        F.max(is_buy.cast("int")).alias("_buys"),
    )
    return agg.where(F.col("_buys") == 1).select(
        "user_id", (F.col("_first_buy") - F.col("_first")).cast("bigint").alias("seconds")
    )


def user_sessions(actions: DataFrame, gap_seconds: int = 1800, buy: str = "buy") -> DataFrame:
    """Activity sessions per user: a row more than ``gap_seconds`` after the
    session's latest time starts a new one; rows exactly ``gap`` apart share it.

    ``actions.ts`` is epoch seconds. Actions are first counted per user and
    second, so what is ordered per user is bounded by the time span.
    """
    moments = actions.groupBy("user_id", "ts").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if(F.col("behavior") == buy).alias("buys")
    )
    sessions = with_session(moments, "user_id", gap_seconds)
    return sessions.groupBy("user_id", "session_ts").agg(
        F.max("ts").alias("_last"), F.sum("actions").alias("actions"), F.sum("buys").alias("buys")
    ).select(
        "user_id",
        F.timestamp_seconds("session_ts").alias("session_start"),
        F.timestamp_seconds(F.col("_last") + gap_seconds).alias("session_end"),
        "actions",
        "buys",
    )


def _day(ts: str) -> Column:
    """UTC calendar day of epoch seconds."""
    return F.date_from_unix_date(F.floor(F.col(ts) / 86400).cast("int"))


def conversion_funnel(actions: DataFrame) -> DataFrame:
    """Per UTC day: page views, visitors, and how many of them viewed, then put
    something in the cart or favourites, then bought, each step at or after the
    one before.

    Actions are first reduced to one row per user and second; a user's day then
    has at most 86,400 rows to order.
    """
    seconds = actions.groupBy("user_id", _day("ts").alias("day"), "ts").agg(
        F.count_if(F.col("behavior") == "pv").alias("_views"),
        F.bool_or(F.col("behavior").isin("cart", "fav")).alias("_add"),
        F.bool_or(F.col("behavior") == "buy").alias("_buy"),
    )
    so_far = Window.partitionBy("user_id", "day").orderBy("ts")
    steps = seconds.withColumn("_viewed", F.bool_or(F.col("_views") > 0).over(so_far))
    steps = steps.withColumn("_added", F.bool_or(F.col("_add") & F.col("_viewed")).over(so_far))
    users = steps.groupBy("day", "user_id").agg(
        F.sum("_views").alias("_views"),
        F.bool_or("_viewed").alias("_viewed"),
        F.bool_or("_added").alias("_added"),
        F.bool_or(F.col("_buy") & F.col("_added")).alias("_bought"),
    )
    return users.groupBy("day").agg(
        F.sum("_views").alias("page_views"),
        F.count("user_id").alias("visitors"),
        F.count_if("_viewed").alias("viewers"),
        F.count_if("_added").alias("adders"),
        F.count_if("_bought").alias("buyers"),
    )


def visitor_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on each UTC day (``cohort_day``), how many are
    active ``days_later`` days after it."""
    days = actions.where(F.col("user_id").isNotNull()).select("user_id", _day("ts").alias("day")).distinct()
    cohorts = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    active = cohorts.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # On its first day all of a cohort is active.
    size = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return active.select("cohort_day", "days_later", size.alias("cohort_users"), "active_users")


def hourly_counts(actions: DataFrame, size: str = "1h") -> DataFrame:
    """Actions of each kind per tumbling hour."""
    return (
        with_window(actions, size)
        .groupBy("window_start", "window_end", "behavior")
        .agg(F.count(F.lit(1)).alias("actions"))
    )


def hot_items(
    actions: DataFrame, size: str = "1h", slide: str = "5min", k: int = 3, behavior: str = "pv"
) -> DataFrame:
    """The ``k`` most viewed items per sliding window (views descending, item id
    ascending). Views are counted per 5-minute slot first, then spread over the
    windows, then ranked with a per-window group limit."""
    views = sliding_aggregate(
        actions.where(F.col("behavior") == behavior), ["item_id"], size, slide, {"views": ("count", None)}, many_keys=True
    )
    w = Window.partitionBy("window_start").orderBy(F.col("views").desc(), F.col("item_id"))
    return (
        views.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("window_start", "window_end", "rank", "item_id", "views")
    )
