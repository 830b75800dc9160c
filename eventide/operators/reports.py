"""Market reports: daily candles from cleaned ticks, and how prices react to news."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import duration_micros, local_date
from eventide.operators.asof import latest_at
from eventide.operators.scan import previous, running_by_key


def judged_prints(ticks: DataFrame) -> DataFrame:
    """Every tick with its ``trade_day``, a ``route`` (``kept`` or ``set_aside``) and the
    ``reason`` for setting it aside:

    * ``repeated``: time, price and volume of the symbol's previous tick in arrival order
    * ``bad``: below half or above twice the median price of the symbol's other ticks
      of the day (the lower of two middle prices)
    """
    content = F.struct("ts", "price", "volume")
    seen = running_by_key(ticks, ["symbol"], ["seq"], [previous("_before", content)])
    days = seen.select(*ticks.columns, local_date(F.col("ts")).alias("trade_day"), F.coalesce(F.col("_before") == content, F.lit(False)).alias("_again"))
    # Prices are counted before they are ranked: a symbol's day has far fewer prices than ticks.
    prices = days.where(~F.col("_again")).groupBy("symbol", "trade_day", "price").agg(F.count(F.lit(1)).alias("_n"))
    day = Window.partitionBy("symbol", "trade_day")
    prices = prices.withColumn("_upto", F.sum("_n").over(day.orderBy("price"))).withColumn("_all", F.sum("_n").over(day))
    medians = prices.where(F.col("_upto") * 2 >= F.col("_all")).groupBy("symbol", "trade_day").agg(F.min("price").alias("_median"))
    odd = (F.col("price") < F.col("_median") / 2) | (F.col("price") > F.col("_median") * 2)
    reason = F.when(F.col("_again"), "repeated").when(odd, "bad")
    judged = days.join(medians, ["symbol", "trade_day"], "left").select(*ticks.columns, "trade_day", reason.alias("reason"))
    return judged.withColumn("route", F.when(F.col("reason").isNull(), "kept").otherwise("set_aside"))


def daily_candles(ticks: DataFrame) -> DataFrame:
    """Per symbol and ``trade_day``: open and close in arrival order, high, low, volume,
    the close of the symbol's previous day and the change against it in percent."""
    candles = ticks.groupBy("symbol", "trade_day").agg(
        F.min_by("price", "seq").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "seq").alias("close"),
        F.sum(F.col("volume").cast("bigint")).alias("volume"),
    )
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("trade_day"))
    return candles.withColumn("prev_close", before).withColumn(
        "change_pct", F.try_divide(100 * (F.col("close") - F.col("prev_close")), F.col("prev_close"))
    )


def price_reaction(ticks: DataFrame, statuses: DataFrame, within: str = "5min") -> DataFrame:
    """For each change of a symbol's status: the latest price at or before it, the
    latest one after it and at most ``within`` later, and the return between them.

    A symbol's first status is no change; of statuses at the same time the one with
    the greatest ``seq`` counts.
    """
    known = statuses.where(F.col("symbol").isNotNull()).groupBy("symbol", "ts").agg(F.max_by("status", "seq").alias("status"))
    before = F.lag("status").over(Window.partitionBy("symbol").orderBy("ts"))
    changes = known.withColumn("_before", before).where(F.col("_before") != F.col("status"))
    later = F.timestamp_micros(F.unix_micros("ts") + duration_micros(within))
    looks = changes.select("symbol", F.col("ts").alias("changed_at"), "status", F.explode(F.array(F.col("ts"), later)).alias("ts"))
    prices = ticks.groupBy("symbol", "ts").agg(F.max_by("price", "seq").alias("price"))
    prices = prices.select("symbol", "ts", F.struct(F.col("ts").alias("at"), "price").alias("last"))
    found = latest_at(looks, prices, "symbol", "last")
    is_before = F.col("ts") == F.col("changed_at")
    reaction = found.groupBy("symbol", "changed_at", "status").agg(
        F.max(F.when(is_before, F.col("last.price"))).alias("price_before"),
        F.max(F.when(~is_before & (F.col("last.at") > F.col("changed_at")), F.col("last.price"))).alias("price_after"),
    )
    return reaction.withColumn("price_return", F.try_divide("price_after", "price_before") - 1)


def status_history(statuses: DataFrame) -> DataFrame:
    """One gapless history per symbol: each period of equal status with its start, the start
    of the next period (null for the last) and the number of ``reports`` in it.

    Of statuses at the same time the one with the greatest ``priority``, then ``seq``,
    counts. A symbol's window holds one row per time, however many reports it has.
    """
    counted = statuses.groupBy("symbol", "ts").agg(F.max_by("status", F.struct("priority", "seq")).alias("status"))
    by_time = Window.partitionBy("symbol").orderBy("ts")
    fresh = counted.withColumn("_from", F.when(~F.lag("status").over(by_time).eqNullSafe(F.col("status")), F.col("ts")))
    periods = fresh.withColumn("valid_from", F.max("_from").over(by_time)).groupBy("symbol", "valid_from", "status").agg(F.count(F.lit(1)).alias("reports"))
    until = F.lead("valid_from").over(Window.partitionBy("symbol").orderBy("valid_from"))
    return periods.select("symbol", "valid_from", until.alias("valid_to"), "status", "reports")


def minute_returns(ticks: DataFrame) -> DataFrame:
    """Change of each symbol's close against the minute directly before, as ``symbol, minute, change``."""
    minute = F.floor(F.unix_seconds("ts") / 60).alias("minute")
    closes = ticks.groupBy("symbol", minute).agg(F.max_by("price", "seq").alias("close"))
    before = F.lag(F.struct("minute", "close")).over(Window.partitionBy("symbol").orderBy("minute"))
    steps = closes.withColumn("_before", before).where((F.col("_before.minute") == F.col("minute") - 1) & (F.col("_before.close") > 0))
    return steps.select("symbol", "minute", (F.col("close") / F.col("_before.close") - 1).alias("change"))
