"""Watermarks and lateness over a recorded stream, computed in batch.

The watermark after a row is the greatest event time among all rows up to it
in arrival order (all keys together) minus a delay. That is a running maximum
with no key, computed with the bucketed scan so no single task sees the whole
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import duration_micros
from eventide.operators.scan import running_by_key, running_max, running_min, span_bucket
from eventide.operators.windows import with_window


def with_max_time(df: DataFrame, order: str = "seq", ts: str = "ts", inclusive: bool = True, name: str = "_max_us") -> DataFrame:
    """Adds the greatest ``ts`` (epoch microseconds) over rows up to this one
    (``inclusive``) or strictly before it."""
    return running_by_key(df, [], [order], [running_max(name, F.unix_micros(ts), inclusive)])


def _minus(us_col: str, micros: int):
    return F.timestamp_micros(F.col(us_col) - F.lit(micros))


def late_flags(ticks: DataFrame, size: str = "5s", delay: str = "5s") -> DataFrame:
    """Per row: its window, the watermark before it (max earlier time minus
    ``delay`` minus 1 ms) and whether that watermark had already closed its window."""
    d = duration_micros(delay) + 1000
    out = with_window(with_max_time(ticks, inclusive=False), size)
    wm = F.when(F.col("_max_us").isNotNull(), _minus("_max_us", d))
    last = F.unix_micros("window_end") - F.lit(1000)
    is_late = F.coalesce(F.col("_max_us").isNotNull() & (last <= F.col("_max_us") - F.lit(d)), F.lit(False))
    return out.select("seq", "symbol", "ts", "window_start", wm.alias("wm_before"), is_late.alias("is_late"))


def watermark_audit(df: DataFrame, delay: str = "5s", key: str = "key") -> DataFrame:
    """Per row: the watermark after it (greatest time so far minus ``delay``) and
    whether the row was behind the watermark left by the previous row."""
    d = duration_micros(delay)
    out = running_by_key(
        df,
        [],
        ["seq"],
        [running_max("_incl", F.unix_micros("ts")), running_max("_excl", F.unix_micros("ts"), inclusive=False)],
    )
    is_late = F.coalesce(F.unix_micros("ts") < F.col("_excl") - F.lit(d), F.lit(False))
    return out.select("seq", key, "ts", _minus("_incl", d).alias("watermark"), is_late.alias("is_late"))


def window_members(df: DataFrame, size: str = "5s", delay: str = "5s", key: str = "key") -> DataFrame:
    """Each row with its window and the first watermark, in arrival order, at or
    after the window's end minus 1 ms (the watermark that closed it); null when
    the input ends first.

    Watermarks never decrease along arrival order, so the closing watermark of
    window ``w`` is the least watermark whose "closes up to" index exceeds
    ``w``. Watermarks are reduced to one row per such index, a table with one
    row per window length of event time; windows look up the next index there.
    """
    d, s = duration_micros(delay), duration_micros(size)
    wm = with_max_time(df).withColumn("_wm", F.col("_max_us") - F.lit(d))
    # A watermark v closes every window with end - 1ms <= v: indexes below q(v).
    closes = wm.groupBy(F.floor((F.col("_wm") + F.lit(1000)) / s).alias("_q")).agg(F.min("_wm").alias("_v"))
    rows = with_window(df, size).withColumn("_w", F.floor(F.unix_micros("window_start") / s))
    windows = rows.select("_w").distinct()
    # For each window the least watermark with a greater index. Read backwards that is a
    # running minimum, in ranges of the index, so that no task orders all windows. A window
    # comes before a mark of the same index, which doesn't close it.
    marks = closes.select((-F.col("_q")).alias("_back"), F.lit(1).alias("_mark"), "_v").unionByName(
        windows.select((-F.col("_w")).alias("_back"), F.lit(0).alias("_mark"), F.lit(None).cast("bigint").alias("_v"))
    )
    above = running_by_key(marks, [], ["_back", "_mark"], [running_min("_close", F.col("_v"), inclusive=False)], span_bucket("_back"))
    lookup = above.where(F.col("_mark") == 0).select((-F.col("_back")).alias("_w"), "_close")
    joined = rows.join(lookup, "_w", "left")
    return joined.select(
        "seq",
        key,
        "window_start",
        "window_end",
        F.timestamp_micros("_close").alias("close_watermark"),
    )


def late_updates(
    df: DataFrame, size: str = "5s", delay: str = "5s", lateness: str = "5s", key: str = "key"
) -> DataFrame:
    """Per key and window: a ``first`` emission with the count of on-time rows,
    then one emission per tolerated late row with the count so far, tagged
    ``updated`` (or ``first`` when nothing was emitted before). Rows later
    than the allowed lateness are dropped.

    wm = greatest earlier time minus delay minus 1 ms; with last = window end
    minus 1 ms, a row is on time if ``last > wm``, tolerated if
    ``last + lateness > wm``.
    """
    counts = arrival_counts(with_max_time(df, inclusive=False), size, delay, lateness, key)
    return count_emissions(counts.withColumn("emitted", F.lit(0)), key)


def arrival_counts(timed: DataFrame, size: str, delay: str, lateness: str, key: str = "key") -> DataFrame:
    """Per key and window, the rows that came ``on_time`` and those ``tolerated``;
    ``timed`` holds the greatest earlier time as ``_max_us``."""
    d = duration_micros(delay) + 1000
    wm = F.col("_max_us") - F.lit(d)
    last = F.unix_micros("window_end") - F.lit(1000)
    on_time = F.col("_max_us").isNull() | (last > wm)
    tolerated = ~on_time & (last + F.lit(duration_micros(lateness)) > wm)
    return with_window(timed, size).groupBy(key, "window_start").agg(
        F.count_if(on_time).alias("on_time"), F.count_if(tolerated).alias("tolerated")
    )


def count_emissions(counts: DataFrame, key: str = "key") -> DataFrame:
    """One row per emission of closed windows beyond the count last ``emitted``.

    The watermark never falls, so a window's on-time rows all precede its
    tolerated ones, and the two counts tell every emission.
    """
    first = F.greatest("on_time", F.lit(1))
    total = F.col("on_time") + F.col("tolerated")
    due = F.sequence(F.greatest(first, F.col("emitted") + 1), total)
    emissions = counts.where(total > F.col("emitted")).select(key, "window_start", first.alias("_first"), F.explode(due).alias("row_count"))
    tag = F.when(F.col("row_count") == F.col("_first"), F.lit("first")).otherwise(F.lit("updated"))
    return emissions.select(key, "window_start", "row_count", tag.alias("tag"))


def early_firing_sum(
    df: DataFrame,
    key: str = "key",
    value: str = "value",
    size: str = "1d",
    offset: str = "-8h",
    every: str = "5s",
    dense: bool = False,
) -> DataFrame:
    """Cumulative sum within a long window, re-stated at each ``every`` boundary
    of event time: ``key, window_start, as_of, value_sum``.

    A snapshot at ``as_of`` holds rows with ``ts < as_of``. By default one
    snapshot per interval that saw rows; ``dense`` also re-states quiet ones up
    to the last snapshot. Each (key, window) holds at most size/every
    intervals, which bounds the running window.
    """
    e = duration_micros(every)
    rows = with_window(df, size, offset=offset)
    k = F.floor((F.unix_micros("ts") - F.unix_micros("window_start")) / e) + 1
    per_interval = rows.groupBy(key, "window_start", k.alias("_k")).agg(
        F.sum(F.col(value).cast("bigint")).alias("_s")
    )
    w = Window.partitionBy(key, "window_start").orderBy("_k")
    snaps = per_interval.withColumn(
        "value_sum", F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    if dense:
        snaps = snaps.withColumn("_next", F.lead("_k").over(w))
        snaps = snaps.withColumn("_k", F.explode(F.sequence("_k", F.coalesce(F.col("_next") - 1, F.col("_k")))))
    return snaps.select(
        key,
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.col("_k") * F.lit(e)).alias("as_of"),
        "value_sum",
    )


def delay_report(rows: DataFrame, delays: list[int]) -> DataFrame:
    """How many rows of each ``feed`` come too late if so many seconds of disorder are allowed.

    ``rows`` has ``feed, seq, at, per_second``: ``at`` counts units of which a second has
    ``per_second``. A row is late if it is earlier than the greatest time among rows
    with a smaller ``seq``, minus the delay.
    """
    # Rows with the same seq are read by time, so that none of them makes another late.
    before = running_max("_before", F.col("at"), inclusive=False)
    seen = running_by_key(rows, ["feed"], ["seq", "at"], [before], span_bucket("seq"))
    late = [F.count_if(F.col("at") < F.try_subtract("_before", s * F.col("per_second"))).alias(f"_{s}") for s in delays]
    counts = seen.groupBy("feed").agg(F.count(F.lit(1)).alias("row_count"), *late)
    by_delay = [F.struct(F.lit(s).alias("delay_seconds"), "row_count", F.col(f"_{s}").alias("late_rows")) for s in delays]
    return counts.select("feed", F.inline(F.array(*by_delay)))
