"""Timer-driven operators whose state changes row by row.

Spark hash-partitions the rows by group key and sorts each partition by
(group, arrival order); one Arrow-batched ``mapInPandas`` call per partition
then walks the rows in order, carrying the state of the current group across
batches. No group is ever materialised whole, so a hot key costs time in its
task but not memory. Everything declarative (valid ticks, windows, the global
event-time clock) is computed by Spark before the Python stage.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import duration_micros
from eventide.operators.lateness import with_max_time
from eventide.operators.scan import previous, running_by_key, running_sum
from eventide.operators.windows import with_window

# The state machines below run in Python workers; ship this module's code with
# the task so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scan_sorted_groups(
    df: DataFrame,
    group: list[str],
    order: list[str],
    machine: Callable[[], "GroupMachine"],
    schema: str,
) -> DataFrame:
    """Run a per-group state machine over rows in ``order``.

    ``machine()`` makes a fresh machine for each group; it gets ``start(key)``,
    ``step(row)`` per row and ``finish()`` at the group's end, and returns
    output tuples from ``step`` and ``finish``.
    """
    parted = df.repartition(*group).sortWithinPartitions(*group, *order)
    columns = df.columns
    key_idx = [columns.index(g) for g in group]
    out_names = [f.split()[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key = None
        m = None
        for pdf in batches:
            out: list[tuple] = []
            values = pdf[columns].to_numpy(dtype=object)
            for row in values:
                key = tuple(row[i] for i in key_idx)
                if key != current_key:
                    if m is not None:
                        out.extend(m.finish())
                    m = machine()
                    m.start(key)
                    current_key = key
                out.extend(m.step(row))
            if out:
                yield pd.DataFrame(out, columns=out_names)
        if m is not None:
            tail = m.finish()
            if tail:
                yield pd.DataFrame(tail, columns=out_names)

    return parted.mapInPandas(run, schema)


class GroupMachine:
    def start(self, key: tuple) -> None:
        self.key = key

    def step(self, row) -> list[tuple]:
        raise NotImplementedError

    def finish(self) -> list[tuple]:
        return []


class _RisingAlert(GroupMachine):
    """Row layout: symbol, run, seq, ts_us, clock_us, rises."""

    def __init__(self, interval_us: int):
        self.interval_us = interval_us
        self.pending = None

    def step(self, row) -> list[tuple]:
        _, _, _, ts_us, clock_us, rises = row
        out = []
        if self.pending is not None and clock_us > self.pending:
            out.append((self.key[0], self.pending))
            self.pending = None
        if not rises:
            self.pending = None
        elif self.pending is None:
            self.pending = int(ts_us) + self.interval_us
        return out

    def finish(self) -> list[tuple]:
        return [(self.key[0], self.pending)] if self.pending is not None else []


def price_runs(clocked: DataFrame) -> DataFrame:
    """Ticks with ``rises`` (price at or above the symbol's previous one), ``before_us`` (that
    one's time) and ``run``, the number of the symbol's earlier falls: a run ends with
    the tick that falls."""
    before = [previous("_before", F.col("price")), previous("before_us", F.col("ts_us"))]
    moves = running_by_key(clocked, ["symbol"], ["seq"], before)
    moves = moves.withColumn("rises", F.col("price") >= F.col("_before")).drop("price", "_before")
    fall = F.when(~F.col("rises"), 1).otherwise(0).cast("long")
    runs = running_by_key(moves, ["symbol"], ["seq"], [running_sum("run", fall, inclusive=False)])
    return runs.withColumn("run", F.coalesce("run", F.lit(0)))


def rising_alert(ticks: DataFrame, interval: str = "3s") -> DataFrame:
    """Alerts on ``ticks`` (see :func:`clocked_alerts`)."""
    return clocked_alerts(with_clock(ticks), interval)


def clocked_alerts(clocked: DataFrame, interval: str = "3s") -> DataFrame:
    """Alerts when a symbol's price has not fallen for ``interval`` of event time
    after a tick at or above its previous price armed a timer.

    ``clocked`` comes from :func:`with_clock`; store it first if it is large.
    A timer at T fires before the first tick that finds the clock beyond T, and
    pending timers fire at the end of input. A symbol's first tick only records
    its price; a fall cancels the pending timer; firing disarms it.

    No timer outlives a fall, so the ticks between two falls are a group of their
    own. A timer fires where the clock moves on, or right after a late tick armed it, and
    the tick that finds it fired arms the next one. So of the ticks that find the
    clock at one time only the first matters, and those that follow late ones. No
    others reach the state machine, however many a group has, and none of a group in
    which the first timer doesn't fire.
    """
    us = duration_micros(interval)
    after_late = F.when(F.col("before_us") + us < F.col("clock_us"), F.col("seq"))
    steps = price_runs(clocked).where("rises IS NOT NULL").groupBy("symbol", "run", "clock_us", "rises", after_late.alias("_late")).agg(
        F.min_by("ts_us", "seq").alias("ts_us"), F.min("seq").alias("seq")
    )
    run = Window.partitionBy("symbol", "run")
    steps = steps.withColumn("_armed", F.min_by("ts_us", F.when(F.col("rises"), F.col("seq"))).over(run))
    steps = steps.withColumn("_fires", (F.max("clock_us").over(run) > F.col("_armed") + us) | F.bool_and("rises").over(run))
    firing = steps.where(F.col("_armed").isNotNull() & F.col("_fires")).select("symbol", "run", "seq", "ts_us", "clock_us", "rises")
    alerts = scan_sorted_groups(firing, ["symbol", "run"], ["seq"], lambda: _RisingAlert(us), "symbol string, alert_us long")
    return alerts.select("symbol", F.timestamp_micros("alert_us").alias("alert_ts"))


def with_clock(ticks: DataFrame) -> DataFrame:
    """``symbol, seq, ts_us, price`` and ``clock_us``, the greatest event time of all
    symbols before the tick."""
    clocked = with_max_time(ticks.select("symbol", "seq", "ts", "price"), inclusive=False, name="clock_us")
    return clocked.select("symbol", "seq", F.unix_micros("ts").alias("ts_us"), "price", "clock_us")


class DropPanes(GroupMachine):
    """Panes of a window. Row layout: symbol, window_start_us, seq, ts_us, price."""

    def __init__(self, hard: float, soft: float, wait_us: int):
        self.hard, self.soft, self.wait_us = hard, soft, wait_us
        self.pane_no, self.count, self.total = 1, 0, 0.0
        self.prev = None
        self.deadline = None

    def closed_pane(self) -> tuple:
        return (*self.key, self.pane_no, self.count, self.total / self.count)

    def _close(self) -> list[tuple]:
        out = []
        if self.count:
            out.append(self.closed_pane())
            self.pane_no += 1
        self.count, self.total, self.deadline = 0, 0.0, None
        return out

    def advance(self, ts_us: int, price: float) -> list[tuple]:
        """Take up the next tick; returns the panes that it closes."""
        out = []
        if self.deadline is not None and ts_us >= self.deadline:
            out.extend(self._close())
        self.count += 1
        self.total += price
        if self.prev is not None:
            fall = self.prev - price
            if fall > self.hard * self.prev:
                out.extend(self._close())
            elif fall > self.soft * self.prev and self.deadline is None:
                self.deadline = (int(ts_us) // self.wait_us + 1) * self.wait_us
        self.prev = price
        return out

    def step(self, row) -> list[tuple]:
        return self.advance(row[3], row[4])

    def finish(self) -> list[tuple]:
        return self._close()


def drop_triggered_avg(
    ticks: DataFrame, size: str = "60s", hard: float = 0.05, soft: float = 0.01, wait: str = "10s"
) -> DataFrame:
    """Mean price per pane of each symbol's windows.

    In arrival order, a tick more than ``hard`` below the window's previous
    price joins the pane and closes it; a tick more than ``soft`` below sets,
    if none is set, a deadline at the next ``wait`` boundary strictly after
    its time, and the pane closes before the first later tick at or after the
    deadline. The rest closes at window end. Windows whose prices hardly move
    have one pane and are plain averages; the ticks of the others go through the
    state machine, grouped by symbol and window.
    """
    windowed = with_window(ticks, size)
    windows = windowed.groupBy("symbol", "window_start").agg(
        F.count(F.lit(1)).alias("tick_count"), F.avg("price").alias("avg_price"),
        F.min("price").alias("_low"), F.max("price").alias("_high"),
    )
    # No fall can exceed ``soft`` where the whole range of prices doesn't.
    calm = F.col("_high") - F.col("_low") <= soft * F.col("_low")
    whole = windows.where(calm).select("symbol", "window_start", F.lit(1).alias("pane_no"), "tick_count", "avg_price")
    rows = windowed.join(windows.where(~calm), ["symbol", "window_start"], "left_semi").select(
        "symbol", F.unix_micros("window_start").alias("window_start_us"), "seq",
        F.unix_micros("ts").alias("ts_us"), "price",
    )
    w_us = duration_micros(wait)
    panes = scan_sorted_groups(
        rows,
        ["symbol", "window_start_us"],
        ["seq"],
        lambda: DropPanes(hard, soft, w_us),
        "symbol string, window_start_us long, pane_no int, tick_count long, avg_price double",
    )
    return whole.unionByName(panes.select(
        "symbol", F.timestamp_micros("window_start_us").alias("window_start"), "pane_no", "tick_count", "avg_price"
    ))
