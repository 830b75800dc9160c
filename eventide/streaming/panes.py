"""Live averages over parts of each symbol's windows.

A window's state is stored with its result: the ticks it keeps, or the pane that is
still open. Late ticks change their window whenever they come.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import duration_micros
from eventide.operators.alerts import DropPanes, scan_sorted_groups
from eventide.operators.windows import with_window
from eventide.sources.ticks import TICKS_SCHEMA, valid_ticks
from eventide.streaming.changes import all_rows, newest, period_of, rows_before, write_changes
from eventide.streaming.common import read_stream, run

# The state machine runs in Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = ["symbol", "window_start"]
KEPT = "symbol STRING, window_start TIMESTAMP, kept ARRAY<STRUCT<seq: LONG, price: DOUBLE>>"
PANES = (
    "symbol STRING, window_start TIMESTAMP, pane_no INT, tick_count LONG, avg_price DOUBLE, closed BOOLEAN, "
    "seq LONG, total DOUBLE, prev DOUBLE, deadline LONG"
)


def _ticks_by_window(batch: DataFrame, size: str) -> DataFrame:
    return with_window(batch, size).withColumn("period", period_of(F.col("window_start")))


def last_n_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, size: str = "60s", n: int = 10,
    max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Keeps the last ``n`` ticks to arrive in each symbol's windows, for
    :func:`read_last_n`. The arrival number decides, so files may come in any order."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        last = Window.partitionBy(*WINDOW).orderBy(F.col("seq").desc())
        ticks = _ticks_by_window(batch, size).select(*WINDOW, "period", "seq", "price").persist()
        old = newest(rows_before(batch.sparkSession, table_dir, KEPT, batch_id, ticks), [*WINDOW, "period"])
        old = old.join(ticks.select(*WINDOW).distinct(), WINDOW, "left_semi").select(*WINDOW, "period", F.inline("kept"))
        rows = ticks.unionByName(old).withColumn("_n", F.row_number().over(last)).where(F.col("_n") <= n)
        kept = rows.groupBy(*WINDOW, "period").agg(F.collect_list(F.struct("seq", "price")).alias("kept"))
        write_changes(kept, table_dir, batch_id)
        ticks.unpersist()

    ticks = valid_ticks(read_stream(spark, source, TICKS_SCHEMA, max_files=max_files))
    return run(ticks.writeStream.foreachBatch(keep), checkpoint_dir, trigger)


def read_last_n(spark: SparkSession, table_dir: str, size: str = "60s") -> DataFrame:
    """Per symbol and window: number and mean price of the ticks it keeps."""
    windows = newest(all_rows(spark, table_dir, KEPT), WINDOW)
    total = F.aggregate("kept", F.lit(0.0), lambda sum_, tick: sum_ + tick["price"])
    return windows.select(
        *WINDOW,
        F.timestamp_micros(F.unix_micros("window_start") + duration_micros(size)).alias("window_end"),
        F.size("kept").cast("long").alias("kept_count"),
        (total / F.size("kept")).alias("avg_price"),
    )


class _LivePanes(DropPanes):
    """Goes on from a window's open pane, whose row comes before the new ticks.
    Row layout: symbol, window_start_us, seq, ts_us, price, pane_no (0: a tick), count, total, deadline."""

    def _pane(self, closed: bool) -> tuple:
        mean = self.total / self.count if self.count else 0.0
        return (*self.key, self.pane_no, self.count, mean, closed, self.seq, self.total, self.prev or 0.0, self.deadline or 0)

    def closed_pane(self) -> tuple:
        return self._pane(True)

    def step(self, row) -> list[tuple]:
        _, _, self.seq, ts_us, price, pane_no, count, total, deadline = row
        if pane_no:
            self.pane_no, self.count, self.total, self.prev, self.deadline = pane_no, count, total, price, deadline or None
            return []
        return self.advance(ts_us, price)

    def finish(self) -> list[tuple]:
        return [self._pane(False)]


def drop_triggered_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
    size: str = "60s", hard: float = 0.05, soft: float = 0.01, wait: str = "10s",
    max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Mean price per pane of each symbol's windows, for :func:`read_panes`; see
    :func:`eventide.operators.alerts.drop_triggered_avg` for what closes a pane.

    Each batch writes the panes that it closes and, of every window it touches, the
    open one. Files come in arrival order.
    """
    wait_us = duration_micros(wait)

    def fill(batch: DataFrame, batch_id: int) -> None:
        none = [F.lit(0).cast(t).alias(c) for c, t in (("pane_no", "int"), ("tick_count", "long"), ("total", "double"), ("deadline", "long"))]
        ticks = _ticks_by_window(batch, size).select(*WINDOW, "period", "seq", F.unix_micros("ts").alias("ts_us"), "price", *none).persist()
        panes = newest(rows_before(batch.sparkSession, table_dir, PANES, batch_id, ticks), WINDOW, F.col("pane_no"))
        panes = panes.join(ticks.select(*WINDOW).distinct(), WINDOW, "left_semi")
        opened = panes.withColumns({"price": F.col("prev"), "ts_us": F.lit(0).cast("long")}).select(*ticks.columns)
        rows = ticks.unionByName(opened).select(
            "symbol", F.unix_micros("window_start").alias("window_us"), "seq", "ts_us", "price", "pane_no", "tick_count", "total", "deadline"
        )
        schema = PANES.replace("window_start TIMESTAMP", "window_us LONG")
        out = scan_sorted_groups(rows, ["symbol", "window_us"], ["seq", "ts_us"], lambda: _LivePanes(hard, soft, wait_us), schema)
        out = out.withColumn("window_start", F.timestamp_micros("window_us")).withColumn("period", period_of(F.col("window_start")))
        write_changes(out.drop("window_us"), table_dir, batch_id)
        ticks.unpersist()

    ticks = valid_ticks(read_stream(spark, source, TICKS_SCHEMA, max_files=max_files))
    return run(ticks.writeStream.foreachBatch(fill), checkpoint_dir, trigger)


def read_panes(spark: SparkSession, table_dir: str, size: str = "60s", delay: str = "5s", ended: bool = False) -> DataFrame:
    """Panes closed by a price fall or by their window's end, which is ``delay`` behind the
    start of the latest window; when the feed has ``ended``, the open ones too."""
    panes = newest(all_rows(spark, table_dir, PANES), [*WINDOW, "pane_no"]).where("tick_count > 0")
    if not ended:
        latest = panes.agg(F.max(F.unix_micros("window_start"))).first()[0] or 0
        over = F.unix_micros("window_start") + duration_micros(size) + duration_micros(delay) <= latest
        panes = panes.where(F.col("closed") | over)
    return panes.select(*WINDOW, "pane_no", "tick_count", "avg_price")
