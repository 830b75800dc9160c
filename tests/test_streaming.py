"""Streaming jobs on small landing folders, stopped and restarted from their
checkpoint between two arrivals of files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventide.operators import partitioning
from eventide.sources.behaviors import BEHAVIORS_SCHEMA
from eventide.sources.keyed_lines import KEYED_LINES_SCHEMA
from eventide.sources.orders import SHOP_ORDERS_SCHEMA
from eventide.sources.ticks import TICKS_SCHEMA, timed_ticks, valid_ticks
from eventide.streaming import changes, ingest, joins, sales, stateful, timers, windows


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="eventide-stream-test-")


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(folder)


def test_tick_ingest_resumes_without_repeats(spark, run_dir):
    src = f"{run_dir}/in"
    first = [(1, "A", "20200108", "093001", 1.0, 1), (2, "A", "20200108", "250000", 1.0, 1)]
    second = [(3, "B", "20200108", "093002", 2.0, 5), (4, "B", "20200108", "093003", None, 5)]
    _land(spark, first, TICKS_SCHEMA, f"{src}/p1")
    start = lambda: ingest.ingest_ticks_stream(spark, f"{src}/*", f"{run_dir}/t", f"{run_dir}/q", f"{run_dir}/ck")
    start()
    _land(spark, second, TICKS_SCHEMA, f"{src}/p2")
    start()
    start()  # nothing new: a third start adds nothing
    typed = ingest.read_batched_table(spark, f"{run_dir}/t", ["seq"])
    quarantined = ingest.read_batched_table(spark, f"{run_dir}/q", ["seq", "reason"])
    assert sorted(r.seq for r in typed.collect()) == [1, 3]
    assert sorted(r.seq for r in quarantined.collect()) == [2, 4]


def test_running_counts_and_patterns_carry_state(spark, run_dir):
    src = f"{run_dir}/in"
    rows = [(1, 7, 1, 1, "pv", 100), (2, 7, 1, 1, "pv", 101), (3, 8, 1, 1, "pv", 102),
            (4, 7, 1, 1, "buy", 103), (5, 7, 1, 1, "pv", 104), (6, 8, 1, 1, "buy", 105)]
    _land(spark, rows[:3], BEHAVIORS_SCHEMA, f"{src}/p1")
    rules = spark.createDataFrame([(0, "pv", "buy")], "valid_from long, first_behavior string, second_behavior string")

    def start():
        stateful.running_behavior_count_stream(spark, f"{src}/*", f"{run_dir}/counts", f"{run_dir}/ck1")
        stateful.pattern_matches_stream(spark, f"{src}/*", rules, f"{run_dir}/matches", f"{run_dir}/ck2")

    start()
    _land(spark, rows[3:], BEHAVIORS_SCHEMA, f"{src}/p2")
    start()
    counts = {r.seq: r.behavior_count for r in spark.read.parquet(f"{run_dir}/counts").collect()}
    assert counts == {1: 1, 2: 2, 3: 1, 4: 1, 5: 3, 6: 1}
    matches = sorted((r.seq, r.user_id) for r in spark.read.parquet(f"{run_dir}/matches").collect())
    assert matches == [(4, 7), (6, 8)]


def test_daily_totals_count_copies_once(spark, run_dir):
    src = f"{run_dir}/in"
    a = ("o1", 1, 10.10, "2026-04-01 08:00:00:000", "toys")
    b = ("o2", 2, 5.05, "2026-04-01 09:00:00:000", "toys")
    _land(spark, [a, b], SHOP_ORDERS_SCHEMA, f"{src}/p1")
    start = lambda: sales.daily_category_totals_stream(spark, f"{src}/*", f"{run_dir}/totals", f"{run_dir}/ck")
    start()
    # A redelivered copy of o1 and a new order arrive later.
    _land(spark, [a, ("o3", 3, 1.00, "2026-04-01 10:00:00:000", "toys")], SHOP_ORDERS_SCHEMA, f"{src}/p2")
    start()
    rows = sales.read_latest(spark, f"{run_dir}/totals").collect()
    assert len(rows) == 1
    assert (float(rows[0].total_amount), rows[0].order_count) == (16.15, 3)


def test_ohlc_stream_emits_closed_windows(spark, run_dir):
    src = f"{run_dir}/in"
    _land(spark, [(1, "A", "20200108", "093001", 1.0, 1), (2, "A", "20200108", "093002", 3.0, 1)], TICKS_SCHEMA, f"{src}/p1")
    start = lambda: windows.ohlc_stream(spark, f"{src}/*", f"{run_dir}/bars", f"{run_dir}/ck")
    start()
    _land(spark, [(3, "A", "20200108", "093030", 2.0, 1)], TICKS_SCHEMA, f"{src}/p2")
    start()
    _land(spark, [(4, "A", "20200108", "093050", 2.0, 1)], TICKS_SCHEMA, f"{src}/p3")
    start()
    bars = spark.read.parquet(f"{run_dir}/bars").collect()
    first = [b for b in bars if b.window_start.second == 0]
    assert len(first) == 1 and (first[0].open, first[0].high, first[0].close, first[0].tick_count) == (1.0, 3.0, 3.0, 2)


def test_window_pairs_wait_for_the_window_and_for_late_rows(spark, run_dir):
    src = f"{run_dir}/in"

    def arrive(part, rows):
        lines = [(channel, seq, 0, f"k {seconds * 1000} {seq}") for channel, seq, seconds in rows]
        _land(spark, lines, KEYED_LINES_SCHEMA, f"{src}/{part}")
        joins.window_join_stream(spark, f"{src}/*", f"{run_dir}/join", f"{run_dir}/ck")

    def pairs(**how):
        return sorted((r.left_seq, r.right_seq) for r in joins.read_window_pairs(spark, f"{run_dir}/join", **how).collect())

    arrive("p1", [("left", 1, 1), ("right", 2, 2)])
    assert pairs() == [] and pairs(ended=True) == [(1, 2)]
    # One channel alone doesn't close a window.
    arrive("p2", [("left", 3, 75)])
    assert pairs() == []
    arrive("p3", [("right", 4, 76)])
    assert pairs() == [(1, 2)] and pairs(ended=True) == [(1, 2), (3, 4)]
    arrive("p4", [("right", 5, 3), ("left", 6, 4)])
    assert pairs() == [(1, 2), (1, 5), (6, 2), (6, 5)]


def test_late_ticks_correct_published_bars(spark, run_dir):
    src = f"{run_dir}/in"

    def arrive(part, rows):
        _land(spark, [(seq, "A", "20200108", at, price, 1) for seq, at, price in rows], TICKS_SCHEMA, f"{src}/{part}")
        windows.complete_bars_stream(spark, f"{src}/*", f"{run_dir}/bars", f"{run_dir}/ck")
        bars = windows.read_bars(spark, f"{run_dir}/bars").orderBy("window_start").collect()
        return [(b.open, b.high, b.low, b.close, b.tick_count) for b in bars]

    assert arrive("p1", [(1, "093001", 2.0)]) == []
    assert arrive("p2", [(2, "093011", 3.0)]) == [(2.0, 2.0, 2.0, 2.0, 1)]
    assert arrive("p3", [(3, "093002", 5.0)]) == [(2.0, 5.0, 2.0, 5.0, 2)]


def test_late_status_corrects_enriched_ticks(spark, run_dir):
    ticks, statuses = f"{run_dir}/ticks", f"{run_dir}/statuses"
    second = 1578447000000  # 09:30:00 at UTC+8 on 2020-01-08

    def enriched():
        joins.enrich_sentiment_stream(spark, f"{ticks}/*", f"{statuses}/*", f"{run_dir}/out", f"{run_dir}/ck")
        return sorted((r.seq, r.media_status) for r in joins.read_enriched(spark, f"{run_dir}/out").collect())

    schema = "seq BIGINT, symbol STRING, ts_ms BIGINT, status STRING"
    _land(spark, [(1, "A", "20200108", "093001", 1.0, 1), (2, "A", "20200108", "093005", 1.0, 1)], TICKS_SCHEMA, f"{ticks}/p1")
    _land(spark, [(1, "A", second + 3000, "NORMAL")], schema, f"{statuses}/p1")
    assert enriched() == [(2, "NORMAL")]
    _land(spark, [(2, "A", second, "POSITIVE"), (3, "A", second + 4000, "POSITIVE")], schema, f"{statuses}/p2")
    assert enriched() == [(1, "POSITIVE"), (2, "POSITIVE")]


def test_live_ticks_are_parsed_once(spark):
    good = (1, "A", "20200108", "093001", 1.0, 1)
    bad = [(2, "A", "20200230", "093001", 1.0, 1), (3, "A", "20200108", None, 1.0, 1), (4, "A", *good[2:4], None, 1), (5, "A", *good[2:5], None)]
    raw = spark.createDataFrame([good, *bad], TICKS_SCHEMA)
    timed = timed_ticks(raw)
    assert timed._jdf.queryExecution().executedPlan().toString().count("gettimestamp") == 1
    assert timed.count() == 5 and timed.where("ts IS NOT NULL").collect() == valid_ticks(raw).collect() != []


def test_alerts_wait_for_the_clock_across_restarts(spark, run_dir):
    src = f"{run_dir}/in"

    def arrive(part, rows):
        _land(spark, [(seq, symbol, "20200108", at, price, 1) for seq, symbol, at, price in rows], TICKS_SCHEMA, f"{src}/{part}")
        timers.rising_alerts_stream(spark, f"{src}/*", f"{run_dir}/out", f"{run_dir}/ck")
        return alerts()

    def alerts(**how):
        return sorted((r.symbol, r.alert_ts.second) for r in timers.read_alerts(spark, f"{run_dir}/out", **how).collect())

    # A's timer for second 5 and B's for second 6 are open when the job stops.
    assert arrive("p1", [(1, "A", "093001", 2.0), (2, "B", "093001", 2.0), (3, "A", "093002", 2.0), (4, "B", "093003", 3.0)]) == []
    assert alerts(ended=True) == [("A", 5), ("B", 6)]
    # B falls in time; the clock, not a tick of A, lets A's timer fire.
    assert arrive("p2", [(5, "B", "093005", 1.0), (6, "B", "093007", 1.0)]) == [("A", 5)]
    assert arrive("p3", [(7, "A", "093008", 3.0)]) == [("A", 5)]
    assert alerts(ended=True) == [("A", 5), ("A", 11), ("B", 10)]


def test_late_rows_update_counts_across_restarts(spark, run_dir):
    src = f"{run_dir}/in"

    def arrive(part, rows):
        _land(spark, [("left", seq, 0, f"k {ms} 1") for seq, ms in rows], KEYED_LINES_SCHEMA, f"{src}/{part}")
        timers.late_updates_stream(spark, f"{src}/*", f"{run_dir}/out", f"{run_dir}/ck")
        return counts()

    def counts(**how):
        rows = timers.read_late_updates(spark, f"{run_dir}/out", **how).collect()
        return sorted((r.window_start.second, r.row_count, r.tag) for r in rows)

    assert arrive("p1", [(1, 1000), (2, 2000), (3, 9999)]) == []
    # The watermark reaches the end of the first window, which then gets a late row.
    assert arrive("p2", [(4, 10000)]) == [(0, 2, "first")]
    assert arrive("p3", [(5, 3000), (6, 14999)]) == [(0, 2, "first"), (0, 3, "updated")]
    # One more in time, then one beyond the allowed lateness.
    got = arrive("p4", [(7, 4000), (8, 15000), (9, 4000)])
    assert got == [(0, 2, "first"), (0, 3, "updated"), (0, 4, "updated"), (5, 1, "first")]
    assert counts(ended=True) == [*got[:3], (5, 1, "first"), (10, 2, "first"), (15, 1, "first")]


def test_bars_of_a_large_batch_are_made_in_many_tasks(spark, run_dir, monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 100)
    rows = [(i, f"S{i % 50}", "20200108", f"09{i // 50:02d}00", 1.0, 1) for i in range(3000)]
    _land(spark, rows, TICKS_SCHEMA, f"{run_dir}/in/p1")
    windows.complete_bars_stream(spark, f"{run_dir}/in/*", f"{run_dir}/bars", f"{run_dir}/ck")
    parts = spark.read.parquet(f"{run_dir}/bars").groupBy(F.input_file_name()).count()
    bars = windows.read_bars(spark, f"{run_dir}/bars", ended=True).groupBy(F.spark_partition_id()).count()
    for sizes in (parts.toPandas()["count"], bars.toPandas()["count"]):
        assert sizes.sum() == 3000 and sizes.max() < 300


def test_open_bars_are_shared_by_as_many_tasks_as_waiting_ticks_need(spark, run_dir, monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 100)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    rows = [(i, f"S{i % 50}", "20200108", f"09{i // 50:02d}00", 1.0, 1) for i in range(2000)]
    _land(spark, rows, TICKS_SCHEMA, f"{run_dir}/in/p1")
    windows.ohlc_stream(spark, f"{run_dir}/in/*", f"{run_dir}/bars", f"{run_dir}/ck")
    assert len([name for name in os.listdir(f"{run_dir}/ck/state/0") if name.isdigit()]) == 20
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_several_tasks_write_a_large_period(spark, run_dir):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20k")
    try:
        changes.write_changes(spark.range(40_000, numPartitions=8).selectExpr("id", "id div 39000 AS period"), f"{run_dir}/t", 0)
    finally:
        spark.conf.set(size, before)
    files = {p: len([f for f in os.listdir(f"{run_dir}/t/batch_id=0/period={p}") if f.startswith("part-")]) for p in (0, 1)}
    assert files[0] > 3 and files[1] == 1
    assert spark.read.parquet(f"{run_dir}/t").count() == 40_000
