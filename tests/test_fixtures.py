"""Small cases with results worked out by hand from the operators' definitions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eventide.operators import alerts, asof, behavior, joins, lateness, partitioning, running, sales, windows
from eventide.operators.scan import first_of_key, running_by_key, running_sum
from eventide.sources.ticks import parse_ticks
from tests.helpers import fixture_ticks, tick_rows

UTC = dt.timezone.utc


def _ts(epoch_s: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(epoch_s, UTC).replace(tzinfo=None)


def _sec(ts) -> int:
    return ts.second


def test_ohlc_vwap_on_fixture(spark):
    t = fixture_ticks(spark)
    bars = {(r.symbol, _sec(r.window_start)): r for r in windows.ohlc(t, "5s").collect()}
    assert len(bars) == 6
    aapl5 = bars[("US2.AAPL", 5)]
    assert (aapl5.open, aapl5.high, aapl5.low, aapl5.close, aapl5.tick_count) == (297.33, 297.35, 10.31, 10.31, 5)
    aapl0 = bars[("US2.AAPL", 0)]
    assert (aapl0.open, aapl0.close, aapl0.tick_count) == (297.26, 297.31, 5)
    baba = bars[("US1.BABA", 15)]
    assert (baba.open, baba.high, baba.low, baba.close) == (216.53, 216.53, 216.52, 216.52)
    v = {(r.symbol, _sec(r.window_start)): r for r in windows.vwap(t, "5s").collect()}
    assert v[("US2.AAPL", 5)].volume == 501
    assert v[("US2.AAPL", 5)].vwap == pytest.approx(240.044551, abs=1e-6)
    assert v[("US1.BABA", 15)].vwap == pytest.approx(216.5225)


def test_ticks_parse_in_utc_plus_8_and_quarantine(spark):
    raw = tick_rows(
        spark,
        [
            ("X", "20200108", "093003", 1.0, 1),
            ("X", "20200230", "093003", 1.0, 1),  # no such date
            ("X", "20200108", "240000", 1.0, 1),  # hour 24
            ("X", "20200108", "9:30:0", 1.0, 1),
            ("X", "20200108", "93000", 1.0, 1),
            ("X", "20200108", "093003", None, 1),
            ("X", "20200108", "093003", 1.0, None),
            ("X", "20200108", "093003", 1.0, 0),  # volume 0 is valid
        ],
    )
    valid, quarantine = parse_ticks(raw)
    got = valid.collect()
    assert [r.seq for r in got] == [1, 8]
    assert got[0].ts == dt.datetime(2020, 1, 8, 1, 30, 3)
    assert got[0].media_status == ""
    assert sorted(r.seq for r in quarantine.collect()) == [2, 3, 4, 5, 6, 7]


def test_window_counts_modes_and_large_trades(spark):
    t = fixture_ticks(spark)
    counts = sorted(r.tick_count for r in windows.window_count(t, "5s").collect())
    assert counts == [3, 5, 6, 9]
    modes = {_sec(r.window_start): r.mode_price for r in windows.window_mode(t, "5s").where("symbol = 'US2.AAPL'").collect()}
    assert modes == {0: 297.26, 5: 10.31, 10: 290.43}
    assert sorted(r.seq for r in t.where(F.col("volume") > 100).collect()) == [10, 12, 13, 14]


def test_running_max_and_daily_summary(spark):
    t = fixture_ticks(spark)
    last = running.running_max_price(t).where("symbol = 'US2.AAPL'").orderBy(F.desc("seq")).first()
    assert (last.max_price, last.first_volume) == (297.44, 100)
    day = windows.tick_summary(t, "1d", offset="-8h").where("symbol = 'US2.AAPL'").first()
    assert (day.last_price, day.volume) == (297.44, 1304)
    assert day.window_start == dt.datetime(2020, 1, 7, 16, 0)


def test_rising_alerts_on_fixture(spark):
    t = fixture_ticks(spark)
    got = sorted((r.symbol, _sec(r.alert_ts)) for r in alerts.rising_alert(t, "3s").collect())
    assert got == [("US1.AMZN", 18), ("US1.BABA", 19), ("US2.AAPL", 6), ("US2.AAPL", 17)]


def test_drop_triggered_panes_on_fixture(spark):
    t = fixture_ticks(spark)
    panes = alerts.drop_triggered_avg(t, "60s").where("symbol = 'US2.AAPL'").orderBy("pane_no").collect()
    assert [(p.pane_no, p.tick_count) for p in panes] == [(1, 10), (2, 3)]
    assert panes[0].avg_price == pytest.approx(268.601)
    assert panes[1].avg_price == pytest.approx(295.08)
    others = alerts.drop_triggered_avg(t, "60s").where("symbol <> 'US2.AAPL'").collect()
    assert all(p.pane_no == 1 for p in others) and len(others) == 3


def test_running_sum_keeps_first_row_columns(spark):
    df = spark.createDataFrame(
        [(1, 0, 0, 0), (2, 0, 1, 1), (3, 0, 2, 2), (4, 1, 0, 6), (5, 1, 1, 7), (6, 1, 0, 8)], "seq long, k int, a int, b int"
    )
    out = running_by_key(df, ["k"], ["seq"], [running_sum("a_sum", F.col("a")), first_of_key("b_first", F.col("b"))])
    rows = out.orderBy("seq").collect()
    assert [r.a_sum for r in rows] == [0, 1, 3, 0, 1, 1]
    assert [r.b_first for r in rows] == [0, 0, 0, 6, 6, 6]


def test_count_blocks(spark):
    df = spark.createDataFrame([(i + 1, 1, v) for i, v in enumerate([3, 5, 7, 4, 2])], "seq long, k long, volume long")
    avg = running.count_blocks(df, "k", 2).orderBy("block_no").collect()
    assert [r.value_sum // 2 for r in avg] == [4, 5]
    words = ["haha"] * 2 + ["hehe"] * 3 + ["hihi"] * 3
    w = spark.createDataFrame([(i + 1, x, 1) for i, x in enumerate(words)], "seq long, word string, volume int")
    got = sorted((r.word, r.value_sum) for r in running.count_blocks(w, "word", 3).collect())
    assert got == [("hehe", 3), ("hihi", 3)]


def test_behaviour_fixture(spark):
    base = 1512057600
    rows = [(1, 1, "pv", 0), (2, 2, "pv", 3), (3, 2, "pv", 4), (4, 2, "buy", 6), (5, 1, "buy", 6)]
    actions = spark.createDataFrame(
        [(s, u, 10, 1, b, base + t) for s, u, b, t in rows],
        "seq long, user_id long, item_id long, category_id int, behavior string, ts long",
    )
    rules = spark.createDataFrame([(0, "pv", "buy")], "valid_from long, first_behavior string, second_behavior string")
    assert [r.user_id for r in behavior.match_pattern(actions, rules).orderBy("seq").collect()] == [2, 1]
    counts = behavior.running_behavior_count(actions).orderBy("seq").collect()
    assert [r.behavior_count for r in counts] == [1, 1, 2, 1, 1]
    first = {r.user_id: r.seconds for r in behavior.time_to_first_buy(actions).collect()}
    assert first == {1: 6, 2: 3}


def test_rule_replacement_and_gaps(spark):
    # The second rule replaces the first from t=100; rows before any rule match nothing.
    actions = spark.createDataFrame(
        [(1, 7, "pv", 5), (2, 7, "buy", 10), (3, 7, "pv", 110), (4, 7, "buy", 120), (5, 7, "cart", 130), (6, 7, "buy", 140)],
        "seq long, user_id long, behavior string, ts long",
    )
    rules = spark.createDataFrame(
        [(8, "pv", "buy"), (100, "cart", "buy")], "valid_from long, first_behavior string, second_behavior string"
    )
    got = [(r.seq, r.first_behavior) for r in behavior.match_pattern(actions, rules).orderBy("seq").collect()]
    assert got == [(2, "pv"), (6, "cart")]


def test_sessions_merge_at_exact_gap(spark):
    actions = spark.createDataFrame(
        [(1, 1, "pv", 0), (2, 1, "buy", 1800), (3, 1, "pv", 3601), (4, 2, "pv", 50)],
        "seq long, user_id long, behavior string, ts long",
    )
    got = sorted((r.user_id, r.actions, r.buys) for r in behavior.user_sessions(actions, 1800).collect())
    assert got == [(1, 1, 0), (1, 2, 1), (2, 1, 0)]


def _keyed(spark, rows):
    return spark.createDataFrame(
        [(i + 1, k, _ts(ms / 1000), v) for i, (k, ms, v) in enumerate(rows)], "seq long, key string, ts timestamp, value int"
    )


def test_window_join_cogroup_interval(spark):
    left = _keyed(spark, [("a", 1000, 1), ("a", 2000, 2), ("a", 11000, 11)])
    right = _keyed(spark, [("a", 3000, 3), ("a", 21000, 21)]).withColumn("seq", F.col("seq") + 10)
    pairs = sorted((r.left_value, r.right_value) for r in joins.window_join(left, right).collect())
    assert pairs == [(1, 3), (2, 3)]
    groups = sorted((list(r.left_values), list(r.right_values)) for r in joins.window_cogroup(left, right).collect())
    assert groups == [([], [21]), ([1, 2], [3]), ([11], [])]
    l2 = _keyed(spark, [("a", 100, 0)])
    r2 = _keyed(spark, [("a", 94, 1), ("a", 95, 2), ("a", 110, 3), ("a", 111, 4)])
    got = sorted(r.right_value for r in joins.interval_join(l2, r2, bucket="10ms").collect())
    assert got == [2, 3]


def test_asof_enrichment(spark):
    ticks = spark.createDataFrame(
        [(i + 1, "S", _ts(s), 1.0, 1) for i, s in enumerate([1, 2, 3, 5])], "seq long, symbol string, ts timestamp, price double, volume int"
    )
    st = spark.createDataFrame(
        [(1, "S", _ts(2), "NORMAL"), (2, "S", _ts(4), "POSITIVE")], "seq long, symbol string, ts timestamp, status string"
    )
    got = sorted((r.seq, r.media_status) for r in asof.enrich_latest(ticks, st).collect())
    assert got == [(2, "NORMAL"), (3, "NORMAL"), (4, "POSITIVE")]


def test_watermarks_and_window_members(spark):
    secs = [0, 3, 6, 9, 12, 15, 18, 20, 23, 27, 28, 30]
    base = 1672502400
    df = _keyed(spark, [("k", (base + s) * 1000, 0) for s in secs])
    members = {r.seq: r for r in lateness.window_members(df, "5s", "5s").collect()}
    close = {secs[seq - 1]: (r.close_watermark - _ts(base)).total_seconds() if r.close_watermark else None
             for seq, r in members.items()}
    assert close == {0: 7, 3: 7, 6: 10, 9: 10, 12: 15, 15: 22, 18: 22, 20: 25, 23: 25, 27: None, 28: None, 30: None}
    audit = lateness.watermark_audit(df, "5s").orderBy("seq").collect()
    assert [(r.watermark - _ts(base)).total_seconds() for r in audit] == [s - 5 for s in secs]
    assert not any(r.is_late for r in audit)


def test_late_updates(spark):
    df = _keyed(spark, [("k", s * 1000, 0) for s in [1, 2, 11, 3, 16, 4]])
    got = sorted((int(r.window_start.timestamp()) % 60, r.row_count, r.tag) for r in lateness.late_updates(df).collect())
    assert got == [(0, 2, "first"), (0, 3, "updated"), (10, 1, "first"), (15, 1, "first")]


def test_early_firing_sum(spark):
    base = 1547718200
    df = _keyed(spark, [("k", int((base + s) * 1000), 1) for s in [9, 9.5, 16, 17, 20, 22, 25, 27]])
    got = [(r.as_of - _ts(base)).total_seconds() for r in lateness.early_firing_sum(df).orderBy("as_of").collect()]
    sums = [r.value_sum for r in lateness.early_firing_sum(df).orderBy("as_of").collect()]
    assert got == [10, 20, 25, 30] and sums == [2, 4, 6, 8]
    start = lateness.early_firing_sum(df).first().window_start
    assert start == dt.datetime(2019, 1, 16, 16, 0)
    dense = lateness.early_firing_sum(df, dense=True).orderBy("as_of").collect()
    assert [r.value_sum for r in dense] == [2, 2, 4, 6, 8]


def test_sales_board_snapshot(spark):
    totals = [292.35, 158.36, 114.84, 172.78, 157.0, 304.14, 101.39, 313.77, 22.7, 143.94, 45.32, 252.45]
    orders = spark.createDataFrame(
        [(f"c{i:02d}", _ts(1700000000), Decimal(str(v))) for i, v in enumerate(totals)],
        "category string, ts timestamp, amount decimal(18,2)",
    )
    snaps = sales.category_sales(orders, "5s")
    one = snaps.where(F.col("as_of") == snaps.agg(F.min("as_of")).first()[0])
    board = sales.dashboard(one, 3).first()
    assert board.total_amount == Decimal("2079.04")
    assert [float(x) for x in board.top_amounts] == [313.77, 304.14, 292.35]
    assert snaps.count() == 12 * snaps.select("as_of").distinct().count()


def test_key_class_routing(spark):
    df = spark.createDataFrame(
        [(i + 1, k) for i, k in enumerate(["abc", "abc", "256", "xyz", "abc", "256"])], "id int, k string"
    )
    routed = partitioning.route_by_key_class(df, "k", ["id"], 4)
    got = {r.id: r.bucket for r in routed.collect()}
    assert {i for i, b in got.items() if b < 2} == {3, 6}
    again = {r.id: r.bucket for r in partitioning.route_by_key_class(df, "k", ["id"], 4).collect()}
    assert again == got
