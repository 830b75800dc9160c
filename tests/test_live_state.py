"""Live jobs that carry windows, sessions and rules from batch to batch. Small made-up
feeds are cut into batches of any size and must give what the whole feed gives."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.alerts import drop_triggered_avg
from eventide.operators import partitioning
from eventide.operators.behavior import match_pattern, running_behavior_count, time_to_first_buy, user_sessions
from eventide.operators.sessions import sessions_by_action
from eventide.operators.windows import sliding_bars, window_last_n
from eventide.sources.behaviors import BEHAVIORS_SCHEMA, PATTERNS_SCHEMA
from eventide.sources.ticks import TICKS_SCHEMA, valid_ticks
from eventide.streaming import panes, patterns, running, sessions, stateful
from eventide.streaming.changes import WHOLE_EVERY, state_before, write_state
from tests.conftest import assert_same_rows


def fed(spark, rows, schema, folder, cuts, start, number=0):
    """Land the rows in pieces that end at ``cuts``; run the job after each piece."""
    for i, (low, high) in enumerate(zip([0, *cuts], [*cuts, len(rows)]), number):
        spark.createDataFrame(rows[low:high], schema).coalesce(1).write.parquet(f"{folder}/p{i}")
        start()


@pytest.fixture(scope="module")
def tick_rows():
    """One minute is crossed back and forth by late ticks; prices jump and fall."""
    pick, price, rows = random.Random(4), 100.0, []
    for seq in range(300):
        price = max(50.0, price * pick.choice([1.001, 1.0, 0.985, 0.97, 0.93, 1.08]))
        second = min(3599, max(0, seq * 2 - pick.choice([0, 0, 0, 90])))
        rows.append((seq, pick.choice("AB"), "20260302", f"10{second // 60:02d}{second % 60:02d}", price, 10))
    return rows


@pytest.mark.parametrize("cuts", [[150], [3, 4, 120, 121, 290]])
def test_panes_and_last_ticks_go_on_after_a_cut(spark, tmp_path, tick_rows, cuts):
    def start():
        panes.drop_triggered_stream(spark, f"{tmp_path}/in/*", f"{tmp_path}/panes", f"{tmp_path}/c1")
        panes.last_n_stream(spark, f"{tmp_path}/in/*", f"{tmp_path}/last", f"{tmp_path}/c2", n=4)

    fed(spark, tick_rows, TICKS_SCHEMA, f"{tmp_path}/in", cuts, start)
    ticks = valid_ticks(spark.createDataFrame(tick_rows, TICKS_SCHEMA))
    live = panes.read_panes(spark, f"{tmp_path}/panes", ended=True).toPandas()
    assert live["pane_no"].max() > 3
    assert_same_rows(live, drop_triggered_avg(ticks).toPandas())
    assert_same_rows(panes.read_last_n(spark, f"{tmp_path}/last").toPandas(), window_last_n(ticks, n=4).toPandas())
    closed = panes.read_panes(spark, f"{tmp_path}/panes").count()
    assert 0 < closed < len(live)


def test_late_action_joins_two_sessions(spark, tmp_path):
    day = 86_400
    times = [day - 1000, day + 3000, 10 * day, day + 1200, day + 1200, -5, 2_000_000_000]
    rows = [(i, 1 + i // 6, 1, 1, "buy" if i % 2 else "pv", t) for i, t in enumerate(times)]
    start = lambda: sessions.user_sessions_stream(spark, f"{tmp_path}/in/*", f"{tmp_path}/out", f"{tmp_path}/ck")
    fed(spark, rows[:2], BEHAVIORS_SCHEMA, f"{tmp_path}/in", [1], start)
    assert sessions.read_sessions(spark, f"{tmp_path}/out").count() == 2
    fed(spark, rows[2:], BEHAVIORS_SCHEMA, f"{tmp_path}/in", [], start, number=2)
    got = sessions.read_sessions(spark, f"{tmp_path}/out").toPandas()
    # Both actions at one second lie 2200 s after the first and 1800 s before the second.
    assert_same_rows(got, user_sessions(spark.createDataFrame(rows, BEHAVIORS_SCHEMA)).toPandas())
    assert got["actions"].sum() == len(rows)


def test_long_gap_covers_later_short_ones(spark):
    rows = [(0, 1, 1, 1, "cart", 0), (1, 1, 1, 1, "pv", 100), (2, 1, 1, 1, "buy", 7200), (3, 1, 1, 1, "pv", 9001), (4, 1, 1, 1, "pv", 10_801)]
    for order in (rows, rows[::-1]):
        got = sessions_by_action(spark.createDataFrame(order, BEHAVIORS_SCHEMA), {"cart": 7200}).collect()
        # Half an hour after the purchase ends the first session, one second too early for the next action.
        found = sorted((int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.actions, r.buys) for r in got)
        base = found[0][0]
        assert [(s - base, e - base, a, b) for s, e, a, b in found] == [(0, 9000, 3, 1), (9001, 12_601, 2, 0)]


def test_rules_replaced_midway(spark, tmp_path):
    """A late rule takes over from its own time on, in actions that were there before."""
    pick = random.Random(8)
    actions = [(i, pick.randrange(3), 1, 1, pick.choice(["pv", "cart", "buy"]), 1000 + i * 10) for i in range(120)]
    rules = [(900, "pv", "buy"), (2000, "cart", "buy"), (1500, "pv", "cart")]

    def start():
        patterns.live_rules_stream(spark, f"{tmp_path}/actions/*", f"{tmp_path}/rules/*", f"{tmp_path}/out", f"{tmp_path}/ck")

    seen = []
    for i, (low, high) in enumerate([(0, 80), (80, 110), (110, 120)]):
        spark.createDataFrame(actions[low:high], BEHAVIORS_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/actions/p{i}")
        spark.createDataFrame(rules[i : i + 1], PATTERNS_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/rules/p{i}")
        start()
        want = match_pattern(spark.createDataFrame(actions[:high], BEHAVIORS_SCHEMA), spark.createDataFrame(rules[: i + 1], PATTERNS_SCHEMA))
        got = patterns.read_matches(spark, f"{tmp_path}/out").toPandas()
        assert_same_rows(got, want.toPandas())
        seen.append({(r.seq, r.first_behavior, r.second_behavior) for r in got.itertuples()})
    early = lambda matches: {m for m in matches if actions[m[0]][5] < 1500}
    assert early(seen[0]) == early(seen[2]) != set()
    assert seen[0] - seen[2]  # some were withdrawn


def test_state_keeps_untouched_keys(spark, tmp_path):
    schema = "key LONG, value LONG"
    for batch in range(WHOLE_EVERY * 2 + 3):
        rows = [(batch % 5, batch)] if batch != WHOLE_EVERY else []
        write_state(spark.createDataFrame(rows, schema), f"{tmp_path}/s", schema, ["key"], batch)
    got = {r.key: r.value for r in state_before(spark, f"{tmp_path}/s", schema, ["key"], WHOLE_EVERY * 2 + 3).collect()}
    assert got == {b % 5: b for b in range(WHOLE_EVERY * 2 + 3) if b != WHOLE_EVERY}


def test_sliding_bars_cover_each_tick_twelve_times(spark, tick_rows):
    ticks = valid_ticks(spark.createDataFrame(tick_rows, TICKS_SCHEMA))
    bars = sliding_bars(ticks)
    assert bars.agg(F.sum("tick_count")).first()[0] == 12 * len(tick_rows)
    assert bars.where("NOT (low <= open AND open <= high AND low <= close AND close <= high)").count() == 0
    assert bars.where("minute(window_start) != 0 OR window_end != window_start + INTERVAL 12 HOURS").count() == 0


@pytest.mark.parametrize("cuts", [[150], [3, 4, 120, 121, 290]])
def test_shoppers_state_is_one_row_for_each_key(spark, tmp_path, monkeypatch, cuts):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 10)
    pick = random.Random(7)
    rows = [(seq, pick.randrange(20), 1, 1, pick.choice(["pv", "pv", "cart", "buy"]), 1000 + seq) for seq in range(300)]
    actions, rules = spark.createDataFrame(rows, BEHAVIORS_SCHEMA), spark.createDataFrame([(0, "pv", "buy")], PATTERNS_SCHEMA)
    source = f"{tmp_path}/in"

    def start():
        stateful.running_behavior_count_stream(spark, f"{source}/*", f"{tmp_path}/counts", f"{tmp_path}/ck1")
        stateful.pattern_matches_stream(spark, f"{source}/*", rules, f"{tmp_path}/matches", f"{tmp_path}/ck2")
        running.time_to_first_buy_stream(spark, f"{source}/*", f"{tmp_path}/first", f"{tmp_path}/ck3")

    fed(spark, rows, BEHAVIORS_SCHEMA, source, cuts, start)
    for table, want in (
        ("counts", running_behavior_count(actions)), ("matches", match_pattern(actions, rules)), ("first", time_to_first_buy(actions))
    ):
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{table}").toPandas(), want.toPandas())
    state = state_before(spark, f"{tmp_path}/ck1/counts", stateful.COUNTS, ["user_id", "behavior"], len(cuts) + 1)
    want = actions.groupBy("user_id", "behavior").agg(F.count(F.lit(1)).alias("actions"))
    assert_same_rows(state.toPandas(), want.toPandas())
