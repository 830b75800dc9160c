"""The two state machines against a plain-Python replay over the whole table."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.operators import alerts
from eventide.plans import market


def _valid_ticks_pdf(spark, data_dir):
    t = market.ticks(spark, data_dir).select("seq", "symbol", F.unix_micros("ts").alias("us"), "price")
    return t.toPandas().sort_values("seq")


def replay_rising(pdf, interval_us=3_000_000):
    clock = None
    prev, pending = {}, {}
    out = []
    for r in pdf.itertuples(index=False):
        s = r.symbol
        t = pending.get(s)
        if t is not None and clock is not None and clock > t:
            out.append((s, t))
            pending[s] = None
        if s not in prev:
            prev[s] = r.price
        else:
            if r.price < prev[s]:
                pending[s] = None
            elif pending.get(s) is None:
                pending[s] = r.us + interval_us
            prev[s] = r.price
        clock = r.us if clock is None else max(clock, r.us)
    out.extend((s, t) for s, t in pending.items() if t is not None)
    return sorted(out)


def replay_panes(pdf, size=60_000_000, hard=0.05, soft=0.01, wait=10_000_000):
    out = []
    pdf = pdf.assign(ws=pdf["us"] // size * size)
    for (s, ws), g in pdf.groupby(["symbol", "ws"], sort=False):
        g = g.sort_values("seq")
        pane, prices, prev, deadline = 1, [], None, None
        for r in g.itertuples(index=False):
            if deadline is not None and r.us >= deadline:
                if prices:
                    out.append((s, ws, pane, len(prices), sum(prices) / len(prices)))
                    pane += 1
                prices, deadline = [], None
            prices.append(r.price)
            if prev is not None:
                if prev - r.price > hard * prev:
                    out.append((s, ws, pane, len(prices), sum(prices) / len(prices)))
                    pane, prices, deadline = pane + 1, [], None
                elif prev - r.price > soft * prev and deadline is None:
                    deadline = (r.us // wait + 1) * wait
            prev = r.price
        if prices:
            out.append((s, ws, pane, len(prices), sum(prices) / len(prices)))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rising_alerts_match_replay(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    got = sorted((r.symbol, r.us) for r in market.rising_price_alerts(spark, d).select("symbol", F.unix_micros("alert_ts").alias("us")).collect())
    assert got == replay_rising(_valid_ticks_pdf(spark, d))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drop_panes_match_replay(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    got = sorted(
        (r.symbol, r.ws, r.pane_no, r.tick_count, r.avg_price)
        for r in market.drop_triggered_avg(spark, d).select(
            "symbol", F.unix_micros("window_start").alias("ws"), "pane_no", "tick_count", "avg_price"
        ).collect()
    )
    want = replay_panes(_valid_ticks_pdf(spark, d))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4] and g[4] == pytest.approx(w[4])


def test_a_price_that_never_falls_reaches_the_machine_once_a_second(spark, monkeypatch):
    """100,000 made-up ticks in 50 seconds, a few of them late."""
    rows = spark.range(100_000).selectExpr("id AS seq", "'A' AS symbol", "id / 1000 AS price")
    late = F.when(F.col("seq") % 9_973 == 0, 8).otherwise(0)
    ticks = rows.withColumn("ts", F.timestamp_seconds(1_772_000_000 + F.floor(F.col("seq") / 2_000) - late))
    seen, scan = [], alerts.scan_sorted_groups
    monkeypatch.setattr(alerts, "scan_sorted_groups", lambda df, *rest: (seen.append(df.count()), scan(df, *rest))[1])
    got = sorted(r.us for r in alerts.rising_alert(ticks).select(F.unix_micros("alert_ts").alias("us")).collect())
    pdf = ticks.select("seq", "symbol", F.unix_micros("ts").alias("us"), "price").toPandas().sort_values("seq")
    assert got == [us for _, us in replay_rising(pdf)]
    assert seen[0] < 100
