"""The bucketed (hot-key) paths give exactly what a single ordered window
gives. Small bucket spans force every key across many slices, the way a key
holding a third of a large table would be split."""

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators import asof, behavior, lateness, logs, partitioning, windows
from eventide.operators.scan import (
    first_of_key,
    previous,
    running_by_key,
    running_count,
    running_max,
    running_min,
    running_sum,
    sized_slices,
    span_bucket,
)
from eventide.plans import applog, market, shoppers
from eventide.plans.io import table_path
from eventide.sources import read_behaviors, read_sentiments, typed_sentiments
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def ticks(spark, data_root):
    return market.ticks(spark, f"{data_root}/sf0.01")


@pytest.mark.parametrize("span", [50, 997, 1 << 20])
def test_scan_matches_plain_window(spark, ticks, span):
    specs = [
        running_sum("vsum", F.col("volume").cast("bigint")),
        running_sum("vsum_before", F.col("volume").cast("bigint"), inclusive=False),
        running_count("n"),
        running_max("pmax", F.col("price")),
        running_min("pmin", F.col("price")),
        running_max("best", F.struct(F.col("price"), -F.col("seq"))),
        previous("prev_price", F.col("price")),
        first_of_key("first_ts", F.col("ts")),
    ]
    got = running_by_key(ticks, ["symbol"], ["seq"], specs, span_bucket("seq", span)).toPandas()
    w = Window.partitionBy("symbol").orderBy("seq")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = ticks.select(
        "seq",
        F.sum(F.col("volume").cast("bigint")).over(run).alias("vsum"),
        F.sum(F.col("volume").cast("bigint")).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("vsum_before"),
        F.row_number().over(w).cast("bigint").alias("n"),
        F.max("price").over(run).alias("pmax"),
        F.min("price").over(run).alias("pmin"),
        F.max(F.struct(F.col("price"), -F.col("seq"))).over(run).alias("best"),
        F.lag("price").over(w).alias("prev_price"),
        F.first("ts").over(w).alias("first_ts"),
    ).toPandas()
    got["best"] = got["best"].map(tuple)
    want["best"] = want["best"].map(tuple)
    assert_same_rows(got, want)


def test_global_watermark_matches_plain_window(spark, ticks):
    got = lateness.with_max_time(ticks, inclusive=False).select("seq", "_max_us").toPandas()
    from eventide.operators import scan

    small = running_by_key(
        ticks, [], ["seq"], [scan.running_max("_max_us", F.unix_micros("ts"), inclusive=False)], span_bucket("seq", 123)
    ).select("seq", "_max_us").toPandas()
    want = ticks.select(
        "seq", F.max(F.unix_micros("ts")).over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)).alias("_max_us")
    ).toPandas()
    assert_same_rows(got, want)
    assert_same_rows(small, want)


def test_asof_matches_plain_lookup(spark, data_root, ticks):
    s = typed_sentiments(read_sentiments(spark, table_path(f"{data_root}/sf0.01", "sentiments")))
    got = asof.enrich_latest(ticks, s).select("seq", "media_status").toPandas()
    events = ticks.select("seq", "symbol", "ts").toPandas().sort_values(["ts", "seq"])
    known = s.toPandas().sort_values(["ts", "seq"]).drop(columns="seq").rename(columns={"status": "media_status"})
    want = pd.merge_asof(events, known, on="ts", by="symbol").dropna(subset="media_status")
    assert_same_rows(got, want[["seq", "media_status"]])


def test_sized_slices_match_one_slice(spark, data_root):
    actions = read_behaviors(spark, table_path(f"{data_root}/sf0.01", "behaviors")).select("seq", "user_id", "behavior")
    sliced = sized_slices(actions, ["user_id"], "seq", rows_per_slice=50)
    sizes = sliced.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("slice").alias("slices")).toPandas()
    assert (sizes.loc[sizes["n"] <= 50, "slices"] == 1).all() and (sizes.loc[sizes["n"] > 500, "slices"] > 5).all()
    specs = [running_count("n"), previous("before", F.col("behavior"))]
    got = running_by_key(sliced, ["user_id"], ["seq"], specs, F.col("slice")).select("seq", "n", "before").toPandas()
    w = Window.partitionBy("user_id").orderBy("seq")
    want = actions.select("seq", F.row_number().over(w).cast("bigint").alias("n"), F.lag("behavior").over(w).alias("before"))
    assert_same_rows(got, want.toPandas())


def test_running_latest_small_buckets_match(spark, data_root):
    parsed = applog.parsed(spark, f"{data_root}/odd")
    big = logs.running_latest(parsed).toPandas()
    small = logs.running_latest(parsed, line_bucket=16).toPandas()
    assert_same_rows(small, big)


def test_rebalance_keeps_rows_and_balances(spark, data_root):
    out = shoppers.rebalance_behaviors(spark, f"{data_root}/sf0.01")
    sizes = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert len(sizes) == 4
    total = sum(r["count"] for r in sizes)
    assert all(0.9 * total / 4 <= r["count"] <= 1.1 * total / 4 for r in sizes)
    raw = read_behaviors(spark, table_path(f"{data_root}/sf0.01", "behaviors"))
    assert out.exceptAll(raw).count() == 0 and raw.exceptAll(out).count() == 0


def test_large_shares_are_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 500)
    rows = spark.range(9000).selectExpr("id AS seq", "id % 3 AS user_id", "id AS item_id", "1 AS category_id", "'pv' AS behavior", "id AS ts")
    rows.write.parquet(f"{tmp_path}/in/behaviors.parquet")
    out = shoppers.rebalance_behaviors(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    tasks = out.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert tasks.sum() == 9000 and tasks.max() < 600
    stored = spark.read.parquet(f"{tmp_path}/out/behaviors")
    shares = stored.groupBy("share").count().toPandas()["count"]
    assert len(shares) == 4 and shares.between(0.9 * 2250, 1.1 * 2250).all()
    assert_same_rows(stored.drop("share").toPandas(), rows.toPandas())


def test_tasks_that_order_actions_grow_in_number(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_ROWS", 100)
    actions = spark.range(5000).selectExpr("id AS seq", "id % 1000 AS user_id", "'pv' AS behavior", "id AS ts")
    for ordered in (behavior.with_previous(actions), behavior.running_behavior_count(actions)):
        sizes = ordered.groupBy(F.spark_partition_id()).count().toPandas()["count"]
        assert sizes.sum() == 5000 and sizes.max() < 300


def test_windows_of_many_items_are_made_in_many_tasks(spark, monkeypatch):
    actions = spark.range(3000).selectExpr("id % 700 AS item_id", "timestamp_seconds(id * 37) AS ts")
    views = lambda: windows.sliding_aggregate(actions, ["item_id"], "1h", "5min", {"views": ("count", None)}, many_keys=True)
    want = views().toPandas()
    monkeypatch.setattr(partitioning, "TASK_ROWS", 1000)
    assert_same_rows(views().toPandas(), want)
    sizes = views().groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert len(sizes) > 30 and sizes.max() < 3000
