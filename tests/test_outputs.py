"""Stored outputs of jobs, the live sales board over late orders, and Kafka options."""

from pyspark.sql import functions as F

from eventide.operators import partitioning
from eventide.operators.sales import category_sales, dashboard
from eventide.plans import applog, feeds, market
from eventide.sources.keyed_lines import parse_keyed_lines
from eventide.sources.orders import SHOP_ORDERS_SCHEMA
from eventide.streaming import kafka
from eventide.streaming.sales import counted_order_stream, read_board, sales_board_stream


def test_late_orders_keep_the_board_whole(spark, tmp_path):
    batches = [["08:00:00", "12:00:00"], ["09:00:00"], ["23:59:50"]]
    source, rows = tmp_path / "in", []
    for i, times in enumerate(batches):
        new = [(f"o{i}{j}", 1, 10.0 + i, f"2026-04-01 {t}:000", "food") for j, t in enumerate(times)]
        rows += new
        spark.createDataFrame(new, SHOP_ORDERS_SCHEMA).write.parquet(str(source / f"b{i}"))
        sales_board_stream(spark, str(source / "*"), str(tmp_path / "out"), str(tmp_path / "checkpoint"), every="600s")
        found = {(r.as_of, r.total_amount) for r in read_board(spark, str(tmp_path / "out")).collect()}
        orders = counted_order_stream(spark.createDataFrame(rows, SHOP_ORDERS_SCHEMA))
        latest = orders.selectExpr("max(unix_micros(ts)) - 5000000").first()[0]
        want = dashboard(category_sales(orders, "600s")).where(f"unix_micros(as_of) <= {latest}")
        assert found == {(r.as_of, r.total_amount) for r in want.collect()} and len(found) >= 23


def test_board_writes_only_the_days_it_touches(spark, tmp_path):
    days = ["2026-04-01", "2026-04-02", "2026-04-03", "2026-04-02"]
    for i, day in enumerate(days):
        order = [(f"o{i}", 1, 10.0, f"{day} 12:00:00:000", "food")]
        spark.createDataFrame(order, SHOP_ORDERS_SCHEMA).write.parquet(str(tmp_path / f"in/b{i}"))
        sales_board_stream(spark, str(tmp_path / "in/*"), str(tmp_path / "out"), str(tmp_path / "checkpoint"), every="3600s")
    for table in ("board", "intervals"):
        written = spark.read.parquet(str(tmp_path / "out" / table)).groupBy("batch_id").agg(F.collect_set("period")).collect()
        first = min(p[0] for _, p in written)
        assert sorted((b, [x - first for x in p]) for b, p in written) == [(0, [0]), (1, [1]), (2, [2]), (3, [1])]
    last = read_board(spark, str(tmp_path / "out"), ended=True).groupBy("day_start").agg(F.max("total_amount").alias("total"))
    assert [float(r.total) for r in last.orderBy("day_start").collect()] == [10.0, 20.0, 10.0]


def test_outputs_of_split_ticks(spark, data_root, tmp_path):
    routes = market.split_by_volume(spark, f"{data_root}/sf0.001", str(tmp_path))
    large, main = spark.read.parquet(f"{tmp_path}/large"), spark.read.parquet(f"{tmp_path}/main")
    assert large.columns == ["seq", "symbol", "price", "ts", "volume"] and main.columns == ["seq", "label"]
    assert {r.seq for r in large.collect()} == {r.seq for r in routes.where("route = 'large'").collect()}
    assert {r.seq for r in main.collect()} == {r.seq for r in routes.where("route = 'main'").collect()}
    assert main.select("label").distinct().count() == 1


def test_outputs_of_the_log_job(spark, data_root, tmp_path):
    routed = applog.event_log_etl(spark, f"{data_root}/sf0.001", str(tmp_path))
    alive, visit = spark.read.parquet(f"{tmp_path}/alive"), spark.read.parquet(f"{tmp_path}/visit")
    assert "role_name" in alive.columns and "oaid" not in alive.columns
    assert "oaid" in visit.columns and "role_name" not in visit.columns
    assert alive.count() + visit.count() == routed.count() > 0


def test_times_beyond_timestamps_are_quarantined(spark):
    lines = [("left", 1, 0, "a 9223372036854775 1"), ("left", 2, 0, "a 9223372036854776 1"), ("left", 3, 0, "a 9223372036854775807 1")]
    valid, quarantine = parse_keyed_lines(spark.createDataFrame(lines, "channel string, seq long, arrived_ms long, line string"))
    assert [r.seq for r in valid.select("seq").collect()] == [1]
    assert {r.seq: r.reason for r in quarantine.collect()} == dict.fromkeys((2, 3), "epoch_ms beyond timestamps")


def test_one_key_is_spread_over_its_half(spark):
    rows = spark.range(10_000).selectExpr("id", "IF(id % 10 = 0, 'a1', 'abc') AS k")
    counts = {r["bucket"]: r["count"] for r in partitioning.route_by_key_class(rows, "k", ["id"]).groupBy("bucket").count().collect()}
    assert sum(counts.values()) == 10_000 and counts[0] + counts[1] == 1_000
    assert abs(counts[0] - counts[1]) < 150 and abs(counts[2] - counts[3]) < 450


def test_kafka_reads_all_records_unless_told_otherwise():
    options = kafka.kafka_options("host:9092", "applog", group="g", session_timeout_ms=5_000)
    assert options["kafka.group.id"] == "g" and options["kafka.session.timeout.ms"] == "5000"
    assert "maxOffsetsPerTrigger" not in options
    assert kafka.kafka_options("host:9092", "applog", poll_size=30)["maxOffsetsPerTrigger"] == "30"


def test_ingest_stores_every_row_once(spark, data_root, tmp_path):
    """Typed and rejected rows together are all rows, each on its own route."""
    d = f"{data_root}/odd"
    market.ingest_ticks(spark, d, str(tmp_path / "ticks"))
    feeds.parse_keyed_lines_job(spark, d, str(tmp_path / "lines"))
    rejected = market.tick_quarantine(spark, str(tmp_path / "ticks/ticks"))
    assert rejected.where("reason IS NULL").count() == 0
    for table, written in (("ticks", "ticks/ticks"), ("keyed_lines", "lines/keyed_lines")):
        stored = spark.read.parquet(str(tmp_path / written))
        assert stored.count() == spark.read.parquet(f"{d}/{table}.parquet").count()
        assert stored.where("(route = 'typed') <> (reason IS NULL) OR (route = 'typed') <> (ts IS NOT NULL)").count() == 0
