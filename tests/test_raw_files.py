"""Raw text files cut into small pieces; all contents are made up."""

import random

import pytest
from pyspark.sql import functions as F

from eventide.plans.feeds import arrival_window_join
from eventide.plans.files import behavior_file, log_files
from eventide.sources.text_files import with_line_numbers
from eventide.sources.ticks import TICKS_SCHEMA, parse_ticks
from eventide.streaming.files import follow_ticks, read_followed_ticks


@pytest.fixture()
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_line_numbers_across_blocks(spark, tmp_path, small_blocks):
    """Odd line ends, empty lines and lines longer than a block, in several files."""
    pick = random.Random(2)
    files = {}
    for name in ("a.log", "b.log", "empty.log"):
        lines = [pick.choice(["", "\r", "2026-05-10 10:00:00\talive\tx", " \t", "é" * 900, "x\r"]) for _ in range(200)]
        files[name] = lines if name != "empty.log" else []
        (tmp_path / "logs").mkdir(exist_ok=True)
        (tmp_path / "logs" / name).write_bytes("".join(line + "\n" for line in files[name]).encode())
    rows = log_files(spark, f"{tmp_path}/logs", f"{tmp_path}/out").collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        got.setdefault(r.file_name.rsplit("/", 1)[1], []).append((r.line_no, r.raw))
    assert got == {name: list(enumerate(lines, 1)) for name, lines in files.items() if lines}
    assert {r.event_type for r in rows if r.ts is not None} == {"alive"}


def test_behavior_lines_are_typed_or_set_aside(spark, tmp_path, small_blocks):
    good = ["1,2,3,pv,0", "1,2,,buy,-5", "9223372036854775807,2,3, Odd ,1771628400"]
    bad = ["1,2,3,pv", "1,2,3,pv,0,", ",2,3,pv,0", "1,2,x,pv,0", "1,2,99999999999,pv,0", "1,2,3,pv,9223372036854775808", "1,2,3,pv,1\r", ""]
    lines = [*good, *bad] * 30
    (tmp_path / "actions.csv").write_bytes("".join(line + "\n" for line in lines).encode())
    typed, quarantine = behavior_file(spark, f"{tmp_path}/actions.csv", f"{tmp_path}/out")
    assert sorted(r.line_no for r in typed.collect()) == [i for i, line in enumerate(lines, 1) if line in good]
    assert sorted((r.line_no, r.line) for r in quarantine.collect()) == [(i, line) for i, line in enumerate(lines, 1) if line in bad]
    assert {r.behavior for r in typed.collect()} == {"pv", "buy", " Odd "}


def test_growing_file_is_read_once(spark, tmp_path):
    path = tmp_path / "ticks.csv"
    good, bad = "A,20260302,093000,1.25,100", "A,20260302,93000,1.25,100"
    text = "".join(f"{line}\n" for line in [good, bad, "", good, "B" * 3000 + ",20260302,093001,2.0,5", "A,20260302,093000,,1", good] * 4)
    at = 0
    for end in (10, 10, 60, 3000, 7001, len(text)):
        with path.open("a") as file:
            file.write(text[at:end])
        at = end
        follow_ticks(spark, str(path), f"{tmp_path}/out", f"{tmp_path}/ck", range_bytes=500)
        complete = text[:end].count("\n")
        if complete:
            valid, quarantine = read_followed_ticks(spark, f"{tmp_path}/out")
            numbers = sorted([r.line_no for r in valid.collect()] + [r.line_no for r in quarantine.collect()])
            assert numbers == list(range(1, complete + 1))
    lines = text.split("\n")
    assert {r.line_no: r.symbol for r in valid.collect()} == {i: x.split(",")[0] for i, x in enumerate(lines, 1) if x == good or x[:1] == "B"}


def test_widths_of_date_and_time_count_on_their_own(spark):
    rows = [(1, "A", "2026051", "1093000", 1.0, 1), (2, "A", "202605110", "93000", 1.0, 1), (3, "A", "20260511", "093000", 1.0, 1)]
    assert [r.seq for r in parse_ticks(spark.createDataFrame(rows, TICKS_SCHEMA))[0].collect()] == [3]


def test_plain_lines_meet_by_arrival(spark, tmp_path):
    lines = [("left", "k 1"), ("right", "k 2"), ("right", "k 3"), ("right", "k  3"), ("right", " k 3"), ("left", "k 99999999999"), ("right", "q 1"), ("left", None)]
    rows = [(channel, i, 9_999 if i < 2 else 10_000 if i == 2 else 5, line) for i, (channel, line) in enumerate(lines)]
    raw = spark.createDataFrame(rows, "channel string, seq long, arrived_ms long, line string")
    pairs = arrival_window_join(spark, raw, f"{tmp_path}/out").collect()
    assert [(r.left_seq, r.right_seq, r.left_value, r.right_value) for r in pairs] == [(0, 1, 1, 2)]
    set_aside = spark.read.parquet(f"{tmp_path}/out/lines").where("route = 'quarantine'").collect()
    assert sorted(r.seq for r in set_aside) == [3, 4, 5, 7]


def test_lines_are_numbered_where_they_are_read(spark):
    stored = spark.range(4000, numPartitions=4).selectExpr("'a.log' AS file_name", "string(id div 500) AS block_start", "id % 500 AS place", "id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = with_line_numbers(stored).groupBy(F.spark_partition_id()).agg(F.min("id"), F.max("id"), F.count_if(F.expr("line_no = id + 1"))).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(tuple(t)[1:] for t in tasks) == [(1000 * i, 1000 * i + 999, 1000) for i in range(4)]
