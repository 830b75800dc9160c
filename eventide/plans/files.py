"""Jobs that read raw text files of any size into typed tables with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.io import ROUTE, output_dir, write_and_read, write_routed
from eventide.sources.behaviors import actions_in_lines
from eventide.sources.logs import parse_log_lines
from eventide.sources.text_files import BLOCK, PLACE, placed_lines, with_line_numbers


def log_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Parsed lines of the application's log files: ``file_name, line_no, ts, event_type, raw``."""
    root = output_dir(spark, "log_files", out_dir)
    parsed = parse_log_lines(placed_lines(spark, path), number=[BLOCK, PLACE]).drop("fields")
    return with_line_numbers(write_and_read(spark, parsed, f"{root}/lines"))


def behavior_file(spark: SparkSession, path: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantine)`` of an action file in the marketplace's five-field layout, both
    with the number of the line."""
    root = output_dir(spark, "behavior_file", out_dir)
    checked = actions_in_lines(placed_lines(spark, path))
    valid = F.col("reason").isNull()
    checked = checked.withColumn("line", F.when(~valid, F.col("line"))).withColumn(ROUTE, F.when(valid, "typed").otherwise("quarantine"))
    write_routed(checked, f"{root}/behaviors")
    rows = with_line_numbers(spark.read.parquet(f"{root}/behaviors"))
    typed = rows.where(F.col(ROUTE) == "typed").select("line_no", "user_id", "item_id", "category_id", "behavior", "ts")
    return typed, rows.where(F.col(ROUTE) == "quarantine").select("line_no", "line", "reason")
