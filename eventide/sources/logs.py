"""Application log lines: ``file_name, line_no, line``.

A line is tab-separated, every tab a separator and empty fields kept (also a
trailing empty field). Field 0 is local time ``yyyy-MM-dd HH:mm:ss`` at UTC+8,
field 1 the event type (matched exactly), the rest strings whose layout the
type selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import field, split_tabs
from eventide.functions.time import parse_local
from eventide.sources._read import read_table

LOG_LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"
LOG_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def read_log_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored log lines. For raw files see :mod:`eventide.plans.files`."""
    return read_table(spark, path, LOG_LINES_SCHEMA, fmt)


def parse_log_lines(lines: DataFrame, utc_offset: str = "+08:00", number: list[str] | None = None) -> DataFrame:
    """``file_name, line_no, ts, event_type, raw, fields`` for every line.

    ``ts`` is null when field 0 is not a strict local time; ``event_type`` is
    null for a line with a single field. Joining ``fields`` with tabs gives
    back ``raw``. ``number`` names the columns that tell a line's place in its file.
    """
    fields = split_tabs(F.col("line"))
    return lines.select(
        "file_name",
        *(number or ["line_no"]),
        parse_local(field(fields, 0), LOG_TIME_PATTERN, utc_offset).alias("ts"),
        field(fields, 1).alias("event_type"),
        F.col("line").alias("raw"),
        fields.alias("fields"),
    )
