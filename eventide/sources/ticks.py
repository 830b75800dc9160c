"""Trade prints: ``seq, symbol, trade_date (yyyyMMdd), trade_time (HHmmss), price, volume``.

Exchange dates and times are local wall-clock text at a fixed UTC offset
(UTC+8 by default). A tick is valid when both parse strictly (8 and 6 digits,
a real date, hour 00-23) and price and volume are present; volume 0 is valid.
Repeated prints are kept: deduplicating would change volumes and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import parse_local
from eventide.sources._read import read_table

TICKS_SCHEMA = "seq BIGINT, symbol STRING, trade_date STRING, trade_time STRING, price DOUBLE, volume INT"


def read_ticks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw ticks with the declared schema."""
    return read_table(spark, path, TICKS_SCHEMA, fmt)


def checked_ticks(raw: DataFrame, utc_offset: str = "+08:00") -> DataFrame:
    """Raw rows with their instant ``_ts`` and, if they are rejected, a ``_reason``."""
    # Both widths on their own: 7 and 7 digits also make 14.
    widths = (F.char_length("trade_date") == 8) & (F.char_length("trade_time") == 6)
    ts = F.when(widths, parse_local(F.concat(F.col("trade_date"), F.col("trade_time")), "yyyyMMddHHmmss", utc_offset))
    reason = (
        F.when(F.col("trade_date").isNull() | F.col("trade_time").isNull(), F.lit("missing time"))
        .when(F.col("_ts").isNull(), F.lit("bad date or time"))
        .when(F.col("price").isNull(), F.lit("missing price"))
        .when(F.col("volume").isNull(), F.lit("missing volume"))
    )
    return raw.withColumn("_ts", ts).withColumn("_reason", reason)


def ticks_in_lines(lines: DataFrame) -> DataFrame:
    """Raw ticks from ``line`` = ``symbol,trade_date,trade_time,price,volume``, unquoted, for
    :func:`checked_ticks`. A price or volume that is no number becomes null, and all
    values do if there are not five fields."""
    parts = F.split("line", ",", -1)
    at = lambda i: F.when(F.size(parts) == 5, F.get(parts, i))
    return lines.select(
        "*", at(0).alias("symbol"), at(1).alias("trade_date"), at(2).alias("trade_time"),
        at(3).try_cast("double").alias("price"), at(4).try_cast("int").alias("volume"),
    )


def parse_ticks(raw: DataFrame, utc_offset: str = "+08:00") -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``.

    valid: ``seq, symbol, price, ts, volume, media_status`` (media_status is
    empty until enrichment). quarantine: the raw row plus ``reason``.
    """
    checked = checked_ticks(raw, utc_offset)
    valid = checked.where(F.col("_reason").isNull()).select(
        "seq",
        "symbol",
        "price",
        F.col("_ts").alias("ts"),
        "volume",
        F.lit("").alias("media_status"),
    )
    quarantine = checked.where(F.col("_reason").isNotNull()).select(
        *raw.columns, F.col("_reason").alias("reason")
    )
    return valid, quarantine


def valid_ticks(raw: DataFrame, utc_offset: str = "+08:00") -> DataFrame:
    """Valid ticks only: ``seq, symbol, price, ts, volume``."""
    return parse_ticks(raw, utc_offset)[0].drop("media_status")


def timed_ticks(raw: DataFrame, utc_offset: str = "+08:00") -> DataFrame:
    """All rows as in :func:`valid_ticks`, with a null ``ts`` where they are not valid.

    For live feeds: Spark parses a time again to filter by it, but not once a micro-batch
    has the rows. So drop those without ``ts`` there.
    """
    valid = F.col("price").isNotNull() & F.col("volume").isNotNull()
    return checked_ticks(raw, utc_offset).select("seq", "symbol", "price", F.when(valid, F.col("_ts")).alias("ts"), "volume")
