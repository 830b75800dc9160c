"""Builders for small, invented inputs."""

from pyspark.sql import functions as F

from eventide.sources.ticks import TICKS_SCHEMA, valid_ticks


def tick_rows(spark, rows):
    """rows: (symbol, 'yyyyMMdd', 'HHmmss', price, volume); seq is the 1-based position."""
    data = [(i + 1, s, d, t, p, v) for i, (s, d, t, p, v) in enumerate(rows)]
    return spark.createDataFrame(data, TICKS_SCHEMA)


def fixture_ticks(spark):
    """23 ticks within one minute of 2020-01-08 (local UTC+8); volume 101 marks large trades."""
    a, b, z, m = "US2.AAPL", "US2.AABB", "US1.AMZN", "US1.BABA"
    spec = [
        (a, 3, 297.26, 100), (a, 3, 297.26, 100), (a, 3, 297.26, 100), (a, 3, 297.27, 100), (a, 4, 297.31, 100),
        (b, 4, 297.32, 100),
        (a, 5, 297.33, 100), (a, 6, 297.34, 100), (a, 7, 297.35, 100), (a, 8, 297.32, 101), (a, 9, 10.31, 100),
        (a, 10, 297.37, 101), (a, 12, 290.43, 101), (a, 14, 297.44, 101),
        (z, 15, 1897.44, 100), (z, 15, 1897.44, 100), (z, 15, 1897.44, 100), (z, 15, 1897.44, 100), (z, 15, 1897.44, 100),
        (m, 16, 216.53, 100), (m, 16, 216.52, 100), (m, 16, 216.52, 100), (m, 16, 216.52, 100),
    ]
    raw = tick_rows(spark, [(s, "20200108", f"0930{sec:02d}", p, v) for s, sec, p, v in spec])
    return valid_ticks(raw)


def second_of(col):
    """Second within the minute of a timestamp column."""
    return F.second(col)
