"""Following a text file that grows by appends.

Spark's own file streams take a file once, as it is when they find it. The source
here remembers up to which byte a file was read, and its end is always the end of a
line, so an unfinished line waits for its rest. What was appended is cut into ranges
for several tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from eventide.sources.text_files import with_line_numbers
from eventide.sources.ticks import checked_ticks, ticks_in_lines
from eventide.streaming.common import run, write_batch

# The source runs in Python workers; ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE = 1 << 20


def _open(path: str) -> pa.NativeFile:
    files, name = FileSystem.from_uri(path)
    return files.open_input_file(name)


class Range(InputPartition):
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


class GrowingLines(DataSource):
    """``spark.readStream.format("growing_lines").option("path", ...)``: complete lines with
    the byte at which their range starts and their place in it."""

    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return "file_name string, block_start string, place long, line string"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _Reader(self.options["path"], int(self.options.get("rangeBytes", 64 << 20)))


class _Reader(DataSourceStreamReader):
    def __init__(self, path: str, range_bytes: int):
        self.path, self.range_bytes = path, range_bytes

    def initialOffset(self) -> dict:
        return {"bytes": 0}

    def latestOffset(self) -> dict:
        """The end of the last complete line, sought backwards from the file's end."""
        with _open(self.path) as file:
            end = file.size()
            while end > 0:
                start = max(0, end - PIECE)
                found = file.read_at(end - start, start).rfind(b"\n")
                if found >= 0:
                    return {"bytes": start + found + 1}
                end = start
        return {"bytes": 0}

    def partitions(self, start: dict, end: dict) -> list[Range]:
        cuts = [*range(start["bytes"], end["bytes"], self.range_bytes), end["bytes"]]
        return [Range(a, b) for a, b in zip(cuts, cuts[1:])]

    def read(self, partition: Range) -> Iterator[pa.RecordBatch]:
        """Lines that start in the range; the last may end beyond it."""
        with _open(self.path) as file:
            at, end = (_line_start(file, byte) for byte in (partition.start, partition.end))
            place, rest = 0, b""
            while at < end:
                data = file.read_at(min(PIECE, end - at), at)
                at += len(data)
                *lines, rest = (rest + data).split(b"\n")
                if lines:
                    yield pa.RecordBatch.from_pydict(
                        {
                            "file_name": [self.path] * len(lines),
                            "block_start": [f"{partition.start:020d}"] * len(lines),
                            "place": range(place, place + len(lines)),
                            "line": [line.decode("utf-8", "replace") for line in lines],
                        }
                    )
                place += len(lines)


def _line_start(file: pa.NativeFile, byte: int) -> int:
    """First start of a line at or after ``byte``."""
    at = byte - 1
    while at >= 0:
        data = file.read_at(PIECE, at)
        found = data.find(b"\n")
        if found >= 0 or not data:
            return at + found + 1
        at += len(data)
    return 0


def follow_ticks(
    spark: SparkSession, path: str, table_dir: str, checkpoint_dir: str, range_bytes: int = 64 << 20, trigger: dict | None = None
) -> StreamingQuery:
    """Reads what was appended to a tick file in the exchange's five-field layout, for
    :func:`read_followed_ticks`. A restart goes on where reading ended."""
    spark.dataSource.register(GrowingLines)
    lines = spark.readStream.format("growing_lines").option("path", path).option("rangeBytes", range_bytes).load()

    def write(batch: DataFrame, batch_id: int) -> None:
        ticks = checked_ticks(ticks_in_lines(batch))
        rejected = F.col("_reason").isNotNull()
        write_batch(
            ticks.select(
                "file_name", "block_start", "place", "symbol", "price", F.col("_ts").alias("ts"), "volume",
                F.when(rejected, F.col("line")).alias("line"), F.col("_reason").alias("reason"),
            ),
            table_dir, batch_id,
        )

    return run(lines.writeStream.foreachBatch(write), checkpoint_dir, trigger)


def read_followed_ticks(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)`` so far, both with the number of the line in its file."""
    rows = with_line_numbers(spark.read.parquet(table_dir))
    valid = rows.where("reason IS NULL").select("line_no", "symbol", "price", "ts", "volume", F.lit("").alias("media_status"))
    return valid, rows.where("reason IS NOT NULL").select("line_no", "line", "reason")
