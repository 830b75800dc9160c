"""Raw text files of any size as lines with exact numbers.

Spark cuts a large file into blocks and reads them in different tasks, so no task
knows how many lines lie before its own. Lines are therefore stored with their block
and their place in it. When the table is read, the lines of earlier blocks are
counted per block and added up: one row for each block, not for each line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILE, BLOCK, PLACE = "file_name", "block_start", "place"
POSITION = [FILE, BLOCK, PLACE]


def placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``: ``line``, ``file_name`` and its position.

    Only a line feed ends a line. ``file_name`` is the folder's own column of that name
    if files lie in ``file_name=...`` folders, else the file's path.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    name = F.col(FILE) if FILE in lines.columns else F.col("_metadata.file_path")
    return lines.select(
        F.col("value").alias("line"), name.alias(FILE),
        F.concat_ws(":", "_metadata.file_path", F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0")).alias(BLOCK),
        F.monotonically_increasing_id().alias(PLACE),
    )


def with_line_numbers(stored: DataFrame) -> DataFrame:
    """Replaces the position of stored lines by ``line_no``, counted from 1 in each file.

    Give the whole table as written: a place is only good for the job that read it. The
    counts of the blocks go to every task, so the lines are neither shuffled nor sorted.
    """
    blocks = stored.groupBy(FILE, BLOCK).agg(F.count(F.lit(1)).alias("_n"), F.min(PLACE).alias("_first"))
    earlier = Window.partitionBy(FILE).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(FILE, BLOCK, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    others = [c for c in stored.columns if c not in POSITION]
    return stored.join(F.broadcast(blocks), [FILE, BLOCK]).select(FILE, (F.col(PLACE) + F.col("_shift")).alias("line_no"), *others)
