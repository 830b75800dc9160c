"""Table locations and writing helpers for jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import new_run_dir

ROUTE = "route"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a result table and return it as stored."""
    write_table(df, path)
    return spark.read.parquet(path)


def write_routed(checked: DataFrame, path: str) -> None:
    """Write accepted and rejected rows of one input in a single pass, as one
    table partitioned by ``route`` (``typed`` / ``quarantine``).

    A task keeps a file open for each of the few routes; else it would sort its rows."""
    conf, writers = checked.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(writers)
    conf.set(writers, "8")
    try:
        write_table(checked, path, [ROUTE])
    finally:
        conf.set(writers, before)


def read_route(spark: SparkSession, path: str, route: str, columns: list[str | Column]) -> DataFrame:
    """One route of a routed table; the route filter prunes partitions."""
    return spark.read.parquet(path).where(F.col(ROUTE) == route).select(*columns)
