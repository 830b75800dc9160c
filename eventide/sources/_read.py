"""Reading a stored table with a declared schema, in parquet or headerless CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, path: str, schema: str, fmt: str = "parquet", sep: str = ",") -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", "false").option("sep", sep).option("mode", "PERMISSIVE").csv(path)
    raise ValueError(f"unsupported format {fmt!r}")
