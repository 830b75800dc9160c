"""Tables that each micro-batch changes in a few places.

A batch writes only the rows it changes, into its own folder and there by
``period``, a stretch of event time. The newest row of a key counts. To change a
row, a batch reads the periods it touches and no others, so its work follows the
new data, not the history. A replayed batch rewrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.streaming.common import read_batches, write_batch


def period_of(ts: Column, seconds: int = 3600) -> Column:
    """Number of the stretch of ``seconds`` that holds a timestamp."""
    return F.floor(F.unix_seconds(ts) / seconds)


def write_changes(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a batch's rows, which have a ``period``. Each period goes to one file unless
    it is large; then several tasks write it."""
    rows.hint("rebalance", "period").write.mode("overwrite").partitionBy("period").parquet(f"{path}/batch_id={batch_id}")


def newest(rows: DataFrame, keys: list[str], by: Column | None = None) -> DataFrame:
    """The newest row of each key; ``by`` decides between rows of one batch."""
    others = [c for c in rows.columns if c not in keys and c != "batch_id"]
    order = F.struct("batch_id", by) if by is not None else F.col("batch_id")
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_row")).select(*keys, "_row.*")


def rows_before(spark: SparkSession, path: str, schema: str, batch_id: int, touched: DataFrame) -> DataFrame:
    """What earlier batches wrote for the periods of ``touched``, all versions."""
    periods = [r[0] for r in touched.select("period").distinct().collect()]
    rows = read_batches(spark, path, schema + ", period LONG")
    return rows.where((F.col("batch_id") < batch_id) & F.col("period").isin(periods))


def all_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_batches(spark, path, schema + ", period LONG")


# Every so many batches, one stores the rows of all keys again.
WHOLE_EVERY = 16


def state_before(spark: SparkSession, path: str, schema: str, keys: list[str], batch_id: int) -> DataFrame:
    """One row per key, as earlier batches left it for batch ``batch_id``."""
    whole = max(batch_id - 1, 0) // WHOLE_EVERY * WHOLE_EVERY
    return newest(read_batches(spark, path, schema).where(F.col("batch_id").between(whole, batch_id - 1)), keys)


def write_state(updates: DataFrame, path: str, schema: str, keys: list[str], batch_id: int) -> None:
    """Store the rows of changed keys. Call it in every batch, also with no rows: a batch
    that stores all keys keeps later reads short."""
    if batch_id and batch_id % WHOLE_EVERY == 0:
        before = state_before(updates.sparkSession, path, schema, keys, batch_id)
        updates = updates.unionByName(before.join(updates.select(*keys), keys, "left_anti"))
    write_batch(updates, path, batch_id)
