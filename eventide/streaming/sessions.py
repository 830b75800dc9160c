"""Sessions over live actions, which late ones extend or join together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.sessions import joined_spans, open_spans, sessions_of
from eventide.sources.behaviors import BEHAVIORS_SCHEMA
from eventide.streaming.changes import all_rows, newest, rows_before, write_changes
from eventide.streaming.common import read_stream, run

DAY = 86_400
SPANS = "user_id LONG, spans ARRAY<STRUCT<start: LONG, end: LONG, actions: LONG, buys: LONG>>"
KEYS = ["user_id", "period"]


def user_sessions_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, gap_seconds: int = 1800,
    max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Keeps each user's sessions up to date in ``table_dir``, for :func:`read_sessions`.

    Of every user and UTC day the table holds the spans of activity, at most as many
    as gaps fit in a day. A batch joins its own actions into spans first, then with
    those of the days it touches. So neither the order of arrival nor the size of the
    batches matters, and no action is too late.
    """

    def extend(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("period", F.floor(F.col("ts") / DAY))
        new = joined_spans(open_spans(new, F.lit(gap_seconds), KEYS), KEYS).persist()
        old = newest(rows_before(batch.sparkSession, table_dir, SPANS, batch_id, new), KEYS)
        old = old.join(new.select(*KEYS).distinct(), KEYS, "left_semi").select(*KEYS, F.inline("spans"))
        spans = joined_spans(new.unionByName(old), KEYS).groupBy(*KEYS).agg(
            F.collect_list(F.struct("start", "end", "actions", "buys")).alias("spans")
        )
        write_changes(spans, table_dir, batch_id)
        new.unpersist()

    actions = read_stream(spark, source, BEHAVIORS_SCHEMA, max_files=max_files).select("user_id", "ts", "behavior")
    return run(actions.writeStream.foreachBatch(extend), checkpoint_dir, trigger)


def read_sessions(spark: SparkSession, table_dir: str) -> DataFrame:
    """All sessions so far; spans that meet across midnight are one."""
    spans = newest(all_rows(spark, table_dir, SPANS), KEYS).select("user_id", F.inline("spans"))
    return sessions_of(joined_spans(spans, ["user_id"]))
