"""Keyed state across micro-batches: running action counts and adjacent-action
patterns.

State is one small record per key (a count, or the last action), never expired. It is
a table in the checkpoint folder, so a batch takes up all its keys in a few joins and
sums instead of one call for each key, and shoppers with very many actions are cut into
slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.behavior import match_rules, running_behavior_count, with_previous
from eventide.operators.partitioning import dealt
from eventide.sources.behaviors import BEHAVIORS_SCHEMA
from eventide.streaming.changes import state_before, write_state
from eventide.streaming.common import read_stream, run, write_batch

COUNTS = "user_id LONG, behavior STRING, actions LONG"
LAST = "user_id LONG, behavior STRING"


def running_behavior_count_stream(
    spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
    max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Per (user, behaviour) running count in arrival order, across micro-batches.

    Arrival order across batches is the order the files arrive in; within a batch it
    is that of ``seq``.
    """
    keys, state = ["user_id", "behavior"], f"{checkpoint_dir}/counts"

    def count(batch: DataFrame, batch_id: int) -> None:
        before = state_before(batch.sparkSession, state, COUNTS, keys, batch_id)
        # What earlier batches counted goes before a key's new actions, as one row without seq.
        rows = batch.select("seq", *keys, F.lit(1).cast("long").alias("actions")).unionByName(before, allowMissingColumns=True)
        write_batch(running_behavior_count(rows, "actions").where("seq IS NOT NULL"), table_dir, batch_id)
        counts = rows.groupBy(*keys).agg(F.sum("actions").alias("actions"), F.count("seq").alias("_new"))
        write_state(counts.where("_new > 0").drop("_new"), state, COUNTS, keys, batch_id)

    actions = read_stream(spark, source, BEHAVIORS_SCHEMA, max_files=max_files)
    return run(actions.writeStream.foreachBatch(count), checkpoint_dir, trigger)


def pattern_matches_stream(
    spark: SparkSession, source: str, rules: DataFrame, table_dir: str, checkpoint_dir: str,
    max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Adjacent actions per user, across micro-batches, that equal the rule active at the
    second action's time."""
    state = f"{checkpoint_dir}/last"

    def match(batch: DataFrame, batch_id: int) -> None:
        before = state_before(batch.sparkSession, state, LAST, ["user_id"], batch_id)
        # Without seq a user's last action goes before the new ones; without time it matches nothing again.
        rows = batch.select("seq", "user_id", "behavior", "ts").unionByName(before, allowMissingColumns=True)
        write_batch(match_rules(with_previous(rows), rules), table_dir, batch_id)
        # Text is compared in sorted rows; a task that reads files may have too many of them.
        last = dealt(batch, "seq").groupBy("user_id").agg(F.max_by("behavior", "seq").alias("behavior"))
        write_state(last, state, LAST, ["user_id"], batch_id)

    actions = read_stream(spark, source, BEHAVIORS_SCHEMA, max_files=max_files)
    return run(actions.writeStream.foreachBatch(match), checkpoint_dir, trigger)
