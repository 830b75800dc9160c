"""Two-step patterns whose rule can be replaced while the job runs.

Actions and rules are two streams. Event time alone decides which rule an action
meets, so a rule that comes late adds and withdraws matches of actions that were
there before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.behavior import match_rules, rule_ranges, with_previous
from eventide.operators.partitioning import gathered
from eventide.sources.behaviors import BEHAVIORS_SCHEMA, PATTERNS_SCHEMA
from eventide.streaming.changes import all_rows, newest, state_before, write_changes, write_state
from eventide.streaming.common import read_batches, read_stream, run, write_batch

DAY = 86_400
LAST = "user_id LONG, seq LONG, behavior STRING"
PAIRS = "seq LONG, user_id LONG, behavior STRING, ts LONG, prev_behavior STRING"
MATCHES = "seq LONG, user_id LONG, first_behavior STRING, second_behavior STRING, ts TIMESTAMP"


def _pairs(batch: DataFrame, last: DataFrame) -> DataFrame:
    """Each new action that has one before it, in the batch or earlier."""
    # Actions carried over have no time, so they match nothing again.
    rows = batch.unionByName(last, allowMissingColumns=True)
    return with_previous(rows).where("prev_behavior IS NOT NULL AND ts IS NOT NULL")


def live_rules_stream(
    spark: SparkSession, actions_source: str, rules_source: str, table_dir: str, checkpoint_dir: str,
    max_files: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Matches of adjacent actions, kept up to date for :func:`read_matches`.

    A batch matches its own actions against all rules so far. If it brings rules, it
    also matches earlier actions again, but only those from the time for which the
    new rules hold. Actions come in arrival order, rules in any.
    """
    actions = read_stream(spark, actions_source, BEHAVIORS_SCHEMA, max_files=max_files).select("seq", "user_id", "behavior", "ts")
    rules = read_stream(spark, rules_source, PATTERNS_SCHEMA, max_files=max_files)
    both = actions.withColumn("is_rule", F.lit(False)).unionByName(rules.withColumn("is_rule", F.lit(True)), allowMissingColumns=True)

    def match(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        write_batch(batch.where("is_rule").select("valid_from", "first_behavior", "second_behavior"), f"{table_dir}/rules", batch_id)
        known = read_batches(s, f"{table_dir}/rules", PATTERNS_SCHEMA)
        rules_now, rules_before = (known.where(F.col("batch_id") <= b).drop("batch_id") for b in (batch_id, batch_id - 1))

        new = batch.where("NOT is_rule").select("seq", "user_id", "behavior", "ts").persist()
        last = state_before(s, f"{table_dir}/last", LAST, ["user_id"], batch_id)
        pairs = _pairs(new, last.join(new.select("user_id").distinct(), "user_id", "left_semi"))
        write_changes(pairs.withColumn("period", F.floor(F.col("ts") / DAY)), f"{table_dir}/pairs", batch_id)
        ends = gathered(new, "user_id").groupBy("user_id").agg(F.max("seq").alias("seq"), F.max_by("behavior", "seq").alias("behavior"))
        write_state(ends, f"{table_dir}/last", LAST, ["user_id"], batch_id)
        new.unpersist()

        stored = all_rows(s, f"{table_dir}/pairs", PAIRS)
        found = match_rules(stored.where(F.col("batch_id") == batch_id), rules_now)
        for valid_from, valid_to in _changed_spans(rules_now, known.where(F.col("batch_id") == batch_id)):
            old = stored.where((F.col("batch_id") < batch_id) & (F.col("ts") >= valid_from) & (F.col("period") >= valid_from // DAY))
            if valid_to is not None:
                old = old.where((F.col("ts") < valid_to) & (F.col("period") <= valid_to // DAY))
            matches = match_rules(old, rules_now)
            gone = match_rules(old, rules_before).join(matches, "seq", "left_anti")
            found = found.unionByName(matches).unionByName(gone.withColumn("first_behavior", F.lit(None).cast("string")))
        write_batch(found, f"{table_dir}/matches", batch_id)

    return run(both.writeStream.foreachBatch(match), checkpoint_dir, trigger)


def _changed_spans(rules: DataFrame, new: DataFrame) -> list[tuple[int, int | None]]:
    """Spans of time in which a new rule is the active one; neighbours are joined."""
    spans: list[tuple[int, int | None]] = []
    active = rule_ranges(rules).join(new.select("valid_from"), "valid_from", "left_semi").select("valid_from", "valid_to")
    for start, end in sorted(active.collect(), key=lambda span: span[0]):
        if spans and spans[-1][1] == start:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans


def read_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Matches under the rules so far."""
    return newest(read_batches(spark, f"{table_dir}/matches", MATCHES), ["seq"]).where("first_behavior IS NOT NULL")
