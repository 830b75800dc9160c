"""eventide: event-stream analytics as Spark DataFrame jobs.

Market ticks, shopper actions, a live sales board, an application log and two
keyed text feeds are parsed, validated and analysed with windowed aggregates,
running (arrival-ordered) aggregates, as-of and interval joins, watermark and
lateness audits, timer-driven alerts, and Structured Streaming jobs that resume
from a checkpoint.

Layout:
  functions/  column expressions: strict time parsing, epoch windows, text
  sources/    readers with declared schemas; validation and quarantine
  operators/  DataFrame -> DataFrame building blocks
  plans/      ready-made jobs of (spark, data_dir) that read the stored tables
  streaming/  Structured Streaming forms with checkpoints
"""

__version__ = "0.1.0"
