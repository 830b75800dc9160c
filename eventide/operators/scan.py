"""Arrival-ordered running aggregates that stay parallel under hot keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task, so a key holding a third of the data becomes a third of the job in
one task. Here each key's rows are cut into order buckets (ranges of the order
column). Every (key, bucket) slice gets its local running value from a window
over that slice alone, and a small per-slice summary table, scanned in bucket
order, supplies what all earlier slices of the key contributed. Combining the
two gives exactly the running value over the whole key. The largest task holds
at most one bucket's rows, whatever the key skew; the summary table has one row
per non-empty (key, bucket) pair.

Supported kinds (each names one output column):

* ``sum``   running sum of an expression (inclusive or exclusive of the row)
* ``count`` running row count (inclusive: 1, 2, 3, ...)
* ``max`` / ``min``  running extreme of an orderable expression, including
  structs, so ``max(struct(price, -seq, ...))`` is a running arg-max
* ``lag``   the expression's value on the previous row of the key
* ``first`` the expression's value on the key's first row
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_scan_bucket"
KEY = "_scan_key"
_RN = "_scan_rn"

# Rows of the order column's range that share one bucket. With a dense arrival
# number as the order column this caps a slice, and so a task, at ~1M rows.
DEFAULT_BUCKET_SPAN = 1 << 20


@dataclass(frozen=True)
class Running:
    name: str
    kind: str
    expr: Column | None = None
    inclusive: bool = True


def running_sum(name: str, expr: Column, inclusive: bool = True) -> Running:
    return Running(name, "sum", expr, inclusive)


def running_count(name: str) -> Running:
    return Running(name, "count")


def running_max(name: str, expr: Column, inclusive: bool = True) -> Running:
    return Running(name, "max", expr, inclusive)


def running_min(name: str, expr: Column, inclusive: bool = True) -> Running:
    return Running(name, "min", expr, inclusive)


def previous(name: str, expr: Column) -> Running:
    return Running(name, "lag", expr, False)


def first_of_key(name: str, expr: Column) -> Running:
    return Running(name, "first", expr)


def span_bucket(order_col: str, span: int = DEFAULT_BUCKET_SPAN) -> Column:
    """Bucket of a numeric order column: consecutive ranges of ``span`` values."""
    return F.floor(F.col(order_col) / F.lit(span))


def sized_slices(df: DataFrame, keys: list[str], order_col: str, rows_per_slice: int = DEFAULT_BUCKET_SPAN) -> DataFrame:
    """Adds ``slice``: each key's range of ``order_col`` in as many equal parts as its
    row count needs. Use it as the bucket where most keys are light: they have one
    slice, so the table of slices stays small.

    Only keys with more than ``rows_per_slice`` rows need a look-up, of which there
    are at most (rows / ``rows_per_slice``). So they are broadcast, and ``df`` is neither
    moved nor sorted for them.
    """
    sizes = df.groupBy(*keys).agg(
        F.ceil(F.count(F.lit(1)) / rows_per_slice).alias("_slices"), F.min(order_col).alias("_lo"), F.max(order_col).alias("_hi")
    )
    heavy = sizes.where(F.col("_slices") > 1)
    width = F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.col("_slices"))
    part = F.coalesce(F.floor((F.col(order_col) - F.col("_lo")) / width), F.lit(0))
    return df.join(F.broadcast(heavy), keys, "left").select(*[df[c] for c in df.columns], part.alias("slice"))


def running_by_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    specs: list[Running],
    bucket: list[Column] | Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add one running column per spec, per key, in ``order``.

    ``keys`` may be empty for a single sequence over the whole table.
    ``bucket`` must be non-decreasing along ``order`` within a key; by default
    it is :func:`span_bucket` of the single order column. ``tasks`` is the number of
    tasks that order the rows; by default it is Spark's number of shuffle partitions,
    whatever the size of the table.
    """
    if bucket is None:
        if len(order) != 1:
            raise ValueError("give a bucket expression for a composite order")
        bucket = span_bucket(order[0])
    buckets = bucket if isinstance(bucket, list) else [bucket]
    bcols = [f"{BUCKET}{i}" for i in range(len(buckets))]
    # Keys travel as one struct: never null itself, and struct equality treats
    # null fields as equal, so a null key keeps its rows while the join below
    # stays a plain equi-join on the window's partitioning (no re-shuffle).
    key_cols = [KEY] if keys else []
    slice_keys = key_cols + bcols

    base = df.withColumn(KEY, F.struct(*[F.col(k) for k in keys])) if keys else df
    for name, expr in zip(bcols, buckets):
        base = base.withColumn(name, expr)

    w_order = Window.partitionBy(*slice_keys).orderBy(*order)
    w_incl = w_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_excl = w_order.rowsBetween(Window.unboundedPreceding, -1)
    # A scalar order column keeps min_by/max_by in a hash aggregate.
    order_key = F.col(order[0]) if len(order) == 1 else F.struct(*[F.col(c) for c in order])

    local_cols: list[Column] = []
    summary_aggs: list[Column] = []
    needs_rn = any(s.kind == "lag" for s in specs)
    for s in specs:
        frame = w_incl if s.inclusive else w_excl
        loc, tot = f"_loc_{s.name}", f"_tot_{s.name}"
        if s.kind == "sum":
            local_cols.append(F.sum(s.expr).over(frame).alias(loc))
            summary_aggs.append(F.sum(s.expr).alias(tot))
        elif s.kind == "count":
            local_cols.append(F.count(F.lit(1)).over(frame).alias(loc))
            summary_aggs.append(F.count(F.lit(1)).alias(tot))
        elif s.kind in ("max", "min"):
            fn = F.max if s.kind == "max" else F.min
            local_cols.append(fn(s.expr).over(frame).alias(loc))
            summary_aggs.append(fn(s.expr).alias(tot))
        elif s.kind == "lag":
            local_cols.append(F.lag(s.expr).over(w_order).alias(loc))
            summary_aggs.append(F.max_by(s.expr, order_key).alias(tot))
        elif s.kind == "first":
            summary_aggs.append(F.min_by(s.expr, order_key).alias(tot))
        else:
            raise ValueError(f"unknown running kind {s.kind!r}")
    if needs_rn:
        local_cols.append(F.row_number().over(w_order).alias(_RN))

    dealt = base.repartition(tasks, *slice_keys) if tasks else base.repartition(*slice_keys) if needs_rn else base
    local = dealt.select("*", *local_cols)

    # One row per non-empty (key, bucket) slice, then scanned per key in bucket
    # order. This reads the summarised columns of the input a second time. The last value
    # of a slice needs sorted rows, which a task that reads files may have too many of.
    summary = (dealt if needs_rn else base).groupBy(*slice_keys).agg(*summary_aggs)
    w_b = Window.partitionBy(*key_cols).orderBy(*bcols)
    w_b_before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    w_b_all = w_b.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prior_cols = []
    for s in specs:
        tot, pri = f"_tot_{s.name}", f"_pri_{s.name}"
        if s.kind in ("sum", "count"):
            prior_cols.append(F.sum(tot).over(w_b_before).alias(pri))
        elif s.kind == "max":
            prior_cols.append(F.max(tot).over(w_b_before).alias(pri))
        elif s.kind == "min":
            prior_cols.append(F.min(tot).over(w_b_before).alias(pri))
        elif s.kind == "lag":
            prior_cols.append(F.lag(tot).over(w_b).alias(pri))
        elif s.kind == "first":
            prior_cols.append(F.first(tot).over(w_b_all).alias(pri))
    prior = summary.select(*slice_keys, *prior_cols)

    joined = local.join(prior, on=slice_keys, how="inner")
    out_cols = []
    for s in specs:
        loc, pri = F.col(f"_loc_{s.name}"), F.col(f"_pri_{s.name}")
        if s.kind in ("sum", "count"):
            zero = F.lit(0).cast("bigint") if s.kind == "count" else F.lit(0)
            val = F.coalesce(pri, zero) + F.coalesce(loc, zero)
            if s.kind == "sum" and not s.inclusive:
                val = F.when(pri.isNull() & loc.isNull(), F.lit(None)).otherwise(val)
        elif s.kind == "max":
            val = F.greatest(pri, loc)
        elif s.kind == "min":
            val = F.least(pri, loc)
        elif s.kind == "lag":
            val = F.when(F.col(_RN) == 1, pri).otherwise(loc)
        else:
            val = pri
        out_cols.append(val.alias(s.name))
    keep = [c for c in df.columns]
    return joined.select(*[F.col(c) for c in keep], *out_cols)
