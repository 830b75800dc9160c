"""Repairing conversations so that their turns alternate as a chat model expects.

A good conversation has an optional system turn, then pairs of a user and an
assistant turn. The cheapest edits to get there follow from the costs of what is
left to repair, known from the end backwards. These costs are stored at every so
many turns only, as many as there are turns between two of them; walking forward,
each block's costs are worked out again from the next stored ones.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
# What has been written so far: nothing, a system turn, a user turn, a full pair.
START, SYSTEM, USER, PAIR = range(4)
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", PAIR: "user"}
AFTER_NEXT = {START: USER, SYSTEM: USER, USER: PAIR, PAIR: USER}
NEVER = 1 << 30
WHITE_SPACE = " \t\n\v\f\r"

# A turn's code is the initial of its role, upper case if its text is cut off;
# "x" if it must go, and "-" or "_" (cut off) if its role can't stay.
def _turn_edits(code: str, state: int) -> list[tuple[str, int, int]]:
    """Edits that use up a turn: letter, cost and the state after it."""
    edits = [("D", DELETE, state)]
    if code != "x":
        extra = CUT_OFF if code.isupper() or code == "_" else 0
        after = AFTER_NEXT[state]
        if code.lower() == NEXT_ROLE[state][0]:
            edits.append(("K", extra, after))
        elif code.lower() == "s" and state == START:
            edits.append(("K", extra, SYSTEM))
        edits.append(("R", REROLE + extra, after))
    return edits


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs by state when turns may be inserted first."""
    for state in (USER, PAIR, USER, SYSTEM, START):
        costs[state] = min(costs[state], INSERT + costs[AFTER_NEXT[state]])
    return tuple(costs)


_END = _with_inserts([0, NEVER, NEVER, 0])


@lru_cache(maxsize=1 << 16)
def _costs_before(code: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """Costs by state before a turn, from those after it: the least, and what each
    state costs beyond it. Few such differences exist, so they are remembered."""
    costs = _with_inserts([min(cost + after[to] for _, cost, to in _turn_edits(code, state)) for state in range(4)])
    return min(costs), tuple(c - min(costs) for c in costs)


def _insert_or(edits: list[tuple[str, int, int]], left: int, after: tuple[int, ...], here: tuple[int, ...], state: int) -> tuple[str, int]:
    """The first edit by letter that keeps to the least cost, and the state after it."""
    tight = [(letter, to) for letter, cost, to in edits if cost + after[to] == left]
    if INSERT + here[AFTER_NEXT[state]] == left:
        tight.append(("I", AFTER_NEXT[state]))
    return min(tight)


@lru_cache(maxsize=1 << 16)
def _step(code: str, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """Edits from ``state`` up to the one that uses up the turn, and the state then."""
    least, beyond = _costs_before(code, after)
    here, out = tuple(least + b for b in beyond), ""
    while out[-1:] in ("", "I"):
        letter, state = _insert_or(_turn_edits(code, state), here[state], after, here, state)
        out += letter
    return out, state


def cheapest_edits(codes: str) -> tuple[str, int]:
    """Letters of the cheapest edits (Keep, Rerole, Delete, Insert) and their cost; of
    equally cheap ones the first in ASCII order."""
    block = isqrt(len(codes)) + 1
    costs, total, stored = _END, 0, {}
    for i in range(len(codes) - 1, -1, -1):
        if (i + 1) % block == 0 or i == len(codes) - 1:
            stored[i // block] = costs
        least, costs = _costs_before(codes[i], costs)
        total += least
    total += costs[START]
    out, state = [], START
    for start in range(0, len(codes), block):
        turns = codes[start : start + block]
        after = [stored[start // block]]
        for code in turns[:0:-1]:
            after.append(_costs_before(code, after[-1])[1])
        for code in turns:
            edits, state = _step(code, after.pop(), state)
            out.append(edits)
    while _END[state]:
        state = AFTER_NEXT[state]
        out.append("I")
    return "".join(out), total


@F.pandas_udf(StructType().add("audit", "string").add("cost", "long"))
def _edits(codes: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_edits(c) for c in codes], columns=["audit", "cost"])


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with null roles and texts as one space, and a short stand-in for the text
    that orders rows of one turn."""
    blank = F.lit(" ")
    return conversations.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")).withColumn(
        "mark", F.xxhash64("text", F.char_length("text"))
    )


def _code(role: Column, fault: Column) -> Column:
    initial = F.left(role, F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial)
    cut_off = F.coalesce(F.upper(known), F.lit("_"))
    return F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", cut_off).otherwise(F.coalesce(known, F.lit("-")))


def conversation_audits(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    ``conversations`` has conv_id, turn, role and text; rows of one turn follow by role
    and text hash, those without a turn come first. Each row counts for its first
    fault: ``blank`` text, ``duplicate`` of an earlier role and text, or ``truncated``
    (doesn't end in ``.!?``). ``gaps`` counts missing turn numbers and ``illegal`` the
    neighbours whose roles don't follow each other. Blank and duplicate turns must be
    deleted. Texts are not shuffled, and of each turn only a letter is collected.
    """
    order = [F.col("turn").asc_nulls_first(), "role", "mark"]
    in_order = Window.partitionBy("conv_id").orderBy(*order)
    alike = Window.partitionBy("conv_id", "role", "mark").orderBy("place")
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    turns = _turns(conversations).select("conv_id", "turn", "role", "mark", last.alias("last"))
    turns = turns.withColumn("place", F.row_number().over(in_order)).withColumn("again", F.row_number().over(alike) > 1)
    fault = F.when(F.col("last") == "", "blank").when(F.col("again"), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    pair = F.concat(F.left(F.lag("role").over(in_order), F.lit(1)), F.left("role", F.lit(1)))
    turns = turns.select(
        "conv_id", "turn", "place", fault.alias("fault"),
        (~pair.isin("su", "ua", "au")).alias("illegal"), _code(F.col("role"), fault).alias("code"),
    )
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda t: t["code"]), "")
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    found = turns.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        codes.alias("codes"),
    )
    return found.withColumn("edits", _edits("codes")).select("*", "edits.cost", "edits.audit").drop("codes", "edits")


def repaired(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """Turns of the repaired conversations: conv_id, place (from 1), role and text.

    Each conversation's turns come together and in order. They pass through a task
    one after the other, behind the conversation's edits, so none is held whole.
    """
    edits = audits.select("conv_id", "audit", F.lit(None).cast(conversations.schema["turn"].dataType).alias("turn"))
    rows = edits.unionByName(_turns(conversations), allowMissingColumns=True)
    order = [F.col("conv_id"), F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "mark"]
    schema = conversations.select("conv_id").schema.add("place", "long").add("role", "string").add("text", "string")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, state = "", 0, 0, START
        for batch in batches:
            out = []
            for key, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if edits is not None:
                    audit, at, place, state = edits, 0, 0, START
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        to_system = edit == "K" and state == START and role[:1] == "s"
                        place += 1
                        out.append((key, place, role if edit == "K" else NEXT_ROLE[state], text))
                        state = SYSTEM if to_system else AFTER_NEXT[state]
                while audit[at : at + 1] == "I":
                    place, at = place + 1, at + 1
                    out.append((key, place, NEXT_ROLE[state], ""))
                    state = AFTER_NEXT[state]
            if out:
                types = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], schema.names)

    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(rewrite, schema)


def transcript_hashes(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from turns that come together
    and in order, as :func:`repaired` gives them."""
    schema = turns.select("conv_id").schema.add("sha256", "string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 1:
                    if running:
                        done.append((key, running.hexdigest()))
                    key, running = conv_id, hashlib.sha256()
                running.update(f"{chr(10) if place > 1 else ''}{role}:{text}".encode())
            kind = batch.schema.field("conv_id").type
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], schema.names)
        if running:
            yield pa.RecordBatch.from_arrays([pa.array([key], kind), pa.array([running.hexdigest()])], schema.names)

    return turns.mapInArrow(digest, schema)
