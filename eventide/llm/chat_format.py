r"""Training texts from conversations, in Spark's own functions.

``[INST] question [/INST] answer</s>[INST] ...``: a run of turns of one role becomes one
block, with ``[NEXT]`` between its texts. Roles other than user and assistant are
named: ``[ROLE] system [TEXT] text [/ROLE]``. Where a text holds one of these control
strings itself, a backslash goes behind its first character (``<\/s>``), and one more
where there are some already, so every text can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT = "[NEXT]"
# Opening and closing strings of a block; other roles than these are named in it.
BLOCKS = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", "</s>")}
OTHER_OPEN, OTHER_TEXT, OTHER_CLOSE = "[ROLE] ", " [TEXT] ", " [/ROLE]"

_CONTROL = r"(/?s>|/?INST\]|/?ROLE\]|TEXT\]|NEXT\])"
_BLOCK_END = r"(?<=</s>|\[/INST\]|\[/ROLE\])"
_TURNS = "array<struct<role:string,texts:array<string>>>"
_SPANS = "array<struct<start:int,length:int>>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def _by_role(role: Column, which: int, other: Column) -> Column:
    return F.when(role == "user", BLOCKS["user"][which]).when(role == "assistant", BLOCKS["assistant"][which]).otherwise(other)


def _runs(turns: Column) -> Column:
    """Neighbours of one role merged: an array of role and texts."""

    def add(runs: Column, turn: Column) -> Column:
        last = F.get(runs, F.size(runs) - 1)
        same = F.size(runs) > 0
        new = lambda texts: F.array(F.struct(turn["role"].alias("role"), texts.alias("texts")))
        merged = F.concat(F.slice(runs, F.lit(1), F.greatest(F.size(runs) - 1, F.lit(0))), new(F.concat(last["texts"], F.array(turn["text"]))))
        return F.when(same & (last["role"] == turn["role"]), merged).otherwise(F.concat(runs, new(F.array(turn["text"])))).cast(_TURNS)

    return F.aggregate(turns, F.array().cast(_TURNS), add)


def _loss_spans(runs: Column) -> Column:
    """Where each assistant text lies in the joined blocks, counted from 1."""

    def advance(state: Column, run: Column) -> Column:
        opening = F.char_length(_by_role(run["role"], 0, F.concat(F.lit(OTHER_OPEN), run["role"], F.lit(OTHER_TEXT))))
        closing = F.char_length(_by_role(run["role"], 1, F.lit(OTHER_CLOSE)))
        lengths = F.transform(run["texts"], F.char_length)
        place = lambda at, length: F.struct(at.alias("start"), length.alias("length"))

        def step(inner: Column, length: Column) -> Column:
            spans = F.concat(inner["spans"], F.array(place(inner["at"], length)))
            return F.struct((inner["at"] + length + len(NEXT)).alias("at"), spans.cast(_SPANS).alias("spans"))

        first = F.struct((state["at"] + opening).alias("at"), F.array().cast(_SPANS).alias("spans"))
        inner = F.aggregate(lengths, first, step)
        spans = F.when(run["role"] == "assistant", F.concat(state["spans"], inner["spans"])).otherwise(state["spans"])
        return F.struct((inner["at"] - len(NEXT) + closing).alias("at"), spans.cast(_SPANS).alias("spans"))

    return F.aggregate(runs, F.struct(F.lit(1).alias("at"), F.array().cast(_SPANS).alias("spans")), advance, lambda s: s["spans"])


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """One training text per conversation: ``conv_id``, ``formatted`` and ``loss``, the start
    (from 1) and length of every assistant text in it.

    Turns follow by number, those without one first; turns that share one follow by
    role and text. Null roles and texts count as empty. A conversation is one row of
    the result, so it has to fit in a task's memory; nothing else has to.
    """
    empty = F.lit("")
    turn = F.struct("turn", escaped(F.coalesce("role", empty)).alias("role"), escaped(F.coalesce("text", empty)).alias("text"))
    chats = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    chats = chats.select("conv_id", _runs(F.col("turns")).alias("runs"))
    block = lambda run: F.concat(
        _by_role(run["role"], 0, F.concat(F.lit(OTHER_OPEN), run["role"], F.lit(OTHER_TEXT))),
        F.array_join(run["texts"], NEXT),
        _by_role(run["role"], 1, F.lit(OTHER_CLOSE)),
    )
    return chats.select("conv_id", F.array_join(F.transform("runs", block), "").alias("formatted"), _loss_spans(F.col("runs")).alias("loss"))


def parsed_turns(formatted: Column | str) -> Column:
    """Role and text of every turn of a formatted conversation."""

    def turns(block: Column) -> Column:
        named = block.startswith(OTHER_OPEN)
        user = block.startswith(BLOCKS["user"][0])
        name = F.substring_index(F.substr(block, F.lit(len(OTHER_OPEN) + 1)), OTHER_TEXT, 1)
        role = F.when(named, name).when(user, "user").otherwise("assistant")
        opening = F.when(named, F.char_length(name) + len(OTHER_OPEN + OTHER_TEXT)).when(user, len(BLOCKS["user"][0])).otherwise(len(BLOCKS["assistant"][0]))
        closing = F.when(named, len(OTHER_CLOSE)).when(user, len(BLOCKS["user"][1])).otherwise(len(BLOCKS["assistant"][1]))
        texts = F.split(F.substr(block, opening + 1, F.char_length(block) - opening - closing), r"\[NEXT\]", -1)
        return F.transform(texts, lambda text: F.struct(unescaped(role).alias("role"), unescaped(text).alias("text")))

    blocks = F.filter(F.split(formatted, _BLOCK_END, -1), lambda block: block != "")
    return F.flatten(F.transform(blocks, turns))


def masked_text(formatted: Column | str, loss: Column | str) -> Column:
    """All text that a model learns to write, unescaped and without anything between."""
    whole = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substr(whole, s["start"], s["length"]))), "")
