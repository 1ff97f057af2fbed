"""Preference pairs formatted for training: the turns that a chosen and a
rejected conversation begin with are rendered once as the prompt, the rest of
each as a completion with the spans to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks around a turn. The role follows the first.
START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def gather_turns(turns: DataFrame, key_col: str, turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per conversation: ``key`` and ``turns``, an array of ``role`` and
    ``text`` in order of the turn number, then of the text. Exact repeats of a
    turn count once. NULL roles and texts become empty strings."""
    clean = turns.select(
        F.col(key_col).alias("key"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")).distinct()
    return clean.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")).select(
        "key", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _safe(text: Column) -> Column:
    """Text that cannot be taken for a mark."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _render(turn: Column) -> Column:
    return F.concat(F.lit(START), _safe(turn["role"]), F.lit("\n"), _safe(turn["text"]), F.lit(END + "\n"))


def _spans(turns: str) -> Column:
    """Character offsets of what the model should learn to write: the text and
    the closing mark of each turn of ``LEARNED_ROLE``."""
    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + len(START) + F.length(_safe(turn["role"])) + 1
        end = start + F.length(_safe(turn["text"])) + len(END)
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + 1).alias("at"), F.when(turn["role"] == LEARNED_ROLE, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` has a conversation as an array of ``role`` and ``text`` in each
    of two columns; the result has ``row`` (all columns of ``pairs``), ``prompt``,
    ``prompt_turns``, and for both sides the rest as ``*_completion`` and its
    ``*_spans``. The prompt is the longest run of equal turns from the start. It
    is empty where the first turns differ. Both completions are empty where the
    conversations are equal. A NULL conversation counts as one without turns."""
    turns = pairs.select(F.struct("*").alias("row"),
                         *(F.coalesce(F.col(c), F.array().cast(pairs.schema[c].dataType)).alias(side)
                           for c, side in ((chosen, "chosen"), (rejected, "rejected"))))
    equal = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    differ = F.array_position(equal, F.lit(False))
    cut = turns.withColumn("prompt_turns", F.when(differ > 0, differ - 1).otherwise(F.size("chosen")).cast("int"))
    rest = cut.select("row", "prompt_turns", F.slice("chosen", F.lit(1), F.col("prompt_turns")).alias("prompt"),
                      *(F.slice(c, F.col("prompt_turns") + 1, F.size(c)).alias(c) for c in ("chosen", "rejected")))
    text = {c: F.array_join(F.transform(c, _render), "") for c in ("prompt", "chosen", "rejected")}
    return rest.select("row", text["prompt"].alias("prompt"), "prompt_turns",
                       text["chosen"].alias("chosen_completion"), _spans("chosen").alias("chosen_spans"),
                       text["rejected"].alias("rejected_completion"), _spans("rejected").alias("rejected_spans"))
