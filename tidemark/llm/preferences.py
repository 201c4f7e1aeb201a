"""Preference pairs for training: one prompt, two masked completions.

Two conversations that start alike, one preferred to the other, share their
longest common run of first turns. It is rendered once, as the prompt. What
follows is rendered for each side, with a mask that names the parts to learn
from: the text of the assistant's turns and the mark that ends them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNT_ROLE = "assistant"
SIDES = ("chosen", "rejected")


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), turn["role"], F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(END))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t), F.lit("\n"))), "")


def _mask(turns: Column) -> Column:
    """Character spans of the rendered turns that are to be learnt, ends exclusive."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        body = done["at"] + F.length(_head(turn))
        end = body + F.length(_body(turn))
        span = F.array(F.struct(body.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"),
                        F.when(turn["role"] == LEARNT_ROLE, F.concat(done["spans"], span)).otherwise(
                            done["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda done: done["spans"])


def preference_examples(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                        text: str = "text", side: str = "side") -> DataFrame:
    """One example for each conversation, from the turns of both its sides.

    ``turns`` holds a row for each turn, with ``side`` chosen or rejected; rows
    of other sides are left out. Columns of the result: ``key``; prompt, the
    rendered common turns; chosen and rejected, the rendered rest of each side;
    chosen_mask and rejected_mask, the spans to learn from.

    Turns follow each other by number, then role, then text; repeated rows are
    repeated turns. Null roles and texts are read as empty. A side without
    turns gives an empty prompt and an empty completion; equal sides give two
    empty completions. Other columns are not read. Every conversation is one
    row of the result, so its turns meet in one task.
    """
    def read(column: str) -> Column:
        return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))

    rows = turns.where(F.col(f"`{side}`").isin(*SIDES)).select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{side}`").alias("side"),
        F.struct(F.col(f"`{turn}`").alias("turn"), read(role).alias("role"), read(text).alias("text")).alias("turn"))
    sides = rows.groupBy("key").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("side") == s, F.col("turn")))).alias(s) for s in SIDES])
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    differs = F.zip_with("chosen", "rejected", lambda a, b: ~(a["role"].eqNullSafe(b["role"])
                                                              & a["text"].eqNullSafe(b["text"])))
    first = F.array_position(differs, True).cast("int")  # from 1; 0 if one side starts with the other
    split = sides.withColumn("common", F.when(first > 0, first - 1).otherwise(shorter))
    rest = {s: F.slice(s, F.col("common") + 1, F.greatest(F.size(s) - F.col("common"), F.lit(0))) for s in SIDES}
    return (split.withColumns({"prompt": F.slice("chosen", F.lit(1), F.col("common")), **rest})
            .select(F.col("key").alias(key), _rendered(F.col("prompt")).alias("prompt"),
                    _rendered(F.col("chosen")).alias("chosen"), _rendered(F.col("rejected")).alias("rejected"),
                    _mask(F.col("chosen")).alias("chosen_mask"), _mask(F.col("rejected")).alias("rejected_mask")))
