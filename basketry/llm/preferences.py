"""Preference pairs of conversations as prompts with two masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.text import pick

BLOCK_TURNS = 64


def rendered(turn: Column) -> Column:
    """One turn in chat markup; a missing role is ``unknown``, a missing text empty."""
    return F.concat(
        F.lit("<|im_start|>"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("\n"),
        F.coalesce(turn["text"], F.lit("")), F.lit("<|im_end|>\n"),
    )


def format_preferences(chosen: DataFrame, rejected: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Training records of (conv_id, turn, role, text) conversations that share ``conv_id``.

    Columns: ``conv_id``, ``block``, ``prompt``, ``chosen``, ``rejected``.
    The prompt is the longest common prefix of turns (equal role and text),
    rendered once.  Each completion is an array of (text, train) segments,
    one per remaining turn of its side; the loss counts only where ``train``
    is true, on turns of ``trained_role``.  Equal conversations give two empty
    completions; a conversation with one side only gives an empty prompt.

    A record covers turns 0 to 63 in ``block`` 0, and a longer conversation
    goes on in the next blocks, to be joined in order: no task holds more of
    one conversation than that, unless turns share a number.  A turn that arrived
    repeatedly, with equal number, role and text, counts once.  Different turns
    with the same number all stay, ordered by role and text; turns without a
    number come first.
    """
    sides = [
        pick(df, "conv_id", "turn", "role", "text").select(
            "conv_id", F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), "role", "text").alias("item"),
            *[F.lit(name == side).alias(name) for name in ("chosen", "rejected")],
        )
        for side, df in (("chosen", chosen), ("rejected", rejected))
    ]
    turns = sides[0].unionAll(sides[1]).groupBy("conv_id", "item").agg(
        F.max("chosen").alias("chosen"), F.max("rejected").alias("rejected")
    )
    # Both sides are sorted, so they are equal up to the first turn that only one of them has.
    split = turns.filter("chosen != rejected").groupBy(F.col("conv_id").alias("of")).agg(F.min("item").alias("split"))
    common = F.col("split").isNull() | (F.col("item") < F.col("split"))

    def part(side: str, where: Column) -> Column:
        return F.array_sort(F.collect_list(F.when(where & F.col(side), F.col("item"))))

    def segments(side: str) -> Column:
        return F.transform(side, lambda turn: F.struct(
            rendered(turn).alias("text"), F.coalesce(turn["role"] == trained_role, F.lit(False)).alias("train")
        )).alias(side)

    return (
        turns.join(split, F.col("conv_id").eqNullSafe(F.col("of")), "left")
        .groupBy("conv_id", F.floor(F.greatest("item.turn", F.lit(0)) / BLOCK_TURNS).alias("block"))
        .agg(part("chosen", common).alias("prompt"), part("chosen", ~common).alias("chosen"),
             part("rejected", ~common).alias("rejected"))
        .select("conv_id", "block", F.array_join(F.transform("prompt", rendered), "").alias("prompt"),
                segments("chosen"), segments("rejected"))
    )
