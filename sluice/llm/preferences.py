"""Format pairs of conversations for preference training.

The turns that a chosen and a rejected conversation share from the start are
rendered once, as the prompt. What follows becomes two completions, as
segments that tell whether a model should learn from them: it learns what the
assistant says and where it stops, but neither headers nor other speakers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import pick

ASSISTANT = "assistant"
HEADER, STOP = "<|{}|>\n", "<|end|>\n"


def _turns(df: DataFrame, side: str) -> DataFrame:
    rows = pick(df, "conv_id", "turn", "role", "text")
    return rows.select("conv_id", F.lit(side).alias("side"), F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("at"))


def _segments(turns: Column) -> Column:
    """`text, learn` pieces of rendered turns."""
    before, after = HEADER.split("{}")
    piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
    turn = lambda t: F.array(
        piece(F.concat(F.lit(before), t["role"], F.lit(after)), F.lit(False)), piece(F.concat(t["text"], F.lit(STOP)), t["role"] == ASSISTANT)
    )
    return F.flatten(F.transform(turns, turn))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """`conv_id, prompt_turns, prompt, chosen, rejected` for each conversation in either table.

    Both tables hold `conv_id, turn, role, text`. A null role or text counts
    as empty, and a turn that repeats exactly counts once; turns with the same
    number come in the order of role and text. Conversations that are equal,
    or of which one is missing, give an empty completion on the side that has
    nothing more to say. Turns without a conversation's id belong to no pair.
    """
    rows = _turns(chosen, "chosen").unionByName(_turns(rejected, "rejected")).filter("conv_id is not null")
    sides = {side: F.array_sort(F.collect_set(F.when(F.col("side") == side, F.col("at")))) for side in ("chosen", "rejected")}
    pairs = rows.groupBy("conv_id").agg(*[turns.alias(side) for side, turns in sides.items()])
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    shared = F.when(F.array_position(same, False) > 0, F.array_position(same, False) - 1).otherwise(F.size("chosen")).cast("int")
    rest = lambda side: _segments(F.slice(side, F.col("prompt_turns") + 1, F.size(side)))
    prompt = F.array_join(F.transform(_segments(F.slice("chosen", 1, F.col("prompt_turns"))), lambda s: s["text"]), "")
    return pairs.withColumn("prompt_turns", shared).select("conv_id", "prompt_turns", prompt.alias("prompt"), rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
