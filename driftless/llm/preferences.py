"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both begin with are rendered once, as the prompt. What follows in each is its
completion, which comes with a mask that tells what to learn from: the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "struct<role: string, text: string>"


def _clean(text: Column) -> Column:
    """A turn's text, unable to pass for a turn mark."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), _clean(F.coalesce(turn["role"], F.lit("user"))), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(_clean(turn["text"]), F.lit("<|end|>\n"))


def render(turns: Column) -> Column:
    """``<|role|>``, a new line, the text and ``<|end|>`` for every turn. Where a text or role holds
    ``<|``, a blank goes in between; a null role is the user's and a null text is empty."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def mask(turns: Column) -> Column:
    """Runs of characters that cover the rendered turns: their length, and whether to learn from
    them. Those of an assistant's text and its end mark are learned."""
    runs = lambda t: F.array(
        F.struct(F.length(_head(t)).alias("length"), F.lit(False).alias("learn")),
        F.struct(F.length(_body(t)).alias("length"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("learn")),
    )
    return F.flatten(F.transform(turns, runs))


def common_turns(a: Column, b: Column) -> Column:
    """How many turns two conversations have in common before they part."""
    both = F.least(F.size(a), F.size(b))
    parted = F.array_position(F.zip_with(F.slice(a, 1, both), F.slice(b, 1, both), lambda x, y: ~x.eqNullSafe(y)), F.lit(True))
    return F.when(parted > 0, parted - 1).otherwise(both).cast("int")


def format_pairs(pairs: DataFrame) -> DataFrame:
    """``pair_id, prompt_turns, prompt, chosen, chosen_mask, rejected, rejected_mask`` for every row
    of ``pair_id``, ``chosen`` and ``rejected``, which are arrays of turns (``role``, ``text``).

    The prompt holds the longest common beginning. Null conversations count as empty; of equal ones
    both completions are empty, and if one goes on where the other ends, only that one has a
    completion. Repeated rows stay; other columns are ignored."""
    turns = {c: F.coalesce(F.col(c).cast(f"array<{TURN}>"), F.array().cast(f"array<{TURN}>")) for c in ("chosen", "rejected")}
    split = pairs.select("pair_id", *(v.alias(c) for c, v in turns.items())).withColumn("prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
    rest = {c: F.slice(c, F.col("prompt_turns") + 1, F.size(c)) for c in turns}
    return split.select(
        "pair_id",
        "prompt_turns",
        render(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
        render(rest["chosen"]).alias("chosen"),
        mask(rest["chosen"]).alias("chosen_mask"),
        render(rest["rejected"]).alias("rejected"),
        mask(rest["rejected"]).alias("rejected_mask"),
    )
