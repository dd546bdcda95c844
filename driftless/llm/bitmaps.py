"""Bitmaps inside DataFrame expressions: built by an aggregate, tested bit by bit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_bitmap(positions: DataFrame, n_words: int) -> list[int]:
    """The 64-bit words of a bitmap of ``64 * n_words`` bits in which the positions of the column
    ``bit`` are set. The driver gets ``n_words`` numbers at most."""
    words = positions.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits"))
    found = {r.word: r.bits for r in words.collect()}
    return [found.get(i, 0) for i in range(n_words)]


def bit_is_set(words: list[int], bit: Column) -> Column:
    """Whether the bit at a position is set; null for null."""
    held = F.from_json(F.lit(str(words)), "array<bigint>")  # folded to a literal array once
    return F.getbit(F.get(held, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(F.lit(63)).cast("int")) == 1
