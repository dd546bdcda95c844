"""Versions of keyed records: precombine, upsert acceptance, snapshots and change sets.

Ordering of versions of one key: greatest ``ts``, then the later commit (string order), then
country, variety, points, price and text, left to right, with NULL lowest and NaN above every
number. That is exactly Spark's ordering of a struct of those fields, so "the winning version"
is ``max(struct(...))`` per key: a partial aggregate that combines a hot key's rows map-side
before the shuffle, instead of a window that would sort all of them in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftless.sources import schemas as S

_ORDER = [S.VERSION, S.COMMIT, *S.ATTRIBUTES]
_BATCH_ORDER = [S.VERSION, *S.ATTRIBUTES]


def _flatten(df: DataFrame, struct_col: str, fields: list[str]) -> list[Column]:
    return [F.col(f"{struct_col}.{f}").alias(f) for f in fields]


def latest_version(versions: DataFrame, derived: Sequence[str] = ()) -> DataFrame:
    """One row per key: its winning version with the commit that wrote it, and with the columns
    ``derived`` from the record, which cannot decide between versions."""
    fields = [*_ORDER, *derived]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("v")
    return versions.groupBy(S.KEY).agg(best).select(S.KEY, *_flatten(versions, "v", fields)).select(
        *S.RECORD_COLUMNS, S.COMMIT, *derived
    )


def stamp(rows: DataFrame, instant: str) -> DataFrame:
    """Mark table rows as written by ``instant``."""
    return rows.select(*S.RECORD_COLUMNS).withColumn(S.COMMIT, F.lit(instant))


def batch_winners(upserts: DataFrame) -> DataFrame:
    """The winning row of each key inside each commit (exact repeats collapse)."""
    best = F.max(F.struct(*[F.col(c) for c in _BATCH_ORDER])).alias("v")
    return (
        upserts.groupBy(S.KEY, S.COMMIT)
        .agg(best)
        .select(S.KEY, *_flatten(upserts, "v", _BATCH_ORDER), S.COMMIT)
        .select(*S.RECORD_COLUMNS, S.COMMIT)
    )


def acceptance(versions: DataFrame) -> DataFrame:
    """Mark which per-commit winners an upsert actually writes.

    A commit's winner for a key is written when the key is new or its ``ts`` is at least that
    of every earlier version: with the later commit breaking a ``ts`` tie, that is the same as
    ranking at or above the stored version. Input: one row per (key, commit). The window holds
    at most one row per commit for a key, so a hot key cannot overload it.
    """
    earlier = Window.partitionBy(S.KEY).orderBy(S.COMMIT).rowsBetween(Window.unboundedPreceding, -1)
    winner_so_far = Window.partitionBy(S.KEY).orderBy(S.COMMIT).rowsBetween(Window.unboundedPreceding, 0)
    prev_ts = F.max(S.VERSION).over(earlier)
    return (
        versions.withColumn("stored_ts", prev_ts)
        .withColumn("accepted", F.col("stored_ts").isNull() | (F.col(S.VERSION) >= F.col("stored_ts")))
        .withColumn("winner", F.max(F.struct(*[F.col(c) for c in _ORDER])).over(winner_so_far))
    )


def accept_batches(stored: DataFrame, batches: DataFrame) -> DataFrame:
    """The rows that upsert batches write when they are applied in the order of their commits.

    ``stored`` needs only the key and ``ts`` of each stored key; ``batches`` holds the submitted
    rows with their commit. Repeats and losers inside a batch collapse to the batch winner, which is
    written unless a stored version or an earlier batch has a greater ``ts``. Rows without a key
    replace nothing. The window holds at most one row per commit for a key."""
    earlier = Window.partitionBy(S.KEY).orderBy(S.COMMIT).rowsBetween(Window.unboundedPreceding, -1)
    old = stored.select(S.KEY, F.col(S.VERSION).alias("stored_ts"))
    return (
        batch_winners(batches).join(old, S.KEY, "left")
        .withColumn("stored_ts", F.greatest("stored_ts", F.max(S.VERSION).over(earlier)))
        .where(F.col(S.KEY).isNull() | F.col("stored_ts").isNull() | (F.col(S.VERSION) >= F.col("stored_ts")))
        .select(*S.RECORD_COLUMNS, S.COMMIT)
    )


def accept_batch(stored: DataFrame, batch: DataFrame, instant: str) -> DataFrame:
    """The rows one upsert batch writes against the stored versions.

    ``stored`` needs only the key and ``ts`` of each stored key; ``batch`` holds the submitted
    rows of the commit. Repeats and losers inside the batch collapse to the batch winner.
    """
    winners = batch_winners(batch.withColumn(S.COMMIT, F.lit(instant)))
    old = stored.select(S.KEY, F.col(S.VERSION).alias("stored_ts"))
    return (
        winners.join(old, S.KEY, "left")
        .where(F.col("stored_ts").isNull() | (F.col(S.VERSION) >= F.col("stored_ts")))
        .select(*S.RECORD_COLUMNS, S.COMMIT)
    )

