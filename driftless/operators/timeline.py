"""Commit history and bookmarks.

The timeline has one row per write: ``instant`` (a 17-digit string whose string order is time
order), ``operation``, ``state``, start and completion times, and ``bookmark``. Only COMPLETED
writes are visible to readers. A bookmark write is an upsert that carries no rows and names the
instant the vector index was synced through; the *most recently written* one counts, even when
an earlier write named a larger instant.

The timeline has one row per commit, so it stays small at any data size. Scalars (the latest
instant, the bookmark) are brought to the driver as one-row aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftless.sources import schemas as S


def completed(tl: DataFrame) -> DataFrame:
    return tl.where(F.col("state") == S.COMPLETED)


def has_bookmark() -> F.Column:
    return F.coalesce(F.col("bookmark").isNotNull() & (F.col("bookmark") != ""), F.lit(False))


def completed_commits(tl: DataFrame) -> DataFrame:
    """Completed writes with whether each carries a bookmark."""
    return completed(tl).select(
        "instant", "operation", "completed_at", has_bookmark().alias("carries_bookmark")
    )


def latest_commit(tl: DataFrame) -> DataFrame:
    """One row: the greatest completed instant of any operation, or ``'0'``."""
    return completed(tl).agg(F.coalesce(F.max("instant"), F.lit(S.NO_BOOKMARK)).alias("latest"))


def read_bookmark(tl: DataFrame) -> DataFrame:
    """One row: the bookmark of the latest completed bookmark write and that write's instant;
    ``('0', NULL)`` when there is none."""
    last = completed(tl).where(has_bookmark()).agg(F.max(F.struct("instant", "bookmark")).alias("b"))
    return last.select(
        F.coalesce(F.col("b.bookmark"), F.lit(S.NO_BOOKMARK)).alias("bookmark"),
        F.col("b.instant").alias("written_at"),
    )


def bookmark_guard(tl: DataFrame) -> DataFrame:
    """One row deciding whether a sync or poll may run: ``no_bookmark`` when none was written,
    ``unknown_commit`` when it names no completed commit, else ``ok``."""
    b = read_bookmark(tl).select("bookmark")
    known = completed(tl).select(F.col("instant").alias("bookmark"), F.lit(True).alias("known"))
    status = (
        F.when(F.col("bookmark") == S.NO_BOOKMARK, F.lit("no_bookmark"))
        .when(F.col("known").isNull(), F.lit("unknown_commit"))
        .otherwise(F.lit("ok"))
    )
    return (
        b.join(known, "bookmark", "left")
        .select("bookmark", status.alias("status"))
        .withColumn("can_sync", F.col("status") == "ok")
    )


def bookmark_history(tl: DataFrame) -> DataFrame:
    """Every completed bookmark write: whether it moved backwards, and how many completed data
    commits lay between the bookmark it named and the write itself (how far behind it left the
    index).

    Counting commits inside a range is done with a running count over the ordered timeline
    (one ordered pass over a metadata-sized table) rather than a range join.
    """
    done = completed(tl)
    marks = done.where(has_bookmark()).select("instant", "bookmark")
    # Running count of completed commits without a bookmark, probed at the two range ends:
    # "< instant" (probe sorts before equal data) and "<= bookmark" (probe sorts after).
    data = done.where(~has_bookmark()).select(
        F.col("instant").alias("x"), F.lit(1).alias("order"), F.lit(1).alias("w"),
        F.lit(None).cast("string").alias("owner"), F.lit(None).cast("string").alias("end"),
    )
    lt_probe = marks.select(
        F.col("instant").alias("x"), F.lit(0).alias("order"), F.lit(0).alias("w"),
        F.col("instant").alias("owner"), F.lit("hi").alias("end"),
    )
    le_probe = marks.select(
        F.col("bookmark").alias("x"), F.lit(2).alias("order"), F.lit(0).alias("w"),
        F.col("instant").alias("owner"), F.lit("lo").alias("end"),
    )
    ordered = Window.orderBy("x", "order").rowsBetween(Window.unboundedPreceding, 0)
    counted = (
        data.unionByName(lt_probe).unionByName(le_probe)
        .withColumn("c", F.sum("w").over(ordered))
        .where(F.col("owner").isNotNull())
        .groupBy("owner")
        .agg(
            F.max(F.when(F.col("end") == "hi", F.col("c"))).alias("hi"),
            F.max(F.when(F.col("end") == "lo", F.col("c"))).alias("lo"),
        )
    )
    prev = F.lag("bookmark").over(Window.orderBy("instant"))
    return (
        marks.withColumn("rewound", F.coalesce(F.col("bookmark") < prev, F.lit(False)))
        .join(counted, marks["instant"] == counted["owner"])
        .select(
            "instant",
            "bookmark",
            "rewound",
            F.greatest(F.col("hi") - F.col("lo"), F.lit(0)).cast("bigint").alias("behind"),
        )
    )


def scalars(tl: DataFrame) -> tuple[str, str, str]:
    """(latest completed instant, bookmark, load instant) from one aggregate over the timeline."""
    done = F.col("state") == S.COMPLETED
    row = tl.agg(
        F.max(F.when(done, F.col("instant"))).alias("latest"),
        F.max(F.when(done & has_bookmark(), F.struct("instant", "bookmark"))).alias("b"),
        F.max(F.when(done & (F.col("operation") == S.BULK_INSERT), F.col("instant"))).alias("load"),
    ).first()
    bookmark = row["b"]["bookmark"] if row["b"] is not None else S.NO_BOOKMARK
    return row["latest"] or S.NO_BOOKMARK, bookmark, row["load"] or S.EARLIEST_INSTANT


class NoBookmarkError(RuntimeError):
    """Raised when a sync is asked to run before any index build set a bookmark."""
