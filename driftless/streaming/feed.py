"""Change feed and continuous index sync under Structured Streaming.

Change feed: submitted upsert rows stream into a staging area (a file sink with its own
checkpoint: exactly once). The commit timeline streams separately; each
completed write in it is applied to the table store in instant order (those that are ready together in
one pass, with the result of one upsert after the other; bookmark writes are copied). A write is applied only once it is completed and its rows have arrived, in
whichever order that happens; until then it and all later ones are held in a folder of their own,
also across restarts. Instants already recorded in the store are skipped, so a replayed micro-batch
does nothing. The published feed is the store's per-commit batches.

Continuous sync: the store's timeline folder is itself a stream; every micro-batch runs the
bookmarked sync up to the greatest completed instant it saw. The bookmark in the table stays the
authority: a replayed or empty trigger finds nothing after it and writes nothing.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftless.operators import timeline as tlo
from driftless.operators.embed import HashingEncoder
from driftless.plans import reference_sql as R
from driftless.plans.common import review_log
from driftless.plans.sync_jobs import INDEX_DIM, exported_index, sync
from driftless.session import fresh_dir
from driftless.sources import schemas as S
from driftless.sources.index_store import IndexStore
from driftless.sources.table_store import TableStore
from driftless.streaming.upserts import read_export_stream

# Completed writes as the feed keeps them until they are applied.
SEEN = T.StructType([*S.TIMELINE.fields, T.StructField("seen_at", T.TimestampType())])


def stage_upserts(spark: SparkSession, upserts: DataFrame, staged: str, checkpoint: str, available_now: bool = True):
    """Land streaming upsert rows in ``staged``, with as many files as the tasks that read them: a
    folder for each commit would add a small file per task and commit."""
    w = (
        upserts.writeStream.format("parquet")
        .option("path", staged)
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def apply_arrived(table: TableStore, staged: str, seen: str, patience: dt.timedelta) -> None:
    """Apply the completed writes under ``seen`` that ``table`` has not recorded, in order, up to the
    first whose rows are still awaited. A write waits until some of its rows are staged, or until it
    was first seen ``patience`` ago: then it carried none."""
    completions = table.spark.read.schema(SEEN).parquet(seen).where(F.col("operation") != S.BULK_INSERT)
    due = F.col("seen_at") <= F.current_timestamp() - F.lit(patience)
    # One row per write that is new or held.
    waiting = (
        completions.join(table.timeline().select("instant"), "instant", "left_anti")
        .groupBy("instant").agg(F.min(F.struct(*SEEN.fieldNames())).alias("w")).select("w.*")
        .withColumn("due", due).orderBy("instant").collect()
    )
    if not waiting:
        return
    rows = table.spark.read.schema(S.UPSERT).parquet(staged)
    named = rows.where(F.col(S.COMMIT).isin([w["instant"] for w in waiting]))
    arrived = {r[0] for r in named.select(S.COMMIT).distinct().collect()}
    ready = list(itertools.takewhile(lambda w: w["bookmark"] or w["instant"] in arrived or w["due"], waiting))
    if ready:
        upserts = [w["instant"] for w in ready if not w["bookmark"]]
        table.upsert_commits(rows.where(F.col(S.COMMIT).isin(upserts)), [tuple(w[c] for c in S.TIMELINE.fieldNames()) for w in ready])


def apply_commits(timeline: DataFrame, staged: str, seen: str, table: TableStore, checkpoint: str,
                  patience: dt.timedelta, available_now: bool = True):
    """Keep each completed write of the streaming ``timeline`` under ``seen``, and apply those whose
    rows have arrived to ``table``, once and in order."""

    def each(df: DataFrame, batch_id: int) -> None:
        completed = df.where(F.col("state") == S.COMPLETED).withColumn("seen_at", F.current_timestamp())
        completed.write.mode("overwrite").parquet(f"{seen}/batch={batch_id}")
        apply_arrived(table, staged, seen, patience)

    writer = timeline.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_change_feed(spark: SparkSession, data_dir: str, root: str, patience: dt.timedelta = dt.timedelta(0)) -> TableStore:
    """Load the table from the raw export, then publish every completed upsert as it arrives
    (here: until all available files are processed). Rerunning with the same ``root`` resumes
    from the stream checkpoints without losing or repeating a commit. Where rows can arrive after
    their write is listed as completed, ``patience`` says how long to wait for them."""
    log = review_log(spark, data_dir)
    table = TableStore(spark, f"{root}/table")
    if not table.timeline().take(1):
        table.bulk_load(log.base(), log.load_instant)
    staged, seen = f"{root}/arrived", f"{root}/completions"
    stage = stage_upserts(spark, read_export_stream(spark, data_dir, "review_upserts", S.UPSERT), staged,
                          f"{root}/_checkpoints/arrived")
    stage.awaitTermination()
    tl_stream = read_export_stream(spark, data_dir, "commit_timeline", S.TIMELINE)
    apply_commits(tl_stream, staged, seen, table, f"{root}/_checkpoints/timeline", patience).awaitTermination()
    apply_arrived(table, staged, seen, patience)  # writes held by earlier runs, if the timeline brought nothing new
    return table


def change_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published change feed: the rows each completed upsert wrote, with its commit."""
    table = run_change_feed(spark, data_dir, fresh_dir(spark, "feed"))
    return table.batches().select(S.KEY, S.COMMIT, "country", "variety", "points", "price", S.TEXT, S.VERSION)


CHANGE_FEED_SQL = f"""{R.LOG}, {R.ACCEPTED}
SELECT wine_id, commit_time, country, variety, points, price, description, ts FROM acc WHERE commit_time <> (SELECT l FROM load)"""


def start_sync_stream(spark: SparkSession, table: TableStore, index: IndexStore, encoder, checkpoint: str,
                      available_now: bool = True, max_files: int | None = None):
    """Run the bookmarked sync whenever the table's timeline gains completed writes."""
    if table.bookmark() == S.NO_BOOKMARK:
        raise tlo.NoBookmarkError("the index has no bookmark: build it before starting the sync stream")
    reader = spark.readStream.schema(S.TIMELINE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    commits = reader.parquet(table.timeline_path)

    def each(df: DataFrame, batch_id: int) -> None:
        seen = df.where(F.col("state") == S.COMPLETED).agg(F.max("instant")).first()[0]
        if seen is not None:
            sync(table, index, encoder, end=seen)

    writer = commits.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def sync_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed the table from the upsert and timeline streams, then keep the exported index in step
    with it through the sync stream; returns the index once every commit is processed."""
    root = fresh_dir(spark, "sync-stream")
    table = run_change_feed(spark, data_dir, root)
    index = exported_index(spark, data_dir)
    q = start_sync_stream(spark, table, index, HashingEncoder(INDEX_DIM), f"{root}/_checkpoints/sync")
    q.awaitTermination()
    return index.table()
