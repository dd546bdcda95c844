"""Streaming jobs restart from their checkpoints without losing or repeating anything."""

from __future__ import annotations

import datetime as dt
import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from driftless.operators import timeline as tlo
from driftless.sources import exports, schemas as S
from driftless.sources.review_log import ReviewLog
from driftless.sources.table_store import TableStore
from driftless.streaming.feed import run_change_feed
from driftless.streaming.upserts import current_table, read_export_stream, start_upsert_stream
from tests.conftest import data_root


def _dir():
    return f"{data_root()}/sf0.001"


def test_upsert_stream_restart_changes_nothing(spark):
    log = ReviewLog.read(spark, _dir())
    table = TableStore(spark, tempfile.mkdtemp(prefix="s-"))
    table.bulk_load(log.base(), log.load_instant)
    done = tlo.completed(log.timeline()).select(F.col("instant").alias(S.COMMIT))
    ck = f"{table.root}/_checkpoint"
    for _ in range(2):
        q = start_upsert_stream(spark, read_export_stream(spark, _dir(), "review_upserts", S.UPSERT), table, ck)
        q.awaitTermination()
    got = sorted(tuple(r) for r in current_table(table, done).collect())
    want = sorted(tuple(r) for r in log.snapshot().collect())
    assert len(got) == len(want)
    assert [r[0] for r in got] == [r[0] for r in want]
    assert [r[-1] for r in got] == [r[-1] for r in want]


def test_change_feed_resumes_without_repeats(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    first = run_change_feed(spark, _dir(), root)
    n1 = first.batches().count()
    second = run_change_feed(spark, _dir(), root)
    tl = second.timeline()
    assert tl.groupBy("instant").count().where("count > 1").count() == 0
    assert second.batches().count() == n1
    assert second.batches().groupBy(S.KEY, S.COMMIT).count().where("count > 1").count() == 0
    log = ReviewLog.read(spark, _dir())
    assert second.bookmark() == log.bookmark
    assert exports.timeline(spark, _dir()).where(F.col("state") == S.COMPLETED).count() == tl.count()


def test_feed_lands_and_stores_commits_in_few_files(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    table = run_change_feed(spark, _dir(), root)
    commits = table.batches().select(S.COMMIT).distinct().count()
    for folder in (f"{root}/arrived", table.root):
        files = [f for f in pathlib.Path(folder).rglob("*.parquet") if "timeline" not in f.parts and "base" not in f.parts]
        assert 0 < len(files) < commits


def test_reading_an_unwritten_table_takes_no_task(spark):
    table = TableStore(spark, tempfile.mkdtemp(prefix="s-") + "/none")
    assert table.timeline().schema == S.TIMELINE and table.timeline().count() == 0
    assert "LocalTableScan" in table.timeline()._jdf.queryExecution().executedPlan().toString()


def test_folder_exports_and_late_completion(spark):
    """Part files in a folder stream like one file, and rows count once their write completes."""
    log = ReviewLog.read(spark, _dir())
    folder = tempfile.mkdtemp(prefix="parts-")
    exports.upsert_log(spark, _dir()).select(*S.UPSERT.fieldNames()).repartition(3).write.parquet(f"{folder}/review_upserts.parquet")
    table = TableStore(spark, tempfile.mkdtemp(prefix="s-"))
    table.bulk_load(log.base(), log.load_instant)
    start_upsert_stream(spark, read_export_stream(spark, folder, "review_upserts", S.UPSERT), table, f"{table.root}/_checkpoint").awaitTermination()
    done = tlo.completed(log.timeline()).select(F.col("instant").alias(S.COMMIT))
    early = current_table(table, done.where(F.col(S.COMMIT) <= log.load_instant))
    assert early.where(F.col(S.COMMIT) > log.load_instant).count() == 0
    got = sorted((r[S.KEY], r[S.COMMIT]) for r in current_table(table, done).collect())
    assert got == sorted((r[S.KEY], r[S.COMMIT]) for r in log.snapshot().collect())
    with pytest.raises(Exception, match="review_missing"):
        read_export_stream(spark, folder, "review_missing", S.UPSERT)


def test_rows_that_arrive_after_their_write_completed(spark):
    folder, root = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="feed-")
    for name in ("review_raw", "commit_timeline"):
        spark.read.parquet(f"{_dir()}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    upserts = spark.read.parquet(f"{_dir()}/review_upserts.parquet")
    upserts.limit(0).write.parquet(f"{folder}/review_upserts.parquet")
    log, hour = ReviewLog.read(spark, _dir()), dt.timedelta(hours=1)
    early = run_change_feed(spark, folder, root, hour)
    assert early.batches().isEmpty() and early.timeline().where("operation = 'upsert' and bookmark is null").isEmpty()
    upserts.write.mode("append").parquet(f"{folder}/review_upserts.parquet")
    assert not run_change_feed(spark, folder, root, hour).batches().isEmpty()
    table = run_change_feed(spark, folder, root)  # no longer waits for writes without rows
    stored = table.batches().select(*S.RECORD_COLUMNS, S.COMMIT)
    expected = log.accepted().where(F.col(S.COMMIT) != log.load_instant)
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, expected.collect()))
    assert table.timeline().count() == tlo.completed(log.timeline()).count()
