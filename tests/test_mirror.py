"""Mirrors follow their exported log, indexes read exported vectors in place, and deliveries merge."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from driftless.operators.embed import HashingEncoder
from driftless.plans.common import imported_store, mirrored_store, review_log
from driftless.plans.sync_jobs import INDEX_DIM, exported_index, sync
from driftless.plans.table_jobs import merge_export
from driftless.sources import exports, schemas as S
from driftless.sources.exports import read_raw_csv
from tests.conftest import data_root

LOAD, FIRST, SECOND, THIRD = (f"2026010{day}020000000" for day in (5, 6, 7, 8))


def _write_log(spark, folder, states):
    """A made-up log for the test: three upserts of which only some have completed."""
    if not os.path.exists(f"{folder}/review_raw.parquet"):
        raw = [{"_c0": str(i), "country": "FR", "description": f"loaded {i}"} for i in range(4)]
        spark.createDataFrame(raw, S.RAW).write.parquet(f"{folder}/review_raw.parquet")
        ts = 1800000000
        rows = [(1, "FR", None, None, None, "first", ts + 9, FIRST), (2, "FR", None, None, None, "first", ts, FIRST),
                (1, "FR", None, None, None, "second", ts + 1, SECOND), (3, "FR", None, None, None, "third", ts, THIRD),
                (2, "FR", None, None, None, "third", ts - 1, THIRD), (9, "IT", None, None, None, "third", ts, THIRD)]
        spark.createDataFrame(rows, S.UPSERT).write.parquet(f"{folder}/review_upserts.parquet")
    tl = [(LOAD, S.BULK_INSERT, S.COMPLETED, None, None, None)]
    tl += [(instant, S.UPSERT_OP, state, None, None, None) for instant, state in zip((FIRST, SECOND, THIRD), states)]
    spark.createDataFrame(tl, S.TIMELINE).write.mode("overwrite").parquet(f"{folder}/commit_timeline.parquet")


def _texts(rows):
    return sorted((r[S.KEY], r[S.TEXT], r[S.COMMIT]) for r in rows.collect())


def test_mirror_follows_new_and_late_commits(spark):
    folder = tempfile.mkdtemp(prefix="log-")
    done, waiting = S.COMPLETED, "INFLIGHT"
    # The second upsert comes first, then a later one, and at last the first, which beats a stored row.
    for states in ((waiting, done, waiting), (waiting, done, done), (done, done, done)):
        _write_log(spark, folder, states)
        log, mirror = review_log(spark, folder), mirrored_store(spark, folder)
        assert _texts(mirror.snapshot()) == _texts(log.snapshot())
        assert _texts(mirror.changes(FIRST)) == _texts(log.changes(FIRST))
        assert _texts(mirror.batches()) == _texts(log.accepted().where(F.col(S.COMMIT) > LOAD))
    assert (1, "first", FIRST) in _texts(mirror.snapshot())


def test_sync_writes_only_its_patch(spark):
    data_dir = f"{data_root()}/sf0.001"
    index = exported_index(spark, data_dir)
    before = index.table().count()
    sync(imported_store(spark, data_dir), index, HashingEncoder(INDEX_DIM))
    assert sorted(os.listdir(index.root.removeprefix("file:"))) == ["meta", "patches"]
    assert exports.vectors(spark, data_dir).count() == before


def test_repeated_delivery_writes_nothing(spark):
    data_dir = f"{data_root()}/sf0.001"
    table, raw = imported_store(spark, data_dir), exports.raw_reviews(spark, data_dir)
    bookmark = table.bookmark()
    assert merge_export(table, raw).count() > 0
    latest = table.latest()
    assert merge_export(table, raw).count() == 0
    assert table.latest() == latest and table.bookmark() == bookmark


def test_csv_keeps_nulls_blanks_and_line_breaks_apart(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up rows for the test.
    with open(f"{folder}/raw.csv", "w", encoding="utf-8", newline="") as f:
        f.write(',country,description\n1,FR,\n2,FR,""\n3,FR," a\\ \n b, ""c"" "\n4,FR,"\\"\n')
    rows = {r["_c0"]: r["description"] for r in read_raw_csv(spark, folder).collect()}
    assert rows == {"1": None, "2": "", "3": ' a\\ \n b, "c" ', "4": "\\"}


def test_rows_that_arrive_late_for_a_mirrored_commit_are_read(spark):
    folder = tempfile.mkdtemp(prefix="log-")
    _write_log(spark, folder, (S.COMPLETED,) * 3)
    assert 7 not in {r[S.KEY] for r in mirrored_store(spark, folder).snapshot().collect()}
    spark.createDataFrame([(7, "FR", None, None, None, "late file", 1800000000, FIRST)], S.UPSERT).write.mode("append").parquet(f"{folder}/review_upserts.parquet")
    log, mirror = review_log(spark, folder), mirrored_store(spark, folder)
    assert (7, "late file", FIRST) in _texts(mirror.snapshot())
    assert _texts(mirror.snapshot()) == _texts(log.snapshot())
    assert _texts(mirror.changes(LOAD)) == _texts(log.changes(LOAD))
