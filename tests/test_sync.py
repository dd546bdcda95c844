"""Sync behaviour: the core invariant, crash replay, gating, refusal without a bookmark."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from driftless.operators import ivf, search
from driftless.operators.embed import HashingEncoder, embed
from driftless.operators.timeline import NoBookmarkError
from driftless.plans.sync_jobs import SyncInterrupted, build_index, index_rows_with_vectors, sync, undo
from driftless.sources import schemas as S
from driftless.sources.index_store import IndexStore
from driftless.sources.table_store import TableStore
from driftless.streaming.feed import start_sync_stream

RECORD = "wine_id bigint, country string, variety string, points double, price double, description string, ts bigint"
ENC = HashingEncoder(64)

# Made-up review texts for the test.
BASE = [
    (1, "fr", "a", 90.0, 10.0, "bold red dark cherry oak", 10),
    (2, "it", None, None, float("nan"), "crisp white lemon zest", 10),
    (3, "es", "b", 85.0, 5.0, "spicy tempranillo leather", 10),
    (4, "us", "c", 88.0, 20.0, "buttery chardonnay vanilla", 10),
]


def _setup(spark):
    table = TableStore(spark, tempfile.mkdtemp(prefix="t-"))
    table.bulk_load(spark.createDataFrame(BASE, RECORD), "00000000000000001")
    index = build_index(table, tempfile.mkdtemp(prefix="i-"), ENC)
    return table, index


def _rows(df):
    return sorted(tuple(r) for r in df.select(*S.INDEX_COLUMNS).collect())


def _changes(spark, table):
    table.upsert(spark.createDataFrame([
        (1, "fr", "a", 90.0, 10.0, "crisp white green apple", 20),   # text change
        (3, "es", "b", 85.0, 5.0, None, 20),                          # text removed: evicted
        (5, "nz", "d", 91.0, 30.0, "zesty sauvignon blanc", 20),      # new key
        (4, "us", "c", 88.0, 20.0, "stale text", 5),                  # stale row: loses
    ], RECORD))


def test_sync_equals_rebuild_and_embeds_only_changes(spark):
    table, index = _setup(spark)
    _changes(spark, table)
    result = sync(table, index, ENC)
    assert result.moved and result.embedded == 2
    rebuilt = index_rows_with_vectors(table.snapshot(), ENC)
    assert _rows(index.table()) == _rows(rebuilt)
    again = sync(table, index, ENC)
    assert again.embedded == 0 and not again.moved


def test_crash_before_bookmark_replays_to_same_index(spark):
    table, index = _setup(spark)
    _changes(spark, table)
    b = table.bookmark()
    with pytest.raises(SyncInterrupted):
        sync(table, index, ENC, stop_before_bookmark=True)
    assert table.bookmark() == b
    second = sync(table, index, ENC)
    assert second.replayed and second.moved
    assert _rows(index.table()) == _rows(index_rows_with_vectors(table.snapshot(), ENC))
    assert index.table().groupBy(S.KEY).count().where("count > 1").count() == 0


def test_failing_probe_keeps_bookmark(spark):
    table, index = _setup(spark)
    _changes(spark, table)
    b = table.bookmark()
    probes = spark.createDataFrame([(1, "buttery chardonnay vanilla", 1)], "probe_id bigint, probe_text string, expected_wine_id bigint")
    r = sync(table, index, ENC, probes=probes)
    assert r.unhealthy == 1 and not r.moved and table.bookmark() == b
    ok = spark.createDataFrame([(1, "buttery chardonnay vanilla", 4)], "probe_id bigint, probe_text string, expected_wine_id bigint")
    r2 = sync(table, index, ENC, probes=ok)
    assert r2.replayed and r2.moved and r2.unhealthy == 0


def test_refuses_without_bookmark(spark):
    table = TableStore(spark, tempfile.mkdtemp(prefix="t-"))
    table.bulk_load(spark.createDataFrame(BASE, RECORD), "00000000000000001")
    index = IndexStore(spark, tempfile.mkdtemp(prefix="i-")).create(
        index_rows_with_vectors(table.snapshot(), ENC), ENC.name, ENC.dim)
    with pytest.raises(NoBookmarkError):
        sync(table, index, ENC)


def test_encoder_mismatch_is_rejected(spark):
    table, index = _setup(spark)
    with pytest.raises(ValueError):
        sync(table, index, HashingEncoder(32))


def test_compaction_keeps_rows(spark):
    table, index = _setup(spark)
    _changes(spark, table)
    sync(table, index, ENC)
    compacted = index.compact(tempfile.mkdtemp(prefix="c-"))
    assert _rows(compacted.table()) == _rows(index.table())
    assert compacted.base().where(F.col(S.KEY) == 3).count() == 0


def test_delete_where_removes_only_matching_rows(spark):
    table, index = _setup(spark)
    # Append a second row for key 1 so the predicate matches only one of its rows.
    index.patch(index.table().where("wine_id = 1").select("wine_id"),
                index.table().where("wine_id = 1").withColumn("price", F.lit(99.0).cast("float")), None, None, remove=False)
    index.delete_where("price > 50")
    left = index.table().where("wine_id = 1").collect()
    assert len(left) == 1 and left[0]["price"] == 10.0
    assert index.lookup("wine_id = 2").count() == 1


def test_malformed_vector_is_rejected(spark):
    table, index = _setup(spark)
    bad = index.table().where("wine_id = 1").withColumn("vector", F.array(F.lit(1.0).cast("float")))
    with pytest.raises(Exception):
        index.patch(bad.select("wine_id"), bad, None, None)


def test_typed_batch_and_conform(spark):
    from driftless.sources.batches import conform_batch, typed_batch

    empty = typed_batch(spark, [])
    assert empty.count() == 0 and empty.schema == S.RECORD
    df = spark.createDataFrame([(1, 2, "x")], "wine_id int, ts int, description string")
    with pytest.raises(Exception):
        conform_batch(df)


def test_commit_after_fixed_end_waits_for_next_sync(spark):
    table, index = _setup(spark)
    _changes(spark, table)
    end = table.latest()
    # A commit that lands after the sync fixed its end point.
    table.upsert(spark.createDataFrame([(2, "it", None, None, None, "late arrival text", 30)], RECORD))
    first = sync(table, index, ENC, end=end)
    assert first.bookmark_after == end
    assert index.table().where("wine_id = 2").first()["description"] == "crisp white lemon zest"
    second = sync(table, index, ENC)
    assert second.embedded == 1
    assert index.table().where("wine_id = 2").first()["description"] == "late arrival text"


def test_edit_batch_keeps_nulls(spark):
    from driftless.plans.sync_jobs import edit_batch

    table, _ = _setup(spark)
    edits = spark.createDataFrame(
        [(1, 2, "new text", "2026-01-01 00:00:00", "ed"), (2, 2, "newer", "2026-01-02 00:00:00", "ed"),
         (3, 77, "no such key", "2026-01-01 00:00:00", None)],
        "edit_id bigint, wine_id bigint, new_description string, submitted_at string, editor string",
    ).withColumn("submitted_at", F.to_timestamp("submitted_at"))
    batch, rejected = edit_batch(table.snapshot(), edits)
    row = batch.first()
    assert row["wine_id"] == 2 and row["description"] == "newer" and row["ts"] == 1010
    assert row["variety"] is None and row["points"] is None
    assert row["price"] != row["price"]  # NaN stays NaN
    assert [r["edit_id"] for r in rejected.collect()] == [3]


def test_reload_clears_bookmarks(spark):
    table, index = _setup(spark)
    assert table.bookmark() != "0"
    table.bulk_load(spark.createDataFrame(BASE, RECORD), "00000000000000009")
    assert table.bookmark() == "0"
    with pytest.raises(NoBookmarkError):
        sync(table, index, ENC)


_text = st.sampled_from(["bold red cherry", "crisp white lemon", "oak vanilla", "", "!!", None])


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(st.integers(0, 6), _text, st.integers(0, 40)), max_size=5), min_size=1, max_size=3))
def test_sync_matches_rebuild_after_random_commits(spark, batches):
    table, index = _setup(spark)
    for rows in batches:
        table.upsert(spark.createDataFrame([(k, "fr", "v", 1.0, 1.0, t, ts) for k, t, ts in rows], RECORD))
        sync(table, index, ENC)
        assert _rows(index.table()) == _rows(index_rows_with_vectors(table.snapshot(), ENC))


def test_idle_syncs_write_nothing(spark):
    table, index = _setup(spark)
    _changes(spark, table)
    sync(table, index, ENC)
    writes, patches = table.timeline().count(), index.meta().count()
    for _ in range(4):
        assert not sync(table, index, ENC).moved
    assert (table.timeline().count(), index.meta().count()) == (writes, patches)
    # A gated sync checks its probes even when no key changed.
    probes = spark.createDataFrame([(1, "zesty sauvignon", 5), (2, "zesty sauvignon", 4)], "probe_id long, probe_text string, expected_wine_id long")
    assert sync(table, index, ENC, probes=probes).unhealthy == 1
    assert sync(table, index, ENC, probes=probes.where("probe_id = 1")).moved


def test_append_does_not_pass_for_a_sync(spark):
    table, index = _setup(spark)
    _changes(spark, table)
    e, b, _ = table.state()
    fresh = index_rows_with_vectors(table.changes(b, e), ENC)
    index.patch(fresh.select(S.KEY), fresh, b, e, remove=False)
    assert not sync(table, index, ENC).replayed
    assert _rows(index.table()) == _rows(index_rows_with_vectors(table.snapshot(), ENC))


def test_a_synced_index_equals_a_rebuilt_one(spark):
    """All values of the report, from a log whose bookmark lies before its last commit."""
    from driftless.plans.common import review_log
    from driftless.plans.sync_jobs import rebuild_matches_sync
    from tests.conftest import data_root

    data_dir = f"{data_root()}/sf0.001"
    log = review_log(spark, data_dir)
    n = log.snapshot(log.latest).where("description is not null").count()
    assert rebuild_matches_sync(spark, data_dir).collect() == [(log.bookmark, log.latest, n, n, 0, 0, True)]
    assert log.bookmark < log.latest


def test_undo_takes_commits_out_and_repairs_the_index(spark):
    table, index = _setup(spark)
    before = _rows(index.table())
    _changes(spark, table)
    bad = table.latest()
    sync(table, index, ENC)
    table.upsert(spark.createDataFrame([(6, "pt", "e", 80.0, 9.0, "later than the bad commit", 30)], RECORD))
    restored = undo(table, index, ENC, bad, tempfile.mkdtemp(prefix="u-"))
    assert _rows(index.table()) == before == _rows(index_rows_with_vectors(restored.snapshot(), ENC))
    assert restored.bookmark() < bad and restored.timeline().where(F.col("instant") == bad).isEmpty()
    again = sync(restored, index, ENC)
    assert again.embedded == 0 and not again.moved
    # New commits on the restored table are synced as usual, and the old table is as it was.
    restored.upsert(spark.createDataFrame([(1, "fr", "a", 90.0, 10.0, "a better text", 20)], RECORD))
    assert sync(restored, index, ENC).embedded == 1
    assert _rows(index.table()) == _rows(index_rows_with_vectors(restored.snapshot(), ENC))
    assert table.snapshot().where("wine_id = 6").count() == 1
    with pytest.raises(ValueError):
        table.fork(tempfile.mkdtemp(prefix="u-"), before="00000000000000001")


def test_each_index_keeps_its_own_bookmarks(spark):
    table, index = _setup(spark)
    other = build_index(table, tempfile.mkdtemp(prefix="i-"), HashingEncoder(32), own_bookmark=True)
    _changes(spark, table)
    shared, own = table.bookmark(), other.bookmark()
    assert sync(table, other, HashingEncoder(32), own_bookmark=True).embedded == 2
    assert table.bookmark() == shared and other.bookmark() > own
    moved = other.bookmark()
    assert sync(table, index, ENC).embedded == 2
    assert other.bookmark() == moved == other.compact(tempfile.mkdtemp(prefix="c-")).bookmark()
    assert _rows(other.table()) == _rows(index_rows_with_vectors(table.snapshot(), HashingEncoder(32)))


def test_vectors_are_stored_with_the_rows_that_a_write_keeps(spark):
    class Counting(HashingEncoder):
        def __init__(self, texts):
            super().__init__(64)
            self.texts = texts

        def encode(self, texts):
            self.texts.add(len(texts))
            return super().encode(texts)

    texts = spark.sparkContext.accumulator(0)
    table = TableStore(spark, tempfile.mkdtemp(prefix="t-"), encoder=Counting(texts))
    table.bulk_load(spark.createDataFrame(BASE, RECORD), "00000000000000001")
    assert texts.value == 4
    _changes(spark, table)  # four rows, one of which loses
    assert texts.value == 7
    for store in (table, table.fork(tempfile.mkdtemp(prefix="f-")), table.compact(tempfile.mkdtemp(prefix="c-"))):
        rows = {r[S.KEY]: r for r in store.snapshot().collect()}
        assert len(rows) == 5 and rows[3][S.VECTOR] is None
        assert all(r[S.VECTOR] == ENC.encode([r[S.TEXT]])[0].tolist() for k, r in rows.items() if k != 3)
    assert texts.value == 7


def test_build_trains_cells_without_gathering_the_sample(spark, monkeypatch):
    def gathered(*_):
        raise AssertionError("the whole sample came to one place")

    monkeypatch.setattr(ivf, "MOST_IN_MEMORY", 1000)
    monkeypatch.setattr(ivf, "train_on_sample", gathered)
    table = TableStore(spark, tempfile.mkdtemp(prefix="t-"))
    words = ["apple", "leather", "vanilla", "citrus", "smoke"]
    rows = [(i, "fr", "a", 90.0, 10.0, f"{words[i % 5]} {words[i % 5]} note{i % 40}", 10) for i in range(400)]
    table.bulk_load(spark.createDataFrame(rows, RECORD), "00000000000000001")
    index = build_index(table, tempfile.mkdtemp(prefix="i-"), ENC, cells=5)
    assert _rows(index.table()) == _rows(index_rows_with_vectors(table.snapshot(), ENC))
    centroids = index.centroids()
    assert len(centroids) == 5 and np.allclose(np.linalg.norm(centroids, axis=1), 1, atol=1e-6)
    # Every different text was trained on, and belongs to one cell.
    assert sum(r["members"] for r in index.centroid_rows().collect()) == len({r[5] for r in rows})


def test_sync_stream_follows_commits_applied_together(spark):
    table, index = _setup(spark)
    end = int(table.latest())
    rows = [(1, "fr", "a", 90.0, 10.0, "first text", 20), (1, "fr", "a", 90.0, 10.0, "second text", 21), (2, "it", None, None, None, None, 20)]
    instants = [str(end + 1 + i) for i in range(len(rows))]
    batches = spark.createDataFrame([(*row, instant) for row, instant in zip(rows, instants)], f"{RECORD}, commit_time string")
    table.upsert_commits(batches, [(instant, "upsert", "COMPLETED", None, None, None) for instant in instants])
    start_sync_stream(spark, table, index, ENC, tempfile.mkdtemp(prefix="c-")).awaitTermination()
    assert table.bookmark() == instants[-1]
    assert _rows(index.table()) == _rows(index_rows_with_vectors(table.snapshot(), ENC))


def _ungathered(spark, monkeypatch, **options):
    """A table of made-up texts and its index, whose cells were trained without gathering the sample."""
    def gathered(*_):
        raise AssertionError("the whole sample came to one place")

    monkeypatch.setattr(ivf, "MOST_IN_MEMORY", 1000)
    monkeypatch.setattr(ivf, "train_on_sample", gathered)
    table = TableStore(spark, tempfile.mkdtemp(prefix="t-"))
    rows = [(i, "fr", "a", 90.0, 10.0, f"{['apple', 'smoke', 'citrus'][i % 3]} note{i}", 10) for i in range(60)]
    table.bulk_load(spark.createDataFrame(rows, RECORD), "00000000000000001")
    return table, build_index(table, tempfile.mkdtemp(prefix="i-"), ENC, cells=3, **options)


def test_undo_with_cells_of_a_large_sample(spark, monkeypatch):
    table, index = _ungathered(spark, monkeypatch)
    before = _rows(index.table())
    bad = table.upsert(spark.createDataFrame([(1, "fr", "a", 90.0, 10.0, "a bad text", 20), (99, "fr", "a", 90.0, 10.0, "a bad row", 20)], RECORD))
    sync(table, index, ENC)
    undo(table, index, ENC, bad, tempfile.mkdtemp(prefix="r-"))
    assert _rows(index.table()) == before


def test_edits_are_found_with_cells_of_a_large_sample(spark, monkeypatch):
    table, index = _ungathered(spark, monkeypatch)
    table.upsert(spark.createDataFrame([(7, "fr", "a", 90.0, 10.0, "violets and graphite", 20)], RECORD))
    sync(table, index, ENC)
    query = embed(spark.createDataFrame([(1, "graphite violets and")], "probe_id long, probe_text string"), ENC, "probe_text", "query_vector")
    hit = search.top_k(index.rows(), query, ENC.dim, k_col=None, k=1).first()
    assert (hit[S.KEY], round(hit["distance"], 6)) == (7, 0)


def test_second_index_with_cells_of_a_large_sample(spark, monkeypatch):
    table, index = _ungathered(spark, monkeypatch, own_bookmark=True)
    end = table.upsert(spark.createDataFrame([(7, "fr", "a", 90.0, 10.0, "violets and graphite", 20)], RECORD))
    sync(table, index, ENC, own_bookmark=True)
    assert (index.bookmark(), table.bookmark()) == (end, S.NO_BOOKMARK)
    assert _rows(index.table()) == _rows(index_rows_with_vectors(table.snapshot(), ENC))


def test_reload_and_rebuild_with_cells_of_a_large_sample(spark, monkeypatch):
    table, _ = _ungathered(spark, monkeypatch)
    load = table.bulk_load(table.snapshot().where("wine_id < 50").localCheckpoint())
    index = build_index(table, tempfile.mkdtemp(prefix="i-"), ENC, cells=3)
    assert table.bookmark() == load and len(index.centroids()) == 3
    assert _rows(index.table()) == _rows(index_rows_with_vectors(table.snapshot(), ENC))
