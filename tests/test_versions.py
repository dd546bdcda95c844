"""Upsert and snapshot semantics against a brute-force dictionary model."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from driftless.sources import schemas as S
from driftless.sources.table_store import TableStore

RECORD = "wine_id bigint, country string, variety string, points double, price double, description string, ts bigint"


def _rank(v):
    """Sort key of one field: NULL lowest, NaN above every number."""
    if v is None:
        return (0, 0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0)
    return (1, v)


def _version_key(row, commit):
    k, country, variety, points, price, text, ts = row
    return (_rank(ts), _rank(commit), _rank(country), _rank(variety), _rank(points), _rank(price), _rank(text))


LOAD = "00000000000000001"


def _model(base, batches):
    """Latest version per key over the load and each (instant, rows) batch."""
    best = {}
    for commit, rows in [(LOAD, base)] + batches:
        for r in rows:
            key = _version_key(r, commit)
            if r[0] not in best or key > best[r[0]][0]:
                best[r[0]] = (key, r, commit)
    return best


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _snapshot_rows(store):
    return {r[S.KEY]: (tuple(_norm(r[c]) for c in S.RECORD_COLUMNS), r[S.COMMIT]) for r in store.snapshot().collect()}


def _store(spark, base):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.bulk_load(spark.createDataFrame(base, RECORD), LOAD)
    return store


def test_handwritten_cases(spark):
    base = [
        (1, "a", "v", 90.0, 10.0, "one", 100),
        (2, "", "v", 90.0, None, "two", 100),     # empty partition value
        (3, "007", "v", 90.0, 1.0, "three", 100),  # partition value that looks like a number
        (4, "b", None, 80.0, 2.0, "four", 100),
    ]
    store = _store(spark, base)
    batches = [
        # Duplicate key in one batch with equal ts: the greater attributes win.
        ("00000000000000002", [(1, "a", "v", 91.0, 10.0, "one-x", 200), (1, "a", "v", 92.0, 10.0, "one-y", 200)]),
        # A stale row loses; the last row of partition '' moves away; NULLs patch a row.
        ("00000000000000003", [(1, "a", "v", 1.0, 1.0, "stale", 150), (2, "c", "v", 90.0, None, "two", 300),
                               (4, "b", None, None, None, None, 300)]),
        # An empty batch.
        ("00000000000000004", []),
        # A late row older than the load loses; NaN beats a number on a tie.
        ("00000000000000005", [(3, "007", "v", 90.0, 1.0, "old", 50), (1, "a", "v", float("nan"), 10.0, "one-x", 200)]),
    ]
    for instant, rows in batches:
        store.upsert(spark.createDataFrame(rows, RECORD), instant)
    model = _model(base, batches)
    got = _snapshot_rows(store)
    assert set(got) == set(model)
    for k, (key, row, commit) in model.items():
        assert got[k] == (tuple(_norm(v) for v in row), commit), k
    assert {r[S.KEY] for r in store.partition("").collect()} == set()
    assert {r[S.KEY] for r in store.partition("007").collect()} == {3}
    assert {r[S.KEY] for r in store.partition("c").collect()} == {2}
    changed = {r[S.KEY] for r in store.changes("00000000000000002").collect()}
    assert changed == {1, 2, 4}


def test_incremental_read_prunes_commit_folders(spark):
    store = _store(spark, [(1, "a", "v", 1.0, 1.0, "x", 1)])
    store.upsert(spark.createDataFrame([(1, "a", "v", 1.0, 1.0, "y", 2)], RECORD), "00000000000000002")
    store.upsert(spark.createDataFrame([(2, "a", "v", 1.0, 1.0, "z", 2)], RECORD), "00000000000000003")
    plan = store.batches(after="00000000000000002")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "commit_time" in plan
    assert [r[S.KEY] for r in store.changes("00000000000000002").collect()] == [2]


def test_unlisted_batch_is_invisible(spark):
    store = _store(spark, [(1, "a", "v", 1.0, 1.0, "x", 1)])
    # Data written for a commit whose timeline row never arrived (a crashed write).
    spark.createDataFrame([(1, "a", "v", 1.0, 1.0, "ghost", 9)], RECORD).write.parquet(
        f"{store.changes_path}/commit_time=00000000000000009"
    )
    assert [r[S.TEXT] for r in store.snapshot().collect()] == ["x"]


_row = st.tuples(
    st.integers(0, 4),
    st.sampled_from(["a", "b", "", None]),
    st.sampled_from(["v", None]),
    st.sampled_from([80.0, 90.0, float("nan"), None]),
    st.sampled_from([1.0, None]),
    st.sampled_from(["t1", "t2", None, ""]),
    st.integers(0, 5),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(_row, max_size=6), min_size=1, max_size=3))
def test_random_commit_sequences(spark, batches):
    base = [(9, "a", "v", 1.0, 1.0, "base", 2), (1, "b", "v", 1.0, 1.0, "base", 2)]
    store = _store(spark, base)
    named = []
    for i, rows in enumerate(batches):
        instant = f"{i + 2:017d}"
        store.upsert(spark.createDataFrame(rows, RECORD), instant)
        named.append((instant, rows))
    model = _model(base, [(c, r) for c, r in named])
    got = _snapshot_rows(store)
    assert got == {k: (tuple(_norm(v) for v in row), commit) for k, (key, row, commit) in model.items()}


def test_fork_writes_leave_parent_untouched(spark):
    parent = _store(spark, [(1, "a", "v", 1.0, 1.0, "x", 1), (2, "b", "v", 1.0, 1.0, "y", 1)])
    parent.upsert(spark.createDataFrame([(1, "a", "v", 1.0, 1.0, "x2", 2)], RECORD), "00000000000000002")
    child = parent.fork(tempfile.mkdtemp(prefix="fork-"))
    child.upsert(spark.createDataFrame([(2, "b", "v", 1.0, 1.0, "y2", 3)], RECORD), "00000000000000003")
    child.write_bookmark("00000000000000003")
    assert {r[S.KEY]: r[S.TEXT] for r in child.snapshot().collect()} == {1: "x2", 2: "y2"}
    assert {r[S.KEY]: r[S.TEXT] for r in parent.snapshot().collect()} == {1: "x2", 2: "y"}
    assert parent.bookmark() == "0" and child.bookmark() == "00000000000000003"
    assert [r[S.KEY] for r in child.changes("00000000000000002").collect()] == [2]


def test_fork_lists_shared_commits_once(spark, monkeypatch):
    parent = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    parent.bulk_load(spark.createDataFrame([(1, "a", "v", 1.0, 1.0, "x", 1)], RECORD), LOAD)
    parent.upsert(spark.createDataFrame([(1, "a", "v", 1.0, 1.0, "x2", 2)], RECORD), "00000000000000002")
    child = parent.fork(tempfile.mkdtemp(prefix="fork-"))
    listed = []
    monkeypatch.setattr(child, "_read", lambda schema, path, *more: listed.append(path) or TableStore._read(child, schema, path, *more))
    child.upsert(spark.createDataFrame([(1, "a", "v", 1.0, 1.0, "x3", 3)], RECORD), "00000000000000003")
    assert [(r[S.TEXT], r[S.COMMIT]) for r in child.snapshot().collect()] == [("x3", "00000000000000003")]
    assert sorted(r[S.TEXT] for r in child.batches().collect()) == ["x2", "x3"]
    assert listed.count(parent.changes_path) == 1


def test_commits_applied_together_share_their_files(spark):
    store = _store(spark, [(k, "a", "v", 1.0, 1.0, "x", 1) for k in range(5)])
    instants = [f"{i:017d}" for i in range(2, 42)]
    schema = f"{RECORD}, {S.COMMIT} string"
    rows = [(i % 5, "a", "v", 1.0, 1.0, f"text {c}", int(c), c) for i, c in enumerate(instants)]
    now = dt.datetime.now(dt.timezone.utc)
    records = [(c, S.UPSERT_OP, S.COMPLETED, now, now, None) for c in instants]
    # Made up: rows of a write that stopped before it was recorded, for commits that a retry then stored.
    store._store_together(spark.createDataFrame([(0, "a", "v", 1.0, 1.0, "ghost", 99, instants[-1])], schema))
    store.upsert_commits(spark.createDataFrame(rows, schema), records)
    for table in (store, store.fork(tempfile.mkdtemp(prefix="fork-"))):
        assert sorted((r[S.COMMIT], r[S.TEXT]) for r in table.batches().collect()) == [(c, f"text {c}") for c in instants]
        assert {r[S.COMMIT] for r in table.changes(instants[-3]).collect()} == set(instants[-2:])
        assert len(table.batches().inputFiles()) < len(instants) / 2
    undone = store.fork(tempfile.mkdtemp(prefix="fork-"), before=instants[-2])
    assert {r[S.COMMIT] for r in undone.batches().collect()} == set(instants[:-2])


def test_upsert_computes_its_batch_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.bulk_load(spark.createDataFrame([(k, "a", "v", 1.0, 1.0, "x", 1) for k in range(20)], RECORD), LOAD)
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([(k, "a", "v", 1.0, 1.0, "y", 2) for k in range(5)], RECORD)
    store.upsert(rows.mapInArrow(counted, RECORD))
    assert computed.value == 5
    assert store.snapshot().where(F.col(S.TEXT) == "y").count() == 5


def test_log_replay_resumes(spark):
    from driftless.sources.review_log import ReviewLog
    from tests.conftest import data_root

    log = ReviewLog.read(spark, f"{data_root()}/sf0.001")
    cut = sorted(r["instant"] for r in log.timeline().where("state = 'COMPLETED'").collect())[1]
    store = TableStore.from_log(spark, tempfile.mkdtemp(prefix="mirror-"), log, cut)
    store.replay(log)
    store.replay(log)
    assert store.timeline().groupBy("instant").count().where("count > 1").count() == 0
    got = sorted(tuple(_norm(v) for v in r) for r in store.snapshot().collect())
    want = sorted(tuple(_norm(v) for v in r) for r in log.snapshot().collect())
    assert got == want


def test_commits_applied_together_equal_single_upserts(spark):
    base = [(k, "a", "v", 1.0, 1.0, "x", 5) for k in (1, 2, 3)]
    commits = {
        "00000000000000002": [(1, "a", "v", 1.0, 1.0, "new", 7), (1, "a", "v", 1.0, 1.0, "older", 6), (4, "a", "v", 1.0, 1.0, "n", 1), (None, "a", "v", 1.0, 1.0, "no key", 9)],
        "00000000000000003": [(1, "a", "v", 1.0, 1.0, "stale", 6), (2, "a", "v", 1.0, 1.0, "same version", 5), (3, "a", "v", 1.0, 1.0, "stale", 4)],
        "00000000000000004": [(1, "a", "v", 1.0, 1.0, None, 7), (4, "a", "v", 1.0, 1.0, "no version", None), (None, "a", "v", 1.0, 1.0, "no key", 2)],
    }
    single, together = (TableStore(spark, tempfile.mkdtemp(prefix="t-")) for _ in range(2))
    for store in (single, together):
        store.bulk_load(spark.createDataFrame(base, RECORD), "00000000000000001")
    for instant, rows in commits.items():
        single.upsert(spark.createDataFrame(rows, RECORD), instant)
    batches = spark.createDataFrame([(*row, instant) for instant, rows in commits.items() for row in rows], f"{RECORD}, commit_time string")
    together.upsert_commits(batches, [(instant, "upsert", "COMPLETED", None, None, None) for instant in commits])
    assert sorted(map(repr, together.batches().collect())) == sorted(map(repr, single.batches().collect()))
    assert together.latest() == single.latest() == max(commits)
