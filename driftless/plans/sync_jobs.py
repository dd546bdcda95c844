"""The bookmarked index sync and the jobs around it: build, sync, gated sync, replay, refresh.

A sync through commit ``e`` leaves the index equal to a full rebuild from the snapshot at ``e``,
and embeds only the keys changed since the previous bookmark ``b``:

1. read the bookmark ``b`` (refuse when there is none) and fix ``e``, the latest completed
   instant, before reading anything else;
2. read the changes in ``(b, e]`` from the table store (only those commit folders are read);
3. embed the changed keys that still have text, on the executors;
4. write one index patch removing every changed key and adding its fresh row;
5. optionally check health probes against the patched index;
6. write bookmark ``e`` last. A crash before this step leaves a finished patch for ``(b, e]``;
   the next run detects it and writes the bookmark without embedding again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.operators import ivf, search as so, timeline as tlo
from driftless.operators.embed import HashingEncoder, embed
from driftless.operators.versions import latest_version
from driftless.plans import reference_sql as R
from driftless.plans.common import imported_store, report, review_log, union_all
from driftless.plans.table_jobs import conform_index_rows
from driftless.session import bounded_broadcast, fresh_dir
from driftless.sources import exports, schemas as S
from driftless.sources.index_store import IndexStore
from driftless.sources.table_store import TableStore

# Dimension of the stored index vectors, and of the index built from scratch by the build job.
INDEX_DIM = 64
BUILD_DIM = 384


class SyncInterrupted(RuntimeError):
    """Raised by ``sync(..., stop_before_bookmark=True)``: the patch is written, the bookmark
    is not (used to exercise crash recovery)."""


@dataclass
class SyncResult:
    bookmark_before: str
    bookmark_after: str
    embedded: int
    unhealthy: int | None
    moved: bool
    replayed: bool


def index_rows_with_vectors(rows: DataFrame, encoder) -> DataFrame:
    """Conform table rows with text to the vector table and embed their text."""
    conformed = conform_index_rows(rows.where(F.col(S.TEXT).isNotNull()))
    return embed(conformed, encoder).select(*S.INDEX_COLUMNS)


def trained_cells(rows: DataFrame, encoder, cells: int | None = None) -> tuple[DataFrame | None, int]:
    """Search cells for table rows with text, and the number of those rows. The cells are trained on
    about ``ivf.TRAINED_PER_CELL`` rows for each, picked by a hash of the key. None if one cell will do."""
    texts = rows.where(F.col(S.TEXT).isNotNull()).select(S.KEY, S.TEXT)
    n = texts.count()
    cells = cells or ivf.cells_for(n)
    if cells < 2:
        return None, n
    picked = ivf.training_sample(texts, n, cells).select(S.TEXT).distinct()
    found = ivf.train_on_rows(embed(picked, encoder).select(S.VECTOR), cells, encoder.dim)
    return found and ivf.centroid_frame(rows.sparkSession, *found), n


def build_index(table: TableStore, root: str, encoder, cells: int | None = None, at: str | None = None,
                own_bookmark: bool = False) -> IndexStore:
    """Full build: fix ``e`` first, embed the snapshot at ``e`` into a new index at ``root`` that is
    partitioned by search cell, then write bookmark ``e`` once the index is complete. ``cells``
    defaults to what suits the number of rows, and ``e`` to the latest commit unless ``at`` names one.
    With ``own_bookmark`` the index keeps its bookmarks itself, apart from the table's."""
    e = table.latest() if at is None else at
    snapshot = table.snapshot(e)
    centroids, embedded = trained_cells(snapshot, encoder, cells)
    rows = index_rows_with_vectors(snapshot, encoder)
    index = IndexStore(table.spark, root).create(rows, encoder.name, encoder.dim, centroids)
    (index if own_bookmark else table).write_bookmark(e)
    report("build_index", bookmark=e, embedding_input=embedded, index_rows=index.base().count())
    return index


def sync(
    table: TableStore,
    index: IndexStore,
    encoder,
    probes: DataFrame | None = None,
    stop_before_bookmark: bool = False,
    end: str | None = None,
    own_bookmark: bool = False,
) -> SyncResult:
    """Sync ``index`` with ``table`` through ``end`` (default: the latest completed instant), from
    the table's bookmark or, with ``own_bookmark``, from the index's own."""
    latest, b, _ = table.state()
    if own_bookmark:
        b = index.bookmark()
    if b == S.NO_BOOKMARK:
        raise tlo.NoBookmarkError("the index has no bookmark: build it before syncing")
    e = latest if end is None else min(end, latest)
    if e <= b:
        return SyncResult(b, b, 0, None, False, False)
    info = index.info()
    if info["encoder"] != encoder.name or info["dim"] != encoder.dim:
        raise ValueError(f"index was built with {info['encoder']} ({info['dim']}), not {encoder.name}")
    done = [pid for pid, pb, pe in index.patch_ranges() if pb == b and pe == e]
    replayed = bool(done)
    embedded = 0
    if not replayed:
        changes = table.changes(b, e)
        if not changes.isEmpty():
            pid = index.patch(changes.select(S.KEY), index_rows_with_vectors(changes, encoder), b, e)
            embedded = index.patch_rows().where((F.col("patch_id") == pid) & ~F.col("deleted")).count()
        elif probes is None:
            # Nothing to sync: neither a patch nor a bookmark, which would be a commit of its own.
            return SyncResult(b, b, 0, None, False, False)
    if stop_before_bookmark:
        raise SyncInterrupted(f"patch for ({b}, {e}] written, bookmark not moved")
    unhealthy = None
    if probes is not None:
        vecs = embed(probes.select("probe_id", "probe_text", "expected_wine_id"), encoder, "probe_text", "query_vector")
        h = so.health(index.rows(), vecs, encoder.dim)
        unhealthy = h.where(~F.col("healthy")).count()
    moved = not unhealthy
    if moved:
        (index if own_bookmark else table).write_bookmark(e)
    report("sync", begin=b, end=e, embedded=embedded, replayed=replayed, moved=moved)
    return SyncResult(b, e if moved else b, embedded, unhealthy, moved, replayed)


def _stores(spark: SparkSession, data_dir: str) -> tuple[TableStore, IndexStore]:
    """The table imported from its exported log, and an index on the exported vector table."""
    return imported_store(spark, data_dir), exported_index(spark, data_dir)


def exported_index(spark: SparkSession, data_dir: str) -> IndexStore:
    """A writable index on the exported vector table, which is read in place."""
    return IndexStore(spark, fresh_dir(spark, "index")).adopt(
        exports.table_path(data_dir, "review_vectors"), HashingEncoder(INDEX_DIM).name, INDEX_DIM
    )


def sync_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the index up to the latest completed commit, re-embedding only changed keys, and
    move the bookmark; returns the index after the sync."""
    table, index = _stores(spark, data_dir)
    sync(table, index, HashingEncoder(INDEX_DIM))
    return index.table()


def sync_index_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync, check the health probes against the synced index, and move the bookmark only when
    every probe passes. The patch stays either way; a later run replays the same changes."""
    table, index = _stores(spark, data_dir)
    if table.bookmark() == S.NO_BOOKMARK:
        return spark.createDataFrame(
            [("0", "0", 0, None, False)],
            "bookmark_before string, bookmark_after string, embedded bigint, unhealthy bigint, moved boolean",
        )
    probes = exports.probes(spark, data_dir).where(F.col("expected_wine_id").isNotNull())
    r = sync(table, index, HashingEncoder(INDEX_DIM), probes=probes)
    return spark.createDataFrame(
        [(r.bookmark_before, r.bookmark_after, r.embedded, r.unhealthy, r.moved)],
        "bookmark_before string, bookmark_after string, embedded bigint, unhealthy bigint, moved boolean",
    )


def replay_sync_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sync that stops after its index patch and before the bookmark, then run it again:
    the rerun finds the finished patch, writes the bookmark, and the index equals one clean
    sync."""
    table, index = _stores(spark, data_dir)
    encoder = HashingEncoder(INDEX_DIM)
    try:
        sync(table, index, encoder, stop_before_bookmark=True)
    except SyncInterrupted:
        pass
    sync(table, index, encoder)
    return index.table()


def compact_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync, then fold the index's patches into a new base at a new location; the bookmark is
    unchanged. Returns the compacted base."""
    table, index = _stores(spark, data_dir)
    sync(table, index, HashingEncoder(INDEX_DIM))
    before = table.bookmark()
    compacted = index.compact(fresh_dir(spark, "index-compacted"))
    assert table.bookmark() == before
    return compacted.base().select(*S.INDEX_COLUMNS)


def build_vector_index(spark: SparkSession, data_dir: str, dim: int = BUILD_DIM) -> DataFrame:
    """Embed the current table into a fresh vector table partitioned by search cell, record the
    encoder, then set the first bookmark. Returns the index."""
    table = imported_store(spark, data_dir)
    index = build_index(table, fresh_dir(spark, "index"), HashingEncoder(dim))
    return index.table()


def full_refresh(spark: SparkSession, data_dir: str, dim: int = BUILD_DIM) -> DataFrame:
    """Reload the table from the raw export (history and bookmarks discarded) and rebuild the
    index from scratch; the new bookmark is the load's commit."""
    from driftless.plans.table_jobs import load_table

    table = load_table(spark, exports.raw_reviews(spark, data_dir), fresh_dir(spark, "reviews"))
    index = build_index(table, fresh_dir(spark, "index"), HashingEncoder(dim))
    return index.table()


def sync_after_source_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the table from the raw export, which discards its history and bookmarks, and try to
    sync the index from before. The sync refuses and changes nothing; one row reports that the
    index must be rebuilt and how many records that embeds."""
    from driftless.plans.table_jobs import load_table

    table = load_table(spark, exports.raw_reviews(spark, data_dir), fresh_dir(spark, "reviews"))
    index = exported_index(spark, data_dir)
    try:
        sync(table, index, HashingEncoder(INDEX_DIM))
        status = "synced"
    except tlo.NoBookmarkError:
        status = "rebuild_required"
    to_embed = table.snapshot().where(F.col(S.TEXT).isNotNull()).count()
    return spark.createDataFrame(
        [(table.bookmark(), status, index.table().count(), to_embed)],
        "bookmark string, status string, index_rows bigint, rows_to_embed bigint",
    )


def edit_batch(snapshot: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turn text edits into one upsert batch: per key the latest edit (by submission time, then
    edit id) replaces the text; other fields are kept and the version moves up by 1000. Edits
    of keys missing from the snapshot are returned as rejected."""
    snap = snapshot.select(*S.RECORD_COLUMNS)
    rejected = edits.join(snap.select(S.KEY), S.KEY, "left_anti").select("edit_id", S.KEY)
    latest = edits.groupBy(S.KEY).agg(F.max(F.struct("submitted_at", "edit_id", "new_description")).alias("e"))
    batch = snap.join(latest, S.KEY).select(
        S.KEY, "country", "variety", "points", "price",
        F.col("e.new_description").alias(S.TEXT),
        (F.col(S.VERSION) + 1000).alias(S.VERSION),
    )
    return batch, rejected


def apply_text_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the requested text edits as one upsert; rejected edits (unknown keys) are written
    apart with their edit id. Returns the committed batch."""
    table = imported_store(spark, data_dir)
    batch, rejected = edit_batch(table.snapshot(), exports.edits(spark, data_dir))
    rejected.write.mode("overwrite").parquet(f"{table.root}/rejected_edits")
    before = table.latest()
    instant = table.upsert(batch)
    report("apply_text_edits", commit=instant, rejected=spark.read.parquet(f"{table.root}/rejected_edits").count())
    return table.batches(after=before, upto=instant).select(*S.RECORD_COLUMNS)


def edit_then_search(spark: SparkSession, data_dir: str, probe_id: int = 1, k: int = 10) -> DataFrame:
    """End to end: build the index (384 buckets), commit the edits, sync, and search the text of
    one probe. Returns the top ``k`` keys with their text."""
    encoder = HashingEncoder(BUILD_DIM)
    table = imported_store(spark, data_dir)
    index = build_index(table, fresh_dir(spark, "index"), encoder)
    batch, _ = edit_batch(table.snapshot(), exports.edits(spark, data_dir))
    table.upsert(batch)
    sync(table, index, encoder)
    probe = exports.probes(spark, data_dir).where(F.col("probe_id") == probe_id).select("probe_id", "probe_text")
    q = embed(probe, encoder, "probe_text", "query_vector")
    hits = so.top_k(index.rows(), q, encoder.dim, k_col=None, k=k, carry_text=True)
    return hits.select("rank", S.KEY, "distance", S.TEXT)


def rebuild_matches_sync(spark: SparkSession, data_dir: str, dim: int = BUILD_DIM) -> DataFrame:
    """Check the core invariant in one row: build an index as of the bookmark (the first commit if
    there is none), sync it through the latest commit, rebuild from scratch at that commit, and
    compare whole rows in both directions, repeats counted."""
    log = review_log(spark, data_dir)
    e, b = log.latest, log.bookmark  # fixed before anything is written, as bookmarks are commits too
    if b == S.NO_BOOKMARK:
        b = tlo.completed(log.timeline()).agg(F.min("instant")).first()[0]
    encoder = HashingEncoder(dim)
    table = TableStore.from_log(spark, fresh_dir(spark, "table"), log)
    index = IndexStore(spark, fresh_dir(spark, "index")).create(index_rows_with_vectors(table.snapshot(b), encoder), encoder.name, encoder.dim)
    table.write_bookmark(b)
    sync(table, index, encoder, end=e)
    synced, rebuilt = index.table(), index_rows_with_vectors(table.snapshot(e), encoder)
    # The encoder is exact, so equal texts have equal vectors, whichever run embedded them.
    sides = synced.select(F.struct("*").alias("row"), F.lit(1).alias("s"), F.lit(0).alias("r")).union(rebuilt.select(F.struct("*"), F.lit(0), F.lit(1)))
    counted = sides.groupBy(F.sha2(F.to_json("row", {"ignoreNullFields": "false"}), 256).alias("row")).agg(F.sum("s").alias("s"), F.sum("r").alias("r"))

    def total(column: Column | str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")

    only_synced, only_rebuilt = (total(F.greatest(F.col(x) - F.col(y), F.lit(0))) for x, y in ("sr", "rs"))
    return counted.agg(
        F.lit(b).alias("begin_instant"), F.lit(e).alias("end_instant"), total("s").alias("synced_rows"), total("r").alias("rebuilt_rows"),
        only_synced.alias("only_synced"), only_rebuilt.alias("only_rebuilt"),
    ).withColumn("matches", F.expr("only_synced = 0 and only_rebuilt = 0"))


def two_indexes_one_table(spark: SparkSession, data_dir: str, second_through: str | None = None) -> DataFrame:
    """Keep two indexes on one table, each synced from its own bookmark: ``main``, the exported one,
    through the latest commit, and ``second``, built here as of the first commit with longer vectors,
    through ``second_through`` (default: the last commit but one). Returns the rows of both with the
    name and bookmark of their index. Without a bookmark, ``main`` stays as it is."""
    table, main = _stores(spark, data_dir)
    commits = tlo.completed(table.timeline())
    first, e = commits.agg(F.min("instant"), F.max("instant")).first()
    if second_through is None:
        second_through = commits.where(F.col("instant") < e).agg(F.max("instant")).first()[0] or e
    encoder = HashingEncoder(BUILD_DIM)
    second = build_index(table, fresh_dir(spark, "index-second"), encoder, at=first or S.NO_BOOKMARK, own_bookmark=True)
    if first:
        sync(table, second, encoder, end=second_through, own_bookmark=True)
    if table.bookmark() != S.NO_BOOKMARK:
        sync(table, main, HashingEncoder(INDEX_DIM), end=e)
    sides = [("main", table.bookmark(), main), ("second", second.bookmark(), second)]
    return union_all([index.table().select(F.lit(name).alias("index_name"), F.lit(mark).alias("bookmark"), *S.INDEX_COLUMNS)
                      for name, mark, index in sides])


def undo(table: TableStore, index: IndexStore, encoder, first: str, new_root: str) -> TableStore:
    """Take commit ``first`` and all later ones out of the table, and bring ``index`` back to the
    commit before them by replacing only the keys that they wrote. The returned table at
    ``new_root`` shares the files of the old one; its bookmark is written last. Until readers
    switch to it, the old table stays whole, and an undo that stopped can simply run again."""
    end = table.latest()
    kept = tlo.completed(table.timeline()).where(F.col("instant") < first).agg(F.max("instant")).first()[0]
    if kept is None:
        raise ValueError(f"no completed commit before {first}")
    restored = table.fork(new_root, before=first)
    touched = table.changes(kept, end).select(S.KEY)
    before = latest_version(table.versions(kept).join(bounded_broadcast(touched), S.KEY, "left_semi"))
    patch = index.patch(touched, index_rows_with_vectors(before, encoder), None, None)
    restored.write_bookmark(kept)
    report("undo", first=first, kept=kept, patch=patch)
    return restored


def undo_commits(spark: SparkSession, data_dir: str, first: str | None = None) -> DataFrame:
    """Build the index, then undo upsert commit ``first`` (default: the last one that carries rows)
    and every later one. Returns the repaired index."""
    log = review_log(spark, data_dir)
    table = imported_store(spark, data_dir)
    encoder = HashingEncoder(BUILD_DIM)
    index = build_index(table, fresh_dir(spark, "index"), encoder)
    if first is None:
        upserts = tlo.completed(log.timeline()).where(F.col("operation") == S.UPSERT_OP).select(F.col("instant").alias(S.COMMIT))
        first = log.upserts.select(S.COMMIT).distinct().join(upserts, S.COMMIT, "left_semi").agg(F.max(S.COMMIT)).first()[0]
    if first is not None:
        undo(table, index, encoder, first, fresh_dir(spark, "table-restored"))
    return index.table()


SYNCED_INDEX_SQL = f"""{R.LOG}, {R.CHANGED},
{R.embed_cte('fe', "SELECT wine_id AS id, description AS text FROM changed WHERE description IS NOT NULL", INDEX_DIM)}
SELECT * FROM review_vectors WHERE wine_id NOT IN (SELECT wine_id FROM changed)
UNION ALL
SELECT c.wine_id, {R.conformed('c')}, c.description, fe.vector FROM changed c JOIN fe ON fe.id = c.wine_id"""

BUILT_INDEX_SQL = f"""{R.LOG},
{R.embed_cte('fe', "SELECT wine_id AS id, description AS text FROM snap WHERE description IS NOT NULL", BUILD_DIM)}
SELECT s.wine_id, {R.conformed('s')}, s.description, fe.vector FROM snap s JOIN fe ON fe.id = s.wine_id"""

TWO_INDEXES_SQL = f"""{R.LOG},
changed AS (SELECT * FROM snap WHERE commit_time > (SELECT b FROM bm) AND (SELECT b FROM bm) <> '0'),
ends AS (SELECT coalesce((SELECT max(instant) FROM done WHERE instant < (SELECT e FROM e)), (SELECT e FROM e)) AS h,
                (SELECT min(instant) FROM done) AS f),
{R.snapshot_cte('at_h', 'SELECT h FROM ends')},
{R.embed_cte('me', "SELECT wine_id AS id, description AS text FROM changed WHERE description IS NOT NULL", INDEX_DIM)},
{R.embed_cte('se', "SELECT wine_id AS id, description AS text FROM at_h WHERE description IS NOT NULL", BUILD_DIM)},
marks AS (SELECT CASE WHEN EXISTS (FROM changed) THEN (SELECT e FROM e) ELSE (SELECT b FROM bm) END AS main_at,
                 CASE WHEN EXISTS (FROM at_h WHERE commit_time > (SELECT f FROM ends)) THEN h ELSE f END AS second_at FROM ends)
SELECT 'main' AS index_name, (SELECT main_at FROM marks) AS bookmark, v.* FROM review_vectors v WHERE wine_id NOT IN (SELECT wine_id FROM changed)
UNION ALL
SELECT 'main', (SELECT main_at FROM marks), c.wine_id, {R.conformed('c')}, c.description, me.vector FROM changed c JOIN me ON me.id = c.wine_id
UNION ALL
SELECT 'second', (SELECT second_at FROM marks), s.wine_id, {R.conformed('s')}, s.description, se.vector FROM at_h s JOIN se ON se.id = s.wine_id"""

INDEX_AFTER_UNDO_SQL = f"""{R.LOG},
undone AS (SELECT max(instant) AS c FROM done WHERE operation = 'upsert' AND instant IN (SELECT commit_time FROM review_upserts)),
{R.snapshot_cte('kept', "SELECT coalesce((SELECT max(instant) FROM done WHERE instant < (SELECT c FROM undone)), (SELECT e FROM e))")},
{R.embed_cte('fe', "SELECT wine_id AS id, description AS text FROM kept WHERE description IS NOT NULL", BUILD_DIM)}
SELECT s.wine_id, {R.conformed('s')}, s.description, fe.vector FROM kept s JOIN fe ON fe.id = s.wine_id"""

REFRESHED_INDEX_SQL = f"""WITH {R.PARSED}, {R.BASE},
{R.embed_cte('fe', "SELECT wine_id AS id, description AS text FROM base", BUILD_DIM)}
SELECT s.wine_id, {R.conformed('s')}, s.description, fe.vector FROM base s JOIN fe ON fe.id = s.wine_id"""

REBUILD_REPORT_SQL = f"""WITH {R.PARSED}, {R.BASE}
SELECT '0' AS bookmark, 'rebuild_required' AS status, (SELECT count(*) FROM review_vectors) AS index_rows,
  (SELECT count(*) FROM base) AS rows_to_embed"""

EDIT_BATCH_SQL = f"""{R.LOG}, {R.EDIT_BATCH} SELECT * FROM eb"""

EDIT_THEN_SEARCH_SQL = f"""{R.LOG}, {R.EDIT_BATCH},
cur AS (SELECT wine_id, description FROM snap WHERE wine_id NOT IN (SELECT wine_id FROM eb) AND description IS NOT NULL
        UNION ALL SELECT wine_id, description FROM eb WHERE description IS NOT NULL),
{R.embed_cte('ie', "SELECT wine_id AS id, description AS text FROM cur", BUILD_DIM)},
{R.embed_cte('qe', "SELECT probe_id AS id, probe_text AS text FROM search_probes WHERE probe_id = 1", BUILD_DIM)},
d AS (SELECT c.wine_id, c.description, round(1 - list_cosine_similarity(qe.vector::DOUBLE[], ie.vector::DOUBLE[]), 12) AS distance
      FROM cur c JOIN ie ON ie.id = c.wine_id, qe
      WHERE list_bool_or(list_transform(ie.vector, lambda x: x <> 0)) AND list_bool_or(list_transform(qe.vector, lambda x: x <> 0))),
r AS (SELECT *, row_number() OVER (ORDER BY distance, wine_id) AS rank FROM d)
SELECT rank::INT AS rank, wine_id, distance, description FROM r WHERE rank <= 10"""
