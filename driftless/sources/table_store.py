"""A keyed, versioned table stored as plain Parquet.

Layout under ``root``::

    base/       rows of the last bulk load or compaction, partitioned by a copy of the
                partition column (``_part``), each with the commit that wrote it
    changes/    the rows each upsert actually wrote, one folder per commit (``commit_time=``)
    imports/    the same for commits that were stored together, one folder for all of them
                (``stored_in=``), whose files follow the order of the commits
    timeline/   one small file per write: instant, operation, state, times, bookmark, and for
                commits that were stored together the name of their folder

Partitioned writes carry a ``rebalance`` hint: adaptive execution groups rows by partition value
(few files per folder) and splits a skewed value (one country or one large commit) over several
tasks.

A write stores its data first and appends its timeline row last; readers join data to the
completed instants, so a batch whose write did not finish is never seen, and a retry simply
overwrites its own folder or, for commits stored together, takes a new one. Losing rows are dropped at write time, so an incremental read needs
only the batches after the bookmark. Upserts never rewrite old files; reads merge the batches
until the next compaction folds them into a new base.

A store opened with an ``encoder`` keeps one more column, the vector of each row's text. Every
write encodes the rows it stores, in the same files, so text and vector always belong together.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftless.operators import timeline as tlo, versions as vo
from driftless.operators.embed import embed
from driftless.session import bounded_broadcast, empty_table
from driftless.sources import schemas as S

_PART = "_part"
_BASE = T.StructType([*S.RECORD.fields, T.StructField(S.COMMIT, T.StringType()), T.StructField(_PART, T.StringType())])
_STORED_IN = T.StructField("stored_in", T.StringType())


def _instant_now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")[:17]


def next_instant(existing_max: str | None) -> str:
    """A new 17-digit instant after every existing one (the clock, or one past the last)."""
    now = _instant_now()
    if existing_max and existing_max >= now:
        return str(int(existing_max) + 1).zfill(17)
    return now


class CompletedLate(RuntimeError):
    """Raised by ``replay`` when a write completed after later ones were applied: rows that it
    beats are already stored, so the log needs a new store."""


class TableStore:
    def __init__(self, spark: SparkSession, root: str, base_root: str | None = None,
                 read_changes: list[str] | None = None, encoder=None, read_before: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # A fork reads its parent's base and commit folders and writes only its own.
        self._base_root = (base_root or self.root).rstrip("/")
        self._read_changes = list(read_changes or [])
        self._read_before = read_before  # the parents' commits from here on were undone
        self._shared: dict[str, DataFrame] = {}
        self.encoder = encoder
        self._derived = [S.VECTOR] if encoder else []

    def _stored(self, schema: T.StructType) -> T.StructType:
        return T.StructType([*schema.fields, S.INDEX_ROW[S.VECTOR]]) if self.encoder else schema

    def _encoded(self, rows: DataFrame) -> DataFrame:
        """Rows about to be written, with the vector of their text if the store keeps vectors."""
        return embed(rows, self.encoder, S.TEXT, S.VECTOR, in_place=True) if self.encoder else rows

    # -- paths and raw reads ------------------------------------------------------------------
    @property
    def base_path(self) -> str:
        return f"{self._base_root}/base"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def imports_path(self) -> str:
        return f"{self.root}/imports"

    def fork(self, new_root: str, before: str | None = None) -> "TableStore":
        """A writable copy that shares this store's files: only the timeline is copied. Its
        commits go to its own folders, and this store is never modified through it. With ``before``,
        the copy leaves out that commit and all later ones."""
        bounds = [b for b in (before, self._read_before) if b]
        child = TableStore(self.spark, new_root, self._base_root, [*self._read_changes, self.changes_path, self.imports_path],
                           self.encoder, min(bounds, default=None))
        history = tlo.completed(self._history())
        if before:
            if not self.base().where(F.col(S.COMMIT) >= before).isEmpty():
                raise ValueError(f"the base was written at or after {before}: the versions before it are gone")
            history = history.where(F.col("instant") < before)
        history.coalesce(1).write.mode("overwrite").parquet(child.timeline_path)
        return child

    @property
    def timeline_path(self) -> str:
        return f"{self.root}/timeline"

    def _read(self, schema: T.StructType, path: str, base_path: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if base_path:
            reader = reader.option("basePath", base_path)
        try:
            return reader.parquet(path)
        except Exception as err:  # a folder not written yet reads as an empty table
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return empty_table(self.spark, schema)
            raise

    def timeline(self) -> DataFrame:
        return self._read(S.TIMELINE, self.timeline_path)

    def _history(self) -> DataFrame:
        """The timeline with the folder of each commit that was stored together with others."""
        return self._read(T.StructType([*S.TIMELINE.fields, _STORED_IN]), self.timeline_path)

    def state(self) -> tuple[str, str, str]:
        """(latest completed instant, bookmark, load instant), read fresh from the timeline."""
        return tlo.scalars(self.timeline())

    def latest(self) -> str:
        return self.state()[0]

    def bookmark(self) -> str:
        return self.state()[1]

    def load_instant(self) -> str:
        return self.state()[2]

    def _completed_writes(self) -> DataFrame:
        return bounded_broadcast(tlo.completed(self._history()).select("instant", F.col("stored_in").alias("folder")))

    def base(self) -> DataFrame:
        return self._read(self._stored(_BASE), self.base_path).select(*S.RECORD_COLUMNS, S.COMMIT, *self._derived)

    def batches(self, after: str | None = None, upto: str | None = None) -> DataFrame:
        """Stored upsert rows of completed writes in (after, upto]. Both bounds are filters on
        ``commit_time``: folders of single commits outside them are not read, and of commits that were
        stored together only the parts of files that can hold such rows."""
        schema = T.StructType([*self._stored(S.UPSERT).fields, _STORED_IN])
        ch = self._read(schema, self.changes_path, self.changes_path).unionByName(self._read(schema, self.imports_path, self.imports_path))
        for path in self._read_changes:
            # Commits that a fork took over never change, so their folders are listed once.
            if path not in self._shared:
                self._shared[path] = self._read(schema, path, path)
            shared = self._shared[path]
            ch = ch.unionByName(shared.where(F.col(S.COMMIT) < self._read_before) if self._read_before else shared)
        if after is not None:
            ch = ch.where(F.col(S.COMMIT) > after)
        if upto is not None:
            ch = ch.where(F.col(S.COMMIT) <= upto)
        written = F.expr(f"{S.COMMIT} = instant AND stored_in <=> folder")
        return ch.join(self._completed_writes(), written, "left_semi").select(*S.RECORD_COLUMNS, S.COMMIT, *self._derived)

    # -- reads ----------------------------------------------------------------------------------
    def versions(self, upto: str | None = None) -> DataFrame:
        """Every stored version written at or before ``upto`` (default: all)."""
        base = self.base()
        if upto is not None:
            base = base.where(F.col(S.COMMIT) <= upto)
        return base.unionByName(self.batches(upto=upto))

    def snapshot(self, at: str | None = None) -> DataFrame:
        """Winning version of every key as of commit ``at`` (default: latest), with its commit.

        Merge on read without shuffling the base: the base holds one row per key, and every
        stored batch row beats all versions before it, so the snapshot is the latest batch row
        of each changed key plus the base rows of all other keys. Only the batches are
        aggregated; the base meets the changed keys in an anti join, broadcast when a count
        proves the key set small."""
        at = at if at is not None else self.latest()
        changed = vo.latest_version(self.batches(upto=at), self._derived)
        return self._merge(self.base().where(F.col(S.COMMIT) <= at), changed)

    @staticmethod
    def _merge(base: DataFrame, changed: DataFrame) -> DataFrame:
        keys = bounded_broadcast(changed.select(S.KEY))
        return base.join(keys, S.KEY, "left_anti").unionByName(changed)

    def changes(self, begin: str, end: str | None = None) -> DataFrame:
        """Latest version of every key written in (begin, end], reading no batch at or before
        ``begin`` (the base only when it was itself written after ``begin``)."""
        end = end if end is not None else self.latest()
        # Base rows carry the commit that wrote them (the load, or the versions a compaction
        # kept); the range filter is pushed to the Parquet scan, whose row-group statistics skip
        # a base written entirely at or before ``begin``.
        base = self.base().where((F.col(S.COMMIT) > begin) & (F.col(S.COMMIT) <= end))
        return vo.latest_version(base.unionByName(self.batches(after=begin, upto=end)), self._derived)

    def partition(self, value: str) -> DataFrame:
        """Current rows whose partition value equals ``value`` exactly. Reads one base
        partition plus the later batches: the latest version is chosen before filtering, so a
        key that moved away is not returned and a key that moved here is."""
        raw_base = self._read(self._stored(_BASE), self.base_path)
        part_filter = F.col(_PART).isNull() if value == "" else F.col(_PART) == value
        base = raw_base.where(part_filter).select(*S.RECORD_COLUMNS, S.COMMIT, *self._derived)
        return self._merge(base, vo.latest_version(self.batches(), self._derived)).where(F.col(S.PARTITION) == value)

    # -- writes ---------------------------------------------------------------------------------
    def _append_timeline(self, rows: list[tuple], stored_in: str | None = None) -> None:
        named = self.spark.createDataFrame(rows, S.TIMELINE).withColumn("stored_in", F.lit(stored_in).cast("string"))
        named.coalesce(1).write.mode("append").parquet(self.timeline_path)

    def bulk_load(self, rows: DataFrame, instant: str | None = None) -> str:
        """Replace the table and its history with ``rows`` (one per key) as one completed
        ``bulk_insert`` commit. Earlier bookmarks go with the old history."""
        instant = instant or _instant_now()
        started = dt.datetime.now(dt.timezone.utc)
        self._base_root, self._read_changes = self.root, []
        dealt = rows.select(*S.RECORD_COLUMNS).withColumn(S.COMMIT, F.lit(instant)).withColumn(_PART, F.col(S.PARTITION)).hint("rebalance", _PART)
        self._encoded(dealt).write.mode("overwrite").partitionBy(_PART).parquet(self.base_path)
        done = dt.datetime.now(dt.timezone.utc)
        self.spark.createDataFrame([(instant, S.BULK_INSERT, S.COMPLETED, started, done, None)], S.TIMELINE).coalesce(
            1
        ).write.mode("overwrite").parquet(self.timeline_path)
        return instant

    def compact(self, new_root: str) -> "TableStore":
        """Fold base and batches into one new base at ``new_root``; the new store keeps the
        history, so reads at the compacted instant or later, and incremental reads after it,
        return what they did before. Readers switch by opening the new root once it returns."""
        at = self.latest()
        snap = self.snapshot(at)
        target = TableStore(self.spark, new_root, encoder=self.encoder)
        (
            snap.withColumn(_PART, F.col(S.PARTITION))
            .hint("rebalance", _PART)
            .write.mode("overwrite")
            .partitionBy(_PART)
            .parquet(target.base_path)
        )
        self.timeline().coalesce(1).write.mode("overwrite").parquet(target.timeline_path)
        return target

    def upsert(self, batch: DataFrame, instant: str | None = None, record: tuple | None = None) -> str:
        """Apply one upsert batch as one commit; return the instant. Only rows that win against
        the stored version are written; losers and repeats are dropped here, once. ``record``
        is the timeline row to append (default: a completed upsert stamped now)."""
        tl_max = self.timeline().agg(F.max("instant")).first()[0]
        instant = instant or next_instant(tl_max)
        started = dt.datetime.now(dt.timezone.utc)
        # Kept while it is compared with the table: a batch can itself come from a scan of the table.
        batch = batch.select(*S.RECORD_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stored = self.snapshot_keys(batch.select(S.KEY).distinct())
            written = vo.accept_batch(stored, batch, instant)
            self._encoded(written.drop(S.COMMIT)).write.mode("overwrite").parquet(f"{self.changes_path}/{S.COMMIT}={instant}")
        finally:
            batch.unpersist()
        self._append_timeline([record or (instant, S.UPSERT_OP, S.COMPLETED, started, dt.datetime.now(dt.timezone.utc), None)])
        return instant

    def upsert_commits(self, batches: DataFrame, records: list[tuple]) -> None:
        """Apply several upsert batches in the order of their commits, with the result of one ``upsert``
        for each, in one pass over the table. ``batches`` has the submitted rows with their commit, and
        ``records`` the timeline rows to append, which may include writes without rows (bookmarks)."""
        stored = self.snapshot_keys(batches.select(S.KEY).distinct())
        written = vo.accept_batches(stored, batches.select(*S.RECORD_COLUMNS, S.COMMIT))
        self._append_timeline(sorted(records), self._store_together(written))

    def _store_together(self, rows: DataFrame) -> str:
        """Store the rows that several commits wrote in one new folder, and return its name. A folder for
        each would leave as many small files, which every later read has to list and open. In the order
        of the commits, a read after a bookmark can skip what lies before it."""
        name = uuid.uuid4().hex
        ordered = rows.repartitionByRange(S.COMMIT, S.KEY).sortWithinPartitions(S.COMMIT, S.KEY)
        self._encoded(ordered).write.parquet(f"{self.imports_path}/stored_in={name}")
        return name

    def snapshot_keys(self, keys: DataFrame) -> DataFrame:
        """Current key and version of the given keys only (the rest of the table is pruned by a
        semi join before the aggregate)."""
        k = bounded_broadcast(keys)
        base = self.base().select(S.KEY, S.VERSION, S.COMMIT).join(k, S.KEY, "left_semi")
        ch = self.batches().select(S.KEY, S.VERSION, S.COMMIT).join(k, S.KEY, "left_semi")
        both = base.unionByName(ch)
        return both.groupBy(S.KEY).agg(F.max(F.struct(S.VERSION, S.COMMIT)).alias("v")).select(
            S.KEY, F.col("v." + S.VERSION).alias(S.VERSION)
        )

    def write_bookmark(self, value: str) -> str:
        """Record ``value`` as the synced-through instant: a completed upsert commit carrying
        no rows. Returns the new instant."""
        tl_max = self.timeline().agg(F.max("instant")).first()[0]
        instant = next_instant(tl_max)
        now = dt.datetime.now(dt.timezone.utc)
        self._append_timeline([(instant, S.UPSERT_OP, S.COMPLETED, now, now, value)])
        return instant

    # -- import ---------------------------------------------------------------------------------
    def replay(self, log, upto: str | None = None) -> "TableStore":
        """Bring the store up to date with an exported log: the load as base, then each
        completed upsert's accepted rows with their commit, then the timeline rows. Data is
        written before the timeline rows that make it visible. A rerun after a stop resumes
        after the last recorded commit; rows written but not recorded are never read. New
        rows are ranked against the stored versions of their keys, so a replay reads only what
        the log gained."""
        # Only completed writes count as recorded: one still in flight in the log is looked at
        # again on the next replay, once it may have completed.
        recorded = {r["instant"] for r in tlo.completed(self.timeline()).select("instant").collect()}
        log_tl = log.timeline()
        if upto is not None:
            log_tl = log_tl.where(F.col("instant") <= upto)
        load = log.load_instant
        if not recorded:
            loaded = log.base().withColumn(S.COMMIT, F.lit(load)).withColumn(_PART, F.col(S.PARTITION))
            self._encoded(loaded).write.mode("overwrite").partitionBy(_PART).parquet(self.base_path)
        pending_rows = [
            tuple(r) for r in tlo.completed(log_tl).where(~F.col("instant").isin(list(recorded))).collect()
        ]
        pending = [r[0] for r in pending_rows if r[0] != load]
        last = max(recorded, default=None)
        if last and pending and min(pending) < last:
            raise CompletedLate(f"{min(pending)} completed after {last} was applied")
        stored_in = None
        if pending:
            new = vo.batch_winners(log.committed_upserts(upto, after=last))
            stored = self.base().drop(*self._derived)  # the raw export is parsed once, by the load
            if last:
                keys = bounded_broadcast(new.select(S.KEY).distinct())
                stored = vo.latest_version(self.versions().join(keys, S.KEY, "left_semi"))
            accepted = (
                vo.acceptance(stored.unionByName(new))
                .where(F.col("accepted") & F.col(S.COMMIT).isin(pending))
                .select(*S.RECORD_COLUMNS, S.COMMIT)
            )
            stored_in = self._store_together(accepted)
        if pending_rows:
            self._append_timeline(sorted(pending_rows), stored_in)
        return self

    @classmethod
    def from_log(cls, spark: SparkSession, root: str, log, upto: str | None = None) -> "TableStore":
        """A new store at ``root`` holding the exported log up to ``upto``."""
        return cls(spark, root).replay(log, upto)
