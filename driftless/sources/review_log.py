"""The review table as described by its exported logs.

``ReviewLog`` answers the table's read questions (snapshot at a commit, change set after a
bookmark, acceptance of each upsert) straight from the raw export, the submitted upsert rows
and the commit timeline, with nothing stored. Rows of writes that never completed are ignored
by every reader. ``TableStore`` answers the same questions from the stored layout.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.operators import ingest, timeline as tlo, versions as vo
from driftless.session import bounded_broadcast
from driftless.sources import exports, schemas as S


class ReviewLog:
    def __init__(self, raw: DataFrame, upserts: DataFrame, tl: DataFrame, load_ts: int = ingest.DEFAULT_LOAD_TS):
        self.raw = raw
        self.upserts = upserts
        self.tl = tl
        self.load_ts = load_ts

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, load_ts: int = ingest.DEFAULT_LOAD_TS) -> "ReviewLog":
        return cls(
            exports.raw_reviews(spark, data_dir),
            exports.upsert_log(spark, data_dir),
            exports.timeline(spark, data_dir),
            load_ts,
        )

    # -- timeline scalars (one-row aggregates of a metadata-sized table) -----------------------
    def timeline(self) -> DataFrame:
        return self.tl

    @cached_property
    def _scalars(self) -> tuple[str, str, str]:
        return tlo.scalars(self.tl)

    @property
    def latest(self) -> str:
        return self._scalars[0]

    @property
    def bookmark(self) -> str:
        return self._scalars[1]

    @property
    def load_instant(self) -> str:
        return self._scalars[2]

    @cached_property
    def _completed_instants(self) -> DataFrame:
        return bounded_broadcast(tlo.completed(self.tl).select(F.col("instant").alias(S.COMMIT)))

    # -- rows --------------------------------------------------------------------------------
    def base(self) -> DataFrame:
        """The rows of the bulk load (cleaned raw export, one per key)."""
        return ingest.clean_rows(self.raw, self.load_ts)

    def committed_upserts(self, upto: str | None = None, after: str | None = None) -> DataFrame:
        """Submitted upsert rows of completed writes, optionally only those in (after, upto].
        The instant bounds are literals, so they reach the Parquet scan as pushed filters."""
        u = self.upserts
        if upto is not None:
            u = u.where(F.col(S.COMMIT) <= upto)
        if after is not None:
            u = u.where(F.col(S.COMMIT) > after)
        return u.join(self._completed_instants, S.COMMIT, "left_semi")

    def versions(self, upto: str | None = None) -> DataFrame:
        """Every committed version up to ``upto``: loaded rows at the load instant plus the
        submitted upsert rows of completed writes."""
        parts = []
        if upto is None or self.load_instant <= upto:
            parts.append(vo.stamp(self.base(), self.load_instant))
        parts.append(self.committed_upserts(upto).select(*S.RECORD_COLUMNS, S.COMMIT))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def snapshot(self, at: str | None = None) -> DataFrame:
        """Winning version of every key as of commit ``at`` (default: latest), with the commit
        that wrote it."""
        return vo.latest_version(self.versions(at if at is not None else self.latest))

    def changes(self, begin: str, end: str | None = None) -> DataFrame:
        """Keys whose winning version at ``end`` was committed after ``begin``, with that
        version. ``begin='0'`` returns every key."""
        return self.snapshot(end).where(F.col(S.COMMIT) > begin)

    def per_commit_winners(self, upto: str | None = None) -> DataFrame:
        """One row per (key, commit): the loaded row, and each completed commit's winning row."""
        base = vo.stamp(self.base(), self.load_instant)
        if upto is not None and self.load_instant > upto:
            base = base.limit(0)
        return base.unionByName(vo.batch_winners(self.committed_upserts(upto)))

    def acceptance(self, upto: str | None = None) -> DataFrame:
        """Per (key, commit) winners marked ``accepted`` when the write stores them, with the
        ``winner`` (struct) of the key as of that commit."""
        return vo.acceptance(self.per_commit_winners(upto))

    def accepted(self, upto: str | None = None) -> DataFrame:
        """The rows each completed upsert actually wrote, loaded rows included."""
        return self.acceptance(upto).where("accepted").select(*S.RECORD_COLUMNS, S.COMMIT)
