"""Jobs on the commit timeline: completed writes, latest commit, bookmarks and their audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.operators import timeline as tlo
from driftless.plans import reference_sql as R
from driftless.plans.common import mirrored_store
from driftless.session import fresh_dir
from driftless.sources import exports, schemas as S


def completed_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table's completed writes, the only ones any reader may see."""
    return tlo.completed_commits(exports.timeline(spark, data_dir))


COMPLETED_COMMITS_SQL = """SELECT instant, operation, completed_at, coalesce(bookmark IS NOT NULL AND bookmark <> '', false) AS carries_bookmark
FROM commit_timeline WHERE state = 'COMPLETED'"""


def latest_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest completed instant of any operation, or '0'."""
    return tlo.latest_commit(exports.timeline(spark, data_dir))


LATEST_COMMIT_SQL = "SELECT coalesce(max(instant), '0') AS latest FROM commit_timeline WHERE state = 'COMPLETED'"


def read_bookmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bookmark of the most recently written bookmark commit, and that commit's instant."""
    return tlo.read_bookmark(exports.timeline(spark, data_dir))


READ_BOOKMARK_SQL = """SELECT coalesce(max_by(bookmark, instant), '0') AS bookmark, max(instant) AS written_at
FROM commit_timeline WHERE state = 'COMPLETED' AND bookmark IS NOT NULL AND bookmark <> ''"""


def bookmark_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a sync or poll may run: ``no_bookmark``, ``unknown_commit`` or ``ok``."""
    return tlo.bookmark_guard(exports.timeline(spark, data_dir))


BOOKMARK_GUARD_SQL = f"""WITH {R.TIMELINE}
SELECT b AS bookmark,
  CASE WHEN b = '0' THEN 'no_bookmark' WHEN b NOT IN (SELECT instant FROM done) THEN 'unknown_commit' ELSE 'ok' END AS status,
  (b <> '0' AND b IN (SELECT instant FROM done)) AS can_sync
FROM bm"""


def bookmark_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bookmark write: whether it moved backwards and how far behind it left the index."""
    return tlo.bookmark_history(exports.timeline(spark, data_dir))


BOOKMARK_HISTORY_SQL = """WITH done AS (SELECT * FROM commit_timeline WHERE state = 'COMPLETED'),
marks AS (SELECT instant, bookmark FROM done WHERE bookmark IS NOT NULL AND bookmark <> '')
SELECT m.instant, m.bookmark,
  coalesce(m.bookmark < lag(m.bookmark) OVER (ORDER BY m.instant), false) AS rewound,
  (SELECT count(*) FROM done d WHERE (d.bookmark IS NULL OR d.bookmark = '')
     AND d.instant > m.bookmark AND d.instant < m.instant) AS behind
FROM marks m"""


def write_bookmark(spark: SparkSession, data_dir: str, value: str | None = None) -> DataFrame:
    """Record a bookmark as a completed write that changes no record. Default value: the high
    water mark of the changes after the current bookmark (the current bookmark if none).
    Works on a fork of the table (its own timeline); returns the new timeline row."""
    table = mirrored_store(spark, data_dir).fork(fresh_dir(spark, "table"))
    if value is None:
        b = table.bookmark()
        hw = table.changes(b).agg(F.max(S.COMMIT)).first()[0]
        value = hw or b
    instant = table.write_bookmark(value)
    return table.timeline().where(F.col("instant") == instant).select("instant", "operation", "state", "bookmark")
