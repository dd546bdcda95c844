"""Jobs on the keyed review table: load, snapshots, upserts, compaction and table reports.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the table's exported files (see
``sources.exports``), plus optional parameters; each returns a DataFrame. Jobs that write go to
a fresh folder under the session's ``spark.checkpoint.dir`` and return what they wrote, read
back from storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftless.functions import index_attribute_defaults
from driftless.operators import ingest, timeline as tlo, versions as vo
from driftless.plans import reference_sql as R
from driftless.plans.common import imported_store, load_instant_of, mirrored_store, report, review_log, union_all
from driftless.session import bounded_broadcast, fresh_dir
from driftless.sources import exports, schemas as S
from driftless.sources.table_store import TableStore


# -- raw export ----------------------------------------------------------------------------------
def parse_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw export row typed into the six-column schema; no row dropped."""
    return ingest.parse_raw(exports.raw_reviews(spark, data_dir))


PARSED_RAW_REVIEWS_SQL = f"WITH {R.PARSED} SELECT * FROM parsed"


def quarantine_raw_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw rows that cannot enter the table, each with the first rule it breaks. The rows are
    written apart from the table (``out_dir``, default a fresh folder) and read back."""
    out_dir = out_dir or fresh_dir(spark, "quarantine")
    ingest.quarantine(exports.raw_reviews(spark, data_dir)).write.mode("overwrite").parquet(out_dir)
    return spark.read.schema("raw_id string, country string, description string, reason string").parquet(out_dir)


QUARANTINED_RAW_ROWS_SQL = f"""WITH p AS (
  SELECT _c0 AS raw_id, {R._whole('_c0')} AS wine_id, country, description FROM review_raw)
SELECT raw_id, country, description,
  CASE WHEN wine_id IS NULL THEN 'bad_id' WHEN country IS NULL THEN 'missing_country'
       ELSE 'missing_description' END AS reason
FROM p WHERE wine_id IS NULL OR country IS NULL OR description IS NULL"""


def load_table(spark: SparkSession, raw: DataFrame, root: str, load_ts: int = ingest.DEFAULT_LOAD_TS) -> TableStore:
    """Ingest: quarantine bad rows, then replace the table at ``root`` (and its history and
    bookmarks) with the cleaned rows as one completed bulk load, partitioned by country."""
    raw.cache()
    ingest.quarantine(raw).write.mode("overwrite").parquet(f"{root}/quarantine")
    store = TableStore(spark, root)
    store.bulk_load(ingest.clean_rows(raw, load_ts), load_instant_of(load_ts))
    stored = store.base().count()
    cleaned = ingest.required_fields(ingest.parse_raw(raw)).count()
    raw.unpersist()
    report("ingest", cleaned_input=cleaned, stored=stored)
    return store


def ingest_reviews(spark: SparkSession, data_dir: str, load_ts: int = ingest.DEFAULT_LOAD_TS) -> DataFrame:
    """Load the raw export into a fresh keyed table as its first commit; return the stored rows."""
    store = load_table(spark, exports.raw_reviews(spark, data_dir), fresh_dir(spark, "reviews"), load_ts)
    return store.base().select(*S.RECORD_COLUMNS)


INGESTED_ROWS_SQL = f"WITH {R.PARSED}, {R.BASE} SELECT * FROM base"


def ingest_csv(spark: SparkSession, path: str, load_ts: int = ingest.DEFAULT_LOAD_TS) -> DataFrame:
    """Load a raw CSV export (a file or a folder of files) as ``ingest_reviews`` does."""
    store = load_table(spark, exports.read_raw_csv(spark, path), fresh_dir(spark, "reviews"), load_ts)
    return store.base().select(*S.RECORD_COLUMNS)


def merge_export(table: TableStore, raw: DataFrame, delivery_ts: int | None = None) -> DataFrame:
    """Upsert the records of a newly delivered raw export that differ from the table, as one
    commit; return the rows it writes. Records equal to the stored ones are left alone, so a
    repeated delivery makes no commit. ``delivery_ts`` defaults to one past the greatest version."""
    current = table.snapshot()
    if delivery_ts is None:
        newest = current.agg(F.max(S.VERSION)).first()[0]
        delivery_ts = ingest.DEFAULT_LOAD_TS if newest is None else newest + 1
    merge_dir = fresh_dir(table.spark, "merge")
    ingest.quarantine(raw).write.parquet(f"{merge_dir}/quarantine")
    equal = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in S.ATTRIBUTES]
    same_record = reduce(Column.__and__, equal, F.col(f"new.{S.KEY}") == F.col(f"old.{S.KEY}"))
    ingest.clean_rows(raw, delivery_ts).alias("new").join(current.alias("old"), same_record, "left_anti").write.parquet(f"{merge_dir}/rows")
    differing = table.spark.read.schema(S.RECORD).parquet(f"{merge_dir}/rows")
    if differing.isEmpty():
        return differing
    before = table.latest()
    instant = table.upsert(differing)
    report("merge_export", commit=instant, written=differing.count())
    return table.batches(after=before, upto=instant).select(*S.RECORD_COLUMNS)


def merge_new_export(spark: SparkSession, data_dir: str, delivery_ts: int | None = None) -> DataFrame:
    """Merge the raw export, taken as a new delivery, into the current table."""
    return merge_export(imported_store(spark, data_dir), exports.raw_reviews(spark, data_dir), delivery_ts)


MERGED_EXPORT_SQL = f"""{R.LOG}
SELECT b.wine_id, b.country, b.variety, b.points, b.price, b.description, (SELECT max(ts) + 1 FROM snap) AS ts
FROM base b LEFT JOIN snap s ON s.wine_id = b.wine_id
WHERE s.wine_id IS NULL OR b.country IS DISTINCT FROM s.country OR b.variety IS DISTINCT FROM s.variety
  OR b.points IS DISTINCT FROM s.points OR b.price IS DISTINCT FROM s.price OR b.description IS DISTINCT FROM s.description"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts from raw export to vector index, as one job with one branch per stage."""
    log = review_log(spark, data_dir)
    parsed = ingest.parse_raw(log.raw)
    snap = mirrored_store(spark, data_dir).snapshot()

    def count(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(stage).alias("stage"), "row_count")

    return union_all([
        count("raw", log.raw),
        count("cleaned", ingest.required_fields(parsed)),
        count("table", log.base()),
        count("snapshot", snap),
        count("embedding_input", snap.where(F.col(S.TEXT).isNotNull())),
        count("index", exports.vectors(spark, data_dir)),
    ])


STAGE_COUNTS_SQL = f"""{R.LOG}
SELECT 'raw' AS stage, count(*) AS row_count FROM review_raw
UNION ALL SELECT 'cleaned', count(*) FROM parsed WHERE wine_id IS NOT NULL AND country IS NOT NULL AND description IS NOT NULL
UNION ALL SELECT 'table', count(*) FROM base
UNION ALL SELECT 'snapshot', count(*) FROM snap
UNION ALL SELECT 'embedding_input', count(*) FROM snap WHERE description IS NOT NULL
UNION ALL SELECT 'index', count(*) FROM review_vectors"""


# -- snapshots and versions ---------------------------------------------------------------------
def snapshot_at_commit(spark: SparkSession, data_dir: str, at: str | None = None) -> DataFrame:
    """Current version of every key as of completed commit ``at`` (default the latest)."""
    return mirrored_store(spark, data_dir).snapshot(at).select(*S.RECORD_COLUMNS)


SNAPSHOT_AT_LATEST_SQL = f"{R.LOG} SELECT wine_id, country, variety, points, price, description, ts FROM snap"


def latest_version_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning version of each key among committed upsert rows only (precombine)."""
    log = review_log(spark, data_dir)
    return vo.latest_version(log.committed_upserts())


LATEST_UPSERT_VERSION_SQL = f"""WITH {R.TIMELINE}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY wine_id ORDER BY {R.VERSION_DESC}) AS rn
  FROM review_upserts WHERE commit_time IN (SELECT instant FROM done))
WHERE rn = 1"""


def embedding_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows with text, projected to the columns to index (no defaults applied)."""
    snap = mirrored_store(spark, data_dir).snapshot()
    return snap.where(F.col(S.TEXT).isNotNull()).select(S.KEY, *S.ATTRIBUTES)


EMBEDDING_INPUT_SQL = f"""{R.LOG}
SELECT wine_id, country, variety, points, price, description FROM snap WHERE description IS NOT NULL"""


def conform_index_rows(rows: DataFrame) -> DataFrame:
    """Apply the vector table's attribute defaults and single precision."""
    d = index_attribute_defaults()
    return rows.select(S.KEY, d["country"].alias("country"), d["variety"].alias("variety"),
                       d["points"].alias("points"), d["price"].alias("price"), S.TEXT)


def index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of ``embedding_input`` conformed to the vector table's attribute schema."""
    return conform_index_rows(embedding_input(spark, data_dir))


INDEX_ROWS_SQL = f"""{R.LOG}
SELECT wine_id, coalesce(country, 'unknown') AS country, coalesce(variety, 'unknown') AS variety,
  CASE WHEN points IS NULL OR isnan(points) THEN 0.0 ELSE points END::FLOAT AS points,
  CASE WHEN price IS NULL OR isnan(price) THEN 0.0 ELSE price END::FLOAT AS price, description
FROM snap WHERE description IS NOT NULL"""


def lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of every key named by an edit request (a large key set, joined)."""
    snap = mirrored_store(spark, data_dir).snapshot()
    keys = exports.edits(spark, data_dir).select(S.KEY).distinct()
    return snap.join(bounded_broadcast(keys), S.KEY, "left_semi").select(*S.RECORD_COLUMNS)


LOOKUP_EDITED_KEYS_SQL = f"""{R.LOG}
SELECT wine_id, country, variety, points, price, description, ts FROM snap
WHERE wine_id IN (SELECT wine_id FROM review_edits)"""


# -- upserts ------------------------------------------------------------------------------------
def rejected_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed upsert rows that lost to a stored or same-batch version, once per distinct row,
    with the ts of the version that won as of their commit."""
    log = review_log(spark, data_dir)
    winners = log.acceptance().select(S.KEY, S.COMMIT, "winner")
    rows = log.committed_upserts().dropDuplicates()
    mine = F.struct(*[F.col(c) for c in [S.VERSION, S.COMMIT, *S.ATTRIBUTES]])
    return (
        rows.join(winners, [S.KEY, S.COMMIT])
        .where(~mine.eqNullSafe(F.col("winner")))
        .select(S.KEY, S.COMMIT, S.VERSION, S.TEXT, F.col("winner." + S.VERSION).alias("winner_ts"))
    )


REJECTED_STALE_ROWS_SQL = f"""WITH {R.PARSED}, {R.BASE}, {R.TIMELINE}, {R.VERSIONS},
d AS (SELECT DISTINCT * FROM review_upserts WHERE commit_time IN (SELECT instant FROM done)),
w AS (SELECT d.wine_id, d.commit_time, d.ts, d.description, d.country, d.variety, d.points, d.price,
        (SELECT struct_pack(ts := v.ts, commit_time := v.commit_time, country := v.country, variety := v.variety,
                            points := v.points, price := v.price, description := v.description)
         FROM versions v WHERE v.wine_id = d.wine_id AND v.commit_time <= d.commit_time
         ORDER BY v.ts DESC, v.commit_time DESC, v.country DESC NULLS LAST, v.variety DESC NULLS LAST,
                  v.points DESC NULLS LAST, v.price DESC NULLS LAST, v.description DESC NULLS LAST LIMIT 1) AS win
      FROM d)
SELECT wine_id, commit_time, ts, description, win.ts AS winner_ts FROM w
WHERE NOT (win.ts = ts AND win.commit_time = commit_time AND win.country IS NOT DISTINCT FROM country
  AND win.variety IS NOT DISTINCT FROM variety AND win.points IS NOT DISTINCT FROM points
  AND win.price IS NOT DISTINCT FROM price AND win.description IS NOT DISTINCT FROM description)"""


CHANGES_PER_COMMIT_SQL = f"""{R.LOG}, {R.ACCEPTED},
d AS (SELECT DISTINCT * FROM review_upserts WHERE commit_time IN (SELECT instant FROM done)),
w AS (SELECT d.*, (SELECT struct_pack(ts := v.ts, commit_time := v.commit_time, country := v.country, variety := v.variety,
          points := v.points, price := v.price, description := v.description)
        FROM versions v WHERE v.wine_id = d.wine_id AND v.commit_time <= d.commit_time
        ORDER BY v.ts DESC, v.commit_time DESC, v.country DESC NULLS LAST, v.variety DESC NULLS LAST,
                 v.points DESC NULLS LAST, v.price DESC NULLS LAST, v.description DESC NULLS LAST LIMIT 1) AS win FROM d),
rj AS (SELECT commit_time, count(*) AS rejected FROM w
  WHERE NOT (win.ts = ts AND win.commit_time = commit_time AND win.country IS NOT DISTINCT FROM country
    AND win.variety IS NOT DISTINCT FROM variety AND win.points IS NOT DISTINCT FROM points
    AND win.price IS NOT DISTINCT FROM price AND win.description IS NOT DISTINCT FROM description) GROUP BY 1),
sub AS (SELECT commit_time, count(*) AS submitted, count(*) FILTER (WHERE wine_id = 0) AS hot_rows
  FROM review_upserts WHERE commit_time IN (SELECT instant FROM done) GROUP BY 1),
wr AS (SELECT commit_time, count(*) AS written FROM acc GROUP BY 1)
SELECT sub.commit_time, submitted, coalesce(written, 0) AS written, coalesce(rejected, 0) AS rejected, hot_rows
FROM sub LEFT JOIN wr USING (commit_time) LEFT JOIN rj USING (commit_time)"""


def _first_upsert_instant(log) -> str:
    tl = tlo.completed(log.timeline())
    row = tl.where((F.col("operation") == S.UPSERT_OP) & (F.col("instant") > log.load_instant)).agg(
        F.min("instant").alias("c")
    ).first()
    return row["c"]


def upsert_commit(spark: SparkSession, data_dir: str, instant: str | None = None) -> DataFrame:
    """Apply one logged upsert batch (default: the first after the load) to the table as it
    stood before it, as a single commit; return the rows it wrote, read back from its batch."""
    log = review_log(spark, data_dir)
    instant = instant or _first_upsert_instant(log)
    before = tlo.completed(log.timeline()).where(F.col("instant") < instant).agg(F.max("instant")).first()[0]
    store = TableStore.from_log(spark, fresh_dir(spark, "table"), log, before or S.NO_BOOKMARK)
    batch = log.upserts.where(F.col(S.COMMIT) == instant)
    store.upsert(batch, instant)
    return store.batches(after=before, upto=instant)


UPSERT_FIRST_COMMIT_SQL = f"""{R.LOG}, {R.ACCEPTED}
SELECT * FROM acc WHERE commit_time = (SELECT min(instant) FROM done WHERE operation = 'upsert' AND instant > (SELECT l FROM load))"""


def upsert_all_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every completed upsert in commit order onto the loaded table (one stored batch per
    commit, each recorded after its data); return the final table with each row's commit."""
    store = mirrored_store(spark, data_dir)
    return store.snapshot()


FINAL_TABLE_WITH_COMMIT_SQL = f"{R.LOG} SELECT * FROM snap"


def incomplete_commit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rows of writes that never completed, per commit, with the write's state."""
    up = exports.upsert_log(spark, data_dir)
    tl = exports.timeline(spark, data_dir)
    done = bounded_broadcast(tlo.completed(tl).select(F.col("instant").alias(S.COMMIT)))
    per = up.join(done, S.COMMIT, "left_anti").groupBy(S.COMMIT).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(S.KEY).alias("key_count")
    )
    states = tl.select(F.col("instant").alias(S.COMMIT), "state")
    return per.join(states, S.COMMIT, "left").select(
        S.COMMIT, F.coalesce("state", F.lit("MISSING")).alias("state"), "row_count", "key_count"
    )


INCOMPLETE_COMMIT_ROWS_SQL = """SELECT u.commit_time, coalesce(any_value(t.state), 'MISSING') AS state,
  count(*) AS row_count, count(DISTINCT u.wine_id) AS key_count
FROM review_upserts u LEFT JOIN commit_timeline t ON t.instant = u.commit_time
WHERE u.commit_time NOT IN (SELECT instant FROM commit_timeline WHERE state = 'COMPLETED')
GROUP BY u.commit_time"""


def changes_per_commit(spark: SparkSession, data_dir: str, hot_key: int = 0) -> DataFrame:
    """Per completed upsert commit with rows: rows submitted, written and rejected, and rows of
    the hot key, to track churn and stale writes."""
    log = review_log(spark, data_dir)
    up = log.committed_upserts()
    submitted = up.groupBy(S.COMMIT).agg(
        F.count(F.lit(1)).alias("submitted"),
        F.count(F.when(F.col(S.KEY) == hot_key, 1)).alias("hot_rows"),
    )
    acc = log.acceptance()
    written = acc.where("accepted").groupBy(S.COMMIT).agg(F.count(F.lit(1)).alias("written"))
    rejected = rejected_stale_rows(spark, data_dir).groupBy(S.COMMIT).agg(F.count(F.lit(1)).alias("rejected"))
    return (
        submitted.join(written, S.COMMIT, "left")
        .join(rejected, S.COMMIT, "left")
        .select(
            S.COMMIT,
            "submitted",
            F.coalesce("written", F.lit(0)).cast("bigint").alias("written"),
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
            "hot_rows",
        )
    )


# -- compaction and partition reads -------------------------------------------------------------
def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the load and all accepted batches into one new base (partitioned by country) at a
    new location; readers switch to it once written. Returns the new base."""
    store = mirrored_store(spark, data_dir)
    compacted = store.compact(fresh_dir(spark, "table-compacted"))
    return compacted.base().select(*S.RECORD_COLUMNS)


def snapshot_partition_read(spark: SparkSession, data_dir: str, country: str = "France") -> DataFrame:
    """Current rows of one partition value: one base partition plus later batches, latest
    version chosen before the filter."""
    store = mirrored_store(spark, data_dir)
    return store.partition(country).select(*S.RECORD_COLUMNS)


PARTITION_FRANCE_SQL = f"{R.LOG} SELECT wine_id, country, variety, points, price, description, ts FROM snap WHERE country = 'France'"


# -- layout and churn reports -------------------------------------------------------------------
def partition_skew(spark: SparkSession, data_dir: str, share_threshold: float = 0.1) -> DataFrame:
    """Current rows per partition value and their share of the table, flagging values above
    ``share_threshold``: such a value makes one partition folder (and any task that reads it
    whole) much larger than the rest."""
    snap = review_log(spark, data_dir).snapshot()
    per = snap.groupBy(S.PARTITION).agg(F.count(F.lit(1)).alias("row_count"))
    # One row per partition value: a small, bounded set, so the total is a window over it.
    total = F.sum("row_count").over(Window.partitionBy())
    return per.select(
        S.PARTITION,
        "row_count",
        (F.col("row_count") / total).alias("share"),
        ((F.col("row_count") / total) > share_threshold).alias("skewed"),
    )


PARTITION_SKEW_SQL = f"""{R.LOG}
SELECT country, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
  count(*) / sum(count(*)) OVER () > 0.1 AS skewed
FROM snap GROUP BY country"""


def hot_keys(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The keys with the most submitted upsert rows (completed writes): how many rows, how many
    commits they touched and how many versions were actually written. A top-``top`` report used
    to spot keys that concentrate writes, to be salted or pre-aggregated."""
    log = review_log(spark, data_dir)
    submitted = log.committed_upserts().groupBy(S.KEY).agg(
        F.count(F.lit(1)).alias("submitted"), F.count_distinct(S.COMMIT).alias("commits")
    )
    written = (
        log.acceptance()
        .where(F.col("accepted") & (F.col(S.COMMIT) != log.load_instant))
        .groupBy(S.KEY)
        .agg(F.count(F.lit(1)).alias("written"))
    )
    ranked = submitted.join(written, S.KEY, "left").select(
        S.KEY, "submitted", "commits", F.coalesce("written", F.lit(0)).cast("bigint").alias("written")
    )
    return ranked.orderBy(F.col("submitted").desc(), F.col(S.KEY)).limit(top)


HOT_KEYS_SQL = f"""{R.LOG}, {R.ACCEPTED},
sub AS (SELECT wine_id, count(*) AS submitted, count(DISTINCT commit_time) AS commits
        FROM review_upserts WHERE commit_time IN (SELECT instant FROM done) GROUP BY wine_id),
wr AS (SELECT wine_id, count(*) AS written FROM acc WHERE commit_time <> (SELECT l FROM load) GROUP BY wine_id)
SELECT sub.wine_id, submitted, commits, coalesce(written, 0) AS written
FROM sub LEFT JOIN wr USING (wine_id) ORDER BY submitted DESC, wine_id LIMIT 20"""
