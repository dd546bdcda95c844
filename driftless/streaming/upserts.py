"""Keep the review table current from upsert rows arriving as a stream.

Each micro-batch is reduced to one winner per key and write (the version order of the table) and
lands in a folder of its own, ``updates/batch_id=<n>``; a replayed micro-batch rewrites the same
folder. The table is the base plus the updates of completed writes, latest version per key. Rows
may thus arrive before or after their write completes, and late or repeated rows change nothing.
No streaming state is kept: the table is the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftless.operators import timeline as tlo, versions as vo
from driftless.plans.common import review_log
from driftless.session import bounded_broadcast, fresh_dir
from driftless.sources import schemas as S
from driftless.sources.table_store import TableStore

_ORDER = [S.VERSION, S.COMMIT, *S.ATTRIBUTES]
_UPDATES = T.StructType([*S.UPSERT.fields, T.StructField("batch_id", T.LongType())])


def read_export_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                       max_files: int | None = None) -> DataFrame:
    """A file stream over one exported table in ``data_dir``, stored as one file or as a folder of
    part files (new files are new rows). Fails if there is no such table."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if status.isDirectory():
        return reader.parquet(f"{data_dir}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _updates(table: TableStore) -> DataFrame:
    return table._read(_UPDATES, f"{table.root}/updates", f"{table.root}/updates")


def current_table(table: TableStore, completed_instants: DataFrame) -> DataFrame:
    """Base plus the updates of the completed writes (``commit_time``), latest version per key, with
    the commit that wrote it."""
    updates = _updates(table).join(bounded_broadcast(completed_instants), S.COMMIT, "left_semi")
    return vo.latest_version(table.base().unionByName(updates.select(*S.RECORD_COLUMNS, S.COMMIT)))


def merge_batch(table: TableStore, rows: DataFrame, batch_id: int) -> None:
    """Land the winners of one micro-batch (see the module description)."""
    order = F.struct(*[F.col(c) for c in _ORDER if c != S.COMMIT])
    best = rows.groupBy(S.KEY, S.COMMIT).agg(F.max(order).alias("v")).select(S.KEY, S.COMMIT, "v.*")
    best.select(*S.RECORD_COLUMNS, S.COMMIT).write.mode("overwrite").parquet(f"{table.root}/updates/batch_id={batch_id}")


def start_upsert_stream(
    spark: SparkSession,
    upserts: DataFrame,
    table: TableStore,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "1 minute",
):
    """Start the stream that folds ``upserts`` (a streaming DataFrame) into ``table``."""
    writer = (
        upserts.writeStream.foreachBatch(lambda df, batch_id: merge_batch(table, df, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table from the raw export, then fold the upsert log in as a stream (until all
    available files are processed); returns the table with each row's commit."""
    log = review_log(spark, data_dir)
    table = TableStore(spark, fresh_dir(spark, "table-stream"))
    table.bulk_load(log.base(), log.load_instant)
    done = tlo.completed(log.timeline()).select(F.col("instant").alias(S.COMMIT))
    stream = read_export_stream(spark, data_dir, "review_upserts", S.UPSERT)
    q = start_upsert_stream(spark, stream, table, f"{table.root}/_checkpoint")
    q.awaitTermination()
    return current_table(table, done)
