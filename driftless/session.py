"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sides joined with ``broadcast`` must be below this many rows, checked with a count first.
DEFAULT_BROADCAST_ROWS = 200_000


def workspace(spark: SparkSession) -> str:
    """Return the shared folder for written tables: the session's ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system; it is never replaced. Only a
    local-mode session without the setting gets a private temporary folder, as in tests.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():  # set for this session, after its context began
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "so written tables and checkpoints survive the loss of an executor"
        )
    root = tempfile.mkdtemp(prefix="driftless-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the workspace for one run of a job."""
    return f"{workspace(spark)}/driftless/{label}-{uuid.uuid4().hex[:12]}"


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """No rows of ``schema``. The optimizer drops it from a query, so that reading it takes no task."""
    return spark.range(1).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it small; otherwise leave it to a
    shuffle join (adaptive execution may still broadcast it from runtime statistics)."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def is_shuffled(df: DataFrame) -> bool:
    """Whether some rows of ``df`` come out of a shuffle. Broadcasts move no rows of the larger side."""
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString().replace("BroadcastExchange", "")


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy step (embedding, scoring, clustering) at least one partition per core.
    Scanned inputs with more partitions than cores pass through unchanged. Rows that come out of a
    shuffle or join are dealt out anew, as their number of partitions is only known once that has
    run, and asking for it here would run it twice."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if is_shuffled(df):
        return df.repartition(max(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)
