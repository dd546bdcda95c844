"""Readers for a table's exported files: one Parquet file (or folder) per table in ``data_dir``.

* ``review_raw``       the raw export as a CSV reader returns it (all strings)
* ``review_upserts``   every submitted upsert row with the instant of the write that carried it
* ``commit_timeline``  the table's write history, bookmark writes included
* ``review_vectors``   the vector table as last built and patched
* ``review_edits``     requested text edits
* ``search_probes``    search requests and health probes
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from driftless.sources import schemas as S

_SCHEMAS: dict[str, T.StructType] = {
    "review_raw": S.RAW,
    "review_upserts": S.UPSERT,
    "commit_timeline": S.TIMELINE,
    "review_vectors": S.INDEX_ROW,
    "review_edits": S.EDITS,
    "search_probes": S.PROBES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one exported table with its fixed schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "review_raw")


def upsert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "review_upserts")


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "commit_timeline")


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "review_vectors")


def edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "review_edits")


def probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "search_probes")


def read_raw_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a raw CSV export with a header row, every column as a string.

    A blank first header becomes ``_c0``. Quoted fields may hold commas, doubled quotes and
    newlines; ``multiline=True`` keeps such rows whole, at the cost of reading each file in one
    task. Turn it off for large exports known to have no quoted newlines, so files split.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\x00")  # what an empty field is read as; a pair of quotes is an empty string
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
