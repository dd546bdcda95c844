"""Typed change batches: literal rows or any DataFrame conformed to the record schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from driftless.sources import schemas as S


def typed_batch(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """A change batch from literal ``(wine_id, country, variety, points, price, description, ts)``
    tuples; an empty iterable gives an empty, correctly typed batch."""
    return spark.createDataFrame(list(rows), S.RECORD)


def conform_batch(df: DataFrame) -> DataFrame:
    """Reorder and cast any DataFrame with the record's columns to the record schema (extra
    columns are dropped, a missing or mistyped column raises)."""
    return df.select(*S.RECORD_COLUMNS).to(S.RECORD)
