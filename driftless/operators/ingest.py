"""From a raw export to the rows of a keyed table: typing, quarantine and key de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftless.functions import parse_decimal, parse_whole_number
from driftless.sources import schemas as S

# Commit time of the initial load used by the fixtures: 2026-01-05 02:00:00 UTC.
DEFAULT_LOAD_TS = 1767578400


def parse_raw(raw: DataFrame, id_column: str = "_c0") -> DataFrame:
    """Type every raw row into the six-column review schema; no row is dropped.

    The key and numbers are parsed leniently (see ``functions.parsing``); strings are copied
    byte for byte. Other raw columns are ignored.
    """
    return raw.select(
        parse_whole_number(F.col(id_column)).alias(S.KEY),
        F.col("country"),
        F.col("variety"),
        parse_decimal(F.col("points")).alias("points"),
        parse_decimal(F.col("price")).alias("price"),
        F.col("description"),
    )


def quarantine_reason():
    """The first required-field rule a typed row breaks, or NULL when it passes."""
    return (
        F.when(F.col(S.KEY).isNull(), F.lit("bad_id"))
        .when(F.col("country").isNull(), F.lit("missing_country"))
        .when(F.col("description").isNull(), F.lit("missing_description"))
    )


def quarantine(raw: DataFrame, id_column: str = "_c0") -> DataFrame:
    """Raw rows that cannot enter the table, with the untouched id string and the reason."""
    parsed = raw.select(
        F.col(id_column).alias("raw_id"),
        parse_whole_number(F.col(id_column)).alias(S.KEY),
        "country",
        "description",
    )
    return (
        parsed.withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select("raw_id", "country", "description", "reason")
    )


def required_fields(parsed: DataFrame) -> DataFrame:
    """Keep rows whose key, partition and text are all present (empty strings pass)."""
    return parsed.where(
        F.col(S.KEY).isNotNull() & F.col("country").isNotNull() & F.col("description").isNotNull()
    )


def one_row_per_key(rows: DataFrame) -> DataFrame:
    """Collapse repeated keys to the row greatest by country, variety, points, price and text
    (nulls lowest, NaN above every number). A partial aggregate: repeats combine map-side."""
    best = F.max(F.struct(*[F.col(c) for c in S.ATTRIBUTES])).alias("best")
    return rows.groupBy(S.KEY).agg(best).select(S.KEY, *[F.col("best." + c).alias(c) for c in S.ATTRIBUTES])


def version_now():
    """The current time in epoch seconds, as a version stamp."""
    return F.unix_seconds(F.current_timestamp())


def clean_rows(raw: DataFrame, load_ts: int | None = DEFAULT_LOAD_TS) -> DataFrame:
    """The rows a bulk load writes: typed, filtered on required fields, one per key, stamped
    with the load's version ``load_ts`` (``None``: the clock at query start, one value for all
    rows of the query)."""
    rows = one_row_per_key(required_fields(parse_raw(raw)))
    stamp = version_now() if load_ts is None else F.lit(load_ts)
    return rows.withColumn(S.VERSION, stamp.cast("bigint")).select(*S.RECORD_COLUMNS)
