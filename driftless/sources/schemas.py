"""Fixed schemas of the review table, its logs and the vector table.

Every read names its schema, so a partition value such as ``'007'`` stays a string and an empty
dataset still loads.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "wine_id"
VERSION = "ts"
PARTITION = "country"
TEXT = "description"
COMMIT = "commit_time"
VECTOR = "vector"

# The attribute columns after the key, in the order that breaks ties between versions.
ATTRIBUTES = ["country", "variety", "points", "price", "description"]
RECORD_COLUMNS = [KEY, *ATTRIBUTES, VERSION]
INDEX_COLUMNS = [KEY, "country", "variety", "points", "price", TEXT, VECTOR]

RAW_COLUMNS = [
    "_c0", "country", "description", "designation", "points", "price", "province",
    "region_1", "region_2", "taster_name", "taster_twitter_handle", "title", "variety", "winery",
]
RAW = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

PARSED = T.StructType([
    T.StructField(KEY, T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("variety", T.StringType()),
    T.StructField("points", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField(TEXT, T.StringType()),
])

RECORD = T.StructType([*PARSED.fields, T.StructField(VERSION, T.LongType())])

UPSERT = T.StructType([*RECORD.fields, T.StructField(COMMIT, T.StringType())])

TIMELINE = T.StructType([
    T.StructField("instant", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("bookmark", T.StringType()),
])

INDEX_ROW = T.StructType([
    T.StructField(KEY, T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("variety", T.StringType()),
    T.StructField("points", T.FloatType()),
    T.StructField("price", T.FloatType()),
    T.StructField(TEXT, T.StringType()),
    T.StructField(VECTOR, T.ArrayType(T.FloatType())),
])

EDITS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField(KEY, T.LongType()),
    T.StructField("new_description", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("editor", T.StringType()),
])

PROBES = T.StructType([
    T.StructField("probe_id", T.LongType()),
    T.StructField("probe_text", T.StringType()),
    T.StructField("query_vector", T.ArrayType(T.FloatType())),
    T.StructField("k", T.IntegerType()),
    T.StructField("country_filter", T.StringType()),
    T.StructField("max_price", T.DoubleType()),
    T.StructField("expected_wine_id", T.LongType()),
])

COMPLETED = "COMPLETED"
BULK_INSERT = "bulk_insert"
UPSERT_OP = "upsert"
# Bookmark value meaning "the index has never been synced".
NO_BOOKMARK = "0"
# Commit stamp of loaded rows when the timeline does not list the load: before every instant.
EARLIEST_INSTANT = "0" * 17
