"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack it.

Every stage takes (spark, docs, data_dir), with ``docs`` what the stage before kept, and returns a
DataFrame. ``run`` writes each stage's result as Parquet to a folder of its own under the session's
``spark.checkpoint.dir`` and reads it back, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driftless.llm.contamination import drop_leaked
from driftless.llm.languages import keep_known_languages
from driftless.llm.line_quality import keep_good
from driftless.llm.packing import pack, read_tokenizer
from driftless.llm.simhash import keep_one_of_each
from driftless.session import fresh_dir


def languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents mostly written in one of the corpus's languages."""
    return keep_known_languages(docs)


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose lines read like those labelled good."""
    return keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_leaked(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces, placed in training sequences."""
    return pack(docs, read_tokenizer())


STAGES = [
    ("languages", languages),
    ("quality", quality),
    ("near copies", near_copies),
    ("benchmark leaks", benchmark_leaks),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
