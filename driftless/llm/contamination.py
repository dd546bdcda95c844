"""Find benchmark passages inside training documents, tolerating replaced words.

Both sides are cut into words (lower-cased runs of letters and digits). A *spaced seed* hashes a
short stretch of words but ignores some of its positions, so a copy with a replaced word still
produces equal hashes wherever the replaced word falls on an ignored position. Equal hashes only
propose an alignment; it is then verified word by word.

Everything on the path from the documents to the verified overlaps is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.llm.bitmaps import bit_is_set, build_bitmap
from driftless.session import bounded_broadcast, workspace

# Word offsets that each seed compares. Together the two seeds hit every stretch of 13 words in
# which any two words were replaced.
SEEDS = ((0, 1, 2, 6, 8, 9), (0, 2, 3, 5, 6, 7))
# A verified overlap has at least MATCHED equal words within STRETCH consecutive ones. Of an item
# shorter than STRETCH, all words are equal.
STRETCH, MATCHED = 13, 11
# Size of the bitmap of the benchmark's hashes. It only spares work: with a benchmark so large that
# every bit is set, all positions go to the join.
BITMAP_BITS = 1 << 20


def _bit(seed_hash: Column) -> Column:
    return seed_hash.bitwiseAND(F.lit(BITMAP_BITS - 1))


def words(text: Column) -> Column:
    """The lower-cased runs of letters and digits of a text, as an array (null text: null)."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def seed_hashes(rows: DataFrame, key: str, seeds: Sequence[Sequence[int]] = SEEDS) -> DataFrame:
    """(key, at, hashes) for every word position of the column ``tokens``: one hash per seed, null
    where the seed reaches beyond the last word."""
    offsets = sorted({o for seed in seeds for o in seed})
    hashed = rows.select(key, F.transform("tokens", lambda w: F.xxhash64(w)).alias("h"))
    # Each position gets its neighbours as columns, so the hashes are compiled, not interpreted.
    shifted = F.arrays_zip(*(F.slice("h", o + 1, F.greatest(F.size("h"), F.lit(1))).alias(f"w{o}") for o in offsets))
    at = hashed.select(key, F.posexplode(shifted).alias("at", "near"))
    hashes = [F.when(F.col(f"near.w{seed[-1]}").isNotNull(), F.xxhash64(F.lit(n), *(F.col(f"near.w{o}") for o in seed))) for n, seed in enumerate(seeds)]
    return at.select(key, "at", F.array(*hashes).alias("hashes"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that share a passage: ``doc_id``, ``item_id``,
    ``matched_words`` (equal words along the best alignment) and ``doc_word`` (where the item's
    first word falls in the document; negative when the passage starts inside the item).

    A shared passage has at least 11 equal words within 13 consecutive ones. Items of fewer than 13
    words are shared only whole, with all words equal. Texts without words and rows without an id
    share none. Items with equal words are all
    reported. Repeated document rows give one row. Other columns are ignored.
    """
    workspace(docs.sparkSession)
    items = (
        benchmark.select("item_id", words(F.col("text")).alias("tokens"))
        .where(F.col("item_id").isNotNull() & (F.size("tokens") > 0))
        .groupBy("tokens").agg(F.min("item_id").alias("item_id"), F.collect_set("item_id").alias("item_ids"))
    )
    # No seed fits into the shortest items. Their lengths become seeds that compare every word.
    too_short = F.size("tokens") <= min(seed[-1] for seed in SEEDS)
    lengths = sorted(r.n for r in items.where(too_short).select(F.size("tokens").alias("n")).distinct().collect())
    seeds = [*SEEDS, *(tuple(range(n)) for n in lengths)]
    by_length = seed_hashes(items.where(~too_short), "item_id").withColumn("whole", F.lit(False))
    for n in lengths:
        by_length = by_length.union(seed_hashes(items.where(F.size("tokens") == n), "item_id", seeds).select("item_id", "at", F.array(F.get("hashes", seeds.index(tuple(range(n))))), F.lit(True)))
    # A hash that an item repeats keeps all its positions, as each gives another alignment.
    item_seeds = (
        by_length.select("item_id", "at", "whole", F.explode("hashes").alias("hash"))
        .where(F.col("hash").isNotNull()).withColumnRenamed("at", "item_at").checkpoint()
    )
    # Most positions are ruled out by one bit each, before they become rows of the join.
    seen = build_bitmap(item_seeds.select(_bit(F.col("hash")).alias("bit")), BITMAP_BITS // 64)
    doc_seeds = seed_hashes(docs.where(F.col("doc_id").isNotNull()).select("doc_id", words(F.col("text")).alias("tokens")), "doc_id", seeds)
    proposed = (
        doc_seeds.where(reduce(Column.__or__, (bit_is_set(seen, _bit(F.get("hashes", n))) for n in range(len(seeds)))))
        .select("doc_id", "at", F.explode("hashes").alias("hash"))
        .join(bounded_broadcast(item_seeds, 2_000_000), "hash")
        .withColumn("doc_word", F.col("at") - F.col("item_at"))
        # Of an item found whole, one place is enough: common words can have thousands.
        .groupBy("doc_id", "item_id", "whole", F.when(F.col("whole"), F.col("hash")).otherwise(F.col("doc_word")).alias("place"))
        .agg(F.max("doc_word").alias("doc_word")).select("doc_id", "item_id", "doc_word").distinct()
        .checkpoint()
    )
    # Both sides cut to where they overlap under the alignment, then compared word by word.
    from_doc = F.slice("tokens", F.greatest("doc_word", F.lit(0)) + 1, F.size("item_tokens"))
    from_item = F.slice("item_tokens", F.greatest(-F.col("doc_word"), F.lit(0)) + 1, F.size("item_tokens"))
    equal = F.array_compact(F.transform(F.zip_with(from_doc, from_item, lambda a, b: a == b), lambda same, at: F.when(same, at)))
    # Bound to a name inside the expression, as it would otherwise be worked out anew for every position.
    n_words = F.size("item_tokens")
    judged = F.get(F.transform(F.array(equal), lambda at: F.when(
        F.when(n_words < STRETCH, F.size(at) == n_words)
        .otherwise(F.exists(F.sequence(F.lit(0), F.size(at)), lambda i: F.get(at, i + MATCHED - 1) - F.get(at, i) < STRETCH)), F.size(at))), F.lit(0))
    return (
        docs.select("doc_id", "text").join(bounded_broadcast(proposed), "doc_id")
        .join(bounded_broadcast(items.withColumnRenamed("tokens", "item_tokens")), "item_id")
        .withColumn("tokens", words(F.col("text")))
        .select("doc_id", "item_ids", "doc_word", judged.alias("matched_words"))
        .where(F.col("matched_words").isNotNull())
        .withColumn("item_id", F.explode("item_ids"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("matched_words", "doc_word")).alias("best"))
        .select("doc_id", "item_id", "best.matched_words", "best.doc_word")
    )


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns. Ids can repeat
    or be null, so texts are told apart by their hash. A null text is kept."""
    text_hash = F.xxhash64(docs["text"])
    leaked = find_leaks(docs.select(text_hash.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("leaked_hash")).distinct().checkpoint()
    return docs.join(bounded_broadcast(leaked), text_hash == leaked["leaked_hash"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` that holds a passage of ``benchmark``."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
