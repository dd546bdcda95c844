"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

One hash function serves a whole signature: the sorted hashes of a document's shingles are dealt by
value into 256 bins, and each bin keeps its least one. An empty bin takes the value of a full one, in
an order of its own that is the same for every document, so short texts compare as well as long ones.
Six bins make a band, and documents with an equal band share a bucket.

A bucket does not list its pairs. One member is its centre, and each other member gives one candidate
edge: a star. Edges are confirmed on the full shingle sets. Where members of a bucket are still apart,
pairs of bands make finer buckets, with several centres each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.llm.simhash import LOWER, label_components
from driftless.session import bounded_broadcast, workspace

SHINGLE, SIMILAR_PERCENT = 2, 80
# Bins of a signature, a power of two, and how many of them make a band. Sets with 80 % in common
# share none of the 42 bands once in 300,000 times.
BINS, BAND = 256, 6
# A finer bucket is made of a band and one of so many that follow it.
PARTNERS = 3
# Centres of a finer bucket.
CENTRES = 4
# A centre's shingles are sent once for so many candidates, so that popular ones are compared in many tasks.
COMPARED_AT_ONCE = 1000
# Words of more bytes than this are hashed anew each time, and a task remembers at most so many.
SHORT_WORD, REMEMBERED = 64, 500_000


class WordHashes(dict):
    """The 64-bit hash of each word, kept for short words."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        found = xxh64_intdigest(word)
        if len(word) <= SHORT_WORD:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers over all of them, each number to another."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(text: bytes, known: WordHashes, shingle: int = SHINGLE) -> np.ndarray:
    """The sorted distinct hashes of a UTF-8 text's shingles. Words are what ASCII white space
    separates, A-Z lower-cased; a text of fewer words is one shingle; one without words has none."""
    words = text.translate(LOWER).split()
    hashed = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    total = np.zeros(max(len(words) - shingle + 1, min(len(words), 1)), np.uint64)
    for i in range(min(shingle, len(words))):
        total = mixed(total + hashed[i : i + len(total)] + np.uint64(1))
    return np.unique(total)


class Signatures:
    """One-permutation signatures of shingle sets."""

    def __init__(self, bins: int = BINS):
        self.starts = np.arange(bins, dtype=np.uint64) << np.uint64(65 - bins.bit_length())
        # For every bin, the place of each other bin in the order in which it looks for a full one.
        self.turn = np.random.default_rng(bins).random((bins, bins)).argsort(axis=1).astype(np.int32)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The least hash of every bin; empty bins borrow. ``hashes`` are sorted and not empty."""
        first = np.searchsorted(hashes, self.starts)
        is_full = np.diff(first, append=len(hashes)) > 0
        full, empty = np.flatnonzero(is_full), np.flatnonzero(~is_full)
        source = np.arange(len(first))
        source[empty] = full[self.turn[np.ix_(empty, full)].argmin(axis=1)]
        return hashes[first[source]]


def band_hashes(signature: np.ndarray, band: int = BAND) -> np.ndarray:
    """One hash for every whole band of a signature; equal bands at different places differ."""
    parts = signature[: len(signature) // band * band].reshape(-1, band)
    total = np.arange(len(parts), dtype=np.uint64)
    for i in range(band):
        total = mixed(total + parts[:, i])
    return total


def with_sets(docs: DataFrame, shingle: int, detail: str) -> DataFrame:
    """``doc_id``, ``set_id`` (a hash of the shingle set), ``n_shingles`` and ``detail`` for every row:
    its ``bands`` or all its ``shingles``, as hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        known, signatures = WordHashes(), Signatures()
        nothing = np.zeros(0, np.uint64)
        for batch in batches:
            found = [shingle_hashes((text.as_py() or "").encode(), known, shingle) for text in batch.column("text")]
            ids = np.array([xxh3_64_intdigest(hashes.tobytes()) for hashes in found], np.uint64)
            details = found if detail == "shingles" else [band_hashes(signatures.of(hashes)) if len(hashes) else nothing for hashes in found]
            offsets = np.cumsum([0, *map(len, details)])
            values = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([nothing, *details]).view(np.int64)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids.view(np.int64)), pa.array(list(map(len, found)), pa.int64()), values], ["doc_id", "set_id", "n_shingles", detail])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, set_id long, n_shingles long, {detail} array<long>")


def confirm(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``edges`` (``a``, ``b`` and other columns) whose sets have ``percent`` of their union in
    common. Only sets on an edge are shuffled, those of the centres (``a``) once for every share of
    their candidates."""
    shares = edges.groupBy("a").agg(F.ceil(F.count("*") / COMPARED_AT_ONCE).alias("shares")).checkpoint()
    centres = sets.toDF("a", "of_a").join(bounded_broadcast(shares), "a").withColumn("share", F.explode(F.expr("sequence(0L, shares - 1)"))).drop("shares")
    dealt = edges.join(bounded_broadcast(shares), "a").withColumn("share", F.expr("pmod(xxhash64(b), shares)")).drop("shares")
    both = sets.toDF("b", "of_b").join(bounded_broadcast(dealt, 1_000_000), "b").join(centres, ["a", "share"])
    common, total = F.size(F.array_intersect("of_a", "of_b")).cast("long"), F.size("of_a").cast("long") + F.size("of_b")
    return both.withColumn("common", common).where(F.col("common") * 100 >= percent * (total - F.col("common"))).select(edges.columns)


def in_shared_buckets(listed: DataFrame) -> DataFrame:
    """The distinct rows of ``listed`` whose ``bucket`` holds several sets."""
    shared = listed.groupBy("bucket").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high").select("bucket")
    return listed.join(bounded_broadcast(shared.checkpoint(), 2_000_000), "bucket", "left_semi").distinct().checkpoint()


def stars(members: DataFrame, labels: DataFrame, orders: list[Column]) -> DataFrame:
    """The members of buckets whose members are in several groups, with each of the bucket's centres,
    the least by each of ``orders``: ``a``, its group ``label_a`` and its size ``n_a``."""
    placed = members.join(bounded_broadcast(labels), "set_id")
    least = F.array_distinct(F.array(*(F.min(F.struct(order.alias("at"), "set_id", "label", "n")) for order in orders)))
    centres = (
        placed.groupBy("bucket").agg(least.alias("centres"), F.min("label").alias("low"), F.max("label").alias("high"))
        .where("low < high").select("bucket", F.explode("centres").alias("centre"))
        .select("bucket", F.col("centre.set_id").alias("a"), F.col("centre.label").alias("label_a"), F.col("centre.n").alias("n_a"))
        .checkpoint()
    )
    return placed.join(bounded_broadcast(centres), "bucket")


def merge_linked(starred: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``labels`` after linking members to their centres."""
    alike_in_size = F.least("n", "n_a") * 100 >= percent * F.greatest("n", "n_a")
    edges = starred.where((F.col("label") != F.col("label_a")) & alike_in_size).select("a", F.col("set_id").alias("b"), "label_a", F.col("label").alias("label_b")).distinct().checkpoint()
    links = confirm(edges, sets, percent).selectExpr("label_a as a", "label_b as b").distinct().checkpoint()
    if links.isEmpty():
        return labels
    merged = label_components(links).toDF("label", "merged")
    return labels.join(merged, "label", "left").select("set_id", "reach", F.coalesce("merged", "label").alias("label")).checkpoint()


def link_sets(docs: DataFrame, marked: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``set_id`` and ``label`` for every shingle set that shares a bucket; connected sets have the
    same label."""
    banded = marked.select("set_id", F.col("n_shingles").alias("n"), "bands")
    members = in_shared_buckets(banded.select("set_id", "n", F.explode("bands").alias("bucket")))
    wanted = members.groupBy("set_id").agg(F.count("*").alias("reach")).checkpoint()
    sets = with_sets(docs, shingle, "shingles").join(bounded_broadcast(wanted), "set_id", "left_semi").select("set_id", "shingles").dropDuplicates(["set_id"]).checkpoint()
    labels = wanted.select("set_id", "reach", F.col("set_id").alias("label"))
    # First the set found in most buckets: what copies were made from is closer to each than they are.
    most_met = [-F.col("reach")]
    labels = merge_linked(stars(members, labels, most_met), labels, sets, percent)
    still_apart = stars(members, labels, most_met).select("set_id").distinct().checkpoint()
    pairs = F.expr(f"flatten(transform(bands, (x, i) -> transform(sequence(1, {PARTNERS}), d -> xxhash64(i, d, x, bands[(i + d) % size(bands)]))))")
    finer = banded.join(bounded_broadcast(still_apart), "set_id", "left_semi").dropDuplicates(["set_id"]).select("set_id", "n", F.explode(pairs).alias("bucket"))
    several = [F.xxhash64("set_id", F.lit(i)) for i in range(CENTRES)]
    return merge_linked(stars(in_shared_buckets(finer), labels, several), labels, sets, percent).select("set_id", "label")


def group_similar(docs: DataFrame, shingle: int = SHINGLE, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` (distinct ones), ``component_id`` and ``kept`` for every row. Rows are
    linked if their shingle sets have at least ``percent`` of their union in common; ``component_id``
    is the smallest doc_id reachable over links, itself included, and ``kept`` tells whether that is
    the row's own. The bands suit a ``percent`` of 80 or more; lower ones would miss links.

    A text that is null or has no words has no shingles, is linked with nothing and is kept. Repeated
    rows stay repeated. A null id names a component only if it has no other id. Other columns are
    ignored."""
    workspace(docs.sparkSession)
    marked = with_sets(docs, shingle, "bands").checkpoint()
    filled = marked.where("n_shingles > 0")
    labels = link_sets(docs, filled, shingle, percent)
    sets = filled.groupBy("set_id").agg(F.min("doc_id").alias("first")).join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    firsts = sets.groupBy("label").agg(F.min("first").alias("component_id"))
    found = marked.join(sets.join(firsts, "label").select("set_id", "component_id"), "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of ``documents``."""
    return group_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))
