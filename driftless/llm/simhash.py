"""Group near-duplicate documents by SimHash fingerprints of their word shingles.

Two fingerprints are linked when at most two of their 64 bits differ. To find links without comparing
pairs, every fingerprint is mapped to its counts of set bits in 22 segments. The Manhattan distance
of two such count vectors never exceeds the number of differing bits, so linked fingerprints lie at
distance 2 or less on that grid and share a grid point within one step of both. A range join on the
grid keeps the fingerprints that have such a neighbour. They are then verified exactly: fingerprints
within two bits of each other share a 64-bit value within one bit of both, and whatever meets at one
such value (65 fingerprints at most) is linked. No step lists the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.session import bounded_broadcast, workspace

SHINGLE = 3
MAX_BITS = 2
HASHES_AT_ONCE = 1 << 16
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of a UTF-8 text: a bit is set if it is set in more than half of the
    XXH64 hashes (seed 42) of its shingles, repeats included. Words are what ASCII white space
    separates, A-Z lower-cased; a text of fewer words is one shingle; one without words has 0."""
    from xxhash import xxh64_intdigest

    # Bytes 0x1C to 0x1F are no white space here, and bytes.split() agrees.
    words = text.translate(LOWER).split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle))))) or [b" ".join(words)]
    counts = np.zeros(64, np.int64)
    for start in range(0, len(shingles), HASHES_AT_ONCE):
        part = shingles[start : start + HASHES_AT_ONCE]
        hashes = np.fromiter((xxh64_intdigest(s, 42) for s in part), "<u8", len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(shingles), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits``, the fingerprint as a signed long, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint((t.as_py() or "").encode(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))], ["doc_id", "text_hash", "bits"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, "doc_id long, text_hash long, bits long")


def grid_points(bits: str) -> str:
    """SQL for the grid points within one step of a fingerprint. A point is a long whose octal digits
    are the set bits counted in 21 segments of three bits; its highest bit is the fingerprint's own,
    a segment for itself."""
    lowest = int("1" * 21, 8)  # the lowest bit of every segment
    home = " + ".join(f"(shiftrightunsigned({bits}, {i}) & {lowest}L)" for i in range(3))
    steps = ", ".join(f"(home + {8**i}L) ^ top, (home - {8**i}L) ^ top" for i in range(21))
    return f"transform(array(struct({home} as home, {bits} & shiftleft(1L, 63) as top)), p -> array(p.home ^ p.top, p.home ^ p.top ^ shiftleft(1L, 63), {steps.replace('home', 'p.home').replace('top', 'p.top')}))[0]"


def find_links(fingerprints: DataFrame) -> DataFrame:
    """``a`` and ``b``, with a < b: links between the distinct fingerprints in the column ``bits``.
    Everything within two bits is connected through them, though not every pair is listed."""
    near = fingerprints.select("bits", F.explode(F.expr(grid_points("bits"))).alias("point"))
    shared = near.groupBy("point").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low < high").select("point")
    neighbours = near.join(shared, "point", "left_semi").select("bits").distinct()
    flips = ", ".join(f"bits ^ shiftleft(1L, {i})" for i in range(64))
    return (
        neighbours.select("bits", F.explode(F.expr(f"array(bits, {flips})")).alias("value"))
        .groupBy("value").agg(F.collect_list("bits").alias("met"))
        .where(F.size("met") > 1)
        .select(F.array_min("met").alias("a"), F.explode("met").alias("b"))
        .where("a < b").distinct()
    )


def label_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node reachable over the links (``a``, ``b``), for every
    linked node. Each pass takes the least label among a node's neighbours and then the label of that
    label, so passes grow with the logarithm of a component's length."""
    workspace(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")).checkpoint()
    while True:
        heard = both.join(labels.toDF("other", "label"), "other").groupBy("node").agg(F.min("label").alias("heard"))
        lower = labels.join(heard, "node").select("node", F.least("label", "heard").alias("label"), F.col("label").alias("before"))
        ahead = labels.toDF("label", "next")
        moved = lower.join(ahead, "label").select("node", F.least("label", "next").alias("label"), "before").checkpoint()
        labels = moved.select("node", "label")
        if moved.where("label < before").isEmpty():
            return labels


def with_first(marked: DataFrame, key: Column) -> DataFrame:
    """The rows of ``marked`` with ``first``: the smallest ``key`` in their group, which is all that is
    reachable over fingerprints at most two bits apart."""
    distinct = marked.groupBy("bits").agg(F.min(key).alias("first")).checkpoint()
    labels = label_components(find_links(distinct))
    grouped = distinct.join(labels.toDF("bits", "label"), "bits", "left").withColumn("label", F.coalesce("label", "bits"))
    firsts = grouped.groupBy("label").agg(F.min("first").alias("first"))
    return marked.join(grouped.select("bits", "label").join(firsts, "label").select("bits", "first"), "bits")


def group_copies(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row: the smallest
    doc_id that is reachable over fingerprints at most two bits apart, itself included.

    A null text counts as empty; texts without words all have fingerprint 0 and are linked like any
    others. Repeated rows stay repeated. Null ids keep their row; they never name a component, unless
    it has no other id. Other columns are ignored."""
    workspace(docs.sparkSession)
    marked = with_fingerprints(docs, shingle).select("doc_id", "bits").checkpoint()
    return with_first(marked, F.col("doc_id")).select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """The documents without their near copies: of each group exactly one row, with all its columns.
    It is the one with the smallest doc_id; rows without an id come last.

    Ids can repeat or be null, so a row is told by its id and text. Rows equal in both are copies too,
    and one of them is kept."""
    workspace(docs.sparkSession)
    key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    marked = with_first(with_fingerprints(docs, shingle).checkpoint(), key)
    # Rows to remove, and those to keep that occur several times.
    listed = (
        marked.groupBy("doc_id", "text_hash").agg(F.max(key == F.col("first")).alias("kept"), F.count("*").alias("n"))
        .where("not kept or n > 1").toDF("listed_id", "listed_hash", "kept", "n").checkpoint()
    )
    same = docs["doc_id"].eqNullSafe(listed["listed_id"]) & (F.xxhash64(docs["text"]) == listed["listed_hash"])
    single = docs.join(bounded_broadcast(listed), same, "left_anti")
    repeated = listed.where("kept")
    if repeated.isEmpty():
        return single
    return single.union(docs.join(bounded_broadcast(repeated), same, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of ``documents``."""
    return group_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
