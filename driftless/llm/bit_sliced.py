"""Exact top-k search by inner product over a bit-sliced index of quantised vectors.

The index cuts the rows into blocks. In a block, every attribute is a few bitmaps over the rows: one
for each binary digit. The score of all rows of a block is then a sum of bitmaps, added digit by digit
with logical operations, and comes out as bitmaps too. Walking them from the highest digit down splits
the rows into those that are surely among the best and those still undecided; what is left at the end
are ties, which go to the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import mul

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from driftless.session import workspace

STEPS = 256  # quantisation steps per unit
LIMIT = 1 << 55  # components of this size have no quantised value that fits a long
LONG = range(-(1 << 63), 1 << 63)
BLOCK_ROWS, BLOCK_QUERIES = 1 << 14, 256

INDEX = "length int, block int, ids binary, lows binary, digits int, slices binary"
# A match: the query is told by its length, its group (asked) and its place there, as ids can repeat.
FOUND = pa.schema([("query_id", pa.int64()), ("length", pa.int32()), ("asked", pa.int32()), ("at", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


def quantise(vector: Column) -> Column:
    """``floor(256 * x)`` of every component; null if the vector, or a component, is null, is no
    finite number, or has a size of 2^55 or more, where the quantised value leaves the range of a long."""
    fit = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))
    return F.when(fit, F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS)))


def build_index(ids: np.ndarray, values: np.ndarray) -> tuple:
    """One block of the index from rows sorted by id: ``slices`` holds a bitmap for each attribute
    and binary digit of its values above the attribute's least."""
    lows = values.min(axis=0)
    above = (values - lows).astype(np.uint64)
    digits = max(1, int(above.max(initial=0)).bit_length())
    above = np.pad(above, ((0, -len(ids) % 64), (0, 0)))
    slices = [np.packbits((above.T >> np.uint64(d) & np.uint64(1)).astype(bool), axis=1, bitorder="little") for d in range(digits)]
    return ids.tobytes(), lows.tobytes(), digits, np.stack(slices, axis=1).tobytes()


def add_slices(by_digit: list[np.ndarray]) -> np.ndarray:
    """The binary digits of a sum, lowest first. ``by_digit[d]`` holds the bitmaps to add at digit d.
    Three bitmaps of a digit become one there and one at the next, until one is left."""
    total, carried = [], [np.empty((0, by_digit[0].shape[1]), np.uint64)]
    while len(total) < len(by_digit) or any(map(len, carried)):
        rows = np.concatenate([*by_digit[len(total) : len(total) + 1], *carried])
        carried = []
        while len(rows) > 1:
            n = max(1, len(rows) // 3)
            a, b, c = rows[:n], rows[n : 2 * n], rows[2 * n : 3 * n]
            if len(c):
                half = a ^ b
                carried.append(a & b | half & c)
                rows = np.concatenate([half ^ c, rows[3 * n :]])
            else:
                carried.append(a & b)
                rows = a ^ b
        total.append(rows[0] if len(rows) else np.zeros(by_digit[0].shape[1], np.uint64))
    return np.array(total)


def best_rows(total: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """The places of the k largest sums, of equals the first, among the rows set in a bitmap."""
    sure, undecided, found = np.zeros_like(among), among, 0
    for digit in total[::-1]:
        high = undecided & digit
        n = int(np.bitwise_count(high).sum())
        if found + n >= k:
            undecided = high
        else:
            sure, found, undecided = sure | high, found + n, undecided & ~digit
    places = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    return np.concatenate([places(sure), places(undecided)[: k - found]])


class Block:
    """A block of the index, ready for queries."""

    def __init__(self, ids: bytes, lows: bytes, digits: int, slices: bytes):
        self.ids, self.lows, self.digits = np.frombuffer(ids, np.int64), np.frombuffer(lows, np.int64), digits
        held = np.frombuffer(slices, np.uint64).reshape(len(self.lows), digits, -1)
        self.slices = np.stack([held, ~held])  # as they are, and for negative weights turned round
        rows = np.zeros(held.shape[2] * 64, bool)
        rows[: len(self.ids)] = True
        self.rows = np.packbits(rows, bitorder="little").view(np.uint64)

    def search(self, query_id: int, query: np.ndarray, k: int) -> Iterator[tuple[int, int]]:
        """The (id, score) of the k best rows but those of the query's own id. Scores that fit no long
        are left out."""
        size, negative = np.abs(query), (query < 0).astype(int)
        by_digit = [[self.slices[:0, 0, 0]] for _ in range(int(size.max(initial=0)).bit_length() + self.digits)]
        for d in range(len(by_digit) - self.digits):
            at = np.flatnonzero(size >> d & 1)
            for e in range(self.digits):
                by_digit[d + e].append(self.slices[negative[at], at, e])
        total = add_slices([np.concatenate(rows) for rows in by_digit])
        among = self.rows.copy()
        own = np.arange(np.searchsorted(self.ids, query_id), np.searchsorted(self.ids, query_id, "right"))
        np.bitwise_and.at(among, own // 64, ~(np.uint64(1) << (own % 64).astype(np.uint64)))
        weights = query.tolist()  # Python's numbers, as these sums can exceed a long
        base = sum(map(mul, weights, self.lows.tolist())) + sum(w for w in weights if w < 0) * ((1 << self.digits) - 1)
        while k:
            places = best_rows(total, among, k)
            found = total[:, places // 64] >> (places % 64).astype(np.uint64) & np.uint64(1)
            scores = [base + sum(bit << d for d, bit in enumerate(digits)) for digits in found.T.tolist()]
            beyond = places[[score not in LONG for score in scores]]
            yield from ((int(self.ids[place]), score) for place, score in zip(places, scores) if score in LONG)
            np.bitwise_and.at(among, places // 64, ~(np.uint64(1) << (places % 64).astype(np.uint64)))
            k = len(beyond)  # the next best take their places


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries`` the k rows of ``vectors`` with
    the highest inner product of quantised components, or all if fewer; ties go to the smaller id.

    Both have ``vec_id`` and ``embedding``. A query never finds its own id. Vectors of different lengths
    have no inner product: a query finds those of its own length only. Rows with a null id or an empty
    or unfit vector (see ``quantise``) take no part, nor do pairs whose score fits no long. Rows that
    share an id all count, as matches and as queries, each query with ranks of its own. Every block of
    queries meets every block of the index in a task of its own, so neither side is ever whole in one
    place."""
    spark = vectors.sparkSession
    workspace(spark)
    fit = lambda df: df.select("vec_id", quantise(F.col("embedding")).alias("q")).where("vec_id is not null and size(q) > 0").withColumn("length", F.size("q"))
    stored, asked = fit(vectors), fit(queries)
    n_blocks = max(1, math.ceil(stored.count() / BLOCK_ROWS))
    n_asked = max(1, math.ceil(asked.count() / BLOCK_QUERIES))

    def index(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("vec_id")
        return pd.DataFrame([(*key, *build_index(block["vec_id"].to_numpy(np.int64), np.array(block["q"].tolist(), np.int64)))], columns=["length", "block", "ids", "lows", "digits", "slices"])

    spread = lambda n: F.pmod(F.xxhash64("vec_id", "q"), F.lit(n)).cast("int")
    blocks = stored.withColumn("block", spread(n_blocks)).groupBy("length", "block").applyInPandas(index, INDEX)
    groups = asked.groupBy("length", spread(n_asked).alias("asked")).agg(F.sort_array(F.collect_list(F.struct("vec_id", "q"))).alias("queries"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    tasks = n_blocks * n_asked
    met = (
        blocks.withColumn("asked", every(n_asked)).repartition(tasks, "length", "block", "asked")
        .join(groups.withColumn("block", every(n_blocks)).repartition(tasks, "length", "block", "asked"), ["length", "block", "asked"])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["ids"], row["lows"], row["digits"], row["slices"])
                found = [(q["vec_id"], row["length"], row["asked"], at, *hit) for at, q in enumerate(row["queries"]) for hit in block.search(q["vec_id"], np.array(q["q"], np.int64), k)]
                if found:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found), FOUND)], schema=FOUND)

    found = met.select("length", "asked", "ids", "lows", "digits", "slices", "queries").mapInArrow(run, from_arrow_schema(FOUND))
    rank = F.expr("row_number() over (partition by query_id, length, asked, at order by score desc, vec_id)")
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every 50th id of ``embeddings`` among all its rows."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search(vectors, vectors.where("vec_id % 50 = 0"))
