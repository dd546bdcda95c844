"""Inverted-file (IVF) cells for cosine search (Jegou, Douze and Schmid, 2011).

Centroids come from spherical k-means (Lloyd iterations with cosine assignment and normalised
means): first on a bounded sample in memory (a warm start), then over all rows until the
centroids stop moving, so the result is a fixed point: every row sits in
the cell of its nearest centroid (ties to the lower cell), every centroid is the normalised mean
of its members, and no cell is empty.

Each iteration is one Spark job over the training rows. Inside ``mapInArrow`` a partition
assigns its rows with one matrix product against the broadcast centroids and emits only its
per-cell sums (``cells x dim`` numbers) and its farthest row. Spark adds the sums up per (cell,
element), so what reaches the driver is ``cells x dim`` numbers, whatever the data size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftless.functions import vector_is_rankable
from driftless.operators.search import _matrix
from driftless.session import spread
from driftless.sources import schemas as S

_STATS = T.StructType([
    T.StructField("cell", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("far", T.DoubleType()),
])


def _as_matrix(col: pa.Array, dim: int) -> np.ndarray:
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    offsets = np.asarray(col.offsets.to_numpy(), dtype=np.int64)
    values = np.asarray(col.values.to_numpy(zero_copy_only=False), dtype=np.float64)
    idx = offsets[:-1][:, None] + np.arange(dim)[None, :]
    return values[idx]


# Rows compared with all centroids at once, which bounds the memory of a task.
ROWS_AT_ONCE = 2000


def nearest_cell(mat: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell of smallest cosine distance per row (ties to the lower cell) and that distance."""
    nearest, distance = np.zeros(len(mat), dtype=np.int32), np.zeros(len(mat))
    for start in range(0, len(mat), ROWS_AT_ONCE):
        rows = mat[start : start + ROWS_AT_ONCE]
        sims = np.round((rows @ centroids.T) / np.linalg.norm(rows, axis=1)[:, None], 12)
        cell = np.argmax(sims, axis=1)
        nearest[start : start + len(rows)], distance[start : start + len(rows)] = cell, 1.0 - sims[np.arange(len(cell)), cell]
    return nearest, distance


def _stats_fn(bc, dim: int, cells: int):
    """Per partition: per-cell member count (pos = -1) and vector sums (pos = 0..dim-1), plus
    the partition's farthest row from its centroid (cell = -1, pos = element, far = distance)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cent = bc.value
        counts = np.zeros(cells, dtype=np.float64)
        sums = np.zeros((cells, dim), dtype=np.float64)
        far_d, far_v = -1.0, None
        for rb in batches:
            if rb.num_rows == 0:
                continue
            mat = _as_matrix(rb.column(0), dim)
            cell, dist = nearest_cell(mat, cent)
            np.add.at(sums, cell, mat)
            counts += np.bincount(cell, minlength=cells)
            i = int(np.argmax(dist))
            if dist[i] > far_d:
                far_d, far_v = float(dist[i]), mat[i].copy()
        c_idx = np.repeat(np.arange(cells, dtype=np.int32), dim + 1)
        pos = np.tile(np.arange(-1, dim, dtype=np.int32), cells)
        val = np.concatenate([counts[:, None], sums], axis=1).reshape(-1)
        far = np.full(val.size, np.nan)
        if far_v is not None:
            c_idx = np.concatenate([c_idx, np.full(dim, -1, dtype=np.int32)])
            pos = np.concatenate([pos, np.arange(dim, dtype=np.int32)])
            val = np.concatenate([val, far_v])
            far = np.concatenate([far, np.full(dim, far_d)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(c_idx), pa.array(pos), pa.array(val), pa.array(far)], names=["cell", "pos", "value", "far"]
        )

    return run


def training_rows(vectors: DataFrame, dim: int, columns: Sequence[str] = (S.VECTOR,)) -> DataFrame:
    """Rows that can be clustered: vector of ``dim`` finite elements, not all zero."""
    return vectors.where(vector_is_rankable(F.col(S.VECTOR), dim)).select(*columns)


def _initial(rows: DataFrame, cells: int, seed: int) -> np.ndarray:
    """Distinct training vectors with the smallest seeded hash: a deterministic, distributed
    choice (a top-k, not a collect of the data)."""
    picks = (
        rows.select(S.VECTOR).distinct()
        .orderBy(F.xxhash64(F.col(S.VECTOR).cast("string"), F.lit(seed)))
        .limit(cells)
        .collect()
    )
    if len(picks) < cells:
        raise ValueError(f"need {cells} distinct training vectors, found {len(picks)}")
    m = np.array([r[S.VECTOR] for r in picks], dtype=np.float64)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


# Rows drawn for the warm start: a bounded sample, whatever the table size.
SAMPLE_ROWS = 50_000


def _lloyd_local(mat: np.ndarray, cent: np.ndarray, max_iter: int = 300) -> np.ndarray:
    """Spherical k-means on an in-memory sample, keeping empty cells where they are."""
    for _ in range(max_iter):
        cell, _ = nearest_cell(mat, cent)
        new = cent.copy()
        for c in range(cent.shape[0]):
            members = mat[cell == c]
            if len(members):
                s = members.sum(axis=0)
                new[c] = s / np.linalg.norm(s)
        if np.array_equal(new, cent):
            break
        cent = new
    return cent


def _warm_start(rows: DataFrame, cent: np.ndarray, seed: int) -> np.ndarray:
    """Refine the initial centroids on a bounded random sample of the training rows, so the
    iterations over all rows start near a fixed point and need few passes."""
    n = rows.count()
    fraction = min(1.0, SAMPLE_ROWS / max(n, 1))
    sample = rows.sample(fraction=fraction, seed=seed).limit(SAMPLE_ROWS).collect()
    if len(sample) < cent.shape[0]:
        return cent
    return _lloyd_local(np.array([r[S.VECTOR] for r in sample], dtype=np.float64), cent)


def train_centroids(
    vectors: DataFrame, cells: int = 16, dim: int = 64, max_iter: int = 100, tol: float = 5e-5, seed: int = 17
) -> tuple[np.ndarray, np.ndarray]:
    """Train ``cells`` unit centroids; returns (centroids, member counts). A warm start on a
    bounded sample is followed by full passes until no element of a centroid moves by more than
    ``tol``."""
    spark = vectors.sparkSession
    rows = spread(training_rows(vectors, dim)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cent = _warm_start(rows, _initial(rows, cells, seed), seed)
        counts = np.zeros(cells)
        for _ in range(max_iter + 1):
            bc = spark.sparkContext.broadcast(cent)
            stats = rows.mapInArrow(_stats_fn(bc, dim, cells), _STATS)
            summed = (
                stats.where(F.col("cell") >= 0)
                .groupBy("cell", "pos")
                .agg(F.sum("value").alias("value"))
                .collect()
            )
            sums = np.zeros((cells, dim))
            counts = np.zeros(cells)
            for r in summed:
                if r["pos"] < 0:
                    counts[r["cell"]] = r["value"]
                else:
                    sums[r["cell"], r["pos"]] = r["value"]
            empty = np.flatnonzero(counts == 0)
            new = cent.copy()
            full = counts > 0
            new[full] = sums[full] / np.linalg.norm(sums[full], axis=1, keepdims=True)
            if empty.size:
                # Reseed an empty cell with the row farthest from its centroid.
                # Every partition offers one row; of equally far ones the first partition's counts.
                far = (
                    stats.withColumn("part", F.spark_partition_id())
                    .where(F.col("cell") == -1)
                    .groupBy("part")
                    .agg(F.max("far").alias("far"), F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("row"))
                    .orderBy(F.col("far").desc(), "part")
                    .first()
                )
                v = np.array([x["value"] for x in far["row"]])
                new[empty[0]] = v / np.linalg.norm(v)
            bc.unpersist()
            moved = float(np.max(np.abs(new - cent)))
            if moved <= tol and not empty.size:
                return cent, counts  # those that the rows were assigned to
            cent = new
        raise RuntimeError(f"the centroids still moved by {moved:.2g} after {max_iter} passes; allow more or fewer cells")
    finally:
        rows.unpersist()


# Rows per cell that training on a sample takes, and rows per cell of a stored index.
TRAINED_PER_CELL, ROWS_PER_CELL, MOST_CELLS = 500, 2000, 4096


def cells_for(n_rows: int) -> int:
    """How many cells suit an index of so many rows."""
    return max(1, min(MOST_CELLS, n_rows // ROWS_PER_CELL))


def training_sample(rows: DataFrame, n: int, cells: int) -> DataFrame:
    """About ``TRAINED_PER_CELL`` rows for each cell, of ``n`` with different keys, picked by a hash of the key."""
    return rows.where(F.pmod(F.xxhash64(S.KEY), F.lit(1_000_000)) < F.lit(1_000_000.0 * cells * TRAINED_PER_CELL / max(n, 1)))


def train_on_sample(vectors: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Centroids and member counts from a sample in memory: a stored index needs good cells, not a
    fixed point over all rows. None if the sample has fewer different vectors than two."""
    norms = np.linalg.norm(vectors, axis=1)
    unit = np.unique(vectors[norms > 0] / norms[norms > 0, None], axis=0)
    if len(unit) < 2:
        return None
    start = unit[np.random.default_rng(17).permutation(len(unit))[:cells]]
    centroids = _lloyd_local(unit, start, max_iter=30)
    return centroids, np.bincount(nearest_cell(unit, centroids)[0], minlength=len(centroids))


# A sample of more numbers than this is clustered on the executors.
MOST_IN_MEMORY = 1 << 22


def _unit_blocks(vectors: DataFrame, dim: int) -> RDD:
    """The first column's vectors at unit length, as matrices of at most ``ROWS_AT_ONCE`` rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mat, ok = _matrix(batch.column(0), dim)
            unit = (mat[ok] / np.linalg.norm(mat[ok], axis=1, keepdims=True)).astype(np.float32)
            yield pa.record_batch([pa.array([unit[i : i + ROWS_AT_ONCE].tobytes() for i in range(0, len(unit), ROWS_AT_ONCE)], pa.binary())], ["block"])

    packed = vectors.mapInArrow(pack, "block binary").rdd
    return packed.map(lambda r: np.frombuffer(r[0], dtype=np.float32).reshape(-1, dim))


def _cell_sums(bc, dim: int):
    """Per partition: one line per cell with the sum of its members and, last, their number."""

    def run(blocks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        cent = bc.value
        sums = np.zeros((len(cent), dim + 1))
        for rows in blocks:
            cell = np.argmax(rows @ cent.T, axis=1)
            order = np.argsort(cell, kind="stable")
            found, first, members = np.unique(cell[order], return_index=True, return_counts=True)
            sums[found, :dim] += np.add.reduceat(rows[order], first, axis=0)
            sums[found, dim] += members
        yield sums

    return run


def train_on_rows(vectors: DataFrame, cells: int, dim: int, max_iter: int = 30, tol: float = 5e-5) -> tuple[np.ndarray, np.ndarray] | None:
    """``train_on_sample`` for a sample of any size, given as a column of vectors. A large one stays on
    the executors, which send back only the sums of each cell: ``cells x dim`` numbers."""
    spark = vectors.sparkSession
    # As few partitions as there are cores, since each sends sums for all cells.
    blocks = _unit_blocks(vectors, dim).coalesce(max(2, spark.sparkContext.defaultParallelism)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = blocks.map(len).sum()
        if n * dim <= MOST_IN_MEMORY:
            return train_on_sample(np.concatenate([np.zeros((0, dim)), *blocks.collect()]), cells)
        share = min(1.0, cells / n)
        picked = blocks.map(lambda rows: rows[np.random.default_rng(17).permutation(len(rows))[: math.ceil(share * len(rows))]]).collect()
        start = np.unique(np.concatenate(picked), axis=0)
        if len(start) < 2:
            return None
        cent = start[np.random.default_rng(17).permutation(len(start))[:cells]].astype(np.float64)
        for _ in range(max_iter + 1):
            bc = spark.sparkContext.broadcast(cent.astype(np.float32))
            sums = blocks.mapPartitions(_cell_sums(bc, dim)).treeReduce(np.add)
            bc.unpersist()
            members, norms = sums[:, dim].astype(np.int64), np.linalg.norm(sums[:, :dim], axis=1)
            trained, used = cent, norms > 0
            cent = cent.copy()  # an empty cell stays where it is
            cent[used] = sums[used, :dim] / norms[used, None]
            if np.abs(cent - trained).max() <= tol:
                break
        return trained, members  # those that the rows were assigned to
    finally:
        blocks.unpersist()


def assign(rows: DataFrame, centroids: np.ndarray, dim: int, cell_col: str = "cell") -> DataFrame:
    """Append the nearest cell to every rankable row; other rows get a NULL cell."""
    spark = rows.sparkSession
    bc = spark.sparkContext.broadcast(np.asarray(centroids, dtype=np.float64))
    schema = T.StructType([f for f in rows.schema.fields if f.name != cell_col] + [T.StructField(cell_col, T.IntegerType())])
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cent = bc.value
        for rb in batches:
            mat, ok = _matrix(rb.column(rb.schema.get_field_index(S.VECTOR)), dim)
            cell = np.zeros(rb.num_rows, dtype=np.int32)
            if ok.any():
                c, _ = nearest_cell(mat[ok], cent)
                cell[ok] = c
            cols = [rb.column(rb.schema.get_field_index(n)) for n in names[:-1]]
            yield pa.RecordBatch.from_arrays(cols + [pa.array(cell, mask=~ok)], names=names)

    return rows.mapInArrow(run, schema)


def centroid_frame(spark, centroids: np.ndarray, members: np.ndarray) -> DataFrame:
    rows = [(i, [float(x) for x in c], int(m)) for i, (c, m) in enumerate(zip(centroids, members))]
    return spark.createDataFrame(rows, "cell int, centroid array<float>, members bigint")


def probe_cells(queries: np.ndarray, centroids: np.ndarray, nprobe: int) -> np.ndarray:
    """Per query, the ``nprobe`` cells whose centroids are nearest (ties to the lower cell)."""
    q = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    sims = np.round(q @ centroids.T, 12)
    order = np.lexsort((np.broadcast_to(np.arange(centroids.shape[0]), sims.shape), -sims), axis=1)
    return order[:, :nprobe]
