"""Nearest-neighbour search over a vector table.

Distance is ``1 - cos(q, v)`` in double precision, rounded to 12 decimals. Index rows whose vector is NULL, of the
wrong length, not finite or all zero are never ranked. A key stored in several rows counts
once, at its smallest distance. Ties go to the lower key.

How it runs: the queries are a bounded set (their count is checked; larger sets are processed
in blocks). Each block is broadcast to the executors as a matrix. Index rows stream through
``mapInArrow`` in Arrow batches; each batch is scored against every query with one matrix
product, and each partition keeps only its best ``k`` distinct keys per query (plus ties). So
what leaves a partition is ``sum(k)`` rows, whatever its size. A final aggregate and a per-query
window with a row limit merge the partitions' candidates. Per-query attribute filters and the
cells an indexed search may probe are masks applied before ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftless.session import is_shuffled, spread
from driftless.sources import schemas as S

# Queries broadcast to the executors at once; larger query sets run block by block.
MAX_QUERIES_PER_BLOCK = 4096
# Two distances closer than this count as a tie in health checks.
TIE_TOLERANCE = 1e-9
# Distances are rounded to this many decimals, so that mathematically equal distances, which
# floating point arithmetic may leave a few units apart in the last place, tie exactly and go
# to the lower key.
DISTANCE_DECIMALS = 12

CANDIDATE = T.StructType([
    T.StructField("qid", T.LongType()),
    T.StructField("k", T.IntegerType()),
    T.StructField(S.KEY, T.LongType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField(S.TEXT, T.StringType()),
])


def _matrix(list_array: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list<float> Arrow array as a float64 matrix, and which rows are rankable."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    n = len(list_array)
    valid = ~np.asarray(list_array.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    offsets = np.asarray(list_array.offsets.to_numpy(), dtype=np.int64)
    lengths = offsets[1:] - offsets[:-1]
    good = valid & (lengths == dim)
    values = np.asarray(list_array.values.to_numpy(zero_copy_only=False), dtype=np.float64)
    mat = np.zeros((n, dim), dtype=np.float64)
    if good.any():
        idx = offsets[:-1][good][:, None] + np.arange(dim)[None, :]
        mat[good] = values[idx]
    finite = np.isfinite(mat).all(axis=1)
    nonzero = (mat != 0).any(axis=1)
    return mat, good & finite & nonzero


def _select(keys: np.ndarray, dist: np.ndarray, k: int, dup: int) -> np.ndarray:
    """Row indices of the best ``k`` distinct keys by (distance, key), every row of a chosen
    key at its best distance included. ``dup`` is the number of surplus rows of repeated keys,
    so ``k + dup`` rows always hold ``k`` distinct keys."""
    idx = np.flatnonzero(np.isfinite(dist))
    if idx.size == 0 or k <= 0:
        return idx[:0]
    m = min(idx.size, k + dup)
    if m < idx.size:
        thr = np.partition(dist[idx], m - 1)[m - 1]
        idx = idx[dist[idx] <= thr]
    order = idx[np.lexsort((keys[idx], dist[idx]))]
    _, first = np.unique(keys[order], return_index=True)
    first.sort()
    chosen = order[first[:k]]
    if dup == 0:
        return chosen
    best = dict(zip(keys[chosen].tolist(), dist[chosen].tolist()))
    return np.array([i for i in order if best.get(int(keys[i]), None) == dist[i]], dtype=np.int64)


class QueryBlock:
    """A block of queries, shipped to the executors inside one broadcast variable."""

    def __init__(self, qids, vectors, ks, countries=None, max_prices=None, cells=None, expected=None):
        q = np.asarray(vectors, dtype=np.float64)
        self.qids = np.asarray(qids, dtype=np.int64)
        self.unit = q / np.linalg.norm(q, axis=1, keepdims=True)
        self.ks = np.asarray(ks, dtype=np.int64)
        self.countries = countries
        self.max_prices = max_prices
        # Which queries probe each cell.
        self.by_cell = None if cells is None else {c: np.array([j for j, own in enumerate(cells) if c in own]) for c in sorted({c for own in cells for c in own})}
        self.expected = expected


def scores(rows: np.ndarray, norms: np.ndarray, unit_queries: np.ndarray) -> np.ndarray:
    """The cosine distance of every row from each query, one line per query."""
    return np.round(1.0 - (unit_queries @ rows.T) / norms, DISTANCE_DECIMALS)


def _scorer(bc, dim: int, mode: str, carry_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        qb = SimpleNamespace(**bc.value)
        nq = len(qb.qids)
        parts: list[list[tuple]] = [[] for _ in range(nq)]
        for rb in batches:
            names = rb.schema.names
            keys_all = np.asarray(rb.column(names.index(S.KEY)).to_numpy(zero_copy_only=False))
            mat, ok = _matrix(rb.column(names.index(S.VECTOR)), dim)
            if not ok.any():
                continue
            sel = np.flatnonzero(ok)
            keys = keys_all[sel].astype(np.int64)
            m = mat[sel]
            texts = None
            if carry_text:
                texts = np.asarray(rb.column(names.index(S.TEXT)).to_pylist(), dtype=object)[sel]
            if qb.countries is not None:
                country = np.asarray(rb.column(names.index("country")).to_pylist(), dtype=object)[sel]
                price = np.asarray(rb.column(names.index("price")).to_numpy(zero_copy_only=False), dtype=np.float64)[sel]
            groups = [(slice(None), np.arange(nq))]
            if qb.by_cell is not None:
                # A row is scored only against the queries that probe its cell.
                cell = np.asarray(rb.column(names.index("cell")).to_numpy(zero_copy_only=False))[sel]
                groups = [(np.flatnonzero(cell == c), qb.by_cell[c]) for c in np.unique(cell).tolist() if c in qb.by_cell]
            norms = np.linalg.norm(m, axis=1)
            dup = int(keys.size - np.unique(keys).size)
            for at, j, column in ((at, j, column) for at, js in groups for j, column in zip(js.tolist(), scores(m[at], norms[at], qb.unit[js]))):
                d = np.full(keys.size, np.inf)
                d[at] = column
                if qb.countries is not None:
                    mask = np.ones(d.size, dtype=bool)
                    if qb.countries[j] is not None:
                        mask &= country == qb.countries[j]
                    if qb.max_prices[j] is not None:
                        with np.errstate(invalid="ignore"):
                            mask &= price <= qb.max_prices[j]
                    d = np.where(mask, d, np.inf)
                if mode == "health":
                    finite = np.isfinite(d)
                    if not finite.any():
                        continue
                    lo = d[finite].min()
                    pick = np.flatnonzero(d <= lo + TIE_TOLERANCE)
                    exp = qb.expected[j]
                    if exp is not None:
                        pick = np.union1d(pick, np.flatnonzero((keys == exp) & finite))
                    parts[j].append((keys[pick], d[pick], None))
                else:
                    pick = _select(keys, d, int(qb.ks[j]), dup)
                    if pick.size:
                        parts[j].append((keys[pick], d[pick], texts[pick] if texts is not None else None))
                if len(parts[j]) > 64 and mode != "health":
                    parts[j] = [_merge(parts[j], int(qb.ks[j]))]
        out_q, out_k, out_key, out_d, out_t = [], [], [], [], []
        for j in range(nq):
            if not parts[j]:
                continue
            keys, d, t = _merge(parts[j], int(qb.ks[j])) if mode != "health" else _concat(parts[j])
            out_q.append(np.full(keys.size, qb.qids[j], dtype=np.int64))
            out_k.append(np.full(keys.size, qb.ks[j], dtype=np.int32))
            out_key.append(keys)
            out_d.append(d)
            out_t.extend(t.tolist() if t is not None else [None] * keys.size)
        if out_q:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(out_q)),
                    pa.array(np.concatenate(out_k)),
                    pa.array(np.concatenate(out_key)),
                    pa.array(np.concatenate(out_d)),
                    pa.array(out_t, type=pa.string()),
                ],
                names=["qid", "k", S.KEY, "distance", S.TEXT],
            )

    return run


def _concat(chunks):
    keys = np.concatenate([c[0] for c in chunks])
    d = np.concatenate([c[1] for c in chunks])
    return keys, d, None


def _merge(chunks, k: int):
    keys = np.concatenate([c[0] for c in chunks])
    d = np.concatenate([c[1] for c in chunks])
    texts = None
    if chunks[0][2] is not None:
        texts = np.concatenate([c[2] for c in chunks])
    dup = int(keys.size - np.unique(keys).size)
    pick = _select(keys, d, k, dup)
    return keys[pick], d[pick], (texts[pick] if texts is not None else None)


def _index_columns(index: DataFrame, carry_text: bool, filters: bool, cells: bool) -> DataFrame:
    cols = [S.KEY, S.VECTOR]
    if carry_text:
        cols.append(S.TEXT)
    if filters:
        cols += ["country", "price"]
    if cells:
        cols.append("cell")
    return index.select(*cols)


def _candidates(index: DataFrame, block: QueryBlock, dim: int, mode: str, carry_text: bool) -> DataFrame:
    spark = index.sparkSession
    # Broadcast plain arrays and lists: broadcast values are unpickled without this package.
    bc = spark.sparkContext.broadcast(dict(vars(block)))
    rows = _index_columns(index, carry_text, block.countries is not None, block.by_cell is not None)
    if not is_shuffled(rows):  # an index with patches is searched where its files are read
        rows = spread(rows)
    return rows.mapInArrow(_scorer(bc, dim, mode, carry_text), CANDIDATE)


def usable_queries(queries: DataFrame, vector_col: str, dim: int) -> DataFrame:
    """Queries whose vector can be ranked against: not NULL, ``dim`` long, finite, not zero."""
    from driftless.functions import vector_is_rankable

    return queries.where(vector_is_rankable(F.col(vector_col), dim))


def blocks(queries: DataFrame, columns: list[str], id_col: str) -> Iterator[list]:
    """Bring the (checked, bounded) query set to the driver block by block."""
    n = queries.count()
    if n == 0:
        return
    nblocks = max(1, math.ceil(n / MAX_QUERIES_PER_BLOCK))
    if nblocks == 1:
        yield queries.select(*columns).collect()
        return
    tagged = queries.withColumn("_block", F.pmod(F.xxhash64(id_col), F.lit(nblocks)))
    for b in range(nblocks):
        yield tagged.where(F.col("_block") == b).select(*columns).collect()


# Groups in which a query's candidates are merged before the last merge.
MERGE_BUCKETS = 16


def top_k(
    index: DataFrame,
    queries: DataFrame,
    dim: int,
    id_col: str = "probe_id",
    vector_col: str = "query_vector",
    k_col: str | None = "k",
    k: int | None = None,
    filters: bool = False,
    cells: dict | None = None,
    carry_text: bool = False,
    merge_buckets: int = MERGE_BUCKETS,
) -> DataFrame:
    """Exact (or cell-restricted) top-k per query.

    Returns ``qid, rank, wine_id, distance`` (and ``description`` with ``carry_text``): up to
    k rows per query, one per key. ``filters`` applies each query's ``country_filter`` and
    ``max_price``; ``cells`` maps a query id to the cells it may probe (index rows need a
    ``cell`` column). ``merge_buckets`` sets how many groups per query
    are merged first (see ``_finish``).
    """
    qcols = [id_col, vector_col] + ([k_col] if k_col else [])
    if filters:
        qcols += ["country_filter", "max_price"]
    parts = []
    for rows in blocks(usable_queries(queries, vector_col, dim), qcols, id_col):
        block = QueryBlock(
            [r[id_col] for r in rows],
            [r[vector_col] for r in rows],
            [r[k_col] if k_col else k for r in rows],
            countries=[r["country_filter"] for r in rows] if filters else None,
            max_prices=[r["max_price"] for r in rows] if filters else None,
            cells=[set(cells.get(r[id_col], ())) for r in rows] if cells is not None else None,
        )
        parts.append(_candidates(index, block, dim, "topk", carry_text))
    if not parts:
        return _empty_result(index, carry_text)
    cand = parts[0]
    for p in parts[1:]:
        cand = cand.unionByName(p)
    return _finish(cand, carry_text, merge_buckets)


def _empty_result(index: DataFrame, carry_text: bool) -> DataFrame:
    schema = "qid bigint, rank int, wine_id bigint, distance double" + (", description string" if carry_text else "")
    return index.sparkSession.createDataFrame([], schema)


def _finish(cand: DataFrame, carry_text: bool, buckets: int = 1) -> DataFrame:
    """One entry per (query, key) at its smallest distance, then the first k per query by
    (distance, key). Without text the per-key step is a hash aggregate on fixed-width values.

    With ``buckets > 1`` the top k is first taken per (query, key-hash bucket), then per query
    over ``buckets x k`` rows, so no window task holds ``partitions x k`` rows. All rows of a
    key fall in one bucket, so the result is the same."""
    if carry_text:
        best = cand.groupBy("qid", S.KEY).agg(
            F.min(F.struct("distance", S.TEXT)).alias("b"), F.max("k").alias("k")
        ).select("qid", S.KEY, "k", F.col("b.distance").alias("distance"), F.col("b." + S.TEXT).alias(S.TEXT))
    else:
        best = cand.groupBy("qid", S.KEY).agg(F.min("distance").alias("distance"), F.max("k").alias("k"))
    if buckets > 1:
        bucket = F.pmod(F.xxhash64(S.KEY), F.lit(buckets))
        first = Window.partitionBy("qid", "bucket").orderBy(F.col("distance"), F.col(S.KEY))
        best = (
            best.withColumn("bucket", bucket)
            .withColumn("rank", F.row_number().over(first))
            .where(F.col("rank") <= F.col("k"))
            .drop("bucket", "rank")
        )
    w = Window.partitionBy("qid").orderBy(F.col("distance"), F.col(S.KEY))
    ranked = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("k"))
    cols = ["qid", F.col("rank").cast("int").alias("rank"), S.KEY, "distance"]
    if carry_text:
        cols.append(S.TEXT)
    return ranked.select(*cols)


def health(
    index: DataFrame,
    probes: DataFrame,
    dim: int,
    vector_col: str = "query_vector",
) -> DataFrame:
    """Per probe with an expected key: the top hit (lowest key within the tie tolerance of the
    smallest distance), that distance, and whether the expected key ties with it. Probes
    without a usable vector get NULL hit and distance and ``healthy = false``."""
    spark = probes.sparkSession
    wanted = probes.where(F.col("expected_wine_id").isNotNull())
    usable = usable_queries(wanted, vector_col, dim)
    parts = []
    for rows in blocks(usable, ["probe_id", vector_col, "expected_wine_id"], "probe_id"):
        block = QueryBlock(
            [r["probe_id"] for r in rows],
            [r[vector_col] for r in rows],
            [1] * len(rows),
            expected=[r["expected_wine_id"] for r in rows],
        )
        parts.append(_candidates(index, block, dim, "health", False))
    if parts:
        cand = parts[0]
        for p in parts[1:]:
            cand = cand.unionByName(p)
    else:
        cand = spark.createDataFrame([], CANDIDATE)
    lows = cand.groupBy("qid").agg(F.min("distance").alias("low"))
    c = cand.join(lows, "qid")
    within = F.col("distance") <= F.col("low") + F.lit(TIE_TOLERANCE)
    summary = (
        c.join(wanted.select(F.col("probe_id").alias("qid"), "expected_wine_id"), "qid")
        .groupBy("qid")
        .agg(
            F.min(F.when(within, F.col(S.KEY))).alias("top_wine_id"),
            F.first("low").alias("distance"),
            F.max(within & (F.col(S.KEY) == F.col("expected_wine_id"))).alias("healthy"),
        )
    )
    return (
        wanted.select("probe_id", "expected_wine_id")
        .join(summary.withColumnRenamed("qid", "probe_id"), "probe_id", "left")
        .select(
            "probe_id",
            "expected_wine_id",
            "top_wine_id",
            "distance",
            F.coalesce(F.col("healthy"), F.lit(False)).alias("healthy"),
        )
    )
