"""A vector index stored as plain Parquet: a base, patch batches, centroids and metadata.

Layout under ``root``::

    base/        vector rows of the last build or compaction, partitioned by search ``cell``
    patches/     one folder per patch (``patch_id=``): a ``deleted`` marker row for every key
                 the patch touches, plus the fresh rows of those keys (with their cell)
    centroids/   one row per cell: unit centroid and member count
    meta/        one small file per finished build or patch: encoder name, dimension, cells,
                 for a patch the commit range it synced, and for an index on rows that are
                 stored elsewhere their path; also the index's own bookmarks, if it keeps any

Readers apply the listed patches in order: a key's rows come from the last patch that touched
it, else from the base. Delete and add travel in one patch, so no key is ever missing between
them. A patch's folder is written before its ``meta`` row, so an unfinished patch is never read
and a retry overwrites it. A search restricted to some cells still removes keys touched by any
patch, since an edit can move a row to another cell.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftless.operators import ivf
from driftless.session import bounded_broadcast, empty_table
from driftless.sources import schemas as S

META = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("encoder", T.StringType()),
    T.StructField("dim", T.IntegerType()),
    T.StructField("cells", T.IntegerType()),
    T.StructField("begin", T.StringType()),
    T.StructField("end", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("rows_at", T.StringType()),
])
BASE = T.StructType([*S.INDEX_ROW.fields, T.StructField("cell", T.IntegerType())])
PATCH = T.StructType([*BASE.fields, T.StructField("deleted", T.BooleanType()), T.StructField("patch_id", T.LongType())])
CENTROIDS = T.StructType([
    T.StructField("cell", T.IntegerType()),
    T.StructField("centroid", T.ArrayType(T.FloatType())),
    T.StructField("members", T.LongType()),
])


def checked_vectors(rows: DataFrame, dim: int) -> DataFrame:
    """Fail the write when a new vector is NULL, not ``dim`` long or not finite. An all-zero
    vector (a text without tokens) is accepted and simply never ranked."""
    v = F.col(S.VECTOR)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    bad = v.isNull() | (F.size(v) != dim) | ~finite
    return rows.withColumn(
        S.VECTOR,
        F.when(bad, F.raise_error(F.concat(F.lit("malformed vector for key "), F.col(S.KEY).cast("string")))).otherwise(v),
    )


class IndexStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, schema: T.StructType, path: str, base_path: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if base_path:
            reader = reader.option("basePath", base_path)
        try:
            return reader.parquet(path)
        except Exception as err:  # not written yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return empty_table(self.spark, schema)
            raise

    # -- metadata ---------------------------------------------------------------------------------
    def meta(self) -> DataFrame:
        return self._read(META, f"{self.root}/meta")

    def _append_meta(self, row: tuple) -> None:
        self.spark.createDataFrame([row], META).coalesce(1).write.mode("append").parquet(f"{self.root}/meta")

    def is_built(self) -> bool:
        return not self.meta().where(F.col("kind") == "build").isEmpty()

    def info(self) -> dict:
        """Encoder, dimension and cell count of the finished build."""
        if getattr(self, "_info", None) is None:
            r = self.meta().where(F.col("kind") == "build").orderBy(F.col("id").desc()).first()
            if r is None:
                raise RuntimeError(f"no finished index build under {self.root}")
            self._info = r.asDict()
        return self._info

    def patch_ranges(self) -> list[tuple[int, str, str]]:
        rows = self.meta().where(F.col("kind") == "patch").select("id", "begin", "end").collect()
        return sorted(((r["id"], r["begin"], r["end"]) for r in rows), key=lambda r: r[0])

    def _bookmarks(self) -> DataFrame:
        return self.meta().where(F.col("kind") == "bookmark")

    def bookmark(self) -> str:
        """The commit that this index was last synced through, by its own series of bookmarks. An
        index that shares the table's series has none."""
        last = self._bookmarks().agg(F.max(F.struct("id", "end")).alias("b")).first()["b"]
        return last["end"] if last else S.NO_BOOKMARK

    def write_bookmark(self, value: str) -> None:
        info = self.info()
        self._append_meta(("bookmark", self._bookmarks().count() + 1, info["encoder"], info["dim"], info["cells"], None, value,
                           dt.datetime.now(dt.timezone.utc), None))

    def centroids(self) -> np.ndarray | None:
        rows = self._read(CENTROIDS, f"{self.root}/centroids").orderBy("cell").collect()
        if not rows:
            return None
        return np.array([r["centroid"] for r in rows], dtype=np.float64)

    def centroid_rows(self) -> DataFrame:
        return self._read(CENTROIDS, f"{self.root}/centroids")

    # -- build --------------------------------------------------------------------------------------
    def create(self, rows: DataFrame, encoder_name: str, dim: int, centroids: DataFrame | None = None) -> "IndexStore":
        """Write a fresh index from rows with vectors. With centroids, rows are assigned to the
        nearest cell; without, the index has a single cell 0 (exact search)."""
        cells = 1
        if centroids is not None:
            cent_rows = centroids.orderBy("cell").collect()
            cent = np.array([r["centroid"] for r in cent_rows], dtype=np.float64)
            cells = len(cent_rows)
            centroids.write.mode("overwrite").parquet(f"{self.root}/centroids")
            rows = ivf.assign(rows.select(*S.INDEX_COLUMNS), cent, dim)
        else:
            rows = rows.select(*S.INDEX_COLUMNS).withColumn("cell", F.lit(0))
        if cells > 1:
            rows = rows.hint("rebalance", "cell")  # one cell needs no shuffle
        rows.write.mode("overwrite").partitionBy("cell").parquet(f"{self.root}/base")
        now = dt.datetime.now(dt.timezone.utc)
        return self._built(encoder_name, dim, cells, None, now)

    def adopt(self, path: str, encoder_name: str, dim: int) -> "IndexStore":
        """Start an index on vector rows stored at ``path``, which are read in place and never
        changed: one cell (exact search), and only patches are written here."""
        return self._built(encoder_name, dim, 1, path, dt.datetime.now(dt.timezone.utc))

    def _built(self, encoder_name: str, dim: int, cells: int, rows_at: str | None, now: dt.datetime) -> "IndexStore":
        row = ("build", 0, encoder_name, dim, cells, None, None, now, rows_at)
        self._append_meta(row)
        self._info = dict(zip(META.fieldNames(), row))
        return self

    # -- reads --------------------------------------------------------------------------------------
    def base(self) -> DataFrame:
        if path := self.info()["rows_at"]:
            return self._read(S.INDEX_ROW, path).withColumn("cell", F.lit(0))
        return self._read(BASE, f"{self.root}/base", f"{self.root}/base")

    def patch_rows(self) -> DataFrame:
        """Rows of listed (finished) patches only."""
        listed = self.meta().where(F.col("kind") == "patch").select(F.col("id").alias("patch_id"))
        p = self._read(PATCH, f"{self.root}/patches", f"{self.root}/patches")
        return p.join(F.broadcast(listed), "patch_id", "left_semi")

    def rows(self, cells: list[int] | None = None) -> DataFrame:
        """The current index rows (with ``cell``). ``cells`` limits the scan to those cell
        partitions; keys touched by any patch are still removed from the base."""
        patches = self.patch_rows()
        # A delete marker removes every older row of its key; rows added by the same or a later
        # patch stay. Append-only patches carry no markers.
        last_delete = patches.where(F.col("deleted")).groupBy(S.KEY).agg(F.max("patch_id").alias("last_delete"))
        base = self.base()
        if cells is not None:
            base = base.where(F.col("cell").isin(cells))
        kept = base.join(bounded_broadcast(last_delete.select(S.KEY)), S.KEY, "left_anti")
        added = patches.where(~F.col("deleted"))
        if cells is not None:
            added = added.where(F.col("cell").isin(cells))
        added = added.join(last_delete, S.KEY, "left").where(
            F.col("last_delete").isNull() | (F.col("patch_id") >= F.col("last_delete"))
        )
        return kept.unionByName(added.select(*BASE.fieldNames()))

    def table(self) -> DataFrame:
        """The current index in the vector table's schema."""
        return self.rows().select(*S.INDEX_COLUMNS)

    # -- patches ------------------------------------------------------------------------------------
    def next_patch_id(self) -> int:
        r = self.meta().where(F.col("kind") == "patch").agg(F.max("id")).first()[0]
        return 1 if r is None else int(r) + 1

    def patch(self, touched: DataFrame, fresh: DataFrame, begin: str | None, end: str | None,
              remove: bool = True) -> int:
        """Write one patch: ``touched`` keys lose their old rows (when ``remove``) and ``fresh``
        rows are added, assigned to the existing cells without retraining. Returns its id."""
        info = self.info()
        pid = self.next_patch_id()
        cent = self.centroids() if info["cells"] > 1 else None
        fresh = checked_vectors(fresh.select(*S.INDEX_COLUMNS), info["dim"])
        if cent is not None:
            fresh = ivf.assign(fresh, cent, info["dim"])
        else:
            fresh = fresh.withColumn("cell", F.lit(0))
        parts = [fresh.withColumn("deleted", F.lit(False))]
        if remove:
            markers = touched.select(S.KEY).distinct().select(
                S.KEY,
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in BASE.fields if f.name != S.KEY],
                F.lit(True).alias("deleted"),
            )
            parts.insert(0, markers)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        out.write.mode("overwrite").parquet(f"{self.root}/patches/patch_id={pid}")
        # Only a patch that replaces its keys can stand for a finished sync of its commit range.
        begin, end = (begin, end) if remove else (None, None)
        self._append_meta(("patch", pid, info["encoder"], info["dim"], info["cells"], begin, end,
                           dt.datetime.now(dt.timezone.utc), None))
        return pid

    def delete_where(self, predicate: str) -> int:
        """Delete the rows matching a SQL predicate as one patch. Rows where the predicate is
        unknown stay. Other rows of the same keys are written back in the same patch, so only
        matching rows disappear. Returns the patch id."""
        current = self.rows().select(*S.INDEX_COLUMNS)
        hit = F.coalesce(F.expr(predicate), F.lit(False))
        keys = current.where(hit).select(S.KEY).distinct()
        kept = current.where(~hit).join(bounded_broadcast(keys), S.KEY, "left_semi")
        return self.patch(keys, kept, None, None)

    def lookup(self, predicate: str, limit: int = 1) -> DataFrame:
        """Rows matching a SQL predicate, without a query vector, lowest keys first."""
        return self.table().where(F.expr(predicate)).orderBy(S.KEY).limit(limit)

    def compact(self, new_root: str) -> "IndexStore":
        """Fold the patches into a new base at ``new_root`` (same cells and centroids). Readers
        switch by opening the new root once it is written; the bookmark is not touched."""
        info = self.info()
        target = IndexStore(self.spark, new_root)
        self.rows().hint("rebalance", "cell").write.mode("overwrite").partitionBy("cell").parquet(f"{target.root}/base")
        cent = self.centroid_rows()
        if info["cells"] > 1:
            cent.write.mode("overwrite").parquet(f"{target.root}/centroids")
        target._built(info["encoder"], info["dim"], info["cells"], None, dt.datetime.now(dt.timezone.utc))
        if (own := self.bookmark()) != S.NO_BOOKMARK:
            target.write_bookmark(own)
        return target
