"""Shared helpers of the jobs: opening a table's exported log and stores under the workspace."""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import logging
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.operators.ingest import DEFAULT_LOAD_TS
from driftless.session import fresh_dir, workspace
from driftless.sources import exports
from driftless.sources.review_log import ReviewLog
from driftless.sources.table_store import CompletedLate, TableStore

log = logging.getLogger("driftless")


def review_log(spark: SparkSession, data_dir: str, load_ts: int = DEFAULT_LOAD_TS) -> ReviewLog:
    return ReviewLog.read(spark, data_dir, load_ts)


def load_instant_of(load_ts: int) -> str:
    """The 17-digit instant (yyyyMMddHHmmssSSS, UTC) of a load stamped ``load_ts``."""
    return dt.datetime.fromtimestamp(load_ts, dt.timezone.utc).strftime("%Y%m%d%H%M%S") + "000"


def imported_store(spark: SparkSession, data_dir: str, label: str = "table", upto: str | None = None) -> TableStore:
    """A writable table holding the exported log, for jobs that write to the table (syncs move
    its bookmark, edits add commits): a fork of the mirror, or a fresh import up to ``upto``."""
    if upto is None:
        return mirrored_store(spark, data_dir).fork(fresh_dir(spark, label))
    return TableStore.from_log(spark, fresh_dir(spark, label), review_log(spark, data_dir), upto)


# Bump when the store layout or the acceptance rule changes, so mirrors written by an older
# version are not reused.
MIRROR_LAYOUT = "v4"
_MIRROR_LOCKS: dict[str, threading.Lock] = {}


def files_digest(spark: SparkSession, data_dir: str, tables: list[str], version: object = "") -> str:
    """A digest of an export folder, the files of some of its ``tables`` and a ``version``. It changes
    with every file that is added, removed or written anew."""
    known = [os.path.abspath(data_dir) if "://" not in data_dir else data_dir, version]
    for table in tables:
        files = exports.read_export(spark, data_dir, table).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        known += files.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(20,0)"))).first()
    return hashlib.sha1(" ".join(map(str, known)).encode()).hexdigest()[:16]


def mirrored_store(spark: SparkSession, data_dir: str, encoder=None) -> TableStore:
    """The table store that mirrors an exported log, for jobs that only read the table.

    One mirror per export folder lives under the workspace. Each call replays only the commits
    the mirror has not recorded yet (the log is append-only), so the first call imports the
    whole log and later calls cost a timeline read. A write that completes after later ones were
    mirrored starts the next mirror, and so does any new or changed file of loaded or upserted
    rows, as it can hold rows of a commit that was mirrored before. Writers use ``imported_store``
    instead. With an ``encoder``, the mirror is one that stores each row's vector with it."""
    log_now = review_log(spark, data_dir)
    digest = files_digest(spark, data_dir, ["review_raw", "review_upserts"], (log_now.load_instant, encoder and encoder.name))
    root = f"{workspace(spark)}/driftless/mirrors/{MIRROR_LAYOUT}-{digest}"
    # One replay at a time per mirror within this driver (the store has a single writer).
    with _MIRROR_LOCKS.setdefault(root, threading.Lock()):
        for number in itertools.count():
            try:
                return TableStore(spark, f"{root}/{number}", encoder=encoder).replay(log_now)
            except CompletedLate as late:
                log.info("mirror %d of %s is out of date: %s", number, data_dir, late)


def report(job: str, **counts) -> None:
    log.info("%s: %s", job, ", ".join(f"{k}={v}" for k, v in counts.items()))


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
