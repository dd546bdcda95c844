"""Shared fixtures: one local Spark session, test data folders and DuckDB views over them."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import numpy as np
import pytest
from pyspark.sql import SparkSession

TABLES = ["review_raw", "review_upserts", "commit_timeline", "review_vectors", "review_edits", "search_probes"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="driftless-test-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("driftless-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", f"{scratch}/checkpoints")
    yield s


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, np.floating, decimal.Decimal)):
        f = float(v)
        return "NaN" if math.isnan(f) else round(f, 6)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def normalise(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_cell(x) for x in r) for r in rows), key=repr)


def compare(got_df, con, sql: str) -> None:
    """Assert a Spark DataFrame holds the same rows (as a multiset) as a DuckDB query."""
    cols = got_df.columns
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert set(cols) == set(names), (cols, names)
    idx = [names.index(c) for c in cols]
    expected = [tuple(r[i] for i in idx) for r in cur.fetchall()]
    a, b = normalise([tuple(r) for r in got_df.collect()]), normalise(expected)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows against {len(b)}; only in job: {list(sa - sb)[:3]}; only in reference: {list(sb - sa)[:3]}"
        )
