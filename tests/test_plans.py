"""Plan checks: filters and column selections reach the Parquet scans."""

from __future__ import annotations

from driftless.operators import search as so
from driftless.sources import exports
from driftless.sources.review_log import ReviewLog
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_commit_bound_is_pushed_to_the_upsert_scan(spark):
    log = ReviewLog.read(spark, f"{data_root()}/sf0.001")
    plan = _plan(log.committed_upserts(upto="20260301000000000"))
    assert "PushedFilters" in plan and "LessThanOrEqual(commit_time,20260301000000000)" in plan


def test_search_reads_only_key_and_vector(spark):
    d = f"{data_root()}/sf0.001"
    plan = _plan(so.top_k(exports.vectors(spark, d), exports.probes(spark, d), 64))
    scan = [line for line in plan.splitlines() if "review_vectors" in line]
    assert scan and all("description" not in line and "country" not in line for line in scan)
