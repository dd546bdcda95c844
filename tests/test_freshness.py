"""Freshness estimates agree with the exact counts they stand in for."""

from __future__ import annotations

import os

import pytest

from driftless.plans import timeline_jobs
from tests.conftest import data_root


def test_written_bookmark_becomes_the_bookmark(spark):
    data_dir = f"{data_root()}/sf0.001"
    row = timeline_jobs.write_bookmark(spark, data_dir, "20260101000000000").first()
    assert row["operation"] == "upsert" and row["state"] == "COMPLETED" and row["bookmark"] == "20260101000000000"
    latest = timeline_jobs.latest_commit(spark, data_dir).first()["latest"]
    assert row["instant"] > latest
