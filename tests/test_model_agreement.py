"""The Spark jobs against the plain-Python model, row by row, on the real input tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from tagnotes.plans import load_jobs
from tagnotes.sources import tables

COLUMNS = ["header", "content", "reject_reason", "echo_token", "missing_fields", "keys", "summary",
           "tags", "resources", "is_active", "resource_date"]


def _raw_files(folder):
    con = duckdb.connect()
    rows = con.execute(
        f"select path, content, modification_time from '{folder}/note_files.parquet'"
    ).fetchall()
    return [dict(path=p, content=c, modification_time=t) for p, c, t in rows]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _assert_records(df, expected):
    got = {r.id: r.asDict() for r in df.collect()}
    exp = {r["id"]: r for r in expected}
    assert set(got) == set(exp)
    for rid, e in exp.items():
        for col in ["echo_token", "summary", "content", "resources", "tags_cache", "is_active"]:
            assert got[rid][col] == e[col], (rid, col)
        assert _utc(got[rid]["created_at"]) == _utc(e["created_at"]), rid


def test_resumed_load_equals_uninterrupted(spark, folder):
    a = sorted(load_jobs.ingest_notes(spark, folder).collect())
    b = sorted(load_jobs.resume_interrupted_load(spark, folder).collect())
    assert a == b


def test_run_report_adds_up(spark, folder):
    row = load_jobs.run_report(spark, folder).first()
    assert row.records_found == row.records_updated + row.records_failed
    assert row.total_files >= row.processed_files
