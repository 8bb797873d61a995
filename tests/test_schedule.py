"""Loads that continue from the last published version, and loads that are stopped between steps."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from helpers import entry, files_df, header
from tagnotes.plans import load, load_jobs, schedule
from tagnotes.sources import tables
from tagnotes.sources.store import current_version, read_store


class Stopped(Exception):
    """Ends a load as a lost driver would."""


def test_stopped_load_repeats_no_committed_step(spark, scratch, monkeypatch):
    runs = [tables.LoadSettings(1, 10**15 * 2, "md"), tables.LoadSettings(2, 10**15 * 3, "md")]
    files = files_df(spark, [("v/s/a.md", entry(header(echoToken="t1")) + entry(header(echoToken="t2", tags=["b"])) + entry("{"))])
    root, steps = f"{scratch}/schedule", []
    schedule.start(spark, root, load_jobs.empty_store(spark))
    first = current_version(spark, f"{root}/versions")
    write = load.write_once

    def stopping(make, path, session):
        table = write(make, path, session)
        if path not in steps:
            steps.append(path)
            raise Stopped
        return table

    monkeypatch.setattr(load, "write_once", stopping)
    monkeypatch.setattr(schedule, "write_once", stopping)
    stops = 0
    while True:
        try:
            done = schedule.continue_load(spark, root, files, runs, runs[0])
            break
        except Stopped:
            stops += 1
            assert current_version(spark, f"{root}/versions") == first  # readers keep the old version
    monkeypatch.undo()
    assert stops == len(steps) == 10
    for path in steps:
        assert len(os.listdir(path)) == 1, path
    assert sorted(r.echo_token for r in done.store.records.collect()) == ["t1", "t2"]
    newest = current_version(spark, f"{root}/versions")
    assert newest != first
    # Done once more, the run publishes nothing new; a version without its list of files is passed over.
    schedule.continue_load(spark, root, files, runs, runs[0])
    os.makedirs(f"{root}/versions/attempt-9")
    open(f"{root}/versions/attempt-9/_PUBLISHED", "w").close()
    assert current_version(spark, f"{root}/versions") == newest
    # The next run finds no file changed since, and changes no row.
    schedule.continue_load(spark, root, files, runs, runs[1])
    last = current_version(spark, f"{root}/versions")
    assert last != newest
    assert sorted(read_store(spark, last).records.collect()) == sorted(done.store.records.collect())
    assert done.rejects.select(F.first("reject_reason")).first()[0] == "invalid_json"
