"""Reports about versions, authors and files against plain versions."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from helpers import entry, files_df, header
from tagnotes.plans import text_jobs


def test_preview_shows_header_values_as_written(spark, scratch):
    long = "0123456789" * 11
    texts = [("v/s/a.md", entry('{"echoToken": 1.50, "summary": 12345678901234567890123456789012345678901234, "tags": ["A", "b"], "resources": [1]}', long)
              + entry('{"echoToken": "x", "summary": true, "tags": [], "resources": [], "isActive": null}', "")
              + entry('{"summary": 1.0}') + entry(header(tags=["a", 1]))), ("v/s/none.md", "no entry")]
    files_df(spark, texts).write.parquet(f"{scratch}/note_files.parquet")
    got = sorted(map(tuple, text_jobs.dry_run_preview(spark, scratch).collect()), key=str)
    no = (None,) * 5
    assert got == sorted([
        ("v/s/a.md", 4, 1, None, [], "1.50", "12345678901234567890123456789012345678901234", "A, b", 1, True, long[:100] + "...", 110),
        ("v/s/a.md", 4, 2, None, [], "x", "true", "", 0, None, "", 0),
        ("v/s/a.md", 4, 3, "missing_field", ["echoToken", "tags", "resources"], None, None, *no),
        ("v/s/a.md", 4, 4, "tag_not_string", [], "t1", None, *no),
        ("v/s/none.md", 0, None, None, None, None, None, *no)], key=str)
