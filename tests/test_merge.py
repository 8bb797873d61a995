"""Merge cases: one token, stored or not, with a sequence of incoming versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagnotes.operators import merge
from tagnotes.operators.ids import rank_rows
from tagnotes.operators.merge import classify_changes, merge_records, merge_tags, replace_links, touched_tokens
from tagnotes.schemas import RECORDS, RECORD_TAGS, TAGS

RUN = dt.datetime(2026, 3, 1, 9, 0, 0)
OLD = dt.datetime(2024, 1, 15, 14, 30, 45, 123456)
D1, D2 = dt.date(2025, 7, 24), dt.date(2020, 1, 1)
ACCEPTED = ("path string, block_pos int, echo_token string, summary string, content string, "
            "resources array<string>, tags array<string>, is_active boolean, is_active_given boolean, "
            "resource_date date")


def run_ts():
    return F.lit(RUN).cast("timestamp")


def stored(spark, present, active=True):
    rows = [(7, "tok", "old", "old body", [], OLD, ["a"], active)] if present else []
    return (spark.createDataFrame(rows, RECORDS),
            spark.createDataFrame([(1, "a")], TAGS),
            spark.createDataFrame([(7, 1)] if present else [], RECORD_TAGS))


def versions(spark, *specs):
    """specs: (date or None, tags, flag given?, flag)."""
    rows = []
    for i, (day, tags, given, flag) in enumerate(specs):
        rows.append((f"v/s/f/{i:02d}.md", 0, "tok", f"s{i}", f"b{i}", [], tags, flag if given else True,
                     given, day))
    return spark.createDataFrame(rows, ACCEPTED)


def merged(spark, present, specs, keep=False, active=True):
    recs, _, _ = stored(spark, present, active)
    return merge_records(recs, versions(spark, *specs), run_ts(), keep).collect()


CASES = [
    ("M1", False, [(D1, ["a"], False, True)], dt.datetime(2026, 3, 1, 9, 0)),
    ("M2", True, [(None, ["a"], False, True)], OLD),
    ("M3", True, [(D1, ["a"], False, True)], dt.datetime(2025, 7, 24, 14, 30, 45, 123456)),
    ("M4", False, [(None, ["a"], False, True), (D1, ["a"], False, True)], dt.datetime(2025, 7, 24, 9, 0)),
    ("M5", False, [(D1, ["a"], False, True), (None, ["a"], False, True)], RUN),
    ("M6", True, [(D1, ["a"], False, True), (None, ["a"], False, True)],
     dt.datetime(2025, 7, 24, 14, 30, 45, 123456)),
    ("M7", True, [(D1, ["a"], False, True), (D2, ["a"], False, True)],
     dt.datetime(2020, 1, 1, 14, 30, 45, 123456)),
]


@pytest.mark.parametrize("name,present,specs,expected", CASES, ids=[c[0] for c in CASES])
def test_created_at(spark, name, present, specs, expected):
    rows = merged(spark, present, specs)
    assert len(rows) == 1
    assert rows[0].created_at == expected
    assert rows[0].summary == f"s{len(specs) - 1}"
    assert rows[0].id == (7 if present else 1)


def test_m8_omitted_flag(spark):
    assert merged(spark, True, [(None, ["a"], False, True)], active=False)[0].is_active is True
    assert merged(spark, True, [(None, ["a"], False, True)], keep=True, active=False)[0].is_active is False
    assert merged(spark, True, [(None, ["a"], True, True), (None, ["a"], False, True)], keep=True,
                  active=False)[0].is_active is True


def _links(spark, specs):
    recs, tags, links = stored(spark, True)
    acc = versions(spark, *specs)
    new_recs = merge_records(recs, acc, run_ts())
    new_tags = merge_tags(tags, acc)
    return ({r.name: r.id for r in new_tags.collect()},
            sorted((r.record_id, r.tag_id) for r in replace_links(links, new_recs, touched_tokens(acc), new_tags).collect()))


def test_m9_tags_grow_links_replaced(spark):
    tag_ids, links = _links(spark, [(None, ["b"], False, True), (None, ["c"], False, True)])
    assert tag_ids == {"a": 1, "b": 2, "c": 3}
    assert links == [(7, 3)]


def test_m10_no_tags_clears_links(spark):
    tag_ids, links = _links(spark, [(None, [], False, True)])
    assert tag_ids == {"a": 1} and links == []


def test_m12_three_loads(spark):
    recs, _, _ = stored(spark, False)
    acc = versions(spark, (D1, ["a"], False, True))
    seen = []
    for _ in range(3):
        recs = spark.createDataFrame(merge_records(recs, acc, run_ts()).collect(), RECORDS)
        seen.append(recs.first().created_at)
    assert seen == [RUN, dt.datetime(2025, 7, 24, 9, 0), dt.datetime(2025, 7, 24, 9, 0)]


def test_classify_changes(spark):
    recs, _, _ = stored(spark, False)
    acc = versions(spark, (D1, ["a"], False, True), (None, ["a"], False, True), (D2, ["a"], False, True))
    got = [(r.action, r.applied_date) for r in classify_changes(acc, recs).orderBy("path").collect()]
    assert got == [("insert", None), ("update", None), ("update_redated", D2)]


def test_new_ids_follow_byte_order(spark):
    recs = spark.createDataFrame([(10, "m", "s", "c", [], OLD, [], True)], RECORDS)
    toks = ["b", "a", "é", "Z", "m"]
    acc = spark.createDataFrame(
        [(f"p{i}", 0, t, "s", "c", [], [], True, False, None) for i, t in enumerate(toks)], ACCEPTED)
    got = {r.echo_token: r.id for r in merge_records(recs, acc, run_ts()).collect()}
    assert got == {"m": 10, "Z": 11, "a": 12, "b": 13, "é": 14}


def test_only_keys_of_new_tokens_are_numbered(spark, monkeypatch):
    numbered = []
    monkeypatch.setattr(merge, "rank_rows", lambda keys, *a: numbered.append(keys.columns) or rank_rows(keys, *a))
    assert merged(spark, False, [(None, ["a"], False, True)])
    assert numbered == [["echo_token"]]
