"""Ranked text search, SQL views and client reports against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
import regex

from helpers import steps_above_pairs
from tagnotes.operators.search import SQL_VIEWS, answer_searches
from tagnotes.plans import store_jobs
from tagnotes.sources import tables

WORD = regex.compile(r"(?=[\p{L}\p{M}\p{N}])\p{Han}|(?:(?!\p{Han})[\p{L}\p{M}\p{N}])+")


def _plain_ranking(records, searches):
    """Every record scored for every search."""
    counted = [(r.id, r.is_active, Counter(WORD.findall(f"{r.summary} {r.content}".lower()))) for r in records]
    mean = sum(c.total() for *_, c in counted) / len(counted)
    holding = Counter(w for *_, c in counted for w in c)
    rows = []
    for s in searches:
        asked = set(WORD.findall(" ".join(t for t in s.wanted if t is not None).lower()))
        scored = []
        for rid, active, counts in counted:
            held = asked & counts.keys()
            if held and (active or not s.active_only):
                scored.append((-round(sum(
                    math.log(1 + (len(counted) - holding[w] + 0.5) / (holding[w] + 0.5))
                    * 2.2 * counts[w] / (counts[w] + 0.3 + 0.9 * counts.total() / mean) for w in held), 6), rid))
        rows += [(s.search_id, rid, rank, -score) for rank, (score, rid) in enumerate(sorted(scored)[:10], 1)]
    return rows


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ranked_text_search_equals_scoring_every_record(spark, data_root, name):
    folder = f"{data_root}/{name}"
    got = {tuple(r)[:3]: r.score for r in store_jobs.search_note_text(spark, folder).collect()}
    wanted = _plain_ranking(tables.records(spark, folder).collect(), tables.tag_searches(spark, folder).collect())
    assert len(got) == len(wanted) > 0
    assert sorted((k[0], k[2]) for k in got) == sorted((w[0], w[2]) for w in wanted)
    scores = {(w[0], w[2]): w[3] for w in wanted}
    for (search, _, rank), score in got.items():
        assert score == pytest.approx(scores[search, rank], abs=2e-6)
    assert len(set(got) & {w[:3] for w in wanted}) >= 0.999 * len(got)  # sums may round apart in ties


def test_views_are_read_by_their_sql_names(spark, odd):
    rows = store_jobs.client_sql_views(spark, odd).collect()
    records = tables.records(spark, odd).collect()
    assert len(rows) == len(records) + sum(r.is_active for r in records)
    found = spark.sql(f"SELECT id FROM {SQL_VIEWS[1]} WHERE array_contains(tags, 'inbox') AND array_contains(tags, 'café')")
    assert {r.id for r in found.collect()} == {r.id for r in store_jobs.tag_search(spark, odd).collect()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_client_report_counts_every_search(spark, data_root, name):
    folder = f"{data_root}/{name}"
    owner = {r.search_id: r.client for r in tables.read_table(spark, folder, "search_clients").collect()}
    hits = {r.search_id: r.hits for r in store_jobs.search_hit_counts(spark, folder).collect()}
    known = {r.name for r in tables.tags(spark, folder).collect()}
    wanted: dict = {}
    for s in tables.tag_searches(spark, folder).collect():
        row = wanted.setdefault(owner.get(s.search_id), [0, 0, s.asked_at, Counter()])
        row[0] += 1
        row[1] += hits[s.search_id] == 0
        row[2] = max(row[2], s.asked_at)
        row[3].update({t for t in s.wanted if t is not None} - known)
    expected = {c: (n, missed, last, min(terms, key=lambda t: (-terms[t], t.encode()), default=None))
                for c, (n, missed, last, terms) in wanted.items()}
    assert {r[0]: tuple(r)[1:] for r in store_jobs.client_search_report(spark, folder).collect()} == expected


def test_answers_to_tag_searches_are_not_shuffled(spark):
    view = spark.sql("SELECT id, concat('t', id) echo_token, now() created_at, id % 2 = 0 is_active, array('a', concat('n', id)) tags FROM range(6)")
    searches = spark.createDataFrame([(1, ["a"], True), (2, ["n3", "a"], False), (3, ["n3"], True), (4, [], True), (5, [None], False)],
                                     "search_id long, wanted array<string>, active_only boolean")
    answers = answer_searches(searches, view)
    assert not [step for step in steps_above_pairs(answers) if "Exchange" in step or "Join" in step]
    assert sorted((a.search_id, a.record_id) for a in answers.collect()) == [
        (1, 0), (1, 2), (1, 4), (2, 3), (4, 0), (4, 2), (4, 4)]
