"""Store jobs against reference SQL, search semantics against brute force, and store files."""

from __future__ import annotations

import datetime as dt
import math
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from tagnotes.operators import search as S
from tagnotes.operators.ids import rank_rows
from tagnotes.plans import load_jobs, store_jobs, text_jobs
from tagnotes.schemas import RECORDS, RECORD_TAGS, TAGS
from tagnotes.sources import tables
from tagnotes.sources.store import Store, read_store, write_store

SQL_JOBS = {
    "store_stats": store_jobs.STORE_STATS_SQL,
    "records_by_month": store_jobs.RECORDS_BY_MONTH_SQL,
    "tag_counts": store_jobs.TAG_COUNTS_SQL,
    "orphan_tags": store_jobs.ORPHAN_TAGS_SQL,
    "untagged_records": store_jobs.UNTAGGED_RECORDS_SQL,
    "check_integrity": store_jobs.CHECK_INTEGRITY_SQL,
    "popular_search_terms": store_jobs.POPULAR_SEARCH_TERMS_SQL,
    "resource_index": store_jobs.RESOURCE_INDEX_SQL,
    "purge_inactive_records": store_jobs.PURGE_INACTIVE_RECORDS_SQL,
    "repair_store": store_jobs.REPAIR_STORE_SQL,
    "build_tag_index": store_jobs.BUILD_TAG_INDEX_SQL,
    "tag_pairs": store_jobs.TAG_PAIRS_SQL,
    "tag_lift": store_jobs.TAG_LIFT_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["kb_records", "kb_tags", "kb_record_tags", "tag_searches", "note_files"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(SQL_JOBS))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    got = getattr(store_jobs, name)(spark, sf001).collect()
    assert _rows(got) == _rows(duck.execute(SQL_JOBS[name]).fetchall())


def test_duplicate_files_matches_reference_sql(spark, sf001, duck):
    got = text_jobs.duplicate_files(spark, sf001).collect()
    assert _rows(got) == _rows(duck.execute(text_jobs.DUPLICATE_FILES_SQL).fetchall())


def _brute_matches(view_rows, wanted, active_only):
    if any(t is None for t in wanted):
        return set()
    return {r.id for r in view_rows if (r.is_active or not active_only)
            and all(t in (r.tags or []) for t in wanted)}


def test_batch_search_equals_brute_force(spark, sf001):
    store = load_jobs.stored(spark, sf001)
    view_rows = S.search_view(store).collect()
    searches = tables.tag_searches(spark, sf001)
    got = {}
    for r in S.answer_searches(searches, S.search_view(store)).collect():
        got.setdefault(r.search_id, set()).add(r.record_id)
    counts = {r.search_id: r.hits for r in S.search_hit_counts(searches, S.search_view(store)).collect()}
    for s in searches.collect():
        exp = _brute_matches(view_rows, s.wanted, s.active_only)
        assert got.get(s.search_id, set()) == exp, s.search_id
        assert counts[s.search_id] == len(exp)


def _tiny_store(spark):
    ts = dt.datetime(2025, 1, 1)
    recs = spark.createDataFrame([
        (1, "a", "s", "c", [], ts, ["b", "a"], True),
        (2, "b", "s", "c", [], ts + dt.timedelta(days=1), [], True),
        (3, "c", "s", "c", [], ts + dt.timedelta(days=1), ["a"], False),
    ], RECORDS)
    tags = spark.createDataFrame([(1, "a"), (2, "b")], TAGS)
    links = spark.createDataFrame([(1, 2), (1, 1), (3, 1), (3, 9)], RECORD_TAGS)
    return Store(recs, tags, links)


def test_view_sorts_tags_and_marks_untagged(spark):
    rows = {r.id: r.tags for r in S.search_view(_tiny_store(spark)).collect()}
    assert rows == {1: ["a", "b"], 2: [None], 3: ["a"]}
    order = [r.id for r in S.active_search_view(_tiny_store(spark)).collect()]
    assert order == [2, 1]


@pytest.mark.parametrize("wanted,expected", [
    ([], {1, 2}), (["a", "a"], {1}), (["A"], set()), ([None], set()), (["a", "b"], {1}),
])
def test_tag_search_terms(spark, wanted, expected):
    assert {r.id for r in S.tag_search(_tiny_store(spark), wanted).collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_narrowed_search_equals_filtering_the_whole_view(spark, data_root, folder):
    store = load_jobs.stored(spark, f"{data_root}/{folder}")
    common = [r.name for r in store.tags.groupBy("name").count().orderBy(F.desc("count"), "name").limit(3).collect()]
    for wanted in ([common[0]], common[:2], [common[0], common[0]], [common[1], "no such tag"], [], [None]):
        for active_only in (True, False):
            whole = S.search_view(store)
            whole = whole.where("is_active") if active_only else whole
            want = sorted(tuple(r) for r in S.search_by_tags(whole, wanted).collect())
            got = sorted(tuple(r) for r in S.search_store(store, wanted, active_only).collect())
            assert got == want, (wanted, active_only)


def test_hit_counts_of_repeated_searches(spark):
    searches = spark.createDataFrame(
        [(1, ["a", "b"], False), (2, ["b", "a", "a"], False), (3, ["a"], False), (4, ["a"], True),
         (5, [], True), (6, ["a", None], False), (7, ["none"], False)],
        "search_id long, wanted array<string>, active_only boolean")
    rows = S.search_hit_counts(searches, S.search_view(_tiny_store(spark))).collect()
    assert {r.search_id: r.hits for r in rows} == {1: 1, 2: 1, 3: 2, 4: 1, 5: 2, 6: 0, 7: 0}


def test_index_search_agrees_with_cache(spark):
    store = _tiny_store(spark)
    postings = S.build_tag_index(store.records)
    assert {r.id for r in S.search_tag_index(store.records, postings, ["a"]).collect()} == {1, 3}
    assert S.search_tag_index(store.records, postings, [None]).count() == 0
    assert S.search_tag_index(store.records, postings, []).count() == 3


def test_rank_rows_is_dense_and_ordered(spark):
    keys = spark.createDataFrame([(k,) for k in ["b", "a", "é", "Z", "zz", "m"]], "k string")
    got = [r.k for r in rank_rows(keys, ["k"]).orderBy("rank").collect()]
    assert got == sorted(["b", "a", "é", "Z", "zz", "m"], key=lambda s: s.encode())
    assert sorted(r.rank for r in rank_rows(keys, ["k"]).collect()) == list(range(1, 7))


def test_store_round_trip_and_incomplete_version(spark, scratch):
    store = _tiny_store(spark)
    back = write_store(store, f"{scratch}/v1")
    assert sorted(back.records.collect()) == sorted(store.records.collect())
    assert sorted(back.record_tags.collect()) == sorted(store.record_tags.collect())
    store.tags.write.parquet(f"{scratch}/v2/tags")
    with pytest.raises(ValueError):
        read_store(spark, f"{scratch}/v2")


def test_version_without_one_data_file_is_refused(spark, scratch):
    store = _tiny_store(spark)
    write_store(Store(store.records.repartition(3, "id"), store.tags, store.record_tags), f"{scratch}/v1")
    shutil.copytree(f"{scratch}/v1", f"{scratch}/v2", ignore=lambda folder, names: (
        [n for n in names if n.endswith(".parquet")][:1] if folder.endswith("/records") else []))
    assert read_store(spark, f"{scratch}/v1").records.count() == 3
    with pytest.raises(ValueError, match="data files missing"):
        read_store(spark, f"{scratch}/v2")


def test_views_answer_sql(spark):
    S.register_views(_tiny_store(spark))
    found = spark.sql("SELECT id FROM v_active_kb_search WHERE array_contains(tags, 'a')").collect()
    assert [r.id for r in found] == [1]
    assert spark.sql("SELECT id FROM v_kb_search WHERE array_contains(tags, 'a') ORDER BY id").count() == 2


def test_store_stats_values(spark):
    from tagnotes.operators.maintenance import store_stats

    row = store_stats(_tiny_store(spark)).first()
    assert (row.records, row.tags, row.links, row.dangling_links) == (3, 2, 4, 1)
    assert math.isclose(row.avg_cache_size, 1.0)
