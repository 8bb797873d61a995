"""Stores written as bulk load files and as note files, and loads from real folders."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from helpers import entry, header
from tagnotes.plans import load, load_jobs, store_jobs
from tagnotes.schemas import RECORD_TAGS, RECORDS, TAGS
from tagnotes.sources import files, notes_writer, postgres, tables
from tagnotes.sources.store import Store, empty_store


def _undo(line):
    """The fields of a line as COPY reads them."""
    signs = {"t": "\t", "n": "\n", "r": "\r", "\\": "\\"}
    return [re.sub(r"\\(.)", lambda m: signs[m[1]], field) for field in line.split("\t")]


def _array(literal):
    """Elements of an array literal: quoted strings, or NULL."""
    parts = re.findall(r'"((?:[^"\\]|\\.)*)"|(NULL)', literal[1:-1], re.DOTALL)
    return [None if null else re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) for text, null in parts]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_bundle_lines_read_back_as_the_rows_that_fit(spark, data_root, name, scratch):
    folder = os.path.join(data_root, name)
    store = load_jobs.stored(spark, folder)
    postgres.write_bundle(store, f"{scratch}/bundle")
    lines = {}
    for row in postgres.read_lines(spark, f"{scratch}/bundle").collect():
        lines.setdefault(row.table_name, []).append(row.line)

    nul = lambda *texts: any("\0" in (t or "") for t in texts)
    records, tags = {}, {}
    for r in sorted(store.records.collect(), key=lambda r: r.id):
        if len(r.echo_token) <= 64 and not nul(r.echo_token, r.summary, r.content, *r.resources, *r.tags_cache):
            records[r.echo_token] = r
    for r in sorted(store.tags.collect(), key=lambda r: r.id):
        if len(r.name) <= 128 and abs(r.id) < 2**31 and not nul(r.name):
            tags[r.name] = r
    got = [_undo(line) for line in lines["kb_records"]]
    assert sorted([i, t, s, c, *map(repr, (_array(a), _array(b))), when, flag] for i, t, s, c, a, when, b, flag in got) == sorted(
        [str(r.id), r.echo_token, r.summary, r.content, *map(repr, (list(r.resources), list(r.tags_cache))),
         r.created_at.strftime("%Y-%m-%d %H:%M:%S.%f+00"), "ft"[r.is_active]] for r in records.values())
    assert sorted(map(_undo, lines["kb_tags"])) == sorted([str(r.id), r.name] for r in tags.values())
    ends = {r.id for r in records.values()}, {r.id for r in tags.values()}
    links = {(r.record_id, r.tag_id) for r in store.record_tags.collect() if r.record_id in ends[0] and r.tag_id in ends[1]}
    assert sorted(tuple(map(int, _undo(line))) for line in lines["kb_record_tags"]) == sorted(links)

    lost = {(r.table_name, r.reason) for r in spark.read.parquet(f"{scratch}/bundle/left_out").collect()}
    assert ("kb_records", "repeated_echo_token") in lost and {t for t, _ in lost} <= set(postgres.TARGET)


def test_bundle_leaves_out_what_the_schema_refuses(spark, scratch):
    ts = __import__("datetime").datetime(2025, 1, 6, 2, 0, 0, 123456)
    records = spark.createDataFrame([
        (1, "a", 'tab\t "q" \\', "x\r\ny", ["a\"b\\", None, ""], ts, [], True), (2, "b" * 65, "", "", [], ts, [], True),
        (3, "c", "", "made up\0", [], ts, [], True), (4, "d", "", "", [], ts, ["\0"], True)], RECORDS)
    tags = spark.createDataFrame([(1, "t"), (2, "t"), (2**31, "u"), (3, "v" * 129)], TAGS)
    links = spark.createDataFrame([(1, 2), (1, 2), (1, 1), (2, 2)], RECORD_TAGS)
    postgres.write_bundle(Store(records, tags, links), f"{scratch}/b")
    assert sorted(r.line for r in postgres.read_lines(spark, f"{scratch}/b").collect()) == sorted([
        '1\ta\ttab\\t "q" \\\\\tx\\r\\ny\t{"a\\\\"b\\\\\\\\",NULL,""}\t2025-01-06 02:00:00.123456+00\t{}\tt', "2\tt", "1\t2"])
    assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/b/left_out").collect()) == [
        ("kb_record_tags", "1,1", "no_tag"), ("kb_record_tags", "1,2", "repeated_link"), ("kb_record_tags", "2,2", "no_record"),
        ("kb_records", "2", "token_too_long"), ("kb_records", "3", "nul_character"), ("kb_records", "4", "nul_character"),
        ("kb_tags", "1", "repeated_name"), ("kb_tags", "2147483648", "id_out_of_range"), ("kb_tags", "3", "name_too_long")]
    script = open(f"{scratch}/b/load.sql").read()
    assert script.index("BEGIN;") < script.index("\\copy kb_records") < script.index("setval") < script.index("COMMIT;")


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_written_notes_restore_the_records(spark, data_root, name):
    folder = os.path.join(data_root, name)
    newest = {}
    for r in sorted(tables.records(spark, folder).collect(), key=lambda r: r.id):
        newest[r.echo_token] = r

    def fits(r):
        texts = [r.echo_token, r.summary, r.content, *r.tags_cache, *(x for x in r.resources if x is not None)]
        return (None not in r.tags_cache and not any("\0" in t for t in texts) and len(r.echo_token) <= 64
                and all(len(t) <= 128 and t == t.lower() for t in r.tags_cache) and len(set(r.tags_cache)) == len(r.tags_cache)
                and not any(m in r.content for m in ("-" * 10, "<<<<.<<<<.<<<<", "\r")) and r.content == r.content.strip())

    columns = ["echo_token", "summary", "content", "resources", "tags_cache", "is_active"]
    got = store_jobs.write_store_as_notes(spark, folder).select(*columns).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr(tuple(r[c] for c in columns)) for r in newest.values() if fits(r))


def test_markers_in_header_values_do_no_harm(spark, scratch):
    ts = __import__("datetime").datetime(2025, 1, 1)
    odd = "<<<<.<<<<.<<<< >>>>.>>>>.>>>> ---------- \r\n   \\u003c"  # made up to look like markers
    rows = [(1, odd[:60], odd, "a >>>>.>>>>.>>>> b", [odd, None], ts, [odd.lower()], False), (2, "x", "", "", [], ts, [], True),
            (3, "y", "", "<<<<.<<<<.<<<<", [], ts, [], True), (4, "z", "", " padded", [], ts, [], True), (5, "x", "", "new", [], ts, ["A"], True)]
    records = spark.createDataFrame(rows, RECORDS)
    aside = notes_writer.write_notes(records, f"{scratch}/n").collect()
    assert {r.id: r.reason for r in aside} == {
        2: "repeated_token", 3: "marker_in_content", 4: "space_around_content", 5: "tag_not_lower_case"}
    settings = tables.LoadSettings(0, 0, "txt")
    result, log = load.load_folder(empty_store(spark), f"{scratch}/n/notes", settings, f"{scratch}/l")
    [back] = result.store.records.collect()
    assert (back.echo_token, back.summary, back.content, back.resources, back.tags_cache, back.is_active) == (
        odd[:60], odd, rows[0][3], [odd, None], [odd.lower()], False)
    assert log.agg(F.sum("stored")).first()[0] == 1


def test_every_file_of_a_folder_is_accounted_for(spark, scratch):
    made = {"v/s/a b%20#é한.md": entry(header()) + entry("{"), "v/s/_hidden/x.md": entry(header(echoToken="t2")), "v/s/empty.md": "",
            "v/s/pic.png": "no note", "v/s/logs/l.md": entry(header(echoToken="t3")), ".trash/y.md": "text", "top.md": "text"}
    for path, text in made.items():
        os.makedirs(os.path.dirname(f"{scratch}/r%41/{path}"), exist_ok=True)
        with open(f"{scratch}/r%41/{path}", "w") as file:
            file.write(text)
    settings = tables.LoadSettings(1, 10**15, "md", ("logs",))
    for root in (f"{scratch}/r%41", f"{scratch}/r%41/"):
        result, log = load.load_folder(empty_store(spark), root, settings, f"{scratch}/load{len(root)}")
        assert {r.path: tuple(r)[1:] for r in log.collect()} == {
            "v/s/a b%20#é한.md": (len(made["v/s/a b%20#é한.md"]), "read", 2, 1), "v/s/_hidden/x.md": (len(made["v/s/_hidden/x.md"]), "hidden", 0, 0),
            "v/s/empty.md": (0, "read", 0, 0), "v/s/pic.png": (7, "extension", 0, 0), ".trash/y.md": (4, "hidden", 0, 0),
            "v/s/logs/l.md": (len(made["v/s/logs/l.md"]), "excluded_folder", 0, 0), "top.md": (4, "read", 0, 0)}
        stats = result.stats.first()
        assert (stats.total_files, stats.processed_files, stats.records_found) == (4, 3, 2)
    with pytest.warns(UserWarning, match="no folder"):
        assert files.scan_directory(spark, f"{scratch}/missing").count() == 0
