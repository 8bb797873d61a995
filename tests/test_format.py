"""Edge cases of the note format: selection, decoding, cutting, parsing and checking."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import ABSENT, E, S, SEP, entry, files_df, header
from tagnotes.functions import dates, text
from tagnotes.operators import extract, validate
from tagnotes.sources import files
from tagnotes.sources.tables import LoadSettings

SEL = LoadSettings(run_id=0, run_ts_micros=0, extensions="md,txt", exclude_dirs=("logs",))


def judged(spark, text_or_items, stop=False):
    items = text_or_items if isinstance(text_or_items, list) else [("v/s/f/a.md", text_or_items)]
    docs = files.decode_documents(files.filter_files(files_df(spark, items), SEL))
    return validate.judge_blocks(extract.extract_blocks(docs, stop)).orderBy("path", "block_pos").collect()


def test_suffix_selection(spark):
    items = [(p, "x") for p in ["v/s/f/a.md", "v/s/f/B.MD", "v/s/f/sub/c.txt", "v/s/f/d.log", "v/s/f/noext",
                                "v/s/f/e.tar.gz", "v/s/_u.md", "v/s/.h/x.md", "v/s/logs/l.md", "v/s/logs2/y.md"]]
    kept = {r.path for r in files.filter_files(files_df(spark, items), SEL).collect()}
    assert kept == {"v/s/f/a.md", "v/s/f/B.MD", "v/s/f/sub/c.txt", "v/s/logs2/y.md"}
    odd = LoadSettings(run_id=0, run_ts_micros=0, extensions=" gz, ,.md ")
    kept = {r.path for r in files.filter_files(files_df(spark, items), odd).collect()}
    assert kept == {"v/s/f/e.tar.gz", "v/s/f/noext"}
    star = LoadSettings(run_id=0, run_ts_micros=0, extensions=" * ", include_hidden=True)
    assert files.filter_files(files_df(spark, items), star).count() == len(items)


def test_skipped_files_reasons(spark):
    items = [(p, "x") for p in ["v/s/_u.md", "v/s/f/d.log", "v/s/logs/l.md", "v/s/f/a.md"]]
    got = {r.path: (r.reason, r.suffix) for r in files.skipped_files(files_df(spark, items), SEL).collect()}
    assert got == {"v/s/_u.md": ("hidden", "md"), "v/s/f/d.log": ("extension", "log"),
                   "v/s/logs/l.md": ("excluded_folder", "md")}


def test_decoding_drops_bad_bytes_and_normalises_line_ends(spark):
    raw = bytes.fromhex("61FF62EFBFBD0D0A630D64") + b"\xed\xa0\x80e\xe2\x82" + "é".encode()
    doc = files.decode_documents(files_df(spark, [("v/s/f/a.md", raw)])).first()
    assert doc.text == raw.decode("utf-8", "ignore").replace("\r\n", "\n").replace("\r", "\n")
    assert doc.text == "ab�\nc\nd" + "e" + "é"
    bom = files.decode_documents(files_df(spark, [("v/s/f/b.md", "﻿hi")])).first()
    assert bom.text == "﻿hi"


def test_markers(spark):
    assert judged(spark, "no markers") == []
    assert judged(spark, S + header()) == []
    one = judged(spark, f"{S}{header()} {S}{header()}{E}b")
    assert len(one) == 1 and one[0].reject_reason == "invalid_json"
    # A body without a separator holds the next entry, which is still cut on its own.
    two = judged(spark, f"{S}{header(echoToken='x')}{E}a{S}{header(echoToken='y')}{E}b{SEP}")
    assert [r.content for r in two] == [f"a{S}{header(echoToken='y')}{E}b", "b"]
    short = judged(spark, f"{S}{header(echoToken='x')}{E}a{S}{header(echoToken='y')}{E}b{SEP}", stop=True)
    assert [r.content for r in short] == ["a", "b"]
    empty = judged(spark, f"{S}{header()}{E}{SEP}")
    assert empty[0].content == "" and empty[0].reject_reason is None
    cut = judged(spark, f"{S}{header()}{E}x ---------  y\n| a |------------| b\nz")
    assert cut[0].content == "x ---------  y\n| a |"
    pad = judged(spark, f"{S}{header()}{E}\n　 body \x1c\n{SEP}")
    assert pad[0].content == "body"


REASON_CASES = [
    ("", "invalid_json"), ("{'echoToken': 'x'}", "invalid_json"), ('{"a": 1,}', "invalid_json"),
    (header() + " junk", "invalid_json"), (header() + "," + header(), "invalid_json"),
    ("[1] junk", "invalid_json"), ('{"a": "x\ny"}', "invalid_json"), ("[1]", "not_object"),
    ("null", "not_object"), ("3", "not_object"), ('"s"', "not_object"),
    (header(summary=ABSENT), "missing_field"), (header(tags=None), "tags_not_array"),
    (header(resources="x"), "resources_not_array"), (header(tags=[1]), "tag_not_string"),
    (header(tags=["a", None]), "tag_not_string"), (header(echoToken="a\u0000"), "nul_character"),
    (header(echoToken="x" * 64), None), (header(echoToken="x" * 65), "invalid_token"),
    (header(echoToken=7), "invalid_token"), (header(echoToken=None), "invalid_token"),
    (header(echoToken=""), None), (header(summary=None), "invalid_summary"),
    (header(summary={"a": 1}), "invalid_summary"), (header(summary=5), None),
    (header(resources=[{}]), "invalid_resource"), (header(resources=[None, "x"]), None),
    (header(isActive=1), "invalid_is_active"), (header(isActive="maybe"), "invalid_is_active"),
    (header(isActive=" Ye "), None), (header(isActive=None), None),
    (header(tags=["x" * 128]), None), (header(tags=["x" * 129]), "tag_too_long"),
    (header(tags=["A", "a"]), "duplicate_tag"), (header(tags=[]), None),
    ('{"echoToken": "t", "summary": "s", "tags": [], "resources": [], "score": NaN}', None),
    ('{"echoToken": "t", "summary": "s", "summary": "z", "tags": [], "resources": [], "x": 1}', None),
    # Duplicate keys: the last value wins.
    ('{"echoToken": "t", "summary": {}, "summary": "z", "tags": [], "resources": []}', None),
]


def test_reasons(spark):
    items = [(f"v/s/f/case{i:03d}.md", f"{S}{h}{E}body{SEP}") for i, (h, _) in enumerate(REASON_CASES)]
    rows = judged(spark, items)
    assert [r.reject_reason for r in rows] == [reason for _, reason in REASON_CASES]


def test_nul_in_body_rejects_only_that_block(spark):
    rows = judged(spark, f"{S}{header(echoToken='a')}{E}x\u0000y{SEP}{S}{header(echoToken='b')}{E}ok{SEP}")
    assert [r.reject_reason for r in rows] == ["nul_character", None]


def test_normalised_fields(spark):
    h = ('{"echoToken": "t", "summary": "one", "summary": 5, "tags": ["Spark", "ΟΔΟΣ", "İx"], '
         '"resources": ["u", null], "isActive": "off"}')
    r = judged(spark, f"{S}{h}{E}b{SEP}")[0]
    assert r.summary == "5" and r.tags == ["spark", "οδος", "i̇x"] and r.resources == ["u", None]
    assert r.is_active is False and r.is_active_given is True
    assert r.missing_fields == [] and r.keys == ["echoToken", "isActive", "resources", "summary", "tags"]
    missing = judged(spark, f"{S}{{\"tags\": 1}}{E}b{SEP}")[0]
    assert missing.missing_fields == ["echoToken", "summary", "resources"]


DATE_CASES = [
    (["https://notes.test/a", "1999-11-05"], dt.date(1999, 11, 5)),  # the first element need not be a date
    (["2031-04-31", "2031-04-30"], dt.date(2031, 4, 30)),  # a day that April lacks is passed over
    (["1900-02-29"], None), (["2000-02-29"], dt.date(2000, 2, 29)),  # leap years by century
    (["0000-06-15"], None), (["2022-13-01"], None), (["2022-00-10"], None),
    (["2022/06/15", "20220615", "2022-6-15"], None),  # other ways to write a date
    (["2022-06-15\n"], None), ([" 2022-06-15"], None), ([None, "2022-06-15"], dt.date(2022, 6, 15)),
    (["２０２２-０６-１５"], dt.date(2022, 6, 15)), (None, None), ([], None),
]


def test_resource_dates(spark):
    df = spark.createDataFrame([(i, r) for i, (r, _) in enumerate(DATE_CASES)], "i int, r array<string>")
    got = [row[0] for row in df.orderBy("i").select(dates.first_resource_date(F.col("r"))).collect()]
    assert got == [e for _, e in DATE_CASES]


def test_rebase_keeps_time_of_day(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 15, 14, 30, 45, 123456), dt.date(2025, 7, 24)),
         (dt.datetime(2024, 1, 15, 14, 30, 45, 123456), None)], "ts timestamp, d date")
    got = [r[0] for r in df.select(dates.rebase(F.col("ts"), F.col("d"))).collect()]
    assert got == [dt.datetime(2025, 7, 24, 14, 30, 45, 123456), dt.datetime(2024, 1, 15, 14, 30, 45, 123456)]


def test_white_space_set_is_pythons():
    assert set(text.WS_CHARS) == {chr(c) for c in range(0x110000) if chr(c).isspace()}


@pytest.mark.parametrize("number", ["1.0", "1.50", "12345678901234567890123456789012345678901234", "NaN", "-Infinity", "1E5", "-0"])
def test_numeric_summaries_keep_their_text(spark, number):
    h = '{"echoToken": "t", "summary": %s, "tags": ["n 1.0"], "resources": []}' % number
    (r,) = judged(spark, f"{S}{h}{E}b{SEP}")
    assert (r.summary, r.tags, r.reject_reason) == (number, ["n 1.0"], None)


@pytest.mark.parametrize("value", ["1Infinity", "+Infinity", "--Infinity", "NaNs", "1.NaN"])
def test_malformed_literals_are_rejected(spark, value):
    h = '{"echoToken": "t", "summary": %s, "tags": [], "resources": []}' % value
    assert [r.reject_reason for r in judged(spark, f"{S}{h}{E}b{SEP}")] == ["invalid_json"]


def test_cut_line_reaches_over_end_markers(spark):
    text = f"first {E} line {S}{{}}{E} body ---------- rest {E} of {E} it\nnext"
    docs = spark.createDataFrame([("a.md", text)], "path string, text string")
    assert [r.line for r in extract.body_cuts(docs).collect()] == [text.split("\n")[0]]


def test_folder_scan_lists_every_file(spark, scratch):
    for name, data in {"a.md": b"x", "empty.md": b"", "drafts/d.md": b"y", "_h.md": b"z", ".trash/t.md": b"w", "sub/b.md": b"v"}.items():
        os.makedirs(os.path.dirname(f"{scratch}/vault/{name}"), exist_ok=True)
        with open(f"{scratch}/vault/{name}", "wb") as f:
            f.write(data)
    shown = {r.path: bytes(r.content) for r in files.scan_directory(spark, f"{scratch}/vault").collect()}
    assert shown == {"a.md": b"x", "empty.md": b"", "drafts/d.md": b"y", "sub/b.md": b"v"}
    every = files.scan_directory(spark, f"file://{scratch}/vault/", include_hidden=True)
    assert {r.path: bytes(r.content) for r in every.collect()} == shown | {"_h.md": b"z", ".trash/t.md": b"w"}
    settings = LoadSettings(1, 0, exclude_dirs=("drafts",), folder_level=0)
    kept = files.filter_files(files.scan_directory(spark, f"{scratch}/vault"), settings)
    assert sorted(r.path for r in kept.collect()) == ["a.md", "empty.md", "sub/b.md"]
