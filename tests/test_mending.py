"""Mended headers and searches against plain versions."""

from __future__ import annotations

import json
import os
import re

import pytest
from tagnotes.operators.mending import nearest_names
from tagnotes.operators.validate import judge_blocks
from tagnotes.plans import store_jobs
from tagnotes.sources import tables


def plain_header(header):
    """Read a header character by character, with the same leniency."""
    out, i = "", 0
    while i < len(header):
        c = header[i]
        if c in "\"'":
            end = i + 1
            while end < len(header) and header[end] != c:
                end += 2 if header[end] == "\\" else 1
            if end >= len(header):
                out += header[i:]
                break
            pairs = re.findall(r"(?s)\\.|.", header[i + 1 : end])
            if c == "'":
                pairs = ["'" if p == "\\'" else '\\"' if p == '"' else p for p in pairs]
            out += '"' + "".join(pairs) + '"'
            i = end + 1
        elif c == "," and re.match(r"[ \t\r\n]*[\]}]", header[i + 1 :]):
            i += 1
        else:
            out += c
            i += 1
    reader = json.JSONDecoder(strict=False, parse_int=str, parse_float=str, parse_constant=str)
    try:
        meta = reader.raw_decode(out.strip())[0] if out.strip()[:1] in ("[", "{") else reader.decode(out)
    except ValueError:
        return header if out == header else out
    if isinstance(meta, list) and len(meta) == 1 and isinstance(meta[0], dict):
        meta = meta[0]
    if isinstance(meta, dict):
        for key in ("tags", "resources"):
            value = meta.get(key)
            value = [] if value is None else [value] if isinstance(value, str) else value
            if isinstance(value, list):
                value = [json.dumps(v) if isinstance(v, bool) else v for v in value]
                if key == "tags":
                    seen = set()
                    value = [v for v in value if v is not None and not (
                        isinstance(v, str) and (v.lower() in seen or seen.add(v.lower())))]
            meta[key] = value
    return json.dumps(meta)


# Headers made up for the test, each wrong in its own way.
ODD_HEADERS = [
    """{'echoToken': 'a', 'summary': 'it\\'s "so"', 'tags': ['x', 'X', null, 1.50], 'resources': 'one'}""",
    '{"echoToken": "b", "summary": "two\nlines\t", "tags": [true, "True",], "resources": [7, null, false],}',
    '[{"echoToken": "c", "summary": 1e3, "tags": null}] and more, "text"]',
    '{"echoToken": "d", "summary": "s", "tags": [], "resources": []} // it\'s done',
    '{"echoToken": 12, "summary": NaN, "isActive": 1}', '{"echoToken": "e", "summary": "s", "isActive": 2}',
    '{"echoToken": "f"}', '{"summary": "s"}', '[{}, {}]', '[]', '"text" more', "'text'", "12", "", "{", "{'a: 1}",
    '{"echoToken": "g", "summary": "s", "tags": [[1]]}', '{"echoToken": "h", "summary": "s", "tags": {"a": 1}}',
    '{"echoToken": "i", "summary": "s", "tags": [01]}', '{1: 2, "echoToken": "j", "summary": "s"}',
    '{"echoToken": "k", "summary": "a\\u0000b"}', '{"echoToken": "l", "summary": "\\\\", "resources": ["-1", -1, "é’"]}',
    '{"echoToken": "m", "summary": "s", "tags": [1,,]}', '{"echoToken": "n", "summary": "s", "resources": true}',
    """{"echoToken": 'o', "summary": '\\\\\\'"\\"', "tags": ["a,]", "-", "I"]}""", '{"echoToken": "p" "summary": "s"}',
]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _nearest(term, names):
    term_, best = term.strip().lower(), []
    allowed = 0 if len(term_) <= 2 else 1 if len(term_) <= 5 else 2
    for name, weight in names.items():
        near = name.strip().lower()
        if abs(len(near) - len(term_)) <= allowed and (d := _edits(term_, near)) <= allowed:
            best.append((d, -weight, name.encode(), name))
    return min(best)[3] if best else None


def test_nearest_names_equal_measuring_all_pairs(spark):
    names = {"": 1, "a": 1, "ab": 5, "abc": 2, "abd": 2, "abcdef": 1, "bacdef": 9, "日本語": 1, "café au lait": 3, "x" * 90: 1, "𝒳yz": 1}
    terms = ["", " ", "A ", "b", "ab", "aabc", "abx", "abcd", "abcde", "abcdefgh", "cdef", "bcdefa", "日本", "cafe aulait",
             "x" * 88, "x" * 87, "𝒴yz", "yz", "long " * 50, "zabcdef", "abcfed", None, "ab"]
    got = {r.term: r.name for r in nearest_names(
        spark.createDataFrame([(t,) for t in terms], "term string"),
        spark.createDataFrame(list(names.items()), "name string, weight long")).collect()}
    assert got == {t: n for t in terms if t is not None and (n := _nearest(t, names)) is not None}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_failed_searches_are_mended(spark, data_root, name):
    folder = os.path.join(data_root, name)
    counts = {r.name: r.active_records for r in store_jobs.tag_counts(spark, folder).collect()}
    tags = [(r.is_active, set(r.tags)) for r in store_jobs.search_view(spark, folder).collect()]

    def hits(search, wanted):
        return 0 if None in wanted else sum(set(wanted) <= held and (active or not search.active_only) for active, held in tags)

    rows, near = {}, {}
    for s in tables.tag_searches(spark, folder).collect():
        if hits(s, s.wanted) == 0:
            for t in set(s.wanted) - counts.keys() - near.keys() - {None}:
                near[t] = _nearest(t, counts)
            mended = [near.get(t) or t for t in s.wanted if t is not None]
            mended = mended if mended and mended != s.wanted else None
            rows[s.search_id] = (s.wanted, mended, hits(s, mended) if mended else 0)
    assert {r.search_id: tuple(r)[1:] for r in store_jobs.mend_failed_searches(spark, folder).collect()} == rows and rows
