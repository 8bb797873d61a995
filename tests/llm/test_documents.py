"""Operators on documents against plain one-machine versions."""

from __future__ import annotations

import collections
import hashlib
import re
import zlib

import numpy as np
import pytest
from llm_helpers import frame

from tagnotes.llm import fingerprints, jaccard, licenses, mixing, packing, repeats
from tagnotes.llm.graph import components

LOWER = {c: c + 32 for c in range(65, 91)}


def expected_components(texts, words, percent):
    sets = {}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        count = max(1, len(found) - words + 1)
        sets[i] = {tuple(found[k : k + words]) for k in range(count)} if found else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("frequent", [1024, 1])
@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 60)])
def test_jaccard_components(spark, odd_texts, monkeypatch, frequent, words, percent):
    monkeypatch.setattr(jaccard, "FREQUENT", frequent)
    monkeypatch.setattr(jaccard, "GROUP_BLOCK", 3)
    rows = jaccard.link(frame(spark, odd_texts), jaccard.Rule(words, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected_components(odd_texts, words, percent)


def test_near_copies_leave_one_document_each(spark, odd_texts):
    docs = frame(spark, odd_texts)
    kept = jaccard.drop_near_copies(docs)
    want = [i for i, (_, c) in expected_components(odd_texts, 5, 80).items() if i == c]
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == want
    assert jaccard.drop_near_copies(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_link_by_their_texts(spark):
    text = " ".join(f"w{i}" for i in range(40))  # near copies, an unrelated text, and a null one
    other = " ".join(f"v{i}" for i in range(40))
    rows = [(5, text), (7, text + " end"), (7, None), (7, other), (9, other), (9, other), (None, text), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard.link(docs, jaccard.Rule(5, 80)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (5, 36, 5), (7, 37, 5), (7, 0, 7), (7, 36, 7), (9, 36, 7), (9, 36, 7), (None, 36, None), (3, 0, 3)]))


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 50), (60, 61), (61, 60)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 61: 60}


def expected_cuts(texts, length):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                covered[k : k + length] = True
            seen.add(data[k : k + length])
        stays = np.frombuffer(data, np.uint8)[~covered[:-1]].tobytes()
        runs = int((np.diff(np.concatenate(([0], covered.astype(int)))) == 1).sum())
        out[i] = (len(data), int(covered.sum()), runs, hashlib.sha256(stays).hexdigest())
    return out


@pytest.mark.parametrize("crowded", [200_000, 1])
@pytest.mark.parametrize("length", [100, 60])
def test_repeated_strings(spark, odd_texts, monkeypatch, crowded, length):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    docs = frame(spark, odd_texts).select("doc_id", "text")
    digest = repeats.cut(docs, repeats.find_repeats(docs, length), lambda data, stays, runs: (
        len(data), len(data) - len(stays), len(runs), hashlib.sha256(stays).hexdigest()), repeats.DIGEST)
    found = {r.doc_id: tuple(r)[1:] for r in digest.collect()}
    assert found == expected_cuts(odd_texts, length)


def test_dropping_repeats_keeps_whole_characters(spark):
    text = "é" * 80 + " end"
    left = {r.doc_id: r for r in repeats.drop_repeats(frame(spark, [text, "a" + text])).collect()}
    assert left[0].text.startswith("é") and left[1].text == "a"
    assert left[1].n_chars == 1 and left[1].size == "own"


def test_one_of_repeated_rows_stays_whole(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    # Document 7 stands there three times, document 9 twice with different texts.
    rows = [(7, one), (9, two), (7, one), (3, three), (9, three + " end"), (7, one), (12, two + " tail"), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    order = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)
    cut = repeats.drop_repeats(docs)
    assert cut.schema == docs.schema
    assert order(cut) == sorted(
        [(7, one), (7, ""), (7, ""), (9, two), (9, " end"), (3, three), (12, " tail"), (None, one)], key=str)
    kept = jaccard.drop_near_copies(docs)
    assert kept.schema == docs.schema
    assert order(kept) == sorted([(7, one), (9, two), (3, three), (None, one)], key=str)


def test_licence_phrases(spark):
    texts = ["Under THE mit-license; under the MIT license", "CC BY-NC, cc by", None, "",
             "This work is licensed under the GNU General Public License, version 3.", "mit license version 2",
             "apache license version 2 " * 3 + "cc by nc", "K"]
    rows = {r.doc_id: r for r in licenses.scan(frame(spark, texts)).collect()}
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for _, r in sorted(rows.items())] == [
        (8, 2, 0, 4, "mit", "mit"), (5, 1, 0, 0, "cc-by-nc", "cc-by-nc"), (0, 0, None, None, "", ""),
        (0, 0, None, None, "", ""), (12, 0, None, None, "", "gpl-3"), (4, 0, None, None, "", ""),
        (15, 4, 0, 12, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), (1, 0, None, None, "", "")]
    assert rows[4].score == 1.0 and rows[2].score == 0.0 and 0 < rows[1].score < 1


def test_usual_licence_headers(spark):
    header = ("it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, "
              "either version {} of the License, or\n# (at your option) any later version.")
    texts = ["Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
             "associated documentation files", header.format("", 3), header.format("", 2), header.format("Lesser ", 3)]
    rows = {r.doc_id: r for r in licenses.scan(frame(spark, texts)).collect()}
    assert [rows[i].labels for i in range(4)] == ["mit", "gpl-3", "gpl-2", "lgpl"]
    assert all(r.n_base == 0 and r.base_labels == "" for r in rows.values())


def test_edited_texts_and_fingerprints(spark, odd_texts):
    rows = {r.doc_id: r for r in fingerprints.compare_edits(frame(spark, odd_texts).repartition(3)).collect()}
    assert len(rows) == len(odd_texts)
    texts = [t or "" for t in odd_texts]
    for i, text in enumerate(texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert rows[i].fingerprint == fingerprints.fingerprints([text])[0].hex()
        assert rows[i].edited_fingerprint == fingerprints.fingerprints([edited])[0].hex()
    assert fingerprints.compare_edits(frame(spark, odd_texts).limit(0)).count() == 0


def test_near_fingerprints_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    prints = [rng.bytes(16) for _ in range(8)]
    for p in prints[:8]:
        for flips in (1, fingerprints.RADIUS, fingerprints.RADIUS + 1):
            changed = int.from_bytes(p)
            for bit in rng.choice(128, flips, replace=False):
                changed ^= 1 << int(bit)
            prints.append(changed.to_bytes(16))
    prints += prints[:2]
    apart = lambda a, b: (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    want = {p.hex(): sum(apart(p, q) <= fingerprints.RADIUS for q in prints) for p in prints}
    table = spark.createDataFrame([(p.hex(),) for p in prints], "fingerprint string")
    assert {r.fingerprint: r.n_near for r in fingerprints.count_near(table).collect()} == want


@pytest.mark.parametrize("block", [1 << 15, 40])
def test_near_copies_have_near_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(fingerprints, "GROUP_BLOCK", block)
    rng = np.random.default_rng(8)
    texts = []
    for _ in range(30):
        words = rng.integers(0, 5000, 400).astype(str)
        texts.append(" ".join(words))
        for _ in range(4):  # about four fifths of the five-word shingles stay
            edited = words.copy()
            edited[rng.choice(400, 9, replace=False)] = "new"
            texts.append(" ".join(edited))
    prints = fingerprints.fingerprints([*texts, texts[0]])
    apart = lambda a, b: (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    want = {p.hex(): sum(apart(p, q) <= 24 for q in prints) for p in prints}
    table = spark.createDataFrame([(p.hex(),) for p in prints], "fingerprint string")
    found = {r.fingerprint: r.n_near for r in fingerprints.count_near(table, 24).collect()}
    assert found == want
    assert np.mean([found[prints[i].hex()] >= 5 for i in range(0, 150, 5)]) > 0.8


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * n, s) for i, (n, s) in enumerate([(10, "a"), (500, "b"), (500, "b"), (40, None), (0, "c"), (3000, "d")])]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    total = sum(r["size"] for r in mixed)
    targets = {r.source: r.target for r in mixed}
    # Weights: a 1, b 2, c 3, d 1, null 2. a, c and null are full; b and d share the rest 2 to 1.
    assert (targets["a"], targets["c"], targets[None]) == (30, 0, 120)
    assert targets["b"] == pytest.approx(2 * (total - 150) / 3) and sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        taken = sum(r.taken for r in mixed if r.source == source)
        assert abs(taken - target) <= sum(r.source == source for r in mixed)
    assert all(r.taken <= 3 * r["size"] for r in mixed)


def test_repetitions_hold_the_words_taken(spark, odd_texts):
    docs = frame(spark, odd_texts)
    taken = {r.doc_id: r.taken for r in mixing.mix(docs).collect()}
    rows = mixing.repeat_documents(docs).collect()
    found = collections.Counter()
    for r in rows:
        found[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert r["size"] == "own" and r.n_chars == len(r.text or "")
    assert {k: v for k, v in taken.items() if v} == {k: v for k, v in found.items() if v}


def test_packing_round_trip(spark, odd_texts):
    from tokenizers import Tokenizer

    vocabulary = packing.default_vocabulary()
    plain = Tokenizer.from_file(vocabulary)
    rows = packing.pack(packing.cut_documents(frame(spark, odd_texts), vocabulary)).collect()
    pieces = collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    for i, text in enumerate(odd_texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        at = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.CAPACITY


def test_patterns_place_every_length():
    for histogram in ({2048: 7, 5: 1000, 1000: 3}, {1: 5}, {}, {k: k % 7 + 1 for k in range(1, 2049, 3)}):
        placed = collections.Counter()
        for pattern in packing.plan_patterns(histogram):
            assert sum(pattern.lengths) <= 2048
            for length in pattern.lengths:
                placed[length] += pattern.count
        assert placed == collections.Counter(histogram)
