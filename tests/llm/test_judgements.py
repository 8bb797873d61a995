"""Toxicity, languages, neighbours and URL rules. Insults and addresses are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest
from llm_helpers import frame

from tagnotes.llm import languages, neighbours, toxicity, url_filter

INSULTS = ("blorf", "snarg", "vixtor")


def labelled(spark, count=400):
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    rows = []
    for i in range(count):
        text = list(rng.choice(words, 40))
        toxic = int(i % 4 == 0)
        if toxic:
            text[5], text[20] = rng.choice(INSULTS, 2)
        rows.append((" ".join(text), toxic))
    return spark.createDataFrame(rows, "text string, toxic int")


def test_toxicity_finds_disguised_words(spark):
    lexicon = toxicity.learn(labelled(spark))
    texts = ["you SNARG and bl0rf you", "you snаrg, blοrf!", "a calm and friendly text", None, "", "blorf " * 3000]
    docs = frame(spark, texts)
    scores = [r[0] for r in docs.orderBy("doc_id").select(toxicity.score(docs.text, lexicon)).collect()]
    assert all(s >= 0.5 for s in (*scores[:2], scores[5])) and all(0 <= s < 0.5 for s in scores[2:5])
    kept = toxicity.drop_toxic(docs, lexicon)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]


def test_marks_and_scripts_do_not_hide_entries():
    scorer = toxicity.Scorer(toxicity.Lexicon({" snarg": 5.0, "坏蛋": 5.0}, -2.0, 3.0))
    plain = scorer.score("you snarg")
    assert plain > 0.5
    for text in ("“snarg”", "¡snarg!", "—snarg", "«snarg»", "x…snargs", "¿Snarg?", "‘sna\u00adrg’", "你是坏蛋吗"):
        assert scorer.score(text) >= 0.5, text
    assert scorer.density("unsnarg, sn arg") == 0


def test_matching_agrees_with_plain_search():
    rng = np.random.default_rng(4)
    weights = {" ab": 1.0, " abc": 3.0, " b ": 2.0, " ca": 4.0}
    scorer = toxicity.Scorer(toxicity.Lexicon(weights, 0.0, 1.0, ("ab c", "ca ab b")))
    for _ in range(300):
        words = ["".join(rng.choice(list("abc"), rng.integers(1, 4))) for _ in range(30)]
        text = " ".join(words)
        folded = f" {text} "
        spared = [(a, a + len(p)) for p in (" ab c ", " ca ab b ") for a in range(len(folded)) if folded.startswith(p, a)]
        found = {}
        for entry, weight in weights.items():
            for at in range(len(folded)):
                if folded.startswith(entry, at) and not any(a <= at and at + len(entry) <= b for a, b in spared):
                    found[at] = max(weight, found.get(at, 0))
        assert scorer.density(text) == pytest.approx(sum(found.values()) / np.log2(4 + len(folded) / 64))


def test_exception_phrases_do_not_count():
    scorer = toxicity.Scorer(toxicity.Lexicon({" trash": 5.0}, -2.0, 3.0))
    assert scorer.density("put it in the trash can now") == 0
    assert scorer.density("the trash can; you trash") > 0
    assert scorer.density("the trash can " * 300_000) == 0  # takes seconds, not hours


def test_exception_phrases_are_learned(spark):
    rows = [("you snarg", 1)] * 400 + [(f"words about {'abcdefgh'[i % 8]} things", 0) for i in range(1000)] + [("a snarg fish swims", 0)] * 60
    lexicon = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    assert {"a snarg", "snarg fish"} <= set(lexicon.exceptions) and "you snarg" not in lexicon.exceptions
    scorer = toxicity.Scorer(lexicon)
    assert scorer.density("look, a snarg fish") == 0 < scorer.density("you snarg")


def test_toxicity_without_toxic_rows(spark):
    lexicon = toxicity.learn(labelled(spark).where("toxic = 0"))
    assert not lexicon.weights and toxicity.Scorer(lexicon).score("blorf") < 0.5


def test_held_out_documents_are_classified(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.score_documents(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    found = [r.predicted for r in rows if r.toxic]
    alarms = [r.predicted for r in rows if not r.toxic]
    assert np.mean(found) > 0.6 and np.mean(alarms) < 0.05  # this small table has few toxic texts to learn from


def test_other_evidence_settles_texts_without_words(spark):
    rows = [(i, [0.0, -9.0] if i % 2 else [-9.0, 0.0], "xx" if i % 2 else "yy", "com", f"h{i % 2}.com", "h.com") for i in range(40)]
    rows += [(100, [0.0, 0.0], "xx", "com", "h1.com", "h.com"), (101, [0.0, 0.0], None, None, None, None)]
    records = spark.createDataFrame(rows, "id long, logs array<double>, declared string, suffix string, host string, domain string")
    found = {r.id: r for r in languages.fuse(records, ("xx", "yy")).collect()}
    assert found[100].lang == "xx" and found[100].confidence > 0.9
    assert len(found) == 42 and found[101].confidence < 0.7
    assert languages.fuse(records.limit(0), ("xx", "yy")).count() == 0


def test_languages_of_documents_and_pages(spark, sf001):
    rows = languages.identify(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    share = rows.join(docs.withColumnRenamed("lang", "want"), "doc_id").selectExpr("avg(int(lang = want))").first()[0]
    assert share > 0.95
    assert rows.where("page_id is not null").count() == spark.read.parquet(f"{sf001}/pages.parquet").count()


def test_markup_is_left_out_in_one_pass():
    page = "<HTML><script type='x'>if (a<b) hide()</SCRIPT >one &amp; two<style>p{}</style><p class=a>three <b>four</b> 1 < 2"
    assert languages.visible_text(page).split() == ["one", "two", "three", "four", "1", "<", "2"]
    assert languages.visible_text("<script>open") == " open" and languages.visible_text(None) == ""
    assert languages.visible_text("<script> x " * 100_000).split() == ["x"] * 100_000
    assert len(languages.visible_text("<" + "a" * 1_000_000)) == 1_000_001


def test_trigrams_stay_inside_their_text():
    runs = [b"", b"ab", b"abc", b"", b"abcd", b"x"]
    slots, sizes = languages.trigram_slots(runs)
    alone = [languages.trigram_slots([t])[0] for t in runs]
    assert sizes.tolist() == [0, 0, 1, 0, 2, 0] and slots.tolist() == np.concatenate(alone).tolist()


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 16))
    vectors[100:160] = 3 * vectors[100]  # equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    unusable = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0, 2.0])]
    table = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<double>")
    found = neighbours.search(table, table.where("vec_id % 20 = 0")).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]))
    recall = []
    for q in range(0, 1500, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        recall.append(len(set(best) & set(got[q])) / 20)
    assert np.mean(recall) >= 0.9 and set(got) == set(range(0, 1500, 20))
    assert got[100] == list(range(101, 121))
    assert neighbours.search(table.limit(0), table).count() == 0


@pytest.mark.parametrize("spread", [0, 0.2, 0.7])
def test_neighbours_recall_with_varied_lengths(spread):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((4000, 64))
    vectors *= (np.exp(spread * rng.standard_normal(4000)) / np.linalg.norm(vectors, axis=1))[:, None]
    ids, asked = np.arange(4000), np.arange(0, 4000, 40)
    query_ids, found, _ = neighbours.nearest(vectors, ids, vectors[asked], asked)
    scores = vectors[asked] @ vectors.T
    scores[np.arange(100), asked] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(set(b) & set(found[query_ids == q])) / 20 for q, b in zip(asked, best)]) >= 0.9


def as_pattern(glob):
    parts = re.split(r"(\*+)", glob)
    return "".join({0: ""}.get(len(p), ".*" if len(p) > 1 else "[^/]*") if p[:1] == "*" else re.escape(p) for p in parts)


def test_globs_match_like_patterns():
    rng = np.random.default_rng(4)
    text = lambda low, high, letters: "".join(rng.choice(list(letters), rng.integers(low, high)))
    globs = [text(1, 9, "ab/*") for _ in range(60)] + ["*." + "long" * 30 + "/**", "**"]
    texts = [text(0, 14, "ab/") for _ in range(400)] + ["", "a." + "long" * 30 + "/x/y", "b" * 5000]
    found = url_filter.GlobAutomaton(globs).match(texts)
    for j, glob in enumerate(globs):
        pattern = re.compile(as_pattern(glob), re.S)
        assert [bool(pattern.fullmatch(t)) for t in texts] == found[:, j].tolist(), glob


def test_site_rules(spark):
    urls = ["http://www.example.org/es/1", "https://EXAMPLE.org/en/12?q", "http://a.org/x", "http://a.org", "http://x.com/fr/",
            "http://com/de/#x", "http://evil.net/a.org/", "http://spam-farm.example.net/", None, "", "no address", "x://notexample.org/es/"]
    table = spark.createDataFrame(list(enumerate(urls)), "id int, url string")
    rows = table.select("id", url_filter.judge(table.url).alias("j")).orderBy("id").select("j.*").collect()
    assert [(r.rule, r.verdict) for r in rows] == [
        ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), (None, "allow"), ("com/fr/", "allow"),
        ("com/de/", "block"), (None, "allow"), (None, "block"), (None, "block"), (None, "block"), (None, "block"), ("org/", "allow")]
    assert (rows[1].host, rows[1].path, rows[8].host) == ("example.org", "/en/12", "")


def test_repeated_vectors_are_one_entry(spark):
    rng = np.random.default_rng(6)
    vectors = {i: rng.standard_normal(8) for i in range(60)}
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    rows += rows[:30] + [(5, (3 * vectors[7]).tolist()), (None, vectors[1].tolist()), (3, None)]  # equal, different and null repeats
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    held = {}
    for i, v in rows:
        if i is not None and v is not None:
            held.setdefault(i, []).append(np.array(v))
    got = {}
    for r in neighbours.search(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for query in (0, 20, 40):
        nearness = {i: max(v @ q for v in vs for q in held[query]) for i, vs in held.items() if i != query}
        assert got[query] == sorted(nearness, key=lambda i: (-nearness[i], i))[:20]
