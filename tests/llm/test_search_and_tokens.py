"""Piece encoding, ranked lexical search and tokenizer alignment against plain versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from llm_helpers import frame
from tokenizers import Tokenizer

from tagnotes.llm import lexical_search, sentence_pieces, token_alignment

sentencepiece = pytest.importorskip("sentencepiece")

TEXTS = [
    None, "", " ", "a ", "  two  spaces   three ", "▁ a▁▁ b", "tabs\tand\r\nlines\n\n end\t ", "a\x00b\x1c c\x85 d e　f",
    "한국어 문장 🙂🙂 é ﬁn", "<s> </s> <unk> <0x41> <|endoftext|>", "x" * 300 + " " * 70 + "y", "it's 12345 they'll...!? --",
    "The same words.", "The same words.",
]


@pytest.fixture(scope="module")
def folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def pieces(folder) -> sentence_pieces.PieceEncoder:
    return sentence_pieces.PieceEncoder(os.path.join(folder, sentence_pieces.VOCABULARY))


@pytest.mark.parametrize("rules", ["identity", "nfkc", "nmt_nfkc_cf"])
def test_normalising_equals_the_library(rules):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rules)
    own = sentence_pieces.Normalizer(library.serialized_model_proto())
    for text in filter(None, [*TEXTS, "ＡＢＣ ①② ｶﾞ é", "　lead", "Ǆ ẞ ½"]):
        wanted, offsets = library.normalize(text, with_offsets=True)
        found, source = own.normalize(text)
        assert found.decode() == wanted
        # The library counts characters, and both name the first source of every character.
        firsts = np.cumsum([0, *(len(c.encode()) for c in wanted)])
        assert [len(text.encode()[:b].decode()) for b in source[firsts].tolist()][1:-1] == offsets[1:-1]


def test_pieces_equal_the_library_and_cover_the_text(pieces, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "PART_LENGTH", 40)  # so that short texts are cut into parts
    for text in map(lambda t: t or "", [*TEXTS, "some words that go on and on " * 30]):
        ids, starts, ends = pieces.encode(text)
        assert ids.tolist() == pieces.model.encode(text)
        data = text.encode()
        assert b"".join(data[a:b] for a, b in zip(starts, ends)) == data
        for i, a, b in zip(ids.tolist(), starts, ends):
            spelled = pieces.model.id_to_piece(i)
            if not pieces.model.is_byte(i):
                assert data[a:b].decode().replace(" ", "▁") in (spelled, spelled.removeprefix("▁"))


def test_encoded_documents_decode_to_themselves(spark, folder, pieces):
    path = os.path.join(folder, sentence_pieces.VOCABULARY)
    docs = frame(spark, TEXTS)
    docs = docs.unionByName(docs.where("doc_id = 4"))  # a repeated row
    encoded = sentence_pieces.encode_documents(docs, path)
    rows = sorted(encoded.collect(), key=lambda r: r["doc_id"])
    assert len(rows) == len(TEXTS) + 1
    assert rows[0]["ids"] == [1, 2] and rows[0]["ends"] == [0, 0]
    decoded = {r["doc_id"]: r["text"] for r in sentence_pieces.decode_documents(encoded, path).collect()}
    digests = {r["doc_id"]: r for r in sentence_pieces.digest_documents(docs, path).collect()}
    for i, text in enumerate(TEXTS):
        ids = [1, *pieces.model.encode(text or ""), 2]
        assert decoded[i] == pieces.model.decode(ids) == (text or "").replace("▁", " ")
        assert digests[i]["n_tokens"] == len(ids)
        assert digests[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digests[i]["decoded_sha256"] == hashlib.sha256(decoded[i].encode()).hexdigest()
    assert sentence_pieces.digest_documents(docs.limit(0), path).count() == 0


def _plain_search(items, docs, best):
    """Scores from counted words, in the order of the formula."""
    words = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    held = [(i, Counter(words(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    number, length = len(held), sum(sum(c.values()) for _, c in held)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(words(text))
    rows = []
    for item, terms in wanted.items():
        scored = []
        for doc, counts in held:
            m = 10 + 90 * sum(counts.values()) * number // length
            score = 0
            for term in terms & counts.keys():
                df = sum(term in c for _, c in held)
                w = math.floor(1000 * math.log((2 * number + 2) / (2 * df + 1)))
                score += w * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
            if score > 0:
                scored.append((-score, doc is None, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("letters", [1 << 21, 30])
def test_lexical_search_equals_plain_scores(spark, odd_texts, monkeypatch, letters):
    monkeypatch.setattr(lexical_search, "BLOCK_LETTERS", letters)  # the small one gives several blocks
    docs = [(i, t) for i, t in enumerate(odd_texts)] + [(3, "one"), (None, "one tail"), (90, "Under x under x_y"), (91, "")]
    items = [(1, "ONE changed tail"), (2, "the MIT license 한국어"), (2, "under x"), (None, "end, released"), (4, None), (5, "!!"),
             (6, "nowhere"), (7, " ".join(t for t in odd_texts[5:9]))]
    item_rows = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as score", "2 as term")
    doc_rows = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id").repartition(3)
    found = lexical_search.search(item_rows, doc_rows, best=4)
    assert sorted(map(tuple, found.collect()), key=str) == _plain_search(items, docs, 4)
    assert lexical_search.search(item_rows.limit(0), doc_rows).count() == 0
    assert lexical_search.search(item_rows, doc_rows.limit(0)).count() == 0


def test_galloping_finds_every_rank():
    rng = np.random.default_rng(3)
    for size in (1, 5, 40, 3000):
        longer = np.unique(rng.integers(0, 5 * size, 2 * size))
        wanted = np.unique(np.append(rng.choice(longer, size), longer[-1]))
        wanted = np.unique(np.minimum(wanted + rng.integers(0, 2, len(wanted)), longer[-1]))
        assert token_alignment.gallop(longer, wanted).tolist() == np.searchsorted(longer, wanted).tolist()


def _plain_alignment(texts, folder):
    """Groups and links by comparing all tokens of the two sides of a text."""
    bytewise = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_VOCABULARY))
    bytewise.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_VOCABULARY))
    sign = lambda c: ord(c) if ord(c) < 256 else ([*range(0x21), *range(0x7F, 0xA1), 0xAD])[ord(c) - 256]
    cut = []
    for text in texts:
        a = [(i, bytes(map(sign, bytewise.id_to_token(i)))) for i in bytewise.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode())
             for i in (model.encode(text) if text else [])]
        data = f" {text}".encode()
        whole = all(b"".join(t for _, t in side) == data for side in (a, b))
        sides = []
        for side in (a, b):
            at, spans = 0, []
            for i, token in side if whole else []:
                spans.append((i, at, at := at + len(token)))
            sides.append(spans)
        cut.append(sides)
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for a, b in cut]
    counts = Counter(pair for found in links for pair in found)
    highest = {}
    for (_, second), n in counts.items():
        highest[second] = max(n, highest.get(second, 0))
    rows = []
    for i, ((a, b), found) in enumerate(zip(cut, links)):
        shared = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(t) for t, s, e in side if low <= s < high) for side in (a, b))
                  for low, high in zip([0, *shared], shared)]
        rows.append((i, len(a), len(b), len(groups), len(found), sum(counts[p] == highest[p[1]] for p in found),
                     sum(counts[p] for p in found), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    return rows


@pytest.mark.parametrize("common", [1 << 20, 60, 0])
def test_alignment_equals_comparing_all_tokens(spark, folder, odd_texts, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "RUN_BYTES", 900)
    texts = [*TEXTS, *odd_texts[:30], odd_texts[-3], odd_texts[-2]]
    paths = [os.path.join(folder, n) for n in (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_VOCABULARY)]
    found = token_alignment.align_documents(frame(spark, texts).repartition(3), *paths, common_pairs=common)
    assert sorted(map(tuple, found.collect())) == _plain_alignment(texts, folder)
    if common == 60:
        assert token_alignment.align_documents(frame(spark, texts).limit(0), *paths).count() == 0
