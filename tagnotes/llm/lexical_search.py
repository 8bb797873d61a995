"""Ranked search of whole texts for the terms of a set of items, without an index of the documents.

The terms of the items become one Aho-Corasick automaton, in which a space guards both ends of every
term. Two scans read the texts: the first counts how many documents hold each term, the second counts
terms again, scores every item that a document shares a term with, and keeps each task's best. So the
corpus is never sorted, joined or shuffled, and only the items, in blocks of bounded size, are sent to
the tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagnotes.llm.tables import documents, stored
from tagnotes.sources.tables import read_table

BEST = 10
BLOCK_LETTERS = 1 << 21  # letters in the terms of the items that are searched together, about
BLOCK_ITEMS = 20_000  # items that are searched together, about
LENGTH_SHARE = 90  # how much of a term's damping depends on the length of the document, in percent

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Every byte that is part of a term stays, with A-Z in lower case; all others become spaces.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def fold(text: str | None) -> tuple[str, int]:
    """The terms of a text with spaces between them and at both ends, and how many there are."""
    data = (text or "").encode().translate(_FOLD)
    return f" {data.decode()} ", len(data.split())


@dataclass(frozen=True)
class Block:
    """Items that are searched together. ``owners[t]`` has the places of the items with term ``t``."""

    items: list[int | None]
    terms: list[str]
    owners: list[np.ndarray]

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for place, term in enumerate(self.terms):
            found.add_word(f" {term} ", place)
        found.make_automaton()
        return found


_place = itemgetter(1)


def count_terms(automaton: ahocorasick.Automaton, text: str) -> Counter:
    """How often each term of the automaton stands in a folded text."""
    return Counter(map(_place, automaton.iter(text)))


def _blocks(items: DataFrame) -> Iterator[Block]:
    """The items' distinct terms, in blocks that fit into every task."""
    lower = F.translate(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = stored(
        items.select(F.col("item_id").cast("long"), F.explode(F.regexp_extract_all(lower, F.lit(_TERM), 0)).alias("term"))
        .distinct(), "item_terms")
    size = terms.agg(F.coalesce(F.sum(F.length("term")), F.lit(0)).alias("letters"),
                     F.count_distinct(F.coalesce("item_id", F.lit(-1))).alias("items")).first()
    count = max(math.ceil(size["letters"] / BLOCK_LETTERS), math.ceil(size["items"] / BLOCK_ITEMS))
    for block in range(count):
        rows = (
            terms.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == block)
            .groupBy("term").agg(F.collect_list(F.struct("item_id")).alias("owners")).orderBy("term").collect()
        )
        held = [[o["item_id"] for o in r["owners"]] for r in rows]
        ids = sorted({i for owners in held for i in owners}, key=lambda i: (i is None, i))
        place = {item: k for k, item in enumerate(ids)}
        if rows:
            yield Block(ids, [r["term"] for r in rows], [np.array([place[i] for i in owners]) for owners in held])


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, all their terms with repeats, and the documents that hold each term."""

    documents: int
    length: int
    holding: np.ndarray


def measure(docs: DataFrame, block: Block) -> Corpus:
    """Count documents and terms in one scan; every task sends one row for each term it met."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = block.automaton()
        holding: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                folded, length = fold(text.as_py())
                holding[-1] += length > 0
                holding[-2] += length
                holding.update(set(map(_place, automaton.iter(folded))))
        yield pa.record_batch({"term": pa.array(list(holding), pa.int32()), "n": pa.array(list(holding.values()), pa.int64())})

    totals = {r["term"]: r["n"] for r in docs.select("text").mapInArrow(scan, "term int, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()}  # at most one row for each term of the block
    return Corpus(totals.get(-1, 0), totals.get(-2, 0), np.array([totals.get(t, 0) for t in range(len(block.terms))]))


class Scorer:
    """Scores documents for every item of a block and keeps the best of each."""

    def __init__(self, block: Block, corpus: Corpus, best: int):
        self._automaton, self._corpus, self._best = block.automaton(), corpus, best
        self._weights = [math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * df + 1))) for df in corpus.holding.tolist()]
        self._owners = block.owners
        self._least = np.zeros(len(block.items), np.int64)  # a score below this can't be among the best
        self._found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._waiting = 0

    def add(self, doc_id: int, text: str | None) -> None:
        folded, length = fold(text)
        counts = count_terms(self._automaton, folded)
        if not counts:
            return
        corpus = self._corpus
        damping = 8 * (100 - LENGTH_SHARE + LENGTH_SHARE * length * corpus.documents // corpus.length)
        worth = [self._weights[t] * (1_000_000_000 * n // (1000 * n + damping)) for t, n in counts.items()]
        owners = [self._owners[t] for t in counts]
        # Sums stay far below 2**53, so adding them up as doubles is exact.
        scores = np.bincount(np.concatenate(owners), np.repeat(np.array(worth, np.float64), [len(o) for o in owners]),
                             len(self._least)).astype(np.int64)
        items = np.flatnonzero((scores >= self._least) & (scores > 0))
        self._found.append((items, scores[items], np.full(len(items), doc_id)))
        self._waiting += len(items)
        if self._waiting > 4 * self._best * len(self._least) + 100_000:
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best documents so far as items, scores and doc_ids; equal scores by ascending doc_id."""
        if not self._found:
            return (np.empty(0, np.int64),) * 3
        items, scores, ids = map(np.concatenate, zip(*self._found))
        order = np.lexsort((ids, -scores, items))
        items, scores, ids = items[order], scores[order], ids[order]
        rank = np.arange(len(items)) - np.searchsorted(items, items)
        full = rank == self._best - 1
        self._least[items[full]] = scores[full]
        keep = rank < self._best
        self._found, self._waiting = [(items[keep], scores[keep], ids[keep])], int(keep.sum())
        return self._found[0]


_NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which comes after all others


def search(items: DataFrame, docs: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: item_id, rank from 1, doc_id and score.

    ``items`` has item_id and text, ``docs`` has doc_id and text; other columns are not used. Rows of
    ``items`` that share an id, null included, are one item with the terms of all. Every row of
    ``docs`` is ranked by itself, so a repeated row takes a rank for each time. Null and empty texts
    hold no terms. An item without a term that occurs has no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "item_id long, doc_id long, score long"
    result = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(items):
        corpus = measure(docs, block)

        def scan(batches: Iterator[pa.RecordBatch], block: Block = block, corpus: Corpus = corpus) -> Iterator[pa.RecordBatch]:
            scorer = Scorer(block, corpus, best)
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    scorer.add(_NO_ID if doc_id is None else doc_id, text.as_py())
            places, scores, ids = scorer.best()
            yield pa.record_batch({
                "item_id": pa.array([block.items[p] for p in places.tolist()], pa.int64()),
                "doc_id": pa.array(ids, pa.int64(), mask=ids == _NO_ID),
                "score": pa.array(scores, pa.int64()),
            })

        result = result.unionByName(docs.mapInArrow(scan, schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
        .select("item_id", "rank", "doc_id", "score")
    )


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that answer each benchmark item best by its terms."""
    return search(read_table(spark, folder, "benchmark"), documents(spark, folder))
