"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and digits or signs that
stand for letters become plain letters, and everything that is neither letter nor digit becomes a
space. One Aho-Corasick automaton then finds every lexicon entry in one pass over the text. An entry
is the start of a word, so that inflected forms count too; in scripts that put no spaces between words
it is a short run of characters anywhere. Matches inside exception phrases do not count. The weights found are summed, normalised by
the length of the text and turned into a probability.

The lexicon is learned from a bounded sample of labelled texts: it holds the word starts that are
much more frequent in toxic than in other texts, whatever the language. Phrases around such words
that are much more frequent in other texts become exceptions.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.llm.tables import documents, stored
from tagnotes.sources.tables import read_table

SAMPLE_ROWS = 8000  # labelled texts that the lexicon is learned from, at most
MIN_TEXTS = 4  # toxic texts that an entry must occur in, and other texts for an exception phrase
MIN_ODDS = 2.5  # log-odds for toxic text that an entry must reach for certain
STARTS = (4, 5, 6, 8)  # lengths of word starts that are tried, besides whole words up to 12 letters

# Harmless phrases around words that are insults elsewhere, besides those that are learned.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "white trash bag", "pond scum")

# Letters of other scripts that look like Latin ones, and digits and signs written for letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "ѕ": "s", "ԁ": "d",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
    "​": "", "‌": "", "‍": "", "­": "",
}
_NO_SPACES = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff]{2,}")


class _Fold(dict):
    """What each character becomes, by its code."""

    def __missing__(self, code: int) -> str:
        sign = chr(code)
        self[code] = sign if unicodedata.category(sign)[0] in "LMN" else " "
        return self[code]


_FOLD = _Fold({ord(k): v for k, v in LOOK_ALIKES.items()})


def fold(text: str | None) -> str:
    """Plain lower-case letters with everything else as spaces, and a space at either end."""
    return f" {(text or '').lower().translate(_FOLD)} "


@dataclass(frozen=True)
class Lexicon:
    """Entries with weights, and the line that turns a normalised sum into log-odds."""

    weights: dict[str, float]
    offset: float
    slope: float
    exceptions: tuple[str, ...] = ()


class Scorer:
    """Scores texts with one lexicon."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self._found = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            self._found.add_word(entry, (len(entry), weight))
        for phrase in {*EXCEPTIONS, *lexicon.exceptions}:
            self._found.add_word(f" {phrase} ", (len(phrase) + 2, None))
        self._found.make_automaton()

    def density(self, text: str | None) -> float:
        """Weight found per unit of length; length counts by its logarithm."""
        folded = fold(text)
        hits, spared = [], []
        for end, (length, weight) in self._found.iter(folded):
            (spared if weight is None else hits).append((end - length + 1, end, weight))
        spared.sort()
        starts = [start for start, *_ in spared]
        reach = list(accumulate((end for _, end, _ in spared), max))  # how far the phrases up to each one go
        # A word counts once, by its heaviest entry.
        words: dict[int, float] = {}
        for start, end, weight in hits:
            before = bisect_right(starts, start)
            if not before or reach[before - 1] < end:
                words[start] = max(weight, words.get(start, 0.0))
        return sum(words.values()) / math.log2(4 + len(folded) / 64)

    def score(self, text: str | None) -> float:
        odds = self.lexicon.offset + self.lexicon.slope * self.density(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def _entries(text: str | None) -> set[str]:
    """Every entry that the text could match: word starts, and whole words with their end."""
    found = set()
    for word in set(fold(text).split()):
        found.update(f" {word[:n]}" for n in STARTS if len(word) > n)
        if len(word) <= 12:
            found.add(f" {word} ")
        for run in _NO_SPACES.findall(word):
            found.update(run[i : i + n] for n in (2, 3, 4) for i in range(len(run) - n + 1))
    return found


def _phrases(text: str | None, weights: dict[str, float]) -> set[str]:
    """Every two words of which one is an entry or begins with one."""
    words = fold(text).split()
    listed = [any(f" {w[:n]}" in weights for n in STARTS if len(w) > n) or f" {w} " in weights for w in words]
    return {f"{a} {b}" for a, b, x, y in zip(words, words[1:], listed, listed[1:]) if x or y}


def _learn_exceptions(labelled: DataFrame, weights: dict[str, float], n_toxic: int, n_clean: int) -> tuple[str, ...]:
    """Phrases around entries that are much more frequent in texts that are not toxic."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic == 1].update(_phrases(text, weights))
        phrases = list(seen[0] | seen[1])
        yield pa.record_batch({"phrase": pa.array(phrases, pa.string()), "clean": pa.array([seen[0][p] for p in phrases], pa.int64()),
                               "toxic": pa.array([seen[1][p] for p in phrases], pa.int64())})

    rows = (  # bounded by the words of the sample
        labelled.mapInArrow(count, "phrase string, clean long, toxic long")
        .groupBy("phrase").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("clean") >= MIN_TEXTS).collect()
    )
    odds = lambda r: math.log((r["clean"] + 0.5) / (n_clean + 1)) - math.log((r["toxic"] + 0.5) / (n_toxic + 1))
    return tuple(sorted(r["phrase"] for r in rows if odds(r) - 2 / math.sqrt(r["clean"]) > MIN_ODDS))


def learn(labelled: DataFrame) -> Lexicon:
    """Learn a lexicon from rows of text and toxic (1 or 0); the caller bounds their number.

    Without any toxic rows the lexicon is empty and every text scores near 0.
    """
    labelled = stored(labelled.select("text", F.col("toxic").cast("int").alias("toxic")), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic == 1].update(_entries(text))
        entries = list(seen[1])  # an entry without toxic texts can't be chosen
        yield pa.record_batch({
            "entry": pa.array(entries, pa.string()),
            "toxic": pa.array([seen[1][e] for e in entries], pa.int64()),
        })

    def against(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if toxic != 1:
                    seen.update(wanted & _entries(text))
        yield pa.record_batch({"entry": pa.array(list(seen), pa.string()),
                               "clean": pa.array(list(seen.values()), pa.int64())})

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_clean = totals.get(1, 0), sum(totals.values()) - totals.get(1, 0)
    # Bounded: the sample's toxic texts have at most this many entries in several of them.
    frequent = {
        r["entry"]: r["toxic"]
        for r in labelled.mapInArrow(count, "entry string, toxic long")
        .groupBy("entry").agg(F.sum("toxic").alias("toxic")).where(F.col("toxic") >= MIN_TEXTS).collect()
    }
    wanted = set(frequent)
    clean = {
        r["entry"]: r["clean"]
        for r in labelled.mapInArrow(against, "entry string, clean long")
        .groupBy("entry").agg(F.sum("clean").alias("clean")).collect()
    }
    weights = {}
    for entry, toxic in frequent.items():
        odds = math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean.get(entry, 0) + 0.5) / (n_clean + 1))
        # The evidence must be strong even after allowing for chance in small counts.
        if odds - 2 / math.sqrt(toxic) > MIN_ODDS:
            weights[entry] = odds
    exceptions = _learn_exceptions(labelled, weights, n_toxic, n_clean)
    return _calibrated(labelled, Lexicon(dict(sorted(weights.items())), 0.0, 1.0, exceptions))


def _calibrated(labelled: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit the line from density to log-odds by Newton steps on the sample's own densities."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for batch in batches:
            yield pa.record_batch({"density": pa.array([scorer.density(t) for t in batch.column(0).to_pylist()],
                                                       pa.float64()),
                                   "toxic": batch.column(1)})

    rows = labelled.mapInArrow(measure, "density double, toxic int").collect()
    x = np.array([[1.0, r["density"]] for r in rows]).reshape(-1, 2)
    y = np.array([float(r["toxic"] == 1) for r in rows])
    if not y.any():
        return replace(lexicon, offset=-5.0, slope=1.0)
    line = np.zeros(2)
    ridge = np.diag([1e-3, 1e-1])  # keeps the slope finite where the classes separate
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (y - p) - ridge @ line
        line += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
    return replace(lexicon, offset=float(line[0]), slope=float(max(line[1], 0.0)))


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept from learning: one in five, by its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def learn_from_tables(spark: SparkSession, folder: str) -> Lexicon:
    """Learn from at most ``SAMPLE_ROWS`` labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").where(
        F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    )
    chosen = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    texts = documents(spark, folder).select("doc_id", "text")
    return learn(texts.join(F.broadcast(chosen), "doc_id"))  # at most SAMPLE_ROWS rows are broadcast


def score(text: Column, lexicon: Lexicon) -> Column:
    """Probability from 0 to 1 that a text is toxic. Null counts as empty text."""

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(lexicon)
        for texts in batches:
            yield texts.map(scorer.score)

    return run(text)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the documents marked whose labels were not learned from."""
    lexicon = learn_from_tables(spark, folder)
    return (
        documents(spark, folder)
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), lexicon).alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep the documents whose score is below 0.5, with their columns as they are."""
    return docs.where(score(F.col("text"), lexicon) < 0.5)
