"""Language identification that fuses several kinds of evidence by Bayes' rule.

The text itself gives likelihoods from byte trigrams. Web pages also declare a language in their
markup, have an address suffix, and share a host with other pages. What these are worth is
learned from the collection: grouped sums of the text's own probabilities say how often each
declared language, suffix and host goes with each language. Hosts with few pages lean on their
parent domain, and small domains on the whole collection. A kind of evidence that a record lacks
counts as a value of its own, so it neither helps nor harms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.llm.hashing import chunks
from tagnotes.llm.tables import documents, stored
from tagnotes.sources.tables import read_table

SAMPLE_ROWS = 4000  # labelled texts that the trigram model is fitted on, at most
SLOTS = 1 << 15  # trigrams share this many slots
EVIDENCE_TRIGRAMS = 200  # a long text weighs as much as this many independent trigrams
LEAN = 5.0  # records that a host or domain needs to count as much as what it leans on

_MARKUP = re.compile(r"<(/?)([a-z]*+)[^<>]*+>|&\w++;", re.I)  # tags and entities
_CLOSING = re.compile("</(script|style)", re.I)


@dataclass(frozen=True)
class TrigramModel:
    """Languages in sorted order, and the log-probability of each trigram slot in each."""

    languages: tuple[str, ...]
    table: np.ndarray  # float32, SLOTS rows

    def log_likelihoods(self, texts: list[str | None]) -> np.ndarray:
        """A row per text and a column per language; zeros for texts under three bytes."""
        rows = []
        for _, run in chunks(texts, 1 << 20):
            slots, sizes = trigram_slots(run)
            sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(self.table[slots], axis=0, dtype=np.float64)])
            ends = np.cumsum(sizes)
            total = sums[ends] - sums[ends - sizes]
            rows.append(total / np.maximum(1, sizes / EVIDENCE_TRIGRAMS)[:, None])
        return np.concatenate(rows) if rows else np.zeros((0, len(self.languages)))


def trigram_slots(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all byte trigrams of lower-cased texts in order, and their number per text."""
    data = np.frombuffer(b"".join(t.lower() for t in run), dtype=np.uint8).astype(np.uint32)
    lengths = np.array([len(t) for t in run])
    if len(data) < 3:
        return np.empty(0, dtype=np.int64), np.zeros(len(run), dtype=np.int64)
    mixed = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77)) ^ (data[2:] * np.uint32(0xC2B2AE3D))
    inside = np.ones(len(mixed), dtype=bool)
    ends = np.cumsum(lengths)
    for back in (1, 2):  # no trigram runs from one text into the next
        inside[np.clip(ends - back, 0, len(mixed) - 1)[(ends - back < len(mixed)) & (lengths >= back)]] = False
    return (mixed[inside] >> np.uint32(17)).astype(np.int64), np.maximum(lengths - 2, 0)


def fit(labelled: DataFrame) -> TrigramModel:
    """Fit the trigram model on rows of text and lang; the caller bounds their number."""
    schema = pa.schema([("lang", pa.string()), ("counts", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                slots, _ = trigram_slots([(text or "").encode("utf-8", "surrogatepass")])
                sums[lang] = sums.get(lang, 0) + np.bincount(slots, minlength=SLOTS)
        yield pa.record_batch([pa.array(list(sums), pa.string()),
                               pa.array([v.astype("<i8").tobytes() for v in sums.values()], pa.binary())], schema=schema)

    total: dict[str, np.ndarray] = {}
    for row in labelled.select("text", "lang").coalesce(8).mapInArrow(count, "lang string, counts binary").collect():
        total[row["lang"]] = total.get(row["lang"], 0) + np.frombuffer(row["counts"], dtype="<i8")
    languages = tuple(sorted(total)) or ("und",)
    counts = np.stack([total.get(lang, np.zeros(SLOTS)) + 0.5 for lang in languages], axis=1)
    return TrigramModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def fit_from_documents(docs: DataFrame) -> TrigramModel:
    """Fit on at most ``SAMPLE_ROWS`` documents that carry a language label."""
    chosen = docs.where(F.col("lang").isNotNull()).select("doc_id", "lang")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    texts = docs.select("doc_id", "text")
    return fit(texts.join(F.broadcast(chosen), "doc_id"))  # at most SAMPLE_ROWS rows are broadcast


def visible_text(html: str | None) -> str:
    """Text of a page without scripts, styles, tags and entities, in one pass from left to right.

    A script or style that is never closed hides nothing but its tag.
    """
    html = html or ""
    last_closing = {m[1].lower(): m.start() for m in _CLOSING.finditer(html)}
    plain, at, hidden = [], 0, None
    for mark in _MARKUP.finditer(html):
        name = (mark[2] or "").lower()
        if hidden:
            if not (mark[1] and name == hidden):
                continue
            hidden = None
        else:
            plain.append(html[at : mark.start()])
            if not mark[1] and last_closing.get(name, -1) > mark.start():
                hidden = name
        at = mark.end()
    plain.append("" if hidden else html[at:])
    return " ".join(plain)


def text_evidence(text: Column, model: TrigramModel, markup: bool = False) -> Column:
    """Array of log-likelihoods, one for each of the model's languages."""

    @F.pandas_udf("array<double>")
    def run(texts: pd.Series) -> pd.Series:
        plain = [visible_text(t) for t in texts] if markup else texts.tolist()
        return pd.Series(list(model.log_likelihoods(plain)))

    return run(text)


def _posterior(logs: Column) -> Column:
    """Probabilities from logarithms, safe from overflow."""
    top = F.array_max(logs)
    raised = F.transform(logs, lambda v: F.exp(v - top))
    total = F.aggregate(raised, F.lit(0.0), lambda a, v: a + v)
    return F.transform(raised, lambda v: v / total)


def fuse(records: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """Add lang, confidence and text_lang to records with evidence.

    ``records`` has ``logs`` (log-likelihoods of the text in the order of ``languages``) and the
    strings declared, suffix, host and domain, each of which may be null.
    """
    n = len(languages)
    records = stored(records.withColumn("p", _posterior(F.col("logs"))), "evidence")

    def sums(*keys: str) -> DataFrame:
        return records.groupBy(*keys).agg(F.array(*[F.sum(F.get("p", F.lit(i))) for i in range(n)]).alias("s"))

    def each(make) -> Column:
        return F.array(*[make(i) for i in range(n)])

    def at(column: str, i: int) -> Column:
        return F.get(column, F.lit(i))

    # One number per language; tiny counts stand in for an empty table.
    total = [v or 1e-9 for v in sums().first()["s"]]
    size = sum(total)
    summed = F.aggregate("s", F.lit(0.0), lambda a, v: a + v)

    # How often a language declares this value, or has this suffix.
    def given_language(key: str) -> DataFrame:
        share = summed / size
        return sums(key).select(F.col(key).alias(f"_{key}"), each(
            lambda i: F.log((at("s", i) + LEAN * share) / (total[i] + LEAN))).alias(f"log_{key}"))

    domains = sums("domain").select(
        F.col("domain").alias("_parent"),
        each(lambda i: (at("s", i) + LEAN * total[i] / size) / (summed + LEAN)).alias("lean"))
    hosts = sums("host", "domain").join(domains, F.col("domain").eqNullSafe(F.col("_parent"))).select(
        F.col("host").alias("_host"), F.col("domain").alias("_domain"),
        each(lambda i: F.log((at("s", i) + LEAN * at("lean", i)) / (summed + LEAN))).alias("log_host"))
    fused = (
        records.join(hosts, F.col("host").eqNullSafe(F.col("_host")) & F.col("domain").eqNullSafe(F.col("_domain")))
        .join(given_language("declared"), F.col("declared").eqNullSafe(F.col("_declared")))
        .join(given_language("suffix"), F.col("suffix").eqNullSafe(F.col("_suffix")))
        .withColumn("q", _posterior(each(
            lambda i: at("logs", i) + at("log_host", i) + at("log_declared", i) + at("log_suffix", i))))
    )
    names = F.array(*map(F.lit, languages))

    def best(column: str) -> Column:
        return F.get(names, (F.array_position(column, F.array_max(column)) - 1).cast("int"))

    keep = [c for c in records.columns if c not in ("logs", "p")]
    return fused.select(*keep, best("q").alias("lang"), F.array_max("q").alias("confidence"), best("p").alias("text_lang"))


def identify(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document and of every web page.

    Documents have a doc_id and bring their text and their source, which stands for a host. Pages
    have a page_id and bring their visible text, the language declared in their markup, and the
    address with its suffix. A record without any text is judged by its other evidence.
    """
    docs = documents(spark, folder)
    model = fit_from_documents(docs)
    none = F.lit(None).cast("string")
    from_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.lit(None).cast("long").alias("page_id"),
        text_evidence(F.col("text"), model).alias("logs"),
        none.alias("declared"), none.alias("suffix"), F.col("source").alias("host"), none.alias("domain"),
    )
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html[^>]*\slang=["']?([a-z]{2,3})""", 1))
    from_pages = read_table(spark, folder, "pages").select(
        F.lit(None).cast("long").alias("doc_id"), F.col("page_id").cast("long").alias("page_id"),
        text_evidence(F.col("html"), model, markup=True).alias("logs"),
        F.nullif(declared, F.lit("")).alias("declared"),
        F.nullif(F.substring_index(host, ".", -1), F.lit("")).alias("suffix"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.substring_index(host, ".", -2), F.lit("")).alias("domain"),
    )
    return fuse(from_docs.unionByName(from_pages), model.languages)
