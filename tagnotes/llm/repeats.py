"""Removing long strings that already occurred earlier in the collection.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier (in a document with a
smaller id, or further ahead in the same one) is removed. Rows that share an id count as documents
one after the other, so one of several equal rows stays whole. The search has three steps:

1. Equal strings share an anchor (see ``anchors``), so anchors that occur once are dropped.
2. Each remaining anchor has a home, the place where it occurs first. The parts of documents around
   anchors with neighbouring homes go to one group, where equal parts are kept once.
3. The sorted suffixes of a group's text show which strings repeat (see ``suffixes``).

Groups are cut finer the more documents share their anchors, so their text stays bounded. Anchors
shared by very many documents have no group: their strings are compared by hash across the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tagnotes.llm.anchors import GRAM, find_anchors
from tagnotes.llm.membership import Membership
from tagnotes.llm.suffixes import repeated_bytes
from tagnotes.llm.tables import documents, releasing, stored, with_given_ids, with_row_ids

LENGTH = 100
GROUP_BYTES = 1 << 21  # text that the parts around one group's anchors have, about
CROWDED = 200_000  # documents sharing an anchor, above which its strings are compared by hash
BATCH_BYTES = 1 << 17  # small groups are searched together up to about this much text, which stays in the cache


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]


def shared_anchors(docs: DataFrame, length: int) -> DataFrame:
    """Anchors that occur at least twice: anchor, home (doc_id, at) and the number of documents."""
    schema = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int64()),
                        ("n", pa.int64()), ("docs", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(find_anchors(_texts(batch), length))
            if not found:
                continue
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(p) for p, _ in found])
            places = np.concatenate([p for p, _ in found])
            hashes = np.concatenate([h for _, h in found]).view(np.int64)
            order = np.lexsort((places, ids, hashes))
            ids, places, hashes = ids[order], places[order], hashes[order]
            new = np.concatenate(([True], hashes[1:] != hashes[:-1])) if len(hashes) else np.empty(0, bool)
            heads = np.flatnonzero(new)
            other = new.copy()
            other[1:] |= ids[1:] != ids[:-1]
            texts = np.add.reduceat(other.astype(np.int64), heads) if len(heads) else heads
            yield pa.record_batch([pa.array(c) for c in (
                hashes[heads], ids[heads], places[heads], np.diff(np.append(heads, len(hashes))), texts)], schema=schema)

    counted = docs.mapInArrow(releasing(run), "anchor long, doc_id long, at long, n long, docs long")
    return (
        counted.groupBy("anchor")
        .agg(F.min(F.col("doc_id")).alias("home"), F.sum("n").alias("n"), F.sum("docs").alias("docs"),
             F.min_by("at", F.struct("doc_id", "at")).alias("at"))
        .where(F.col("n") > 1).drop("n")
    )


def occurrences(docs: DataFrame, anchors: DataFrame, length: int) -> DataFrame:
    """Where the given anchors occur (anchor, doc_id, place); a few others may be among them."""
    known = Membership(anchors.select("anchor"))
    schema = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, (places, hashes) in zip(batch.column("doc_id").to_pylist(), find_anchors(_texts(batch), length)):
                kept = known.may_hold(hashes)
                if kept.any():
                    yield pa.record_batch([pa.array(hashes[kept].view(np.int64)),
                                           pa.array(np.full(int(kept.sum()), doc_id)), pa.array(places[kept])], schema=schema)

    return docs.mapInArrow(releasing(run), "anchor long, doc_id long, place long")


def parts_around(docs: DataFrame, marks: DataFrame, length: int) -> DataFrame:
    """The text around all marks of a group in each document: home, cell, doc_id, start and part.

    ``marks`` has doc_id and an array ``marks`` of home, cell and place. Parts of one group that
    touch are joined, so a copied document stays one part.
    """
    before = length - GRAM
    schema = pa.schema([("home", pa.int64()), ("cell", pa.int64()), ("doc_id", pa.int64()),
                        ("start", pa.int64()), ("part", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(batch.column("doc_id").to_pylist(), _texts(batch), batch.column("marks")):
                home, cell, place = (found.values.field(i).to_numpy() for i in range(3))
                order = np.lexsort((place, cell, home))
                home, cell, place = home[order], cell[order], place[order]
                new = np.concatenate(([True], (home[1:] != home[:-1]) | (cell[1:] != cell[:-1])
                                      | (place[1:] - before > place[:-1] + length)))
                heads = np.flatnonzero(new)
                tails = np.append(heads[1:], len(place)) - 1
                for h, t in zip(heads, tails):
                    start = max(0, int(place[h]) - before)
                    rows.append((int(home[h]), int(cell[h]), doc_id, start, text[start : int(place[t]) + length]))
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.join(marks, "doc_id").mapInArrow(releasing(run), "home long, cell long, doc_id long, start long, part binary")


SPANS = "doc_id long, first long, last long"
_SPANS = pa.schema([(c, pa.int64()) for c in ("doc_id", "first", "last")])


def search_groups(parts: DataFrame, length: int) -> DataFrame:
    """Spans (doc_id, first, last) that repeat an earlier string of the same group."""

    def search(pieces: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
        ids, owner = np.unique([p[0] for p in pieces], return_inverse=True)
        starts = np.array([p[1] for p in pieces])
        for piece, first, last in repeated_bytes([p[2] for p in pieces], owner, starts, length):
            yield pieces[piece][0], pieces[piece][1] + first, pieces[piece][1] + last

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, size, spans, group, seen = [], 0, [], None, set()
        for batch in batches:
            for home, cell, doc_id, start, part in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if (home, cell) != group:
                    group, seen = (home, cell), set()
                    if size > BATCH_BYTES:
                        spans.extend(search(pieces))
                        pieces, size = [], 0
                if part in seen:  # rows come in order, so an equal part stands earlier
                    spans.append((doc_id, start, start + len(part)))
                elif len(part) >= length:
                    seen.add(part)
                    pieces.append((doc_id, start, part))
                    size += len(part)
            if spans:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*spans)], schema=_SPANS)
                spans = []
        if pieces and (spans := list(search(pieces))):
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*spans)], schema=_SPANS)

    together = parts.repartition(F.col("home"), F.col("cell")).sortWithinPartitions("home", "cell", "doc_id", "start")
    return together.mapInArrow(releasing(run), SPANS)


def search_by_hash(parts: DataFrame, length: int) -> DataFrame:
    """The same spans for crowded anchors, one row for each string, compared across the cluster."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, start, part in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4))):
                strings = [hashlib.blake2b(part[i : i + length], digest_size=16).digest()
                           for i in range(len(part) - length + 1)]
                pairs = np.frombuffer(b"".join(strings), dtype=np.int64).reshape(-1, 2)
                yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(np.full(len(pairs), doc_id)),
                                       pa.array(np.arange(start, start + len(pairs)))], schema=schema)

    strings = stored(parts.mapInArrow(releasing(run), "a long, b long, doc_id long, first long"), "strings")
    earliest = strings.groupBy("a", "b").agg(F.min(F.struct("doc_id", "first")).alias("e"))
    return strings.join(earliest, ["a", "b"]).where(F.struct("doc_id", "first") > F.col("e")).select(
        "doc_id", "first", (F.col("first") + length).alias("last"))


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document with any, the spans of bytes to remove: doc_id and an array of first and last.

    Spans may overlap. Doc_ids must be unique; rows with a null doc_id take no part.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchors = stored(shared_anchors(docs, length), "anchors")
    # A cell is a stretch of the home document, the shorter the more documents share the anchor.
    width = F.greatest(F.lit(5), F.floor(F.log2(F.lit(float(GROUP_BYTES)) / F.col("docs")))).cast("int")
    cell = F.floor(F.col("at") / F.pow(F.lit(2.0), width)) * 64 + width
    homes = anchors.select("anchor", "home", F.when(F.col("docs") <= CROWDED, cell).otherwise(-1).cast("long").alias("cell"))
    marks = (
        occurrences(docs, anchors, length).join(homes, "anchor")
        .groupBy("doc_id").agg(F.collect_list(F.struct("home", "cell", "place")).alias("marks"))
    )
    parts = parts_around(docs, marks, length)
    crowded = anchors.where(F.col("docs") > CROWDED).limit(1).count() > 0
    if crowded:
        parts = stored(parts, "parts")
    spans = search_groups(parts.where(F.col("cell") >= 0), length)
    if crowded:
        spans = spans.union(search_by_hash(parts.where(F.col("cell") < 0), length))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def merge_spans(first: np.ndarray, last: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs that the spans cover together; spans that touch are one run."""
    order = np.argsort(first)
    first, reach = first[order], np.maximum.accumulate(last[order])
    heads = np.flatnonzero(np.concatenate(([True], first[1:] > reach[:-1])))
    return list(zip(first[heads].tolist(), reach[np.append(heads[1:], len(first)) - 1].tolist()))


def cut(docs: DataFrame, spans: DataFrame, make: Callable[[bytes, bytes, list], tuple], fields: pa.Schema) -> DataFrame:
    """Apply ``make`` to every text's bytes, the bytes that stay, and the removed runs.

    Gives all columns of ``docs`` but text, in order, and those of ``fields``.
    """
    rest = [c for c in docs.columns if c != "text"]
    own = {f.name: f for f in docs.schema}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, found in zip(_texts(batch), batch.column("_spans")):
                runs = []
                if found.is_valid and len(found):
                    runs = merge_spans(*(found.values.field(i).to_numpy() for i in range(2)))
                edges = [0, *(e for run in runs for e in run), len(data)]
                stays = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append(make(data, stays, runs))
            made = [pa.array(c, f.type) for c, f in zip(zip(*rows), fields)] if rows else [pa.array([], f.type) for f in fields]
            yield pa.record_batch([*(batch.column(c) for c in rest), *made], names=[*rest, *fields.names])

    out = StructType([own[c] for c in rest] + from_arrow_schema(fields).fields)
    joined = docs.join(spans.select(F.col("doc_id").alias("_id"), F.col("spans").alias("_spans")),
                       F.col("doc_id") == F.col("_id"), "left").drop("_id")
    return joined.mapInArrow(releasing(run), out)


DIGEST = pa.schema([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])


def cut_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once strings of 100 bytes that occurred earlier are removed."""
    rows = with_row_ids(documents(spark, folder).select("doc_id", "text"))
    return with_given_ids(cut(rows, find_repeats(rows), lambda data, stays, runs: (
        len(data), len(data) - len(stays), len(runs), hashlib.sha256(stays).hexdigest()), DIGEST))


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents without repeated strings; a character that loses any byte goes as a whole."""
    text = pa.schema([("text", pa.string())])
    rows = with_row_ids(docs)
    left = with_given_ids(cut(
        rows, find_repeats(rows, length), lambda data, stays, runs: (stays.decode("utf-8", "ignore"),), text))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)
