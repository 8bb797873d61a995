"""Exact similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their sets reaches a threshold. With shingles
in one global order, a set of ``n`` shingles that may miss ``d`` of them in a similar set must
share a shingle among the first ``d + 1`` of both, its prefix. Shingles that many prefixes hold
would bring together too many documents, so for this frequent class the prefix is extended by one
and *pairs* of shingles are indexed, while rare shingles are indexed alone: of ``d + 2`` first
shingles, similar sets share a rare one or two frequent ones.

The global order puts rare shingles first. Their frequency is counted on the shingles with the
smallest hashes, more than a prefix needs, so only these leave the documents. Documents with equal
sets count once. Documents that share an index entry meet in the group of the entry's most
typical document. There their smallest shingles are compared first: two sets of known sizes can
only be similar if they share most of these. Only documents that pass send their texts, and their
whole sets are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.llm.graph import components
from tagnotes.llm.hashing import mix, shingle_sets
from tagnotes.llm.membership import Membership
from tagnotes.llm.tables import documents, has_repeated_ids, stored, with_given_ids, with_row_ids

FREQUENT = 1024  # documents that hold a shingle of the frequent class in their first ones, more than
COUNTED = 1.3  # frequencies are counted on this many times the share of shingles a prefix takes
GROUP_BLOCK = 1024  # documents of one group that are compared in one task, per side


@dataclass(frozen=True)
class Rule:
    """Shingles of ``words`` words; sets link when 100 * shared >= ``percent`` * union."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if not 50 < self.percent <= 100:
            raise ValueError("percent must be above 50 and at most 100")

    def slack(self, size: int) -> int:
        """Shingles of a set of this size that may be missing in a similar set."""
        return size - -(-self.percent * size // 100)

    def overlap(self, size, other):
        """Shingles that two similar sets of these sizes have in common, at least."""
        return -(-self.percent * (size + other) // (100 + self.percent))

    def low(self) -> np.uint64:
        """The bound below which a set's shingles belong to its first ones."""
        return np.uint64(min(1.0, COUNTED * (1 - self.percent / 100)) * (2.0**64 - 4096))


SETS = "doc_id long, n_shingles long, key_a long, key_b long, first array<long>"


def describe(docs: DataFrame, rule: Rule) -> DataFrame:
    """Per document the size of its set, a 128-bit key of the whole set, and its first shingles."""
    limit = rule.low()
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("key_a", pa.int64()),
                        ("key_b", pa.int64()), ("first", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, firsts = [], [], []
            for found in shingle_sets(batch.column(1).to_pylist(), rule.words):
                sizes.append(len(found))
                keys.append((found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)))
                count = max(int(np.searchsorted(found, limit)), rule.slack(len(found)) + 2)
                firsts.append(found[:count].view(np.int64))
            pairs = np.array(keys, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            ends = np.concatenate(([0], np.cumsum([len(f) for f in firsts], dtype=np.int64))).astype(np.int32)
            flat = np.concatenate(firsts) if firsts else np.empty(0, np.int64)
            yield pa.record_batch([
                batch.column(0), pa.array(sizes, pa.int64()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1]),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
            ], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SETS)


def index_entries(sets: DataFrame, rule: Rule) -> DataFrame:
    """Index entries of documents with different sets: columns entry, doc_id and weight.

    ``weight`` grows with the number of documents that a document shares shingles with.
    """
    shingles = sets.select("doc_id", "n_shingles", F.size("first").alias("seen"), F.explode("first").alias("s"))
    counts = shingles.groupBy("s").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") > 1)
    shared = shingles.join(counts, "s").groupBy("doc_id").agg(
        F.first("n_shingles").alias("n"), F.first("seen").alias("seen"),
        F.array_sort(F.collect_list(F.struct("df", "s"))).alias("shared"),
    )
    # Shingles without a second document come first in the order and need no entry.
    slack = F.col("n") - F.ceil(F.col("n") * rule.percent / F.lit(100))
    left = (slack + 2 - (F.col("seen") - F.size("shared"))).cast("int")
    chosen = shared.where(left > 0).select(
        "doc_id", F.slice("shared", 1, left).alias("prefix"),
        F.aggregate("shared", F.lit(0).cast("long"), lambda a, x: a + x["df"]).alias("weight"),
    )
    rare = F.transform(F.filter("prefix", lambda x: x["df"] <= FREQUENT),
                       lambda x: F.struct(x["s"].alias("a"), F.lit(0).cast("long").alias("b")))
    frequent = F.filter("prefix", lambda x: x["df"] > FREQUENT)
    pairs = F.flatten(F.transform(frequent, lambda x, i: F.transform(
        F.slice(frequent, i + 2, F.size(frequent)), lambda y: F.struct(x["s"].alias("a"), y["s"].alias("b")))))
    return chosen.select("doc_id", "weight", F.explode(F.concat(rare, pairs)).alias("entry"))


def meeting_groups(entries: DataFrame) -> DataFrame:
    """Groups in which documents meet: columns hub, i, j, doc_id and weight.

    All documents of an entry join the group of its heaviest document. Large groups are dealt into
    slots, and every two slots meet in a group of their own.
    """
    hubs = (
        entries.groupBy("entry").agg(F.max(F.struct("weight", "doc_id"))["doc_id"].alias("hub"),
                                     F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1).select("entry", "hub")
    )
    members = stored(entries.join(hubs, "entry").select("hub", "doc_id", "weight").distinct(), "members")
    sizes = members.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / F.lit(GROUP_BLOCK)).cast("int").alias("slots"))
    slot = F.pmod(F.xxhash64("doc_id"), F.col("slots")).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("slots") - 1),
                      lambda k: F.struct(F.least(k, slot).alias("i"), F.greatest(k, slot).alias("j")))
    return members.join(sizes, "hub").withColumn("_m", F.explode(met)).select(
        "hub", "_m.i", "_m.j", "doc_id", "weight")


def spanning_links(tokens: np.ndarray, sizes: np.ndarray, similar: Callable) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links between similar sets that connect all that any links between them would connect.

    ``tokens`` holds the sets one after the other, none of them empty. ``similar(at, common)`` says
    which sets are similar to set ``at``, given how many tokens each shares with it. Returns pairs of
    set numbers, and for each set the number of its connected part.

    One set at a time is compared with all others, beginning with the first. Sets that are already
    connected need no comparison with each other, so the next one always comes from outside the
    largest connected part, until all sets not yet compared lie in one part.
    """
    distinct, places = np.unique(tokens, return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    part = np.arange(len(sizes))
    waiting = np.ones(len(sizes), dtype=bool)
    held = np.zeros(len(distinct), dtype=np.int64)
    links, at = [], 0
    while len(sizes):
        waiting[at] = False
        mine = places[starts[at] : starts[at] + sizes[at]]
        held[mine] = 1
        common = np.add.reduceat(held[places], starts)
        held[mine] = 0
        for other in np.flatnonzero(similar(at, common)):
            if part[other] != part[at]:
                links.append((at, other))
                part[part == part[other]] = part[at]
        if not waiting.any():
            break
        outside = np.flatnonzero(waiting & (part != np.bincount(part[waiting]).argmax()))
        if not len(outside):
            break
        at = outside[0]
    return links, part


def likely_groups(groups: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """Split groups into parts whose documents may be similar, judged by their first shingles.

    Adds the column part. Similar sets always stay together; documents without a likely partner go.
    """

    def split(table: pa.Table) -> pa.Table:
        table = table.sort_by([("weight", "descending"), ("doc_id", "ascending")])
        first = table["first"].combine_chunks()
        tokens, seen = first.flatten().to_numpy().view(np.uint64), first.value_lengths().to_numpy()
        size = table["n_shingles"].to_numpy()
        starts = np.cumsum(seen) - seen
        low = np.add.reduceat(tokens < rule.low(), starts, dtype=np.int64)
        # Tokens that no other document of the group has can't be shared; many documents have few others.
        _, places, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        shared = counts[places] > 1
        left = np.add.reduceat(shared, starts, dtype=np.int64)
        rows = np.flatnonzero(left >= np.maximum(1, low - rule.slack(size)))
        stays = np.zeros(len(size), dtype=bool)
        stays[rows] = True
        size, low = size[rows], low[rows]

        def similar(at: int, common: np.ndarray) -> np.ndarray:
            overlap = rule.overlap(size[at], size)
            least = np.maximum(low[at] - size[at], low - size) + overlap
            return (overlap <= np.minimum(size[at], size)) & (common >= np.maximum(1, least))

        _, part = spanning_links(tokens[shared & np.repeat(stays, seen)], left[rows], similar)
        several = np.bincount(part, minlength=1)[part] > 1
        kept = table.select(["hub", "i", "j", "doc_id", "weight"]).take(pa.array(rows[several]))
        return kept.append_column("part", pa.array(part[several], pa.int64()))

    sketched = groups.join(sets.select("doc_id", "n_shingles", "first"), "doc_id")
    return sketched.groupBy("hub", "i", "j").applyInArrow(
        split, "hub long, i int, j int, doc_id long, weight long, part long")


def link_groups(docs: DataFrame, groups: DataFrame, rule: Rule) -> DataFrame:
    """Compare the whole sets of all documents that meet in a part of a group; columns a and b."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("weight", "descending"), ("doc_id", "ascending")])
        sets = list(shingle_sets(table["text"].to_pylist(), rule.words))
        sizes = np.array([len(s) for s in sets])
        links, _ = spanning_links(np.concatenate(sets), sizes, lambda at, common: (
            100 * common >= rule.percent * (sizes[at] + sizes - common)))
        ends = table["doc_id"].to_numpy()[np.array(links, dtype=np.int64).reshape(-1, 2)]
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    # Most documents meet no other; the bit table keeps their texts out of the shuffle.
    known = Membership(groups.select(F.xxhash64("doc_id").alias("h")))

    @F.pandas_udf("boolean")
    def may_meet(hashed: pd.Series) -> pd.Series:
        return pd.Series(known.may_hold(hashed.to_numpy()))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(may_meet(F.xxhash64("doc_id")))
    return groups.join(texts, "doc_id").groupBy("hub", "i", "j", "part").applyInArrow(compare, "a long, b long")


def link(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Columns doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Null and empty texts have no shingles and link with nothing. Rows that share a doc_id are documents
    of their own, and link only by their texts. Rows with a null doc_id have a null component and
    link with nothing.
    """
    if not has_repeated_ids(docs):
        return link_rows(docs, rule)
    rows = with_row_ids(docs.select("doc_id", "text"))
    given = rows.select(F.col("doc_id").alias("_row"), F.col("_given_id").cast("long").alias("_given_id"))
    # Rows without an id have no row number either, and none to look up.
    members = link_rows(rows, rule)
    members = members.join(given, F.col("doc_id") == F.col("_row"), "left").select(
        F.col("_given_id").alias("doc_id"), "n_shingles", "component_id")
    return members.join(given, F.col("component_id") == F.col("_row"), "left").select(
        "doc_id", "n_shingles", F.col("_given_id").alias("component_id"))


def link_rows(docs: DataFrame, rule: Rule) -> DataFrame:
    """As ``link``, for documents whose doc_ids are unique."""
    described = stored(describe(docs, rule), "sets")
    key = ["n_shingles", "key_a", "key_b"]
    # Documents with equal sets are one class, which its smallest doc_id stands for.
    classes = (
        described.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy(*key).agg(F.min(F.struct("doc_id", "first")).alias("_d")).select(*key, "_d.*")
    )
    groups = meeting_groups(stored(index_entries(classes, rule), "entries"))
    likely = stored(likely_groups(groups, described, rule), "likely")
    found = components(link_groups(docs, likely, rule))
    leaders = described.where((F.col("n_shingles") > 0)).groupBy(*key).agg(F.min("doc_id").alias("_leader"))
    leaders = leaders.join(found, F.col("_leader") == F.col("id"), "left").select(
        *key, F.coalesce("component", "_leader").alias("_component"))
    own = F.col("doc_id").isNotNull()
    return described.select("doc_id", *key).join(leaders, key, "left").select(
        "doc_id", "n_shingles", F.when(own, F.coalesce("_component", "doc_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """Keep one document of each component, the one with the smallest doc_id, and all others as they are.

    Rows that share a doc_id are documents of their own, so one of several equal rows stays.
    """
    rows = with_row_ids(docs)
    copies = link_rows(rows, rule).where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return with_given_ids(rows.join(copies, "doc_id", "left_anti")).select(*docs.columns)


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share at least nine tenths of their three-word shingles, as components."""
    return link(documents(spark, folder).select("doc_id", "text"), Rule(words=3, percent=90))
