"""Nearest neighbours by inner product with a forest of hash prefixes.

Each tree gives every vector a string of bits, one for the side of each of its random planes, and
keeps the strings in a sorted array. A query descends in all trees at once to the longest prefix
it shares with enough vectors: it starts at full length and goes up one bit at a time, in every
tree together, until the vectors found under its prefixes reach the wanted share. These are then
scored exactly. Planes only see directions, while a long vector can have a great inner product at a
wide angle, so vectors well above the median length are always scored. Vectors and queries are dealt
into blocks of bounded size, every block of queries meets every block of vectors, and each block
builds its own forest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagnotes.sources.tables import read_table

NEIGHBOURS = 20
TREES = 48
DEPTH = 16
REACH = 0.4  # share of a block's vectors that a query scores at least
LEAST = 20  # ... and at least this many vectors for each neighbour wanted
LONG = 1.25  # times the median length, above which every query scores a vector
VECTOR_BLOCK = 8192
QUERY_BLOCK = 4096
_SLACK = 1e-9


class PrefixForest:
    """Sorted hash strings of one block of vectors, one array for each tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 5):
        self.depth = depth
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * depth))
        codes = self._codes(vectors)
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=0)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors @ self.planes > 0).reshape(len(vectors), -1, self.depth)
        return bits @ (1 << np.arange(self.depth - 1, -1, -1))

    def candidates(self, queries: np.ndarray, reach: int) -> np.ndarray:
        """A row per query that marks at least ``reach`` vectors (all, if there are fewer)."""
        codes = self._codes(queries)
        found = np.zeros((len(queries), len(self.codes)), dtype=bool)
        climbing = np.arange(len(queries))
        for free in range(self.depth + 1):  # bits at the end that may differ
            for tree in range(codes.shape[1]):
                start = codes[climbing, tree] >> free << free
                low = np.searchsorted(self.codes[:, tree], start, side="left")
                high = np.searchsorted(self.codes[:, tree], start + (1 << free), side="left")
                order = self.order[:, tree]
                for row, a, b in zip(climbing[high > low], low[high > low], high[high > low]):
                    found[row, order[a:b]] = True
            climbing = climbing[found[climbing].sum(axis=1) < reach]
            if not len(climbing):
                break
        return found


def nearest(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
            k: int = NEIGHBOURS, reach: float = REACH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and scores of each query's ``k`` best candidates, itself left out."""
    forest = PrefixForest(vectors)
    lengths = np.linalg.norm(vectors, axis=1)
    long = lengths > LONG * np.median(lengths)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for at in range(0, len(queries), 512):
        part, part_ids = queries[at : at + 512], query_ids[at : at + 512]
        found = forest.candidates(part, min(len(ids), max(LEAST * k, int(reach * len(ids)))))
        found |= long
        found &= part_ids[:, None] != ids[None, :]
        rough = np.where(found, part @ vectors.T, -np.inf)
        for query, query_id, scores in zip(part, part_ids, rough):
            count = min(k, int((scores > -np.inf).sum()))
            if count:
                least = np.partition(scores, -count)[-count]
                close = np.flatnonzero(scores >= least - _SLACK)
                # Summed in one fixed order, so that equal vectors get equal scores.
                exact = (vectors[close] * query).sum(axis=1)
                best = np.lexsort((ids[close], -exact))[:count]
                out.append((np.full(count, query_id), ids[close][best], exact[best]))
    if not out:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    return tuple(np.concatenate(c) for c in zip(*out))


FOUND = "query_id long, vec_id long, score double"


def search(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, reach: float = REACH) -> DataFrame:
    """Each query's ``k`` nearest vectors by inner product: query_id, rank, vec_id and score.

    Both tables have vec_id and embedding. Vectors that are null, zero, or hold null or non-finite
    numbers take no part; vectors of different lengths are never compared. A query does not find
    itself. Equal scores are ranked by the smaller vec_id. Rows that share a vec_id are one entry, which is
    as near as the nearest of its vectors.
    """

    def usable(df: DataFrame) -> DataFrame:
        fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (
            df.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v"))
            .where(F.col("id").isNotNull() & F.col("v").isNotNull() & fine & F.exists("v", lambda x: x != 0))
        )

    rows, asked = usable(vectors), usable(queries)
    per_id = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    size = per_id.agg(F.sum("n").alias("rows"), F.max("n").alias("most")).first()
    repeats = size["most"] or 1
    shared = repeats > 1 or asked.groupBy("id").count().where(F.col("count") > 1).limit(1).count() > 0
    if shared:  # equal rows count once, and k entries can take up to k * repeats vectors
        rows, asked = rows.distinct(), asked.distinct()
        repeats = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 1
    row_blocks = max(1, -(-(size["rows"] or 0) // VECTOR_BLOCK))
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))

    def deal(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int, asks: bool) -> DataFrame:
        return df.select(
            F.size("v").alias("width"), F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other),
            F.lit(asks).alias("asks"), "id", "v")

    dealt = deal(rows, "r", row_blocks, "q", query_blocks, False).unionByName(
        deal(asked, "q", query_blocks, "r", row_blocks, True))

    def meet(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        flat = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        matrix = np.ascontiguousarray(flat.reshape(len(ids), -1))
        asks = table["asks"].to_numpy().astype(bool)
        if asks.all() or not asks.any():
            found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        else:
            found = nearest(matrix[~asks], ids[~asks], matrix[asks], ids[asks], k * repeats, reach)
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], pa.float64())})

    best = dealt.groupBy("width", "r", "q").applyInArrow(meet, FOUND)
    if shared:
        best = best.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return search(vectors, vectors.where(F.col("vec_id") % 20 == 0))
