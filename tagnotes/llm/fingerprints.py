"""SimHash fingerprints of documents and the search for near ones.

Every pair of neighbouring words is a term. The bits of a term's hash vote for or against the
bits of the fingerprint, with the weight of the term, so texts that share most terms get
fingerprints that differ in few bits. Near fingerprints are found in block tables: with the bits
cut into ``radius + 2`` blocks, two fingerprints within the radius agree in at least two whole
blocks. A table for each block brings together those that agree in it, and there each further
block picks the pairs to compare, so every near pair is met.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.llm.hashing import chunks, mix, shingle_hashes, word_hashes
from tagnotes.llm.tables import documents, stored

BITS = 128
RADIUS = 6  # two blocks of a fingerprint that agree then have 32 bits, so few unrelated pairs are compared
GROUP_BLOCK = 1 << 15  # fingerprints of one group that are compared in one task, per side
TERM_WORDS = 2
_SECOND = np.uint64(0xD6E8FEB86659FD93)


def simhash(words: np.ndarray) -> bytes:
    """Fingerprint of a sequence of word hashes; all zeros without words."""
    if not len(words):
        return bytes(BITS // 8)
    terms, counts = np.unique(shingle_hashes(words, TERM_WORDS), return_counts=True)
    hashed = np.stack([terms, mix(terms ^ _SECOND)], axis=1).view(np.uint8)
    votes = (1 + np.log(counts, dtype=np.float32)) @ (np.unpackbits(hashed, axis=1).astype(np.float32) - 0.5)
    return np.packbits(votes > 0).tobytes()


def fingerprints(texts: list[str | None]) -> list[bytes]:
    """Fingerprints of whole texts; null counts as empty."""
    found = []
    for _, run in chunks(texts):
        words, bounds = word_hashes(run)
        found += [simhash(words[a:b]) for a, b in itertools.pairwise(bounds)]
    return found


def likeness(a: bytes, b: bytes) -> float:
    """Estimated cosine of the two texts' term weights: 1 for equal fingerprints, 0 for unrelated."""
    apart = (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()
    return max(0.0, math.cos(math.pi * apart / BITS))


def block_values(bits: np.ndarray, blocks: int) -> np.ndarray:
    """The number that each of ``blocks`` runs of bits holds, for fingerprints of 16 bytes a row."""
    single = np.unpackbits(bits, axis=1)
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    return np.stack([single[:, a:b] @ (1 << np.arange(b - a)) for a, b in itertools.pairwise(edges)], axis=1)


def count_pairs(bits: np.ndarray, counts: np.ndarray, group: np.ndarray, slot: np.ndarray, mixed: np.ndarray,
                table: int, radius: int) -> np.ndarray:
    """For each fingerprint, the summed ``counts`` of the others of its group within the radius.

    Fingerprints of a group agree in block ``table``. A pair counts only where that is the first block
    in which it agrees. In groups marked ``mixed``, only pairs from different slots count.
    """
    near = np.zeros(len(bits), dtype=np.int64)
    values = block_values(bits, radius + 2)
    for second in range(table + 1, radius + 2):
        key = group << 32 | values[:, second]
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        left = np.searchsorted(ordered, ordered, side="right") - np.arange(len(order)) - 1
        (high, low), own, held = bits[order].view(np.uint64).T.copy(), values[order], counts[order]
        slots, across, found = slot[order], mixed[order], np.zeros(len(order), dtype=np.int64)
        step, at = 1, np.flatnonzero(left > 0)
        while len(at):  # every fingerprint with the one ``step`` places on, while both blocks agree
            if 4 * len(at) > len(order):  # whole arrays are faster than picking most of their rows
                apart = np.bitwise_count(high[:-step] ^ high[step:]) + np.bitwise_count(low[:-step] ^ low[step:])
                a = np.flatnonzero((apart <= radius) & (left[:-step] >= step))
            else:
                at = at[left[at] >= step]
                a = at[np.bitwise_count(high[at] ^ high[at + step]) + np.bitwise_count(low[at] ^ low[at + step]) <= radius]
            a = a[~across[a] | (slots[a] != slots[a + step])]
            a = a[(own[a, :second] == own[a + step, :second]).sum(axis=1) == 1]
            found[a] += held[a + step]
            found[a + step] += held[a]
            step += 1
            at = at[left[at] >= step]
        near[order] += found
    return near


def count_near(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Per fingerprint, the number of rows whose fingerprint is within the radius, its own included.

    ``prints`` has a column ``fingerprint`` of hexadecimal text.
    """
    parts = max(1, int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    sizes = stored(prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")), "sizes")
    packed = sizes.select(F.unhex("fingerprint").alias("bits"), "n")

    def matrix(column) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, BITS // 8)

    def groups(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
        values = block_values(matrix(batch.column("bits")), radius + 2)
        for table in range(radius + 1):  # the last block is never the first of two
            order = np.argsort(values[:, table], kind="stable")
            found, heads = np.unique(values[order, table], return_index=True)
            yield from ((table, int(v), rows) for v, rows in zip(found, np.split(order, heads[1:])))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = zip(*((t, v, len(rows)) for t, v, rows in groups(batch)))
                yield pa.record_batch([pa.array(c, pa.int64()) for c in found], names=["t", "v", "size"])

    # Large groups are dealt into slots, and every two slots meet in a group of their own.
    large = packed.mapInArrow(measure, "t long, v long, size long").groupBy("t", "v").agg(F.sum("size").alias("size"))
    slots = {(r["t"], r["v"]): -(-r["size"] // GROUP_BLOCK) for r in large.where(F.col("size") > GROUP_BLOCK).collect()}
    laid = pa.schema([*((c, pa.int64()) for c in ("t", "v", "i", "j", "slot")), ("bits", pa.binary()), ("n", pa.binary())])

    def lay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            bits, n, out = matrix(batch.column("bits")), batch.column("n").to_numpy(), []
            words = bits.view(np.uint64)
            hashed = mix(words[:, 0] ^ mix(words[:, 1]))
            for t, v, rows in groups(batch):
                count = slots.get((t, v), 1)
                dealt = hashed[rows] % np.uint64(count)
                for slot in range(count):
                    own = rows[dealt == slot]
                    if len(own):
                        data = bits[own].tobytes(), n[own].tobytes()
                        out += [(t, v, min(k, slot), max(k, slot), slot, *data) for k in range(count)]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), laid)], schema=laid)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).sort_by("t")
        table = rows["t"].to_numpy()
        for t in np.unique(table):
            part = rows.slice(int(np.searchsorted(table, t)), int((table == t).sum()))
            bits, n = matrix(part["bits"]), np.frombuffer(b"".join(part["n"].to_pylist()), dtype=np.int64)
            v, i, j, slot = (part[c].to_numpy() for c in ("v", "i", "j", "slot"))
            _, group = np.unique(np.stack([v, i, j], axis=1), axis=0, return_inverse=True)
            each = [len(b) // (BITS // 8) for b in part["bits"].to_pylist()]
            found = count_pairs(bits, n, *(np.repeat(c, each) for c in (group, slot, i != j)), int(t), radius)
            hit = np.flatnonzero(found)
            yield pa.record_batch([pa.array([b.tobytes() for b in bits[hit]], pa.binary()), pa.array(found[hit])],
                                  names=["bits", "n"])

    met = packed.mapInArrow(lay, "t long, v long, i long, j long, slot long, bits binary, n binary")
    others = met.repartition(parts, "t", "v", "i", "j").mapInArrow(compare, "bits binary, n long")
    return (
        others.select(F.lower(F.hex("bits")).alias("fingerprint"), "n").union(sizes)
        .groupBy("fingerprint").agg(F.sum("n").alias("n_near"))
    )


def with_next(docs: DataFrame, run, schema: str) -> DataFrame:
    """Apply ``run`` to an iterator of (doc_id, text, next document's text) in ascending doc_id.

    After the last document comes the first. Documents are dealt into ranges of ids, and the first
    document of each range is also sent to the range before it, so texts move once and no task
    sees more than its range. ``run`` yields record batches of ``schema``. A null doc_id sorts
    first; equal ids are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shares = [i / parts for i in range(1, parts)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares or [0.5], 100 * parts)).first()[0] or []
    edges = np.unique(np.array(cuts if shares else [], dtype=np.int64))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        found = np.zeros(len(ids), dtype=np.int32)
        found[known] = np.searchsorted(edges, ids[known].astype("int64"), side="right")
        return pd.Series(found)

    # One row per range: the smallest id in it.
    heads = {r["part"]: r["head"] for r in docs.select(range_of("doc_id").alias("part"), "doc_id")
             .groupBy("part").agg(F.min(F.struct("doc_id")).alias("head")).collect()}
    order = sorted(heads)
    before = {part: order[i - 1] for i, part in enumerate(order)}
    guests = F.create_map(*[F.lit(x) for part in order for x in (part, before[part])]) if order else None
    firsts = F.create_map(*itertools.chain.from_iterable(
        (F.lit(part), F.lit(heads[part]["doc_id"]).cast("long")) for part in order)) if order else None
    dealt = docs.withColumn("part", range_of("doc_id"))
    if order:
        own = F.struct(F.col("part").alias("to"), F.lit(0).alias("guest"))
        sent = F.struct(F.element_at(guests, F.col("part")).alias("to"), F.lit(1).alias("guest"))
        is_head = F.col("doc_id").eqNullSafe(F.element_at(firsts, F.col("part")))
        dealt = dealt.withColumn("_t", F.explode(F.when(is_head, F.array(own, sent)).otherwise(F.array(own))))
    else:
        dealt = dealt.withColumn("_t", F.struct(F.col("part").alias("to"), F.lit(0).alias("guest")))
    ranged = (
        dealt.select("_t.to", "_t.guest", "doc_id", "text")
        .repartitionById(parts, F.col("to"))
        .sortWithinPartitions("to", "guest", "doc_id", F.xxhash64("text"))
    )

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs():
            held = None
            for batch in batches:
                columns = (batch.column("guest").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("text"))
                for guest, doc_id, text in zip(*columns):
                    text = text.as_py() or ""
                    if held is not None:
                        yield (*held, text)
                    held = None if guest else (doc_id, text)

        yield from run(pairs())

    return ranged.mapInArrow(follow, schema)


EDITED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")
EDIT_ROWS = 256


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the same text with its second half taken from the next document.

    The last ``n_chars // 2`` characters give way to the first as many of the next document. Gives
    both fingerprints, the SHA-256 of the edited text, and how alike the text is to the edited one
    and to the next document by their fingerprints.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((n, pa.string()) for n in
                        ("edited_sha256", "fingerprint", "edited_fingerprint")),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def run(pairs) -> Iterator[pa.RecordBatch]:
        while rows := list(itertools.islice(pairs, EDIT_ROWS)):
            texts, edited = [], []
            for _, text, after in rows:
                half = len(text) // 2
                texts.append(text)
                edited.append(text[: len(text) - half] + after[:half])
            prints = fingerprints([*texts, rows[-1][2], *edited])
            own, changed = prints[: len(rows) + 1], prints[len(rows) + 1 :]
            yield pa.record_batch([
                pa.array([r[0] for r in rows], pa.int64()),
                pa.array([len(t) for t in texts], pa.int64()),
                pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]),
                pa.array([p.hex() for p in own[:-1]]),
                pa.array([p.hex() for p in changed]),
                pa.array([likeness(a, b) for a, b in zip(own, changed)], pa.float64()),
                pa.array([likeness(a, b) for a, b in itertools.pairwise(own)], pa.float64()),
            ], schema=schema)

    return with_next(docs, run, EDITED)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, how an edit moves them, and how many documents lie near."""
    prints = stored(compare_edits(documents(spark, folder)), "fingerprints")
    return prints.join(count_near(prints.select("fingerprint")), "fingerprint").select(*prints.columns, "n_near")
