"""Packing tokenised documents into training sequences of a fixed length.

Every document is cut into full sequences and one remainder. The lengths of all pieces form a
histogram with at most ``capacity`` bars, which is small whatever the size of the corpus. The plan
is made on that histogram alone: lengths are placed longest first, each into the emptiest kind of
sequence that still has room (shortest pack first), and a kind of sequence is kept as a pattern
with a count. Pieces then find their place by their rank among the pieces of the same length.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagnotes.llm.tables import documents, stored

CAPACITY = 2048
END_ID = 1  # closes every document
VOCABULARY = "word_bpe_49k.json"
KNOWN_WORDS = 1 << 19  # words whose ids a task remembers


# A word of Latin letters with any marks behind it, except marks that open a contraction or a
# control token. It splits into just those two parts, and neither changes when normalised.
_PLAIN = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-&(-/:;=-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell the letters of ``_PLAIN``: a sign for each UTF-8 byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    sign = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return {c: "".join(sign[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}


class _Memo(dict):
    """Remembers the results of ``compute``, and starts afresh after ``KNOWN_WORDS`` of them."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self._compute = compute

    def __missing__(self, key: str) -> bytes:
        if len(self) > KNOWN_WORDS:
            self.clear()
        found = self[key] = self._compute(key)
        return found


class WordTokenizer:
    """Ids of whole texts as little-endian 32-bit bytes.

    The vocabulary never joins characters across white space, so a text's ids are those of its
    words in order, and a task remembers the ids of words it has met. New plain words go straight
    to the merge model; all others take the tokenizer's full way.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._parts = _Memo(self._part)
        self._words = _Memo(self._word)

    def _part(self, part: str) -> bytes:
        if not part:
            return b""
        spelled = part if part.isascii() else part.translate(self._letters)
        return array("I", [t.id for t in self._merge(spelled)]).tobytes()

    def _word(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if plain:
            return self._parts[plain[1].lower()] + self._parts[plain[2]]
        return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))


@functools.cache
def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that later tasks profit from words already met."""
    return WordTokenizer(path)


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY,
                  end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts and cut them into pieces of at most ``capacity`` ids.

    A null or empty text is a document of the closing id alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = pa.schema([(f.split()[0], pa.int64()) for f in PIECES.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(vocabulary).encode
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = zip(*rows) if rows else [[] for _ in schema]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


@dataclass
class Pattern:
    """A kind of sequence: the lengths in it, and how many sequences are filled this way."""

    lengths: tuple[int, ...]
    count: int


def plan_patterns(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """Shortest pack first over a histogram of lengths.

    ``open_packs[u]`` holds the patterns with ``u`` places taken. Each step places all pieces of a
    length that one pattern can take, or fills new sequences with copies of that length.
    """
    open_packs: dict[int, list[Pattern]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            used = min((u for u in open_packs if u + length <= capacity), default=None)
            if used is None:
                copies = min(capacity // length, left)
                placed = Pattern((length,) * copies, left // copies)
                left -= copies * placed.count
            else:
                pack = open_packs[used].pop()
                if not open_packs[used]:
                    del open_packs[used]
                copies = min((capacity - used) // length, max(1, left // pack.count))
                placed = Pattern(pack.lengths + (length,) * copies, min(pack.count, left // copies))
                if placed.count < pack.count:
                    open_packs.setdefault(used, []).append(Pattern(pack.lengths, pack.count - placed.count))
                left -= copies * placed.count
            open_packs.setdefault(sum(placed.lengths), []).append(placed)
    return [p for used in sorted(open_packs, reverse=True) for p in open_packs[used]]


def _places(patterns: list[Pattern]) -> dict[int, np.ndarray]:
    """Per length, rows of (first rank, first sequence, offset) in rank order."""
    places: dict[int, list[tuple[int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for pattern in patterns:
        offset = 0
        for length in pattern.lengths:
            rank = ranks.get(length, 0)
            places.setdefault(length, []).append((rank, sequence, offset))
            ranks[length] = rank + pattern.count
            offset += length
        sequence += pattern.count
    return {k: np.array(v, dtype=np.int64) for k, v in places.items()}


def rank_in_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 without gathering a length in one task.

    Pieces are dealt into slots by a hash; each slot numbers its own and starts after the slots
    before it.
    """
    slots = max(1, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = pieces.withColumn("_slot", F.pmod(F.xxhash64("doc_id", "start"), F.lit(slots)).cast("int"))
    before = Window.partitionBy("length").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        dealt.groupBy("length", "_slot").agg(F.count(F.lit(1)).alias("_n"))
        .select("length", "_slot", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    )
    inside = Window.partitionBy("length", "_slot").orderBy("doc_id", "start", "ids_crc32")
    return (
        dealt.withColumn("_at", F.row_number().over(inside))
        .join(firsts, ["length", "_slot"])
        .withColumn("rank", F.col("_first") + F.col("_at") - 1)
        .drop("_slot", "_first", "_at")
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add to every piece the sequence it goes to and its offset there.

    ``pieces`` has at least doc_id, start, length (1 to ``capacity``) and ids_crc32. Sequences are
    numbered from 0 and filled from their start without gaps. An empty table stays empty.
    """
    pieces = stored(pieces, "pieces")
    bars = pieces.groupBy("length").count().collect()  # at most `capacity` rows
    places = _places(plan_patterns({r["length"]: r["count"] for r in bars}, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), dtype=np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for value in np.unique(lengths):
            rows = np.flatnonzero(lengths == value)
            table = places[int(value)]
            found = table[np.searchsorted(table[:, 0], ranks[rows], side="right") - 1]
            out[rows, 0] = found[:, 1] + ranks[rows] - found[:, 0]
            out[rows, 1] = found[:, 2]
        return pd.DataFrame({"sequence_id": out[:, 0], "offset": out[:, 1]})

    return rank_in_length(pieces).withColumn("_p", place("length", "rank")).select(
        *pieces.columns, "_p.sequence_id", "_p.offset"
    )


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return pack(cut_documents(documents(spark, folder), default_vocabulary()))
