"""Alignment of two tokenizers on the same texts, and how often their tokens meet.

Both tokenizers cut the same bytes, so a text gives two ascending lists of token ends. Galloping
intersection finds the ends they share: each value of the shorter list is looked up in the longer
one, in steps that double from where its predecessors were found, then by halving the last step.
Shared ends cut the tokens into groups. The ranks found on the way tell which tokens of the longer
list each token of the shorter one overlaps.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.llm.sentence_pieces import SPACE, PieceEncoder
from tagnotes.llm.tables import documents, stored

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
RUN_BYTES = 1 << 19  # bytes of the texts that are aligned together, about
KNOWN_WORDS = 1 << 18  # words whose tokens a task remembers
WORD_LENGTH = 64  # letters of the longest word that is remembered
LEAD = 16  # every so many values, one is looked up first and leads the others
HELD_PAIRS = 1 << 22  # distinct pairs that a task adds up before it sends them on, about
COMMON_PAIRS = 1 << 20  # the most frequent pairs, whose counts every task knows, at most

# Neither tokenizer joins a character that is no white space with a space behind it.
_WORD = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*|\s+")


def gallop(longer: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each wanted value, how many values of ``longer`` are smaller.

    Both lists ascend, and the last of ``longer`` is at least as large as any wanted value.
    """
    if len(wanted) > LEAD:
        low = np.repeat(gallop(longer, wanted[::LEAD]), LEAD)[: len(wanted)]
    else:
        low = np.zeros(len(wanted), np.int64)
    high = low.copy()
    still, step, last = np.arange(len(wanted)), 1, len(longer) - 1
    while len(still):  # double the step until it reaches the value
        at = np.minimum(low[still] + step - 1, last)
        below = longer[at] < wanted[still]
        high[still[~below]] = at[~below]
        still = still[below]
        low[still] = at[below] + 1
        step *= 2
    still = np.flatnonzero(low < high)
    while len(still):  # halve what lies between
        middle = (low[still] + high[still]) >> 1
        below = longer[middle] < wanted[still]
        low[still[below]] = middle[below] + 1
        high[still[~below]] = middle[~below]
        still = still[low[still] < high[still]]
    return low


@dataclass(frozen=True)
class Overlaps:
    """Token pairs that share bytes, in order, and which token ends both lists have."""

    first: np.ndarray  # place of the pair's token in the first list
    second: np.ndarray
    first_shared: np.ndarray  # per token of the first list: whether the second has its end too
    second_shared: np.ndarray


def overlaps(first: np.ndarray, second: np.ndarray) -> Overlaps:
    """All pairs of tokens that overlap, from the ends of two ways to cut the same bytes."""
    if len(first) > len(second):
        found = overlaps(second, first)
        return Overlaps(found.second, found.first, found.second_shared, found.first_shared)
    if not len(first):
        return Overlaps(*(np.empty(0, np.int64),) * 2, *(np.empty(0, bool),) * 2)
    rank = gallop(second, first)
    shared = second[rank] == first
    in_second = np.zeros(len(second), bool)
    in_second[rank[shared]] = True
    # A token overlaps the others from the one after its predecessor's rank to its own rank.
    start = np.concatenate(([0], rank[:-1] + shared[:-1]))
    counts = rank - start + 1
    places = np.repeat(np.arange(len(first)), counts)
    others = np.arange(len(places)) + np.repeat(start - (np.cumsum(counts) - counts), counts)
    return Overlaps(places, others, shared, in_second)


# How byte-level vocabularies cut texts before they merge bytes.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """A byte-level vocabulary file as an encoding, and the bytes of every id.

    Its merges are numbered in the order in which they apply, so ids serve as ranks. Strings of
    control tokens are ordinary text to the encoding.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    numbers = [model["vocab"][m] for m in merged]
    if numbers != sorted(numbers):
        raise ValueError(f"the merges of {path} are not numbered in their order")
    ranks = {bytes(byte[c] for c in entry): model["vocab"][entry] for entry in [*byte, *merged]}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tiktoken.Encoding(path, pat_str=_BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={}), tokens


Widths = tuple[np.ndarray, np.ndarray]  # bytes of every id, for either side


def packed(widths: Widths) -> str:
    """The type that ids are kept in: 16 bits where both vocabularies fit in, else 32."""
    return "<u2" if max(map(len, widths)) <= 1 << 16 else "<u4"


class TokenizerPair:
    """Tokenises texts with a byte-level vocabulary (first) and a SentencePiece model (second).

    Texts go word by word; words met before are remembered.
    """

    def __init__(self, byte_path: str, piece_path: str):
        self._first, first = byte_level(byte_path)
        pieces = PieceEncoder(piece_path)
        if not pieces.by_word:
            raise ValueError(f"{piece_path} joins words, so its texts can't be cut word by word")
        self._second = model = pieces.model
        second = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode()
                  for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
        self.tokens = first, second
        self.widths = tuple(np.array([len(t) for t in side]) for side in self.tokens)
        self._packed = np.dtype(packed(self.widths)).char
        self._known: dict[str, tuple[bytes, bytes] | None] = {}
        self._last_space = model.encode("a ")[len(model.encode("a")) :]

    def _learn(self, words: list[str]) -> None:
        """Remember the packed ids of words that begin with a space.

        A word whose bytes one side does not give back has none.
        """
        seconds = self._second.encode([w[1:] for w in words], num_threads=1)
        for word, second in zip(words, seconds):
            first = self._first.encode_ordinary(word)
            if len(word) == 1:
                second = self._last_space
            data = word.encode()
            same = all(b"".join([tokens[i] for i in ids]) == data for tokens, ids in zip(self.tokens, (first, second)))
            self._known[word] = (array(self._packed, first).tobytes(), array(self._packed, second).tobytes()) if same else None

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes]]:
        """Packed ids of each text with a space before it; none where a side does not give its bytes."""
        words = [_WORD.findall(" " + text) if text else [] for text in texts]
        known = self._known
        new = list({w for own in words for w in own if w not in known})
        self._learn(new)
        for own in words:
            found = [known[w] for w in own]
            yield (b"", b"") if None in found else (b"".join([k[0] for k in found]), b"".join([k[1] for k in found]))
        for word in new:
            if len(word) > WORD_LENGTH:
                del known[word]
        if len(known) > KNOWN_WORDS:
            known.clear()


@functools.cache
def tokenizers(byte_path: str, piece_path: str) -> TokenizerPair:
    """One pair per Python worker, so that later tasks profit from words already met."""
    return TokenizerPair(byte_path, piece_path)


@dataclass(frozen=True)
class Aligned:
    """Several texts aligned together. Bounds have each text's first place, and the end of the last."""

    first: np.ndarray  # ids
    second: np.ndarray
    first_bounds: np.ndarray
    second_bounds: np.ndarray
    found: Overlaps

    def pairs(self) -> np.ndarray:
        """One number for the two ids of every overlap."""
        return (self.first[self.found.first] << 32) | self.second[self.found.second]

    def pair_bounds(self) -> np.ndarray:
        return np.searchsorted(self.found.first, self.first_bounds)

    def groups(self) -> np.ndarray:
        """Groups that end before each text, and before the end."""
        return np.concatenate(([0], np.cumsum(self.found.first_shared)))[self.first_bounds]


def align(widths: Widths, tokens: pa.RecordBatch) -> Aligned:
    """Find the overlaps of several texts at once, from their packed ids."""
    ids, bounds, ends, kind = [], [], [], np.dtype(packed(widths))
    for side, name in enumerate(("first", "second")):
        column = tokens.column(name).to_pylist()
        ids.append(np.frombuffer(b"".join(column), kind).astype(np.int64))
        bounds.append(np.concatenate(([0], np.cumsum([len(p) // kind.itemsize for p in column], dtype=np.int64))))
        ends.append(np.cumsum(widths[side][ids[side]]))
    return Aligned(*ids, *bounds, overlaps(*ends))


def _runs(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose values in ``column`` have about ``limit`` bytes together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    before = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = [*np.flatnonzero(np.diff(before, prepend=-1)), len(sizes)]
    for a, b in zip(starts[:-1], starts[1:]):
        yield batch.slice(a, b - a)


def tokenize(docs: DataFrame, byte_path: str, piece_path: str) -> tuple[DataFrame, Widths]:
    """Write the ids of whole texts to a table: doc_id, first and second, packed as ``packed`` says."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizers(byte_path, piece_path)
        for batch in batches:
            for part in _runs(batch, "text", RUN_BYTES):
                first, second = zip(*own.encode(part.column("text").to_pylist()))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "first": pa.array(first, pa.binary()),
                                       "second": pa.array(second, pa.binary())})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, first binary, second binary")
    return stored(rows, "tokens"), tokenizers(byte_path, piece_path).widths


def count_pairs(tokens: DataFrame, widths: Widths) -> DataFrame:
    """How many overlaps in the whole corpus have the same two ids: pair and n.

    ``pair`` holds the first id in its upper 32 bits and the second id in its lower ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers.cache_clear()  # a worker may still hold the words of the step before
        pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def add_up() -> tuple[np.ndarray, np.ndarray]:
            keys, n = map(np.concatenate, zip((pairs, counts), *waiting))
            waiting.clear()
            order = np.argsort(keys, kind="stable")
            keys, n = keys[order], n[order]
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else keys
            return keys[starts], np.add.reduceat(n, starts) if len(keys) else n

        for batch in batches:
            for part in _runs(batch, "first", RUN_BYTES):
                waiting.append(np.unique(align(widths, part).pairs(), return_counts=True))
                if sum(len(w[0]) for w in waiting) > max(HELD_PAIRS // 4, len(pairs)):
                    pairs, counts = add_up()
                if len(pairs) > HELD_PAIRS:
                    yield pa.record_batch({"pair": pairs, "n": counts})
                    pairs, counts = pairs[:0], counts[:0]
        pairs, counts = add_up()
        yield pa.record_batch({"pair": pairs, "n": counts})

    return tokens.select("first", "second").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def rate_pairs(counts: DataFrame) -> DataFrame:
    """Mark the pairs whose count is the highest that their second id has; ties are all marked."""
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = counts.groupBy(second.alias("_second")).agg(F.max("n").alias("_most"))
    return counts.join(highest, second == F.col("_second")).select("pair", "n", (F.col("n") == F.col("_most")).alias("best"))


def _common(rated: DataFrame, limit: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The least count with which at most ``limit`` pairs are common, and those pairs in order."""
    level = F.floor(F.log2("n")).cast("int")
    sizes = {r["level"]: r["count"] for r in rated.groupBy(level.alias("level")).count().collect()}  # at most 63 rows
    least, held = 63, 0
    for value in sorted(sizes, reverse=True):
        held += sizes[value]
        if held > limit:
            break
        least = value
    table = rated.where(level >= least).toArrow().sort_by("pair")
    return least, *(table[name].to_numpy() for name in ("pair", "n", "best"))


class _Writer:
    """Spells groups of ids: commas inside a side, a bar between the sides, semicolons between groups."""

    def __init__(self, size: int):
        self._size = size
        self._spelled = [f"{i}{mark}" for mark in ",|;" for i in range(size)]

    def texts(self, done: Aligned) -> Iterator[str]:
        found = done.found
        groups = [np.cumsum(s) - s for s in (found.first_shared, found.second_shared)]
        # Before a token stand its own side's earlier tokens and the other side's earlier groups,
        # to which the first side's tokens of its own group are added for the second side.
        first_ends = np.flatnonzero(found.first_shared) + 1
        second_ends = np.concatenate(([0], np.flatnonzero(found.second_shared) + 1))
        order = np.empty(len(done.first) + len(done.second), np.int64)
        order[np.arange(len(done.first)) + second_ends[groups[0]]] = done.first + self._size * found.first_shared
        order[np.arange(len(done.second)) + first_ends[groups[1]]] = done.second + 2 * self._size * found.second_shared
        bounds = (done.first_bounds + done.second_bounds).tolist()
        spell = self._spelled.__getitem__
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield "".join(map(spell, order[a:b].tolist()))[:-1]


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Align the tokens of two vocabularies on whole texts, each with a space put before it.

    Returns for each row doc_id, n_a and n_b (tokens of either side), n_groups (between ends that both
    share), n_links (pairs of tokens that overlap), n_best (links whose pair of ids is the most
    frequent one of its second id in the whole corpus), count_sum (over links, how frequent the pair
    is) and groups_sha256 (over the ids of all groups, as ``a1,a2|b1;a3|b2``).

    Null and empty texts, and texts whose bytes a side does not reproduce, have no tokens: zeros and an
    empty groups_sha256. Repeated rows and ids give a row each, and count each time.

    The counts of the ``common_pairs`` most frequent pairs are sent to all tasks. Links of rarer pairs,
    which are few for each pair, are joined with their counts.
    """
    tokens, widths = tokenize(docs, byte_path, piece_path)
    rated = stored(rate_pairs(stored(count_pairs(tokens, widths), "pair_counts")), "rated_pairs")
    least, *table = _common(rated, common_pairs)
    shared = docs.sparkSession.sparkContext.broadcast(table)
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers.cache_clear()
        writer = _Writer(max(map(len, widths)))
        pairs, counts, best = shared.value

        def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[bounds])

        for batch in batches:
            for part in _runs(batch, "first", RUN_BYTES):
                done = align(widths, part)
                keys, bounds = done.pairs(), done.pair_bounds()
                distinct, inverse = np.unique(keys, return_inverse=True)
                place = np.minimum(np.searchsorted(pairs, distinct), max(len(pairs) - 1, 0))
                known = pairs[place] == distinct if len(pairs) else np.zeros(len(distinct), bool)
                n, top = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), bool)
                n[known], top[known] = counts[place[known]], best[place[known]]
                rare = np.flatnonzero(~known[inverse])
                rare_bounds = np.searchsorted(rare, bounds)
                digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in writer.texts(done)]
                columns = [np.diff(done.first_bounds), np.diff(done.second_bounds), np.diff(done.groups()),
                           np.diff(bounds), sums(top[inverse], bounds), sums(n[inverse], bounds)]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"),
                    **{name: pa.array(c, pa.int64()) for name, c in zip(numbers, columns)},
                    "groups_sha256": pa.array(digests, pa.string()),
                    "rare": pa.ListArray.from_arrays(pa.array(rare_bounds, pa.int32()), pa.array(keys[rare], pa.int64())),
                })

    schema = ", ".join(["doc_id long", *(f"{n} long" for n in numbers), "groups_sha256 string", "rare array<long>"])
    rows = stored(
        tokens.mapInArrow(run, schema)
        .withColumn("_row", F.monotonically_increasing_id()), "aligned")
    few = rated.where(F.floor(F.log2("n")) < least)
    added = (
        rows.select("_row", F.explode("rare").alias("pair")).join(few, "pair")
        .groupBy("_row").agg(F.count_if("best").alias("_best"), F.sum("n").alias("_sum"))
    )
    return rows.join(added, "_row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"), "groups_sha256")


def align_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Align the byte-level and the SentencePiece vocabulary in ``TOKENIZER_DIR`` on every document."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)]
    return align_documents(documents(spark, folder), *paths)
