"""SentencePiece encoding that keeps track of the source, and decoding.

A text is first normalised by the model's compiled character map: at each place the longest
prefix that the map knows is replaced. The normaliser records for every byte it writes which byte
of the text it came from. The library then cuts the normalised text into pieces, and the recorded
alignment projects every piece back to the bytes of the original text that it stands for.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.llm.tables import documents

VOCABULARY = "piece_bpe_32k.model"
PART_LENGTH = 1 << 16  # characters that the library gets at a time, where parts are possible
OUTPUT_TOKENS = 1 << 21  # tokens that are sent back to Spark together, about

SPACE = "▁"  # how pieces spell a space
_CUT = re.compile(f"[^ {SPACE}] (?=.)", re.DOTALL)
_USER_DEFINED = 4  # kind of pieces that are cut out of a text before all others


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a serialised protocol buffer."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
            continue
        size = number() if tag & 7 == 2 else {1: 8, 5: 4}[tag & 7]
        yield tag >> 3, message[at : at + size]
        at += size


def character_map(compiled: bytes) -> dict[bytes, bytes]:
    """Every prefix that a compiled character map replaces, with its replacement.

    The map is a double-array trie, preceded by its size, followed by the replacements, each
    closed by a zero byte.
    """
    if not compiled:
        return {}
    size = struct.unpack_from("<I", compiled)[0]
    units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    replacements = compiled[4 + size :]
    # Distance to a node's children: 22 bits, in steps of 256 where bit 9 is set.
    child = (units >> 10) << ((units & (1 << 9)) >> 6)
    found, open_nodes = {}, [(0, b"")]
    letters = np.arange(1, 256)
    while open_nodes:
        node, prefix = open_nodes.pop()
        base = node ^ int(child[node])
        if units[node] >> 8 & 1:
            start = int(units[base] & 0x7FFFFFFF)
            found[prefix] = replacements[start : replacements.index(b"\0", start)]
        places = base ^ letters
        inside = places < len(units)
        inside[inside] = (units[places[inside]] & 0x800000FF) == letters[inside]
        open_nodes += [(int(p), prefix + bytes([int(c)])) for p, c in zip(places[inside], letters[inside])]
    return found


class Normalizer:
    """Applies a model's normalisation rules and records where every byte came from."""

    def __init__(self, model: bytes):
        parts = dict(_fields(model))
        trainer, rules = dict(_fields(parts.get(2, b""))), dict(_fields(parts.get(3, b"")))
        self.map = character_map(rules.get(2, b""))
        self.add_prefix = bool(rules.get(3, 1))
        self.trim = bool(rules.get(4, 1))
        self.escape = bool(rules.get(5, 1))
        self.space_behind = bool(trainer.get(24, 0))
        self._longest: dict[int, int] = {}
        for prefix in self.map:
            self._longest[prefix[0]] = max(len(prefix), self._longest.get(prefix[0], 0))

    def _replaced(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Bytes after the longest known prefix at each place was replaced, and their sources."""
        plain = np.frombuffer(data, np.uint8), np.arange(len(data))
        if not self._longest or not any(c in self._longest for c in set(data)):
            return plain
        out, source, at = [], [], 0
        while at < len(data):
            # The last byte of a character: continuation bytes start with 10.
            width = 1
            while at + width < len(data) and data[at + width] & 0xC0 == 0x80:
                width += 1
            for size in range(min(self._longest.get(data[at], 0), len(data) - at), 0, -1):
                new = self.map.get(data[at : at + size])
                if new is not None:
                    out.append(new)
                    source += [at] * len(new)
                    width = size
                    break
            else:
                out.append(data[at : at + width])
                source += range(at, at + width)
            at += width
        return np.frombuffer(b"".join(out), np.uint8), np.array(source, np.int64)

    def normalize(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the byte of the text it stands for."""
        data = text.encode()
        out, source = self._replaced(data)
        if self.trim:
            space = out == 0x20
            # Keep a space only between two other characters, and only the first of several.
            keep = ~space | (np.concatenate(([False], ~space[:-1])) & (np.cumsum(~space) < np.sum(~space)))
            out, source = out[keep], source[keep]
        if len(out) and self.add_prefix:
            place = len(out) if self.space_behind else 0
            out = np.insert(out, place, 0x20)
            source = np.insert(source, place, len(data) if place else source[0])
        if self.escape:
            space = out == 0x20
            widths = np.where(space, 3, 1)
            source = np.repeat(source, widths)
            spelled = out.tobytes().replace(b" ", SPACE.encode())
        else:
            spelled = out.tobytes()
        return spelled, np.append(source, len(data))


class PieceEncoder:
    """Encodes texts exactly as the library does, and projects the pieces onto the source.

    A model that keeps texts as they are and has no piece that goes on past a space cuts every
    word by itself, whatever stands around it. Its long texts are encoded part by part, which
    bounds the memory that the library takes. Other models get whole texts.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        with open(path, "rb") as file:
            model = file.read()
        self.model = SentencePieceProcessor(model_proto=model)
        self.normalizer = rules = Normalizer(model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        byte = [self.model.is_byte(i) for i in range(len(pieces))]
        self.complete = any(byte)  # characters without a piece are spelled in bytes, none is unknown
        #: Bytes of every piece in the normalised text; a byte piece stands for one byte.
        self.widths = np.array([1 if b else len(p.encode()) for p, b in zip(pieces, byte)])
        own = any(n == 1 and dict(_fields(v)).get(3) == _USER_DEFINED for n, v in _fields(model))
        past_space = re.compile(f"[^{SPACE}]{SPACE}")
        self.by_word = (
            self.complete and not own and not rules.map and rules.add_prefix and rules.escape
            and not rules.trim and not rules.space_behind and not any(map(past_space.search, pieces))
        )

    def _parts(self, text: str) -> Iterator[str]:
        """Cut a text before words; the space that is left out is the one the library puts first."""
        start = 0
        while self.by_word and len(text) - start > PART_LENGTH:
            cut = _CUT.search(text, start + PART_LENGTH)
            if not cut:
                break
            yield text[start : cut.end() - 1]
            start = cut.end()
        yield text[start:]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the pieces of a text, and the first byte and the end of each in the text's UTF-8."""
        ids = np.concatenate([np.array(self.model.encode(part), np.int64) for part in self._parts(text)])
        if self.complete:
            widths = self.widths[ids]
        else:
            widths = np.array([len(p.encode()) for p in self.model.encode(text, out_type=str)], np.int64)
        source = self.normalizer.normalize(text)[1]
        ends = np.cumsum(widths)
        return ids, source[ends - widths], source[ends]

    def with_marks(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``encode``, with the ids that open and close a text; these stand for no bytes."""
        ids, starts, ends = self.encode(text)
        size = int(ends[-1]) if len(ends) else 0
        return (np.concatenate(([self.model.bos_id()], ids, [self.model.eos_id()])),
                np.concatenate(([0], starts, [size])), np.concatenate(([0], ends, [size])))


@functools.cache
def encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, as reading a model takes a while."""
    return PieceEncoder(path)


def _each(docs: DataFrame, path: str, schema: str, make: Callable[[PieceEncoder, str], tuple]) -> DataFrame:
    """One row per document: its id and what ``make`` gives for its encoder and text."""
    kinds = [part.split(" ", 1) for part in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    arrow = pa.schema([(name, types[kind]) for name, kind in kinds])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path)

        def rows_out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*rows), arrow)], schema=arrow)

        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                row = make(own, text.as_py() or "")
                rows.append((doc_id, *row))
                size += sum(len(x) for x in row if isinstance(x, np.ndarray))
                if size > OUTPUT_TOKENS:
                    yield rows_out(rows)
                    rows, size = [], 0
            if rows:
                yield rows_out(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Encode whole texts with the SentencePiece model at ``path``, opening and closing ids included.

    Returns for each row doc_id, ids, and starts and ends: the bytes [start, end) of the text's UTF-8
    that a piece stands for. A null text counts as empty and has the two marks alone. Repeated rows
    and ids give a row each, a null doc_id stays null, other columns of ``docs`` are left out.
    """
    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    return _each(docs, path, schema, lambda own, text: own.with_marks(text))


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """Turn the column ``ids`` back into texts: doc_id and text. Null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(path).model
        for batch in batches:
            texts = [model.decode(ids.as_py() or []) for ids in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, text string")


def digest_documents(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode whole texts, and return digests instead of the long results.

    Columns: doc_id, n_tokens with both marks, ids_sha256 over the ids as little-endian unsigned
    32-bit integers, decoded_sha256 over the decoded text, and n_bytes, the bytes of the text
    that the pieces stand for. Odd rows are treated as in ``encode_documents``.
    """

    def digest(own: PieceEncoder, text: str) -> tuple:
        ids, _, ends = own.with_marks(text)
        decoded = own.model.decode(ids.tolist())
        return (len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest(), int(ends[-1]))

    return _each(docs, path, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, n_bytes long", digest)


def default_vocabulary() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the pieces of every document, and of the text that they decode to."""
    return digest_documents(documents(spark, folder), default_vocabulary())
